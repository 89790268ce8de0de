"""Spark session settings and the shared work folder.

Jobs that write tables or cut lineage put their files under the shared folder
the cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; only when it is unset (a laptop or a test) does :func:`work_dir`
create a folder of its own and register it; on a cluster that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every tillroll session should carry: adaptive execution for runtime
# coalescing and skew splitting, and a UTC session zone so that zone-free
# invoice times parse and subtract without daylight-saving gaps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering one if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path for job outputs under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "tillroll", *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one run's outputs."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def session_is_utc(spark: SparkSession) -> bool:
    """True when the session zone has no offset and no daylight saving."""
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"
    return zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "ETC/GMT", "+00:00")


def plan_by_size(batch: DataFrame) -> None:
    """Let Spark fit partitions and joins to the size of a stream's micro-batch.

    Spark switches this off in the session that each stream has of its own, as
    keyed state needs a fixed number of partitions. Call it only in streams without state.
    """
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
