"""Stored tables in the session's Spark catalog: create, replace, append and upsert.

A stored table is an ordinary Parquet table that any Spark job, SQL client or
tool sharing the catalog reads by name. Give the cluster a persistent catalog
(for example a Hive metastore) so that tables outlive the session. Rows are
matched to the table's columns by name and cast to its types, so a table keeps
the definition with which it was created.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import fresh_dir
from tillroll.sources.tables import conform


def create(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create an empty table with this definition, unless it already exists."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=fresh_dir(spark, table), source="parquet", schema=schema)


def replace(df: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Replace the whole content as one visible change; returns the stored table.

    The rows are written to a new folder, then the catalog entry is pointed at
    it. Readers see the old or the new rows, never a mix or an empty table, and
    ``df`` may be computed from the table itself. The folder of the old rows
    stays for the jobs that still read it. Another session that has read the
    table before sees the new rows after ``spark.catalog.refreshTable``. A missing table is created with
    ``schema`` (default: that of ``df``).
    """
    spark = df.sparkSession
    create(spark, table, schema or df.schema)
    path = fresh_dir(spark, table)
    conform(df, spark.table(table).schema).write.parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    return spark.table(table)


def append(df: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Add rows without matching or deduplicating; a rerun adds them again. Returns the stored table."""
    spark = df.sparkSession
    create(spark, table, schema or df.schema)
    conform(df, spark.table(table).schema).write.insertInto(table)
    return spark.table(table)


def add_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Add ``df`` as the partition ``value`` of ``table`` in one step, unless that partition is there.

    A job that is run again after a failure so adds its rows once. ``value`` must
    need no escaping in a folder name. A missing table is created.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        empty = df.limit(0).withColumn(column, F.lit(""))
        empty.write.partitionBy(column).option("path", fresh_dir(spark, table)).saveAsTable(table)
    if value not in partitions(spark, table):
        path = fresh_dir(spark, table)
        df.write.parquet(path)
        spark.sql(f"ALTER TABLE {table} ADD PARTITION ({column} = '{value}') LOCATION '{path}'")


def partitions(spark: SparkSession, table: str) -> set[str]:
    """Values of a table's one partition column; none when there is no table."""
    if not spark.catalog.tableExists(table):
        return set()
    return {r.partition.partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def upsert(updates: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Replace the rows whose keys occur in ``updates``, add the new keys, keep the rest.

    ``updates`` holds one row per key. Applying it again changes nothing.
    """
    create(updates.sparkSession, table, updates.schema)
    old = updates.sparkSession.table(table)
    return replace(old.join(updates.select(*keys), list(keys), "left_anti").unionByName(conform(updates, old.schema)), table)


def parked(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, so later steps don't compute it again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# JDBC sinks. A database table is written from the executors in parallel
# batches; connection options come from the caller.


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str], partition_column: str | None = None, lower: int | None = None, upper: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a whole database table, split on a numeric column when given."""
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def replace_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], column_types: str | None = None) -> None:
    """Truncate and reload a database table, keeping its definition.

    Each partition commits separately; stage into another table first when
    readers must never see a partial load.
    """
    opts = {"truncate": "true", "batchsize": "10000", **properties}
    if column_types:
        opts["createTableColumnTypes"] = column_types
    df.write.mode("overwrite").options(**opts).jdbc(url, table)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], column_types: str | None = None) -> None:
    """Append rows to a database table, creating it when absent."""
    opts = {"batchsize": "10000", **properties}
    if column_types:
        opts["createTableColumnTypes"] = column_types
    df.write.mode("append").options(**opts).jdbc(url, table)
