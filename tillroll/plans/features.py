"""Jobs over the raw invoice lines: features, recency, churn flags and profiles.

Each job takes a Spark session and the folder holding the shop's tables
(``invoice_lines.parquet`` and friends) and returns a DataFrame. Jobs that
store results write them to tables of the session's catalog.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.labels import DEFAULT_CHURN_DAYS, churn_label
from tillroll.operators import features as feat
from tillroll.operators.statistics import table_profile
from tillroll.operators.summaries import churn_group_profile
from tillroll.session import session_is_utc
from tillroll.sources import store
from tillroll.sources.tables import FEATURES_SCHEMA, read_invoice_lines

log = logging.getLogger(__name__)


def _zone_safe(spark: SparkSession) -> bool:
    return not session_is_utc(spark)


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer features of the raw lines, not yet stored."""
    return feat.customer_features(read_invoice_lines(spark, tables_dir), zone_safe=_zone_safe(spark))


def customer_features_job(spark: SparkSession, tables_dir: str, table: str = "customer_features") -> DataFrame:
    """Build customer features and store them, replacing the older content.

    Returns the stored table, so callers read the written rows instead of
    recomputing the lines.
    """
    out = store.replace(build_features(spark, tables_dir), table, FEATURES_SCHEMA)
    for row in out.orderBy("CustomerID").limit(5).collect():
        log.info("feature row %s", row)
    return out


def line_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount of every raw line: quantity times unit price, signs kept."""
    return feat.line_amounts(read_invoice_lines(spark, tables_dir))


def customer_recency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: last purchase, global anchor and whole days between."""
    return feat.customer_recency(read_invoice_lines(spark, tables_dir), zone_safe=_zone_safe(spark))


def recency_anchor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest invoice time of identified lines, and how many there are."""
    return feat.recency_anchor(read_invoice_lines(spark, tables_dir), zone_safe=_zone_safe(spark))


def churn_risk_flags_job(spark: SparkSession, tables_dir: str, days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """CustomerID, RecencyDays and the rule label High/Low at ``days``."""
    f = build_features(spark, tables_dir)
    return f.select("CustomerID", "RecencyDays", churn_label("RecencyDays", days).alias("Churn_Risk"))


def churn_group_profile_job(spark: SparkSession, tables_dir: str, days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Counts and feature means of rule-labelled High and Low customers."""
    return churn_group_profile(build_features(spark, tables_dir), days)


def features_preview_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` feature rows with the smallest CustomerID (a top-k, not a sort)."""
    return build_features(spark, tables_dir).orderBy("CustomerID").limit(n)


def default_cutoff(spark: SparkSession, tables_dir: str, days_before_anchor: int = 90) -> dt.datetime:
    """The recency anchor minus ``days_before_anchor`` days."""
    anchor = recency_anchor_job(spark, tables_dir).first()["anchor"]
    return anchor - dt.timedelta(days=days_before_anchor)


def features_as_of_job(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | str | None = None) -> DataFrame:
    """Features from lines invoiced up to ``cutoff`` (default: anchor − 90 days).

    Without a cutoff the lines are scanned once: their per-(customer,
    invoice, time) rollup gives the anchor and is then cut at anchor − 90 days.
    Lines without any time give no rows.
    """
    lines = read_invoice_lines(spark, tables_dir)
    if cutoff is not None:
        return feat.features_as_of(lines, cutoff, zone_safe=_zone_safe(spark))
    timed = feat.timed_rollup(lines, zone_safe=_zone_safe(spark)).persist(StorageLevel.MEMORY_AND_DISK)
    anchor = timed.agg(F.max("invoice_ts")).first()[0]
    return feat.features_upto(timed, anchor - dt.timedelta(days=90) if anchor else dt.datetime.min)


def approx_order_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, distinct invoices estimated by sketch, exact when small."""
    return feat.approx_order_counts(read_invoice_lines(spark, tables_dir))


def raw_extract_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, types and non-null counts of the raw lines, after logging five raw rows."""
    lines = read_invoice_lines(spark, tables_dir)
    for row in lines.limit(5).collect():
        log.info("raw line %s", row)
    return table_profile(lines)


# Features as of a cutoff 90 days before the anchor, as DuckDB SQL.
FEATURES_AS_OF_SQL = """
WITH parsed AS (
    SELECT customer_id, invoice_no,
           CAST(unit_price AS DECIMAL(18,4)) * CAST(quantity AS DECIMAL(20,0)) AS amount,
           CASE WHEN contains(invoice_date, '/')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
                ELSE try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM invoice_lines WHERE customer_id IS NOT NULL
), cut AS (SELECT max(ts) - INTERVAL 90 DAY AS t FROM parsed),
cust AS (
    SELECT customer_id, sum(amount) AS spend, count(DISTINCT invoice_no) AS orders, max(ts) AS last_ts
    FROM parsed, cut WHERE ts <= cut.t GROUP BY customer_id
)
SELECT customer_id AS CustomerID,
       CAST(coalesce(spend, 0) AS DOUBLE) AS TotalSpend,
       CAST(orders AS BIGINT) AS NumOrders,
       CASE WHEN orders = 0 THEN NULL ELSE CAST(coalesce(spend, 0) AS DOUBLE) / orders END AS AvgOrderValue,
       CAST(floor((epoch_us(cut.t) - epoch_us(last_ts)) / 86400000000) AS INTEGER) AS RecencyDays
FROM cust, cut
"""

# Rule-based churn labels of the built features, as DuckDB SQL.
CHURN_RISK_FLAGS_SQL = (
    "SELECT CustomerID, RecencyDays, CASE WHEN RecencyDays > 90 THEN 'High' ELSE 'Low' END AS Churn_Risk FROM ("
    + feat.CUSTOMER_FEATURES_SQL
    + ")"
)

# High/Low churn groups of the built features, as DuckDB SQL.
CHURN_GROUP_PROFILE_SQL = (
    "SELECT Churn_Risk, CAST(count(*) AS BIGINT) AS Num_Customers, avg(TotalSpend) AS Avg_TotalSpend, "
    "avg(NumOrders) AS Avg_NumOrders, avg(AvgOrderValue) AS Avg_AvgOrderValue, avg(RecencyDays) AS Avg_Recency "
    "FROM (" + CHURN_RISK_FLAGS_SQL.replace("SELECT CustomerID, RecencyDays,", "SELECT *,", 1) + ") GROUP BY Churn_Risk"
)

# The five built feature rows with the smallest CustomerID, as DuckDB SQL.
FEATURES_PREVIEW_SQL = "SELECT * FROM (" + feat.CUSTOMER_FEATURES_SQL + ") ORDER BY CustomerID LIMIT 5"

# Recency anchor and identified-line count, as DuckDB SQL.
RECENCY_ANCHOR_SQL = """
SELECT max(CASE WHEN contains(invoice_date, '/') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
                ELSE try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END) AS anchor,
       CAST(count(*) AS BIGINT) AS identified_lines
FROM invoice_lines WHERE customer_id IS NOT NULL
"""

# Per-customer last purchase, anchor and whole days, as DuckDB SQL.
CUSTOMER_RECENCY_SQL = """
WITH last AS (
    SELECT customer_id, max(CASE WHEN contains(invoice_date, '/') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
                                 ELSE try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END) AS last_ts
    FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), a AS (SELECT max(last_ts) AS anchor FROM last)
SELECT customer_id AS CustomerID, last_ts AS last_purchase, anchor,
       CAST(floor((epoch_us(anchor) - epoch_us(last_ts)) / 86400000000) AS INTEGER) AS RecencyDays
FROM last, a
"""

# Amount of every line, as DuckDB SQL.
LINE_AMOUNTS_SQL = """
SELECT invoice_no, stock_code, customer_id, CAST(quantity AS DOUBLE) * unit_price AS line_amount FROM invoice_lines
"""

# Shape and per-column profile of the raw lines, as DuckDB SQL.
RAW_EXTRACT_PROFILE_SQL = """
WITH c AS (SELECT count(*) AS n, count(invoice_no) AS c1, count(stock_code) AS c2, count(description) AS c3,
                  count(quantity) AS c4, count(invoice_date) AS c5, count(unit_price) AS c6,
                  count(customer_id) AS c7, count(country) AS c8, count(received_at) AS c9 FROM invoice_lines)
SELECT column_name, data_type, CAST(non_null AS BIGINT) AS non_null, CAST(n AS BIGINT) AS row_count,
       CAST(9 AS INTEGER) AS column_count
FROM c, (VALUES ('invoice_no', 'string', 1), ('stock_code', 'string', 2), ('description', 'string', 3),
                ('quantity', 'bigint', 4), ('invoice_date', 'string', 5), ('unit_price', 'double', 6),
                ('customer_id', 'bigint', 7), ('country', 'string', 8), ('received_at', 'timestamp_ntz', 9))
      AS t(column_name, data_type, i),
     LATERAL (SELECT CASE i WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5
                            WHEN 6 THEN c6 WHEN 7 THEN c7 WHEN 8 THEN c8 ELSE c9 END AS non_null)
"""
