"""Reading the shop's Parquet tables and checking their columns by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw invoice-line columns every feature job needs, by name, in any order.
RAW_LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Declared types of the raw invoice-line table as it lands.
INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# The stored customer segment table: features, cluster and three columns
# supplied by other teams (churn label, lifetime value, segment name).
SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("num_orders", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("churn_risk", T.StringType()),
        T.StructField("clv_estimate", T.DoubleType()),
        T.StructField("segment", T.StringType()),
    ]
)

# A batch of recomputed segment rows to merge into the stored segments.
SEGMENT_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("num_orders", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

# Built customer features, with the column names the stored features table uses.
FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("TotalSpend", T.DoubleType()),
        T.StructField("NumOrders", T.LongType()),
        T.StructField("AvgOrderValue", T.DoubleType()),
        T.StructField("RecencyDays", T.IntegerType()),
    ]
)

FEATURE_COLUMNS = ("TotalSpend", "NumOrders", "AvgOrderValue", "RecencyDays")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Fail when a required column is missing; names are case-sensitive, order is free."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"missing required columns {missing}; found {df.columns}")
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types; extras are dropped."""
    require_columns(df, schema.fieldNames())
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, as databases fold unquoted names."""
    return df.toDF(*[c.lower() for c in df.columns])


def preview(df: DataFrame, n: int = 5, order_by: Iterable[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-k), or any ``n`` rows."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice lines as they landed."""
    return read_table(spark, tables_dir, "invoice_lines")


def read_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored customer segment table, typed by its declared schema."""
    return conform(read_table(spark, tables_dir, "customer_segments"), SEGMENTS_SCHEMA)


def read_segment_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch of segment updates, typed by its declared schema."""
    return conform(read_table(spark, tables_dir, "segment_updates"), SEGMENT_UPDATES_SCHEMA)
