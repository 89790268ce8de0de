"""Typing raw invoice lines: parsed invoice times and a quarantine of bad time text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.timeparse import invalid_time_text, parse_invoice_time
from tillroll.sources.tables import INVOICE_LINES_SCHEMA, RAW_LINE_COLUMNS, require_columns

# Columns of the typed line table, in order.
TYPED_LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "received_at",
)

TYPED_LINES_SCHEMA = T.StructType(
    [
        T.StructField(name, T.TimestampNTZType() if name == "invoice_ts" else INVOICE_LINES_SCHEMA[name].dataType)
        for name in TYPED_LINE_COLUMNS
    ]
)


def parse_lines(raw: DataFrame, zone_safe: bool = False) -> DataFrame:
    """Raw lines (matched by name) with every declared column plus ``invoice_ts``.

    Text columns are kept exactly as they are: no trimming, case or Unicode
    change.
    """
    require_columns(raw, [*RAW_LINE_COLUMNS, "received_at"])
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in INVOICE_LINES_SCHEMA.fields]
    return raw.select(*cols).withColumn("invoice_ts", parse_invoice_time("invoice_date", zone_safe))


# Time status of a line: parsed, no time text, or time text that is not a time.
VALID, MISSING, INVALID = "valid", "missing", "invalid"


def with_time_status(parsed: DataFrame) -> DataFrame:
    """Parsed lines plus ``time_status``: valid, missing (no text) or invalid."""
    status = (
        F.when(F.col("invoice_ts").isNotNull(), F.lit(VALID))
        .when(F.col("invoice_date").isNull(), F.lit(MISSING))
        .otherwise(F.lit(INVALID))
    )
    return parsed.withColumn("time_status", status)


# Stored layout of ingested lines: every raw column, the parsed time and the
# time status, so that one write serves both the typed table and the quarantine.
INGESTED_LINES_SCHEMA = T.StructType(
    [*INVOICE_LINES_SCHEMA.fields, T.StructField("invoice_ts", T.TimestampNTZType()), T.StructField("time_status", T.StringType())]
)


def typed_lines(parsed: DataFrame) -> DataFrame:
    """One typed row per raw line; invalid or missing times are NULL."""
    return parsed.select(*TYPED_LINE_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Raw lines, unchanged, whose time text is present but not a valid time."""
    return parsed.where(invalid_time_text("invoice_date", "invoice_ts")).select(
        *[f.name for f in INVOICE_LINES_SCHEMA.fields]
    )


# The typed line table, one row per raw line, as DuckDB SQL.
TYPED_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity,
       CASE WHEN contains(invoice_date, '/') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
            ELSE try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_ts,
       unit_price, customer_id, country, received_at
FROM invoice_lines
"""
