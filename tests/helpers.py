"""Small helpers shared by the tests."""

import math

import duckdb

from tillroll.sources.tables import INVOICE_LINES_SCHEMA, SEGMENTS_SCHEMA


def norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) if abs(v) < 1e6 else float(f"{v:.12g}")
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(tables_dir, sql, tables=("invoice_lines", "customer_segments", "segment_updates")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    res = con.execute(sql)
    return sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=repr), [d[0] for d in res.description]


def lines_frame(spark, rows):
    """Invoice lines from (invoice_no, stock_code, description, quantity, invoice_date,
    unit_price, customer_id, country) tuples; received_at is filled in."""
    import datetime as dt

    full = [r + (dt.datetime(2024, 1, 1),) for r in rows]
    return spark.createDataFrame(full, INVOICE_LINES_SCHEMA)


def segments_frame(spark, rows):
    return spark.createDataFrame(rows, SEGMENTS_SCHEMA)
