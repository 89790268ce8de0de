"""A customer holding a third of all lines, and one invoice holding many of them."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import features as feat
from tillroll.operators.quantiles import exact_quantiles


def skewed_lines(spark, n=30000):
    # Made-up lines: customer 1 has a third of them, spread over 500 invoices,
    # and invoice H1 alone has 5,000 lines; the rest belong to 2,000 customers.
    base = spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 2000 + 2).alias("customer_id"),
    )
    invoice = (
        F.when(F.col("id") < 15000, F.when(F.col("id") % 3 == 0, F.lit("H1")).otherwise(F.concat(F.lit("I"), (F.col("id") % 4000).cast("string"))))
        .otherwise(F.when(F.col("id") % 3 == 0, F.concat(F.lit("H"), (F.col("id") % 500).cast("string"))).otherwise(F.concat(F.lit("J"), (F.col("id") % 4000).cast("string"))))
    )
    day = (F.col("id") % 28 + 1).cast("string")
    return base.select(
        invoice.alias("invoice_no"),
        F.lit("85123A").alias("stock_code"),
        F.lit("MUG").alias("description"),
        (F.col("id") % 7 - 1).alias("quantity"),
        F.concat(F.lit("2/"), day, F.lit("/2024 10:00")).alias("invoice_date"),
        (F.col("id") % 13 / 4).cast("double").alias("unit_price"),
        F.col("customer_id").cast("long"),
        F.lit("UK").alias("country"),
        F.lit(dt.datetime(2024, 3, 1)).cast("timestamp_ntz").alias("received_at"),
    ).repartition(8)


def test_hot_customer_features_match_a_direct_computation(spark):
    lines = skewed_lines(spark)
    got = {r["CustomerID"]: r for r in feat.customer_features(lines).collect()}
    hot = lines.where("customer_id = 1")
    spend_units = hot.select(F.sum(F.round(F.col("unit_price") * 10000, 0).cast("long") * F.col("quantity"))).first()[0]
    assert got[1]["TotalSpend"] == spend_units / 10000
    assert got[1]["NumOrders"] == hot.select("invoice_no").distinct().count()
    assert len(got) == lines.select("customer_id").distinct().count()


def test_hot_group_quantiles(spark):
    df = spark.range(50000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5 + 1).alias("g"),
        (F.col("id") % 997).cast("double").alias("v"),
    )
    got = {r["g"]: r["q0"] for r in exact_quantiles(df, ["g"], "v", [0.5], accuracy=300).collect()}
    import numpy as np

    ids = np.arange(50000)
    vals = (ids % 997).astype(float)
    groups = np.where(ids % 3 == 0, 0, ids % 5 + 1)
    for g in range(6):
        assert got[g] == float(np.quantile(vals[groups == g], 0.5))
