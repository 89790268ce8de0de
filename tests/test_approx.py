import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tillroll.operators import features as feat
from tillroll.operators import summaries as sm
from tillroll.sources.tables import read_invoice_lines, read_segments


def test_approx_order_counts_bounds(spark, sf001):
    lines = read_invoice_lines(spark, sf001)
    # Made-up extra lines: customer 1 with 20,000 distinct invoices (sketch
    # path), customer 2 with five invoices repeated, customer 3 with none.
    extra = spark.range(20000).select(
        F.concat(F.lit("X"), F.col("id").cast("string")).alias("invoice_no"),
        F.lit("A").alias("stock_code"), F.lit("d").alias("description"), F.lit(1).cast("long").alias("quantity"),
        F.lit("1/2/2024 9:00").alias("invoice_date"), F.lit(1.0).alias("unit_price"),
        F.when(F.col("id") < 19990, F.lit(1)).when(F.col("id") < 19995, F.lit(2)).otherwise(F.lit(2)).cast("long").alias("customer_id"),
        F.lit("UK").alias("country"), F.lit(dt.datetime(2024, 1, 2)).cast("timestamp_ntz").alias("received_at"),
    )
    extra = extra.withColumn("invoice_no", F.when(F.col("customer_id") == 2, F.concat(F.lit("Y"), (F.length("invoice_no") % 5).cast("string"))).otherwise(F.col("invoice_no")))
    none = extra.limit(3).withColumn("customer_id", F.lit(3).cast("long")).withColumn("invoice_no", F.lit(None).cast("string"))
    all_lines = lines.unionByName(extra).unionByName(none).unionByName(lines.limit(100))
    approx = {r[0]: r[1] for r in feat.approx_order_counts(all_lines).collect()}
    exact = {r["CustomerID"]: r["NumOrders"] for r in feat.customer_features(all_lines).collect()}
    assert set(approx) == set(exact)
    errors = np.array([abs(approx[c] - exact[c]) / max(exact[c], 1) for c in exact])
    assert (errors <= 0.15).all() and (errors <= 0.05).mean() >= 0.99
    assert approx[3] == 0 and exact[1] == 19990 and abs(approx[1] - 19990) <= 0.05 * 19990


def test_approx_profile_and_describe_ranks(spark, sf001):
    seg = read_segments(spark, sf001)
    exact = {r["cluster"]: r for r in sm.cluster_profile(seg, exact=True).collect()}
    approx = {r["cluster"]: r for r in sm.cluster_profile(seg, exact=False).collect()}
    for c, r in exact.items():
        assert approx[c]["totalspend_mean"] == r["totalspend_mean"] and approx[c]["numorders_sum"] == r["numorders_sum"]
        # The median is a value of the column whose rank is within 1% of n of the exact one; below 100 values it is exact.
        values = np.sort([x.total_spend for x in seg.where(F.col("cluster") == c).select("total_spend").collect()])
        median = approx[c]["totalspend_median"]
        if len(values) < 100:
            assert median == r["totalspend_median"]
        else:
            low, high = np.searchsorted(values, median, "left"), np.searchsorted(values, median, "right") - 1
            target, slack = (len(values) - 1) / 2, len(values) / 100
            assert median in values and low - slack <= target <= high + slack
