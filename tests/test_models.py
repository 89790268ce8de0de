from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tillroll.plans import models
from tillroll.sources.tables import read_invoice_lines


def test_churn_model_beats_chance_on_held_out_customers(spark, sf001):
    training = models.churn_training_set(read_invoice_lines(spark, sf001))
    scored, auc = models.churn_model(training)
    assert auc >= 0.70
    held = scored.where("held_out")
    n, n_held = scored.count(), held.count()
    assert 0.1 * n <= n_held <= 0.3 * n
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    recomputed = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="churned").evaluate(
        held.withColumn("churned", F.col("churned").cast("double"))
    )
    assert abs(recomputed - auc) < 1e-9


def test_churn_label_is_later_activity(spark, sf001):
    training = models.churn_training_set(read_invoice_lines(spark, sf001))
    assert set(r[0] for r in training.select("churned").distinct().collect()) == {0, 1}
    assert training.where(F.col("RecencyDays") < 0).count() == 0


def test_clv_and_segments(spark, sf001):
    lines = read_invoice_lines(spark, sf001)
    clv = models.clv_estimate(lines)
    assert clv.where(F.col("CLV_Estimate") < 0).count() == 0
    feats = clv.select("CustomerID", "TotalSpend", "NumOrders", "AvgOrderValue", "RecencyDays")
    labelled = models.segment_labels(feats)
    by = {r["Segment"]: r for r in labelled.groupBy("Segment").agg(F.min("TotalSpend").alias("lo"), F.max("TotalSpend").alias("hi"), F.count("*").alias("n")).collect()}
    order = ["Bronze", "Silver", "Gold", "Platinum"]
    for a, b in zip(order, order[1:]):
        assert by[a]["hi"] <= by[b]["lo"]
    assert sum(r["n"] for r in by.values()) == feats.count()
