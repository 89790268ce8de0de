"""tillroll: customer analytics over retail invoice lines, built on Spark.

The library turns raw invoice lines into per-customer recency, frequency and
spend features, groups customers with k-means, flags churn risk, and produces
cluster summaries, dashboard tables and distribution statistics as Spark
DataFrames. Every step is a DataFrame-to-DataFrame function; reading and
writing happen only at the edges (``tillroll.sources``), and the runnable jobs
that compose them live in ``tillroll.plans`` and ``tillroll.streaming``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
