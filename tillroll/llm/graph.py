"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import parked

MOST_ROUNDS = 60


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """(a, b) links to (node, root): the smallest node that each linked node can reach.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour. Links only
    move towards the root, so their number never grows, and stars, the usual
    shape here, settle in one or two rounds. Nodes without a link to another
    node are not returned.
    """
    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = parked(links.where("a <> b").select(*down).distinct(), "links")
    before = _state(links)
    for _ in range(MOST_ROUNDS if before[0] else 0):
        both = links.union(links.select("b", "a"))
        least = parked(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root")), "least")
        links = parked(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct(), "links")
        least = parked(links.groupBy("a").agg(F.min("b").alias("root")), "least")
        moved = links.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = parked(moved.union(least.select("a", "root")).distinct(), "links")
        after = _state(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
    if before[0]:
        raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
