"""Products that customers haven't bought yet but are likely to want.

Matrix factorisation learns from who bought what: customers and products get a
few hidden traits each, and a product suits a customer when those agree. How
many recommendations are bought later is stored next to the same share for the
best-seller list, which needs no model.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.timeparse import ntz_literal
from tillroll.operators.scalars import attach_scalars
from tillroll.plans.purchases import is_cancellation, timed_customer_lines
from tillroll.sources import store
from tillroll.sources.tables import read_invoice_lines

PLACES = 10
HELD_OUT_DAYS = 90
TRAITS = 4
# Customers are numbered in so many groups, so that no task has to order them all.
NUMBERING_GROUPS = 1000
# Purchases that one block of the factorisation holds, customers rated together, and ratings held at a time.
BLOCK_PURCHASES = 5_000_000
GROUP_CUSTOMERS = 1000
MOST_RATINGS = 1 << 22

_PLACED = "customer int, place int, rank int"


def first_purchases(lines: DataFrame) -> DataFrame:
    """When each customer first bought each product (null if never), and ``last_ts`` of any line on it."""
    bought = (F.col("quantity") > 0) & ~is_cancellation() & F.col("stock_code").rlike("^[0-9]{5}")
    return timed_customer_lines(lines).groupBy("customer_id", "stock_code").agg(F.min(F.when(bought, F.col("invoice_ts"))).alias("first_ts"), F.max("invoice_ts").alias("last_ts"))


def best_sellers(known: DataFrame) -> DataFrame:
    """Every product with its ``rank``, from 1, by how many customers bought it. Only the catalogue is put in order."""
    buyers = known.groupBy("stock_code").agg(F.count("*").alias("buyers"))
    return buyers.select("stock_code", F.row_number().over(Window.orderBy(F.desc("buyers"), "stock_code")).alias("rank"))


def numbered_customers(known: DataFrame) -> DataFrame:
    """Every customer with an int ``customer`` and the number of products bought."""
    group = F.pmod(F.xxhash64("customer_id"), F.lit(NUMBERING_GROUPS)).cast("int")
    sizes = known.groupBy("customer_id").agg(F.count("*").alias("products")).withColumn("group", group)
    place = F.row_number().over(Window.partitionBy("group").orderBy("customer_id"))
    return sizes.select("customer_id", "products", (place * NUMBERING_GROUPS + F.col("group")).alias("customer"))


def product_recommendations(lines: DataFrame, cutoff: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Ten products for each customer, learned from purchases up to ``cutoff``.

    By default the cutoff lies 90 days before the latest invoice time, so that the
    recommendations can be held against what was bought afterwards. A customer
    who lacks fewer than ten products gets those.

    Returns the recommendations and one row with the share of them bought later
    next to that of giving everyone the best sellers they lack.
    """
    pairs = store.parked(first_purchases(lines), "first-purchases")
    cutoff = cutoff or (pairs.agg(F.max("last_ts")).first()[0] or dt.datetime(1970, 12, 31)) - dt.timedelta(days=HELD_OUT_DAYS)
    known = pairs.where(F.col("first_ts") <= ntz_literal(cutoff))
    products = store.parked(best_sellers(known), "best-sellers")
    customers = store.parked(numbered_customers(known), "customers")
    # Purchases of known customers and products; those after the cutoff are only compared with.
    bought = pairs.where("first_ts IS NOT NULL").join(products, "stock_code").join(customers, "customer_id")
    bought = store.parked(bought.select("customer", "rank", (F.col("first_ts") > ntz_literal(cutoff)).alias("later")), "purchases")

    chosen = _likely_products(bought.where("NOT later"), customers.count())
    chosen = chosen.join(bought.where("later"), ["customer", "rank"], "left")
    named = chosen.join(customers, "customer").join(products, "rank")
    result = store.parked(named.select(F.col("customer_id").alias("CustomerID"), "place", "stock_code", F.coalesce("later", F.lit(False)).alias("bought_later")), "recommendations")
    share = result.agg(F.avg(F.col("bought_later").cast("double")).alias("bought_later"))
    return result, attach_scalars(share, _best_seller_share(bought, products.count()))


def _likely_products(purchases: DataFrame, customers: int) -> DataFrame:
    """The best rated products that each customer lacks, with their place.

    Customers are rated in groups, each next to the traits of the whole catalogue.
    """
    spark = purchases.sparkSession
    bought = purchases.count()
    if not bought:
        return spark.createDataFrame([], _PLACED)
    blocks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(10, bought // BLOCK_PURCHASES))
    als = ALS(userCol="customer", itemCol="rank", ratingCol="bought", implicitPrefs=True, rank=TRAITS, alpha=1.0, regParam=0.1, seed=1, numUserBlocks=blocks, numItemBlocks=blocks)
    model = als.fit(purchases.select("customer", "rank", F.lit(1.0).alias("bought")))
    groups = customers // GROUP_CUSTOMERS + 1
    has = purchases.groupBy("customer").agg(F.collect_list("rank").alias("has"))
    buyers = model.userFactors.withColumnRenamed("id", "customer").join(has, "customer").withColumn("group", F.pmod(F.xxhash64("customer"), F.lit(groups)))
    catalogue = model.itemFactors.select(F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("for_group"), F.col("id").alias("rank"), "features")
    return buyers.groupBy("group").cogroup(catalogue.groupBy("for_group")).applyInArrow(_best_lacked, _PLACED)


def _best_lacked(buyers: pa.Table, catalogue: pa.Table) -> pa.Table:
    """The best rated products that each of the buyers lacks, equal ratings by rank."""
    ranks = catalogue["rank"].to_numpy()
    order = np.argsort(ranks)
    ranks, products = ranks[order], _traits(catalogue)[order]
    people, has, most = _traits(buyers), buyers["has"].to_pylist(), min(PLACES, len(ranks))
    found = [(np.zeros(0, np.int64),) * 3]
    step = max(1, MOST_RATINGS // len(ranks))
    for first in range(0, len(people), step):
        ratings = people[first : first + step] @ products.T
        for row, own in zip(ratings, has[first : first + step], strict=True):
            row[np.searchsorted(ranks, own)] = -np.inf
        best = np.sort(np.argpartition(-ratings, most - 1)[:, :most])
        rated = np.take_along_axis(ratings, best, 1)
        by_rating = np.argsort(-rated, kind="stable")
        who, place = np.nonzero(np.isfinite(np.take_along_axis(rated, by_rating, 1)))
        found.append((who + first, place + 1, ranks[np.take_along_axis(best, by_rating, 1)[who, place]]))
    who, place, rank = map(np.concatenate, zip(*found, strict=True))
    return pa.table({"customer": buyers["customer"].to_numpy()[who], "place": place.astype(np.int32), "rank": rank.astype(np.int32)})


def _traits(table: pa.Table) -> np.ndarray:
    return table["features"].combine_chunks().flatten().to_numpy().reshape(-1, TRAITS)


def _best_seller_share(bought: DataFrame, catalogue: int) -> DataFrame:
    """Share bought later of the best sellers that each customer lacks."""
    ranks = bought.groupBy("customer").agg(F.collect_set(F.when(~F.col("later"), F.col("rank"))).alias("has"), F.collect_set(F.when(F.col("later"), F.col("rank"))).alias("later"))
    top = F.sequence(F.lit(1), F.least(F.size("has") + PLACES, F.lit(max(catalogue, 1))))
    given = ranks.select(F.slice(F.array_except(top, "has"), 1, PLACES).alias("given"), "later")
    hits = F.sum(F.size(F.array_intersect("given", "later")))
    return given.agg(F.try_divide(hits, F.sum(F.size("given"))).alias("best_sellers_bought_later"))


def product_recommendations_job(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Ten products for every customer; stores the shares as ``product_recommendations_quality``."""
    recommended, shares = product_recommendations(read_invoice_lines(spark, tables_dir), cutoff)
    store.replace(shares, "product_recommendations_quality")
    return recommended
