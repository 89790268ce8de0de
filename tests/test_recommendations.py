"""Recommendations for customers with two tastes, and on tables that leave nothing to recommend."""

import datetime as dt

import numpy as np
import pyarrow as pa

from helpers import lines_frame
from tillroll.plans import recommendations
from tillroll.plans.recommendations import product_recommendations

CUTOFF = dt.datetime(2024, 6, 1)


def sale(customer, product, day="1/5/2024", quantity=1, invoice="1"):
    return (invoice, product, None, quantity, f"{day} 9:00", 1.0, customer, "x")


def test_customers_get_what_similar_ones_buy(spark):
    # Made-up shop: even customers buy products 10000 to 10029, odd ones 20000 to 20029, each leaves out a third until July.
    rows = []
    for c in range(60):
        for p in range(30):
            product = f"{10000 * (1 + c % 2) + p}"
            rows.append(sale(c, product, "7/5/2024" if (p + c // 2) % 3 == 0 else "1/5/2024"))
    # A service, a cancelled and a returned product are no purchases; customer 5 buys everything.
    rows += [sale(1, "POSTAGE"), sale(2, "30000", invoice="C1"), sale(3, "30001", quantity=-1), sale(None, "30002")]
    rows += [sale(5_000_000_000, f"{g + p}") for g in (10000, 20000) for p in range(30)]
    recommended, shares = product_recommendations(lines_frame(spark, rows), CUTOFF)
    found = recommended.collect()
    assert len(found) == 600 and len({(r.CustomerID, r.stock_code) for r in found}) == 600
    assert {(r.CustomerID, r.place) for r in found} == {(c, p) for c in range(60) for p in range(1, 11)}
    bought = {(r[6], r[1]): r[4] for r in rows}
    assert all(not bought.get((r.CustomerID, r.stock_code), "").startswith("1/") for r in found)
    assert all(r.bought_later == ((r.CustomerID, r.stock_code) in bought) for r in found)
    share = shares.first()
    assert share.bought_later > 0.95 and share.best_sellers_bought_later < 0.7


def test_few_products_and_no_lines(spark):
    few = lines_frame(spark, [sale(1, "10000"), sale(1, "10001"), sale(2, "10001"), sale(2, "10000", "7/5/2024"), sale(3, "10002", "7/5/2024")])
    recommended, shares = product_recommendations(few, CUTOFF)
    assert [tuple(r) for r in recommended.collect()] == [(2, 1, "10000", True)] and tuple(shares.first()) == (1.0, 1.0)
    recommended, shares = product_recommendations(few.limit(0))
    assert recommended.collect() == [] and tuple(shares.first()) == (None, None)


def test_only_lacked_products_are_listed(monkeypatch):
    monkeypatch.setattr(recommendations, "MOST_RATINGS", 100)
    rng = np.random.default_rng(1)
    products, people, ranks = rng.normal(size=(40, 4)).astype("f4"), rng.normal(size=(9, 4)).astype("f4"), rng.permutation(40) + 1
    has = [sorted(rng.choice(ranks, n, replace=False).tolist()) for n in (1, 5, 20, 31, 35, 39, 40, 2, 3)]
    buyers = pa.table({"customer": range(100, 109), "features": people.tolist(), "has": has})
    found = recommendations._best_lacked(buyers, pa.table({"rank": ranks, "features": products.tolist()})).to_pylist()
    expected = []
    for c in range(9):
        lacked = sorted((-float(people[c] @ products[i]), int(ranks[i])) for i in range(40) if ranks[i] not in has[c])[:10]
        expected += [{"customer": 100 + c, "place": k, "rank": rank} for k, (_, rank) in enumerate(lacked, 1)]
    assert found == expected
