"""Approximate aggregates against exact answers computed by brute force."""

import math

import pytest
from pyspark.sql import functions as F

from pricetrail.operators import sketches
from pricetrail.operators.offers import daily_offers
from pricetrail.plans import analytics
from pricetrail.sources import tables


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, data):
    root = request.getfixturevalue(data)
    est = analytics.approx_distinct_deals_per_store(spark, root)
    exact = tables.deal_feed(spark, root).where(F.col("deal_id").isNotNull()).groupBy(
        "store_id", F.col("capture_day").alias("day")).agg(F.countDistinct("deal_id").alias("n"))
    e = est.withColumnRenamed("store_id", "s").withColumnRenamed("day", "d")
    joined = exact.join(e, exact.store_id.eqNullSafe(e.s) & (exact.day == e.d), "full").collect()
    assert joined and all(r["n"] is not None and r["est_deals"] is not None for r in joined)
    assert all(abs(r["est_deals"] - r["n"]) <= 0.05 * r["n"] for r in joined)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_quantiles_within_rank_tolerance(spark, request, data):
    root = request.getfixturevalue(data)
    got = {r["store_id"]: r for r in analytics.approx_price_quantiles(spark, root).collect()}
    prices = {}
    for r in daily_offers(tables.deal_feed(spark, root)).select("store_id", "sale_price").collect():
        prices.setdefault(r["store_id"], []).append(r["sale_price"])
    assert set(got) == set(prices)
    for store, values in prices.items():
        values.sort()
        n = len(values)
        assert got[store]["offers"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            v = got[store][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(p * n)
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def _check_frequent(offers):
    exact = {r["game_id"]: r["count"] for r in offers.where("game_id IS NOT NULL").groupBy("game_id").count().collect()}
    n = sum(exact.values())
    got = {r["game_id"]: r["est_offers"] for r in sketches.frequent_games(offers).collect()}
    assert {g for g, c in exact.items() if c >= 0.001 * n} <= set(got)
    for g, estimate in got.items():
        assert exact[g] >= 0.0005 * n and abs(estimate - exact[g]) <= 0.0005 * n


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_frequent_games_bounds(spark, request, data):
    _check_frequent(daily_offers(tables.deal_feed(spark, request.getfixturevalue(data))).repartition(5))


def test_frequent_games_among_more_games_than_the_sketch_tracks(spark):
    # Made up: 100,000 games seen once, and games 0 to 299 seen about 5 to 1,000 times more.
    rare = spark.range(100_000).select(F.col("id").cast("string").alias("game_id"))
    often = spark.range(300).select(F.col("id").cast("string").alias("game_id"), F.explode(F.sequence(F.lit(1), (1000 / (F.col("id") % 200 + 1)).cast("int"))))
    _check_frequent(rare.union(often.select("game_id")).repartition(7))
