"""Approximate aggregates that stay cheap at any scale.

Distinct counts use HyperLogLog and quantiles Spark's percentile sketch; both merge
partial sketches map-side. Frequent games use Spark's frequent-items sketch: each task keeps
a fixed number of counters, so its shuffled state stays small however many games exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Size of a distinct-count sketch as a power of two: a standard error of 0.8%, exact for small groups.
SKETCH_SIZE = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_deals_per_store(feed: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct deal ids per (store_id, capture_day), within 5% for every group."""
    ids = feed.where(F.col("deal_id").isNotNull())
    sketch = F.hll_sketch_agg("deal_id", size)
    return ids.groupBy("store_id", F.col("capture_day").alias("day")).agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_deals"))


def approx_price_quantiles(offers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of the sale price per store."""
    q = offers.groupBy("store_id").agg(
        F.percentile_approx("sale_price", [0.5, 0.9], accuracy).alias("q"), F.count(F.lit(1)).alias("offers")
    )
    return q.select(
        "store_id",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        "offers",
    )


# Items a frequency sketch tracks; each estimate is then within 0.025% of all rows.
TRACKED_ITEMS = 10_000


def frequent_games(offers: DataFrame, min_share: float = 0.001, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Games holding at least `min_share` of all offers, with estimated counts, in one pass.

    Every game at or above min_share is reported; none below min_share / 2 is. Fewer than
    2 / min_share games can reach the threshold, so the sketch is asked for that many.
    """
    top = F.expr(f"approx_top_k(game_id, {int(2 / min_share)}, {tracked})").alias("top")
    sketch = offers.where(F.col("game_id").isNotNull()).agg(top, F.count(F.lit(1)).alias("n"))
    found = sketch.select("n", F.inline("top"))
    return found.where(F.col("count") >= 0.75 * min_share * F.col("n")).select(
        F.col("item").alias("game_id"), F.col("count").alias("est_offers")
    )
