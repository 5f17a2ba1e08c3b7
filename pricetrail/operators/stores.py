"""Per-store analytics over the daily offers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _discount() -> F.Column:
    return F.col("discount_pct").cast("double")


def store_names_by_day(catalog: DataFrame) -> DataFrame:
    """That day's name per store; when listed twice with different names, the smallest."""
    return catalog.groupBy(F.col("capture_day").alias("date"), "store_id").agg(
        F.min("store_name").alias("store_name")
    )


def store_daily_summary(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (store_id, date): offers, distinct games, mean discount and total saving."""
    agg = offers.groupBy("store_id", "date").agg(
        F.count(F.lit(1)).alias("offers"),
        F.countDistinct("game_id").alias("games"),
        F.avg(_discount()).alias("avg_discount_pct"),
        F.sum(F.col("original_price") - F.col("sale_price")).try_cast("decimal(22,2)").alias("total_saving"),
    )
    names = store_names_by_day(catalog)
    return agg.join(names, ["date", "store_id"], "left").select(
        "store_id", "date", "store_name", "offers", "games", "avg_discount_pct", "total_saving"
    )


def discount_distribution(offers: DataFrame) -> DataFrame:
    """Per store: offers in each ten-point discount band (0..90) and their share."""
    band = F.least(F.greatest(F.floor(F.col("discount_pct") / 10) * 10, F.lit(0)), F.lit(90)).cast("int")
    counts = offers.where(F.col("discount_pct").isNotNull()).groupBy("store_id", band.alias("band")).agg(
        F.count(F.lit(1)).alias("offers")
    )
    # At most ten rows per store meet in this window.
    total = F.sum("offers").over(Window.partitionBy("store_id"))
    return counts.select("store_id", "band", "offers", (F.col("offers") / total).alias("share"))


def weekly_store_trend(offers: DataFrame) -> DataFrame:
    """Weekly (Monday-based) offers and mean discount per store, with last week's offers."""
    monday = F.date_sub("date", (F.dayofweek("date") + 5) % 7)
    weekly = offers.groupBy("store_id", monday.alias("week_start")).agg(
        F.count(F.lit(1)).alias("offers"), F.avg(_discount()).alias("avg_discount_pct")
    )
    prev = weekly.select(
        "store_id", F.date_add("week_start", 7).alias("week_start"), F.col("offers").alias("prev_offers")
    )
    return weekly.join(prev, ["store_id", "week_start"], "left").select(
        "store_id", "week_start", "offers", "avg_discount_pct",
        F.coalesce("prev_offers", F.lit(0)).cast("bigint").alias("prev_offers"),
    )


def score_band_discounts(offers: DataFrame) -> DataFrame:
    """Offers, distinct games and mean discount per critic-score band of ten points."""
    score = F.col("metacritic_score")
    band = F.when(score.isNull() | (score == 0), F.lit("none")).otherwise(
        (F.floor(score / 10) * 10).cast("string")
    )
    return offers.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.countDistinct("game_id").alias("games"),
        F.avg(_discount()).alias("avg_discount_pct"),
    )


def store_share_of_offers(offers: DataFrame) -> DataFrame:
    """Each store's share of the day's offers, ranked within the day.

    The windows run over the per-(date, store) counts, at most one row per store a day.
    """
    counts = offers.groupBy("date", "store_id").agg(F.count(F.lit(1)).alias("offers"))
    day = Window.partitionBy("date")
    ranked = day.orderBy(F.col("offers").desc(), F.col("store_id").asc_nulls_last())
    return counts.select(
        "date", "store_id", "offers",
        (F.col("offers") / F.sum("offers").over(day)).alias("share"),
        F.row_number().over(ranked).alias("rank"),
    )


OVERLAP_SCHEMA = "store_a string, store_b string, shared bigint, a_cheaper bigint, b_cheaper bigint, equal bigint"
# Cells of the rows x stores x stores comparison evaluated at once inside a task.
_COMPARE_CELLS = 20_000_000


def _pair_counts(batches):
    """Per Arrow batch of game-days, add up store-pair comparisons in dense matrices.

    Each input row is one game-day with the list of (store, price in cents) offering it.
    Pairs are counted inside the task and only the non-zero store-pair totals leave it,
    so no pair rows are ever shuffled.
    """
    for pdf in batches:
        if pdf.empty:
            continue
        long = pdf[["offers"]].explode("offers").dropna()
        if long.empty:
            continue
        gd = long.index.to_numpy()
        store = long["offers"].map(lambda o: o["store_id"]).to_numpy()
        cents = long["offers"].map(lambda o: o["cents"]).to_numpy(dtype="float64")
        names = np.array(sorted(set(store)), dtype=object)
        col = np.searchsorted(names, store)
        row_ids, row = np.unique(gd, return_inverse=True)
        n_rows, n_stores = len(row_ids), len(names)
        prices = np.full((n_rows, n_stores), np.nan)
        prices[row, col] = cents
        present = (~np.isnan(prices)).astype(np.int64)
        shared = present.T @ present
        lower = np.zeros((n_stores, n_stores), dtype=np.int64)
        step = max(1, _COMPARE_CELLS // max(1, n_stores * n_stores))
        for start in range(0, n_rows, step):
            p = prices[start:start + step]
            lower += (p[:, :, None] < p[:, None, :]).sum(axis=0)
        a, b = np.triu_indices(n_stores, k=1)
        keep = shared[a, b] > 0
        a, b = a[keep], b[keep]
        yield pd.DataFrame({
            "store_a": names[a],
            "store_b": names[b],
            "shared": shared[a, b],
            "a_cheaper": lower[a, b],
            "b_cheaper": lower[b, a],
            "equal": shared[a, b] - lower[a, b] - lower[b, a],
        })


def store_overlap(offers: DataFrame) -> DataFrame:
    """Per store pair: game-days both offered, and how often each was the cheaper one.

    A store's price for a game-day is its lowest sale price. Each game-day carries at most
    one entry per store (bounded by the store catalog); pair totals are accumulated in
    dense matrices inside each task and then summed across tasks.
    """
    per_store = offers.where(F.col("game_id").isNotNull() & F.col("store_id").isNotNull()).groupBy(
        "game_id", "date", "store_id"
    ).agg(F.min("sale_price").alias("price"))
    game_days = per_store.groupBy("game_id", "date").agg(
        F.collect_list(
            F.struct("store_id", (F.col("price") * 100).cast("bigint").alias("cents"))
        ).alias("offers")
    ).select("offers")
    partial = game_days.mapInPandas(_pair_counts, OVERLAP_SCHEMA)
    return partial.groupBy("store_a", "store_b").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("shared", "a_cheaper", "b_cheaper", "equal")]
    )


def weekday_discount_profile(offers: DataFrame) -> DataFrame:
    """Per store and ISO weekday (1 = Monday): offers, mean discount and share of deep deals.

    Shows on which weekdays each store discounts most; one map-side-combined aggregate.
    """
    weekday = ((F.dayofweek("date") + 5) % 7 + 1).alias("weekday")
    return offers.groupBy("store_id", weekday).agg(
        F.count(F.lit(1)).alias("offers"),
        F.avg(_discount()).alias("avg_discount_pct"),
        F.avg(F.when(F.col("discount_pct").isNotNull(), (F.col("discount_pct") >= 50).cast("double"))).alias("deep_share"),
    )
