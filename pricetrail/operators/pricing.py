"""Per-game price analytics over the daily offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.schemas import AMOUNT


def _with_game(offers: DataFrame) -> DataFrame:
    return offers.where(F.col("game_id").isNotNull())


def cheapest_offer_per_game_day(offers: DataFrame) -> DataFrame:
    """Per (game_id, date): lowest sale price, store count and the cheapest store and deal.

    Two map-side-combined aggregations: first the cheapest offer per store, then the
    cheapest store per game and day (ties to the smallest store id, then deal id).
    """
    per_store = _with_game(offers).groupBy("game_id", "date", "store_id").agg(
        F.min(F.struct("sale_price", "deal_id")).alias("b")
    )
    best = per_store.groupBy("game_id", "date").agg(
        F.count("store_id").alias("stores"),
        F.min(
            F.struct(
                F.col("b.sale_price").alias("p"),
                F.col("store_id").isNull().alias("no_store"),
                F.col("store_id").alias("s"),
                F.col("b.deal_id").alias("d"),
            )
        ).alias("best"),
    )
    return best.select(
        "game_id", "date",
        F.col("best.p").alias("min_price"),
        "stores",
        F.col("best.s").alias("best_store_id"),
        F.col("best.d").alias("best_deal_id"),
    )


def all_time_low_per_game(offers: DataFrame) -> DataFrame:
    """Per game: lowest sale price, the first day it occurred and the store (smallest id)."""
    low = _with_game(offers).groupBy("game_id").agg(
        F.min(
            F.struct(
                F.col("sale_price").alias("p"),
                F.col("date").alias("d"),
                F.col("store_id").isNull().alias("no_store"),
                F.col("store_id").alias("s"),
            )
        ).alias("low"),
        F.count(F.lit(1)).alias("offers"),
    )
    return low.select(
        "game_id",
        F.col("low.p").alias("low_price"),
        F.col("low.d").alias("first_low_date"),
        F.col("low.s").alias("low_store_id"),
        "offers",
    )


def lowest_reported_price(games: DataFrame) -> DataFrame:
    """Smallest non-null lowest-ever price per (game_id, date) of the game dimension."""
    return (
        games.where(F.col("cheapest_price_ever").isNotNull() & F.col("game_id").isNotNull())
        .groupBy("game_id", "date")
        .agg(F.min("cheapest_price_ever").alias("cheapest_price_ever"))
    )


def new_all_time_lows(cheapest: DataFrame, games: DataFrame) -> DataFrame:
    """Game-days whose cheapest offer is strictly below the game's reported lowest-ever price."""
    return (
        cheapest.join(lowest_reported_price(games), ["game_id", "date"])
        .where(F.col("min_price") < F.col("cheapest_price_ever"))
        .select(
            "game_id", "date", "min_price", "cheapest_price_ever",
            (F.col("cheapest_price_ever") - F.col("min_price")).try_cast(AMOUNT).alias("saving"),
        )
    )


def price_spread_per_game_day(offers: DataFrame) -> DataFrame:
    """Game-days offered by two or more stores, with the gap between cheapest and dearest."""
    agg = _with_game(offers).groupBy("game_id", "date").agg(
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
        F.countDistinct("store_id").alias("stores"),
    )
    return agg.where(F.col("stores") >= 2).select(
        "game_id", "date", "min_price", "max_price",
        (F.col("max_price") - F.col("min_price")).try_cast(AMOUNT).alias("spread"),
        "stores",
    )


def moving_min_price(cheapest: DataFrame, days: int = 7) -> DataFrame:
    """Trailing `days`-calendar-day low of each game's daily minimum price.

    The window holds one row per game and day, so its size is bounded by the calendar.
    """
    w = Window.partitionBy("game_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return cheapest.select(
        "game_id", "date",
        F.min("min_price").over(w).alias("min_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_seen"),
    )


def game_price_summary(offers: DataFrame) -> DataFrame:
    """Per game: price range, mean sale price, days on offer, store and deal counts."""
    return _with_game(offers).groupBy("game_id").agg(
        F.min("sale_price").alias("min_sale_price"),
        F.max("sale_price").alias("max_sale_price"),
        F.avg(F.col("sale_price").cast("double")).alias("avg_sale_price"),
        F.countDistinct("date").alias("days_on_sale"),
        F.countDistinct("store_id").alias("stores"),
        F.countDistinct("deal_id").alias("deals"),
    )


def deal_first_last_seen(offers: DataFrame) -> DataFrame:
    """Per deal: first and last day seen, days seen, price range and the last price."""
    return offers.groupBy("deal_id").agg(
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_seen"),
        F.min("sale_price").alias("min_sale_price"),
        F.max("sale_price").alias("max_sale_price"),
        F.max_by("sale_price", "date").alias("last_price"),
    )


def cheapest_ever_changes(games: DataFrame) -> DataFrame:
    """Lookup days on which a game's reported lowest-ever price changed.

    The window holds one row per game and lookup day (bounded by the calendar).
    """
    per_day = lowest_reported_price(games).withColumnRenamed("cheapest_price_ever", "new_price")
    w = Window.partitionBy("game_id").orderBy("date")
    return (
        per_day.withColumn("old_price", F.lag("new_price").over(w))
        .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
        .select("game_id", "date", "old_price", "new_price")
    )


def price_volatility_per_game(cheapest: DataFrame) -> DataFrame:
    """Per game: captured days, day-over-day changes of its cheapest price, their mean size
    and the largest drop, comparing each captured day with the game's previous one.

    The window holds one row per game and day (bounded by the calendar).
    """
    w = Window.partitionBy("game_id").orderBy("date")
    steps = cheapest.select("game_id", "min_price", F.lag("min_price").over(w).alias("prev"))
    delta = F.col("min_price") - F.col("prev")
    return steps.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(delta != 0, 1)).alias("changes"),
        F.avg(F.abs(delta).cast("double")).alias("avg_abs_change"),
        F.max(-delta).try_cast(AMOUNT).alias("max_drop"),
    )
