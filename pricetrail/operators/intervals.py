"""Gaps-and-islands over each offer's daily rows, and day-over-day churn.

Every window here is partitioned by deal (or store) over daily rows, so a partition
holds at most one row per calendar day and stays small however large the data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.casts import percent_of
from pricetrail.schemas import AMOUNT


def price_intervals(offers: DataFrame) -> DataFrame:
    """Intervals of unchanged sale price per deal; uncaptured days do not split them."""
    w = Window.partitionBy("deal_id").orderBy("date")
    starts = offers.withColumn(
        "starts", F.when(F.lag("sale_price").over(w).eqNullSafe(F.col("sale_price")), 0).otherwise(1)
    ).withColumn("interval", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("deal_id", "interval").agg(
        F.min("date").alias("valid_from"),
        F.max("date").alias("valid_to"),
        F.first("sale_price").alias("sale_price"),
        F.count(F.lit(1)).alias("days"),
    ).select("deal_id", "valid_from", "valid_to", "sale_price", "days")


def sale_streaks(offers: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days per deal; any missing day ends a run."""
    w = Window.partitionBy("deal_id").orderBy("date")
    runs = offers.withColumn("run", F.date_sub("date", F.row_number().over(w)))
    return runs.groupBy("deal_id", "run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("length"),
        F.min("sale_price").alias("min_sale_price"),
    ).select("deal_id", "start_date", "end_date", "length", "min_sale_price")


def price_drops(offers: DataFrame) -> DataFrame:
    """Rows whose sale price is below the deal's previous captured day, with the drop."""
    w = Window.partitionBy("deal_id").orderBy("date")
    prev = offers.select(
        "deal_id", "date", "sale_price",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("sale_price").over(w).alias("prev_price"),
    ).where(F.col("sale_price") < F.col("prev_price"))
    drop = (F.col("prev_price") - F.col("sale_price")).try_cast(AMOUNT)
    return prev.select(
        "deal_id", "date", "prev_date", "prev_price", "sale_price",
        drop.alias("drop"),
        percent_of(drop, F.col("prev_price"), "decimal(7,2)").alias("drop_pct"),
    )


def capture_day_links(days: DataFrame) -> DataFrame:
    """(date, prev_date, next_date) over a frame of distinct capture days.

    The frame has one row per calendar day with captures, so ordering it in one window
    is cheap; its size is checked before it is broadcast back onto the data.
    """
    w = Window.orderBy("date")
    return days.select(
        "date", F.lag("date").over(w).alias("prev_date"), F.lead("date").over(w).alias("next_date")
    )


def deal_churn(offers: DataFrame) -> DataFrame:
    """Per capture day: offers started, continued and ended against the previous capture day.

    Each (deal, day) is tagged present-today and also projected onto the next capture day
    as present-yesterday; a grouped max then classifies every pair, all with map-side
    combining instead of a join per day.
    """
    keys = offers.select("deal_id", "date").distinct()
    links = capture_day_links(keys.select("date").distinct())
    today = keys.select("deal_id", "date", F.lit(1).alias("now"), F.lit(0).alias("before"))
    carried = keys.join(links.select("date", "next_date"), "date").where(F.col("next_date").isNotNull()).select(
        "deal_id", F.col("next_date").alias("date"), F.lit(0).alias("now"), F.lit(1).alias("before")
    )
    flags = today.unionByName(carried).groupBy("date", "deal_id").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    counts = flags.groupBy("date").agg(
        F.sum(F.when((F.col("now") == 1) & (F.col("before") == 0), 1).otherwise(0)).cast("bigint").alias("started"),
        F.sum(F.when((F.col("now") == 1) & (F.col("before") == 1), 1).otherwise(0)).cast("bigint").alias("continued"),
        F.sum(F.when((F.col("now") == 0) & (F.col("before") == 1), 1).otherwise(0)).cast("bigint").alias("ended"),
    )
    return counts.join(links.select("date", "prev_date"), "date").where(F.col("prev_date").isNotNull()).select(
        "date", "prev_date", "started", "continued", "ended"
    )


def store_name_changes(catalog: DataFrame) -> DataFrame:
    """Validity intervals of each store's name, one per run of listed days with that name.

    Listed days are numbered per store; a name's run is a stretch of consecutive numbers,
    so unlisted days neither end nor split an interval, and a day listing two different
    names continues or starts both.
    """
    pairs = catalog.select("store_id", F.col("capture_day").alias("day"), "store_name").distinct()
    listed = pairs.select("store_id", "day").distinct().withColumn(
        "n", F.row_number().over(Window.partitionBy("store_id").orderBy("day"))
    ).withColumn("last_day", F.max("day").over(Window.partitionBy("store_id")))
    numbered = pairs.join(listed, ["store_id", "day"])
    w = Window.partitionBy("store_id", "store_name").orderBy("n")
    runs = numbered.withColumn("run", F.col("n") - F.row_number().over(w))
    return runs.groupBy("store_id", "store_name", "run").agg(
        F.min("day").alias("valid_from"),
        F.max("day").alias("valid_to"),
        F.max("last_day").alias("last_day"),
    ).select(
        "store_id", "store_name", "valid_from", "valid_to",
        (F.col("valid_to") == F.col("last_day")).alias("is_current"),
    )
