"""Ranked selections: the feed's first page per day and repeatable lookup batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.operators.offers import first_capture_wins
from pricetrail.operators.snapshot import deal_facts

PAGE_SIZE = 60
BATCH_SIZE = 25


def top_deals_per_day(feed: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Each day's first k on-sale deals by deal rating (descending), then deal id.

    Input is the first capture of each deal and day with exact repeats removed. Spark
    plans the row_number <= k filter as a group limit applied before the shuffle, so a
    day's records never meet in one task, only its k best from each task.
    """
    first = first_capture_wins(feed).distinct()
    facts = deal_facts(first).where(F.col("is_on_sale"))
    w = Window.partitionBy("date").orderBy(
        F.col("deal_score").desc_nulls_last(), F.col("deal_id").asc_nulls_last(),
        F.col("sale_price").asc_nulls_last(), F.col("store_id").asc_nulls_last(),
        F.col("game_title").asc_nulls_last(),
    )
    ranked = facts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("date", "rank", "deal_id", "game_title", "store_id", "sale_price", "deal_score")


def positions(df: DataFrame, group: str, order: str) -> DataFrame:
    """Add `pos`, the 0-based position of each row within its group in `order` order.

    A distributed sort assigns rows to ordered partitions; each row's position is its
    index inside the partition plus the rows of the same group in earlier partitions.
    Only one small row per (partition, group) is aggregated, so no group is ever
    gathered into a single task. The sorted rows are checkpointed so that the indices
    stay fixed if a task is recomputed.
    """
    tagged = (
        df.repartitionByRange(group, order)
        .sortWithinPartitions(group, order)
        .select("*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
        .checkpoint(eager=True)
        .withColumn("_i", F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33))
    )
    blocks = tagged.groupBy("_p", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_i").alias("_first"))
    before = Window.partitionBy(group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_p", group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    joined = tagged.join(blocks, ["_p", group])
    return joined.select(*df.columns, (F.col("_before") + F.col("_i") - F.col("_first")).alias("pos"))


def game_id_batches(feed: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Each day's distinct game ids, sorted as text, cut into batches of at most `size`."""
    ids = feed.where(F.col("game_id").isNotNull()).select(F.col("capture_day").alias("day"), "game_id").distinct()
    placed = positions(ids, "day", "game_id").withColumn("batch", F.floor(F.col("pos") / size).cast("int"))
    batches = placed.groupBy("day", "batch").agg(F.sort_array(F.collect_list("game_id")).alias("ids"))
    return batches.select(
        "day", "batch", "ids", F.array_join("ids", ",").alias("ids_param"), F.size("ids").cast("int").alias("size")
    )
