"""Data-quality reports over the raw captures, the legacy history and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.casts import (
    is_plain_decimal, is_plain_integer, parse_day, to_amount, to_flag, to_score, trimmed, utc_date,
)
from pricetrail.schemas import HISTORY_COLUMNS, WAREHOUSE_KEY


def capture_days(feed: DataFrame) -> DataFrame:
    """Days with a deals snapshot: records (repeats counted) and the latest capture time."""
    return feed.groupBy(F.col("capture_day").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.max("ingested_at").alias("last_ingested_at")
    )


def late_captures(feed: DataFrame) -> DataFrame:
    """Per capture day: records, records ingested after the day ended (UTC), and the delay."""
    delay = F.datediff(utc_date("ingested_at"), F.col("capture_day"))
    return feed.groupBy(F.col("capture_day").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(delay > 0, 1)).alias("late"),
        F.greatest(F.max(delay), F.lit(0)).cast("int").alias("max_delay_days"),
    )


CAST_FIELDS = [
    ("is_on_sale", to_flag),
    ("normal_price", to_amount),
    ("sale_price", to_amount),
    ("deal_rating", to_amount),
    ("metacritic_score", to_score),
    ("steam_rating_percent", to_score),
]


def cast_failures(feed: DataFrame) -> DataFrame:
    """Per day and raw field: values present, and present values that fail their cast.

    Counts are summed per day first (map-side combined), then unpivoted to one row per
    field, so the unpivot runs on one row per day.
    """
    sums = []
    for name, cast in CAST_FIELDS:
        raw = F.col(name)
        sums.append(F.count(raw).alias(f"{name}__present"))
        sums.append(F.count(F.when(raw.isNotNull() & cast(raw).isNull(), 1)).alias(f"{name}__failed"))
    per_day = feed.groupBy(F.col("capture_day").alias("day")).agg(*sums)
    cells = F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(f"{n}__present").alias("present"), F.col(f"{n}__failed").alias("failed"))
        for n, _ in CAST_FIELDS
    ])
    return per_day.select("day", F.inline(cells))


def duplicate_captures(feed: DataFrame) -> DataFrame:
    """(capture_day, deal_id) keys captured more than once: rows, distinct rows, distinct prices."""
    exact = feed.where(F.col("deal_id").isNotNull()).groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = exact.groupBy(F.col("capture_day").alias("day"), "deal_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("sale_price").alias("distinct_sale_prices"),
    )
    return per_key.where(F.col("rows") > 1)


def deal_game_ids(feed: DataFrame) -> DataFrame:
    """Distinct (day, game_id) the day's deals mention, with their record count."""
    return feed.where(F.col("game_id").isNotNull()).groupBy(F.col("capture_day").alias("day"), "game_id").agg(
        F.count(F.lit(1)).alias("deals")
    )


def deals_without_game(feed: DataFrame, lookups: DataFrame) -> DataFrame:
    """(day, game_id) of deal records with no lookup row that same day (NULL ids included)."""
    counts = feed.groupBy(F.col("capture_day").alias("day"), "game_id").agg(F.count(F.lit(1)).alias("deals"))
    looked_up = lookups.select(F.col("capture_day").alias("day"), F.col("info.game_id").alias("game_id")).distinct()
    return counts.join(looked_up, ["day", "game_id"], "left_anti")


def deals_without_store(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """(day, store_id) of deal records whose store is not in that day's store list."""
    counts = feed.groupBy(F.col("capture_day").alias("day"), "store_id").agg(F.count(F.lit(1)).alias("deals"))
    listed = catalog.select(F.col("capture_day").alias("day"), "store_id").distinct()
    return counts.join(listed, ["day", "store_id"], "left_anti")


def repeated_game_lookups(lookups: DataFrame) -> DataFrame:
    """Games listed more than once in one day's lookup, and how many prices they carry."""
    per_key = lookups.groupBy(F.col("capture_day").alias("day"), F.col("info.game_id").alias("game_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("cheapest_price_ever.price").alias("distinct_prices")
    )
    return per_key.where(F.col("rows") > 1)


def normalized_title(c) -> F.Column:
    """Trim, collapse inner white space to one space, lower-case (Unicode aware)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(trimmed(F.regexp_replace(col, r"(?U)\s+", " ")))


def title_variants(feed: DataFrame) -> DataFrame:
    """Games listed under two or more exact titles, with the most used title for display."""
    per_title = feed.where(F.col("game_id").isNotNull() & F.col("title").isNotNull()).groupBy("game_id", "title").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_game = per_title.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.countDistinct(normalized_title("title")).alias("normalized_variants"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("title").alias("t"))).alias("top"),
    )
    return per_game.where(F.col("variants") >= 2).select(
        "game_id", "variants", "normalized_variants", F.col("top.t").alias("display_title")
    )


def history_duplicates(legacy: DataFrame) -> DataFrame:
    """Days of the text history holding repeated rows: rows, distinct rows and the extra copies."""
    exact = legacy.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_day = exact.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_day.withColumn("extra", F.col("rows") - F.col("distinct_rows")).where(F.col("extra") > 0)


def history_vs_warehouse_diff(history: DataFrame, warehouse: DataFrame, keys=WAREHOUSE_KEY) -> DataFrame:
    """Keys held on both sides whose distinct rows differ, naming the differing columns.

    Both sides are grouped once by key. A key's distinct rows per side (one, save for
    repeated loads) are combined before the shuffle and compared in place, NULL equal to NULL.
    """
    columns = [c for c in HISTORY_COLUMNS if c not in keys]
    row = F.struct(*columns)
    both = history.select(*keys, row.alias("row"), F.lit("h").alias("side")).union(warehouse.select(*keys, row, F.lit("w")))
    held = both.dropna(subset=list(keys)).groupBy(*keys).agg(*[
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("row")))).alias(side) for side in "hw"
    ])
    differ = held.where((F.size("h") > 0) & (F.size("w") > 0) & (F.col("h") != F.col("w")))
    values = lambda side, c: F.sort_array(F.array_distinct(F.col(side)[c]))
    return differ.select(
        *keys, F.array_compact(F.array(*[F.when(values("h", c) != values("w", c), F.lit(c)) for c in columns])).alias("differing")
    )


def with_conflict(rows: DataFrame, keys=WAREHOUSE_KEY) -> DataFrame:
    """Rows without exact repeats, with conflict = true where several share a key (NULL equals NULL)."""
    return rows.withColumn("conflict", F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1)


def warehouse_key_repair(warehouse: DataFrame, keys=WAREHOUSE_KEY) -> DataFrame:
    """Warehouse rows with exact repeats reduced to one copy; keys whose copies disagree
    keep all their distinct rows and are flagged conflict = true.

    Rows are gathered by key once, for both steps.
    """
    return with_conflict(warehouse.select(*HISTORY_COLUMNS).repartition(*keys).distinct(), keys)


QUARANTINE_CHECKS = [
    ("null_deal_id", lambda: F.col("deal_id").isNull()),
    ("null_game_id", lambda: F.col("game_id").isNull()),
    ("bad_sale_price", lambda: F.col("sale_price").isNull() | ~is_plain_decimal("sale_price")),
    ("bad_normal_price", lambda: F.col("normal_price").isNull() | ~is_plain_decimal("normal_price")),
    ("bad_score", lambda: _bad_integer("metacritic_score") | _bad_integer("steam_rating_percent")),
    ("bad_release_date", lambda: F.col("release_date").isNull()),
]


def _bad_integer(c: str) -> F.Column:
    t = trimmed(c)
    return F.coalesce((F.length(t) > 0) & ~is_plain_integer(c), F.lit(False))


def with_quarantine_reasons(feed: DataFrame) -> DataFrame:
    """Add `reasons`: the names of the failed checks in check order (empty when clean)."""
    return feed.withColumn(
        "reasons", F.array_compact(F.array(*[F.when(check(), F.lit(name)) for name, check in QUARANTINE_CHECKS]))
    )


def quarantine_bad_deals(feed: DataFrame) -> DataFrame:
    """Deal records failing a check, with the reasons; clean records are absent."""
    return with_quarantine_reasons(feed).where(F.size("reasons") > 0).select(
        "capture_day", "ingested_at", "deal_id", "game_id", "store_id", "reasons"
    )


def capture_gaps(history_days: DataFrame, feed_days: DataFrame) -> DataFrame:
    """Calendar days strictly between the first and last covered day covered by neither input.

    Both inputs hold one `day` column. The calendar is generated from the two bounds, so
    its size is the span in days, not the data volume.
    """
    covered = history_days.unionByName(feed_days).where(F.col("day").isNotNull()).distinct()
    bounds = covered.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    first, last = F.date_add("lo", 1), F.date_sub("hi", 1)
    calendar = bounds.select(
        F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))).alias("day")
    )
    return calendar.join(covered, ["day"], "left_anti")


def history_days(legacy: DataFrame) -> DataFrame:
    return legacy.select(parse_day("date").alias("day"))
