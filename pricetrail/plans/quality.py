"""Data-quality and key-check jobs, as (spark, root) functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators import history, quality, ranking
from pricetrail.operators.enrich import price_facts
from pricetrail.plans import load, refresh
from pricetrail.session import scratch_path
from pricetrail.sources import tables


def capture_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.capture_days(tables.deal_feed(spark, root))


def late_captures(spark, root):
    return quality.late_captures(tables.deal_feed(spark, root))


def cast_failures(spark, root):
    return quality.cast_failures(tables.deal_feed(spark, root))


def duplicate_captures(spark, root):
    return quality.duplicate_captures(tables.deal_feed(spark, root))


def deal_game_ids(spark, root):
    return quality.deal_game_ids(tables.deal_feed(spark, root))


def deals_without_game(spark, root):
    return quality.deals_without_game(tables.deal_feed(spark, root), tables.game_lookups(spark, root))


def deals_without_store(spark, root):
    return quality.deals_without_store(tables.deal_feed(spark, root), tables.store_catalog(spark, root))


def repeated_game_lookups(spark, root):
    return quality.repeated_game_lookups(tables.game_lookups(spark, root))


def title_variants(spark, root):
    return quality.title_variants(tables.deal_feed(spark, root))


def history_duplicates(spark, root):
    """Writes the history with one copy of each row; returns the extra copies per day."""
    return load.dedupe_history_to(tables.price_history(spark, root), scratch_path(spark, "history-once"))


def quarantine_bad_deals(spark, root):
    """Writes clean and failing deal records apart; returns the failing ones with their reasons."""
    bad = load.split_bad_deals_to(
        tables.deal_feed(spark, root), scratch_path(spark, "clean-deals"), scratch_path(spark, "quarantined-deals")
    )
    return bad.select("capture_day", "ingested_at", "deal_id", "game_id", "store_id", "reasons")


def capture_gaps(spark, root):
    return quality.capture_gaps(
        quality.history_days(tables.price_history(spark, root)),
        tables.deal_feed(spark, root).select(F.col("capture_day").alias("day")),
    )


def top_deals_per_day(spark, root):
    return ranking.top_deals_per_day(tables.deal_feed(spark, root))


def game_id_batches(spark, root):
    return ranking.game_id_batches(tables.deal_feed(spark, root))


def typed_history(spark, root) -> DataFrame:
    return history.import_legacy_history(tables.price_history(spark, root))


def import_legacy_history(spark, root):
    """Writes the legacy text history, typed and partitioned by date; returns its rows (all are kept)."""
    return refresh.import_legacy_history_to(tables.price_history(spark, root), scratch_path(spark, "history"))


def conform_to_warehouse(spark, root):
    return history.conform_to_warehouse(typed_history(spark, root))


def history_watermark(spark, root):
    return history.history_watermark(tables.price_history(spark, root))


def watermark_value(spark, root):
    """The history watermark as a Python date (a single scalar collected to the driver)."""
    return history_watermark(spark, root).first()["watermark"]


def pending_days(spark, root):
    """Captured days strictly after the history's watermark, with their record counts."""
    wm = watermark_value(spark, root)
    feed = history.after_watermark(tables.deal_feed(spark, root), F.lit(wm), "capture_day")
    return feed.groupBy(F.col("capture_day").alias("day")).agg(F.count(F.lit(1)).alias("records"))


def loaded_keys(spark, root):
    return history.loaded_keys(tables.warehouse_prices(spark, root))


def unloaded_rows(spark, root):
    return history.unloaded_rows(typed_history(spark, root), tables.warehouse_prices(spark, root))


def key_violations(spark, root):
    facts = price_facts(tables.deal_feed(spark, root), tables.game_lookups(spark, root), tables.store_catalog(spark, root))
    return history.key_violations(facts)


def load_counts(spark, root):
    return history.load_counts(typed_history(spark, root), tables.warehouse_prices(spark, root))


def history_vs_warehouse_diff(spark, root):
    return quality.history_vs_warehouse_diff(
        history.conform_to_warehouse(typed_history(spark, root)), tables.warehouse_prices(spark, root)
    )


def warehouse_key_repair(spark, root):
    """Repairs a copy of the warehouse in place; returns its rows, those of conflicting keys marked."""
    path = scratch_path(spark, "warehouse")
    tables.warehouse_prices(spark, root).write.parquet(path)
    load.repair_warehouse_at(spark, path)
    return quality.warehouse_key_repair(spark.read.parquet(path))
