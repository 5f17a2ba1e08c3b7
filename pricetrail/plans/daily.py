"""The daily entry point: unpack the day's feed answers, refresh the history, load the warehouse."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.functions.casts import utc_date
from pricetrail.plans import capture, refresh
from pricetrail.plans.load import rows_to_insert
from pricetrail.schemas import WAREHOUSE_KEY
from pricetrail.session import scratch_path
from pricetrail.sources import feed, history_store
from pricetrail.sources.warehouse import Target, loaded_keys_for

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "day date, step string, item string, status string, rows bigint"


def load_clean_rows(spark: SparkSession, incoming: DataFrame, target: Target, quarantine_path: str, keys=WAREHOUSE_KEY):
    """Insert new keys once; rows whose key is NULL or repeated are quarantined, not loaded.

    Returns (inserted, quarantined) row counts. The new rows are gathered by key once and set
    aside before anything is written, so the load inserts exactly the rows that were checked.
    """
    loaded = loaded_keys_for(spark, target, incoming, keys)
    no_key = F.array_contains(F.array(*(F.col(k).isNull() for k in keys)), True)
    bad = no_key | (F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1)
    aside = scratch_path(spark, "rows-to-load")
    rows_to_insert(incoming, loaded, keys).withColumn("bad", bad).write.parquet(aside)
    rows = spark.read.parquet(aside)
    counts = {r["bad"]: r["count"] for r in rows.groupBy("bad").count().collect()}
    if counts.get(True):
        # Still-unloaded keys come back every run; overwriting their days keeps one copy.
        rows.where("bad").drop("bad").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(quarantine_path)
    if counts.get(False):
        target.append(rows.where("NOT bad").drop("bad"))
    return counts.get(False, 0), counts.get(True, 0)


def daily_run_at(spark: SparkSession, day: dt.date, responses: DataFrame, feed_tables: tuple, paths: dict) -> DataFrame:
    """Run one day: capture -> refresh -> load. Returns one summary row per step item.

    `feed_tables` holds the deal, game and store tables already captured; the day's usable
    answers are unpacked into snapshots and added to them. `paths` names the snapshot
    root, the history table, the warehouse target and the load quarantine.
    """
    todays = responses.where(utc_date("requested_at") == F.lit(day))
    status = capture.capture_snapshots_to(todays, paths["snapshots"])
    summary = [(r["day"], "capture", r["entity"], r["status"], r["records"]) for r in status.collect()]
    written = {r[2] for r in summary if r[3] == "written"}
    good = capture.counted_responses(todays).where(F.col("good")).drop("n", "good", "day", "latest_at")
    deals, lookups, stores = feed_tables
    # A day joins the history only once all three entities were captured; an incomplete
    # day is left for a later rerun of that day.
    complete = set(feed.ENTITIES) <= written
    if complete:
        deals = deals.unionByName(feed.deal_feed_rows(good))
        lookups = lookups.unionByName(feed.game_lookup_rows(good))
        stores = stores.unionByName(feed.store_catalog_rows(good))
    summary.append((day, "capture", "day", "complete" if complete else "incomplete", None))

    before = set(history_store.committed_days(spark, paths["history"]))
    refresh.refresh_history_at(spark, paths["history"], deals, lookups, stores)
    if complete and day not in history_store.committed_days(spark, paths["history"]):
        # Later days came first, so the refresh, which only looks past the latest day, left this one out.
        refresh.replay_days_at(spark, paths["history"], deals, lookups, stores, [day])
    added = set(history_store.committed_days(spark, paths["history"])) - before
    new_rows = history_store.read_history(spark, paths["history"], added).count()
    summary.append((day, "refresh", "history", "written" if added else "current", new_rows))

    inserted = quarantined = 0
    to_load = history_store.days_to_load(spark, paths["history"])
    if to_load:
        rows = history_store.read_history(spark, paths["history"], to_load)
        inserted, quarantined = load_clean_rows(spark, rows, paths["target"], paths["quarantine"])
        history_store.record_loaded(spark, paths["history"], to_load)
    summary.append((day, "load", "warehouse", "inserted", inserted))
    summary.append((day, "load", "quarantine", "quarantined", quarantined))
    log.info("daily run %s: %s", day, summary)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
