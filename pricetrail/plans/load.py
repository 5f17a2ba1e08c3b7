"""Load the warehouse incrementally, repair its keys, and the other table-rewriting jobs."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators import history, identity, quality
from pricetrail.plans import refresh
from pricetrail.schemas import HISTORY_COLUMNS, WAREHOUSE, WAREHOUSE_KEY
from pricetrail.session import scratch_path
from pricetrail.sources import tables
from pricetrail.sources.warehouse import Target, loaded_keys_for

log = logging.getLogger(__name__)


class KeyViolationError(RuntimeError):
    """Rows to insert carry a NULL or repeated warehouse key."""


def rows_to_insert(incoming: DataFrame, loaded: DataFrame, keys=WAREHOUSE_KEY) -> DataFrame:
    """Typed history rows whose key is not loaded, conformed to the warehouse types.

    Keys compare as exact text and dates; loaded rows are never updated.
    """
    return history.conform_to_warehouse(history.unloaded_rows(incoming, loaded, keys))


def check_keys(rows: DataFrame, keys=WAREHOUSE_KEY) -> None:
    """Raise when any row has a NULL key part or a key occurs twice among the rows."""
    bad = history.key_violations(rows, keys).limit(20).collect()
    if bad:
        sample = [(r["deal_id"], r["date"], r["reason"], r["rows"]) for r in bad]
        raise KeyViolationError(f"rows to insert break the warehouse key, nothing written: {sample}")


def load_incremental_to(spark: SparkSession, incoming: DataFrame, target: Target, keys=WAREHOUSE_KEY):
    """Append to the warehouse only the rows whose key it does not hold yet.

    Loaded keys are read for the incoming day range only (`existing_keys` counts those).
    The rows are checked before anything is written and checkpointed, so the append
    writes exactly the rows that were checked (a later read of the target would
    otherwise see them as loaded). A second run inserts nothing. Returns the inserted
    rows and a report of existing keys and inserted rows.
    """
    loaded = loaded_keys_for(spark, target, incoming, keys)
    rows = rows_to_insert(incoming, loaded, keys).checkpoint(eager=True)
    check_keys(rows, keys)
    report = {"existing_keys": loaded.distinct().count(), "inserted_rows": rows.count()}
    if report["inserted_rows"]:
        target.append(rows)
    log.info("warehouse load: %s", report)
    return rows, report


def load_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Load the stored history into a copy of the warehouse table; returns the rows it inserted."""
    target = Target(path=scratch_path(spark, "warehouse"))
    tables.warehouse_prices(spark, root).write.parquet(target.path)
    typed = history.import_legacy_history(tables.price_history(spark, root))
    return load_incremental_to(spark, typed, target)[0]


def _swap_in(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Replace the table at `path` with `rows`, which may be read from `path` itself.

    The rows are written whole beside the table, then the two folders change names, so no
    reader ever meets a half-written table. The old table stays beside the new one.
    """
    run = uuid.uuid4().hex[:12]
    table, new, old = path.rstrip("/"), f"{path.rstrip('/')}.new-{run}", f"{path.rstrip('/')}.replaced-{run}"
    rows.write.parquet(new)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = at(table).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(at(table), at(old)):
        raise OSError(f"{table} could not be set aside; the new rows are in {new}")
    if not files.rename(at(new), at(table)):
        files.rename(at(old), at(table))
        raise OSError(f"{new} could not take the place of {table}, which is unchanged")
    log.info("%s replaced; its earlier rows are in %s", table, old)


def repair_warehouse_at(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the warehouse with exact repeats removed; return the conflicting keys' rows."""
    repaired = quality.warehouse_key_repair(spark.read.schema(WAREHOUSE).parquet(path))
    _swap_in(spark, repaired.select(*HISTORY_COLUMNS), path)
    return quality.warehouse_key_repair(spark.read.schema(WAREHOUSE).parquet(path)).where(F.col("conflict"))


def reload_days_to(spark: SparkSession, incoming: DataFrame, target: Target, days: list, refused_path: str) -> DataFrame:
    """Replace `days` in the warehouse by what the history holds for them; returns the refused rows.

    Exact repeats are loaded once. Rows without a deal id, and all rows of a key that still
    has several, are refused: they go to a folder of this run in `refused_path`. The days
    change all at once at the end, so a reload that stops early leaves their old rows. A
    chosen day without rows ends empty. Only the chosen days are read or written.
    """
    marked = quality.warehouse_key_repair(history.conform_to_warehouse(incoming.where(F.col("date").isin(days)))).checkpoint()
    refused, path = F.col("deal_id").isNull() | F.col("conflict"), f"{refused_path.rstrip('/')}/run={uuid.uuid4().hex}"
    marked.where(refused).select(*HISTORY_COLUMNS).write.parquet(path)
    target.replace_days(marked.where(~refused).select(*HISTORY_COLUMNS), days)
    return spark.read.schema(WAREHOUSE).parquet(path)


# Backfilled days and the loaded days just before them.
RELOADED_DAYS = [dt.date(2024, 2, day) for day in range(10, 20)]


def reload_warehouse_days(spark: SparkSession, root: str) -> DataFrame:
    """Replay the backfilled days of the history, then reload days of the warehouse from it; returns the warehouse."""
    target = Target(day_store=scratch_path(spark, "warehouse-days"))
    target.append(tables.warehouse_prices(spark, root))
    reload_days_to(spark, refresh.replay_days(spark, root), target, RELOADED_DAYS, scratch_path(spark, "refused-rows"))
    return target.read(spark)


def split_bad_deals_to(feed: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean deal records unchanged and failing ones (with reasons) apart."""
    tagged = quality.with_quarantine_reasons(feed)
    tagged.where(F.size("reasons") == 0).select(*feed.columns).write.mode("overwrite").parquet(clean_path)
    tagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    return feed.sparkSession.read.parquet(quarantine_path)


def dedupe_history_to(legacy: DataFrame, path: str) -> DataFrame:
    """Write the text history with one copy of each repeated row; return the removed extras."""
    legacy.distinct().write.mode("overwrite").parquet(path)
    return quality.history_duplicates(legacy)


def merge_game_catalog_at(spark: SparkSession, new_lookups: DataFrame, path: str) -> DataFrame:
    """Merge the catalog of captured lookup days into the catalog table at `path`; returns the catalog.

    Changed games are updated and new ones added; a missing table starts empty. Merging
    the same days again changes nothing.
    """
    batch = identity.game_catalog(new_lookups)
    if Target(path=path).exists(spark):
        _swap_in(spark, identity.merge_catalog(spark.read.parquet(path), batch), path)
    else:
        batch.write.parquet(path)
    return identity.with_days_counted(spark.read.parquet(path))


def load_csv_exports(spark: SparkSession, prefix: str, target: Target, legacy_escapes: bool = False):
    """Load history CSV exports found under `prefix` into the warehouse.

    Every *.csv below the prefix is read with the text schema (headers checked), a key
    found in several files is taken from the earliest file only, rows are typed, and the
    warehouse load then inserts only keys it does not hold. Returns (inserted rows, report
    with (already loaded, to insert) per file, counted before the load).
    """
    from pricetrail.operators.history import first_file_wins
    from pricetrail.schemas import LEGACY_HISTORY
    from pricetrail.sources.history_store import read_csv_tree

    raw = read_csv_tree(spark, prefix, LEGACY_HISTORY, legacy_escapes)
    typed = history.import_legacy_history(raw, extra=("source_file",))
    kept = first_file_wins(typed, WAREHOUSE_KEY, "source_file")
    counts = history.load_counts(kept, loaded_keys_for(spark, target, kept), WAREHOUSE_KEY, by="source_file")
    per_file = {r["source_file"]: (r["already_loaded"], r["to_insert"]) for r in counts.collect()}
    rows, report = load_incremental_to(spark, kept.drop("source_file"), target)
    report["per_file"] = per_file
    return rows, report
