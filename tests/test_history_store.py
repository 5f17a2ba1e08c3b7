"""Versions of the stored history: what readers see during and after writes, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricetrail.schemas import HISTORY
from pricetrail.sources import history_store as store
from tests.oracle import rows_of_spark

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3)]


def rows(spark, days, price, copies=2):
    made = [(d, f"deal{i}") for d in days for i in range(copies)]
    typed = spark.createDataFrame(made, "date date, deal_id string").withColumn("sale_price", F.lit(price))
    return typed.select(*[(F.col(f.name) if f.name in typed.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in HISTORY.fields])


def prices(df):
    return sorted((str(r["date"]), str(r["sale_price"])) for r in df.select("date", "sale_price").distinct().collect())


def test_a_stopped_rewrite_leaves_the_old_rows(spark, workdir):
    assert store.read_history(spark, workdir).count() == 0 and store.latest_version(spark, workdir) == 0
    store.write_days(rows(spark, [*DAYS, None], "1.00"), workdir, [*DAYS, None])
    before = rows_of_spark(store.read_history(spark, workdir))
    store.stage_rows(rows(spark, DAYS, "9.00", copies=1), workdir)
    assert rows_of_spark(store.read_history(spark, workdir)) == before and len(before) == 8
    assert len(store.unfinished_runs(spark, workdir)) == 1


def test_versions_stay_readable_and_can_be_restored(spark, workdir):
    store.write_days(rows(spark, DAYS, "1.00"), workdir, DAYS)
    store.write_days(rows(spark, DAYS[1:2], "2.00"), workdir, DAYS[1:])
    store.append_rows(rows(spark, DAYS[:2], "3.00"), workdir, "batch 0")
    one = [(str(d), "1.00") for d in DAYS]
    two = [("2024-03-01", "1.00"), ("2024-03-02", "2.00")]
    three = [("2024-03-01", "1.00"), ("2024-03-01", "3.00"), ("2024-03-02", "2.00"), ("2024-03-02", "3.00")]
    assert prices(store.read_history(spark, workdir)) == three
    assert store.restore_version(spark, workdir, 1) == 4 and store.restore_version(spark, workdir, 3) == 5
    assert [prices(store.read_history(spark, workdir, version=v)) for v in (1, 2, 3, 4, 5)] == [one, two, three, one, three]
    assert store.read_history(spark, workdir).count() == 8
    summary = {(r["version"], str(r["date"])): (r["rows"], r["deals"], str(r["sale_total"])) for r in store.summarize_versions(spark, workdir).collect()}
    assert len(summary) == 3 + 2 + 2 + 3 + 2
    assert summary[5, "2024-03-01"] == (4, 2, "8.00") and summary[4, "2024-03-03"] == (2, 2, "2.00")
    with pytest.raises(ValueError, match="no version 9"):
        store.restore_version(spark, workdir, 9)


def test_a_source_is_appended_once(spark, workdir):
    assert store.append_rows(rows(spark, DAYS, "1.00"), workdir, "batch 0")
    assert not store.append_rows(rows(spark, DAYS, "1.00"), workdir, "batch 0")
    assert store.read_history(spark, workdir).count() == 6


def test_merging_parts_changes_no_version_and_no_noted_load(spark, workdir):
    store.write_days(rows(spark, [*DAYS, None], "1.00"), workdir, [*DAYS, None])
    store.append_rows(rows(spark, [DAYS[0], None], "2.00"), workdir, "batch 0")
    store.append_rows(rows(spark, DAYS[:2], "2.00"), workdir, "batch 1")
    store.record_loaded(spark, workdir, DAYS[:1])
    before = [rows_of_spark(store.read_history(spark, workdir, version=v)) for v in (1, 2, 3)]
    assert store.merge_parts(spark, workdir, most=2) == {DAYS[0]: 3}
    assert store.merge_parts(spark, workdir) == {DAYS[1]: 2, None: 2}
    assert store.merge_parts(spark, workdir) == {} and store.latest_version(spark, workdir) == 5
    after = [rows_of_spark(store.read_history(spark, workdir, version=v)) for v in (1, 2, 3, 4, 5)]
    assert after == [*before, before[2], before[2]] and len(before[2]) == 16
    assert {len(parts) for parts in store.day_folders(spark, workdir).values()} == {1}
    assert set(store.days_to_load(spark, workdir)) == {*DAYS[1:], None}
    assert not store.append_rows(rows(spark, DAYS[:2], "2.00"), workdir, "batch 1")


def test_a_merge_that_loses_rows_is_not_published(spark, workdir, monkeypatch):
    assert store.merge_parts(spark, workdir) == {}
    store.write_days(rows(spark, DAYS, "1.00"), workdir, DAYS)
    store.append_rows(rows(spark, DAYS, "2.00"), workdir, "batch 0")
    whole = store.stage_rows
    monkeypatch.setattr(store, "stage_rows", lambda df, path: whole(df.where("date <> '2024-03-02' OR sale_price > 1"), path))
    with pytest.raises(RuntimeError, match="number of rows"):
        store.merge_parts(spark, workdir)
    assert store.latest_version(spark, workdir) == 2 and store.read_history(spark, workdir).count() == 12


def test_loaded_days_are_noted_until_they_change(spark, workdir):
    store.write_days(rows(spark, DAYS, "1.00"), workdir, DAYS)
    store.record_loaded(spark, workdir, DAYS[:2])
    assert store.days_to_load(spark, workdir) == DAYS[2:]
    store.append_rows(rows(spark, DAYS[:1], "2.00"), workdir, "more")
    store.clear_days(spark, workdir, DAYS[2:])
    assert store.days_to_load(spark, workdir) == DAYS[:1]


def test_merging_reads_the_load_log_once(spark, workdir, monkeypatch):
    store.write_days(rows(spark, DAYS, "1.00"), workdir, DAYS)
    store.append_rows(rows(spark, DAYS, "2.00"), workdir, "batch 0")
    reads, read = [], store.days_to_load
    monkeypatch.setattr(store, "days_to_load", lambda *args: reads.append(args) or read(*args))
    assert store.merge_parts(spark, workdir) == dict.fromkeys(DAYS, 2) and len(reads) == 1
