"""Warehouse load, key repair and the other table-rewriting jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricetrail.operators.history import import_legacy_history
from pricetrail.plans import load, load_sql
from pricetrail.schemas import HISTORY, WAREHOUSE
from pricetrail.sources import tables
from pricetrail.sources.warehouse import Target
from tests.oracle import assert_same, connect, rows_of_spark


@pytest.mark.parametrize("data", ["sf001", "sf0001"])
def test_rows_to_load_match_expected_sql(spark, request, data):
    root = request.getfixturevalue(data)
    assert_same(load.load_incremental(spark, root), connect(root), load_sql.LOAD_INCREMENTAL_SQL)


def _seeded_target(spark, root, workdir):
    path = os.path.join(workdir, "warehouse")
    tables.warehouse_prices(spark, root).write.parquet(path)
    return Target(path=path)


def test_second_load_inserts_nothing(spark, sf001, workdir):
    target = _seeded_target(spark, sf001, workdir)
    typed = import_legacy_history(tables.price_history(spark, sf001))
    rows, report = load.load_incremental_to(spark, typed, target)
    assert report["inserted_rows"] == rows.count() > 0
    total = spark.read.parquet(target.path).count()
    _, again = load.load_incremental_to(spark, typed, target)
    assert again["inserted_rows"] == 0
    assert spark.read.parquet(target.path).count() == total


def test_missing_target_loads_everything(spark, sf0001, workdir):
    typed = import_legacy_history(tables.price_history(spark, sf0001)).dropDuplicates(["deal_id", "date"])
    target = Target(path=os.path.join(workdir, "absent"))
    _, report = load.load_incremental_to(spark, typed, target)
    assert report["existing_keys"] == 0 and report["inserted_rows"] == typed.count()


def test_unreadable_target_raises(spark, sf0001, workdir):
    bad = os.path.join(workdir, "broken")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.parquet"), "w") as f:
        f.write("not parquet")  # a made-up corrupt file
    typed = import_legacy_history(tables.price_history(spark, sf0001))
    with pytest.raises(Exception):
        load.load_incremental_to(spark, typed, Target(path=bad))


def test_repeated_or_null_keys_fail_before_writing(spark, sf0001, workdir):
    typed = import_legacy_history(tables.price_history(spark, sf0001))
    target = Target(path=os.path.join(workdir, "wh"))
    with_null = typed.limit(3).unionByName(typed.limit(1).withColumn("deal_id", F.lit(None).cast("string")))
    with pytest.raises(load.KeyViolationError):
        load.load_incremental_to(spark, with_null, target)
    repeated = typed.limit(2).unionByName(typed.limit(1))
    with pytest.raises(load.KeyViolationError):
        load.load_incremental_to(spark, repeated, target)
    assert not os.path.exists(target.path)


def test_loaded_row_is_never_updated(spark, workdir):
    day = dt.date(2024, 3, 1)
    loaded = spark.createDataFrame([("1", "g", "k1", "T", True, None, None, None, None, None, 9, None, None, None, None, "S", day)], WAREHOUSE)
    target = Target(path=os.path.join(workdir, "wh"))
    loaded.write.parquet(target.path)
    import decimal
    incoming = spark.createDataFrame([
        ("1", "g", "k1", "T", True, None, decimal.Decimal("1.00"), None, None, None, decimal.Decimal("8.50"), None, None, None, None, "S", day),
        ("1", "g", "K1", "T", True, None, None, None, None, None, decimal.Decimal("8.50"), None, None, None, None, "S", day),
    ], HISTORY)
    rows, _ = load.load_incremental_to(spark, incoming, target)
    got = {(r["deal_id"], r["deal_score"], r["sale_price"]) for r in spark.read.parquet(target.path).collect()}
    assert got == {("k1", 9, None), ("K1", 9, None)}


def test_repair_rewrites_in_place(spark, sf001, workdir):
    target = _seeded_target(spark, sf001, workdir)
    expected = rows_of_spark(spark.read.parquet(target.path).distinct())
    conflicts = load.repair_warehouse_at(spark, target.path)
    after = spark.read.parquet(target.path)
    assert rows_of_spark(after) == expected
    assert conflicts.count() == (after.groupBy("deal_id", "date").count().where("count > 1").agg(F.sum("count")).first()[0] or 0)
    assert not [p for p in os.listdir(workdir) if "staging" in p]


def test_quarantine_splits_records(spark, odd, workdir):
    feed = tables.deal_feed(spark, odd)
    bad = load.split_bad_deals_to(feed, os.path.join(workdir, "clean"), os.path.join(workdir, "bad"))
    clean = spark.read.parquet(os.path.join(workdir, "clean"))
    assert clean.count() + bad.count() == feed.count()
    assert clean.columns == feed.columns
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_dedupe_history_keeps_one_copy(spark, sf001, workdir):
    legacy = tables.price_history(spark, sf001)
    extras = load.dedupe_history_to(legacy, os.path.join(workdir, "hist"))
    written = spark.read.parquet(os.path.join(workdir, "hist"))
    assert written.count() == legacy.count() - extras.agg(F.sum("extra")).first()[0]
    assert rows_of_spark(written) == rows_of_spark(legacy.distinct())


def test_load_from_csv_exports_first_file_wins(spark, sf0001, workdir):
    from pricetrail.sources.history_store import export_csv

    typed = import_legacy_history(tables.price_history(spark, sf0001)).dropDuplicates(["deal_id", "date"])
    text = typed.select(*[F.col(c).cast("string").alias(c) for c in typed.columns])
    export_csv(text, os.path.join(workdir, "exports", "2024-02-01"), single_file=True)
    # The second export repeats some keys with another price; the first file wins.
    changed = text.limit(5).withColumn("sale_price", F.lit("0.01"))
    export_csv(changed, os.path.join(workdir, "exports", "2024-02-02"), single_file=True)
    target = Target(path=os.path.join(workdir, "wh"))
    rows, report = load.load_csv_exports(spark, os.path.join(workdir, "exports"), target)
    assert report["inserted_rows"] == typed.count()
    assert sum(new for _, new in report["per_file"].values()) == typed.count()
    assert spark.read.parquet(target.path).where(F.col("sale_price") == 0.01).count() == 0
    _, again = load.load_csv_exports(spark, os.path.join(workdir, "exports"), target)
    assert again["inserted_rows"] == 0
    assert all(new == 0 for _, new in again["per_file"].values())
