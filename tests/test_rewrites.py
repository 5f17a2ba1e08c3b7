"""Reloading days of the warehouse and repairing the history, and what a run that stops leaves behind."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricetrail.operators.quality import warehouse_key_repair
from pricetrail.plans import load, load_sql
from pricetrail.schemas import HISTORY, WAREHOUSE
from pricetrail.sources import history_store
from pricetrail.sources.warehouse import Target
from tests.oracle import assert_same, connect

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_reloaded_warehouse_matches_expected_sql(spark, request, data):
    root = request.getfixturevalue(data)
    assert_same(load.reload_warehouse_days(spark, root), connect(root), load_sql.RELOAD_WAREHOUSE_DAYS_SQL)


def made_up(spark, rows, schema):
    """Rows of (deal_id, date, sale_price), all other columns NULL."""
    frame = spark.createDataFrame([(d, day, float(p)) for d, day, p in rows], "deal_id string, date date, sale_price double")
    return frame.select(*((F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields))


def prices(rows):
    return sorted(((r["deal_id"] or "", r["date"], int(r["sale_price"])) for r in rows.collect()), key=str)


def test_reload_refuses_unclear_rows_and_keeps_old_days_when_it_stops(spark, workdir, monkeypatch):
    target, refused = Target(day_store=os.path.join(workdir, "days")), os.path.join(workdir, "refused")
    assert not target.exists(spark)
    target.append(made_up(spark, [("a", DAYS[0], 1), ("a", DAYS[0], 1), ("a", DAYS[1], 1), ("b", DAYS[2], 1)], WAREHOUSE))
    new = made_up(spark, [("a", DAYS[0], 9), ("a", DAYS[1], 2), ("a", DAYS[1], 2), ("c", DAYS[1], 3), ("c", DAYS[1], 4), (None, DAYS[1], 5)], HISTORY)
    old = prices(target.read(spark))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(history_store, "publish", stop)
        with pytest.raises(OSError):
            load.reload_days_to(spark, new, target, DAYS[1:], refused)
    assert prices(target.read(spark)) == old
    for _ in range(2):
        assert prices(load.reload_days_to(spark, new, target, DAYS[1:], refused)) == [("", DAYS[1], 5), ("c", DAYS[1], 3), ("c", DAYS[1], 4)]
        assert prices(target.read(spark)) == [("a", DAYS[0], 1), ("a", DAYS[0], 1), ("a", DAYS[1], 2)]
    with pytest.raises(ValueError):
        Target(path=workdir).replace_days(new, DAYS)


def test_incremental_load_into_a_day_store(spark, workdir):
    target, rows = Target(day_store=workdir), made_up(spark, [("a", DAYS[0], 1), ("b", DAYS[1], 2)], HISTORY)
    assert [load.load_incremental_to(spark, rows, target)[1]["inserted_rows"] for _ in range(2)] == [2, 0]
    assert target.read(spark).schema.simpleString() == WAREHOUSE.simpleString()
    assert prices(target.read(spark)) == prices(rows)


def shuffles(rows):
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_keys_are_repaired_with_one_shuffle(spark, workdir):
    rows = made_up(spark, [("a", DAYS[0], 1), ("a", DAYS[0], 1), ("b", DAYS[0], 1), ("b", DAYS[0], 2), (None, DAYS[0], 1)], WAREHOUSE)
    repaired = warehouse_key_repair(rows)
    assert shuffles(repaired) == 1
    assert sorted((r["deal_id"] or "", int(r["sale_price"]), r["conflict"]) for r in repaired.collect()) == [("", 1, False), ("a", 1, False), ("b", 1, True), ("b", 2, True)]
