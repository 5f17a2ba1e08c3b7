"""The daily run: days that are completed late, and warehouse loads limited to new days."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from pricetrail.plans import daily
from pricetrail.schemas import DEAL_FEED, FEED_RESPONSES, GAME_LOOKUPS, HISTORY, STORE_CATALOG
from pricetrail.sources import history_store
from pricetrail.sources.warehouse import Target


def _answers(day: int, endpoints) -> list:
    """Made-up answers of one day: one deal, its game and its store."""
    bodies = {
        "deals": [{"dealID": f"d{day}", "gameID": "1", "storeID": "1", "title": "T", "salePrice": "1.00", "normalPrice": "2.00"}],
        "games": [{"info": {"gameID": "1", "title": "T"}, "cheapestPriceEver": {"price": "0.50", "date": 1600000000}, "deals": []}],
        "stores": [{"storeID": "1", "storeName": "S", "isActive": 1}],
    }
    at = dt.datetime(2024, 5, day, 12)
    return [(day * 10 + i, e, "", at, 200, json.dumps(bodies[e])) for i, e in enumerate(endpoints)]


def test_day_completed_after_a_later_day_is_kept_and_loaded(spark, workdir):
    paths = {name: os.path.join(workdir, name) for name in ("snapshots", "history", "quarantine")}
    paths["target"] = Target(path=os.path.join(workdir, "warehouse"))
    none_yet = tuple(spark.createDataFrame([], s) for s in (DEAL_FEED, GAME_LOOKUPS, STORE_CATALOG))

    def run(day, endpoints):
        answers = spark.createDataFrame(_answers(day, endpoints), FEED_RESPONSES)
        rows = daily.daily_run_at(spark, dt.date(2024, 5, day), answers, none_yet, paths).collect()
        return {(r["step"], r["item"]): r["rows"] for r in rows}

    every = ("deals", "games", "stores")
    assert run(1, ("deals", "stores"))[("load", "warehouse")] == 0
    assert run(2, every)[("load", "warehouse")] == 1
    assert run(1, every)[("load", "warehouse")] == 1
    assert run(1, every)[("load", "warehouse")] == 0
    days = {dt.date(2024, 5, 1), dt.date(2024, 5, 2)}
    assert {r["date"] for r in history_store.read_history(spark, paths["history"]).collect()} == days
    assert {r["date"] for r in paths["target"].read(spark).collect()} == days
    assert history_store.days_to_load(spark, paths["history"]) == []


def test_rows_are_checked_once_before_they_are_loaded(spark, workdir, monkeypatch):
    plans, append = [], Target.append

    def noted(target, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        append(target, rows)

    monkeypatch.setattr(Target, "append", noted)
    target, day = Target(path=os.path.join(workdir, "warehouse")), dt.date(2024, 5, 1)
    keys = spark.createDataFrame([("a", day), ("b", day), ("b", day), (None, day)], "deal_id string, date date")
    rows = keys.select(*((F.col(f.name) if f.name in keys.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in HISTORY.fields))
    assert daily.load_clean_rows(spark, rows, target, os.path.join(workdir, "bad")) == (1, 3)
    assert [r["deal_id"] for r in target.read(spark).collect()] == ["a"]
    assert len(plans) == 1 and "Join" not in plans[0] and "Exchange" not in plans[0]
