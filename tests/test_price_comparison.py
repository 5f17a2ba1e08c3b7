"""Store price levels, waiting for a better price and forecast depths against brute force."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.operators import depth_forecast
from pricetrail.operators.price_levels import store_price_level
from pricetrail.operators.waiting import next_better_price
from pricetrail.plans import analytics


def levels_by_dummies(offers):
    """Least squares with one column a game-day and one a store, over all rows at once."""
    rows = [o for o in offers if o["game_id"] is not None and o["store_id"] is not None and o["sale_price"] > 0]
    cells = {c: i for i, c in enumerate(sorted({(o["game_id"], o["date"]) for o in rows}))}
    stores = {s: i for i, s in enumerate(sorted({o["store_id"] for o in rows}))}
    design = np.zeros((len(rows), len(cells) + len(stores)))
    for i, o in enumerate(rows):
        design[i, cells[o["game_id"], o["date"]]] = design[i, len(cells) + stores[o["store_id"]]] = 1
    found = np.linalg.lstsq(design, np.log([float(o["sale_price"]) for o in rows]), rcond=None)[0][len(cells):]
    group = {s: s for s in stores}
    while True:
        by_cell = defaultdict(list)
        for o in rows:
            by_cell[o["game_id"], o["date"]].append(group[o["store_id"]])
        new = {s: min([group[s], *(min(by_cell[o["game_id"], o["date"]]) for o in rows if o["store_id"] == s)]) for s in stores}
        if new == group:
            break
        group = new
    levels = {}
    for s in stores:
        members = [found[stores[o["store_id"]]] for o in rows if group[o["store_id"]] == group[s]]
        levels[s] = (100 * math.exp(found[stores[s]] - sum(members) / len(members)), sum(o["store_id"] == s for o in rows), group[s])
    return levels


@pytest.fixture(scope="module")
def offers(spark):
    """Made-up offers of two groups of stores and a store on its own, with repeated and unusable rows."""
    rng = np.random.default_rng(4)
    rows = []
    for game in range(30):
        for day in range(1, 4):
            for store in rng.choice(4, rng.integers(1, 4), replace=False) + (10 if game % 3 == 0 else 1):
                rows.append((str(game), dt.date(2024, 1, day), str(store), str(round(float(rng.uniform(1, 60)), 2))))
    rows += [rows[0], rows[0], ("99", dt.date(2024, 1, 1), "7é", "5.00"), (None, dt.date(2024, 1, 1), "1", "5"), ("1", dt.date(2024, 1, 1), None, "5"), ("1", dt.date(2024, 1, 1), "2", "0")]
    return spark.createDataFrame(rows, "game_id string, date date, store_id string, price string").withColumn("sale_price", F.col("price").cast("decimal(12,2)")).repartition(3)


def test_store_levels_equal_least_squares_over_all_rows(offers):
    expected = levels_by_dummies(offers.collect())
    got = {r["store_id"]: (r["level"], r["offers"], r["group_id"]) for r in store_price_level(offers).collect()}
    assert got.keys() == expected.keys() and len({g for *_, g in got.values()}) == 3
    for store, (level, count, group) in expected.items():
        assert got[store] == (pytest.approx(level, rel=1e-9), count, group)
    assert got["7é"][0] == 100


def test_scaling_one_game_day_changes_no_level(offers):
    one_day = (F.col("game_id") == "4") & (F.col("date") == "2024-01-02")
    scaled = offers.withColumn("sale_price", F.when(one_day, F.col("sale_price") * 10).otherwise(F.col("sale_price")))
    levels = lambda df: {r["store_id"]: pytest.approx(r["level"], rel=1e-9) for r in store_price_level(df).collect()}
    assert levels(scaled) == levels(offers)
    assert store_price_level(offers.limit(0)).collect() == []


def test_next_better_price_equals_looking_ahead(spark, sf0001):
    cheapest = analytics.cheapest_offer_per_game_day(spark, sf0001).select("game_id", "date", "min_price")
    made_up = spark.createDataFrame([("x", dt.date(2024, 1, 1) + dt.timedelta(i * i), p) for i, p in enumerate([5, 5, 7, 4, 9, 4, 3])], "game_id string, date date, min_price int")
    rows = cheapest.union(made_up.withColumn("min_price", F.col("min_price").cast("decimal(12,2)")))
    by_game = defaultdict(list)
    for r in rows.collect():
        by_game[r["game_id"]].append((r["date"], r["min_price"]))
    expected = set()
    for game, days in by_game.items():
        for day, price in days:
            later = min(((d, p) for d, p in days if d > day and p < price), default=(None, None))
            expected.add((game, day, price, *later, later[0] and (later[0] - day).days, later[0] and price - later[1]))
    got = next_better_price(rows)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)


def test_forecast_depth_beats_the_spread_of_held_out_weeks(spark, sf001):
    rows = analytics.forecast_depth(spark, sf001).collect()
    held_out = [(r["expected_depth"], r["actual_depth"]) for r in rows if r["actual_depth"] is not None]
    expected, actual = map(np.array, zip(*held_out))
    assert len({r["week_start"] for r in rows}) == 5 and len(held_out) >= 100
    assert all(0 <= r["expected_depth"] <= 100 for r in rows)
    assert math.sqrt(((expected - actual) ** 2).mean()) <= 0.95 * actual.std()


def test_forecasts_use_only_earlier_offers(spark):
    """Made-up games; the second history differs from the first only in its last nine days."""
    rng = np.random.default_rng(2)
    first = dt.date(2024, 1, 1)
    rows = [(str(g), first + dt.timedelta(d), 10.0, float(rng.uniform(1, 12))) for g in range(8) for d in range(g, 70) if rng.random() < 0.6]
    rows += [("7", first + dt.timedelta(69), 10.0, 5.0), ("new", first + dt.timedelta(65), 10.0, 5.0), (None, first, 10.0, 1.0), ("0", first, 0.0, 1.0)]
    changed = [(g, d, o, s if d < first + dt.timedelta(61) else 1.0) for g, d, o, s in rows]
    schema = "game_id string, date date, original_price double, sale_price double"
    got = [{(r["week_start"], r["game_id"]): r for r in depth_forecast.forecast_depth(spark.createDataFrame(x, schema)).collect()} for x in (rows, changed)]
    starts = sorted({week for week, _ in got[0]})
    assert starts == [first + dt.timedelta(70 - 7 * w) for w in (4, 3, 2, 1, 0)]
    assert {g for week, g in got[0] if week == starts[-1]} == {*map(str, range(8)), "new"}
    assert "new" not in {g for week, g in got[0] if week == starts[-2]}
    for key, row in got[0].items():
        if key[0] <= starts[2]:
            assert row["expected_depth"] == got[1][key]["expected_depth"]
        if key[0] < starts[-1]:
            inside = [100 * (o - s) / o for g, d, o, s in rows if g == key[1] and key[0] <= d < key[0] + dt.timedelta(7) and o > 0]
            assert row["actual_depth"] == pytest.approx(max([0.0, *inside]))
    assert depth_forecast.forecast_depth(spark.createDataFrame([], schema)).collect() == []
