"""How long sales last and which stores to watch, against plain counting."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from pricetrail.operators.intervals import sale_streaks
from pricetrail.operators.sales import discount_vs_prior_low, sale_survival, stores_to_watch
from pricetrail.plans import analytics

FIRST = date(2024, 1, 1)


def survival_by_counting(offers):
    days = {o["date"] for o in offers}
    by_deal = defaultdict(dict)
    for o in offers:
        by_deal[o["deal_id"]][o["date"]] = o["store_id"]
    lasted, ended = defaultdict(list), defaultdict(list)
    for seen in by_deal.values():
        for start in seen:
            if start - timedelta(1) in seen or start - timedelta(1) not in days:
                continue
            n = 1
            while start + timedelta(n) in seen:
                n += 1
            lasted[seen[start]].append(n)
            if start + timedelta(n) in days:
                ended[seen[start]].append(n)
    out = {}
    for store, lengths in lasted.items():
        share = 1.0
        for n in range(1, max(lengths) + 1):
            at_risk = sum(x >= n for x in lengths)
            share *= 1 - ended[store].count(n) / at_risk
            out[store, n] = (at_risk, ended[store].count(n), pytest.approx(share))
    return out


def order_by_counting(offers):
    best, winners = {}, defaultdict(set)
    known = [o for o in offers if o["game_id"] is not None and o["store_id"] is not None]
    for o in known:
        pair = o["game_id"], o["date"]
        best[pair] = min(best.get(pair, o["sale_price"]), o["sale_price"])
    for o in known:
        if o["sale_price"] == best[o["game_id"], o["date"]]:
            winners[o["game_id"], o["date"]].add(o["store_id"])
    out, left = [], list(winners.values())
    while left:
        wins = Counter(s for stores in left for s in stores)
        store = min(wins, key=lambda s: (-wins[s], s))
        left = [stores for stores in left if store not in stores]
        out.append((store, len(out) + 1, wins[store], pytest.approx(1 - len(left) / len(winners))))
    return out


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_stores_equal_plain_counting(spark, request, data):
    root = request.getfixturevalue(data)
    offers = analytics.daily_offers(spark, root).collect()
    got = analytics.sale_survival(spark, root).collect()
    assert {(r["store_id"], r["days"]): (r["at_risk"], r["ended"], r["survival"]) for r in got} == survival_by_counting(offers)
    assert [tuple(r) for r in analytics.stores_to_watch(spark, root).orderBy("position").collect()] == order_by_counting(offers)


def test_a_gap_in_the_captures_hides_beginnings_and_ends(spark):
    """Made-up offers; no deal at all was captured on the fifth day."""
    runs = {"a": range(1, 4), "b": range(2, 3), "c": (3, 5), "d": (6,), "e": range(0, 8)}
    rows = [(deal, FIRST + timedelta(d), None if deal == "b" else "1", 1) for deal, days in runs.items() for d in days if d != 4]
    offers = spark.createDataFrame(rows, "deal_id string, date date, store_id string, sale_price int")
    got = {tuple(r) for r in sale_survival(offers, sale_streaks(offers)).collect()}
    # a is cut off after 3 days and c after 1; d ends after its day; b has no store.
    assert got == {("1", 1, 3, 1, 1 - 1 / 3), ("1", 2, 1, 0, 1 - 1 / 3), ("1", 3, 1, 0, 1 - 1 / 3), (None, 1, 1, 1, 0.0)}


def test_real_savings_of_made_up_sales(spark):
    day = lambda n: FIRST + timedelta(n)
    rows = [("old", day(0), 20, 20), ("x", day(10), 20, 8), ("x", day(40), 20, 10), ("x", day(41), 20, 5), ("x", day(71), 20, 10), ("x", day(71), 30, 12), ("x", day(110), 20, 10), ("free", day(50), 0, 0)]
    offers = spark.createDataFrame(rows, "deal_id string, date date, o int, s int").select(
        "deal_id", "date", *(F.col(a).cast("decimal(12,2)").alias(b) for a, b in (("o", "original_price"), ("s", "sale_price")))
    )
    got = {r["date"]: (r["claimed_pct"], r["real_pct"]) for r in discount_vs_prior_low(offers).collect()}
    assert got == {day(40): (50.0, -25.0), day(71): (pytest.approx(200 / 3), -100.0), day(110): (50.0, 50.0)}


def test_no_offers(spark):
    none = spark.createDataFrame([], "deal_id string, game_id string, store_id string, date date, original_price decimal(12,2), sale_price decimal(12,2)")
    assert stores_to_watch(none).collect() == discount_vs_prior_low(none).collect() == sale_survival(none, sale_streaks(none)).collect() == []
