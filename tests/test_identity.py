"""Game identity jobs against brute force: all-pairs similarity and union-find components."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricetrail.operators import identity
from pricetrail.plans import analytics, identity_sql
from pricetrail.schemas import GAME_LOOKUPS
from pricetrail.sources import tables
from tests.oracle import assert_same, connect, rows_of_spark


def _grams(title):
    t = " ".join(title.casefold().split())
    return {t} if len(t) < 3 else {t[i:i + 3] for i in range(len(t) - 2)}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_similar_titles_against_all_pairs(spark, request, data):
    root = request.getfixturevalue(data)
    titles = {}
    for r in tables.game_lookups(spark, root).select("info.game_id", "info.title").collect():
        if r[0] is not None and r[1] is not None:
            titles[r[0]] = min(titles.get(r[0], r[1]), r[1])
    grams = {g: _grams(t) for g, t in titles.items()}
    ids = sorted(grams)
    exact = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(grams[a] & grams[b]) / len(grams[a] | grams[b])
            exact[(a, b)] = j
    got = {(r["game_a"], r["game_b"]): r["similarity"] for r in analytics.similar_titles(spark, root).collect()}
    for pair, j in exact.items():
        if j >= 0.9:
            assert pair in got
    for pair, s in got.items():
        assert exact[pair] >= 0.7 and abs(s - exact[pair]) < 1e-12


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for n in c}


def _brute_clusters(rows):
    nodes = {r["info"]["game_id"] for r in rows if r["info"] and r["info"]["game_id"] is not None}
    by_key = {}
    for r in rows:
        g = r["info"]["game_id"] if r["info"] else None
        if g is None:
            continue
        app = r["info"]["steam_app_id"]
        if app is not None:
            by_key.setdefault(("app", app.strip()), set()).add(g)
        for d in r["deals"] or []:
            if d["deal_id"] is not None:
                by_key.setdefault(("deal", d["deal_id"]), set()).add(g)
    edges = [(min(gs), g) for gs in by_key.values() for g in gs]
    return _union_find(edges, nodes)


def test_clusters_on_real_lookups(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    lookups = tables.game_lookups(spark, root)
    want = _brute_clusters(lookups.collect())
    got = {r["game_id"]: (r["cluster_id"], r["size"]) for r in identity.game_identity_clusters(lookups).collect()}
    assert got == want and len(got) > 0


def test_clusters_follow_chains_and_hubs(spark):
    day = dt.date(2024, 3, 1)

    def row(g, app=None, deals=()):
        return (day, (g, f"t{g}", app, None), None, [(None, d, None, None, None) for d in deals])

    # A made-up graph: a 6-long chain through alternating deal and platform ids, a hub,
    # a null game id, and a game alone.
    rows = [row("10", deals=["d1"]), row("11", deals=["d1"], app=" 7"), row("12", app="7 ", deals=["d2"]),
            row("13", deals=["d2", "d3"]), row("14", deals=["d3"], app="8"), row("09", app="8"),
            row("20", app="hub")] + [row(f"2{i}", app="hub") for i in range(1, 9)] + [
            row(None, app="hub"), row("30"), row("31", app=None, deals=[None])]
    lookups = spark.createDataFrame(rows, GAME_LOOKUPS)
    want = _brute_clusters(lookups.collect())
    got = {r["game_id"]: (r["cluster_id"], r["size"]) for r in identity.game_identity_clusters(lookups).collect()}
    assert got == want
    assert got["10"] == ("09", 6)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_current_catalog_matches_expected_sql(spark, request, data):
    root = request.getfixturevalue(data)
    assert_same(analytics.current_game_catalog(spark, root), connect(root), identity_sql.CURRENT_GAME_CATALOG_SQL)


def test_merging_day_batches_equals_full_catalog(spark, sf001):
    lookups = tables.game_lookups(spark, sf001)
    days = sorted(r[0] for r in lookups.select("capture_day").distinct().collect())
    cut = days[len(days) // 2]
    first = identity.game_catalog(lookups.where(F.col("capture_day") <= F.lit(cut)))
    second = identity.game_catalog(lookups.where(F.col("capture_day") > F.lit(cut)))
    merged = identity.merge_catalog(first, second)
    assert rows_of_spark(identity.with_days_counted(merged)) == rows_of_spark(identity.current_game_catalog(lookups))


def test_catalog_table_merge(spark, sf001, workdir):
    from pricetrail.plans import load

    lookups = tables.game_lookups(spark, sf001)
    days = sorted(r[0] for r in lookups.select("capture_day").distinct().collect())
    path = os.path.join(workdir, "catalog")
    for lo, hi in [(days[0], days[10]), (days[11], days[40]), (days[41], days[-1]), (days[20], days[50])]:
        merged = load.merge_game_catalog_at(spark, lookups.where(F.col("capture_day").between(lo, hi)), path)
    assert rows_of_spark(merged) == rows_of_spark(identity.current_game_catalog(lookups))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_clusters_match_expected_sql(spark, request, data):
    root = request.getfixturevalue(data)
    assert_same(analytics.game_identity_clusters(spark, root), connect(root), identity_sql.GAME_IDENTITY_CLUSTERS_SQL)


def test_clusters_match_expected_sql_at_larger_scale(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same(analytics.game_identity_clusters(spark, root), connect(root), identity_sql.GAME_IDENTITY_CLUSTERS_SQL)
