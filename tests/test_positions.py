"""The distributed position count equals plain ranking, for any ids and partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.operators.ranking import game_id_batches, positions
from pricetrail.schemas import DEAL_FEED

ids = st.text(alphabet="0123456789abé", min_size=0, max_size=4)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), ids), min_size=1, max_size=120, unique=True), st.integers(1, 9))
def test_positions_match_sorted_rank(spark, rows, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        df = spark.createDataFrame(rows, "g int, v string")
        got = {(r["g"], r["v"]): r["pos"] for r in positions(df, "g", "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {}
    for g in {g for g, _ in rows}:
        for i, v in enumerate(sorted((v for gg, v in rows if gg == g), key=lambda s: s.encode("utf-8"))):
            want[(g, v)] = i
    assert got == want


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 400), min_size=0, max_size=300))
def test_batches_cover_each_id_once(spark, game_ids):
    day = dt.date(2024, 3, 1)
    rows = [(day, dt.datetime(2024, 3, 1, 9), 0, f"d{i}", str(g)) + (None,) * 15 for i, g in enumerate(game_ids)]
    feed = spark.createDataFrame(rows, DEAL_FEED)
    batches = game_id_batches(feed).orderBy("batch").collect()
    flat = [x for b in batches for x in b["ids"]]
    assert flat == sorted({str(g) for g in game_ids})
    assert all(0 < b["size"] <= 25 and b["size"] == len(b["ids"]) for b in batches)
    assert [b["batch"] for b in batches] == list(range(len(batches)))
    assert all(b["ids_param"] == ",".join(b["ids"]) for b in batches)
