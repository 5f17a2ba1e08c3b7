"""First-file-wins, CSV trees and history unions on small made-up rows."""

import os

from pricetrail.operators.history import extend_history, first_file_wins, union_days
from pricetrail.schemas import LEGACY_HISTORY
from pricetrail.sources.history_store import read_csv_tree
from tests.oracle import rows_of_spark


def test_first_file_wins_keeps_in_file_repeats(spark):
    rows = [("k1", "2024-01-01", "a.csv", 1), ("k1", "2024-01-01", "a.csv", 2), ("k1", "2024-01-01", "b.csv", 3),
            ("k2", "2024-01-01", "b.csv", 4), (None, "2024-01-01", "a.csv", 5), (None, "2024-01-01", "b.csv", 6)]
    df = spark.createDataFrame(rows, "deal_id string, date string, source_file string, v int")
    got = sorted(r["v"] for r in first_file_wins(df).collect())
    assert got == [1, 2, 4, 5, 6]


def test_csv_tree_reads_nested_files_and_checks_headers(spark, workdir):
    legacy = spark.createDataFrame([tuple(f"{c}-{i}" for c in LEGACY_HISTORY.fieldNames()) for i in range(3)], LEGACY_HISTORY)
    legacy.write.option("header", True).csv(os.path.join(workdir, "2024", "01"))
    legacy.write.option("header", True).csv(os.path.join(workdir, "2024", "02"))
    with open(os.path.join(workdir, "notes.txt"), "w") as f:
        f.write("not a csv")  # a made-up stray file the reader must skip
    got = read_csv_tree(spark, workdir, LEGACY_HISTORY, legacy_escapes=True)
    assert got.count() == 6 and got.select("source_file").distinct().count() >= 2
    assert rows_of_spark(got.drop("source_file").distinct()) == rows_of_spark(legacy)
    reordered = legacy.select(*reversed(LEGACY_HISTORY.fieldNames()))
    reordered.write.option("header", True).csv(os.path.join(workdir, "bad"))
    try:
        read_csv_tree(spark, os.path.join(workdir, "bad"), LEGACY_HISTORY, legacy_escapes=True).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_unions(spark):
    a = spark.createDataFrame([(1, "x")], "v int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, v int")
    assert sorted(r["v"] for r in union_days([a, b, a]).collect()) == [1, 1, 2]
    assert extend_history(None, b).count() == 1 and extend_history(a, b).count() == 2


def test_stringify_round_trips_through_typing(spark, sf0001):
    from pricetrail.operators.history import import_legacy_history, stringify
    from pricetrail.sources import tables

    typed = import_legacy_history(tables.price_history(spark, sf0001))
    again = import_legacy_history(stringify(typed))
    assert rows_of_spark(again) == rows_of_spark(typed)
    assert all(t == "string" for _, t in stringify(typed).dtypes)
