"""Feed-answer decoding, validation and snapshot capture."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from pricetrail.plans import capture, capture_sql
from pricetrail.sources import tables
from tests.oracle import assert_same, connect

JOBS = ["decode_deal_pages", "decode_game_batches", "decode_store_lists", "response_validation", "capture_snapshots"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_matches_expected_sql(spark, request, name, data):
    root = request.getfixturevalue(data)
    df = getattr(capture, name)(spark, root)
    assert_same(df, connect(root), getattr(capture_sql, f"{name.upper()}_SQL"))


def test_snapshots_hold_every_record_of_written_days(spark, sf001, workdir):
    status = capture.capture_snapshots_to(tables.feed_responses(spark, sf001), workdir).collect()
    written = {(r["day"].isoformat(), r["entity"]): r["records"] for r in status if r["status"] == "written"}
    for (day, entity), n in written.items():
        lines = []
        for f in glob.glob(os.path.join(workdir, f"entity={entity}", f"day={day}", "*.txt")):
            with open(f, encoding="utf-8") as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
        assert len(lines) == n
    rejected = [(r["day"].isoformat(), r["entity"]) for r in status if r["status"] == "rejected"]
    for day, entity in rejected:
        assert not glob.glob(os.path.join(workdir, f"entity={entity}", f"day={day}"))


def test_split_responses_writes_quarantine_apart(spark, odd, workdir):
    good, bad = os.path.join(workdir, "good"), os.path.join(workdir, "bad")
    verdicts = capture.split_responses(tables.feed_responses(spark, odd), good, bad)
    n_good = verdicts.where(F.col("verdict").isin("ok", "empty")).count()
    assert spark.read.parquet(good).count() == n_good
    assert spark.read.parquet(bad).count() == verdicts.count() - n_good
    assert spark.read.parquet(bad).where(F.col("verdict").isin("ok", "empty")).count() == 0
