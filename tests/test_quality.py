"""Quality, ranking and key-check jobs against their expected-row SQL."""

import pytest

from pricetrail.plans import quality, quality_sql
from tests.oracle import assert_same, connect

JOBS = [
    "capture_days", "late_captures", "cast_failures", "duplicate_captures", "deal_game_ids",
    "deals_without_game", "deals_without_store", "repeated_game_lookups", "title_variants",
    "history_duplicates", "quarantine_bad_deals", "capture_gaps", "top_deals_per_day",
    "game_id_batches", "import_legacy_history", "conform_to_warehouse", "history_watermark",
    "pending_days", "loaded_keys", "unloaded_rows", "key_violations", "load_counts",
    "history_vs_warehouse_diff", "warehouse_key_repair",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_matches_expected_sql(spark, request, name, data):
    root = request.getfixturevalue(data)
    df = getattr(quality, name)(spark, root)
    assert_same(df, connect(root), getattr(quality_sql, f"{name.upper()}_SQL"))
