"""Each analytics job against its expected-row SQL, on sf0.01 and on the odd-rows tables."""

import pytest

from pricetrail.plans import analytics, analytics_sql
from tests.oracle import assert_same, connect

JOBS = [
    "price_facts", "deal_facts", "on_sale_deals", "store_dimension", "game_dimension",
    "daily_offers", "first_capture_wins", "cheapest_offer_per_game_day", "all_time_low_per_game",
    "new_all_time_lows", "price_spread_per_game_day", "moving_min_price", "game_price_summary",
    "deal_first_last_seen", "cheapest_ever_changes", "price_intervals", "sale_streaks",
    "price_drops", "deal_churn", "store_name_changes", "store_daily_summary",
    "discount_distribution", "weekly_store_trend", "score_band_discounts",
    "store_share_of_offers", "store_overlap", "weekday_discount_profile", "price_volatility_per_game",
    "discount_vs_prior_low", "feed_vs_lookup_offers",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_matches_expected_sql(spark, request, name, data):
    root = request.getfixturevalue(data)
    df = getattr(analytics, name)(spark, root)
    assert_same(df, connect(root), getattr(analytics_sql, f"{name.upper()}_SQL"))
