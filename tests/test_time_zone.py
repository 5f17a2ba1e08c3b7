"""Day-based jobs give the same rows whatever the session time zone."""

import pytest

from pricetrail.plans import analytics, analytics_sql, capture, capture_sql, quality, quality_sql
from tests.oracle import assert_same, connect

JOBS = [
    (quality.late_captures, quality_sql.LATE_CAPTURES_SQL),
    (analytics.weekly_store_trend, analytics_sql.WEEKLY_STORE_TREND_SQL),
    (analytics.weekday_discount_profile, analytics_sql.WEEKDAY_DISCOUNT_PROFILE_SQL),
    (analytics.price_facts, analytics_sql.PRICE_FACTS_SQL),
    (capture.decode_deal_pages, capture_sql.DECODE_DEAL_PAGES_SQL),
    (capture.response_validation, capture_sql.RESPONSE_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS)
def test_same_rows_in_other_zones(spark, sf0001, job, sql):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_same(job(spark, sf0001), connect(sf0001), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
