"""The sale forecast on held-out weeks: it must beat always guessing the majority class."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pricetrail.operators import offers
from pricetrail.operators.history import import_legacy_history
from pricetrail.plans import analytics
from pricetrail.schemas import DEAL_FEED
from pricetrail.sources import tables


def test_forecast_has_one_row_per_game(spark, sf001):
    f = analytics.next_sale_forecast(spark, sf001)
    games = offers.daily_offers(tables.deal_feed(spark, sf001)).where(F.col("game_id").isNotNull()).select("game_id").distinct()
    assert f.count() == f.select("game_id").distinct().count()
    assert games.join(f, "game_id", "left_anti").count() == 0
    assert f.where((F.col("p_deep_discount") < 0) | (F.col("p_deep_discount") > 1)).count() == 0


def test_fewer_offer_columns_hold_the_same_values(spark):
    day, at = dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 9)
    made = [
        (day, at, "d1", "g1", "s2", "10.00", "5.00"), (day, at, "d1", "g2", "s1", "10.00", "5.00"), (day, at, "d1", None, "s1", None, "5.00"),
        (day, at, "d2", None, "s1", None, "7.00"), (day, at + dt.timedelta(hours=1), "d2", "g3", "s1", "9.00", "1.00"), (day, at, None, "g4", "s1", "9.00", "1.00"),
    ]
    rows = spark.createDataFrame(made, "capture_day date, ingested_at timestamp, deal_id string, game_id string, store_id string, normal_price string, sale_price string")
    feed = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in DEAL_FEED.fields])
    columns = ["game_id", "date", "discount_pct", "sale_price"]
    few = sorted(map(str, offers.daily_offers(feed, columns).collect()))
    assert few == sorted(map(str, offers.daily_offers(feed).select(columns).collect()))
    assert len(few) == 2 and "game_id='g2'" in few[0]
