"""Price analytics over the captured deals, as (spark, root) jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import (
    depth_forecast, forecast, identity, intervals, offers, price_levels, pricing, sales, sketches, snapshot, stores, waiting,
)
from pricetrail.operators.enrich import price_facts as _price_facts
from pricetrail.operators.history import import_legacy_history
from pricetrail.plans import load
from pricetrail.session import checkpoint_root, scratch_path
from pricetrail.sources import tables


def _offers(spark, root) -> DataFrame:
    return offers.daily_offers(tables.deal_feed(spark, root))


def price_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every deal record enriched with its own day's game and store details (17 columns)."""
    return _price_facts(tables.deal_feed(spark, root), tables.game_lookups(spark, root), tables.store_catalog(spark, root))


def deal_facts(spark, root):
    return snapshot.deal_facts(tables.deal_feed(spark, root))


def on_sale_deals(spark, root):
    return snapshot.on_sale_deals(snapshot.deal_facts(tables.deal_feed(spark, root)))


def store_dimension(spark, root):
    return snapshot.store_dimension(tables.store_catalog(spark, root))


def game_dimension(spark, root):
    return snapshot.game_dimension(tables.game_lookups(spark, root))


def daily_offers(spark, root):
    return _offers(spark, root)


def first_capture_wins(spark, root):
    return offers.first_capture_wins(tables.deal_feed(spark, root))


def cheapest_offer_per_game_day(spark, root):
    return pricing.cheapest_offer_per_game_day(_offers(spark, root))


def all_time_low_per_game(spark, root):
    return pricing.all_time_low_per_game(_offers(spark, root))


def new_all_time_lows(spark, root):
    return pricing.new_all_time_lows(
        pricing.cheapest_offer_per_game_day(_offers(spark, root)),
        snapshot.game_dimension(tables.game_lookups(spark, root)),
    )


def price_spread_per_game_day(spark, root):
    return pricing.price_spread_per_game_day(_offers(spark, root))


def moving_min_price(spark, root):
    return pricing.moving_min_price(pricing.cheapest_offer_per_game_day(_offers(spark, root)))


def game_price_summary(spark, root):
    return pricing.game_price_summary(_offers(spark, root))


def deal_first_last_seen(spark, root):
    return pricing.deal_first_last_seen(_offers(spark, root))


def cheapest_ever_changes(spark, root):
    return pricing.cheapest_ever_changes(snapshot.game_dimension(tables.game_lookups(spark, root)))


def price_intervals(spark, root):
    return intervals.price_intervals(_offers(spark, root))


def sale_streaks(spark, root):
    return intervals.sale_streaks(_offers(spark, root))


def price_drops(spark, root):
    return intervals.price_drops(_offers(spark, root))


def deal_churn(spark, root):
    return intervals.deal_churn(_offers(spark, root))


def store_name_changes(spark, root):
    return intervals.store_name_changes(tables.store_catalog(spark, root))


def store_daily_summary(spark, root):
    return stores.store_daily_summary(_offers(spark, root), tables.store_catalog(spark, root))


def discount_distribution(spark, root):
    return stores.discount_distribution(_offers(spark, root))


def weekly_store_trend(spark, root):
    return stores.weekly_store_trend(_offers(spark, root))


def score_band_discounts(spark, root):
    return stores.score_band_discounts(_offers(spark, root))


def store_share_of_offers(spark, root):
    return stores.store_share_of_offers(_offers(spark, root))


def store_overlap(spark, root):
    return stores.store_overlap(_offers(spark, root))


def approx_distinct_deals_per_store(spark, root):
    return sketches.approx_distinct_deals_per_store(tables.deal_feed(spark, root))


def approx_price_quantiles(spark, root):
    return sketches.approx_price_quantiles(_offers(spark, root))


def frequent_games(spark, root):
    return sketches.frequent_games(_offers(spark, root))


def similar_titles(spark, root):
    return identity.similar_titles(tables.game_lookups(spark, root))


def game_identity_clusters(spark, root):
    return identity.game_identity_clusters(tables.game_lookups(spark, root))


def current_game_catalog(spark, root):
    """Merges every captured lookup day into a fresh catalog table and returns the catalog."""
    return load.merge_game_catalog_at(spark, tables.game_lookups(spark, root), scratch_path(spark, "catalog"))


def next_sale_forecast(spark, root):
    from pricetrail.operators.history import import_legacy_history

    return forecast.next_sale_forecast(
        offers.daily_offers(tables.deal_feed(spark, root), ["game_id", "date", "discount_pct", "sale_price"]),
        import_legacy_history(tables.price_history(spark, root)),
        snapshot.game_dimension(tables.game_lookups(spark, root)),
    )


def weekday_discount_profile(spark, root):
    return stores.weekday_discount_profile(_offers(spark, root))


def price_volatility_per_game(spark, root):
    return pricing.price_volatility_per_game(pricing.cheapest_offer_per_game_day(_offers(spark, root)))


def store_price_level(spark, root):
    return price_levels.store_price_level(_offers(spark, root))


def next_better_price(spark, root):
    return waiting.next_better_price(pricing.cheapest_offer_per_game_day(_offers(spark, root)))


def forecast_depth(spark, root):
    """Depths forecast from the captured offers and the legacy history together."""
    columns = ["game_id", "date", "original_price", "sale_price"]
    legacy = import_legacy_history(tables.price_history(spark, root))
    checkpoint_root(spark)
    return depth_forecast.forecast_depth(_offers(spark, root).select(*columns).union(legacy.select(*columns)))


def discount_vs_prior_low(spark, root):
    """Advertised discounts of the captured offers and the legacy history, against earlier prices."""
    columns = ["deal_id", "date", "original_price", "sale_price"]
    legacy = import_legacy_history(tables.price_history(spark, root))
    return sales.discount_vs_prior_low(_offers(spark, root).select(*columns).union(legacy.select(*columns)))


def sale_survival(spark, root):
    daily = _offers(spark, root)
    return sales.sale_survival(daily, intervals.sale_streaks(daily))


def stores_to_watch(spark, root):
    checkpoint_root(spark)
    return sales.stores_to_watch(_offers(spark, root))


def feed_vs_lookup_offers(spark, root):
    return sales.feed_vs_lookup_offers(
        snapshot.deal_facts(tables.deal_feed(spark, root)), snapshot.lookup_offers(tables.game_lookups(spark, root))
    )
