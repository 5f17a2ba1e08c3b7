"""Typed projections of the raw daily snapshots: deal facts and the two dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.casts import epoch_to_date, to_amount, to_flag, to_score

DEAL_FACT_COLUMNS = [
    "date", "deal_id", "game_id", "store_id", "game_title", "is_on_sale", "original_price",
    "sale_price", "metacritic_score", "rating_text", "rating", "deal_score", "release_date",
    "thumbnail_url",
]


def deal_facts(feed: DataFrame, extra: tuple = ()) -> DataFrame:
    """Type and rename the 13 deal columns of every captured record; drops no row.

    `extra` names raw feed columns to carry along (such as ingested_at).
    """
    return feed.select(
        F.col("capture_day").alias("date"),
        "deal_id",
        "game_id",
        "store_id",
        F.col("title").alias("game_title"),
        to_flag("is_on_sale").alias("is_on_sale"),
        to_amount("normal_price").alias("original_price"),
        to_amount("sale_price").alias("sale_price"),
        to_score("metacritic_score").alias("metacritic_score"),
        F.col("steam_rating_text").alias("rating_text"),
        to_score("steam_rating_percent").alias("rating"),
        to_amount("deal_rating").alias("deal_score"),
        epoch_to_date("release_date").alias("release_date"),
        F.col("thumb").alias("thumbnail_url"),
        *extra,
    )


def on_sale_deals(facts: DataFrame) -> DataFrame:
    """Deal facts flagged as on sale; false or unknown flags are dropped, repeats kept."""
    return facts.where(F.col("is_on_sale")).select(
        "date", "deal_id", "game_id", "store_id", "game_title", "original_price", "sale_price",
        "deal_score",
    )


def store_dimension(catalog: DataFrame) -> DataFrame:
    """One row per store-list row: the day, store id and that day's store name, unchanged."""
    return catalog.select(F.col("capture_day").alias("date"), "store_id", "store_name")


def game_dimension(lookups: DataFrame) -> DataFrame:
    """Flatten each game-lookup row: the day, game id, lowest-ever price and its date."""
    return lookups.select(
        F.col("capture_day").alias("date"),
        F.col("info.game_id").alias("game_id"),
        to_amount(F.col("cheapest_price_ever.price")).alias("cheapest_price_ever"),
        epoch_to_date(F.col("cheapest_price_ever.date")).alias("cheapest_price_ever_date"),
    )


def lookup_offers(lookups: DataFrame) -> DataFrame:
    """One typed row per offer that the game lookups list: the day, deal, price and full price."""
    offers = lookups.select(F.col("capture_day").alias("date"), F.explode("deals").alias("offer"))
    raw = offers.select("date", F.col("offer.deal_id").alias("deal_id"), F.col("offer.price").alias("price"), F.col("offer.retail_price").alias("retail_price"))
    return raw.select("date", "deal_id", to_amount("price").alias("sale_price"), to_amount("retail_price").alias("original_price"))
