"""Enrich deal facts with the same day's game and store details."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetrail.operators.snapshot import deal_facts, game_dimension, store_dimension
from pricetrail.schemas import HISTORY_COLUMNS


def with_games(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Left join on (date, game_id): each deal meets only its own day's lookup rows.

    A game listed twice that day yields two rows; a NULL game id matches nothing. The
    game dimension grows with the data, so the strategy is left to Spark and AQE.
    """
    return facts.join(games, ["date", "game_id"], "left")


def with_stores(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join on (date, store_id) with that day's store list.

    Spark broadcasts the store list while its bytes allow it, and otherwise splits the hot
    store's deals among tasks.
    """
    return facts.join(stores, ["date", "store_id"], "left")


def price_facts(feed: DataFrame, lookups: DataFrame, catalog: DataFrame) -> DataFrame:
    """The 17-column enriched daily price facts, one row per deal record and match."""
    enriched = with_stores(with_games(deal_facts(feed), game_dimension(lookups)), store_dimension(catalog))
    return enriched.select(*HISTORY_COLUMNS)
