"""Read the stored tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.schemas import TABLES
from pricetrail.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` (a Parquet file or folder `<root>/<name>.parquet`)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def deal_feed(spark, root):
    return read_table(spark, root, "deal_feed")


def game_lookups(spark, root):
    return read_table(spark, root, "game_lookups")


def store_catalog(spark, root):
    return read_table(spark, root, "store_catalog")


def price_history(spark, root):
    return read_table(spark, root, "price_history")


def warehouse_prices(spark, root):
    return read_table(spark, root, "warehouse_prices")


def feed_responses(spark, root):
    return read_table(spark, root, "feed_responses")
