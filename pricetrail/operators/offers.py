"""One clean offer per deal and day, and first-capture deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.casts import percent_of
from pricetrail.operators.snapshot import deal_facts

OFFER_COLUMNS = [
    "date", "deal_id", "game_id", "store_id", "game_title", "original_price", "sale_price",
    "discount_pct", "deal_score", "metacritic_score", "rating",
]


def daily_offers(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Reduce captured deals to one typed offer per (deal_id, date); `columns` names those wanted, by default all.

    Keeps the record of the earliest capture; among records of that time the lowest sale
    price, then the lowest original price (unknown last). The choice is one min() over a
    struct, so Spark combines map-side before the shuffle and a hot key never piles up
    in one task. Fields of the struct after the last wanted one cannot change the others, and
    are left out.
    """
    facts = deal_facts(feed, extra=("ingested_at",)).where(
        F.col("deal_id").isNotNull() & F.col("sale_price").isNotNull()
    )
    order = {
        "t": F.col("ingested_at"),
        "sale_price": F.col("sale_price"),
        "no_original": F.col("original_price").isNull(),
        **{c: F.col(c) for c in ("original_price", "store_id", "game_id", "game_title", "deal_score", "metacritic_score", "rating")},
    }
    wanted = columns or OFFER_COLUMNS
    used = max(i for i, c in enumerate(order) if c in wanted or c == "original_price")
    fields = [value.alias(c) for c, value in order.items()][: used + 1]
    best = facts.groupBy("deal_id", "date").agg(F.min(F.struct(*fields)).alias("b"))
    discount = percent_of(F.col("b.original_price") - F.col("b.sale_price"), F.col("b.original_price"), "decimal(5,2)")
    own = {"date": F.col("date"), "deal_id": F.col("deal_id"), "discount_pct": discount}
    return best.select(*[own.get(c, F.col(f"b.{c}")).alias(c) for c in wanted])


def first_capture_wins(feed: DataFrame) -> DataFrame:
    """Keep, per (deal_id, capture_day), every record of its earliest ingested_at.

    Exact repeats at that time all stay; records with a NULL deal id pass unchanged.
    The earliest time per key is a map-side-combined min, then a semi join keeps the
    matching records, so no key's records are gathered into one group.
    """
    keyed = feed.where(F.col("deal_id").isNotNull())
    firsts = keyed.groupBy("deal_id", "capture_day").agg(F.min("ingested_at").alias("ingested_at"))
    kept = keyed.join(firsts, ["deal_id", "capture_day", "ingested_at"], "left_semi")
    return kept.unionByName(feed.where(F.col("deal_id").isNull())).select(*feed.columns)
