"""Game identity: near-duplicate titles, linked game ids, and the current catalog."""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail.functions.casts import to_amount, trimmed
from pricetrail.operators.components import component_labels

log = logging.getLogger(__name__)


@F.pandas_udf(T.StringType())
def fold_title(title: pd.Series) -> pd.Series:
    """Unicode case folding, trimming and collapsing white space (Arrow-batched)."""
    return title.map(lambda t: None if t is None else " ".join(t.casefold().split()))


def title_grams(titles: DataFrame, column: str = "norm") -> DataFrame:
    """Add `grams`: the set of character 3-grams (a title under 3 characters is one gram)."""
    t = F.col(column)
    starts = F.sequence(F.lit(1), F.greatest(F.length(t) - 2, F.lit(1)))
    return titles.withColumn("grams", F.array_distinct(F.transform(starts, lambda i: F.substring(t, i, 3))))


def jaccard(a, b) -> F.Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_texts(texts: DataFrame, min_similarity: float) -> DataFrame:
    """(a, b, similarity): every pair of different `norm` texts at min_similarity or more.

    Two sets that similar must share one of their rarest grams: with the grams of every
    text in one common order, a match cannot avoid the first n - ceil(min_similarity * n) + 1.
    Only texts sharing such a gram are compared, so no pair is missed and common grams
    bring no candidates together.
    """
    grams = title_grams(texts.distinct()).select("norm", F.explode("grams").alias("gram"))
    uses = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("uses"))
    ordered = grams.join(uses, "gram").groupBy("norm").agg(F.sort_array(F.collect_list(F.struct("uses", "gram"))).gram.alias("grams"))
    n = F.size("grams")
    # The small allowance keeps a product such as 0.9 * 10 from rounding up past its whole number.
    first = (n - F.ceil(min_similarity * n - 1e-9) + 1).cast("int")
    keyed = ordered.select("norm", "grams", F.explode(F.slice("grams", F.lit(1), first)).alias("gram"))
    a, b = keyed.alias("a"), keyed.alias("b")
    pairs = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.norm") < F.col("b.norm")))
    scored = pairs.select(F.col("a.norm").alias("a"), F.col("b.norm").alias("b"), jaccard("a.grams", "b.grams").alias("similarity"))
    return scored.where(F.col("similarity") >= min_similarity).distinct()


def similar_titles(lookups: DataFrame, min_similarity: float = 0.9) -> DataFrame:
    """Every pair of different game ids whose normalised titles have 3-gram Jaccard >= min_similarity.

    Distinct titles are compared once, then each is replaced by the games that carry it.
    """
    titles = lookups.where(F.col("info.game_id").isNotNull() & F.col("info.title").isNotNull()).groupBy(
        F.col("info.game_id").alias("game_id")
    ).agg(F.min("info.title").alias("title"))
    named = titles.select("game_id", fold_title("title").alias("norm")).checkpoint()
    same = named.select(F.col("norm").alias("a"), F.col("norm").alias("b"), F.lit(1.0).alias("similarity")).distinct()
    pairs = similar_texts(named.select("norm"), min_similarity).union(same)
    games = pairs.join(named.toDF("x", "a"), "a").join(named.toDF("y", "b"), "b")
    return games.where((F.col("a") != F.col("b")) | (F.col("x") < F.col("y"))).select(
        F.least("x", "y").alias("game_a"), F.greatest("x", "y").alias("game_b"), "similarity"
    )


def identity_links(lookups: DataFrame) -> DataFrame:
    """Links (node, label) between games sharing a platform id or a deal id.

    Each shared key links its games to the key's smallest game only (a star, not all
    pairs), which keeps the link count linear in the data and preserves connectivity.
    """
    app = lookups.select(F.col("info.game_id").alias("game_id"), trimmed(F.col("info.steam_app_id")).alias("key")).where(
        F.col("game_id").isNotNull() & F.col("key").isNotNull()
    ).select("game_id", F.concat(F.lit("app:"), "key").alias("key"))
    deal = lookups.select(F.col("info.game_id").alias("game_id"), F.explode("deals").alias("d")).where(
        F.col("game_id").isNotNull() & F.col("d.deal_id").isNotNull()
    ).select("game_id", F.concat(F.lit("deal:"), F.col("d.deal_id")).alias("key"))
    keyed = app.unionByName(deal).distinct()
    hubs = keyed.groupBy("key").agg(F.min("game_id").alias("hub"))
    star = keyed.join(hubs, "key").where(F.col("game_id") != F.col("hub")).select(F.col("game_id").alias("node"), F.col("hub").alias("label"))
    return star.distinct()


def game_identity_clusters(lookups: DataFrame) -> DataFrame:
    """Games linked (transitively) by a shared platform id or deal, in components of 2+."""
    labels = component_labels(identity_links(lookups))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").where(F.col("size") >= 2).select(
        F.col("node").alias("game_id"), F.col("label").alias("cluster_id"), "size"
    )


def game_catalog(lookups: DataFrame) -> DataFrame:
    """The latest known details of every game, with first and last day seen and all `days` listed.

    Details come from the game's latest day; several rows that day resolve to the
    smallest lowest-ever price (unknown last), then the smallest title. One min() over a
    struct per game, combined map-side.
    """
    rows = lookups.where(F.col("info.game_id").isNotNull()).select(
        F.col("info.game_id").alias("game_id"),
        "capture_day",
        F.col("info.title").alias("title"),
        F.col("info.steam_app_id").alias("steam_app_id"),
        to_amount(F.col("cheapest_price_ever.price")).alias("cheapest_price_ever"),
    )
    pick = F.struct(
        (-F.unix_date("capture_day")).alias("neg_day"),
        F.col("cheapest_price_ever").isNull().alias("no_price"),
        F.col("cheapest_price_ever").alias("price"),
        F.col("title").isNull().alias("no_title"),
        F.col("title").alias("title"),
        F.col("steam_app_id").alias("app"),
    )
    agg = rows.groupBy("game_id").agg(
        F.min(pick).alias("p"),
        F.min("capture_day").alias("first_seen"),
        F.max("capture_day").alias("last_seen"),
        F.collect_set("capture_day").alias("days"),
    )
    return agg.select(
        "game_id", F.col("p.title").alias("title"), F.col("p.app").alias("steam_app_id"),
        F.col("p.price").alias("cheapest_price_ever"), "first_seen", "last_seen", "days",
    )


def with_days_counted(catalog: DataFrame) -> DataFrame:
    """The catalog with `days_listed`, the number of days, in place of the days themselves."""
    return catalog.withColumn("days_listed", F.size("days").cast("bigint")).drop("days")


def current_game_catalog(lookups: DataFrame) -> DataFrame:
    """The latest known details of every game, with first and last day seen and the days it was listed."""
    return with_days_counted(game_catalog(lookups))


def merge_catalog(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a catalog computed from new lookup days into the current catalog.

    Games only in `current` are kept, new games added, and changed games updated: the
    side seen later supplies the details, first_seen is the earlier, and the days listed
    are united, so merging a day again changes nothing. A batch holds whole days.
    """
    c, b = current.alias("c"), batch.alias("b")
    later = F.col("b.last_seen") >= F.coalesce(F.col("c.last_seen"), F.col("b.last_seen"))
    use_b = F.col("c.game_id").isNull() | (F.col("b.game_id").isNotNull() & later)
    merged = c.join(b, F.col("c.game_id") == F.col("b.game_id"), "full")
    pick = lambda name: F.when(use_b, F.col(f"b.{name}")).otherwise(F.col(f"c.{name}")).alias(name)
    return merged.select(
        F.coalesce("b.game_id", "c.game_id").alias("game_id"),
        pick("title"), pick("steam_app_id"), pick("cheapest_price_ever"),
        F.least("c.first_seen", "b.first_seen").alias("first_seen"),
        F.greatest("c.last_seen", "b.last_seen").alias("last_seen"),
        F.array_union(F.coalesce("c.days", F.array()), F.coalesce("b.days", F.array())).alias("days"),
    )
