"""Connected components of an undirected graph of any size."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.session import checkpoint_root

log = logging.getLogger(__name__)


def _shorten(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    both = links.select("node", "label").union(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
    least = both.groupBy("node").agg(F.min("label").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where(F.col("label") > F.col("node")).join(least, "node").select(F.col("label").alias("node"), F.col("least").alias("label")).distinct()


def _gather(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("label").alias("least"))
    moved = links.join(least, "node").where(F.col("label") != F.col("least")).select(F.col("label").alias("node"), F.col("least").alias("label"))
    return moved.union(least.select("node", F.col("least").alias("label"))).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node that has a link; label is the smallest node of its component.

    `links` holds (node, label) pairs in either direction; nulls and loops are ignored.
    Two steps alternate until nothing moves: larger neighbours are linked to a node's
    smallest one, then smaller ones are. Every component ends as a star around its
    smallest node, after a number of rounds that grows with the logarithm of the longest
    chain. Minimums are combined before they are shuffled and a hub's links may be split
    among tasks, so no component or hub has to fit into one. Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    low, high = F.least("node", "label"), F.greatest("node", "label")
    links = links.where(F.col("node") != F.col("label")).select(high.alias("node"), low.alias("label")).distinct().checkpoint()
    state, rounds = None, 0
    while True:
        summary = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if tuple(summary) == state or summary[0] == 0:
            log.info("components settled after %d rounds", rounds)
            return links.union(links.select("label", "label").distinct())
        state, rounds = tuple(summary), rounds + 1
        links = _gather(_shorten(links)).checkpoint()
