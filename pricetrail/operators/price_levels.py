"""How expensive each store is for the same games on the same days."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EQUATIONS = "store_a string, store_b string, weight double, total double, offers long"
# Game-days compared at once inside a task.
CELLS = 4096


def _equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stores' normal equations from game-days with their (store_id, offers, log_price) lists.

    A game-day's own level is its mean, so it drops out once that is subtracted. What is left
    links the stores it holds, weighted by their offers. Links are added up
    in matrices of the stores in hand, and no pairs of offers are listed.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, CELLS):
            lists = whole.slice(start, CELLS).column(0)
            entries = lists.flatten()
            cell = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            names, store = np.unique(np.array(entries.field("store_id").to_pylist(), object), return_inverse=True)
            counts, logs = np.zeros((2, len(lists), len(names)))
            counts[cell, store] = entries.field("offers").to_numpy()
            logs[cell, store] = entries.field("log_price").to_numpy()
            each = counts.sum(axis=1)
            links = -(counts / each[:, None]).T @ counts
            links[np.diag_indices(len(names))] += counts.sum(axis=0)
            totals = (logs - counts * (logs.sum(axis=1) / each)[:, None]).sum(axis=0)
            a, b = np.nonzero((counts > 0).astype(float).T @ (counts > 0))
            own = a == b
            yield pa.record_batch(
                [pa.array(names[a]), pa.array(names[b]), pa.array(links[a, b]), pa.array(np.where(own, totals[a], 0.0)),
                 pa.array(np.where(own, counts.sum(axis=0)[a], 0).astype(np.int64))],
                ["store_a", "store_b", "weight", "total", "offers"],
            )


def _groups(linked: np.ndarray) -> np.ndarray:
    """The smallest position that each position is linked with, over any number of links."""
    groups = np.arange(len(linked))
    while True:
        least = np.where(linked, groups[None, :], len(linked)).min(axis=1, initial=len(linked))
        if np.array_equal(least, groups):
            return groups
        groups = least


def store_price_level(offers: DataFrame) -> DataFrame:
    """(store_id, level, offers, group_id): 100 is the average of comparable stores, 90 a tenth cheaper.

    Fits the logarithm of every price by one level for its game and day and one for its
    store, by least squares. Stores are comparable if they offer a game on the same day, or are linked
    by further such stores; group_id is the first of them as text. Offers without a game, a store or a
    price above zero are left out.

    Game-days are reduced to one equation a store, so only as many rows as there are pairs of
    comparable stores reach the Spark driver, which solves them.
    """
    priced = offers.where("game_id IS NOT NULL AND store_id IS NOT NULL AND sale_price > 0")
    by_store = priced.groupBy("game_id", "date", "store_id").agg(
        F.count(F.lit(1)).alias("offers"), F.sum(F.ln(F.col("sale_price").cast("double"))).alias("log_price")
    )
    game_days = by_store.groupBy("game_id", "date").agg(F.collect_list(F.struct("store_id", "offers", "log_price")).alias("stores"))
    equations = game_days.select("stores").mapInArrow(_equations, EQUATIONS).groupBy("store_a", "store_b").agg(
        F.sum("weight").alias("weight"), F.sum("total").alias("total"), F.sum("offers").alias("offers")
    ).collect()
    names = sorted({e["store_a"] for e in equations})
    at = {name: i for i, name in enumerate(names)}
    links, linked = np.zeros((len(names), len(names))), np.eye(len(names), dtype=bool)
    totals, counts = np.zeros((2, len(names)))
    for e in equations:
        a, b = at[e["store_a"]], at[e["store_b"]]
        links[a, b], linked[a, b] = e["weight"], True
        if a == b:
            totals[a], counts[a] = e["total"], e["offers"]
    groups, levels = _groups(linked), np.zeros(len(names))
    for group in np.unique(groups):
        own = np.flatnonzero(groups == group)
        if len(own) > 1:
            found = np.linalg.lstsq(links[np.ix_(own, own)], totals[own], rcond=None)[0]
            levels[own] = found - np.average(found, weights=counts[own])
    rows = [(name, float(100 * np.exp(levels[i])), int(counts[i]), names[groups[i]]) for i, name in enumerate(names)]
    return offers.sparkSession.createDataFrame(rows, "store_id string, level double, offers long, group_id string")
