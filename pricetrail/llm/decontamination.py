"""Finds benchmark items inside documents: size-partitioned MinHash search, then exact containment.

A short item has next to no Jaccard similarity with a long document that contains it, so
items are put in classes by size and a document is cut into overlapping windows of each
class's size; a contained item then makes up a good part of some window. Items and windows
that share a MinHash value are candidates. For these, the share of the item's shingles
that the whole document contains is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.texts import text_function, text_slices
from pricetrail.session import checkpoint_root

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# An item of n shingles is in the class whose size is the next power of two. Its passage
# makes up 0.8 n / (2.5 * size) or more of a window, at least 0.16, so that all of HASHES
# independent values differ with a chance below (1 - 0.16)^48, 2 in 10,000.
HASHES = 48
SMALLEST_CLASS = 8
FILTER_BITS = 24  # of the fixed-size filters that save most windows from being sent

_ODD = np.random.default_rng(11).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the lower-cased text's white-space separated words."""
    words = text.decode("utf-8", "replace").lower().split()
    return pd.util.hash_array(np.array(words, object), categorize=False) if words else np.zeros(0, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the text's word shingles in order; a shorter text is one shingle, an empty one none."""
    hashed = word_hashes(text)
    if not len(hashed):
        return hashed
    width = min(words, len(hashed))
    out = np.zeros(len(hashed) - width + 1, np.uint64)
    for k in range(width):
        out = _mix(out * np.uint64(31) + hashed[k : k + len(out)])
    return out


def size_class(n: int) -> int:
    return max(SMALLEST_CLASS, 1 << max(0, int(n) - 1).bit_length())


def _values(shingles: np.ndarray) -> np.ndarray:
    """A row of values for each hash function."""
    return _mix(shingles[None, :] * _ODD[:, None])


def _keys(least: np.ndarray, size: int) -> np.ndarray:
    """Names a MinHash value together with its function and the size class."""
    return _mix(least + (np.arange(HASHES, dtype=np.uint64) * np.uint64(64) + np.uint64(size.bit_length()))[:, None])


def item_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of the item's MinHash values."""
    return _keys(_values(shingles).min(axis=1, keepdims=True), size_class(len(shingles))).ravel()


def window_keys(shingles: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """The keys of all windows of 2.5 x size shingles that start at every half size.

    Only shingles that some item has are given, with their places in the document: no
    other one can be the least of both an item and a window, so leaving them out loses no
    match.
    """
    half = places // (size // 2)
    first = np.flatnonzero(np.diff(half, prepend=-1))
    half = half[first]
    parts = np.minimum.reduceat(_values(shingles), first, axis=1)
    least = parts.copy()
    for step in range(1, min(5, len(half))):
        near = half[step:] - half[:-step] < 5
        np.minimum(least[:, :-step], parts[:, step:], out=least[:, :-step], where=near)
    return np.unique(_keys(least, size))


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _filter(slots: DataFrame) -> np.ndarray:
    """A bit for each slot that occurs: 2**FILTER_BITS bits however many slots there are."""
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[slots.distinct().toArrow().column(0).to_numpy()] = True
    return np.packbits(bits)


def _may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = _slot(keys)
    return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1


def prepare_items(items: DataFrame) -> DataFrame:
    """(item_id, words, size, shingles, keys) for every item with a word; `words` is the length of its shingles."""

    def work(texts: list[bytes]) -> list:
        shingles = [np.unique(shingle_hashes(t)) for t in texts]
        keys = [item_keys(s) if len(s) else s for s in shingles]
        words = [min(SHINGLE_WORDS, len(word_hashes(t))) for t in texts]
        return [words, [size_class(len(s)) for s in shingles], [s.view(np.int64) for s in shingles], [k.view(np.int64) for k in keys]]

    prepare = text_function("words long, size long, shingles array<long>, keys array<long>", work)
    return items.select("item_id", prepare("text").alias("r")).select("item_id", "r.*").where(F.size("shingles") > 0)


def find_contained_items(documents: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) for documents that hold `min_containment` or more of an item's shingles.

    A shingle is five words, or a whole shorter item. Null, empty and blank texts hold
    nothing and are held by nothing. Repeated documents or items give one row for each
    pair of ids. Other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    prepared = prepare_items(items).withColumn("item", F.monotonically_increasing_id()).checkpoint()
    sizes = sorted(r[0] for r in prepared.select("size").distinct().collect())
    short_lengths = sorted(r[0] for r in prepared.select("words").distinct().collect() if r[0] < SHINGLE_WORDS)
    top = 64 - FILTER_BITS
    slots = lambda column: prepared.select(F.explode(column).alias("h")).select(F.shiftrightunsigned("h", top).alias("slot"))
    filters = spark.sparkContext.broadcast((_filter(slots("keys")), _filter(slots("shingles"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_keys, of_shingles = filters.value
        for batch in batches:
            at = 0
            for run in text_slices(batch.column(1)):
                rows, keys, held = [], [], []
                for row, text in enumerate(run, at):
                    shingles = shingle_hashes(text)
                    places = np.flatnonzero(_may_hold(of_shingles, shingles))
                    # An item shorter than a shingle is looked for as a whole.
                    short = np.concatenate([np.zeros(0, np.uint64), *(shingle_hashes(text, n) for n in short_lengths)])
                    short = np.unique(short[_may_hold(of_shingles, short)])
                    if not len(places) and not len(short):
                        continue
                    known = np.union1d(shingles[places], short)
                    found = [window_keys(shingles[places], places, size) for size in sizes] if len(places) else []
                    found = np.unique(np.concatenate([*found, _keys(_values(short), size_class(1))[0]]))
                    found = found[_may_hold(of_keys, found)]
                    if len(found):
                        rows.append(row)
                        keys.append(found.view(np.int64))
                        held.append(known.view(np.int64))
                at += len(run)
                longs = pa.list_(pa.int64())
                yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, longs), pa.array(held, longs)], names=["doc_id", "keys", "held"])

    id_type = dict(documents.dtypes)["doc_id"]
    hits = documents.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, keys array<long>, held array<long>")
    hits = hits.withColumn("document", F.monotonically_increasing_id()).checkpoint()
    wanted = prepared.select("item", F.explode("keys").alias("key"))
    candidates = hits.select("document", F.explode("keys").alias("key")).join(wanted, "key").select("document", "item").distinct()
    pairs = candidates.join(hits.drop("keys"), "document").join(prepared.select("item", "item_id", "shingles"), "item")
    share = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    scored = pairs.select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= min_containment)
    return scored.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item. Those with a null id are kept only if none of them does."""
    found = find_contained_items(documents, items).select(F.col("doc_id").alias("found_id")).distinct()
    return documents.join(found, documents["doc_id"].eqNullSafe(found["found_id"]), "left_anti")
