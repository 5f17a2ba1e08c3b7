"""Near-duplicate texts by SimHash: fingerprints that differ in a few bits belong together.

Distinct fingerprints are joined with themselves as a binary trie: pairs of nodes are
followed down together, the bits in which they differ add up, and a pair is given up once
they exceed the limit. To spread the trie over tasks, the fingerprint is cut into one more
piece than bits may differ, so at least one piece is equal; each piece in turn is moved to
the top, where no difference is allowed, and its values are dealt to tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.texts import text_function
from pricetrail.operators.components import component_labels
from pricetrail.session import checkpoint_root, scratch_path

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
GROUP_ROWS = 4096  # fingerprints that a task's group should hold, about
LEAF = 32  # nodes of at most so many fingerprints are compared outright
CHUNK = 1 << 16  # node pairs followed at once
HOT_ROWS = 1 << 16  # a group of more fingerprints, and of HOT_TIMES the average, is split into blocks
HOT_TIMES = 8


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit b is set if it is set in over half of the hashes of the text's shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """simhash() as a column function; the 64 bits as a signed long. A null text counts as empty."""
    work = lambda texts: [np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)]
    return text_function("bits long", work)(text)["bits"]


def close_pairs(prints: np.ndarray, top: int, max_bits: int):
    """Yields arrays (i, j) of the pairs of sorted `prints` that agree in the `top` highest bits
    and differ in at most `max_bits` others."""
    if len(prints) < 2:
        return
    head = prints >> np.uint64(BITS - top)
    cuts = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1], [True]]))
    # A node is a range of the sorted fingerprints; columns: both ranges, bits that differ.
    nodes = np.stack([cuts[:-1], cuts[1:], cuts[:-1], cuts[1:], np.zeros(len(cuts) - 1, np.int64)], axis=1)
    todo = [(top, nodes[nodes[:, 1] - nodes[:, 0] > 1])]
    while todo:
        depth, pairs = todo.pop()
        if len(pairs) > CHUNK:
            todo += [(depth, pairs[CHUNK:]), (depth, pairs[:CHUNK])]
            continue
        small = (pairs[:, 1] - pairs[:, 0] <= LEAF) & (pairs[:, 3] - pairs[:, 2] <= LEAF) | (depth == BITS)
        for leaves in np.array_split(pairs[small], len(pairs[small]) // 4096 + 1):
            yield from _compare(prints, leaves, max_bits)
        a0, a1, b0, b1, differ = pairs[~small].T
        if not len(a0):
            continue
        bit = np.uint64(1 << (BITS - depth - 1))
        clear = ~np.uint64(2 * int(bit) - 1)
        a = np.searchsorted(prints, prints[a0] & clear | bit).clip(a0, a1)
        b = np.searchsorted(prints, prints[b0] & clear | bit).clip(b0, b1)
        below = np.concatenate([
            np.stack([a0, a, b0, b, differ], axis=1),
            np.stack([a, a1, b, b1, differ], axis=1),
            np.stack([a0, a, b, b1, differ + 1], axis=1),
            np.stack([a, a1, b0, b, differ + 1], axis=1)[a0 != b0],
        ])
        below = below[(below[:, 4] <= max_bits) & (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])]
        todo.append((depth + 1, below))


def _compare(prints: np.ndarray, leaves: np.ndarray, max_bits: int):
    """All fingerprints of the leaves' left ranges with all of their right ones."""
    if not len(leaves):
        return
    left, right = leaves[:, 1] - leaves[:, 0], leaves[:, 3] - leaves[:, 2]
    each = left * right
    leaf = np.repeat(np.arange(len(leaves)), each)
    at = np.arange(len(leaf)) - np.repeat(np.cumsum(each) - each, each)
    i, j = leaves[leaf, 0] + at // right[leaf], leaves[leaf, 2] + at % right[leaf]
    near = (np.bitwise_count(prints[i] ^ prints[j]) <= max_bits) & (i < j)
    if near.any():
        yield i[near], j[near]


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Gives all positions that the pairs connect the smallest label among them, in place."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(labels, up := labels[labels]):
            labels[:] = up


def _pieces(count: int) -> list[tuple[int, int]]:
    """(shift, width) of `count` pieces that make up the fingerprint."""
    cuts = [BITS * k // count for k in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def split_hot_groups(dealt: DataFrame, most: int) -> DataFrame:
    """The rows with a `block`: 0, or in groups of more than `most` rows each pair of blocks that a row is in.

    A large family of near copies shares a group. Its rows are cut into blocks of about
    `most` / 2 by their hash, and every two blocks meet in a task of their own. There are few
    groups, so their sizes are a small table.
    """
    sizes = dealt.groupBy("piece", "part").count().where(F.col("count") > most)
    blocks = {(r["piece"], r["part"]): -(-2 * r["count"] // most) for r in sizes.collect()}
    if not blocks:
        return dealt.withColumn("block", F.lit(0).cast("long"))
    hot = dealt.sparkSession.createDataFrame([(*key, n) for key, n in blocks.items()], "piece int, part long, blocks long")
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    # A block meets itself wherever it meets another one.
    pairs = F.filter(meets, lambda pair: pair != own * F.col("blocks") + own)
    alone = F.array(F.lit(0).cast("long"))
    return dealt.join(hot, ["piece", "part"], "left").select("fingerprint", "piece", "part", F.explode(F.coalesce(pairs, alone)).alias("block"))


def link_fingerprints(prints: DataFrame, count: int, max_bits: int = MAX_BITS, hot_rows: int = HOT_ROWS) -> DataFrame:
    """(node, label) links that connect all of `count` distinct `fingerprint`s within `max_bits`.

    A group returns a link from each fingerprint to the smallest it is connected with, not
    all pairs, so that a large set of near copies gives no more rows than it has members.
    """
    pieces = _pieces(max_bits + 1)
    spread = min(min(width for _, width in pieces), max(0, (count // GROUP_ROWS).bit_length()))

    def piece(k: int, shift: int, width: int) -> Column:
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << spread) - 1)
        return F.struct(F.lit(k).alias("piece"), value.alias("part"))

    dealt = prints.select("fingerprint", F.inline(F.array(*(piece(k, *p) for k, p in enumerate(pieces)))))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        shift, width = pieces[int(group["piece"].iat[0])]
        turn = np.uint64((BITS - shift - width) % BITS)
        bits = group["fingerprint"].to_numpy(np.int64).view(np.uint64)
        turned = bits << turn | (bits >> (np.uint64(BITS) - turn) if turn else np.uint64(0))
        order = np.argsort(turned)
        labels = np.arange(len(order))
        for i, j in close_pairs(turned[order], width, max_bits):
            merge_labels(labels, i, j)
        own = bits[order].view(np.int64)
        linked = labels != np.arange(len(order))
        return pd.DataFrame({"node": own[linked], "label": own[labels[linked]]})

    most = max(hot_rows, HOT_TIMES * (count >> spread))
    return split_hot_groups(dealt, most).groupBy("piece", "part", "block").applyInPandas(links, "node long, label long")


def group_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component_id, keeper) for (doc_id, fingerprint) rows.

    component_id is the smallest doc_id reachable over links, and keeper the fingerprint
    of that document. Documents with equal fingerprints are one node, however many they are.
    """
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    labels = component_labels(link_fingerprints(nodes.select("fingerprint"), nodes.count(), max_bits))
    grouped = nodes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "fingerprint")).alias("first")
    heads = grouped.groupBy("label").agg(first).select("label", F.col("first.doc_id").alias("component_id"), F.col("first.fingerprint").alias("keeper"))
    return grouped.join(heads, "label").select("fingerprint", "component_id", "keeper")


def find_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id.

    Null, empty and blank texts have fingerprint zero and are linked like any other.
    Repeated rows give repeated results; a component whose ids are all null has a null id.
    Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    prints = documents.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")).checkpoint()
    grouped = group_fingerprints(prints, max_bits)
    return prints.join(grouped, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, with one left of each component: the one with the smallest id.

    Texts are fingerprinted once. What stays is found by ids, and as the ids that go are stored,
    Spark knows their size and moves no texts while they are few. Only rows that share
    an id are told apart by their fingerprints: of a component's first id one row stays.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    prints = documents.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")).checkpoint()
    grouped = group_fingerprints(prints, max_bits).checkpoint()
    counted = prints.join(grouped, "fingerprint").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first")
    )
    path = scratch_path(spark, "ids-that-go")
    counted.where("rows > 1 OR NOT first").select(F.col("doc_id").alias("gone"), "rows").write.parquet(path)
    gone = spark.read.parquet(path)
    own = lambda ids: documents["doc_id"].eqNullSafe(ids["gone"])
    kept = documents.join(gone, own(gone), "left_anti")
    repeated = gone.where("rows > 1")
    if repeated.isEmpty():
        return kept
    marked = documents.join(repeated, own(repeated), "left_semi").select(
        fingerprint("text", shingle_words).alias("fingerprint"), *(F.col(c).alias(f"own_{c}") for c in documents.columns)
    )
    keepers = grouped.where(F.col("fingerprint") == F.col("keeper")).select("fingerprint", "component_id")
    same = (marked["fingerprint"] == keepers["fingerprint"]) & marked["own_doc_id"].eqNullSafe(keepers["component_id"])
    first = marked.join(keepers, same, "left_semi").dropDuplicates(["fingerprint", "own_doc_id"])
    return kept.union(first.select(*(F.col(f"own_{c}").alias(c) for c in documents.columns)))
