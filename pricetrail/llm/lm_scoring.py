"""Language-model scores: context-tree weighting over bytes beside a word-frequency baseline.

Both models count the whole training corpus with Spark, and keep every count. The context
tree is weighed in branches, one for each pair of bytes that contexts end with, around a
small top; its predictions for all grams of the documents are stored. The HOT_GRAMS most
frequent grams and the HOT_WORDS most frequent short words are broadcast; all others are
joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.context_tree import ContextTree, branch_weights, text_grams
from pricetrail.llm.texts import fold, index_texts, segment_sums, text_function, text_slices
from pricetrail.session import checkpoint_root, scratch_path

DEPTH = 5
SHARED = 2  # last bytes of context that the grams of a branch have in common
HOT_GRAMS = 4_000_000
HOT_WORDS = 400_000
HOT_WORD_BYTES = 48
_MERGE_AT = 4_000_000  # grams or words that a task holds before it merges or passes them on
_BRANCH_GRAMS = 200_000  # branches are weighed together until they have so many


def _merged(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def count_grams(documents: DataFrame, depth: int) -> DataFrame:
    """(branch, grams, counts) over all bytes of the lower-cased `text`s, and an end after each.

    Grams and counts are packed 64-bit numbers. A gram is doubled, plus one if `held_out`.
    """

    def dealt(grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        branch = (grams >> np.uint64(9)) & np.uint64((1 << 8 * SHARED) - 1)
        order = np.argsort(branch.astype(np.uint16), kind="stable")
        branch, grams, counts = branch[order], grams[order], counts[order]
        begins = np.flatnonzero(np.concatenate([[True], branch[1:] != branch[:-1]]))
        cuts = list(zip(begins.tolist(), [*begins[1:].tolist(), len(grams)]))
        packed = [pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (grams, counts.astype(np.int64))]
        return pa.record_batch([pa.array(branch[begins].astype(np.int64)), *packed], names=["branch", "grams", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, held = [], [], 0
        for batch in batches:
            out, at = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint64), 0
            for run in text_slices(batch.column(0)):
                found, ends = text_grams([t.lower() for t in run], depth)
                tagged = found << np.uint64(1) | np.repeat(out[at : at + len(run)], np.diff(ends))
                at += len(run)
                distinct, n = np.unique(tagged, return_counts=True)
                grams.append(distinct)
                counts.append(n)
                held += len(distinct)
                if held > _MERGE_AT:
                    distinct, n = _merged(grams, counts)
                    grams, counts, held = [distinct], [n], len(distinct)
                    if held > _MERGE_AT // 2:
                        yield dealt(distinct, n)
                        grams, counts, held = [], [], 0
        if grams:
            yield dealt(*_merged(grams, counts))

    return documents.select("text", "held_out").mapInArrow(count, "branch long, grams binary, counts binary")


def _numbers(packed: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed), kind)


def _gather_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole branches of a partition sorted by branch: distinct grams, their counts in training and
    in all documents, and what they pass up to the top of the tree."""

    def gathered(grams: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
        tagged, n = _merged([_numbers(grams, np.uint64)], [_numbers(counts, np.int64)])
        distinct, at = np.unique(tagged >> np.uint64(1), return_inverse=True)
        trained = np.bincount(at, n * (tagged & np.uint64(1) == 0), len(distinct))
        known = trained > 0
        nodes, weights = branch_weights(distinct[known], trained[known], SHARED, DEPTH)
        pairs, of_pair = np.unique(distinct[known] & np.uint64((1 << 8 * SHARED) - 1), return_inverse=True)
        columns = (distinct, trained, np.bincount(at, n, len(distinct)))
        sums = (np.concatenate([nodes, pairs.astype(np.int64) + (8 << 8 * SHARED)]), np.concatenate([weights, np.bincount(of_pair, trained[known], len(pairs))]))
        return pa.record_batch(
            [*(pa.array([c.tobytes()], pa.binary()) for c in columns), *(pa.array([x], pa.list_(k)) for x, k in zip(sums, (pa.int64(), pa.float64())))],
            names=["grams", "trained", "seen", "nodes", "sums"],
        )

    grams, counts, size, last, full = [], [], 0, None, 8 * _MERGE_AT
    for batch in batches:
        for branch, g, n in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= 8 * _BRANCH_GRAMS and branch != last:
                yield gathered(grams, counts)
                grams, counts, size, full = [], [], 0, 8 * _MERGE_AT
            grams.append(g)
            counts.append(n)
            size += len(g)
            last = branch
            if size > full:  # so that memory follows the distinct grams, not the tasks that sent them
                merged = _merged([_numbers(grams, np.uint64)], [_numbers(counts, np.int64)])
                grams, counts = ([x.tobytes()] for x in merged)
                size = len(grams[0])
                full = max(full, 2 * size)
    if grams:
        yield gathered(grams, counts)


def predict_grams(documents: DataFrame) -> DataFrame:
    """(gram, seen, log_p) for every gram of the documents: its number in all of them, and the log10
    probability of its last byte by the tree of those that are not `held_out`."""
    spark = documents.sparkSession
    path = scratch_path(spark, "branches")
    counted = count_grams(documents, DEPTH).repartition("branch").sortWithinPartitions("branch")
    counted.mapInArrow(_gather_branches, "grams binary, trained binary, seen binary, nodes array<long>, sums array<double>").write.parquet(path)
    branches = spark.read.parquet(path)
    # At most 9 * 256**SHARED sums, whatever the size of the corpus.
    sums = branches.select(F.explode(F.arrays_zip("nodes", "sums")).alias("x")).groupBy("x.nodes").agg(F.sum("x.sums").alias("sum")).toArrow()
    below = np.zeros(9 << 8 * SHARED)
    below[sums["nodes"].to_numpy()] = sums["sum"].to_numpy()
    below, pairs = below[: 8 << 8 * SHARED], below[8 << 8 * SHARED :]
    known = np.flatnonzero(pairs)
    top = spark.sparkContext.broadcast(ContextTree({SHARED - 1: (known.astype(np.uint64), pairs[known])}, SHARED - 1, below=below))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                grams, trained, seen = (np.frombuffer(x, k) for x, k in zip(row, (np.uint64, float, float)))
                known = trained > 0
                tree = ContextTree({DEPTH: (grams[known], trained[known])}, DEPTH, above=top.value)
                columns = (grams.view(np.int64), seen.astype(np.int64), tree.log10_probability(grams))
                yield pa.record_batch(list(map(pa.array, columns)), names=["gram", "seen", "log_p"])

    path = scratch_path(spark, "grams")
    branches.select("grams", "trained", "seen").mapInArrow(predict, "gram long, seen long, log_p double").write.parquet(path)
    return spark.read.parquet(path)


def split_frequent(grams: DataFrame, most: int) -> tuple[pa.Table, DataFrame]:
    """The `most` frequent grams or somewhat fewer, sorted, and all others."""
    size = F.floor(8 * F.log2("seen"))
    sizes, least, n = {r[0]: r[1] for r in grams.groupBy(size.alias("size")).count().collect()}, None, 0
    for s in sorted(sizes, reverse=True):
        n += sizes[s]
        if n > most:
            break
        least = s
    frequent = F.lit(False) if least is None else size >= least
    return grams.where(frequent).select("gram", "log_p").toArrow().sort_by("gram"), grams.where(~frequent)


def _gram_keys(grams: np.ndarray) -> pa.Array:
    """Grams as keys beside words: no word holds the byte 0xFF that they start with."""
    keys = np.full((len(grams), 9), 0xFF, np.uint8)
    keys[:, 1:] = grams.astype(">u8").view(np.uint8).reshape(-1, 8)
    return pa.Array.from_buffers(pa.binary(9), len(grams), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all white-space separated words of the lower-cased `text`s."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for run in text_slices(batch.column(0)):
                for text in run:
                    counts.update(text.lower().split())
                if len(counts) > _MERGE_AT // 4:
                    yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
                    counts.clear()
        yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(documents: DataFrame, folds: int = 10, held_out_fold: int = 0) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    Both models learn from the documents outside the held-out fold. `score` is the context
    tree's log10 probability of the lower-cased text and its end, `base_score` that of the
    words' frequencies. A null text counts as empty: it has one token, its end. Repeated
    rows give repeated results; other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    docs = documents.select("doc_id", "text", (fold("doc_id", folds) == held_out_fold).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    frequent, other_grams = split_frequent(predict_grams(docs), HOT_GRAMS)
    hot_grams = spark.sparkContext.broadcast((frequent["gram"].to_numpy().view(np.uint64), frequent["log_p"].to_numpy()))

    words = count_words(training).checkpoint()
    n_ends = training.count()
    distinct, tokens = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, tokens = distinct + (n_ends > 0), tokens + n_ends
    frequent = words.where(F.octet_length("word") <= HOT_WORD_BYTES).orderBy(F.desc("n"), "word").limit(HOT_WORDS).toArrow()
    hot = spark.sparkContext.broadcast(dict(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist())))

    def work(texts: list[bytes]) -> list:
        lowered = [t.lower() for t in texts]
        vocabulary, ids, ends = index_texts(t.split() for t in lowered)
        counts = np.array([hot.value.get(w, 0) for w in vocabulary], float)[ids] if vocabulary else np.zeros(0)
        known = counts > 0
        rare = np.flatnonzero(~known)
        rare_words = pa.array(vocabulary, pa.binary()).take(pa.array(ids[rare]))
        grams, gram_ends = text_grams(lowered, DEPTH)
        distinct_grams, at = np.unique(grams, return_inverse=True)
        hot_known, hot_logs = hot_grams.value
        place = np.searchsorted(hot_known, distinct_grams)
        is_hot = np.append(hot_known, np.uint64(1 << 63))[place] == distinct_grams
        rare_grams = np.flatnonzero(~is_hot[at])
        return [
            np.diff(ends) + 1,
            segment_sums(known.astype(np.int64), ends),
            segment_sums(np.where(known, np.log10(counts + 0.1), 0.0), ends),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, ends), pa.int32()), rare_words),
            segment_sums(np.where(is_hot, np.append(hot_logs, 0.0)[place], 0.0)[at], gram_ends),
            np.diff(gram_ends),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(rare_grams, gram_ends), pa.int32()), _gram_keys(grams[rare_grams])),
        ]

    scores = text_function("n_tokens long, n_known long, logs double, rare array<binary>, hot_score double, n_coded long, rare_grams array<binary>", work)
    scored = docs.select("doc_id", "held_out", scores("text").alias("r")).select("doc_id", "held_out", "r.*")
    scored = scored.withColumn("rare", F.concat("rare", "rare_grams"))
    # One row for each rare word or gram; only a document's first row carries its other columns.
    carried = ["doc_id", "held_out", "n_tokens", "n_known", "logs", "hot_score", "n_coded"]
    apart = scored.withColumn("row", F.monotonically_increasing_id()).select("row", *carried, F.posexplode_outer("rare").alias("place", "word"))
    first = F.coalesce(F.col("place"), F.lit(0)) == 0
    apart = apart.select("row", "word", *(F.when(first, F.col(c)).alias(c) for c in carried))
    gram_key = F.concat(F.lit(b"\xff"), F.unhex(F.lpad(F.hex("gram"), 16, "0")))
    known = words.withColumn("log_p", F.lit(None).cast("double")).union(other_grams.select(gram_key, F.lit(None).cast("long"), "log_p"))
    joined = apart.join(known, "word", "left")
    log = F.when(F.col("word").isNotNull() & F.col("log_p").isNull(), F.log10(F.coalesce("n", F.lit(0)) + 0.1))
    whole = joined.groupBy("row").agg(
        *(F.max(c).alias(c) for c in carried), F.count("n").alias("rare_known"), F.coalesce(F.sum(log), F.lit(0.0)).alias("rare_logs"),
        (F.max("hot_score") + F.coalesce(F.sum("log_p"), F.lit(0.0))).alias("score"),
    )
    every = float(np.log10(tokens + 0.1 * (distinct + 1)))
    end = float(np.log10(n_ends + 0.1))
    return whole.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("rare_known") + int(n_ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") + end - F.col("n_tokens") * every).alias("base_score"),
        "score", (-F.col("score") / float(np.log10(2)) / F.col("n_coded")).alias("bits_per_byte"),
    )
