"""Removes passages that occur twice or more anywhere in the corpus, by suffix arrays of shards.

Equal strings of WIDTH bytes must meet in one shard. Every such string is named by the
least hash of the GRAM-byte strings inside it; neighbouring strings mostly share their
name, so a text falls into runs of strings with one name. The PROBE-byte strings inside a
repeated string are repeated too, so only strings in which the names of all of these occur
again can be repeats, and runs are cut down to them. Copies of a passage thereby
mostly give equal runs, wherever they begin and end. These are told by their digests. For
the others, mostly where copies begin to differ, all runs of the name go to one shard,
which sorts their suffixes and marks what has WIDTH bytes in common with a neighbour. A
name with more runs than a few shards hold, as a line has that stands in very many texts,
is not sorted in one place: its strings are counted by their own hashes instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.suffix_array import repeated_starts
from pricetrail.llm.texts import pack_strings, text_slices, unpack_strings
from pricetrail.session import scratch_path

WIDTH = 200
PROBE = 132
GRAM = 64
SHARD_BYTES = 512 << 10
CROWDED_SHARDS = 4  # a name whose distinct runs would fill more shards than this is crowded
COMMON = 10_000  # occurrences of a string in runs with crowded names
PIECE_BYTES = 128 << 10  # hashed at a time, so that the hashes stay in a processor's cache
FILTER_BITS = 27  # of the fixed-size filter of names that occur again
BITMAP_BITS = 15  # of one of Spark's bitmaps, which together make up the filter
UNCUT_ROWS = 1000  # documents without a repeat that are finished at a time

_BASE = 0x9E3779B97F4A7C15


def _gram_hashes(stream: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on, doubling the length step by step."""
    hashed, reach, factor = (stream.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE), 1, _BASE
    while reach < GRAM:
        hashed = hashed[:-reach] * np.uint64(factor) + hashed[reach:]
        factor, reach = factor * factor % (1 << 64), reach * 2
    hashed ^= hashed >> np.uint64(31)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    return hashed ^ (hashed >> np.uint64(32))


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _spread(least: np.ndarray) -> np.ndarray:
    """Names from least hashes. Those are small numbers, whose leading bits alone would tell few of them apart."""
    return least * np.uint64(_BASE)


def named_runs(texts: list[bytes], width: int = WIDTH, wanted: bytes | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of `width` bytes with one name: text, first and last start in it, name, and
    whether the run may repeat a string within itself. With the filter `wanted`, only strings whose probes it
    lets through. Whole texts are taken PIECE_BYTES or more at a time."""
    piece = np.cumsum([0, *map(len, texts)]) // PIECE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
    found = [(begin, _runs_of_piece(texts[begin:end], width, wanted)) for begin, end in zip(cuts, cuts[1:])]
    return np.concatenate([runs[0] + begin for begin, runs in found]), *(np.concatenate([runs[k] for _, runs in found]) for k in range(1, 5))


def _runs_of_piece(texts: list[bytes], width: int, wanted: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = np.maximum(lengths - width + 1, 0)
    if not counts.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    hashed = _gram_hashes(np.frombuffer(b"".join(texts), np.uint8))
    least = _least_in_window(hashed, width - GRAM + 1)
    base = np.cumsum(lengths) - lengths
    text_of = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(text_of)) + np.repeat(base - (np.cumsum(counts) - counts), counts)
    names = least[at]
    changes = (names[1:] != names[:-1]) | (text_of[1:] != text_of[:-1])
    if wanted is not None:
        hopeful = _probes_pass(hashed, width, wanted)[at]
        changes |= hopeful[1:] != hopeful[:-1]
    begins = np.flatnonzero(np.concatenate([[True], changes]))
    ends = np.append(begins[1:], len(names)) - 1
    # The least gram leaves with the string that starts with it, unless an equal one follows.
    again = names == hashed[at]
    again[ends] = False
    again = np.logical_or.reduceat(again, begins)
    if wanted is not None:
        kept = hopeful[begins]
        begins, ends, again = begins[kept], ends[kept], again[kept]
    texts_of_runs = text_of[begins]
    return texts_of_runs, at[begins] - base[texts_of_runs], at[ends] - base[texts_of_runs], _spread(names[begins]), again


def _probes_pass(hashed: np.ndarray, width: int, wanted: bytes) -> np.ndarray:
    """For each string of `width` bytes whether the filter lets the names of all PROBE-byte strings in it through."""
    names = _least_in_window(hashed, PROBE - GRAM + 1)
    begins = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    missing = np.repeat(~_passes(_spread(names[begins]), wanted), np.diff(np.append(begins, len(names))))
    total = np.concatenate([[0], np.cumsum(missing)])
    inside = width - PROBE + 1
    return total[inside:] == total[:-inside]


def _count_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in text_slices(batch.column(0)):
            *_, names, again = named_runs(run, PROBE)
            distinct, at = np.unique(names, return_inverse=True)
            n = np.bincount(at, 1.0 + again, len(distinct)).astype(np.int64)
            yield pa.record_batch([pa.array(distinct.view(np.int64)), pa.array(n)], names=["name", "n"])


def _name_filter(names: DataFrame, total: str) -> tuple[bytes, int]:
    """A bit for each leading FILTER_BITS bits of the `name`s, a fixed size for any number of them,
    and the sum of the column `total`."""
    slot = F.shiftrightunsigned("name", 64 - FILTER_BITS)
    low = slot.bitwiseAND((1 << BITMAP_BITS) - 1)
    maps = names.groupBy(F.shiftright(slot, BITMAP_BITS).alias("part")).agg(F.bitmap_construct_agg(low).alias("bits"), F.sum(total)).collect()
    size = 1 << (BITMAP_BITS - 3)
    out = bytearray(1 << (FILTER_BITS - 3))
    for part, bits, _ in maps:
        out[part * size : (part + 1) * size] = bits
    return bytes(out), sum(n for *_, n in maps)


def _passes(names: np.ndarray, wanted: bytes) -> np.ndarray:
    """Which names the filter lets through: all that are in it, and a few others."""
    slot = (names >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (np.frombuffer(wanted, np.uint8)[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _found_runs(texts: list[bytes], probes: bytes, names_wanted: bytes | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Text, start, name, bytes and digest of each run that may be repeated, or of those whose name the second filter
    lets through, and whether it may repeat a string within itself."""
    text, begin, end, names, again = named_runs(texts, WIDTH, probes)
    hit = np.flatnonzero(_passes(names, names_wanted)) if names_wanted else np.arange(len(names))
    runs = [texts[t][b : e + WIDTH] for t, b, e in zip(text[hit].tolist(), begin[hit].tolist(), end[hit].tolist())]
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, runs), np.uint64, len(runs)).view(np.int64)
    return text[hit], begin[hit], names[hit].view(np.int64), runs, digests, again[hit]


def _covered(marks: np.ndarray) -> tuple[list[int], list[int]]:
    """The stretches covered by strings of WIDTH bytes that start at the marks."""
    starts = np.flatnonzero(marks)
    if not len(starts):
        return [], []
    gaps = np.flatnonzero(np.diff(starts) > WIDTH)
    return starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, len(starts) - 1)] + WIDTH).tolist()


_MARKED = {"name": pa.int64(), "digest": pa.int64(), "begins": pa.list_(pa.int64()), "ends": pa.list_(pa.int64())}


def _mark_shard(runs: dict[tuple[int, int], bytes]) -> pa.RecordBatch:
    """What is repeated of each distinct run, by name and digest."""
    # Texts are UTF-8, which has no byte 0xFE or 0xFF: zero bytes make room for the end mark.
    stream = np.frombuffer(b"\xff".join(runs.values()) + b"\xff", np.uint8)
    stream = np.append(np.where(stream == 0, 0xFE, stream), 0).astype(np.uint8)
    marks, at, out = repeated_starts(stream, WIDTH), 0, []
    for (name, digest), run in runs.items():
        begins, ends = _covered(marks[at : at + len(run) - WIDTH + 1])
        if begins:
            out.append((name, digest, begins, ends))
        at += len(run) + 1
    return pa.record_batch([pa.array([r[k] for r in out], kind) for k, kind in enumerate(_MARKED.values())], names=list(_MARKED))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers a partition's rows, sorted by shard, into whole shards of SHARD_BYTES or more."""
    runs, size, last = {}, 0, None
    for batch in batches:
        for shard, names, digests, lengths, contents in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SHARD_BYTES and shard != last:
                yield _mark_shard(runs)
                runs, size = {}, 0
            for key, run in zip(zip(names, digests), unpack_strings(lengths, contents)):
                if key not in runs:
                    runs[key] = run
                    size += len(run)
            last = shard
    if runs:
        yield _mark_shard(runs)


def _strings(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run, start in it and hash of every string of WIDTH bytes in the runs."""
    lengths = np.fromiter(map(len, runs), np.int64, len(runs))
    counts = lengths - WIDTH + 1
    run = np.repeat(np.arange(len(runs)), counts)
    start = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = start + (np.cumsum(lengths) - lengths)[run]
    grams, hashed = _gram_hashes(np.frombuffer(b"".join(runs), np.uint8)), np.zeros(len(run), np.uint64)
    for step in [*range(0, WIDTH - GRAM, GRAM), WIDTH - GRAM]:
        hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(_BASE) + grams[at + step]
    return run, start, hashed


def searched_names(distinct: DataFrame) -> DataFrame:
    """Names under which a string may be repeated that no copy of its whole run shows, with the bytes of their distinct runs.

    A name with a single run is none of them, unless the run may repeat a string within itself.
    """
    names = distinct.groupBy("name").agg(F.sum("n").alias("n"), F.min("copies").alias("copies"), F.sum("length").alias("length"))
    return names.where("n > 1 and copies = 1").select("name", "length")


def remove_stretches(text: bytes, begins: list[int], ends: list[int]) -> tuple[bytes, int, int]:
    """What is left of the text, and the number of bytes and of separate stretches removed."""
    kept, at, removed, spans, last = [], 0, 0, 0, -1
    for begin, end in sorted(zip(begins, ends)):
        if begin > last:
            spans += 1
            kept.append(text[at:begin])
        removed += max(0, end - max(begin, last if last > 0 else 0))
        last = max(last, end)
        at = max(at, end)
    return b"".join([*kept, text[at:]]), removed, spans


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in text_slices(batch["text"]):
            rows = batch.slice(at, len(texts))
            at += len(texts)
            left = [remove_stretches(t, b or [], e or []) for t, b, e in zip(texts, rows["begins"].to_pylist(), rows["ends"].to_pylist())]
            yield pa.record_batch(
                [
                    rows["doc_id"],
                    pa.array(list(map(len, texts)), pa.int64()),
                    pa.array([r for _, r, _ in left], pa.int64()),
                    pa.array([s for *_, s in left], pa.int64()),
                    pa.array([hashlib.sha256(k).hexdigest() for k, *_ in left], pa.string()),
                    pa.array([k for k, *_ in left], pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    Every byte inside a string of WIDTH bytes that also starts anywhere else, in the same
    document or another, is removed; `kept` holds the bytes left, which may cut a character.
    A null text counts as empty. Repeated rows are repeats of each other. `documents` is
    read several times and must be stored rows. Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    names = documents.select("text").mapInArrow(_count_names, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    again = spark.sparkContext.broadcast(_name_filter(names.where("n > 1"), "n")[0])

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                text, start, name, runs, digest, repeats = _found_runs(texts, again.value)
                rows = batch.column(0).take(pa.array(text + at))
                rest = [pa.array(x) for x in (start, np.fromiter(map(len, runs), np.int64, len(runs)), name, digest, 1 + repeats)]
                yield pa.record_batch([rows, *rest], names=["row", "start", "length", "name", "digest", "n"])
                at += len(texts)

    path = scratch_path(spark, "runs")
    docs.select("row", "text").mapInArrow(list_runs, "row long, start long, length long, name long, digest long, n long").write.parquet(path)
    runs = spark.read.parquet(path)
    path = scratch_path(spark, "distinct-runs")
    grouped = runs.groupBy("name", "digest")
    grouped.agg(F.count(F.lit(1)).alias("copies"), F.sum("n").alias("n"), F.max("length").alias("length"), F.min("row").alias("row")).write.parquet(path)
    distinct = spark.read.parquet(path)
    path = scratch_path(spark, "searched-names")
    searched_names(distinct).write.parquet(path)
    to_search = spark.read.parquet(path)
    bits, size = _name_filter(to_search, "length")
    searched = spark.sparkContext.broadcast(bits)
    shards = 1 + size // SHARD_BYTES
    # One document sends each run that has copies, told by a filter over run and document together.
    sender = F.col("digest").bitwiseXOR(F.xxhash64("row")).alias("name")
    senders = spark.sparkContext.broadcast(_name_filter(distinct.select(sender, "copies"), "copies")[0])

    crowded = {r[0] for r in to_search.where(F.col("length") > CROWDED_SHARDS * SHARD_BYTES).select("name").collect()}

    def own_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[tuple[int, int], bytes]]:
        """For each slice, the runs that these documents are to send, by name and digest."""
        sent: set[tuple[int, int]] = set()
        for batch in batches:
            rows = np.array([xxhash.xxh64_intdigest(row.to_bytes(8, "little"), 42) for row in batch.column(0).to_pylist()], np.uint64)
            at = 0
            for texts in text_slices(batch.column(1)):
                text, _, name, found, digest, _ = _found_runs(texts, again.value, searched.value)
                sends = _passes(digest.view(np.uint64) ^ rows[text + at], senders.value)
                at += len(texts)
                keys = zip(name.tolist(), digest.tolist())
                new = {key: run for key, run, own in zip(keys, found, sends.tolist()) if own and key not in sent}
                sent.update(new)
                yield new

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each slice and shard, with its runs."""
        for new in own_runs(batches):
            dealt: dict[int, list] = {}
            for key in new:
                if key[0] not in crowded:
                    dealt.setdefault(key[0] % shards, []).append(key)
            packed = [pack_strings([new[key] for key in keys]) for keys in dealt.values()]
            columns = [list(dealt), *([[key[k] for key in keys] for keys in dealt.values()] for k in (0, 1)), *([p[k] for p in packed] for k in (0, 1))]
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["shard", "names", "digests", "lengths", "contents"])

    def send_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each string in a run with a crowded name."""
        for new in own_runs(batches):
            keys = [key for key in new if key[0] in crowded]
            if keys:
                run, start, hashed = _strings([new[key] for key in keys])
                name, digest = np.array(keys, np.int64).T
                yield pa.record_batch(list(map(pa.array, (name[run], digest[run], start, hashed.view(np.int64)))), names=["name", "digest", "begin", "string"])

    sent = docs.select("row", "text").mapInArrow(send_runs, "shard long, names array<long>, digests array<long>, lengths binary, contents binary")
    sorted_runs = sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(_mark, "name long, digest long, begins array<long>, ends array<long>")
    whole = distinct.where("copies > 1").select("name", "digest", F.array(F.lit(0).cast("long")).alias("begins"), F.array("length").alias("ends"))
    marked = whole.union(sorted_runs)
    if crowded:
        path = scratch_path(spark, "strings")
        docs.select("row", "text").mapInArrow(send_strings, "name long, digest long, begin long, string long").write.parquet(path)
        strings = spark.read.parquet(path)
        key, repeated = ["name", "string"], strings.groupBy("name", "string").count().where("count > 1")
        # Few strings are as common as this; they are broadcast, so that no task gets all rows of one.
        common = F.broadcast(repeated.where(F.col("count") > COMMON))
        others = strings.join(common, key, "left_anti").join(repeated.where(F.col("count") <= COMMON), key, "left_semi")
        found = strings.join(common, key, "left_semi").unionByName(others)
        begins = found.groupBy("name", "digest").agg(F.collect_list("begin").alias("begins"))
        marked = marked.union(begins.select("name", "digest", "begins", F.transform("begins", lambda x: x + WIDTH).alias("ends")))
    moved = lambda column: F.transform(column, lambda x: x + F.col("start"))
    found = runs.select("row", "start", "name", "digest").join(marked, ["name", "digest"]).select("row", moved("begins").alias("begins"), moved("ends").alias("ends"))
    path = scratch_path(spark, "repeated-stretches")
    found.groupBy("row").agg(F.flatten(F.collect_list("begins")).alias("begins"), F.flatten(F.collect_list("ends")).alias("ends")).write.parquet(path)
    stretches = spark.read.parquet(path)
    # Documents without a repeat, which are most, pass by the join; their texts are not shuffled.
    cut = spark.sparkContext.broadcast(_name_filter(stretches.select(F.xxhash64("row").alias("name"), F.lit(1).alias("n")), "n")[0])

    def may_be_cut(rows: pa.Array) -> pa.Array:
        return pa.array(_passes(rows.to_numpy(zero_copy_only=False).view(np.uint64), cut.value))

    may_be_cut.__annotations__ = {"rows": pa.Array, "return": pa.Array}

    def finish_uncut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The documents that the join leaves out. They are told here, as a filter before would keep a second Python process."""
        for batch in batches:
            for at in range(0, batch.num_rows, UNCUT_ROWS):
                rows = batch.slice(at, UNCUT_ROWS)
                rows = rows.filter(pc.invert(may_be_cut(rows["key"])))
                nothing = pa.nulls(rows.num_rows, pa.list_(pa.int64()))
                yield from _finish(iter([pa.record_batch([rows["doc_id"], rows["text"], nothing, nothing], names=["doc_id", "text", "begins", "ends"])]))

    key = F.xxhash64("row")
    joined = docs.where(F.arrow_udf(may_be_cut, "boolean")(key)).join(stretches, "row", "left").select("doc_id", "text", "begins", "ends")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return joined.mapInArrow(_finish, schema).union(docs.select("doc_id", "text", key.alias("key")).mapInArrow(finish_uncut, schema))
