"""Byte-level BPE encoding and decoding with every distinct word encoded once.

Documents are cut into words where white space begins, which are one pre-token or several.
Each scanned block of documents lists its distinct words and keeps, for every document,
the places of its words in that list. The lists are shuffled by a hash of the word, so
that equal words of all blocks meet and are encoded once; their ids go back to the blocks,
which put the documents together by position. Decoding looks the ids up in the
vocabulary's table of token bytes. Lists travel as packed columns, many words to a row.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.texts import WordIndex, pack_numbers, pack_strings, text_slices, unpack_numbers, unpack_strings

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary's texts were split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No pre-token reaches over the start of a word: white space stands alone but for a space
# that leads a word. The class is Unicode's white space, as the pattern's engine has it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
split_words = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]").findall
BLOCK_BYTES = 64 << 20  # a block ends when its texts reach this size
TEXT_BLOCK_BYTES = 24 << 20  # the same where the results hold the texts and ids themselves
BUCKETS = 512  # each block's words are dealt by their hash to so many parts, or to one a shuffle partition if those are more


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a vocabulary file of base64 tokens."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def word_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[tuple[int, list[str], list[tuple]]]:
    """(block, distinct words, parts) for each block of (doc_id, text) batches; a part has
    doc_ids, packed numbers of words and packed places of the words.

    The block's number depends on its words, so that a block that was read again in
    another order can't be mistaken for this one.
    """
    task = TaskContext.get()
    index, parts, size, number = WordIndex(), [], 0, 0

    def finished():
        words = index.words()
        seed = (task.partitionId() if task else 0) << 20 | number
        return xxhash.xxh64_intdigest("\0".join(words).encode(), seed) >> 1, words, parts

    for batch in batches:
        at = 0
        for run in text_slices(batch.column(1)):
            places = [index.add(split_words(text.decode("utf-8", "replace"))) for text in run]
            flat = np.fromiter(itertools.chain.from_iterable(places), np.uint32)
            parts.append((batch.column(0).slice(at, len(run)), pack_numbers(list(map(len, places))), pack_numbers(flat)))
            at, size = at + len(run), size + sum(map(len, run))
            if size >= block_bytes:
                yield finished()
                index, parts, size, number = WordIndex(), [], 0, number + 1
    if parts:
        yield finished()


def _list_words(batches: Iterator[pa.RecordBatch], block_bytes: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for block, words, _ in _blocks(batches, block_bytes):
        encoded = [w.encode() for w in words]
        bucket = np.fromiter(map(zlib.crc32, encoded), np.uint32, len(words)) % buckets
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        filled = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
        places = [order[cuts[b] : cuts[b + 1]] for b in filled]
        packed = [pack_strings([encoded[i] for i in p.tolist()]) for p in places]
        columns = [filled, [block] * len(filled), list(map(pack_numbers, places)), *([p[k] for p in packed] for k in (0, 1))]
        yield _batch(_WORDS, columns)


def _list_documents(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    for block, words, parts in _blocks(batches, block_bytes):
        for ids, counts, places in parts:
            owner = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            rest = [pa.array([block], pa.int64()), pa.array([len(words)], pa.int64()), pa.array([counts], pa.binary()), pa.array([places], pa.binary())]
            yield pa.record_batch([owner, *rest], names=["doc_ids", "block", "n_words", "counts", "places"])


_WORDS = {"bucket": pa.int32(), "block": pa.int64(), "places": pa.binary(), "lengths": pa.binary(), "contents": pa.binary()}


def _batch(fields: dict[str, pa.DataType], columns: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, fields.values())], names=list(fields))


def _joined(parts: list[pa.Array], kind: pa.DataType) -> pa.ChunkedArray:
    return pa.chunked_array(parts, kind)


def _list_column(cuts: np.ndarray, ids: bytes) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.frombuffer(ids, "<i4")))


def _text_column(cuts: np.ndarray, texts: bytes) -> pa.Array:
    offsets = pa.array(cuts, pa.int64()).buffers()[1]
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, offsets, pa.py_buffer(texts)).cast(pa.string())


def _digests(cuts: np.ndarray, data: bytes) -> pa.Array:
    data, ends = memoryview(data), cuts.tolist()
    return pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())


def encode_documents(documents: DataFrame, vocabulary_path: str, with_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256; or doc_id, ids, text.

    The digests are those of the ids as little-endian unsigned 32-bit integers and of the
    decoded bytes. With `with_text` the ids themselves and the decoded text are returned.
    A null text counts as empty and has no tokens. Repeated rows give repeated results;
    other columns are ignored. `documents` is read twice and must be stored rows: should
    the second reading differ, the job fails.
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary_path))
    docs = documents.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    block_bytes = TEXT_BLOCK_BYTES if with_text else BLOCK_BYTES
    buckets = max(BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    width = "<u2" if len(ranks.value) <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = word_encoder(ranks.value), {}
        for batch in batches:
            packed = []
            for lengths, contents in zip(batch["lengths"].to_pylist(), batch["contents"].to_pylist()):
                words = unpack_strings(lengths, contents)
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoder(word.decode()), width).tobytes()
                packed.append(pack_strings([known[word] for word in words]))
            yield pa.record_batch(
                [batch["block"], batch["places"], *(pa.array([p[k] for p in packed], pa.binary()) for k in (0, 1))],
                names=["block", "places", "lengths", "contents"],
            )

    def assemble(_, of_documents: pa.Table, of_words: pa.Table) -> pa.Table:
        token_bytes = {rank: token for token, rank in ranks.value.items()}
        n_words = max(of_documents["n_words"].to_pylist(), default=0)
        encoded, decoded = [b""] * n_words, [b""] * n_words
        found = 0
        for places, lengths, contents in zip(*(of_words[c].to_pylist() for c in ("places", "lengths", "contents"))):
            for place, ids in zip(unpack_numbers(places).tolist(), unpack_strings(lengths, contents)):
                numbers = np.frombuffer(ids, width)
                encoded[place] = numbers.astype("<u4").tobytes()
                decoded[place] = b"".join([token_bytes[i] for i in numbers.tolist()])
                found += 1
        if found != n_words:
            raise RuntimeError("the documents changed between two readings")
        # Documents are put together a few megabytes at a time, straight into Arrow columns.
        n_ids, n_bytes = (np.fromiter(map(len, words), np.int64, n_words) for words in (encoded, decoded))
        ids_of, texts_of = [], []
        for counts, places in zip(of_documents["counts"].to_pylist(), of_documents["places"].to_pylist()):
            flat = unpack_numbers(places)
            ends = np.concatenate([[0], np.cumsum(unpack_numbers(counts), dtype=np.int64)])
            for column, words, sizes in ((ids_of, encoded, n_ids), (texts_of, decoded, n_bytes)):
                cuts = np.concatenate([[0], np.cumsum(sizes[flat])])[ends]
                column.append((cuts, b"".join([words[i] for i in flat.tolist()])))
        own = of_documents["doc_ids"].combine_chunks().flatten()
        if with_text:
            columns = {
                "ids": _joined([_list_column(cuts // 4, data) for cuts, data in ids_of], pa.list_(pa.int32())),
                "text": _joined([_text_column(*part) for part in texts_of], pa.string()),
            }
        else:
            columns = {
                "n_tokens": _joined([pa.array(np.diff(cuts) // 4) for cuts, _ in ids_of], pa.int64()),
                "ids_sha256": _joined([_digests(*part) for part in ids_of], pa.string()),
                "decoded_sha256": _joined([_digests(*part) for part in texts_of], pa.string()),
            }
        return pa.table({"doc_id": own, **columns})

    words = docs.mapInArrow(partial(_list_words, block_bytes=block_bytes, buckets=buckets), "bucket int, block long, places binary, lengths binary, contents binary").repartition("bucket")
    encoded = words.mapInArrow(encode, "block long, places binary, lengths binary, contents binary")
    listed = docs.mapInArrow(partial(_list_documents, block_bytes=block_bytes), f"doc_ids array<{id_type}>, block long, n_words long, counts binary, places binary")
    returned = "ids array<int>, text string" if with_text else "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return listed.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(assemble, f"doc_id {id_type}, {returned}")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
