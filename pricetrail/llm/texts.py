"""Shared pieces of the text operators: Arrow batches, word indexes, hashed n-grams, row samples."""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts are worked on in slices of about this many bytes, whatever the Arrow batch holds.
SLICE_BYTES = 4 << 20


def text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in runs of about SLICE_BYTES; a null is an empty text."""
    run, size = [], 0
    for x in texts.cast(pa.binary()):
        run.append(x.as_py() or b"")
        size += len(run[-1])
        if size >= SLICE_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


# The field types that text functions return, in Spark and in Arrow.
FIELD_TYPES = {
    "long": (T.LongType(), pa.int64()),
    "int": (T.IntegerType(), pa.int32()),
    "double": (T.DoubleType(), pa.float64()),
    "boolean": (T.BooleanType(), pa.bool_()),
    "string": (T.StringType(), pa.string()),
    "binary": (T.BinaryType(), pa.binary()),
    "array<long>": (T.ArrayType(T.LongType()), pa.list_(pa.int64())),
    "array<binary>": (T.ArrayType(T.BinaryType()), pa.list_(pa.binary())),
}


def text_function(schema: str, work: Callable[[list[bytes]], list]) -> Callable[[Column | str], Column]:
    """A column function from a text to a struct of `schema` ("name type, name type").

    `work` gets a list of texts as UTF-8 bytes and returns one array or list per field.
    """
    fields = [field.split() for field in schema.split(", ")]
    kinds = [(name, FIELD_TYPES[kind][1]) for name, kind in fields]

    def apply(texts: pa.Array) -> pa.Array:
        as_arrow = lambda values, kind: values if isinstance(values, pa.Array) else pa.array(values, type=kind)
        parts = [
            pa.StructArray.from_arrays([as_arrow(c, k) for c, (_, k) in zip(work(run), kinds)], fields=list(pa.struct(kinds)))
            for run in text_slices(texts)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(kinds))

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    returns = T.StructType([T.StructField(name, FIELD_TYPES[kind][0]) for name, kind in fields])
    return lambda text: F.arrow_udf(apply, returns)(text)


def fold(key: Column | str, folds: int) -> Column:
    """crc32 of the key as text, modulo `folds`; a null key counts as an empty text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


class WordIndex:
    """Numbers the distinct words of many texts in order of appearance."""

    def __init__(self) -> None:
        self._ids: defaultdict = defaultdict(itertools.count().__next__)

    def add(self, words: list) -> list[int]:
        return list(map(self._ids.__getitem__, words))

    def words(self) -> list:
        return list(self._ids)

    def __len__(self) -> int:
        return len(self._ids)


def index_texts(word_lists: Iterator[list]) -> tuple[list, np.ndarray, np.ndarray]:
    """Distinct words, the word number of every token, and where each text's tokens start (and end)."""
    index, ids, ends = WordIndex(), [], [0]
    for words in word_lists:
        ids.append(np.array(index.add(words), np.int64))
        ends.append(ends[-1] + len(words))
    return index.words(), np.concatenate(ids) if ids else np.zeros(0, np.int64), np.array(ends)


def segment_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of values[ends[i]:ends[i + 1]], zero for empty runs."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[ends[1:]] - total[ends[:-1]]


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, low bytes first and then the higher ones, which compress well apart."""
    planes = np.ascontiguousarray(np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pack_strings(strings: list[bytes]) -> tuple[bytes, bytes]:
    """Packed lengths and packed contents."""
    lengths = np.fromiter(map(len, strings), np.uint32, len(strings))
    return pack_numbers(lengths), zstandard.ZstdCompressor(level=1).compress(b"".join(strings))


def unpack_strings(lengths: bytes, contents: bytes) -> list[bytes]:
    ends = np.cumsum(unpack_numbers(lengths), dtype=np.int64).tolist()
    whole = zstandard.ZstdDecompressor().decompress(contents)
    return [whole[a:b] for a, b in zip([0, *ends], ends)]


class WordGrams:
    """Hashed features of distinct words: the word itself and its 2- to 4-grams.

    Each word stands between a start and an end mark, so that grams holding a mark are
    its prefixes and suffixes. A feature is a number below 2**bits.
    """

    SIZES = (2, 3, 4)

    def __init__(self, words: list[bytes], bits: int) -> None:
        text = np.frombuffer(b"".join([b"\x02%b\x03" % w for w in words]) + b"\0\0\0", np.uint8).astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.starts = np.cumsum(lengths) - lengths
        size = int(lengths.sum())
        self.word_of = np.repeat(np.arange(len(words)), lengths)
        left = (self.starts + lengths)[self.word_of] - np.arange(size)
        self.grams, self.n_features = [], np.ones(len(words))
        for n in self.SIZES:
            packed = np.full(size, n, np.uint64)
            for k in range(n):
                packed = packed << np.uint64(8) | text[k : k + size]
            at = np.flatnonzero(left >= n)
            hashed = (packed[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
            self.grams.append((hashed.astype(np.int64), self.word_of[at]))
            self.n_features += np.maximum(lengths - n + 1, 0)
        whole = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
        self.grams.append(((whole * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64), np.arange(len(words))))
        self.n_words, self.size = len(words), 1 << bits

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Each word's sum of its features' weights."""
        return sum(np.bincount(word, weights[feature], self.n_words) for feature, word in self.grams)

    def gradient(self, of_words: np.ndarray) -> np.ndarray:
        """The transpose of scores(): what each feature gathers from its words."""
        return sum(np.bincount(feature, of_words[word], self.size) for feature, word in self.grams)


def sample_per_class(rows: DataFrame, label: str, per_class: int, *key: str) -> DataFrame:
    """About `per_class` rows of each label, chosen by a hash of `key`, the same ones in every run.

    Rows with equal keys are chosen together. Labels are assumed to be few.
    """
    shares = {r[0]: min(1.0, per_class / r[1]) for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not shares:
        return rows.limit(0)
    chance = F.pmod(F.xxhash64(*key, F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    keep = F.lit(False)
    for value, share in shares.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (chance < share))
    return rows.where(keep)
