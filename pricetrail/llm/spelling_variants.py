"""Group spelling variants: words that differ by one letter, led by the most frequent one.

Near words are found by pivotal grams. Every word's pairs of letters are ordered from rare to
common; the first three (and others as rare as the third) are its prefix, and its pivots are
the two of them that do not overlap and are rarest together. One edit destroys one pivot at most.
So the other pivot is in the prefix of the near word, or the same holds with the two
words swapped.

Where a pivot survives, the letters on one side of it are unchanged and keep their position,
counted from that side. On the other side the edit falls into one half, and the other half is
unchanged too. Pivots and prefix grams are therefore joined on all these letters, which keeps
the groups small in a large vocabulary. Every candidate is verified by its edit distance.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.session import scratch_path

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
# One in this many words of a document, by its hash, loses a letter.
DROP_ONE_IN = 199
# A task passes its counts on when it holds this many words.
HELD_WORDS = 400_000


def without_letter(run: str, start: int) -> str:
    """The run, or for one hash in DROP_ONE_IN the run without one letter; `start` is the crc32 of what precedes it."""
    code = zlib.crc32(run.encode(), start)
    if code % DROP_ONE_IN:
        return run
    at = code % len(run)
    return run[:at] + run[at + 1 :]


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): the words of at least `least_letters` letters that occur at least `least_count` times.

    A word's occurrences in one document share their hash, so each document counts its distinct
    words first. A null id counts as an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        pack = lambda: pa.record_batch([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for name, body in zip(batch.column(0), batch.column(1)):
                start = zlib.crc32(f"{name.as_py() or ''}:".encode())
                runs = Counter(map(re.Match.group, RUN.finditer((body.as_py() or "").translate(LOWER))))
                for run, n in runs.items():
                    # One letter at most is dropped, so a shorter run cannot become a word.
                    if len(run) >= least_letters:
                        held[without_letter(run, start)] += n
                if len(held) >= HELD_WORDS:
                    yield pack()
                    held.clear()
        if held:
            yield pack()

    rows = docs.select(F.col(key).cast("string"), F.col(text)).mapInArrow(count, "word string, n long")
    counted = rows.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least_count)


def halves(length: int, spare: int) -> set[int]:
    """The possible lengths of the first half of a side that is as long as `length`, or one letter off."""
    return {(n + spare) // 2 for n in (length - 1, length, length + 1) if n >= 0}


class GramIndex:
    """Chooses a word's rare letter pairs and names the unchanged letters around them."""

    def __init__(self, frequency: dict[str, int]) -> None:
        self.frequency = frequency

    def prefix(self, word: str) -> list[tuple[int, str, int]]:
        """(frequency, gram, position) of the rarest three grams and of all that tie with the third."""
        grams = sorted((self.frequency[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
        return [g for g in grams if g[:2] <= grams[min(2, len(grams) - 1)][:2]]

    def pivots(self, word: str) -> tuple[int, int]:
        """Positions of the two rarest disjoint grams of the prefix, by a pass from left to right.

        `one` is the rarest gram that ended before the current one, `two` the best pair so far.
        """
        by_position = sorted((position, cost) for cost, _, position in self.prefix(word))
        one = two = None
        waiting: list[tuple[int, int]] = []
        for position, cost in by_position:
            while waiting and waiting[0][1] + 2 <= position:
                ended = waiting.pop(0)
                one = ended if one is None else min(one, ended)
            if one is not None:
                pair = (one[0] + cost, one[1], position)
                two = pair if two is None else min(two, pair)
            waiting.append((cost, position))
        return two[1], two[2]

    def pivot_keys(self, word: str) -> list[str]:
        """An edit after the first pivot leaves the letters before it; any other edit leaves those after the second."""
        first, second = self.pivots(word)
        after, before = (len(word) - first - 2) // 2, second // 2
        return [
            f"a{first}|{word[: first + 2 + after]}",
            f"b{first}|{word[: first + 2]}|{word[first + 2 + after :]}",
            f"c{word[:before]}|{word[second:]}",
            f"d{len(word) - second}|{word[before:]}",
        ]

    def prefix_keys(self, word: str) -> set[str]:
        """The keys that the pivots of a near word can have, for every gram of the prefix."""
        keys, size = set(), len(word)
        for _, _, at in self.prefix(word):
            rest = size - at - 2
            keys.update(f"a{at}|{word[: at + 2 + h]}" for h in halves(rest, 0))
            keys.update(f"b{at}|{word[: at + 2]}|{word[size - h :]}" for h in halves(rest, 1) if h <= rest)
            keys.update(f"c{word[:h]}|{word[at:]}" for h in halves(at, 0))
            keys.update(f"d{size - at}|{word[at - h :]}" for h in halves(at, 1) if h <= at)
        return keys


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two of the stored `words` that are one edit apart, in both directions.

    Words have four letters or more. The letter pairs of the alphabet are some thousands, so
    their frequencies go to every task.
    """
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.col("word").substr(i, F.lit(2)))).alias("gram"))
    index = GramIndex({r["gram"]: r["count"] for r in pairs.groupBy("gram").count().collect()})

    def keys(name: str):
        def name_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [list(getattr(index, name)(w)) for w in batch.column(0).to_pylist()]
                at = pa.array([i for i, ks in enumerate(found) for _ in ks], pa.int64())
                yield pa.record_batch(
                    [pa.array([k for ks in found for k in ks], pa.string()), batch.column(0).take(at), batch.column(1).take(at)],
                    ["key", "word", "n"],
                )

        hashed = words.select("word", "n").mapInArrow(name_keys, "key string, word string, n long")
        return hashed.withColumn("key", F.xxhash64("key"))

    theirs = keys("prefix_keys").select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    close = (F.abs(F.length("word") - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1)
    # Spark takes the many keys for as small as the words, so it would broadcast them.
    found = keys("pivot_keys").hint("merge").join(theirs, "key").where(close).select("word", "n", "other", "other_n")
    return found.union(found.select("other", "other_n", "word", "n")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for stored (word, form) links: the last word that each chain of forms leads to.

    Every round doubles the steps taken. Forms grow at least fivefold in frequency, so chains
    are short and few rounds are needed. Links grow with the vocabulary, so they are never broadcast.
    """
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        path = scratch_path(spark, "word-roots")
        roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(path)
        stored = spark.read.parquet(path)
        roots = stored.select("word", "root")
        if stored.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the documents.

    A word's form is its most frequent near word (of equals the first in code-point order), if
    that occurs at least `times` as often. Null texts have no words; repeated rows count.
    """
    spark = docs.sparkSession
    path, formed = scratch_path(spark, "words"), scratch_path(spark, "word-forms")
    count_words(docs).write.parquet(path)
    words = spark.read.parquet(path)
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    form_n = -F.col("best.less")
    leads = form_n >= times * F.col("n")
    words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, form_n).alias("form_n"),
    ).write.parquet(formed)
    variants = spark.read.parquet(formed)
    roots = follow_forms(variants.where("form IS NOT NULL"))
    return variants.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
