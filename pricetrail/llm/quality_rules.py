"""Quality filter: fixed text rules, then a trained and calibrated n-gram classifier.

The rules count words, symbols, repeated lines and repeated three-word windows. The
classifier is a logistic regression over hashed words and character n-grams, trained on
labelled documents; its scores are calibrated to probabilities on documents it has not
seen, so that a fixed threshold means the same for every model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.texts import WordGrams, index_texts, segment_sums, text_function

BITS = 16
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_QUALITY = 0.5
SYMBOLS = b"#*$%&|<>"

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_STARTS_CODE_POINT = (np.arange(256) & 0xC0) != 0x80


def repeated_window_words(ids: np.ndarray, ends: np.ndarray, width: int = 3) -> np.ndarray:
    """Per text, the words inside a window of `width` words that occurs twice or more in that text."""
    text_of = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    n = len(ids) - width + 1
    if n <= 0:
        return np.zeros(len(ends) - 1, np.int64)
    window = ids[:n]
    for k in range(1, width):
        window = pd.factorize(window * (int(ids.max()) + 1) + ids[k : n + k])[0]
    inside = text_of[:n] == text_of[width - 1 :]
    repeated = inside.copy()
    repeated[inside] = pd.Series(window[inside] * len(ends) + text_of[:n][inside]).duplicated(keep=False).to_numpy()
    covered = np.zeros(len(ids), bool)
    for k in range(width):
        covered[k : n + k] |= repeated
    return segment_sums(covered.astype(np.int64), ends)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0  # calibration: probability = logistic(slope * score + offset)
    offset: float = 0.0

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -30, 30)))

    def score(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        grams = WordGrams(words, BITS)
        total = segment_sums(grams.scores(self.weights)[ids], ends) if words else np.zeros(len(ends) - 1)
        return total / np.maximum(segment_sums(grams.n_features[ids], ends) if words else total, 1) + self.bias

    def judge(self, texts: list[bytes]) -> list:
        """The fields of QUALITY_FIELDS for each text."""
        words, ids, ends = index_texts(text.split() for text in texts)
        raw = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)
        chars = segment_sums((_STARTS_CODE_POINT & ~_SPACE)[raw].astype(np.int32), text_ends)
        symbols = segment_sums(_SYMBOL[raw].astype(np.int32), text_ends)
        n_words, repeats = np.diff(ends), repeated_window_words(ids, ends)
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
        quality = self.probability(self.score(words, ids, ends))
        return [n_words, chars, symbols, list(map(repeated_lines, texts)), repeats, failed, quality, ~failed & (quality >= MIN_QUALITY)]


QUALITY_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
    " quality double, kept boolean"
)


def _fit(grams: WordGrams, ids, ends, labels, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression on each text's mean feature, by adaptive gradient steps."""
    size = np.maximum(segment_sums(grams.n_features[ids], ends), 1)
    weights, bias, seen, seen_bias = np.zeros(grams.size), 0.0, np.full(grams.size, 1e-12), 1e-12
    text_of = np.repeat(np.arange(len(labels)), np.diff(ends))
    for _ in range(steps):
        score = segment_sums(grams.scores(weights)[ids], ends) / size + bias
        error = (labels - 1 / (1 + np.exp(-np.clip(score, -30, 30)))) / len(labels)
        up = grams.gradient(np.bincount(ids, (error / size)[text_of], grams.n_words)) - 1e-9 * weights
        seen += up * up
        seen_bias += error.sum() ** 2
        weights += 2.0 * up / np.sqrt(seen)
        bias += 0.3 * error.sum() / np.sqrt(seen_bias)
    return weights, bias


def train(texts: list[bytes], labels: list[int], steps: int = 40) -> QualityModel:
    """Fit on four fifths of the texts and calibrate on the rest."""
    y = np.array(labels, float)
    if not len(y):
        return QualityModel(np.zeros(1 << BITS), bias=1.0)
    held = np.arange(len(y)) % 5 == 4
    words, ids, ends = index_texts(texts[i].split() for i in np.flatnonzero(~held))
    if not words:
        return QualityModel(np.zeros(1 << BITS), bias=1.0)
    model = QualityModel(*_fit(WordGrams(words, BITS), ids, ends, y[~held], steps))
    words, ids, ends = index_texts(texts[i].split() for i in np.flatnonzero(held))
    if words and 0 < y[held].sum() < held.sum():
        model.slope, model.offset = calibrate(model.score(words, ids, ends), y[held])
    return model


def calibrate(score: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from scores to labels, by Newton steps.

    The targets are drawn in slightly from 0 and 1, which keeps the slope finite when the
    scores separate the classes.
    """
    good = labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x = np.stack([score / (score.std() + 1e-9), np.ones_like(score)], axis=1)
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        move = np.linalg.solve(curve, x.T @ (target - p) - 1e-6 * at)
        at += move * min(1.0, 2.0 / (np.abs(move).max() + 1e-9))
    return float(at[0] / (score.std() + 1e-9)), float(at[1])


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[bytes], list[int]]:
    """About `rows` whole texts with their labels, chosen by a hash of the id.

    The sampled labels are few enough to broadcast, so the documents aren't shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30) < share)
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toArrow().to_pylist()
    found.sort(key=lambda r: (str(r["doc_id"]), r["text"] or ""))
    return [(r["text"] or "").encode() for r in found], [int(r["label"]) for r in found]


def filter_quality(documents: DataFrame, labels: DataFrame, training_rows: int = 2500) -> DataFrame:
    """One row per document: doc_id and QUALITY_FIELDS.

    `labels` holds (doc_id, quality 0 or 1); the classifier is trained on about
    `training_rows` of them. Repeated rows give repeated results; a null or empty text has
    no words and fails the rules. Without labels only the rules decide.
    """
    model = train(*labelled_sample(documents, labels, "quality", training_rows))
    judge = text_function(QUALITY_FIELDS, model.judge)
    return documents.select("doc_id", judge("text").alias("r")).select("doc_id", "r.*")
