"""Toxicity scores: a learned lexicon, found despite misspellings, weighed by its context.

The lexicon holds word stems that labelled toxic documents use and others don't. Texts are
searched with the intersection of a Levenshtein automaton and the lexicon's trie, so a
misspelled term is found without comparing it with every term. Each hit counts by how
telling its term proved in training and by the words around it: a term inside quotation
marks or after a reporting verb counts less, one that addresses the reader counts more.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.quality_rules import calibrate, labelled_sample
from pricetrail.llm.texts import fold, index_texts, text_function

WINDOW = 6  # words looked at on each side of a hit
QUOTED, REPORTED, DIRECTED = 0.4, 0.6, 1.2  # factors of a hit's weight
MIN_STEM, MAX_STEM = 4, 12  # letters of a term
STRONGEST = 2  # hits that make up a text's score
LEAST_WEIGHT = 2.0  # log odds below which a hit says too little
TOXIC = 0.5
_OPENING, _CLOSING = "\"'«„“‘", "\"'»“”’"
_REPORTING = frozenset("said says wrote called quote quoted dijo escribió llamó dit écrit appelé sagte schrieb nannte".split())
_READER = frozenset("you your you're tu eres usted vous vos du dich ihr sie".split())
_EDGES = re.compile(r"^\W+|\W+$")


def allowed_edits(term: str) -> int:
    """Short terms must match exactly: one edit makes other words of them."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class _State:
    """A set of trie nodes with the edits spent on the way, and where each letter leads."""

    __slots__ = ("nodes", "next", "stem", "whole")

    def __init__(self, nodes: dict[int, int], stem: int | None, whole: tuple[int, int] | None) -> None:
        self.nodes, self.next, self.stem, self.whole = nodes, {}, stem, whole


class FuzzyLexicon:
    """Finds the term that a word starts with, or that a whole word is a misspelling of.

    The automaton's states are built when a text first reaches them.
    """

    def __init__(self, terms: list[str]) -> None:
        self.terms = terms
        self._children: list[dict[str, int]] = [{}]
        self._term: dict[int, int] = {}
        self._budget = [0]
        for number, term in enumerate(terms):
            node = 0
            self._budget[0] = max(self._budget[0], allowed_edits(term))
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._budget.append(0)
                node = self._children[node][letter]
                self._budget[node] = max(self._budget[node], allowed_edits(term))
            self._term[node] = number
        self._states: dict[frozenset, _State] = {}
        self._start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> _State:
        todo = list(nodes)
        while todo:  # letters of a term that the word leaves out
            node = todo.pop()
            for child in self._children[node].values():
                spent = nodes[node] + 1
                if spent <= self._budget[child] and spent < nodes.get(child, 99):
                    nodes[child] = spent
                    todo.append(child)
        key = frozenset(nodes.items())
        if key not in self._states:
            ends = sorted((spent, self._term[n]) for n, spent in nodes.items() if n in self._term and spent <= allowed_edits(self.terms[self._term[n]]))
            exact = ends[0][1] if ends and ends[0][0] == 0 else None
            self._states[key] = _State(nodes, exact, (ends[0][1], ends[0][0]) if ends else None)
        return self._states[key]

    def _step(self, state: _State, letter: str) -> _State:
        reached: dict[int, int] = {}
        for node, spent in state.nodes.items():
            options = [(child, spent + (c != letter)) for c, child in self._children[node].items()]
            for child, edits in (*options, (node, spent + 1)):
                if edits <= self._budget[child] and edits < reached.get(child, 99):
                    reached[child] = edits
        state.next[letter] = found = self._state(reached)
        return found

    def find(self, word: str) -> tuple[int, int] | None:
        """(term number, edits) or None."""
        state = self._start
        for letter in word:
            state = state.next.get(letter) or self._step(state, letter)
            if state.stem is not None:
                return state.stem, 0
            if not state.nodes:
                return None
        return state.whole


def bare(token: bytes) -> str:
    return _EDGES.sub("", token.decode("utf-8", "replace")).lower()


def context_factor(tokens: list[str], at: int, begin: int = 0, end: int | None = None) -> float:
    """How much a hit at tokens[at] counts, from WINDOW words on both sides of it."""
    before = tokens[max(begin, at - WINDOW) : at + 1]
    after = tokens[at : min(len(tokens) if end is None else end, at + WINDOW + 1)]
    factor = 1.0
    opened = next((i for i in range(len(before) - 1, -1, -1) if before[i][:1] and before[i][0] in _OPENING), None)
    if opened is not None and any(t.rstrip(".,;:!?")[-1:] and t.rstrip(".,;:!?")[-1] in _CLOSING for t in after):
        factor *= QUOTED
    around = {t.strip(".,;:!?\"'").lower() for t in (*before[:-1], *after[1:])}
    if around & _REPORTING:
        factor *= REPORTED
    if around & _READER:
        factor *= DIRECTED
    return factor


@dataclass
class ToxicityModel:
    terms: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 2)))  # term x (exact, misspelled)
    slope: float = 0.0
    offset: float = -3.0

    def hits(self, texts: list[bytes]) -> list[dict[tuple[int, int], float]]:
        """For each text, the largest context factor of every (term, misspelled) in it."""
        lexicon = FuzzyLexicon(self.terms)
        words, ids, ends = index_texts(text.split() for text in texts)
        found = {i: (hit[0], min(1, hit[1])) for i, w in enumerate(words) if (hit := lexicon.find(bare(w)))}
        out: list[dict] = [{} for _ in texts]
        places = np.flatnonzero(np.isin(ids, np.fromiter(found, np.int64, len(found))))
        for at, text in zip(places.tolist(), (np.searchsorted(ends, places, "right") - 1).tolist()):
            begin, end = max(int(ends[text]), at - WINDOW), min(int(ends[text + 1]), at + WINDOW + 1)
            tokens = [words[i].decode("utf-8", "replace") for i in ids[begin:end]]
            hit = found[int(ids[at])]
            out[text][hit] = max(out[text].get(hit, 0.0), context_factor(tokens, at - begin))
        return out

    def evidence(self, hits: list[dict]) -> np.ndarray:
        """The sum of a text's STRONGEST hits, so that a long text's many doubtful ones don't add up."""
        worth = [[w * factor for (t, e), factor in h.items() if (w := self.weights[t, e]) >= LEAST_WEIGHT] for h in hits]
        return np.array([sum(sorted(w)[-STRONGEST:]) for w in worth], float)

    def score(self, texts: list[bytes]) -> list:
        x = self.slope * self.evidence(self.hits(texts)) + self.offset
        return [1 / (1 + np.exp(-np.clip(x, -30, 30)))]


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(MIN_STEM, min(len(word), MAX_STEM) + 1)]


def learn_stems(texts: list[bytes], labels: np.ndarray, min_texts: int = 4, purity: float = 0.9) -> list[str]:
    """Beginnings of words that toxic texts use and others hardly do, in order.

    Rates are compared per class, so the classes' sizes don't matter. A stem that starts
    with an accepted one adds nothing and is left out. A stem has at most MAX_STEM letters,
    which find all longer words that begin with them; the number of stems has no limit.
    """
    toxic: Counter = Counter()
    sets = [{bare(w) for w in set(text.split())} for text in texts]
    for words, label in zip(sets, labels):
        if label:
            toxic.update({stem for w in words for stem in _beginnings(w)})
    known = {stem for stem, n in toxic.items() if n >= min_texts}
    other: Counter = Counter()
    for words, label in zip(sets, labels):
        if not label:
            other.update({stem for w in words for stem in _beginnings(w) if stem in known})
    n_toxic, n_other = max(1, labels.sum()), max(1, len(labels) - labels.sum())
    rate = {s: (toxic[s] / n_toxic) / (toxic[s] / n_toxic + (other[s] + 0.5) / n_other) for s in known}
    # The longest stem with the same texts reads better and is safer: idio -> idiot.
    longest: dict[str, str] = {}
    for stem in sorted(known, key=lambda s: (len(s), s)):
        chosen = next((b for b in _beginnings(stem) if b in longest), None)
        if chosen is None:
            if rate[stem] >= purity:
                longest[stem] = stem
        elif toxic[stem] >= 0.97 * toxic[chosen] and len(stem) > len(longest[chosen]):
            longest[chosen] = stem
    return sorted(longest.values())


def train(texts: list[bytes], labels: list[int]) -> ToxicityModel:
    """Learn the stems on two thirds of the texts, and their weights and the score's scale on all."""
    y = np.array(labels)
    if not len(y) or not 0 < y.sum() < len(y):
        return ToxicityModel()
    part = np.arange(len(y)) % 3 != 2
    model = ToxicityModel(learn_stems([t for t, p in zip(texts, part) if p], y[part]))
    hits = model.hits(texts)
    counts = np.zeros((len(model.terms), 2, 2))
    for found, label in zip(hits, labels):
        for t, e in found:
            counts[t, e, label] += 1
    rates = counts / np.array([len(y) - y.sum(), y.sum()]) * len(y)
    exact = (rates[:, 0, 1] + 0.5) / (rates[:, 0].sum(axis=1) + 1)
    # A misspelling is believed like its term until training texts say otherwise.
    misspelled = (rates[:, 1, 1] + 3 * exact) / (rates[:, 1].sum(axis=1) + 3)
    share = np.clip(np.stack([exact, misspelled], axis=1), 0.01, 0.99)
    model.weights = np.log(share / (1 - share))
    model.slope, model.offset = calibrate(model.evidence(hits), y.astype(float))
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = 4000) -> ToxicityModel:
    """Train on about `training_rows` of the (doc_id, toxic 0 or 1) labels and their whole texts."""
    return train(*labelled_sample(documents, labels, "toxic", training_rows))


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """The probability that a text is toxic; a null text is an empty one."""
    return text_function("score double", model.score)(text)["score"]


def score_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    Learns only from labels outside the held-out fold. Repeated rows give repeated
    results; empty texts, and all texts when there are no labels of both kinds, get the
    score of a text without any term. Other columns are ignored.
    """
    model = fit_toxicity(documents, labels.where(fold("doc_id", folds) != held_out_fold))
    scored = documents.select("doc_id", (fold("doc_id", folds) == held_out_fold).alias("held_out"), toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
