"""Language identification by a linear-chain conditional random field over words.

Every word of a text is labelled with a language. A word's evidence is the sum of learned
weights of its features: the word itself (a learned lexicon), its prefixes and suffixes,
and its character n-grams. Learned transition weights tie neighbouring words together, so
that a run of one language inside another (code-switching) is found where it is, and the
forward-backward algorithm gives every word a probability for every language. A text's
language is the one with the largest share of its letters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.texts import WordGrams, fold, index_texts, sample_per_class, segment_sums, text_function

UNKNOWN = "und"
BITS = 16
RUN = 64  # words that the forward-backward passes step through before messages are joined
_LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: bytes) -> list[bytes]:
    """Lower-cased maximal runs of letters."""
    return [w.encode() for w in _LETTERS.findall(text.decode("utf-8", "replace").lower())]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # language x feature
    transitions: np.ndarray  # previous language x language

    def evidence(self, words: list[bytes]) -> np.ndarray:
        grams = WordGrams(words, BITS)
        return np.stack([grams.scores(w) for w in self.weights], axis=1)

    def label(self, texts: list[bytes]) -> list:
        """The language and its share of the letters for each text."""
        if not self.languages:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
        words, ids, ends = index_texts(map(letter_words, texts))
        if not words:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
        length = np.array([len(w.decode()) for w in words], float)[ids]
        share = segment_sums(word_marginals(self.evidence(words)[ids], ends, self.transitions) * length[:, None], ends)
        total = share.sum(axis=1)
        best = share.argmax(axis=1)
        names = [self.languages[b] if t > 0 else UNKNOWN for b, t in zip(best, total)]
        return [names, np.clip(share.max(axis=1) / np.maximum(total, 1e-12), 0, 1)]


def _normal(x: np.ndarray, axes: tuple = (-1,)) -> np.ndarray:
    return x / x.sum(axis=axes, keepdims=True)


def word_marginals(evidence: np.ndarray, ends: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward: each word's probabilities given its whole text.

    Texts are cut into runs of RUN words. A run's steps multiply into one matrix, messages
    pass from run to run by these matrices, and then all runs are solved side by side;
    the result is that of passing word by word.
    """
    k = evidence.shape[1]
    step = np.exp(transitions - transitions.max())
    emit = np.exp(np.maximum(evidence - evidence.max(axis=1, keepdims=True), -60.0))
    lengths = np.diff(ends)
    runs = -(-lengths // RUN)
    text_of = np.repeat(np.arange(len(lengths)), runs)
    first = np.cumsum(runs) - runs
    number = np.arange(len(text_of)) - first[text_of]
    start = ends[:-1][text_of] + number * RUN
    size = np.minimum(RUN, ends[1:][text_of] - start)
    order = np.argsort(-size, kind="stable")  # at each step, the runs still going on stand first
    start, size = start[order], size[order]
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    going = [int(np.searchsorted(-size, -t, "left")) for t in range(RUN)]  # runs longer than t

    through = np.tile(np.eye(k), (len(order), 1, 1))
    for t in range(RUN):
        n = going[t]
        if n:
            through[:n] = _normal((through[:n].reshape(-1, k) @ step).reshape(-1, k, k) * emit[start[:n] + t][:, None, :], (1, 2))

    ahead, behind = np.full((len(order), k), 1.0 / k), np.full((len(order), k), 1.0 / k)
    by_runs = np.argsort(-runs, kind="stable")
    for r in range(1, int(runs.max(initial=0))):
        texts = by_runs[: int(np.searchsorted(-runs[by_runs], -r, "left"))]
        last, this = place[first[texts] + r - 1], place[first[texts] + r]
        ahead[this] = _normal(np.einsum("ni,nij->nj", ahead[last], through[last]))
        last, this = place[first[texts] + runs[texts] - r], place[first[texts] + runs[texts] - r - 1]
        behind[this] = _normal(np.einsum("nij,nj->ni", through[last], behind[last]))

    out = np.empty_like(emit)
    for t in range(RUN):
        n = going[t]
        ahead[:n] = _normal((ahead[:n] @ step) * emit[start[:n] + t])
        out[start[:n] + t] = ahead[:n]
    for t in reversed(range(RUN)):
        n = going[t]
        at = start[:n] + t
        out[at] = _normal(out[at] * behind[:n])
        behind[:n] = _normal((emit[at] * behind[:n]) @ step.T)
    return out


def spliced_runs(ids: np.ndarray, ends: np.ndarray, labels: np.ndarray, sequences: int, length: int, rng) -> tuple[np.ndarray, np.ndarray]:
    """Training sequences: runs of 8 words or more out of random texts, so that languages alternate."""
    words, tags = np.empty((sequences, length), np.int64), np.empty((sequences, length), np.int64)
    full = np.flatnonzero(np.diff(ends) > 0)
    for s in range(sequences):
        at = 0
        while at < length:
            text = rng.choice(full)
            n = min(length - at, int(rng.integers(8, length + 1)), int(ends[text + 1] - ends[text]))
            begin = int(rng.integers(ends[text], ends[text + 1] - n + 1))
            words[s, at : at + n], tags[s, at : at + n] = ids[begin : begin + n], labels[text]
            at += n
    return words, tags


def train(texts: list[bytes], labels: list[str], sequences: int = 3000, length: int = 32, steps: int = 30) -> LanguageModel:
    """Maximise the likelihood of the spliced sequences by adaptive gradient steps."""
    languages = sorted(set(labels))
    words, ids, ends = index_texts(map(letter_words, texts))
    if not words:
        return LanguageModel([], np.zeros((0, 1 << BITS)), np.zeros((0, 0)))
    k, rng = len(languages), np.random.default_rng(7)
    x, y = spliced_runs(ids, ends, np.array([languages.index(v) for v in labels]), sequences, length, rng)
    used, x = np.unique(x, return_inverse=True)
    x = x.reshape(y.shape)
    grams = WordGrams([words[i] for i in used], BITS)
    model = LanguageModel(languages, np.zeros((k, 1 << BITS)), np.zeros((k, k)))
    seen = [np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)]
    stops = np.arange(0, x.size + 1, length)
    truth = np.eye(k)[y.ravel()]
    pairs = np.zeros((k, k))
    np.add.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
    for _ in range(steps):
        evidence = np.stack([grams.scores(w) for w in model.weights], axis=1)[x.ravel()]
        marginal = word_marginals(evidence, stops, model.transitions)
        of_words = np.stack([np.bincount(x.ravel(), v, len(used)) for v in (truth - marginal).T])
        up = np.stack([grams.gradient(g) for g in of_words]) / x.size - 1e-6 * model.weights
        joint = expected_pairs(marginal.reshape(*y.shape, k), evidence.reshape(*y.shape, k), model.transitions)
        across = (pairs - joint) / x.size - 1e-4 * model.transitions
        for value, g, s in ((model.weights, up, seen[0]), (model.transitions, across, seen[1])):
            s += g * g
            value += 0.3 * g / np.sqrt(s)
    return model


def expected_pairs(marginal: np.ndarray, evidence: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected counts of neighbouring labels, from the marginals on both sides of each step.

    The forward message of a word is its marginal without what follows; for a step it is
    enough to combine the left word's forward message with the right word's backward one.
    """
    k, step = transitions.shape[0], np.exp(transitions - transitions.max())
    emit = np.exp(np.maximum(evidence - evidence.max(axis=2, keepdims=True), -60.0))
    ahead = np.full((len(emit), k), 1.0 / k)
    forward = []
    for t in range(emit.shape[1]):
        ahead = _normal((ahead @ step) * emit[:, t])
        forward.append(ahead)
    total, behind = np.zeros((k, k)), np.full((len(emit), k), 1.0 / k)
    for t in range(emit.shape[1] - 1, 0, -1):
        right = emit[:, t] * behind
        total += _normal(forward[t - 1][:, :, None] * step * right[:, None, :], (1, 2)).sum(axis=0)
        behind = _normal(right @ step.T)
    return total


def fit_languages(labelled: DataFrame, per_language: int = 300) -> LanguageModel:
    """Train on about `per_language` whole texts of each non-null `lang` of (text, lang) rows."""
    sample = sample_per_class(labelled.select("text", "lang"), "lang", per_language, "text").toArrow().to_pydict()
    order = sorted(range(len(sample["lang"])), key=lambda i: (sample["lang"][i], sample["text"][i] or ""))
    return train([(sample["text"][i] or "").encode() for i in order], [sample["lang"][i] for i in order])


def identify_languages(documents: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score.

    The model learns from the documents outside the held-out fold that have a language.
    Repeated rows give repeated results; a null text, one without letters, or a table
    without labelled rows gives 'und' and 0. Other columns are ignored.
    """
    docs = documents.select("doc_id", "text", "lang", (fold("doc_id", folds) == held_out_fold).alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")))
    label = text_function("lang_pred string, score double", model.label)
    return docs.select("doc_id", "held_out", label("text").alias("r")).select("doc_id", "held_out", "r.*")
