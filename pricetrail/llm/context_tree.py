"""Context-tree weighting over bytes.

A byte is coded as eight binary decisions. For each decision, every context (the 0 to
`depth` bytes before the byte) has a Krichevsky-Trofimov estimate from its counts of zeros
and ones. The weighted probability of a context is the mean of its own estimate and of the
product of its longer contexts' weighted probabilities, which mixes all depths with the
weights that the training data give them.
"""

from __future__ import annotations

import numpy as np

LOG_HALF = np.log(0.5)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series for x + 7, carried back to x; for x of at least one half."""
    y = x + 7
    back = np.ones_like(x)
    for k in range(7):
        back *= x + k
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(back)


def kt_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts under the Krichevsky-Trofimov estimate."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _levels(counted: dict[int, tuple[np.ndarray, np.ndarray]], first: int, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct grams and their counts for each context length from `first` to `depth`."""
    levels: list = []
    longer = nothing = np.zeros(0, np.uint64), np.zeros(0)
    for d in range(depth, first - 1, -1):
        grams, counts = (np.concatenate(x) for x in zip(longer, counted.get(d, nothing)))
        short = grams & np.uint64((1 << 8 * (d + 1)) - 1)
        order = np.argsort(short, kind="stable")
        firsts = np.flatnonzero(np.diff(short[order], prepend=short[order][:1] + np.uint64(1)))
        longer = short[order][firsts], np.add.reduceat(counts[order], firsts) if len(firsts) else np.zeros(0)
        levels.insert(0, longer)
    return levels


def _parent(keys: np.ndarray, d: int, t: int) -> np.ndarray:
    """The keys with one byte less of context than these, which have d."""
    return keys & np.uint64((1 << (8 * (d - 1) + t)) - 1)


class _Nodes:
    """The nodes of all levels after t bits: counts, and weighted probabilities from the longest contexts up."""

    def __init__(self, t: int, levels: list, first: int, below: np.ndarray | None = None) -> None:
        shift, self.keys, self.zeros, self.ones = np.uint64(8 - t), [], [], []
        for grams, counts in levels:
            key = grams >> shift
            firsts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
            bit = (grams >> np.uint64(7 - t)) & np.uint64(1)
            add = lambda v: np.add.reduceat(v, firsts) if len(firsts) else np.zeros(0)
            self.keys.append(key[firsts])
            self.zeros.append(add(counts * (bit == 0)))
            self.ones.append(add(counts * (bit == 1)))
        keys, last = self.keys, len(levels) - 1
        self.parent = [None] + [np.searchsorted(keys[k - 1], _parent(keys[k], first + k, t)) for k in range(1, last + 1)]
        own = [kt_block(z, o) for z, o in zip(self.zeros, self.ones)]
        self.stop = [np.ones(len(own[-1]))] if below is None else []
        self.weighted = own[-1]
        for k in range(last - (below is None), -1, -1):
            longer = below[keys[k]] if k == last else np.bincount(self.parent[k + 1], self.weighted, len(own[k]))
            self.weighted = np.logaddexp(own[k], longer) + LOG_HALF
            self.stop.insert(0, np.exp(own[k] + LOG_HALF - self.weighted))


def branch_weights(grams: np.ndarray, counts: np.ndarray, first: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """What all contexts of `first` bytes pass up to the nodes above them: node numbers and log probabilities.

    The grams must include all that share their last `first` bytes of context. A node's
    number is its bits coded so far, t, times 256**first, plus its key.
    """
    levels, nodes, weights = _levels({depth: (grams, counts)}, first, depth), [], []
    for t in range(8):
        found = _Nodes(t, levels, first)
        above, at = np.unique(_parent(found.keys[0], first, t), return_inverse=True)
        nodes.append(above.astype(np.int64) + (t << 8 * first))
        weights.append(np.bincount(at, found.weighted, len(above)))
    return np.concatenate(nodes), np.concatenate(weights)


class ContextTree:
    """A trained tree. Grams are numbers: the bytes of a context, then the byte coded.

    `counted` maps the length of a context to distinct grams and how often each occurs.
    Grams with shorter contexts add to what the longer ones count for the same context.

    A large tree is built in parts: its top from the short contexts and `below`, the sums of
    branch_weights() by node number, then each branch from its own grams and the top, `above`.
    """

    def __init__(
        self, counted: dict[int, tuple[np.ndarray, np.ndarray]], depth: int, above: ContextTree | None = None, below: np.ndarray | None = None
    ) -> None:
        self.depth, self.above, self.first = depth, above, above.depth + 1 if above else 0
        levels = _levels(counted, self.first, depth)
        # nodes[d][t]: sorted (context, the byte's first t bits) and the chance that the next bit is one.
        self.nodes = [*(above.nodes if above else []), *([None] * 8 for _ in levels)]
        self.passed_down: list = []
        for t in range(8):
            self._weigh(t, levels, None if below is None else below.reshape(8, -1)[t])
        self.grams = levels[-1][0]
        self.log_p = self._walk(self.grams)

    def _weigh(self, t: int, levels: list, below: np.ndarray | None) -> None:
        """Predictions from the shortest contexts down, by the weights of all."""
        found = _Nodes(t, levels, self.first, below)
        if self.above:
            at = np.searchsorted(self.above.nodes[self.first - 1][t][0], _parent(found.keys[0], self.first, t))
            so_far, left = (x[at] for x in self.above.passed_down[t])
        else:
            so_far, left = np.zeros(len(found.keys[0])), np.ones(len(found.keys[0]))
        for k, (keys, zeros, ones, stop) in enumerate(zip(found.keys, found.zeros, found.ones, found.stop)):
            if k:
                so_far, left = so_far[found.parent[k]], left[found.parent[k]]
            estimate = (ones + 0.5) / (zeros + ones + 1)
            self.nodes[self.first + k][t] = keys, (so_far + left * estimate).astype(np.float32)
            so_far = so_far + left * stop * estimate
            left = left * (1 - stop)
        self.passed_down.append((so_far, left))

    def _walk(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte. A decision whose full context is new is
        taken from the longest context that has been seen."""
        total = np.zeros(len(grams))
        for t in range(8):
            chance, missing = np.full(len(grams), 0.5), np.arange(len(grams))
            for d in range(self.depth, -1, -1):
                keys, one = self.nodes[d][t]
                if not len(missing):
                    break
                if not len(keys):
                    continue
                key = (grams[missing] & np.uint64((1 << 8 * (d + 1)) - 1)) >> np.uint64(8 - t)
                at = np.searchsorted(keys, key).clip(max=len(keys) - 1)
                known = keys[at] == key
                chance[missing[known]] = one[at[known]]
                missing = missing[~known]
            bit = (grams >> np.uint64(7 - t)) & np.uint64(1)
            total += np.log10(np.where(bit == 1, chance, 1 - chance))
        return total

    def log10_probability(self, grams: np.ndarray) -> np.ndarray:
        """Of each of these distinct grams' last byte, given the bytes before it."""
        if not len(self.grams):
            return self._walk(grams)
        at = np.searchsorted(self.grams, grams).clip(max=len(self.grams) - 1)
        out = self.log_p[at]
        new = self.grams[at] != grams
        out[new] = self._walk(grams[new])
        return out


END = 0xFF  # no UTF-8 text holds this byte


def text_grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte and of an end after each text, and where each text's grams start (and end).

    A text's first bytes have ends for context, so contexts never reach into another text.
    """
    gap = bytes([END]) * depth
    stream = np.frombuffer(gap + b"".join(x + gap for x in texts), np.uint8)
    grams = np.zeros(len(stream) - depth, np.uint64)
    for k in range(depth + 1):
        grams = grams << np.uint64(8) | stream[k : k + len(grams)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + depth
    starts = np.cumsum(lengths) - lengths
    scored = np.ones(int(lengths.sum()), bool)
    for k in range(1, depth):
        scored[starts + lengths - k] = False
    return grams[scored[: len(grams)]], np.concatenate([[0], np.cumsum(lengths - depth + 1)])
