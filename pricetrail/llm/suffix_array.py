"""Suffix arrays by induced sorting, in whole-array steps.

A suffix is larger (L) or smaller (S) than the one that starts a byte later. The suffixes
where S follows L, the leftmost smaller ones, are sorted first; the order of all others
follows from theirs in two passes over the buckets of first bytes. Orders are exact for
the first `width` bytes, which is all that a search for repeats of that length needs.
"""

from __future__ import annotations

import numpy as np


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the next. The last one, the end mark, counts as smaller."""
    step = np.sign(np.diff(text.astype(np.int16)))
    places = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(places[::-1])[::-1]  # the next place where the byte changes
    return np.append(np.append(step, 1)[following] > 0, True)


def _place(order: np.ndarray, suffixes: np.ndarray, heads: np.ndarray, free: np.ndarray, step: int) -> None:
    """Puts suffixes, in their order, at the free front (step 1) or back (step -1) of their buckets."""
    if not len(suffixes):
        return
    by_head = np.argsort(heads, kind="stable")
    sorted_heads = heads[by_head]
    firsts = np.flatnonzero(np.diff(sorted_heads.astype(np.int16), prepend=-1))
    sizes = np.diff(np.append(firsts, len(heads)))
    rank = np.arange(len(heads)) - np.repeat(firsts, sizes)
    order[free[sorted_heads] + step * rank] = suffixes[by_head]
    free[sorted_heads[firsts]] += step * sizes


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The order of all suffixes from that of the leftmost smaller ones."""
    order = np.full(len(text), -1, np.int64)
    ends = starts[1:] - 1
    used = np.flatnonzero(np.diff(starts))
    seeds = np.split(leftmost, np.searchsorted(text[leftmost], np.arange(1, 256))) if len(leftmost) else [leftmost] * 256

    front = starts[:-1].copy()
    for head in used:  # larger suffixes, from the smallest bucket up
        at = starts[head]
        while at < front[head]:
            wave, at = order[at : front[head]], front[head]
            before = wave[wave > 0] - 1
            before = before[~smaller[before]]
            _place(order, before, text[before], front, 1)
        before = seeds[head][seeds[head] > 0] - 1
        _place(order, before, text[before], front, 1)

    back = ends.copy()
    larger_end = front
    for head in used[::-1]:  # smaller suffixes, from the largest bucket down
        at = ends[head]
        while at > back[head]:
            wave, at = order[back[head] + 1 : at + 1][::-1], back[head]
            before = wave[wave > 0] - 1
            before = before[smaller[before]]
            _place(order, before, text[before], back, -1)
        wave = order[starts[head] : larger_end[head]][::-1]
        before = wave[wave > 0] - 1
        before = before[smaller[before]]
        _place(order, before, text[before], back, -1)
        if head == text[-1]:  # the end mark follows from no suffix
            order[starts[head]] = len(text) - 1
    return order


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """How many bytes the suffixes at a and b have in common, `width` at most."""
    padded = np.concatenate([text, np.zeros(width + 8, np.uint8)])
    words = np.ndarray(len(text) + width, "<u8", padded.tobytes(), strides=(1,))
    common, alive = np.full(len(a), width), np.arange(len(a))
    for at in range(0, width, 8):
        differ = words[a[alive] + at] ^ words[b[alive] + at]
        apart = differ != 0
        low = differ[apart] & (~differ[apart] + np.uint64(1))
        common[alive[apart]] = np.minimum(width, at + (np.bitwise_count(low - np.uint64(1)).astype(np.int64) >> 3))
        alive = alive[~apart]
        if not len(alive):
            break
    return common


def _sort_names(names: np.ndarray, width: int) -> np.ndarray:
    """The order of a short string's suffixes: ranks of pairs of ranks, twice as far each time."""
    rank, reach = names, 1
    while reach < width and rank.max(initial=0) + 1 < len(rank):
        after = np.append(rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64))
        rank = np.unique(rank * (len(rank) + 2) + after, return_inverse=True)[1]
        reach *= 2
    if rank.max(initial=0) + 1 == len(rank):  # all different: the ranks are the order turned round
        order = np.empty(len(rank), np.int64)
        order[rank] = np.arange(len(rank))
        return order
    return np.argsort(rank, kind="stable")


def suffix_order(text: np.ndarray, width: int) -> np.ndarray:
    """Start positions of the suffixes in order. `text` must end in a zero that it holds nowhere else."""
    smaller = _is_smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=256))])
    # Sorting them by first byte only and inducing sorts the substrings between them.
    order = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")], starts)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ranked = order[is_leftmost[order]]
    length = np.zeros(len(text), np.int64)
    length[leftmost] = np.diff(np.append(leftmost, len(text) - 1)) + 1
    same = common_prefixes(text, ranked[:-1], ranked[1:], width) >= np.minimum(width, np.maximum(length[ranked[:-1]], length[ranked[1:]]))
    names = np.zeros(len(text), np.int64)
    names[ranked] = np.concatenate([[0], np.cumsum(~same)])[: len(ranked)]
    return _induce(text, smaller, leftmost[_sort_names(names[leftmost], width)], starts)


def repeated_starts(text: np.ndarray, width: int) -> np.ndarray:
    """Marks the positions whose next `width` bytes also start elsewhere in the text.

    The common prefix of each suffix with the one before it in order is looked up in text
    order (the permuted common prefixes).
    """
    order = suffix_order(text, width)
    before = np.empty(len(text), np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = order[0]
    own = np.flatnonzero((before != np.arange(len(text))) & (np.maximum(before, np.arange(len(text))) <= len(text) - width))
    own = own[text[own + width - 1] == text[before[own] + width - 1]]  # few neighbours agree this far on
    own = own[text[own + width // 2] == text[before[own] + width // 2]]
    own = own[common_prefixes(text, own, before[own], width) >= width]
    marks = np.zeros(len(text), bool)
    marks[own] = True
    marks[before[own]] = True
    return marks
