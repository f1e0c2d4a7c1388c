"""Maximal repeats of a set of byte strings, from an enhanced suffix array.

The array holds every suffix in sorted order with the length of the prefix it shares with the
one before it. A stack scan turns these lengths into the tree of common-prefix intervals: each
interval is a string and all places where it occurs. If different bytes precede it there, it
cannot be extended to the left, so it is a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_START = 7


class Suffixes(NamedTuple):
    """Strings laid out with gaps, their suffixes in order, and ranks by their first 7, 14, 28, ... bytes."""

    text: np.ndarray
    end: np.ndarray
    order: np.ndarray
    ranks: list[np.ndarray]


def sort_suffixes(strings: list[bytes]) -> Suffixes:
    """Sort the suffixes of all strings, by prefixes of doubling length; a string's end sorts before any byte."""
    size = np.array([len(s) for s in strings], dtype=np.int64)
    begin = np.cumsum(size + _START) - size - _START + 1
    total = int((size + _START).sum()) + 1
    # Bytes count from 1; the gap of zeros after each string keeps the next one out of its suffixes.
    text = np.zeros(total + _START, dtype=np.int64)
    place = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
    text[place] = np.frombuffer(b"".join(strings), dtype=np.uint8) + np.int64(1)
    end = np.zeros(total + _START, dtype=np.int64)
    end[place] = np.repeat(begin + size, size)

    key = np.zeros(total, dtype=np.int64)
    for k in range(_START):
        key = key * 257 + text[k : k + total]
    key = key[place]
    order = place[np.argsort(key, kind="stable")] if len(place) else place
    rank = np.zeros(total + _START, dtype=np.int32)
    keys = np.sort(key)
    new = np.ones(len(order), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    slots = np.arange(len(order))
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0)) + 1
    ranks, length, longest = [rank], _START, int(size.max(initial=0))
    while length < longest:
        # Only suffixes that are not told apart yet are sorted on; they stay within their group's slots.
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = slots[tied]
        rank = rank.copy()
        ranks.append(rank)
        if len(slots):
            open_ = order[slots]
            after = open_ + length
            behind = np.where(after < end[open_], ranks[-2][np.minimum(after, total)], 0)
            both = ranks[-2][open_].astype(np.int64) << 32 | behind
            by = np.argsort(both, kind="stable")
            both, open_ = both[by], open_[by]
            order[slots] = open_
            new = np.ones(len(slots), dtype=bool)
            new[1:] = both[1:] != both[:-1]
            rank[open_] = np.maximum.accumulate(np.where(new, slots, 0)) + 1
        else:
            new = np.zeros(0, dtype=bool)
        length *= 2
    return Suffixes(text, end, order, ranks)


def _shared(found: Suffixes, a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """Length of the common prefix of suffixes ``a`` and ``b``, or 0 where it is below ``least``."""
    levels = [_START << k for k in range(len(found.ranks))]
    deep, start = np.ones(len(a), dtype=bool), 0
    if least >= _START:
        # Most neighbours share less; a few ranks tell those apart without measuring.
        top, start = max(k for k, length in enumerate(levels) if length <= least), least
        for at in {*range(0, least - levels[top], levels[top]), least - levels[top]}:
            deep &= found.ranks[top][a + at] == found.ranks[top][b + at]
    deep = np.flatnonzero(deep)
    out = np.zeros(len(a), dtype=np.int64)
    a, b = a[deep], b[deep]
    length = np.full(len(deep), start)
    left = np.minimum(found.end[a] - a, found.end[b] - b)
    for rank, step in zip(reversed(found.ranks), reversed(levels)):
        on = np.flatnonzero(length < left)
        same = on[rank[a[on] + length[on]] == rank[b[on] + length[on]]]
        length[same] = np.minimum(length[same] + step, left[same])
    for _ in range(_START - 1):
        on = np.flatnonzero(length < left)
        length[on[found.text[a[on] + length[on]] == found.text[b[on] + length[on]]]] += 1
    out[deep] = np.where(length >= least, length, 0)
    return out


def interval_tree(shared: list[int], varied: np.ndarray) -> Iterator[tuple[int, int, int, list[int]]]:
    """Intervals of slots with a common prefix that varied bytes precede: length, first and last slot, and own slots.

    ``shared[k]`` is the prefix length that slots ``k - 1`` and ``k`` share, 0 for none.
    ``varied[k]`` counts the changes of the preceding byte up to slot ``k``. A slot is an own
    one of the deepest such interval around it, so each slot is listed once at most.
    """
    stack: list[tuple[int, int, list[int]]] = [(0, 0, [])]
    for k, length in enumerate([*shared[1:], 0], 1):
        first, own = k - 1, [k - 1]
        while stack[-1][0] > length:
            inner, first, more = stack.pop()
            own = more + own if len(own) < 64 else own + more
            if varied[k - 1] > varied[first]:
                yield inner, first, k - 1, own
                own = []
        if stack[-1][0] < length:
            stack.append((length, first, own))
        elif length:
            stack[-1][2].extend(own)


def maximal_repeats(strings: list[bytes], twice: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Every maximal repeat of ``least`` bytes or more: its length, where all its occurrences lie, and its own ones.

    Occurrences are given as string numbers and places within them. ``twice`` marks strings
    that stand for several equal ones: they are sorted once and entered in the array twice. The
    own occurrences (positions in the list of all) are those in no longer maximal repeat that
    begins at the same place.
    """
    found = sort_suffixes(strings)
    size = np.array([len(s) for s in strings], dtype=np.int64)
    begin = np.cumsum(size + _START) - size - _START + 1
    order = found.order[found.end[found.order] - found.order >= least]
    owner = np.searchsorted(begin, order, side="right") - 1
    order = np.repeat(order, 1 + twice[owner])
    if len(order) < 2:
        return
    shared = np.concatenate([[0], _shared(found, order[:-1], order[1:], least)])
    twin = np.flatnonzero(order[1:] == order[:-1]) + 1
    shared[twin] = found.end[order[twin]] - order[twin]
    deep = shared > 0
    deep[:-1] |= deep[1:]
    order, shared = order[deep], shared[deep]
    if not len(order):
        return
    owner = np.searchsorted(begin, order, side="right") - 1
    place = order - begin[owner]
    before = found.text[order - 1]
    change = np.ones(len(order), dtype=np.int64)
    # The start of a string, before which anything may stand, differs from every byte.
    change[1:] = (before[1:] != before[:-1]) | (before[1:] == 0)
    for length, first, last, own in interval_tree(shared.tolist(), np.cumsum(change).tolist()):
        yield length, owner[first : last + 1], place[first : last + 1], np.array(own, dtype=np.int64) - first
