"""Whole texts as numpy arrays: word boundaries and word hashes straight from Arrow buffers.

Every function works on the UTF-8 bytes of many texts at once, so a task spends its time in
vectorised code. Texts are taken whole; a chunk ends between two texts, never inside one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 300_000
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Chunk(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 2`` of a batch: their bytes, and where each starts."""

    first: int
    buf: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One entry per word, in text order: byte range, row within the chunk, 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a text column into chunks of about ``limit`` bytes; a longer text is a chunk of its own.

    NULL counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    yield from cut(np.frombuffer(data or b"", dtype=np.uint8), offsets, limit)


def cut(buf: np.ndarray, offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split texts that lie one after another in ``buf`` into chunks of about ``limit`` bytes."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield Chunk(first, buf[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """Powers 0 to at least ``n - 1`` of an odd base, modulo 2**64."""
    return _powers(1 << max(10, (n - 1).bit_length()))


def words(chunk: Chunk, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find the words of every text of a chunk: runs of bytes that are no separators."""
    buf, offsets = chunk.buf, chunk.offsets
    inside = ~separators[buf]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(buf))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(start):
        empty = np.zeros(0, dtype=np.int64)
        return Words(empty, empty, empty, np.zeros(0, dtype=np.uint64))
    length = end - start
    place = np.arange(start[0], len(buf)) - np.repeat(start, np.diff(np.append(start, len(buf))))
    values = np.where(inside[start[0] :], buf[start[0] :] + np.uint64(1), np.uint64(0))
    table = powers(int(place.max()) + 1)
    hashes = np.add.reduceat(values * table[place], start - start[0])
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(start, end, row, mix(hashes + length.astype(np.uint64) * _BASE))


def runs_of(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` successive values; runs of 1, 2, 4, ... values add up to it."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    table = powers(size)
    part, total, done = values, np.zeros(n, dtype=np.uint64), 0
    for bit in range(size.bit_length()):
        if size >> bit & 1:
            total += part[done : done + n] * table[done]
            done += 1 << bit
        if done < size:
            part = part[: -(1 << bit)] + part[1 << bit :] * table[1 << bit]
    return mix(total)


def smallest_of(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` successive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :])


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of every run of ``size`` words of one text.

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    row, hashes = found.row, found.hash
    whole = row[size - 1 :] == row[: len(row) - size + 1] if len(row) >= size else np.zeros(0, dtype=bool)
    first = np.flatnonzero(np.diff(row, prepend=-1))
    length = np.diff(np.append(first, len(row)))
    short = np.flatnonzero(length < size)
    few = [mix(np.bitwise_xor.reduce(hashes[a : a + n] * powers(size)[:n], keepdims=True)) for a, n in zip(first[short], length[short])]
    rows = np.concatenate([row[: len(whole)][whole], row[first[short]]])
    return rows, np.concatenate([runs_of(hashes, size)[whole], *few])
