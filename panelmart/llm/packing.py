"""Pack documents into sequences of a fixed number of tokens, leaving as little room as possible.

Lengths are all that matters, so the plan is made on their histogram: patterns of a few lengths
that fill a sequence exactly get repeat counts by non-negative least squares, and what rounding
leaves over is packed best-fit. Documents then look up their place by length and number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.slots import numbered
from panelmart.llm.store import stored
from panelmart.llm.token_ids import read_ranks, shared_encoder

Pattern = tuple[tuple[int, ...], int]


def full_patterns(counts: np.ndarray, max_triples: int = 8_000) -> np.ndarray:
    """Patterns of one to three occurring lengths that fill a sequence, zero-padded.

    All patterns of one and two lengths, and the ``max_triples`` of three whose lengths are
    the most frequent together. ``counts[n]`` is the number of pieces with ``n`` tokens.
    """
    capacity = len(counts) - 1
    have = counts > 0
    low = np.arange(1, capacity // 2 + 1)
    low = low[have[low] & have[capacity - low]]
    pairs = np.column_stack([capacity - low, low, np.zeros_like(low)])
    a, b = (x.ravel() for x in np.meshgrid(np.arange(1, capacity // 3 + 1), np.arange(1, capacity // 2 + 1), indexing="ij"))
    c = capacity - a - b
    fits = (a <= b) & (b <= c)
    a, b, c = a[fits], b[fits], c[fits]
    weight = counts[a].astype(float) * counts[b] * counts[c]
    best = np.argsort(-weight, kind="stable")[:max_triples]
    best = best[weight[best] > 0]
    single = np.array([[capacity, 0, 0]])[: int(have[capacity])]
    return np.vstack([single, pairs, np.column_stack([c[best], b[best], a[best]])]).astype(np.int64)


def repeat_counts(patterns: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Whole repeats per pattern: a non-negative least-squares fit to ``counts``, rounded down.

    Multiplicative updates keep every count non-negative. The fit is scaled so that no length
    is used more often than it occurs.
    """
    target = counts.astype(float)
    target[0] = 0
    wanted = target[patterns].sum(1)
    repeats = target[patterns[:, 0]] / np.bincount(patterns[:, 0], minlength=len(counts))[patterns[:, 0]]

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(counts))
        total[0] = 0
        return total

    for _ in range(rounds):
        repeats *= wanted / np.maximum(used(repeats)[patterns].sum(1), 1e-12)
    share = np.minimum(1, target / np.maximum(used(repeats), 1e-12))
    share[0] = 1
    return np.floor(repeats * share[patterns].min(1) + 1e-9).astype(np.int64)


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Pack a histogram longest first, each piece into the fullest sequence that has room.

    Sequences with equal room are handled together, so the work follows the number of lengths.
    """
    capacity = len(counts) - 1
    room: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    open_ = np.zeros(capacity + 1, dtype=bool)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            fits = np.flatnonzero(open_[length:])
            if len(fits):
                space = length + int(fits[0])
                lengths, sequences = room[space].pop()
                open_[space] = bool(room[space])
            else:
                space, lengths, sequences = capacity, (), left
            each = min(space // length, left)
            filled = min(sequences, left // each)
            left -= filled * each
            rest = space - each * length
            room[rest].append((lengths + (length,) * each, filled))
            open_[rest] = True
            if lengths and filled < sequences:
                room[space].append((lengths, sequences - filled))
                open_[space] = True
    return [pattern for group in room for pattern in group]


def plan_packing(counts: np.ndarray) -> list[Pattern]:
    """Patterns of lengths and how many sequences follow each; uses every piece exactly once."""
    patterns = full_patterns(counts)
    plan: list[Pattern] = []
    rest = counts.copy()
    if len(patterns):
        repeats = repeat_counts(patterns, counts)
        for pattern, n in zip(patterns[repeats > 0], repeats[repeats > 0]):
            plan.append((tuple(int(x) for x in pattern if x), int(n)))
        np.subtract.at(rest, patterns.ravel(), np.repeat(repeats, patterns.shape[1]))
    rest[0] = 0
    return plan + best_fit(rest)


class Places(NamedTuple):
    """Where the pieces of each length go, in runs sorted by length and first number."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def _places(plan: list[Pattern], capacity: int) -> Places:
    next_number, sequence, runs = np.zeros(capacity + 1, dtype=np.int64), 0, []
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            runs.append(((length << 44) + next_number[length], sequence, offset))
            next_number[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)
    return Places(table[:, 0], table[:, 1], table[:, 2])


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``; a NULL text is empty.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and the CRC-32 of the ids.
    Every document ends with ``end_id``. Of a cut document only the first piece may be short.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ranks)
        for batch in batches:
            rows = []
            docs, texts = (c.to_pylist() for c in batch.columns)
            encoded = (ids for k in range(0, len(texts), 500) for ids in encoder.encode([t or "" for t in texts[k : k + 500]]))
            for doc, ids in zip(docs, encoded):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                rows += [(doc, k, a, b - a, crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Give every piece of every document its ``sequence_id`` and ``offset`` there.

    Sequences hold at most ``capacity`` tokens and have no gaps. Only the histogram of lengths,
    at most ``capacity`` rows, reaches the Spark driver.
    """
    pieces = stored(token_pieces(docs, ranks_file, capacity, end_id, id_column, text_column))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_packing(counts), capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch.column("length").to_numpy() << 44) + batch.column("number").to_numpy()
            run = np.searchsorted(places.value.key, key, side="right") - 1
            sequence = places.value.sequence[run] + key - places.value.key[run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(places.value.offset[run])],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    ranked = numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "number")
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
