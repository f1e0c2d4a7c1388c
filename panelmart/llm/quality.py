"""Quality classifier: a Gaussian-kernel ridge model on document statistics.

Random Fourier features approximate the kernel, so training is a linear problem whose normal
equations are sums over rows: each partition adds up its share, and only sums of a fixed size
reach the driver. An isotonic step then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.text import Chunk, Words, chunks, words

_CLASS_OF_BYTE = np.full(256, 5, dtype=np.uint8)
_CLASS_OF_BYTE[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 0
_CLASS_OF_BYTE[ord("A") : ord("Z") + 1] = 1
_CLASS_OF_BYTE[ord("0") : ord("9") + 1] = 2
_CLASS_OF_BYTE[[0x20, *range(0x09, 0x0E)]] = 3
_CLASS_OF_BYTE[[ord(c) for c in ".,;:'\"-()?"]] = 4
_CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol")

STATISTICS = (
    "log_bytes", "log_words", *(f"{c}_share" for c in _CLASSES), "word_length", "longest_word",
    "distinct_words", "repeats_last", "top_word", "line_length",
)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive offsets; 0 for an empty range."""
    out = np.zeros(len(offsets) - 1, dtype=np.int64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], dtype=np.int64)
    return out


def _statistics(chunk: Chunk, found: Words) -> np.ndarray:
    """One row per text, one column per entry of ``STATISTICS``."""
    rows = len(chunk.offsets) - 1
    size = np.diff(chunk.offsets)
    kinds = _CLASS_OF_BYTE[chunk.buf]
    shares = [_sums(kinds == k, chunk.offsets) / np.maximum(size, 1) for k in range(len(_CLASSES))]
    lines = _sums(chunk.buf == ord("\n"), chunk.offsets) + 1
    n = np.bincount(found.row, minlength=rows)
    some = np.maximum(n, 1)
    length = found.end - found.start
    longest = np.zeros(rows)
    np.maximum.at(longest, found.row, length)
    again = np.zeros(len(found.row), dtype=bool)
    again[1:] = (found.row[1:] == found.row[:-1]) & (found.hash[1:] == found.hash[:-1])
    order = np.lexsort((found.hash, found.row))
    row, hashes = found.row[order], found.hash[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    firsts = np.flatnonzero(new)
    top = np.zeros(rows)
    np.maximum.at(top, row[firsts], np.diff(np.append(firsts, len(row))))
    columns = [
        np.log1p(size), np.log1p(n), *shares, np.bincount(found.row, length, rows) / some,
        np.log1p(longest), np.bincount(row[firsts], minlength=rows) / some,
        np.bincount(found.row, again, rows) / some, top / some, np.log1p(size / lines),
    ]
    return np.column_stack(columns)


def text_statistics(column: pa.Array) -> np.ndarray:
    """Statistics of every whole text of an Arrow column; NULL counts as an empty text."""
    parts = [_statistics(c, words(c)) for c in chunks(column)]
    return np.vstack(parts) if parts else np.zeros((0, len(STATISTICS)))


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and one DOUBLE column per statistic, computed over each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = text_statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(stats[:, k]) for k in range(len(STATISTICS)))], ["doc_id", *STATISTICS]
            )

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, random features, ridge weights and the calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = (stats - self.mean) / self.scale
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, x, np.ones(len(x))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probability, between 0 and 1, that a text is of good quality."""
        return np.interp(self.raw(stats), self.edges, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for v, w in zip(values, weights):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def fit_quality(
    labelled: DataFrame, label_column: str = "quality", features: int = 256, ridge: float = 1e-3,
    calibration_steps: int = 200, seed: int = 7,
) -> QualityModel:
    """Fit the model on every row of ``labelled``: the statistics columns and a 0/1 label.

    Rows without a label are left out. Without any labelled row the model scores 0.5.
    """
    rows = labelled.where(F.col(label_column).isNotNull()).select(
        *STATISTICS, F.col(label_column).cast("double").alias("_label")
    )
    spread = rows.agg(*(F.avg(s) for s in STATISTICS), *(F.stddev_pop(s) for s in STATISTICS)).first()
    k = len(STATISTICS)
    mean = np.array([v or 0.0 for v in spread[:k]])
    scale = np.array([v if v and v > 1e-9 else 1.0 for v in spread[k:]])
    rng = np.random.default_rng(seed)
    start = QualityModel(
        mean, scale, rng.normal(size=(k, features)) / np.sqrt(k), rng.uniform(0, 2 * np.pi, features),
        np.zeros(0), np.array([0.0]), np.array([0.5]),
    )
    size = features + k + 1

    def partition_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            x = start.features(table[:, :k])
            total += x.T @ np.column_stack([x, table[:, k]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    partial = rows.mapInArrow(partition_sums, "sums binary").rdd.map(lambda r: np.frombuffer(r[0]))
    total = partial.treeReduce(np.add, depth=3).reshape(size, size + 1) if partial.getNumPartitions() else None
    if total is None or not total[size - 1, size - 1]:
        return QualityModel(**{**start.__dict__, "weights": np.zeros(size)})
    count = total[size - 1, size - 1]
    weights = np.linalg.solve(total[:, :size] + ridge * count * np.eye(size), total[:, size])
    fitted = QualityModel(**{**start.__dict__, "weights": weights})

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            step = np.clip(np.floor(fitted.raw(table[:, :k]) * calibration_steps), -calibration_steps, 2 * calibration_steps)
            yield pa.RecordBatch.from_arrays([pa.array(step.astype(np.int32)), pa.array(table[:, k])], ["step", "label"])

    bins = (
        rows.mapInArrow(steps, "step int, label double").groupBy("step")
        .agg(F.avg("label").alias("share"), F.count("*").alias("n")).orderBy("step").collect()
    )
    levels = isotonic(np.array([b.share for b in bins]), np.array([b.n for b in bins], dtype=float))
    edges = (np.array([b.step for b in bins]) + 0.5) / calibration_steps
    return QualityModel(**{**fitted.__dict__, "edges": edges, "levels": levels})


def score_statistics(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of a statistics table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(table))], ["doc_id", "score"])

    return stats.select("doc_id", *STATISTICS).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores at least ``threshold``."""
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = model.score(text_statistics(batch.column(place))) >= threshold
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)
