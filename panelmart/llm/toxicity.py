"""Toxicity: a factorization machine over hashed terms.

Besides one weight per term, every term has a short factor vector; the product of two terms'
vectors is the weight of their pair. So an insult next to a group's name can score higher than
the two alone, which additive weights cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.store import stored
from panelmart.llm.text import Chunk, chunks, mix, words

# Terms are lower-cased runs of letters: ASCII capitals fold, other ASCII signs separate.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
# Lengths in bytes of the word openings that count as terms of their own.
OPENINGS = (4, 6)


def _distinct(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each distinct (row, hash) lies, in the order of rows."""
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return order[new]


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per chunk: first row, number of rows, and each text's distinct terms as (row, hash).

    Terms are the words and, for longer words, their first few bytes: inflected forms of a word
    that the training texts never had still share its opening.
    """
    for chunk in chunks(column):
        folded = _FOLD[chunk.buf]
        found = words(Chunk(chunk.first, folded, chunk.offsets), _SEPARATORS)
        once = _distinct(found.row, found.hash)
        start, size = found.start[once], (found.end - found.start)[once]
        rows, hashes = [found.row[once]], [found.hash[once]]
        for length in OPENINGS:
            longer = np.flatnonzero(size > length)
            opening = np.zeros(len(longer), dtype=np.uint64)
            for k in range(length):
                opening = opening << np.uint64(8) | folded[start[longer] + k]
            rows.append(rows[0][longer])
            hashes.append(mix(opening))
        row, values = np.concatenate(rows), np.concatenate(hashes)
        once = _distinct(row, values)
        yield chunk.first, len(chunk.offsets) - 1, row[once], values[once]


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes with their weights and factors, and the intercept."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability, between 0 and 1, that each whole text is toxic; NULL counts as empty."""
        out = np.full(len(column), self.intercept)
        for first, rows, row, hashes in _terms(column):
            place = np.searchsorted(self.terms, hashes)
            place[place == len(self.terms)] = 0
            known = self.terms[place] == hashes if len(self.terms) else np.zeros(len(place), dtype=bool)
            out[first : first + rows] += _margin(row[known], place[known], rows, self.weights, self.factors)[0]
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _margin(row, term, rows, weights, factors):
    """Linear part plus all pair products, and the factor sums that give the pair products."""
    linear = np.bincount(row, weights[term], rows)
    sums = np.column_stack([np.bincount(row, f[term], rows) for f in factors.T])
    squares = np.bincount(row, (factors**2).sum(1)[term], rows)
    return linear + 0.5 * ((sums**2).sum(1) - squares), sums


def fit_factorization_machine(
    row: np.ndarray, term: np.ndarray, labels: np.ndarray, n_terms: int,
    rank: int = 4, rounds: int = 150, penalty: float = 1e-4, step: float = 0.05, seed: int = 7,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Minimise the penalised log loss by Adam over all rows; returns weights, factors, intercept."""
    rng = np.random.default_rng(seed)
    n = len(labels)
    rate = np.clip(labels.mean(), 0.5 / n, 1 - 0.5 / n)
    params = [np.zeros(n_terms), rng.normal(0, 0.01, (n_terms, rank)), np.array([np.log(rate / (1 - rate))])]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for t in range(1, rounds + 1):
        weights, factors, intercept = params
        margin, sums = _margin(row, term, n, weights, factors)
        gap = (1 / (1 + np.exp(-np.clip(margin + intercept, -30, 30))) - labels) / n
        linear = np.bincount(term, gap[row], n_terms)
        pairs = np.column_stack([np.bincount(term, (gap * s)[row], n_terms) for s in sums.T])
        slopes = [linear + penalty * weights, pairs - linear[:, None] * factors + penalty * factors, gap.sum(keepdims=True)]
        for k, g in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            params[k] = params[k] - step * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-8)
    return params[0], params[1], float(params[2][0])


def _telling_pairs(row: np.ndarray, term: np.ndarray, labels: np.ndarray, common: np.ndarray, min_association: float) -> np.ndarray:
    """Those of the ``common`` terms that, with another, tell more or less than either alone.

    A pair counts if its share of toxic texts lies ``min_association`` standard errors above, or
    below, what both of its terms have by themselves.
    """
    place = np.full(int(max(term.max(initial=0), common.max(initial=0))) + 1, -1)
    place[common] = np.arange(len(common))
    keep = place[term] >= 0
    row, term = row[keep], place[term[keep]]
    both, toxic = np.zeros((2, len(common), len(common)), dtype=np.float32)
    for first in range(0, len(labels), 2048):
        part = slice(*np.searchsorted(row, [first, first + 2048]))
        held = np.zeros((min(2048, len(labels) - first), len(common)), dtype=np.float32)
        held[row[part] - first, term[part]] = 1
        both += held.T @ held
        held = held[labels[first : first + 2048] > 0]
        toxic += held.T @ held
    rate = np.diag(toxic) / np.maximum(np.diag(both), 1)
    high, low = np.maximum.outer(rate, rate), np.minimum.outer(rate, rate)
    above = (toxic - both * high) / np.sqrt(both * high * (1 - high) + 1)
    below = (both * low - toxic) / np.sqrt(both * low * (1 - low) + 1)
    telling = np.maximum(above, below) >= min_association
    np.fill_diagonal(telling, False)
    return common[telling.any(0)]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", max_training_rows: int = 20_000, min_association: float = 6.0, max_pair_terms: int = 1_000,
) -> ToxicityModel:
    """Fit on at most ``max_training_rows`` labelled documents, picked by a hash of their id.

    Only terms found in at least three training texts, and in one in 2,000, whose share among
    toxic texts lies ``min_association`` standard errors off the expected one get weights, and
    those of the ``max_pair_terms`` most frequent terms that tell as much in a pair: the many
    rare words of a corpus would otherwise fit the training rows by chance. Without labelled
    documents every text scores near 0.
    """
    chosen = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    )

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, row, hashes in _terms(batch.column(1)):
                ends = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
                terms = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows), terms], ["label", "terms"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sample = stored(
        texts.join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(terms_of, "label int, terms array<long>")
    )
    size = sample.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not size["n"]:
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), np.zeros((0, 1)), -30.0)
    n, rate = size["n"], min(max(size["toxic"] / size["n"], 0.5 / size["n"]), 1 - 0.5 / size["n"])
    # Only the telling and the most frequent terms, and their places in the sample, reach the Spark driver.
    counts = sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic")
    )
    spread = F.sqrt(F.col("n") * rate * (1 - rate) * (1 - F.col("n") / n)) + 1e-9
    telling = (F.col("n") >= max(3, n / 2000)) & (F.abs(F.col("toxic") - F.col("n") * rate) >= min_association * spread)
    alone = counts.where(telling).select("term").toArrow().column("term").to_numpy().view(np.uint64)
    # A term in every text pairs with nothing that tells more than the other alone.
    frequent = counts.where(F.col("n") < n).orderBy(F.desc("n"), "term").limit(max_pair_terms).select("term")
    common = frequent.toArrow().column("term").to_numpy().view(np.uint64)
    terms = np.union1d(alone, common)

    def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.flatnonzero(np.isin(terms, np.array(t, dtype=np.int64).view(np.uint64))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.list_(pa.int32()))], ["label", "places"])

    found = sample.mapInArrow(places_of, "label int, places array<int>").toArrow().combine_chunks()
    places = found.column("places").combine_chunks()
    row = np.repeat(np.arange(len(found)), places.value_lengths().to_numpy())
    labels, term = found.column("label").to_numpy().astype(float), places.flatten().to_numpy()
    paired = _telling_pairs(row, term, labels, np.searchsorted(terms, common), min_association)
    chosen = np.union1d(np.searchsorted(terms, alone), paired)
    kept = np.isin(term, chosen)
    fitted = fit_factorization_machine(row[kept], np.searchsorted(chosen, term[kept]), labels, len(chosen))
    return ToxicityModel(terms[chosen], *fitted)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` for every document; an empty text has the score of no terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)))], ["doc_id", "score"])

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``threshold``."""
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column(place)) < threshold))

    return docs.mapInArrow(run, docs.schema)
