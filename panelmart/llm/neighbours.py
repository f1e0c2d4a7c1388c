"""Nearest neighbours by inner product over randomly rotated one-bit codes.

A rotation spreads every vector's length evenly over its components, so their signs alone tell
its direction. Two scalars per vector turn the agreement of signs with a query into an
unbiased estimate of the inner product, with a known error. Only vectors that could still beat
the nearest found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rotation(dim: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def encode_vectors(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their length, and how well the signs match them."""
    turned = vectors @ turn
    length = np.linalg.norm(vectors, axis=1)
    match = np.abs(turned).sum(1) / (np.sqrt(vectors.shape[1]) * length)
    return np.packbits(turned > 0, axis=1), length, match


def _search_block(ids, vectors, codes, length, match, queries, turn, k, certainty):
    """The exact ``k`` best of one block for every query, as (query row, vector row, score)."""
    dim = vectors.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    estimate = (queries @ turn).astype(np.float32) @ signs.T
    estimate *= length / (match * np.sqrt(dim))
    spread = certainty * length * np.sqrt(np.maximum(1 - match**2, 0)) / (match * np.sqrt(max(dim - 1, 1)))
    size = np.linalg.norm(queries, axis=1)
    for q, row in enumerate(estimate):
        # The best of a few more than k likely ones set a higher bar for all others.
        likely = 12 * k
        first = np.argpartition(row, len(row) - likely)[-likely:] if len(row) > likely else np.arange(len(row))
        worst = np.sort(np.einsum("ij,j->i", vectors[first], queries[q]))[-k:][0]
        # The margin keeps rounding from hiding a vector that ties with the worst one.
        near = np.flatnonzero(row + (spread * size[q]).astype(np.float32) >= worst - 1e-6 * abs(worst))
        near = np.union1d(near, first)
        score = np.einsum("ij,j->i", vectors[near], queries[q])
        best = np.lexsort((ids[near], -score))[:k]
        yield q, near[best], score[best]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
    certainty: float = 2.5, vectors_per_block: int = 16_384, queries_per_block: int = 2_048,
) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and the exact ``score``; ties go to the
    smaller id. Vectors that are NULL, zero, hold a NULL or non-finite component, or differ in
    length from most take no part. ``certainty`` is the width of the error bound in standard
    deviations: more finds more of the true neighbours and compares more vectors exactly.

    Every block of queries meets every block of vectors. Of equal vectors only the ``k + 1``
    with the smallest ids can be among the nearest, and equal queries are searched once, so
    copies cost nothing.
    """
    item = F.col(vector_column)
    sound = ~F.exists(item, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(item, lambda x: x != 0)

    def usable(df: DataFrame) -> DataFrame:
        return df.where(F.col(id_column).isNotNull() & F.coalesce(sound, F.lit(False))).select(
            F.col(id_column).cast("long").alias("id"), item.cast("array<double>").alias("vector")
        )

    rows, asked = usable(vectors), usable(queries)
    common = rows.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if common is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dim, total = common["dim"], common["count"]
    rows, asked = rows.where(F.size("vector") == dim), asked.where(F.size("vector") == dim)
    turn = rotation(dim)
    by_copy = Window.partitionBy("vector").orderBy("id")
    firsts = rows.withColumn("n", F.row_number().over(by_copy)).where(F.col("n") <= k + 1).select("id", "vector")
    distinct = asked.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch.column(1).flatten().to_numpy().reshape(-1, dim)
            codes, length, match = encode_vectors(matrix, turn)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(length), pa.array(match)],
                ["id", "vector", "code", "length", "match"],
            )

    index = firsts.mapInArrow(encode, "id long, vector array<double>, code binary, length double, match double")
    row_blocks = -(-total // vectors_per_block)
    query_blocks = -(-asked.count() // queries_per_block) or 1
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = index.select("*", dealt(row_blocks).alias("row_block"), blocks(query_blocks).alias("query_block"))
    right = distinct.select("*", dealt(query_blocks).alias("query_block"), blocks(row_blocks).alias("row_block"))

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        found = []
        if len(a) and len(b):
            a, b = a.combine_chunks(), b.combine_chunks()
            flat = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dim)
            codes = np.frombuffer(b"".join(a.column("code").to_pylist()), dtype=np.uint8).reshape(len(a), -1)
            ids, asked_ids = a.column("id").to_numpy(), b.column("id").to_numpy()
            scalars = a.column("length").to_numpy(), a.column("match").to_numpy()
            for q, near, score in _search_block(ids, flat(a), codes, *scalars, flat(b), turn, k + 1, certainty):
                found.append((np.full(len(near), asked_ids[q]), ids[near], score))
        query, vec, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"copy_of": query, "vec_id": vec, "score": score})

    found = left.groupBy("row_block", "query_block").cogroup(right.groupBy("row_block", "query_block")).applyInArrow(
        search, "copy_of long, vec_id long, score double"
    )
    nearest_first = [F.desc("score"), F.col("vec_id")]
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("copy_of").orderBy(*nearest_first))).where(F.col("n") <= k + 1)
    names = asked.join(distinct.withColumnRenamed("id", "copy_of"), "vector").select(F.col("id").alias("query_id"), "copy_of")
    ranked = names.join(best, "copy_of").where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*nearest_first)).cast("int")
    return ranked.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
