"""Remove passages that repeat anywhere in a corpus, found by exact counts of word windows.

Every window of ``WINDOW`` words has a minimiser, the smallest hash among its short word runs.
Neighbouring windows mostly share it, so they travel to the minimiser's bucket as one stretch
of text. Equal windows have equal minimisers and so meet there, where sorting counts them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.store import stored
from panelmart.llm.text import chunks, cut, runs_of, smallest_of, words

WINDOW = 35
MINIMISER_WORDS = 5
_NO_ID = -(1 << 63)
# Text per bucket, which one task unpacks whole, and buckets per task.
BUCKET_BYTES = 8 << 20
_BUCKETS_PER_TASK = 8


class Stretches(NamedTuple):
    """Stretches of text whose windows share a key: the key, row, first window, and byte range."""

    key: np.ndarray
    row: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def stretches(chunk, window: int, frequent: np.ndarray) -> Stretches:
    """Cut a chunk's texts into stretches of windows with the same minimiser.

    Windows whose minimiser is among the sorted ``frequent`` ones travel alone, keyed by their
    own hash, so that no bucket gets all texts that share a frequent phrase.
    """
    found = words(chunk)
    n = len(found.row) - window + 1
    if n <= 0:
        return Stretches(np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4)))
    whole = found.row[window - 1 :] == found.row[:n]
    key = smallest_of(runs_of(found.hash, MINIMISER_WORDS), window - MINIMISER_WORDS + 1)
    opens = whole.copy()
    opens[1:] &= ~whole[:-1] | (key[1:] != key[:-1])
    if len(frequent):
        alone = whole & (frequent[np.minimum(np.searchsorted(frequent, key), len(frequent) - 1)] == key)
        key = np.where(alone, runs_of(found.hash, window), key)
        opens |= alone
    first = np.flatnonzero(opens)
    closes = np.append(opens[1:], True) | np.append(~whole[1:], True)
    last = np.flatnonzero(closes & whole)
    text_start = np.searchsorted(found.row, np.arange(len(chunk.offsets) - 1))
    row = found.row[first]
    return Stretches(key[first], row + chunk.first, first - text_start[row], found.start[first], found.end[last + window - 1])


def frequent_minimisers(texts: DataFrame, buckets: int, window: int) -> np.ndarray:
    """Minimisers with over a quarter of a bucket's fair share of all stretches, sorted.

    There can be at most four times as many as buckets. Tasks report only those frequent in
    one of their batches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [stretches(c, window, np.zeros(0, np.uint64)).key for c in chunks(batch.column("text"))]
            key, count = np.unique(np.concatenate(keys), return_counts=True) if keys else (np.zeros(0, np.uint64), np.zeros(0, int))
            often = count >= max(2, count.sum() / (16 * buckets))
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *key[often].view(np.int64)], pa.int64()), pa.array([int(count.sum()), *count[often]], pa.int64())], ["key", "n"]
            )

    counts = texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    total = F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("total")
    whole = counts.agg(total).first()["total"] or 0
    rows = counts.where(F.col("key").isNotNull() & (F.col("n") > max(8, whole / (4 * buckets)))).toArrow()
    return np.sort(rows.column("key").to_numpy().view(np.uint64))


def _pack(batch: pa.RecordBatch, buckets: int, window: int, frequent: np.ndarray) -> Iterator[tuple]:
    """One row per bucket with the batch's distinct stretches, and one with what already repeats here."""
    ids = batch.column("id").fill_null(_NO_ID).to_numpy()
    versions = batch.column("version").to_numpy()
    parts, pieces = [], []
    for chunk in chunks(batch.column("text")):
        part = stretches(chunk, window, frequent)
        data = chunk.buf.tobytes()
        pieces += [data[a:b] for a, b in zip(part.start.tolist(), part.end.tolist())]
        parts.append(part)
    if not pieces:
        return
    key, row, first = (np.concatenate([getattr(p, f) for p in parts]) for f in ("key", "row", "first"))
    bucket = (key % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
    squeeze = zstandard.ZstdCompressor(level=1).compress
    twice: list[int] = []
    for a, b in zip(edges, edges[1:]):
        met: dict[bytes, int] = {}
        for k in order[a:b].tolist():
            other = met.setdefault(pieces[k], k)
            if other != k:
                # Every window of this stretch repeats, whatever other batches hold.
                twice.append(k)
                if other >= 0:
                    twice.append(other)
                    met[pieces[k]] = -1
        at = np.fromiter(met.values(), np.int64, len(met))
        size = np.fromiter(map(len, met), np.int64, len(met))
        owner = np.where(at < 0, -1, first[at])
        table = np.column_stack([size, owner, ids[row[at]], versions[row[at]]])
        yield int(bucket[order[a]]), squeeze(table.T.tobytes()), squeeze(b"".join(met))
    if twice:
        # Stretches that follow one another in a text overlap; they become one range of words.
        at = np.sort(np.array(twice))
        end = first[at] + np.array([len(pieces[k].split()) for k in at.tolist()])
        opens = np.ones(len(at), dtype=bool)
        opens[1:] = (row[at[1:]] != row[at[:-1]]) | (first[at[1:]] > end[:-1])
        end = end[np.append(np.flatnonzero(opens)[1:], len(at)) - 1]
        at = at[opens]
        table = np.column_stack([ids[row[at]], versions[row[at]], first[at], end])
        yield -1 - int(key[at[0]] >> np.uint64(2)), squeeze(table.T.tobytes()), b""


def _count(group: pa.Table, window: int) -> pa.Table:
    """Word ranges of a bucket's texts that are covered by windows met more than once."""
    unpack = zstandard.ZstdDecompressor().decompress
    tables = [np.frombuffer(unpack(t.as_py()), dtype=np.int64).reshape(4, -1) for t in group.column("stretches")]
    if group.column("bucket")[0].as_py() < 0:
        doc, version, begin, end = np.concatenate(tables, axis=1)
        return pa.table({"id": doc, "version": version, "begin": begin, "end": end})
    size, first, doc, version = np.concatenate(tables, axis=1)
    buf = np.frombuffer(b"".join(unpack(t.as_py()) for t in group.column("body")), dtype=np.uint8)
    hashes, checks, owners, places = [], [], [], []
    for chunk in cut(buf, np.concatenate([[0], np.cumsum(size)])):
        found = words(chunk)
        n = len(found.row) - window + 1
        whole = np.flatnonzero(found.row[window - 1 :] == found.row[:n])
        text_start = np.searchsorted(found.row, np.arange(len(chunk.offsets) - 1))
        hashes.append(runs_of(found.hash, window)[whole])
        checks.append(runs_of(found.hash ^ (found.hash >> np.uint64(29)), window)[whole].astype(np.uint32))
        owners.append((found.row[whole] + chunk.first).astype(np.int32))
        places.append((whole - text_start[found.row[whole]]).astype(np.int32))
    hashed, check, owner, place = (np.concatenate(x) for x in (hashes, checks, owners, places))
    # Equal windows lie side by side once sorted; a second hash must agree as well.
    order = np.argsort(hashed)
    hashed, check = hashed[order], check[order]
    equal = (hashed[1:] == hashed[:-1]) & (check[1:] == check[:-1])
    again = np.zeros(len(order), dtype=bool)
    again[1:] |= equal
    again[:-1] |= equal
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order] = again
    at = np.flatnonzero(repeated & (first[owner] >= 0))
    opens = np.ones(len(at), dtype=bool)
    opens[1:] = (owner[at[1:]] != owner[at[:-1]]) | (place[at[1:]] != place[at[:-1]] + 1)
    begin = at[opens]
    end = at[np.append(np.flatnonzero(opens)[1:], len(at)) - 1] if len(at) else at
    who = owner[begin]
    return pa.table(
        {"id": doc[who], "version": version[who], "begin": first[who] + place[begin], "end": first[who] + place[end] + window}
    )


def repeated_ranges(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges ``begin`` to ``end`` of each text (``id``, ``version``) that repeat in ``texts``.

    The number of buckets follows the size of the texts, so a bucket's share stays the same.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    tasks = max(buckets // _BUCKETS_PER_TASK, min(buckets, texts.sparkSession.sparkContext.defaultParallelism))
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_minimisers(texts, buckets, window))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_pack(batch, buckets, window, frequent.value))
            if rows:
                columns = zip(*rows)
                kinds = (pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["bucket", "stretches", "body"])

    packed = texts.mapInArrow(pack, "bucket long, stretches binary, body binary")
    return packed.repartition(tasks, "bucket").groupBy("bucket").applyInArrow(
        lambda group: _count(group, window), "id long, version long, begin long, end long"
    )


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """``cut_repeats`` with the columns of ``docs`` beside the new ones.

    A new column whose name ``docs`` has already gets an underscore more.
    """
    cut = cut_repeats(docs, id_column, text_column, window)
    added = []
    for name in cut.columns[1:]:
        fresh = name
        while fresh in docs.columns:
            fresh += "_"
        added.append(F.col(name).alias(fresh))
    return cut.select("doc.*", *added)


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Drop every word covered by a window of ``window`` words that starts anywhere else too.

    Words are runs of anything but ASCII white space. All copies of a passage go, also within
    one document; windows are judged on the texts as they come in. Returns ``doc``, a struct of
    all columns of ``docs``, ``n_words``, ``n_removed`` and ``kept_text``: the words left, one space apart.
    A NULL text has no words. Rows with equal ids are judged one by one.
    """
    text = F.col(text_column).cast("string")
    keyed = docs.select(
        F.struct(*docs.columns).alias("doc"), F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"),
        F.xxhash64(text).alias("version"), text.alias("text"),
    )
    found = stored(repeated_ranges(keyed.select("id", "version", "text"), window))
    by_text = found.groupBy("id", "version").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    # The text is taken out of ``doc`` behind the join, so that it is shuffled once.
    joined = keyed.drop("text").join(by_text, ["id", "version"], "left").select("doc", F.col("doc")[text_column].cast("string").alias("text"), "ranges")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for data, cuts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist()):
                found = (data or b"").split()
                n, at, left = len(found), 0, []
                for begin, end in sorted((c["begin"], c["end"]) for c in cuts or []):
                    left += found[at:begin]
                    at = max(at, end)
                left += found[at:]
                total.append(n)
                removed.append(n - len(left))
                kept.append(b" ".join(left).decode("utf-8", "replace"))
            columns = [batch.column("doc"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_words", "n_removed", "kept_text"])

    schema = joined.select("doc", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_text")).schema
    return joined.mapInArrow(drop, schema)
