"""Remove byte strings that repeat anywhere in a corpus, found in suffix arrays of what may repeat.

A suffix array of a whole corpus fits no machine, and most of it would only show that most text
is unique. So texts are first cut into stretches of windows that share a minimiser, the smallest
hash among a window's short byte runs. Equal windows have equal minimisers. Only the hashes are
shuffled for that; the text follows for stretches whose minimiser occurs in unlike stretches.
Stretches with one minimiser are sorted in one suffix array, whose interval tree gives the
maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.store import stored
from panelmart.llm.suffix_array import maximal_repeats
from panelmart.llm.text import Chunk, chunks, mix, powers, runs_of, smallest_of

WINDOW = 400
_RUN = 32
_BLOCK_BYTES = 1 << 20
_INVERSE = np.uint64(pow(int(powers(2)[1]), -1, 1 << 64))


@lru_cache(maxsize=4)
def _inverse_powers(n: int) -> np.ndarray:
    out = np.full(n, _INVERSE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _digests(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``hashes[first:end]`` for every stretch, whatever lies before it."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(hashes))[: len(hashes)])])
    inverse = _inverse_powers(1 << max(10, len(hashes).bit_length()))
    return mix((sums[end] - sums[first]) * inverse[first] + (end - first).astype(np.uint64)).view(np.int64)


def stretches(chunk: Chunk, window: int) -> tuple[np.ndarray, ...]:
    """Row, start, size, minimiser, two digests of every stretch, and whether the minimiser occurs in it again."""
    n, run = len(chunk.buf) - window + 1, min(_RUN, window)
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(7))
    hashes = runs_of(chunk.buf + np.uint64(1), run)
    grams = window - run + 1
    key = smallest_of(hashes, grams)
    size = np.diff(chunk.offsets)
    whole = np.arange(n) + window <= np.repeat(chunk.offsets[1:], size)[:n]
    opens = whole.copy()
    opens[1:] &= ~whole[:-1] | (key[1:] != key[:-1])
    closes = whole.copy()
    closes[:-1] &= ~whole[1:] | (key[1:] != key[:-1])
    first, end = np.flatnonzero(opens), np.flatnonzero(closes) + grams
    if not len(first):
        return tuple(np.zeros(0, np.int64) for _ in range(7))
    length = end - first
    before = np.cumsum(length) - length
    inside = np.arange(length.sum()) + np.repeat(first - before, length)
    again = np.add.reduceat(hashes[inside] == np.repeat(key[first], length), before, dtype=np.int64) > 1
    row = np.searchsorted(chunk.offsets, first, side="right") - 1
    a, b = _digests(hashes, first, end), _digests(hashes ^ (hashes >> np.uint64(29)), first, end)
    return row + chunk.first, first - chunk.offsets[row], length + run - 1, key[first].view(np.int64), a, b, again.astype(np.int64)


def _find_stretches(texts: DataFrame, window: int) -> DataFrame:
    names = ["id", "version", "begin", "size", "key", "a", "b", "again"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                row, *rest = stretches(chunk, window)
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(at), batch.column("version").take(at), *map(pa.array, rest)], names)

    return texts.mapInArrow(find, ", ".join(f"{name} long" for name in names))


def _blocks(batches: Iterator[pa.RecordBatch], limit: int = _BLOCK_BYTES) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in blocks of about ``limit`` bytes of ``body`` that hold whole keys."""
    kept: list[pa.Table] = []
    size = 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        key = table.column("key").to_numpy()
        edges = np.flatnonzero(np.diff(key, append=key[-1:] + 1)) + 1 if len(key) else []
        sizes = np.cumsum([len(b) for b in table.column("body").to_pylist()]) if len(key) else []
        done = 0
        if kept and len(key) and key[0] != kept[-1].column("key")[-1].as_py() and size >= limit:
            yield pa.concat_tables(kept).combine_chunks()
            kept, size = [], 0
        for edge in edges[:-1]:
            if size + sizes[edge - 1] - (sizes[done - 1] if done else 0) >= limit:
                yield pa.concat_tables([*kept, table.slice(done, edge - done)]).combine_chunks()
                kept, size, done = [], 0, edge
        if done < len(table):
            kept.append(table.slice(done))
            size += int(sizes[-1] - (sizes[done - 1] if done else 0))
    if kept:
        yield pa.concat_tables(kept).combine_chunks()


_CUTS = "key long, a long, b long, cuts array<struct<begin:long,end:long>>"


def _cuts_of(block: pa.Table, owner: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Byte ranges as one list for each row of ``block`` that has any; those that overlap are merged."""
    order = np.lexsort((begin, owner))
    owner, begin, end = owner[order], begin[order], end[order]
    opens = np.diff(owner, prepend=-1) != 0
    # Rows lie far apart on one scale, so one running maximum serves all of them.
    scale = owner * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(scale + end)
    opens[1:] |= (scale + begin)[1:] > reach[:-1]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(owner)) - 1 if len(first) else first
    ranges = pa.StructArray.from_arrays([pa.array(begin[first]), pa.array((reach - scale)[last])], ["begin", "end"])
    rows, starts = np.unique(owner[first], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(first)).astype(np.int32)), ranges)
    keys = block.select(["key", "a", "b"]).take(pa.array(rows)).combine_chunks()
    return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in keys.columns), lists], ["key", "a", "b", "cuts"])


def repeated_stretches(texts: DataFrame, found: DataFrame, window: int, bucket_size: int) -> DataFrame:
    """``key, a, b, cuts``: the parts of every stretch of ``found`` that windows met more than once cover.

    A stretch alone with its minimiser, but for exact copies, repeats as a whole. Where stretches
    differ, one text of each goes to the suffix array of its minimiser. With more than
    ``bucket_size`` unlike stretches, as at the edges of a passage that much of the corpus
    shares, that array could outgrow a task; there every window is counted by a 128-bit hash.
    """
    place = F.min(F.struct("id", "version", "begin", "size"))
    keys = stored(found.groupBy("key").agg(
        F.count("*").alias("n"), F.max("again").alias("again"),
        *(f(c).alias(f"{f.__name__}_{c}") for c in "ab" for f in (F.min, F.max)),
        F.max("size").alias("size"),
    ).where("n > 1 or again > 0"))
    alike = (F.col("min_a") == F.col("max_a")) & (F.col("min_b") == F.col("max_b"))
    copies = keys.where(alike & (F.col("n") > 1)).select(
        "key", F.col("min_a").alias("a"), F.col("min_b").alias("b"), F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"))).alias("cuts")
    )
    open_keys = keys.where(~alike | (F.col("n") == 1)).select("key")
    unlike = stored(found.join(open_keys, "key", "left_semi").groupBy("key", "a", "b").agg(place.alias("place"), (F.count("*") > 1).cast("long").alias("twice")))
    wanted = unlike.groupBy("place.id", "place.version").agg(F.collect_list(F.struct("key", "a", "b", "twice", "place.begin", "place.size")).alias("wanted"))
    names = ["key", "a", "b", "twice", "body"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, asked in zip(batch.column("text").cast(pa.binary()), batch.column("wanted")):
                data, rows = text.as_py(), asked.as_py()
                bodies = pa.array([data[r["begin"] : r["begin"] + r["size"]] for r in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([*(pa.array([r[c] for r in rows], pa.int64()) for c in names[:4]), bodies], names)

    bodies = stored(texts.join(wanted, ["id", "version"]).select("text", "wanted").mapInArrow(cut, "key long, a long, b long, twice long, body binary"))
    crowded = bodies.groupBy("key").count().where(F.col("count") > bucket_size).select("key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            # Rows of ``docs`` that are equal bring the same stretch again.
            a, b = block.column("a").to_numpy(), block.column("b").to_numpy()
            block = block.filter(pa.array(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
            strings = [s.as_py() for s in block.column("body")]
            owner, begin, end = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for length, who, at, own in maximal_repeats(strings, block.column("twice").to_numpy(), window):
                owner.append(who[own])
                begin.append(at[own])
                end.append(at[own] + length)
            yield _cuts_of(block, *map(np.concatenate, (owner, begin, end)))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, body in enumerate(batch.column("body")):
                data = np.frombuffer(body.as_py(), dtype=np.uint8) + np.uint64(1)
                one, other = runs_of(data, window).view(np.int64), runs_of(mix(data), window).view(np.int64)
                same = batch.slice(k, 1).select(["key", "a", "b", "twice"]).take(pa.array(np.zeros(len(one), np.int64)))
                yield pa.RecordBatch.from_arrays([*same.columns, pa.array(one), pa.array(other), pa.array(np.arange(len(one)))], [*same.schema.names, "h", "g", "at"])

    sorted_ = bodies.join(crowded, "key", "left_anti").repartition("key").sortWithinPartitions("key", "a", "b")
    windows = bodies.join(crowded, "key", "left_semi").dropDuplicates(["key", "a", "b"]).mapInArrow(
        single, "key long, a long, b long, twice long, h long, g long, at long"
    )
    met = windows.groupBy("h", "g").agg(F.sum(F.col("twice") + 1).alias("n")).where("n > 1")
    counted = windows.join(met, ["h", "g"], "left_semi").groupBy("key", "a", "b").agg(
        F.collect_list(F.struct(F.col("at").alias("begin"), (F.col("at") + window).alias("end"))).alias("cuts")
    )
    return copies.union(sorted_.mapInArrow(search, _CUTS)).union(counted)


def remove_repeated_bytes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, bucket_size: int = 4000,
) -> DataFrame:
    """Drop every byte covered by a string of ``window`` bytes that starts anywhere else too.

    Returns ``row``, a struct of all columns of ``docs``, with ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken runs removed) and ``kept``, the bytes left, which may begin or end
    within a character. Texts count as UTF-8, NULL as empty. All copies go, also within a text;
    strings are judged on the texts as they come in. Rows with equal ids are judged one by one.
    """
    text = F.col(text_column).cast("string")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    texts = keyed.select("id", "version", "text")
    found = stored(_find_stretches(texts, window))
    cuts = stored(repeated_stretches(texts, found, window, bucket_size))
    moved = F.transform("cuts", lambda c: F.struct((c["begin"] + F.col("begin")).alias("begin"), (c["end"] + F.col("begin")).alias("end")))
    by_text = found.join(cuts, ["key", "a", "b"]).select("id", "version", moved.alias("cuts")).groupBy("id", "version").agg(
        F.flatten(F.collect_set("cuts")).alias("cuts")
    )
    # The text is taken out of ``row`` behind the join, so that it is shuffled once.
    joined = keyed.drop("text").join(by_text, ["id", "version"], "left").select("row", F.col("row")[text_column].cast("string").alias("text"), "cuts")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, spans, kept = [], [], [], []
            for text, cuts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("cuts").to_pylist()):
                data = text or b""
                at, left, runs = 0, [], 0
                for begin, end in sorted((c["begin"], c["end"]) for c in cuts or []):
                    runs += begin > at or not runs
                    left.append(data[at:begin])
                    at = max(at, end)
                left.append(data[at:])
                total.append(len(data))
                spans.append(runs)
                kept.append(b"".join(left))
                removed.append(len(data) - len(kept[-1]))
            counts = [pa.array(c, pa.int64()) for c in (total, removed, spans)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *counts, pa.array(kept, pa.binary())], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = joined.select("row", *(F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")), F.lit(b"").alias("kept")).schema
    return joined.mapInArrow(drop, schema)
