"""Draw documents that look like a target set, by importance weights of hashed word pairs.

Features are words and pairs of neighbouring words, hashed into buckets by the CRC-32 of their
text. No pair is ever built as text: an automaton over a dictionary of frequent words, each
bounded by delimiters, scans a text once and emits every word's CRC and length, and the CRC of
a pair follows from those of its two words. Words outside the dictionary get their payload
directly, so its size bounds memory but changes no result.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.llm.store import stored
from panelmart.llm.text import Chunk, chunks

BUCKETS = 10_000
LONGEST_ENTRY = 40
_SPACE = 32
# ASCII capitals fold; all ASCII signs but digits and letters become a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = _SPACE


@lru_cache(maxsize=1)
def _shifts() -> np.ndarray:
    """For k and each byte of a CRC: what ``2**k`` more bytes of text turn it into, as in a checksum of joined parts."""
    one = np.array([zlib.crc32(b"\0", 1 << bit) ^ zlib.crc32(b"\0", 0) for bit in range(32)], dtype=np.int64)
    out = np.zeros((32, 4, 256), dtype=np.int64)
    for k in range(32):
        for part in range(4):
            for bit in range(8):
                out[k, part] ^= np.where(np.arange(256) >> bit & 1, one[8 * part + bit], 0)
        one = _apply(out[k], one)
    return out


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def join_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two joined texts, from the CRC of each and the length in bytes of the second."""
    out = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        on = np.flatnonzero(length >> k & 1)
        out[on] = _apply(_shifts()[k], out[on])
    return out ^ second


@lru_cache(maxsize=2)
def _automaton(words: tuple[bytes, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in words:
        found.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) | len(word) << 32)
    found.make_automaton()
    return found


def _bounded(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The folded texts of a chunk with a space before, between and after them, and where each begins."""
    rows = len(chunk.offsets) - 1
    out = np.full(len(chunk.buf) + rows + 1, _SPACE, dtype=np.uint8)
    out[np.arange(1, len(chunk.buf) + 1) + np.repeat(np.arange(rows), np.diff(chunk.offsets))] = _FOLD[chunk.buf]
    return out, chunk.offsets[:-1] + np.arange(rows)


def word_payloads(chunk: Chunk, words: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, CRC-32 and length of every word of a chunk, in text order."""
    data, begins = _bounded(chunk)
    inside = data != _SPACE
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    payload = np.full(len(starts), -1, dtype=np.int64)
    raw = data.tobytes()
    if words and len(starts):
        hits = np.fromiter(_automaton(words).iter(raw.decode("latin-1")), dtype=[("end", np.int64), ("payload", np.int64)])
        payload[np.searchsorted(ends, hits["end"])] = hits["payload"]
    for k in np.flatnonzero(payload < 0).tolist():
        word = raw[starts[k] : ends[k]]
        payload[k] = zlib.crc32(word) | len(word) << 32
    return np.searchsorted(begins, starts, side="right") - 1, payload & 0xFFFFFFFF, payload >> 32


def _features(chunk: Chunk, words: tuple[bytes, ...], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every word and word pair, and the number of words per row."""
    row, crc, length = word_payloads(chunk, words)
    pair = np.flatnonzero(row[1:] == row[:-1])
    space = np.full(len(pair), zlib.crc32(b" "), dtype=np.int64)
    opened = join_crc(crc[pair], space, np.ones(len(pair), dtype=np.int64))
    joined = join_crc(opened, crc[pair + 1], length[pair + 1])
    return np.concatenate([row, row[pair]]), np.concatenate([crc, joined]) % buckets, np.bincount(row, minlength=len(chunk.offsets) - 1)


def frequent_words(texts: DataFrame, size: int = 50_000) -> tuple[bytes, ...]:
    """The most frequent words of up to ``LONGEST_ENTRY`` bytes in column ``text``, at most ``size``, for the dictionary.

    A table of how many words are about as frequent sets the least count first, so that no more
    than the dictionary itself is sent to the Spark driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for chunk in chunks(batch.column(0), 1 << 22):
                found.update(_bounded(chunk)[0].tobytes().split(b" "))
            often = [(w, n) for w, n in found.items() if n > 1 and 0 < len(w) <= LONGEST_ENTRY]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in often], pa.binary()), pa.array([n for _, n in often], pa.int64())], ["word", "n"])

    counts = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("level", F.floor(8 * F.log2("n"))))
    least, room = None, size
    for row in counts.groupBy("level").agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        room -= row["words"]
        if room < 0:
            break
        least = row["level"]
    if least is None:
        return ()
    return tuple(sorted(bytes(r["word"]) for r in counts.where(F.col("level") >= least).select("word").collect()))


def bucket_counts(texts: DataFrame, words: tuple[bytes, ...], buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket; only these ``buckets`` sums reach the Spark driver."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                total += np.bincount(_features(chunk, shared.value, buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, dtype=np.int64)
    out[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return out


def bucket_gains(corpus: Sequence[int], target: Sequence[int]) -> np.ndarray:
    """Per bucket, 1,000 times the log of how much likelier the target has a feature there, rounded down."""
    size, wanted, buckets = int(sum(corpus)), int(sum(target)), len(corpus)
    return np.array([
        math.floor(1000 * math.log((int(t) + 1) * (size + buckets) / ((int(s) + 1) * (wanted + buckets)))) for s, t in zip(corpus, target)
    ], dtype=np.int64)


def importance_weights(docs: DataFrame, words: tuple[bytes, ...], gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of its features rounded down, 0 without any."""
    shared = docs.sparkSession.sparkContext.broadcast((words, gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, gains = shared.value
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                rows = len(chunk.offsets) - 1
                row, bucket, n_words = _features(chunk, words, len(gains))
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(rows + 1))
                total = np.concatenate([[0], np.cumsum(gains[bucket[order]])])[ends]
                n = np.diff(ends)
                weight = np.where(n > 0, np.diff(total) // np.maximum(n, 1), 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, rows), *map(pa.array, (n_words, n, weight))], ["doc_id", "n_words", "n_features", "weight"]
                )

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return narrow.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _chance(seed: int) -> Column:
    """A Gumbel draw in thousandths, fixed by seed and id: the highest sums with it are a weighted draw without replacement."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000.0 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS,
    dictionary_size: int = 50_000, id_column: str = "doc_id", text_column: str = "text", target_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` % of the documents of at least ``least_words`` words, those like ``target`` more likely.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``docs``. ``score`` is
    the weight plus chance; the highest scores are drawn, ties to the smaller id, rows without
    an id last. ``rank`` counts the drawn from 1 and is NULL for others. NULL texts are empty.
    Rows with equal ids are scored alike and ranked one after the other.
    """
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    words = frequent_words(texts, dictionary_size)
    wanted = bucket_counts(target.select(F.col(target_column).cast("string").alias("text")), words, buckets)
    gains = bucket_gains(bucket_counts(texts, words, buckets), wanted)
    scored = stored(importance_weights(docs, words, gains, id_column, text_column).withColumn("score", F.col("weight") + _chance(seed)))
    eligible = F.col("n_words") >= least_words

    # Scores are whole numbers within a fixed range, so a table of them ranks all rows: first
    # thousands, then scores within a thousand, then ids within a score.
    part = F.floor(F.col("score") / 1000)
    sizes = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n")).withColumn("part", part)
    higher = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(higher), F.lit(0)))
    within = Window.partitionBy("part").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("inner", F.coalesce(F.sum("n").over(within), F.lit(0))).join(parts.select("part", "before"), "part").select(
        F.col("score").alias("at"), (F.col("before") + F.col("inner")).alias("start")
    )
    drawn = scored.where(eligible).count() * percent // 100
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())) + F.col("start")
    ranked = scored.where(eligible).join(F.broadcast(starts.where(F.col("start") < drawn)), F.col("score") == F.col("at"), "left").withColumn(
        "rank", F.when(F.col("start").isNotNull(), place)
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")).union(
        scored.where(~eligible).select(*columns, F.lit(None).cast("long"))
    )
