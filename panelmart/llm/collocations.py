"""Phrases whose words occur together far more often than apart, counted on parsed text.

Texts are parsed at triggers: places where a hash of the next three words has a chosen value.
Equal passages have equal triggers, so copies fall into equal chunks. Neighbouring chunks share
the three trigger words, hence every phrase of up to four words lies whole in a chunk, and it
counts for the one that holds its first word before the shared ones. Chunks that occur often are
counted once and read once, with their frequency as weight.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.llm.store import stored
from panelmart.llm.text import Chunk, Words, chunks, mix, powers, runs_of, words

LONGEST = 4
_OVERLAP = LONGEST - 1
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
# A phrase never crosses these signs: . , ; : ! ? and line breaks.
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[[0x20, 0x09]] = True
_FILTER_BITS = 27


def _cut(chunk: Chunk, every: int) -> Iterator[tuple[int, int, bytes]]:
    """Row, number of words shared with the next chunk, and folded text of every parsed chunk."""
    folded = _FOLD[chunk.buf]
    found = words(Chunk(chunk.first, folded, chunk.offsets), _SEPARATORS)
    if not len(found.row):
        return
    opens = np.diff(found.row, prepend=-1) != 0
    trigger = runs_of(found.hash, _OVERLAP) % np.uint64(every) == 0
    trigger &= found.row[_OVERLAP - 1 :] == found.row[: len(trigger)] if len(trigger) else trigger
    first = np.flatnonzero(opens | np.pad(trigger, (0, len(opens) - len(trigger))))
    closes = np.append(opens[first[1:]], True)
    last = np.where(closes, np.append(first[1:], len(opens)) - 1, np.append(first[1:], 0) + _OVERLAP - 1)
    data = folded.tobytes()
    shared = np.where(closes, 0, _OVERLAP)
    for row, tail, a, b in zip(found.row[first].tolist(), shared.tolist(), found.start[first].tolist(), found.end[last].tolist()):
        yield chunk.first + row, tail, data[a:b]


def parse_texts(texts: DataFrame, every: int = 32) -> DataFrame:
    """The distinct chunks of ``texts`` (``lang``, ``text``): ``lang, shared, body, n``, with ``n`` times they occur.

    A chunk begins at about one word in ``every`` and at each text's first. Counts are combined
    within a batch and a task before the shuffle, so a chunk in a third of all texts is no hot key.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            found: Counter = Counter()
            for chunk in chunks(batch.column(1)):
                found.update((langs[row], shared, body) for row, shared, body in _cut(chunk, every))
            keys = list(zip(*found)) or [(), (), ()]
            types = (pa.string(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([*(pa.array(k, t) for k, t in zip(keys, types)), pa.array(found.values(), pa.int64())], ["lang", "shared", "body", "n"])

    parsed = texts.select("lang", "text").mapInArrow(parse, "lang string, shared int, body binary, n long")
    return parsed.groupBy("lang", "shared", "body").agg(F.sum("n").alias("n"))


class _Parsed:
    """Words of many chunks at once: which may start a phrase, in what piece they lie, and their weights."""

    def __init__(self, batch: pa.RecordBatch, chunk: Chunk):
        rows = slice(chunk.first, chunk.first + len(chunk.offsets) - 1)
        self.found: Words = words(chunk, _SEPARATORS)
        row = self.found.row
        piece = np.cumsum(_BREAKS[chunk.buf])[self.found.start] if len(row) else row
        left = np.searchsorted(row, row, side="right") - np.arange(len(row))
        self.starts = left > batch.column("shared").to_numpy()[rows][row]
        self.weight = batch.column("n").to_numpy()[rows][row]
        codes = batch.column("lang").dictionary_encode()
        self.langs = codes.dictionary.to_pylist()
        self.lang = codes.indices.to_numpy()[rows][row]
        salts = np.array([np.uint64(int.from_bytes(name.encode()[:8].ljust(8, b"\0"), "little")) for name in self.langs], dtype=np.uint64)
        self.salt = mix(salts + np.uint64(1))[self.lang] if len(salts) else np.zeros(0, np.uint64)
        self.row, self.piece = row, piece

    def together(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each one on lie in one piece of one chunk."""
        n = len(self.row) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=bool)
        return (self.row[size - 1 :] == self.row[:n]) & (self.piece[size - 1 :] == self.piece[:n])

    def pairs(self) -> np.ndarray:
        """A 32-bit cell for every two neighbouring words and their language."""
        hashes = self.found.hash
        return (mix(hashes[:-1] + hashes[1:] * powers(2)[1] ^ self.salt[:-1]) >> np.uint64(32)).astype(np.int64)


def _frequent_pairs(parsed: DataFrame, least: int) -> np.ndarray:
    """A bit for every pair cell; it is set if the cell's pairs occur ``least`` times or more.

    Its size is fixed, so it can be sent to all tasks. Other pairs may share a set bit, which
    costs work, never counts: the phrases let through are then counted by their text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for chunk in chunks(batch.column("body")):
                part = _Parsed(batch, chunk)
                at = np.flatnonzero(part.together(2) & part.starts[:-1]) if len(part.row) > 1 else np.zeros(0, int)
                if len(at):
                    cells.append(part.pairs()[at])
                    weights.append(part.weight[at])
            cell, place = np.unique(np.concatenate(cells), return_inverse=True)
            n = np.bincount(place, np.concatenate(weights), len(cell)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((cell - (1 << 31)).astype(np.int32)), pa.array(n)], ["cell", "n"])

    counts = parsed.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bits = counts.select(F.pmod("cell", F.lit(1 << _FILTER_BITS)).alias("bit"))
    groups = bits.groupBy(F.expr("bit DIV 64").alias("place")).agg(F.expr("bit_or(shiftleft(1L, bit % 64))").alias("bits"))
    rows = groups.toArrow()
    out = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.int64)
    out[rows.column("place").to_numpy()] = rows.column("bits").to_numpy()
    return out


def _phrase_counts(parsed: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``lang, size, phrase, f``: all words, and the longer phrases whose neighbours are all frequent pairs."""
    shared = parsed.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for chunk in chunks(batch.column("body"), 1 << 22):
                part = _Parsed(batch, chunk)
                if not len(part.row):
                    continue
                data, start, end = chunk.buf.tobytes(), part.found.start, part.found.end
                cell = part.pairs() - (1 << 31) & (1 << _FILTER_BITS) - 1
                pair = part.together(2) & (shared.value[cell >> 6] >> (cell & 63) & 1 > 0)
                chain = part.starts.copy()
                key = part.found.hash ^ part.salt
                for size in range(1, LONGEST + 1):
                    if size > 1:
                        n = len(part.row) - size + 1
                        if n <= 0:
                            break
                        chain = chain[:n] & pair[size - 2 :]
                        key = mix(key[:n] * powers(2)[1] + part.found.hash[size - 1 :])
                    at = np.flatnonzero(chain)
                    _, first, place = np.unique(key[at], return_index=True, return_inverse=True)
                    counts = np.bincount(place, part.weight[at], len(first)).astype(np.int64)
                    for k, n in zip(at[first].tolist(), counts.tolist()):
                        phrase = b" ".join([data[start[j] : end[j]] for j in range(k, k + size)]) if size > 1 else data[start[k] : end[k]]
                        found[part.lang[k], size, phrase] += n
            langs = batch.column("lang").dictionary_encode().dictionary.to_pylist()
            keys = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[k] for k in keys[0]], pa.string()), pa.array(keys[1], pa.int32()),
                 pa.array(keys[2], pa.binary()), pa.array(found.values(), pa.int64())],
                ["lang", "size", "phrase", "f"],
            )

    counted = parsed.mapInArrow(count, "lang string, size int, phrase binary, f long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f"))


def _part(first: Column, size: Column) -> Column:
    """Some words of the column ``words`` as a phrase."""
    return F.concat_ws(" ", F.slice("words", first, size))


def collocations(
    docs: DataFrame, top: int = 2000, least: int = 30, covered_percent: int = 80, every: int = 32,
    text_column: str = "text", lang_column: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two to four words in each language: ``lang, rank, phrase, a, l, r, n, score``.

    ASCII capitals count as small letters; phrases do not cross punctuation or line breaks. ``a``
    is how often a phrase occurs, at least ``least`` times; ``l`` and ``r`` are the counts of its
    two parts at the cut where ``score = 2000000 * a / (l + r)``, rounded down, is lowest, the
    earliest such cut if several are; ``n`` counts all words of the language. A phrase goes if a
    longer one around it occurs ``covered_percent`` % as often or more. Ties go to the larger
    ``a``, then to the phrase that comes first in byte order. A NULL language is ``und``; NULL
    texts are empty.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text"))
    parsed = stored(parse_texts(texts, every))
    counts = stored(_phrase_counts(parsed, _frequent_pairs(parsed, least)).withColumn("phrase", F.col("phrase").cast("string")))
    total = counts.where("size = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    known = counts.where(F.col("f") >= least).select("lang", "phrase", "f")
    found = counts.where((F.col("f") >= least) & (F.col("size") > 1)).select(
        "lang", "phrase", F.col("f").alias("a"), "size", F.split("phrase", " ").alias("words")
    )

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size")).alias("right")
    )
    lefts, rights = (known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    whole = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000BD) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).withColumn("score", whole).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )

    inner = [
        F.when((F.col("size") > length) & (F.col("size") >= first + length - 1), _part(F.lit(first), F.lit(length)))
        for length in range(2, LONGEST) for first in range(1, LONGEST - length + 2)
    ]
    within = found.where("size > 2").select("lang", "a", F.explode(F.array_compact(F.array(*inner))).alias("phrase"))
    around = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered_percent)
    )
    flat = kept.select("lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("cut.score").alias("score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = flat.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
