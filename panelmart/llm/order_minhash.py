"""Document fingerprints that follow edit distance: order MinHash.

Plain MinHash sees which k-mers a text holds, not where. Here every k-mer carries its
occurrence number, each hash function picks the few smallest, and these are hashed in the
order in which the text has them. Moving a passage changes the fingerprint, as an edit does.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelmart.llm.text import mix, runs_of

K = 12
HASHES = 64
PICKED = 2
_WORK = 1 << 16


def _kmers(data: np.ndarray, k: int) -> np.ndarray:
    """32-bit hashes of the text's runs of ``k`` bytes, told apart by occurrence, in text order."""
    if len(data) < k:
        data = np.concatenate([data, np.zeros(k - len(data), dtype=np.uint8)])
    n = len(data) - k + 1
    hashes = runs_of(data + np.uint64(1), k)
    # Sorting (hash, place) brings equal k-mers together in text order, which numbers them.
    bits = np.uint64(max(1, int(n - 1).bit_length()))
    place = np.arange(n, dtype=np.uint64)
    ordered = np.sort((hashes >> bits << bits) | place)
    group = ordered >> bits
    new = np.ones(n, dtype=bool)
    new[1:] = group[1:] != group[:-1]
    if not new.all():
        at = np.arange(n)
        nth = at - np.maximum.accumulate(np.where(new, at, 0))
        again = np.flatnonzero(nth)
        where = (ordered[again] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        hashes[where] = mix(hashes[where] + nth[again].astype(np.uint64))
    return (hashes >> np.uint64(32)).astype(np.uint32)


_MULTIPLIERS = (np.random.default_rng(11).integers(0, 1 << 32, HASHES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)


def fingerprint(text: bytes) -> bytes:
    """``HASHES`` packed 32-bit values, each the hash of ``PICKED`` k-mers in text order.

    A text shorter than ``K`` bytes counts as one k-mer; the empty text has a fingerprint too.
    """
    kmers = _kmers(np.frombuffer(text, dtype=np.uint8), K)
    n = len(kmers)
    places = np.zeros((HASHES, PICKED), dtype=np.int64)
    step = min(HASHES, max(1, _WORK // n))
    room = np.empty((step, n), dtype=np.uint32)
    for h in range(0, HASHES, step):
        ranks = room[: HASHES - h]
        np.multiply(kmers, _MULTIPLIERS[h : h + step, None], out=ranks)
        each = np.arange(len(ranks))
        for p in range(min(PICKED, n)):
            places[h : h + step, p] = smallest = ranks.argmin(axis=1)
            ranks[each, smallest] = 0xFFFFFFFF
    places.sort(axis=1)
    values = np.zeros(HASHES, dtype=np.uint64)
    for p in range(PICKED):
        values = mix(values + kmers[places[:, p]].astype(np.uint64) + np.uint64(p + 1))
    return (values >> np.uint64(32)).astype(np.uint32).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal values in two fingerprints, from 0 to 1."""
    return float(np.mean(np.frombuffer(a, dtype=np.uint32) == np.frombuffer(b, dtype=np.uint32)))


def compare_texts(texts: DataFrame, base: str, fingerprints: Mapping[str, str], likenesses: Mapping[str, str]) -> DataFrame:
    """Fingerprint columns of whole texts and set them beside the ``base`` text.

    ``fingerprints`` and ``likenesses`` name, per text column, the hex fingerprint or the
    likeness to ``base`` to return. Text columns are dropped, other columns stay. NULL counts
    as an empty text.
    """
    used = list(dict.fromkeys([base, *fingerprints, *likenesses]))
    others = [c for c in texts.columns if c not in used]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch.slice(k, 200)
                made: dict[str, list[bytes]] = {c: [] for c in used}
                for row in zip(*(part.column(c).cast(pa.binary()).to_pylist() for c in used)):
                    # The next row often has one of this row's texts again.
                    known = {t: known.get(t) or fingerprint(t) for t in (x or b"" for x in row)}
                    for c, t in zip(used, row):
                        made[c].append(known[t or b""])
                columns = [part.column(c) for c in others]
                columns += [pa.array([f.hex() for f in made[c]], pa.string()) for c in fingerprints]
                columns += [pa.array([likeness(a, b) for a, b in zip(made[base], made[c])], pa.float64()) for c in likenesses]
                yield pa.RecordBatch.from_arrays(columns, [*others, *fingerprints.values(), *likenesses.values()])

    schema = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in others]
    schema += [f"`{c}` string" for c in fingerprints.values()] + [f"`{c}` double" for c in likenesses.values()]
    return texts.mapInArrow(run, ", ".join(schema))
