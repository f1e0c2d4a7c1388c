"""Join documents whose word shingles overlap, by chosen paths.

Every run deals the sets into buckets by a token that the sets of a bucket share, picked by a
random order of all tokens. Buckets too large to compare are dealt again by further shared
tokens; small ones are compared by brute force, on sketches. A pair with similarity s survives
each step with probability s, so a few independent runs find nearly all similar pairs. How many
runs, and how like two sketches must be, follows from the share of pairs to find. What the runs
bring together is then compared exactly, on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.llm.components import connected_components
from panelmart.llm.store import stored
from panelmart.llm.text import chunks, mix, shingles, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 64
_MULTIPLIERS = (np.random.default_rng(5).integers(0, 1 << 32, COORDINATES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of every text that has a word."""
    for chunk in chunks(column):
        row, hashes = shingles(words(chunk), SHINGLE_WORDS)
        order = np.argsort(row, kind="stable")
        row, hashes = row[order], hashes[order]
        edges = np.flatnonzero(np.diff(row, prepend=-1))
        for a, b in zip(edges.tolist(), np.append(edges[1:], len(row)).tolist()):
            values = np.sort(hashes[a:b])
            keep = np.ones(len(values), dtype=bool)
            keep[1:] = values[1:] != values[:-1]
            yield chunk.first + int(row[a]), values[keep]


def _set_id(values: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(values ^ np.uint64(len(values))), keepdims=True)).view(np.int64)[0])


def _first_tokens(values: np.ndarray) -> np.ndarray:
    """The set's first token in each of ``COORDINATES`` random orders of all tokens."""
    ranks = np.concatenate([
        (part[:, None] * _MULTIPLIERS).min(0, keepdims=True)
        for part in np.array_split((values >> np.uint64(32)).astype(np.uint32), 1 + len(values) // 4096)
    ]).min(0)
    return mix(ranks.astype(np.uint64) + np.uint64(1))


def _picks(runs: int) -> np.ndarray:
    """For each run, the random orders whose first tokens deal its buckets, level by level."""
    return np.random.default_rng(3).permuted(np.tile(np.arange(COORDINATES), (runs, 1)), axis=1)


def _search_plan(recall: float, depth: int) -> tuple[int, int]:
    """Places in which sketches must agree, and runs, to find a pair of similarity ``SIMILARITY`` with probability ``recall``.

    All runs read the same sketch, so a pair whose sketches agree in too few places is lost to
    all of them; a tenth of the misses may come from there. The rest is for pairs that every run
    parts, also where buckets are dealt again down to the last level.
    """
    agree = np.arange(COORDINATES + 1)
    chance = np.array([comb(COORDINATES, k) * SIMILARITY**k * (1 - SIMILARITY) ** (COORDINATES - k) for k in agree.tolist()])
    least = int(np.searchsorted(np.cumsum(chance), (1 - recall) / 10, side="right"))
    share = agree / COORDINATES
    together = share * (agree - 1).clip(0) / (COORDINATES - 1) * (1 - (1 - share) ** 2) ** (depth - 1)
    runs = 1
    while chance[:least].sum() + (chance * (1 - together) ** runs)[least:].sum() > 1 - recall:
        runs += 1
    return least, runs


def _clusters(sketches: np.ndarray, least: int) -> np.ndarray:
    """For each row the smallest row it is linked to, over sketches that agree in ``least`` places."""
    n = len(sketches)
    alike = np.empty((n, n), dtype=bool)
    for a in range(0, n, 64):
        alike[a : a + 64] = (sketches[a : a + 64, None] == sketches).sum(2) >= least
    return _smallest_linked(alike)


def _smallest_linked(alike: np.ndarray) -> np.ndarray:
    np.fill_diagonal(alike, True)
    label = np.arange(len(alike))
    while True:
        lower = np.where(alike, label, len(alike)).min(1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows that agree in the first ``keys`` columns, from batches sorted by them."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        if not len(table):
            continue
        new = np.zeros(len(table), dtype=bool)
        new[0] = True
        for k in range(keys):
            values = table.column(k).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        edges = np.flatnonzero(new).tolist()
        for a, b in zip(edges, edges[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(edges[-1])
    if rest is not None and len(rest):
        yield rest


def _apart(sketches: pa.Array, other: np.ndarray) -> np.ndarray:
    """In how many places each sketch differs from ``other``, one sketch or one for each row."""
    return (np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint8).reshape(len(sketches), -1) != other).sum(1)


def _centres(sets: DataFrame, bucket_size: int, most: int = 64) -> dict[int, np.ndarray]:
    """What the sketches in each of the largest buckets of the first run have in common, by one of its sets.

    About a hundred sketches of a bucket tell. Any centre is right; a good one has more sets next to it.
    """
    bucket = F.col("buckets")[0]
    crowded = sets.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"), F.min("set_id").alias("hub")).where(F.col("n") > bucket_size)
    largest = crowded.orderBy(F.desc("n"), "bucket").limit(most)
    some = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("n") / 100)) == 0
    seen: dict[int, list[bytes]] = {}
    for hub, sketch in sorted(sets.join(F.broadcast(largest), bucket == F.col("bucket")).where(some).select("hub", "sketch").collect()):
        seen.setdefault(hub, []).append(sketch)
    return {
        hub: np.array([np.bincount(place).argmax() for place in np.frombuffer(b"".join(found), dtype=np.uint8).reshape(len(found), -1).T], dtype=np.uint8)
        for hub, found in seen.items()
    }


def _circles(sets: DataFrame, centres: dict[int, np.ndarray], reach: int) -> dict[int, int]:
    """How near a centre a set must be to be settled, for each centre whose group ends clearly.

    All sets within ``reach`` of a settled one are linked, so few should lie between the two circles. A group
    that thins out slowly has no circle, since too much unlike it would be linked.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(centres), COORDINATES + 1), dtype=np.int64)
        for batch in batches:
            for row, centre in zip(counts, centres.values()):
                row += np.bincount(_apart(batch.column("sketch"), centre), minlength=COORDINATES + 1)
        hubs, places = np.repeat(list(centres), COORDINATES + 1), np.tile(np.arange(COORDINATES + 1), len(centres))
        yield pa.RecordBatch.from_arrays([pa.array(hubs), pa.array(places), pa.array(counts.ravel())], ["hub", "apart", "n"])

    counts = {hub: np.zeros(COORDINATES + 1, dtype=np.int64) for hub in centres}
    for hub, apart, n in sets.select("sketch").mapInArrow(tally, "hub long, apart long, n long").groupBy("hub", "apart").agg(F.sum("n")).collect():
        counts[hub][apart] = n
    found = {}
    for hub, inside in counts.items():
        inside = inside.cumsum()
        between = inside[reach:] - inside[:-reach]
        near = int(between.argmin())
        if between[near] <= inside[near] / 4:
            found[hub] = near
    return found


def _met(sets: DataFrame, centres: dict[int, np.ndarray], circles: dict[int, int], reach: int) -> DataFrame:
    """``set_id``, ``buckets``, the ``hubs`` of all circles around, and whether the set ``is_settled``.

    A settled set is so near a centre that all sets similar to it have the same hub.
    """
    hubs, near = np.array(list(circles)), np.array(list(circles.values()))
    sketches = np.stack([centres[hub] for hub in circles])
    # Centres inside another's circle share its hub, so that a set seldom has more than one.
    inside = (sketches[:, None] != sketches).sum(2) <= near
    shared = hubs[_smallest_linked(inside | inside.T)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.stack([_apart(batch.column("sketch"), centre) for centre in sketches], axis=1)
            around = [np.unique(shared[row]) for row in apart <= near + reach]
            columns = pa.array(around, pa.list_(pa.int64())), pa.array((apart <= near).any(1))
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), batch.column("buckets"), *columns], ["set_id", "buckets", "hubs", "is_settled"])

    return sets.select("set_id", "sketch", "buckets").mapInArrow(measure, "set_id long, buckets array<long>, hubs array<long>, is_settled boolean")


def _candidates(sets: DataFrame, least: int, picks: np.ndarray, bucket_size: int, depth: int) -> DataFrame:
    """Pairs ``a``, ``b`` of set ids that link all sets a run brought together and found alike.

    Only ids are dealt; most sets are alone in their buckets, and the sketches follow for the others.
    """

    def token(place: int) -> Column:
        return F.substring("sketch", int(place) + 1, 1)

    def sketched(rows: DataFrame) -> DataFrame:
        return rows.join(sets.select("set_id", "sketch"), "set_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 1):
            if len(group) > 1:
                ids = group.column("set_id").to_numpy()
                sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
                root = _clusters(sketches, least)
                linked = root != np.arange(len(ids))
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hub = np.frombuffer(b"".join(batch.column("hub_sketch").to_pylist()), dtype=np.uint8).reshape(len(batch), -1)
            apart = pa.array(_apart(batch.column("sketch"), hub).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], apart], [*batch.schema.names[:5], "apart"])

    # Sketches of a similar pair differ in at most ``reach`` places. So whatever is similar to a set
    # within ``near`` places of its bucket's hub lies within ``near + reach`` places of the hub.
    reach = COORDINATES - least
    near = reach // 2
    edges = []
    # The largest groups are linked first, each by one star over all sets; else every run would deal them anew.
    unmet = sets
    centres = _centres(sets, bucket_size)
    if centres and (circles := _circles(sets, centres, reach)):
        met = stored(_met(sets, centres, circles, reach))
        edges.append(met.select(F.col("set_id").alias("a"), F.explode("hubs").alias("b")))
        unmet = met.where("not is_settled")
    dealt = unmet.select("set_id", F.posexplode("buckets").alias("run", "bucket"))
    for level in range(1, depth + 1):
        shared = stored(dealt.join(dealt.groupBy("bucket").agg(F.count("*").alias("n"), F.min("set_id").alias("hub")).where("n > 1"), "bucket"))
        small = sketched(shared.where(F.col("n") <= bucket_size))
        edges.append(
            small.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "set_id", "sketch").mapInArrow(compare, "a long, b long")
        )
        large = shared.where(F.col("n") > bucket_size)
        if large.isEmpty():
            break
        if level == depth:
            # These agree in every token picked so far: one star links them all.
            edges.append(large.select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
            break
        # One star links a hub's surroundings; the sets next to it have then met all that is similar to them.
        hubs = stored(sets.select(F.col("set_id").alias("hub"), F.col("sketch").alias("hub_sketch")).join(large.select("hub").distinct(), "hub"))
        measured = stored(sketched(large).join(hubs, "hub").select("set_id", "run", "bucket", "sketch", "hub", "hub_sketch").mapInArrow(
            measure, "set_id long, run int, bucket long, sketch binary, hub long, apart int"
        ))
        edges.append(measured.where(F.col("apart") <= near + reach).select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
        # Two picks each for the others, so that a similar pair is seldom parted by both.
        nexts = [
            F.when(F.col("run") == r, F.array(*(
                F.xxhash64("bucket", token(picks[r][2 * level + p])) for p in range(2)
            ))) for r in range(len(picks))
        ]
        dealt = stored(measured.where(F.col("apart") > near).select("set_id", "run", F.explode(F.coalesce(*nexts)).alias("bucket")))
    return reduce(DataFrame.union, edges)


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all sets of a block, or of two blocks with each other, on their whole sets."""
    for group in _groups(batches, 3):
        ids, own = group.column("set_id").to_numpy(), group.column("own").to_numpy()
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        values = [np.frombuffer(v.as_py(), dtype=np.uint64) for v in group.column("shingles")]
        size = np.array([len(v) for v in values])
        found, place = np.unique(np.concatenate(values), return_inverse=True)
        row, shared = np.repeat(np.arange(len(ids)), size), np.zeros((len(ids), len(ids)), dtype=np.float32)
        width = max(256, (1 << 23) // len(ids))
        order = np.argsort(place, kind="stable")
        row, place = row[order], place[order]
        for a in range(0, len(found), width):
            part = slice(*np.searchsorted(place, [a, a + width]))
            held = np.zeros((len(ids), min(width, len(found) - a)), dtype=np.float32)
            held[row[part], place[part] - a] = 1
            shared += held @ held.T
        alike = shared >= SIMILARITY * (size[:, None] + size - shared) - 1e-6
        if low != high:
            alike &= own[:, None] != own
        np.fill_diagonal(alike, False)
        links = alike @ group.column("copies").to_numpy()
        root = _smallest_linked(alike)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(ids[root])], ["set_id", "links", "root"])


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", recall: float = 0.9999, bucket_size: int = 500, depth: int = 4,
    block: int = 400,
) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles is
    0.8 or more; ``n_links`` counts a document's links, copies included. Linked documents
    share a class, named by its smallest ``doc_id``. Words are runs of anything but ASCII white
    space; a text of fewer than five words has one shingle. A text without words, or NULL, has
    no links and is a class of its own. Rows without an id are compared and counted like all
    others; a class in which no row has an id has no name, so its ``class_id`` is NULL.

    Documents with equal sets are joined before any comparison. A candidate group of any size
    is compared whole, ``block`` sets against ``block`` sets per task. ``recall`` is the least
    probability that a pair of similarity 0.8 is found; more similar pairs are missed more rarely.
    """
    rows = _with_row(docs.select(id_column, text_column))
    return _classes(rows, id_column, text_column, recall, bucket_size, depth, block).select("doc_id", "class_id", "n_links")


def _with_row(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` as one, ``doc``, and a number ``_row`` that tells rows apart, as ids may repeat or be NULL."""
    return stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("_row")))


def _classes(
    rows: DataFrame, id_column: str = "doc_id", text_column: str = "text", recall: float = 0.9999, bucket_size: int = 500, depth: int = 4,
    block: int = 400,
) -> DataFrame:
    """What ``near_duplicates`` returns, for each ``_row``, and the row ``first_row`` that stands for its class.

    That is the row with the smallest id; rows without an id come last.
    """

    least, runs = _search_plan(recall, depth)
    picks = _picks(runs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sketches, buckets = ([None] * len(batch) for _ in range(3))
            for row, values in _sets(batch.column("text")):
                tokens = _first_tokens(values)
                ids[row], sketches[row] = _set_id(values), (tokens >> np.uint64(56)).astype(np.uint8).tobytes()
                # Whole tokens, so that hardly any unlike sets meet.
                buckets[row] = mix(mix(tokens[picks[:, 0]] + np.arange(runs, dtype=np.uint64)) ^ tokens[picks[:, 1]]).view(np.int64)
            columns = pa.array(ids, pa.int64()), pa.array(sketches, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names)

    names = ["_row", "doc_id", "set_id", "sketch", "buckets"]
    doc = F.col("doc")
    texts = rows.select("_row", doc[id_column].cast("long").alias("doc_id"), doc[text_column].cast("string").alias("text"))
    members = stored(texts.mapInArrow(describe, "_row long, doc_id long, set_id long, sketch binary, buckets array<long>"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    sets = stored(members.where("set_id is not null").groupBy("set_id").agg(
        first.alias("first"), F.count("*").alias("copies"), F.min("sketch").alias("sketch"), F.min("buckets").alias("buckets")
    ))
    groups = stored(connected_components(_candidates(sets, least, picks, bucket_size, depth)))
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    compared = groups.join(blocks, "root").join(sets.drop("sketch", "buckets").withColumnRenamed("set_id", "node"), "node").select(
        "root", F.col("node").alias("set_id"), F.col("first._row").alias("first_row"), "copies", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own")
    )

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [found.tobytes() for _, found in _sets(batch.column("text"))]
            kept = batch.select(["root", "set_id", "copies", "blocks", "own"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(values, pa.binary())], [*kept.schema.names, "shingles"])

    loaded = compared.join(texts, compared["first_row"] == texts["_row"]).select("root", "set_id", "copies", "blocks", "own", "text").mapInArrow(
        whole_sets, "root long, set_id long, copies long, blocks int, own int, shingles binary"
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = loaded.select("*", other.alias("other")).select(
        "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set_id", "copies", "own", "shingles"
    )
    keys = ["root", "low", "high"]
    checked = stored(paired.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_exact, "set_id long, links long, root long"))
    classes = connected_components(checked.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy(F.col("set_id").alias("node")).agg(F.sum("links").alias("links"))
    of_set = sets.select(F.col("set_id").alias("node"), "first", "copies").join(links, "node", "left").join(classes, "node", "left")
    of_set = stored(of_set.select("node", "first", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root")))
    named = of_set.drop("first").join(of_set.groupBy("root").agg(F.min("first").alias("first")), "root")
    alone = F.col("first").isNull()
    return members.join(named, members["set_id"] == named["node"], "left").select(
        "_row", "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.when(alone, F.col("_row")).otherwise(F.col("first._row")).alias("first_row"),
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one row of each class of near-duplicates: the one with the smallest id.

    Of rows with equal ids one stays; a row without an id stays if no row of its class has one.
    A text without words is a class of its own, so its row always stays.
    """
    rows = _with_row(docs)
    extra = _classes(rows, id_column, text_column).where("_row <> first_row").select("_row")
    return rows.join(extra, "_row", "left_anti").select("doc.*")
