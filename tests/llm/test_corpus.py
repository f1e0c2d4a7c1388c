"""Corpus operators against brute force, round trips and held-out labels, on small and odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelmart.llm import jobs
from panelmart.llm import near_duplicates as near_duplicates_module
from panelmart.llm.near_duplicates import keep_one_of_each, near_duplicates
from panelmart.llm.neighbours import nearest
from panelmart.llm.order_minhash import compare_texts, fingerprint, likeness
from panelmart.llm.packing import pack_documents, plan_packing
from panelmart.llm.pieces import encode_documents, load_pieces
from panelmart.llm.quality import document_statistics, fit_quality, keep_good, score_statistics
from panelmart.llm.repeats import remove_repeats
from panelmart.llm.sharding import rendezvous_shard
from panelmart.llm.slots import numbered
from panelmart.llm.token_ids import TokenEncoder, read_ranks
from panelmart.llm.toxicity import drop_toxic, fit_toxicity
from panelmart.llm.url_filter import fit_urls, judge_urls

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, set_id string, score string, root int, number double, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up texts: empty, NULL, long, repeated, nearly repeated, and with rare white space."""
    rng = np.random.default_rng(4)
    vocabulary = ["".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(3000)] + ["é▁x", "日本", "a b"]
    prose = [" ".join(rng.choice(vocabulary, n)) for n in (3, 60, 200, 200, 9000)]
    shared = " ".join(rng.choice(vocabulary, 50))
    near = prose[2].split(" ")
    near[100] = "changed"
    return [
        None, "", " ", "one", *prose, prose[2], prose[2], " ".join(near), "x " * 120, "tab\tand   gaps \n \n here",
        f"{prose[0]} {shared}", f"{shared}\n{prose[1]}", "<|endoftext|> it's 12 o'clock",
    ]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(_texts())) + [(3, "one"), (None, "no id"), (None, "one")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "s", "x", 1, 2.0, "z") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_repeats_match_counting_every_window(docs, rows):
    words = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    expected = Counter()
    for (doc, _), w in zip(rows, words):
        kept = [True] * len(w)
        for k in range(len(w) - 34):
            if seen[tuple(w[k : k + 35])] > 1:
                kept[k : k + 35] = [False] * 35
        expected[doc, len(w), len(w) - sum(kept), " ".join(x for x, y in zip(w, kept) if y)] += 1
    got = remove_repeats(docs)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()) == expected
    assert got.columns == [*docs.columns, "n_words", "n_removed", "kept_text"]


def test_near_duplicates_match_comparing_all_pairs(docs, rows):
    sets = []
    for doc, text in rows:
        w = WORD.findall(text or "")
        sets.append((doc, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    linked = [[i != j and bool(a | b) and len(a & b) >= 0.8 * len(a | b) for j, (_, b) in enumerate(sets)] for i, (_, a) in enumerate(sets)]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(len(sets)):
            if linked[i][j]:
                group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((sets[k][0] for k in range(len(sets)) if group[k] == g and sets[k][0] is not None), default=None) for g in group}
    expected = Counter((doc, first[group[k]], sum(linked[k])) for k, (doc, _) in enumerate(sets))
    assert Counter(tuple(r) for r in near_duplicates(docs).collect()) == expected
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(first.values())


def test_pairs_that_are_just_similar_enough_are_found(spark):
    # Made-up texts: 40 shingles, all shared, beside 50 give a similarity of 0.8.
    pairs = 5000
    texts = [" ".join(f"{p}x{k}" for k in range(n)) for p in range(pairs) for n in (44, 54)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    assert near_duplicates(docs).where("n_links = 1 and class_id = doc_id - doc_id % 2").count() >= 0.9995 * 2 * pairs


@pytest.mark.parametrize("bucket_size", [500, 8, 2])
def test_no_link_is_lost_where_buckets_are_too_large_to_compare(spark, bucket_size):
    # Made-up texts, each shifted by three words: similar to the next three, and the last ones share nothing with the first.
    texts = [" ".join(f"w{k}" for k in range(3 * i, 3 * i + 100)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {tuple(r) for r in near_duplicates(docs, bucket_size=bucket_size).collect()}
    assert got == {(i, 0, min(i, 3) + min(119 - i, 3)) for i in range(120)}


def test_a_large_group_is_linked_once_and_not_dealt_by_every_run(spark, monkeypatch):
    # Made-up words: 400 edited copies of one text among 400 others.
    base = [f"w{k}" for k in range(300)]
    texts = [" ".join(base[:k % 290] + [f"x{k}"] + base[k % 290 + 1 :]) for k in range(400)]
    texts += [" ".join(f"v{k}_{j}" for j in range(30)) for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    met = []
    monkeypatch.setattr(near_duplicates_module, "_met", lambda *args, made=near_duplicates_module._met: met.append(made(*args)) or met[0])
    got = {tuple(r) for r in near_duplicates(docs, bucket_size=100).collect()}
    assert got == {(k, 0, 399) if k < 400 else (k, k, 0) for k in range(800)}
    assert met[0].where("is_settled").count() == met[0].where("size(hubs) = 1").count() == 400


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    # Made-up texts; ids repeat, are missing, or stand for two texts.
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(100)) for name in "abcd")
    rows = [(1, a), (1, a), (2, b), (3, f"{b} more"), (3, c), (None, d), (None, d), (None, f"{d} more"), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = Counter((r.doc_id, r.text[0]) for r in keep_one_of_each(docs).collect())
    assert kept == Counter([(1, "a"), (2, "b"), (3, "c"), (None, "d")])


def test_columns_named_like_the_operators_own_come_back_unchanged(docs):
    own = ["_row", "_extra", "doc", "id", "version", "_id", "_version", "n_words", "n_removed", "kept_text", "first_row"]
    marked = docs.select("*", *(F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in own))
    expected = {r.doc_id: r for r in marked.where("doc_id is not null").collect()}
    kept, cut = keep_one_of_each(marked), remove_repeats(marked)
    assert kept.columns == marked.columns and cut.columns == [*marked.columns, "n_words_", "n_removed_", "kept_text_"]
    for r in [*kept.collect(), *cut.collect()]:
        assert r.doc_id is None or tuple(r)[: len(marked.columns)] == tuple(expected[r.doc_id])


def test_packing_places_every_token_once(docs, rows, ranks_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [t or "" for _, t in rows]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(i, "<u4").tolist() for i in TokenEncoder(read_ranks(ranks_file)).encode(texts)] == expected
    placed = pack_documents(docs, ranks_file, capacity=128).collect()
    assert sum(r.length for r in placed) == sum(len(e) + 1 for e in expected)
    ends = Counter()
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 128


@pytest.mark.parametrize("seed", range(3))
def test_packing_plan_uses_every_piece_and_little_room(seed):
    counts = np.bincount(np.random.default_rng(seed).geometric(0.01, 20_000).clip(1, 512), minlength=513)
    plan = plan_packing(counts)
    used = Counter()
    for lengths, n in plan:
        assert sum(lengths) <= 512
        used.update({x: n * k for x, k in Counter(lengths).items()})
    assert all(used[k] == counts[k] for k in range(1, 513))
    assert sum(n for _, n in plan) <= 1.002 * (counts * np.arange(513)).sum() / 512 + 1


def test_nearest_match_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 16)).round(3)
    vectors[50:90] = vectors[40]
    data = [(k, v.tolist()) for k, v in enumerate(vectors)]
    data += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0] * 15 + [None]), (904, [float("inf")] * 16), (905, [])]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = nearest(table, table.where("vec_id % 10 = 0"), k=7).collect()
    assert len(got) == 30 * 7
    hits = 0
    for q in range(0, 300, 10):
        score = np.einsum("ij,j->i", vectors, vectors[q])
        best = [int(k) for k in np.lexsort((np.arange(300), -score)) if k != q][:7]
        mine = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)]
        hits += len(set(best) & set(mine))
        if q in (50, 60, 70, 80):
            assert mine == best
    assert hits >= 0.97 * len(got)
    assert nearest(table.where("vec_id > 899"), table).count() == 0


def test_fingerprints_follow_edits(docs):
    text = _texts()[6].encode()
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    moved = text[len(text) // 2 :] + text[: len(text) // 2]
    edited = text[:-30] + b"something else altogether here"
    assert likeness(fingerprint(text), fingerprint(edited)) > likeness(fingerprint(text), fingerprint(moved))
    assert likeness(fingerprint(text), fingerprint(_texts()[5].encode())) < 0.1
    pairs = docs.withColumn("other", F.reverse("text"))
    got = compare_texts(pairs, "text", {"text": "mark"}, {"other": "near"}).collect()
    assert len(got) == docs.count() and all(0 <= r.near <= 1 for r in got)


def test_pieces_round_trip_and_match_the_library_on_one_word(docs):
    model = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ranked=True)
    got = {(r.doc_id, r.n_pieces > 0): r.round_trip for r in encode_documents(docs, model).collect()}
    marked = {k for k, t in enumerate(_texts()) if t and "▁" in t}
    assert all(same or doc in marked for (doc, _), same in got.items())
    # The best split of a short word, by trying all splits.
    score = dict(zip(model.pieces, model.scores))
    word = "▁thinking"

    def best(rest: str) -> float:
        if not rest:
            return 0.0
        return max((score[rest[:k].encode()] + best(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k].encode() in score), default=-1e9)

    by_id = dict(zip(model.ids.tolist(), model.scores))
    assert sum(by_id[i] for i in model.encode(["thinking"])[0].tolist()) == pytest.approx(best(word))


def test_a_new_shard_takes_keys_only_into_itself(spark):
    keys = spark.range(20_000).select("id", *(
        rendezvous_shard(F.col("id"), w).alias(n) for n, w in (("old", {0: 1, 1: 1, 2: 2}), ("new", {0: 1, 1: 1, 2: 2, 3: 1}))
    ))
    rows = keys.collect()
    assert all(r.new in (r.old, 3) for r in rows)
    share = Counter(r.old for r in rows)
    assert share[2] / 20_000 == pytest.approx(0.5, abs=0.02)
    slots = numbered(keys.select("id", "old"), ["old"], ["id"], "slot", blocks=16).groupBy("old").agg(F.sort_array(F.collect_list("slot")).alias("s"))
    assert all(r.s == list(range(share[r.old])) for r in slots.collect())


def test_url_rules_win_over_the_model(spark):
    # Made-up URLs.
    urls = [
        "https://Shop.Example.com/en/1", "http://www.example.com/en/", "http://example.com", "https://a.net/fr/x?y", "no scheme", None,
        "https://m.big-casino.example.org/en/5", "https://m.village-choir.example.org/en/5",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, fit_urls(jobs.labelled_urls()), jobs.URL_RULES).collect()}
    assert [(got[k].rule, got[k].verdict) for k in range(2)] == [("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    assert got[2].rule is None and got[2].path == "" and (got[0].host, got[3].path) == ("shop.example.com", "/fr/x")
    assert (got[3].verdict, got[6].verdict, got[7].verdict) == ("block", "block", "allow")
    assert (got[4].host, got[4].path, got[5].host) == ("", "", "")


def test_models_judge_held_out_documents(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    for job, label, least in ((jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.95)):
        rows = job(spark, source).where("held_out").join(labels, "doc_id").select("predicted", F.col(label).alias("y")).collect()
        assert np.mean([r.predicted == r.y for r in rows]) >= least


def test_toxicity_carries_over_to_inflected_forms(spark):
    # Made-up words; "vexolk" stands in for an insult and never occurs twice with one ending.
    texts = [f"plain words {'vexolk' + chr(97 + k % 26) + chr(97 + k // 26) if k % 3 == 0 else 'mild'} here" for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    unseen, clean = fit_toxicity(docs, labels).score(pa.array(["some vexolkzzish words", "some mild words"]))
    assert unseen >= 0.5 > clean


@pytest.mark.parametrize("only_one", [False, True])
def test_toxicity_learns_words_that_tell_only_together(spark, only_one):
    # Made-up words: "vexolk" and "grumpf" are harmless alone, or (``only_one``) harmless together.
    rng = np.random.default_rng(2)
    first, second = rng.random((2, 3000)) < (0.5 if only_one else 0.2)
    toxic = first ^ second if only_one else first & second
    filler = [f"word{'abcdefghij'[k]}" for k in range(10)]
    texts = [" ".join([*rng.choice(filler, 8), *(["vexolk"] * int(a)), *(["grumpf"] * int(b))]) for a, b in zip(first, second)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(toxic.astype(int).tolist())), "doc_id long, toxic int")
    scores = fit_toxicity(docs, labels).score(pa.array(["worda wordb", "worda vexolk", "wordb grumpf", "worda vexolk grumpf"]))
    assert (scores >= 0.5).tolist() == ([False, True, True, False] if only_one else [False, False, False, True])


def test_empty_tables_and_missing_labels(spark, docs, ranks_file):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert remove_repeats(none).count() == near_duplicates(none).count() == pack_documents(none, ranks_file).count() == 0
    stats = document_statistics(docs)
    model = fit_quality(stats.join(labels, "doc_id"))
    assert {r.score for r in score_statistics(stats, model).collect()} == {0.5}
    assert keep_good(docs, model).count() == drop_toxic(docs, fit_toxicity(docs, labels)).count() == docs.count()
