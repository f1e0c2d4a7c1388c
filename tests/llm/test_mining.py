"""Resampling, byte repeats and collocations against plain counting, on small and odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelmart.llm.byte_repeats import remove_repeated_bytes
from panelmart.llm.collocations import collocations
from panelmart.llm.importance import join_crc, resample
from panelmart.llm.suffix_array import maximal_repeats, sort_suffixes

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, n_bytes string, score string, row int, key double, cuts string"
SMALL_LETTERS = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: empty, NULL, long, repeated, with shared passages, rare signs and one long word."""
    rng = np.random.default_rng(8)
    vocabulary = ["".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 7))) for _ in range(40)] + ["Éa", "日本", "A\x00b", "x_1", "New", "York"]
    prose = [" ".join(rng.choice(vocabulary, n)) for n in (3, 30, 300, 300, 6000)]
    texts = [
        None, "", " ", "one", *prose, prose[2], prose[2], prose[2][:700] + "?" + prose[2][700:], "New York City. " * 90, "ab" * 900,
        f"{prose[0]}\t{prose[3][200:900]}", f"{prose[3][100:800]}\n{prose[1]}!", "".join(chr(33 + k % 90) for k in range(500)),
    ]
    langs = [None, "aa", "bb", "und"]
    out = [(k, t, langs[k % 4]) for k, t in enumerate(texts)]
    return out + [(3, "one", None), (None, prose[1], "aa"), (None, "no id", "aa"), (2, prose[2], "bb"), (2, prose[2], "bb")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "n", "s", 1, 2.0, "c") for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize(("window", "bucket_size"), [(400, 4000), (400, 1), (40, 4000)])
def test_byte_repeats_match_counting_every_string(docs, rows, window, bucket_size):
    data = [(t or "").encode() for _, t, _ in rows]
    seen = Counter(d[k : k + window] for d in data for k in range(len(d) - window + 1))
    expected = Counter()
    for (doc, _, _), d in zip(rows, data):
        gone = np.zeros(len(d), dtype=bool)
        for k in range(len(d) - window + 1):
            if seen[d[k : k + window]] > 1:
                gone[k : k + window] = True
        kept = bytes(np.frombuffer(d, dtype=np.uint8)[~gone])
        expected[doc, len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept] += 1
    got = remove_repeated_bytes(docs, window=window, bucket_size=bucket_size)
    assert Counter((r.row.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()) == expected
    assert got.select("row.*").columns == docs.columns


def test_maximal_repeats_have_all_their_places_and_cannot_be_extended():
    rng = np.random.default_rng(3)
    for _ in range(100):
        strings = [bytes(rng.integers(97, 99, rng.integers(1, 50)).astype(np.uint8)) for _ in range(5)]
        order = sort_suffixes(strings).order
        assert len(order) == sum(map(len, strings))
        groups = {}
        for length, who, at, _ in maximal_repeats(strings, np.zeros(5, dtype=np.int64), 4):
            groups[strings[who[0]][at[0] : at[0] + length]] = {*zip(who.tolist(), at.tolist())}
        places = defaultdict(set)
        for k, s in enumerate(strings):
            for a in range(len(s)):
                for b in range(a + 4, len(s) + 1):
                    places[s[a:b]].add((k, a))
        expected = {}
        for text, found in places.items():
            before = [strings[k][a - 1 : a] if a else None for k, a in found]
            after = [strings[k][a + len(text) : a + len(text) + 1] or None for k, a in found]
            if len(found) > 1 and all(len({*x}) > 1 or x[0] is None for x in (before, after)):
                expected[text] = found
        assert groups == expected


def test_joined_checksums():
    parts = [(b"a", b""), (b"", b"b"), (b"some ", b"text" * 100), ("é".encode() * 9, b"\0")]
    first, second = (np.array([zlib.crc32(p[k]) for p in parts]) for k in (0, 1))
    got = join_crc(first, second, np.array([len(p[1]) for p in parts]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in parts]


@pytest.mark.parametrize("dictionary_size", [0, 5, 1000])
def test_resampling_matches_plain_sums(spark, docs, rows, dictionary_size):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL_LETTERS))
        return words, [zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    wanted = ["new york city", "one 日本", None]
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([r[1] for r in rows], wanted))
    both = (sum(t.values()) + 10000), (sum(s.values()) + 10000)
    gain = [math.floor(1000 * math.log((t[b] + 1) * both[1] / ((s[b] + 1) * both[0]))) for b in range(10000)]
    scored = []
    for doc, text, _ in rows:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        scored.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= 20))
    able = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    expected = Counter((*r[:4], k if k <= len(able) // 2 else None) for k, r in enumerate(able, 1))
    expected += Counter((*r[:4], None) for r in scored if not r[4])
    target = spark.createDataFrame([(x,) for x in wanted], "text string")
    assert Counter(map(tuple, resample(docs, target, percent=50, dictionary_size=dictionary_size).collect())) == expected


@pytest.mark.parametrize(("least", "every", "top"), [(3, 32, 2000), (2, 2, 50)])
def test_collocations_match_counting_every_phrase(docs, rows, least, every, top):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL_LETTERS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count[lang or "und"].update(tuple(words[k : k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    expected = set()
    for lang, f in count.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        covered = {p[k : k + n] for p in frequent for n in range(2, len(p)) for k in range(len(p) - n + 1) if 100 * f[p] >= 80 * f[p[k : k + n]]}
        scores = []
        for p in {*frequent} - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scores.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        expected |= {(lang, n, p.decode(), -a, left, right, total[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(scores)[:top], 1)}
    got = collocations(docs, top=top, least=least, every=every).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert remove_repeated_bytes(none).count() == resample(none, none).count() == collocations(none).count() == 0
