"""The pipeline on made-up documents with missing, empty, repeated and nearly equal texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, n_words string, n_removed string"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(6)
    vocabulary = ["".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(2000)]
    prose = [" ".join(rng.choice(vocabulary, 120)) for _ in range(6)]
    shared = " ".join(rng.choice(vocabulary, 60))
    return {
        1: prose[0], 2: f"{prose[0]} again", 3: None, 4: "", 5: f"{prose[1]} {shared}", 6: f"{shared} {prose[2]}",
        7: prose[3], 8: "vexolk " + prose[4], 9: "spam spam spam spam " * 9, 10: prose[5],
    }


def _write(spark, folder, texts, labels):
    rows = [(k, t, "en", "web", len(t or ""), f"r{k}", "w", "x") for k, t in texts.items()]
    # Row 7 comes twice, and once more without an id.
    rows += [r for r in rows if r[0] == 7] + [(None, *r[1:]) for r in rows if r[0] == 7]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_every_stage_keeps_what_it_should(spark, tmp_path, texts):
    _write(spark, str(tmp_path), texts, [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept[name] = [r.doc_id for r in docs.collect()]
    assert sorted(kept["toxicity"], key=str) == sorted([*texts, 7, None], key=str)
    assert sorted(kept["n-gram Jaccard join"]) == [1, 3, 4, 5, 6, 7, 8, 9, 10]
    left = {r.doc_id: r for r in docs.collect()}
    assert left[3].text is None and left[4].text == "" and left[7].text == texts[7]
    assert left[5].text == texts[5][: len(left[5].text)] and len(left[5].text.split()) == 120
    assert all(r.n_chars == len(r.text or "") and r._row == f"r{k}" and r.n_words == "w" for k, r in left.items())
    placed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in placed.select("doc_id").collect()} == {1, 3, 4, 5, 6, 7, 8, 9, 10}


def test_no_documents_give_no_sequences(spark, tmp_path):
    _write(spark, str(tmp_path), {}, [(1, 1, 0)])
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.count("*")).first()[0] == 0
