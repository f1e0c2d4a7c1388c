"""Named corpus jobs. Each takes a Spark session and the directory holding the tables."""

from __future__ import annotations

import csv
import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm import url_filter as uf
from panelmart.llm.byte_repeats import remove_repeated_bytes
from panelmart.llm.collocations import collocations
from panelmart.llm.importance import resample
from panelmart.llm.near_duplicates import near_duplicates
from panelmart.llm.neighbours import nearest
from panelmart.llm.packing import pack_documents
from panelmart.llm.pieces import encode_documents, load_pieces
from panelmart.llm.repeats import remove_repeats
from panelmart.llm.sharding import rendezvous_shard
from panelmart.llm.slots import numbered
from panelmart.llm import quality as ql
from panelmart.llm import toxicity as tx
from panelmart.llm.store import stored


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` folds a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").where(_fold("doc_id", 5) != 0)
    model = tx.fit_toxicity(docs, labels)
    return _judged(tx.score_toxicity(docs, model), _fold("doc_id", 5) == 0)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two folds in three."""
    stats = stored(ql.document_statistics(_table(spark, source_dir, "documents")))
    labels = _table(spark, source_dir, "labels").where(_fold("doc_id", 3) != 1).select("doc_id", "quality")
    model = ql.fit_quality(stats.join(labels, "doc_id"))
    return _judged(ql.score_statistics(stats, model), _fold("doc_id", 3) == 1)


def _tokenizer(file: str, folder: str | None) -> str:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Subword ids of every document, and whether they decode to its text again."""
    model = load_pieces(_tokenizer("piece_bpe_32k.model", tokenizer_dir), ranked=True)
    return encode_documents(_table(spark, source_dir, "documents"), model)


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """A shard for every document by its id, its slot there, and its shard if there were one more."""
    text, even = F.coalesce("text", F.lit("")), {k: 1.0 for k in range(shards)}
    placed = _table(spark, source_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), even).alias("shard"),
        rendezvous_shard(F.col("doc_id"), even | {shards: 1.0}).alias("grown_shard"),
    )
    return numbered(stored(placed), ["shard"], ["doc_id", "text_crc32"], "slot")


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words in every document, how many lie in repeated passages, and a digest of the others."""
    kept = remove_repeats(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes in every document, how many lie in repeated strings of 400, and a digest of the others."""
    kept = remove_repeated_bytes(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they read like the benchmark."""
    return resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most often occur together."""
    return collocations(_table(spark, source_dir, "documents"))


URL_RULES = (
    uf.Rule("allow", "com", "/"), uf.Rule("block", "example.com", "/en/"), uf.Rule("allow", "www.example.com", "/en/"),
    uf.Rule("block", "net", "/es/"), uf.Rule("block", "net", "/fr/"),
)


def labelled_urls() -> list[tuple[str, str, bool]]:
    """Host, path and whether to block, from the small table that comes with the package."""
    with resources.files("panelmart.llm").joinpath("labelled_urls.csv").open(encoding="utf-8") as lines:
        rows = [(r["url"].partition("://")[2], r["blocked"] == "1") for r in csv.DictReader(lines)]
    return [(u.partition("/")[0], "/" + u.partition("/")[2].partition("?")[0].partition("#")[0], blocked) for u, blocked in rows]


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by the model."""
    return uf.judge_urls(_table(spark, source_dir, "pages"), uf.fit_urls(labelled_urls()), URL_RULES)
