"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns documents again, with
the same columns; the last returns where each document lies in the packed sequences. Columns may
have any names beside ``doc_id``, ``text`` and ``n_chars``. NULL and empty texts are judged like
others by the models, are never near-duplicates, and stay as they are when passages are cut. Of
repeated rows one stays. Without documents, or without labels, nothing is rejected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.near_duplicates import keep_one_of_each
from panelmart.llm.packing import pack_documents
from panelmart.llm.quality import document_statistics, fit_quality, keep_good
from panelmart.llm.repeats import cut_repeats
from panelmart.llm.store import stored
from panelmart.llm.toxicity import drop_toxic, fit_toxicity


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labelled ones, scores below 0.5."""
    labelled = stored(document_statistics(docs)).join(_labels(spark, sf_dir).select("doc_id", "quality"), "doc_id")
    return keep_good(docs, fit_quality(labelled))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the labelled ones, scores 0.5 or more."""
    return drop_toxic(docs, fit_toxicity(docs, _labels(spark, sf_dir)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated passages out of the texts; texts without any stay as they are."""
    shorter = F.col("n_removed") > 0
    changed = {
        "text": F.when(shorter, F.col("kept_text")).otherwise(F.col("doc.text")),
        "n_chars": F.when(shorter, F.char_length("kept_text").cast("long")).otherwise(F.col("doc.n_chars")),
    }
    return cut_repeats(docs).select(*(changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("toxicity", reject_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
