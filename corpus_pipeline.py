"""Prepare web documents for language-model training, from raw texts to packed sequences.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents that
stay, with their columns; the last one returns their places in the training
sequences.  ``run`` stores the result of each stage in the cluster's shared
checkpoint folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import decontaminate, minhash, packing, quality, secrets
from playmart.llm.common import if_small, prepare, saved, table
from playmart.llm.queries import QUALITY_THRESHOLD, tokenizer_file


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``ids``; columns keep their order."""
    dropped = if_small(saved(ids.select("doc_id"), "dropped-documents"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    prepare(spark)
    net = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    return quality.keep_good(docs, net, QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    prepare(spark)
    return _without(docs, minhash.near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    prepare(spark)
    return _without(docs, decontaminate.contamination(docs, table(spark, data_dir, "benchmark")).where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts and correct the texts' lengths."""
    prepare(spark)
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    prepare(spark)
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("keep good documents", keep_good_documents),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("redact secrets", redact_secrets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
