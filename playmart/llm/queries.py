"""Runnable jobs over the input tables: ``(spark, data_dir) -> DataFrame``.

Each job applies one operator of this package to a whole table and reduces
its result to one row per input row (or per piece), with digests in place of
texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    centroids, decontaminate, importance, language, lm, minhash, packing, pii, quality, secrets, urls, vectors, warc,
)
from playmart.llm.common import spans_text, table
from playmart.session import work_dir


#: Documents that score less are taken for bad ones.
QUALITY_THRESHOLD = 0.3

#: Which sites and sections of them to take pages from.
SITE_RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
)


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """A fixed fold, 0 to ``folds`` - 1, of each document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _span_columns(found: DataFrame, base: list[str]) -> DataFrame:
    """Counts of the base kinds, a digest of their spans and the text of all spans."""
    kept = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id",
        *[_count(k) for k in base],
        F.sha2(spans_text(kept), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file())


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return _span_columns(secrets.find_secrets(table(spark, data_dir, "documents")), ["assign", "access", "hex"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of four is held out of the training."""
    docs = table(spark, data_dir, "documents")
    model = language.fit_language(docs.where(_fold(4) != 2))
    return language.predict_language(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one fold of five is held out of the training."""
    docs = table(spark, data_dir, "documents")
    net = quality.fit_quality(docs, table(spark, data_dir, "labels").where(_fold(5) != 0))
    return quality.score_quality(docs, net).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by two-word shingles."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), words=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return _span_columns(pii.find_personal_data(table(spark, data_dir, "documents")), ["email", "ip", "card", "phone"])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a new shared folder and read them back."""
    path = work_dir(spark, "warc")
    warc.write_archive(table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; one fold of five is held out of the counts."""
    docs = table(spark, data_dir, "documents")
    return lm.score_texts(docs, _fold(5) != 1).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and nearly equal directions."""
    return vectors.near_vectors(table(spark, data_dir, "embeddings"))


def allowed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address: host and path rules first, then patterns for junk pages."""
    return urls.judge_urls(table(spark, data_dir, "pages"), SITE_RULES)


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document by likeness to the benchmark, and the rank of those drawn."""
    return importance.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of 16 centroids for every embedding."""
    return centroids.cluster_vectors(table(spark, data_dir, "embeddings"))
