"""Corpus jobs by name: each takes ``(spark, source_dir)`` and runs an operator over a whole table.

``source_dir`` holds the tables as Parquet: ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import exact_dedup, language, licenses, minhash, mixing, nearest, packing, ranked_search, simhash, token_counts, toxicity, warc
from starmart.session import checkpoint_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.token_counts(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return exact_dedup.exact_duplicates(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    return mixing.mix_plan(table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, source_dir, "documents")
    held_out = language.id_remainder("doc_id", 3) == 1
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = language.id_remainder("doc_id", 5) == 0
    model = toxicity.fit_toxicity_model(docs, labels.where(~held_out))
    return toxicity.toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared checkpoint folder, and list their records as read back."""
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(table(spark, source_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest.nearest_neighbours(table(spark, source_dir, "embeddings"), every=100, k=10)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(table(spark, source_dir, "documents"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, by their terms."""
    return ranked_search.ranked_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), k=50)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles, and the one of each that stays."""
    return minhash.similar_texts(table(spark, source_dir, "documents"), percent=85, shingle_words=3)
