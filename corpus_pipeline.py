"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import exact_dedup, language, mixing, packing, simhash
from starmart.llm.jobs import tokenizer_file
from starmart.session import checkpoint_dir


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't in ``ids``; rows without an id stay."""
    gone = ids.select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, F.col("doc_id") == F.col("gone_id"), "left_anti")


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that ``lang`` names."""
    return language.in_known_languages(docs, language.fit_language_model(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without(docs, exact_dedup.exact_duplicates(docs).where(~F.col("kept")))


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    copies = mixing.mix_plan(docs).where("copies > 0").groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    repeated = taken.withColumn("mixed_copies", F.explode(F.sequence(F.lit(1).cast("long"), "mixed_copies")))
    return repeated.select(*[docs[c] for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``, each written below the shared checkpoint folder and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
