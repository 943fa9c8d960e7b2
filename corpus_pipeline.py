"""Preparation of a document corpus for training, as stages that each read what the one before has kept.

Documents of low quality go, then those without a recognisable language, then near-duplicates.
Secrets in the remaining texts are masked, and the texts are packed into token sequences.
Every stage takes (spark, docs, folder), where docs has the columns of the stored documents and folder
holds the tables that rules are learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labqc.llm import language_id, packing, quality_rules, secret_scan, simhash_dedup
from labqc.llm.queries import tokenizer_file
from labqc.session import work_dir
from labqc.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base checks or that a learned rule calls low quality."""
    return quality_rules.keep_good(docs, read_table(spark, folder, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, or in no language that the labelled documents have."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mask and update the number of characters."""
    masked = docs.withColumn("text", secret_scan.mask_secrets(F.col("text"), secret_scan.fit(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into sequences of 2048 tokens; one row per piece of a document, with its token IDs."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_near_duplicate),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents, each one's result written as Parquet to the shared work folder."""
    docs, out = read_table(spark, folder, "documents"), work_dir(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
