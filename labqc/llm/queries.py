"""The operators of this package applied to the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labqc.llm import byte_bpe, class_lm, collocations, embedding_dedup, language_id, packing, quality_rules, secret_scan, simhash_dedup, source_mixing, token_counts
from labqc.llm.texts import in_fold
from labqc.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and representative of every vector, among vectors of its label."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(F.col("doc_id"), 4, 2))
    model = language_id.fit(docs.where("NOT held_out"))
    found = docs.select("doc_id", "held_out", language_id.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def recount_masked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document before and after its e-mail addresses are masked.

    Only the regions around the masked addresses are encoded a second time.
    """
    ranks = byte_bpe.read_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", token_counts.email_masks(F.col("text")).alias("edits"))
    counted = docs.withColumn("state", token_counts.build_trees(F.col("text"), ranks))
    edited = counted.withColumn("edited", token_counts.apply_edits(F.col("text"), F.col("state"), F.col("edits"), ranks))
    return edited.select(
        "doc_id",
        F.col("state.n_tokens").alias("n_tokens"),
        F.size("edits").alias("n_edits"),
        F.col("edited.n_tokens").alias("n_tokens_edited"),
        F.col("edited.chars_encoded").alias("chars_encoded_again"),
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's IDs."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality_rules.score_quality(docs, labels)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = read_table(spark, folder, "documents")
    model = secret_scan.fit(docs)
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text"), model).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(count, secret_scan.KINDS),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a class-based model of the training documents."""
    return class_lm.score_texts(read_table(spark, folder, "documents"))


def encode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Token IDs of every document as a digest, and a digest of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coded = read_table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 3, 1, 2 in turn and holds 150 % of all words."""
    mixed = source_mixing.mix_sources(read_table(spark, folder, "documents"), cycle=(3, 1, 2), share="1.5")
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + (s["end"] - s["start"]) * s["times"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return collocations.mine_phrases(read_table(spark, folder, "documents"))
