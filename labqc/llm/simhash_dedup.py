"""SimHash near-duplicates: fingerprints within a few bits, pruned by pivot distance tables.

A text's fingerprint has a bit set when more than half of its word-shingle hashes have it.
Two fingerprints that differ in at most `max_bits` of 64 bits agree fully in two of
`max_bits + 2` bit ranges, so only fingerprints that share such a pair of ranges are compared.
Each is described by its Hamming distances to a fixed set of reference fingerprints (pivots).
By the triangle inequality no such distance may differ by more than `max_bits` between two
similar fingerprints, which discards most pairs; the survivors are verified bit by bit. The
result is exact: no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labqc.llm.buckets import Groups, by_block, pairs_in_blocks, to_blocks
from labqc.llm.components import connected_components
from labqc.llm.texts import ascii_words, slices
from labqc.session import materialize

HASH_SEED = 42
PIVOTS = 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of one text; 0 without words, one shingle if there are fewer words than it takes."""
    words = ascii_words(text)
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(shingle_words)), strict=True))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 65536):
        bits = np.unpackbits(hashes[start : start + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a long."""

    @F.arrow_udf("long")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for part in slices(column) for t in part], pa.int64())

    return run(text)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that links of at most `max_bits` differing bits reach,
    the document's own included. Null and empty texts share fingerprint zero and link like any
    other. Repeated rows give repeated results. A row with a null doc_id takes the component of
    its fingerprint, or null when no document with an ID has that fingerprint. Only doc_id and
    text are read, so further columns may have any name.
    """
    prints = materialize(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")))
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    known = classes.where("node IS NOT NULL")
    merged = connected_components(_links(known, max_bits)).where("node <> component")
    classes = classes.join(merged, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id stays.

    Of rows repeated under one doc_id a single one stays. Rows without a doc_id all stay.
    """
    groups = materialize(near_duplicates(docs, shingle_words, max_bits).select("doc_id", "component_id"))
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(
            kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        )
    return kept.select(docs.columns)


def _links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints (print, node) within `max_bits` of each other."""
    ranges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(ranges[:-1], ranges[1:], strict=True)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    buckets = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]))
    pivots = np.random.default_rng(HASH_SEED).integers(0, 1 << 64, PIVOTS, dtype=np.uint64)

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        prints = rows["print"].to_numpy().view(np.uint64)
        distances = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
        groups = Groups(rows["node"].to_numpy())
        for left, right in pairs_in_blocks(rows["block"].to_numpy(), rows["part"].to_numpy()):
            near = np.abs(distances[left] - distances[right]).max(axis=1) <= max_bits
            left, right = left[near], right[near]
            same = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
            groups.link(left[same], right[same])
        a, b = groups.links()
        yield pd.DataFrame({"a": a, "b": b})

    return by_block(to_blocks(classes.withColumn("bucket", buckets)), compare, "a long, b long").distinct()
