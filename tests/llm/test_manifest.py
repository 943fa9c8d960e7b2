"""The Merkle manifest against a plain tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from labqc.llm.merkle_manifest import build_manifest, fold, leaf_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and for each first node its siblings on every level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            start = at[i] // 8 * 8
            proof.append(("".join(nodes[start : at[i]]), "".join(nodes[at[i] + 1 : start + 8])))
            at[i] //= 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    sorted_rows = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))) for g in groups]
    trees = [tree([leaf(*r) for r in members]) for members in sorted_rows]
    root, tops = tree([subroot for subroot, _ in trees])
    return [
        (r[0], leaf(*r), subroot, root, proof + top)
        for members, (subroot, proofs), top in zip(sorted_rows, trees, tops, strict=True)
        for r, proof in zip(members, proofs, strict=True)
    ]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, "b": 9}, {None: 65, "": 1, "a": 513, "é": 7, "z": 64}, {str(i): 1 + i % 3 for i in range(70)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1000, group, None if i % 11 == 0 else f"täxt {i}") for group, size in sizes.items() for i in range(size)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "id long, lang string, text string, tree string, position int")
    got = build_manifest(frame, "id", "lang", ["id", "lang", "text"], keep=("tree",)).collect()
    assert {r["tree"] for r in got} == {"x"}
    key = lambda r: (r[0], r[1], r[4])
    assert sorted([(r["id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in got], key=key) == sorted(plain_manifest(rows), key=key)


def test_null_keys_and_repeated_rows_have_places_of_their_own(spark):
    rows = [(None, None, None)] * 20 + [(1, None, "a")] * 5 + [(1, None, "b")]
    got = build_manifest(spark.createDataFrame(rows, "id long, lang string, text string"), "id", "lang", ["id", "lang", "text"])
    assert sorted(r["leaf"] for r in got.collect()) == sorted(leaf(*r) for r in rows)
    assert {r["root"] for r in got.collect()} == {plain_manifest(rows)[0][3]}


def test_only_changed_rows_miss_the_root(spark):
    frame = spark.range(100).select("id", F.lit("a").alias("lang"), F.concat(F.lit("Text "), "id").alias("text"))
    now = leaf_digest(F.col("id"), F.when(F.col("id") % 9 == 0, F.lower("text")).otherwise(F.col("text")))
    manifest = build_manifest(frame.withColumn("now", now), "id", "lang", ["id", "text"], keep=("now",))
    wrong = manifest.where(fold(F.col("now"), F.col("proof")) != F.col("root"))
    assert sorted(r["id"] for r in wrong.collect()) == list(range(0, 100, 9))


def test_manifest_of_an_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], "id long, lang string"), "id", "lang", ["id"]).collect() == []
