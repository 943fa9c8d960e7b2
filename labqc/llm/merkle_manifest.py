"""Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to them.

Each row is a leaf, the SHA-256 of its fields. The leaves of a group, in the order of their keys, are
hashed in runs of eight until one digest is left, and the groups' digests are hashed the same way to the root.
A run is one row whose eight slot columns are filled by conditional aggregates: all slots together give
the parent's digest, and all but a child's own slot are that child's siblings. Proofs are handed down from the root, so
that long ones are written only once per run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labqc.llm.ordering import number_rows
from labqc.session import materialize

FANOUT = 8


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of texts set one after the other; null ones are left out."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields: `-` for null, else the number of bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to. It differs from the manifest's root when the row was changed."""
    return F.aggregate(proof, leaf, lambda node, run: digest(run["left"], node, run["right"]))


def build_manifest(rows: DataFrame, key: str, group: str, fields: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of `rows`: key, the columns `keep`, leaf, subroot, root and proof.

    subroot is the digest of the row's group, root that of all groups in the order of their names. proof lists, from
    the leaf upwards, the siblings `left` and `right` of the row's node as joined digests. Null keys and the null group come
    first; rows of equal key are ordered by their leaves. A group of one row has that leaf as its subroot. An
    empty table gives an empty manifest. Columns that are not named are not read.
    """
    leaves = rows.select(
        # The null group gets a name of its own that sorts before all others.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        leaf_digest(*map(F.col, fields)).alias("digest"),
        F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)]).alias("row"),
    )
    # The saved number only sets equal rows apart, so that many of them don't end up in one task.
    leaves = materialize(leaves.withColumn("copy", F.monotonically_increasing_id()))
    runs, trees = _hash_up(number_rows(leaves, "tree", "row.key", "digest", "copy"), "row")
    names = number_rows(trees.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest"), "tree", "row")
    top_runs, root = _hash_up(names, "row")

    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    top = root.select("tree", F.lit(0).cast("long").alias("position"), no_steps.alias("proof"), F.struct(F.col("digest").alias("root")).alias("found"))
    groups = reduce(_hand_down, reversed(top_runs), top)
    subroots = groups.select(
        F.col("row").alias("tree"), F.lit(0).cast("long").alias("position"), "proof", F.struct(F.col("digest").alias("subroot"), "found.root").alias("found")
    )
    placed = reduce(_hand_down, reversed(runs), subroots)
    return placed.select(
        F.col("row.key").alias(key),
        *[F.col(f"row.keep{i}").alias(c) for i, c in enumerate(keep)],
        F.col("digest").alias("leaf"),
        "found.subroot",
        "found.root",
        "proof",
    )


def _hash_up(nodes: DataFrame, payload: str) -> tuple[list[DataFrame], DataFrame]:
    """Runs of each level from the leaves upwards, and the last node of each tree (tree, digest).

    `nodes` has tree, position, group_rows, digest and a payload, which only the lowest runs keep. A tree that has come
    down to one node hands it on unchanged until the largest tree has done so too.
    """
    most = nodes.agg(F.max("group_rows")).first()[0] or 0
    level = nodes.select("tree", "position", F.col("group_rows").alias("nodes"), F.struct("digest", payload).alias("child"))
    runs = []
    while not runs or most > 1:
        slot = F.col("position") % FANOUT
        slots = [F.first(F.when(slot == k, F.col("child")), ignorenulls=True).alias(f"slot{k}") for k in range(FANOUT)]
        run = level.groupBy("tree", F.floor(F.col("position") / FANOUT).alias("position")).agg(F.first("nodes").alias("nodes"), *slots)
        joined = digest(*[F.col(f"slot{k}.digest") for k in range(FANOUT)])
        runs.append(materialize(run.withColumn("digest", F.when(F.col("nodes") > 1, joined).otherwise(F.col("slot0.digest")))))
        most = -(-most // FANOUT)
        level = runs[-1].select("tree", "position", F.ceil(F.col("nodes") / FANOUT).alias("nodes"), F.struct("digest").alias("child"))
    return runs, level.select("tree", "child.digest")


def _hand_down(parents: DataFrame, runs: DataFrame) -> DataFrame:
    """The children of `runs` with their proofs, from the proofs of their parents (tree, position, proof, found)."""

    def child(k: int) -> Column:
        others = [F.col(f"slot{i}.digest") for i in range(FANOUT)]
        step = F.struct(F.concat_ws("", *others[:k]).alias("left"), F.concat_ws("", *others[k + 1 :]).alias("right"))
        proof = F.when(F.col("nodes") > 1, F.concat(F.array(step), F.col("proof"))).otherwise(F.col("proof"))
        return F.when(F.col(f"slot{k}").isNotNull(), F.struct((F.col("position") * FANOUT + k).alias("position"), proof.alias("proof"), F.col(f"slot{k}").alias("child")))

    children = F.filter(F.array(*map(child, range(FANOUT))), lambda c: c.isNotNull())
    placed = runs.drop("digest").join(parents.select("tree", "position", "proof", "found"), ["tree", "position"])
    return placed.select("tree", "found", F.explode(children).alias("at")).select("tree", "found", "at.position", "at.proof", "at.child.*")
