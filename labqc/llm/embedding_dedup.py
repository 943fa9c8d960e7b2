"""Near-duplicate embeddings by p-stable hashing and exact cosine checks.

Vectors are scaled to length one. Each of several tables projects them on a few Gaussian
directions and cuts each projection into cells of fixed width at a random offset; vectors that
share all cells of a table fall into one bucket. With unit vectors a cosine of 0.98 is a
distance of 0.2: one such projection keeps the pair together with probability 0.90, a table of
ten with 0.35, and one of twenty tables with 0.9998. Only vectors of one bucket are compared, by
their exact cosine. For far larger tables raise `projections`, which keeps buckets of
unrelated vectors small, and `tables` with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from labqc.llm.buckets import Groups, by_block, pairs_in_blocks, to_blocks
from labqc.llm.components import connected_components
from labqc.session import materialize

PROJECTIONS = 10
TABLES = 20
CELL_WIDTH = 1.6
SEED = 20


def near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.98, tables: int = TABLES, projections: int = PROJECTIONS
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Compares vectors (vec_id, embedding, label) of equal, non-null label and equal length.
    n_links counts the other vectors at `min_cosine` or more; component_id is the smallest
    vec_id that links reach, the vector's own included; kept marks that vector. Vectors that
    are null, empty or zero, or hold a null or non-finite component, link with nothing. Equal vectors are
    compared once and counted as often as they occur. Each row is a vector of its own, also when its vec_id is
    repeated or null; a null vec_id never names a component, so one without any other has a null component_id. Other columns are not read.
    """
    # 32-bit vectors stay so, which halves what is sent to the buckets; they are compared in double precision.
    kind = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast(kind).alias("embedding"))
    usable = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = rows.withColumn("vector_key", F.when(usable, F.xxhash64("label", "embedding")))
    classes = materialize(
        rows.where("vector_key IS NOT NULL")
        .groupBy(F.col("vector_key").alias("node"))
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    )
    met = materialize(_met(classes, min_cosine, tables, projections))
    links = met.where("b IS NOT NULL").select("a", "b")
    counts = met.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    linked = (
        classes.select("node", "first_id", "copies")
        .join(counts, "node", "left")
        .join(connected_components(links), "node", "left")
        .select("node", "first_id", F.coalesce("component", "node").alias("component"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = linked.join(names, "component").select(F.col("node").alias("vector_key"), "n_links", "component_id")
    return (
        rows.select("vec_id", "vector_key")
        .join(found, "vector_key", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )


def _unit(embeddings: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows scaled to length one; the largest component is divided out first against overflow."""
    matrix = np.stack(embeddings.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def bucket_keys(unit: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """A 32-bit bucket key per vector and table."""
    rng = np.random.default_rng([SEED, unit.shape[1]])
    directions = rng.standard_normal((unit.shape[1], tables * projections))
    offsets = rng.uniform(0, CELL_WIDTH, tables * projections)
    cells = np.floor((unit @ directions + offsets) / CELL_WIDTH).astype(np.int64).reshape(len(unit), tables, projections)
    factors = rng.integers(1, 1 << 62, (tables, projections), dtype=np.int64) | 1
    return ((cells * factors).sum(axis=2) >> 32).astype(np.int32)


def _met(classes: DataFrame, min_cosine: float, tables: int, projections: int) -> DataFrame:
    """Per node its number of linked vectors (a, null, n_links), and links (a, b, null) that join all linked nodes."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].map(len)):
                yield pd.DataFrame({"node": same["node"], "label": same["label"], "keys": list(bucket_keys(_unit(same["embedding"]), tables, projections))})

    keys = materialize(classes.select("node", "label", "embedding").mapInPandas(hashed, "node long, label string, keys array<int>"))
    members = keys.select("node", "label", F.posexplode("keys").alias("table", "key")).select("node", F.xxhash64("table", "label", "key").alias("bucket"), "table")
    blocks = to_blocks(members).join(keys.select("node", "keys"), "node").join(classes.select("node", "copies", "label", "embedding"), "node")

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, same in rows.groupby(rows["embedding"].map(len)):
            unit, nodes = _unit(same["embedding"]), same["node"].to_numpy()
            key, table, copies = np.stack(same["keys"].to_numpy()), same["table"].to_numpy(), same["copies"].to_numpy()
            groups, counts = Groups(nodes), np.zeros(len(nodes), dtype=np.int64)
            for left, right in pairs_in_blocks(same["block"].to_numpy(), same["part"].to_numpy()):
                near = np.einsum("ij,ij->i", unit[left], unit[right]) >= min_cosine
                left, right = left[near], right[near]
                first = (key[left] == key[right]).argmax(axis=1) == table[left]  # a pair counts in the first table where it meets
                left, right = left[first], right[first]
                np.add.at(counts, left, copies[right])
                np.add.at(counts, right, copies[left])
                groups.link(left, right)
            a, b = groups.links()
            some = counts > 0
            yield pd.DataFrame({"a": np.r_[a, nodes[some]], "b": pd.array([*b.tolist(), *[None] * int(some.sum())], dtype="Int64"), "n_links": np.r_[np.zeros(len(a), dtype=np.int64), counts[some]]})

    return by_block(blocks, compare, "a long, b long, n_links long")
