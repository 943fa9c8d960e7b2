"""Comparing the members of hash buckets inside tasks, with hot buckets cut into blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows of a bucket that one block holds on average; a block of two parts holds twice that.
BLOCK_ROWS = 1024


def to_blocks(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give the rows of `members` (bucket, node) the blocks in which they meet the rest of their bucket.

    Buckets of one row are dropped. A bucket of up to `block_rows` rows is one block. A larger
    one is cut into parts by a hash of the node, and every two parts (and each part alone)
    form a block, so every pair of a bucket meets in exactly one block and no task holds a
    whole hot bucket. Adds `block` (long) and `part` (int).
    """
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts"), F.count("*").alias("rows"))
    part = F.pmod(F.xxhash64("node", F.lit(7)), F.col("parts")).cast("int")
    return (
        members.join(sizes.where("rows > 1").drop("rows"), "bucket")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("block", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
        .drop("parts", "other")
    )


def by_block(blocks: DataFrame, compare: Callable[[pd.DataFrame], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Run `compare` on frames that hold whole blocks, sorted by block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            cut = int(np.searchsorted(batch["block"].to_numpy(), batch["block"].iloc[-1]))
            if cut:
                yield from compare(pd.concat([*held, batch.iloc[:cut]], ignore_index=True))
                held = []
            elif held and held[-1]["block"].iloc[-1] != batch["block"].iloc[0]:
                yield from compare(pd.concat(held, ignore_index=True))
                held = []
            held.append(batch.iloc[cut:])
        if held:
            yield from compare(pd.concat(held, ignore_index=True))

    return blocks.repartition("block").sortWithinPartitions("block").mapInPandas(run, schema)


def pairs_in_blocks(block: np.ndarray, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Position pairs (i, j) of sorted rows that share a block, one distance j - i at a time.

    In a block of two parts only pairs across the parts are given; those within a part meet
    in the block of that part alone.
    """
    n = len(block)
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]) if n else np.array([], dtype=np.int64)
    lengths = np.diff(np.r_[starts, n])
    mixed = np.minimum.reduceat(part, starts) != np.maximum.reduceat(part, starts) if n else starts
    mixed = np.repeat(mixed, lengths)
    left, distance = np.arange(n), 1
    while len(left):
        left = left[left + distance < n]
        left = left[block[left] == block[left + distance]]
        right = left + distance
        wanted = ~mixed[left] | (part[left] != part[right])
        if wanted.any():
            yield left[wanted], right[wanted]
        distance += 1


class Groups:
    """Union-find over row positions; the root of a group is its row with the smallest node."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.root = nodes, np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        apart = self.root[left] != self.root[right]
        if not apart.any():
            return
        root = self.root
        for i, j in zip(left[apart].tolist(), right[apart].tolist(), strict=True):
            i, j = self._find(i), self._find(j)
            if i != j:
                low, high = (i, j) if self.nodes[i] <= self.nodes[j] else (j, i)
                root[high] = low
        while not np.array_equal(root, root[root]):
            root[:] = root[root]

    def _find(self, i: int) -> int:
        while self.root[i] != i:
            i = self.root[i]
        return i

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """A link from each row to the root of its group, where that is another row."""
        moved = np.flatnonzero(self.root != np.arange(len(self.root)))
        return self.nodes[moved], self.nodes[self.root[moved]]
