"""Mixing the documents of several sources to target weights, by Sainte-Laguë apportionment.

The words of a source are cut into blocks of about equal length. Seats are given one by one to the source with
the highest quotient of its target and an odd divisor (1, 3, 5, ...), and each seat is one block of the mix. A source's
seats are dealt to its shards in the same way, and each shard takes its blocks in a seeded order,
as often as its seats allow. A source deals its documents to as many shards as the square root of
their number, so neither a shard nor the list of shards holds more than that.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labqc.llm.ordering import number_rows
from labqc.llm.texts import ascii_words, slices
from labqc.session import materialize

BLOCK_WORDS = 32
MOST_REPEATS = 2
SPANS = "array<struct<start:long,end:long,times:int>>"


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, int], share: Fraction, most_repeats: int = MOST_REPEATS) -> dict[str | None, Fraction]:
    """Words wanted of each source: `share` of all words by weight, but at most `most_repeats` times a source's words.

    What a source can't take goes to the others by weight.
    """
    left, open_sources, out = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] >= most_repeats * sizes[s] * total}
        if not full:
            return out | {s: left * weights[s] / total for s in open_sources}
        out |= {s: Fraction(most_repeats * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_sources -= full
    return out


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats by the highest quotients votes / (2 * seats + 1), at most `most` for each; ties go to the first.

    Nearly all seats are given at once, as many as each is sure to get, and the last ones one by one.
    """
    votes, most = np.asarray(votes, dtype=np.float64), np.asarray(most, dtype=np.int64)
    seats = min(seats, int(most[votes > 0].sum()))

    def at(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((votes / quotient + 1) / 2).astype(np.int64), most)

    if seats <= 0:
        return np.zeros(len(votes), dtype=np.int64)
    high = float(votes.max()) * 2
    low = high
    while at(low).sum() < seats:
        low /= 2
    for _ in range(60):
        middle = (low + high) / 2
        if at(middle).sum() <= seats:
            high = middle
        else:
            low = middle
    given = at(high)
    quotients = [(-votes[i] / (2 * given[i] + 1), i) for i in range(len(votes)) if votes[i] > 0 and given[i] < most[i]]
    heapq.heapify(quotients)
    for _ in range(seats - int(given.sum())):
        _, i = heapq.heappop(quotients)
        given[i] += 1
        if given[i] < most[i]:
            heapq.heappush(quotients, (-votes[i] / (2 * given[i] + 1), i))
    return given


def take_blocks(sizes: np.ndarray, seats: int, block_words: int, seed: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a shard takes of its documents, whose words are cut into blocks end to end: document, start, end and times."""
    ends, words = np.cumsum(sizes), int(sizes.sum())
    blocks = count_blocks(words, block_words)
    if not blocks or not seats:
        return (np.zeros(0, dtype=np.int64),) * 4
    times = np.full(blocks, seats // blocks)
    times[np.random.default_rng(seed).permutation(blocks)[: seats % blocks]] += 1
    # A span ends with its document or where the next block is taken more or less often.
    edges = np.arange(1, blocks + 1) * words // blocks
    starts = np.unique(np.concatenate([[0], edges, ends]))[:-1]
    docs, taken = np.searchsorted(ends, starts, side="right"), times[np.searchsorted(edges, starts, side="right")]
    first = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (taken[1:] != taken[:-1])]))
    starts, stops, docs, taken = starts[first], np.append(starts[first[1:]], words), docs[first], taken[first]
    begins, some = (ends - sizes)[docs], taken > 0
    return docs[some], (starts - begins)[some], (stops - begins)[some], taken[some]


def count_blocks(words: int, block_words: int) -> int:
    """Blocks that so many words are cut into: as many as come nearest to the length wanted, at least one."""
    return max(1, (words + block_words // 2) // block_words) if words else 0


def _sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words of each row, with a hash of its values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(ascii_words(t, lower=False)) for part in slices(batch.column("text")) for t in part]
            kept = ["doc_id", "source", "key"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sizes, pa.int64())], [*kept, "size"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.xxhash64("doc_id", "text").alias("key"), "text")
    return keyed.mapInArrow(run, "doc_id long, source string, key long, size long")


def mix_sources(docs: DataFrame, cycle: tuple[int, ...], share: str, block_words: int = BLOCK_WORDS, seed: int = 12) -> DataFrame:
    """Mix `docs` (doc_id, source, text) to target weights; one row per row of `docs`.

    Returns doc_id, source, size (words in the text), source_size, target (words wanted of the source) and spans, the parts
    of the text that the mix takes: first word, end (exclusive) and how often. The sources, sorted by name with
    the null source last, have the weights of `cycle` in turn. All targets together are `share` (a number
    as text) of all words, and none is above twice its source's words. A null or empty text has no words and no spans. Repeated rows
    are documents of their own. Sources are few, as each has a weight: their totals pass through the driver.
    """
    spark = docs.sparkSession
    # The saved number only sets equal rows apart, so that many of them spread over tasks and shards.
    sizes = materialize(_sizes(docs).withColumn("copy", F.monotonically_increasing_id()))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    words = {r["source"]: r["words"] for r in totals}
    wanted = targets(words, {s: cycle[i % len(cycle)] for i, s in enumerate(words)}, Fraction(share))
    plan = [(i, r["source"], r["words"], float(wanted[r["source"]]), int(np.ceil(np.sqrt(r["rows"])))) for i, r in enumerate(totals)]
    sources = spark.createDataFrame(plan, "source_no int, name string, source_size long, target double, shards int")
    # The documents are dealt in turn by their hashes, so reruns agree.
    placed = number_rows(sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))), "source_no", "key", "copy")
    dealt = materialize(placed.withColumn("shard", (F.col("position") % F.col("shards")).cast("int")).drop("name", "shards", "key", "copy", "group_rows"))

    nearest = F.floor((F.col("words") + block_words // 2) / block_words)
    blocks = F.when(F.col("words") > 0, F.greatest(F.lit(1), nearest)).otherwise(0).cast("long")
    shards = materialize(dealt.groupBy("source_no", "shard").agg(F.sum("size").alias("words")).withColumn("blocks", blocks))
    stock = {r["source_no"]: r["blocks"] for r in shards.groupBy("source_no").agg(F.sum("blocks").alias("blocks")).collect()}
    votes = np.array([target / size * stock[i] if size else 0 for i, _, size, target, _ in plan])
    seats = apportion(votes, round(votes.sum()), np.array([MOST_REPEATS * stock[i] for i, *_ in plan]))
    by_source = dict(enumerate(seats.tolist()))

    def deal(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        stock = table["blocks"].to_numpy()
        return table.append_column("seats", pa.array(apportion(stock, by_source[table["source_no"][0].as_py()], MOST_REPEATS * stock))).select(["source_no", "shard", "seats"])

    def take(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        number, shard, seats = (table[c][0].as_py() for c in ("source_no", "shard", "seats"))
        docs, starts, ends, times = take_blocks(table["size"].to_numpy(), seats, block_words, [seed, number, shard])
        spans = pa.StructArray.from_arrays([pa.array(starts), pa.array(ends), pa.array(times.astype(np.int32))], ["start", "end", "times"])
        spans = pa.ListArray.from_arrays(np.searchsorted(docs, np.arange(len(table) + 1)).astype(np.int32), spans)
        return table.select(["doc_id", "source", "size", "source_size", "target"]).append_column("spans", spans)

    quotas = shards.select("source_no", "shard", "blocks").groupBy("source_no").applyInArrow(deal, "source_no int, shard int, seats long")
    return (
        dealt.join(quotas, ["source_no", "shard"])
        .groupBy("source_no", "shard")
        .applyInArrow(take, f"doc_id long, source string, size long, source_size long, target double, spans {SPANS}")
    )
