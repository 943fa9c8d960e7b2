"""Phrases whose words occur together more often than by chance, per language.

Frequent words get numbers by frequency, and neighbouring numbers are counted as pairs. The number plane
is cut into square tiles: a tile with many pairs is counted by direct addressing, all other pairs by
sorting. Frequent pairs are then numbered by frequency themselves, and neighbouring pairs that overlap are the next longer
phrases, counted by the same step. No frequent phrase is missed, as its parts are at least as frequent.

Texts are held as blocks of numbers. Each block lists its own words or pairs once, with their counts, and is told
only the numbers of those. So no task holds the vocabulary, and the most frequent pair has one count per block to add up.
Pairs travel sorted and compressed, a few thousand to a row, since most of them turn out to be rare.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labqc.llm.ordering import number_rows
from labqc.llm.texts import slices
from labqc.session import store_table

# Words that a block holds before the next one is begun.
BLOCK_WORDS = 1 << 21
# Numbers on each side of a tile, and tiles on each side of the part of the plane that is looked at for full tiles.
TILE = 1024
TILES = 16
# A tile is counted by direct addressing when it has a pair for every so many of its cells.
FULL = 16
# Occurrences of pairs for each of the parts in which all blocks' pairs are added up.
PART_PAIRS = 1 << 22
# Characters that end a piece of text all become the first one.
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"." * 10)


class _Block:
    """Texts of one language as word numbers; number 0 stands between pieces of text."""

    def __init__(self):
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"."]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        words = text.encode("utf-8", "surrogatepass").lower().translate(_ENDS).replace(b".", b" . ").split()
        words.append(b".")
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first the lowest byte of each, then the next ones, which are mostly zero."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of the texts of one language each: a row with the numbers (ids), and one for each word (local, lang, word, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, _Block] = defaultdict(_Block)
        number = TaskContext.get().partitionId() << 32

        def finish(lang: str) -> Iterator[pa.RecordBatch]:
            nonlocal number
            number += 1
            block = held.pop(lang)
            ids, words = np.concatenate(block.parts), list(block.numbers)[1:]
            counts = np.bincount(ids, minlength=len(block.numbers))[1:]
            size = len(words)
            columns = {
                "block": pa.array(np.full(size + 1, number)),
                "local": pa.array(np.arange(size + 1)),
                "ids": pa.array([_pack(ids)] + [None] * size, pa.binary()),
                "lang": pa.array([None] + [lang] * size, pa.string()),
                "word": pa.array([None, *words], pa.string()),
                "n": pa.array(np.append(0, counts)),
            }
            yield from pa.table(columns).to_batches(max_chunksize=10_000)

        for batch in batches:
            langs = iter(batch.column("lang").to_pylist())
            for part in slices(batch.column("text")):
                for text, lang in zip(part, langs):
                    held[lang].add(text)
                    if held[lang].size >= BLOCK_WORDS:
                        yield from finish(lang)
        for lang in list(held):
            yield from finish(lang)

    texts = docs.where("text IS NOT NULL").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return store_table(texts.mapInArrow(run, "block long, local long, ids binary, lang string, word string, n long"), "blocks")


def count_pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring numbers above 0: left, right and count of each distinct pair, and where each pair stands.

    The last array has a place for each two neighbours: 1 for the first pair listed and so on, 0 for none.
    """
    left, right = ids[:-1], ids[1:]
    places, todo = np.zeros(len(left), dtype=np.int32), np.flatnonzero((left > 0) & (right > 0))
    left, right = left[todo] - 1, right[todo] - 1
    near = (left < TILE * TILES) & (right < TILE * TILES)
    tile = np.where(near, left // TILE * TILES + right // TILE, TILES * TILES)
    found, listed = [], 0
    for number in np.flatnonzero(np.bincount(tile, minlength=TILES * TILES)[: TILES * TILES] >= TILE * TILE // FULL):
        inside = np.flatnonzero(tile == number)
        cells = left[inside] % TILE * TILE + right[inside] % TILE
        counts = np.bincount(cells, minlength=TILE * TILE)
        used = np.flatnonzero(counts)
        order = np.zeros(TILE * TILE, dtype=np.int32)
        order[used] = np.arange(listed + 1, listed + 1 + len(used))
        places[todo[inside]] = order[cells]
        found.append((number // TILES * TILE + used // TILE, number % TILES * TILE + used % TILE, counts[used]))
        listed += len(used)
        tile[inside] = -1
    rest = np.flatnonzero(tile >= 0)
    if len(rest):
        width = int(right[rest].max()) + 1
        pairs, inverse, counts = np.unique(left[rest] * width + right[rest], return_inverse=True, return_counts=True)
        places[todo[rest]] = inverse + listed + 1
        found.append((pairs // width, pairs % width, counts))
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3 + (places,)
    lefts, rights, counts = map(np.concatenate, zip(*found, strict=True))
    return lefts + 1, rights + 1, counts, places


def _pair_up(blocks: DataFrame, numbers: DataFrame, parts: int) -> DataFrame:
    """The next blocks, in which pairs of neighbours have numbers: a row with those (ids), and one for each part of the pairs.

    Only words or pairs in `numbers` (block, local, id) count; the others part their neighbours. A pair falls into the same
    one of `parts` in every block. `pairs` holds left numbers (as steps), right numbers and counts, `local` the first one's number.
    """

    def run(block: pa.Table, known: pa.Table) -> pa.Table:
        ids, local = _unpack(block["ids"][0].as_py(), np.int32), known["local"].to_numpy()
        table = np.zeros(max(ids.max(initial=0), local.max(initial=0)) + 1, dtype=np.int64)
        table[local] = known["id"].to_numpy()
        left, right, counts, places = count_pairs(table[ids])
        part = ((left * 0x9E3779B1 + right) * 0x85EBCA77 >> 20) % parts
        order = np.lexsort((right, left, part))
        number = np.zeros(len(order) + 1, dtype=np.int32)
        number[order + 1] = np.arange(1, len(order) + 1)
        # One 0 is enough to keep two runs of pairs apart.
        places = number[places[np.append(True, (places[1:] > 0) | (places[:-1] > 0))[: len(places)]]]
        left, right, counts, part = left[order], right[order], counts[order], part[order]
        bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        starts = bounds[:-1]
        packed = [_pack(np.concatenate([np.diff(left[i:j], prepend=0), right[i:j], counts[i:j]])) for i, j in zip(starts, bounds[1:], strict=True)]
        return pa.table({
            "block": pa.array([block["block"][0].as_py()] * (len(starts) + 1)),
            "part": pa.array([None, *part[starts].tolist()], pa.int64()),
            "local": pa.array(np.append(0, starts + 1)),
            "ids": pa.array([_pack(places)] + [None] * len(starts), pa.binary()),
            "pairs": pa.array([None, *packed], pa.binary()),
        })

    # The new name tells the two tables apart, as the numbers come from the blocks too.
    heads = blocks.where("ids IS NOT NULL").select(F.col("block").alias("block"), "ids")
    paired = heads.groupBy("block").cogroup(numbers.groupBy("block")).applyInArrow(run, "block long, part long, local long, ids binary, pairs binary")
    return store_table(paired, "blocks")


def _frequent_words(blocks: DataFrame, min_count: int) -> DataFrame:
    """The words of each block that all blocks together hold `min_count` times: block, local, lang, word, a."""
    total = F.sum("n").over(Window.partitionBy("lang", "word"))
    return blocks.where("local > 0").select("block", "local", "lang", "word", total.alias("a")).where(F.col("a") >= min_count)


def _frequent_pairs(blocks: DataFrame, min_count: int) -> DataFrame:
    """The pairs of each block that all blocks together hold `min_count` times: block, local, left, right, a."""

    def run(part: pa.Table) -> pa.Table:
        lists = [_unpack(pairs, np.int64).reshape(3, -1) for pairs in part["pairs"].to_pylist()]
        sizes = [x.shape[1] for x in lists]
        left = np.concatenate([x[0].cumsum() for x in lists])
        right, counts = (np.concatenate([x[row] for x in lists]) for row in (1, 2))
        local = np.concatenate([np.arange(first, first + size) for first, size in zip(part["local"].to_pylist(), sizes, strict=True)])
        block = np.repeat(part["block"].to_numpy(), sizes)
        pair = np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1]
        total = np.bincount(pair, weights=counts).astype(np.int64)[pair]
        kept = total >= min_count
        return pa.table({"block": block[kept], "local": local[kept], "left": left[kept], "right": right[kept], "a": total[kept]})

    parts = blocks.where("part IS NOT NULL").select("part", "block", "local", "pairs")
    return parts.groupBy("part").applyInArrow(run, "block long, local long, left long, right long, a long")


def _number_frequent(listed: DataFrame, keys: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
    """The frequent entries of all blocks, numbered from 1 by frequency (id, a, keys), and their numbers in each block."""
    listed = store_table(listed, "frequent")
    totals = listed.groupBy(*keys).agg(F.first("a").alias("a")).withColumn("all", F.lit(0))
    frequent = store_table(number_rows(totals, "all", F.desc("a"), *keys).select((F.col("position") + 1).alias("id"), "a", *keys), "frequent")
    return frequent, listed.drop("a").join(frequent.drop("a"), list(keys)).select("block", "local", "id")


def mine_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, scale: int = 1000, covered_percent: int = 100, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language in `docs` (lang, text): lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to `max_words` neighbouring words, which no punctuation or line end parts, and occurs `min_count` times or more (a).
    It is cut in two where score = scale * a * n / (l * r), rounded down, is least: l and r count the parts,
    n all words of the language. A phrase is left out when a longer one accounts for `covered_percent` of its occurrences.
    A null language is `und`; null and empty texts have no words. Repeated rows count as often as they occur.
    """
    blocks = _blocks(docs)
    words = blocks.where("local > 0").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent, numbers = _number_frequent(_frequent_words(blocks, min_count), ("lang", "word"))
    shorter = frequent.select("id", "lang", "a", F.col("word").alias("phrase"), F.col("word").alias("last"), F.array("a").alias("firsts"), F.array("a").alias("lasts"))
    scored = []
    for length in range(2, max_words + 1):
        occurrences = frequent.agg(F.sum("a")).head()[0] or 0
        blocks = _pair_up(blocks, numbers, 1 + occurrences // PART_PAIRS)
        frequent, numbers = _number_frequent(_frequent_pairs(blocks, min_count), ("left", "right"))
        if length > 2:
            scored.append(_score(shorter, frequent, length - 1, words, scale, covered_percent))
        shorter = _lengthen(shorter, frequent)
    scored.append(_score(shorter, None, max_words, words, scale, covered_percent))
    candidates = scored[0]
    for more in scored[1:]:
        candidates = candidates.unionByName(more)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _lengthen(shorter: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases made of two shorter ones that overlap, with the counts of all their beginnings and ends."""
    left = shorter.select(F.col("id").alias("left"), "lang", "phrase", "firsts")
    right = shorter.select(F.col("id").alias("right"), "last", "lasts")
    joined = pairs.join(left, "left").join(right, "right")
    with_count = [F.concat(c, F.array("a")).alias(c) for c in ("firsts", "lasts")]
    return store_table(joined.select("id", "lang", "a", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", *with_count), "phrases")


def _score(phrases: DataFrame, longer: DataFrame | None, length: int, words: DataFrame, scale: int, covered_percent: int) -> DataFrame:
    """Phrases of `length` words that no longer one covers, with their score. Products are exact up to 38 digits."""

    def cut(k: int) -> Column:
        first, rest = F.col("firsts")[k - 1], F.col("lasts")[length - k - 1]
        whole, parts = (F.col("a") * scale).cast("decimal(19,0)") * F.col("n").cast("decimal(19,0)"), first.cast("decimal(19,0)") * rest.cast("decimal(19,0)")
        score = F.call_function("div", whole, parts)
        return F.struct(score.alias("score"), F.lit(k).alias("words"), first.alias("l"), rest.alias("r"))

    if longer is not None:
        # What holds for any longer phrase also holds for one with a single word more.
        within = longer.select(F.col("left").alias("id"), F.col("a").alias("most")).union(longer.select("right", "a"))
        phrases = phrases.join(within.groupBy("id").agg(F.max("most").alias("most")), "id", "left")
        phrases = phrases.where(F.coalesce(100 * F.col("most") < covered_percent * F.col("a"), F.lit(True)))
    cuts = [cut(k) for k in range(1, length)]
    return phrases.join(words, "lang").withColumn("best", F.array_min(F.array(*cuts))).select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
