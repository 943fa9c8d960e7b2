"""Class-based bigram language model (Brown et al.), trained on the corpus it scores.

Spark counts all words of the training texts. Exchange clustering puts the most frequent ones
into classes so that the class bigrams keep as much mutual information as possible. Every other
training word then joins the class whose neighbours are most like its own over all training
texts: first the words that a worker can hold, then the rest, whose occurrences are brought
together by word. The end of a text is a class of its own. A word's probability is that of its
class after the class before it, times its share of its class.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labqc.llm.texts import SLICE_ROWS, ascii_words, in_fold, slices
from labqc.session import materialize

# Most frequent words: those that make the classes, and those whose count and class every worker holds.
CLASS_WORDS = 1000
HELD_WORDS = 150_000
CLASSES = 40
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 300_000
# The end of a text as a token; no word holds white space.
END = "\n"
# Groups in which the held words choose their classes, and training words to each group of the others.
HELD_GROUPS = 512
GROUP_WORDS = 1000
# A text as the classes of its words between two ends; class 0 stands for each of the `rare` words, in their order.
# `sides` is 256 times the class before a word and the class after it.
CODED = "held_out boolean, codes binary, n_known long, base double, rare array<struct<word:string,sides:int>>"


@dataclass
class ClassModel:
    """Word counts of the training texts, and the counts and classes of the words that workers hold.

    Class 0 is for words without a class, class 1 for the end of a text. `between` counts how often
    the classes of the most frequent words follow each other.
    """

    tokens: int
    distinct: int
    counts: dict[str, int]
    classes: np.ndarray
    between: np.ndarray
    key: str


@lru_cache(maxsize=1)
def _columns(key: str) -> dict:
    """Lookup tables that this worker has prepared for the model of this key."""
    return {}


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all of `texts` (text), the end of each text included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for part in slices(batch.column("text")):
                for text in part:
                    counts.update(ascii_words(text))
                counts[END.encode()] += len(part)
                if len(counts) > COUNTED_WORDS:
                    yield _word_batch(counts)
                    counts = Counter()
        yield _word_batch(counts)

    return texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _word_batch(counts: Counter[bytes]) -> pa.RecordBatch:
    words = pa.array([w.decode("utf-8", "replace") for w in counts], pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])


def _count_pairs(texts: DataFrame, places: dict[str, int]) -> np.ndarray:
    """How often each class word, the open class (0) and the end (1) follow each other, over all of `texts`."""
    size = len(places) + 1
    numbers = {w.encode(): i for w, i in places.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                line = [1]
                for text in part:
                    line.extend([numbers.get(w, 0) for w in ascii_words(text)])
                    line.append(1)
                line = np.array(line)
                counts += np.bincount(line[:-1] * size + line[1:], minlength=size * size)
        pair = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(counts[pair])], ["pair", "n"])

    pairs = texts.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size)
    counts[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    return counts.reshape(size, size)


def exchange_clusters(pairs: np.ndarray, classes: int, passes: int = 8) -> np.ndarray:
    """The class of each row of a word bigram table; rows 0 and 1 keep classes 0 and 1 for themselves.

    Words start in classes by frequency rank. Each pass moves every word to the class that gives the
    class bigrams the highest likelihood, until no word moves.
    """
    size = len(pairs)
    free = np.arange(2, max(3, min(classes, size)))
    of = np.r_[0, 1, free[np.arange(max(0, size - 2)) % len(free)]][:size]
    k = int(max(of.max(initial=1), 1)) + 1
    member = np.eye(k)[of]
    between = member.T @ pairs @ member

    def xlogx(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(passes):
        moved = False
        for word in range(2, size):
            old = of[word]
            after, before, own = pairs[word] @ member, pairs[:, word] @ member, pairs[word, word]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            out_size, in_size = between.sum(axis=1), between.sum(axis=0)
            # Gain of adding the word to each class: changed cells of its row and column, less changed class sizes.
            row = xlogx(between + after).sum(axis=1) - xlogx(between).sum(axis=1)
            column = xlogx(between + before[:, None]).sum(axis=0) - xlogx(between).sum(axis=0)
            cell = np.diag(between)
            corner = xlogx(cell + after + before + own) - xlogx(cell + after) - xlogx(cell + before) + xlogx(cell)
            total_out, total_in = after.sum() + own, before.sum() + own
            gain = row + column + corner - (xlogx(out_size + total_out) - xlogx(out_size)) - (xlogx(in_size + total_in) - xlogx(in_size))
            new = int(free[np.argmax(gain[free])])
            if gain[new] <= gain[old] + 1e-9:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            member[word, old], member[word, new], of[word] = 0, 1, new
            moved |= new != old
        if not moved:
            break
    return of


def _likeness(between: np.ndarray) -> np.ndarray:
    """Log chance of each class before (first half of the rows) and after a word, for each class from 2 on that it may join."""

    def chances(counts: np.ndarray) -> np.ndarray:
        share = (counts.sum(axis=1, keepdims=True) + 1) / (counts + 1).sum()
        return np.log((counts + 10 * share) / (counts + 10 * share).sum(axis=0))

    return np.vstack([chances(between), chances(between.T)])[:, 2:]


def _best_classes(word: np.ndarray, side: np.ndarray, n: np.ndarray, words: int, likeness: np.ndarray) -> np.ndarray:
    """The class of each of `words` words, from how often (n) a word has a neighbour (side: a row of `likeness`)."""
    sides = len(likeness)
    counts = np.bincount(word * sides + side, weights=n, minlength=words * sides).reshape(words, sides)
    return 2 + (counts @ likeness).argmax(axis=1)


def _class_held_words(texts: DataFrame, places: dict[str, int], of: np.ndarray, between: np.ndarray) -> np.ndarray:
    """`of` (class by place) with a class for every word of `places`, by its neighbours over all of `texts`."""
    numbers, likeness = {w.encode(): i for w, i in places.items()}, _likeness(between)
    sides = len(likeness)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(of) * sides, dtype=np.int32)
        for batch in batches:
            for part in slices(batch.column("text")):
                line = [1]
                for text in part:
                    line.extend([numbers.get(w, 0) for w in ascii_words(text)])
                    line.append(1)
                line = np.array(line)
                classes = of[line]
                free = np.flatnonzero((line > 1) & (classes == 0))
                np.add.at(counts, line[free] * sides + classes[free - 1], 1)
                np.add.at(counts, line[free] * sides + sides // 2 + classes[free + 1], 1)
        cell = np.flatnonzero(counts)
        yield from pa.table({"place": cell // sides, "side": cell % sides, "n": counts[cell].astype(np.int64)}).to_batches(100_000)

    def choose(table: pa.Table) -> pa.Table:
        place, word = np.unique(table["place"].to_numpy(), return_inverse=True)
        return pa.table({"place": place, "class": _best_classes(word, table["side"].to_numpy(), table["n"].to_numpy(), len(place), likeness)})

    counted = texts.select("text").mapInArrow(run, "place long, side long, n long")
    found = counted.groupBy(F.pmod("place", F.lit(HELD_GROUPS))).applyInArrow(choose, "place long, class long").toArrow()
    of = of.copy()
    of[found["place"].to_numpy()] = found["class"].to_numpy()
    return of


def fit(texts: DataFrame, words: DataFrame, classes: int = CLASSES, class_words: int = CLASS_WORDS, held_words: int = HELD_WORDS) -> ClassModel:
    """Make the classes from `texts` (text), whose counts are `words` (word, n), and put the `held_words` into them."""
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).head()
    top = words.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(held_words).toArrow()
    counts = dict(zip(top["word"].to_pylist(), top["n"].to_pylist(), strict=True))
    places = {END: 1} | {w: i for i, w in enumerate(counts, 2)}
    pairs = _count_pairs(texts, dict(list(places.items())[: class_words + 1]))
    of = exchange_clusters(pairs, classes)
    member = np.eye(int(of.max()) + 1)[of]
    between = member.T @ pairs @ member
    of = np.r_[of, np.zeros(len(places) + 1 - len(of), dtype=of.dtype)]
    if len(counts) > class_words:
        of = _class_held_words(texts, places, of, between)
    return ClassModel(tokens, distinct, counts, of, between, uuid.uuid4().hex)


def _encode(docs: DataFrame, model: ClassModel, end_count: int) -> DataFrame:
    """doc_id and the columns of CODED for `docs` (doc_id, text, held_out)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := _columns(model.key)):
            held["place"] = {w.encode(): i for i, w in enumerate(model.counts, 2)}
            held["base"] = np.log10(np.array([0, end_count, *model.counts.values()], dtype=np.float64) + 1)
        place, logs = held["place"], held["base"]
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                codes, known, base, rare, sides, ends = [], [], [], [], [], [0]
                for text in part.column("text").to_pylist():
                    tokens = ascii_words(text)
                    at = np.array([1, *[place.get(w, 0) for w in tokens], 1])
                    line, unheld = model.classes[at], np.flatnonzero(at == 0)
                    codes.append(line.astype(np.uint8).tobytes())
                    known.append(len(tokens) - len(unheld) + (end_count > 0))
                    base.append(float(logs[at[1:]].sum()))
                    rare.extend([tokens[i - 1].decode("utf-8", "replace") for i in unheld])
                    sides.append(256 * line[unheld - 1] + line[unheld + 1])
                    ends.append(len(rare))
                words = pa.StructArray.from_arrays([pa.array(rare, pa.string()), pa.array(np.concatenate(sides), pa.int32())], ["word", "sides"])
                columns = [pa.array(codes, pa.binary()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), *columns], ["doc_id", "held_out", "codes", "n_known", "base", "rare"])

    return docs.mapInArrow(run, StructType([docs.schema["doc_id"], *StructType.fromDDL(CODED)]))


def _count_classes(coded: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other in the training texts of `coded` (held_out, codes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(classes * classes, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column("codes")):
                for codes in part:
                    line = np.frombuffer(codes, dtype=np.uint8).astype(np.int64)
                    counts += np.bincount(line[:-1] * classes + line[1:], minlength=len(counts))
        pair = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(counts[pair])], ["pair", "n"])

    pairs = coded.where("NOT held_out").select("codes").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(classes * classes)
    counts[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    return counts.reshape(classes, classes)


def _class_rare_words(coded: DataFrame, between: np.ndarray, groups: int) -> DataFrame:
    """(row_id, at, class, seen, first) of each rare word of `coded`.

    `at` is its place among the rare words of its text, `seen` its count in the training texts, and
    `first` is true for one occurrence of each training word. Words of no training text have class 0.
    """
    likeness = _likeness(between)

    def choose(table: pa.Table) -> pa.Table:
        coded_words = table["word"].combine_chunks().dictionary_encode()
        word, words = coded_words.indices.to_numpy(), len(coded_words.dictionary)
        trains = np.flatnonzero(~table["held_out"].to_numpy())
        known, sides = word[trains].astype(np.int64), table["sides"].to_numpy()[trains]
        seen = np.bincount(known, minlength=words)
        both = np.r_[sides // 256, len(likeness) // 2 + sides % 256]
        of = np.where(seen > 0, _best_classes(np.r_[known, known], both, np.ones(len(both)), words, likeness), 0)
        first = np.zeros(len(word), dtype=bool)
        first[trains[np.unique(known, return_index=True)[1]]] = True
        return pa.table({"row_id": table["row_id"], "at": table["at"], "class": of[word], "seen": seen[word], "first": first})

    each = coded.select("row_id", "held_out", F.posexplode("rare").alias("at", "x")).select("row_id", "held_out", "at", "x.word", "x.sides")
    return each.groupBy(F.pmod(F.xxhash64("word"), F.lit(groups))).applyInArrow(choose, "row_id long, at int, class long, seen long, first boolean")


def _fill(coded: DataFrame, found: DataFrame) -> DataFrame:
    """`coded` with the classes of its rare words in `codes`, and with the class of each `first` one in `firsts`."""
    by_text = found.groupBy("row_id").agg(
        F.collect_list(F.col("at").cast("long") * 512 + F.when(F.col("first"), 256).otherwise(0) + F.col("class")).alias("found"),
        F.count_if(F.col("seen") > 0).alias("more_known"),
        F.sum(F.log10(F.col("seen") + 1)).alias("more_base"),
    )

    @F.arrow_udf("struct<codes:binary,firsts:binary>")
    def filled(codes: pa.Array, found: pa.Array) -> pa.Array:
        out, firsts = [], []
        for line, more in zip(codes.to_pylist(), found, strict=True):
            if more.is_valid:
                more = np.sort(more.values.to_numpy())
                line = np.frombuffer(line, dtype=np.uint8).copy()
                line[line == 0] = more % 256
                line, more = line.tobytes(), (more[more % 512 >= 256] % 256).astype(np.uint8).tobytes()
            else:
                more = b""
            out.append(line)
            firsts.append(more)
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()), pa.array(firsts, pa.binary())], ["codes", "firsts"])

    return coded.drop("rare").join(by_text, "row_id", "left").select(
        "doc_id",
        "held_out",
        filled("codes", "found").alias("x"),
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base"),
    ).select("doc_id", "held_out", "x.codes", "x.firsts", "n_known", "base")


def _count_firsts(coded: DataFrame, classes: int) -> np.ndarray:
    """How many rare training words each class has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(classes, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column("firsts")):
                counts += np.bincount(np.frombuffer(b"".join(part), dtype=np.uint8), minlength=classes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(classes)), pa.array(counts)], ["class", "n"])

    found = coded.select("firsts").mapInArrow(run, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(classes)
    counts[found["class"].to_numpy()] = found["n"].to_numpy()
    return counts


def _chances(between: np.ndarray, words: np.ndarray, total: float) -> np.ndarray:
    """What the logarithm of a word's count and one lacks to its log probability, by the class before it and its own.

    A word of no training text (class 0) has the chance that word frequencies give it, whatever stands before it.
    """
    sizes = between.sum(axis=0)
    # Class bigrams, smoothed with the class frequencies.
    share = np.r_[0, sizes[1:] + 1] / (sizes[1:] + 1).sum()
    follows = (between + 10 * share) / (between.sum(axis=1, keepdims=True) + 10)
    out = np.log10(np.maximum(follows, 1e-300)) - np.log10(np.maximum(sizes + words, 1)) + math.log10(max(1 - 10**-total, 1e-300))
    out[:, 0] = -total
    return out


def score_texts(docs: DataFrame, folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """Log probability (base 10) of every text of `docs` (doc_id, text) under models of the training texts.

    Texts are lower-cased (A-Z) and read as words and one end token. A document is held out when
    crc32 of its ID, modulo `folds`, is `held_out_fold`; all others train. Columns: doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (words by add-one
    frequency), score (class bigrams) and perplexity (of the latter). A null or empty text is its
    end token. Repeated rows are scored each on their own. Other columns are not read.
    """
    docs = docs.select("doc_id", "text", in_fold(F.col("doc_id"), folds, held_out_fold).alias("held_out"))
    training = docs.where("NOT held_out")
    words = materialize(count_words(training))
    model = fit(training, words)
    total = math.log10(model.tokens + model.distinct + 1)
    end_count = int((words.where(F.col("word") == END).agg(F.sum("n")).head()[0]) or 0)
    classes = len(model.between)
    coded = materialize(_encode(docs, model, end_count)).withColumn("row_id", F.monotonically_increasing_id())
    class_words = np.bincount(model.classes[1:], minlength=classes)
    if classes > 2:
        found = _class_rare_words(coded, _count_classes(coded, classes), 1 + model.distinct // GROUP_WORDS)
        coded = materialize(_fill(coded, found))
        class_words = class_words + _count_firsts(coded, classes)
    chances = _chances(_count_classes(coded, classes), class_words, total)

    @F.arrow_udf("double")
    def chain(codes: pa.Array) -> pa.Array:
        lines = (np.frombuffer(line, dtype=np.uint8) for part in slices(codes) for line in part)
        return pa.array([float(chances[line[:-1], line[1:]].sum()) for line in lines], pa.float64())

    n_tokens = (F.octet_length("codes") - 1).cast("long")
    return coded.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - n_tokens * total).alias("base_score"),
        (F.col("base") + chain("codes")).alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
