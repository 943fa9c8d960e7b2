"""Quality rules: text statistics and a learned decision list, all in Spark expressions.

Sequential covering learns the list from labelled statistics. A rule starts empty and grows by
the threshold that best separates the low-quality texts it covers. Its last conditions are then
pruned while that does not lower its precision on texts set aside. The texts that a rule covers are removed
and the next rule is learned from the rest. The rules become one ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labqc.session import materialize

# Labelled texts that the rules are learned from, thresholds tried per statistic, and limits of the list.
SAMPLE_DOCS = 20_000
THRESHOLDS = 32
MAX_RULES, MAX_CONDITIONS = 12, 4
MIN_PRECISION, MIN_COVERED = 0.9, 5
# Words of a repeated passage.
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_distinct", "n_lines")
SPACE = r" \t\n\x0B\f\r"


def text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id) and the COUNTS of each text of `docs` (doc_id, text).

    Words are separated by ASCII white space. n_repeat_words counts the words that lie in a passage of
    five words found more than once in the text. Null and empty texts have zero of everything.
    """
    text = F.coalesce("text", F.lit(""))

    def chars_of(kind: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kind}]+", "")).cast("long")

    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\f\r")) != "")
    read = docs.select(
        "doc_id",
        words.alias("words"),
        lines.alias("lines"),
        chars_of("#*$%&|<>").alias("n_symbols"),
        chars_of(r"\p{Lu}").alias("n_upper"),
    )
    # Hashes of single words, then of runs of two, four and five, each made from two of the one before.
    hashed = read.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    hashed = hashed.withColumn("twos", _joined("hashes", 1, "hashes", 1)).withColumn("fours", _joined("twos", 2, "twos", 2))
    hashed = hashed.withColumn("windows", _joined("fours", 1, "hashes", 4)).drop("hashes", "twos", "fours")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    # Only texts with a repeated window sort them; equal ones then stand side by side.
    sorted_windows = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    placed = hashed.withColumn("sorted", sorted_windows).drop("windows")

    def repeated(x: Column, i: Column) -> Column:
        beside = [F.get("sorted", i + step)["hash"] for step in (-1, 1)]
        return F.coalesce(beside[0] == x["hash"], F.lit(False)) | F.coalesce(beside[1] == x["hash"], F.lit(False))

    places = placed.withColumn("places", F.sort_array(F.transform(F.filter("sorted", repeated), lambda x: x["at"]))).drop("sorted")
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda done, at: F.struct((done["n"] + F.least(F.lit(WINDOW), at - done["last"])).alias("n"), at.alias("last")),
        lambda done: done["n"],
    )
    return places.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_upper",
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def _joined(first: str, fewer: int, second: str, shift: int) -> Column:
    """Hashes of each element of `first`, but for the last `fewer`, with the element of `second` that stands `shift` places on."""
    n = F.greatest(F.size(first) - fewer, F.lit(0))
    return F.zip_with(F.slice(first, F.lit(1), n), F.slice(second, F.lit(shift + 1), n), lambda a, b: F.xxhash64(a, b))


def statistics() -> dict[str, Column]:
    """What the rules look at: ratios of the counts, so that long and short texts compare."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "upper_share": F.col("n_upper") / chars,
        "distinct_share": F.col("n_distinct") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "words_per_line": F.col("n_words") / F.greatest("n_lines", F.lit(1)),
    }


def base_failed() -> Column:
    """Texts that fail whatever the rules say: under ten words, or over a fifth of them in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = statistics()[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; a text is of low quality when a rule covers it."""

    rules: tuple[tuple[Condition, ...], ...]

    def low_quality(self) -> Column:
        verdict = F.lit(False)
        for rule in reversed(self.rules):
            verdict = F.when(_all(rule), True).otherwise(verdict)
        return verdict

    def __str__(self) -> str:
        return "\n".join(f"if {' and '.join(map(str, rule))}: low quality" for rule in self.rules) + "\notherwise: good"


def _all(rule: tuple[Condition, ...] | list[Condition]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def sample_order() -> Column:
    """The order in which labelled texts are taken to learn from."""
    return F.xxhash64("doc_id", F.lit(5))


def _learnable(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """`counts` of the labelled texts that pass the base checks, with their quality."""
    return counts.where(~base_failed()).join(labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")


def learn(counts: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DecisionList:
    """Learn the list from `counts` (doc_id and COUNTS) and `labels` (doc_id, quality: 1 good, 0 low).

    Uses at most `sample_docs` labelled texts, chosen by a hash of their ID. A third of them only
    measures precision. Without labelled texts of both kinds the list is empty.
    """
    order = sample_order()
    rows = materialize(
        _learnable(counts, labels).orderBy(order, "doc_id").limit(sample_docs).select(*COUNTS, (F.col("quality") == 0).alias("low"), (F.pmod(order, F.lit(3)) == 0).alias("aside"))
    )
    names = list(statistics())
    steps = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    cuts = rows.where("low").select(*[F.percentile_approx(c, steps, 1000).alias(n) for n, c in statistics().items()]).head()
    good_cuts = rows.where("NOT low").select(*[F.percentile_approx(c, [0.0, 0.01, 0.99, 1.0], 1000).alias(n) for n, c in statistics().items()]).head()
    if any(x is None for x in (*cuts, *good_cuts)):
        return DecisionList(())
    thresholds = {n: sorted({*cuts[n], *good_cuts[n]}) for n in names}
    rules: list[tuple[Condition, ...]] = []
    left = rows
    while len(rules) < MAX_RULES:
        rule = _prune(left.where("aside"), _grow(left.where("NOT aside"), thresholds))
        if not rule:
            break
        rules.append(rule)
        left = left.where(~_all(rule))
    return DecisionList(tuple(rules))


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> list[Condition]:
    """Add the condition with the highest information gain until the rule covers low-quality texts only."""
    rule: list[Condition] = []
    tried = F.explode(F.array(*[F.struct(F.lit(n).alias("statistic"), _bin(statistics()[n], t).alias("bin")) for n, t in thresholds.items()]))
    while len(rule) < MAX_CONDITIONS:
        found = rows.where(_all(rule)).select("low", tried.alias("x")).groupBy("x.statistic", "x.bin").agg(F.count_if("low").alias("low"), F.count_if(~F.col("low")).alias("good")).collect()
        bins = {n: [(0, 0)] * (len(t) + 1) for n, t in thresholds.items()}
        for r in found:
            bins[r["statistic"]][r["bin"]] = (r["low"], r["good"])
        low, good = (sum(x[i] for x in bins[next(iter(bins))]) for i in (0, 1))
        if not low or not good:
            break
        best, gain = None, 0.0
        for name, counted in bins.items():
            below = (0, 0)
            for threshold, (more_low, more_good) in zip(thresholds[name], counted, strict=False):
                below = (below[0] + more_low, below[1] + more_good)
                for above, (p, n) in ((False, below), (True, (low - below[0], good - below[1]))):
                    won = p * (math.log2(p / (p + n)) - math.log2(low / (low + good))) if p else 0
                    if won > gain + 1e-9:
                        best, gain = Condition(name, above, threshold), won
        if best is None:
            break
        rule.append(best)
    return rule


def _bin(value: Column, thresholds: list[float]) -> Column:
    """How many of the ascending thresholds lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda x: x < value))


def _prune(aside: DataFrame, rule: list[Condition]) -> tuple[Condition, ...]:
    """The shortest beginning of the rule with the best precision on texts set aside, or nothing if that is too low."""
    if not rule:
        return ()
    ends = range(1, len(rule) + 1)
    covered = aside.select(*[F.count_if(_all(rule[:n]) & (F.col("low") == low)).alias(f"{n} {low}") for n in ends for low in (True, False)]).head()
    value = {n: covered[f"{n} True"] / max(1, covered[f"{n} True"] + covered[f"{n} False"]) for n in ends}
    best = max(ends, key=lambda n: (value[n], -n))
    if value[best] < MIN_PRECISION or covered[f"{best} True"] < MIN_COVERED:
        return ()
    return tuple(rule[:best])


def judge(counts: DataFrame, rules: DecisionList) -> DataFrame:
    """Add base_failed and kept to `counts`: kept texts pass the base checks and no rule covers them."""
    return counts.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rules.low_quality())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """COUNTS, base_failed and kept of every text of `docs`, by rules learned from its labelled texts.

    One row per row of `docs` (doc_id, text); other columns are not read. Rows with a null doc_id are
    judged, but never learned from.
    """
    counts = materialize(text_counts(docs))
    return judge(counts, learn(counts, labels))


def keep_good(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """The rows of `docs` that `score_quality` would keep, with their own columns.

    The rules are learned from the labelled texts first; then each text is judged where it is read,
    so no text is shuffled.
    """
    # Only the first texts in the order of `learn` are read for the rules: more, until they hold its whole sample.
    share = 1.2 * sample_docs / max(1, labels.where("quality IS NOT NULL").count())
    while True:
        first = docs if share >= 1 else docs.where(sample_order() < int((share - 0.5) * 2**64))
        counts = materialize(text_counts(first))
        if share >= 1 or _learnable(counts, labels).count() >= sample_docs:
            break
        share *= 2
    rules = learn(counts, labels, sample_docs)
    # The document travels along in the place of its ID.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"), "text")
    # A verdict that also reads the row number stays where it is: the optimizer would otherwise move the
    # filter below the counts and work them out several times over.
    stays = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return judge(text_counts(whole), rules).withColumn("stays", stays).where("stays").select("doc_id.*")
