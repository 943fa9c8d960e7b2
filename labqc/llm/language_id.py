"""Language identification by known words, backing off to character n-grams.

The model holds the frequent words of each language with their log frequency. A text's words
are looked up one by one. A word that no language knows is scored by its longest character
n-grams that the model has seen, then by shorter ones. Each word votes with its probability per
language, and the votes are added as logarithms.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labqc.llm.texts import slices

UNDETERMINED = "und"
# Documents per language that the model is fitted on, and the most frequent words that it keeps.
SAMPLE_DOCS = 2000
KNOWN_WORDS = 60_000
LONGEST_GRAM = 5
REMEMBERED_WORDS = 300_000
PREDICTION = "struct<lang:string,score:double>"
_WORDS = regex.compile(r"\p{L}+").findall


@dataclass
class LanguageModel:
    """Languages, and log probabilities per language of each known word and character n-gram.

    Votes for other words are remembered only as long as the model lives: each task has a copy of its own, so a
    Python worker that goes on with other work doesn't keep them.
    """

    languages: list[str]
    words: dict[str, list[float]]
    grams: dict[str, list[float]]
    remembered: dict[str, list[float]] = field(default_factory=dict, repr=False, compare=False)

    def vote(self, word: str) -> list[float]:
        """Log probability of each language given one word."""
        if (known := self.words.get(word)) is not None:
            return known
        padded = f" {word} "
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            seen = [g for i in range(len(padded) - n + 1) if (g := self.grams.get(padded[i : i + n])) is not None]
            if seen:
                return [sum(column) / len(seen) for column in zip(*seen, strict=True)]
        return [-math.log(len(self.languages))] * len(self.languages)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The most likely language of each text and its probability; `und` without letters or languages."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        remembered = self.remembered
        if len(remembered) > REMEMBERED_WORDS:
            remembered.clear()
        words = [_WORDS(t.lower()) if t else [] for t in texts]
        for word in set().union(*words).difference(remembered):
            remembered[word] = self.vote(word)
        out = []
        for found in words:
            if not found:
                out.append((UNDETERMINED, 0.0))
                continue
            votes = np.array([remembered[w] for w in found]).sum(axis=0)
            best = int(votes.argmax())
            out.append((self.languages[best], float(1 / np.exp(votes - votes[best]).sum())))
        return out


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, known_words: int = KNOWN_WORDS) -> LanguageModel:
    """Learn from texts with a language (doc_id, text, lang); rows with a null in any of them are ignored.

    Words are counted by Spark over about `sample_docs` documents of each language, chosen by a
    hash of their ID; the `known_words` most frequent ones reach the driver.
    """
    labelled = labelled.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_docs / sizes[lang]))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
        .groupBy("word")
        .pivot("lang", languages)
        .count()
        .na.fill(0)
    )
    total = sum((F.col(f"`{lang}`") for lang in languages), F.lit(0))
    top = counts.withColumn("all of them", total).orderBy(F.desc("all of them"), "word").limit(known_words).toArrow().to_pydict()
    columns = [top[lang] for lang in languages]
    words = dict(zip(top["word"], zip(*columns, strict=True), strict=True))
    grams: dict[int, dict[str, list[float]]] = defaultdict(lambda: defaultdict(lambda: [0.0] * len(languages)))
    for word, per_language in words.items():
        padded = f" {word} "
        for n in range(1, min(LONGEST_GRAM, len(padded)) + 1):
            for gram, times in Counter(padded[i : i + n] for i in range(len(padded) - n + 1)).items():
                row = grams[n][gram]
                for i, count in enumerate(per_language):
                    if count:
                        row[i] += times * (1 + math.log(count))
    return LanguageModel(languages, _votes(words), {g: v for same in grams.values() for g, v in _votes(same).items()})


def _votes(counts: dict[str, list[float]]) -> dict[str, list[float]]:
    """Log probability of each language given an entry, from smoothed relative frequencies."""
    if not counts:
        return {}
    table = np.array(list(counts.values()), dtype=np.float64)
    share = (table + 0.5) / (table.sum(axis=0) + 0.5 * len(table))
    return dict(zip(counts, np.log(share / share.sum(axis=1, keepdims=True)).tolist(), strict=True))


def predict(text: Column, model: LanguageModel) -> Column:
    """Language and score (0 to 1) of each text; `und` with score 0 when it is null or has no letter."""

    @F.arrow_udf(PREDICTION)
    def run(column: pa.Array) -> pa.Array:
        found = [x for part in slices(column) for x in model.predict(part)]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return run.asNondeterministic()(text)


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The documents whose language is found with at least `min_score`; texts that are null or have no letter go."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), predict(F.col("text"), model).alias("language"))
    return row.where((F.col("language.lang") != UNDETERMINED) & (F.col("language.score") >= min_score)).select("row.*")
