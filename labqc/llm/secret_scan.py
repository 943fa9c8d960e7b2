"""Secrets in texts: known forms, and random strings told from identifiers by two Markov models.

Three patterns find assignments, access keys and hexadecimal keys. Their finds are also the
labelled samples of random strings; other long tokens of the same texts are the samples of
ordinary identifiers. One first-order character model is trained on each, and a further token is
a secret when the logarithm of its likelihood ratio per character is high enough. Tokens of letters alone
have a bound of their own: digits speak for random strings, so without them even these have lower ratios, yet still far above
those of words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labqc.llm.texts import slices

_KEYWORD = re.compile(r"password|passwd|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Tokens that the models judge.
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_DIGIT, _LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
_STATES = len(_ALPHABET) + 1
_CODES = np.full(128, _STATES - 1, dtype=np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))
# Documents that the character models are fitted on.
SAMPLE_DOCS = 50_000


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the three fixed patterns, leftmost and non-overlapping within each kind."""
    found = []
    if _KEYWORD.search(text):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def other_tokens(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Long tokens that no known form touches."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    return [(a, b) for a, b in tokens if not any(start < b and a < end for _, start, end in spans)] if spans else tokens


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of random strings against identifiers, per pair of neighbouring characters."""

    ratio: np.ndarray
    min_ratio: float
    min_letters_ratio: float

    def is_random(self, token: str) -> bool:
        if not _LETTER.search(token):
            return False
        codes = _CODES[np.frombuffer(token.encode("ascii"), dtype=np.uint8)]
        return float(self.ratio[codes[:-1], codes[1:]].mean()) >= (self.min_ratio if _DIGIT.search(token) else self.min_letters_ratio)

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """All secrets of a text by start, then kind in the order of KINDS."""
        if not text:
            return []
        found = known_forms(text)
        found += [("random", a, b) for a, b in other_tokens(text, found) if self.is_random(text[a:b])]
        return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, min_ratio: float = 0.1, min_letters_ratio: float = -0.5) -> RandomnessModel:
    """Train both character models on about `sample_docs` documents (doc_id, text), chosen by a hash of their ID.

    Spark counts character pairs; one small table of counts reaches the driver. Without any
    sample a model falls back to equal probabilities.
    """
    rows = max(1, docs.count())

    def pairs(batches):
        counts = np.zeros((2, _STATES, _STATES), dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                for text in filter(None, part):
                    known = known_forms(text)
                    values = [(1, _ASSIGN.match(text[a:b])[2] if kind == "assign" else text[a:b]) for kind, a, b in known]
                    for random, token in [*values, *((0, text[a:b]) for a, b in other_tokens(text, known))]:
                        codes = _CODES[np.frombuffer(token.encode("ascii", "replace"), dtype=np.uint8)]
                        np.add.at(counts[random], (codes[:-1], codes[1:]), 1)
        random, first, second = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (random, first, second, counts[random, first, second])], ["random", "first", "second", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_docs / rows)).select("text")
    counted = sample.mapInArrow(pairs, "random long, first long, second long, n long").groupBy("random", "first", "second").agg(F.sum("n").alias("n"))
    counts = np.full((2, _STATES, _STATES), 0.2)
    for row in counted.collect():
        counts[row["random"], row["first"], row["second"]] += row["n"]
    chances = np.log(counts / counts.sum(axis=2, keepdims=True))
    return RandomnessModel(chances[1] - chances[0], min_ratio, min_letters_ratio)


def find_secrets(text: Column, model: RandomnessModel) -> Column:
    """Spans of the secrets in each text, in code points with the end exclusive; null text has none."""

    @F.arrow_udf(SPANS)
    def run(column: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in model.spans(t)] for part in slices(column) for t in part], _SPANS_TYPE)

    return run.asNondeterministic()(text)


def mask_secrets(text: Column, model: RandomnessModel, mask: str = "<secret>") -> Column:
    """Each text with every secret replaced by a mask; overlapping spans share one. Null stays null."""

    def masked(value: str | None) -> str | None:
        out, at = [], 0
        for _, start, end in model.spans(value):
            if start >= at:
                out += [value[at:start], mask]
            at = max(at, end)
        return "".join([*out, value[at:]]) if out else value

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([masked(t) for part in slices(column) for t in part], pa.string())

    return run.asNondeterministic()(text)
