"""Phrase mining against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from brute_force import lower_ascii

from labqc.llm import collocations


def plain_phrases(rows, min_count, max_words=5, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower_ascii(text or "")):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        covered = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= candidates[p[i : i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up_rows(n: int) -> list[tuple]:
    rng = random.Random(8)
    vocabulary = ["a", "B", "c\x1cd", "é", "É", "don't", "漢字", "x-y", "of", "the", "\x85"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ; "]
    texts = ["".join(w + rng.choice(ends) for w in rng.choices(vocabulary, weights, k=rng.randrange(60))) for _ in range(n)]
    return [(rng.choice(["en", "en", "de", None]), t) for t in texts] + [("en", None), (None, ""), ("fr", "The same five words here. " * 500)] + [("en", "one of the copies")] * 40


@pytest.mark.parametrize(("block_words", "tile"), [(1 << 20, 1024), (300, 4)])
def test_phrases_equal_plain_counts(spark, monkeypatch, block_words, tile):
    # Small blocks, tiles and parts make the made-up texts pass through all ways of counting.
    for name, value in (("BLOCK_WORDS", block_words), ("TILE", tile), ("TILES", 2), ("PART_PAIRS", block_words)):
        monkeypatch.setattr(collocations, name, value)
    rows = made_up_rows(300)
    frame = spark.createDataFrame([(*r, "x", 2) for r in rows], "lang string, text string, word string, n int")
    assert sorted(map(tuple, collocations.mine_phrases(frame, min_count=20, top=50).collect())) == plain_phrases(rows, 20, top=50)


@pytest.mark.parametrize("most", [3, 40, 5000])
def test_pairs_are_counted_and_placed(monkeypatch, most):
    monkeypatch.setattr(collocations, "TILE", 16)
    ids = np.minimum(np.random.default_rng(2).geometric(3 / most, 20_000) - 1, most)
    left, right, counts, places = collocations.count_pairs(ids)
    want = Counter((a, b) for a, b in zip(ids[:-1].tolist(), ids[1:].tolist(), strict=True) if a and b)
    assert dict(zip(zip(left.tolist(), right.tolist(), strict=True), counts.tolist(), strict=True)) == want
    for a, b, place in zip(ids[:-1], ids[1:], places, strict=True):
        assert (left[place - 1], right[place - 1]) == (a, b) if a and b else place == 0


def test_phrases_of_an_empty_table(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


@pytest.mark.parametrize("numbers", [[], [0], [1, 255, 256, 70_000, 2**31 - 1]])
def test_numbers_survive_packing(numbers):
    for kind in (np.int32, np.int64):
        assert collocations._unpack(collocations._pack(np.array(numbers, dtype=kind)), kind).tolist() == numbers
