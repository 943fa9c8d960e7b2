"""Mixing of sources against seats given one by one."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from labqc.llm.source_mixing import apportion, mix_sources, take_blocks, targets


def seats_one_by_one(votes, seats, most):
    given = [0] * len(votes)
    for _ in range(seats):
        open_ones = [i for i in range(len(votes)) if given[i] < most[i] and votes[i] > 0]
        if not open_ones:
            break
        given[max(open_ones, key=lambda i: (Fraction(votes[i]) / (2 * given[i] + 1), -i))] += 1
    return given


@pytest.mark.parametrize("seed", range(30))
def test_seats_go_to_the_highest_quotients(seed):
    rng = random.Random(seed)
    votes = [rng.choice([0, 1, 5, 5, rng.randrange(1000)]) for _ in range(rng.randint(1, 9))]
    most = [rng.randrange(60) for _ in votes]
    seats = rng.randrange(120)
    assert apportion(np.array(votes), seats, np.array(most)).tolist() == seats_one_by_one(votes, seats, most)


def test_targets_stop_at_twice_the_source():
    assert targets({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, Fraction("1.5")) == {"a": 20, "b": Fraction(295, 3), "c": Fraction(590, 3)}
    assert targets({"a": 0}, {"a": 1}, Fraction("1.5")) == {"a": 0}


def test_blocks_cover_the_words_that_their_seats_allow():
    rng = np.random.default_rng(1)
    for _ in range(200):
        sizes = rng.integers(0, 90, rng.integers(1, 12))
        blocks = max(1, (sizes.sum() + 4) // 8) if sizes.sum() else 0
        seats = int(rng.integers(0, 2 * blocks + 1))
        docs, starts, ends, times = take_blocks(sizes, seats, 8, [1, 2, 3])
        assert (np.diff(docs) >= 0).all() and (starts < ends).all() and (ends <= sizes[docs]).all() and set(times) <= {1, 2}
        taken = ((ends - starts) * times).sum()
        assert abs(taken - seats * (sizes.sum() / max(1, blocks))) <= blocks


def test_each_source_comes_near_its_target(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", "é", None]), " ".join(["w"] * rng.choice([0, 3, 40, 900])) if i % 13 else None) for i in range(600)]
    rows += [(None, "b", "same words again")] * 300 + [(1000, "a", "w\x1cx " * 20_000)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, source string, text string, size int, shard string")
    got = mix_sources(frame, (3, 1, 2), "1.5").collect()
    assert len(got) == len(rows) and sorted(got, key=str) == sorted(mix_sources(frame.repartition(3, "doc_id"), (3, 1, 2), "1.5").collect(), key=str)
    for source in ("a", "b", "é", None):
        of_source = [r for r in got if r["source"] == source]
        words = sum(len((t or "").split(" ")) - (t or "").endswith(" ") if t else 0 for _, s, t in rows if s == source)
        taken = sum((s["end"] - s["start"]) * s["times"] for r in of_source for s in r["spans"])
        assert {r["source_size"] for r in of_source} == {words} == {sum(r["size"] for r in of_source)}
        assert abs(taken - of_source[0]["target"]) <= 40


def test_mixing_an_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string"), (1,), "1.5").collect() == []
