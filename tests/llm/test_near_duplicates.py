"""Near-duplicate operators against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from brute_force import components, cosine_links, near_prints, simhash

from labqc.llm import buckets, embedding_dedup, simhash_dedup
from labqc.llm.components import connected_components


def test_components_of_random_links_and_a_long_path(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1080)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    real = [(a, b) for a, b in links if a != b]
    assert got == components({x for link in real for x in link}, real)


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("bits", [0, 3])
def test_simhash_matches_brute_force(docs, texts, bits):
    prints = {i: simhash(t) for i, t in enumerate(texts)}
    want = near_prints(prints, bits)
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash_dedup.near_duplicates(docs, 3, bits).collect()}
    assert got == {i: (p, want[i]) for i, p in prints.items()}


def test_hot_buckets_are_cut_without_losing_pairs(spark):
    rows = [(b, n) for b, size in ((1, 1), (2, 2), (3, 57)) for n in range(size)]
    blocks = buckets.to_blocks(spark.createDataFrame(rows, "bucket long, node long"), block_rows=10)
    seen, most = [], 0
    frame = blocks.orderBy("block").toPandas()
    for left, right in buckets.pairs_in_blocks(frame["block"].to_numpy(), frame["part"].to_numpy()):
        seen += [(b, *sorted(p)) for b, *p in zip(frame["bucket"][left], frame["node"][left], frame["node"][right], strict=True)]
    most = frame.groupby("block").size().max()
    assert sorted(seen) == sorted([(2, 0, 1)] + [(3, a, b) for b in range(57) for a in range(b)])
    assert most < 40


def test_one_document_of_each_group_stays(spark, docs, texts):
    want = near_prints({i: simhash(t) for i, t in enumerate(texts)})
    kept = simhash_dedup.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows, centres = [], rng.standard_normal((12, 24))
    for i in range(400):
        vector = centres[i % 12] + rng.standard_normal(24) * rng.choice([0.02, 0.09, 0.14, 1.0])
        rows.append((i, int(i % 12 // 6) if i % 37 else None, vector.astype(np.float32).tolist()))
    rows += [(400 + i, 0, rows[12][2]) for i in range(30)]  # copies
    usable = {i: (label, v) for i, label, v in rows}
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    rows += [(1000 + i, 0, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    links = cosine_links(usable)
    n_links = {i: 0 for i, *_ in rows}
    for a, b in links:
        n_links[a] += 1
        n_links[b] += 1
    want = components(n_links, links)
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_dedup.near_duplicates(frame).collect()}
    assert got == {i: (n_links[i], want[i], want[i] == i) for i in n_links}


def test_embeddings_with_repeated_and_null_ids_are_vectors_of_their_own(spark):
    rng = np.random.default_rng(6)
    a, b, c = rng.standard_normal((3, 24))
    near = [(a + rng.standard_normal(24) * 0.02).astype(np.float32).tolist() for _ in range(3)]
    rows = [(7, near[0]), (7, b.tolist()), (None, near[1]), (None, near[1]), (9, near[2]), (3, b.tolist()), (None, c.tolist())]
    frame = spark.createDataFrame([(i, 1, v) for i, v in rows], "vec_id long, label int, embedding array<double>")
    got = sorted(map(tuple, embedding_dedup.near_duplicates(frame).collect()), key=str)
    want = [(7, 3, 7, True), (7, 1, 3, False), (None, 3, 7, False), (None, 3, 7, False), (9, 3, 7, False), (3, 1, 3, True), (None, 0, None, False)]
    assert got == sorted(want, key=str)


def test_empty_tables(spark):
    assert simhash_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).collect() == []
