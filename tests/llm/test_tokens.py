"""Token operators against the public tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labqc.llm import byte_bpe, packing, token_counts


def library_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = byte_bpe.ids_by_token(file.read())
    return tiktoken.Encoding("test", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_bpe_matches_the_library_and_decodes(spark, docs, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    want, ranks = library_encoding(path), byte_bpe.read_ranks(spark, path)
    ids = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    for row in ids.select("*", byte_bpe.decode(F.col("ids"), ranks).alias("decoded")).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], dtype="<u4").tolist() == want.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    both = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("coded")).select("doc_id", "coded.*")
    separate = ids.select("*", byte_bpe.decode(F.col("ids"), ranks).alias("decoded"))
    assert both.exceptAll(separate).isEmpty() and both.count() == docs.count()


def test_byte_bpe_on_random_characters(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    want, rng = library_encoding(path), random.Random(2)
    with open(path, "rb") as file:
        vocabulary = byte_bpe.ByteBpe(file.read())
    texts = ["".join(rng.choices("aabcdeeeinorstuz  '.,\n1éß中", k=rng.randint(0, 80))) for _ in range(3000)]
    for text, ids in zip(texts, vocabulary.encode(texts), strict=True):
        assert ids.tolist() == want.encode_ordinary(text)


def test_edited_counts_equal_a_fresh_count(spark, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    want, ranks, rng = library_encoding(path), byte_bpe.read_ranks(spark, path), random.Random(4)
    rows, edited = [], []
    for i, text in enumerate([*texts, *[" ".join(rng.choices(["it's", "a", "long", "  text", "42"], k=3000)) for _ in range(10)]]):
        text, edits, at, new = text or "", [], 0, []
        while len(edits) < 4 and at <= len(text):
            start = rng.randint(at, len(text))
            end = min(len(text), start + rng.choice([0, 1, 3, 900]))
            put = rng.choice(["", " ", "x", "'s", " new words ", "\n\n"])
            edits.append((start, end, put))
            new += [text[at:start], put]
            at = end + 1
            new.append(text[end:at])
        rng.shuffle(edits)
        rows.append((i, text, edits if i % 5 else None))
        edited.append("".join(new) + text[at:] if i % 5 else text)
    frame = spark.createDataFrame(rows, f"doc_id long, text string, edits {token_counts.EDITS}")
    frame = frame.withColumn("state", token_counts.build_trees(F.col("text"), ranks))
    frame = frame.withColumn("after", token_counts.apply_edits(F.col("text"), F.col("state"), F.col("edits"), ranks))
    for row in frame.collect():
        i = row["doc_id"]
        assert row["state"]["n_tokens"] == len(want.encode_ordinary(rows[i][1]))
        assert row["after"]["text"] == edited[i]
        assert row["after"]["n_tokens"] == len(want.encode_ordinary(edited[i]))


def test_an_edit_encodes_only_its_surroundings(spark, tokenizer_dir):
    ranks = byte_bpe.read_ranks(spark, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    # The address is made up for the test.
    text = "some words " * 5000 + "mail a.b@example.org now" + " more words" * 5000
    frame = spark.createDataFrame([(text,), (None,)], "text string").withColumn("edits", token_counts.email_masks(F.col("text")))
    frame = frame.withColumn("state", token_counts.build_trees(F.col("text"), ranks))
    full, empty = frame.select(token_counts.apply_edits(F.col("text"), F.col("state"), F.col("edits"), ranks).alias("x")).select("x.*").collect()
    assert "mail <email> now" in full["text"] and full["chars_encoded"] < 3000
    assert empty["n_tokens"] == 0


def test_packing_places_every_token_once(spark, docs, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    rows = packing.pack_documents(docs, path, sequence_length=256, group_docs=60).collect()
    pieces, sequences = {}, {}
    for r in rows:
        ids = want[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(ids) == r["length"] > 0 and r["doc_tokens"] == len(want[r["doc_id"]])
        assert np.frombuffer(r["ids"], dtype="<u4").tolist() == ids
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places, total in [(pieces[i], len(ids)) for i, ids in enumerate(want)] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(places):
            assert start == at
            at += length
        assert at == total if total else at <= 256
    assert len(sequences) <= sum(map(len, want)) / 256 + 5


def test_repeated_rows_spread_over_the_packing_groups(spark, tokenizer_dir):
    rows = spark.createDataFrame([(None, None)] * 3000, "doc_id long, text string")
    packed = packing.pack_documents(rows, os.path.join(tokenizer_dir, "word_bpe_49k.json"), group_docs=100)
    sizes = [r["count"] for r in packed.groupBy(F.shiftright("sequence_id", 32)).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) < 200


def test_packing_an_empty_table(spark, tokenizer_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, os.path.join(tokenizer_dir, "word_bpe_49k.json")).collect() == []


def test_first_fit_takes_the_first_sequence_with_room():
    free = packing.FreeSpace(5, 10)
    assert [free.take(size) for size in (6, 5, 5, 4, 3, 10)] == [0, 1, 1, 0, 2, 3]


def test_word_tokenizer_matches_the_library_on_odd_words(tokenizer_dir):
    path, rng = os.path.join(tokenizer_dir, "word_bpe_49k.json"), random.Random(9)
    texts = ["<|EndOfText|>", "a<|endoftext|>b <|ENDOFTEXT|> c", "ΟΔΟΣ İstanbul éa\xa0x y ½ 漢字 a\x85b", "don't WE'LL 's \x1c"]
    texts += ["".join(rng.choices("aAbßΣςİı́̇'sSt1²½ \x1c\x85\xa0漢,<|>😀", k=40)) for _ in range(2000)]
    library = Tokenizer.from_file(path)
    for text, ids in zip(texts, packing.WordTokenizer(path).encode(pa.array(texts, pa.string()), 1), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 1]


def test_word_tokenizer_forgets_words_and_learns_them_again(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)
    path, rng = os.path.join(tokenizer_dir, "word_bpe_49k.json"), random.Random(4)
    library, tokenizer = Tokenizer.from_file(path), packing.WordTokenizer(path)
    for _ in range(30):
        texts = [None, "", " \n", *(" ".join(f"{rng.choice('abcde')}{rng.choice('xyz')}-w{int(rng.expovariate(0.02))}" for _ in range(9)) for _ in range(8))]
        for text, ids in zip(texts, tokenizer.encode(pa.array(["cut off", *texts]).slice(1), 1), strict=True):
            assert np.frombuffer(ids, dtype="<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert len(tokenizer.words.ids) < 200
