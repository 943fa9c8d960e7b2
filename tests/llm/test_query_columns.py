"""Columns that the token queries return, computed again with the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from labqc.llm import byte_bpe, queries, token_counts


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def little_endian(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def test_digests_of_encoded_documents(spark, folder, texts, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.ids_by_token(file.read())
    library = tiktoken.Encoding("test", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        want.append((i, len(ids), hashlib.sha256(little_endian(ids)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, queries.encode_bytes(spark, folder).collect())) == want


def test_packed_pieces_hold_each_document_once(spark, folder, texts, tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.pack_sequences(spark, folder).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 1], 0
        for piece in sorted(pieces[i], key=lambda p: p["start"]):
            assert (piece["start"], piece["doc_tokens"]) == (at, len(ids))
            at += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(little_endian(ids[piece["start"] : at]))
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
