"""Packing documents into fixed-length token sequences.

Documents are dealt at random into groups, and each group is packed on its own: whole sequences
are cut from long documents, and the rests go by first-fit decreasing, where a tournament tree
over the free space of the open sequences finds the first one that a rest fits into. Gaps that
are left are filled by cutting the rests of the emptiest sequences, so that each group has at most one
sequence that is not full.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

GROUP_DOCS = 2048
# Words, and as many pre-tokens, that a worker remembers; it keeps this memory for as long as it lives.
REMEMBERED_WORDS = 300_000
# Texts whose words are looked up together.
ENCODED_ROWS = 1024
# Pre-tokens that are encoded in one call.
JOINED_PARTS = 256
# Pre-tokens of a word: contractions, letters, single digits and runs of other characters.
_ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+").findall
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _cut(text: str) -> list[str]:
    """Pre-tokens of a word, or the whole word where the tokenizer has to look for them itself."""
    if text.isascii():
        return [text] if text.isalpha() or "<|" in text else _ASCII_PARTS(text)
    if "<|" in text:
        return [text]
    text = unicodedata.normalize("NFC", text)
    # The tokenizer lowers each character by itself, without the special form of a last sigma.
    lower = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
    return _PARTS(lower) if unicodedata.is_normalized("NFC", lower) else [text]


class Memory:
    """IDs by text. When it is full, it forgets the texts that were asked for only once since the last time."""

    def __init__(self):
        self.ids: dict = {}
        self.again: set = set()

    def missing(self, asked: set) -> list:
        """The texts of `asked` whose IDs have to be added; room is made before."""
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids = {text: self.ids[text] for text in islice(self.again, REMEMBERED_WORDS // 2)}
            self.again = set()
        new = asked.difference(self.ids)
        self.again |= asked - new
        return list(new)


class WordTokenizer:
    """IDs of texts by a tokenizer that lower-cases, drops white space and encodes each pre-token by itself.

    Each distinct pre-token is therefore encoded about once per worker, many of them in one call: the last ID of
    each is that of a token that ends a word.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words, self.parts = Memory(), Memory()

    def encode(self, texts: pa.StringArray, end_id: int) -> list[bytes]:
        """IDs of each text and the end ID, as little-endian unsigned 32-bit integers."""
        lines = pc.ascii_split_whitespace(texts.fill_null(""))
        words = lines.flatten().dictionary_encode()
        # A word with these marks may be a special token, which is written in one case only.
        lower = pc.if_else(pc.match_substring(words.dictionary, "<|"), words.dictionary, pc.ascii_lower(words.dictionary))
        known = self._word_ids(lower.to_numpy(zero_copy_only=False).tolist())
        # Taken in the order of the texts, the IDs of the words stand one after the other in one buffer.
        data = pa.array(known, pa.large_binary()).take(words.indices).buffers()[2]
        sizes = np.array([len(ids) for ids in known], dtype=np.int64)[words.indices.to_numpy()]
        stops = np.append(0, np.cumsum(sizes))[lines.offsets.to_numpy() - lines.offsets[0].as_py()].tolist()
        data, end = memoryview(data or b""), end_id.to_bytes(4, "little")
        return [b"".join((data[start:stop], end)) for start, stop in pairwise(stops)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The IDs of each word. Words of plain letters with punctuation around them share their letters' IDs."""
        fresh = self.words.missing(set(words))
        cut = list(map(_cut, fresh))
        self._learn(self.parts.missing(set(chain.from_iterable(cut))))
        known = self.parts.ids.__getitem__
        self.words.ids.update((w, b"".join(map(known, p))) for w, p in zip(fresh, cut, strict=True))
        return list(map(self.words.ids.__getitem__, words))

    def _learn(self, parts: list[str]) -> None:
        """Remember the IDs of these parts."""
        groups = [parts[i : i + JOINED_PARTS] for i in range(0, len(parts), JOINED_PARTS)]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, dtype="<u4")
            stops = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(stops) == len(group) and stops[-1] == 4 * len(ids):
                data = ids.tobytes()
                self.parts.ids.update((p, data[a:b]) for p, a, b in zip(group, [0, *stops[:-1]], stops, strict=True))
            else:  # some part is more or less than one pre-token
                alone = self.tokenizer.encode_batch_fast(group, add_special_tokens=False)
                self.parts.ids.update((p, np.array(e.ids, dtype="<u4").tobytes()) for p, e in zip(group, alone, strict=True))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _encode(docs: DataFrame, tokenizer_path: str, end_id: int, groups: int) -> DataFrame:
    """doc_id, a group and the IDs of each text with a final `end_id`, as binary; null text has the end ID only.

    Equal rows of a partition are counted, so that they spread over the groups. The count doesn't depend on
    the order of the rows: a repeated task puts the same rows into each group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen = _tokenizer(tokenizer_path), Counter()
        for batch in batches:
            copies = []
            for key in batch.column("key").to_pylist():
                copies.append(seen[key])
                seen[key] += 1
            parts = (batch.column("text").slice(start, ENCODED_ROWS) for start in range(0, len(batch), ENCODED_ROWS))
            ids = pa.array([ids for part in parts for ids in tokenizer.encode(part, end_id)], pa.binary())
            # Otherwise Arrow keeps what the last batches took, beside the words that the worker remembers.
            pa.default_memory_pool().release_unused()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(copies, pa.int64()), ids], ["doc_id", "key", "copy", "ids"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text", F.spark_partition_id()).alias("key"), "text")
    encoded = keyed.mapInArrow(run, "doc_id long, key long, copy long, ids binary")
    return encoded.select("doc_id", F.pmod(F.xxhash64("key", "copy"), F.lit(groups)).alias("group"), "ids")


class FreeSpace:
    """Tournament tree over the free space of sequences: each node holds the largest below it."""

    def __init__(self, sequences: int, length: int):
        self.width = 1 << max(0, sequences - 1).bit_length()
        self.most = [length] * (2 * self.width)

    def take(self, size: int) -> int:
        """Put `size` tokens into the first sequence that has room and return that sequence."""
        node = 1
        while node < self.width:
            node = 2 * node if self.most[2 * node] >= size else 2 * node + 1
        found = node - self.width
        self.most[node] -= size
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return found


def pack(lengths: list[int], sequence_length: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with these token counts."""
    full: list[list[tuple[int, int, int]]] = []
    rests = []
    for doc, tokens in enumerate(lengths):
        whole = tokens // sequence_length * sequence_length
        full.extend([(doc, start, sequence_length)] for start in range(0, whole, sequence_length))
        if tokens > whole:
            rests.append((tokens - whole, doc, whole))
    rests.sort(key=lambda x: (-x[0], x[1]))
    free, open_sequences = FreeSpace(len(rests), sequence_length), [[] for _ in rests]
    for size, doc, start in rests:
        open_sequences[free.take(size)].append((doc, start, size))
    sequences = full + _fill_gaps([s for s in open_sequences if s], sequence_length)
    out = []
    for number, pieces in enumerate(sequences):
        offset = 0
        for doc, start, size in pieces:
            out.append((doc, start, size, number, offset))
            offset += size
    return out


def _fill_gaps(sequences: list[list[tuple[int, int, int]]], length: int) -> list[list[tuple[int, int, int]]]:
    """Cut the pieces of the emptiest sequences to fill the gaps of the fullest."""
    used = [sum(size for _, _, size in pieces) for pieces in sequences]
    order = sorted(range(len(sequences)), key=lambda i: -used[i])
    first, last = 0, len(order) - 1
    while first < last:
        to, source = order[first], order[last]
        gap = length - used[to]
        if not gap:
            first += 1
        elif not sequences[source]:
            last -= 1
        else:
            doc, start, size = sequences[source].pop()
            moved = min(gap, size)
            if moved < size:
                sequences[source].append((doc, start, size - moved))
            sequences[to].append((doc, start + size - moved, moved))
            used[to] += moved
            used[source] -= moved
    return [pieces for pieces in sequences if pieces]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 1, group_docs: int = GROUP_DOCS
) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text) into sequences of at most `sequence_length` tokens.

    One row per piece: doc_id, start and length (in the document's IDs), ids (the piece's IDs as
    little-endian unsigned 32-bit integers), doc_tokens (with the end ID), sequence_id and offset
    (the piece's place in the sequence). A null or empty text is its end ID alone.
    Repeated rows are packed each on their own. Other columns are not read.
    """
    groups = max(1, -(-docs.count() // group_docs))

    def run(table: pa.Table) -> pa.Table:
        ids = table["ids"].to_pylist()
        lengths = [len(i) // 4 for i in ids]
        doc_ids, first = table["doc_id"].to_pylist(), table["group"][0].as_py() << 32
        rows = [
            (doc_ids[doc], start, size, ids[doc][4 * start : 4 * (start + size)], lengths[doc], first + sequence, offset)
            for doc, start, size, sequence, offset in pack(lengths, sequence_length)
        ]
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.table({name: pa.array(column, pa.binary() if name == "ids" else pa.int64()) for name, column in zip(names, zip(*rows, strict=True), strict=True)})

    return _encode(docs, tokenizer_path, end_id, groups).groupBy("group").applyInArrow(run, PIECES)
