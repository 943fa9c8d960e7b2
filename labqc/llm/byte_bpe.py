"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Texts are cut into pieces by the vocabulary's split pattern. The distinct pieces of many
documents are encoded together: an inverted index leads from each mergeable token pair to all
positions where it stands, and the merges are replayed in rank order, each at all of its
positions at once, updating only the neighbours of a merge. A worker keeps the pieces it has
encoded, so each is worked out about once per worker; that memory is bounded.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from labqc.llm.texts import slices

# Split pattern of the public byte-level vocabularies. White space is the Unicode property, as the vocabularies' own library reads \s.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Encoded pieces that a worker remembers before it starts afresh, and the longest piece it keeps.
REMEMBERED_PIECES = 1_000_000
REMEMBERED_CHARS = 64


def ids_by_token(ranks: bytes) -> dict[bytes, int]:
    """Token IDs of a rank file, whose lines hold a base64 token and its rank, which is its ID."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line.strip())}


class ByteBpe:
    """A byte-level BPE vocabulary, from the contents of its rank file."""

    def __init__(self, ranks: bytes):
        self.ids = ids_by_token(ranks)
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            self.tokens[i] = token
        # For each token, the tokens that it merges with from the left, and the rank of the merge.
        self.follow: list[dict[int, int]] = [{} for _ in self.tokens]
        for token, i in self.ids.items():
            for cut in range(1, len(token)):
                if (left := self.ids.get(token[:cut])) is not None and (right := self.ids.get(token[cut:])) is not None:
                    self.follow[left][right] = i
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)])
        self.first_ranks = np.array([[self.follow[a].get(b, -1) for b in self.bytes.tolist()] for a in self.bytes.tolist()])
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token IDs of each text; null has none."""
        pieces = [self.split(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        fresh = list(set(chain.from_iterable(pieces)).difference(self.known))
        own = dict(zip(fresh, self.replay([p.encode("utf-8", "surrogatepass") for p in fresh]), strict=True))
        self.known.update(own)
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, p)), dtype="<u4") for p in pieces]
        for piece in own:
            if len(piece) > REMEMBERED_CHARS:
                del self.known[piece]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """IDs of each piece as little-endian unsigned 32-bit integers, by replaying the merges over all pieces."""
        whole = [self.ids.get(p) for p in pieces]
        inner = [p for p, i in zip(pieces, whole, strict=True) if i is None]
        ends = np.cumsum([len(p) for p in inner], dtype=np.int64)
        data = np.frombuffer(b"".join(inner), dtype=np.uint8)
        stop = len(data)  # stands before the first and after the last token of each piece
        after, before = np.arange(1, stop + 2), np.arange(-1, stop)
        after[ends - 1], before[ends - np.diff(ends, prepend=0)] = stop, stop
        tokens = [*self.bytes[data].tolist(), -1]
        merged = self.first_ranks[data[:-1], data[1:]] if stop else np.array([], dtype=np.int64)
        merged[ends[:-1] - 1] = -1
        starts = np.flatnonzero(merged >= 0)
        starts = starts[np.argsort(merged[starts], kind="stable")]
        ranks, first = np.unique(merged[starts], return_index=True)
        places = {r: p.tolist() for r, p in zip(ranks.tolist(), np.split(starts, first[1:]), strict=False)}
        self._merge(tokens, after.tolist(), before.tolist(), places)
        flat = np.array(tokens[:-1], dtype=np.int64)
        kept = flat >= 0
        ids = flat[kept].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(kept)[ends - 1]).tolist()] if stop else [0]
        encoded = iter([ids[a:b] for a, b in pairwise(cuts)])
        return [next(encoded) if i is None else i.to_bytes(4, "little") for i in whole]

    def _merge(self, tokens: list[int], after: list[int], before: list[int], places: dict[int, list[int]]) -> None:
        """Merge in place until no mergeable pair is left. `places` leads from each rank to the pairs that it merges."""
        follow = self.follow
        ranks = list(places)  # ascending, so already a heap
        while ranks:
            rank = heapq.heappop(ranks)
            todo = sorted(places.pop(rank))
            for n, at in enumerate(todo):
                left, right = tokens[at], after[at]
                if left < 0 or follow[left].get(tokens[right]) != rank:
                    continue  # a neighbour has been merged meanwhile
                tokens[at], tokens[right] = rank, -2
                after[at] = right = after[right]
                before[right] = at
                lower = False
                new = follow[rank].get(tokens[right])
                if new is not None:
                    if new in places:
                        places[new].append(at)
                    else:
                        places[new] = [at]
                        heapq.heappush(ranks, new)
                    lower = new < rank
                left = before[at]
                if tokens[left] >= 0 and (new := follow[tokens[left]].get(rank)) is not None:
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        heapq.heappush(ranks, new)
                    lower |= new < rank
                if lower and n + 1 < len(todo):  # an earlier merge has become possible; it goes first
                    if rank not in places:
                        places[rank] = []
                        heapq.heappush(ranks, rank)
                    places[rank] += todo[n + 1 :]
                    break


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The bytes of a rank file, read once through Spark so that any storage will do."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def encode(text: Column, ranks: bytes) -> Column:
    """Token IDs of each text as binary, little-endian unsigned 32-bit integers; null text gives an empty value."""

    @F.arrow_udf("binary")
    def run(column: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks)
        return pa.array([ids.tobytes() for part in slices(column) for ids in vocabulary.encode(part)], pa.binary())

    return run(text).alias("ids")


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that binary token IDs, as `encode` returns them, stand for."""

    @F.arrow_udf("binary")
    def run(column: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks)
        return pa.array([vocabulary.decode(np.frombuffer(i or b"", dtype="<u4")) for part in slices(column) for i in part], pa.binary())

    return run(ids).alias("decoded")


def round_trip(text: Column, ranks: bytes) -> Column:
    """Token IDs of each text, as `encode` returns them, and the bytes that they decode to.

    One function does both, because Spark would encode each text twice for `decode(encode(text))`
    beside `encode(text)`.
    """

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def run(column: pa.Array) -> pa.Array:
        vocabulary, encoded, decoded = _vocabulary(ranks), [], []
        for part in slices(column):
            for ids in vocabulary.encode(part):
                encoded.append(ids.tobytes())
                decoded.append(vocabulary.decode(ids))
        return pa.StructArray.from_arrays([pa.array(encoded, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return run(text)
