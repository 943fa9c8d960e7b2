"""Token counts that follow edits without encoding the whole text again.

A text is cut at places where the split pattern always ends a pre-token: before a single space
between two other characters. Runs of whole pre-tokens between such cuts are the leaves of a
segment tree that sums characters and tokens. An edit re-encodes only the leaves it touches,
with the characters beside them that decide where pre-tokens end, and updates the sums above.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from labqc.llm.byte_bpe import ids_by_token
from labqc.llm.texts import slices

# Characters after which a leaf ends at the next safe cut.
LEAF_CHARS = 1024
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\S) (?=\S)")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]{1,255}\.[A-Za-z]{2,24}")
STATE = "struct<chars:array<int>,tokens:array<int>,n_tokens:long>"
EDITS = "array<struct<start:int,end:int,replacement:string>>"
RECOUNT = "struct<text:string,chars:array<int>,tokens:array<int>,n_tokens:long,chars_encoded:long>"


class TokenTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.leaves = len(chars)
        self.width = 1 << max(0, self.leaves - 1).bit_length()
        self.chars = [0] * self.width + chars + [0] * (self.width - self.leaves)
        self.tokens = [0] * self.width + tokens + [0] * (self.width - self.leaves)
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and where it starts; the last leaf with text for the end."""
        position = min(position, self.chars[1] - 1)
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.width
        self.chars[node], self.tokens[node] = chars, tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def edit(self, text: str, start: int, end: int, replacement: str, count) -> tuple[str, int]:
        """Replace text[start:end]; returns the new text and the number of characters encoded again."""
        changed = text[:start] + replacement + text[end:]
        if not text:
            self.put(0, len(changed), count(changed))
            return changed, len(changed)
        # A cut holds if the characters on both sides of its space are untouched.
        first, begin = self.leaf_at(max(0, start - 2))
        last, last_begin = self.leaf_at(end + 1)
        stop = last_begin + self.chars[last + self.width] + len(changed) - len(text)
        region = changed[begin:stop]
        self.put(first, len(region), count(region))
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        return changed, len(region)


def leaves_of(text: str) -> list[str]:
    """The text in runs of whole pre-tokens of about LEAF_CHARS characters."""
    out, start = [], 0
    while (cut := _CUT.search(text, start + LEAF_CHARS)) is not None:
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


@lru_cache(maxsize=2)
def _counter(ranks: bytes):
    encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ids_by_token(ranks), special_tokens={}).encode_ordinary
    return lambda text: len(encode(text))


def build_trees(text: Column, ranks: bytes) -> Column:
    """The state of each text: characters and tokens of its leaves, and the token count. Null counts as empty."""

    @F.arrow_udf(STATE)
    def run(column: pa.Array) -> pa.Array:
        count, rows = _counter(ranks), []
        for part in slices(column):
            for value in part:
                leaves = leaves_of(value or "")
                tokens = [count(leaf) for leaf in leaves]
                rows.append({"chars": [len(leaf) for leaf in leaves], "tokens": tokens, "n_tokens": sum(tokens)})
        return pa.array(rows, _STATE_TYPE)

    return run(text)


def apply_edits(text: Column, state: Column, edits: Column, ranks: bytes) -> Column:
    """The edited text, its new state, and how many characters were encoded again.

    `edits` replace character ranges [start, end) of the original text. They must not overlap;
    their order does not matter. Null edits mean none.
    """

    @F.arrow_udf(RECOUNT)
    def run(texts: pa.Array, states: pa.Array, changes: pa.Array) -> pa.Array:
        count, rows = _counter(ranks), []
        for part, part_states, part_changes in zip(slices(texts), slices(states), slices(changes), strict=True):
            for value, old, wanted in zip(part, part_states, part_changes, strict=True):
                value, encoded, tree = value or "", 0, None
                if wanted:
                    tree = TokenTree(old["chars"], old["tokens"])
                    for change in sorted(wanted, key=lambda x: (x["start"], x["end"]), reverse=True):
                        value, n = tree.edit(value, change["start"], change["end"], change["replacement"] or "", count)
                        encoded += n
                    used = slice(tree.width, tree.width + tree.leaves)
                    old = {"chars": tree.chars[used], "tokens": tree.tokens[used], "n_tokens": tree.tokens[1]}
                rows.append({"text": value, **old, "chars_encoded": encoded})
        return pa.array(rows, _RECOUNT_TYPE)

    return run(text, state, edits)


def email_masks(text: Column, mask: str = "<email>") -> Column:
    """Edits that replace each e-mail address by a mask; null text has none."""

    @F.arrow_udf(EDITS)
    def run(column: pa.Array) -> pa.Array:
        rows = [
            [{"start": m.start(), "end": m.end(), "replacement": mask} for m in _EMAIL.finditer(value)] if value and "@" in value else []
            for part in slices(column)
            for value in part
        ]
        return pa.array(rows, _EDITS_TYPE)

    return run(text)


_LEAVES = [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32())), ("n_tokens", pa.int64())]
_STATE_TYPE = pa.struct(_LEAVES)
_RECOUNT_TYPE = pa.struct([("text", pa.string()), *_LEAVES, ("chars_encoded", pa.int64())])
_EDITS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("replacement", pa.string())]))
