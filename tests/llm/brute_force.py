"""Plain, slow versions of the operators, which the tests compare with."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def components(nodes, links) -> dict:
    """The smallest node that each node reaches."""
    near = {n: {n} for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo.extend(near[node])
    return out


def simhash(text: str | None, n: int = 3) -> int:
    words = WORD.findall(lower_ascii(text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_prints(prints: dict[int, int], bits: int = 3) -> dict[int, int]:
    items = list(prints.items())
    links = [(a, b) for i, (a, x) in enumerate(items) for b, y in items[:i] if (x ^ y).bit_count() <= bits]
    return components(prints, links)


def cosine_links(vectors: dict[int, tuple], least: float = 0.98) -> list[tuple[int, int]]:
    """Pairs of equal label with a cosine of at least `least`; values are (label, vector)."""
    links, items = [], list(vectors.items())
    for i, (a, (label, x)) in enumerate(items):
        for b, (other, y) in items[:i]:
            if label is None or label != other or len(x) != len(y):
                continue
            x64, y64 = np.array(x, dtype=np.float64), np.array(y, dtype=np.float64)
            if x64 @ y64 / np.sqrt((x64 @ x64) * (y64 @ y64)) >= least:
                links.append((a, b))
    return links


def text_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }
