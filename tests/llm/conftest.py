"""Session and made-up texts for the tests of this folder."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


# Made up for the tests: odd texts that every operator has to take.
ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "two words",
    "!!! ??? 123 ½",
    "Ünïcödé 漢字 emoji 😀 naïve",
    "same same same same same same same same same same same same",
    "a b c \x1c x\x85y",
    "x" * 30_000,
    "word " * 20_000,
    "  leading and trailing   spaces \n\n\n don't won't  it's I'll\r\n end ",
]


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    """Random texts, some of which are copies or near copies of earlier ones."""
    rng, out = random.Random(seed), []
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 9))) for _ in range(400)]
    for _ in range(n):
        if out and rng.random() < 0.3:
            words = rng.choice(out).split()
            if words and rng.random() < 0.7:
                words[rng.randrange(len(words))] = "changed"
        else:
            words = rng.choices(vocabulary, k=rng.randint(1, 200))
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="session")
def texts():
    return ODD_TEXTS + made_up_texts(150)


@pytest.fixture(scope="session")
def docs(spark, texts):
    """(doc_id, text) with further columns whose names operators use themselves."""
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n long, component_id string")
