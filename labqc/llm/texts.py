"""Texts of Arrow columns, handed out a few at a time, and rules that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rows that are turned into Python strings at once.
SLICE_ROWS = 256


def slices(column: pa.Array) -> Iterator[list]:
    """The values of an Arrow column as lists of at most SLICE_ROWS."""
    for start in range(0, len(column), SLICE_ROWS):
        yield column.slice(start, SLICE_ROWS).to_pylist()


def ascii_words(text: str | None, lower: bool = True) -> list[bytes]:
    """Words between ASCII white space as UTF-8; `lower` turns A-Z into lower case. Null has none."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is held out: crc32 of its ID as text, modulo `folds`. A null ID is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
