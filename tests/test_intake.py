"""Lookup loading and resubmission handling on small made-up tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from labqc.sources import lookups


def write_lookups(spark, folder, drop=None):
    for name, cols in lookups.REQUIRED_COLUMNS.items():
        cols = [c for c in cols if (name, c) != drop]
        schema = ", ".join(f"`{c}` string" for c in cols)
        spark.createDataFrame([tuple("x" for _ in cols)], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_lookups_load_per_lab_and_check_columns(spark):
    folder = tempfile.mkdtemp(prefix="lookups-")
    write_lookups(spark, folder)
    ta = lookups.load_lookups(spark, folder, "TA")
    ccal = lookups.load_lookups(spark, folder, "CCAL")
    assert set(ta.tables) == set(lookups.LAB_TABLES["TA"])
    assert set(ccal.tables) == set(lookups.LAB_TABLES["CCAL"])
    with pytest.raises(ValueError):
        lookups.load_lookups(spark, folder, "XYZ")

    broken = tempfile.mkdtemp(prefix="lookups-broken-")
    write_lookups(spark, broken, drop=("method_map", "equis_method"))
    with pytest.raises(lookups.MissingColumns):
        lookups.load_lookups(spark, broken, "TA")
    lookups.load_lookups(spark, broken, "CCAL")
