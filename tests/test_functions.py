"""Column functions: identifiers, dates, number text and cell cleanup, with odd inputs."""

from __future__ import annotations

import datetime as dt

import pytest
import numpy as np
from pyspark.sql import functions as F

from labqc.functions import dates, numbers, text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "value,want",
    [
        ("18QQQ0001234 A1.BCD", "18QQQ0001234"),
        ("18QQQ0001 234A1.B_C", None),
        ("x 21ABC1234567 and 22DEF7654321", "21ABC1234567"),
        (None, None),
        ("", None),
    ],
)
def test_bottle_number(spark, value, want):
    assert one(spark, text.bottle_number("v"), value) == want


@pytest.mark.parametrize(
    "value,site,day",
    [
        ("GRNL_010, 10/2/2023 15:45 FD", "GRNL_010", "20231002"),
        ("HWLK_003,  6/1/2021", "HWLK_003", "20210601"),
        ("FRST_001, 6/1/21", "FRST_001", None),
        ("FRST_001, 6/1/21 FD", "FRST_001", "20210601"),
        ("ALPN_002, 6/1/69 FB", "ALPN_002", "19690601"),
        ("A, B, 6/1/2021 9:00", "A, B", None),
        ("A, 6/1/2021 9:00 x, y", "A, 6/1/2021 9:00 x", "20210601"),
        ("S 6/1/2021", None, None),
        ("S, 13/40/2021 9:00", "S", None),
        (None, None, None),
    ],
)
def test_remark_parts(spark, value, site, day):
    assert one(spark, text.remark_site("v"), value) == site
    got_day = one(spark, dates.day_text(dates.parse_mdy_date(text.remark_date_text("v"))), value)
    assert got_day == day


@pytest.mark.parametrize(
    "value,site,parent,kind",
    [
        ("GLAC_022_2019_3", "GLAC_022", "GLAC_022_2019_3", "Sample-Routine"),
        ("glac_022_2019_3_FD_W", "glac_022", "glac_022_2019_3", "Quality Control Sample-Field Replicate"),
        ("GLAC_022_2019_3_FB_W", "GLAC_022", "GLAC_022_2019_3", "Quality Control Sample-Field Blank"),
        (None, None, None, "Sample-Routine"),
    ],
)
def test_event_name_parts(spark, value, site, parent, kind):
    assert one(spark, text.event_site("v"), value) == site
    assert one(spark, text.parent_event("v"), value) == parent
    assert one(spark, text.activity_type("v"), value) == kind


def test_activity_id_parts(spark):
    df = spark.createDataFrame([("MTNW_GLAC_022_20190704_T_Water_0",), ("bad",), (None,)], "v string")
    got = df.select(
        text.park_code("v").alias("p"), text.location_of_activity("v").alias("l")
    ).withColumn("s", text.site_of_location("l")).collect()
    assert [tuple(r) for r in got] == [("GLAC", "MTNW_GLAC_022", "GLAC_022"), (None, None, None), (None, None, None)]


def test_ids_print_missing_parts_as_na(spark):
    df = spark.createDataFrame([("GLAC_022", None)], "a string, b string")
    assert df.select(text.join_id(F.lit("MTNW"), "a", "b").alias("x")).first()["x"] == "MTNW_GLAC_022_NA"


@pytest.mark.parametrize(
    "value,want",
    [
        ("6/1/2021 9:05", dt.datetime(2021, 6, 1, 9, 5)),
        ("06/01/2021 13:45", dt.datetime(2021, 6, 1, 13, 45)),
        ("6/1/99 9:05", dt.datetime(1999, 6, 1, 9, 5)),
        ("6/1/21 9:05", dt.datetime(2021, 6, 1, 9, 5)),
        ("2021-06-01 09:05", dt.datetime(2021, 6, 1, 9, 5)),
        (" 6/1/2021 9:05 ", dt.datetime(2021, 6, 1, 9, 5)),
        ("2/30/2021 9:05", None),
        ("6/1/2021 25:00", None),
        ("junk", None),
        (None, None),
    ],
)
def test_lab_datetime(spark, value, want):
    assert one(spark, dates.parse_lab_datetime("v"), value) == want


def test_clean_cell_text(spark):
    raw = "a\r\nb_x000D_\nc "
    assert one(spark, text.clean_cell_text("v"), raw) == "a b c "
    assert one(spark, text.clean_cell_text("v"), None) is None


@pytest.mark.parametrize(
    "value,want",
    [(100.0, "100.0"), (0.0005, "0.0005"), (0.1 + 0.2, "0.30000000000000004"), (1e-07, "1e-07"),
     (-2.5, "-2.5"), (1.5e16, "1.5e+16"), (0.0, "0.0"), (None, None)],
)
def test_number_text_examples(spark, value, want):
    assert one(spark, numbers.number_text("v"), value, "v double") == want


def test_number_text_is_the_shortest_round_trip(spark):
    rng = np.random.default_rng(7)
    bits = rng.integers(0, 2**63 - 1, size=1000, dtype=np.int64)
    values = [float(v) for v in bits.view(np.float64) if np.isfinite(v)]
    values += [float(v) for v in rng.uniform(0, 100, 1000) * 1.1]
    values += [round(float(v), 4) for v in rng.uniform(0, 10, 1000)]
    values += [5e-324, -2.2250738585072014e-308, 5.90721462790227e16, 2.82879384806159e17]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["t"] for r in df.select(numbers.number_text("v").alias("t")).collect()]
    want = [repr(v) if v != 0 else "0.0" for v in values]
    bad = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
    assert not bad, bad[:5]


@pytest.mark.parametrize("value,want", [(" 12.5 ", 12.5), ("1e-3", 0.001), ("ND", None), ("NaN", None), (None, None)])
def test_to_double(spark, value, want):
    assert one(spark, numbers.to_double("v"), value) == want


def test_weighted_percentiles_count_each_value_by_its_weight(spark):
    rows = [("a", 1.0, 5), ("a", 2.0, 3), ("a", 2.0, 1), ("a", 9.0, 1), ("b", 4.0, 1), (None, 3.0, 2), (None, 1.0, 1)]
    got = numbers.weighted_percentiles(spark.createDataFrame(rows, "g string, v double, w long"), "g", "v", "w", p50=50, p90=90)
    assert {tuple(r) for r in got.collect()} == {("a", 10, 1.0, 2.0), ("b", 1, 4.0, 4.0), (None, 3, 3.0, 3.0)}


def test_white_space_is_trimmed_at_the_ends_only(spark):
    # Made-up values; the last one ends with a line separator, which doesn't count as white space here.
    values = [" \t\n\x0b\f\ra b\r\f\x0b\n\t ", "a", " ", "", None, "a\u00a0", "a \u2028"]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, value string").orderBy("i")
    assert [r[0] for r in rows.select(text.ws_trim("value")).collect()] == ["a b", "a", "", "", None, "a\u00a0", "a \u2028"]
