"""Case tests of the three cross-row QC checks on small hand-made measurement rows.

Each case is one pair of measurements that differ only in analyte name; the expected
message must reach both members of the pair, and the row count must not change.
Values written as numbers are quantified; "BQ" and "ND" are censored with a null value.
"""

from __future__ import annotations

import pytest

from labqc import messages, profiles
from labqc.functions import text
from labqc.operators import qc

ND, BQ, DQ = profiles.NOT_DETECTED, profiles.BELOW_QUANT, profiles.QUANTIFIED
SCHEMA = (
    "source_file string, line_no int, event_id long, uf_id long, event_name string, characteristic_name string, "
    "filtered_fraction string, medium string, result_value double, condition string, lql double, "
    "group_name string, bottle string, lab_batch_id string"
)


def measurement(line_no, event, analyte, value, lql=2.0, group=None, fraction="Total", medium="Water",
                bottle=None, batch="B1"):
    if value in ("ND", "BQ"):
        cond, v = (ND if value == "ND" else BQ), None
    else:
        cond, v = DQ, float(value)
    lql = None if lql is None else float(lql)
    return ("t.csv", line_no, 1, 0, event, analyte, fraction, medium, v, cond, lql, group, bottle, batch)


def frame(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumns(
        {"parent_event": text.parent_event("event_name"), "activity_type": text.activity_type("event_name")}
    )


def flags_by_line(df, col):
    return {r["line_no"]: r[col] for r in df.select("line_no", col).collect()}


def pair_with_rpd(rpd):
    """Two invented values around 400 whose relative percent difference is exactly `rpd`."""
    return 400 + 2 * rpd, 400 - 2 * rpd


# (case, group, sample, replicate, LQL, expected message or None): each limit, and just above and below it
REPLICATE_CASES = [
    (f"{group}, RPD {limit + step}", group, *pair_with_rpd(limit + step), 4, message if step > 0 else None)
    for group, limit, message in [
        ("Other", 15, messages.RPD_OTHER),
        (None, 15, messages.RPD_OTHER),
        ("Metal", 30, messages.RPD_METAL),
        ("Nutrient", 30, messages.RPD_NUTRIENT),
    ]
    for step in (-1, 0, 1)
] + [
    ("one value above twice the LQL", "Metal", 8.25, "BQ", 4, messages.ONE_QUANTIFIED),
    ("one value above twice the LQL, not detected", "Other", "ND", 8.25, 4, messages.ONE_QUANTIFIED),
    ("one value at twice the LQL", "Nutrient", 8, "ND", 4, None),
    ("one value below twice the LQL", "Metal", "BQ", 7.75, 4, None),
    ("one trace", "Metal", "BQ", "ND", 4, messages.ONE_DETECTED),
    ("two traces", "Metal", "BQ", "BQ", 4, None),
    ("nothing detected", "Other", "ND", "ND", 4, None),
]


def test_replicate_cases(spark):
    rows, expected = [], {}
    for i, (analyte, group, s, r, lql, msg) in enumerate(REPLICATE_CASES):
        rows.append(measurement(2 * i, "id01", analyte, s, lql, group))
        rows.append(measurement(2 * i + 1, "id01_FD_W", analyte, r, lql, group))
        expected[2 * i] = expected[2 * i + 1] = msg or ""
    out = qc.flag_replicates(frame(spark, rows))
    assert out.count() == len(rows)
    assert flags_by_line(out, "dup_flag") == expected


def test_replicate_messages_of_two_replicates_are_pooled_once(spark):
    rows = [
        measurement(1, "id09", "Zinc", 100, 1.0, "Metal"),
        measurement(2, "id09_FD_W", "Zinc", 10, 1.0, "Metal"),
        measurement(3, "id09_FD_W", "Zinc", 11, 1.0, "Metal"),
    ]
    out = qc.flag_replicates(frame(spark, rows))
    got = flags_by_line(out, "dup_flag")
    assert out.count() == 3
    assert got == {1: messages.RPD_METAL, 2: messages.RPD_METAL, 3: messages.RPD_METAL}


# (sample, blank, expected message or None); MDL 1, LQL 2
BLANK_CASES = [
    *[(sample, "BQ", messages.BLANK_TRACE) for sample in (17, "BQ", "ND")],
    *[(sample, 6, messages.BLANK_ONLY) for sample in ("BQ", "ND")],
    *[(sample, 6, messages.BLANK_UNDER_5X) for sample in (3, 6, 29.75)],
    *[(sample, 6, messages.BLANK_OVER_5X) for sample in (30, 30.25)],
    *[(sample, "ND", None) for sample in (17, "BQ", "ND")],
]


def test_blank_cases(spark):
    rows, expected = [], {}
    for i, (s, b, msg) in enumerate(BLANK_CASES):
        rows.append(measurement(2 * i, "id03", f"analyte {i}", s))
        rows.append(measurement(2 * i + 1, "id03_FB_W", f"analyte {i}", b))
        expected[2 * i] = expected[2 * i + 1] = msg or ""
    out = qc.flag_blanks(frame(spark, rows))
    assert out.count() == len(rows)
    assert flags_by_line(out, "blank_flag") == expected


def test_blank_does_not_reach_the_replicate_of_its_event(spark):
    rows = [
        measurement(1, "id07", "Lead", 1000),
        measurement(2, "id07_FD_W", "Lead", 1000),
        measurement(3, "id07_FB_W", "Lead", "BQ"),
    ]
    got = flags_by_line(qc.flag_blanks(frame(spark, rows)), "blank_flag")
    assert got == {1: messages.BLANK_TRACE, 2: "", 3: messages.BLANK_TRACE}


PHOSPHATE = "Phosphorus, phosphate (PO4) as P"


def fraction_rows(start, bottle, values):
    """Five nutrient rows of one bottle: phosphate, P dissolved, P total, N dissolved, N total."""
    names = [
        (PHOSPHATE, "Dissolved"),
        ("Phosphorus", "Dissolved"),
        ("Phosphorus", "Total"),
        ("Nitrogen", "Dissolved"),
        ("Nitrogen", "Total"),
    ]
    return [
        measurement(start + i, bottle, name, v, 2.0, "Nutrient", fraction=frac, bottle=bottle)
        for i, ((name, frac), v) in enumerate(zip(names, values))
    ]


def fraction_message(rule_idx, rank):
    rule = profiles.CCAL_FRACTION_RULES[rule_idx - 1]
    part = f"{rule.part_name}, {rule.part_fraction}"
    whole = f"{rule.whole_name}, {rule.whole_fraction}"
    return messages.FRACTION_MESSAGES[rank - 1].format(part=part, whole=whole)


def test_fraction_cases(spark):
    rows = fraction_rows(0, "21ABC0000001", (31, 30, 29, 44, 45))
    rows += fraction_rows(10, "21ABC0000002", (90, 61, 33, 58, 21))
    rows += fraction_rows(20, "21ABC0000003", (37, "BQ", "ND", "BQ", "ND"))
    rows += [
        measurement(30, "x", "Invented A", "BQ", fraction="Dissolved", bottle="21ABC0000004"),
        measurement(31, "x", "Invented A", 4, fraction="Total", bottle="21ABC0000004"),
    ]
    out = qc.flag_fractions(frame(spark, rows), profiles.CCAL)
    got = flags_by_line(out, "fraction_flag")
    m = fraction_message
    expected = {i: "" for i in range(5)}
    expected.update(
        {
            10: m(1, 1) + m(2, 1),
            11: m(1, 1) + m(3, 1),
            12: m(2, 1) + m(3, 1),
            13: m(4, 1),
            14: m(4, 1),
            20: m(1, 2) + m(2, 2),
            21: m(1, 2) + m(3, 3),
            22: m(2, 2) + m(3, 3),
            23: m(4, 3),
            24: m(4, 3),
            30: "",
            31: "",
        }
    )
    assert out.count() == len(rows)
    assert got == expected


def test_fraction_check_reports_unpaired_sides(spark):
    rows = [measurement(1, "x", "Arsenic", 5, fraction="Dissolved", bottle="21ABC0000009")]
    rows.append(measurement(2, "x", "Lead", 5, fraction="Total", bottle="21ABC0000009"))
    out = qc.unpaired_fractions(frame(spark, rows), profiles.TA)
    got = sorted((r["characteristic_name"], r["missing_side"]) for r in out.collect())
    assert got == [("Arsenic", "Total"), ("Lead", "Dissolved")]


def test_fraction_repeats_pair_in_lab_batch_order(spark):
    rows = [
        measurement(1, "x", "Zinc", 50, fraction="Dissolved", bottle="21ABC0000010", batch="B2"),
        measurement(2, "x", "Zinc", 1, fraction="Dissolved", bottle="21ABC0000010", batch="B1"),
        measurement(3, "x", "Zinc", 10, fraction="Total", bottle="21ABC0000010", batch="B1"),
        measurement(4, "x", "Zinc", 10, fraction="Total", bottle="21ABC0000010", batch="B2"),
    ]
    got = flags_by_line(qc.flag_fractions(frame(spark, rows), profiles.TA), "fraction_flag")
    rule = profiles.TA_FRACTION_RULES[-1]
    msg = messages.PART_EXCEEDS.format(part=f"{rule.part_name}, Dissolved", whole=f"{rule.whole_name}, Total")
    assert got == {1: msg, 2: "", 3: "", 4: msg}


@pytest.mark.parametrize(
    "a,b,want",
    [(*pair_with_rpd(20.0), 20.0), (3.0, 1.0, 100.0), (1.0, -1.0, float("inf")), (0.0, 0.0, None), (None, 1.0, None)],
)
def test_relative_percent_difference(spark, a, b, want):
    from labqc.functions import numbers

    df = spark.createDataFrame([(a, b)], "a double, b double")
    got = df.select(numbers.relative_percent_difference("a", "b").alias("r")).first()["r"]
    assert got == want


def test_checks_ignore_row_order_and_partitioning(spark):
    rows = []
    for i, (analyte, group, s, r, lql, _) in enumerate(REPLICATE_CASES):
        rows.append(measurement(2 * i, "id01", analyte, s, lql, group))
        rows.append(measurement(2 * i + 1, "id01_FD_W", analyte, r, lql, group))
    for i, (s, b, _) in enumerate(BLANK_CASES):
        rows.append(measurement(100 + 2 * i, "id03", f"analyte {i}", s))
        rows.append(measurement(101 + 2 * i, "id03_FB_W", f"analyte {i}", b))
    rows += fraction_rows(200, "21ABC0000002", (90, 61, 33, 58, 21))
    rows += fraction_rows(210, "21ABC0000003", (37, "BQ", "ND", "BQ", "ND"))

    def run(df):
        out = qc.flag_fractions(qc.flag_blanks(qc.flag_replicates(df, profiles.CCAL)), profiles.CCAL)
        return sorted(tuple(r) for r in out.select("line_no", "dup_flag", "blank_flag", "fraction_flag").collect())

    first = run(frame(spark, rows))
    shuffled = frame(spark, list(reversed(rows))).repartition(7)
    assert run(shuffled) == first
    assert len(first) == len(rows)


def test_both_sides_of_the_replicate_and_blank_pairs_share_one_shuffle_of_the_measurements(spark):
    numbers = {"line_no": "int", "event_id": "long", "uf_id": "long", "result_value": "double", "lql": "double"}
    meas = spark.createDataFrame([], ", ".join(f"{c} {numbers.get(c, 'string')}" for c in qc.CHECKED_COLUMNS))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for pairs in (qc.replicate_pairs(meas), qc.blank_pairs(meas)):
            plan = pairs._jdf.queryExecution().executedPlan().toString()
            assert "ReusedExchange" in plan
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_the_fraction_check_deals_its_rows_twice(spark):
    numbers = {"line_no": "int", "event_id": "long", "uf_id": "long", "result_value": "double", "lql": "double"}
    meas = spark.createDataFrame([], ", ".join(f"{c} {numbers.get(c, 'string')}" for c in qc.CHECKED_COLUMNS))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # By bottle and rule for the pairs, then by measurement for the messages.
        plan = qc.fraction_labels(meas)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
