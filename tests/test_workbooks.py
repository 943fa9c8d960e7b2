"""Workbook reading and header reconciliation.

The workbook below is built by hand for the test (made-up lab content): shared strings,
an inline string, a number, a date-formatted number, an empty cell and two sheets.
"""

from __future__ import annotations

import difflib
import io
import os
import tempfile
import zipfile

import pytest

from labqc import profiles
from labqc.operators import drift
from labqc.sources import workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def made_up_workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            '<sheet name="Report Info" sheetId="1" r:id="rId1"/><sheet name="Data" sheetId="2" r:id="rId2"/>'
            "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            "</Relationships>",
        )
        z.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN}"><si><t>Comments</t></si><si><r><t>Sample </t></r><r><t>Number</t></r></si>'
            "<si><t>ND</t></si></sst>",
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
        z.writestr(
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="{MAIN}"><sheetData><row r="3"><c r="A3" t="s"><v>0</v></c>'
            '<c r="B3" t="inlineStr"><is><t>resampled, see notes</t></is></c></row></sheetData></worksheet>',
        )
        z.writestr(
            "xl/worksheets/sheet2.xml",
            f'<worksheet xmlns="{MAIN}"><sheetData>'
            '<row r="4"><c r="C4" t="s"><v>1</v></c><c r="AA4" t="inlineStr"><is><t>TP</t></is></c></row>'
            '<row r="5"><c r="C5"><v>0.0125</v></c><c r="AA5" t="s"><v>2</v></c><c r="AB5" s="1"><v>45200</v></c>'
            '<c r="AC5"/></row></sheetData></worksheet>',
        )
    return buf.getvalue()


def test_cells_of_one_workbook():
    got = list(workbooks.workbook_cells("w.xlsx", made_up_workbook()))
    assert got == [
        ("w.xlsx", "Report Info", 1, 3, 1, "Comments"),
        ("w.xlsx", "Report Info", 1, 3, 2, "resampled, see notes"),
        ("w.xlsx", "Data", 2, 4, 3, "Sample Number"),
        ("w.xlsx", "Data", 2, 4, 27, "TP"),
        ("w.xlsx", "Data", 2, 5, 3, "0.0125"),
        ("w.xlsx", "Data", 2, 5, 27, "ND"),
        ("w.xlsx", "Data", 2, 5, 28, "10/1/2023"),
        ("w.xlsx", "Data", 2, 5, 29, None),
    ]


def test_sheet_selection_and_null_texts():
    by_index = list(workbooks.workbook_cells("w.xlsx", made_up_workbook(), sheets=(2,), null_texts=("ND",)))
    by_name = list(workbooks.workbook_cells("w.xlsx", made_up_workbook(), sheets=("Data",), null_texts=("ND",)))
    assert by_index == by_name
    assert {r[1] for r in by_index} == {"Data"}
    assert ("w.xlsx", "Data", 2, 5, 27, None) in by_index


def test_scan_a_folder_of_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    for i in range(3):
        with open(os.path.join(folder, f"CCAL_01012{i}_{i}.xlsx"), "wb") as fh:
            fh.write(made_up_workbook())
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    cells = workbooks.cell_table(workbooks.scan_workbooks(spark, folder, sheets=("Data",)))
    assert cells.count() == 18
    assert sorted(r["source_file"] for r in cells.select("source_file").distinct().collect()) == [
        "CCAL_010120_0.xlsx", "CCAL_010121_1.xlsx", "CCAL_010122_2.xlsx"]


@pytest.mark.parametrize("header", ["Tot N", "Lab No.", "Nitrate-N", "TDP ", "SRP", "Proj Code", "Sample Temp", "NO3-N"])
def test_best_candidate_is_the_brute_force_best(header):
    cands = ["Lab Number", "Project Code", "Sample Number", "Remark", "NO3-N", "PO4-P", "NH3-N", "TN", "TDN", "TP"]
    got, score = drift.best_candidate(header, cands)
    scores = [difflib.SequenceMatcher(None, header, c).ratio() for c in cands]
    best = max(scores)
    assert score == best
    assert got == cands[scores.index(best)]


def test_header_matching_tiers(spark):
    rows = [("f.xlsx", "Data", 4, i + 1, h) for i, h in enumerate(
        ["Lab #", "Sample Numbr", "TP", "Date", "TP Duplicate", "Date", "Sample Temp", "SiO2 "])]
    cells = spark.createDataFrame(rows, "source_file string, sheet string, row_idx int, col_idx int, cell_text string")
    hm = spark.createDataFrame(
        [("CCAL", "Lab #", "Lab Number", 0), ("CCAL", "Sample Number", "Sample Number", 1), ("CCAL", "TP", "TP", 2)],
        "lab string, native_field string, canonical_field string, row_pos long",
    )
    out = drift.match_headers(cells, hm, profiles.CCAL, parameter_codes=["TP", "SiO2"])
    got = {r["col_idx"]: (r["canonical"], r["tier"]) for r in out.collect()}
    assert got == {
        1: ("Lab Number", "exact"),
        2: ("Sample Number", "high"),
        3: ("TP", "exact"),
        7: (None, "none"),
        8: ("SiO2", "high"),
    }


MATCHED_SCHEMA = "source_file string, col_idx int, header string, canonical string, score double, tier string"


def test_drift_report_statuses(spark):
    matched = spark.createDataFrame(
        [
            ("a.xlsx", 1, "Lab Number", "Lab Number", 1.0, "exact"),
            ("a.xlsx", 2, "Sample Numbr", "Sample Number", 0.96, "high"),
            ("a.xlsx", 3, "TP", "TP", 1.0, "exact"),
            ("b.xlsx", 1, "Lab Number", "Lab Number", 1.0, "exact"),
            ("b.xlsx", 2, "Sample Temp", None, 0.5, "none"),
        ],
        MATCHED_SCHEMA,
    )
    report = drift.schema_drift_report(matched, ["Lab Number", "Sample Number", "TP"])
    got = sorted((r["source_file"], r["field"], r["status"], r["essential"]) for r in report.collect())
    assert got == [
        ("a.xlsx", "Lab Number", "exact", False),
        ("a.xlsx", "Sample Number", "fuzzy", False),
        ("a.xlsx", "TP", "exact", False),
        ("b.xlsx", "Lab Number", "exact", False),
        ("b.xlsx", "Sample Number", "missing", True),
        ("b.xlsx", "Sample Temp", "new", False),
        ("b.xlsx", "TP", "missing", False),
    ]


def test_conform_files_adds_missing_and_drops_unknown_and_empty_columns(spark):
    schema = "source_file string, sheet string, row_idx int, col_idx int, cell_text string"
    cells = spark.createDataFrame(
        [
            ("a.xlsx", "Data", 5, 1, "W1"), ("a.xlsx", "Data", 5, 2, "0.5"), ("a.xlsx", "Data", 5, 3, "6/1/2021"),
            ("a.xlsx", "Data", 5, 4, "x"),
            ("b.xlsx", "Data", 5, 1, "W2"), ("b.xlsx", "Data", 5, 2, None),
        ],
        schema,
    )
    kept = spark.createDataFrame(
        [("a.xlsx", "Lab Number", 1), ("a.xlsx", "TP", 2), ("b.xlsx", "Lab Number", 1), ("b.xlsx", "TN", 2)],
        "source_file string, canonical string, col_idx int",
    )
    expected = ["Lab Number", "TP", "TN", "DOC"]
    out = drift.conform_files(cells, kept, expected, ["TP", "TN", "DOC"])
    assert out.columns == ["source_file", "row_idx", "Lab Number", "TP", "TP Date"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("a.xlsx", 5, "W1", "0.5", "6/1/2021"), ("b.xlsx", 5, "W2", None, None)]
    strict = drift.conform_files(cells, kept, expected, ["TP", "TN", "DOC"], drop_null_columns="any")
    assert strict.columns == ["source_file", "row_idx", "Lab Number"]


def test_limits_join_on_code_and_inclusive_dates(spark):
    import datetime as dt

    from labqc.operators import sheets

    d = dt.date
    melted = spark.createDataFrame(
        [(1, "TP", d(2021, 6, 30)), (2, "TP", d(2021, 7, 10)), (3, "DOC", d(2020, 3, 15)), (4, "SiO2", d(2022, 1, 1)),
         (5, "TP", None)],
        "row_idx int, parameter string, analysis_date date",
    )
    limits = spark.createDataFrame(
        [
            ("TP a", "TP", "Phosphorus", "Total", "Nutrient", "Water", "mg/L", 0.002, 0.006, d(2015, 1, 1), d(2021, 6, 30)),
            ("TP b", "TP", "Phosphorus", "Total", "Nutrient", "Water", "mg/L", 0.0016, 0.0048, d(2021, 7, 1), d(2099, 12, 31)),
            ("TP c", "TP", "Phosphorus", "Total", "Nutrient", "Water", "mg/L", 0.0016, 0.0048, d(2021, 6, 15), d(2021, 7, 15)),
            ("DOC a", "DOC", "Organic carbon", "Dissolved", "Nutrient", "Water", "mg/L", 0.05, 0.15, d(2015, 1, 1), d(2020, 2, 29)),
            ("SiO2", "SiO2", "Silica", "Dissolved", None, "Water", "mg/L", 0.05, 0.15, d(2015, 1, 1), None),
        ],
        "analysis string, analyte_code string, characteristic_name string, filtered_fraction string, group_name string, "
        "medium string, unit string, mdl double, lql double, start_date date, end_date date",
    )
    out = sheets.attach_limits(melted, limits)
    got = sorted((r["row_idx"], r["analysis"]) for r in out.collect())
    assert got == [(1, "TP a"), (1, "TP c"), (2, "TP b"), (2, "TP c"), (3, None), (4, "SiO2"), (5, None)]


def test_promoted_headers_name_date_columns(spark):
    from labqc.operators import sheets

    rows = [("f.xlsx", "Data", 4, i + 1, h) for i, h in enumerate([" TP ", "Date", "Date", None, "Date", "TN"])]
    rows.append(("f.xlsx", "Data", 5, 1, "0.1"))
    cells = spark.createDataFrame(rows, "source_file string, sheet string, row_idx int, col_idx int, cell_text string")
    got = [(r["col_idx"], r["header"]) for r in sheets.promote_header(cells).orderBy("col_idx").collect()]
    assert got == [(1, "TP"), (2, "TP Date"), (3, "TP Date Date"), (4, None), (5, None), (6, "TN")]
