"""Reading a folder of workbook files (.xlsx) into the cell table.

Each workbook is a zip archive of XML parts. The files are listed and loaded by Spark's
binary-file source and parsed on the executors, one file at a time inside an
Arrow-batched `mapInPandas`, so a folder of any number of workbooks is read in parallel
and no file passes through the driver. Only plain cell values are read (shared strings,
inline strings, numbers, booleans and date-formatted numbers); styles, formulas and
charts are ignored.

The result has one row per cell present in a sheet:
(source_file, sheet, sheet_idx, row_idx, col_idx, cell_text), all indexes 1-based.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

CELL_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("sheet", StringType()),
        StructField("sheet_idx", IntegerType()),
        StructField("row_idx", IntegerType()),
        StructField("col_idx", IntegerType()),
        StructField("cell_text", StringType()),
    ]
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
# Built-in number formats 14-22 and 45-47 are dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = _dt.datetime(1899, 12, 30)


def column_number(letters: str) -> int:
    """1-based column number of a column name: A is 1, Z is 26, AA is 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(elem) -> str:
    """All text of a string item, joining rich-text runs."""
    return "".join(t.text or "" for t in elem.iter(f"{_MAIN}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.findall(f"{_MAIN}si")]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = set()
    fmts = root.find(f"{_MAIN}numFmts")
    if fmts is not None:
        for f in fmts.findall(f"{_MAIN}numFmt"):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "").lower())
            if re.search(r"[dmyhs]", code):
                custom.add(int(f.get("numFmtId")))
    out = set()
    xfs = root.find(f"{_MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(f"{_MAIN}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or fid in custom:
                out.add(i)
    return out


def _date_text(serial: str) -> str:
    """An Excel date serial as M/D/YYYY, with H:MM when it has a time of day."""
    ts = _EXCEL_EPOCH + _dt.timedelta(days=float(serial))
    ts = ts.replace(microsecond=0)
    day = f"{ts.month}/{ts.day}/{ts.year}"
    if ts.hour or ts.minute:
        return f"{day} {ts.hour}:{ts.minute:02d}"
    return day


def _sheets(z: zipfile.ZipFile) -> list[tuple[int, str, str]]:
    """(1-based position, name, part path) of every worksheet, in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall(f"{_PKG_REL}Relationship")}
    out = []
    for i, s in enumerate(wb.find(f"{_MAIN}sheets").findall(f"{_MAIN}sheet"), start=1):
        t = target[s.get(f"{_REL}id")]
        path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((i, s.get("name"), path))
    return out


def _wanted(idx: int, name: str, sheets) -> bool:
    if not sheets:
        return True
    return any((isinstance(s, int) and s == idx) or (isinstance(s, str) and s == name) for s in sheets)


def workbook_cells(name: str, content: bytes, sheets=(), null_texts=()) -> Iterator[tuple]:
    """Cells of one workbook file as (source_file, sheet, sheet_idx, row_idx, col_idx, text).

    `sheets` picks sheets by name or 1-based position (all when empty). A cell without a
    value, or whose text is in `null_texts`, has a null text.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        date_styles = _date_styles(z)
        for idx, sheet, path in _sheets(z):
            if not _wanted(idx, sheet, sheets):
                continue
            root = ET.fromstring(z.read(path))
            data = root.find(f"{_MAIN}sheetData")
            if data is None:
                continue
            for row in data.findall(f"{_MAIN}row"):
                for c in row.findall(f"{_MAIN}c"):
                    m = _CELL_REF.fullmatch(c.get("r", ""))
                    if not m:
                        continue
                    kind = c.get("t")
                    v = c.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        is_ = c.find(f"{_MAIN}is")
                        value = _text_of(is_) if is_ is not None else None
                    elif v is None or v.text is None:
                        value = None
                    elif kind == "s":
                        value = strings[int(v.text)]
                    elif kind == "b":
                        value = "TRUE" if v.text == "1" else "FALSE"
                    elif kind in ("str", "e"):
                        value = v.text
                    elif int(c.get("s", "0")) in date_styles:
                        value = _date_text(v.text)
                    else:
                        value = v.text
                    if value is not None and value in null_texts:
                        value = None
                    yield (name, sheet, idx, int(m.group(2)), column_number(m.group(1)), value)


def _file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def scan_workbooks(spark: SparkSession, folder: str, sheets=(), null_texts=(), glob: str = "*.xlsx") -> DataFrame:
    """All cells of the workbooks in a folder (and its subfolders) as one cell table.

    `sheets` selects sheets by name or 1-based index; `null_texts` lists texts read as
    null (the legacy layout writes ND for a missing value). Files are parsed on the
    executors; each Arrow batch carries few files so memory stays bounded by file size.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    sheets, null_texts = tuple(sheets), frozenset(null_texts)
    names = list(CELL_SCHEMA.fieldNames())

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = list(workbook_cells(_file_name(path), bytes(content), sheets, null_texts))
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return files.mapInPandas(parse, CELL_SCHEMA)


def cell_table(cells: DataFrame) -> DataFrame:
    """The scanned cells in the layout of a stored cell table (without the sheet position)."""
    return cells.select("source_file", "sheet", "row_idx", "col_idx", "cell_text").withColumn(
        "row_idx", F.col("row_idx").cast("int")
    )
