"""Operators on workbook cells: one row per (file, sheet, row, column, text).

Workbooks of the nutrient lab have banner rows, a header row (row 4) and one sample per
row below it, with each parameter's value followed by a bare "Date" column. Working on
the cell table keeps every file in one DataFrame, whatever its column layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labqc import profiles
from labqc.functions import dates, numbers, text

DATA_SHEET = "Data"
INFO_SHEET = "Report Info"
HEADER_ROW = 4
FIRST_DATA_ROW = 5
REMARK_HEADERS = ("remark", "remarks", "site/date")


def clean_cells(cells: DataFrame) -> DataFrame:
    """Every cell with line breaks and carriage-return escapes removed (no trimming)."""
    return cells.withColumn("cell_text", text.clean_cell_text("cell_text"))


def promote_header(cells: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Header text of each data-sheet column; a bare Date is named after the column before it.

    The previous column's final header is used, so each further Date in a row adds one more
    " Date" to the last other header. One window per file over its header cells, which number in the tens.
    """
    hdr = cells.filter((F.col("sheet") == DATA_SHEET) & (F.col("row_idx") == header_row)).select(
        "source_file", "col_idx", text.ws_trim("cell_text").alias("raw")
    )
    w = Window.partitionBy("source_file").orderBy("col_idx")
    place = F.row_number().over(w)
    other = F.when(~F.col("raw").eqNullSafe("Date"), F.struct("raw", "place"))
    named = hdr.withColumn("place", place).withColumn("other", F.last(other, ignorenulls=True).over(w))
    dates = F.repeat(F.lit(" Date"), F.col("place") - F.col("other.place"))
    return named.select("source_file", "col_idx", F.concat(F.col("other.raw"), dates).alias("header"))


def data_cells(cells: DataFrame, first_row: int = FIRST_DATA_ROW) -> DataFrame:
    return cells.filter((F.col("sheet") == DATA_SHEET) & (F.col("row_idx") >= first_row))


def lab_duplicate_columns(cells: DataFrame, marker: str = "Duplicate", header_row: int = HEADER_ROW) -> DataFrame:
    """Non-empty data cells whose own header-row text names the lab's repeat measurement."""
    hdr = cells.filter(
        (F.col("sheet") == DATA_SHEET) & (F.col("row_idx") == header_row) & F.col("cell_text").contains(marker)
    ).select("source_file", "col_idx")
    body = data_cells(cells).filter(F.col("cell_text").isNotNull())
    return body.join(hdr, ["source_file", "col_idx"], "left_semi").select("source_file", "row_idx", "col_idx", "cell_text")


def deliverable_notes(cells: DataFrame) -> DataFrame:
    """Free-text lab comments of each workbook (report sheet, the cell right of "Comments")."""
    info = cells.filter(F.col("sheet") == INFO_SHEET)
    label = info.filter((F.col("col_idx") == 1) & (F.col("cell_text") == "Comments")).select("source_file", "row_idx")
    value = info.filter(F.col("col_idx") == 2).select("source_file", "row_idx", F.col("cell_text").alias("comment"))
    return value.join(label, ["source_file", "row_idx"]).filter(F.col("comment").isNotNull()).select(
        "source_file", "comment"
    )


def split_remark(cells: DataFrame) -> DataFrame:
    """Site and collection day of every remark cell below the header row."""
    hdr = promote_header(cells).filter(F.lower("header").isin(*REMARK_HEADERS)).select("source_file", "col_idx")
    body = clean_cells(data_cells(cells)).join(hdr, ["source_file", "col_idx"], "left_semi")
    day = dates.day_text(dates.parse_mdy_date(text.remark_date_text("cell_text")))
    return body.select("source_file", "row_idx", text.remark_site("cell_text").alias("site"), day.alias("collection_day"))


def melt(cells: DataFrame, kept: DataFrame, parameter_codes, profile=profiles.CCAL) -> DataFrame:
    """One row per data row and parameter column, with its value, analysis date and IDs.

    `kept` maps (source_file, col_idx) to an accepted canonical field, first column of
    each field only; columns whose field is one of `parameter_codes` are melted. The cells of each sheet row are gathered into a map (a row has tens
    of cells), and each file's column list (one row per file) is attached by a join on the
    file name, broadcast when the number of files allows, so a file holding most of the
    rows does not skew a shuffle.
    """
    body = clean_cells(data_cells(cells))
    rows = body.groupBy("source_file", "row_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("col_idx", "cell_text"))).alias("cells")
    )
    file_cols = kept.groupBy("source_file").agg(F.collect_list(F.struct("canonical", "col_idx")).alias("cols"))
    j = rows.join(file_cols, "source_file")

    def id_value(field_name):
        hit = F.filter("cols", lambda c: c["canonical"] == field_name)
        return F.when(F.size(hit) > 0, F.element_at(F.col("cells"), F.element_at(hit, 1)["col_idx"]))

    ids = {f: id_value(f) for f in profile.id_fields}
    params = F.filter("cols", lambda c: c["canonical"].isin(*parameter_codes))
    melted = j.select(
        "source_file",
        "row_idx",
        "cells",
        *[v.alias(k.lower().replace(" ", "_")) for k, v in ids.items()],
        F.explode(params).alias("p"),
    )
    value_cell = F.element_at(F.col("cells"), F.col("p")["col_idx"])
    date_cell = F.element_at(F.col("cells"), F.col("p")["col_idx"] + 1)
    value_text = text.ws_trim(value_cell)
    value_text = F.when(value_text != "", value_text)
    return melted.select(
        "source_file",
        "row_idx",
        F.col("p")["col_idx"].alias("col_idx"),
        "lab_number",
        "project_code",
        "sample_number",
        "remark",
        F.col("p")["canonical"].alias("parameter"),
        value_text.alias("value_text"),
        numbers.to_double(value_text).alias("value"),
        dates.parse_mdy_date(date_cell, two_digit_years=False).alias("analysis_date"),
    )


def attach_limits(melted: DataFrame, analyte_limits: DataFrame) -> DataFrame:
    """Limits valid on the analysis date: code equal and start <= date <= end (both inclusive).

    A null end date leaves the range open; a null analysis date matches nothing; a gap
    leaves nulls; overlapping ranges repeat the row. The limits table is a bounded lookup, so this is a broadcast
    hash join on the code with the date range as a residual condition.
    """

    lim = analyte_limits.withColumn("limit_id", F.xxhash64(*[F.col(c) for c in analyte_limits.columns]))
    lim = lim.select(
            F.col("analyte_code").alias("_code"),
            F.col("start_date").alias("_start"),
            F.col("end_date").alias("_end"),
            "characteristic_name",
            "filtered_fraction",
            "group_name",
            F.col("medium").alias("limit_medium"),
            "mdl",
            "lql",
            F.col("unit").alias("limit_unit"),
            "analysis",
            "limit_id",
        )
    cond = (
        (melted["parameter"] == lim["_code"])
        & (lim["_start"] <= melted["analysis_date"])
        & (lim["_end"].isNull() | (melted["analysis_date"] <= lim["_end"]))
    )
    return melted.join(lim, cond, "left").drop("_code", "_start", "_end")
