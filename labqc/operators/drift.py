"""Schema drift of workbook deliverables: header matching, reports and conforming.

Observed headers of all files form one table (file, column, header). Each header is
mapped to a canonical field, first by the exact crosswalk and otherwise by string
similarity to the candidate fields; the mapping is then applied to the cells by a join.
Similarity is computed once per distinct header text (a few hundred at most, whatever
the number of files), in an Arrow-batched pandas UDF against the bounded candidate list.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from labqc import profiles
from labqc.operators import sheets

MATCH_SCHEMA = StructType([StructField("candidate", StringType()), StructField("score", DoubleType())])


def candidates(header_map: DataFrame, lab: str = "CCAL") -> list[str]:
    """Canonical fields of a lab in crosswalk order (first appearance), a bounded list."""
    rows = header_map.filter(F.col("lab") == lab).groupBy("canonical_field").agg(F.min("row_pos").alias("pos")).collect()
    return [r["canonical_field"] for r in sorted(rows, key=lambda r: r["pos"])]


def best_candidate(header: str, cands: list[str]) -> tuple[str | None, float]:
    """Most similar candidate by matching-block ratio 2M/T; the first one wins ties."""
    best, best_score = None, -1.0
    for c in cands:
        score = difflib.SequenceMatcher(None, header, c).ratio()
        if score > best_score:
            best, best_score = c, score
    return best, best_score


def similarity_udf(cands: list[str]):
    @F.pandas_udf(MATCH_SCHEMA)
    def best_match(headers: pd.Series) -> pd.DataFrame:
        out = [best_candidate(h, cands) if h is not None else (None, None) for h in headers]
        return pd.DataFrame(out, columns=["candidate", "score"])

    return best_match


def observed_headers(cells: DataFrame, profile=profiles.CCAL) -> DataFrame:
    """Headers to map: not null, not an analysis-date column and not a lab duplicate."""
    hdr = sheets.promote_header(cells)
    return hdr.filter(
        F.col("header").isNotNull()
        & ~F.col("header").endswith(" Date")
        & ~F.col("header").contains(profile.duplicate_marker)
    )


def match_headers(cells: DataFrame, header_map: DataFrame, profile=profiles.CCAL,
                  parameter_codes=()) -> DataFrame:
    """Canonical field of every observed header, with score and tier.

    `header_map` must carry `row_pos` (its row order). Candidates are the lab's canonical
    fields in crosswalk order, then the known `parameter_codes` not among them. Exact: a
    crosswalk native field equals the header (tier exact, score 1). Otherwise the most
    similar candidate, kept above the acceptance score; tier high above the high score,
    low above acceptance, none otherwise (canonical null).
    """
    hdr = observed_headers(cells, profile)
    hm = header_map.filter(F.col("lab") == profile.lab)
    exact = hm.groupBy(F.col("native_field").alias("header")).agg(
        F.min_by("canonical_field", "row_pos").alias("exact_canonical")
    )
    cands = candidates(header_map, profile.lab)
    cands += [c for c in parameter_codes if c not in cands]
    distinct = hdr.select("header").distinct().join(exact, "header", "left_anti")
    fuzzy = distinct.select("header", similarity_udf(cands)("header").alias("m"))
    j = hdr.join(exact, "header", "left").join(fuzzy, "header", "left")
    score = F.when(F.col("exact_canonical").isNotNull(), F.lit(1.0)).otherwise(F.col("m")["score"])
    tier = (
        F.when(F.col("exact_canonical").isNotNull(), F.lit("exact"))
        .when(F.col("m")["score"] > profile.fuzzy_high, F.lit("high"))
        .when(F.col("m")["score"] > profile.fuzzy_accept, F.lit("low"))
        .otherwise(F.lit("none"))
    )
    canonical = F.coalesce(
        F.col("exact_canonical"), F.when(F.col("m")["score"] > profile.fuzzy_accept, F.col("m")["candidate"])
    )
    return j.select("source_file", "col_idx", "header", canonical.alias("canonical"), score.alias("score"), tier.alias("tier"))


def kept_columns(matched: DataFrame) -> DataFrame:
    """First column of each accepted canonical field per file (its data is the one kept)."""
    return (
        matched.filter(F.col("canonical").isNotNull())
        .groupBy("source_file", "canonical")
        .agg(F.min("col_idx").alias("col_idx"))
    )


def duplicate_headers(matched: DataFrame) -> DataFrame:
    """Canonical fields mapped from more than one column of a file; the first keeps its data."""
    return (
        matched.filter(F.col("canonical").isNotNull())
        .groupBy("source_file", "canonical")
        .agg(F.count(F.lit(1)).cast("int").alias("n"), F.min("col_idx").cast("int").alias("kept_col"))
        .filter(F.col("n") > 1)
    )


def expected_fields(header_map: DataFrame, lab: str = "CCAL") -> list[str]:
    return candidates(header_map, lab)


def schema_drift_report(matched: DataFrame, expected: list[str], essential=("Sample Number",)) -> DataFrame:
    """Per file: each expected field as exact, fuzzy or missing, and each unmapped header as new."""
    per_file = matched.groupBy("source_file").agg(
        F.collect_set(F.when(F.col("tier") == "exact", F.col("canonical"))).alias("exact_set"),
        F.collect_set(F.when(F.col("canonical").isNotNull(), F.col("canonical"))).alias("mapped_set"),
    )
    exp = per_file.select(
        "source_file", "exact_set", "mapped_set", F.explode(F.array(*[F.lit(e) for e in expected])).alias("field")
    )
    status = (
        F.when(F.array_contains("exact_set", F.col("field")), F.lit("exact"))
        .when(F.array_contains("mapped_set", F.col("field")), F.lit("fuzzy"))
        .otherwise(F.lit("missing"))
    )
    exp = exp.select("source_file", "field", status.alias("status"))
    new = matched.filter(F.col("canonical").isNull()).select(
        "source_file", F.col("header").alias("field"), F.lit("new").alias("status")
    ).distinct()
    out = exp.unionByName(new)
    return out.withColumn("essential", (F.col("status") == "missing") & F.col("field").isin(*essential))


def file_profile(cells: DataFrame, report: DataFrame) -> DataFrame:
    """Per workbook: data rows, header columns, and whether fields were added or missing."""
    data = cells.filter(F.col("sheet") == sheets.DATA_SHEET)
    n_rows = data.filter(F.col("row_idx") >= sheets.FIRST_DATA_ROW).groupBy("source_file").agg(
        F.countDistinct("row_idx").alias("n_rows")
    )
    n_cols = data.filter(F.col("row_idx") == sheets.HEADER_ROW).groupBy("source_file").agg(
        F.countDistinct("col_idx").alias("n_cols")
    )
    flags = report.groupBy("source_file").agg(
        F.max(F.col("status") == "new").alias("more"), F.max(F.col("status") == "missing").alias("fewer")
    )
    files = data.select("source_file").distinct()
    out = files.join(n_rows, "source_file", "left").join(n_cols, "source_file", "left").join(flags, "source_file", "left")
    return out.select(
        "source_file",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_cols", F.lit(0)).cast("long").alias("n_cols"),
        F.coalesce("more", F.lit(False)).alias("more"),
        F.coalesce("fewer", F.lit(False)).alias("fewer"),
    )


def conform_files(cells: DataFrame, kept: DataFrame, expected: list[str], parameters: list[str],
                  drop_null_columns: str = "empty") -> DataFrame:
    """All workbooks as one table: a row per sample row, a column per expected field.

    Each parameter also gets its "<field> Date" column (the cell right of its value).
    Unknown columns are dropped and missing ones come out null; then columns with no
    value at all ("empty", the default) or with any null ("any") are dropped, decided by
    one aggregate over the conformed table.
    """
    value_cols = kept.select("source_file", "col_idx", F.col("canonical").alias("field"))
    date_cols = kept.filter(F.col("canonical").isin(*parameters)).select(
        "source_file", (F.col("col_idx") + 1).alias("col_idx"), F.concat("canonical", F.lit(" Date")).alias("field")
    )
    mapping = value_cols.unionByName(date_cols)
    fields = list(expected) + [f"{p} Date" for p in parameters]
    body = sheets.clean_cells(sheets.data_cells(cells)).join(mapping, ["source_file", "col_idx"])
    wide = body.groupBy("source_file", "row_idx").pivot("field", fields).agg(F.first("cell_text"))
    for f in fields:
        if f not in wide.columns:
            wide = wide.withColumn(f, F.lit(None).cast("string"))
    wide = wide.select("source_file", "row_idx", *[F.col(f"`{f}`") for f in fields])
    if drop_null_columns in ("empty", "any"):
        stats = wide.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f}`")).alias(f"n{i}") for i, f in enumerate(fields)]
        ).collect()[0]
        keep = [
            f for i, f in enumerate(fields)
            if (stats[f"n{i}"] > 0 if drop_null_columns == "empty" else stats[f"n{i}"] == stats["_rows"])
        ]
        wide = wide.select("source_file", "row_idx", *[F.col(f"`{f}`") for f in keep])
    return wide
