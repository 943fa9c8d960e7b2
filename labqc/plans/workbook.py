"""Jobs over workbook deliverables of the nutrient lab, read as a cell table.

The chain is: cells → header mapping (exact, then similarity) → one row per sample and
parameter → limits valid on the analysis date → detection condition → activities (site
and date from the remark, bottle as custody ID) → QC checks → Results. Deliverables are
numbered and named per file unless pooled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labqc import profiles, schemas
from labqc.functions import text
from labqc.operators import activities as act
from labqc.operators import drift, lab_flags, lines, qc, sheets
from labqc.session import store_table, work_dir
from labqc.sources.tables import Tables

CCAL = profiles.CCAL
CELL_KEY = ("source_file", "row_idx", "parameter")


def parameter_codes(t: Tables) -> list[str]:
    """Known parameter codes (sheet headers of measured analytes), in limit-table order."""
    rows = t.ordered("analyte_limits").groupBy("analyte_code").agg(F.min("row_pos").alias("pos")).collect()
    return [r["analyte_code"] for r in sorted(rows, key=lambda r: r["pos"])]


def matched_headers(t: Tables, profile=CCAL) -> DataFrame:
    return drift.match_headers(t.sheet_cells, t.ordered("header_map"), profile, parameter_codes(t))


def melted(t: Tables, profile=CCAL) -> DataFrame:
    return sheets.melt(t.sheet_cells, drift.kept_columns(matched_headers(t, profile)), parameter_codes(t), profile)


def with_site_and_day(t: Tables, rows: DataFrame) -> DataFrame:
    """Rows of the data sheets with the site and collection day of their remark, also under a header like Site/Date."""
    remarks = sheets.split_remark(t.sheet_cells).withColumnRenamed("site", "remark_site")
    return rows.join(remarks, ["source_file", "row_idx"], "left")


# More columns than a worksheet can have, so that rows and columns give distinct numbers.
COLUMNS = 100_000
POOLED = "pooled_workbooks"


def parameters(t: Tables, profile=CCAL) -> list[str]:
    return [c for c in drift.candidates(t.ordered("header_map"), profile.lab) if c not in profile.id_fields]


def deliverable_names(df: DataFrame, pooled: bool) -> DataFrame:
    """Per file, its deliverable: the file stem, or with pooling one name for all files."""
    if not pooled:
        return df.withColumn("deliverable", text.source_stem("source_file"))
    return df.withColumn("deliverable", F.lit(POOLED))


def sheet_measurements(t: Tables, profile=CCAL, pooled: bool = False, history: DataFrame | None = None) -> DataFrame:
    """Workbook measurements in the shape of the measurement table used by the QC checks.

    With a published `history`, those of samples taken before the field register began, with the events
    that the history gives their bottles, and with the project code as the workbook has it.

    Internal line number: row * COLUMNS + column, unique per value cell of a file. Limits
    repeated by overlapping validity ranges repeat the measurement (uf_id tells them apart).
    """
    m = sheets.attach_limits(with_site_and_day(t, melted(t, profile)), t.analyte_limits)
    m = m.withColumns(
        {
            "bottle": text.bottle_number("sample_number"),
            "medium": F.col("limit_medium"),
            "mdl": F.col("mdl"),
            "lql": F.col("lql"),
            "is_nd": F.coalesce(F.col("value_text") == "ND", F.lit(False)),
            "line_no": F.col("row_idx").cast("long") * COLUMNS + F.col("col_idx"),
            "uf_id": F.coalesce(F.col("limit_id"), F.lit(0).cast("long")),
            "lab_batch_id": F.date_format("analysis_date", "yyyyMMdd"),
            "analysis_day": F.date_format("analysis_date", "yyyyMMdd"),
        }
    )
    if history is not None:
        m = m.filter(F.col("collection_day") < profile.register_start)
        xw = lines.legacy_events(history, profile.history_lab_id)
    else:
        xw = lines.event_crosswalk(t.field_events, t.event_bottles)
    m = lines.attach_events(m, xw, "left")
    m = lines.with_event_parts(m).withColumns(
        {"site": F.col("remark_site"), "event_id": F.coalesce(F.col("event_id"), F.lit(-1).cast("long"))}
    )
    m = lines.classify_detection(m)
    org = F.coalesce(F.upper(text.ws_trim("project_code")), F.lit(profile.org_code))
    m = m.withColumns(
        {
            "project_id": F.concat(org, F.lit("_" + profile.project_suffix)),
            "location_id": text.join_id(org if history is None else text.ws_trim("project_code"), F.col("site")),
            "custody_id": F.col("bottle"),
        }
    ).withColumn("base_id", text.join_id("location_id", "collection_day", F.lit(profile.medium_code), "medium"))
    return deliverable_names(m, pooled)


def wide_flags(meas: DataFrame, profile=CCAL, extra: tuple = ()) -> DataFrame:
    """The three workbook QC checks, qualifier and comment on workbook measurements."""
    flagged = qc.flag_all(meas, profile, group_from="replicate", extra=extra)
    return lab_flags.resolve_qualifier(flagged, [], profile.priority)


def wide_activities(meas: DataFrame, scope=("deliverable",)) -> DataFrame:
    return act.build_activities(meas, scope)


def results_wide_table(flagged: DataFrame, profile=CCAL) -> DataFrame:
    consts = profile.result_constants
    filled = {
        "#Org_Code": F.lit(profile.org_code),
        "Activity_ID": F.col("activity_id"),
        "Characteristic_Name": F.col("characteristic_name"),
        "Filtered_Fraction": F.col("filtered_fraction"),
        "Result_Detection_Condition": F.col("condition"),
        "Result_Text": F.col("result_value"),
        "Result_Unit": F.col("limit_unit"),
        "Result_Qualifier": F.col("result_qualifier"),
        "Result_Status": F.lit(consts["Result_Status"]),
        "Result_Type": F.lit(consts["Result_Type"]),
        "Result_Comment": F.col("result_comment"),
        "Method_Detection_Limit": F.col("mdl"),
        "Lower_Quantification_Limit": F.col("lql"),
        "Limit_Comment": F.lit(consts["Limit_Comment"]),
        "Lab_ID": F.lit(profile.lab_id),
        "Lab_Batch_ID": F.col("lab_number"),
        "Analysis_Start_Date": F.col("analysis_day"),
        "Lab_Reported_Result": F.col("value_text"),
        "Reportable_Result": F.lit(consts["Reportable_Result"]),
    }
    return schemas.conform(flagged, schemas.RESULT_COLUMNS, filled)


def build_wide_edd(spark: SparkSession, folder: str, profile=CCAL, pooled: bool = False, history: DataFrame | None = None):
    """All four tables of the workbook deliverables, per file or pooled; `history` as in `sheet_measurements`."""
    from labqc.plans import edd

    t = Tables(spark, folder)
    meas = store_table(sheet_measurements(t, profile, pooled, history), "measurements")
    activities = store_table(wide_activities(meas), "activities")
    ids = act.measurement_activity_ids(meas, activities, lines.MEASUREMENT_KEY, scope=("deliverable",))
    flagged = wide_flags(meas, profile, extra=(ids,)).filter("activity_id IS NOT NULL AND characteristic_name IS NOT NULL")
    results = results_wide_table(flagged, profile)
    issues = edd.issue_rows(edd.unpaired_by_deliverable(meas, profile), "unpaired fraction",
                            F.concat_ws(" | ", "bottle", "characteristic_name", "missing_side"))
    no_event = meas.filter(F.col("event_id") == -1).select("deliverable", "source_file", "sample_number").distinct()
    issues = issues.unionByName(edd.issue_rows(no_event, "sample without field event",
                                               F.concat_ws(" | ", "source_file", "sample_number")))
    no_limits = meas.filter(F.col("characteristic_name").isNull())
    issues = issues.unionByName(edd.issue_rows(no_limits, "measurement without valid limits",
                                               F.concat_ws(" | ", "source_file", "sample_number", "parameter")))
    return edd.Edd(
        projects=edd.projects_table(activities.select("deliverable").distinct(), t.project_list),
        locations=edd.locations_table(activities, t.site_list, profile),
        activities=edd.activities_table(activities, profile),
        results=results,
        issues=issues,
        counts=edd.results_per_activity(meas, activities, F.struct("source_file", "line_no"), ("deliverable", "source_file"), ("deliverable",)),
    )


# ---- jobs -------------------------------------------------------------------------------


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook cell without line breaks and carriage-return escapes."""
    return sheets.clean_cells(Tables(spark, folder).sheet_cells).select("source_file", "sheet", "row_idx", "col_idx", "cell_text")


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    """Header of every data-sheet column, bare Date columns named after their parameter."""
    return sheets.promote_header(Tables(spark, folder).sheet_cells)


def match_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical field of every observed header: exact crosswalk first, then similarity."""
    return matched_headers(Tables(spark, folder))


def duplicate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Fields mapped from more than one column of a workbook."""
    return drift.duplicate_headers(matched_headers(Tables(spark, folder)))


def drift_report(t: Tables, profile=CCAL) -> DataFrame:
    expected = drift.expected_fields(t.ordered("header_map"), profile.lab)
    return drift.schema_drift_report(matched_headers(t, profile), expected)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook, each expected field as exact, fuzzy or missing, and unknown headers as new."""
    return drift_report(Tables(spark, folder))


def file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook: data rows, header columns, and more or fewer fields than expected."""
    t = Tables(spark, folder)
    return drift.file_profile(t.sheet_cells, drift_report(t))


def lab_duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The lab's own repeat measurements held in Duplicate columns."""
    return sheets.lab_duplicate_columns(Tables(spark, folder).sheet_cells)


def deliverable_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text lab comments of each workbook."""
    return sheets.deliverable_notes(Tables(spark, folder).sheet_cells)


def split_remark(spark: SparkSession, folder: str) -> DataFrame:
    """Site and collection day of every sample remark."""
    return sheets.split_remark(Tables(spark, folder).sheet_cells)


def melt_sheet_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sample row and parameter with value and analysis date."""
    return melted(Tables(spark, folder)).select(
        "source_file", "row_idx", "lab_number", "sample_number", "remark", "parameter", "value_text", "value",
        "analysis_date",
    )


def attach_analyte_group(spark: SparkSession, folder: str) -> DataFrame:
    """Analyte, fraction, group and limits of each measurement, valid on its analysis date."""
    t = Tables(spark, folder)
    return sheets.attach_limits(melted(t), t.analyte_limits).select(
        "source_file", "row_idx", "parameter", "analysis_date", "characteristic_name", "filtered_fraction",
        "group_name", "mdl", "lql",
    )


def conform_files(spark: SparkSession, folder: str) -> DataFrame:
    """All workbooks conformed to the expected fields, empty columns dropped."""
    t = Tables(spark, folder)
    hm = t.ordered("header_map")
    kept = drift.kept_columns(matched_headers(t))
    return drift.conform_files(t.sheet_cells, kept, drift.expected_fields(hm), parameters(t))


def build_activities_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Activities of workbook deliverables, numbered per file."""
    acts = wide_activities(sheet_measurements(Tables(spark, folder)))
    return acts.select(
        "deliverable", "activity_id", "location_id", "activity_type", "medium", "activity_start_date",
        "additional_location_info", "custody_id", "activity_comment",
    )


def build_results_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The 96-column Results table of workbook deliverables."""
    return build_wide_edd(spark, folder).results


def flag_replicates_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate check of workbook results, grouped by the replicate's analysis date."""
    meas = store_table(sheet_measurements(Tables(spark, folder)), "measurements")
    return qc.flag_replicates(meas, CCAL, group_from="replicate").select(*CELL_KEY, "event_name", "characteristic_name", "filtered_fraction", "dup_flag")


def flag_fractions_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Fraction check of workbook results with the four nutrient rules."""
    meas = store_table(sheet_measurements(Tables(spark, folder)), "measurements")
    return qc.flag_fractions(meas, CCAL).select(*CELL_KEY, "bottle", "characteristic_name", "filtered_fraction", "fraction_flag")


def build_edd_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Whole workbook job, per file: build all four tables, write them, return the Results read back."""
    from labqc.plans import edd

    dest = work_dir(spark, "edd_wide", fresh=True)
    edd.write_edd(build_wide_edd(spark, folder), dest)
    return edd.read_edd(spark, dest, names=("Results",))["Results"]


def build_edd_wide_legacy(spark: SparkSession, folder: str, history: DataFrame | None = None, pooled: bool = False) -> DataFrame:
    """Whole workbook job for samples older than the field register, whose events the published history names.

    Writes all tables and returns the activities read back, each with its file and its number of measurements. The
    history is the stored one unless another is given. Samples without an event are among the issues.
    """
    from labqc.plans import edd

    history = Tables(spark, folder).prior_results if history is None else history
    built, dest = build_wide_edd(spark, folder, pooled=pooled, history=history), work_dir(spark, "edd_wide_legacy", fresh=True)
    edd.write_edd(built, dest)
    return edd.written_activities(spark, dest, built.counts, "source_file")
