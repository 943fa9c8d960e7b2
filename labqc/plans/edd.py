"""Whole deliverable jobs: build the four EDD tables, write them, compare with history.

A deliverable (EDD) is four tables — Projects, Locations, Activities, Results — that
share a `deliverable` column, so many deliverables are built, written and compared in
one pass instead of one loop iteration per file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labqc import profiles, schemas
from labqc.functions import numbers
from labqc.operators import activities as act
from labqc.operators import diff, lab_flags, lines, published, qc
from labqc.plans import field
from labqc.session import few_listing_tasks, store_table, work_dir
from labqc.sources import versions
from labqc.sources.tables import Tables

TABLES = ("Projects", "Locations", "Activities", "Results")


@dataclass
class Edd:
    """The four tables of one or more deliverables, plus the run's issues and the number of results of each activity."""

    projects: DataFrame
    locations: DataFrame
    activities: DataFrame
    results: DataFrame
    issues: DataFrame
    counts: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return dict(zip(TABLES, (self.projects, self.locations, self.activities, self.results)))


def deliverable_of(day_text_col, profile) -> F.Column:
    """Deliverable name from a yyyyMMdd text: lab prefix and year (NA when unknown)."""
    year = F.substring(day_text_col, 1, 4)
    return F.concat(F.lit(profile.deliverable_prefix), F.coalesce(year, F.lit("NA")))


def activities_table(activities: DataFrame, profile) -> DataFrame:
    filled = {
        "#Org_Code": F.lit(profile.org_code),
        "Project_ID": F.col("project_id"),
        "Location_ID": F.col("location_id"),
        "Activity_ID": F.col("activity_id"),
        "Activity_Type": F.col("activity_type"),
        "Medium": F.col("medium"),
        "Activity_Start_Date": F.col("activity_start_date"),
        "Additional_Location_Info": F.col("additional_location_info"),
        "Custody_ID": F.col("custody_id"),
        "Activity_Comment": F.col("activity_comment"),
        "Collection_Method_ID": F.lit(profile.collection_method_id),
        "Collection_Equipment_Name": F.lit(profile.collection_equipment),
    }
    return schemas.conform(activities, schemas.ACTIVITY_COLUMNS, filled)


def locations_table(activities: DataFrame, site_list: DataFrame, profile) -> DataFrame:
    """Locations of each deliverable: the sites named in its activity IDs."""
    loc = act.build_locations(activities, site_list, profile, keep=("deliverable",))
    filled = {
        "#Org_Code": F.lit(profile.org_code),
        "Park_Code": F.col("park_code"),
        "Location_ID": F.col("location_id"),
        "Location_Name": F.col("location_name"),
        "Location_Type": F.col("location_type"),
        "Latitude": F.col("latitude"),
        "Longitude": F.col("longitude"),
        "Lat_Lon_Method": F.col("lat_lon_method"),
        "Lat_Lon_Datum": F.col("lat_lon_datum"),
        "HUC8_Code": F.col("huc8_code"),
        "HUC12_Code": F.col("huc12_code"),
        "State_Code": F.col("state_code"),
        "County_Code": F.col("county_code"),
    }
    return schemas.conform(loc, schemas.LOCATION_COLUMNS, filled)


def projects_table(deliverables: DataFrame, project_list: DataFrame) -> DataFrame:
    """The whole project lookup once per deliverable."""
    proj = act.build_projects(deliverables.withColumnRenamed("deliverable", "deliverable_id"), project_list)
    proj = proj.withColumnRenamed("deliverable_id", "deliverable")
    # Column names match without regard to case.
    filled = {c: F.col(c) for c in schemas.PROJECT_COLUMNS}
    return schemas.conform(proj, schemas.PROJECT_COLUMNS, filled)


def results_table(flagged: DataFrame, profile) -> DataFrame:
    consts = profile.result_constants
    filled = {
        "#Org_Code": F.lit(profile.org_code),
        "Activity_ID": F.col("activity_id"),
        "Characteristic_Name": F.col("characteristic_name"),
        "Filtered_Fraction": F.col("filtered_fraction"),
        "Result_Detection_Condition": F.col("condition"),
        "Result_Text": F.col("result_value"),
        "Result_Unit": F.col("result_unit"),
        "Result_Qualifier": F.col("result_qualifier"),
        "Result_Status": F.lit(consts["Result_Status"]),
        "Result_Type": F.lit(consts["Result_Type"]),
        "Result_Comment": F.col("result_comment"),
        "Method_Detection_Limit": F.col("mdl"),
        "Lower_Quantification_Limit": F.col("lql"),
        "Limit_Comment": F.lit(consts["Limit_Comment"]),
        "Analytical_Method_ID": F.col("analytical_method_id"),
        "Lab_ID": F.lit(profile.lab_id),
        "Analysis_Start_Date": F.col("analysis_day"),
        "Analysis_Start_Time": F.col("analysis_time"),
        "Lab_Batch_ID": F.col("lab_sample_id"),
        "Lab_Reported_Result": F.col("lab_reported"),
        "Reportable_Result": F.lit(consts["Reportable_Result"]),
        "Source_Flags": F.col("source_flags"),
    }
    return schemas.conform(flagged, schemas.RESULT_COLUMNS, filled)


def issue_rows(df: DataFrame, kind: str, detail) -> DataFrame:
    """Issues of one kind; `df` names the deliverable that each belongs to."""
    return df.select("deliverable", F.lit(kind).alias("issue"), detail.cast("string").alias("detail"))


def results_per_activity(meas: DataFrame, activities: DataFrame, line: Column, scope: tuple[str, ...], within=()) -> DataFrame:
    """Delivered results of each activity (scope, activity_id, n_results).

    `line` tells delivered lines apart, so one that several limits or unit factors repeat counts once.
    Activities are numbered per value of the columns `within`.
    """
    delivered = meas.select(*scope, "base_id", "custody_id", "event_name", "notes", line.alias("_line"))
    delivered = act.attach_activity_ids(delivered, activities, within)
    return delivered.groupBy(*scope, "activity_id").agg(F.count_distinct("_line").alias("n_results"))


def unpaired_by_deliverable(meas: DataFrame, profile) -> DataFrame:
    """Unpaired fractions, in every deliverable that holds lines of the bottle."""
    bottles = meas.select("bottle", "deliverable").distinct()
    return qc.unpaired_fractions(meas, profile).join(bottles, "bottle")


def build_long_edd(spark: SparkSession, folder: str, profile=profiles.TA, undefined: str = "raise",
                   reuse: bool = True, legacy: bool = False) -> Edd:
    """The whole long-deliverable job: field lines to four EDD tables with every QC flag.

    With `legacy`, it builds the samples taken before the field register began, whose
    events come from the published history.

    undefined="raise" stops before anything is built when a field line carries a lab
    flag without translation; "report" lists such flags in the issues table instead.
    With `reuse`, the measurements (read by every QC check) and the activities (read by every table) are saved once.
    """
    t = Tables(spark, folder)
    if undefined == "raise":
        delivered = field.legacy_lines(t, profile) if legacy else lines.drop_lab_controls(t.lab_rows)
        lab_flags.check_lab_flags(delivered, t.flag_map)
    keyed = field.keyed_lines(t, profile, legacy).withColumn("delivered_line", F.monotonically_increasing_id())
    meas = lines.classify_detection(lines.convert_units(keyed, t.unit_factors))
    if reuse:
        meas = store_table(meas, "measurements")
    activities = act.build_activities(meas)
    if reuse:
        activities = store_table(activities, "activities")
    codes = lab_flags.measurement_codes(meas, t.flag_map)
    ids = act.measurement_activity_ids(meas, activities, lines.MEASUREMENT_KEY)
    flagged = qc.flag_all(meas, profile, extra=(codes, ids)).filter(F.col("activity_id").isNotNull())
    flagged = flagged.withColumn("source_flags", F.array_join("codes", ", "))
    flagged = lab_flags.resolve_qualifier(flagged, lab_flags.code_messages(t.flag_map, t.qualifier_codes), profile.priority)
    flagged = field.attach_method_ids(flagged, t.method_map)
    flagged = flagged.withColumn("deliverable", deliverable_of("collection_day", profile))
    results = results_table(flagged, profile)

    activities = activities.withColumn("deliverable", deliverable_of("activity_start_date", profile))
    named = meas.withColumn("deliverable", deliverable_of("collection_day", profile))
    unknown = lab_flags.undefined_lab_flags(named, t.flag_map, keep=("deliverable",))
    issues = issue_rows(unknown, "undefined lab flag", F.col("lab_flag"))
    issues = issues.unionByName(
        issue_rows(unpaired_by_deliverable(named, profile), "unpaired fraction",
                   F.concat_ws(" | ", "bottle", "characteristic_name", "missing_side"))
    )
    if legacy:
        known = lines.legacy_crosswalk(t.prior_results, profile.history_lab_id).select(F.col("sample_number").alias("client_sample_id"))
        lost = field.legacy_lines(t, profile).join(known.distinct(), "client_sample_id", "left_anti")
        lost = lost.withColumn("reason", F.lit("sample not in published history"))
    else:
        lost = lines.with_dates(lines.unmatched_lines(t.lab_rows, t.field_events, t.event_bottles))
    lost = lost.withColumn("deliverable", deliverable_of("collection_day", profile))
    issues = issues.unionByName(
        issue_rows(lost, "field line without event",
                   F.concat_ws(" | ", "source_file", F.col("line_no").cast("string"), "client_sample_id", "reason"))
    )
    return Edd(
        projects=projects_table(activities.select("deliverable").distinct(), t.project_list),
        locations=locations_table(activities, t.site_list, profile),
        activities=activities_table(activities, profile),
        results=results,
        issues=issues,
        counts=results_per_activity(named, activities, F.col("delivered_line"), ("deliverable",)),
    )


def refuse_stored(edd: Edd, dest: str) -> None:
    """Stop when the destination already holds one of the deliverables."""
    log = versions.stored(edd.projects.sparkSession, f"{dest}/versions")
    if log is None:
        return
    names = edd.projects.select(F.concat("deliverable", F.lit("_edd")).alias("edd")).distinct()
    clash = names.join(log.select("edd").distinct(), "edd", "left_semi").orderBy("edd").head(1)
    if clash:
        raise FileExistsError(f"{dest} already holds {clash[0]['edd']}: write elsewhere or ask to overwrite")


def write_edd(edd: Edd, dest: str, fmt: str = "parquet", overwrite: bool = False) -> None:
    """Write each table partitioned by deliverable, in folders named <deliverable>_edd.

    New deliverables join those already at the destination. One that is there already is
    refused before anything is written, unless `overwrite`; then only the deliverables being
    written are replaced, with their issues. One commit makes all tables of the run current, so `read_edd`
    never sees a part of them, and a run that stopped can simply be repeated. Of many deliverables (one per workbook),
    each gets a single file per table; few large ones are written by all tasks. CSV output has a header and doubles embedded quotes.
    """
    spark = edd.projects.sparkSession
    if not overwrite:
        refuse_stored(edd, dest)
    attempt = versions.new_attempt()
    deliverables = edd.projects.select("deliverable").distinct().count()
    # A deliverable without issues gets an empty one, so that this table names every deliverable of the run.
    issues = edd.issues.join(edd.projects.select("deliverable").distinct(), "deliverable", "full_outer")
    for name, df in {**edd.tables(), "Issues": issues}.items():
        out = df.withColumns({"edd": F.concat("deliverable", F.lit("_edd")), "attempt": F.lit(attempt)}).drop("deliverable")
        if deliverables > versions.PARTS_PER_TASK:
            out = versions.deal_by_part(out, deliverables, "edd")
        w = out.write.mode("append").partitionBy("edd", "attempt")
        if fmt == "csv":
            w.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{dest}/{name}")
        else:
            w.parquet(f"{dest}/{name}")
    written = versions.stored(spark, f"{dest}/Issues", fmt)
    if written is not None:
        versions.commit(written.filter(F.col("attempt") == attempt).select("edd").distinct(), attempt, f"{dest}/versions")


# Numeric columns of the deliverable tables; CSV text is read back into these types.
NUMERIC_COLUMNS = {
    "Locations": ("Latitude", "Longitude"),
    "Results": ("Result_Text", "Method_Detection_Limit", "Lower_Quantification_Limit"),
}


def read_edd(spark: SparkSession, dest: str, fmt: str = "parquet", names=(*TABLES, "Issues")) -> dict[str, DataFrame]:
    """Read back the current version of every deliverable written by write_edd (named by its folder).

    `names` limits it to some tables, which saves listing the files of the others.
    CSV is read as text and the numeric columns are cast back, so a CSV round trip gives
    the same values and types as the written tables.
    """
    out = {}
    for name in names:
        path = f"{dest}/{name}"
        with few_listing_tasks(spark):
            df = spark.read.options(header=True, escape='"', multiLine=True).format(fmt).load(path)
        if fmt == "csv":
            df = df.withColumns({c: F.col(c).try_cast("double") for c in NUMERIC_COLUMNS.get(name, ()) if c in df.columns})
        df = versions.current_rows(df, f"{dest}/versions", "edd")
        out[name] = df.withColumn("deliverable", F.regexp_replace("edd", "_edd$", "")).drop("edd")
    if "Issues" in out:
        out["Issues"] = out["Issues"].filter(F.col("issue").isNotNull())
    return out


def comparable_results(edd: Edd) -> DataFrame:
    """New results joined to their activities, in the column names of published results."""
    r = edd.results.select(
        "deliverable",
        F.col("Activity_ID").alias("activity_id"),
        F.col("Characteristic_Name").alias("characteristic_name"),
        F.col("Filtered_Fraction").alias("filtered_fraction"),
        numbers.number_text("Result_Text").alias("result_text"),
        F.col("Result_Detection_Condition").alias("result_detection_condition"),
        F.col("Result_Qualifier").alias("result_qualifier"),
        F.col("Result_Comment").alias("result_comment"),
        F.col("Method_Detection_Limit").alias("method_detection_limit"),
        F.col("Lower_Quantification_Limit").alias("lower_quantification_limit"),
        F.col("Result_Unit").alias("result_unit"),
        F.col("Analysis_Start_Date").alias("analysis_start_date"),
        F.col("Lab_ID").alias("lab_id"),
    )
    a = edd.activities.select(
        F.col("Activity_ID").alias("activity_id"),
        F.col("Activity_Type").alias("activity_type"),
        F.col("Medium").alias("medium"),
        F.col("Custody_ID").alias("custody_id"),
        F.col("Additional_Location_Info").alias("additional_location_info"),
        F.col("Activity_Comment").alias("activity_comment"),
    )
    return r.join(a, "activity_id", "left")


def one_sided_rows(aligned: DataFrame, table_name: str, key) -> DataFrame:
    """Rows present in only one version, as differences of the pseudo-column <row>."""
    return aligned.filter(F.col("side") != "both").select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws(" | ", *key).alias("row_key"),
        "occurrence",
        F.lit("<row>").alias("column_name"),
        F.when(F.col("side") == "old_only", F.lit("present")).alias("old_value"),
        F.when(F.col("side") == "new_only", F.lit("present")).alias("new_value"),
    )


def location_ids(results: DataFrame) -> DataFrame:
    """Distinct upper-case location IDs named by the activity IDs of a result table."""
    ids = act.split_activity_id(results.select(F.upper("activity_id").alias("activity_id")).distinct())
    return ids.select("location_id").filter(F.col("location_id").isNotNull()).distinct()


def compare_edd(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every difference between a published and a new deliverable: Results, Activities, Locations.

    Results and Activities are compared cell by cell and row by row; Locations by the
    location IDs the activity IDs name (the published table carries no site attributes).
    Results with the same key are first matched where they are equal, and only the others are compared.
    """
    aligned = store_table(diff.align_unequal(diff.normalize_results(old), diff.normalize_results(new)), "differing")
    cells = diff.diff_cells(aligned).select(
        F.lit("Results").alias("table_name"),
        F.concat_ws(" | ", *diff.RESULT_KEY).alias("row_key"),
        "occurrence", "column_name", "old_value", "new_value",
    )
    acts = diff.diff_activities(old, new).select(
        F.lit("Activities").alias("table_name"), F.col("activity_id").alias("row_key"),
        "occurrence", "column_name", "old_value", "new_value",
    )
    locs = diff.align(location_ids(old), location_ids(new), key=("location_id",), order=("location_id",), scope=None)
    return (
        cells.unionByName(one_sided_rows(aligned, "Results", diff.RESULT_KEY))
        .unionByName(acts)
        .unionByName(one_sided_rows(diff.align_activities(old, new), "Activities", ("activity_id",)))
        .unionByName(one_sided_rows(locs, "Locations", ("location_id",)))
    )


# ---- jobs -------------------------------------------------------------------------------


def build_results_long(spark: SparkSession, folder: str) -> DataFrame:
    """The 96-column Results table of the long deliverables."""
    return build_long_edd(spark, folder, undefined="report").results


def build_edd_long(spark: SparkSession, folder: str) -> DataFrame:
    """Whole long-deliverable job: build all four tables, write them, return the Results read back."""
    dest = work_dir(spark, "edd_long", fresh=True)
    write_edd(build_long_edd(spark, folder), dest)
    return read_edd(spark, dest, names=("Results",))["Results"]


def build_edd_legacy(spark: SparkSession, folder: str, profile=profiles.TA) -> DataFrame:
    """Whole long-deliverable job for samples older than the field register.

    Writes all tables and returns the activities read back, each with its number of delivered lines.
    """
    built, dest = build_long_edd(spark, folder, profile, legacy=True), work_dir(spark, "edd_legacy", fresh=True)
    write_edd(built, dest)
    return written_activities(spark, dest, built.counts)


def written_activities(spark: SparkSession, dest: str, counts: DataFrame, *keep: str) -> DataFrame:
    """The activities of written deliverables with their number of results, and the columns `keep` of the counts."""
    columns = (
        "activity_id", "location_id", "activity_type", "medium", "activity_start_date", "additional_location_info",
        "custody_id", "activity_comment",
    )
    written = read_edd(spark, dest, names=("Activities",))["Activities"].select("deliverable", *[F.col(c).alias(c) for c in columns])
    return written.join(counts, ["deliverable", "activity_id"]).select(*keep, *columns, "n_results")


def build_projects(spark: SparkSession, folder: str, profile=profiles.TA) -> DataFrame:
    """The project lookup once per long deliverable (deliverables named by collection year)."""
    t = Tables(spark, folder)
    days = field.keyed_lines(t, profile).select(deliverable_of("collection_day", profile).alias("deliverable"))
    return projects_table(days.distinct(), t.project_list)


def write_edd_manifest(spark: SparkSession, dest: str, fmt: str = "parquet") -> DataFrame:
    """Rows per written table and deliverable, read back from the written files."""
    parts = []
    for name, df in read_edd(spark, dest, fmt).items():
        parts.append(df.groupBy("deliverable").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "deliverable", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_edd_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the long deliverables as CSV and the workbook deliverables as Parquet; list what was written."""
    from labqc.plans import workbook

    long_dest = work_dir(spark, "edd_csv", fresh=True)
    wide_dest = work_dir(spark, "edd_parquet", fresh=True)
    write_edd(build_long_edd(spark, folder), long_dest, fmt="csv")
    write_edd(workbook.build_wide_edd(spark, folder), wide_dest, fmt="parquet")
    return write_edd_manifest(spark, long_dest, "csv").unionByName(write_edd_manifest(spark, wide_dest, "parquet"))


def compare_edd_job(spark: SparkSession, folder: str, profile=profiles.TA) -> DataFrame:
    """Every difference between the lab's published results and a freshly built long deliverable.

    The new results are computed once and saved, since each table's comparison reads them.
    Projects and the attributes of locations are compared with their own published tables.
    The lab's ID is left out, since only the results of this lab are compared.
    """
    t = Tables(spark, folder)
    old = t.prior_results.filter(F.col("lab_id") == profile.history_lab_id).drop("lab_id")
    new = store_table(comparable_results(build_long_edd(spark, folder, profile, undefined="report")), "new_results")
    locations = published.compare_locations(t.prior_locations, act.build_locations(new, t.site_list, profile))
    attributes = published.compare_projects(t.prior_projects, t.project_list).unionByName(
        locations.filter(F.col("column_name") != "location_id")
    )
    return compare_edd(old, new).unionByName(
        attributes.withColumnRenamed("record_id", "row_key").withColumn("occurrence", F.lit(1))
    )
