"""Jobs over delivered field lines of the long-format (metals) lab.

Each job takes a Spark session and a data folder and returns a DataFrame; nothing is
collected. The shared building blocks are `field_lines` (field lines with their event
and dates) and `measurement_table` (those lines converted and classified).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labqc import profiles
from labqc.functions import numbers, text
from labqc.operators import activities as act
from labqc.operators import lab_flags, lines, qc
from labqc.session import store_table
from labqc.sources.tables import Tables

LINE_ID = ("source_file", "line_no")


def field_lines(t: Tables, how: str = "inner") -> DataFrame:
    """Field lines with their event (inner: lines without an event are left out) and dates."""
    return lines.with_dates(lines.field_lines_with_events(t.lab_rows, t.field_events, t.event_bottles, how))


def measurement_table(t: Tables) -> DataFrame:
    """Field lines with an event, recoded, converted to reporting units and classified."""
    return lines.measurements(t.lab_rows, t.field_events, t.event_bottles, t.unit_factors)


def checked_table(t: Tables, *more: str) -> DataFrame:
    """The columns of the measurement table that the QC checks read, and `more`, saved once.

    The checks read it for each side of their pairs, so the scan and the event joins run once.
    """
    return store_table(measurement_table(t).select(*qc.CHECKED_COLUMNS, *more), "measurements")


def keyed_lines(t: Tables, profile=profiles.TA, legacy: bool = False) -> DataFrame:
    """Field lines with an event and their project, location and base IDs."""
    df = legacy_field_lines(t, profile) if legacy else field_lines(t)
    return act.compose_ids(df.withColumn("custody_id", F.col("client_sample_id")), profile)


def legacy_lines(t: Tables, profile=profiles.TA) -> DataFrame:
    """Field lines of samples taken before the field register began; undated lines are left out."""
    dated = lines.with_dates(lines.with_bottle(lines.drop_lab_controls(t.lab_rows)))
    return dated.filter(F.col("collection_day") < profile.register_start)


def legacy_field_lines(t: Tables, profile=profiles.TA) -> DataFrame:
    """`legacy_lines` with the events that the published history gives their whole sample IDs."""
    xw = lines.legacy_events(t.prior_results, profile.history_lab_id)
    linked = lines.attach_events(legacy_lines(t, profile), xw, "inner", on="client_sample_id")
    return lines.with_event_parts(lines.recode_vocabulary(linked))


def activities_long(t: Tables, profile=profiles.TA) -> DataFrame:
    return act.build_activities(keyed_lines(t, profile))


# ---- jobs -------------------------------------------------------------------------------


def drop_lab_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines without the lab's own control samples."""
    t = Tables(spark, folder)
    return lines.drop_lab_controls(t.lab_rows).select(
        *LINE_ID, "sample_type_desc", "client_sample_id", "analyte", "result"
    )


def sample_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines per trimmed sample type, most frequent first."""
    t = Tables(spark, folder)
    return (
        t.lab_rows.groupBy(text.ws_trim("sample_type_desc").alias("sample_type_desc"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("sample_type_desc"))
    )


def bottle_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The bottle number in each delivered client sample ID."""
    t = Tables(spark, folder)
    return t.lab_rows.select(*LINE_ID, "client_sample_id", text.bottle_number("client_sample_id").alias("bottle"))


def recode_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Medium, characteristic and fraction of each line in the standard vocabulary."""
    t = Tables(spark, folder)
    return lines.recode_vocabulary(t.lab_rows).select(*LINE_ID, "medium", "characteristic_name", "filtered_fraction")


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Collection and analysis dates of each line as yyyyMMdd and HH:mm:ss."""
    t = Tables(spark, folder)
    return lines.with_dates(t.lab_rows).select(*LINE_ID, "collection_day", "analysis_day", "analysis_time")


def event_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Each field event with each of its bottles."""
    t = Tables(spark, folder)
    return lines.event_crosswalk(t.field_events, t.event_bottles)


def split_event_name(spark: SparkSession, folder: str) -> DataFrame:
    """Site, parent event and activity type of each field event."""
    t = Tables(spark, folder)
    return lines.with_event_parts(t.field_events).select("event_id", "event_name", "site", "parent_event", "activity_type")


def attach_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each field line with its event through the bottle number (unmatched lines kept)."""
    t = Tables(spark, folder)
    xw = lines.event_crosswalk(t.field_events, t.event_bottles)
    return lines.attach_events(lines.drop_lab_controls(t.lab_rows), xw, "left").select(
        *LINE_ID, "bottle", "event_id", "event_name", "notes"
    )


def unmatched_bottles(spark: SparkSession, folder: str) -> DataFrame:
    """Field lines that find no field event, because the bottle number is unreadable or unknown.

    These lines cannot enter a deliverable; they are listed so the field register or the
    lab's sample IDs can be corrected before a run.
    """
    t = Tables(spark, folder)
    lost = lines.unmatched_lines(t.lab_rows, t.field_events, t.event_bottles)
    return lost.select(*LINE_ID, "client_sample_id", "bottle", "reason")


def compose_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Project, location and base activity IDs of each field line with an event."""
    return keyed_lines(Tables(spark, folder)).select(*LINE_ID, "project_id", "location_id", "base_id")


def sequence_activity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based sequence of the custody IDs that share a base ID."""
    cands = act.activity_candidates(keyed_lines(Tables(spark, folder)))
    return act.sequence_activity_ids(cands).select(
        "base_id", "custody_id", "event_name", F.col("n").cast("int").alias("n")
    )


def build_activities_long(spark: SparkSession, folder: str) -> DataFrame:
    """Activities of the long deliverable: one per site, day, medium and client sample ID."""
    return activities_long(Tables(spark, folder)).select(
        "activity_id",
        "location_id",
        "activity_type",
        "medium",
        "activity_start_date",
        "additional_location_info",
        "custody_id",
        "activity_comment",
    )


def attach_activity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The activity ID of each field line with an event."""
    t = Tables(spark, folder)
    keyed = keyed_lines(t)
    return act.attach_activity_ids(keyed, act.build_activities(keyed)).select(*LINE_ID, "activity_id")


def build_locations(spark: SparkSession, folder: str) -> DataFrame:
    """One location per site named in an activity ID, with site attributes."""
    t = Tables(spark, folder)
    return act.build_locations(activities_long(t), t.site_list)


def convert_units(spark: SparkSession, folder: str) -> DataFrame:
    """Values and limits of every delivered line in reporting units."""
    t = Tables(spark, folder)
    conv = lines.convert_units(lines.recode_vocabulary(t.lab_rows), t.unit_factors)
    return conv.select(*LINE_ID, "value", "mdl", "lql", "result_unit", "lab_reported")


def classify_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detection condition and censored value of every converted line."""
    t = Tables(spark, folder)
    conv = lines.convert_units(lines.recode_vocabulary(t.lab_rows), t.unit_factors)
    return lines.classify_detection(conv).select(
        *LINE_ID, "condition", "result_value", F.col("censor_comment").alias("comment")
    )


def attach_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting method of each field line, matched without regard to case."""
    t = Tables(spark, folder)
    field = lines.recode_vocabulary(lines.drop_lab_controls(t.lab_rows))
    return attach_method_ids(field, t.method_map).select(*LINE_ID, "analytical_method_id")


def attach_method_ids(df: DataFrame, method_map: DataFrame) -> DataFrame:
    """Left join the method lookup on lower-cased analyte, medium, fraction and lab method."""
    mm = method_map.select(
            F.lower("analyte").alias("_an"),
            F.lower("matrix").alias("_ma"),
            F.lower("prep_type").alias("_pr"),
            F.lower("analysis_method").alias("_me"),
            F.col("equis_method").alias("analytical_method_id"),
        )
    cond = (
        (F.lower(df["characteristic_name"]) == mm["_an"])
        & (F.lower(df["medium"]) == mm["_ma"])
        & (F.lower(df["filtered_fraction"]) == mm["_pr"])
        & (F.lower(df["analysis_method"]) == mm["_me"])
    )
    return df.join(mm, cond, "left").drop("_an", "_ma", "_pr", "_me")


def flag_replicates(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate check: both members of disagreeing sample/replicate pairs get a message."""
    meas = checked_table(Tables(spark, folder))
    return qc.flag_replicates(meas).select(
        *LINE_ID, "event_name", "characteristic_name", "filtered_fraction", "medium", "dup_flag"
    )


def flag_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Blank check: a sample and its field blank are flagged when the blank shows the analyte."""
    meas = checked_table(Tables(spark, folder))
    return qc.flag_blanks(meas).select(*LINE_ID, "event_name", "characteristic_name", "filtered_fraction", "blank_flag")


def flag_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Fraction check: dissolved and total of one bottle where the dissolved exceeds the total."""
    meas = checked_table(Tables(spark, folder))
    return qc.flag_fractions(meas).select(
        *LINE_ID, "bottle", "characteristic_name", "filtered_fraction", "fraction_flag"
    )


def unpaired_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Bottles where a fraction rule finds only one of its two sides."""
    return qc.unpaired_fractions(checked_table(Tables(spark, folder)))


def translate_lab_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Standard codes of the lab flags, pooled per result key."""
    t = Tables(spark, folder)
    return lab_flags.translate_lab_flags(field_lines(t), t.flag_map).select(*LINE_ID, "source_flags")


def undefined_lab_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Lab flags without a translation and how many delivered lines carry each."""
    t = Tables(spark, folder)
    return lab_flags.undefined_lab_flags(t.lab_rows, t.flag_map)


def pivot_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per result key, a map from every producible standard code to its message or ''."""
    t = Tables(spark, folder)
    return lab_flags.pivot_flags(field_lines(t), t.flag_map, t.qualifier_codes)


def qc_table(t: Tables, profile=profiles.TA) -> DataFrame:
    """Measurements with all three QC flags, lab codes, qualifier and comment."""
    meas = checked_table(t, "censor_comment", *(c for c in ("flag", *lab_flags.RESULT_KEY) if c not in qc.CHECKED_COLUMNS))
    codes = lab_flags.measurement_codes(meas, t.flag_map)
    flagged = qc.flag_all(meas, profile, extra=(codes,))
    flagged = flagged.withColumn("source_flags", F.array_join("codes", ", "))
    code_msgs = lab_flags.code_messages(t.flag_map, t.qualifier_codes)
    return lab_flags.resolve_qualifier(flagged, code_msgs, profile.priority)


def resolve_qualifier(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifier and comment of each measurement from all QC and lab messages."""
    return qc_table(Tables(spark, folder)).select(*LINE_ID, "result_qualifier", "result_comment")


def detection_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each analyte is detected at each site across all deliveries."""
    meas = measurement_table(Tables(spark, folder))
    return meas.groupBy("site", "characteristic_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("condition") != profiles.NOT_DETECTED, 1)).alias("n_detected"),
    )


def replicate_rpd_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of replicate RPD per analyte, over quantified pairs.

    Pairs are formed on distinct measurements and weighted by how many delivered copies
    each side has, so the count is that of line pairs.
    """
    meas = checked_table(Tables(spark, folder))
    copies = meas.groupBy(*lines.MEASUREMENT_KEY).agg(F.count(F.lit(1)).alias("copies"))
    pairs = qc.replicate_pairs(meas).filter(
        (F.col("p_condition") == profiles.QUANTIFIED)
        & (F.col("r_condition") == profiles.QUANTIFIED)
        & F.col("rpd").isNotNull()
        & ~F.isnan("rpd")
        & (F.abs("rpd") != float("inf"))
    )
    for side in ("p_", "r_"):
        c = copies.select(*[F.col(k).alias(f"{side}{k}") for k in lines.MEASUREMENT_KEY], F.col("copies").alias(f"{side}copies"))
        pairs = pairs.join(c, [f"{side}{k}" for k in lines.MEASUREMENT_KEY])
    weighted = pairs.withColumn("line_pairs", F.col("p_copies") * F.col("r_copies"))
    return numbers.weighted_percentiles(weighted, "characteristic_name", "rpd", "line_pairs", p50=50, p90=90)


def qc_flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of field results flagged by each QC check per site and collection year."""
    t = Tables(spark, folder)
    flagged = qc.flag_all(checked_table(t, "site", "collection_ts"))

    def nonempty(c):
        return F.count(F.when(F.coalesce(F.col(c), F.lit("")) != "", 1))

    return flagged.groupBy("site", F.year("collection_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n_results"),
        nonempty("dup_flag").alias("n_dup"),
        nonempty("blank_flag").alias("n_blank"),
        nonempty("fraction_flag").alias("n_fraction"),
    )


def deliverable_names(spark: SparkSession, folder: str, profile=profiles.TA) -> DataFrame:
    """Name of each long deliverable file by the collection year(s) of its field lines."""
    t = Tables(spark, folder)
    field = lines.with_dates(lines.drop_lab_controls(t.lab_rows))
    years = field.select(
        text.source_stem("source_file").alias("source_stem"), F.year("collection_ts").alias("year")
    ).filter(F.col("year").isNotNull()).distinct()
    return years.withColumn("name", F.concat(F.lit(profile.deliverable_prefix), F.col("year").cast("string")))
