"""Operators on delivered lab lines: filtering, recoding, enrichment and censoring.

The long-format deliverable arrives as one line per measurement. These operators turn
those lines into *measurements*: field lines with their field event, standard
vocabulary, reporting units and detection condition. Everything later (activities,
QC checks, results) starts from the measurement table built by `measurements`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labqc import messages, profiles
from labqc.functions import dates, numbers, text

# Identity of one measurement: the delivered line, the event it was matched to and the
# unit-factor row it was converted with. Exact repeated lines share an identity.
MEASUREMENT_KEY = ("source_file", "line_no", "event_id", "uf_id")

# Standard vocabulary: output column, input column, value replacements.
RECODES = (
    ("medium", "matrix", {"Solid": "Sediment"}),
    ("characteristic_name", "analyte", {"Percent Moisture": "Moisture content"}),
    ("filtered_fraction", "prep_type", {"Total/NA": "Total"}),
)


def drop_lab_controls(lines: DataFrame, controls=profiles.LAB_CONTROL_TYPES) -> DataFrame:
    """Field lines: drop the lab's own control samples, keeping lines of unknown type.

    The sample type is compared after trimming and with exact case; a null type is kept.
    """
    return lines.filter(text.not_in(text.ws_trim("sample_type_desc"), controls))


def recode_vocabulary(lines: DataFrame) -> DataFrame:
    """Add medium, characteristic_name and filtered_fraction in the standard vocabulary."""
    cols = {}
    for out, src, mapping in RECODES:
        expr = F.col(src)
        for old, new in mapping.items():
            expr = F.when(F.col(src) == old, F.lit(new)).otherwise(expr)
        cols[out] = expr
    return lines.withColumns(cols)


def with_bottle(lines: DataFrame) -> DataFrame:
    """Add the bottle number found in the client sample ID."""
    return lines.withColumn("bottle", text.bottle_number("client_sample_id"))


def event_crosswalk(field_events: DataFrame, event_bottles: DataFrame) -> DataFrame:
    """Each field event with each of its bottles; an event without bottles keeps one row."""
    return field_events.join(event_bottles, "event_id", "left").select(
        "event_id", "sample_number", "event_name", "notes"
    )


def legacy_crosswalk(published: DataFrame, lab_id: str) -> DataFrame:
    """Sample numbers of one lab with the events and notes that the published history gives them."""
    return published.filter(F.col("lab_id") == lab_id).select(
        F.col("custody_id").alias("sample_number"),
        F.col("additional_location_info").alias("event_name"),
        F.col("activity_comment").alias("notes"),
    ).distinct()


def legacy_events(published: DataFrame, lab_id: str) -> DataFrame:
    """`legacy_crosswalk` with an event ID made from each row, in the shape of `event_crosswalk`."""
    xw = legacy_crosswalk(published, lab_id)
    return xw.withColumn("event_id", F.xxhash64("sample_number", "event_name", "notes"))


def with_event_parts(df: DataFrame, event_col: str = "event_name") -> DataFrame:
    """Add site, parent event and activity type derived from the event name."""
    return df.withColumns(
        {
            "site": text.event_site(event_col),
            "parent_event": text.parent_event(event_col),
            "activity_type": text.activity_type(event_col),
        }
    )


def attach_events(lines: DataFrame, crosswalk: DataFrame, how: str = "left", on: str = "bottle") -> DataFrame:
    """Give each line its field event through the bottle number, or another column that holds the sample number.

    A null bottle matches nothing. A bottle listed under two events repeats the line,
    once per event. Both sides grow with the data, so no broadcast is forced; adaptive
    execution turns the join into a broadcast when the crosswalk is small at run time.
    Lines without a bottle that a left join keeps are spread over all tasks by a second key.
    """
    lines = with_bottle(lines) if "bottle" not in lines.columns else lines
    xw = crosswalk.select("event_id", F.col("sample_number").alias("_bottle"), "event_name", "notes")
    cond = lines[on] == xw["_bottle"]
    if how == "left":
        # The crosswalk's side is always 0, but no constant, which Spark would take out of the join keys.
        xw = xw.withColumn("_spread", F.length("_bottle") * 0)
        spread = F.when(lines[on].isNull(), F.hash(lines["source_file"], lines["line_no"])).otherwise(0)
        cond &= spread == xw["_spread"]
    return lines.join(xw, cond, how).drop("_bottle", "_spread")


def unit_factor_rows(unit_factors: DataFrame) -> DataFrame:
    """Unit lookup with a stable row identity `uf_id`, so repeated keys stay distinguishable."""
    return unit_factors.withColumn("uf_id", F.xxhash64(*[F.col(c) for c in unit_factors.columns]))


def convert_units(lines: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Convert values and limits to reporting units and read ND as missing.

    Expects recoded lines. The lookup matches on unit, medium, fraction and characteristic
    with exact case; a repeated lookup key repeats the line, once per lookup row. Adds
    value, mdl, lql, result_unit, group_name, uf_id (0 without a match) and lab_reported.
    """
    uf = unit_factor_rows(unit_factors).select(
        F.col("result_value_units").alias("_u"),
        F.col("medium").alias("_m"),
        F.col("sample_fraction").alias("_f"),
        F.col("parameter_name").alias("_p"),
        "conversion",
        "operation",
        "factor",
        "final_value_units",
        "group_name",
        "uf_id",
    )
    cond = (
        (lines["unit"] == uf["_u"])
        & (lines["medium"] == uf["_m"])
        & (lines["filtered_fraction"] == uf["_f"])
        & (lines["characteristic_name"] == uf["_p"])
    )
    j = lines.join(uf, cond, "left")
    convert = F.col("conversion") == "Yes"

    def converted(c):
        return (
            F.when(convert & (F.col("operation") == "*"), c * F.col("factor"))
            .when(convert & (F.col("operation") == "/"), c / F.col("factor"))
            .otherwise(c)
        )

    is_nd = F.coalesce(text.ws_trim("result") == "ND", F.lit(False))
    value = converted(numbers.to_double("result"))
    out = j.withColumns(
        {
            "value": value,
            "mdl": converted(F.col("low_limit")),
            "lql": converted(F.col("high_limit")),
            "result_unit": F.col("final_value_units"),
            "uf_id": F.coalesce(F.col("uf_id"), F.lit(0).cast("long")),
            "is_nd": is_nd,
        }
    )
    out = out.withColumn(
        "lab_reported", F.when(F.col("is_nd"), F.lit("ND")).otherwise(numbers.number_text("value"))
    )
    return out.drop("_u", "_m", "_f", "_p", "conversion", "operation", "factor", "final_value_units")


def classify_detection(df: DataFrame, tol: float = profiles.CENSOR_TOLERANCE) -> DataFrame:
    """Label each value ND, BQ or DQ and censor the values that are not quantified.

    `a << b` is a < b - tol. Not Detected: reported ND, or value << MDL. Below
    quantification: value << LQL. Anything else (null value or null limits included) is
    Detected And Quantified. Adds condition, result_value (the value only when quantified)
    and censor_comment (the lab's value for the two censored cases with a number).
    """
    v, mdl, lql = F.col("value"), F.col("mdl"), F.col("lql")
    is_nd = F.col("is_nd") if "is_nd" in df.columns else F.coalesce(text.ws_trim("result") == "ND", F.lit(False))
    below_mdl = numbers.much_less(v, mdl, tol)
    below_lql = numbers.much_less(v, lql, tol)
    condition = (
        F.when(is_nd | F.coalesce(below_mdl, F.lit(False)), F.lit(profiles.NOT_DETECTED))
        .when(F.coalesce(below_lql, F.lit(False)), F.lit(profiles.BELOW_QUANT))
        .otherwise(F.lit(profiles.QUANTIFIED))
    )
    vt = numbers.number_text(v)
    mdl_msg = messages.BELOW_MDL.split("{value}")
    lql_msg = messages.BELOW_LQL.split("{value}")
    comment = F.when(below_mdl, F.concat(F.lit(mdl_msg[0]), vt, F.lit(mdl_msg[1]))).when(
        below_lql, F.concat(F.lit(lql_msg[0]), vt, F.lit(lql_msg[1]))
    )
    return df.withColumn("condition", condition).withColumns(
        {
            "result_value": F.when(F.col("condition") == profiles.QUANTIFIED, v),
            "censor_comment": comment,
        }
    )


def with_dates(lines: DataFrame) -> DataFrame:
    """Add parsed collection and analysis timestamps and their yyyyMMdd / HH:mm:ss texts."""
    return lines.withColumns(
        {
            "collection_ts": dates.parse_lab_datetime("collection_date"),
            "analysis_ts": dates.parse_lab_datetime("analysis_date"),
        }
    ).withColumns(
        {
            "collection_day": dates.day_text("collection_ts"),
            "analysis_day": dates.day_text("analysis_ts"),
            "analysis_time": dates.time_text("analysis_ts"),
        }
    )


def unmatched_lines(lab_rows: DataFrame, field_events: DataFrame, event_bottles: DataFrame) -> DataFrame:
    """Field lines that find no field event, with the reason.

    A line's bottle number is unreadable (null) or not registered under any event. These
    lines cannot enter a deliverable, so they are reported rather than silently left out.
    """
    xw = event_crosswalk(field_events, event_bottles).select(F.col("sample_number").alias("bottle"))
    field = with_bottle(drop_lab_controls(lab_rows))
    lost = field.join(xw.filter(F.col("bottle").isNotNull()).distinct(), "bottle", "left_anti")
    reason = F.when(F.col("bottle").isNull(), F.lit("unreadable bottle number")).otherwise(
        F.lit("bottle not in register")
    )
    return lost.withColumn("reason", reason)


def field_lines_with_events(
    lab_rows: DataFrame, field_events: DataFrame, event_bottles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Field lines matched to their field events (inner: lines without an event are left out)."""
    xw = event_crosswalk(field_events, event_bottles)
    lines = attach_events(drop_lab_controls(lab_rows), xw, how)
    return with_event_parts(recode_vocabulary(lines))


def measurements(
    lab_rows: DataFrame,
    field_events: DataFrame,
    event_bottles: DataFrame,
    unit_factors: DataFrame,
    tol: float = profiles.CENSOR_TOLERANCE,
) -> DataFrame:
    """The measurement table: field lines with an event, recoded, converted and classified.

    One row per line, event and unit-factor match; exact repeated lines stay repeated.
    """
    lines = field_lines_with_events(lab_rows, field_events, event_bottles)
    return classify_detection(convert_units(with_dates(lines), unit_factors), tol)
