"""Activities, locations and projects of a deliverable.

An activity is one collection: a site, a day, a medium and a custody ID. Its ID is a
base ID (location, day, lab code, medium) plus a zero-based sequence number that tells
apart several custody IDs sharing one base ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labqc import profiles
from labqc.functions import text

ACTIVITY_TUPLE = ("custody_id", "event_name", "notes")


def compose_ids(df: DataFrame, profile=profiles.TA, site_col="site", day_col="collection_day") -> DataFrame:
    """Add project_id, location_id and base_id; missing parts print as NA."""
    org = F.lit(profile.org_code)
    return df.withColumns(
        {
            "project_id": F.lit(profile.project_id),
            "location_id": text.join_id(org, F.col(site_col)),
        }
    ).withColumn(
        "base_id", text.join_id("location_id", F.col(day_col), F.lit(profile.medium_code), F.col("medium"))
    )


def sequence_activity_ids(candidates: DataFrame, scope=()) -> DataFrame:
    """Number distinct (custody_id, event_name, notes) within each base ID, from zero.

    Order: custody ID ascending with nulls last, then event name, then notes (nulls last).
    `scope` adds partition columns, e.g. a deliverable ID when files are numbered apart.
    The window is partitioned by base ID, whose groups are one site-day-medium each.
    """
    w = Window.partitionBy(*scope, "base_id").orderBy(
        F.asc_nulls_last("custody_id"), F.asc_nulls_last("event_name"), F.asc_nulls_last("notes")
    )
    return candidates.withColumn("n", F.row_number().over(w) - 1)


def activity_candidates(lines: DataFrame, scope=()) -> DataFrame:
    """Distinct activities of lines that carry base_id, custody_id and event columns."""
    return lines.select(
        *scope,
        "base_id",
        "location_id",
        "project_id",
        "medium",
        F.col("collection_day").alias("activity_start_date"),
        "custody_id",
        "event_name",
        "notes",
    ).dropDuplicates([*scope, "base_id", "custody_id", "event_name", "notes"])


def build_activities(lines: DataFrame, scope=()) -> DataFrame:
    """One activity per base ID and (custody ID, event, notes), with its activity_id."""
    seq = sequence_activity_ids(activity_candidates(lines, scope), scope)
    return seq.select(
        *scope,
        F.concat_ws("_", "base_id", F.col("n").cast("string")).alias("activity_id"),
        "base_id",
        "project_id",
        "location_id",
        text.activity_type("event_name").alias("activity_type"),
        "medium",
        "activity_start_date",
        F.col("event_name").alias("additional_location_info"),
        "custody_id",
        F.col("notes").alias("activity_comment"),
    )


def attach_activity_ids(lines: DataFrame, activities: DataFrame, scope=()) -> DataFrame:
    """Give each line its activity: same base ID, custody ID, event and notes (nulls equal)."""
    a = activities.select(
        *[F.col(s).alias(f"_a_{s}") for s in scope],
        F.col("base_id").alias("_a_base"),
        F.col("custody_id").alias("_a_custody"),
        F.col("additional_location_info").alias("_a_event"),
        F.col("activity_comment").alias("_a_notes"),
        "activity_id",
    )
    cond = [lines["base_id"] == a["_a_base"]]
    cond += [lines[s] == a[f"_a_{s}"] for s in scope]
    cond += [
        lines["custody_id"].eqNullSafe(a["_a_custody"]),
        lines["event_name"].eqNullSafe(a["_a_event"]),
        lines["notes"].eqNullSafe(a["_a_notes"]),
    ]
    j = lines.join(a, cond, "inner")
    return j.drop(*[c for c in a.columns if c.startswith("_a_")])


def measurement_activity_ids(lines: DataFrame, activities: DataFrame, key, scope=()) -> DataFrame:
    """activity_id of each line (by `key`, repeated lines too), matched as in attach_activity_ids on a narrow projection."""
    narrow = lines.select(*key, *scope, "base_id", "custody_id", "event_name", "notes")
    return attach_activity_ids(narrow, activities, scope).select(*key, "activity_id")


def split_activity_id(df: DataFrame, col: str = "activity_id") -> DataFrame:
    """Add park_code, location_id and site_name parsed from an activity ID."""
    return df.withColumns(
        {"park_code": text.park_code(col), "location_id": text.location_of_activity(col)}
    ).withColumn("site_name", text.site_of_location("location_id"))


def location_rows(ids: DataFrame, site_list: DataFrame, profile=profiles.TA, keep=()) -> DataFrame:
    """Locations from (park_code, location_id, site_name) rows, with the site's attributes.

    Unknown sites keep null attributes; type, coordinate method and datum are constants.
    """
    sites = site_list.select(
            F.col("site_name").alias("_site"),
            F.col("alias").alias("location_name"),
            "latitude",
            "longitude",
            F.col("huc8").alias("huc8_code"),
            F.col("huc12").alias("huc12_code"),
            "state_code",
            F.col("county_name").alias("county_code"),
        )
    j = ids.join(sites, ids["site_name"] == sites["_site"], "left")
    consts = profile.location_constants
    return j.select(
        *keep,
        "location_id",
        "park_code",
        "location_name",
        "latitude",
        "longitude",
        "huc8_code",
        "huc12_code",
        "state_code",
        "county_code",
        F.lit(consts["Location_Type"]).alias("location_type"),
        F.lit(consts["Lat_Lon_Method"]).alias("lat_lon_method"),
        F.lit(consts["Lat_Lon_Datum"]).alias("lat_lon_datum"),
    )


def build_locations(activities: DataFrame, site_list: DataFrame, profile=profiles.TA, keep=()) -> DataFrame:
    """One location per site named in an activity ID (per `keep` group, e.g. deliverable)."""
    ids = split_activity_id(activities.select(*keep, "activity_id"))
    ids = ids.select(*keep, "park_code", "location_id", "site_name").distinct()
    return location_rows(ids, site_list, profile, keep)


def build_projects(deliverables: DataFrame, projects: DataFrame) -> DataFrame:
    """The project lookup renamed to deliverable columns, repeated once per deliverable.

    `deliverables` has one row per deliverable_id; every project belongs to each of them.
    """
    # Both sides have the same key in all rows, but no constant, which Spark would turn into a nested loop.
    every = deliverables.select("deliverable_id", F.pmod(F.xxhash64("deliverable_id"), F.lit(1)).alias("_all"))
    out = every.join(projects.withColumn("_all", F.pmod(F.xxhash64("project_id"), F.lit(1))), "_all").drop("_all")
    return out.withColumnRenamed("org_code", "#Org_Code")
