"""The lookup bundle of one lab, with required-column checks and an issues table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labqc.sources.tables import read_table

# Columns each lookup must provide.
REQUIRED_COLUMNS = {
    "site_list": ("site_name", "alias", "latitude", "longitude", "huc8", "huc12", "state_code", "county_name"),
    "field_events": ("event_id", "event_name", "notes"),
    "event_bottles": ("event_id", "sample_number"),
    "unit_factors": (
        "result_value_units", "medium", "sample_fraction", "parameter_name", "conversion", "operation", "factor",
        "final_value_units", "group_name",
    ),
    "method_map": ("analyte", "matrix", "prep_type", "analysis_method", "equis_method"),
    "flag_map": ("lab_flag", "std_flags"),
    "qualifier_codes": ("lookup_code", "remark"),
    "analyte_limits": (
        "analysis", "analyte_code", "characteristic_name", "filtered_fraction", "group_name", "mdl", "lql",
        "start_date", "end_date",
    ),
}

SHARED = ("site_list", "field_events", "event_bottles")
LAB_TABLES = {
    "TA": SHARED + ("unit_factors", "method_map", "flag_map", "qualifier_codes"),
    "CCAL": SHARED + ("analyte_limits",),
}

# Key of each lookup; a repeated key multiplies the rows that join to it (a bottle listed
# twice in the register gives its lines twice, once per event).
LOOKUP_KEYS = {
    "event_bottles": ("sample_number",),
    "field_events": ("event_name",),
    "site_list": ("site_name",),
    "unit_factors": ("result_value_units", "medium", "sample_fraction", "parameter_name"),
    "method_map": ("analyte", "matrix", "prep_type", "analysis_method"),
    "flag_map": ("lab_flag",),
    "qualifier_codes": ("lookup_code",),
}
CASE_INSENSITIVE_KEYS = ("method_map",)


class MissingColumns(ValueError):
    """A lookup lacks columns the pipeline needs."""


@dataclass
class LookupBundle:
    lab: str
    tables: dict

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def load_lookups(spark: SparkSession, folder: str, lab: str) -> LookupBundle:
    """Load and check the lookups of one lab; an unknown lab or a missing column is an error."""
    if lab not in LAB_TABLES:
        raise ValueError(f"Unknown lab {lab!r}; expected one of {sorted(LAB_TABLES)}")
    tables = {}
    for name in LAB_TABLES[lab]:
        df = read_table(spark, folder, name)
        missing = [c for c in REQUIRED_COLUMNS[name] if c not in df.columns]
        if missing:
            raise MissingColumns(f"lookup {name} lacks required column(s) {missing}")
        tables[name] = df
    return LookupBundle(lab, tables)


def table_counts(bundle: LookupBundle) -> DataFrame:
    """One row per loaded table: its name and row count."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
             for n, df in bundle.tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_issues(bundle: LookupBundle) -> DataFrame:
    """Repeated lookup keys and overlapping validity ranges, as (table_name, issue, detail)."""
    issues = []
    for name, key in LOOKUP_KEYS.items():
        if name not in bundle.tables:
            continue
        df = bundle[name]
        cols = [F.lower(k).alias(k) if name in CASE_INSENSITIVE_KEYS else F.col(k) for k in key]
        rep = df.select(*cols).groupBy(*key).count().filter(F.col("count") > 1)
        issues.append(
            rep.select(
                F.lit(name).alias("table_name"),
                F.lit("repeated key").alias("issue"),
                F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("NA")) for k in key]).alias("detail"),
            )
        )
    if "analyte_limits" in bundle.tables:
        issues += limit_range_issues(bundle["analyte_limits"])
    out = issues[0]
    for p in issues[1:]:
        out = out.unionByName(p)
    return out


def limit_range_issues(analyte_limits: DataFrame) -> list[DataFrame]:
    """Overlapping and missing validity periods of the limits of each analyte code.

    Overlap: two ranges of one code that share a day (an open end runs forever); the
    pair is named in (start, end, analysis) order. Gap: days between the latest end so
    far and the next start of the same code. The lookup is tiny; the self join is an
    equi-join on the code and the window is partitioned by code.
    """
    far = F.lit("9999-12-31").cast("date")
    lim = analyte_limits.select(
        "analyte_code", "analysis", "start_date", F.coalesce("end_date", far).alias("end_date")
    ).withColumn("_order", F.struct("start_date", "end_date", "analysis"))
    a, b = lim.alias("a"), lim.alias("b")
    overlap = a.join(
        b,
        (F.col("a.analyte_code") == F.col("b.analyte_code"))
        & (F.col("a._order") < F.col("b._order"))
        & (F.col("a.start_date") <= F.col("b.end_date"))
        & (F.col("b.start_date") <= F.col("a.end_date")),
    ).select(
        F.lit("analyte_limits").alias("table_name"),
        F.lit("overlapping validity").alias("issue"),
        F.concat_ws(" | ", "a.analyte_code", "a.analysis", "b.analysis").alias("detail"),
    )
    w = Window.partitionBy("analyte_code").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    prev_end = lim.withColumn("_prev_end", F.max("end_date").over(w))
    gap = prev_end.filter(F.col("start_date") > F.date_add("_prev_end", 1)).select(
        F.lit("analyte_limits").alias("table_name"),
        F.lit("validity gap").alias("issue"),
        F.concat_ws(
            " | ",
            "analyte_code",
            F.date_format(F.date_add("_prev_end", 1), "yyyy-MM-dd"),
            F.date_format(F.date_sub("start_date", 1), "yyyy-MM-dd"),
        ).alias("detail"),
    )
    return [overlap, gap]
