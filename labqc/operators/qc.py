"""Cross-row quality-control checks on the measurement table.

Each check pairs measurements (a sample with its field replicate, a sample with its
field blank, a dissolved part with its total), labels each pair with the first rule
that holds, gives the label to *both* members and aggregates the distinct labels of
each measurement in rule order. Checks never add or remove measurement rows.

Pairing is an equi-join on the event (or bottle) key, so it shuffles on that key and
scales with the data; there is no cross join and no collection of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labqc import messages, profiles
from labqc.functions import numbers
from labqc.operators.lines import MEASUREMENT_KEY

PAIR_ATTRS = ("characteristic_name", "filtered_fraction", "medium")
# Everything that the checks read of a measurement.
CHECKED_COLUMNS = (
    *MEASUREMENT_KEY, *PAIR_ATTRS, "event_name", "parent_event", "activity_type", "bottle", "group_name", "condition",
    "result_value", "lql", "lab_batch_id",
)


def _side(df: DataFrame, event_col: str, prefix: str, extra: tuple) -> DataFrame:
    cols = [F.col(event_col).alias("_event")] + [F.col(c) for c in PAIR_ATTRS]
    cols += [F.col(k).alias(f"{prefix}{k}") for k in MEASUREMENT_KEY]
    cols += [F.col(c).alias(f"{prefix}{c}") for c in extra]
    return df.select(*cols)


def _member_labels(pairs: DataFrame, rank: str, left: str, right: str, out: str, texts) -> DataFrame:
    """Give each pair's rank to both members and join each member's distinct ranks as text."""
    def member(prefix):
        return F.struct(*[F.col(f"{prefix}{k}").alias(k) for k in MEASUREMENT_KEY], F.col(rank).alias("rank"))

    members = pairs.filter(F.col(rank).isNotNull()).select(F.inline(F.array(member(left), member(right))))
    table = F.array(*[F.lit(t) for t in texts])
    return members.groupBy(*MEASUREMENT_KEY).agg(
        F.array_join(F.transform(F.array_sort(F.collect_set("rank")), lambda r: F.element_at(table, r)), "").alias(out)
    )


def _attach(meas: DataFrame, labels: DataFrame, out: str) -> DataFrame:
    return meas.join(labels, list(MEASUREMENT_KEY), "left").withColumn(out, F.coalesce(F.col(out), F.lit("")))


def distinct_measurements(meas: DataFrame, group_col: str = "group_name") -> DataFrame:
    """One row per measurement that can pair, with the columns that pairs read; exact repeated lines pair and flag alike.

    Measurements are dealt by event and analyte once. Repeats are dropped and pairs are joined where the rows then are.
    The columns travel as one struct, so that both sides of the replicate and blank pairs need the same shuffle,
    which Spark then does once. As single columns, each side would read others and shuffle on its own.
    """
    place = ("event_name", *PAIR_ATTRS)
    read = ("parent_event", "activity_type", "result_value", "condition", "lql", group_col)
    row = F.struct(*[c for c in read if c in meas.columns])
    dealt = meas.filter(" AND ".join(f"{c} IS NOT NULL" for c in place)).select(*place, *MEASUREMENT_KEY, row.alias("row")).repartition(*place)
    return dealt.groupBy(*place, *MEASUREMENT_KEY).agg(F.first("row").alias("row")).select(*place, *MEASUREMENT_KEY, "row.*")


def replicate_pairs(meas: DataFrame, group_col: str = "group_name", group_from: str = "parent") -> DataFrame:
    """Each field replicate with each parent measurement (same parent event and analyte).

    Columns p_* describe the parent, r_* the replicate; `group` is the analyte group of
    the parent (`group_from="parent"`) or of the replicate (`"replicate"`).
    """
    uniq = distinct_measurements(meas, group_col)
    extra = ("result_value", "condition", "lql", group_col)
    reps = _side(uniq.filter(F.col("activity_type") == profiles.FIELD_REPLICATE), "parent_event", "r_", extra)
    pars = _side(uniq, "event_name", "p_", extra)
    pairs = reps.join(pars, ["_event", *PAIR_ATTRS])
    side = "p_" if group_from == "parent" else "r_"
    pairs = pairs.withColumnRenamed(f"{side}{group_col}", "group")
    return pairs.withColumn("rpd", numbers.relative_percent_difference("p_result_value", "r_result_value"))


def replicate_rank(profile: profiles.LabProfile = profiles.TA):
    """Rank (1-5) of the first replicate rule that holds for a pair, else null."""
    limits = dict(profile.rpd_limits)
    both = (F.col("p_condition") == profiles.QUANTIFIED) & (F.col("r_condition") == profiles.QUANTIFIED)
    rpd, group = F.col("rpd"), F.col("group")
    special = F.coalesce(group.isin(*limits), F.lit(False))
    p_v, r_v = F.col("p_result_value"), F.col("r_result_value")
    one_quantified = (p_v.isNull() & (r_v > 2 * F.col("r_lql"))) | (r_v.isNull() & (p_v > 2 * F.col("p_lql")))
    nd, bq = profiles.NOT_DETECTED, profiles.BELOW_QUANT
    one_detected = ((F.col("p_condition") == nd) & (F.col("r_condition") == bq)) | (
        (F.col("p_condition") == bq) & (F.col("r_condition") == nd)
    )
    return (
        F.when(both & (rpd > profile.default_rpd_limit) & ~special, 1)
        .when(both & (rpd > limits.get("Metal", 30.0)) & (group == "Metal"), 2)
        .when(both & (rpd > limits.get("Nutrient", 30.0)) & (group == "Nutrient"), 3)
        .when(one_quantified, 4)
        .when(one_detected, 5)
    )


def replicate_labels(meas: DataFrame, profile=profiles.TA, group_col: str = "group_name",
                     group_from: str = "parent") -> DataFrame:
    """dup_flag per measurement identity (only identities with a message)."""
    pairs = replicate_pairs(meas, group_col, group_from).withColumn("_rank", replicate_rank(profile))
    return _member_labels(pairs, "_rank", "p_", "r_", "dup_flag", messages.REPLICATE_MESSAGES)


def flag_replicates(meas: DataFrame, profile=profiles.TA, group_col: str = "group_name",
                    group_from: str = "parent") -> DataFrame:
    """Add dup_flag: replicate messages of all pairs of the measurement, in rule order, or ''."""
    return _attach(meas, replicate_labels(meas, profile, group_col, group_from), "dup_flag")


def blank_pairs(meas: DataFrame) -> DataFrame:
    """Each field blank with each measurement of its parent event (same analyte)."""
    uniq = distinct_measurements(meas)
    extra = ("result_value", "condition")
    blanks = _side(uniq.filter(F.col("activity_type") == profiles.FIELD_BLANK), "parent_event", "b_", extra)
    samples = _side(uniq, "event_name", "s_", extra)
    return blanks.join(samples, ["_event", *PAIR_ATTRS])


def blank_rank():
    """Rank (1-4) of the first blank rule that holds; a Not Detected blank never flags."""
    b_c, s_c = F.col("b_condition"), F.col("s_condition")
    dq = profiles.QUANTIFIED
    return (
        F.when(b_c == profiles.BELOW_QUANT, 1)
        .when((b_c == dq) & (s_c != dq), 2)
        .when((b_c == dq) & (F.col("s_result_value") < 5 * F.col("b_result_value")), 3)
        .when(b_c == dq, 4)
    )


def blank_labels(meas: DataFrame) -> DataFrame:
    pairs = blank_pairs(meas).withColumn("_rank", blank_rank())
    return _member_labels(pairs, "_rank", "b_", "s_", "blank_flag", messages.BLANK_MESSAGES)


def flag_blanks(meas: DataFrame) -> DataFrame:
    """Add blank_flag: blank messages of all pairs of the measurement, in rule order, or ''."""
    return _attach(meas, blank_labels(meas), "blank_flag")


def fraction_rules_frame(spark: SparkSession, profile=profiles.TA) -> DataFrame:
    """The profile's fraction rules in long form: one row per rule and role (part or whole).

    Each row carries the rule's three message texts with both analyte labels filled in.
    """
    rows = []
    for idx, rule in enumerate(profile.fraction_rules, start=1):
        part = f"{rule.part_name}, {rule.part_fraction}"
        whole = f"{rule.whole_name}, {rule.whole_fraction}"
        texts = [m.format(part=part, whole=whole) for m in messages.FRACTION_MESSAGES]
        rows.append((idx, "part", 1, rule.part_name, rule.part_fraction, rule.whole_fraction, *texts))
        rows.append((idx, "whole", 0, rule.whole_name, rule.whole_fraction, rule.part_fraction, *texts))
    schema = (
        "rule_idx int, role string, role_order int, characteristic_name string, filtered_fraction string, "
        "other_fraction string, msg1 string, msg2 string, msg3 string"
    )
    return spark.createDataFrame(rows, schema)


def with_copy_no(meas: DataFrame) -> DataFrame:
    """Number exact repeats of one measurement identity 1, 2, ... so each row is addressable."""
    w = Window.partitionBy(*MEASUREMENT_KEY).orderBy("lab_batch_id")
    return meas.withColumn("copy_no", F.row_number().over(w))


def fraction_roles(meas: DataFrame, profile=profiles.TA) -> DataFrame:
    """Measurements that take part in a fraction rule, one row per rule and role."""
    spark = meas.sparkSession
    rules = F.broadcast(fraction_rules_frame(spark, profile))
    water = meas.filter(F.col("medium").isin(*profile.fraction_media) & F.col("bottle").isNotNull())
    return water.join(rules, ["characteristic_name", "filtered_fraction"])


def fraction_pairs(roles: DataFrame) -> DataFrame:
    """Pair parts with wholes of one bottle and rule; repeats pair by lab batch order.

    Each pair has the structs `part` and `whole`, with the measurement, its copy number and the values that rules
    read. Copies are numbered and paired where the first shuffle puts the rows of a bottle and rule.
    """
    place = ("bottle", "rule_idx")
    copies = Window.partitionBy(*place, "role", *MEASUREMENT_KEY).orderBy("lab_batch_id")
    numbered = roles.repartition(*place).withColumn("copy_no", F.row_number().over(copies))
    order = [F.asc_nulls_last("lab_batch_id")] + [F.col(k) for k in MEASUREMENT_KEY] + [F.col("copy_no")]
    occ = F.row_number().over(Window.partitionBy(*place, "role").orderBy(*order))
    member = F.struct(*MEASUREMENT_KEY, "copy_no", "role_order", "result_value", "condition", "lql")
    sides = [F.first(F.when(F.col("role") == role, member), ignorenulls=True).alias(role) for role in ("part", "whole")]
    return numbered.withColumn("occ", occ).groupBy(*place, "occ").agg(*sides).dropna(subset=["part", "whole"])


def fraction_rank():
    """Rank (1-3) of the first fraction rule that holds for a part and its whole."""
    pv, wv = F.col("part_result_value"), F.col("whole_result_value")
    pc, wc = F.col("part_condition"), F.col("whole_condition")
    return (
        F.when(pv - wv > F.col("whole_lql"), 1)
        .when((pc == profiles.QUANTIFIED) & (wc != profiles.QUANTIFIED), 2)
        .when((pc == profiles.BELOW_QUANT) & (wc == profiles.NOT_DETECTED), 3)
    )


FRACTION_COLUMNS = (
    "bottle", "characteristic_name", "filtered_fraction", "medium", "result_value", "condition", "lql", "lab_batch_id",
)


def fraction_labels(meas: DataFrame, profile=profiles.TA) -> DataFrame:
    """fraction_flag per measurement copy (copy_no as in with_copy_no), only copies with a
    message: whole-side messages first, then part-side, each in rule order.

    Only the narrow columns the rules read are kept, and copies are numbered after the
    rule filter, so the windows of this check move small rows. Copies of one
    measurement are identical rows, so numbering them here or on the full rows assigns
    the same messages to the same kind of row.
    """
    narrow = meas.select(*MEASUREMENT_KEY, *FRACTION_COLUMNS)
    pairs = fraction_pairs(fraction_roles(narrow, profile).drop("msg1", "msg2", "msg3"))
    read = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("part", "whole") for c in ("result_value", "condition", "lql")]
    ranked = pairs.select("rule_idx", "part", "whole", *read).withColumn("_rank", fraction_rank()).filter(F.col("_rank").isNotNull())
    texts = fraction_rules_frame(meas.sparkSession, profile).filter("role = 'part'").select("rule_idx", F.array("msg1", "msg2", "msg3").alias("texts"))
    ranked = ranked.join(F.broadcast(texts), "rule_idx").withColumn("msg", F.element_at("texts", F.col("_rank")))
    row_key = [*MEASUREMENT_KEY, "copy_no"]
    labelled = ranked.select("rule_idx", "msg", F.inline(F.array("part", "whole"))).select(
        *row_key, F.struct("role_order", "rule_idx", "msg").alias("m")
    )
    return labelled.groupBy(*row_key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("m")), lambda m: m["msg"]), "").alias("fraction_flag")
    )


def flag_fractions(meas: DataFrame, profile=profiles.TA) -> DataFrame:
    """Add fraction_flag: whole-side messages first, then part-side, each in rule order, or ''."""
    row_key = [*MEASUREMENT_KEY, "copy_no"]
    out = with_copy_no(meas).join(fraction_labels(meas, profile), row_key, "left")
    return out.withColumn("fraction_flag", F.coalesce("fraction_flag", F.lit("")))


def measurement_labels(meas: DataFrame, profile=profiles.TA, group_from: str = "parent", extra: tuple = ()) -> DataFrame:
    """All QC messages of each measurement in one narrow table keyed by the measurement.

    Columns: dup_flag, blank_flag, fraction_flags (copy number -> message) and the
    columns of any `extra` tables (each keyed by the measurement; rows of one
    key are alike). Every part is computed from narrow projections, so the wide measurement rows
    are joined only once, to this table.
    """
    key = list(MEASUREMENT_KEY)
    frac = fraction_labels(meas, profile).select(
        *key, F.struct("copy_no", "fraction_flag").alias("_frac")
    )
    parts = [
        replicate_labels(meas, profile, group_from=group_from),
        blank_labels(meas),
        frac,
        *extra,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    aggs = [F.max("dup_flag").alias("dup_flag"), F.max("blank_flag").alias("blank_flag"),
            F.map_from_entries(F.collect_list("_frac")).alias("fraction_flags")]
    for e in extra:
        aggs += [F.first(c, ignorenulls=True).alias(c) for c in e.columns if c not in key]
    return out.groupBy(*key).agg(*aggs)


def flag_all(meas: DataFrame, profile=profiles.TA, group_from: str = "parent", extra: tuple = ()) -> DataFrame:
    """Measurements with dup_flag, blank_flag and fraction_flag ('' when none) and `extra` columns.

    The copy numbering partitions the wide rows by measurement once; the narrow label
    table is grouped by the same key, so the single join back needs no further shuffle
    of the wide rows.
    """
    labels = measurement_labels(meas, profile, group_from, extra)
    out = with_copy_no(meas).join(labels, list(MEASUREMENT_KEY), "left")
    return out.withColumns(
        {
            "dup_flag": F.coalesce("dup_flag", F.lit("")),
            "blank_flag": F.coalesce("blank_flag", F.lit("")),
            "fraction_flag": F.coalesce(F.try_element_at("fraction_flags", F.col("copy_no")), F.lit("")),
        }
    ).drop("fraction_flags")


def unpaired_fractions(meas: DataFrame, profile=profiles.TA) -> DataFrame:
    """Bottles where a rule finds a part without its whole, or a whole without its part.

    One row per (bottle, characteristic_name, missing_side); repeats count once. This is
    the issues table of the fraction check: those rows stay in the results, unflagged.
    """
    per_rule = fraction_roles(meas, profile).groupBy("bottle", "rule_idx").agg(F.min("role").alias("role"), F.max("role").alias("_last"))
    lonely = per_rule.filter(F.col("role") == F.col("_last"))
    # A rule names one analyte for each role.
    rules = fraction_rules_frame(meas.sparkSession, profile).select("rule_idx", "role", "characteristic_name", F.col("other_fraction").alias("missing_side"))
    return lonely.join(F.broadcast(rules), ["rule_idx", "role"]).select("bottle", "characteristic_name", "missing_side").distinct()
