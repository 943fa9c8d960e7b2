"""Consecutive numbers for sorted rows, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from labqc.session import materialize, store_table


def number_rows(rows: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """Add `position`, each row's place in its group from 0, and `group_rows`, the number of rows in the group.

    The rows are sorted over all tasks by ranges of (group, order), so a hot group spreads over several of
    them. Only one row per range and group is needed to turn places within a range into places within the group.
    `group` must not be null.
    """
    ranged = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    ranked = materialize(ranged.withColumn("_row", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_row", 33))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranked.groupBy(group, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    starts = starts.select(
        group,
        "_range",
        (F.col("_first") - F.coalesce(F.sum("_rows").over(before), F.lit(0))).alias("_shift"),
        F.sum("_rows").over(whole).alias("group_rows"),
    )
    return (
        ranked.join(store_table(starts, "ranges"), [group, "_range"])
        .withColumn("position", F.col("_row") - F.col("_shift"))
        .drop("_row", "_range", "_shift")
    )
