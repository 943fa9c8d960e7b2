"""Numeric column expressions: safe parsing, tolerant comparison, RPD and number text.

Lab values are printed into comments and into Lab_Reported_Result, so numbers need a
stable text form: `number_text` writes the shortest decimal that reads back as the
same double.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from labqc.functions.text import col
from labqc.profiles import CENSOR_TOLERANCE


def to_double(c) -> Column:
    """Text read as a double; unreadable text and NaN give null."""
    v = col(c).try_cast("double")
    return F.when(~F.isnan(v), v)


def much_less(a, b, tol: float = CENSOR_TOLERANCE) -> Column:
    """a is less than b by more than the tolerance; null when either is null."""
    return col(a) < col(b) - F.lit(tol)


def relative_percent_difference(a, b) -> Column:
    """|(a - b) / ((a + b) / 2) * 100| in this operation order.

    Unequal values that sum to zero give infinity; equal zeros give null.
    """
    a, b = col(a), col(b)
    num = a - b
    den = (a + b) / F.lit(2.0)
    return F.when(den == 0, F.when(num != 0, F.lit(float("inf")))).otherwise(
        F.abs(F.try_divide(num, den) * F.lit(100.0))
    )


def weighted_percentiles(rows: DataFrame, group: str, value: str, weight: str, **percents: int) -> DataFrame:
    """Per group the sum n of the integer weights and, for each named percent, the least value that covers that share of n.

    Equal values are added up first, so a group takes as many rows as it has distinct values.
    """
    distinct = rows.groupBy(group, value).agg(F.sum(weight).alias("weight"))
    ordered = Window.partitionBy(group).orderBy(value)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = distinct.withColumns({"upto": F.sum("weight").over(ordered), "n": F.sum("weight").over(whole)})
    found = [F.min(F.when(100 * F.col("upto") >= percent * F.col("n"), F.col(value))).alias(name) for name, percent in percents.items()]
    return counted.groupBy(group).agg(F.max("n").alias("n"), *found)


@F.pandas_udf(StringType())
def _shortest_text(values: pd.Series) -> pd.Series:
    """Python's float text: the shortest decimal that reads back as the same double."""
    return values.map(lambda v: None if v != v else repr(v))


def number_text(c) -> Column:
    """Shortest round-trip decimal text of a double, e.g. 100.0, 0.0005, 1e-07, 1.5e+16.

    Fixed notation for decimal exponents -4..15, scientific otherwise; null stays null.
    The JVM's own double-to-text conversion is not always the shortest (Java 17 and
    older), and an exact search built from string functions costs far more than one
    Arrow-batched call that formats a whole column batch in Python.
    """
    x = col(c).cast("double")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == 0, F.lit("0.0"))
        .otherwise(_shortest_text(x))
    )
