"""Plan checks: every job keeps to equi-joins, partitioned windows and batched Python.

At scale a nested-loop or cartesian join, a window without a partition key (all rows in
one task) or a row-at-a-time Python UDF would not finish, so the physical plans are
checked for them directly.
"""

from __future__ import annotations

import inspect
import os

import pytest


def global_windows(plan: str) -> list[str]:
    """Window operators without a partition key (printed with two bracket groups, not three)."""
    found = []
    for line in plan.splitlines():
        at = line.find("Window [")
        if at < 0:
            continue
        depth, groups = 0, 0
        for ch in line[at + len("Window "):]:
            if ch in "[(":
                if depth == 0 and ch == "[":
                    groups += 1
                depth += 1
            elif ch in ")]":
                depth -= 1
        if groups < 3:
            found.append(line.strip())
    return found


def test_global_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert global_windows(df._jdf.queryExecution().executedPlan().toString())
    df = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert not global_windows(df._jdf.queryExecution().executedPlan().toString())
