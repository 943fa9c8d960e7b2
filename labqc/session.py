"""Session helpers: shared work folders and saved intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session (`spark.checkpoint.dir`, or the context's checkpoint
    folder). Only when neither is set, as in a local test session, a private folder is
    created and registered, so that checkpoint() and written work tables still work.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="labqc-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder below the shared checkpoint folder; `fresh` appends a unique run suffix."""
    path = os.path.join(checkpoint_root(spark), "labqc", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that several branches of one job reuse.

    The table is written once to the shared checkpoint folder (so a lost executor does
    not force a recomputation from the source files) and every branch then reads the
    written copy instead of re-running the scans and joins that produced it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage of a table as materialize does, but keep it as Parquet.

    Readers then load only the columns they need, and Spark knows the table's size when it plans a join.
    """
    path = work_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Tables that are opened within it have their folders listed by a few tasks.

    By default, Spark starts a task for nearly every folder, which takes far longer than listing it.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
