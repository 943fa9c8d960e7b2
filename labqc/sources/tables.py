"""Reading the stored tables of one data folder.

A data folder holds one Parquet dataset per table, named `<table>.parquet`. Every
table is read lazily, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LAB_TABLES = (
    "lab_rows",
    "sheet_cells",
    "field_events",
    "event_bottles",
    "prior_results",
    "analyte_limits",
    "unit_factors",
    "method_map",
    "flag_map",
    "qualifier_codes",
    "site_list",
    "header_map",
    "lab_csv_files",
    "project_list",
    "prior_projects",
    "prior_locations",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: `Tables(spark, folder).lab_rows`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def ordered(self, name: str) -> DataFrame:
        """A table with its stored row order as `row_pos`, for order-sensitive lookups.

        The position is (file path, row within the file), so it orders rows correctly
        when a table is stored as several files.
        """
        return self.spark.read.parquet(table_path(self.folder, name)).selectExpr(
            "*", "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS row_pos"
        )
