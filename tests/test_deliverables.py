"""Writing deliverables and comparing two versions of one, on small made-up tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from labqc.plans import edd as edd_plan

RESULTS_SCHEMA = (
    "deliverable string, activity_id string, characteristic_name string, filtered_fraction string, "
    "analysis_start_date string, result_text string, result_qualifier string, "
    "result_detection_condition string, method_detection_limit double"
)
RESULTS = [
    ("TA_2021", "MTNW_GLAC_001_20210601_T_Water_0", "Lead", "Total", "20210602", "1.5", None, "Detected And Quantified", 0.1),
    ("TA_2021", "MTNW_GLAC_001_20210601_T_Water_0", "Lead", "Total", "20210603", "1.7", '"', "Detected And Quantified", 0.1),
    ("TA_2021", "MTNW_GLAC_001_20210601_T_Water_1", "Zinc", "Dissolved", "20210602", None, "J-R", "Not Detected", 0.2),
    ("TA_2022", "MTNW_GLAC_002_20220601_T_Water_0", "Zinc", "Total", "20220602", "3", "SUS", "Detected And Quantified", None),
]


@pytest.fixture()
def results(spark):
    return spark.createDataFrame(RESULTS, RESULTS_SCHEMA)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_write_read_back_and_refuse_overwrite(spark, results, fmt):
    tables = {
        name: results.select("deliverable", "activity_id", "result_qualifier", "result_text")
        for name in ("projects", "locations", "activities", "results")
    }
    issues = spark.createDataFrame([("TA_2021", "unpaired fraction", "x")], "deliverable string, issue string, detail string")
    deliverable = edd_plan.Edd(issues=issues, **tables)
    dest = os.path.join(tempfile.mkdtemp(prefix="edd-"), "out")
    edd_plan.write_edd(deliverable, dest, fmt=fmt)
    written = sorted(f for f in os.listdir(os.path.join(dest, "Results")) if f.startswith("edd="))
    assert written == ["edd=TA_2021_edd", "edd=TA_2022_edd"]
    back = edd_plan.read_edd(spark, dest, fmt)["Results"]
    cols = ["deliverable", "activity_id", "result_qualifier", "result_text"]
    want = Counter(tuple(r) for r in results.select(*cols).collect())
    got = Counter(tuple(r) for r in back.select(*cols).collect())
    assert got == want
    with pytest.raises(Exception):
        edd_plan.write_edd(deliverable, dest, fmt=fmt)
    edd_plan.write_edd(deliverable, dest, fmt=fmt, overwrite=True)
    assert edd_plan.read_edd(spark, dest, fmt)["Results"].count() == len(RESULTS)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_deliverables_share_a_folder_and_keep_their_issues(spark, results, fmt):
    def deliverable(name, text, *details):
        rows = results.filter(F.col("deliverable") == "TA_2022").select(
            F.lit(name).alias("deliverable"), "activity_id", F.lit(text).alias("note"))
        issues = spark.createDataFrame([(name, "made up", d) for d in details], "deliverable string, issue string, detail string")
        return edd_plan.Edd(rows, rows, rows, rows, issues)

    def stored(table, column):
        return sorted((r["deliverable"], r[column]) for r in edd_plan.read_edd(spark, dest, fmt)[table].collect())

    dest = os.path.join(tempfile.mkdtemp(prefix="edd-"), "out")
    edd_plan.write_edd(deliverable("A", "  padded ", "a1", "a2"), dest, fmt)
    edd_plan.write_edd(deliverable("B", "two\nlines", "b1"), dest, fmt)
    assert stored("Results", "note") == [("A", "  padded "), ("B", "two\nlines")]
    assert stored("Issues", "detail") == [("A", "a1"), ("A", "a2"), ("B", "b1")]
    with pytest.raises(FileExistsError):
        edd_plan.write_edd(deliverable("B", "again", "b2"), dest, fmt)
    edd_plan.write_edd(deliverable("B", "again"), dest, fmt, overwrite=True)
    assert stored("Results", "note") == [("A", "  padded "), ("B", "again")]
    assert stored("Issues", "detail") == [("A", "a1"), ("A", "a2")]


@pytest.mark.parametrize("stops_at", ["projects", "locations", "activities", "results", "issues"])
def test_a_run_that_stops_leaves_the_old_deliverable_and_can_be_repeated(spark, results, stops_at):
    def deliverable(note, names=("A",), **broken):
        rows = spark.createDataFrame([(n, note) for n in names], "deliverable string, note string")
        issues = rows.select("deliverable", F.lit("made up").alias("issue"), F.col("note").alias("detail"))
        tables = dict.fromkeys(("projects", "locations", "activities", "results"), rows) | {"issues": issues}
        return edd_plan.Edd(**tables | {k: tables[k].withColumn(c, F.raise_error(F.lit("stopped")).cast("string")) for k, c in broken.items()})

    def stored():
        return {name: sorted((r["deliverable"], r["detail" if name == "Issues" else "note"]) for r in df.collect()) for name, df in edd_plan.read_edd(spark, dest).items()}

    dest = os.path.join(tempfile.mkdtemp(prefix="edd-"), "out")
    tables = (*edd_plan.TABLES, "Issues")
    edd_plan.write_edd(deliverable("old"), dest)
    with pytest.raises(Exception, match="stopped"):
        edd_plan.write_edd(deliverable("new", ("A", "B"), **{stops_at: "detail" if stops_at == "issues" else "note"}), dest, overwrite=True)
    assert stored() == dict.fromkeys(tables, [("A", "old")])
    edd_plan.write_edd(deliverable("new", ("B",)), dest)
    assert stored() == dict.fromkeys(tables, [("A", "old"), ("B", "new")])
    edd_plan.write_edd(deliverable("new"), dest, overwrite=True)
    assert stored() == dict.fromkeys(tables, [("A", "new"), ("B", "new")])


def test_a_removed_copy_is_one_missing_row(spark, results):
    about = {c: F.lit("x") for c in ("activity_type", "medium", "custody_id", "additional_location_info", "activity_comment")}
    first = results.limit(1).withColumns(about)
    old = first.union(first).union(first).union(first.withColumn("result_text", F.lit("9"))).union(first.withColumn("result_text", F.lit("8")))
    new = first.union(first).union(first.withColumn("result_text", F.lit("9"))).union(first.withColumn("result_text", F.lit("8")))
    got = [(r["table_name"], r["column_name"], r["old_value"], r["new_value"]) for r in edd_plan.compare_edd(old, new).collect()]
    assert got == [("Results", "<row>", "present", None)]
    changed = new.withColumn("result_text", F.when(F.col("result_text") == "9", "7").otherwise(F.col("result_text")))
    got = [(r["table_name"], r["column_name"], r["old_value"], r["new_value"]) for r in edd_plan.compare_edd(new, changed).collect()]
    assert got == [("Results", "result_text", "9", "7")]


def test_pooled_workbooks_form_one_deliverable(spark, data_dir):
    from labqc.plans import workbook

    folder = os.path.join(data_dir, "sf0.001")
    per_file = workbook.build_wide_edd(spark, folder, pooled=False)
    pooled = workbook.build_wide_edd(spark, folder, pooled=True)
    files = sorted(r["deliverable"] for r in per_file.activities.select("deliverable").distinct().collect())
    names = [r["deliverable"] for r in pooled.activities.select("deliverable").distinct().collect()]
    assert len(files) > 1 and names == [workbook.POOLED]
    assert pooled.results.count() == per_file.results.count()
    ids = pooled.activities.groupBy("Activity_ID").count().filter("count > 1")
    assert ids.count() == 0


def test_compare_reports_rows_on_one_side_in_every_table(spark, results):
    old = results.withColumns(
        {
            "activity_type": F.lit("Sample-Routine"),
            "medium": F.lit("Water"),
            "custody_id": F.lit("21ABC0000001 A"),
            "additional_location_info": F.lit("GLAC_001_2021_1"),
            "activity_comment": F.lit(None).cast("string"),
        }
    )
    new = old.filter(F.col("deliverable") == "TA_2021")
    out = edd_plan.compare_edd(old, new).filter(F.col("column_name") == "<row>")
    got = sorted((r["table_name"], r["row_key"], r["old_value"], r["new_value"]) for r in out.collect())
    assert got == [
        ("Activities", "MTNW_GLAC_002_20220601_T_WATER_0", "present", None),
        ("Locations", "MTNW_GLAC_002", "present", None),
    ]


def test_long_deliverable_survives_a_csv_round_trip(spark, data_dir):
    built = edd_plan.build_long_edd(spark, os.path.join(data_dir, "sf0.001"))
    dest = os.path.join(tempfile.mkdtemp(prefix="edd-"), "out")
    edd_plan.write_edd(built, dest, fmt="csv")
    back = edd_plan.read_edd(spark, dest, "csv")
    cols = ["deliverable", "Activity_ID", "Characteristic_Name", "Result_Text", "Method_Detection_Limit",
            "Lower_Quantification_Limit", "Result_Qualifier", "Result_Comment", "Source_Flags"]
    assert dict(back["Results"].select(*cols).dtypes) == dict(built.results.select(*cols).dtypes)
    want = Counter(tuple(r) for r in built.results.select(*cols).collect())
    got = Counter(tuple(r) for r in back["Results"].select(*cols).collect())
    assert got == want
    assert back["Locations"].count() == built.locations.count()


def test_each_of_many_deliverables_is_written_as_one_file_per_table(spark, tmp_path):
    table = spark.range(600).repartition(6).select(F.concat(F.lit("W"), F.col("id") % 60).alias("deliverable"), F.col("id").alias("note"))
    issues = table.select("deliverable", F.lit("made up").alias("issue"), F.col("note").cast("string").alias("detail"))
    edd_plan.write_edd(edd_plan.Edd(table, table, table, table, issues), str(tmp_path))
    for name in (*edd_plan.TABLES, "Issues"):
        assert len(list((tmp_path / name).glob("edd=*/*/*.parquet"))) == 60
    back = edd_plan.read_edd(spark, str(tmp_path), names=("Results",))
    assert list(back) == ["Results"]
    assert sorted(map(tuple, back["Results"].select("deliverable", "note").collect())) == sorted(map(tuple, table.collect()))


def test_the_folders_of_many_deliverables_are_listed_by_few_tasks(spark, tmp_path):
    context = spark.sparkContext
    table = spark.range(4 * context.defaultParallelism + 40).select(F.concat(F.lit("W"), "id").alias("deliverable"), F.col("id").alias("note"))
    issues = table.select("deliverable", F.lit("made up").alias("issue"), F.col("note").cast("string").alias("detail"))
    edd_plan.write_edd(edd_plan.Edd(table, table, table, table, issues), str(tmp_path))
    context.setJobGroup("read back", "read back")
    try:
        back = edd_plan.read_edd(spark, str(tmp_path), names=("Results",))["Results"]
        tracker = context.statusTracker()
        stages = [stage for job in tracker.getJobIdsForGroup("read back") for stage in tracker.getJobInfo(job).stageIds]
        assert 1 < max(tracker.getStageInfo(stage).numTasks for stage in stages) <= 2 * context.defaultParallelism
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert back.count() == table.count()
