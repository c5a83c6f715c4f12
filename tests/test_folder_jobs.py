"""Jobs on folders of files: publishing splits, training from them, event logs and run records."""

from __future__ import annotations

import json
import os

import pytest
from canopy.operators import runs, splits
from canopy.plans import folders, training


def test_a_second_publication_replaces_the_first(spark, small, tmp_path):
    root, tables = str(tmp_path / "splits"), str(tmp_path / "tables")
    first = folders.publish_split_folders(spark, small, root).collect()
    before = folders.published_folder(root)
    # The same listing, with the points of one tile gone.
    gone = first[0].tile_id
    spark.read.parquet(f"{small}/tile_files.parquet").write.parquet(f"{tables}/tile_files.parquet")
    points = spark.read.parquet(f"{small}/lidar_points.parquet").where(f"tile_id <> {gone}")
    points.write.parquet(f"{tables}/lidar_points.parquet")
    second = {r.path for r in folders.publish_split_folders(spark, tables, root).collect()}
    now = folders.published_folder(root)
    assert now != before and second == {r.path for r in first if r.tile_id != gone}
    assert {f"{s}/{n}" for s in os.listdir(now) for n in os.listdir(f"{now}/{s}")} == second
    # A reader of the first version still finds all its files.
    assert all(os.path.exists(f"{before}/{r.path}") for r in first)


# Made-up log of one application: two rolled files, with one task line in both and twice in the second.
START = {"Event": "SparkListenerApplicationStart", "App ID": "app-1", "App Name": "made-up", "Timestamp": 1000}
STAGE = {
    "Event": "SparkListenerStageCompleted",
    "Stage Info": {"Stage ID": 0, "Stage Attempt ID": 0, "Submission Time": 1000, "Completion Time": 4000},
}


def task(number):
    return {
        "Event": "SparkListenerTaskEnd", "Stage ID": 0, "Stage Attempt ID": 0, "Task End Reason": {"Reason": "Success"},
        "Task Info": {"Task ID": number, "Attempt": 0, "Executor ID": "1", "Launch Time": 1000, "Finish Time": 2000},
        "Task Metrics": {"Executor Run Time": 900, "Input Metrics": {"Bytes Read": 10, "Records Read": 5}},
    }


def test_switch_cost_on_hand_written_runs(spark):
    # Made-up sweep: the second run keeps the executor count, the third changes it, the fourth has no duration.
    rows = [
        ("s", "results/s/a", "2025-01-06 10:00:00", 2, 60.0), ("s", "results/s/b", "2025-01-06 10:02:00", 2, 60.0),
        ("s", "results/s/c", "2025-01-06 10:10:00", 4, 120.0), ("s", "results/s/d", "2025-01-06 10:11:00", 2, None),
        ("s", "mirror/results/s/a", "2025-01-06 10:00:30", 8, 1.0), ("one", "results/one/a", "2025-01-06 10:00:00", 1, 5.0),
    ]
    table = spark.createDataFrame(rows, "experiment string, record_path string, w string, num_executors long, total_time_sec double")
    found = runs.switch_cost(table.withColumn("written_at", table.w.cast("timestamp_ntz"))).collect()
    assert {tuple(r) for r in found} == {("s", 4, 2, 360.0, 60.0), ("one", 1, 0, None, None)}


def test_stratified_sample_keeps_class_sizes_and_repeats(spark, small):
    whole = splits.stratified_sample(spark, small, 1.0)
    sizes = {(r["split"], r["label"]): r["count"] for r in whole.groupBy("split", "label").count().collect()}
    drawn = splits.stratified_sample(spark, small, 0.1).cache()
    assert {(r["split"], r["label"]): r["count"] for r in drawn.groupBy("split", "label").count().collect()} == {
        k: max(1, n // 10) for k, n in sizes.items()
    }
    assert drawn.exceptAll(whole).count() == 0
    assert drawn.exceptAll(splits.stratified_sample(spark, small, 0.1)).count() == 0
    assert drawn.exceptAll(splits.stratified_sample(spark, small, 0.1, seed=1)).count() > 0
