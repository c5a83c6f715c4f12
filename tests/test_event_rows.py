"""Event-log jobs on a few hand-written lines with the expected rows beside them."""

from __future__ import annotations

import datetime as dt

from canopy.operators import events

SCHEMA = (
    "app_id string, event string, stage_id int, stage_attempt int, task_id long, executor_id string, "
    "launch_time timestamp_ntz, finish_time timestamp_ntz, task_metrics struct<executor_run_time: long>"
)


def second(n):
    return dt.datetime(2025, 1, 6, 10, 0, n)


def line(task, executor, start, end, run_ms):
    return ("app", events.TASK_END, 0, 0, task, executor, start, end, None if run_ms is None else (run_ms,))


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/listener_events.parquet")


def test_tasks_that_touch_do_not_overlap(spark, tmp_path):
    # Made-up tasks: 1 ends as 2 starts; 3 overlaps 2; the repeated line counts once; 4 never finished.
    rows = [
        line(1, "a", second(0), second(10), 1), line(2, "a", second(10), second(20), 1),
        line(3, "b", second(15), second(30), 1), line(3, "b", second(15), second(30), 1), line(4, "c", second(16), None, None),
    ]
    write(spark, tmp_path, rows)
    assert [tuple(r) for r in events.peak_concurrency(spark, str(tmp_path)).collect()] == [("app", 2, second(15), 3)]


def test_stragglers_of_an_even_number_of_tasks(spark, tmp_path):
    # Made-up run times: the median of 10, 20, 30 and 200 is 25, so 125 is the bound; no metrics, no part in it.
    rows = [line(i, "a", second(0), second(1), ms) for i, ms in enumerate([10, 20, 30, 200, None])]
    write(spark, tmp_path, rows)
    found = [tuple(r) for r in events.straggler_tasks(spark, str(tmp_path)).collect()]
    assert found == [("app", 0, 0, 3, "a", 200, 25.0, 8.0)]
