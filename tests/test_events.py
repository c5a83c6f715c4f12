"""Event-log jobs against their DuckDB statements, plus checks of the approximate quantiles."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from canopy.functions.plan import null_safe_join
from canopy.operators import events
from table_checks import check_against_sql, data_root, duck

CASES = [
    (events.event_log_clean, events.EVENT_LOG_CLEAN_SQL),
    (events.stage_durations, events.STAGE_DURATIONS_SQL),
    (events.app_durations, events.APP_DURATIONS_SQL),
    (events.task_end_summary, events.TASK_END_SUMMARY_SQL),
    (events.straggler_tasks, events.STRAGGLER_TASKS_SQL),
    (events.stage_skew, events.STAGE_SKEW_SQL),
    (events.executor_timeline, events.EXECUTOR_TIMELINE_SQL),
    (events.executor_load, events.EXECUTOR_LOAD_SQL),
    (events.peak_concurrency, events.PEAK_CONCURRENCY_SQL),
    (events.stage_retries, events.STAGE_RETRIES_SQL),
    (events.spill_and_gc, events.SPILL_AND_GC_SQL),
    (events.event_log_stage_metrics, events.EVENT_LOG_STAGE_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    check_against_sql(job(spark, folder), folder, sql)


def test_clean_log_is_a_fixed_point(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_root(), "odd", "listener_events.parquet"))
    once = events.clean_event_log(lines)
    once.write.parquet(str(tmp_path / "cleaned"))
    twice = events.clean_event_log(spark.read.parquet(str(tmp_path / "cleaned")))
    assert twice.count() == once.count() == lines.distinct().count()
    assert once.exceptAll(twice.select(*once.columns)).count() == 0


def test_task_time_quantiles_are_within_rank_bounds(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = {(r.app_id, r.stage_id): r for r in events.task_time_quantiles_approx(spark, folder).collect()}
    times = duck(
        folder,
        "select app_id, stage_id, list(task_metrics.executor_run_time order by task_metrics.executor_run_time) "
        "from (select distinct * from listener_events) where event = 'SparkListenerTaskEnd' "
        "and task_metrics is not null group by all",
    )
    assert len(got) == len(times)
    for app, stage, values in times:
        row = got[(app, stage)]
        n = len(values)
        assert row.tasks == n and row.max_ms == values[-1]
        for p, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_totals_count_failed_tasks(spark):
    folder = os.path.join(data_root(), "odd")
    totals = events.event_log_stage_metrics(spark, folder)
    summary = events.task_end_summary(spark, folder)
    joined = totals.join(summary, "app_id").where(F.col("numTasks") != F.col("tasks"))
    assert joined.count() == 0


def _merged_length(intervals):
    total, end = 0, None
    for a, b in sorted(intervals):
        if end is None or a > end:
            total += b - a
            end = b
        elif b > end:
            total += b - end
            end = b
    return total


def test_timeline_busy_time_is_the_union_of_task_intervals(spark):
    """Busy time per executor and minute equals merged task intervals clipped to the minute."""
    folder = os.path.join(data_root(), "odd")
    minute = 60_000_000
    windows = dict(duck(folder, """
        select app_id, [epoch_us(coalesce(min(event_time) filter (where event = 'SparkListenerApplicationStart'),
                                          min(launch_time))),
                        epoch_us(coalesce(max(event_time) filter (where event = 'SparkListenerApplicationEnd'),
                                          max(finish_time)))]
        from (select distinct * from listener_events) group by app_id"""))
    tasks = duck(folder, """
        select distinct app_id, executor_id, task_id, epoch_us(launch_time), epoch_us(finish_time)
        from (select distinct * from listener_events)
        where event = 'SparkListenerTaskEnd' and launch_time < finish_time""")
    pieces = {}
    for app, executor, _, start, end in tasks:
        w0, w1 = windows[app]
        start, end = max(start, w0), min(end, w1)
        m = start - start % minute
        while m < end:
            a, b = max(start, m), min(end, m + minute)
            if a < b:
                pieces.setdefault((app, executor, m), []).append((a, b))
            m += minute
    expected = {
        key: (len(iv), _merged_length(iv) // 1000,
              (min(key[2] + minute, windows[key[0]][1]) - max(key[2], windows[key[0]][0]) - _merged_length(iv)) // 1000)
        for key, iv in pieces.items()
    }
    got = {}
    for r in events.executor_timeline(spark, folder).collect():
        m = int((r.minute - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
        got[(r.app_id, r.executor_id, m)] = (r.tasks, r.busy_ms, r.idle_ms)
        assert 0.0 <= r.busy_share <= 1.0 and r.idle_ms >= 0
    assert got == expected and len(got) > 0


def test_stage_skew_names_the_slowest_task(spark):
    folder = os.path.join(data_root(), "odd")
    skew = events.stage_skew(spark, folder)
    tasks = events.task_ends(events.lines_of(spark, folder)).select(
        "app_id", "stage_id", "stage_attempt", F.col("task_id").alias("slowest_task_id"),
        F.col("executor_id").alias("_executor"), F.col("task_metrics.executor_run_time").alias("max_ms"),
    )
    joined = null_safe_join(skew, tasks, ["app_id", "stage_id", "stage_attempt", "slowest_task_id", "max_ms"])
    assert joined.count() == skew.count() > 0
    assert joined.where(~F.col("_executor").eqNullSafe(F.col("slowest_executor"))).count() == 0
    assert skew.where((F.col("median_ms") > 0) & (F.col("skew") < 1)).count() == 0


def test_timeline_on_hand_written_events(spark, tmp_path):
    """Made-up log lines: overlapping tasks, minute crossings, clipping to the app window, a repeated line."""
    def t(minute, second):
        return dt.datetime(2025, 1, 1, 0, minute, second)

    start, end = "SparkListenerApplicationStart", "SparkListenerApplicationEnd"
    task = "SparkListenerTaskEnd"
    lines = [
        ("A", 1, start, t(0, 10), None, None, None, None),
        ("A", 2, task, None, "1", 1, t(0, 30), t(1, 30)),
        ("A", 2, task, None, "1", 1, t(0, 30), t(1, 30)),
        ("A", 3, task, None, "1", 2, t(0, 40), t(0, 50)),
        ("A", 4, task, None, "1", 3, t(2, 0), t(2, 0)),
        ("A", 5, task, None, "2", 4, t(0, 0), t(1, 0)),
        ("A", 6, task, None, None, 5, t(2, 30), t(3, 30)),
        ("A", 7, end, t(3, 0), None, None, None, None),
    ]
    schema = ("app_id string, line_no bigint, event string, event_time timestamp_ntz, executor_id string, "
              "task_id bigint, launch_time timestamp_ntz, finish_time timestamp_ntz")
    spark.createDataFrame(lines, schema).write.parquet(str(tmp_path / "listener_events.parquet"))
    got = {
        (r.executor_id, r.minute, r.tasks, r.busy_ms, r.idle_ms)
        for r in events.executor_timeline(spark, str(tmp_path)).collect()
    }
    assert got == {
        ("1", t(0, 0), 2, 30_000, 20_000),
        ("1", t(1, 0), 1, 30_000, 30_000),
        ("2", t(0, 0), 1, 50_000, 0),
        (None, t(2, 0), 1, 30_000, 30_000),
    }
