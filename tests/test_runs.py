"""Run-record analytics against their DuckDB statements, and against the event-log totals they reuse."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from canopy.operators import events, runs
from table_checks import check_against_sql, data_root

CASES = [
    (runs.speedup, runs.SPEEDUP_SQL),
    (runs.scaling_report, runs.SCALING_REPORT_SQL),
    (runs.best_config, runs.BEST_CONFIG_SQL),
    (runs.accuracy_stability, runs.ACCURACY_STABILITY_SQL),
    (runs.rerun_spread, runs.RERUN_SPREAD_SQL),
    (runs.forest_size_effect, runs.FOREST_SIZE_EFFECT_SQL),
    (runs.overhead_share, runs.OVERHEAD_SHARE_SQL),
    (runs.training_throughput, runs.TRAINING_THROUGHPUT_SQL),
    (runs.mode_comparison, runs.MODE_COMPARISON_SQL),
    (runs.metrics_unpivot, runs.METRICS_UNPIVOT_SQL),
    (runs.time_matrix, runs.TIME_MATRIX_SQL),
    (runs.time_by_executors, runs.TIME_BY_EXECUTORS_SQL),
    (runs.time_per_row_fit, runs.TIME_PER_ROW_FIT_SQL),
    (runs.accuracy_by_fraction, runs.ACCURACY_BY_FRACTION_SQL),
    (runs.run_name_check, runs.RUN_NAME_CHECK_SQL),
    (runs.sweep_resume, runs.SWEEP_RESUME_SQL),
    (runs.read_amplification, runs.READ_AMPLIFICATION_SQL),
    (runs.shuffle_growth, runs.SHUFFLE_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    check_against_sql(job(spark, folder), folder, sql)


def test_baseline_runs_have_speedup_one(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = runs.speedup(spark, folder).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.experiment, r.sample_fraction, r.num_trees), []).append(r)
    for members in groups.values():
        assert any(abs(r.speedup - 1.0) < 1e-12 for r in members)


def test_sweep_order_follows_mode():
    local = runs.sweep_cells("local")
    server = runs.sweep_cells("server", fractions=[0.1, 0.01])
    assert [c[1] for c in local[:5]] == [
        "lcrf-e7g-x7-f0.01", "lcrf-e7g-x7-f0.05", "lcrf-e7g-x7-f0.07", "lcrf-e7g-x7-f0.1", "lcrf-e7g-x4-f0.01",
    ]
    assert [c[1] for c in server[:3]] == ["lcrf-e8g-x32-f0.01", "lcrf-e8g-x24-f0.01", "lcrf-e8g-x16-f0.01"]
    assert len(server) == 12 and server[-1][0] == 12
    with pytest.raises(ValueError):
        runs.sweep_cells("cloud")


def test_shuffle_growth_agrees_with_stage_metric_totals(spark):
    folder = os.path.join(data_root(), "sf0.01")
    growth = runs.shuffle_growth(spark, folder)
    totals = events.event_log_stage_metrics(spark, folder)
    joined = growth.join(totals, "app_id")
    assert joined.count() == growth.count() > 0
    mismatched = joined.where(
        (F.col("shuffle_written") != F.col("shuffleBytesWritten")) | (F.col("shuffle_read") != F.col("shuffleTotalBytesRead"))
    )
    assert mismatched.count() == 0
