"""Forest jobs: learned results are checked against floors and laws, not exact values."""

from __future__ import annotations

import json
import os
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from canopy.functions import plan
from canopy.operators import splits
from canopy.plans import maps, model, training
from table_checks import data_root, duck


def _majority_share(labels):
    counts = Counter(labels)
    return max(counts.values()) / sum(counts.values())


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_train_predict_beats_majority_and_is_repeatable(spark, folder):
    first = model.train_predict(spark, folder)
    rows = first.collect()
    assert rows
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    assert accuracy > _majority_share([r.label for r in rows])
    trained = {r.label for r in model.sampled_rows(spark, folder, 0.1).where("split = 'train'").select(
        F.col("code").alias("label")).collect()}
    assert {r.prediction for r in rows} <= trained
    again = model.train_predict(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_assembled_features_are_complete(spark, folder):
    df = model.assemble_features(spark, folder)
    rows = df.collect()
    assert rows and all(len(r.features) == 7 for r in rows)
    assert all(x is not None and x == x for r in rows for x in r.features)
    expected = duck(folder, f"select count(*) from ({model.SCALE_Z_SQL})")[0][0]
    assert len(rows) == expected
    scaled = [r.features[0] for r in rows]
    mean = sum(scaled) / len(scaled)
    sd = (sum((x - mean) ** 2 for x in scaled) / (len(scaled) - 1)) ** 0.5
    assert abs(sd - 1.0) < 1e-9


def test_scaled_height_has_unit_deviation_and_keeps_order(spark, folder):
    rows = model.scale_z(spark, folder).collect()
    z = [r.z for r in rows]
    mean = sum(z) / len(z)
    sd = (sum((x - mean) ** 2 for x in z) / (len(z) - 1)) ** 0.5
    assert abs(sd - 1.0) < 1e-9
    ordered = sorted(rows, key=lambda r: r.z_raw)
    assert all(a.z <= b.z for a, b in zip(ordered, ordered[1:]))


def test_train_evaluate_run_writes_its_record(spark, folder, tmp_path):
    df = training.train_evaluate_run(spark, folder, fraction=0.1, results_dir=str(tmp_path))
    row = df.first()
    counts = {r.split: r.rows for r in splits.split_counts(spark, folder, 0.1).collect()}
    assert (row.train_count, row.val_count, row.test_count) == (counts["train"], counts["val"], counts["test"])
    assert 0 <= row.val_accuracy <= 1 and 0 <= row.test_accuracy <= 1
    assert round(row.test_accuracy, 4) == row.test_accuracy and round(row.training_time_sec, 2) == row.training_time_sec
    assert row.training_time_sec > 0 and row.total_time_sec >= row.training_time_sec
    with open(tmp_path / "lcrf-e8g-x2-f0.1.json") as fh:
        record = json.load(fh)
    assert record["train_count"] == row.train_count and "app_id" in record
    with pytest.raises(ValueError):
        training.train_evaluate_run(spark, folder, fraction=0.0)


def test_sweep_counts_grow_and_a_failed_run_does_not_stop_it(spark, folder, tmp_path, monkeypatch):
    real = training.run_training

    def flaky(spark_, folder_, fraction, *args, **kwargs):
        if fraction == 0.05:
            raise RuntimeError("made-up failure for the test")
        return real(spark_, folder_, fraction, *args, **kwargs)

    monkeypatch.setattr(training, "run_training", flaky)
    rows = training.fraction_sweep(spark, folder, "local", 7, [0.01, 0.05, 0.1], str(tmp_path)).collect()
    assert [r.sample_fraction for r in rows] == [0.01, 0.1]
    assert rows[0].train_count <= rows[1].train_count
    assert sorted(os.listdir(tmp_path)) == ["lcrf-e7g-x7-f0.01.json", "lcrf-e7g-x7-f0.1.json"]


def test_batch_scoring_beats_majority(spark, folder, tmp_path):
    df = model.batch_scoring(spark, folder, "val", 0.1, str(tmp_path))
    rows = df.collect()
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    assert accuracy > _majority_share([r.label for r in rows])
    assert os.path.isdir(tmp_path / "predictions" / "split=val")


def test_small_grid_search_reports_every_pair(spark, folder):
    df = model.cv_grid_search(spark, folder, trees=(5, 10), depths=(3, 5), folds=2, parallelism=2)
    rows = df.collect()
    assert {(r.num_trees, r.max_depth) for r in rows} == {(5, 3), (5, 5), (10, 3), (10, 5)}
    assert sum(r.best for r in rows) == 1
    assert all(0 <= r.mean_accuracy <= 1 for r in rows)


def test_fits_of_a_grid_search_take_the_partitions_their_rows_need(spark, folder, monkeypatch):
    seen = []
    monkeypatch.setattr(model, "fixed_layout", lambda df, partitions: seen.append(partitions) or plan.fixed_layout(df, partitions))
    rows = model.valid(model.sampled_rows(spark, folder, 0.1).where("split = 'train'")).count()
    for each, expected in ((rows, 1), (rows - 1, 2)):
        monkeypatch.setattr(model, "ROWS_PER_TASK", each)
        model.cv_grid_search(spark, folder, trees=(2,), depths=(2,), folds=2)
        assert seen.pop() == expected


def test_confusion_matrix_and_class_metrics_agree(spark, folder):
    matrix = model.confusion_matrix(spark, folder).collect()
    scored = model.scored_sample(spark, folder).groupBy("split").count().collect()
    assert {s.split: s["count"] for s in scored} == {
        s: sum(r.rows for r in matrix if r.split == s) for s in {r.split for r in matrix}
    }
    metrics = model.class_metrics(spark, folder).collect()
    for split in {r.split for r in matrix}:
        hits = sum(r.rows for r in matrix if r.split == split and r.label == r.prediction)
        assert sum(m.hits for m in metrics if m.split == split) == hits
        assert sum(m.support for m in metrics if m.split == split) == sum(m.predicted for m in metrics if m.split == split)
    assert all(m.f1 is None or 0 <= m.f1 <= 1 for m in metrics)


def test_feature_importances_sum_to_one(spark, folder):
    rows = model.feature_importance(spark, folder).collect()
    assert [r.feature for r in rows] == ["z", "Intensity", "Red", "Green", "Blue", "Infrared", "ndvi"]
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9


def test_phases_of_a_run_are_timed_and_recorded(spark, folder, tmp_path):
    found = training.training_phase_times(spark, folder, results_dir=str(tmp_path), partitions=5).collect()
    assert [r.phase for r in found] == ["load_train", "load_val", "load_test", "fit", "score_val", "score_test"]
    record = json.loads((tmp_path / "lcrf-e8g-x2-f0.1.json").read_text())
    assert [(p["phase"], p["rows"], p["seconds"]) for p in record["phases"]] == [(r.phase, r.rows, r.seconds) for r in found]
    assert sum(r.seconds for r in found) <= record["total_time_sec"] + 0.05
    loaded = {r["split"]: r["rows"] for r in splits.split_counts(spark, folder, 0.1).collect()}
    assert {r.phase[5:]: r.rows for r in found[:3]} == loaded
    # Running the phases apart changes neither the forest nor its accuracy.
    usual = training.run_training(spark, folder, results_dir=str(tmp_path / "usual"), partitions=5)
    same = ["train_count", "val_count", "test_count", "num_partitions", "val_accuracy", "test_accuracy"]
    assert [usual[c] for c in same] == [record[c] for c in same] and usual["num_partitions"] == 5


def test_forest_jobs_fit_on_the_partitions_they_are_given(spark, folder, monkeypatch):
    seen = []

    def layout(df, partitions):
        seen.append(partitions)
        return plan.fixed_layout(df, partitions)

    for module in (model, training, splits):
        monkeypatch.setattr(module, "fixed_layout", layout)
    jobs = [
        model.train_predict, model.batch_scoring, model.confusion_matrix, model.class_metrics, model.feature_importance,
        training.train_evaluate_run, maps.land_cover_map, splits.partition_profile,
        partial(model.cv_grid_search, trees=(2,), depths=(2,), folds=2), partial(training.fraction_sweep, fractions=[0.1]),
        partial(maps.class_recall_by_fraction, fractions=(0.1,)),
    ]
    for job in jobs:
        seen.clear()
        job(spark, folder, partitions=3)
        assert seen == [3], job
