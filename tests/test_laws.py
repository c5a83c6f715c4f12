"""Laws and edge cases: hand-written rows, monotone samples, approximation bounds, quarantines."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from canopy.functions.plan import running_total
from canopy.operators import classes, points, splits, tiles
from canopy.operators.points import prepared, valid
from canopy.sources import files
from table_checks import data_root, duck

POINT_SCHEMA = (
    "tile_id bigint, xyz array<double>, Intensity int, Red int, Green int, Blue int, Infrared int, Classification int"
)


def test_running_total_matches_a_window_with_a_hot_group(spark):
    rng = random.Random(7)
    # Made-up rows: group "hot" holds most of them, one group key is null.
    rows = [(("hot" if rng.random() < 0.7 else rng.choice(["a", "b", None])), i, rng.randint(-3, 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = running_total(df, [F.col("k")], F.col("v"), group=["g"], out="run")
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("run", F.sum("v").over(w))
    assert sorted(map(tuple, got.select("g", "k", "v", "run").collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr
    )
    positions = running_total(df, [F.col("k").desc()], out="pos")
    assert sorted(r.pos for r in positions.collect()) == list(range(1, 3001))


def test_hand_written_edge_rows(spark):
    # Made-up points covering the edge cases of the feature rules.
    rows = [
        (1, [1.0, 2.0, 3.0], 5, 10, 1, 1, 30, 2),
        (1, [1.0, 2.0, 4.0], 5, 0, 1, 1, 0, 2),
        (1, None, 5, 5, 1, 1, 7, 2),
        (1, [1.0, 2.0, 5.0], 5, None, 1, 1, 3, 2),
        (1, [1.0, 2.0, float("nan")], 5, 4, 1, 1, 4, 2),
        (1, [1.0], 5, 4, 1, 1, 4, 2),
        (1, [1.0, 2.0, 6.0, 9.0], None, 4, 1, 1, 4, 2),
    ]
    df = spark.createDataFrame(rows, POINT_SCHEMA)
    out = prepared(df).collect()
    z = [r.z_raw for r in out]
    assert z[0] == 3.0 and z[1] == 4.0 and z[2] is None and z[3] == 5.0 and math.isnan(z[4]) and z[5] is None
    assert z[6] == 6.0
    assert [r.ndvi for r in out][:4] == [0.5, 0.0, pytest.approx(1 / 6), 0.0]
    assert valid(prepared(df)).count() == 2
    reasons = [r.reason for r in df.select(points.drop_reason().alias("reason")).collect()]
    assert reasons == [None, None, "no_xyz", "null_band", "nan_z", "short_xyz", "null_intensity"]


def test_ndvi_is_bounded_and_never_null(spark):
    folder = os.path.join(data_root(), "odd")
    stats = points.ndvi(spark, folder).agg(
        F.min("ndvi").alias("lo"), F.max("ndvi").alias("hi"), F.count(F.when(F.col("ndvi").isNull(), 1)).alias("nulls")
    ).first()
    assert -1.0 <= stats.lo and stats.hi <= 1.0 and stats.nulls == 0


def test_file_sample_grows_with_the_fraction(spark):
    folder = os.path.join(data_root(), "sf0.01")
    kept = {}
    for f in [0.01, 0.1, 0.5, 0.99, 1.0]:
        kept[f] = {r.path for r in files.file_sample(spark, folder, f).collect()}
    fractions = sorted(kept)
    assert all(kept[a] <= kept[b] for a, b in zip(fractions, fractions[1:]))
    assert kept[1.0] == {r.path for r in files.file_manifest(spark, folder).collect()}
    for bad in [0.0, -0.1, 1.5, float("nan")]:
        with pytest.raises(ValueError):
            files.file_sample(spark, folder, bad)


def test_whole_split_counts_cover_listed_tiles(spark):
    folder = os.path.join(data_root(), "odd")
    total = sum(r.rows for r in splits.split_counts(spark, folder, 1.0).collect())
    expected = duck(
        folder,
        "select count(*) from lidar_points where tile_id in (select tile_id from tile_files "
        "where path like '%.parquet' and split_part(path, '/', -2) in ('train', 'val', 'test'))",
    )[0][0]
    assert total == expected


def test_partition_profile_adds_up(spark):
    folder = os.path.join(data_root(), "sf0.01")
    row = splits.partition_profile(spark, folder, 0.5).first()
    train = {r.split: r.rows for r in splits.split_counts(spark, folder, 0.5).collect()}["train"]
    assert row.rows == train and row.nonempty_partitions + row.empty_partitions == row.num_partitions
    assert row.min_rows <= row.mean_rows * row.num_partitions / max(row.nonempty_partitions, 1) <= row.max_rows


def test_distinct_lines_estimate_within_bounds(spark):
    folder = os.path.join(data_root(), "sf0.1")
    got = {r.tile_id: r for r in tiles.distinct_lines_approx(spark, folder).collect()}
    exact = dict(duck(folder, "select tile_id, count(distinct PointSourceId) from lidar_points group by tile_id"))
    errors = [abs(got[t].lines - n) / n for t, n in exact.items()]
    assert len(got) == len(exact)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_height_quantiles_are_within_rank_bounds(spark):
    folder = os.path.join(data_root(), "odd")
    got = {r.label: r for r in classes.height_quantiles_approx(spark, folder).collect()}
    heights = duck(
        folder,
        "select Classification, list(xyz[3] order by xyz[3]) from lidar_points "
        "where len(xyz) >= 3 and xyz[3] is not null and not isnan(xyz[3]) group by 1",
    )
    assert len(got) == len(heights)
    for label, values in heights:
        row, n = got[label], len(values)
        assert row.n == n
        for p, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_dropped_rows_are_quarantined_with_reasons(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    report = {(r.split, r.reason): r.rows for r in points.invalid_row_report(spark, folder, str(tmp_path)).collect()}
    quarantined = spark.read.parquet(str(tmp_path / "invalid_points"))
    counted = {(r.split, r.reason): r["count"] for r in quarantined.groupBy("split", "reason").count().collect()}
    assert report == counted and report
    points.point_validation(spark, folder, str(tmp_path))
    failures = spark.read.parquet(str(tmp_path / "point_rule_failures"))
    assert failures.where(F.size("rules") == 0).count() == 0 and failures.count() > 0


def test_empty_split_fails_after_the_report(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.01")
    listing = spark.read.parquet(os.path.join(source, "tile_files.parquet"))
    listing.write.parquet(str(tmp_path / "tables" / "tile_files.parquet"))
    val_tiles = files.data_files(listing).where("split = 'val'").select("tile_id")
    pts = spark.read.parquet(os.path.join(source, "lidar_points.parquet"))
    pts.join(val_tiles, "tile_id", "left_anti").write.parquet(str(tmp_path / "tables" / "lidar_points.parquet"))
    with pytest.raises(splits.EmptySplitError, match="val"):
        splits.sample_validation(spark, str(tmp_path / "tables"), 1.0, str(tmp_path / "report"))
    report = {r.split: r.empty for r in spark.read.parquet(str(tmp_path / "report" / "sample_report")).collect()}
    assert report == {"train": False, "val": True, "test": False}


def test_quarantine_jobs_on_an_empty_point_table(spark, tmp_path):
    """Counts observed on the quarantine write still arrive when no point is written."""
    src = os.path.join(data_root(), "sf0.001")
    folder = str(tmp_path / "tables")
    spark.read.parquet(os.path.join(src, "lidar_points.parquet")).limit(0).write.parquet(f"{folder}/lidar_points.parquet")
    for table in ["tile_files", "class_codes"]:
        spark.read.parquet(os.path.join(src, f"{table}.parquet")).write.parquet(f"{folder}/{table}.parquet")
    assert points.invalid_row_report(spark, folder, str(tmp_path / "q1")).count() == 0
    validation = points.point_validation(spark, folder, str(tmp_path / "q2")).collect()
    assert [r.rule for r in validation] == points.VALIDATION_RULES
    assert all(r.rows == 0 and r.share == 0.0 for r in validation)
    assert points.duplicate_points(spark, folder).count() == 0
