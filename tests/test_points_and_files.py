"""Point, file, tile, class and split jobs against their DuckDB statements."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from canopy.operators import classes, points, splits, tiles
from canopy.sources import files
from table_checks import check_against_sql, data_root

CASES = [
    (points.scan_points, points.SCAN_POINTS_SQL),
    (points.z_extract, points.Z_EXTRACT_SQL),
    (points.ndvi, points.NDVI_SQL),
    (points.prepare_points, points.PREPARE_POINTS_SQL),
    (points.skip_invalid_rows, points.SKIP_INVALID_ROWS_SQL),
    (points.invalid_row_report, points.INVALID_ROW_REPORT_SQL),
    (points.point_validation, points.POINT_VALIDATION_SQL),
    (points.duplicate_points, points.DUPLICATE_POINTS_SQL),
    (files.file_manifest, files.FILE_MANIFEST_SQL),
    (files.file_sample, files.FILE_SAMPLE_SQL),
    (tiles.tile_point_counts, tiles.TILE_POINT_COUNTS_SQL),
    (tiles.tile_height_stats, tiles.TILE_HEIGHT_STATS_SQL),
    (tiles.flight_line_counts, tiles.FLIGHT_LINE_COUNTS_SQL),
    (tiles.tile_listing_check, tiles.TILE_LISTING_CHECK_SQL),
    (classes.class_share, classes.CLASS_SHARE_SQL),
    (classes.class_family_share, classes.CLASS_FAMILY_SHARE_SQL),
    (classes.class_feature_profile, classes.CLASS_FEATURE_PROFILE_SQL),
    (classes.ndvi_by_class, classes.NDVI_BY_CLASS_SQL),
    (classes.split_drift, classes.SPLIT_DRIFT_SQL),
    (classes.accuracy_rule, classes.ACCURACY_RULE_SQL),
    (splits.split_counts, splits.SPLIT_COUNTS_SQL),
    (splits.sample_validation, splits.SAMPLE_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    check_against_sql(job(spark, folder), folder, sql)


def test_duplicate_points_match_grouping_by_every_column(spark, tmp_path):
    """Made-up points: exact copies, -0.0 against 0.0, NaN inside the array, nulls and a null tile."""
    nan = float("nan")
    base = dict(Intensity=5, ReturnNumber=1, NumberOfReturns=1, ScanAngleRank=0, Classification=2,
                PointSourceId=7, GpsTime=1.5, Red=1, Green=2, Blue=3, Infrared=4)
    rows = [
        dict(base, tile_id=1, xyz=[1.0, 2.0, 3.0]),
        dict(base, tile_id=1, xyz=[1.0, 2.0, 3.0]),
        dict(base, tile_id=1, xyz=[1.0, 2.0, 3.5]),
        dict(base, tile_id=2, xyz=[0.0, 0.0, 0.0], GpsTime=0.0),
        dict(base, tile_id=2, xyz=[-0.0, 0.0, -0.0], GpsTime=-0.0),
        dict(base, tile_id=3, xyz=[1.0, nan, 2.0]),
        dict(base, tile_id=3, xyz=[1.0, nan, 2.0]),
        dict(base, tile_id=3, xyz=[1.0, nan, 2.0]),
        dict(base, tile_id=4, xyz=None, Red=None),
        dict(base, tile_id=4, xyz=None, Red=None),
        dict(base, tile_id=None, xyz=[9.0]),
        dict(base, tile_id=None, xyz=[9.0]),
        dict(base, tile_id=5, xyz=[1.0, 1.0, 1.0]),
    ]
    schema = (
        "tile_id bigint, xyz array<double>, Intensity int, ReturnNumber int, NumberOfReturns int, ScanAngleRank int, "
        "Classification int, PointSourceId int, GpsTime double, Red int, Green int, Blue int, Infrared int"
    )
    names = [c.split(" ")[0] for c in schema.split(", ")]
    spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema).write.parquet(
        str(tmp_path / "lidar_points.parquet")
    )
    pts = spark.read.parquet(str(tmp_path / "lidar_points.parquet"))
    brute = (
        pts.groupBy(*pts.columns).count().groupBy("tile_id")
        .agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > F.col("distinct_rows"))
    )
    expected = {(r.tile_id, r.rows, r.distinct_rows) for r in brute.collect()}
    got = {(r.tile_id, r.rows, r.distinct_rows) for r in points.duplicate_points(spark, str(tmp_path)).collect()}
    assert got == expected
    assert expected == {(1, 3, 2), (2, 2, 1), (3, 3, 1), (4, 2, 1), (None, 2, 1)}
