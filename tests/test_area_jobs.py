"""Jobs that compare points and tiles by their place, against SQL and brute force."""

from __future__ import annotations

import math
import os
import random

import pytest
from canopy.operators import separation, stray, surroundings

from table_checks import check_against_sql, data_root, shuffled_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_height_above_ground_matches_sql(spark, folder):
    check_against_sql(surroundings.height_above_ground(spark, folder), folder, surroundings.HEIGHT_ABOVE_GROUND_SQL)


def test_split_separation_matches_sql(spark, folder):
    check_against_sql(separation.split_separation(spark, folder), folder, separation.SPLIT_SEPARATION_SQL)


def test_stray_points_match_sql_and_leave_the_rest(spark, folder, tmp_path):
    found = stray.stray_point_filter(spark, folder, out_dir=str(tmp_path))
    check_against_sql(found, folder, stray.STRAY_POINT_FILTER_SQL)
    whole, cleaned = spark.read.parquet(f"{folder}/lidar_points.parquet"), spark.read.parquet(f"{tmp_path}/cleaned_points")
    assert cleaned.count() + found.count() == whole.count() and cleaned.exceptAll(whole).count() == 0


def test_stray_positions_equal_brute_force(spark):
    rng = random.Random(4)
    # A dense lump, thin air around it, and points on a grid whose distances equal the radius.
    rows = {tuple(rng.gauss(0, s) for _ in range(3)) for s in [0.3] * 300 + [6.0] * 300}
    rows |= {(100.0 + 2 * i, 2.0 * j, 0.0) for i in range(5) for j in range(5)} | {(1e300, -1e300, 0.0), (50.0, 0.0, 0.0)}
    table = spark.createDataFrame(sorted(rows), "x double, y double, z double")
    for radius, least in ((2.0, 3), (0.7, 1), (2.0, 5)):
        near = {a: sum(a != b and round(math.dist(a, b) * 1000) <= radius * 1000 for b in rows) for a in rows if abs(a[0]) < 1e9}
        expected = {a: n for a, n in near.items() if n < least} | {(1e300, -1e300, 0.0): 0}
        assert {(r.x, r.y, r.z): r.neighbours for r in stray.stray_positions(table, radius, least).collect()} == expected


def test_stray_positions_move_few_rows(spark):
    rng = random.Random(6)
    rows = [tuple(rng.uniform(0, 60) for _ in range(3)) for _ in range(3000)]
    found = stray.stray_positions(spark.createDataFrame(rows, "x double, y double, z double"))
    assert shuffled_rows(found) < 8 * len(rows)


def points_table(spark, folder, rows):
    table = spark.createDataFrame(rows, "tile_id long, GpsTime double, xyz array<double>")
    table.write.parquet(f"{folder}/lidar_points.parquet")
    return str(folder)


def test_ground_of_a_dense_cell_and_of_odd_points(spark, tmp_path):
    rng = random.Random(1)
    # Nearly all points share one cell; the borders of cells and layers and repeats are hit often.
    rows = [(1, float(i), [rng.choice([0.0, 5.0, 9.99, -0.5]), 3.0, rng.choice([-1.5, 0.0, 2.0, rng.random()])]) for i in range(3000)]
    rows += [(2, -1.0, [10.0, 10.0, 50.0]), (2, -2.0, [35.0, 3.0, 7.0]), (2, -3.0, [1e300, -1e300, 1e300])]
    odd = [None, [1.0, 2.0], [1.0, 2.0, None], [math.nan, 1.0, 1.0], [1.0, math.inf, 1.0], [1.0, 1.0, math.nan]]
    folder = points_table(spark, tmp_path, rows + [(3, 0.0, xyz) for xyz in odd])
    found = {r.GpsTime: (r.z, r.ground, r.height) for r in surroundings.height_above_ground(spark, folder).collect()}
    assert len(found) == len(rows)
    for _, time, (x, y, z) in rows:
        near = sorted(
            c for _, _, (a, b, c) in rows if abs(a // 10 - x // 10) <= 1 and abs(b // 10 - y // 10) <= 1
        ) if time % 100 == 0 or time < 0 else None
        if near:
            ground = near[-(-len(near) // 10) - 1]
            assert found[time] == (z, ground, z - ground)


def test_nearest_extent_equals_brute_force(spark):
    rng = random.Random(2)

    def extents(count, spread):
        # Clusters, single points, large and equal extents.
        rows = []
        for i in range(count):
            x, y = (rng.choice([0, 1000, 50_000]) + rng.uniform(0, spread) for _ in range(2))
            w, h = rng.choice([(0, 0), (50, 50), (3000, 10)])
            rows.append((i, x, x + w, y, y + h))
        return rows + [(count + i, *rows[i][1:]) for i in range(5)]

    schema = "tile_id long, min_x double, max_x double, min_y double, max_y double"
    for spread in (100, 20_000):
        asking, targets = extents(60, spread), extents(200, spread)
        frames = [spark.createDataFrame(rows, schema) for rows in (asking, targets)]
        found = {r.tile_id: (r.distance_m, r.nearest) for r in separation.nearest_extent(*frames).collect()}

        def gap(a, b):
            dx, dy = max(0, b[1] - a[2], a[1] - b[2]), max(0, b[3] - a[4], a[3] - b[4])
            return math.sqrt(dx * dx + dy * dy)

        assert found == {a[0]: min((gap(a, b), b[0]) for b in targets) for a in asking}
    assert separation.nearest_extent(frames[0], frames[1].where("false")).count() == 0
    one = frames[1].where("tile_id = 0")
    assert separation.nearest_extent(frames[0], one).where("nearest = 0").count() == 65
