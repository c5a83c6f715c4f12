"""Shape of the points around a place, against the eigenvalues numpy finds for the same points."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from canopy.operators.shape import _blocks_around, cube_shapes, surface_shape
from canopy.plans import gain
from canopy.session import materialize

from table_checks import shuffled_rows


def expected_shapes(points, side):
    cubes = {}
    for p in points:
        cubes.setdefault(tuple(math.floor(v / side) for v in p), []).append(p)
    found = {}
    for cube in cubes:
        near = [p for step in itertools.product((-1, 0, 1), repeat=3) for p in cubes.get(tuple(map(sum, zip(cube, step))), ())]
        shares = (0.0, 0.0, 0.0)
        if len(set(near)) > 1:
            l3, l2, l1 = np.linalg.eigvalsh(np.cov(np.array(near).T, bias=True))
            shares = ((l1 - l2) / l1, (l2 - l3) / l1, l3 / l1)
        found[cube] = (len(near), *(s if s >= 1e-6 else 0.0 for s in shares))
    return found


def compare(spark, folder, points, side):
    expected = expected_shapes(points, side)
    rows = surface_shape(spark, folder, side).collect()
    assert len(rows) == len(expected)
    for r in rows:
        count, *shares = expected[r.cube_x, r.cube_y, r.cube_z]
        own = (r.linearity, r.planarity, r.scattering)
        assert r.points == count
        assert all(math.isclose(a, b, abs_tol=2e-6) for a, b in zip(own, shares)), (r, shares)
        assert sum(own) == 0 or math.isclose(sum(own), 1, abs_tol=3e-6)


def test_whole_table(spark, small):
    places = [r.xyz for r in spark.read.parquet(f"{small}/lidar_points.parquet").select("xyz").collect()]
    points = [tuple(p[:3]) for p in places if p and len(p) > 2 and all(v is not None and math.isfinite(v) for v in p[:3])]
    compare(spark, small, points, 2.0)


def test_wire_roof_tree_and_odd_points(spark, tmp_path):
    rng = random.Random(5)
    corner = (652_000.0, 6_862_000.0, 40.0)
    wire = [(0.05 * i, 0.02 * i, 10.0) for i in range(100)]
    roof = [(50 + rng.uniform(0, 6), rng.uniform(0, 6), 5.0) for _ in range(400)]
    tree = [tuple(100 + rng.uniform(0, 6) for _ in range(3)) for _ in range(2000)]
    points = [tuple(a + b for a, b in zip(corner, p)) for p in (*wire, *roof, *tree)]
    points += [(7.0, 7.0, 7.0)] * 3 + [(-100.0, 0.0, 0.0), (-99.0, 0.0, 0.0)]
    odd = [None, [1.0, 2.0], [1.0, None, 2.0], [math.nan, 1.0, 1.0], [1.0, math.inf, 1.0]]
    table = spark.createDataFrame([(list(p),) for p in points] + [(p,) for p in odd], "xyz array<double>")
    table.write.parquet(f"{tmp_path}/lidar_points.parquet")
    compare(spark, str(tmp_path), points, 2.0)
    shapes = {(r.cube_x, r.cube_y, r.cube_z): r for r in surface_shape(spark, str(tmp_path)).collect()}

    def at(x, y, z):
        return shapes[tuple(math.floor((a + b) / 2) for a, b in zip(corner, (x, y, z)))]

    assert at(2.5, 1.0, 10.0).linearity > 0.99
    assert at(53, 3, 5.0).planarity > 0.7 and at(53, 3, 5.0).scattering == 0
    assert at(103, 103, 103).scattering > 0.7


def test_points_move_few_times(spark):
    rng = random.Random(8)
    rows = [tuple(rng.uniform(0, 100) for _ in range(3)) for _ in range(3000)] + [(1e300, -1e300, 0.0)]
    shapes = cube_shapes(spark.createDataFrame(rows, "x double, y double, z double"))
    assert shuffled_rows(shapes) < 3 * len(rows)
    assert shapes.agg({"points": "max"}).first()[0] < 20 and shapes.where("cube_x > 1000 and points = 1").count() == 1


def test_blocks_are_added_up_many_at_a_time(spark):
    rng = random.Random(9)
    # One point per block, far from any other.
    points = [(1000.0 * i + rng.random(), rng.random(), rng.random()) for i in range(500)]
    shapes = cube_shapes(spark.createDataFrame(points, "x double, y double, z double"))
    plan = shapes._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan
    assert plan.count("Exchange ") == 1 and plan.count("- Sort ") == 1
    assert [tuple(r)[3:] for r in shapes.collect()] == [(1, 0.0, 0.0, 0.0)] * len(points)


def test_blocks_of_a_cube_and_those_beside_it(spark):
    last = 2**63 - 1
    expected = {0: [-1, 0], 1: [0], 14: [0], 15: [0, 1], 16: [0, 1], -1: [-1, 0], last: [last >> 4], -last - 1: [(-last - 1) >> 4]}
    cubes = spark.createDataFrame([(c,) for c in [*expected, None]], "cube long")
    found = cubes.select("cube", F.explode(_blocks_around(F.col("cube"))).alias("block"))
    blocks = {}
    for cube, block in found.collect():
        blocks.setdefault(cube, []).append(block)
    assert blocks == expected
    # Every point goes through this, so Spark has to compile it.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\*\(\d+\) Generate explode", plan), plan


def test_blocks_may_go_on_in_the_next_batch(spark, tmp_path):
    rng = random.Random(10)
    points = [tuple(rng.uniform(-40, 40) for _ in range(3)) for _ in range(1500)]
    # Repeated points, also as the only ones around.
    points += points[:50] + [(500.0, 500.0, 500.0)] * 2
    table = spark.createDataFrame([(list(p),) for p in points], "xyz array<double>")
    table.write.parquet(f"{tmp_path}/some/lidar_points.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/none/lidar_points.parquet")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    try:
        for rows in (1, 7, 10_000):
            spark.conf.set(size, rows)
            compare(spark, f"{tmp_path}/some", points, 2.0)
            compare(spark, f"{tmp_path}/none", [], 2.0)
    finally:
        spark.conf.set(size, usual)


def test_surroundings_are_written_without_positions(spark, small, monkeypatch):
    written = []
    monkeypatch.setattr(gain, "materialize", lambda df, name: written.append(df.columns) or materialize(df, name))
    gain.surroundings_gain(spark, small)
    assert len(written) == 1 and not {"x", "y", "z"} & set(written[0])
