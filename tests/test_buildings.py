"""Buildings against a plain flood fill, and the gain of inputs that describe a point's surroundings."""

from __future__ import annotations

import math
import os
import random

import pytest
from canopy.operators.buildings import buildings, touching_cells
from canopy.operators.surroundings import above_ground, ground_around, located_points
from canopy.plans.gain import surroundings_gain

from table_checks import data_root


def flood(cells):
    """Every cell with the first cell of its group."""
    left, first = set(cells), {}
    for start in sorted(cells):
        reached = [start] if start in left else []
        left -= {start}
        while reached:
            x, y = reached.pop()
            first[x, y] = start
            near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            reached += near
    return first


def test_touching_cells_equal_a_flood_fill(spark):
    rng = random.Random(7)
    # A line that winds through many blocks, cells that touch at corners of blocks only, and random ones.
    winding = {(x, 40 * r) for r in range(12) for x in range(-600, 600)}
    winding |= {(599 if r % 2 else -600, 40 * r + y) for r in range(11) for y in range(40)}
    corners = {(2000 + 128 * i - i % 2, 5000) for i in range(4)} | {(2047, 6015), (2048, 6016), (2047, 6017)}
    dots = {(rng.randrange(-300, 300), rng.randrange(-900, -300)) for _ in range(60_000)}
    cells = winding | corners | dots | {(2**63 - 1, -(2**63)), (2**63 - 2, -(2**63))}
    found = {(r.x, r.y): tuple(r.first) for r in touching_cells(spark.createDataFrame(sorted(cells), "x long, y long")).collect()}
    assert found == flood(cells)
    assert touching_cells(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_buildings_of_the_point_table(spark, name):
    folder = os.path.join(data_root(), name)
    everything = located_points(spark, folder, ["Classification"])
    for side in (1.0, 12.0):
        groups, places = {}, {}
        for r in above_ground(everything, ground_around(everything)).where("Classification = 6").collect():
            places.setdefault((math.floor(r.x / side), math.floor(r.y / side)), []).append(r.height)
        for at, first in flood(places).items():
            cells, points, height = groups.get(first, (0, 0, -math.inf))
            groups[first] = (cells + 1, points + len(places[at]), max(height, *places[at]))
        found = buildings(spark, folder, side).collect()
        assert {(r.cell_x, r.cell_y): (r.cells, r.points, r.height) for r in found} == groups and len(found) == len(groups)
        assert all(r.area_m2 == r.cells * side * side for r in found)


def test_surroundings_tell_classes_apart_that_elevation_does_not(spark, tmp_path):
    rng = random.Random(8)
    points, files = [], []
    for tile in range(24):
        files.append((tile, tile, f"/x/{('train', 'train', 'val', 'test')[tile % 4]}/{tile:02}.parquet", 1))
        # Every tile lies at an elevation of its own; class 5 stands 8 metres above the ground.
        ground = rng.uniform(0, 500)
        for _ in range(300):
            label = rng.choice([2, 2, 5])
            at = [100.0 * tile + rng.uniform(0, 20), rng.uniform(0, 20), ground + (8 if label == 5 else 0) + rng.random()]
            points.append((tile, at, 7, label, 1, 1, 1, 1))
    points += [(2, None, 7, 2, 1, 1, 1, 1), (2, [math.nan, 1.0, 1.0], 7, 2, 1, 1, 1, 1), (2, [200.0, 1.0, 5.0], None, 2, 1, 1, 1, 1)]
    schema = "tile_id long, xyz array<double>, Intensity int, Classification int, Red int, Green int, Blue int, Infrared int"
    spark.createDataFrame(points, schema).write.parquet(f"{tmp_path}/lidar_points.parquet")
    spark.createDataFrame(files, "file_id long, tile_id long, path string, length long").write.parquet(f"{tmp_path}/tile_files.parquet")
    found = {(r.inputs, r.split): r for r in surroundings_gain(spark, str(tmp_path), 1.0, partitions=4).collect()}
    assert len(found) == 4 and all(r.rows == 6 * 300 for r in found.values())
    for split in ("val", "test"):
        assert found["surroundings", split].accuracy > 0.98 > 0.9 > found["plain", split].accuracy


def test_both_forests_score_the_same_points(spark, small):
    found = {(r.inputs, r.split): r for r in surroundings_gain(spark, small).collect()}
    for split in ("val", "test"):
        plain, more = found["plain", split], found["surroundings", split]
        assert plain.rows == more.rows > 0 and 0 < plain.accuracy < 1 and 0 < more.accuracy < 1
    with pytest.raises(ValueError):
        surroundings_gain(spark, small, 0.0)
