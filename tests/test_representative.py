"""The representative file sample against every possible exchange of two files."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from canopy.operators.representative import representative_file_sample
from canopy.sources.files import file_sample

from table_checks import data_root


def check_sample(spark, folder, fraction):
    """The laws of the sample, from plain counts; returns its gap and that of the sample by path per split."""
    rows = representative_file_sample(spark, folder, fraction).collect()
    by_path = defaultdict(list)
    for r in file_sample(spark, folder, fraction).collect():
        by_path[r.split].append(r.tile_id)
    points = defaultdict(Counter)
    for r in spark.read.parquet(f"{folder}/lidar_points.parquet").groupBy("tile_id", "Classification").count().collect():
        points[r.tile_id][r.Classification] += r["count"]
    everything = defaultdict(dict)
    for r in file_sample(spark, folder, 1.0).collect():
        everything[r.split][r.path] = r.tile_id

    def shares(tiles):
        total = sum((points[t] for t in set(tiles) if t is not None), Counter())
        return {c: n / total.total() for c, n in total.items()}

    found = {}
    for split, files in everything.items():
        target = shares(files.values())

        def gap(tiles):
            own = shares(tiles)
            return sum(abs(own.get(c, 0) - q) for c, q in target.items()) / 2 if own else 1.0

        own = [r for r in rows if r.split == split]
        kept = {r.path: r.tile_id for r in own}
        assert len(own) == len(kept) == own[0].k == len(by_path[split])
        assert all(files[p] == t for p, t in kept.items())
        assert own[0].gap == pytest.approx(gap(kept.values())) and own[0].path_gap == pytest.approx(gap(by_path[split]))
        assert own[0].gap <= own[0].path_gap + 1e-12
        for out in kept:
            rest = [t for p, t in kept.items() if p != out]
            assert all(gap([*rest, t]) >= own[0].gap - 0.01 for p, t in files.items() if p not in kept)
        found[split] = (own[0].gap, own[0].path_gap)
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_no_exchange_helps(spark, name):
    found = check_sample(spark, os.path.join(data_root(), name), 0.1)
    assert any(gap < by_path for gap, by_path in found.values())


def test_shared_tiles_empty_files_and_row_order(spark, tmp_path):
    rng = random.Random(3)
    # Classes follow the path, some files share a tile, have none, or have one without points.
    tiles = [rng.choice([None, 900 + i, i, i, i, i // 2]) for i in range(60)]
    files = [(i, t, f"/x/{'train' if i % 3 else 'val'}/{i:03}.parquet", 1) for i, t in enumerate(tiles)]
    points = [(i, 2 if rng.random() < i / 60 else rng.choice([3, 5])) for i in range(60) for _ in range(rng.choice([1, 20, 200]))]
    results = []
    for run in range(2):
        folder = str(tmp_path / str(run))
        spark.createDataFrame(files, "file_id long, tile_id long, path string, length long").write.parquet(f"{folder}/tile_files.parquet")
        spark.createDataFrame(points, "tile_id long, Classification int").write.parquet(f"{folder}/lidar_points.parquet")
        check_sample(spark, folder, 0.2)
        results.append(sorted(map(tuple, representative_file_sample(spark, folder, 0.2).collect())))
        rng.shuffle(files)
        rng.shuffle(points)
    assert results[0] == results[1]
    assert representative_file_sample(spark, folder, 1.0).count() == 60
    with pytest.raises(ValueError):
        representative_file_sample(spark, folder, 0.0)
