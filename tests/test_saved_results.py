"""A saved forest on a stream, a store by location, a fitted law of run time, and recall by distance."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
import pytest
from canopy.operators import scaling, separation
from canopy.plans import areas, maps, model, profiles
from canopy.sources import files
from canopy.streaming import scoring
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from table_checks import check_against_sql, data_root, rows_of, same_rows


def test_saved_forest_scores_points_as_they_arrive(spark, small, tmp_path):
    forest, data, out, marks = (str(tmp_path / n) for n in ("forest", "tables", "out", "checkpoint"))
    scoring.save_forest(spark, small, forest)
    points = spark.read.parquet(f"{small}/lidar_points.parquet")
    for tiles in ("tile_id % 2 = 0", "tile_id % 2 = 1"):
        points.where(tiles).write.mode("append").parquet(f"{data}/lidar_points.parquet")
        found = scoring.score_arriving_points(spark, data, forest, marks, out)
    at_once = rows_of(scoring.classified(PipelineModel.load(forest), points))
    same_rows(rows_of(found), at_once)
    # Going on with nothing new changes nothing, and the copy predicts like a forest fitted just now.
    same_rows(rows_of(scoring.score_arriving_points(spark, data, forest, marks, out)), at_once)
    train = model.sampled_rows(spark, small, 0.1).where("split = 'train'")
    same_rows(rows_of(scoring.classified(model.fit_forest(train), points)), at_once)
    # The point's own class plays no part.
    blind = scoring.classified(PipelineModel.load(forest), points.withColumn("Classification", F.lit(99)))
    kept = [*model.ID_COLUMNS, "prediction"]
    same_rows(rows_of(blind.select(*kept)), rows_of(found.select(*kept)))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_points_of_an_area_match_sql(spark, tables):
    folder = os.path.join(data_root(), tables)
    check_against_sql(areas.points_in_area(spark, folder), folder, areas.POINTS_IN_AREA_SQL)


def test_areas_divide_the_store_and_leave_most_files_closed(spark, small, tmp_path):
    points, store = spark.read.parquet(f"{small}/lidar_points.parquet"), str(tmp_path / "store")
    areas.store_by_place(points, store, files=32)
    located = points.where("abs(xyz[0]) < double('inf') and abs(xyz[1]) < double('inf')")
    edges = [-1e12, 400_000.0, 650_000.0, 1e12], [-1e12, 6_700_000.0, 1e12]
    parts, opened = None, []
    for (x0, x1), (y0, y1) in product(*[list(zip(e, e[1:])) for e in edges]):
        part = areas.read_area(spark, store, x0, y0, x1, y1)
        opened.append(len(part.inputFiles()))
        parts = part if parts is None else parts.unionByName(part)
    same_rows(rows_of(parts.select(*points.columns)), rows_of(located))
    assert sum(opened) < 2 * 32
    place = located.selectExpr("xyz[0] as x", "xyz[1] as y").first()
    assert len(areas.read_area(spark, store, place.x - 1, place.y - 1, place.x + 1, place.y + 1).inputFiles()) <= 4
    assert areas.read_area(spark, store, 0, 0, 1, 1).count() == 0
    with pytest.raises(ValueError):
        areas.read_area(spark, store, 1, 0, 1, 1)
    none = str(tmp_path / "none")
    areas.store_by_place(points.where("false"), none)
    assert areas.read_area(spark, none, 0, 0, 1, 1).count() == 0


def test_scaling_law_gives_known_laws_back(spark):
    laws = {"all": (30.0, 2.0, 40.0, 1.5), "no cost": (0.0, 0.0, 12.0, 0.0), "fixed": (50.0, 0.0, 8.0, 3.0)}
    rows = [
        (name, int(f * 5e9), x, f, a + b * f * 5000 + c * f * 5000 / x + d * x)
        for name, (a, b, c, d) in laws.items() for f in (0.01, 0.05, 0.1) for x in (1, 2, 4, 7)
    ]
    # Runs of one size cannot tell the terms apart; a run without a time says nothing.
    rows += [("one size", 10**6, x, 0.1, 10.0 + x) for x in (1, 2, 3, 4, 5)] + [("all", 10**6, 2, 0.1, None)]
    table = spark.createDataFrame(rows, "experiment string, train_count long, num_executors long, sample_fraction double, total_time_sec double")
    found = {r.experiment: r for r in scaling.fit_scaling_law(table).collect()}
    assert set(found) == set(laws)
    for name, law in laws.items():
        r = found[name]
        assert np.allclose([r.a, r.b, r.c, r.d], law, rtol=1e-5, atol=1e-4) and r.runs == 12 and np.isclose(r.whole_rows, 5000)
        seconds = [law[0] + law[1] * 5000 + law[2] * 5000 / x + law[3] * x for x in range(1, 8)]
        assert r.best_executors == next(x for x, t in enumerate(seconds, 1) if t <= 1.01 * min(seconds))
        assert np.isclose(r.best_sec, seconds[r.best_executors - 1])


def test_fitted_weights_cannot_be_improved():
    rng = np.random.default_rng(3)
    for _ in range(200):
        terms = rng.uniform(0, 1, (12, 4))
        target = terms @ rng.normal(0, 1, 4)
        best = scaling.non_negative_fit(terms.T @ terms, terms.T @ target)
        slope = terms.T @ (terms @ best - target)
        # At the least error no weight can change for the better: flat where it is free, uphill where it is 0.
        assert np.all(best >= 0) and np.all(slope > -1e-8) and np.all(np.abs(slope[best > 0]) < 1e-8)


def test_recall_of_tiles_beside_their_distance(spark, small):
    tenth, all_files = (maps.tile_recall(spark, small, f).toPandas().set_index(["split", "tile_id"]) for f in (0.1, 1.0))
    assert (tenth.points == all_files.points.reindex(tenth.index)).all() and (tenth.hits <= tenth.points).all()
    assert (all_files.distance_m.reindex(tenth.index) <= tenth.distance_m).all()
    # With every file in the sample, distances are those of the whole train split.
    whole = separation.split_separation(spark, small).toPandas().set_index(["split", "tile_id"])
    assert (whole.distance_m.reindex(all_files.index) == all_files.distance_m).all()
    labels = model.sampled_rows(spark, small, 1.0).groupBy("split", "label").count().toPandas()
    for split, hits in tenth.groupby("split").hits.sum().items():
        assert hits > labels[labels.split == split]["count"].max()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_profile_of_several_deliveries(spark, tables, tmp_path):
    folder, store = os.path.join(data_root(), tables), str(tmp_path / "profile")
    points = spark.read.parquet(f"{folder}/lidar_points.parquet")
    tiles = files.split_tiles(files.data_files(spark.read.parquet(f"{folder}/tile_files.parquet")))
    new = [profiles.add_new_tiles(points, tiles.where(f"tile_id % 3 <= {lot}"), store) for lot in (0, 1, 2, 2)]
    assert sum(new) == tiles.select("tile_id").distinct().count() and new[-1] == 0
    found = {(r.split, r.label): r for r in profiles.read_profile(spark, store).collect()}
    exact = points.join(tiles, "tile_id").selectExpr("split", "Classification as label", "get(xyz, 2) as z", "PointSourceId as line")
    for key, rows in exact.toPandas().groupby(["split", "label"]):
        r, z = found.pop(key), np.sort(rows.z.dropna())
        assert r.points == len(rows) and abs(r.lines - rows.line.nunique()) <= 0.05 * rows.line.nunique() + 0.5
        for part, value in ((0.5, r.median_z), (0.99, r.p99_z)):
            low, high = np.searchsorted(z, value, "left") + 1, np.searchsorted(z, value, "right")
            assert low <= high and low - 0.01 * len(z) - 1 <= part * len(z) <= high + 0.01 * len(z) + 1
    assert not found
