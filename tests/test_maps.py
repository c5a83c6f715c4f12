"""Maps and recall of the forest over whole splits: sums and most common classes against plain counts."""

from __future__ import annotations

from canopy.functions.points import TRAINING_COLUMNS
from canopy.operators.points import valid
from canopy.plans import maps, model


def test_map_cells_hold_every_located_point_and_its_most_common_class(spark, small):
    found = {(r.cell_x, r.cell_y): r for r in maps.land_cover_map(spark, small, cell=25.0).collect()}
    points = spark.read.parquet(f"{small}/lidar_points.parquet").select(*TRAINING_COLUMNS)
    points = points.where("abs(xyz[0]) < double('inf') and abs(xyz[1]) < double('inf')")
    placed = points.selectExpr("*", "floor(xyz[0] / 25) as i", "floor(xyz[1] / 25) as j")
    cells = valid(model.labelled(placed, ["i", "j"])).select("i", "j", "code").toPandas().groupby(["i", "j"]).code
    assert set(found) == set(cells.groups)
    for place, codes in cells:
        r, counts = found[place], codes.value_counts()
        assert r.points == len(codes) and 0 <= r.hits <= r.points
        assert r.label == min(counts.index[counts == counts.max()])


def test_recall_counts_every_valid_point_at_every_fraction(spark, small):
    found = maps.class_recall_by_fraction(spark, small, (0.1, 1.0)).toPandas()
    rows = valid(model.sampled_rows(spark, small, 1.0)).groupBy("split", "code").count().toPandas()
    support = rows[rows.split != "train"].set_index(["split", "code"])["count"].sort_index()
    learned = rows[rows.split == "train"].set_index("code")["count"]
    for fraction, part in found.groupby("sample_fraction"):
        part = part.set_index(["split", "label"]).sort_index()
        assert part.support.tolist() == support.tolist() and list(part.index) == list(support.index)
        assert ((part.hits >= 0) & (part.hits <= part.support) & (part.recall == part.hits / part.support)).all()
        if fraction == 1.0:
            assert all(n == learned.get(label, 0) for (_, label), n in part.train_rows.items())
        # A class that the forest never saw is never predicted.
        assert (part.hits[part.train_rows == 0] == 0).all()


def test_nested_samples_hold_the_points_of_each_file_sample(spark, small):
    fractions = (0.05, 0.3, 0.1)
    for fraction, found in zip(fractions, maps.nested_samples(spark, small, fractions)):
        expected = valid(model.sampled_rows(spark, small, fraction).where("split = 'train'"))
        assert found.columns == expected.columns
        assert found.count() and found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
