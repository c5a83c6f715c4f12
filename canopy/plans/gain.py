"""What knowing a point's surroundings adds to the accuracy of the forest."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.area import axis, cell
from canopy.functions.plan import FIT_PARTITIONS, fixed_layout, lookup
from canopy.functions.points import TRAINING_COLUMNS
from canopy.operators.points import valid
from canopy.operators.shape import CUBE, SIDE, cube_shapes
from canopy.operators.surroundings import above_ground, ground_around, located_points
from canopy.plans.model import accuracy_by_split, forest_pipeline, labelled, predict
from canopy.session import materialize
from canopy.sources import files as files_source
from canopy.sources import tables

SURROUNDINGS = ("height", "linearity", "planarity", "scattering")
INPUTS = {"plain": (), "surroundings": SURROUNDINGS}


def with_surroundings(points: DataFrame, everything: DataFrame) -> DataFrame:
    """``points`` with their height above ground and the shape around them, both taken from ``everything``."""
    cubes = {name: cell(F.col(c), SIDE) for c, name in zip("xyz", CUBE)}
    shapes = lookup(cube_shapes(everything).drop("points"))
    return above_ground(points, ground_around(everything)).withColumns(cubes).join(shapes, CUBE).drop(*CUBE)


def surroundings_gain(
    spark: SparkSession, folder: str, fraction: float = 0.1, partitions: int = FIT_PARTITIONS
) -> DataFrame:
    """Accuracy on all val and test points of two forests, with and without inputs that describe the surroundings.

    Both are fitted on the same points of the sampled train files and scored on
    the same points: those that have all eleven inputs.  Surroundings come from
    the whole point table.  A split without such points has no accuracy.
    """
    listing = tables.listing(spark, folder)
    sampled = files_source.sampled_files(listing, fraction).where("split = 'train'").select("split", "tile_id")
    scored = files_source.data_files(listing).where("split <> 'train'").select("split", "tile_id")
    points = tables.points(spark, folder, ["tile_id", *TRAINING_COLUMNS])
    rows = labelled(
        files_source.points_in_splits(points, sampled.unionByName(scored)), ["split", *[axis(i).alias(c) for i, c in enumerate("xyz")]]
    )
    # The scaled height is also called z.
    rows = with_surroundings(valid(rows), located_points(spark, folder)).drop("x", "y", "z")
    rows = materialize(rows, "surroundings")
    train = fixed_layout(rows.where("split = 'train'"), partitions).persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    try:
        for name, extra in INPUTS.items():
            model = forest_pipeline(extra=extra).fit(train)
            found = accuracy_by_split(predict(model, rows.where("split <> 'train'"))).collect()
            by_split = {r["split"]: (r["scored"], round(r["accuracy"], 4)) for r in found}
            results += [(name, split, *by_split.get(split, (0, None))) for split in ("val", "test")]
    finally:
        train.unpersist()
    return spark.createDataFrame(results, "inputs string, split string, rows bigint, accuracy double")
