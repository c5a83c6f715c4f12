"""What the forest makes of whole splits and of the whole area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import FIT_PARTITIONS, lookup, null_safe_join
from canopy.functions.points import TRAINING_COLUMNS
from canopy.operators.points import valid
from canopy.operators.runs import SWEEP_FRACTIONS
from canopy.operators.separation import distance_to_training, tile_extents
from canopy.plans.model import ID_COLUMNS, fit_forest, labelled, predict, sampled_rows
from canopy.session import materialize
from canopy.sources import files as files_source
from canopy.sources import tables


def nested_samples(spark: SparkSession, folder: str, fractions: tuple[float, ...]) -> list[DataFrame]:
    """Valid train points of the file sample at each of the ``fractions``, from one read of the points.

    The first files by path make every sample, so the largest one holds all others.
    It is written once, with the smallest rank of each tile's files.
    """
    kept = files_source.sampled_files(tables.listing(spark, folder), max(fractions)).where("split = 'train' and tile_id is not null")
    place = F.struct(F.min("rank").alias("rank"), F.max("n_files").alias("n_files"))
    tiles = lookup(kept.groupBy("tile_id", "split").agg(place.alias("place")))
    pts = tables.points(spark, folder, [*ID_COLUMNS, *TRAINING_COLUMNS]).join(tiles, "tile_id")
    rows = materialize(valid(labelled(pts, ["place", "split", *ID_COLUMNS])), "train-sample")
    size = F.col("place.n_files")
    return [rows.where(F.col("place.rank") <= files_source.sample_size(size, f)).drop("place") for f in fractions]


def class_recall_by_fraction(
    spark: SparkSession,
    folder: str,
    fractions: tuple[float, ...] = tuple(SWEEP_FRACTIONS),
    partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """Recall per class on the whole val and test splits of forests fitted on growing file samples.

    The points are read twice, for all samples and for all scores: every forest
    adds its prediction to the same rows.
    """
    files = files_source.data_files(tables.listing(spark, folder)).where(F.col("split").isin("val", "test"))
    pts = tables.points(spark, folder, ["tile_id", *TRAINING_COLUMNS])
    scored = valid(labelled(files_source.points_in_splits(pts, files), ["split"]))
    kept, seen = scored.columns, []
    for i, (fraction, train) in enumerate(zip(fractions, nested_samples(spark, folder, fractions))):
        seen.append(train.groupBy("code").agg(F.count(F.lit(1)).alias("train_rows")).withColumn("sample_fraction", F.lit(fraction)))
        scored = predict(fit_forest(train, partitions=partitions), scored).select(*kept, F.col("prediction").alias(f"_p{i}"))
        kept = scored.columns
    right = [F.count(F.when(F.col(f"_p{i}") == F.col("label"), 1)).alias(f"_h{i}") for i in range(len(fractions))]
    counts = scored.groupBy("split", "code").agg(F.count(F.lit(1)).alias("support"), *right)
    per_fraction = F.array(
        *[F.struct(F.lit(f).alias("sample_fraction"), F.col(f"_h{i}").alias("hits")) for i, f in enumerate(fractions)]
    )
    rows = counts.select("split", "code", "support", F.inline(per_fraction))
    trained = seen[0]
    for other in seen[1:]:
        trained = trained.unionByName(other)
    names = tables.class_codes(spark, folder).select("code", "name")
    return null_safe_join(rows, lookup(trained), ["sample_fraction", "code"], "left").join(names, "code", "left").select(
        "sample_fraction", "split", F.col("code").alias("label"), "name",
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"), "support", "hits",
        (F.col("hits") / F.col("support")).alias("recall"),
    )


def land_cover_map(
    spark: SparkSession, folder: str, cell: float = 10.0, fraction: float = 0.1, partitions: int = FIT_PARTITIONS
) -> DataFrame:
    """Most common predicted and surveyed class of every square ground cell of side ``cell`` metres.

    Points are counted per cell and class before anything is compared, so a
    dense cell is reduced inside each scan task.  Ties go to the smaller code.
    """
    train = sampled_rows(spark, folder, fraction).where(F.col("split") == "train")
    model = fit_forest(train, partitions=partitions)
    pts = tables.points(spark, folder, TRAINING_COLUMNS)
    x, y = F.get("xyz", F.lit(0)), F.get("xyz", F.lit(1))
    # NaN is larger than every number, so both comparisons leave it out.
    finite = (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))
    cells = {"cell_x": F.floor(x / cell), "cell_y": F.floor(y / cell)}
    scored = predict(model, valid(labelled(pts.where(finite).withColumns(cells), list(cells))))
    counts = scored.groupBy(*cells, "code", F.col("prediction").cast("int").alias("guess")).agg(F.count(F.lit(1)).alias("n"))
    hit = F.when(F.col("code") == F.col("guess"), F.col("n")).otherwise(0)
    sides = F.array(
        F.struct(F.lit("label").alias("side"), F.col("code").alias("class"), hit.alias("hits")),
        F.struct(F.lit("predicted").alias("side"), F.col("guess").alias("class"), F.lit(0).cast("long").alias("hits")),
    )
    per_class = counts.select(*cells, "n", F.inline(sides)).groupBy(*cells, "side", "class").agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits")
    )

    def most_common(side: str):
        return F.max_by("class", F.when(F.col("side") == side, F.struct("n", -F.col("class")))).alias(side)

    return per_class.groupBy(*cells).agg(
        F.sum(F.when(F.col("side") == "label", F.col("n"))).alias("points"),
        most_common("label"), most_common("predicted"), F.sum("hits").alias("hits"),
    )


def tile_recall(
    spark: SparkSession, folder: str, fraction: float = 0.1, partitions: int = FIT_PARTITIONS
) -> DataFrame:
    """Recall on every val and test tile beside its distance from the nearest tile the forest learned from.

    A recall that falls with the distance means that accuracy near the training
    area says little about other places.
    """
    listing = tables.listing(spark, folder)
    model = fit_forest(sampled_rows(spark, folder, fraction).where(F.col("split") == "train"), partitions=partitions)
    files = files_source.data_files(listing).where(F.col("split").isin("val", "test"))
    pts = tables.points(spark, folder, ["tile_id", *TRAINING_COLUMNS])
    rows = valid(labelled(files_source.points_in_splits(pts, files), ["split", "tile_id"]))
    right = F.count(F.when(F.col("prediction") == F.col("label"), 1))
    counts = lookup(
        predict(model, rows).groupBy("split", "tile_id").agg(F.count(F.lit(1)).alias("points"), right.alias("hits"))
    )
    learned = files_source.sampled_files(listing, fraction).where((F.col("split") == "train") & F.col("tile_id").isNotNull())
    extents = lookup(tile_extents(tables.points(spark, folder, ["tile_id", "xyz"])))
    near = distance_to_training(counts, learned, extents)
    return counts.join(near, "tile_id", "left").select(
        "split", "tile_id", "points", "hits", (F.col("hits") / F.col("points")).alias("recall"), "nearest_train_tile", "distance_m"
    )
