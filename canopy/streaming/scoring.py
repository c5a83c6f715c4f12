"""A saved forest that classifies points as their tiles arrive, without being fitted again."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import FIT_PARTITIONS
from canopy.operators.points import valid
from canopy.plans.model import ID_COLUMNS, fit_forest, labelled, predict, sampled_rows
from canopy.session import output_path, scratch_path
from canopy.sources import tables
from canopy.streaming.jobs import file_stream


def save_forest(
    spark: SparkSession, folder: str, path: str, fraction: float = 0.1, partitions: int = FIT_PARTITIONS
) -> None:
    """Fit the forest on the sampled train split and save it, with its scaling and class codes, under ``path``."""
    train = sampled_rows(spark, folder, fraction).where(F.col("split") == "train")
    fit_forest(train, partitions=partitions).write().overwrite().save(path)


def classified(model: PipelineModel, points: DataFrame) -> DataFrame:
    """Predicted class of every point with all model inputs, beside its own; ``points`` may be a stream."""
    scored = predict(model, valid(labelled(points, ID_COLUMNS)))
    return scored.select(*ID_COLUMNS, F.col("code").alias("label"), F.col("prediction").cast("int").alias("prediction"))


def score_arriving_points(
    spark: SparkSession, folder: str, forest: str, checkpoint: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Classify the points that arrived since the last checkpoint with the forest saved at ``forest``.

    The file sink lists the files of every finished batch, so a batch that is
    repeated after a stop adds no row twice.  Returns all predictions so far.
    """
    scored = classified(PipelineModel.load(forest), file_stream(spark, folder, tables.POINT_TABLE))
    path = output_path(spark, out_dir, "predictions")
    stream = (
        scored.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint or scratch_path(spark, "scoring-checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    stream.awaitTermination()
    return spark.read.schema(scored.schema).parquet(path)


def stream_scoring(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Save a forest of the sampled train split, then classify the whole point table as a stream with the copy."""
    forest = scratch_path(spark, "forest")
    save_forest(spark, folder, forest, fraction)
    return score_arriving_points(spark, folder, forest)
