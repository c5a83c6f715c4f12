"""The land-cover forest as an MLlib pipeline, and the jobs built on it.

Pipeline stages, in order: height to a one-value vector, variance scaling of
that vector without centering, assembly of the seven model inputs (scaled
height, intensity, four bands, vegetation index), label indexing, random
forest.  Both assemblers skip rows with a null or NaN input, so invalid
points never reach the forest.

Class codes are sparse (up to 66 while about a dozen occur), and the forest
keeps one histogram slot per class at every candidate split, so labels are
indexed to 0..K-1 before the forest and predictions mapped back to codes.
Splits do not depend on what the classes are called, so the model is the
same; the per-level statistics the fit shuffles shrink by the code range
over K.  The fit makes several passes over the training rows, so the
prepared training frame is persisted (memory and disk; a lost block is
recomputed from its lineage) for the duration of the fit, dealt to a fixed
number of partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import FIT_PARTITIONS, fixed_layout
from canopy.functions.points import MODEL_FEATURES, TRAINING_COLUMNS, prepared_columns
from canopy.operators.points import valid
from canopy.operators.splits import sample_points
from canopy.session import materialize, output_path
from canopy.sources import files as files_source
from canopy.sources import tables

TREES = 40
DEPTH = 6
SEED = 62
# Training rows for each task of a fit that shares the cluster with others.
ROWS_PER_TASK = 25_000
ID_COLUMNS = ["tile_id", "GpsTime", "PointSourceId"]


def feature_stages(extra: tuple[str, ...] = ()) -> list:
    """Assembler, scaler and assembler that turn prepared points, with ``extra`` inputs, into the forest's ``features``."""
    return [
        VectorAssembler(inputCols=["z_raw"], outputCol="z_vec", handleInvalid="skip"),
        StandardScaler(inputCol="z_vec", outputCol="z", withMean=False, withStd=True),
        VectorAssembler(inputCols=[*MODEL_FEATURES, *extra], outputCol="features", handleInvalid="skip"),
    ]


LABEL_INDEX = "label_index"
INDEX_PREDICTION = "label_prediction"


def forest_pipeline(trees: int = TREES, depth: int = DEPTH, seed: int = SEED, extra: tuple[str, ...] = ()) -> Pipeline:
    indexer = StringIndexer(
        inputCol="label", outputCol=LABEL_INDEX, stringOrderType="alphabetAsc", handleInvalid="keep"
    )
    forest = RandomForestClassifier(
        labelCol=LABEL_INDEX, featuresCol="features", predictionCol=INDEX_PREDICTION,
        numTrees=trees, maxDepth=depth, seed=seed,
    )
    return Pipeline(stages=[*feature_stages(extra), indexer, forest])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows with a fitted forest pipeline; ``prediction`` is the class code as a double."""
    labels = model.stages[-2].labels
    decode = IndexToString(inputCol=INDEX_PREDICTION, outputCol="_predicted_code", labels=labels)
    scored = decode.transform(model.transform(rows))
    return scored.withColumn("prediction", F.col("_predicted_code").cast("double")).drop("_predicted_code")


def labelled(points: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Prepared model inputs with ``label`` as a double and the class code kept in ``code``."""
    return points.select(
        *keep, *prepared_columns()
    ).withColumn("code", F.col("label")).withColumn("label", F.col("label").cast("double"))


def fit_forest(
    train: DataFrame,
    trees: int = TREES,
    depth: int = DEPTH,
    seed: int = SEED,
    persist: bool = True,
    partitions: int = FIT_PARTITIONS,
) -> PipelineModel:
    """Fit the pipeline on prepared training points, persisting them for the passes of the fit.

    Only rows whose seven inputs are all valid are fitted on, so the height
    scaler sees exactly the rows the forest does.  Pass ``persist=False`` when
    the caller has already persisted the rows.  ``partitions`` is the number of
    tasks of each pass: raise it with the data, and keep it where forests are to
    be the same.
    """
    train = valid(train)
    if not persist:
        return forest_pipeline(trees, depth, seed).fit(train)
    cached = fixed_layout(train, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return forest_pipeline(trees, depth, seed).fit(cached)
    finally:
        cached.unpersist()


def accuracy_by_split(predictions: DataFrame) -> DataFrame:
    """Share of scored rows predicted right, per split, in one pass over all splits."""
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def sampled_rows(spark: SparkSession, folder: str, fraction: float) -> DataFrame:
    """Labelled model inputs of the file sample, with split and point identifiers."""
    pts = sample_points(spark, folder, fraction, columns=[*ID_COLUMNS[1:], *TRAINING_COLUMNS])
    return labelled(pts, ["split", *ID_COLUMNS])


def scale_z(spark: SparkSession, folder: str) -> DataFrame:
    """Height divided by its sample standard deviation over the valid points of the whole train split.

    The deviation is one global aggregate, read back as a single number;
    z is 0.0 when it is zero or undefined, as the scaler does.
    """
    files = files_source.data_files(tables.listing(spark, folder)).where(F.col("split") == "train")
    pts = tables.points(spark, folder, ["tile_id", "GpsTime", *TRAINING_COLUMNS])
    rows = valid(files_source.points_in_splits(pts, files).select("tile_id", "GpsTime", *prepared_columns()))
    s = rows.agg(F.stddev_samp("z_raw")).first()[0]
    z = F.col("z_raw") / F.lit(s) if s else F.lit(0.0)
    return rows.select("tile_id", "GpsTime", "z_raw", z.alias("z"))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-value input array and the label of every valid point of the whole train split.

    Made by the pipeline's own feature stages, so the arrays are exactly what
    the forest is fitted on.
    """
    files = files_source.data_files(tables.listing(spark, folder)).where(F.col("split") == "train")
    pts = tables.points(spark, folder, ["tile_id", *TRAINING_COLUMNS])
    train = valid(labelled(files_source.points_in_splits(pts, files)))
    model = Pipeline(stages=feature_stages()).fit(train)
    return model.transform(train).select(vector_to_array("features").alias("features"), "label")


def train_predict(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.1,
    trees: int = TREES,
    depth: int = DEPTH,
    seed: int = SEED,
    partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """Fit the forest on the sampled train split and predict the valid sampled test points."""
    rows = sampled_rows(spark, folder, fraction)
    model = fit_forest(rows.where(F.col("split") == "train"), trees, depth, seed, partitions=partitions)
    scored = predict(model, rows.where(F.col("split") == "test"))
    return scored.select("tile_id", "GpsTime", F.col("code").alias("label"), F.col("prediction").cast("int").alias("prediction"))


def batch_scoring(
    spark: SparkSession,
    folder: str,
    split: str = "test",
    fraction: float = 0.1,
    out_dir: str | None = None,
    trees: int = TREES,
    depth: int = DEPTH,
    seed: int = SEED,
    partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """Score every valid point of a whole split with a forest fitted on the sampled train split.

    Predictions are written as parquet partitioned by split
    (``out_dir/predictions`` or a scratch folder) and read back.
    """
    train = sampled_rows(spark, folder, fraction).where(F.col("split") == "train")
    model = fit_forest(train, trees, depth, seed, partitions=partitions)
    files = files_source.data_files(tables.listing(spark, folder)).where(F.col("split") == split)
    pts = tables.points(spark, folder, [*ID_COLUMNS, *TRAINING_COLUMNS])
    rows = labelled(files_source.points_in_splits(pts, files), ["split", *ID_COLUMNS])
    scored = predict(model, rows).select(
        "split", *ID_COLUMNS, F.col("code").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )
    path = output_path(spark, out_dir, "predictions")
    scored.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).where(F.col("split") == split).select(*ID_COLUMNS, "label", "prediction")


def cv_grid_search(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.1,
    trees: tuple[int, ...] = (50, 100, 200),
    depths: tuple[int, ...] = (6, 8, 10),
    folds: int = 5,
    seed: int = SEED,
    parallelism: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Cross-validated accuracy of every (trees, depth) pair on the sampled train split.

    ``folds`` x grid fits plus one refit of the best pair; ``parallelism``
    fits run at once, by default as many as the session has cores (executors
    times cores per executor), so the scheduler overlaps the many short
    per-level jobs of concurrent fits.  One row per pair with mean and spread of the fold
    accuracies and whether it was chosen.

    Every task of a fit sends statistics of all tree nodes, however few rows it
    has.  Since the fits fill the cluster together, each is given only as many
    ``partitions`` as its rows need: by default one per ``ROWS_PER_TASK``.  The
    node that a row has reached in every tree is kept between levels, not sought
    again from the root, and the largest forests start first.
    """
    train = materialize(valid(sampled_rows(spark, folder, fraction).where(F.col("split") == "train")), "training-points")
    partitions = partitions or max(1, -(-train.count() // ROWS_PER_TASK))
    pipeline = forest_pipeline(seed=seed)
    forest = pipeline.getStages()[-1].setCacheNodeIds(True)
    grid = ParamGridBuilder().addGrid(forest.numTrees, list(trees)).addGrid(forest.maxDepth, list(depths)).build()
    evaluator = MulticlassClassificationEvaluator(
        labelCol=LABEL_INDEX, predictionCol=INDEX_PREDICTION, metricName="accuracy"
    )
    cv = CrossValidator(
        estimator=pipeline, estimatorParamMaps=grid[::-1], evaluator=evaluator, numFolds=folds, seed=seed,
        parallelism=parallelism or spark.sparkContext.defaultParallelism,
    )
    cached = fixed_layout(train, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = cv.fit(cached)
    finally:
        cached.unpersist()
    means, spreads = fitted.avgMetrics[::-1], fitted.stdMetrics[::-1]
    best = max(range(len(grid)), key=lambda i: means[i])
    rows = [
        (int(p[forest.numTrees]), int(p[forest.maxDepth]), float(means[i]), float(spreads[i]), i == best)
        for i, p in enumerate(grid)
    ]
    return spark.createDataFrame(
        rows, "num_trees int, max_depth int, mean_accuracy double, std_accuracy double, best boolean"
    )


SCALE_Z_SQL = """
with tiles as (
  select distinct tile_id from tile_files
  where path like '%.parquet' and split_part(path, '/', -2) = 'train' and tile_id is not null
), v as (
  select p.tile_id, p.GpsTime, cast(case when len(p.xyz) >= 3 then p.xyz[3] end as double) as z_raw
  from lidar_points p join tiles t on p.tile_id = t.tile_id
  where p.Intensity is not null and p.Red is not null and p.Green is not null and p.Blue is not null
    and p.Infrared is not null
), valid as (select * from v where z_raw is not null and not isnan(z_raw)),
s as (select stddev_samp(z_raw) as s from valid)
select tile_id, GpsTime, z_raw, case when coalesce(s, 0) <> 0 then z_raw / s else 0.0 end as z from valid, s
"""


def scored_sample(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.1,
    trees: int = TREES,
    depth: int = DEPTH,
    seed: int = SEED,
    partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """Fit on the sampled train split and score all valid val and test points."""
    rows = sampled_rows(spark, folder, fraction)
    model = fit_forest(rows.where(F.col("split") == "train"), trees, depth, seed, partitions=partitions)
    return predict(model, sampled_rows(spark, folder, 1.0).where(F.col("split").isin("val", "test")))


def confusion_matrix(
    spark: SparkSession, folder: str, fraction: float = 0.1, partitions: int = FIT_PARTITIONS
) -> DataFrame:
    """Scored points per split, true class and predicted class, to see which classes are confused."""
    scored = scored_sample(spark, folder, fraction, partitions=partitions)
    return scored.groupBy(
        "split", F.col("code").alias("label"), F.col("prediction").cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("rows"))


def class_metrics(
    spark: SparkSession, folder: str, fraction: float = 0.1, partitions: int = FIT_PARTITIONS
) -> DataFrame:
    """Per split and class: support, predictions, hits, recall, precision and F1 of the forest.

    Built from the confusion matrix, which has at most one row per split and
    pair of classes, so the per-class totals are aggregates of a small table.
    """
    matrix = confusion_matrix(spark, folder, fraction, partitions)
    truth = matrix.groupBy("split", "label").agg(
        F.sum("rows").alias("support"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows"))).alias("hits")
    )
    guessed = matrix.groupBy("split", F.col("prediction").alias("label")).agg(F.sum("rows").alias("predicted"))
    joined = truth.join(guessed, ["split", "label"], "full")
    hits = F.coalesce(F.col("hits"), F.lit(0))
    support = F.coalesce(F.col("support"), F.lit(0))
    predicted = F.coalesce(F.col("predicted"), F.lit(0))
    recall = F.when(support > 0, hits / support)
    precision = F.when(predicted > 0, hits / predicted)
    out = joined.select(
        "split", "label", support.cast("long").alias("support"), predicted.cast("long").alias("predicted"),
        hits.cast("long").alias("hits"), recall.alias("recall"), precision.alias("precision"),
    )
    f1 = F.when(
        (F.col("recall") + F.col("precision")) > 0,
        2 * F.col("recall") * F.col("precision") / (F.col("recall") + F.col("precision")),
    )
    return out.withColumn("f1", f1)


def feature_importance(
    spark: SparkSession, folder: str, fraction: float = 0.1, partitions: int = FIT_PARTITIONS
) -> DataFrame:
    """Impurity-based importance of each model input in the forest fitted on the sampled train split."""
    rows = sampled_rows(spark, folder, fraction)
    fitted = fit_forest(rows.where(F.col("split") == "train"), partitions=partitions)
    importances = fitted.stages[-1].featureImportances.toArray()
    data = [(name, float(importances[i])) for i, name in enumerate(MODEL_FEATURES)]
    return spark.createDataFrame(data, "feature string, importance double")
