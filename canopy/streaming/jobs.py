"""Structured Streaming versions of the counting jobs.

Each job reads a folder as a file stream (new files are picked up as they
arrive), keeps its running state in the checkpoint folder, and writes its
result table from ``foreachBatch``.  A micro-batch is bounded by bytes, not by
files: each one reads and writes all state partitions, so many small files are
taken together.

* aggregations run in complete mode and replace the result table on every
  batch, so replaying a batch after a restart writes the same table;
* the run-record stream appends each batch to its own ``batch=<id>``
  partition, overwritten on replay, so a batch is never added twice.

The file source records the files it has read in the checkpoint, so a
restart neither reads a file again nor skips one.  The ``stream_*`` jobs
drive a query until all present files are processed (``availableNow``) and
return the result table; in production the same query runs with a
processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import lookup
from canopy.operators.events import EVENT_LOG_STAGE_METRICS_SQL, STAGE_COMPLETED, TASK_END, millis_between
from canopy.operators.words import words
from canopy.operators.runs import not_mirror
from canopy.plans.records import RUN_COLUMNS, RUN_RECORD_INGEST_SQL, bad_record_reason, run_id
from canopy.session import output_path, scratch_path
from canopy.sources import files as files_source
from canopy.sources import tables


# Bytes of files that a micro-batch takes, but one file at least.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream of the rows of ``folder/<table>.parquet``, one file or a folder to which files are added."""
    schema = tables.read_table(spark, folder, table).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        # As a pattern the path may name a file as well as a folder.
        .parquet(tables.table_path(folder, f"[{table[0]}]{table[1:]}"))
    )


def _replace_table(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _run_complete(query: DataFrame, name: str, checkpoint: str | None, out_dir: str | None) -> DataFrame:
    spark = query.sparkSession
    result = output_path(spark, out_dir, name)
    stream = (
        query.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint or scratch_path(spark, f"{name}-checkpoint"))
        .foreachBatch(_replace_table(result))
        .trigger(availableNow=True)
        .start()
    )
    stream.awaitTermination()
    return spark.read.parquet(result)


def split_count_stream(points: DataFrame, split_tiles: DataFrame) -> DataFrame:
    """Running points per split: a stream-static join with the (tile, split) table, then a count."""
    return points.join(lookup(split_tiles), "tile_id").groupBy("split").agg(
        F.count(F.lit(1)).alias("rows")
    )


def stream_split_counts(
    spark: SparkSession, folder: str, checkpoint: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Points per split, counted as point files arrive; the tile listing is a static lookup."""
    tiles = files_source.split_tiles(files_source.data_files(tables.listing(spark, folder)))
    points = file_stream(spark, folder, tables.POINT_TABLE).select("tile_id")
    return _run_complete(split_count_stream(points, tiles), "stream_split_counts", checkpoint, out_dir)


def stream_word_count(
    spark: SparkSession, folder: str, checkpoint: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Word counts of document texts kept current as document files arrive."""
    docs = file_stream(spark, folder, tables.DOCUMENT_TABLE).select("text")
    counts = words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _run_complete(counts, "stream_word_count", checkpoint, out_dir)


def distinct_line_stream(lines: DataFrame) -> DataFrame:
    """Lines with repeats removed, remembering 128 bits of each line instead of the line itself."""
    marks = {"_a": F.xxhash64(*lines.columns), "_b": F.xxhash64(F.lit(1), *lines.columns)}
    return lines.withColumns(marks).dropDuplicates(list(marks)).drop(*marks)


def stage_metric_stream(lines: DataFrame) -> DataFrame:
    """Running stage-metric totals per application over distinct lines (a subset of the 30)."""
    distinct = distinct_line_stream(lines)
    is_task = F.col("event") == TASK_END
    is_stage = F.col("event") == STAGE_COMPLETED
    measured = is_task & F.col("task_metrics").isNotNull()
    per_app = distinct.groupBy("app_id").agg(
        F.sum(is_stage.cast("long")).alias("numStages"),
        F.sum(is_task.cast("long")).alias("numTasks"),
        F.min(F.when(is_stage, F.col("submission_time"))).alias("_first"),
        F.max(F.when(is_stage, F.col("completion_time"))).alias("_last"),
        F.sum(F.when(is_stage, millis_between("submission_time", "completion_time"))).alias("_stage_ms"),
        F.sum(F.when(measured, F.col("task_metrics.executor_run_time"))).alias("_run"),
        F.sum(F.when(measured, F.col("task_metrics.input_metrics.records_read"))).alias("_read"),
        F.sum(F.when(measured, F.col("task_metrics.shuffle_write_metrics.shuffle_bytes_written"))).alias("_shuffle"),
    )
    zero = F.lit(0).cast("long")
    return per_app.select(
        "app_id",
        F.col("numStages").cast("long").alias("numStages"),
        F.col("numTasks").cast("long").alias("numTasks"),
        millis_between("_first", "_last").cast("long").alias("elapsedTime"),
        F.coalesce(F.col("_stage_ms"), zero).cast("long").alias("stageDuration"),
        F.coalesce(F.col("_run"), zero).cast("long").alias("executorRunTime"),
        F.coalesce(F.col("_read"), zero).cast("long").alias("recordsRead"),
        F.coalesce(F.col("_shuffle"), zero).cast("long").alias("shuffleBytesWritten"),
    )


def stream_stage_metrics(
    spark: SparkSession, folder: str, checkpoint: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Stage-metric totals per application kept current while event-log files arrive.

    Lines already seen (re-copied chunks, late repeats) are dropped by the
    streaming deduplication, whose state lives in the checkpoint.
    """
    lines = file_stream(spark, folder, tables.EVENT_TABLE)
    return _run_complete(stage_metric_stream(lines), "stream_stage_metrics", checkpoint, out_dir)


def task_failure_stream(lines: DataFrame) -> DataFrame:
    """Tasks, failed and killed tasks per application in ten-minute tumbling windows of finish time."""
    tasks = distinct_line_stream(lines).where(F.col("event") == TASK_END)
    reason = F.col("task_end_reason")
    per_window = tasks.groupBy("app_id", F.window("finish_time", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum((reason == "ExceptionFailure").cast("long")).alias("failed"),
        F.sum((reason == "TaskKilled").cast("long")).alias("killed"),
    )
    return per_window.select(
        "app_id", F.col("w.start").alias("window_start"), "tasks",
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        F.coalesce("killed", F.lit(0)).cast("long").alias("killed"),
    )


def stream_task_failures(
    spark: SparkSession, folder: str, checkpoint: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Live view of failed and killed tasks per application and ten-minute window.

    Late lines are counted in their window however late they come, so the
    window state is kept (complete mode) rather than dropped by a watermark.
    """
    lines = file_stream(spark, folder, tables.EVENT_TABLE).where(F.col("finish_time").isNotNull())
    return _run_complete(task_failure_stream(lines), "stream_task_failures", checkpoint, out_dir)


STREAM_RUN_COLUMNS = [
    "run_id", "experiment", "run_name", "num_executors", "sample_fraction", "training_time_sec",
    "total_time_sec", "test_accuracy",
]


def _append_runs(runs_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = not_mirror(batch).withColumn("reason", bad_record_reason())
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{quarantine_path}/batch={batch_id}"
        )
        good = checked.where(F.col("reason").isNull()).withColumn("run_id", run_id())
        good.select(*RUN_COLUMNS).write.mode("overwrite").parquet(f"{runs_path}/batch={batch_id}")

    return write


def stream_run_records(
    spark: SparkSession, folder: str, checkpoint: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Append run records to the runs table as record files are written, exactly once per file."""
    runs_path = output_path(spark, out_dir, "runs")
    quarantine_path = output_path(spark, out_dir, "quarantine")
    records = file_stream(spark, folder, tables.RECORD_TABLE)
    stream = (
        records.writeStream.option("checkpointLocation", checkpoint or scratch_path(spark, "runs-checkpoint"))
        .foreachBatch(_append_runs(runs_path, quarantine_path))
        .trigger(availableNow=True)
        .start()
    )
    stream.awaitTermination()
    return spark.read.parquet(runs_path).select(*STREAM_RUN_COLUMNS)


# DuckDB statements of the final tables, over views named like the tables.
STREAM_TASK_FAILURES_SQL = """
select app_id, time_bucket(interval '10 minutes', finish_time, timestamp '1970-01-01') as window_start,
       count(*) as tasks,
       count(*) filter (where task_end_reason = 'ExceptionFailure') as failed,
       count(*) filter (where task_end_reason = 'TaskKilled') as killed
from (select distinct * from listener_events)
where event = 'SparkListenerTaskEnd' and finish_time is not null
group by all
"""

STREAM_STAGE_METRICS_SQL = f"""
select app_id, numStages, numTasks, elapsedTime, stageDuration, executorRunTime, recordsRead, shuffleBytesWritten
from ({EVENT_LOG_STAGE_METRICS_SQL})
"""

STREAM_RUN_RECORDS_SQL = f"""
select {", ".join(STREAM_RUN_COLUMNS)} from ({RUN_RECORD_INGEST_SQL})
"""
