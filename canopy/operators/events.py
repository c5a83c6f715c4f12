"""Scheduler event logs: cleaning, per-stage and per-task figures, and the stage-metric totals.

Event logs are read as the table ``listener_events`` (one row per log line).
A re-copied log chunk repeats lines exactly, so every job starts from the
distinct lines.  Per-application figures are grouped aggregates with
map-side partial aggregation, so an application holding a third of all
lines is combined inside each scan task first.  Jobs that need an order
inside an application (line positions, the concurrency sweep) use
``running_total``, which never puts a whole application in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import lookup, null_safe_join, running_total
from canopy.session import materialize
from canopy.sources import tables

TASK_END = "SparkListenerTaskEnd"
STAGE_COMPLETED = "SparkListenerStageCompleted"
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"

# The 30 stage-metric totals of a run record, in record order.
STAGE_METRICS = [
    "numStages", "numTasks", "elapsedTime", "stageDuration", "executorRunTime", "executorCpuTime",
    "executorDeserializeTime", "executorDeserializeCpuTime", "resultSerializationTime", "jvmGCTime",
    "shuffleFetchWaitTime", "shuffleWriteTime", "resultSize", "diskBytesSpilled", "memoryBytesSpilled",
    "peakExecutionMemory", "recordsRead", "bytesRead", "recordsWritten", "bytesWritten",
    "shuffleRecordsRead", "shuffleTotalBlocksFetched", "shuffleLocalBlocksFetched",
    "shuffleRemoteBlocksFetched", "shuffleTotalBytesRead", "shuffleLocalBytesRead",
    "shuffleRemoteBytesRead", "shuffleRemoteBytesReadToDisk", "shuffleBytesWritten", "shuffleRecordsWritten",
]

# Task-metric paths summed as they are (milliseconds, bytes, records, blocks).
_PLAIN_SUMS = {
    "executorRunTime": "task_metrics.executor_run_time",
    "executorDeserializeTime": "task_metrics.executor_deserialize_time",
    "resultSerializationTime": "task_metrics.result_serialization_time",
    "jvmGCTime": "task_metrics.jvm_gc_time",
    "resultSize": "task_metrics.result_size",
    "diskBytesSpilled": "task_metrics.disk_bytes_spilled",
    "memoryBytesSpilled": "task_metrics.memory_bytes_spilled",
    "peakExecutionMemory": "task_metrics.peak_execution_memory",
    "recordsRead": "task_metrics.input_metrics.records_read",
    "bytesRead": "task_metrics.input_metrics.bytes_read",
    "recordsWritten": "task_metrics.output_metrics.records_written",
    "bytesWritten": "task_metrics.output_metrics.bytes_written",
    "shuffleFetchWaitTime": "task_metrics.shuffle_read_metrics.fetch_wait_time",
    "shuffleRecordsRead": "task_metrics.shuffle_read_metrics.total_records_read",
    "shuffleLocalBlocksFetched": "task_metrics.shuffle_read_metrics.local_blocks_fetched",
    "shuffleRemoteBlocksFetched": "task_metrics.shuffle_read_metrics.remote_blocks_fetched",
    "shuffleLocalBytesRead": "task_metrics.shuffle_read_metrics.local_bytes_read",
    "shuffleRemoteBytesRead": "task_metrics.shuffle_read_metrics.remote_bytes_read",
    "shuffleRemoteBytesReadToDisk": "task_metrics.shuffle_read_metrics.remote_bytes_read_to_disk",
    "shuffleBytesWritten": "task_metrics.shuffle_write_metrics.shuffle_bytes_written",
    "shuffleRecordsWritten": "task_metrics.shuffle_write_metrics.shuffle_records_written",
}
# Task-metric paths in nanoseconds, reported as whole milliseconds of the sum.
_NANO_SUMS = {
    "executorCpuTime": "task_metrics.executor_cpu_time",
    "executorDeserializeCpuTime": "task_metrics.executor_deserialize_cpu_time",
    "shuffleWriteTime": "task_metrics.shuffle_write_metrics.shuffle_write_time",
}


def millis_between(start: str, end: str) -> Column:
    """Whole milliseconds from ``start`` to ``end`` (microsecond difference, truncated)."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end}) div 1000")


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(ts: str) -> Column:
    """Microseconds from 1970-01-01 to a wall-clock timestamp column, independent of the session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {ts})")


def from_epoch_micros(micros: str) -> Column:
    """The wall-clock timestamp ``micros`` microseconds after 1970-01-01."""
    return F.expr(f"timestampadd(MICROSECOND, {micros}, {_EPOCH})")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Log lines with exact repeats removed (rows equal in every column are one line)."""
    return lines.dropDuplicates()


def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_lines(tables.events(spark, folder))


def task_ends(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("event") == TASK_END)


def stage_completions(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("event") == STAGE_COMPLETED).withColumn(
        "_duration_ms", millis_between("submission_time", "completion_time")
    )


# Order of lines inside an application; columns after line_no only break ties.
_LINE_ORDER = ["line_no", "event", "stage_id", "task_id", "_row"]


def clean_event_log(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct lines with ``seq`` (1-based position in line order within the app) and ``n_lines``.

    All input columns are kept unless ``columns`` names some, so cleaning a
    cleaned log changes nothing; positions of an earlier cleaning are
    recomputed, not kept.  Lines that agree on every other order column are put
    in the order of a hash of the whole line.
    """
    lines = lines.drop("seq", "n_lines")
    marked = distinct_lines(lines).withColumn("_row", F.xxhash64(*lines.columns))
    distinct = materialize(marked.select(*(columns or lines.columns), "_row"), "lines")
    seq = running_total(distinct, [F.col(c).asc_nulls_first() for c in _LINE_ORDER], group=["app_id"], out="seq")
    counts = distinct.groupBy("app_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return null_safe_join(seq, counts, ["app_id"]).drop("_row")


def event_log_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines of each application log with their position in line order and the line count."""
    kept = ["app_id", "line_no", "event", "stage_id", "task_id"]
    cleaned = clean_event_log(tables.events(spark, folder), kept)
    return cleaned.select("app_id", "line_no", "seq", "n_lines", "event", "stage_id", "task_id")


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage attempt: wall duration, task count, failed tasks and summed task run time.

    A task fails here when its end reason is anything but 'Success', a
    missing reason included.
    """
    lines = lines_of(spark, folder)
    keys = ["app_id", "stage_id", "stage_attempt"]
    stages = stage_completions(lines).groupBy(*keys).agg(F.sum("_duration_ms").alias("duration_ms"))
    tasks = task_ends(lines).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum((~F.col("task_end_reason").eqNullSafe("Success")).cast("long")).alias("failed"),
        F.sum("task_metrics.executor_run_time").alias("run_ms"),
    )
    joined = null_safe_join(stages, tasks, keys, "left")
    return joined.select(
        *keys,
        F.col("duration_ms").cast("long").alias("duration_ms"),
        F.coalesce("tasks", F.lit(0)).alias("tasks"),
        F.coalesce("failed", F.lit(0)).alias("failed"),
        F.coalesce("run_ms", F.lit(0)).cast("long").alias("run_ms"),
    )


def app_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Wall time of each application from its start and end lines, with its run record path."""
    lines = lines_of(spark, folder)
    starts = lines.where(F.col("event") == APP_START).groupBy("app_id").agg(
        F.min_by("app_name", "line_no").alias("app_name"), F.min("event_time").alias("_start")
    )
    ends = lines.where(F.col("event") == APP_END).groupBy("app_id").agg(F.max("event_time").alias("_end"))
    records = (
        tables.run_records(spark, folder)
        .where(~F.col("record_path").startswith("mirror/") & F.col("app_id").isNotNull())
        .groupBy("app_id")
        .agg(F.min("record_path").alias("record_path"))
    )
    return (
        starts.join(ends, "app_id", "left")
        .join(records, "app_id", "left")
        .select("app_id", "app_name", millis_between("_start", "_end").alias("wall_ms"), "record_path")
    )


def task_end_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of finished, failed, killed, speculative and metrics-less tasks per application."""
    reason = F.col("task_end_reason")
    return (
        task_ends(lines_of(spark, folder))
        .groupBy("app_id")
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.sum((reason == "Success").cast("long")).alias("success"),
            F.sum((reason == "ExceptionFailure").cast("long")).alias("failed"),
            F.sum((reason == "TaskKilled").cast("long")).alias("killed"),
            F.sum(F.coalesce(F.col("speculative"), F.lit(False)).cast("long")).alias("speculative"),
            F.sum(F.col("task_metrics").isNull().cast("long")).alias("no_metrics"),
        )
        .select(
            "app_id", "tasks",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ["success", "failed", "killed", "speculative", "no_metrics"]],
        )
    )


def _measured_tasks(lines: DataFrame) -> DataFrame:
    return task_ends(lines).where(F.col("task_metrics").isNotNull())


def straggler_tasks(spark: SparkSession, folder: str, k: float = 5.0) -> DataFrame:
    """Tasks running more than ``k`` times the exact median run time of their stage attempt.

    The exact median is Spark's ``percentile`` aggregate, whose buffer holds
    one count per distinct run time (milliseconds) rather than every task.
    """
    keys = ["app_id", "stage_id", "stage_attempt"]
    measured = _measured_tasks(lines_of(spark, folder))
    tasks = materialize(
        measured.select(*keys, "task_id", "executor_id", F.col("task_metrics.executor_run_time").alias("run_ms")), "tasks"
    )
    medians = tasks.groupBy(*keys).agg(F.percentile("run_ms", 0.5).alias("median_ms")).where(F.col("median_ms") > 0)
    joined = null_safe_join(tasks, lookup(medians), keys)
    return joined.where(F.col("run_ms") > F.lit(k) * F.col("median_ms")).select(
        *keys, "task_id", "executor_id", "run_ms", "median_ms", (F.col("run_ms") / F.col("median_ms")).alias("ratio")
    )


def stage_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage attempt: the slowest task against the exact median task, and where it ran.

    ``skew`` is the slowest run time over the median (null when the median is
    0); the slowest task is the one with the longest run time, the lowest
    task id among equals.  All figures come from one grouped aggregate with
    map-side partial aggregation, so a stage with millions of tasks is never
    gathered in one task.
    """
    keys = ["app_id", "stage_id", "stage_attempt"]
    run = F.col("task_metrics.executor_run_time")
    tasks = _measured_tasks(lines_of(spark, folder)).where(run.isNotNull()).withColumn("run_ms", run)
    slowest = F.struct(F.col("run_ms"), (-F.col("task_id")).alias("_first"))
    per_stage = tasks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.percentile("run_ms", 0.5).alias("median_ms"),
        F.max("run_ms").alias("max_ms"),
        F.max_by("task_id", slowest).alias("slowest_task_id"),
        F.max_by("executor_id", slowest).alias("slowest_executor"),
    )
    return per_stage.select(
        *keys, "tasks", "median_ms", "max_ms",
        F.when(F.col("median_ms") > 0, F.col("max_ms") / F.col("median_ms")).alias("skew"),
        "slowest_task_id", "slowest_executor",
    )


def executor_load(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks, run time and GC time per application and executor, with the executor's share of run time."""
    per_exec = (
        task_ends(lines_of(spark, folder))
        .groupBy("app_id", "executor_id")
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.coalesce(F.sum("task_metrics.executor_run_time"), F.lit(0)).alias("run_ms"),
            F.coalesce(F.sum("task_metrics.jvm_gc_time"), F.lit(0)).alias("gc_ms"),
        )
    )
    totals = per_exec.groupBy("app_id").agg(F.sum("run_ms").alias("_app_ms"))
    return null_safe_join(per_exec, totals, ["app_id"]).select(
        "app_id", "executor_id", "tasks", "run_ms", "gc_ms",
        F.when(F.col("_app_ms") > 0, F.col("run_ms") / F.col("_app_ms")).otherwise(F.lit(0.0)).alias("load_share"),
    )


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Largest number of tasks running at one instant per application, when first reached, and executors.

    Tasks run over [launch, finish).  Each task adds +1 at launch and -1 at
    finish; the changes are summed per (application, instant) first, then a
    running total over instants gives the number running just after each
    instant, and its maximum is the peak.
    """
    ends = task_ends(lines_of(spark, folder)).select("app_id", "executor_id", "launch_time", "finish_time")
    ends = materialize(ends, "tasks")
    tasks = ends.where(F.col("launch_time").isNotNull() & F.col("finish_time").isNotNull())
    changes = tasks.select("app_id", F.col("launch_time").alias("at"), F.lit(1).alias("delta")).unionByName(
        tasks.select("app_id", F.col("finish_time").alias("at"), F.lit(-1).alias("delta"))
    )
    per_instant = changes.groupBy("app_id", "at").agg(F.sum("delta").alias("delta"))
    running = running_total(per_instant, [F.col("at").asc()], F.col("delta"), group=["app_id"], out="running")
    peaks = running.groupBy("app_id").agg(
        F.max("running").alias("peak"),
        F.min_by("at", F.struct(-F.col("running"), F.col("at"))).alias("first_peak_at"),
    )
    executors = ends.groupBy("app_id").agg(F.count_distinct("executor_id").alias("executors"))
    return null_safe_join(peaks, executors, ["app_id"]).select(
        "app_id", F.col("peak").cast("long").alias("peak"), "first_peak_at", "executors"
    )


MINUTE_US = 60_000_000


def executor_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Busy and idle time per application, executor and minute in which the executor ran a task.

    A task runs over [launch, finish).  Each task is cut into its pieces
    inside whole minutes, clipped to the application's window (start to end
    line; the first launch and last finish where a line is missing).  Busy
    time is the length of the union of the pieces in the minute, so two tasks
    running side by side count once; idle time is the rest of the minute's
    part of the window.  The union comes from a sweep: +1 at each piece
    start, -1 at each end, summed per instant; an instant where the number
    running rises from 0 opens a busy stretch and one where it falls to 0
    closes it, so busy time is the sum of closing instants minus the sum of
    opening ones.  The running count uses ``running_total``, so no executor's
    instants are sorted in one task.  Minutes in which an executor ran no
    task have no row.
    """
    lines = lines_of(spark, folder).select(
        "app_id", "event", "event_time", "executor_id", "task_id", "launch_time", "finish_time"
    )
    lines = materialize(lines, "lines")
    tasks = task_ends(lines).where(
        F.col("launch_time").isNotNull() & F.col("finish_time").isNotNull() & (F.col("launch_time") < F.col("finish_time"))
    )
    windows = lines.groupBy("app_id").agg(
        F.min(F.when(F.col("event") == APP_START, F.col("event_time"))).alias("_app_start"),
        F.max(F.when(F.col("event") == APP_END, F.col("event_time"))).alias("_app_end"),
        F.min(F.when(F.col("event") == TASK_END, F.col("launch_time"))).alias("_first_launch"),
        F.max(F.when(F.col("event") == TASK_END, F.col("finish_time"))).alias("_last_finish"),
    ).select(
        "app_id",
        epoch_micros("coalesce(_app_start, _first_launch)").alias("_w0"),
        epoch_micros("coalesce(_app_end, _last_finish)").alias("_w1"),
    )
    bounded = null_safe_join(tasks.select("app_id", "executor_id", "task_id", "launch_time", "finish_time"),
                             lookup(windows), ["app_id"])
    s0 = F.greatest(epoch_micros("launch_time"), F.col("_w0"))
    s1 = F.least(epoch_micros("finish_time"), F.col("_w1"))
    clipped = bounded.select("app_id", "executor_id", "_w0", "_w1", s0.alias("_s0"), s1.alias("_s1")).where(
        F.col("_s0") < F.col("_s1")
    )
    first_minute = F.col("_s0") - F.pmod(F.col("_s0"), F.lit(MINUTE_US))
    last_minute = (F.col("_s1") - 1) - F.pmod(F.col("_s1") - 1, F.lit(MINUTE_US))
    pieces = clipped.select(
        "app_id", "executor_id", "_w0", "_w1", "_s0", "_s1",
        F.explode(F.sequence(first_minute, last_minute, F.lit(MINUTE_US))).alias("_m"),
    ).select(
        "app_id", "executor_id", "_m", "_w0", "_w1",
        F.greatest("_s0", "_m").alias("_p0"),
        F.least("_s1", F.col("_m") + MINUTE_US).alias("_p1"),
    )
    group = ["app_id", "executor_id", "_m"]
    # +1 at a piece's start (which also counts the task), -1 at its end; the
    # window bounds ride along, being constant within an application.
    changes = pieces.select(*group, "_w0", "_w1", F.col("_p0").alias("_at"), F.lit(1).alias("_d"), F.lit(1).alias("_n"))
    changes = changes.unionByName(
        pieces.select(*group, "_w0", "_w1", F.col("_p1").alias("_at"), F.lit(-1).alias("_d"), F.lit(0).alias("_n"))
    )
    per_instant = changes.groupBy(*group, "_at").agg(
        F.sum("_d").alias("_d"), F.sum("_n").alias("_n"), F.min("_w0").alias("_w0"), F.min("_w1").alias("_w1")
    )
    running = running_total(per_instant, [F.col("_at").asc()], F.col("_d"), group=group, out="_after")
    before = F.col("_after") - F.col("_d")
    # Instants are taken from the minute's start, so the sums stay small.
    at = F.col("_at") - F.col("_m")
    edge = (
        F.when((before == 0) & (F.col("_after") > 0), -at)
        .when((before > 0) & (F.col("_after") == 0), at)
        .otherwise(F.lit(0))
    )
    per_minute = running.groupBy(*group).agg(
        F.sum("_n").alias("tasks"),
        F.sum(edge).alias("_busy_us"),
        F.min("_w0").alias("_w0"),
        F.min("_w1").alias("_w1"),
    )
    span_us = F.least(F.col("_m") + MINUTE_US, F.col("_w1")) - F.greatest(F.col("_m"), F.col("_w0"))
    return per_minute.withColumn("_span_us", span_us).select(
        "app_id", "executor_id",
        from_epoch_micros("_m").alias("minute"),
        F.col("tasks").cast("long").alias("tasks"),
        F.expr("_busy_us div 1000").alias("busy_ms"),
        F.expr("(_span_us - _busy_us) div 1000").alias("idle_ms"),
        (F.col("_busy_us") / F.col("_span_us")).alias("busy_share"),
    )


def stage_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Stages completed in more than one attempt, with the time of attempts after the first."""
    stages = stage_completions(lines_of(spark, folder))
    per_stage = stages.groupBy("app_id", "stage_id").agg(
        F.count_distinct("stage_attempt").alias("attempts"),
        F.sum(F.when(F.col("stage_attempt") != 0, F.col("_duration_ms"))).alias("retry_ms"),
    )
    return per_stage.where(F.col("attempts") > 1).select(
        "app_id", "stage_id", "attempts", F.coalesce("retry_ms", F.lit(0)).cast("long").alias("retry_ms")
    )


def spill_and_gc(spark: SparkSession, folder: str) -> DataFrame:
    """Spill bytes, spilling tasks and garbage-collection share of run time per application."""
    tm = "task_metrics"
    mem, disk = F.col(f"{tm}.memory_bytes_spilled"), F.col(f"{tm}.disk_bytes_spilled")
    per_app = _measured_tasks(lines_of(spark, folder)).groupBy("app_id").agg(
        F.coalesce(F.sum(mem), F.lit(0)).alias("memory_spill"),
        F.coalesce(F.sum(disk), F.lit(0)).alias("disk_spill"),
        F.sum(((F.coalesce(mem, F.lit(0)) > 0) | (F.coalesce(disk, F.lit(0)) > 0)).cast("long")).alias("spill_tasks"),
        F.coalesce(F.sum(f"{tm}.jvm_gc_time"), F.lit(0)).alias("gc_ms"),
        F.coalesce(F.sum(f"{tm}.executor_run_time"), F.lit(0)).alias("_run_ms"),
    )
    return per_app.select(
        "app_id", "memory_spill", "disk_spill", "spill_tasks", "gc_ms",
        F.when(F.col("_run_ms") != 0, F.col("gc_ms") / F.col("_run_ms")).alias("gc_share"),
    )


def task_time_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Exact task count and maximum, approximate p50 / p90 / p99 of task run time per stage."""
    run = F.col("task_metrics.executor_run_time")
    per_stage = _measured_tasks(lines_of(spark, folder)).groupBy("app_id", "stage_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.max(run).alias("max_ms"),
        F.percentile_approx(run, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per_stage.select(
        "app_id", "stage_id", "tasks", "max_ms",
        *[F.col("_q")[i].cast("long").alias(c) for i, c in enumerate(["p50", "p90", "p99"])],
    )


def stage_metric_totals(lines: DataFrame) -> DataFrame:
    """The 30 stage-metric totals per application from distinct log lines.

    Stage counts and times come from StageCompleted lines, task counts and
    sums from TaskEnd lines (failed tasks included; a missing metric adds 0).
    Nanosecond sums are reported as whole milliseconds of the total.
    """
    is_task = F.col("event") == TASK_END
    is_stage = F.col("event") == STAGE_COMPLETED
    measured = is_task & F.col("task_metrics").isNotNull()
    sums = [F.sum(F.when(measured, F.col(path))).alias(name) for name, path in {**_PLAIN_SUMS, **_NANO_SUMS}.items()]
    duration = millis_between("submission_time", "completion_time")
    per_app = lines.groupBy("app_id").agg(
        F.sum(is_stage.cast("long")).alias("numStages"),
        F.sum(is_task.cast("long")).alias("numTasks"),
        F.min(F.when(is_stage, F.col("submission_time"))).alias("_first"),
        F.max(F.when(is_stage, F.col("completion_time"))).alias("_last"),
        F.sum(F.when(is_stage, duration)).alias("stageDuration"),
        *sums,
    )
    zero = F.lit(0).cast("long")
    out = {
        "numStages": F.col("numStages"),
        "numTasks": F.col("numTasks"),
        "elapsedTime": millis_between("_first", "_last"),
        "stageDuration": F.coalesce("stageDuration", zero),
    }
    for name in _PLAIN_SUMS:
        out[name] = F.coalesce(name, zero)
    for name in _NANO_SUMS:
        out[name] = F.expr(f"coalesce(`{name}`, 0) div 1000000")
    out["shuffleTotalBlocksFetched"] = out["shuffleLocalBlocksFetched"] + out["shuffleRemoteBlocksFetched"]
    out["shuffleTotalBytesRead"] = out["shuffleLocalBytesRead"] + out["shuffleRemoteBytesRead"]
    return per_app.select("app_id", *[out[m].cast("long").alias(m) for m in STAGE_METRICS])


def event_log_stage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 stage-metric totals of each application's event log."""
    return stage_metric_totals(lines_of(spark, folder))


_DISTINCT = "(select distinct * from listener_events)"
_MS = "(date_diff('microsecond', {a}, {b}) // 1000)"

EVENT_LOG_CLEAN_SQL = f"""
with l as {_DISTINCT}
select app_id, line_no,
       row_number() over (partition by app_id order by line_no nulls first, event nulls first, stage_id nulls first,
         task_id nulls first) as seq,
       count(*) over (partition by app_id) as n_lines, event, stage_id, task_id
from l
"""

STAGE_DURATIONS_SQL = f"""
with l as {_DISTINCT},
s as (
  select app_id, stage_id, stage_attempt, sum({_MS.format(a='submission_time', b='completion_time')}) as duration_ms
  from l where event = 'SparkListenerStageCompleted' group by all
),
t as (
  select app_id, stage_id, stage_attempt, count(*) as tasks,
         sum(case when task_end_reason is not distinct from 'Success' then 0 else 1 end) as failed,
         sum(task_metrics.executor_run_time) as run_ms
  from l where event = 'SparkListenerTaskEnd' group by all
)
select s.app_id, s.stage_id, s.stage_attempt, s.duration_ms::bigint, coalesce(t.tasks, 0),
       coalesce(t.failed, 0)::bigint, coalesce(t.run_ms, 0)::bigint
from s left join t on s.app_id is not distinct from t.app_id and s.stage_id is not distinct from t.stage_id
  and s.stage_attempt is not distinct from t.stage_attempt
"""

APP_DURATIONS_SQL = f"""
with l as {_DISTINCT},
s as (select app_id, arg_min(app_name, line_no) as app_name, min(event_time) as st from l
      where event = 'SparkListenerApplicationStart' group by app_id),
e as (select app_id, max(event_time) as en from l where event = 'SparkListenerApplicationEnd' group by app_id),
r as (select app_id, min(record_path) as record_path from run_records
      where not starts_with(record_path, 'mirror/') and app_id is not null group by app_id)
select s.app_id, s.app_name, {_MS.format(a='s.st', b='e.en')} as wall_ms, r.record_path
from s left join e on s.app_id = e.app_id left join r on s.app_id = r.app_id
"""

TASK_END_SUMMARY_SQL = f"""
select app_id, count(*) as tasks,
       count(*) filter (where task_end_reason = 'Success') as success,
       count(*) filter (where task_end_reason = 'ExceptionFailure') as failed,
       count(*) filter (where task_end_reason = 'TaskKilled') as killed,
       count(*) filter (where speculative) as speculative,
       count(*) filter (where task_metrics is null) as no_metrics
from {_DISTINCT} where event = 'SparkListenerTaskEnd' group by app_id
"""

STRAGGLER_TASKS_SQL = f"""
with t as (select *, task_metrics.executor_run_time as run_ms from {_DISTINCT}
           where event = 'SparkListenerTaskEnd' and task_metrics is not null),
m as (select app_id, stage_id, stage_attempt, quantile_cont(run_ms, 0.5) as median_ms from t group by all)
select t.app_id, t.stage_id, t.stage_attempt, t.task_id, t.executor_id, t.run_ms, m.median_ms, t.run_ms / m.median_ms
from t join m on t.app_id is not distinct from m.app_id and t.stage_id is not distinct from m.stage_id
  and t.stage_attempt is not distinct from m.stage_attempt
where m.median_ms > 0 and t.run_ms > 5 * m.median_ms
"""

EXECUTOR_LOAD_SQL = f"""
with e as (
  select app_id, executor_id, count(*) as tasks, coalesce(sum(task_metrics.executor_run_time), 0) as run_ms,
         coalesce(sum(task_metrics.jvm_gc_time), 0) as gc_ms
  from {_DISTINCT} where event = 'SparkListenerTaskEnd' group by all
)
select app_id, executor_id, tasks, run_ms::bigint, gc_ms::bigint,
       coalesce(run_ms / nullif(sum(run_ms) over (partition by app_id), 0), 0.0) as load_share
from e
"""

PEAK_CONCURRENCY_SQL = f"""
with t as (select * from {_DISTINCT} where event = 'SparkListenerTaskEnd'
           and launch_time is not null and finish_time is not null),
c as (select app_id, ts, sum(d) as d from (
        select app_id, launch_time as ts, 1 as d from t union all select app_id, finish_time, -1 from t
      ) group by all),
r as (select app_id, ts, sum(d) over (partition by app_id order by ts rows unbounded preceding) as running from c),
p as (select app_id, max(running) as peak from r group by app_id)
select p.app_id, p.peak::bigint, (select min(ts) from r where r.app_id = p.app_id and r.running = p.peak) as first_peak_at,
       (select count(distinct executor_id) from t where t.app_id = p.app_id) as executors
from p
"""

STAGE_RETRIES_SQL = f"""
select app_id, stage_id, count(distinct stage_attempt) as attempts,
       coalesce(sum(case when stage_attempt <> 0 then {_MS.format(a='submission_time', b='completion_time')} end), 0)::bigint as retry_ms
from {_DISTINCT} where event = 'SparkListenerStageCompleted' group by all having count(distinct stage_attempt) > 1
"""

SPILL_AND_GC_SQL = f"""
with t as (select task_metrics as m, app_id from {_DISTINCT} where event = 'SparkListenerTaskEnd' and task_metrics is not null)
select app_id, coalesce(sum(m.memory_bytes_spilled), 0)::bigint as memory_spill,
       coalesce(sum(m.disk_bytes_spilled), 0)::bigint as disk_spill,
       count(*) filter (where coalesce(m.memory_bytes_spilled, 0) > 0 or coalesce(m.disk_bytes_spilled, 0) > 0) as spill_tasks,
       coalesce(sum(m.jvm_gc_time), 0)::bigint as gc_ms,
       sum(m.jvm_gc_time) / nullif(coalesce(sum(m.executor_run_time), 0), 0) as gc_share
from t group by app_id
"""


def _metrics_sql() -> str:
    plain = ",\n  ".join(
        f"coalesce(sum(case when {_MEASURED} then {p} end), 0)::bigint as {n}" for n, p in _PLAIN_SUMS.items()
    )
    nano = ",\n  ".join(
        f"(coalesce(sum(case when {_MEASURED} then {p} end), 0) // 1000000)::bigint as {n}" for n, p in _NANO_SUMS.items()
    )
    dur = _MS.format(a="submission_time", b="completion_time")
    inner = f"""
select app_id,
  count(*) filter (where event = 'SparkListenerStageCompleted') as numStages,
  count(*) filter (where event = 'SparkListenerTaskEnd') as numTasks,
  {_MS.format(a="min(case when event = 'SparkListenerStageCompleted' then submission_time end)",
              b="max(case when event = 'SparkListenerStageCompleted' then completion_time end)")} as elapsedTime,
  coalesce(sum(case when event = 'SparkListenerStageCompleted' then {dur} end), 0)::bigint as stageDuration,
  {plain},
  {nano}
from {_DISTINCT} group by app_id"""
    cols = []
    for m in STAGE_METRICS:
        if m == "shuffleTotalBlocksFetched":
            cols.append("(shuffleLocalBlocksFetched + shuffleRemoteBlocksFetched)::bigint as shuffleTotalBlocksFetched")
        elif m == "shuffleTotalBytesRead":
            cols.append("(shuffleLocalBytesRead + shuffleRemoteBytesRead)::bigint as shuffleTotalBytesRead")
        else:
            cols.append(f"{m}::bigint as {m}")
    return f"select app_id, {', '.join(cols)} from ({inner})"


_MEASURED = "event = 'SparkListenerTaskEnd' and task_metrics is not null"
EVENT_LOG_STAGE_METRICS_SQL = _metrics_sql()

STAGE_SKEW_SQL = f"""
with t as (select app_id, stage_id, stage_attempt, task_id, executor_id, task_metrics.executor_run_time as run_ms
           from {_DISTINCT} where {_MEASURED} and task_metrics.executor_run_time is not null),
r as (select *, row_number() over (partition by app_id, stage_id, stage_attempt order by run_ms desc, task_id asc) as k
      from t)
select app_id, stage_id, stage_attempt, count(*) as tasks, quantile_cont(run_ms, 0.5) as median_ms,
       max(run_ms) as max_ms,
       case when quantile_cont(run_ms, 0.5) > 0 then max(run_ms) / quantile_cont(run_ms, 0.5) end as skew,
       max(case when k = 1 then task_id end) as slowest_task_id,
       max(case when k = 1 then executor_id end) as slowest_executor
from r group by app_id, stage_id, stage_attempt
"""

EXECUTOR_TIMELINE_SQL = f"""
with l as {_DISTINCT},
w as (select app_id,
        epoch_us(coalesce(min(case when event = 'SparkListenerApplicationStart' then event_time end),
                          min(case when event = 'SparkListenerTaskEnd' then launch_time end))) as w0,
        epoch_us(coalesce(max(case when event = 'SparkListenerApplicationEnd' then event_time end),
                          max(case when event = 'SparkListenerTaskEnd' then finish_time end))) as w1
      from l group by app_id),
c as (select * from (
        select l.app_id, l.executor_id, w.w0, w.w1,
               greatest(epoch_us(l.launch_time), w.w0) as s0, least(epoch_us(l.finish_time), w.w1) as s1
        from l join w on l.app_id is not distinct from w.app_id
        where l.event = 'SparkListenerTaskEnd' and l.launch_time is not null and l.finish_time is not null
          and l.launch_time < l.finish_time) where s0 < s1),
m as (select *, unnest(generate_series(s0 - s0 % 60000000, (s1 - 1) - (s1 - 1) % 60000000, 60000000)) as mi from c),
p as (select app_id, executor_id, w0, w1, mi, greatest(s0, mi) as a, least(s1, mi + 60000000) as b from m),
e as (select app_id, executor_id, mi, ts, sum(d) as d from (
        select app_id, executor_id, mi, a as ts, 1 as d from p
        union all select app_id, executor_id, mi, b, -1 from p) group by all),
r as (select *, sum(d) over (partition by app_id, executor_id, mi order by ts rows unbounded preceding) as after
      from e),
b as (select app_id, executor_id, mi,
             sum(case when after - d = 0 and after > 0 then mi - ts
                      when after - d > 0 and after = 0 then ts - mi else 0 end) as busy
      from r group by all),
n as (select app_id, executor_id, mi, count(*) as tasks, min(w0) as w0, min(w1) as w1 from p group by all)
select n.app_id, n.executor_id, make_timestamp(n.mi) as minute, n.tasks, (b.busy // 1000)::bigint as busy_ms,
       ((least(n.mi + 60000000, n.w1) - greatest(n.mi, n.w0) - b.busy) // 1000)::bigint as idle_ms,
       b.busy / (least(n.mi + 60000000, n.w1) - greatest(n.mi, n.w0)) as busy_share
from n join b on n.app_id is not distinct from b.app_id and n.executor_id is not distinct from b.executor_id
  and n.mi = b.mi
"""
