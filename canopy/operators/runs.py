"""Analytics over run records: scaling, speed-up, stability, throughput and consistency checks.

One run record is one run of the training job.  Copies under ``mirror/``
duplicate records and are left out unless said otherwise.  Per-group
baselines ("the run with the fewest executors, written first") are picked
with ``min`` over a struct of the ordering keys, a grouped aggregate with
map-side partial aggregation, and joined back to the runs; no window sorts a
whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.names import parsed_run_name, run_name
from canopy.functions.plan import lookup, null_safe_join, running_total
from canopy.operators.events import STAGE_METRICS, TASK_END, lines_of
from canopy.session import materialize
from canopy.sources import tables

MIRROR_PREFIX = "mirror/"
FIXED_FOREST_TREES = 40
SWEEP_FRACTIONS = (0.01, 0.05, 0.07, 0.1)
SWEEP_EXECUTORS = {"local": (7, 4, 2, 1), "server": (32, 24, 16, 8, 4, 2)}
SWEEP_MEMORY_GB = {"local": 7, "server": 8}


def not_mirror(records: DataFrame) -> DataFrame:
    return records.where(~F.col("record_path").startswith(MIRROR_PREFIX))


def fixed_forest(records: DataFrame) -> DataFrame:
    """Runs of the fixed forest: no tree count recorded, or the fixed count."""
    return records.where(F.col("num_trees").isNull() | (F.col("num_trees") == FIXED_FOREST_TREES))


def _div(num: Column, den: Column) -> Column:
    """``num / den``, null when the divisor is zero or null."""
    return F.when(den != 0, num / den)


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return not_mirror(tables.run_records(spark, folder))


_GROUP = ["experiment", "sample_fraction", "num_trees"]


def baselines(records: DataFrame) -> DataFrame:
    """Per (experiment, fraction, trees): the run with the fewest executors, earliest written, smallest path."""
    timed = records.where(F.col("total_time_sec").isNotNull())
    first = F.min(F.struct("num_executors", "written_at", "record_path", "total_time_sec")).alias("_base")
    return timed.groupBy(*_GROUP).agg(first).select(
        *_GROUP,
        F.col("_base.num_executors").alias("base_executors"),
        F.col("_base.total_time_sec").alias("base_sec"),
    )


def speedup(spark: SparkSession, folder: str) -> DataFrame:
    """Speed-up of each timed run against its group's baseline run, on total time."""
    runs = _runs(spark, folder).where(F.col("total_time_sec").isNotNull())
    joined = null_safe_join(runs, baselines(runs), _GROUP)
    return joined.select(
        "record_path", *_GROUP, "num_executors",
        _div(F.col("base_sec"), F.col("total_time_sec")).alias("speedup"),
    ).select("record_path", "experiment", "sample_fraction", "num_trees", "num_executors", "speedup")


def scaling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes, speed-up and parallel efficiency of every run against its group's baseline."""
    runs = _runs(spark, folder)
    joined = null_safe_join(runs, baselines(runs), _GROUP, "left")
    sp = _div(F.col("base_sec"), F.col("total_time_sec"))
    return joined.select(
        "record_path", "experiment", "sample_fraction", "num_trees", "num_executors",
        (F.col("training_time_sec") / 60).alias("training_min"),
        (F.col("total_time_sec") / 60).alias("total_min"),
        sp.alias("speedup"),
        _div(sp * F.col("base_executors"), F.col("num_executors")).alias("efficiency"),
    )


def best_config(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest executor count per experiment and fraction, against the time at the fewest executors."""
    runs = fixed_forest(_runs(spark, folder)).where(F.col("total_time_sec").isNotNull())
    per_group = runs.groupBy("experiment", "sample_fraction").agg(
        F.min(F.struct("total_time_sec", "num_executors", "written_at")).alias("_best"),
        F.min(F.struct("num_executors", "total_time_sec")).alias("_base"),
    )
    return per_group.select(
        "experiment", "sample_fraction",
        F.col("_best.num_executors").alias("best_executors"),
        F.col("_best.total_time_sec").alias("best_sec"),
        F.col("_base.total_time_sec").alias("base_sec"),
        _div(F.col("_base.total_time_sec"), F.col("_best.total_time_sec")).alias("gain"),
    )


def accuracy_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of validation and test accuracy over executor counts for each experiment and fraction."""
    runs = fixed_forest(_runs(spark, folder))
    per_group = runs.groupBy("experiment", "sample_fraction").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("num_partitions").alias("distinct_partitions"),
        (F.max("val_accuracy") - F.min("val_accuracy")).alias("val_range"),
        (F.max("test_accuracy") - F.min("test_accuracy")).alias("test_range"),
    )
    return per_group.withColumn("stable", (F.col("val_range") == 0) & (F.col("test_range") == 0))


def rerun_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Training-time spread of configurations run more than once."""
    per_config = _runs(spark, folder).groupBy("experiment", "run_name", "num_trees").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("training_time_sec").alias("min_sec"),
        F.max("training_time_sec").alias("max_sec"),
    )
    return per_config.where(F.col("runs") >= 2).withColumn(
        "spread", _div(F.col("max_sec") - F.col("min_sec"), F.col("min_sec"))
    )


def forest_size_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Training time and accuracy by forest size, and time relative to the smallest forest."""
    keys = ["experiment", "sample_fraction", "num_executors"]
    runs = _runs(spark, folder).where(F.col("num_trees").isNotNull())
    per_size = runs.groupBy(*keys, "num_trees").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("training_time_sec").alias("mean_train_sec"),
        F.avg("test_accuracy").alias("mean_test_accuracy"),
    )
    smallest = per_size.groupBy(*keys).agg(F.min(F.struct("num_trees", "mean_train_sec")).alias("_small"))
    return null_safe_join(per_size, smallest, keys).select(
        *keys, "num_trees", "runs", "mean_train_sec", "mean_test_accuracy",
        _div(F.col("mean_train_sec"), F.col("_small.mean_train_sec")).alias("time_ratio"),
    )


def overhead_share(spark: SparkSession, folder: str) -> DataFrame:
    """Time of each run spent outside model fitting, in seconds and as a share of total time."""
    runs = _runs(spark, folder)
    overhead = F.col("total_time_sec") - F.col("training_time_sec")
    return runs.select(
        "record_path", "num_executors", "sample_fraction",
        overhead.alias("overhead_sec"),
        _div(overhead, F.col("total_time_sec")).alias("share"),
    )


def training_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows fitted per second, and per second and core."""
    runs = _runs(spark, folder)
    cores = F.col("num_executors") * F.col("executor_cores")
    per_sec = _div(F.col("train_count").cast("double"), F.col("training_time_sec"))
    return runs.select(
        "record_path", cores.alias("cores"), per_sec.alias("rows_per_sec"), _div(per_sec, cores).alias("rows_per_core_sec")
    )


def mode_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Best total time per fraction on the local cluster against the managed cluster."""
    runs = fixed_forest(_runs(spark, folder)).where(F.col("total_time_sec").isNotNull())
    mode = F.substring_index("experiment", "-", 1)
    per_fraction = runs.groupBy("sample_fraction").agg(
        F.min(F.when(mode == "local", F.col("total_time_sec"))).alias("best_local_sec"),
        F.min(F.when(mode == "server", F.col("total_time_sec"))).alias("best_server_sec"),
    )
    return per_fraction.withColumn("ratio", _div(F.col("best_server_sec"), F.col("best_local_sec")))


def metrics_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record and stage metric, from each record's metric summary."""
    runs = _runs(spark, folder).where(F.col("spark_metrics").isNotNull())
    pairs = ", ".join(f"'{m}', spark_metrics.`{m}`" for m in STAGE_METRICS)
    return runs.selectExpr("record_path", f"stack({len(STAGE_METRICS)}, {pairs}) as (metric, value)").select(
        "record_path", "metric", F.col("value").cast("long").alias("value")
    )


def time_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean training minutes per experiment and executor count, one column per sweep fraction."""
    runs = fixed_forest(_runs(spark, folder))
    minutes = F.col("training_time_sec") / 60
    cols = {"f001": 0.01, "f005": 0.05, "f007": 0.07, "f010": 0.1}
    return runs.groupBy("experiment", "num_executors").agg(
        *[F.avg(F.when(F.col("sample_fraction") == f, minutes)).alias(name) for name, f in cols.items()]
    )


def time_by_executors(spark: SparkSession, folder: str) -> DataFrame:
    """Training and total minutes of every run in plot order, with its rank in that order."""
    runs = _runs(spark, folder).select(
        "experiment", "sample_fraction", "num_executors", "num_trees", "record_path",
        (F.col("training_time_sec") / 60).alias("training_min"),
        (F.col("total_time_sec") / 60).alias("total_min"),
    )
    order = [
        F.col("experiment").asc(), F.col("sample_fraction").asc(),
        F.col("num_executors").desc(), F.col("record_path").asc(),
    ]
    ranked = running_total(runs, order, out="rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "experiment", "sample_fraction", "num_executors", "num_trees",
        "training_min", "total_min", "record_path",
    )


def time_per_row_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of training seconds against millions of training rows, per experiment and executors."""
    runs = fixed_forest(_runs(spark, folder)).withColumn("_x", F.col("train_count") / 1e6)
    fit = runs.groupBy("experiment", "num_executors").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("train_count").alias("_distinct"),
        F.regr_slope("training_time_sec", "_x").alias("slope"),
        F.regr_intercept("training_time_sec", "_x").alias("intercept"),
        F.regr_r2("training_time_sec", "_x").alias("r2"),
    )
    return fit.where(F.col("_distinct") >= 2).drop("_distinct")


def accuracy_by_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Mean test accuracy per fraction and its gain over the experiment's smallest fraction."""
    runs = fixed_forest(_runs(spark, folder))
    per_fraction = runs.groupBy("experiment", "sample_fraction").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("train_count").alias("mean_train_rows"),
        F.avg("test_accuracy").alias("mean_test_accuracy"),
    )
    smallest = per_fraction.groupBy("experiment").agg(
        F.min(F.struct("sample_fraction", "mean_test_accuracy")).alias("_first")
    )
    return null_safe_join(per_fraction, smallest, ["experiment"]).select(
        "experiment", "sample_fraction", "runs", "mean_train_rows", "mean_test_accuracy",
        (F.col("mean_test_accuracy") - F.col("_first.mean_test_accuracy")).alias("gain"),
    )


def run_name_check(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose run name does not parse or disagrees with the record's memory, executors or fraction."""
    records = tables.run_records(spark, folder)
    ok, memory, executors, fraction = parsed_run_name("run_name")

    def differs(parsed: Column, field: str) -> Column:
        return F.when(~F.coalesce(parsed == F.col(field), F.lit(False)), F.lit(field))

    fields = F.array_compact(
        F.array(
            differs(memory, "executor_memory"),
            differs(executors, "num_executors"),
            differs(fraction, "sample_fraction"),
        )
    )
    mismatch = F.when(~ok, F.lit("name")).otherwise(F.nullif(F.array_join(F.array_sort(fields), ","), F.lit("")))
    return records.select("record_path", "run_name", mismatch.alias("mismatch")).where(F.col("mismatch").isNotNull())


def sweep_cells(mode: str, executors: list[int] | None = None, fractions: list[float] | None = None) -> list[tuple]:
    """(position, run_name, executors, fraction) of the sweep grid in run order, after the filters."""
    if mode not in SWEEP_EXECUTORS:
        raise ValueError(f"mode must be 'local' or 'server', got {mode!r}")
    execs = [e for e in SWEEP_EXECUTORS[mode] if not executors or e in set(executors)]
    fracs = [f for f in SWEEP_FRACTIONS if not fractions or f in {float(x) for x in fractions}]
    if mode == "local":
        order = [(e, f) for e in execs for f in fracs]
    else:
        order = [(e, f) for f in fracs for e in execs]
    memory = SWEEP_MEMORY_GB[mode]
    return [(i + 1, run_name(memory, e, f), e, f) for i, (e, f) in enumerate(order)]


def sweep_resume(
    spark: SparkSession,
    folder: str,
    experiment: str = "local-sweep-000000",
    mode: str = "local",
    executors: list[int] | None = None,
    fractions: list[float] | None = None,
) -> DataFrame:
    """Grid cells of a sweep that still lack a run record (any copy), with their run position."""
    grid = spark.createDataFrame(
        sweep_cells(mode, executors, fractions),
        "position int, run_name string, num_executors bigint, sample_fraction double",
    )
    done = (
        tables.run_records(spark, folder)
        .where(F.col("experiment") == experiment)
        .select("num_executors", "sample_fraction")
        .distinct()
    )
    return grid.join(done, ["num_executors", "sample_fraction"], "left_anti").select(
        "position", "run_name", "num_executors", "sample_fraction"
    )


def read_amplification(spark: SparkSession, folder: str) -> DataFrame:
    """Records read by each run (from its event log) against the rows its record counted."""
    read = (
        lines_of(spark, folder)
        .where((F.col("event") == TASK_END) & F.col("task_metrics").isNotNull())
        .groupBy("app_id")
        .agg(F.coalesce(F.sum("task_metrics.input_metrics.records_read"), F.lit(0)).alias("records_read"))
    )
    runs = _runs(spark, folder).where(F.col("app_id").isNotNull())
    split_rows = F.col("train_count") + F.col("val_count") + F.col("test_count")
    return runs.join(lookup(read), "app_id").select(
        "record_path", "app_id", "records_read", split_rows.alias("split_rows"),
        _div(F.col("records_read").cast("double"), split_rows).alias("passes"),
    )


def shuffle_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle bytes each run wrote and read (from its event log) against its training rows and executors.

    Totals are the event log's stage-metric sums (written bytes; local plus
    remote bytes read), one grouped pass over the measured task lines; per-row
    figures show whether shuffle per training row stays flat as the sample
    fraction and the executor count grow.
    """
    sums = {
        "shuffle_written": "task_metrics.shuffle_write_metrics.shuffle_bytes_written",
        "_local_read": "task_metrics.shuffle_read_metrics.local_bytes_read",
        "_remote_read": "task_metrics.shuffle_read_metrics.remote_bytes_read",
    }
    shuffled = (
        lines_of(spark, folder)
        .where((F.col("event") == TASK_END) & F.col("task_metrics").isNotNull())
        .groupBy("app_id")
        .agg(*[F.coalesce(F.sum(path), F.lit(0)).alias(name) for name, path in sums.items()])
        .select("app_id", "shuffle_written", (F.col("_local_read") + F.col("_remote_read")).alias("shuffle_read"))
    )
    runs = _runs(spark, folder).where(F.col("app_id").isNotNull())
    rows = F.col("train_count").cast("double")
    return runs.join(lookup(shuffled), "app_id").select(
        "record_path", "app_id", "sample_fraction", "num_executors", "train_count",
        F.col("shuffle_written").cast("long").alias("shuffle_written"),
        F.col("shuffle_read").cast("long").alias("shuffle_read"),
        _div(F.col("shuffle_written"), rows).alias("written_per_row"),
        _div(F.col("shuffle_read"), rows).alias("read_per_row"),
    )


def switch_cost(records: DataFrame) -> DataFrame:
    """Per experiment: idle time before runs that change the executor count, and before the others.

    Runs follow one another by write time.  A run's gap is the time from the
    previous run's record to its own start, negative when they overlap; the
    first run and runs of unknown duration have none.
    """
    runs = not_mirror(records).select("experiment", "record_path", "written_at", "num_executors", "total_time_sec")
    placed = materialize(running_total(runs, [F.col("written_at"), F.col("record_path")], group=["experiment"]), "runs")
    before = placed.select(
        "experiment", (F.col("position") + 1).alias("position"), F.lit(True).alias("_follows"),
        F.col("written_at").alias("_previous"), F.col("num_executors").alias("_executors"),
    )
    joined = null_safe_join(placed, before, ["experiment", "position"], "left")
    switch = F.col("_follows") & ~F.col("num_executors").eqNullSafe(F.col("_executors"))
    gap = F.expr("timestampdiff(MICROSECOND, _previous, written_at) / 1e6") - F.col("total_time_sec")
    return joined.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(switch, F.lit(1))).alias("switches"),
        F.avg(F.when(switch, gap)).alias("switch_gap_sec"),
        F.avg(F.when(~switch, gap)).alias("same_gap_sec"),
    )


def executor_switch_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Whether changing the executor count between the runs of a sweep wastes cluster time."""
    return switch_cost(tables.run_records(spark, folder))


EXECUTOR_SWITCH_COST_SQL = """
with r as (
  select experiment, num_executors, total_time_sec, written_at,
         lag(written_at) over w as previous, lag(num_executors) over w as executors,
         row_number() over w as position
  from run_records where not starts_with(record_path, 'mirror/')
  window w as (partition by experiment order by written_at, record_path)
), g as (
  select *, position > 1 and num_executors is distinct from executors as switch,
         date_diff('microsecond', previous, written_at) / 1e6 - total_time_sec as gap
  from r
)
select experiment, count(*), count(*) filter (where switch), avg(gap) filter (where switch), avg(gap) filter (where not switch)
from g group by experiment
"""

_RUNS = "(select * from run_records where not starts_with(record_path, 'mirror/'))"
_FIXED = f"(select * from {_RUNS} where num_trees is null or num_trees = 40)"
_BASE = """
  select experiment, sample_fraction, num_trees,
         arg_min(num_executors, (num_executors, written_at, record_path)) as base_executors,
         arg_min(total_time_sec, (num_executors, written_at, record_path)) as base_sec
  from {src} where total_time_sec is not null group by all
"""
_ON_GROUP = (
    "r.experiment is not distinct from b.experiment and r.sample_fraction is not distinct from b.sample_fraction "
    "and r.num_trees is not distinct from b.num_trees"
)

SPEEDUP_SQL = f"""
with r as (select * from {_RUNS} where total_time_sec is not null), b as ({_BASE.format(src='r')})
select r.record_path, r.experiment, r.sample_fraction, r.num_trees, r.num_executors,
       b.base_sec / nullif(r.total_time_sec, 0) as speedup
from r join b on {_ON_GROUP}
"""

SCALING_REPORT_SQL = f"""
with r as {_RUNS}, b as ({_BASE.format(src=_RUNS)})
select r.record_path, r.experiment, r.sample_fraction, r.num_trees, r.num_executors,
       r.training_time_sec / 60 as training_min, r.total_time_sec / 60 as total_min,
       b.base_sec / nullif(r.total_time_sec, 0) as speedup,
       b.base_sec / nullif(r.total_time_sec, 0) * b.base_executors / nullif(r.num_executors, 0) as efficiency
from r left join b on {_ON_GROUP}
"""

BEST_CONFIG_SQL = f"""
select experiment, sample_fraction,
       arg_min(num_executors, (total_time_sec, num_executors, written_at)) as best_executors,
       min(total_time_sec) as best_sec,
       arg_min(total_time_sec, (num_executors, total_time_sec)) as base_sec,
       arg_min(total_time_sec, (num_executors, total_time_sec)) / nullif(min(total_time_sec), 0) as gain
from {_FIXED} where total_time_sec is not null group by all
"""

ACCURACY_STABILITY_SQL = f"""
select experiment, sample_fraction, count(*) as runs, count(distinct num_partitions) as distinct_partitions,
       max(val_accuracy) - min(val_accuracy) as val_range, max(test_accuracy) - min(test_accuracy) as test_range,
       (max(val_accuracy) - min(val_accuracy)) = 0 and (max(test_accuracy) - min(test_accuracy)) = 0 as stable
from {_FIXED} group by all
"""

RERUN_SPREAD_SQL = f"""
select experiment, run_name, num_trees, count(*) as runs, min(training_time_sec) as min_sec,
       max(training_time_sec) as max_sec,
       (max(training_time_sec) - min(training_time_sec)) / nullif(min(training_time_sec), 0) as spread
from {_RUNS} group by all having count(*) >= 2
"""

FOREST_SIZE_EFFECT_SQL = f"""
with s as (
  select experiment, sample_fraction, num_executors, num_trees, count(*) as runs,
         avg(training_time_sec) as mean_train_sec, avg(test_accuracy) as mean_test_accuracy
  from {_RUNS} where num_trees is not null group by all
)
select *, mean_train_sec / nullif(arg_min(mean_train_sec, num_trees)
          over (partition by experiment, sample_fraction, num_executors), 0) as time_ratio
from s
"""

OVERHEAD_SHARE_SQL = f"""
select record_path, num_executors, sample_fraction, total_time_sec - training_time_sec as overhead_sec,
       (total_time_sec - training_time_sec) / nullif(total_time_sec, 0) as share
from {_RUNS}
"""

TRAINING_THROUGHPUT_SQL = f"""
select record_path, num_executors * executor_cores as cores,
       train_count / nullif(training_time_sec, 0) as rows_per_sec,
       train_count / nullif(training_time_sec, 0) / nullif(num_executors * executor_cores, 0) as rows_per_core_sec
from {_RUNS}
"""

MODE_COMPARISON_SQL = f"""
select sample_fraction,
       min(total_time_sec) filter (where split_part(experiment, '-', 1) = 'local') as best_local_sec,
       min(total_time_sec) filter (where split_part(experiment, '-', 1) = 'server') as best_server_sec,
       (min(total_time_sec) filter (where split_part(experiment, '-', 1) = 'server'))
         / nullif(min(total_time_sec) filter (where split_part(experiment, '-', 1) = 'local'), 0) as ratio
from {_FIXED} where total_time_sec is not null group by sample_fraction
"""

METRICS_UNPIVOT_SQL = f"""
select record_path, metric, value::bigint as value from (
  unpivot (select record_path, unnest(spark_metrics) from {_RUNS} where spark_metrics is not null)
  on {", ".join(STAGE_METRICS)} into name metric value value
)
"""

TIME_MATRIX_SQL = f"""
select experiment, num_executors,
       avg(training_time_sec / 60) filter (where sample_fraction = 0.01::double) as f001,
       avg(training_time_sec / 60) filter (where sample_fraction = 0.05::double) as f005,
       avg(training_time_sec / 60) filter (where sample_fraction = 0.07::double) as f007,
       avg(training_time_sec / 60) filter (where sample_fraction = 0.1::double) as f010
from {_FIXED} group by all
"""

TIME_BY_EXECUTORS_SQL = f"""
select cast(row_number() over (order by experiment, sample_fraction, num_executors desc, record_path) as integer) as rank,
       experiment, sample_fraction, num_executors, num_trees, training_time_sec / 60 as training_min,
       total_time_sec / 60 as total_min, record_path
from {_RUNS}
"""

TIME_PER_ROW_FIT_SQL = f"""
select experiment, num_executors, count(*) as runs,
       regr_slope(training_time_sec, train_count / 1e6) as slope,
       regr_intercept(training_time_sec, train_count / 1e6) as intercept,
       regr_r2(training_time_sec, train_count / 1e6) as r2
from {_FIXED} group by all having count(distinct train_count) >= 2
"""

ACCURACY_BY_FRACTION_SQL = f"""
with f as (
  select experiment, sample_fraction, count(*) as runs, avg(train_count) as mean_train_rows,
         avg(test_accuracy) as mean_test_accuracy
  from {_FIXED} group by all
)
select *, mean_test_accuracy - arg_min(mean_test_accuracy, sample_fraction) over (partition by experiment) as gain
from f
"""

RUN_NAME_CHECK_SQL = r"""
with p as (
  select record_path, run_name, executor_memory, num_executors, sample_fraction,
         coalesce(regexp_full_match(run_name, '^lcrf-e([0-9]+)g-x([0-9]+)-f([0-9]*\.?[0-9]+)$'), false) as ok,
         try_cast(regexp_extract(run_name, '^lcrf-e([0-9]+)g-x([0-9]+)-f([0-9]*\.?[0-9]+)$', 1) as bigint) as m,
         try_cast(regexp_extract(run_name, '^lcrf-e([0-9]+)g-x([0-9]+)-f([0-9]*\.?[0-9]+)$', 2) as bigint) as x,
         try_cast(regexp_extract(run_name, '^lcrf-e([0-9]+)g-x([0-9]+)-f([0-9]*\.?[0-9]+)$', 3) as double) as f
  from run_records
), c as (
  select record_path, run_name,
         case when not ok then 'name'
              else nullif(concat_ws(',',
                     case when coalesce(m = executor_memory, false) then null else 'executor_memory' end,
                     case when coalesce(x = num_executors, false) then null else 'num_executors' end,
                     case when coalesce(f = sample_fraction, false) then null else 'sample_fraction' end), '')
         end as mismatch
  from p
)
select * from c where mismatch is not null
"""

SWEEP_RESUME_SQL = """
with grid(position, run_name, num_executors, sample_fraction) as (values
  (1, 'lcrf-e7g-x7-f0.01', 7, 0.01::double), (2, 'lcrf-e7g-x7-f0.05', 7, 0.05::double),
  (3, 'lcrf-e7g-x7-f0.07', 7, 0.07::double), (4, 'lcrf-e7g-x7-f0.1', 7, 0.1::double),
  (5, 'lcrf-e7g-x4-f0.01', 4, 0.01::double), (6, 'lcrf-e7g-x4-f0.05', 4, 0.05::double),
  (7, 'lcrf-e7g-x4-f0.07', 4, 0.07::double), (8, 'lcrf-e7g-x4-f0.1', 4, 0.1::double),
  (9, 'lcrf-e7g-x2-f0.01', 2, 0.01::double), (10, 'lcrf-e7g-x2-f0.05', 2, 0.05::double),
  (11, 'lcrf-e7g-x2-f0.07', 2, 0.07::double), (12, 'lcrf-e7g-x2-f0.1', 2, 0.1::double),
  (13, 'lcrf-e7g-x1-f0.01', 1, 0.01::double), (14, 'lcrf-e7g-x1-f0.05', 1, 0.05::double),
  (15, 'lcrf-e7g-x1-f0.07', 1, 0.07::double), (16, 'lcrf-e7g-x1-f0.1', 1, 0.1::double))
select position, run_name, num_executors::bigint, sample_fraction from grid g
where not exists (select 1 from run_records r where r.experiment = 'local-sweep-000000'
                  and r.num_executors = g.num_executors and r.sample_fraction = g.sample_fraction)
"""

READ_AMPLIFICATION_SQL = f"""
with e as (
  select app_id, coalesce(sum(task_metrics.input_metrics.records_read), 0) as records_read
  from (select distinct * from listener_events)
  where event = 'SparkListenerTaskEnd' and task_metrics is not null group by app_id
)
select r.record_path, r.app_id, e.records_read::bigint, r.train_count + r.val_count + r.test_count as split_rows,
       e.records_read / nullif(r.train_count + r.val_count + r.test_count, 0) as passes
from {_RUNS} r join e on r.app_id = e.app_id
"""

SHUFFLE_GROWTH_SQL = f"""
with e as (
  select app_id,
         coalesce(sum(task_metrics.shuffle_write_metrics.shuffle_bytes_written), 0) as shuffle_written,
         coalesce(sum(task_metrics.shuffle_read_metrics.local_bytes_read), 0)
           + coalesce(sum(task_metrics.shuffle_read_metrics.remote_bytes_read), 0) as shuffle_read
  from (select distinct * from listener_events)
  where event = 'SparkListenerTaskEnd' and task_metrics is not null group by app_id
)
select r.record_path, r.app_id, r.sample_fraction, r.num_executors, r.train_count,
       e.shuffle_written::bigint, e.shuffle_read::bigint,
       e.shuffle_written / nullif(r.train_count, 0) as written_per_row,
       e.shuffle_read / nullif(r.train_count, 0) as read_per_row
from {_RUNS} r join e on r.app_id = e.app_id
"""
