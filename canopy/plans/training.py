"""The train-and-evaluate job, its phases timed apart, and the fraction sweep that repeats it.

One run: sample files per split, tag every point with its split and count
all three splits in one grouped pass, fail on an empty split, fit the forest
on train, score val and test in one pass, and write one run record.  The
executor count, cores and memory are submit-time settings of the session;
they are recorded as given.  With ``spark.eventLog.enabled`` set at submit
time the scheduler log of the run is kept under the record's ``app_id``.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.names import run_name
from canopy.functions.plan import FIT_PARTITIONS, fixed_layout
from canopy.functions.points import TRAINING_COLUMNS, inputs_valid
from canopy.operators.runs import SWEEP_EXECUTORS, SWEEP_FRACTIONS, SWEEP_MEMORY_GB
from canopy.operators.splits import EmptySplitError
from canopy.plans.model import DEPTH, SEED, TREES, accuracy_by_split, fit_forest, labelled, predict, sampled_rows
from canopy.session import output_path
from canopy.sources import files as files_source
from canopy.sources.records import BASE_FIELDS
from canopy.sources.storage import write_text

log = logging.getLogger(__name__)

RECORD_COLUMNS = [name for name, _ in BASE_FIELDS]
RECORD_SCHEMA = ", ".join(f"{name} {t.simpleString()}" for name, t in BASE_FIELDS)


@dataclass
class Trained:
    """What fitting and scoring one sample gave, per split where it applies."""

    rows: dict[str, int]
    valid_rows: dict[str, int]
    accuracy: dict[str, float]
    partitions: int
    fit_seconds: float
    # Phase, points it handled and its seconds, in order; only if the phases were run apart.
    phases: list[tuple[str, int, float]] = field(default_factory=list)


def _require_rows(loaded: dict[str, int], fraction: float) -> None:
    empty = [s for s in files_source.SPLITS if loaded.get(s, 0) == 0]
    if empty:
        raise EmptySplitError(f"no points loaded at fraction {fraction} for split(s): {', '.join(empty)}")


def fit_and_score(
    sample: DataFrame,
    fraction: float,
    trees: int = TREES,
    depth: int = DEPTH,
    seed: int = SEED,
    partitions: int = FIT_PARTITIONS,
) -> Trained:
    """Fit the forest on the train rows of a labelled sample and measure accuracy on val and test.

    The sample is read once: the split counts fill the cache, the fit and the
    scoring of val and test read from it.  A split without rows raises
    ``EmptySplitError``.
    """
    rows = fixed_layout(sample, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usable = F.count(F.when(inputs_valid(), F.lit(1)))
        counts = rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), usable.alias("valid")).collect()
        loaded = {r["split"]: r["rows"] for r in counts}
        _require_rows(loaded, fraction)
        train = rows.where(F.col("split") == "train")
        start = time.time()
        model = fit_forest(train, trees, depth, seed, persist=False)
        seconds = time.time() - start
        scored = predict(model, rows.where(F.col("split").isin("val", "test")))
        accuracy = {r["split"]: r["accuracy"] for r in accuracy_by_split(scored).collect()}
        # The recorded partition count is that of the cached training rows the fit passes over.
        return Trained(loaded, {r["split"]: r["valid"] for r in counts}, accuracy, train.rdd.getNumPartitions(), seconds)
    finally:
        rows.unpersist()


def fit_and_score_by_phase(
    load: Callable[[str], DataFrame],
    fraction: float,
    trees: int = TREES,
    depth: int = DEPTH,
    seed: int = SEED,
    partitions: int = FIT_PARTITIONS,
) -> Trained:
    """Like ``fit_and_score``, but with one phase after the other, each finished and timed.

    ``load`` gives the labelled sample of a split.  A loaded split is counted
    from its cached rows, so that no reading is left to the fit or the scoring.
    This costs a pass over the points per split instead of one for all.
    """
    result = Trained({}, {}, {}, partitions, 0.0)
    splits: dict[str, DataFrame] = {}

    @contextmanager
    def phase(name: str) -> Iterator[Callable[[int], None]]:
        handled = []
        start = time.time()
        yield handled.append
        result.phases.append((name, handled[0], time.time() - start))

    with ExitStack() as cached:
        for split in files_source.SPLITS:
            with phase(f"load_{split}") as handle:
                rows = splits[split] = fixed_layout(load(split), partitions).persist(StorageLevel.MEMORY_AND_DISK)
                cached.callback(rows.unpersist)
                usable = F.count(F.when(inputs_valid(), F.lit(1)))
                result.rows[split], result.valid_rows[split] = rows.agg(F.count(F.lit(1)), usable).first()
                handle(result.rows[split])
        _require_rows(result.rows, fraction)
        with phase("fit") as handle:
            model = fit_forest(splits["train"], trees, depth, seed, persist=False)
            handle(result.valid_rows["train"])
        result.fit_seconds = result.phases[-1][2]
        for split in ("val", "test"):
            with phase(f"score_{split}") as handle:
                found = accuracy_by_split(predict(model, splits[split])).first()
                result.accuracy[split] = found["accuracy"] if found else None
                handle(result.valid_rows[split])
    return result


def write_record(spark: SparkSession, name: str, record: dict, results_dir: str | None, upload_uri: str | None = None) -> None:
    """Write a run record as ``<name>.json`` to the results folder and, when given, to a second place."""
    text = json.dumps(record, indent=2)
    for target in (results_dir or output_path(spark, None, "results"), upload_uri):
        if target:
            write_text(spark, f"{target.rstrip('/')}/{name}.json", text)


def run_training(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.1,
    executors: int = 2,
    cores: int = 2,
    memory_gb: int = 8,
    trees: int = TREES,
    depth: int = DEPTH,
    seed: int = SEED,
    results_dir: str | None = None,
    upload_uri: str | None = None,
    partitions: int = FIT_PARTITIONS,
    by_phase: bool = False,
) -> dict:
    """Run the whole job once and return its run record (also written as ``<run name>.json``).

    With ``by_phase`` the phases run apart and the record holds their times
    under ``phases``.
    """
    f = files_source.check_fraction(fraction)
    start = time.time()
    if spark.conf.get("spark.eventLog.enabled", "false") != "true":
        log.warning("spark.eventLog.enabled is off: this run keeps no event log, so its record gets no stage metrics")
    if by_phase:
        trained = fit_and_score_by_phase(
            lambda split: sampled_rows(spark, folder, f).where(F.col("split") == split), f, trees, depth, seed, partitions
        )
    else:
        trained = fit_and_score(sampled_rows(spark, folder, f), f, trees, depth, seed, partitions)
    record = run_record(spark, trained, time.time() - start, f, executors, cores, memory_gb)
    if trees != TREES:
        record["num_trees"] = int(trees)
        record["total_cores"] = int(executors) * int(cores)
    name = run_name(memory_gb, executors, f)
    write_record(spark, name, record, results_dir, upload_uri)
    record["run_name"] = name
    return record


def run_record(
    spark: SparkSession, trained: Trained, total_time: float, fraction: float, executors: int, cores: int, memory_gb: int
) -> dict:
    """The fields that every run record has, and the times of phases that ran apart."""
    record = {
        "train_count": trained.rows["train"],
        "val_count": trained.rows["val"],
        "test_count": trained.rows["test"],
        "num_partitions": trained.partitions,
        "val_accuracy": round(float(trained.accuracy.get("val") or 0.0), 4),
        "test_accuracy": round(float(trained.accuracy.get("test") or 0.0), 4),
        "training_time_sec": round(trained.fit_seconds, 2),
        "total_time_sec": round(total_time, 2),
        "num_executors": int(executors),
        "executor_cores": int(cores),
        "executor_memory": int(memory_gb),
        "sample_fraction": float(fraction),
        "app_id": spark.sparkContext.applicationId,
    }
    if trained.phases:
        record["phases"] = [
            {"phase": name, "rows": rows, "seconds": round(seconds, 2)} for name, rows, seconds in trained.phases
        ]
    return record


def train_evaluate_run(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.1,
    executors: int = 2,
    cores: int = 2,
    memory_gb: int = 8,
    results_dir: str | None = None,
    upload_uri: str | None = None,
    partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """One run of the training job as a one-row frame of its record."""
    record = run_training(
        spark, folder, fraction, executors, cores, memory_gb, results_dir=results_dir, upload_uri=upload_uri,
        partitions=partitions,
    )
    return spark.createDataFrame([tuple(record[c] for c in RECORD_COLUMNS)], RECORD_SCHEMA)


def training_phase_times(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.1,
    executors: int = 2,
    cores: int = 2,
    memory_gb: int = 8,
    results_dir: str | None = None,
    partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """Points and seconds of every phase of one training run: loading each split, fitting, scoring.

    The run record that the job writes holds the same times.
    """
    record = run_training(
        spark, folder, fraction, executors, cores, memory_gb, results_dir=results_dir, partitions=partitions, by_phase=True
    )
    rows = [(i, p["phase"], p["rows"], p["seconds"]) for i, p in enumerate(record["phases"], 1)]
    return spark.createDataFrame(rows, "position int, phase string, rows bigint, seconds double")


def fraction_sweep(
    spark: SparkSession,
    folder: str,
    mode: str = "local",
    executors: int | None = None,
    fractions: list[float] | None = None,
    results_dir: str | None = None,
    partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """Run the job once per sweep fraction, one after another, and collect the records.

    A failed run is logged and the sweep goes on with the next fraction.
    """
    if mode not in SWEEP_MEMORY_GB:
        raise ValueError(f"mode must be 'local' or 'server', got {mode!r}")
    execs = int(executors if executors is not None else SWEEP_EXECUTORS[mode][0])
    chosen = [f for f in SWEEP_FRACTIONS if not fractions or f in {float(x) for x in fractions}]
    results = results_dir or output_path(spark, None, "results")
    records = []
    for f in chosen:
        try:
            records.append(
                run_training(
                    spark, folder, f, execs, memory_gb=SWEEP_MEMORY_GB[mode], results_dir=results, partitions=partitions
                )
            )
        except Exception:
            log.exception("sweep run at fraction %s failed; continuing with the next one", f)
    if chosen and not records:
        raise RuntimeError("every run of the sweep failed; see the log for the reasons")
    columns = ["run_name", "sample_fraction", "num_executors", "train_count", "val_count", "test_count",
               "val_accuracy", "test_accuracy", "training_time_sec", "total_time_sec"]
    schema = (
        "run_name string, sample_fraction double, num_executors bigint, train_count bigint, val_count bigint, "
        "test_count bigint, val_accuracy double, test_accuracy double, training_time_sec double, total_time_sec double"
    )
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in records], schema)


def train_from_folders(
    spark: SparkSession,
    root: str,
    fraction: float = 0.1,
    executors: int = 2,
    cores: int = 2,
    memory_gb: int = 8,
    results_dir: str | None = None,
    partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """Train and evaluate from the train, val and test folders under ``root``, opening only sampled files.

    One row per split with its data files, files read, rows, valid rows and
    accuracy (null for train).  The run record is written as ``<run name>.json``
    and holds the same figures under ``splits``.
    """
    start = time.time()
    chosen = files_source.folder_sample(spark, root, fraction)
    missing = [s for s in files_source.SPLITS if s not in {r["split"] for r in chosen}]
    if missing:
        raise EmptySplitError(f"no data files under {root} for split(s): {', '.join(missing)}")
    sample = files_source.read_sample(spark, root, fraction, TRAINING_COLUMNS, chosen)
    trained = fit_and_score(labelled(sample, ["split"]), fraction, partitions=partitions)
    record = run_record(spark, trained, time.time() - start, fraction, executors, cores, memory_gb)
    files = {r["split"]: r for r in chosen}
    rows = []
    for split in files_source.SPLITS:
        share = trained.accuracy.get(split)
        rows.append(
            (split, files[split]["n_files"], files[split]["k"], trained.rows[split], trained.valid_rows[split],
             None if share is None else round(share, 4))
        )
    fields = ["split", "n_files", "files_read", "rows", "valid_rows", "accuracy"]
    record["splits"] = [dict(zip(fields, r)) for r in rows]
    write_record(spark, run_name(memory_gb, executors, fraction), record, results_dir)
    return spark.createDataFrame(
        rows, "split string, n_files bigint, files_read bigint, rows bigint, valid_rows bigint, accuracy double"
    )
