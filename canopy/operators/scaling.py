"""One law of run time by data size and executor count, fitted to each experiment.

The law is T = a + b r + c r / x + d x for r million training rows on x
executors: fixed cost, work that does not split, work that does, and the cost
of every further executor.  The squared relative error of a law depends on the
runs only through a few sums, which Spark adds up per experiment; what is left
to solve has four unknowns, whatever the number of runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.runs import fixed_forest, not_mirror
from canopy.sources import tables

TERMS = 4
# Part of the lowest time by which the best executor count may miss it.
NEAR_BEST = 0.01
# Smallest eigenvalue, of 4 in all, at which the terms count as independent.
INDEPENDENT = 1e-12


def _terms(r: Column, x: Column) -> list[Column]:
    return [F.lit(1.0), r, r / x, x]


def non_negative_fit(gram: np.ndarray, right: np.ndarray) -> np.ndarray | None:
    """Non-negative weights with the least squared error, from the sums of products of terms and with the target.

    Every choice of terms that stay above 0 is tried, which is exact for a
    handful of terms.  None if the terms are linearly dependent.
    """
    scale = np.sqrt(np.diag(gram))
    if not np.all(scale > 0):
        return None
    gram, right = gram / np.outer(scale, scale), right / scale
    if np.linalg.eigvalsh(gram)[0] < INDEPENDENT:
        return None
    best, least = np.zeros(len(right)), 0.0
    for size in range(1, len(right) + 1):
        for used in map(list, combinations(range(len(right)), size)):
            weights = np.linalg.solve(gram[np.ix_(used, used)], right[used])
            # The error, apart from the constant sum of squared targets.
            error = -weights @ right[used]
            if np.all(weights > 0) and error < least:
                best, least = np.zeros(len(right)), error
                best[used] = weights
    return best / scale


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row in batch.itertuples():
            law = non_negative_fit(np.reshape(row.gram, (TERMS, TERMS)), np.asarray(row.right))
            if law is None:
                continue
            executors = np.arange(1, row.most_executors + 1)
            whole = row.whole_rows
            seconds = law @ [np.ones(len(executors)), np.full(len(executors), whole), whole / executors, executors]
            best = np.flatnonzero(seconds <= seconds.min() * (1 + NEAR_BEST))[0]
            rows.append((row.experiment, row.runs, *law, whole, executors[best], seconds[best]))
        yield pd.DataFrame(rows, columns=["experiment", "runs", *"abcd", "whole_rows", "best_executors", "best_sec"])


def fit_scaling_law(records: DataFrame) -> DataFrame:
    """The law of every experiment, and the fewest executors that are near the best for its whole data.

    Runs need a total time, training rows, executors and a fraction above 0.
    Experiments whose runs cannot tell the terms apart are left out.
    """
    usable = ["total_time_sec", "train_count", "num_executors", "sample_fraction"]
    runs = records.where(" and ".join(f"{c} > 0" for c in usable))
    r, x = F.col("train_count") / 1e6, F.col("num_executors").cast("double")
    # Dividing by the measured time turns relative into plain errors, with 1 as the target.
    shares = [term / F.col("total_time_sec") for term in _terms(r, x)]
    sums = runs.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("runs"),
        F.array(*[F.sum(s * t) for s in shares for t in shares]).alias("gram"),
        F.array(*[F.sum(s) for s in shares]).alias("right"),
        F.avg(r / F.col("sample_fraction")).alias("whole_rows"),
        F.max("num_executors").alias("most_executors"),
    )
    return sums.mapInPandas(
        _solve,
        "experiment string, runs bigint, a double, b double, c double, d double, whole_rows double,"
        " best_executors bigint, best_sec double",
    )


def scaling_law(spark: SparkSession, folder: str) -> DataFrame:
    """Law of total run time of every experiment with the fixed forest."""
    return fit_scaling_law(fixed_forest(not_mirror(tables.run_records(spark, folder))))
