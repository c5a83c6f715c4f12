"""Nearest neighbours against brute force, with copies and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest
from canopy.llm import neighbours
from pyspark.sql import functions as F


@pytest.mark.parametrize("block_rows", [1_000_000, 10])
def test_neighbours_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 6)).astype(np.float32)
    vectors[100:500] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(1000, None), (1020, [0.0] * 6), (1040, [float("nan")] + [1.0] * 5), (1060, [None] + [1.0] * 5)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=7, shard_rows=300).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(float)
    for q in range(0, 900, 20):
        score = (exact * exact[q]).sum(axis=1)
        score[q] = -np.inf
        assert found.pop(q) == np.lexsort((np.arange(900), -score))[:7].tolist()
    assert not found
    assert neighbours.nearest(table.where("false"), F.lit(True)).count() == 0
