"""Filter audit, source divergence and quality scores against SQL, brute force and held-out labels."""

from __future__ import annotations

import os
from itertools import permutations

import numpy as np
import pytest
from canopy.llm import divergence, filteraudit, quality
from pyspark.sql import functions as F

from table_checks import check_against_sql, data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_filter_audit_matches_sql(spark, folder):
    found = filteraudit.document_filter_audit(spark, folder)
    check_against_sql(found, folder, filteraudit.DOCUMENT_FILTER_AUDIT_SQL)


def test_source_divergence_matches_sql(spark, folder):
    found = divergence.document_source_divergence(spark, folder)
    check_against_sql(found, folder, divergence.DOCUMENT_SOURCE_DIVERGENCE_SQL)


def test_removal_intervals_cover_what_each_order_removes():
    found = {}
    for failed, step, first, after in filteraudit.removal_intervals(4):
        for rank in range(first, after):
            found.setdefault((failed, rank), []).append(step)
    for rank, order in enumerate(permutations(range(4))):
        for failed in range(1, 16):
            assert found[failed, rank] == [1 + next(i for i, f in enumerate(order) if failed >> f & 1)]


def test_filters_that_cannot_be_told_pass(spark):
    rows = spark.createDataFrame([("x", 1, None), ("x", None, 5), (None, 0, 5)], "lang string, a int, removed int")
    found = filteraudit.filter_interactions(rows, F.col("lang"), {"P": F.col("a") == 1, "Q": F.col("removed") == 5})
    counts = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.shapley) for r in found.collect()}
    assert counts["x", "PQ", 1] == (1, 1, 2) and counts["x", "PQ", 2] == (0, 1, 2)
    assert counts[None, "QP", 1] == (0, 1, 2) and counts[None, "QP", 2] == (0, 0, 0)
    assert filteraudit.filter_interactions(rows.where("false"), F.col("lang"), {"P": F.lit(True)}).count() == 0
    with pytest.raises(ValueError):
        filteraudit.filter_interactions(rows, F.col("lang"), {})


def test_copies_of_a_text_are_counted_for_every_source(spark):
    # Made-up rows; ``n`` and ``docs`` clash with names inside the operator.
    rows = [("One, two TWO.", "en", "a", 1, 1)] * 5 + [("One, two TWO.", "en", "b", 1, 1), (None, None, None, 1, 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, n int, docs int")
    counted = divergence.count_terms(docs.na.fill(""))
    found = {(r.source, r.term): (r.docs, r.n) for r in counted.collect()}
    assert found == {("a", "one"): (5, 5), ("a", "two"): (5, 10), ("b", "one"): (1, 1), ("b", "two"): (1, 2)}
    pairs = divergence.source_divergence(docs).where("part = 'pair'").collect()
    assert sorted((r.source, r.item, r["rank"]) for r in pairs) == [("a", "b", 1), ("b", "a", 1)]
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_a_very_long_text_with_many_terms(spark):
    text = " ".join(f"Wört{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}" for i in range(100_000))
    docs = spark.createDataFrame([(text, "de", "a")] * 3, "text string, lang string, source string")
    assert divergence.count_terms(docs).agg(F.sum("n"), F.count("*")).first()[:] == (300_000, 17_576)


def test_quality_gradient_matches_differences():
    rng = np.random.default_rng(0)
    docs = [rng.normal(size=(n, 5)) for n in (1, 3, 2, 4)]
    labels = np.array([0.0, 1, 1, 0])
    model = quality.train(docs, labels, steps=3)
    model.weights = {k: np.asarray(v, np.float64) for k, v in model.weights.items()}
    starts, features = np.array([0, 1, 4, 6]), np.concatenate(docs)

    def loss():
        score = model.forward(features, starts)["score"]
        return -(labels * np.log(score) + (1 - labels) * np.log(1 - score)).mean()

    for name, gradient in model.gradient(features, starts, labels).items():
        before = model.weights[name]
        change = rng.normal(size=before.shape) * 1e-5
        model.weights[name] = before + change
        above = loss()
        model.weights[name] = before - change
        below = loss()
        model.weights[name] = before
        assert np.isclose(above - below, 2 * (gradient * change).sum(), rtol=1e-4, atol=1e-12), name


def test_quality_of_documents_that_no_model_has_seen(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scored = quality.document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held = scored.where("held_out").join(labels, "doc_id").select("quality", "predicted").toPandas()
    assert (held.quality == held.predicted).mean() > 0.97
    assert (held.predicted[held.quality == 0] == 0).mean() > 0.9


def test_odd_texts_get_a_score(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "\0"), (3, "é😀 " * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, None), (None, 1), (9, 7)], "doc_id long, quality int")
    for rated in (labels, labels.where("quality = 1"), labels.where("false")):
        scores = quality.score_quality(docs, quality.fit_quality_model(docs, rated)).collect()
        assert len(scores) == 4 and all(0 <= r.score <= 1 for r in scores)
    assert quality.score_quality(docs.where("false"), quality.QualityModel({})).count() == 0
