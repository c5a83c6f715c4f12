"""Disguised data, awkward input and clashing column names, for the operators on texts."""

from __future__ import annotations

import json
import os
import time
from types import SimpleNamespace

import corpus_pipeline
import pyarrow as pa
import pytest
from canopy.llm import packing, pages, pii, secrets, sharding, simhash
from canopy.llm.piiexamples import made_up_examples
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(spark)


def test_disguised_personal_data_is_told_from_what_looks_like_it(spark, model):
    # Other made-up examples than those the model has seen.
    rows = spark.createDataFrame(made_up_examples(4_000, seed=7), "text string, kind string, label double")
    found = pii.find_personal_data(rows, model).withColumn("hit", F.exists("added", lambda s: s["kind"] == F.col("kind")))
    counts = {(r.kind, r.label, r.hit): r["count"] for r in found.groupBy("kind", "label", "hit").count().collect()}
    for kind in pii.KINDS:
        hits, false = counts[kind, 1.0, True], counts.get((kind, 0.0, True), 0)
        assert hits >= 0.9 * (hits + counts.get((kind, 1.0, False), 0)) and hits >= 0.95 * (hits + false), kind


def test_scores_equal_those_of_the_fitted_trees(spark):
    table = pii.example_candidates(spark, 800).withColumn("vector", array_to_vector("features"))
    fitted = GBTClassifier(featuresCol="vector", maxIter=5, maxDepth=4, seed=1).fit(table)
    own = pii.read_model(fitted).score([F.get("features", F.lit(i)) for i in range(fitted.numFeatures)])
    both = fitted.transform(table).select(own.alias("own"), F.get(vector_to_array("probability"), F.lit(1)).alias("theirs"))
    assert all(abs(r.own - r.theirs) < 1e-9 for r in both.collect())


def test_columns_named_like_helpers_come_back_unchanged(spark, model, tmp_path):
    names = ["_row", "_text", "_order", "_slice", "_local", "row", "order", "row_number", "spans", "body", "rule_email", "none"]
    text = "A line of plain English words that nobody has to hide from anyone, with a.b@mail.example.com in it."
    rows = [(i, f"{text} {i}" * (i + 1), *[f"{n}{i}" for n in names]) for i in range(3)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    expected = sorted(r[2:] for r in rows)
    items = spark.createDataFrame([(1, "Nobody wrote this made-up question into any document at all, did they?")], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    results = {
        "redact": pii.redact(docs, model),
        "find_personal_data": pii.find_personal_data(docs, model),
        "find_secrets": secrets.find_secrets(docs),
        "assign_shards": sharding.assign_shards(docs, ["doc_id"]),
        "benchmark": corpus_pipeline.drop_benchmark_documents(spark, docs, str(tmp_path)),
        "duplicates": corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)),
    }
    for name, result in results.items():
        assert sorted(tuple(r) for r in result.select(*names).collect()) == expected, name


@pytest.mark.parametrize(
    "broken", ["<a ", "<div>", "<p x=\"", "<a b='", "<a \">\" ", "<i <b ", "<!"], ids=lambda b: b.replace(" ", "_")
)
def test_broken_pages_take_no_longer_than_others(broken):
    text = "An article has more than a few words, and these are some of them. "
    page = f"<p>{text * 3}</p>" + broken * (1_000_000 // len(broken)) + "</p>" * 1000
    start = time.process_time()
    assert pages.PageModel({}).main_text(page).startswith("An article")
    # The parser is linear; a quadratic one takes hours.
    assert time.process_time() - start < 20


def test_pieces_that_never_fit_do_not_pile_up(monkeypatch):
    held = []

    def watched(lengths, window):
        held.append(len(lengths))
        return best_fit(lengths, window)

    best_fit = packing.best_fit
    monkeypatch.setattr(packing, "best_fit", watched)
    monkeypatch.setattr(packing, "BUFFER_PIECES", 100)
    monkeypatch.setattr(packing, "TokenEncoder", lambda _: SimpleNamespace(encode=lambda text: b"\1\0\0\0" * int(text)))
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = pa.record_batch([pa.array(range(5_000)), pa.array(["599"] * 5_000)], ["doc", "text"])
    rows = [r for batch in packing.packer(SimpleNamespace(value=""), 1024, FIELDS)(iter([texts])) for r in batch.to_pylist()]
    assert len(rows) == 5_000 and len({r["sequence_id"] for r in rows}) == 5_000
    assert max(held) <= 100 * (packing.MAX_WAITS + 2)


FIELDS = [
    ("doc", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
]


def test_query_columns_follow_from_the_spans(spark, tmp_path):
    rows = [(1, "host 10.0.0.7 and a.b@mail.example.com, token=abcdefgh1"), (2, None)]  # made up
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = "ip:5:13,email:18:38"
    first, second = pii.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert first[:5] == (1, 1, 1, 0, 0) and first.spans == digest and second.spans == ""
    assert first.base_sha256 == spark.range(1).select(F.sha2(F.lit(digest), 256)).first()[0]
    first, second = secrets.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert first[:4] == (1, 1, 0, 0) and first.spans == "assign:40:55" and second[:4] == (2, 0, 0, 0)


def test_the_fingerprint_index_is_never_broadcast(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("mark")).write.parquet(f"{tmp_path}/marks")
    pairs = simhash.linked_fingerprints(spark.read.parquet(f"{tmp_path}/marks"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
