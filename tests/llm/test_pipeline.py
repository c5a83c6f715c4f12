"""The corpus pipeline on small tables that the test makes up, odd rows included."""

from __future__ import annotations

import corpus_pipeline
import pytest

ITEM = "Which of the seven rivers crosses the old border twice before it reaches the northern sea?"
ENGLISH = [
    "The harbour was quiet in the morning, and the boats came back with less fish than anyone had hoped for.",
    "She wrote a long letter about the garden, the broken fence and the neighbours who never closed the gate.",
    "When the train stopped between two stations, the children counted the sheep on the hill to pass the time.",
]
GERMAN = [
    "Der Hafen war am Morgen still, und die Boote kamen mit weniger Fisch zurück, als alle gehofft hatten.",
    "Sie schrieb einen langen Brief über den Garten, den kaputten Zaun und die Nachbarn von gegenüber.",
]
# ``score``, ``key``, ``row``, ``component_id`` and ``fingerprint`` clash with names inside the stages.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score double, key string, row long, "
    "component_id long, fingerprint string"
)


def document(key, text, lang="en"):
    return (key, text, lang, None, len(text or ""), 0.1, "k", 1, 2, "f")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [document(i, t) for i, t in enumerate(ENGLISH)] + [document(10 + i, t, "de") for i, t in enumerate(GERMAN)]
    rows += [
        document(20, ENGLISH[0].upper()),
        document(2, ENGLISH[2]),
        document(21, f"{ENGLISH[1]} {ITEM}"),
        document(22, f"{ENGLISH[2]} Please write to jane.roe@mail.example.com before noon on Friday."),
        document(23, None),
        document(24, ""),
        document(25, "12 34 -- 56"),
        document(None, "A document without a number still counts, because nothing says that it should be lost.", None),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    items = spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string")
    items.write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept.append(sorted((r.doc_id for r in docs.collect()), key=str))
    assert kept[0] == sorted([0, 1, 2, 2, 10, 11, 20, 21, 22, None], key=str)
    assert kept[1] == sorted([0, 1, 2, 10, 11, 21, 22, None], key=str)
    assert kept[2] == kept[3] == sorted([0, 1, 2, 10, 11, 22, None], key=str)
    clean = docs.where("doc_id = 22").first()
    assert "jane" not in clean.text and "[EMAIL]" in clean.text and clean.n_chars == len(clean.text)
    pieces = corpus_pipeline.pack_tokens(spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == set(kept[3])


def test_texts_that_share_a_number_are_judged_apart(spark, folder):
    rows = [document(1, ENGLISH[0]), document(1, ENGLISH[1]), document(1, ENGLISH[0]), document(1, f"{ENGLISH[2]} {ITEM}")]
    docs = spark.createDataFrame(rows, SCHEMA)
    apart = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted(r.text for r in apart.collect()) == sorted([*ENGLISH[:2], f"{ENGLISH[2]} {ITEM}"])
    clean = corpus_pipeline.drop_benchmark_documents(spark, apart, folder)
    assert sorted(r.text for r in clean.collect()) == sorted(ENGLISH[:2])


def test_no_documents_give_no_sequences(spark, folder, tmp_path):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").where("false").write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
