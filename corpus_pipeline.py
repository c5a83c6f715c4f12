"""From raw documents to token sequences, stage by stage.

Documents in no recognisable language go, one document of each group of near
duplicates stays, documents that hold benchmark items go, personal data is
replaced, and what is left is packed into sequences of tokens.  Every stage is
written as Parquet and read again by the next, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import unused_name
from canopy.llm.decontaminate import find_items
from canopy.llm.language import UNKNOWN, fit_language_model, identify_languages
from canopy.llm.packing import pack_documents
from canopy.llm.pii import fit_span_model, redact
from canopy.llm.simhash import near_duplicates
from canopy.session import materialize
from canopy.sources.tables import documents, read_table

# A document whose best language is less likely than this has none.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the ``lang`` column names.

    Null and empty texts, and texts without a letter, go.  If no document has a
    ``lang``, none can be recognised and none stays.
    """
    model = fit_language_model(docs)
    # The whole row travels as the key, so nothing is joined and repeated rows stay apart.
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = identify_languages(rows, model, key="row")
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a written row number and its column's name, as a ``doc_id`` can be missing or shared."""
    number = unused_name(docs, "row_number")
    return materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents"), number


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates.

    Null, empty and blank texts are one group.  Of repeated rows one stays, and
    different texts stay even if they share a ``doc_id``.
    """
    numbered, number = _numbered(docs)
    # Documents without a ``doc_id`` are ordered by their text.
    order = F.struct(F.coalesce("doc_id", F.xxhash64("text")).alias("id"), F.col(number).alias("row"))
    groups = near_duplicates(numbered.select(order.alias("id"), "text"), key="id")
    others = groups.where(F.col("id") != F.col("component_id")).select(F.col("id.row").alias(number))
    return numbered.join(others, number, "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, not even with a few edits.

    Null and empty texts hold none and stay; repeated rows are judged alike.
    """
    numbered, number = _numbered(docs)
    holders = find_items(numbered, read_table(spark, sf_dir, "benchmark"), key=number).select(number).distinct()
    return numbered.join(holders, number, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets and ``n_chars`` to match.

    Null and empty texts stay as they are, and so does every repeated row.
    """
    clean = redact(docs, fit_span_model(spark))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of sequences, by the tokenizer in the folder ``TOKENIZER_DIR`` names.

    Null and empty texts give their end token alone; repeated rows are packed each.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data", redact_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
