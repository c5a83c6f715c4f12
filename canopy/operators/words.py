"""Word counts of document texts.

Texts are split on the single space character only: other white space stays
inside words, two adjacent spaces give an empty word, case and punctuation
are kept.  ``explode`` + ``groupBy().count()`` aggregates map-side, so a very
common word is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.sources import tables


def words(texts: DataFrame, column: str = "text") -> DataFrame:
    """One row per word occurrence (``word``); a null text gives no rows."""
    # split with limit -1 keeps empty words at both ends, as splitting on a literal space should.
    return texts.select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    return words(texts, column).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct word over all document texts."""
    return count_words(tables.documents(spark, folder, ["text"]))


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in binary order, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps
    its best k); only those k rows are numbered.
    """
    top = word_count(spark, folder).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "n")


WORD_COUNT_SQL = """
select word, count(*) as n from (select unnest(string_split(text, ' ')) as word from documents where text is not null)
group by word
"""

TOP_WORDS_SQL = """
select cast(row_number() over (order by n desc, word) as integer) as rank, word, n from (
  select word, count(*) as n from (select unnest(string_split(text, ' ')) as word from documents where text is not null)
  group by word
) order by n desc, word limit 20
"""
