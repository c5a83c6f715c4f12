"""How far the vocabularies of text sources lie apart, per language.

Identical texts of a language are first collapsed to one, which keeps how many
copies every source has.  Each distinct text is split into terms once, and its
terms are counted for all its sources together.

A source uses a term with probability (count + 1) / (N + V), N being all its
term occurrences and V the number of terms of the language.  Sources are then
compared by the chi-square distance of these probabilities, in whole parts per
billion so that results are exact.  Terms that neither source of a pair uses
all differ by the same amount, and a term that one of them uses is compared
with the other's constant for unused terms, so only terms that both use are
joined.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.arrow import to_batch
from canopy.session import materialize
from canopy.sources.tables import documents

MIN_DOCS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
# Counts that a task holds before it hands them on.
HELD_COUNTS = 800_000

# Terms are runs of ASCII letters and of all characters beyond ASCII; only A-Z change to lower case.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def to_terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order, repeats included."""
    return text.translate(_TERM_BYTES).split()


def collapse_copies(docs: DataFrame) -> DataFrame:
    """One row per ``lang`` and distinct ``text``, with ``copies``: how many documents each source has of it.

    Copies are counted on digests.  The texts themselves are reduced to one per
    task before they move, so a text with very many copies is no burden.
    """
    hashed = docs.select("lang", "source", "text", F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
    copies = (
        hashed.groupBy("lang", "digest", "source")
        .agg(F.count("*").alias("n"))
        .groupBy("lang", "digest")
        .agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    )
    texts = hashed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences per language, source and term, summed over what a task holds at a time."""
    fields = [("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("docs", pa.int64()), ("n", pa.int64())]
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)
    seen: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in seen.items():
            within = docs[lang, source]
            yield to_batch(((lang, source, t, within[t], n) for t, n in counts.items()), fields)
        docs.clear()
        seen.clear()

    for batch in batches:
        size = 0
        for lang, text, copies in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            counts = Counter(to_terms(text.as_py()))
            for copy in copies:
                group, n = (lang, copy["source"]), copy["n"]
                if n == 1:
                    docs[group].update(counts.keys())
                    seen[group].update(counts)
                else:
                    docs[group].update(dict.fromkeys(counts, n))
                    seen[group].update({t: n * c for t, c in counts.items()})
            size += len(counts) * len(copies)
            if size > HELD_COUNTS // 8:
                size = 0
                if sum(map(len, seen.values())) > HELD_COUNTS:
                    yield from held()
    yield from held()


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``docs`` holding it and ``n`` occurrences, over all documents.

    Tasks have summed their counts by now, so rows are dealt by language and
    term at once; totals per term then need no further shuffle.
    """
    distinct = collapse_copies(docs).select("lang", F.col("text").cast("binary").alias("text"), "copies")
    counted = distinct.mapInArrow(_count_batches, "lang string, source string, term binary, docs long, n long")
    return (
        counted.withColumn("term", F.col("term").cast("string"))
        .repartition("lang", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    )


def _divide(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _probability(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + terms)); decimals, since the product can pass 64 bits."""
    return _divide(F.lit(SCALE) * (n + 1).cast("decimal(20,0)"), (total + terms).cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return _divide((p - q) * (p - q), q)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank")
    )


def _pair_distances(groups: DataFrame, used: DataFrame) -> DataFrame:
    """Distance of every source from every other one of its language, over all terms.

    ``groups`` has ``zero``, the probability of an unused term, ``used``, the
    number of used terms, and ``terms``; ``used`` has the used terms' ``p``.
    """
    pairs = groups.alias("a").join(groups.alias("b"), "lang").where("a.source <> b.source")
    # As if no term were used by either, then as if no term were used by both.
    unused = pairs.select(
        "lang",
        "a.source",
        F.col("b.source").alias("item"),
        ((F.col("a.terms") - F.col("a.used") - F.col("b.used")) * _distance(F.col("a.zero"), F.col("b.zero"))).alias("value"),
    )
    levels = used.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    against = levels.alias("a").join(groups.alias("b"), "lang").where("a.source <> b.source")
    one_sided = against.select(
        "lang",
        F.explode(
            F.array(
                F.struct(
                    F.col("a.source").alias("source"),
                    F.col("b.source").alias("item"),
                    (F.col("n") * _distance(F.col("p"), F.col("zero"))).alias("value"),
                ),
                F.struct(
                    F.col("b.source").alias("source"),
                    F.col("a.source").alias("item"),
                    (F.col("n") * _distance(F.col("zero"), F.col("p"))).alias("value"),
                ),
            )
        ).alias("pair"),
    ).select("lang", "pair.*")
    # Terms that both use: put the true distance in place of the three assumed ones.
    both = used.alias("a").join(used.alias("b"), ["lang", "term"]).where("a.source < b.source")
    p, q, p0, q0 = (F.col(c) for c in ("a.p", "b.p", "a.zero", "b.zero"))

    def correction(p: Column, q: Column, p0: Column, q0: Column) -> Column:
        return _distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0)

    shared = both.groupBy("lang", F.col("a.source").alias("first"), F.col("b.source").alias("second")).agg(
        F.sum(correction(p, q, p0, q0)).alias("forth"), F.sum(correction(q, p, q0, p0)).alias("back")
    )
    forth = shared.select("lang", F.col("first").alias("source"), F.col("second").alias("item"), F.col("forth").alias("value"))
    back = shared.select("lang", F.col("second").alias("source"), F.col("first").alias("item"), F.col("back").alias("value"))
    parts = unused.unionByName(one_sided).unionByName(forth).unionByName(back)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of every language by the terms they use.

    ``docs`` has string columns ``text``, ``lang`` and ``source``, whose nulls
    are read as empty strings; other columns are ignored and repeated rows count
    each time.  A language keeps the terms that ``min_docs`` of its documents
    hold.  Rows of part ``pair`` give each source's distance from every other
    source (0 where the language keeps no term), rows of part ``term`` the
    ``top_terms`` terms that a source uses more than its language does, by
    their share of the distance from the language.  ``rank`` counts from 1 per
    source and part, largest value first, then by item.  No documents give no
    rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # One row per source, so no window grows with the documents.
    everywhere = Window.partitionBy("lang", "term")
    counts = materialize(
        count_terms(docs)
        .select("lang", "source", "term", "n", F.sum("n").over(everywhere).alias("lang_n"), F.sum("docs").over(everywhere).alias("docs"))
        .where(F.col("docs") >= min_docs)
        .drop("docs"),
        "term-counts",
    )
    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used"))
    groups = materialize(
        docs.select("lang", "source")
        .distinct()
        .join(sources, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "used", "lang_total", "terms"])
        # A language without terms has no probabilities; any positive value will do.
        .withColumn("zero", _probability(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))),
        "sources",
    )
    used = counts.join(groups.drop("used"), ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        "zero",
        _probability(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _probability(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    used = materialize(used, "term-shares")
    terms = used.where(F.col("p") > F.col("q")).select(
        "lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value")
    )
    return _ranked(_pair_distances(groups, used), "pair").unionByName(
        _ranked(terms, "term").where(F.col("rank") <= top_terms)
    )


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all documents, per language."""
    return source_divergence(documents(spark, folder, ["text", "lang", "source"]))


DOCUMENT_SOURCE_DIVERGENCE_SQL = r"""
with texts as (
    select row_number() over () as id, coalesce(lang, '') as lang, coalesce(source, '') as source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
    from documents
), words as (
    select id, lang, source, unnest(terms) as term from texts
), kept as (
    select lang, term, count(*) as n from words group by all having count(distinct id) >= 3
), langs as (
    select lang, count(*) as v, sum(n) as total from kept group by lang
), counts as (
    select lang, source, term, count(*) as n from words join kept using (lang, term) group by all
), groups as (
    select lang, source, coalesce(any_value(v), 0) as v, coalesce(sum(n), 0) as total
    from (select distinct lang, source from texts) left join counts using (lang, source) left join langs using (lang)
    group by lang, source
), shares as (
    select g.lang, g.source, k.term, coalesce(c.n, 0) as n,
        1 + (1000000000::hugeint * (coalesce(c.n, 0) + 1)) // (g.total + g.v) as p,
        1 + (1000000000::hugeint * (k.n + 1)) // (l.total + l.v) as q
    from groups g join kept k using (lang) join langs l using (lang) left join counts c using (lang, source, term)
), pair_values as (
    select a.lang, a.source, b.source as item, sum((a.p - b.p) * (a.p - b.p) // b.p) as value
    from shares a join shares b on a.lang = b.lang and a.term = b.term and a.source <> b.source
    group by all
), pairs as (
    select a.lang, a.source, 'pair' as part, b.source as item, coalesce(value, 0) as value
    from groups a join groups b on a.lang = b.lang and a.source <> b.source
    left join pair_values p on p.lang = a.lang and p.source = a.source and p.item = b.source
), everything as (
    select * from pairs
    union all
    select lang, source, 'term', term, (p - q) * (p - q) // q from shares where n > 0 and p > q
)
select lang, source, part, item, value::bigint as value,
    (row_number() over (partition by lang, source, part order by value desc, item))::int as rank
from everything
qualify part = 'pair' or rank <= 200
"""
