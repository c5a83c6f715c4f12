"""How document filters overlap, in every order they could be applied.

A filter removes a document only if no earlier filter did, so what a filter
seems to remove depends on its place.  This audit reports every order.

Documents are counted once by the set of filters they fail.  Orders are ranked
lexicographically (by their Lehmer code), so all orders that begin alike have
neighbouring ranks.  A document that fails a given set is removed at a given
step in whole intervals of ranks: one for every beginning that holds other
filters and ends with a filter of the set.  Its count is added where the
interval begins and taken off where it ends, and a running sum over the ranks
gives the totals of every order.  The work after counting does not depend on
the number of documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.plan import unused_name
from canopy.session import materialize
from canopy.sources.tables import documents, read_table

# The number of orders is the factorial of the number of filters.
MAX_FILTERS = 7


def removal_intervals(count: int) -> list[tuple[int, int, int, int]]:
    """All (failed set, step, first rank, rank after the last) at which a set of failed filters takes effect.

    Sets are bit masks, steps and ranks start at 1 and 0.
    """
    found = []
    for step in range(1, count + 1):
        width = factorial(count - step)
        for beginning in permutations(range(count), step):
            # Lehmer digit: unused filters that would sort before the chosen one.
            rank = sum(
                (f - sum(g < f for g in beginning[:i])) * factorial(count - 1 - i) for i, f in enumerate(beginning)
            )
            free = [f for f in range(count) if f not in beginning]
            last = 1 << beginning[-1]
            for others in range(1 << len(free)):
                failed = last | sum(1 << f for i, f in enumerate(free) if others >> i & 1)
                found.append((failed, step, rank, rank + width))
    return found


def filter_interactions(
    rows: DataFrame, part: Column, filters: Mapping[str, Column], losses: Mapping[str, Column] | None = None
) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``filters`` maps short names to conditions that are true where a row fails
    the filter (null counts as passing); ``losses`` maps column names to
    conditions of rows whose removal is counted apart.  Columns: ``part``,
    ``filter_order`` (names in order, joined), ``step`` (from 1), and counts
    of rows: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail
    its filter but were removed earlier), ``unique_fails`` (fail only this
    filter), one column per loss, and ``shapley`` (removed by this filter,
    summed over all orders).  A null part is a part of its own, repeated rows
    count each time, and an empty table has no parts.
    """
    names, losses = list(filters), dict(losses or {})
    count = len(names)
    if not 1 <= count <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited, not {count}")
    spark = rows.sparkSession
    bits = [F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(filters.values())]
    measures = ["removed", *losses]
    sets = materialize(
        rows.select(
            part.alias("part"),
            sum(bits[1:], bits[0]).alias("failed"),
            *[F.when(condition, 1).otherwise(0).alias(name) for name, condition in losses.items()],
        )
        .groupBy("part", "failed")
        .agg(F.count("*").alias("removed"), *[F.sum(name).alias(name) for name in losses]),
        "filter-sets",
    )

    # One row per interval of ranks; its size depends on the number of filters alone.
    intervals = spark.createDataFrame(removal_intervals(count), "failed int, step int, first int, after int")
    ends = F.array(
        F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")),
        F.struct(F.col("after").alias("rank"), F.lit(-1).alias("sign")),
    )
    changes = (
        sets.join(F.broadcast(intervals), "failed")
        .select("part", "step", F.explode(ends).alias("end"), *measures)
        .select("part", "step", "end.rank", *[(F.col(m) * F.col("end.sign")).alias(m) for m in measures])
    )

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("removed"))), F.lit(0))

    parts = sets.groupBy("part").agg(
        F.sum("removed").alias("rows"),
        F.array(*[total(F.col("failed").bitwiseAND(1 << i) != 0) for i in range(count)]).alias("fails"),
        F.array(*[total(F.col("failed") == 1 << i) for i in range(count)]).alias("alone"),
    )
    steps = F.sequence(F.lit(1), F.lit(count))
    ranks = F.sequence(F.lit(0), F.lit(factorial(count) - 1))
    grid = parts.select("part", F.explode(steps).alias("step"), ranks.alias("ranks")).select(
        "part", "step", F.explode("ranks").alias("rank"), *[F.lit(0).cast("long").alias(m) for m in measures]
    )
    summed = grid.unionByName(changes).groupBy("part", "step", "rank").agg(*[F.sum(m).alias(m) for m in measures])
    so_far = Window.partitionBy("part", "step").orderBy("rank")
    totals = summed.select("part", "step", "rank", *[F.sum(m).over(so_far).alias(m) for m in measures]).where(
        F.col("rank") < factorial(count)
    )

    orders = spark.createDataFrame(
        [(rank, "".join(names[f] for f in order), list(order)) for rank, order in enumerate(permutations(range(count)))],
        "rank int, filter_order string, places array<int>",
    )
    placed = (
        totals.join(F.broadcast(orders), "rank")
        .withColumn("filter", F.get("places", F.col("step") - 1))
        .withColumnRenamed("part", "of")
        .join(parts, F.col("of").eqNullSafe(F.col("part")))
    )
    earlier = Window.partitionBy("part", "rank").orderBy("step")
    return placed.select(
        "part",
        "filter_order",
        "step",
        (F.col("rows") - F.sum("removed").over(earlier)).alias("kept"),
        "removed",
        (F.get("fails", "filter") - F.col("removed")).alias("redundant"),
        F.get("alone", "filter").alias("unique_fails"),
        *losses,
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def with_repeats(rows: DataFrame, key: str, digest: str, out: str) -> DataFrame:
    """Add ``out``: whether a row with a smaller ``key`` has the same ``digest``.

    The join runs on the key, so many copies of one text do not meet in one
    task.  Rows without a key have no smaller one.
    """
    least, same = unused_name(rows, "least_key"), unused_name(rows, "same_digest")
    first = rows.groupBy(F.col(digest).alias(same)).agg(F.min(key).alias(least))
    is_first = (F.col(key) == F.col(least)) & (F.col(digest) == F.col(same))
    return rows.join(first, is_first, "left").select(
        *rows.columns, (F.col(key).isNotNull() & F.col(least).isNull()).alias(out)
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction of five usual quality filters per language, with the good and toxic documents each removes.

    A: fewer than 100 words; B: fewer than 80 % of the words are distinct; C: more than 10 %
    capital letters A-Z; D: holds one of ``#$%&*|``; E: repeats the text of a document with a
    smaller id.  Null texts and languages are empty ones.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    measured = documents(spark, folder, ["doc_id", "text", "lang"]).select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.sha2(text.cast("binary"), 256).alias("digest"),
        F.length(text).alias("length"),
        (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"),
        words.alias("words"),
    )
    # Texts are read once; what follows works on these few figures.
    figures = materialize(
        measured.select(
            "doc_id",
            "lang",
            "digest",
            (F.size("words") < 100).alias("short"),
            (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("repetitive"),
            (100 * F.col("capitals").cast("long") > 10 * F.col("length").cast("long")).alias("capitals"),
            "symbols",
        ),
        "filter-figures",
    )
    labels = (
        read_table(spark, folder, "labels", ["doc_id", "quality", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    )
    return filter_interactions(
        with_repeats(figures, "doc_id", "digest", "repeated").join(labels, "doc_id", "left"),
        F.col("lang"),
        {
            "A": F.col("short"),
            "B": F.col("repetitive"),
            "C": F.col("capitals"),
            "D": F.col("symbols"),
            "E": F.col("repeated"),
        },
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )


DOCUMENT_FILTER_AUDIT_SQL = r"""
with texts as (
    select doc_id, coalesce(lang, '') as part, coalesce(text, '') as t,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as w
    from documents
), fails as (
    select part, doc_id, [
        case when len(w) < 100 then 'A' end,
        case when 100 * len(list_distinct(w)) < 80 * len(w) then 'B' end,
        case when 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 10 * length(t) then 'C' end,
        case when regexp_matches(t, '[#$%&*|]') then 'D' end,
        case when doc_id > min(doc_id) over (partition by t) then 'E' end
    ] as outcome
    from texts
), sets as (
    select part, list_filter(outcome, lambda x: x is not null) as failed, count(*) as n,
        count(*) filter (quality = 1) as good, count(*) filter (toxic = 1) as bad
    from fails left join labels using (doc_id)
    group by all
), letters as (
    select unnest(['A', 'B', 'C', 'D', 'E']) as x
), orders as (
    select a.x || b.x || c.x || d.x || e.x as filter_order
    from letters a, letters b, letters c, letters d, letters e
    where len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), outcomes as (
    select part, filter_order, step, filter_order[step] as filter, n, good, bad, failed,
        coalesce(list_min(list_transform(failed, lambda x: instr(filter_order, x))), 6) as removed_at
    from sets, orders, range(1, 6) as steps(step)
), counted as (
    select part, filter_order, step, any_value(filter) as filter,
        coalesce(sum(n) filter (removed_at > step), 0) as kept,
        coalesce(sum(n) filter (removed_at = step), 0) as removed,
        coalesce(sum(n) filter (removed_at < step and list_contains(failed, filter)), 0) as redundant,
        coalesce(sum(n) filter (failed = [filter]), 0) as unique_fails,
        coalesce(sum(good) filter (removed_at = step), 0) as good_lost,
        coalesce(sum(bad) filter (removed_at = step), 0) as toxic_lost
    from outcomes
    group by part, filter_order, step
)
select part, filter_order, step::int as step, kept::bigint as kept, removed::bigint as removed,
    redundant::bigint as redundant, unique_fails::bigint as unique_fails, good_lost::bigint as good_lost,
    toxic_lost::bigint as toxic_lost, (sum(removed) over (partition by part, filter))::bigint as shapley
from counted
"""
