"""Regular-expression matches with positions, as plain column expressions.

Spark can return matched strings or the first position, but not every match
with its offset.  Here each match is wrapped in a separator character, the
text is split on it, and the lengths of the pieces give the offsets.
Positions count code points, the end is exclusive.

Patterns must be written so that a failed attempt is not repeated from every
character of a long run: start them at the edge of the run (``run_start``)
and use possessive quantifiers, which Java matches without recursion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "\x01"
# Running totals are taken in blocks of this many pieces, since appending to
# an array copies it.
BLOCK = 256


def run_start(char_class: str) -> str:
    """Match only where a run of ``char_class`` begins or the previous match ended."""
    return rf"(?:\G|(?<!{char_class}))"


def _pieces(text: Column, pattern: str, signs: str = "") -> Column:
    """Text before, inside and after each match, in turn (matches at odd positions); one piece if there is none."""
    # Most texts have no match, or no separator of their own, and need not be copied.
    clean = F.when(text.contains(MARK), F.translate(text, MARK, "\x02")).otherwise(text)
    cut = F.split(F.regexp_replace(clean, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK, -1)
    found = text.rlike(pattern)
    if signs:
        found = reduce(Column.__or__, [text.contains(sign) for sign in signs]) & found
    return F.when(found, cut).otherwise(F.array(F.lit("")))


def _starts(lengths: Column) -> Column:
    """Sum of the earlier elements, for every element of an integer array."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(lengths, b * BLOCK + 1, BLOCK),
    )

    def running(values: Column) -> Column:
        empty = F.struct(F.array().cast("array<int>").alias("starts"), F.lit(0).alias("total"))
        return F.aggregate(
            values,
            empty,
            lambda acc, v: F.struct(
                F.concat(acc["starts"], F.array(acc["total"])).alias("starts"),
                (acc["total"] + v).alias("total"),
            ),
        )

    local = F.transform(blocks, running)
    return F.aggregate(
        local,
        F.struct(F.array().cast("array<array<int>>").alias("parts"), F.lit(0).alias("total")),
        lambda acc, block: F.struct(
            F.concat(acc["parts"], F.array(F.transform(block["starts"], lambda s: s + acc["total"]))).alias("parts"),
            (acc["total"] + block["total"]).alias("total"),
        ),
        lambda acc: F.flatten(acc["parts"]),
    )


SPAN_TYPE = "array<struct<start:int,end:int,match:string,before:string,after:string>>"


def with_matches(
    df: DataFrame, text: str, patterns: dict[str, str], context: int = 24, signs: dict[str, str] | None = None
) -> DataFrame:
    """Add one array column of matches per pattern.

    ``patterns`` maps new column names to Java patterns.  Each match has its
    ``start``, ``end``, matched string and up to ``context`` characters of
    text on either side (up to the neighbouring match).  Null text has none.
    ``signs`` may give characters of which every match holds at least one, so
    that texts without them need no search.
    """
    kept = [F.col(f"`{c}`") for c in df.columns]
    # Pieces are used several times below, so they are a column of their own.
    cut = df.select(*kept, *[
        _pieces(F.col(f"`{text}`"), p, (signs or {}).get(name, "")).alias(f"_pieces_{name}") for name, p in patterns.items()
    ])
    sized = cut.select(
        *kept,
        *[F.col(f"_pieces_{name}") for name in patterns],
        *[
            F.when(
                F.size(f"_pieces_{name}") > 1, _starts(F.transform(F.col(f"_pieces_{name}"), lambda p: F.length(p)))
            ).alias(f"_starts_{name}")
            for name in patterns
        ],
    )

    def matches(name: str) -> Column:
        pieces, starts = F.col(f"_pieces_{name}"), F.col(f"_starts_{name}")
        found = F.transform(
            F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)),
            lambda i: F.struct(
                F.get(starts, i).alias("start"),
                F.get(starts, i + 1).alias("end"),
                F.get(pieces, i).alias("match"),
                F.substring(F.get(pieces, i - 1), -context, context).alias("before"),
                F.substring(F.get(pieces, i + 1), 1, context).alias("after"),
            ),
        )
        return F.when(F.size(pieces) > 1, found).otherwise(F.array().cast(SPAN_TYPE))

    return sized.select(*kept, *[matches(name).alias(name) for name in patterns])


def labelled(spans: Column, kind: str, rank: int) -> Column:
    """Spans as (start, rank, end, kind), which sorts by start and then by kind."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def joined(spans: Column) -> Column:
    """Sorted ``kind:start:end`` entries with commas between them."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
