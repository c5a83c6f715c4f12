"""Secrets in documents: fixed rules plus credentials that only make sense together.

Assignments of passwords and tokens, access-key identifiers and long hex
strings are always reported.  Weak parts say little alone: a client or account
identifier, a mixed 40-character string, a service address.  They are linked
by position, and a weak identifier or secret is reported only when its
counterpart lies within the same scope; an address needs both near it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import unused_name
from canopy.llm.spans import joined, labelled, run_start, with_matches
from canopy.session import materialize
from canopy.sources.tables import documents

KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("identifier", "secret", "endpoint")
SCOPE = 200

_VALUE = "[A-Za-z0-9+/_.=-]"
_NAME = r"(?i:password|passwd|secret|token|api_?key)[\"']?+\x20*+[:=]\x20*+[\"']?+"
RULES = {
    "assign": _NAME + _VALUE + "++",
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+",
}
WEAK_RULES = {
    "identifier": r"(?i:(?:client|account|user|access|key)[_-]?id|username|login)[\"']?+\x20*+[:=]\x20*+[\"']?+"
    r"[A-Za-z0-9@._-]{4,}+",
    "secret": run_start("[A-Za-z0-9+/=_-]") + r"(?=[A-Za-z+/]*+[0-9])(?=[^A-Z]{0,39}[A-Z])(?=[^a-z]{0,39}[a-z])"
    r"[A-Za-z0-9+/]{40}+(?![A-Za-z0-9+/=_-])",
    "endpoint": r"(?:https?|jdbc:[a-z]++|postgres|mysql|mongodb|redis|amqp|ftp)://[A-Za-z0-9@:._-]{4,}+",
}


def is_valid(kind: str, match: Column) -> Column:
    """Length checks of the fixed rules, applied after matching."""
    if kind == "assign":
        return match.rlike(f"^{_NAME}{_VALUE}{{8}}")
    if kind == "access":
        return F.length(match) >= 16
    return F.lit(True)


def find_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """All columns but ``text``, with ``base`` and ``added`` arrays of (start, rank, end, kind) spans.

    ``base`` holds what the fixed rules find, per kind leftmost and without
    overlap; ``added`` holds weak parts whose counterparts begin or end at most
    ``scope`` characters away and that touch no base span.  Null and empty
    texts have no spans, repeated rows are treated alike, and columns named
    ``base`` or ``added`` are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "base", "added")]
    # The other columns travel as one, so that none can have the name of a helper; it must not be empty.
    row = F.struct(F.lit(0).alias(unused_name(docs, "none")), *[F.col(f"`{c}`") for c in kept])
    patterns = {f"_{k}": p for k, p in (RULES | WEAK_RULES).items()}
    matched = with_matches(docs.select(row.alias("row"), F.col(f"`{text}`").alias("_text")), "_text", patterns, context=0)
    base = F.concat(
        *[
            labelled(F.filter(F.col(f"_{kind}"), lambda s: is_valid(kind, s["match"])), kind, rank)
            for rank, kind in enumerate(KINDS)
        ]
    )
    weak = F.concat(*[labelled(F.col(f"_{kind}"), kind, 3 + i) for i, kind in enumerate(WEAK_KINDS)])
    # Written once: the links below need one fixed row number per document.
    parts = materialize(
        matched.select("row", F.array_sort(base).alias("base"), weak.alias("_weak")).withColumn(
            "_row", F.monotonically_increasing_id()
        ),
        "secret-parts",
    )
    linked = _linked(parts, scope)
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return parts.join(linked, "_row", "left").select(
        *[F.col(f"row.`{c}`") for c in kept], "base", F.coalesce("added", nothing).alias("added")
    )


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak spans with their counterparts in scope, one row per document that has any.

    Parts are joined on the document and a cell of ``scope`` characters; a part
    also enters the cells it can reach, so a join key never holds more parts
    than fit in a few cells.
    """
    role = (
        F.when(F.col("p.kind").isin("identifier", "access"), "id")
        .when(F.col("p.kind") == "endpoint", "place")
        .otherwise("key")
    )
    several = parts.where(F.size("_weak") > 0).where(F.size("_weak") + F.size("base") > 1)
    rows = several.select("_row", F.explode(F.concat("_weak", "base")).alias("p")).select("_row", "p", role.alias("role"))
    low, high = F.floor((F.col("p.start") - scope) / scope), F.floor((F.col("p.end") + scope) / scope)
    # A weak part asks in all cells it touches; every part answers in all cells within reach.
    touched = F.sequence(F.floor(F.col("p.start") / scope), F.floor(F.col("p.end") / scope))
    asking = rows.where(F.col("p.rank") >= len(KINDS)).select(
        "_row", F.col("p").alias("w"), F.col("role").alias("w_role"), F.explode(touched).alias("cell")
    )
    answers = rows.select("_row", F.col("p").alias("o"), F.col("role").alias("o_role"), F.explode(F.sequence(low, high)).alias("cell"))
    near = (F.col("o.start") - F.col("w.end") <= scope) & (F.col("w.start") - F.col("o.end") <= scope)
    apart = (F.col("o.start") >= F.col("w.end")) | (F.col("w.start") >= F.col("o.end"))
    seen = (
        asking.join(answers, ["_row", "cell"])
        .where(near & apart & (F.col("w_role") != F.col("o_role")))
        .groupBy("_row", "w", "w_role")
        .agg(F.bool_or(F.col("o_role") == "id").alias("has_id"), F.bool_or(F.col("o_role") == "key").alias("has_key"))
    )
    complete = (
        ((F.col("w_role") == "id") & F.col("has_key"))
        | ((F.col("w_role") == "key") & F.col("has_id"))
        | ((F.col("w_role") == "place") & F.col("has_id") & F.col("has_key"))
    )
    chosen = seen.where(complete).groupBy("_row").agg(F.array_sort(F.collect_list("w")).alias("_chosen"))
    return chosen.join(several.select("_row", "base"), "_row").select(
        "_row",
        F.filter(
            "_chosen",
            lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])),
        ).alias("added"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts and checksum of the rule-based spans, and all spans."""
    found = find_secrets(documents(spark, folder, ["doc_id", "text"]))
    return found.select(
        "doc_id",
        *[
            F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
            for kind in KINDS
        ],
        F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        joined(F.concat("base", "added")).alias("spans"),
    )
