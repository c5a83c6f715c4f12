"""Personal data in documents: fixed rules plus candidates scored by boosted trees.

Emails, IP addresses, payment cards and phone numbers that satisfy the fixed
rules are always reported.  Looser patterns propose further candidates, such
as an address written with ``[at]`` and ``[dot]``, a card number with a typing
error or a phone number without its country code.  Boosted trees score a
candidate by its format and the text around it, and a threshold calibrated per
kind decides which are reported as well.

The trees learn from made-up examples of data in disguise and of look-alikes,
so a document is judged alike in whatever table it stands.  They are then
written out as column expressions, so scoring needs no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import unused_name
from canopy.llm.piiexamples import made_up_examples
from canopy.llm.spans import joined, labelled, run_start, with_matches
from canopy.sources.tables import documents

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
RULES = {
    "email": rf"{run_start(_LOCAL)}{_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
    "ip": rf"{run_start('[0-9]')}[0-9]++(?:\.[0-9]++){{3}}+",
    # Whole runs of 12 to 19 digits with at most one blank or hyphen between two.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Further proposals; what a fixed rule finds is left to it.
_AT, _DOT = r"(?:@|\x20?[\[(](?i:at)[\])]\x20?)", r"(?:\.|\x20?[\[(](?i:dot|\.)[\])]\x20?)"
PROPOSALS = {
    "email": rf"{run_start(_LOCAL)}{_LOCAL}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})*+",
    "ip": rf"{run_start('[0-9]')}[0-9]++(?:\x20?[\[(](?i:dot|\.)[\])]\x20?[0-9]++){{3}}+",
    "card": RULES["card"] + r"|(?<![0-9])[0-9]{4}(?:[\x20./_-]{1,3}+[0-9]{4}){3}+(?![0-9])",
    "phone": r"(?<![0-9A-Za-z.-])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?"
    r"[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9A-Za-z-])",
}

# Every match of a kind's rule, or of its proposals, holds one of these characters.
RULE_SIGNS = {"email": "@", "ip": ".", "phone": "+"}
PROPOSAL_SIGNS = {"email": "@[(", "ip": "[("}

EXAMPLES = 6_000
TREES = 10
DEPTH = 4
PRECISION = 0.97


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of the kind's rule passes the checks a pattern cannot state."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _features(kind: Column, s: Column) -> list[Column]:
    """Format and context of one candidate."""
    match, digits = s["match"], _digits(s["match"])
    tests = [
        *[kind == k for k in KINDS],
        match.rlike(r"^\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}$"),
        match.rlike(rf"{_DOT}[A-Za-z]{{2,}}$"),
        match.rlike(r"[\[(]"),
        match.rlike(r"(?:^|[^0-9])(?:[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]|[0-9]{4,})(?:[^0-9]|$)"),
        match.rlike("^[3-6]"),
        (kind == "card") & F.call_function("luhn_check", digits),
        F.substring(s["before"], -1, 1).rlike(r"[\p{L}0-9_=/\"']"),
        F.substring(s["after"], 1, 1).rlike(r"[\p{L}0-9_=/\"']"),
    ]
    cues = [
        "mail|contact|write|from",
        "card|visa|master|amex|pay|credit",
        "tel|phone|call|fax|mobil|cell",
        "host|server|address|ping|login|logged",
        r"order|invoice|isbn|serial|version|section|build|part|ref|\bid\b",
    ]
    return [
        *[test.cast("double") for test in tests],
        *[F.lower(s["before"]).rlike(words).cast("double") for words in cues],
        F.length(match).cast("double"),
        F.length(digits).cast("double"),
    ]


@dataclass
class SpanModel:
    """Trees as nested (feature, threshold, low, high) tuples with their weights, and thresholds in percent."""

    trees: list[tuple[float, object]] = field(default_factory=list)
    thresholds: dict[str, int] = field(default_factory=dict)

    def margin(self, features: list[Column]) -> Column:
        def value(node: object) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            index, threshold, low, high = node
            return F.when(features[index] <= threshold, value(low)).otherwise(value(high))

        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + weight * value(tree)
        return total

    def score(self, features: list[Column]) -> Column:
        """Probability between 0 and 1."""
        return 1 / (1 + F.exp(-2 * self.margin(features)))


def _read_tree(lines: list[str]) -> object:
    """One tree from the indented text that Spark prints for it."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return float(line.split(":")[1])
    _, _, index, _, threshold = line.strip("()").replace("(", "").split()
    low = _read_tree(lines)
    lines.pop(0)
    return int(index), float(threshold), low, _read_tree(lines)


def _confirmed(kind: str, match: Column) -> Column:
    """Whether the whole proposal satisfies the kind's rule."""
    return match.rlike(f"^(?:{RULES[kind]})$") & is_valid(kind, match)


def example_candidates(spark: SparkSession, count: int, seed: int = 1) -> DataFrame:
    """``kind``, ``label``, ``part`` (0 or 1) and ``features`` of the candidates in made-up examples.

    They are proposed just like those of documents.  One partition keeps their
    order, and with it the fitted trees, the same on any cluster.
    """
    rows = spark.createDataFrame(made_up_examples(count, seed), "text string, of string, label double").coalesce(1)
    found = with_matches(rows, "text", {f"found_{k}": p for k, p in PROPOSALS.items()})
    candidates = F.concat(
        *[
            F.transform(
                F.filter(F.col(f"found_{kind}"), lambda s: (F.col("of") == kind) & ~_confirmed(kind, s["match"])),
                lambda s: F.struct(F.lit(kind).alias("kind"), F.array(*_features(F.lit(kind), s)).alias("features")),
            )
            for kind in KINDS
        ]
    )
    part = F.pmod(F.xxhash64("text"), F.lit(2)).alias("part")
    return found.select("label", part, F.explode(candidates).alias("c")).select("c.kind", "label", "part", "c.features")


def fit_span_model(spark: SparkSession, examples: int = EXAMPLES) -> SpanModel:
    """Fit the trees and calibrate one threshold per kind on ``examples`` made-up texts.

    Half of them fit the trees, the other half set the thresholds: the lowest
    score above which ``PRECISION`` of the candidates are personal data.
    """
    table = example_candidates(spark, examples).persist()
    try:
        rows = table.where("part = 0").select(array_to_vector("features").alias("features"), "label")
        fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, cacheNodeIds=False).fit(rows)
        model = read_model(fitted)
        width = fitted.numFeatures
        level = F.floor(model.score([F.get("features", F.lit(i)) for i in range(width)]) * 100)
        scored = table.where("part = 1").groupBy("kind", level.alias("level"))
        levels = scored.agg(F.count("*").alias("n"), F.sum("label").alias("hits")).collect()
    finally:
        table.unpersist()
    for kind in KINDS:
        total = hits = 0.0
        for row in sorted((r for r in levels if r["kind"] == kind), key=lambda r: -r["level"]):
            total, hits = total + row["n"], hits + row["hits"]
            if hits >= PRECISION * total:
                model.thresholds[kind] = row["level"]
    return model


def read_model(fitted: GBTClassificationModel) -> SpanModel:
    """The fitted trees, without thresholds."""
    return SpanModel(
        [(float(w), _read_tree(tree.toDebugString.splitlines()[1:])) for w, tree in zip(fitted.treeWeights, fitted.trees)]
    )


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``base`` and ``added``: arrays of (start, rank, end, kind) spans of every text.

    ``base`` holds what the fixed rules find, per kind leftmost and without
    overlap.  ``added`` holds scored candidates at or above their kind's
    threshold that touch no base span.  Null and empty texts have no spans;
    repeated rows are treated alike; columns named ``base`` or ``added`` are
    replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("base", "added")]
    rules = {kind: unused_name(docs, f"rule_{kind}") for kind in KINDS}
    ruled = with_matches(
        docs.select(*kept),
        text,
        {rules[k]: p for k, p in RULES.items()},
        signs={rules[k]: c for k, c in RULE_SIGNS.items()},
    )
    base = F.concat(
        *[
            labelled(F.filter(F.col(rules[kind]), lambda s: is_valid(kind, s["match"])), kind, rank)
            for rank, kind in enumerate(KINDS)
        ]
    )
    more = {kind: unused_name(docs, f"more_{kind}") for kind in KINDS if kind in model.thresholds}
    proposed = with_matches(
        ruled.select(*kept, F.array_sort(base).alias("base")),
        text,
        {name: PROPOSALS[k] for k, name in more.items()},
        signs={name: PROPOSAL_SIGNS[k] for k, name in more.items() if k in PROPOSAL_SIGNS},
    )
    added = [F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")]
    for kind, name in more.items():
        passing = F.filter(
            F.col(name),
            lambda s: (F.floor(model.score(_features(F.lit(kind), s)) * 100) >= model.thresholds[kind])
            & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
        )
        added.append(labelled(passing, kind, KINDS.index(kind)))
    return proposed.select(*kept, "base", F.array_sort(F.concat(*added)).alias("added"))


def redact(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Replace every found span of ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one replacement named after the first.  All other
    columns, and texts without spans, stay as they are; null and empty texts
    have none, and repeated rows are treated alike.
    """
    columns = docs.columns
    # Columns named like the spans' would be replaced, so the row travels as one column.
    whole = docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("body"))
    found = find_personal_data(whole, model, "body").select("row", "body", F.array_sort(F.concat("base", "added")).alias("spans"))
    body = F.col("body")
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("end"))

    def step(acc: Column, s: Column) -> Column:
        between = F.substring(body, acc["end"] + 1, s["start"] - acc["end"])
        replaced = F.concat(acc["done"], between, F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.when(
            s["start"] < acc["end"],
            F.struct(acc["done"].alias("done"), F.greatest(acc["end"], s["end"]).alias("end")),
        ).otherwise(F.struct(replaced.alias("done"), s["end"].alias("end")))

    def finish(acc: Column) -> Column:
        return F.concat(acc["done"], F.substring(body, acc["end"] + 1, F.length(body)))

    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, finish)).otherwise(body)
    return found.select(*[clean.alias(c) if c == text else F.col(f"row.`{c}`") for c in columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts and checksum of the rule-based spans, and all spans."""
    docs = documents(spark, folder, ["doc_id", "text"])
    found = find_personal_data(docs, fit_span_model(spark))
    return found.select(
        "doc_id",
        *[
            F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
            for kind in KINDS
        ],
        F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        joined(F.concat("base", "added")).alias("spans"),
    )
