"""Main text of web pages by a maximum-scoring subsequence of words and tags.

A page is read as a sequence of words and tags.  Words score positive and tags
negative; a linear scan finds the contiguous stretch with the highest sum, and
the blocks of text in it are the main text.  How much a tag costs, and which
elements hold text that never belongs to an article (menus, adverts, forms,
comments), is learned from pages whose authors marked the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.arrow import column_type, to_arrow_type, to_batch
from canopy.sources.tables import read_table

SAMPLE_PAGES = 5_000
TAG_COST = 0.1
# An element counts as known from this many labelled occurrences.
PRIOR = 5.0

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skip>script|style|noscript|template|svg|title|textarea|select|iframe)\b.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    # A tag that never ends runs to the end of the page, as in browsers.
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements that stay within a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Expected before anything is learned: elements and class words that hold no article text.
ASIDE_NAMES = set("nav header footer aside form button dialog menu".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement banner sponsor sponsored promo comment comments reply replies disqus cookie cookies"
    " consent notice notices alert popup modal newsletter subscribe sidebar side menu nav navigation navbar breadcrumb"
    " breadcrumbs footer header masthead share sharing social related recommended login search form".split()
)
HEADERS = {"header", "masthead"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def elements(page: str) -> Iterator[tuple[str, str, str]]:
    """(text before, kind, element) of every tag; kind is ``open``, ``close``, ``skip`` or ``end``."""
    at = 0
    for m in _TOKEN.finditer(page):
        before, at = page[at : m.start()], m.end()
        name = (m["name"] or "").lower()
        if not name:
            yield before, "skip", ""
        elif m["close"]:
            yield before, "close", name
        else:
            words = sorted({w.lower() for found in _MARKS.findall(m["attributes"]) for w in re.split(r"[\s_-]+", "".join(found)) if w})
            yield before, "open", ".".join([name, *words])
    yield page[at:], "end", ""


@lru_cache(10_000)
def _is_aside(element: str) -> bool:
    name, *words = element.split(".")
    return name in ASIDE_NAMES or not ASIDE_WORDS.isdisjoint(words)


@lru_cache(10_000)
def _is_header(element: str) -> bool:
    """A header that nothing but its being one marks as an aside."""
    name, *words = element.split(".")
    rest = ASIDE_WORDS.intersection(words) - HEADERS
    return not rest and (name in HEADERS or (name not in ASIDE_NAMES and not HEADERS.isdisjoint(words)))


class Outline:
    """Tags of a page and where they stand; elements go by the index of their opening tag, -1 is the page.

    ``holder`` is the element a tag and the text before it stand in, ``owner``
    the element a tag opens or closes.  ``articles`` are the marked articles
    under the fewest expected asides, so neither teasers in a sidebar nor
    comments; ``inside`` tells what they hold.  ``kept`` elements hold an
    article or its heading and are no asides, whatever their names say.
    """

    def __init__(self, page: str) -> None:
        self.tags = list(elements(page))
        self.names = [element.split(".")[0] for _, _, element in self.tags]
        self.holder: list[int] = []
        self.owner: list[int] = []
        # Expected asides around and including an element, and the closest header around it.
        asides, header = {-1: 0}, {-1: -1}
        stack: list[int] = []
        unclosed: Counter = Counter()
        for i, (name, (_, kind, element)) in enumerate(zip(self.names, self.tags)):
            top = owner = stack[-1] if stack else -1
            if kind == "open":
                owner = i
                asides[i] = asides[top] + _is_aside(element)
                header[i] = i if _is_header(element) else header[top]
                if name not in VOID:
                    stack.append(i)
                    unclosed[name] += 1
            elif kind == "close" and unclosed[name]:
                while True:
                    owner = stack.pop()
                    unclosed[self.names[owner]] -= 1
                    if self.names[owner] == name:
                        break
            self.holder.append(top)
            self.owner.append(owner)

        def least(found: list[int]) -> list[int]:
            fewest = min((asides[i] for i in found), default=0)
            return [i for i in found if asides[i] == fewest]

        named = {name: [i for i in asides if i >= 0 and self.names[i] == name] for name in ("article", "main")}
        self.articles = set(least(named["article"]))
        self.inside = {-1: False}
        for i in asides:
            if i >= 0:
                self.inside[i] = self.inside[self.holder[i]] or self.holder[i] in self.articles
        self.kept = set(self.articles)
        titles = least([i for i in asides if self.names[i] == "h1" and self.inside[i]]) if self.articles else []
        for i in [*(self.articles or least(named["main"])), *titles[:1]]:
            i = self.holder[i]
            while i >= 0 and i not in self.kept:
                self.kept.add(i)
                i = self.holder[i]
        for i in asides:
            if i >= 0 and self.inside[i] and self.names[i] in HEADINGS:
                i = header[i]
                while i >= 0 and self.inside[i] and i not in self.kept:
                    self.kept.add(i)
                    i = header[self.holder[i]]

    def label(self, i: int) -> str:
        """What a tag is counted as: all articles are alike, and so are all ends of one kind of element."""
        _, kind, element = self.tags[i]
        return "/" + self.names[i] if kind == "close" else "article" if self.names[i] == "article" else element


class PageModel:
    """Log-odds that an element, and the text in it, lies outside the article."""

    def __init__(self, counts: dict[str, tuple[float, float]]) -> None:
        self.counts = counts

    def odds(self, element: str) -> float:
        inside, outside = self.counts.get(element, (0, 0))
        # The tags of an article bound its text.
        aside = element in ("article", "/article") or _is_aside(element)
        return math.log((outside + (PRIOR if aside else 0) + 0.5) / (inside + (0 if aside else PRIOR) + 0.5))

    def hides(self, outline: Outline, i: int) -> bool:
        """Whether an element holds no article text.

        Within a marked article only the expected names tell.  Elsewhere an
        element without class words may hold anything, and one with other words
        than the expected ones must never have been seen in an article.
        """
        element = outline.tags[i][2]
        if i in outline.kept or outline.names[i] in ("html", "body", "main"):
            return False
        if outline.inside[i] or _is_aside(element):
            return _is_aside(element) and (outline.inside[i] or self.odds(element) > 0)
        return "." in element and not self.counts.get(element, (0, 0))[0] and self.odds(element) > 0

    def main_text(self, page: str) -> str:
        """Blocks of the best region, white space inside them reduced to single blanks, one per line."""
        # One entry per text or tag: its score, its text, and whether it ends a block.
        scores: list[float] = []
        texts: list[str | None] = []
        ends: list[bool] = []
        outline = Outline(page)
        hidden = {-1: False}
        for i, (before, kind, _) in enumerate(outline.tags):
            holder, owner, name = outline.holder[i], outline.owner[i], outline.names[i]
            if words := len(before.split()):
                # Hidden text neither extends a region nor cuts it in two.
                scores.append(0 if hidden[holder] else words)
                texts.append(None if hidden[holder] else before)
                ends.append(False)
            if kind in ("skip", "end"):
                continue
            if kind == "open":
                hidden[i] = hidden[holder] or self.hides(outline, i)
            if hidden[owner]:
                scores.append(0)
            elif outline.inside[owner]:
                scores.append(-TAG_COST)
            else:
                scores.append(-TAG_COST - 2 * max(0.0, self.odds(outline.label(i))))
            texts.append(" " if name == "br" and not hidden[owner] else None)
            ends.append(name not in INLINE)
        low, high = best_region(scores)
        blocks, block = [], []
        for text, end in zip(texts[low:high], ends[low:high]):
            if text is not None:
                block.append(text)
            if end:
                blocks.append("".join(block))
                block = []
        blocks.append("".join(block))
        lines = (" ".join(html.unescape(b).split()) for b in blocks)
        return "\n".join(line for line in lines if line)


def best_region(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous stretch with the highest positive sum, the first of equals; else (0, 0)."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, bounds = total, (start, i + 1)
    return bounds


def _count_elements(page: str) -> Counter:
    """Occurrences of every tag inside and outside the marked article; its own tags lie outside.

    Elements that hold the article count as inside.  Expected asides lie
    outside even within the article, and so does what they hold; only plain
    tags in them are not counted, as they are the same everywhere.
    """
    seen: Counter = Counter()
    outline = Outline(page)
    aside = {-1: False}
    for i, (_, kind, element) in enumerate(outline.tags):
        if kind not in ("open", "close"):
            continue
        owner, within = outline.owner[i], aside[outline.holder[i]]
        if kind == "open":
            aside[i] = within or (i not in outline.kept and _is_aside(element))
        if aside[owner]:
            if kind == "open" and (not within or "." in element):
                seen[element, False] += 1
        else:
            text = outline.inside[owner] or (owner in outline.kept and owner not in outline.articles)
            seen[outline.label(i), text] += 1
    return seen


def fit_page_model(pages: DataFrame, body: str = "html", sample_pages: int = SAMPLE_PAGES) -> PageModel:
    """Learn from about ``sample_pages`` pages with an ``<article>`` element, chosen by a hash of the page.

    Without such pages the model knows only the expected names.
    """
    labelled = pages.select(F.col(f"`{body}`").alias("body")).where(F.lower("body").contains("<article"))
    rows = labelled.count()
    if not rows:
        return PageModel({})
    grain = 1_000_000
    sample = labelled.where(F.pmod(F.xxhash64("body"), F.lit(grain)) < int(grain * min(1.0, sample_pages / rows)))
    fields = [("element", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter = Counter()
            for page in batch.column(0):
                total.update(_count_elements(page.as_py()))
            yield to_batch(((e, inside, n) for (e, inside), n in total.items()), fields)

    counted = sample.mapInArrow(count, "element string, inside boolean, n long").groupBy("element").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("outside"),
    )
    # Elements seen fewer times than the prior weighs would change nothing.
    known = counted.where(F.col("inside") + F.col("outside") >= PRIOR).collect()
    return PageModel({r["element"]: (r["inside"], r["outside"]) for r in known})


def extract_main_text(pages: DataFrame, model: PageModel, key: str = "page_id", body: str = "html") -> DataFrame:
    """One row per page: ``key`` and ``text``, the article's blocks joined by line feeds.

    Null and empty pages, and pages without a region of positive score, have an
    empty text.  Repeated rows are answered each, other columns are not
    returned, and no pages give no rows.
    """
    kind = column_type(pages, key)
    fields = [("key", to_arrow_type(kind)), ("text", pa.string())]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(page.as_py() or "") for page in batch.column(1)]
            yield to_batch(zip(batch.column(0).to_pylist(), texts), fields)

    source = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{body}`").alias("body"))
    return source.mapInArrow(extract, f"key {kind.simpleString()}, text string").withColumnRenamed("key", key)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its address and length in characters."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    # The address travels with the key, so no join is needed.
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    texts = extract_main_text(keyed, fit_page_model(pages), key="page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
