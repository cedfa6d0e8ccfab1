"""Main text of web pages as their maximum-scoring run of words and tags.

Words score by the kind of element they stand in and tags score negative, with weights learned from
pages whose content is marked; one linear scan finds the contiguous run of greatest sum.  Adverts,
comments and the like are left out of the text wherever they stand, so they neither add to a run nor
break it; menus, headers and footers of the page itself do break it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legajo.llm.tables import read_corpus_table, text_slices

# Weights are learned from at most about this many pages with marked content, drawn by hash.
TRAINING_PAGES = 1_000

MARKED = {"article", "main"}
# Elements whose text is never part of the main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
# Of these, the ones that frame the content of a page unless an article holds them.
FRAME = {"nav", "header", "footer", "menu"}
REMOVED = {"aside", "frame"}
HIDDEN = r"script|style|template|noscript|iframe|svg|textarea|title"
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup "
             "time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# A class, id or role made up of these words alone names an element's part in the page.
ASIDE_NAMES = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter "
                  "notice pagination popup promo related replies reply search share sharing sidebar signup social "
                  "sponsor sponsored subscribe toolbar widget".split())

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-z][^>]*(?:>|\Z)|[^<]+|<", re.I | re.S)
_HAS_MARKED = re.compile("<(?:article|main)[\\s>]", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def _names_aside(attributes: str) -> bool:
    names = (name for found in _NAMES.findall(attributes) for name in found.strip("\"'").lower().split())
    return any(words and words <= ASIDE_NAMES for words in (set(re.findall("[a-z]+", name)) for name in names))


def page_tokens(page: str) -> Iterator[tuple[str, str, str, bool]]:
    """``(kind, value, place, marked)`` for each tag and text of a page, in order.

    ``place`` is ``aside`` within an element that is no content, ``frame`` if that element frames the
    page, else the nearest block element.  An
    article or main element is content again where only names of its wrappers say otherwise, unless
    an outer article holds it, as with comments and teasers.  ``marked`` tells whether an article or main element holds the token.
    """
    stack: list[tuple[str, str, bool]] = [("body", "body", False)]
    for match in _TOKEN.finditer(page):
        closing, name, attributes = match.group(2, 3, 4)
        if name is None:
            text = match.group()
            if not match.group(1) and not (len(text) > 1 and text[0] == "<"):
                yield "text", text, *stack[-1][1:]
            continue
        name = name.lower()
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                del stack[depth:]
        elif name not in VOID and not attributes.endswith("/") and name not in INLINE:
            if name == "p" and stack[-1][0] == "p":
                stack.pop()
            _, place, marked = stack[-1]
            if name in MARKED:
                within = place in REMOVED and any(outer in ASIDE or outer == "article" for outer, *_ in stack)
            else:
                within = place in REMOVED or name in ASIDE or name not in {"body", "html"} and _names_aside(attributes)
            if not within:
                place = name
            elif place not in REMOVED:
                place = "frame" if name in FRAME and not marked else "aside"
            stack.append((name, place, marked or name in MARKED))
        yield "tag", name, *stack[-1][1:]


def learn_weights(counts: dict[tuple[str, str, bool], int]) -> dict[tuple[str, str], float]:
    """Weights from how often words (by place) and tags (by name) occur inside and outside content.

    Words weigh the log of their odds, tags between -1 (never in content) and 0.
    """
    total = Counter()
    for (kind, _, marked), n in counts.items():
        total[kind, marked] += n
    weights = {}
    for kind, name in {k[:2] for k in counts}:
        inside, outside = ((counts.get((kind, name, m), 0) + 0.5) / (total[kind, m] + 1) for m in (True, False))
        weights[kind, name] = log(inside / outside) if kind == "text" else -outside / (inside + outside)
    return weights


def scored_tokens(page: str, weights: dict[tuple[str, str], float]) -> tuple[list[str], list[float]]:
    """What each token of a page adds to its text, and its score.

    On a page with an article or main element, words outside of it count against a run.
    """
    texts, scores = [], []
    has_marked = _HAS_MARKED.search(page) is not None
    for kind, value, place, marked in page_tokens(page):
        if kind == "tag":
            scores.append(0.0 if place == "aside" else min(weights.get(("tag", value), -0.1), 0.0))
            texts.append("" if value in INLINE else " ")
        elif place == "aside":
            scores.append(0.0)
            texts.append("")
        else:
            value = html.unescape(value)
            weight = weights.get(("text", place), 1.0)
            if place == "frame" or has_marked and not marked:
                weight = min(weight, -1.0)
            scores.append(len(value.split()) * weight)
            texts.append("" if place == "frame" else value)
    return texts, scores


def best_run(scores: list[float]) -> tuple[int, int]:
    """First token and end of the contiguous run of greatest sum; an empty one if no score is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, found = total, (start, k + 1)
    return found


def main_text(page: str, weights: dict[tuple[str, str], float]) -> str:
    """The text of the best run of tokens: blocks in page order, white space as single spaces."""
    texts, scores = scored_tokens(page, weights)
    return " ".join("".join(texts[slice(*best_run(scores))]).split())


def train_page_weights(pages: DataFrame, html_col: str = "html", max_pages: int = TRAINING_PAGES) -> dict:
    """Learn weights from pages that mark their content with an article or main element."""
    marked = pages.select(F.col(html_col).alias("html")).filter(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, max_pages / max(1, marked.count()))
    sample = marked.filter(F.shiftrightunsigned(F.xxhash64("html"), 11) / float(1 << 53) < share)

    def count(batches):
        counts = Counter()
        for part in text_slices(batches, "html"):
            for page in part.column("html").to_pylist():
                for kind, value, place, inside in page_tokens(page):
                    if kind == "text":
                        counts[kind, place, inside] += len(value.split())
                    else:
                        counts[kind, value, inside] += 1
        rows = [(*k, n) for k, n in counts.items() if n]
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names=["kind", "name", "marked", "n"])

    # One row for each element name of the sample.
    total = (sample.mapInArrow(count, "kind string, name string, marked boolean, n long")
             .groupBy("kind", "name", "marked").agg(F.sum("n").alias("n")))
    return learn_weights({(r["kind"], r["name"], r["marked"]): r["n"] for r in total.collect()})


def extract_main_text(pages: DataFrame, weights: dict, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace ``html_col`` by ``text_col``, empty where a page is null or has no main text.

    All other columns and all rows stay, repeated ones too, and an empty table gives an empty result.  Of equally good runs the
    first counts.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches):
        for part in text_slices(batches, html_col):
            texts = [main_text(page, weights) for page in pc.fill_null(part.column(html_col), "").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())],
                                             names=[*kept, text_col])

    return pages.mapInArrow(run, T.StructType([*(pages.schema[c] for c in kept), T.StructField(text_col, T.StringType())]))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_corpus_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_page_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
