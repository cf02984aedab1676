"""The main text of web pages, found as a maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score 1.  Tags cost something:
little if they mostly stand inside articles, more if they mostly stand outside.  The
costs come from pages whose authors marked the article with ``<article>`` or ``<main>``; within
such an element every tag costs little.  On a page without such an element tags cost a tenth, since
nothing there says which of them are the article's.
One linear scan finds the contiguous part with the highest sum, and its blocks make the
text.  Menus, site headers, footers, sidebars, notices, adverts, forms and reader
comments never add words, whether they lie inside that part or outside.

White space within a block becomes one space; blocks are joined by line feeds.  Null and
empty pages, and pages without words, give an empty text.  Unclosed and cut-off tags end
where a browser would end them or with the page.  Repeated and null ids stay as they
are; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_batches import bounded_slices
from strata.sources.tables import read_table

#: About so many pages teach the costs of tags.
SAMPLE = 5_000
#: Cost of a tag found only in articles, and what is added if it is found only outside.
LEAST_COST, OUTSIDE_COST = 0.05, 4.0
#: Cost of entering or leaving an article.
BORDER_COST = 10.0
#: What is left of the costs on a page without an article.
UNMARKED = 0.1

ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?:(script|style|title|noscript|template|textarea|svg|iframe|select|object)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z))
    |<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>
    |<[/a-z!?][^>]*(?:>|\Z)
    |([^<]+|<)""", re.I | re.S | re.X)

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(["article", "main"])
#: Elements, and words in class, id and role, that mark what is no part of an article.
ASIDE_TAGS = frozenset("nav footer aside form button dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Words that mark lists of other pages only together with what is listed.
LISTS, LISTED = frozenset(["related", "recommended", "popular"]), frozenset(
    "article articles content items links list news pages posts products reading stories videos".split())
MARKED = re.compile(r"<(?:article|main)\b", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


def stands_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", *ARTICLE) and "comment" not in attributes.lower():
        return False
    words = {w for value in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", value.lower())}
    listing = words & LISTS and (words & LISTED or words <= LISTS)
    return bool(listing or words & ASIDE_WORDS) and not words & {"has", "with", "no"} or bool(HIDDEN.search(attributes))


def read_page(html: str):
    """``(tag, text, in article, new block)`` for each tag and text; of what stands aside only the first tag."""
    aside = ""  # the element that is being passed over, and how often its name is open
    depth = articles = 0
    for match in TOKEN.finditer(html):
        _, closing, tag, attributes, text = match.groups()
        if text is not None:
            if not aside:
                yield "", unescape(text), articles > 0, False
            continue
        tag = (tag or "").lower()
        if not tag:
            continue
        if aside and tag in ARTICLE and not closing and "comment" not in attributes.lower() and aside not in ARTICLE and not articles:
            aside = ""  # an unclosed menu or advert ends where the article begins
        if aside and not (closing and tag in ARTICLE and aside not in ARTICLE):
            if tag == aside:
                depth += -1 if closing else 1
                aside = aside if depth else ""
            continue
        if aside:
            aside, articles = "", max(articles - 1, 0)  # an unclosed element ends with the article around it
        elif not closing and tag not in VOID and stands_aside(tag, attributes, articles > 0):
            aside, depth = tag, 1
        elif tag in ARTICLE:
            articles = max(articles - 1, 0) if closing else articles + 1
        yield tag, "", articles > 0, tag in BLOCKS


def extract(html: str | None, costs: dict[str, float]) -> str:
    """The text of the contiguous part of the page whose words outweigh its tags the most."""
    blocks: list[list[str]] = [[]]
    total = best = 0.0
    start, chosen = 0, (0, 0)
    weight = 1.0 if MARKED.search(html or "") else UNMARKED
    for tag, text, in_article, new_block in read_page(html or ""):
        if new_block and blocks[-1]:
            blocks.append([])
        if tag:
            cost = BORDER_COST if tag in ARTICLE else weight * costs.get(tag, OUTSIDE_COST / 2)
            total -= min(cost, LEAST_COST) if in_article and tag not in ARTICLE else cost
            if tag in ("br", "td", "th"):
                blocks[-1].append(" ")
        elif text:
            blocks[-1].append(text)
            total += len(text.split())
        if total <= 0:
            total = 0.0
            if blocks[-1]:
                blocks.append([])
            start = len(blocks) - 1
        elif total > best:
            best, chosen = total, (start, len(blocks))
    lines = (" ".join("".join(block).split()) for block in blocks[slice(*chosen)])
    return "\n".join(line for line in lines if line)


def learn_costs(pages: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Cost of each tag, from about ``sample`` pages chosen by a hash of ``page_id``.  Tags on
    fewer than one page in a thousand cost what an unknown tag does."""
    share = sample / max(pages.select("page_id").count(), 1)
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches):
        seen = Counter()
        for part in bounded_slices(batches, "html"):
            for html in part.column("html").to_pylist():
                places = {(tag, inside) for tag, _, inside, _ in read_page(html or "") if tag}
                if any(inside for _, inside in places):
                    seen.update(places | {("", True)})
        yield pa.RecordBatch.from_pydict({
            "tag": pa.array([t for t, _ in seen], pa.string()), "inside": pa.array([i for _, i in seen], pa.bool_()),
            "pages": pa.array(seen.values(), pa.int64())})

    counts = chosen.select("html").mapInArrow(count, "tag string, inside boolean, pages long").groupBy("tag").agg(
        F.sum(F.expr("if(inside, pages, 0)")).alias("within"), F.sum("pages").alias("all"))
    labelled = counts.where("tag = ''").agg(F.coalesce(F.max("all"), F.lit(0))).first()[0]
    common = counts.where(F.col("all") * 1000 >= labelled).where("tag <> ''")
    return {r["tag"]: LEAST_COST + OUTSIDE_COST * (1 - r["within"] / r["all"]) for r in common.collect()}


def extract_pages(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page."""

    def run(batches):
        for part in bounded_slices(batches, "html"):
            texts = [extract(html, costs) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    columns = pages.select(F.col("page_id").cast("long"), "url", "html")
    return columns.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_pages(pages, learn_costs(pages)).withColumn("n_chars", F.length("text").cast("long"))
