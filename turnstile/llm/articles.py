"""Main text of web pages by the maximum-scoring run of words and tags.

Words score positive and tags negative; how much, pages that mark their article
tell. One linear scan over a page finds the contiguous region with the best sum.
The region's edges are then moved to those of the page element that holds it, so that
short headings and last lines stay, and parts inside that serve the site rather than
the reader (menus, notices, adverts, forms, reader comments) are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from turnstile.llm.frames import first_rows

SAMPLE_PAGES = 500

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|</?[a-z][^<>]*\Z",  # a tag that the end of the page cuts off
    re.S | re.I,
)
HOLDERS = frozenset("html body main article section div td th table aside nav header footer form fieldset dialog menu ul ol dl figure details center".split())
BLOCKS = HOLDERS | frozenset("head p h1 h2 h3 h4 h5 h6 li dt dd tr thead tbody tfoot caption blockquote pre hr figcaption address summary".split())
SITE_TAGS = frozenset("nav footer aside form dialog menu button".split())
SITE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|footer|sidebar|ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?"
    r"|comments?|disqus|respond|replies|related|recommend\w*|shar(?:e|ing)|social|subscribe|newsletter|signup|login|breadcrumbs?"
    r"|pagination|pager|popup|modal|toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])",
    re.I,
)
LAYOUT_NAMES = re.compile(r"(?<![^\s_-])(?:has|no|with|without)[_-]\S*", re.I)  # they tell what is beside the element
READER_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond|replies)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)
MARKED = re.compile(r"role\s*=\s*[\"']?main|itemprop\s*=\s*[\"']?articleBody", re.I)
WORD = "word"


@dataclass
class Holder:
    """A page element that can hold blocks."""

    tag: str
    parent: int
    site: bool
    marked: bool
    article: bool = False  # marked by itself, not by an element around it
    names: str = ""  # if they are those of a part that serves the site


@dataclass
class Block:
    """A stretch of text without a block boundary, and the tags opened since the last one."""

    holder: int
    text: str
    tags: list[str] = field(default_factory=list)
    heading: bool = False


def judge_names(holders: list[Holder], blocks: list[Block]) -> None:
    """Exclude elements with the name of a site part, unless the page's article is inside.

    An element holds the article if it has a marked one and no other stands
    elsewhere, or if it has most of the page's words.
    """
    words, last = [0] * len(holders), list(range(len(holders)))
    for b in blocks:
        words[b.holder] += 0 if holders[b.holder].site else len(b.text.split())
    for i in range(len(holders) - 1, 0, -1):
        words[holders[i].parent] += words[i]
        last[holders[i].parent] = max(last[holders[i].parent], last[i])
    articles = [i for i, h in enumerate(holders) if h.article and words[i]]
    pending = {i for i, h in enumerate(holders) if h.names and not h.site}

    def free(i: int) -> bool:
        while i > 0 and i not in pending:
            i = holders[i].parent
        return i <= 0

    def elsewhere(i: int, article: int) -> bool:
        if i <= article <= last[i]:
            return False
        if article < i <= last[article]:  # around it: is the article's text mostly outside?
            outside = words[article] - words[i]
            return free(article) and outside > (0 if READER_NAMES.search(holders[i].names) else words[i])
        return free(article)

    for i, h in enumerate(holders):
        h.site = h.site or (i > 0 and holders[h.parent].site)
        if i not in pending or h.site:
            continue
        holds = any(i <= a <= last[i] for a in articles)
        most = 2 * words[i] > words[0] and not READER_NAMES.search(h.names)
        if (holds or most) and not any(elsewhere(i, a) for a in articles):
            pending.discard(i)
        else:
            h.site = True


def read_page(html: str) -> tuple[list[Holder], list[Block]]:
    """The page's elements and its blocks in page order."""
    holders, at, blocks = [Holder("page", -1, False, False)], 0, []
    parts: list[str] = []
    tags: list[str] = []
    heading = False

    def close() -> None:
        nonlocal parts, tags
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(at, text, tags, heading))
            tags = []
        parts = []

    done = 0
    for found in MARKUP.finditer(html):
        parts.append(html[done : found.start()])
        done = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            if found["raw"]:
                parts.append(" ")
            continue
        if tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            heading = tag[0] == "h" and tag[1:].isdigit() and not found["end"]
        if not found["end"]:
            tags.append(tag)
        if tag not in HOLDERS:
            continue
        if found["end"]:
            place = at
            while place > 0 and holders[place].tag != tag:
                place = holders[place].parent
            at = holders[place].parent if place > 0 else at
        elif not found["more"].endswith("/"):
            names = " ".join("".join(x) for x in NAMES.findall(found["more"]))
            marked = tag in ("article", "main") or bool(MARKED.search(found["more"]))
            inside = holders[at].marked
            site = tag in SITE_TAGS or (tag == "header" and not inside) or bool(HIDDEN.search(found["more"]))
            names = LAYOUT_NAMES.sub(" ", names)
            named = tag not in ("html", "body", "article", "main") and SITE_NAMES.search(names)
            holders.append(Holder(tag, at, holders[at].site or site, inside or marked, marked, names if named else ""))
            at = len(holders) - 1
    parts.append(html[done:])
    close()
    judge_names(holders, blocks)
    return holders, blocks


def fit_weights(pages: list[str]) -> dict[str, float]:
    """Log-odds of a word and of each tag to lie in a marked article."""
    inside, outside = Counter(), Counter()
    for html in pages:
        holders, blocks = read_page(html)
        if any(h.marked for h in holders):
            for b in blocks:
                counts = inside if holders[b.holder].marked and not holders[b.holder].site else outside
                counts.update(b.tags)
                counts[WORD] += len(b.text.split())
    total_in, total_out, kinds = inside.total(), outside.total(), inside.keys() | outside.keys()
    odds = {k: log((inside[k] + 1) / (total_in + len(kinds)) * (total_out + len(kinds)) / (outside[k] + 1)) for k in kinds}
    # A word always speaks for the text around it, and a tag against it.
    return {k: max(x, 0.1) if k == WORD else min(x, -0.5) for k, x in odds.items()} or {WORD: 1.0}


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum."""
    best, region, total, start = float("-inf"), (0, 0), 0.0, 0
    for i, x in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += x
        if total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The page's article, blocks joined by an empty line; empty if there is none.

    The scan goes over the whole page. Words of parts that serve the site do not count,
    so such a part can lie inside the best region but not attract it.
    """
    holders, blocks = read_page(html or "")
    if not blocks:
        return ""
    word = weights.get(WORD, 1.0)
    words = [0 if holders[b.holder].site else len(b.text.split()) for b in blocks]
    scores = [word * n + sum(weights.get(t, -1.0) for t in b.tags) for n, b in zip(words, blocks, strict=True)]
    start, end = best_region(scores)

    def above(holder: int) -> list[int]:
        path = []
        while holder >= 0:
            path.append(holder)
            holder = holders[holder].parent
        return path

    paths = [above(b.holder) for b in blocks]
    shared = set(paths[start]).intersection(*paths[start:end])
    around = [h for h in paths[start] if h in shared]
    inside = lambda h: [i for i, p in enumerate(paths) if h in p]
    marked = [h for h in around if holders[h].marked]
    if marked:
        chosen = inside(marked[-1])
    elif holders[around[0]].tag in ("page", "html", "body"):
        # Elements of the page that the region has entered belong to it as a whole.
        entered = lambda i: [h for h in paths[i] if h not in around]
        same = lambda i, k: bool(entered(i)) and entered(i)[-1:] == entered(k)[-1:]
        while start > 0 and (blocks[start - 1].heading or same(start, start - 1)):
            start -= 1
        while end < len(blocks) and same(end - 1, end):
            end += 1
        chosen = list(range(start, end))
    else:
        # Go on to the element around it while what that adds is text rather than markup.
        chosen = inside(around[0])
        for h in around[1:]:
            wider = inside(h)
            added = [i for i in wider if i not in set(chosen)]
            if holders[h].tag in ("page", "html", "body") or sum(scores[i] for i in added if not blocks[i].heading) < 0:
                break
            chosen = wider
    return "\n\n".join(blocks[i].text for i in chosen if not holders[blocks[i].holder].site)


def extract_articles(pages: DataFrame, sample: int = SAMPLE_PAGES) -> DataFrame:
    """``pages`` with ``text``, the main text of column ``html``.

    The weights come from up to ``sample`` pages that mark their article with an
    element of its own. Null and empty pages, and pages without words, give an
    empty text. Pages of any length are read whole; repeated rows stay repeated.
    """
    marked = pages.filter(F.col("html").rlike("(?i)<(article|main)\\b")).select("html")
    shown = first_rows(marked, F.xxhash64("html"), sample).collect()  # bounded by ``sample``
    weights = fit_weights([r[0] for r in shown])

    @F.pandas_udf(StringType())
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(lambda x: main_text(x, weights))

    return pages.withColumn("text", extracted("html"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = extract_articles(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
