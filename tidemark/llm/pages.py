"""The main text of web pages, found by the density of their text.

Every element gets its characters per tag, lowered where much of the text is
links.  The element whose children have the largest sum of densities holds the
article.  The least density on the way from there up to the body is the
threshold: other parts of the body that reach it hold article text too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textscan import pieces

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on within a line of text; all others start a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that never hold article text.
ASIDE = frozenset("""applet aside audio button canvas datalist dialog embed footer form head header iframe input map menu
    meter nav noscript object option progress script select style svg template textarea title video""".split())
#: Words in a class or id that name such parts of a page.
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo related
    replies reply respond share sharing sidebar skip social sponsor sponsored subscribe toolbar widget""".split())
#: Elements that end when one of their own kind begins.
ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}
WHOLE = frozenset(["html", "body", "main", "article"])
#: Whole ids of adverts and reader comments, whose text is as dense as an article's.
PROSE_ASIDES = frozenset("ad ads advert advertisement adverts comment comments disqus replies sponsored".split())
#: Names that say nothing of a whole element: an article's own header holds its title.
HEADERS = frozenset(["header", "masthead"])
#: Elements that are short by nature, so that their density tells nothing.
SHORT = INLINE | frozenset("h1 h2 h3 h4 h5 h6 dt".split())
#: Elements whose id is a link target, often made from the words of a heading, and names no part of the page.
TARGETS = SHORT | WHOLE | {"section"}
#: Characters in a block from which it is prose, whatever the name of what it lies in.
PROSE = 40


def _names_an_aside(name: str) -> bool:
    """Whether a whole class name means an aside, such as "sidebar" or "cookie-notice"."""
    return ASIDE_NAMES.issuperset(name.replace("_", "-").split("-")) and name not in HEADERS


def _named(tag: str, attrs: dict[str, str]) -> tuple[bool, bool]:
    """Whether an element's names make it an aside, and whether they may do so."""
    classes, own, role = (attrs.get(k, "") for k in ("class", "id", "role"))
    if tag in WHOLE:
        return tag == "article" and (classes.strip() in ASIDE_NAMES or role in ASIDE_NAMES), False
    words = re.split("[^a-z0-9]+", classes)
    if tag in TARGETS or "section" in words:
        own = ""
    if role in ASIDE_NAMES or tag not in SHORT and (own in PROSE_ASIDES or any(map(_names_an_aside, classes.split()))):
        return True, False
    return False, not ASIDE_NAMES.isdisjoint(words + re.split("[^a-z0-9]+", own))


class _Page(HTMLParser):
    """The elements of a page in page order, with what they hold themselves."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.aside, self.links = ["#page"], [0], [False], [False]
        #: Elements whose name may be that of an aside, and those in them.
        self.named, self.in_named = [False], [False]
        self.open, self.texts, self.block = [0], [], 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.block += 1
            self._end_open({"p"} if tag != "p" and tag not in ENDS_ITSELF else ENDS_ITSELF.get(tag, set()))
        at = self.open[-1]
        aside, named = (True, False) if tag in ASIDE else _named(tag, {k: v.lower() for k, v in attrs if v}) if attrs else (False, False)
        self.tags.append(tag)
        self.parents.append(at)
        self.aside.append(self.aside[at] or aside)
        self.named.append(named)
        self.in_named.append(self.in_named[at] or named)
        self.links.append(self.links[at] or tag == "a")
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
        elif tag == "br":
            self.texts.append((at, self.block, " "))

    def _end_open(self, tags: set[str]) -> None:
        """End the nearest open element of these kinds, unless a container lies between."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                del self.open[depth:]
                return
            if tag not in INLINE and tag not in ENDS_ITSELF:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                return

    def handle_data(self, data):
        self.texts.append((self.open[-1], self.block, data))


def _last_within(parents: list[int]) -> list[int]:
    """For every element, the last one that lies in it."""
    last = list(range(len(parents)))
    for i in range(len(parents) - 1, 0, -1):
        last[parents[i]] = max(last[parents[i]], last[i])
    return last


def _densities(page: _Page) -> tuple[list[float], list[float], list[bool]]:
    """Each element's density, the sum of its children's, and whether it holds prose.

    What may be an aside by its name counts for itself, not for what it lies in.  Elements
    that are mostly links hold no prose."""
    n = len(page.tags)
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [1] * n, [int(x) for x in page.links]
    blocks: dict[int, int] = {}
    for at, block, text in page.texts:
        if not page.aside[at]:
            size = len(" ".join(text.split()))
            chars[at] += size
            link_chars[at] += size * page.links[at]
            blocks[block] = blocks.get(block, 0) + size
    for i in range(n - 1, 0, -1):
        if not page.aside[i] and not page.named[i]:
            for held in (chars, link_chars, tags, link_tags):
                held[page.parents[i]] += held[i]
    share = link_chars[0] / max(1, chars[0])
    density, sums = [0.0] * n, [0.0] * n
    for i in range(n - 1, -1, -1):
        if chars[i] and not page.aside[i]:
            c, lc = chars[i], link_chars[i]
            base = log(c / max(1, c - lc) * lc + share * c + e)
            density[i] = c / tags[i] * max(0.0, log(max(1.0, c / max(1, lc) * tags[i] / max(1, link_tags[i])) + 1) / base)
        if i and not page.named[i]:
            sums[page.parents[i]] += density[i]
    prose = [False] * n
    if any(page.named):
        for at, block, _ in page.texts:
            prose[at] = prose[at] or blocks.get(block, 0) >= PROSE
        for i in range(n - 1, 0, -1):
            prose[i] = prose[i] and not page.aside[i] and 2 * link_chars[i] <= chars[i]
            prose[page.parents[i]] = prose[page.parents[i]] or prose[i]
    return density, [max(s, d) if not k else s for s, d, k in zip(sums, density, range(n))], prose


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page = _Page(html)
    density, sums, prose = _densities(page)
    last, n = _last_within(page.parents), len(page.tags)
    if not any(d for d, hidden in zip(density, page.in_named) if not hidden):
        return ""
    best = max(range(n), key=lambda i: (sums[i], density[i]) if not page.aside[i] and not page.in_named[i] else (-1.0, 0.0))
    path = [best]
    while path[-1] and page.tags[path[-1]] != "body":
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    # Where the page marks an article around the densest part, its heading belongs to it.
    whole = next((i for i in path if page.tags[i] == "article"), best)
    chosen = [whole]
    for i in range(1, n) if page.tags[whole] != "article" else []:
        if page.parents[i] == path[-1] and density[i] >= threshold and i not in path and not page.named[i]:
            chosen.append(i)
    keep = bytearray(n)
    for i in chosen:
        keep[i:last[i] + 1] = b"\1" * (last[i] + 1 - i)
    # Within the article a name alone makes no aside: its text must be mostly links or scraps too.
    for i in range(1, n):
        if page.named[i] and keep[i] and not prose[i] and (page.tags[i] not in SHORT or page.links[i]):
            keep[i:last[i] + 1] = bytes(last[i] + 1 - i)
    blocks: dict[int, list[str]] = {}
    for at, block, text in page.texts:
        if keep[at] and not page.aside[at]:
            blocks.setdefault(block, []).append(text)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def _texts(batches):
    for batch in pieces(batches, "html"):
        texts = [main_text(html or "") for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article ``text`` of each page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out.  Character references are decoded, white space in
    a block becomes one space and blocks are joined by a line feed.  A null or empty
    page has the empty text; repeated rows stay; other columns are ignored.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(_texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages and its length."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
