"""Main text of web pages by removing what a site repeats.

A site's menus, banners and footers stand on many of its pages, so every element
of a page is hashed with all it contains, and Spark counts on how many pages of
the host each hash occurs. What stands on a good share of them is template and is
deleted; so are elements that never hold an article's text, by their tag, role or
class. The article itself (an ``article`` or ``main`` element) is told from the
template by its tag: copied articles recur too, and their text stays. Inside it
only containers found in most articles of the host go. Where far more text stands
around the ``article`` elements than in them, they are teasers beside a story in
plain elements, and the story is the text. Readers' comments are never an article.
A form goes with all it holds, unless it is wrapped around most of the page's text.

Pages with equal text count once, and so do equal articles, however often a host
repeats them. As template is a share of the pages, a host has at most a few times
as many template elements as a page has elements.

White space becomes one space, and so does every boundary between blocks. A null
or empty page has an empty text. A page without a host is read without template
counts. Repeated rows count once and get equal texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import stored

#: No element is template on fewer pages of a host.
MIN_PAGES = 5
#: An element outside the article is template on more than this share of a host's distinct pages.
PAGE_SHARE = 0.2
#: A container inside the article is template in more than this share of a host's distinct articles.
ARTICLE_SHARE = 0.5
#: A page's articles are teasers if the rest of it holds more than so many times their text.
TEASER_RATIO = 2

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
                   "strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("aside div figure ol section table ul".split())
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 "
                           "h6 header hr main menu nav ol p pre section table ul".split())
NEVER_TEXT = frozenset("aside audio button canvas datalist dialog footer head iframe label legend nav noscript object "
                       "script select style svg template textarea title video".split())
BOILERPLATE_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
#: Whole class names and ids. They never drop an article, or an element that holds one.
BOILERPLATE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookie-banner "
                              "cookie-notice cookies main-nav menu modal nav nav-menu navbar navigation newsletter notice "
                              "popup promo related-posts share share-buttons sidebar site-footer site-nav social "
                              "social-links sponsored subscribe".split())
#: Comments inside an article are often articles of their own, which do not make their container one.
COMMENT_NAMES = frozenset("comment comment-list comments comments-area disqus disqus_thread".split())
#: Elements that a start tag can end, or that keep it from ending others around them.
SCOPES = ENDS_PARAGRAPH | frozenset("dd dt li option td th tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class _Element:
    __slots__ = ("tag", "first", "last", "inside", "main", "comment", "link", "drop", "names", "holds_main", "content")

    def __init__(self, tag: str, first: int, names: set[str]):
        self.tag, self.first, self.last, self.names = tag, first, first, names
        self.inside = self.main = self.comment = self.link = self.drop = self.holds_main = False
        self.content: list[str] = []


class Page(HTMLParser):
    """The page's pieces of text, and its elements as ranges of pieces with a hash of all they contain."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.prose: list[int] = []                    # of each piece, the characters outside links
        self.elements: list[tuple[_Element, int]] = []
        self._open: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self._scopes: list[int] = []                  # where in _open the SCOPES are
        if html:
            self.feed(html)
            self.close()
        while self._open:
            self._end()

    def _add(self, piece: str, prose: int = 0) -> None:
        self.pieces.append(piece)
        self.prose.append(prose)

    def _end(self) -> None:
        e = self._open.pop()
        self._open_tags[e.tag] -= 1
        if e.tag in SCOPES:
            self._scopes.pop()
        e.last = len(self.pieces)
        if e.tag not in INLINE:
            self._add(" ")
        digest = hashlib.blake2b("\0".join([e.tag, *e.content]).encode("utf-8", "replace"), digest_size=8).digest()
        if self._open:
            self._open[-1].content.append(digest.hex())
            self._open[-1].holds_main |= e.main or e.holds_main
        if e.last > e.first:
            self.elements.append((e, int.from_bytes(digest, "little", signed=True)))
        e.content = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._add(" ")
        if tag in VOID:
            return
        own = {tag} if tag in ("li", "option", "tr") else {"dt", "dd"} if tag in ("dt", "dd") else \
            {"td", "th"} if tag in ("td", "th") else {"p"} if tag in ENDS_PARAGRAPH else set()
        for depth in reversed(self._scopes) if own else ():
            if self._open[depth].tag in own:
                while len(self._open) > depth:
                    self._end()
                break
            if self._open[depth].tag in ENDS_PARAGRAPH and self._open[depth].tag != "p":
                break
        about = dict(attrs) if attrs else {}
        names = set(f"{about.get('class') or ''} {about.get('id') or '' if tag not in HEADINGS else ''}".lower().split())
        role = (about.get("role") or "").lower()
        e = _Element(tag, len(self.pieces), names)
        e.link = tag == "a"
        e.comment = tag not in INLINE and not COMMENT_NAMES.isdisjoint(names)
        if self._open:
            outer = self._open[-1]
            e.inside = outer.inside or outer.main
            e.link |= outer.link and tag in INLINE
            e.comment |= outer.comment
        e.comment &= tag not in ("html", "body", "main")
        e.main = (tag in ("article", "main") or role == "main") and not e.comment
        e.drop = (tag in NEVER_TEXT or role in BOILERPLATE_ROLES or "hidden" in about or about.get("aria-hidden") == "true"
                  or tag == "header" and not e.inside)
        if tag in SCOPES:
            self._scopes.append(len(self._open))
        self._open_tags[tag] += 1
        self._open.append(e)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)       # a slash ends void elements only

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._open[-1].tag != tag:
                self._end()
            self._end()

    def handle_data(self, data: str) -> None:
        plain = " ".join(data.split())
        self._add(data, 0 if self._open and self._open[-1].link else len(plain))
        if self._open:
            self._open[-1].content.append(plain)

    def named_boilerplate(self, e: _Element) -> bool:
        return not (e.main or e.holds_main or e.tag in ("html", "body")) and (
            e.comment or not BOILERPLATE_NAMES.isdisjoint(e.names))

    def may_recur(self, e: _Element) -> bool:
        """Whether an element can be template: outside the article without holding it, or a container inside."""
        return not e.main and (e.tag in CONTAINERS if e.inside else not e.holds_main and e.tag not in ("html", "body"))

    def candidates(self) -> Iterator[tuple[bool, int, list[int]]]:
        """The hashes that can mark a template: of each article (True, its hash) and of the page around (False, its hash)."""
        around, within = set(), set()
        for e, h in self.elements:                     # an article ends after all it contains
            if e.main and not e.inside:
                yield True, h, sorted(within)
                within = set()
            elif self.may_recur(e):
                (within if e.inside else around).add(h)
        if self.pieces:
            text = " ".join("".join(self.pieces).split()).encode("utf-8", "replace")
            yield False, int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True), sorted(around)

    def _within(self, elements: list[_Element]) -> np.ndarray:
        """Which pieces lie in any of the elements."""
        change = np.zeros(len(self.pieces) + 1, dtype=np.int64)
        np.add.at(change, [e.first for e in elements], 1)
        np.add.at(change, [e.last for e in elements], -1)
        return change[:-1].cumsum() > 0

    def text(self, templates: frozenset[int]) -> str:
        kept = ~self._within([e for e, h in self.elements
                              if e.drop or self.named_boilerplate(e) or h in templates and self.may_recur(e)])
        prose = np.array(self.prose, dtype=np.int64)
        before = np.append(0, (prose * kept).cumsum())
        kept &= ~self._within([e for e, _ in self.elements
                               if e.tag == "form" and 2 * (before[e.last] - before[e.first]) <= before[-1]])
        articles = self._within([e for e, _ in self.elements if e.main and not e.inside and kept[e.first:e.last].any()])
        if articles.any():
            teasers = prose[kept & ~articles].sum() > TEASER_RATIO * prose[kept & articles].sum()
            kept &= ~articles if teasers else articles
        return " ".join("".join([piece if keep else " " for piece, keep in zip(self.pieces, kept.tolist())]).split())


def site_templates(pages: DataFrame) -> DataFrame:
    """Per host of ``pages`` (host, html) the hashes of the elements that recur on it."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(host, *found) for host, html in zip(batch.host, batch.html) for found in Page(html).candidates()],
                               columns=["host", "inside", "of", "hashes"])

    distinct = (pages.filter("host is not null").select("host", "html")
                .mapInPandas(find, "host string, inside boolean, of long, hashes array<long>")
                .groupBy("host", "inside", "of").agg(F.min("hashes").alias("hashes")))
    # A null hash counts the page or article itself.
    counts = stored(distinct.select("host", "inside", F.explode(F.concat("hashes", F.array(F.lit(None).cast("long")))).alias("hash"))
                    .groupBy("host", "inside", "hash").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_PAGES), "site_elements")
    totals = counts.filter("hash is null").select("host", "inside", F.col("n").alias("total"))
    return (counts.filter("hash is not null").join(totals, ["host", "inside"])
            .filter(F.col("n") > F.when(F.col("inside"), ARTICLE_SHARE).otherwise(PAGE_SHARE) * F.col("total"))
            .groupBy("host").agg(F.collect_set("hash").alias("templates")))


def main_text(html: Column, templates: Column) -> Column:
    @F.pandas_udf("string")
    def extract(htmls: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([Page(h).text(frozenset(() if t is None else t)) for h, t in zip(htmls, templates)], dtype=object)

    return extract(html, templates)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with the main ``text`` of each page, in place of a column of that name."""
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    templates = stored(site_templates(pages.select(host.alias("host"), "html")), "site_templates")
    others = [F.col("page").getField(c).alias(c) for c in pages.columns if c.lower() != "text"]
    return (pages.select(host.alias("host"), F.struct("*").alias("page")).join(templates, "host", "left")
            .select(*others, main_text(F.col("page.html"), F.col("templates")).alias("text")))
