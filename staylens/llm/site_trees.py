"""Main text of web pages, with the help of a style tree for each site.

Pages are parsed into blocks of text, each with its path of elements.  The pages of a host are
merged into one tree of paths.  A path is important if what pages show there differs: in its text
(content) or in how often it occurs (presentation), both measured as normalised entropy.  Low
branches, which repeat from page to page, are removed from every page of the host.  Elements that
HTML or their names mark as navigation, adverts and the like don't count as text unless they hold
the page's article.  Inside an article only elements go that are alike on nearly all pages and small
beside the rest of the article, so sections that several articles share stay.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import small_batches, written

INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
PLAIN = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre option".split())  # often left unclosed
SILENT = set("head title script style noscript template button select textarea menu dialog svg iframe object".split())
HIDDEN = SILENT | {"nav", "footer", "aside", "form"}
BODIES = {"article", "main", "form"}  # may hold the text of a page; some sites put all of it in a form
NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
            "menu modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsored".split())

ADVERTS = set("ad ads advert advertisement promo sponsored".split())  # the only names that hide part of a block
ABSENT = {"has", "no", "with", "without"}  # what follows in a name isn't the element itself


def _names(attrs) -> set[str]:
    """The known names in an element's class, id and role, also as parts such as in ``site-footer``."""
    found, marks = set(), dict(attrs)
    for name in " ".join(marks.get(x) or "" for x in ("class", "id", "role")).lower().split():
        for part in re.split("[-_]+", name):
            if part in ABSENT:
                break
            found.add(part)
    return found & NAMES


class _Element:
    """An open or closed element: its path step, whether it hides its text, and how much text it shows."""

    def __init__(self, tag: str, step: str, hides: bool, parent: _Element | None):
        self.tag, self.step, self.hides, self.parent, self.size = tag, step, hides, parent, 0

    def and_around(self):
        element = self
        while element:
            yield element
            element = element.parent


class _Blocks(HTMLParser):
    """Collects blocks as (innermost element, path, whether in an article, text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = _Element("", "", False, None)
        self.stack, self.bodies = [self.page], [self.page]
        self.silent = self.articles = 0
        self.leaf, self.text, self.blocks = "", [], []
        self.advert = None  # an inline advert: its tag, how often it is open, and where it began

    def end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            # In an article, an element is judged as a whole: headings may repeat beside other text.
            leaf = [] if self.articles else [self.leaf]
            path = "/".join([*(x.step for x in self.stack[1:]), *leaf])
            self.blocks.append((self.stack[-1], path, self.articles > 0, text))
        self.text = []

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            if self.advert:
                self.advert[1] += tag == self.advert[0]
            elif attrs and ADVERTS & _names(attrs):
                self.advert = [tag, 1, len(self.stack), self.leaf]
            return
        self.end_block()
        if tag in VOID:
            return
        if tag in PLAIN:
            self.leaf = tag
            if tag == "h1" and self.stack[-1].tag not in HIDDEN | {"header"}:
                self.bodies.append(self.stack[-1])
            return
        names = _names(attrs)
        if self.articles:
            names -= {"header"}
        own_header = tag == "header" and self.articles
        hides = tag in HIDDEN or tag == "header" and not own_header or bool(names) and not own_header and tag not in (
            "html", "body", "article", "main")
        self.stack.append(_Element(tag, tag + "." + (dict(attrs).get("class") or ""), hides, self.stack[-1]))
        if tag in BODIES:
            self.bodies.append(self.stack[-1])
        self.silent += tag in SILENT
        self.articles += tag in ("article", "main")
        self.leaf = ""

    def handle_endtag(self, tag):
        if tag in INLINE:
            if self.advert and tag == self.advert[0]:
                self.advert[1] -= 1
                self.advert = self.advert if self.advert[1] else None
            return
        self.end_block()
        self.leaf = ""
        if self.advert and tag == self.advert[3]:  # the block ends that an unclosed advert began in
            self.advert = None
        if tag in PLAIN or all(tag != x.tag for x in self.stack):
            return
        while True:
            name = self.stack.pop().tag
            self.silent -= name in SILENT
            self.articles -= name in ("article", "main")
            if name == tag:
                break
        if self.advert and len(self.stack) < self.advert[2]:
            self.advert = None

    def handle_data(self, data):
        if not self.silent and not self.advert:
            self.text.append(data)

    def shown(self) -> list[dict]:
        """The blocks that no element hides; elements around the page's largest body of text don't."""
        for element, _, _, text in self.blocks:
            for x in element.and_around():
                x.size += len(text)
                if x.hides:
                    break
        for x in max(self.bodies, key=lambda x: x.size).and_around():
            x.hides = False
        return [{"path": path, "article": article, "text": text} for element, path, article, text in self.blocks
                if not any(x.hides for x in element.and_around())]


def page_blocks(html: str | None) -> list[dict]:
    """The visible blocks of a page in order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.shown()


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               least_importance: float = 0.3, least_in_article: float = 0.1, small: float = 0.1,
               least_pages: int = 5) -> DataFrame:
    """Per page: the id, the address, ``text`` and ``n_chars``.

    White space in a block becomes one space, and so does the border between blocks.  A null or
    empty page has an empty text.  Paths are judged where at least ``least_pages`` pages of the
    host have them.  In articles, a path can only go if it has less than the share ``small`` of the
    article's text on nine of ten pages.  Repeated rows give repeated results, and an empty table an empty one.
    """
    def parse(batches):
        block = pa.struct([("path", pa.string()), ("article", pa.bool_()), ("text", pa.string())])
        for batch in small_batches(batches, rows=256):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(page_blocks, batch.column(2).to_pylist()), pa.list_(block))],
                [id_col, url_col, "blocks"])

    kind, host = pages.schema[id_col].dataType.simpleString(), F.lower(F.regexp_extract(url_col, r"^\w+://([^/?#]+)", 1))
    parsed = written(pages.select(id_col, url_col, F.col(html_col).cast("string").alias("html")).mapInArrow(
        parse, f"`{id_col}` {kind}, `{url_col}` string, blocks array<struct<path:string,article:boolean,text:string>>")
        .withColumn("host", F.coalesce(host, F.lit(""))), "page_blocks")

    def spread(rows: DataFrame, value: str) -> DataFrame:
        """Entropy of a value over the pages that have a path, from 0 (all alike) to 1."""
        counts = rows.groupBy("host", "path", value).agg(
            F.count("*").alias("count"), F.first("article").alias("article"), F.sum("small").alias("small"))
        total, part = F.sum("count"), F.sum(F.col("count") * F.log("count"))
        return counts.groupBy("host", "path").agg(
            total.alias("n"), F.first("article").alias("article"), (F.sum("small") / total).alias("small"),
            F.when(total > 1, (F.log(total) - part / total) / F.log(total)).otherwise(1.0).alias(value))

    length = F.aggregate("blocks", F.lit(0), lambda n, b: n + F.when(b.article, F.length(b.text)).otherwise(0))
    per_page = (parsed.select("host", F.monotonically_increasing_id().alias("page"), length.alias("length"), "blocks")
                .select("host", "page", "length", F.explode("blocks").alias("b"))  # numbered before, or each block is a page
                .select("host", "page", "length", "b.path", "b.article", F.length("b.text").alias("own"), F.xxhash64("b.text").alias("digest"))
                .groupBy("host", "path", "page").agg(
                    F.first("article").alias("article"), F.count("*").alias("layout"),
                    F.sum(F.col("digest").cast("decimal(38,0)")).alias("content"),
                    (F.sum("own") < small * F.first("length")).cast("int").alias("small")))
    importance = spread(per_page, "content").join(spread(per_page, "layout").drop("n", "article", "small"), ["host", "path"])
    least = F.when(F.col("article"), least_in_article).otherwise(least_importance)
    low = importance.where((F.col("n") >= least_pages) & (F.greatest("content", "layout") < least)
                           & (~F.col("article") | (F.col("small") >= 0.9)))
    # Written first, so that the join knows its size: few repeated paths don't move all pages.
    repeated = written(low.groupBy("host").agg(F.collect_set("path").alias("repeated")), "repeated_paths")

    judged = parsed.join(repeated, "host", "left").withColumn("repeated", F.coalesce("repeated", F.array().cast("array<string>")))
    judged = judged.withColumn("own_article", F.exists("blocks", lambda b: b.article & ~F.array_contains("repeated", b.path)))
    shown = F.filter("blocks", lambda b: ~F.array_contains("repeated", b.path) | (b.article & ~F.col("own_article")))
    return (judged.withColumn("text", F.array_join(F.transform(shown, lambda b: b.text), " "))
            .select(id_col, url_col, "text", F.length("text").cast("long").alias("n_chars")))
