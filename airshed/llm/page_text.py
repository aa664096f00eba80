"""Main text of web pages, found by what the pages of a site have in common.

Menus, adverts and footers repeat from page to page, articles don't.  The DOMs of a
host's pages are merged into one site style tree, whose nodes are the places that
elements have in the pages (tags and class names on the way down).  Each node gets two
entropies, both as a share of what its number of pages allows:

* presentation: how much the layout of its children varies between pages
* content: how much its texts vary; a text on every page has importance 0, one found on
  a single page has importance 1, and a branch has the mean over its different texts

A branch whose importance, the greater of the two, is low is removed from every page.
The trees of all hosts are merged once more, because a host with few pages shows little
repetition; a branch must be important in both trees.  Copies of a page count once.

Some parts vary like an article without being one: reader comments, forms, related
links.  They are known by their tag or by what their class names say.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.workspace import Workspace

#: Branches below this importance are removed.
LEAST_IMPORTANCE = 0.8
#: Elements nested deeper share the node of the last one above them.
MOST_DEPTH = 40

#: Elements that hold no text for readers.
HIDDEN = {"script", "style", "noscript", "template", "iframe", "object", "svg", "math", "canvas", "audio", "video", "title", "textarea", "select", "button"}
#: Elements that by their meaning are not part of an article.
ASIDE = {"nav", "aside", "footer", "form", "dialog", "menu"}
#: Words in class names, ids and roles of parts that are not the article.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pager", "pagination", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words that turn a class name into a statement about the page, such as ``no-sidebar``.
LAYOUT_WORDS = {"has", "no", "with", "without"}
#: Elements within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "output", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: What an opening tag closes if it is still open, looking no further out than the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, set()),
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

MARKUP = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
SPACES = re.compile(r"\s+")


class Block(NamedTuple):
    """A run of text and the element that holds it."""

    element: Element
    text: str


class Element:
    """An open or closed element of a page; ``node`` is its place in the site style tree."""

    __slots__ = ("aside", "children", "node", "parent", "path", "tag")

    def __init__(self, tag: str, names: str, parent: Element | None) -> None:
        self.tag, self.parent, self.children = tag, parent, []
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())) if names else set()
        root = parent is None or tag in ("html", "body", "main", "article")
        inside = parent is not None and parent.aside
        self.aside = inside or tag in ASIDE or (not root and bool(words & ASIDE_WORDS) and not words & LAYOUT_WORDS)
        if tag == "header" and not self.aside:
            self.aside = not self._within("article", "main")
        if parent is not None and len(parent.path) >= MOST_DEPTH:
            self.node, self.path = parent.node, parent.path
            return
        label = f"{tag}.{'.'.join(sorted(words))}"
        self.node = xxhash.xxh64_intdigest(label, seed=0 if parent is None else parent.node & 0xFFFFFFFF) - (1 << 63)
        self.path = (*(parent.path if parent else ()), self.node)
        if parent is not None:
            parent.children.append(label)

    def _within(self, *tags: str) -> bool:
        above = self.parent
        while above is not None and above.tag not in tags:
            above = above.parent
        return above is not None


def read_page(html: str) -> tuple[list[Block], list[Element]]:
    """Blocks of text and block elements of a page, both in page order.

    White space in a block is one space.  Unclosed elements end where the next block or the page does.  Text of
    hidden elements is left out.
    """
    blocks: list[Block] = []
    elements = [Element("html", "", None)]
    stack, text, at = [elements[0]], [], 0

    def flush() -> None:
        joined = SPACES.sub(" ", "".join(text)).strip()
        text.clear()
        if joined:
            blocks.append(Block(stack[-1], joined))

    def close(tags: set[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    while found := MARKUP.search(html, at):
        text.append(unescape(html[at : found.start()]))
        at = found.end()
        closing, tag, names = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        if tag in HIDDEN:
            if not closing and not names.endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            text.append(" ")
            continue
        if tag == "br" or tag == "wbr":
            text.append(" " if tag == "br" else "")
            continue
        flush()
        if tag in VOID or tag == "html":
            continue
        if closing:
            close({tag}, {"td", "th"} if tag not in ("table", "tr", "tbody", "thead", "tfoot", "body") else set())
            continue
        close({"p"}, {"td", "th", "li", "dd", "blockquote"} - {tag})
        if tag in CLOSES:
            close(*CLOSES[tag])
        named = " ".join(NAMING.findall(names)) if "=" in names else ""
        stack.append(Element(tag, named, stack[-1]))
        elements.append(stack[-1])
    text.append(unescape(html[at:]))
    flush()
    return blocks, elements


#: What an observation counts: the page itself, a layout of children, a text, or the place of a node in the tree.
PAGE, LAYOUT, TEXT, PLACE = range(4)
OBSERVATION = "site long, node long, kind int, feature long, page long, path array<long>"


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _observe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page (``site``, ``html``) shows of the nodes of its site's tree."""
    for batch in batches:
        rows, places = [], {}
        for site, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            blocks, elements = read_page(html or "")
            page = _hash(max((b.text for b in blocks), key=len, default=""))
            found = {(e.node, PAGE, 0) for e in elements}
            found |= {(e.node, LAYOUT, _hash(" ".join(e.children))) for e in elements}
            found |= {(b.element.node, TEXT, _hash(b.text)) for b in blocks}
            places |= {e.node: e.path for e in elements}
            rows += [(site, *seen, page, None) for seen in found]
        rows += [(None, node, PLACE, None, None, path) for node, path in places.items()]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [f.split()[0] for f in OBSERVATION.split(", ")])


def node_importance(counts: DataFrame, places: DataFrame) -> DataFrame:
    """``importance`` of every node of every tree (``site``, ``node``).

    ``counts`` holds the number of pages ``n`` per ``site``, ``node``, ``kind`` and ``feature``; ``places`` the path to
    each node from the root.  A node found on one page only has importance 1.
    """
    n, log_n = F.col("n"), F.ln("n")

    def of(kind: int, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0.0))

    nodes = counts.groupBy("site", "node").agg(
        F.ln(F.max(F.when(F.col("kind") == PAGE, n))).alias("most"),
        of(TEXT, F.lit(1)).alias("texts"), of(TEXT, log_n).alias("text_logs"),
        of(LAYOUT, n).alias("layouts"), of(LAYOUT, n * log_n).alias("layout_logs"))
    alone = F.col("most") == 0
    content = F.when(alone, F.col("texts")).otherwise(F.col("texts") - F.col("text_logs") / F.nullif("most", F.lit(0.0)))
    layout = F.when(alone, 1.0).otherwise((F.ln("layouts") - F.col("layout_logs") / F.col("layouts")) / F.nullif("most", F.lit(0.0)))
    judged = nodes.select("site", "node", "texts", content.alias("content"), layout.alias("layout"))
    inner = judged.join(places, "node").select("site", F.explode("path").alias("node"), "texts", "content")
    branches = inner.groupBy("site", "node").agg((F.sum("content") / F.nullif(F.sum("texts"), F.lit(0.0))).alias("content"))
    return judged.select("site", "node", "layout").join(branches, ["site", "node"]).select("site", "node", F.greatest("content", "layout").alias("importance"))


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main text of each page (``page_id``, ``url``, ``html``, ``low``: nodes to remove)."""
    for batch in batches:
        texts = []
        for html, low in zip(batch.column("html").to_pylist(), batch.column("low").to_pylist(), strict=True):
            low = frozenset(low or ())
            blocks, _ = read_page(html or "")
            texts.append("\n\n".join(b.text for b in blocks if not b.element.aside and low.isdisjoint(_judged(b.element))))
        lengths = pa.array(map(len, texts), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])


def _judged(element: Element) -> tuple[int, ...]:
    """Nodes whose importance decides on a text: those below the body; a heading goes with the part that it heads."""
    path = element.parent.path if element.tag in HEADINGS else element.path
    return path[2:]


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text``, ``n_chars``.

    Blocks of text are joined by an empty line.  A null, empty or markup-only page gives an empty text.  Pages
    without a host in their URL form one site.  Repeated rows each get a result; an empty table gives no rows;
    other columns are not read.
    """
    work = Workspace(pages.sparkSession, "page-text")
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    pages = pages.select("page_id", "url", "html", F.xxhash64(F.coalesce(host, F.lit(""))).alias("site"))
    seen = work.store(pages.select("site", "html").mapInArrow(_observe, OBSERVATION))
    places = work.store(seen.where(F.col("kind") == PLACE).groupBy("node").agg(F.first("path").alias("path")))
    counts = work.store(seen.where(F.col("kind") != PLACE).groupBy("site", "node", "kind", "feature").agg(F.count_distinct("page").alias("n")))
    everywhere = counts.groupBy("node", "kind", "feature").agg(F.sum("n").alias("n")).withColumn("site", F.lit(0))
    overall = node_importance(everywhere, places).select("node", F.col("importance").alias("overall"))
    judged = node_importance(counts, places).join(overall, "node")
    low = judged.where(F.least("importance", "overall") < LEAST_IMPORTANCE).groupBy("site").agg(F.collect_list("node").alias("low"))
    texts = pages.join(work.store(low), "site", "left").select("page_id", "url", "html", "low")
    return work.result(texts.mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of the ``pages`` table."""
    return main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
