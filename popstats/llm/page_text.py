"""Main text of web pages, by a style tree for each site.

The pages of a host are merged into one tree: elements of the same path of
tags, classes and roles are one style node. A node whose content is the same
on page after page tells nothing about a page, so its entropy over the host's
pages is low. Branches of low importance are taken out of every page, and with them
the parts that name themselves as menus, notices, adverts or comments. How
long a part is never decides whether it stays.
"""

from __future__ import annotations

import html
import re
from collections.abc import Container, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.llm.common import PAGES, stored
from popstats.sources.tables import read_table

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup or isn't read.
RAW = frozenset("script style textarea title noscript iframe template svg math select".split())
#: Elements that run along inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var br wbr img".split()
)
#: Elements beside the article.
ASIDE = frozenset("head nav header footer aside button dialog menu".split())
#: Words of a class, an id or a role that name a part beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer header menu modal nav navbar navigation newsletter notice pager pagination popup promo related"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: An element that a new one of these kinds closes if it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Names of the readers' comments.
COMMENTS = frozenset("comment comments disqus disqus_thread".split())
#: First and last words of names that say how a page is laid out, as in "no-sidebar" or "comment-open".
LAYOUT_FIRST = frozenset("has no with without".split())
LAYOUT_LAST = frozenset("closed layout open".split())
#: Words in the names of article elements that only point to another page.
TEASERS = frozenset("card preview teaser tile".split())
CONTAINERS = frozenset("ul ol dl table article section div body main blockquote".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def words_of(name: str) -> list[str]:
    return re.split("[_-]+", name)


@lru_cache(1 << 16)
def is_aside(names: str) -> bool:
    """Whether one of an element's names stands for a part beside the article."""
    for words in map(words_of, names.lower().split()):
        layout = words[0] in LAYOUT_FIRST or words[-1] in LAYOUT_LAST or words[:2] == ["content", "sidebar"]
        if not layout and not ASIDE_WORDS.isdisjoint(words):
            return True
    return False


class Element:
    """An open element.

    ``asides`` are the elements from the outermost to this one that are forms or named as beside the article. They are
    hidden unless they turn out to be ``around`` the page's article. ``article`` is the outermost article or main
    element that this one is in.
    """

    __slots__ = ("tag", "path", "hidden", "asides", "article", "around", "teaser")

    def __init__(self, tag: str, names: str, style: str, parent: Element | None):
        self.tag = tag
        self.path = f"{parent.path}>{tag}" if parent else tag
        # An id is often one page's own, so it isn't part of the style.
        if style:
            self.path += "." + ".".join(style.split())
        self.hidden = bool(parent and parent.hidden) or tag in ASIDE
        self.asides: tuple[Element, ...] = parent.asides if parent else ()
        self.article: Element | None = parent.article if parent else None
        self.around = self.teaser = False
        # The classes of the outermost elements describe the layout, not a part of it.
        if names and tag not in ("html", "body", "main"):
            self.hidden = self.hidden or not COMMENTS.isdisjoint(names.lower().split())
            self.teaser = tag == "article" and any(not TEASERS.isdisjoint(words_of(x)) for x in names.lower().split())
        if tag == "form" or names and tag not in ("html", "body", "main") and is_aside(names):
            self.asides += (self,)
        if tag in ("article", "main") and not self.article:
            self.article = self

    def shown(self) -> bool:
        return not self.hidden and all(x.around for x in self.asides)


def mark_around(tag: str, stack: list[Element]) -> None:
    """Note which open elements are around the article, now that one of the kind ``tag`` opens in them.

    These hold the page's main element or the first heading of an article. A
    form that holds an article, a menu, a header or a footer is around the whole page.
    """
    if tag == "main" or tag == "h1" and stack[-1].article:
        for element in stack[-1].asides:
            element.around = True
    elif tag in ("article", "nav", "header", "footer"):
        for element in stack[-1].asides:
            element.around = element.around or element.tag == "form"


def visible_blocks(page: str) -> list[tuple[str, str]]:
    """Path and text of each block of a page's article that isn't named as beside it, in order.

    A block is the text between two block-level tags. The article is the main
    element or the only article element that isn't a teaser. On a page
    without one, or with several, all blocks count.
    """
    # The texts of each block with the elements they are in, and the block-level element around them.
    found: list[tuple[Element, list[tuple[Element, str]]]] = []
    parts: list[tuple[Element, str]] = []
    articles: list[Element] = []
    stack = [Element("", "", "", None)]
    at = 0

    def close_block() -> None:
        nonlocal parts
        if parts:
            found.append((owner, parts))
            parts = []

    def add(text: str) -> None:
        nonlocal owner
        if text and not stack[-1].hidden and (parts or not text.isspace()):
            if not parts:
                owner = next(x for x in reversed(stack) if x.tag not in INLINE)
            parts.append((stack[-1], text))

    owner = stack[0]
    while at < len(page):
        opening = page.find("<", at)
        if opening < 0:
            add(page[at:])
            break
        add(page[at:opening])
        if page.startswith("<!--", opening):
            end = page.find("-->", opening + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        if page.startswith(("<!", "<?"), opening):
            end = page.find(">", opening)
            at = end + 1 if end >= 0 else len(page)
            continue
        match = TAG.match(page, opening)
        if not match:
            unfinished = re.match(r"</?[a-zA-Z]", page[opening : opening + 3])
            end = page.find(">", opening) if unfinished else opening
            if not unfinished:
                add("<")
            at = end + 1 if end >= 0 else len(page)
            continue
        closing, tag, attributes = match[1], match[2].lower(), match[3]
        at = match.end()
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE and tag not in RAW:
            close_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
        elif tag in RAW:
            end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            if tag not in INLINE:
                closes = CLOSES.get(tag, ()) if tag in CLOSES else {"p"}
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag in closes or stack[depth].tag == "p":
                        del stack[depth:]
                    elif stack[depth].tag in CONTAINERS:
                        break
            named = [(kind.lower(), x or y or z) for kind, x, y, z in NAMES.findall(attributes)] if attributes else []
            style = " ".join(name for kind, name in named if kind != "id")
            mark_around(tag, stack)
            stack.append(Element(tag, " ".join(name for _, name in named), style, stack[-1]))
            if stack[-1].article is stack[-1]:
                articles.append(stack[-1])
    close_block()
    articles = [x for x in articles if not x.teaser and x.shown()]
    articles = [x for x in articles if x.tag == "main"] or articles
    kept = []
    for element, own in found:
        if len(articles) != 1 or element.article is articles[0]:
            text = " ".join(html.unescape("".join(text for x, text in own if x.shown())).split())
            if text:
                kept.append((element.path, text))
    return kept


def blocks(page: str, removed: Container[str] = ()) -> list[tuple[str, str]]:
    """Path and text of each block of a page's main text, without those of the ``removed`` paths."""
    return [x for x in visible_blocks(page) if x[0] not in removed]


def host_of(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^/]*//([^/?#]*)", 1)), F.lit(""))


def digest(texts: Iterable[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(texts)) - (1 << 63)


def low_branches(pages: DataFrame, least: float) -> DataFrame:
    """``page_id`` and the ``paths`` of its blocks that matter less than ``least`` on their host.

    A style node's importance is the entropy of its content over the host's
    pages that have it, divided by the entropy it had if each page's were
    different. Pages of the same content count as one, so copies of a page
    don't make its text look repeated.
    """

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            columns = (batch.column(c).to_pylist() for c in ("page_id", "host", "html"))
            for page_id, host, page in zip(*columns):
                found = visible_blocks(page or "")
                whole = digest(text for _, text in found)
                texts: dict[str, list[str]] = {}
                for path, text in found:
                    texts.setdefault(path, []).append(text)
                rows += [(page_id, host, whole, path, digest(own)) for path, own in texts.items()]
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            arrays = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.record_batch(arrays, ["page_id", "host", "whole", "path", "content"])

    schema = "page_id long, host string, whole long, path string, content long"
    nodes = stored(pages.mapInArrow(contents, schema), "style_nodes")
    counts = nodes.select("host", "whole", "path", "content").distinct().groupBy("host", "path", "content").count()
    n, spread = F.sum("count"), F.sum(F.col("count") * F.log2("count"))
    entropy = counts.groupBy("host", "path").agg((F.log2(n) - spread / n).alias("entropy"), n.alias("n"))
    low = entropy.where((F.col("n") > 1) & (F.col("entropy") < F.log2("n") * least)).select("host", "path")
    # Stored, so that Spark may split the join where very many pages of a host share a path.
    low = stored(low, "low_nodes")
    return nodes.join(low, ["host", "path"]).groupBy("page_id").agg(F.collect_set("path").alias("paths"))


def main_text(pages: DataFrame, least: float = 0.1) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Character references are decoded, white space inside a block is one
    space, and blocks are joined by line breaks. A null page gives an empty
    text. Repeated pages are each returned; pages without a URL form one host;
    other columns are ignored.
    """
    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host_of("url").alias("host"), "html")
    # Stored, as a small table is then joined without moving the pages.
    removed = stored(low_branches(columns, least).withColumnRenamed("page_id", "own_id"), "low_branches")
    marked = columns.join(removed, F.col("page_id") == F.col("own_id"), "left").select("page_id", "url", "html", "paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, paths in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist()):
                texts.append("\n".join(text for _, text in blocks(page or "", frozenset(paths or ()))))
            lengths = pa.array(map(len, texts), pa.int64())
            arrays = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), lengths]
            yield pa.record_batch(arrays, ["page_id", "url", "text", "n_chars"])

    return marked.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages of a data folder."""
    return main_text(read_table(spark, root, PAGES))
