"""Main text of web pages, without what a site repeats around it.

Every element that groups others (``div``, ``nav``, ``ul`` and so on) is hashed
with all it contains.  Spark counts how many different texts of a host surround
each hash; elements that recur in many texts are the site's template and are cut.
Elements whose tag or class says that they are menus, adverts, notices, forms or
comments go too.  If the page marks its article, only that is text.  Class names
count as a whole: ``sidebar`` and ``site-sidebar`` mark one, ``has-sidebar`` doesn't.

An article that itself recurs, as on mirrored pages, is content, not template, and
so is all that holds it.  Within an article, an element counts only where it has at
most half of the text: a story under changing bylines is no template.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.llm.joins import small_side
from ratesignals.session import materialize, ship_package

#: An element is template if at least so many different texts of its host surround it,
#: or half of the host's texts, but no fewer than ``TEMPLATE_LEAST``, on hosts with few pages.
TEMPLATE_PAGES = 10
TEMPLATE_LEAST = 3

# A tag ends before the next `<` outside quotes, so that unclosed tags cost no more than their own length.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/><]*+)((?:"[^"]*+"|'[^']*+'|[^><"']++)*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"[\x20\x09-\x0D\xa0]+")

#: Elements that never hold text of the page.
SKIPPED = {"script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "head", "title",
           "nav", "aside", "footer", "form", "button", "select", "textarea", "menu", "dialog"}
#: Elements whose content is raw up to their end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
#: Elements that have no content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements within a line; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that may be template.
GROUPS = {"div", "section", "header", "ul", "ol", "dl", "table", "figure", "nav", "aside", "footer", "form", "article", "main"}
#: Elements that hold an article; they are never template.
ARTICLES = {"article", "main"}
#: Words in a class, id or role that mark an element as no part of the text.
LABELS = {"ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "menu", "nav", "navbar", "navigation", "breadcrumb",
          "breadcrumbs", "sidebar", "footer", "masthead", "cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "newsletter",
          "subscribe", "share", "social", "related", "comment", "comments", "disqus", "pagination"}
#: Words that may stand beside those in a name such as ``site-footer`` or ``share-buttons``.
FRAMES = {"site", "page", "main", "global", "top", "bottom", "left", "right", "primary", "secondary", "user", "reader", "box", "bar", "block",
          "area", "slot", "unit", "wrapper", "wrap", "container", "section", "widget", "list", "links", "buttons", "posts", "articles", "thread"}


@dataclass
class Element:
    tag: str
    start: int
    end: int = 0
    skipped: bool = False
    article: bool = False
    hash: int = 0
    children: list[Element | tuple[int, int]] = field(default_factory=list)


def _labelled(attributes: str) -> bool:
    for found in _NAMES.finditer(attributes):
        for name in "".join(filter(None, found.groups())).lower().split():
            words = set(re.split(r"[^a-z0-9]+", name)) - {""}
            if words & LABELS and words <= LABELS | FRAMES:
                return True
    return False


def parse(page: str) -> Element:
    """The page's elements with their places; text parts are ``(start, end)``.

    A missing end tag is closed by its parent's, and ``p`` and ``li`` by the next of their kind.
    """
    root = Element("", 0, len(page))
    stack, at = [root], 0
    depths: dict[str, list[int]] = defaultdict(list)  # where each tag is open, and where any block that may end a paragraph is

    def close(depth: int, end: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            element.end = end
            depths[element.tag].pop()
            if element.tag in GROUPS or element.tag in ("p", "li"):
                depths[_ANY].pop()
            if element.article:
                depths[_ARTICLE].pop()

    while (token := _TOKEN.search(page, at)) is not None:
        if token.start() > at:
            stack[-1].children.append((at, token.start()))
        at, tag = token.end(), (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            if depths[tag]:
                close(depths[tag][-1], at)
            continue
        if tag in ("p", "li") or tag not in INLINE and stack[-1].tag == "p":
            nearest = depths[_ANY][-1] if depths[_ANY] else 0
            if tag == "li" and stack[nearest].tag == "p" and len(depths[_ANY]) > 1 and stack[depths[_ANY][-2]].tag == "li":
                nearest = depths[_ANY][-2]
            if stack[nearest].tag == ("li" if tag == "li" else "p"):
                close(nearest, token.start())
        inside = bool(depths[_ARTICLE])
        element = Element(tag, token.start(), at, article=tag in ARTICLES and not inside)
        element.skipped = tag in SKIPPED or tag == "header" and not inside or not element.article and tag not in ("html", "body") and _labelled(token[3])
        stack[-1].children.append(element)
        if tag in RAW:
            end = _RAW_ENDS[tag].search(page, at)
            at = element.end = end.end() if end else len(page)
        elif tag not in VOID and not token[3].endswith("/"):
            depths[tag].append(len(stack))
            if tag in GROUPS or tag in ("p", "li"):
                depths[_ANY].append(len(stack))
            if element.article:
                depths[_ARTICLE].append(len(stack))
            stack.append(element)
    if at < len(page):
        stack[-1].children.append((at, len(page)))
    close(1, len(page))
    return root


_ANY, _ARTICLE = "<any>", "<article>"  # no tag has such a name
_RAW_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW}


def _shown(root: Element) -> Iterator[Element | tuple[int, int]]:
    """Elements and texts that no skipped element holds, in page order."""
    waiting: list[Element | tuple[int, int]] = [root]
    while waiting:
        item = waiting.pop()
        yield item
        if isinstance(item, Element):
            waiting.extend(c for c in reversed(item.children) if isinstance(c, tuple) or not c.skipped)


def _articles(root: Element) -> list[Element]:
    return [e for e in _shown(root) if isinstance(e, Element) and e.article]


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def hash_groups(page: str, root: Element) -> list[Element]:
    """Hashes every shown element that may be template, innermost first.

    An element's hash covers its markup and text, with the hashes of the elements
    within it in their places, so each part of the page is read once.
    """
    groups = [e for e in _shown(root) if isinstance(e, Element) and e.tag in GROUPS]
    later: list[Element] = []  # hashed elements that no other holds so far, the first on top
    for element in reversed(groups):
        at, parts = element.start, []
        while later and later[-1].start < element.end:
            inner = later.pop()
            parts += page[at:inner.start], f"<{inner.hash}>"
            at = inner.end
        element.hash = _hash(_SPACE.sub(" ", "".join(parts) + page[at:element.end]))
        later.append(element)
    return groups


class PageTexts:
    """Sizes and hashes of the text in any stretch of a page, from running totals."""

    PRIME, BASE = (1 << 61) - 1, 0x9E3779B97F4A7C1

    def __init__(self, page: str, root: Element):
        self.places, self.sizes, self.hashes = [], [0], [0]
        for item in _shown(root):
            if isinstance(item, tuple) and (text := _SPACE.sub(" ", page[item[0]:item[1]]).strip()):
                self.places.append(item[0])
                self.sizes.append(self.sizes[-1] + len(text))
                self.hashes.append((self.hashes[-1] * self.BASE + _hash(text)) % self.PRIME)

    def of(self, element: Element) -> tuple[int, int]:
        """Size and hash of the element's text."""
        first, last = bisect_left(self.places, element.start), bisect_left(self.places, element.end)
        return (self.sizes[last] - self.sizes[first],
                (self.hashes[last] - self.hashes[first] * pow(self.BASE, last - first, self.PRIME)) % self.PRIME)


def subtrees(page: str) -> set[tuple[int, int | None]]:
    """Hashes of the page's elements that may be template, each with that of the text around it.

    That text is the closest article's, or the page's if there is none.  It is
    None where the element has more than half of an article's text.
    """
    root = parse(page)
    hash_groups(page, root)
    texts = PageTexts(page, root)
    articles = [e.start for e in _shown(root) if isinstance(e, Element) and e.tag in ARTICLES]
    whole = _hash(" ".join(str(texts.of(e)[1]) for e in _articles(root) or [root]))
    found = set()
    waiting: list[tuple[Element, int, float | None]] = [(root, whole, None)]
    while waiting:
        element, around, most = waiting.pop()
        if element.tag in ARTICLES:
            size, around = texts.of(element)
            most = size / 2
        elif element.tag in GROUPS and bisect_right(articles, element.start) == bisect_left(articles, element.end):
            found.add((element.hash, around if most is None or texts.of(element)[0] <= most else None))
        waiting.extend((c, around, most) for c in element.children if isinstance(c, Element) and not c.skipped)
    return found


def main_text(page: str, template: set[int]) -> str:
    """The page's blocks of text, one to a line, without elements in ``template``."""
    root = parse(page)
    if template:
        hash_groups(page, root)
    blocks, current = [], []

    def flush() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(current))).strip()
        if text:
            blocks.append(text)
        current.clear()

    for top in _articles(root) or [root]:
        waiting: list[Element | tuple[int, int] | None] = [top]
        while waiting:
            item = waiting.pop()
            if item is None:
                flush()
            elif isinstance(item, tuple):
                current.append(page[item[0]:item[1]])
            elif not item.skipped and not (template and item.tag in GROUPS - ARTICLES and item.hash in template):
                if item.tag == "br":
                    current.append(" ")
                elif item.tag not in INLINE:
                    flush()
                    waiting.append(None)
                waiting.extend(reversed(item.children))
            elif item.tag not in INLINE:
                flush()
        flush()
    return "\n".join(blocks)


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[{"hash": own, "around": around} for own, around in subtrees(page or "")] for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, _ELEMENTS)], names=["row", "host", "elements"])


_ELEMENTS = pa.list_(pa.struct([("hash", pa.int64()), ("around", pa.int64())]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page or "", set(template or ())) for page, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    The host is taken from ``url``; pages without one count as one host.  A null
    or empty page has an empty text.  Rows that repeat a ``page_id`` are
    extracted one by one; what is template on one of them is cut from all.
    ``template_pages`` is the number of texts that make an element template on
    large hosts; see ``TEMPLATE_LEAST`` for small ones.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    hashed = pages.select(F.col("page_id").cast("long").alias("row"), host.alias("host"), "html").mapInArrow(
        _hash_pages, "row long, host string, elements array<struct<hash: long, around: long>>")
    hashed = materialize(hashed.select("row", "host", F.inline("elements")), "page-elements")
    hosts = hashed.groupBy("host").agg(F.count_distinct("around").alias("all"))
    enough = F.least(F.lit(template_pages), F.greatest(F.lit(TEMPLATE_LEAST), F.ceil(F.col("all") / 2)))
    template = hashed.groupBy("host", "hash").agg(F.count_distinct("around").alias("texts")).where(F.col("texts") >= min(TEMPLATE_LEAST, template_pages))
    template = template.join(hosts, "host").where(F.col("texts") >= enough).select("host", "hash")
    own = hashed.join(small_side(materialize(template, "site-templates")), ["host", "hash"])
    own = materialize(own.groupBy("row").agg(F.collect_set("hash").alias("template")), "page-templates")
    joined = pages.select(F.col("page_id").cast("long"), "url", "html").join(small_side(own), F.col("page_id") == F.col("row"), "left")
    texts = joined.select("page_id", "url", "html", "template").mapInArrow(_extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
