"""Main text of web pages.

Pages of a site share lines that aren't part of any article. Each page is
paired with the page of its host whose URL is nearest, the text lines of
both are aligned by their longest common subsequence, and shared lines are
deleted. Markup says more than repetition where it exists: lines inside an
article element stay even if another page quotes them, and lines in menus,
footers, forms or adverts go even if no other page has them. Above an article
element, where headlines often stand, repetition tells them from the site's
own lines.
"""

from __future__ import annotations

import html
import os
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.llm.storage import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S
)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

#: Elements whose text is never shown as text.
RAW = {"script", "style", "textarea", "noscript", "template", "iframe", "title", "svg", "noembed", "noframes"}
#: Elements that hold no part of an article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "head", "object", "audio", "video"}
#: Asides that may also wrap a whole page.
WRAPPERS = {"form", "header"}
#: Classes, ids and roles that mark an element as no part of an article.
LABELS = {
    "ad", "ad-banner", "ad-container", "ad-slot", "ad-wrapper", "ads", "adsbygoogle", "advert", "advertisement", "banner",
    "breadcrumb", "breadcrumbs", "comment", "comment-form", "comment-list", "comments", "comments-area", "complementary",
    "consent", "contentinfo", "cookie", "cookie-banner", "cookie-consent", "cookie-notice", "cookies", "disqus",
    "disqus_thread", "footer", "main-menu", "main-nav", "main-navigation", "menu", "modal", "nav", "nav-links", "nav-menu",
    "navbar", "navigation", "newsletter", "newsletter-signup", "notice", "page-footer", "popup", "post-navigation", "promo",
    "related", "related-articles", "related-posts", "search", "search-form", "share", "share-buttons", "sharedaddy",
    "sharing", "sidebar", "signup", "site-footer", "site-nav", "site-navigation", "social", "social-links", "social-share",
    "sponsor", "sponsored", "subscribe", "widget", "widget-area",
}  # fmt: off
#: Elements whose id may be a label. Elsewhere, as in headings, an id is a link target made from the text.
LABELLED_BY_ID = {"div", "ol", "section", "table", "ul"}
#: Labels that aren't the topic of a section, whose id is mostly made from its heading.
SECTION_LABELS = {"comments", "comments-area", "disqus", "disqus_thread", "related-articles", "related-posts", "sidebar"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that start and end a line of text.
BLOCK = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | ASIDE  # fmt: off


def marked_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name, label or style says that it's no part of an article."""
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if name in ("article", "main", "body", "html") or not attributes:
        return False
    values: dict[str, str] = {}
    for found in ATTRIBUTE.finditer(attributes):
        values.setdefault(found[1].lower(), (found[2] or found[3] or found[4] or "").lower())
    if values.get("hidden", "until-found") != "until-found" or values.get("aria-hidden") == "true":
        return True
    if NOT_SHOWN.search(values.get("style", "")):
        return True
    classes = values.get("class", "").split()
    if not LABELS.isdisjoint(classes + values.get("role", "").split()):
        return True
    known = SECTION_LABELS if name == "section" or "section" in classes else LABELS
    return name in LABELLED_BY_ID and values.get("id", "").strip() in known


def page_lines(source: str, wrappers: frozenset[int] | set[int] = frozenset()) -> list[tuple[str, bool]]:
    """Text lines of a page outside marked-up asides, each with whether an article holds it.

    A line is the text of one block element, white space as single spaces.
    Elements that are never closed end with their parent.

    If every article is inside an aside, the labels, forms or headers around
    the least enclosed ones wrap the page and aren't asides. ``wrappers`` has
    the places where such elements start.
    """
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    open_elements: list[tuple[str, bool]] = []  # name, and whether it is an aside
    asides: list[tuple[int, bool]] = []  # where each open aside starts, and whether it and those around it may wrap a page
    articles = at = 0
    fewest, around = len(source), set[int]()  # asides around the least enclosed articles

    def end_line() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        if line:
            lines.append((line, articles > 0))
        parts.clear()

    while True:
        tag = TOKEN.search(source, at)
        if not asides:
            parts.append(source[at : tag.start() if tag else len(source)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "svg" and tag[3].endswith("/"):
            continue  # of these elements only this one can close itself
        if name in RAW and not tag[1]:
            close = re.compile(rf"</{name}\s*>", re.I).search(source, at)
            at = close.end() if close else len(source)
            continue
        if name == "br":
            parts.append(" ")
        if name in BLOCK:
            end_line()
        if tag[1]:
            if any(name == known for known, _ in open_elements):
                while True:
                    known, aside = open_elements.pop()
                    if aside:
                        asides.pop()
                    articles -= known in ("article", "main")
                    if known == name:
                        break
        elif name not in VOID and not tag[3].endswith("/"):
            aside = tag.start() not in wrappers and marked_aside(name, tag[3], articles > 0)
            open_elements.append((name, aside))
            if aside:
                asides.append((tag.start(), (name in WRAPPERS or name not in ASIDE) and (not asides or asides[-1][1])))
            if name in ("article", "main"):
                articles += 1
                if len(asides) <= fewest and (not asides or asides[-1][1]):
                    around = {*(around if len(asides) == fewest else ()), *(start for start, _ in asides)}
                    fewest = len(asides)
    end_line()
    if not around:
        return lines
    wrapped = page_lines(source, wrappers | around)
    # With more text outside, the article may be a mere teaser, so it doesn't stand for the whole page.
    outside, inside = sum(len(line) for line, _ in lines), sum(len(line) for line, held in wrapped if held)
    return wrapped if inside >= outside else [(line, False) for line, _ in wrapped]


def common_lines(own: list[int], other: list[int]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    places: dict[int, list[int]] = {}
    for place, line in enumerate(other):
        places.setdefault(line, []).append(place)
    ends: list[int] = []  # the smallest place in other that ends a common run of each length
    chains: list[tuple] = []
    for place, line in enumerate(own):
        for match in reversed(places.get(line, [])):
            length = bisect_left(ends, match)
            chain = (place, chains[length - 1] if length else None)
            if length == len(ends):
                ends.append(match)
                chains.append(chain)
            else:
                ends[length], chains[length] = match, chain
    shared, chain = set(), chains[-1] if chains else None
    while chain:
        shared.add(chain[0])
        chain = chain[1]
    return shared


def neighbours(addresses: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``, the rows of the same host next to each by path.

    ``addresses`` has distinct ``host, path`` and ``loose``. They are sorted in
    ranges that may split a host; the ends of a range look into the next ones.
    """
    ranges = addresses.repartitionByRange("host", "path").withColumn("run", F.spark_partition_id())
    ranges = stored(ranges, "ranges")
    row, along = F.struct("host", "path", "loose"), Window.orderBy("run")
    # One row a range, so a single task can put them in order.
    ends = ranges.groupBy("run").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    ends = ends.select("run", F.lag("last").over(along).alias("earlier"), F.lead("first").over(along).alias("later"))
    inside = Window.partitionBy("run").orderBy("host", "path")
    found = ranges.select("*", F.lag(row).over(inside).alias("before"), F.lead(row).over(inside).alias("after")).join(ends, "run")
    near = {"before": F.coalesce("before", "earlier"), "after": F.coalesce("after", "later")}
    return found.select("host", "path", *(F.when(side["host"] == F.col("host"), side).alias(name) for name, side in near.items()))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return ``id, url, text`` for every row of ``pages``; lines are joined by a line feed.

    A page keeps its article elements and, of the lines above them, those that
    its nearest page lacks outside articles; without a page to compare with,
    the lines above go. A page without an article element keeps all lines that
    its nearest page lacks. A null or blank page has an empty text. Pages
    without a URL have no nearest page. Repeated rows give repeated results,
    though a page is never compared with a repeat of its own URL, which would
    delete all of it; scheme and fragment make no other URL. An empty table
    gives an empty result; other columns are ignored.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(source or "") for source in batch.column("html").to_pylist()]
            loose = [[xxhash.xxh64_intdigest(line.encode()) >> 1 for line, held in page if not held] for page in found]
            # The lines above an article are the first of the loose ones, so both lists have them at the same places.
            above = [next((place for place, (_, held) in enumerate(page) if held), None) for page in found]
            kept = [[line for i, (line, held) in enumerate(page) if held or start is None or i < start] for page, start in zip(found, above)]
            columns = [*(batch.column(name) for name in ("id", "url", "host", "path"))]
            columns += [pa.array(kept, pa.list_(pa.string())), pa.array(loose, pa.list_(pa.int64())), pa.array(above, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "url", "host", "path", "lines", "loose", "above"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for row in batch.select(["path", "lines", "loose", "above", "before", "after"]).to_pylist():
                near = [side for side in (row["before"], row["after"]) if side and side["loose"]]
                shared = set(range(row["above"] or 0))
                if near:
                    nearest = max(near, key=lambda side: len(os.path.commonprefix([side["path"], row["path"]])))
                    shared = common_lines(row["loose"], nearest["loose"])
                    if row["above"] is not None:
                        shared = {place for place in shared if place < row["above"]}
                texts.append("\n".join(line for i, line in enumerate(row["lines"]) if i not in shared))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    address = F.coalesce(F.col(url_col), F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_replace(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*|#.*$", "")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).alias("url"),
        F.col(html_col).alias("html"),
        host.alias("host"),
        path.alias("path"),
    )
    schema = "id long, url string, host string, path string, lines array<string>, loose array<long>, above int"
    rows = stored(rows.mapInArrow(parsed, schema), "lines")
    above = F.coalesce("above", F.lit(0))
    # Text that is all inside articles leaves nothing to compare.
    paired = (F.size("lines") > 0) & (F.col("above").isNull() | (above > 0)) & (F.concat("host", "path") != "")
    article = F.slice("lines", above + 1, F.size("lines"))
    done = rows.where(~paired).select("id", "url", F.array_join(article, "\n").alias("text"))
    # Only hosts that have pages to compare need their pages in order.
    hosts = rows.where(paired).select("host").distinct()
    addresses = rows.where(F.concat("host", "path") != "").join(hosts, "host", "left_semi")
    near = neighbours(addresses.groupBy("host", "path").agg(F.max("loose").alias("loose")))
    compared = rows.where(paired).join(near, ["host", "path"]).select("id", "url", "path", "lines", "loose", "above", "before", "after")
    return done.unionByName(compared.mapInArrow(cleaned, "id long, url string, text string"))
