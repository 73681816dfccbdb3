"""Main text of web pages by composite text density.

Every element gets a density: characters outside links per tag in its subtree.  The element whose
children's densities have the largest sum holds the article.  The lowest density on the way from
there up to the body is the threshold for other parts of the page to belong to the article too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold article text, whatever their density.
SKIPPED = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas "
    "menu dialog audio video".split()
)
# Words in a class, id or role that mark menus, notices, adverts and reader comments.  Part of a longer
# name, as in "has-sidebar", they may as well stand on a wrapper around the whole article.
MARKS = frozenset(
    "ad ads advert advertisement advertising sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs "
    "header footer sidebar cookie cookies consent notice comment comments respond share social related newsletter "
    "subscribe popup modal".split()
)
ARTICLES = frozenset(("article", "main"))
# A marked element with more than this share of the text is a wrapper: where a part of a name marks it, and a whole one.
PART, WHOLE = 0.5, 0.9
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br".split()
)
# Elements that hold running text and so are never the article themselves.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th".split())
# What the start of an element closes: open elements of these names, up to the barrier.
CLOSES = {
    "li": (("li",), ("ul", "ol")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}
NO_PARAGRAPH_ACROSS = ("table", "td", "th", "caption", "button", "object", "body")


class Page(HTMLParser):
    """Elements in page order with their parents, and texts with their element and block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.skipped, self.marks = ["body"], [0], [False], [0.0]
        self.texts: list[tuple[int, int, str]] = []
        self.open, self.block = [0], 0
        self.depths: dict[str, list[int]] = defaultdict(list)  # where in ``open`` the elements of a name are
        self.feed(html)
        self.close()

    def innermost(self, names: tuple[str, ...]) -> int:
        """How deep the innermost open element of these names is; 0 when there is none."""
        return max([self.depths[name][-1] for name in names if self.depths[name]], default=0)

    def close_open(self, names: tuple[str, ...], barrier: tuple[str, ...] = ()) -> None:
        depth = self.innermost(names)
        if depth > self.innermost(barrier):
            while len(self.open) > depth:
                self.depths[self.tags[self.open.pop()]].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.texts.append((self.open[-1], self.block, " "))
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.block += 1
            self.close_open(("p",), NO_PARAGRAPH_ACROSS)
            if tag in CLOSES:
                self.close_open(*CLOSES[tag])
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.skipped.append(self.skipped[parent] or self.is_furniture(tag))
        self.marks.append(self.mark(attrs))
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(len(self.tags) - 1)

    def is_furniture(self, tag: str) -> bool:
        return tag in SKIPPED or (tag == "header" and not self.innermost(tuple(ARTICLES)))

    @staticmethod
    def mark(attrs: list[tuple[str, str | None]]) -> float:
        """``WHOLE``, ``PART`` or, for an element without a mark, 0."""
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        if not named or MARKS.isdisjoint(re.split(r"[^a-z]+", named)):
            return 0.0
        return PART if MARKS.isdisjoint(named.split()) else WHOLE

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag not in ("html", "body"):
            self.close_open((tag,))

    def handle_data(self, data: str) -> None:
        if not self.skipped[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, data))


def skip_marked(page: Page) -> None:
    """Skip marked elements, but for wrappers around the article or most of the text."""
    tags, parents, marks, count = page.tags, page.parents, page.marks, len(page.tags)
    if not any(marks):
        return
    in_link, above, whole = [False] * count, [0] * count, [False] * count
    for i in range(1, count):
        up = parents[i]
        in_link[i] = tags[i] == "a" or in_link[up]
        counts = marks[up] > 0 and tags[up] not in ARTICLES
        above[i], whole[i] = above[up] + counts, whole[up] or (counts and marks[up] == WHOLE)
    chars = [0] * count
    for i, _, text in page.texts:
        if not in_link[i]:
            chars[i] += len(text) - text.count(" ")
    for i in range(count - 1, 0, -1):
        chars[parents[i]] += chars[i]
    scope, wrappers = 0, set()
    for name in ("main", "article"):
        inside = [i == scope for i in range(count)]
        for i in range(scope + 1, count):
            inside[i] = inside[parents[i]]
        found = [i for i in range(1, count) if tags[i] == name and inside[i] and not page.skipped[i]]
        found = [i for i in found if name == "main" or not whole[i] or 2 * chars[i] > chars[0]]
        if found:
            scope = up = max(found, key=lambda i: (not marks[i], -above[i], chars[i]))
            while up:
                up = parents[up]
                wrappers.add(up)
    inside = [i == scope for i in range(count)]
    for i in range(1, count):
        inside[i] = inside[i] or (i > scope and inside[parents[i]])
        wraps = i in wrappers or (inside[i] and chars[i] > marks[i] * chars[scope])
        furniture = marks[i] > 0 and tags[i] not in ARTICLES and not wraps
        page.skipped[i] = page.skipped[i] or page.skipped[parents[i]] or furniture
    page.texts = [x for x in page.texts if not page.skipped[x[0]]]


def content_of(page: Page) -> list[bool]:
    """Which elements belong to the article."""
    tags, parents, count = page.tags, page.parents, len(page.tags)
    chars, inner, sums = [0] * count, [1] * count, [0.0] * count
    in_link = [False] * count
    for i in range(1, count):
        in_link[i] = tags[i] == "a" or in_link[parents[i]]
    for i, _, text in page.texts:
        if not in_link[i]:
            chars[i] += len(text) - text.count(" ")
    density = [0.0] * count
    for i in range(count - 1, -1, -1):
        density[i] = chars[i] / inner[i]
        if i and not page.skipped[i]:
            up = parents[i]
            chars[up] += chars[i]
            inner[up] += inner[i]
            sums[up] += density[i]
    holders = [i for i in range(count) if not page.skipped[i] and tags[i] not in TEXT_BLOCKS and tags[i] not in INLINE]
    in_article = [tags[0] in ARTICLES] * count
    for i in range(1, count):
        in_article[i] = tags[i] in ARTICLES or in_article[parents[i]]
    marked = [i for i in holders if in_article[i]]
    if 2 * sum(chars[i] for i in marked if not in_article[parents[i]]) > chars[0]:
        holders = marked
    best = max(holders, key=lambda i: (sums[i], -i))
    path = [best]
    while path[-1]:
        path.append(parents[path[-1]])
    threshold = min(density[i] for i in path)
    articles = [i for i in path if tags[i] in ARTICLES]
    if articles:
        best = articles[-1]
    elif sums[best] == 0:
        best = 0
    kept, path = [False] * count, set(path)
    for i in range(count):
        beside = not articles and i and parents[i] in path and i not in path and density[i] >= threshold
        kept[i] = not page.skipped[i] and (i == best or bool(i and kept[parents[i]]) or bool(beside))
    return kept


def main_text(html: str) -> str:
    """The article's blocks in page order, one a line, white space as single spaces."""
    page = Page(html)
    skip_marked(page)
    kept = content_of(page)
    blocks: dict[int, list[str]] = {}
    for i, block, text in page.texts:
        if kept[i]:
            blocks.setdefault(block, []).append(text)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col`` in place of ``html_col``.

    Pages without an article, null and empty ones have the empty text.  All other columns stay as
    they are, whatever they hold; one that bears the name of ``text_col`` is replaced.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = pa.array([main_text(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts], ["row", "text"])

    carried = F.struct(*[F.col(f"`{c}`") for c in pages.drop(html_col, text_col).columns]).alias("row")
    rows = pages.select(carried, F.coalesce(html_col, F.lit("")).alias("html"))
    schema = rows.select("row", F.lit("").alias("text")).schema
    return rows.mapInArrow(batches, schema).select("row.*", F.col("text").alias(text_col))
