"""Main text of web pages from tag-path ratios.

A page is read as text blocks, each with the path of tags from the root to it.  For every
path, the length and the punctuation of all its blocks together are set against their number:
running text has long blocks with punctuation, menus and labels do not.  Both ratios are
smoothed over neighbouring paths in page order, fused by multiplication and held against a
threshold taken from their spread on the page.  The paths above it mark the content; the
element around them is the article, and all its blocks are its text, short headings and
paragraphs included.  Where no article or main element marks it, titles, leads and lists often stand
beside that element, and belong to the text as far as the page's menus.  Elements that never hold article text (menus, forms, adverts, comments and
the like, by tag, class, id or role) are left out from the start, unless the article stands in them:
some pages are one form, and others name their frame after a side bar.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.sources.tables import table_path

_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    *("a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd"),
    *("label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"),
    *("img", "wbr", "br"),
}
_NEVER_TEXT = {
    *("head", "title", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "audio", "video"),
    *("nav", "menu", "header", "footer", "aside", "button", "select", "textarea", "dialog"),
}
#: Words in class, id or role that mark an element as something else than article text.
_OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe"
    r"|toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Classes that tell a single paragraph, heading or phrase from the article around it.
_OTHER_LINES = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|sponsor\w*|promo\w*|newsletter|cookies?|consent|share|sharing|subscribe|comments?)(?:$|\s)",
    re.IGNORECASE,
)
_LINES = {"p", "blockquote", "pre", "li", "dt", "dd", "td", "th", "caption", "figcaption", *(f"h{n}" for n in range(1, 7))}
#: Such a word after one of these tells what a page has or lacks, not what the element is: has-sidebar, no-comments.
_STATES = re.compile(r"(?<![^\W_])(?:has|no|with|without)[_-]\S+", re.IGNORECASE)
_ARTICLE = {"article", "main"}
#: Elements that their class, id and role never mark as something else.
_FRAMES = {"html", "body", *_ARTICLE}
#: What an open head can hold; anything else ends it.
_IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: A start tag closes an open element of its row's kind, as far as the nearest of the given containers.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
_PUNCTUATION = re.compile(r"[^\w\s]")
_HEADINGS = {f"h{rank}": rank for rank in range(1, 7)}


class Element:
    """An element of the page that is no mere phrase.

    `first` and `end` span the places of its blocks, `number` and `last` those of the elements in it, so what
    it holds is found without a walk through the page.  `path` numbers the tags from the root to it, `rank`
    is that of the highest heading around, and `in_article` tells whether an article or main element is.
    """

    __slots__ = ("tag", "parent", "path", "rank", "in_article", "number", "last", "first", "end")

    def __init__(self, tag: str, parent: Element | None, path: int, number: int, first: int):
        self.tag, self.parent, self.path, self.number, self.first = tag, parent, path, number, first
        self.last = self.end = -1
        self.rank = min(_HEADINGS.get(tag, 7), parent.rank if parent else 7)
        self.in_article = tag in _ARTICLE or bool(parent and parent.in_article)


class Block(NamedTuple):
    """A text block: the element that it stands in, its text, and the length of the link text in it."""

    element: Element
    text: str
    linked: int


class _Open(NamedTuple):
    tag: str
    element: Element
    left_out: bool
    is_link: bool


class PageReader(HTMLParser):
    """Collects the text blocks of a page, which must be fed whole.

    `named` and `forms` are the elements that look like other parts of the page by their names, and the
    forms.  Their blocks are collected too.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.named: list[Element] = []
        self.forms: list[Element] = []
        self.elements: list[Element] = [Element("", None, 0, 0, 0)]
        self._paths: dict[tuple[int, str], int] = {}
        self._open = [_Open("", self.elements[0], False, False)]
        self._tags: Counter[str] = Counter()
        self._links = 0
        self._text: list[str] = []
        self._linked = 0

    def parse_comment(self, i: int, report: int = 1) -> int:
        """A comment that nothing closes reaches to the end of the page."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers read sections such as <![if x]> as comments up to the next bracket."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def _end_block(self) -> None:
        text, linked = " ".join("".join(self._text).split()), self._linked
        self._text.clear()
        self._linked = 0
        if text and not self._open[-1].left_out:
            self.blocks.append(Block(self._open[-1].element, text, linked))

    def _close_from(self, k: int) -> None:
        """Close the open elements from the k-th on."""
        for tag, element, _, is_link in self._open[k:]:
            self._tags[tag] -= 1
            self._links -= is_link
            if tag not in _INLINE:
                element.end, element.last = len(self.blocks), len(self.elements) - 1
        del self._open[k:]

    def _close(self, tags: set[str], within: set[str]) -> None:
        if not any(self._tags[tag] for tag in tags):
            return
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k].tag in tags:
                self._close_from(k)
                return
            if self._open[k].tag in within:
                return

    def _end_head(self) -> None:
        if self._open[-1].tag == "head":
            self._text.clear()
            self._close_from(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._end_block()
            self._close({"head"}, set())
        elif tag not in _IN_HEAD:
            self._end_head()
        if tag == "br":
            self._text.append(" ")
        if tag not in _INLINE:
            self._end_block()
            self._close({"p"}, {"table", "button", "object"})
            if tag in _CLOSES:
                self._close(*_CLOSES[tag])
        if tag in _EMPTY:
            return
        inline, around = tag in _INLINE, self._open[-1]
        named = tag not in _FRAMES and _looks_like_another_part(attrs, _OTHER_LINES if inline or tag in _LINES else _OTHER_PARTS)
        other = tag in _NEVER_TEXT or (named and inline)
        if other and inline:
            self._end_block()
        element = around.element
        if not inline:
            path = self._paths.setdefault((element.path, tag), len(self._paths) + 1)
            element = Element(tag, element, path, len(self.elements), len(self.blocks))
            self.elements.append(element)
            if named:
                self.named.append(element)
            if tag == "form":
                self.forms.append(element)
        is_link = tag == "a" and any(key == "href" for key, _ in attrs)
        self._links += is_link
        self._tags[tag] += 1
        self._open.append(_Open(tag, element, other or around.left_out, is_link))

    def handle_endtag(self, tag: str) -> None:
        if not self._tags[tag]:
            return
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k].tag == tag:
                if tag not in _INLINE or self._open[k].left_out != self._open[k - 1].left_out:
                    self._end_block()
                self._close_from(k)
                return
            if tag in _INLINE and self._open[k].tag not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
            if self._links:
                self._linked += len(data.strip())
        self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()
        self._close_from(0)


def _looks_like_another_part(attrs: list[tuple[str, str | None]], words: re.Pattern[str]) -> bool:
    return any(
        value and key in ("class", "id", "role") and words.search(value) and words.search(_STATES.sub("", value))
        for key, value in attrs
    )


def article_blocks(reader: PageReader) -> list[int]:
    """The places of the blocks outside the forms and the elements named as other parts of the page.

    A named element stays if it holds the page's main element, or most of its running text together with all its
    articles (a top heading where the page has none).  A form stays if it holds a main element, an article or
    most of the running text.
    """
    # Squared, so that one paragraph outweighs many labels.
    weights = np.array([len(block.text) ** 2 for block in reader.blocks], float)
    for parts, is_form in ((reader.named, False), (reader.forms, True)):
        if not parts:
            continue
        sums = np.concatenate([[0.0], weights.cumsum()])
        # per tag, how many such elements with text come before each element of the page
        before = {
            tag: np.cumsum([0] + [e.tag == tag and sums[e.end] > sums[e.first] for e in reader.elements])
            for tag in ("main", "article", "h1")
        }
        for part in parts:
            held = {tag: counts[part.last + 1] - counts[part.number + 1] for tag, counts in before.items()}
            articles = before["article"][-1]
            most = 2 * (sums[part.end] - sums[part.first]) > sums[-1]
            if is_form:
                stays = most or held["article"]
            else:
                stays = most and (held["article"] == articles if articles else held["h1"])
            if not stays and not held["main"]:
                weights[part.first : part.end] = 0
    return np.flatnonzero(weights).tolist()


def content_paths(blocks: list[Block]) -> set[int]:
    """The tag paths whose fused ratio of text and punctuation to blocks is above the page's threshold."""
    paths: dict[int, list[int]] = {}
    for element, text, _ in blocks:
        sums = paths.setdefault(element.path, [0, 0, 0])
        sums[0] += len(text)
        sums[1] += len(_PUNCTUATION.findall(text))
        sums[2] += 1
    sums = np.array(list(paths.values()), float)
    ratios = sums[:, :2] / sums[:, 2:] + [0, 1]
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = 0.1 * padded[:-2] + 0.8 * ratios + 0.1 * padded[2:]
    fused = smooth[:, 0] * smooth[:, 1]
    threshold = min(fused.std(), fused.max())
    return {path for path, ratio in zip(paths, fused) if ratio >= threshold}


def main_text(html: str | None) -> str:
    """The article of one page: white space inside a block is one space, blocks are joined by line ends.

    A null or empty page and one without article text give an empty text.
    """
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    blocks, kept = reader.blocks, article_blocks(reader)
    if not kept:
        return ""
    content = content_paths([blocks[k] for k in kept])
    chosen = [k for k in kept if blocks[k].element.path in content]
    marked = [k for k in chosen if blocks[k].element.in_article]
    sizes = {k: len(blocks[k].text) for k in chosen}
    longest = max(chosen, key=sizes.get)
    if marked and not blocks[longest].element.in_article and 2 * sum(map(sizes.get, marked)) < sum(sizes.values()):
        # the articles are teasers beside the text
        kept, chosen, marked = ([k for k in ks if not blocks[k].element.in_article] for ks in (kept, chosen, ()))
    around = _common(blocks, marked or chosen)
    if not marked:
        return "\n".join(blocks[k].text for k in _with_beside(reader, kept, around))
    if around.in_article:
        while around.parent.in_article:
            around = around.parent
        while around.tag not in _ARTICLE:
            around = around.parent
    return "\n".join(blocks[k].text for k in kept if around.first <= k < around.end)


def _is_menu(part: list[Block]) -> bool:
    """Whether `part` is mostly links; a single heading may link to its own page."""
    if len(part) == 1 and part[0].element.rank < 7:
        return False
    return 2 * sum(block.linked for block in part) > sum(len(block.text) for block in part)


def _with_beside(reader: PageReader, kept: list[int], around: Element) -> list[int]:
    """The places of the `kept` blocks in `around` and of those beside it that belong to the same text.

    From `around` outwards, each element adds its other parts.  From the first one with a menu on, parts are
    added only up to a title: a heading before the text that outranks all headings in it.  Menus are left out.
    """
    blocks = reader.blocks

    def within(start: int, end: int) -> list[int]:
        return kept[bisect_left(kept, start) : bisect_left(kept, end)]

    children: dict[int, list[Element]] = {}
    for element in reader.elements[1:]:
        children.setdefault(element.parent.number, []).append(element)
    taken, waiting, menus = within(around.first, around.end), [], False
    first, top = taken[0], min(blocks[k].element.rank for k in taken)
    while inner := around.parent and around:
        around = inner.parent
        beside = within(around.first, inner.first) + within(inner.end, around.end)
        parts = [[k] for k in beside if blocks[k].element is around]
        parts += [within(c.first, c.end) for c in children[around.number] if c is not inner] if beside else []
        parts = [part for part in parts if part]
        texts = [part for part in parts if not _is_menu([blocks[k] for k in part])]
        menus = menus or len(texts) < len(parts)
        added = [k for part in texts for k in part]
        waiting += added
        if not menus or any(k < first and blocks[k].element.rank < top for k in added):
            taken += waiting
            first, top = min([first, *waiting]), min([top, *(blocks[k].element.rank for k in waiting)])
            waiting = []
    return sorted(taken)


def _common(blocks: list[Block], places: list[int]) -> Element:
    """The element around all of `places`."""
    around = blocks[places[0]].element
    while not around.first <= places[-1] < around.end:
        around = around.parent
    # A lone paragraph is no container: its heading stands beside it.
    contains = around.tag in {*_ARTICLE, "section", "div", "body"}
    return around if contains or not around.parent or not around.parent.parent else around.parent


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """`pages` with text, the main text of each whole page, and n_chars, its code points, in place of the page."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    kept = [c for c in pages.columns if c not in ("text", "n_chars", html)]
    return pages.select(*kept, text(html).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html"))
