"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events into lines, one for each block
element. Lines of page furniture (menus, footers, adverts, forms, comments) count as
markup only. The ratio of text to tags is smoothed over neighbouring lines, and the runs of
lines that reach the threshold are the content. A run inside an article or main element
stands for all of that element's text, so short text between adverts stays.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = {"address", "article", "blockquote", "body", "br", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "html", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
FURNITURE = {"aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript", "object",
             "script", "select", "style", "svg", "template", "textarea", "title"}
CONTAINERS = FURNITURE | {"article", "div", "figure", "main", "ol", "section", "span", "table", "ul"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that a new sibling closes, and the lists or tables that keep them open.
SIBLINGS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
            "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",))}
ADDED = (r"ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|newsletter|notices?|popup|promo\w*|"
         r"related(?:[\s_-](?:articles?|content|items|links?|news|posts?|stories|topics))?(?=$|\s)|share|sharing|social|sponsor\w*|subscribe")
ADDED_NAMES = re.compile(rf"(?:^|[\s_-])(?:{ADDED})(?:$|[\s_-])", re.I)
# Names that mean furniture on containers only: a heading may well be called header.
FURNITURE_NAMES = re.compile(rf"(?:^|[\s_-])(?:{ADDED}|banner|footer|header|menu|nav\w*|sidebar|toolbar|widget)(?:$|[\s_-])", re.I)
# Names that tell what a page has or lacks, not what the element is.
STATES = re.compile(r"(?<!\S)(?:with|without|no|has|hide)[_-]\S+|(?<!\S)\S+[_-](?:open|closed|enabled|disabled|on|off|free)(?!\S)", re.I)
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|disqus)(?:$|[\s_-])", re.I)
SITE_PARTS = re.compile(r"(?:^|\s)(?:footer|header|menu|nav\w*|sidebar)(?:$|\s)", re.I)
# Names of a part of the site, or of a wrapper that tells where that part stands.
PLACED_PARTS = re.compile(r"(?:^|\s)(?:footer|header|menu|nav\w*|sidebar)[_-](?:bottom|fixed|left|right|static|sticky|top)(?:$|\s)", re.I)
LOOSE_TEXT = 0.25  # of the content's length that may stand outside a page-wide wrapper around it
SPREAD = 1.0  # standard deviation of the smoothing, in lines
KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SPREAD) ** 2)
THRESHOLD = 0.5  # of the mean ratio of the lines with text


@dataclass(slots=True, eq=False)
class _Element:
    """An open or closed element of a page."""

    tag: str = ""
    parent: _Element | None = None
    depth: int = 0
    block: _Element | None = None  # innermost block element, itself included
    marked: bool = False  # looks like furniture by its tag or name
    home: _Element | None = None  # outermost article or main element around it, itself included
    barred: bool = False  # is or lies in what cannot hold the main article, such as a menu or comments
    part: bool = False  # is or holds a part of a site that no ordinary form has
    placed: bool = False  # may be a part of the site or a wrapper around the page
    verbatim: bool = False  # is or lies in code, where names only colour the text
    linked: bool = False  # is or lies in a link
    furniture: int = 0  # number of marked elements around the content, itself included
    chars: int = 0
    plain: int = 0  # characters outside links

    def around(self) -> Iterator[_Element]:
        """The element itself and all that hold it."""
        at = self
        while at:
            yield at
            at = at.parent


class _Lines(HTMLParser):
    """Collects [text parts, tags, innermost element, characters in links] for each line of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.inside = _Element()
        self.elements = [self.inside]  # in page order
        self.open: dict[str, list[_Element]] = defaultdict(list)
        self.lines: list[list] = [[[], 0, self.inside, 0]]

    def _line(self) -> None:
        if self.lines[-1][0]:
            self.lines.append([[], 0, self.inside, 0])
        else:
            self.lines[-1][2] = self.inside

    def _depth(self, tags: tuple[str, ...]) -> int:
        """Depth of the innermost open element of these tags, or 0."""
        return max((self.open[tag][-1].depth for tag in tags if self.open[tag]), default=0)

    def _close(self, depth: int) -> None:
        """Close every open element down to this depth."""
        changed = False
        while self.inside.depth >= depth:
            changed |= self.inside.marked or self.inside.tag in ("article", "main")
            self.open[self.inside.tag].pop()
            self.inside = self.inside.parent
        if changed:
            self._line()

    def _close_implied(self, tag: str) -> None:
        """Close what a start tag ends without an end tag: a paragraph before a block, an item before the next one."""
        if tag in BLOCKS and tag != "br" and self.inside.block and self.inside.block.tag == "p":
            self._close(self.inside.block.depth)
        if tag in SIBLINGS:
            siblings, keepers = SIBLINGS[tag]
            if (depth := self._depth(siblings)) > self._depth(keepers):
                self._close(depth)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._close_implied(tag)
        if tag not in EMPTY:
            outer = self.inside
            pattern = FURNITURE_NAMES if tag in CONTAINERS else ADDED_NAMES
            names = [] if outer.verbatim or tag in ("html", "body") else [
                STATES.sub("", v) for k, v in attrs if k in ("class", "id", "role") and v and pattern.search(v)]
            named = any(map(pattern.search, names))
            own = tag in ("article", "main")
            at = self.inside = _Element(tag, outer, outer.depth + 1)
            at.block = at if tag in BLOCKS or tag in CONTAINERS - {"span"} else outer.block
            at.marked = named or (tag in FURNITURE and not (tag == "header" and outer.home))
            at.home = outer.home or (at if own else None)
            at.barred = outer.barred or (tag in FURNITURE and tag not in ("form", "header")) or any(map(COMMENTS.search, names))
            at.part = own or tag in ("aside", "nav") or any(map(SITE_PARTS.search, names))
            at.placed = tag not in FURNITURE and any(map(PLACED_PARTS.search, names))
            at.verbatim = outer.verbatim or tag in ("code", "pre")
            at.linked = outer.linked or tag == "a"
            self.elements.append(at)
            self.open[tag].append(at)
            if at.marked or own:
                self._line()
        if tag in BLOCKS:
            self._line()
        self.lines[-1][1] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._line()
        self.lines[-1][1] += 1

    def handle_endtag(self, tag: str) -> None:
        depth = self._depth((tag,))
        inline = tag not in BLOCKS and tag not in CONTAINERS
        if depth and not (inline and self.inside.block and self.inside.block.depth > depth and not self.open[tag][-1].marked):
            self._close(depth)
        if tag in BLOCKS:
            self._line()

    def handle_data(self, data: str) -> None:
        self.lines[-1][0].append(data)
        if self.inside.linked:
            self.lines[-1][3] += len(data)

    def parse_comment(self, i: int, report: bool = True) -> int:
        """As the parser does, but a comment that never ends is over at its first ``>``: the text behind it stays."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _spread(self) -> None:
        """Whatever lies in furniture is furniture."""
        for e in self.elements[1:]:
            e.furniture = e.parent.furniture + e.marked

    def _free(self, element: _Element) -> None:
        for wrapper in element.around():
            wrapper.marked = False
        self._spread()

    def content(self) -> list[tuple[str, int, bool, _Element | None]]:
        """Text, tags, whether it is no furniture and the article it lies in, for each line with text.

        What is or holds the main element or the main article is no furniture, nor is a
        form around whole parts of a site, nor a wrapper around nearly all of a page's text
        that is named after a part of the site and its place.
        """
        lines = [(text, tags, e, linked) for parts, tags, e, linked in self.lines if (text := " ".join("".join(parts).split()))]
        for text, _, e, linked in lines:
            e.chars += len(text)
            e.plain += max(len(text) - linked, 0)
        holds_main = set()
        for e in reversed(self.elements[1:]):
            e.parent.chars += e.chars
            e.parent.plain += e.plain
            e.parent.part |= e.part
            if e.tag == "form" and e.part:
                e.marked = False
            if (e.tag == "main" and e.chars and not e.barred) or e in holds_main:
                e.marked = False
                holds_main.add(e.parent)
        self._spread()
        loose = sum(len(text) for text, _, e, _ in lines if not e.furniture)
        wrapped = [e for e in self.elements if e.tag == "article" and e.furniture and e.chars and not e.barred]
        if wrapped:
            main = min(wrapped, key=lambda e: (e.furniture, -e.chars))
            if loose <= LOOSE_TEXT * main.chars:
                self._free(main)
        else:
            wrappers = [e for e in self.elements if e.placed and e.furniture == 1 and not e.barred and 2 * e.plain > e.chars]
            widest = max(wrappers, key=lambda e: e.plain, default=None)
            if widest and loose <= LOOSE_TEXT * widest.plain:
                self._free(widest)
        return [(text, tags, e.furniture == 0, e.home) for text, tags, e, _ in lines]


def main_text(html: str | None) -> str:
    """The content of a page: blocks in page order joined by one space, white space within them made one space.

    The runs of lines between furniture that reach the threshold of the smoothed ratio
    anywhere are content. If some lie in an article or main element, the content is all text
    of those elements that is no furniture, and nothing else. Null, empty and contentless
    pages give an empty string.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = parser.content()
    ratio = np.array([len(text) / max(tags, 1) if content else 0.0 for text, tags, content, _ in lines])
    if not ratio.any():
        return ""
    reached = np.convolve(ratio, KERNEL)[3:-3] >= THRESHOLD * ratio[ratio > 0].mean()
    chosen, run = [], []
    for k, (_, _, content, _) in enumerate([*lines, ("", 0, False, None)]):
        if content:
            run.append(k)
        elif run:
            chosen += run if reached[run].any() else []
            run = []
    homes = {lines[k][3] for k in chosen} - {None}
    if homes:
        return " ".join(text for text, _, content, home in lines if content and home in homes)
    return " ".join(lines[k][0] for k in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``, from the whole ``html``."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch[2]], pa.string())
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], texts], names=["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html").mapInArrow(
        extract, "page_id long, url string, text string")
