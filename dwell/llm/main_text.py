"""Main text of web pages by minimum-cut labelling of text blocks.

A page is cut into blocks of running text. A classifier gives each block a gain
for counting as content, from the elements it lies in, its length and its share
of links. Edges between neighbouring blocks, and between blocks of one element,
make it costly to label them differently. The labelling with the largest total
is a minimum cut, so a short paragraph amid an article stays and a long entry
amid a menu goes.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.minimum_cut import chosen_side

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>]*+)>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is not text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "svg", "iframe", "object", "canvas", "audio", "video", "math"}
#: Elements that begin and end a block.
BLOCK = {"address", "article", "aside", "blockquote", "body", "button", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
         "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "label", "legend", "li", "main",
         "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that end where a sibling of the same kind begins.
SELF_CLOSING = {"p", "li", "dt", "dd", "td", "th", "tr", "option"}
EMPTY = {"hr"}
#: Elements that mark everything within as not part of the article.
OUTSIDE = {"nav", "footer", "aside", "menu", "dialog", "button", "label", "fieldset"}
_OUTSIDE_WORD = (r"(?:ads?|advert[a-z0-9]*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav[a-z0-9]*|newsletter|"
                 r"notices?|overlay|pagination|popup|promo[a-z0-9]*|related|replies|respond|share|sharing|sidebar|social|sponsor[a-z0-9]*|subscribe|toolbar|widget)")
_PLACE_WORD = r"(?:area|bar|bottom|box|buttons|left|links|list|main|page|post|posts|primary|right|secondary|section|site|top|\d+)"
#: Words that speak against an element wherever they stand in its name, unless another says that the name tells a state, as in has-sidebar.
_TELLING = r"(?:ads?|adsby[a-z]*|advert[a-z0-9]*|comments?|consent|cookies?|disqus|footer|gdpr|newsletter|notices?|related|sidebar|sponsor[a-z0-9]*|subscribe)"
_STATE = r"(?:closed|disabled|enabled|free|has|have|hide|is|no|not|off|on|open|show|supports?|with|without)"
#: Names that speak against all within: made of such words and words of place, or with a telling word.
OUTSIDE_NAME = re.compile(rf"""(?:^|\s)(?:(?:{_PLACE_WORD}[_-]+)*{_OUTSIDE_WORD}(?:[_-]+(?:{_OUTSIDE_WORD}|{_PLACE_WORD}))*(?=$|\s)
    |(?!(?:[^\s_-]*[_-]+)*{_STATE}(?=$|[\s_-]))(?:[^\s_-]*[_-]+)*{_TELLING}(?=$|[\s_-]))""", re.I | re.X)
INSIDE = {"article", "main"}
INSIDE_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|main)(?=$|[\s_-])", re.I)

# Gains in nats: how much more likely content than boilerplate is, given each trait.
GAIN_INSIDE, LOSS_OUTSIDE, GAIN_HEADING, LOSS_LINKS, START = 4.0, 12.0, 1.0, 5.0, -1.0
LOSS_NAME, LOSS_FORM = 6.5, 6.5
#: Characters without links up to which a form counts in full; one around a whole page hardly counts.
FORM_SIZE = 400
#: A name counts less where all within has more characters without links than this and nearly all of the page.
NAME_SIZE, NAME_SHARE = 1000, 0.75
NEIGHBOURS, SAME_ELEMENT = 0.5, 1.0


@dataclass
class Block:
    """Running text with the element it lies in and the gain from the elements around it."""

    element: int
    around: float
    heading: bool
    form: int = 0
    named: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def gain(self) -> float:
        size = sum(map(len, self.parts))
        return START + self.around + GAIN_HEADING * self.heading + math.log1p(size / 20) - LOSS_LINKS * self.linked / size


def _around(tag: str, attributes: str, outer: float, named: bool) -> tuple[float, bool]:
    """The gain within an element, and whether its name speaks against it.

    Some elements are always outside the article; a name can be outweighed.
    """
    if outer <= -LOSS_OUTSIDE:
        return outer, False
    if tag in OUTSIDE or tag == "header" and outer <= 0:
        return -LOSS_OUTSIDE, False
    names = " ".join(filter(None, (x for m in _NAMES.finditer(attributes) for x in m.groups()))) if attributes else ""
    if names and tag not in ("html", "body") and OUTSIDE_NAME.search(names):
        return min(outer, 0.0), True
    if tag in INSIDE or names and not named and INSIDE_NAME.search(names):
        return min(outer + GAIN_INSIDE, GAIN_INSIDE), False
    return outer, False


def text_blocks(page: str) -> list[Block]:
    """All blocks with visible text, in page order."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, float, int, int]] = [("", 0, 0.0, 0, 0)]
    current, elements, links, at, n = None, 0, 0, 0, len(page)
    tags_end = page.rfind(">") + 1
    if (comment := page.find("<!--", tags_end)) >= 0:
        n = comment
    while at < n:
        # Behind the last tag, each "<" would be searched to the end of the page.
        found = _TAG.search(page, at) if at < tags_end else None
        text = page[at : found.start() if found else n]
        if text and not text.isspace():
            if current is None:
                tag, element, around, form, named = stack[-1]
                parent = stack[-2][1] if len(stack) > 1 and tag in SELF_CLOSING | {"h1", "h2", "h3", "h4", "h5", "h6"} else element
                current = Block(parent, around, tag[:1] == "h" and tag[1:].isdigit(), form, named)
                blocks.append(current)
            current.parts.append(text)
            current.linked += len(text) if links else 0
        elif text and current:
            current.parts.append(" ")
        if not found:
            break
        at = found.end()
        close, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in HIDDEN:
            if not close and not attributes.endswith("/"):
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(page, at)
                at = end.end() if end else n
        elif tag == "a":
            links = 0 if close else 1
        elif tag == "br":
            if current:
                current.parts.append(" ")
        elif tag in BLOCK:
            current, links = None, 0
            if close:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
            elif tag not in EMPTY:
                if stack[-1][0] == "p" or stack[-1][0] == tag and tag in SELF_CLOSING:
                    stack.pop()
                elements += 1
                _, _, outer, form, named = stack[-1]
                around, against = _around(tag, attributes, outer, named > 0)
                stack.append((tag, elements, around, elements if tag == "form" else form, named or elements * against))
    sizes, named_sizes = Counter(), Counter()
    for block in blocks:
        size = sum(map(len, block.parts)) - block.linked
        sizes[block.form] += size
        named_sizes[block.named] += size
    total = max(sum(named_sizes.values()), 1)
    for block in blocks:
        if block.named:
            size = named_sizes[block.named]
            block.around -= LOSS_NAME * (1.0 if size <= NAME_SIZE else min(1.0, (1 - size / total) / (1 - NAME_SHARE)))
        if block.form:
            block.around -= LOSS_FORM * min(1.0, FORM_SIZE / max(sizes[block.form], 1))
    return blocks


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    blocks = text_blocks(page or "")
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEIGHBOURS
        if block.element in last:
            pair = last[block.element], i
            edges[pair] = edges.get(pair, 0.0) + SAME_ELEMENT
        last[block.element] = i
    chosen = chosen_side([block.gain() for block in blocks], edges)
    lines = (" ".join(html.unescape("".join(block.parts)).split()) for block, keep in zip(blocks, chosen) if keep)
    return "\n".join(filter(None, lines))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)`` for every row, from the whole page.

    Character references are decoded and white space within a block becomes one
    space. A null or empty page, and one without an article, gives an empty
    text. Repeated rows give repeated results; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return pages.mapInArrow(extract, "page_id long, url string, text string")
