"""Main text of HTML pages by tree scoring.

Each paragraph passes points for its length and commas to the elements that hold it, less
to the more distant ones; an element's points are then discounted by the share of its text
that is links. The best container shows where the article is; what stands around it is kept too,
unless it is page furniture or mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby, pairwise

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements that never hold the article.
SKIPPED = frozenset("script style noscript template head title nav header footer aside form button select textarea iframe svg object dialog menu".split())
# Words for menus, adverts, notices and comments in the names that pages give their parts.
FURNITURE = (
    r"ads?|advert\w*|banner|sponsor\w*|promos?|promotions?|nav(?:bar|igation|box|menu|links?|list)?|menu|menubar|breadcrumbs?|sidebar|side|"
    r"(?:page[_-]+)?footer|header|masthead|cookies?|consent|popup|modal|newsletter|subscribe|share|social|related|recommended|comments?|respond|disqus|"
    r"login|search|complementary|contentinfo"
)
# Words for place and form that may stand beside them, as in "left-sidebar" or "cookie-notice".
PLACE = (
    r"left|right|top|bottom|main|site|global|primary|secondary|mobile|desktop|sticky|inner|outer|area|bar|block|box|buttons?|column|container|form|group|"
    r"icons?|items?|links?|list|notice|overlay|panel|row|slot|thread|unit|widget|wrap|wrapper|posts|articles|stories|signup|google|\d+(?:x\d+)?"
)
# What a name that ends in one of these words is, whatever stands before, as in "reader-comments"; "has-comments" is about the page around.
LAST = r"comments?|notices?|notification|alerts?|adverts?|advertisements?|sponsored|sidebar|navigation|navbar|breadcrumbs?|newsletter"
# A whole class, role or id of one of the two kinds: "related-work" and "side-effects" name parts of the article.
CLUTTER = re.compile(
    rf"(?i)(?<!\S)(?:(?:(?:{PLACE})[_-]+)*(?:{FURNITURE}|adsbygoogle)(?:[_-]+(?:{FURNITURE}|{PLACE}|content))*"
    rf"|(?!(?:has|with|without|no|show|hide)[_-])(?:[^\s_-]+[_-]+)*(?:{LAST}))(?!\S)"
)
# Only on these elements does an id name a part of the page; headings, sections, terms and the like have ids made from their titles.
NAMED_BY_ID = frozenset("div ul ol table".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 html li main ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
# Opening one of these ends an open element of the second group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ARTICLE = frozenset({"article", "main"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Element:
    """An element with its children and text in page order."""

    tag: str
    parent: Element | None = None
    clutter: bool = False
    content: list[Element | str] = field(default_factory=list)
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0


class TreeBuilder(HTMLParser):
    """Builds a tree from tag soup; script, style and comments leave nothing."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            self.at.content.append("\n" if tag in ("br", "hr") else " ")
            return
        closes = CLOSES.get(tag) or ({"p"} if tag in BLOCKS else ())
        if closes:
            self.leave(closes, BLOCKS - closes)
        names = " ".join(v for k, v in attrs if k in ("class", "role") and v)
        if tag in NAMED_BY_ID and "section" not in names.split():
            names += "".join(f" {v}" for k, v in attrs if k == "id" and v)
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        clutter = tag in SKIPPED or hidden or (tag not in ("html", "body", *ARTICLE) and bool(names) and bool(CLUTTER.search(names)))
        self.at = Element(tag, self.at, clutter)
        self.at.parent.content.append(self.at)
        if tag == "main":  # whatever holds the main element is no clutter, such as a form around the whole page
            holder = self.at
            while holder := holder.parent:
                holder.clutter = False

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.leave({tag}, frozenset() if tag in BLOCKS or tag in SKIPPED else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.at.content.append(data)

    def parse_html_declaration(self, i: int) -> int:
        """Read ``<![...>`` as a comment, as browsers do; the base class raises on unknown section names."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def leave(self, tags, barriers) -> None:
        """Leave the innermost open element of ``tags``, unless one of ``barriers`` lies before it."""
        element = self.at
        while element.parent:
            if element.tag in tags:
                self.at = element.parent
                return
            if element.tag in barriers:
                return
            element = element.parent


def in_order(root: Element) -> Iterator[tuple[Element, bool]]:
    """Each element that isn't clutter, once when it opens (true) and once when it closes (false)."""
    stack = [(root, True)]
    while stack:
        element, opens = stack.pop()
        if element.clutter:
            continue
        yield element, opens
        if opens:
            stack.append((element, False))
            stack.extend((c, True) for c in reversed(element.content) if isinstance(c, Element))


def score_tree(root: Element) -> list[Element]:
    """Set text lengths and points of every element; returns those with points, in page order."""
    for element, opens in in_order(root):
        if opens:
            continue
        text = [c for c in element.content if isinstance(c, str)]
        inner = [c for c in element.content if isinstance(c, Element) and not c.clutter]
        element.chars = sum(len(SPACE.sub(" ", t).strip()) for t in text) + sum(c.chars for c in inner)
        element.link_chars = element.chars if element.tag == "a" else sum(c.link_chars for c in inner)
        own = sum(map(len, text)) + sum(c.chars for c in inner if c.tag not in BLOCKS)
        if element.tag in BLOCKS and own >= 25:
            commas = sum(t.count(",") for t in text)
            points, share, holder = 1 + commas + min(own / 100, 3), 1.0, element.parent or element
            if element.tag not in ("p", "pre", "blockquote", "li", "td"):
                holder = element
            while holder and share > 0.1:
                holder.points += points * share
                holder, share = holder.parent, share / 2
    return [e for e, opens in in_order(root) if opens and e.points]


def final_points(element: Element) -> float:
    """Points after the discount for links."""
    return element.points * (1 - element.link_chars / max(1, element.chars))


def drop_links_beside(element: Element, least: float) -> None:
    """Remove what is mostly links from around ``element``: blocks, and runs of text between blocks.

    Headings stay, since many link to themselves, and so does what has ``least`` points after the discount.
    """
    kept: list[Element | str] = []
    for _, run in groupby(element.parent.content, lambda c: id(c) if c is element or isinstance(c, Element) and c.tag in BLOCKS else None):
        parts = list(run)
        inner = [c for c in parts if isinstance(c, Element) and not c.clutter]
        chars = sum(c.chars for c in inner) + sum(len(SPACE.sub(" ", c).strip()) for c in parts if isinstance(c, str))
        few_links = 2 * sum(c.link_chars for c in inner) <= chars
        if element in parts or few_links or inner[0].tag in HEADINGS or max(map(final_points, inner)) >= least:
            kept += parts
        else:
            kept.append(" ")
    element.parent.content = kept


def kept_elements(root: Element) -> list[Element]:
    """The elements that hold the article, in page order.

    On a page without article elements that is the whole page, and where several lie around
    the best container it is the outermost. Between the two only clutter and what is mostly
    links are left out, so no part is lost for being short. A single article element is kept
    whole, with the siblings that are articles too, have a fifth of its points or are running text; none of
    them may be mostly links.
    """
    scored = score_tree(root)
    if not scored:
        return [root]
    best = max(scored, key=final_points)
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    marked = [i for i, e in enumerate(around) if e.tag in ARTICLE]
    if len(marked) != 1:
        inside = around[marked[0] : marked[-1] + 1] if marked else around
        for element, _ in pairwise(inside):
            drop_links_beside(element, final_points(best) / 5)
        return inside[-1:]
    best = around[marked[0]]
    least = final_points(best) / 5
    siblings = [c for c in best.parent.content if isinstance(c, Element) and not c.clutter]
    return [
        c for c in siblings
        if c is best or c.points and final_points(c) >= least or (c.tag in ("p", "h1", "h2") and c.chars and c.link_chars < 0.25 * c.chars)
        or c.tag in ARTICLE and 2 * c.link_chars <= c.chars
    ]


def blocks_of(root: Element) -> list[str]:
    """Text of each block below ``root`` with single spaces; empty blocks are left out."""
    out, current = [], []

    def end() -> None:
        if text := SPACE.sub(" ", "".join(current)).strip():
            out.append(text)
        current.clear()

    stack: list[Element | str | None] = [root]
    while stack:
        part = stack.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            current.append(part)
        elif not part.clutter:
            block = part.tag in BLOCKS
            if block:
                end()
                stack.append(None)
            stack.extend(reversed(part.content))
    end()
    return out


def main_text(html: str | None) -> str:
    """Main text of a page, one block a line; empty for null, blank or text-free pages."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(b for kept in kept_elements(builder.root) for b in blocks_of(kept))


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extracted_text(html: Column) -> Column:
    """Main text of ``html``; see :func:`main_text`."""
    return _main_text(html)
