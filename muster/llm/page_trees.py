"""Web pages as small trees of blocks, and how such trees are matched and merged.

Inline markup only styles the text of a block, so a page is a tree of block elements
whose leaves are texts.  ``shape`` is the page without its texts, each repeated sibling
once: an article with 300 paragraphs has the shape of one with three.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Elements that start a new block; all others style text or hold none.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section select summary table
tbody td tfoot th thead tr ul
""".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("audio button canvas head iframe math noscript object script style svg template textarea title video".split())
#: Elements that end an open one of the second kind, as far up as the nearest of the third.
ENDS = {
    **dict.fromkeys(["li"], (("li",), ("ul", "ol", "menu", "dir"))),
    **dict.fromkeys(["dt", "dd"], (("dt", "dd"), ("dl",))),
    **dict.fromkeys(["td", "th"], (("td", "th"), ("tr", "table"))),
    **dict.fromkeys(["tr"], (("tr",), ("table",))),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (("thead", "tbody", "tfoot"), ("table",))),
    **dict.fromkeys(["option"], (("option",), ("select",))),
}
#: Deeper elements count as children of the one at this depth, as browsers do.
MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z) |
    <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z) | <(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

Shape = tuple  # (label, children)
TEXT: Shape = ("#", ())
LINKS: Shape = ("# linked", ())


@dataclass(slots=True)
class Element:
    tag: str
    names: str = ""
    children: list = field(default_factory=list)
    shape: Shape = TEXT


@dataclass(slots=True)
class Text:
    text: str
    linked: int = 0

    @property
    def shape(self) -> Shape:
        return LINKS if 2 * self.linked > len(self.text) else TEXT


class _Builder:
    def __init__(self) -> None:
        self.root = Element("html")
        self.open = [self.root]
        self.text: list[str] = []
        self.linked = 0
        self.link_depth = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.open[-1].children.append(Text(text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def add_text(self, raw: str) -> None:
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            self.text.append(text)
            if self.link_depth:
                self.linked += len(text)

    def close_until(self, tags: tuple[str, ...], barriers: tuple[str, ...]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                self.end_block()
                del self.open[at:]
                self.link_depth = min(self.link_depth, at)
                return
            if self.open[at].tag in barriers:
                return

    def start(self, tag: str, attributes: str) -> None:
        self.end_block()
        if tag in ("html", "body"):
            return
        self.close_until(("p",), ("td", "th", "li", "table"))
        if tag in ENDS:
            self.close_until(*ENDS[tag])
        names = " ".join(map("".join, _NAMES.findall(attributes))) if "=" in attributes else ""
        element = Element(tag, names)
        self.open[-1].children.append(element)
        if tag != "hr" and len(self.open) < MAX_DEPTH:
            self.open.append(element)

    def add_tag(self, closing: bool, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.link_depth = 0 if closing else len(self.open)
        elif tag in BLOCKS:
            if closing:
                self.close_until((tag,), ())
            else:
                self.start(tag, attributes)


def _shape(element: Element) -> Shape:
    for child in element.children:
        if isinstance(child, Element):
            child.shape = _shape(child)
    label = f"{element.tag} {re.sub(r'[0-9]+', '', element.names)}".rstrip()
    return label, tuple(dict.fromkeys(child.shape for child in element.children))


def parse_page(source: str) -> Element:
    """The page's blocks.  Broken markup is read as browsers do: missing ends are implied, stray ones ignored."""
    page, at = _Builder(), 0
    while found := _MARKUP.search(source, at):
        page.add_text(source[at : found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if tag in HIDDEN and not (found[1] or found[4]):
            if tag == "head":  # may lack its end
                continue
            end = re.compile(rf"</{re.escape(tag)}(?![\w-])[^>]*(?:>|\Z)", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
        elif tag:
            page.add_tag(bool(found[1] or found[4]), tag, found[3] or found[6] or "")
    page.add_text(source[at:])
    page.end_block()
    page.root.shape = _shape(page.root)
    return page.root


def _align(a: Shape, b: Shape) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes that can be paired in order, and which children pair up."""
    if a[0] != b[0]:
        return 0, []
    rows = [[0] * (len(b[1]) + 1)]
    for x in a[1]:
        above, row = rows[-1], [0]
        for j, y in enumerate(b[1]):
            pair = matching(x, y)
            row.append(max(row[j], above[j + 1], above[j] + pair if pair else 0))
        rows.append(row)
    pairs, i, j = [], len(a[1]), len(b[1])
    while i and j:
        if rows[i][j] == rows[i - 1][j]:
            i -= 1
        elif rows[i][j] == rows[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return rows[-1][-1] + 1, pairs[::-1]


def _nodes(shape: Shape) -> int:
    return 1 + sum(map(_nodes, shape[1]))


def matching(a: Shape, b: Shape) -> int:
    """How many nodes of two trees match."""
    if a[0] != b[0]:
        return 0
    return _nodes(a) if a == b else _align(a, b)[0]


def merge(a: Shape, b: Shape) -> Shape:
    """One tree that holds both: matched nodes once, the others in their places."""
    if a == b:
        return a
    children, i, j = [], 0, 0
    for x, y in [*_align(a, b)[1], (len(a[1]), len(b[1]))]:
        children += a[1][i:x] + b[1][j:y]
        if x < len(a[1]):
            children.append(merge(a[1][x], b[1][y]))
        i, j = x + 1, y + 1
    return a[0], tuple(dict.fromkeys(children))


def slots(shape: Shape, wrapper: Shape, first: int = 0) -> dict:
    """For each leaf of ``shape``, by its path of child numbers, the number of the wrapper's leaf that it fills."""
    starts, count = [], first
    for child in wrapper[1]:
        starts.append(count)
        count += leaves(child)
    partner = dict(_align(shape, wrapper)[1])
    found: dict = {}
    for i, child in enumerate(shape[1]):
        # Siblings alike are in a wrapper once, so one out of order may have no partner of its own.
        alike = (j for j, other in enumerate(wrapper[1]) if other[0] == child[0])
        j = partner[i] if i in partner else next(alike, None)
        if j is None:
            continue
        if child in (TEXT, LINKS):
            found[(i,)] = starts[j]
        else:
            found |= {(i, *path): slot for path, slot in slots(child, wrapper[1][j], starts[j]).items()}
    return found


def leaves(shape: Shape) -> int:
    return 1 if shape in (TEXT, LINKS) else sum(map(leaves, shape[1]))
