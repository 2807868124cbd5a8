"""Web pages as trees of blocks, and what the main-text model knows of each block.

A block is an element that begins a new line: a paragraph, a list item, a
section. Inline elements only lend their text to the block around them. All
blocks of a run of pages stand in one list in page order, so that a subtree is
a slice of it and its sums are differences of running totals.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed frame hr input link meta param source track".split())
# Elements whose content is no text of the page.
SILENT = set("button canvas datalist head iframe math noscript object script select style svg template textarea "
             "title".split())
IN_HEAD = set("noscript script style template title".split())
# Elements that end an open one of these kinds, unless one of the others stands between them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

TAGS = {"paragraph": "p blockquote pre", "heading": "h1 h2 h3 h4 h5 h6", "list": "ul ol dl menu", "item": "li dt dd",
        "article": "article main", "top": "header", "bottom": "footer", "navigation": "nav", "beside": "aside",
        "form": "form fieldset label legend", "table": "table tbody thead tr td th", "figure": "figure figcaption",
        "dialog": "dialog", "section": "section", "page": "html body"}
TOKENS = {
    "article": "article body content entry main post prose story text",
    "comments": "comment commentary commenter comments disqus discussion feedback replies reply respond thread",
    "beside": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination tabs toolbar topbar",
    "frame": "bottom branding colophon contentinfo copyright foot footer head header legal logo masthead",
    "advert": "ad ads adv advert advertisement adverts banner promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup warning",
    "form": "contact field form login newsletter register search signup subscribe subscription",
    "share": "facebook follow share sharing social twitter"}
_BITS = {**{("tag", t): 1 << i for i, ts in enumerate(TAGS.values()) for t in ts.split()},
         **{("token", t): 1 << len(TAGS) + i for i, ts in enumerate(TOKENS.values()) for t in ts.split()}}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMED = ("class", "id", "role", "itemprop")
FLAGS = len(TAGS) + len(TOKENS)


class PageTrees(HTMLParser):
    """Blocks and texts of the pages given to ``add``, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parent, self.last, self.depth, self.place, self.children = [], [], [], [], []
        self.flags, self.above, self.silent, self.main = [], [], [], []
        self.text, self.linked, self.stops = [], [], []
        self.pieces: list[tuple[int, list[str]]] = []

    def add(self, html: str) -> tuple[int, int]:
        """Parse a page; its root block and the end of its blocks."""
        root = len(self.parent)
        self.reset()
        self.open: list[tuple[str, int]] = []
        self.names: Counter[str] = Counter()
        self.link, self.fresh = -1, True
        self._begin("", 0, None)
        self.feed(html)
        self.close()
        self._end(0)
        return root, len(self.parent)

    def _begin(self, tag: str, flags: int, main: bool | None) -> None:
        up = self.open[-1][1] if self.open else -1
        here = len(self.parent)
        self.parent.append(up if up >= 0 else here)
        self.last.append(here)
        self.depth.append(len(self.open))
        self.flags.append(flags)
        self.above.append(self.above[up] | self.flags[up] if up >= 0 else 0)
        self.silent.append(tag in SILENT or up >= 0 and self.silent[up])
        self.main.append(main if main is not None or up < 0 else self.main[up])
        self.place.append(self.children[up] if up >= 0 else 0)
        if up >= 0:
            self.children[up] += 1
        for values in (self.children, self.text, self.linked, self.stops):
            values.append(0)
        self.open.append((tag, here))
        self.names[tag] += 1
        self.fresh = True

    def _end(self, level: int) -> None:
        """Close the open blocks from ``level`` on."""
        for tag, node in self.open[level:]:
            self.last[node] = len(self.parent)
            self.names[tag] -= 1
        if self.open[level:] and self.link >= self.open[level][1]:
            self.link = -1
        del self.open[level:]
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "a":
                self.link = self.open[-1][1]
            return
        self.fresh = True
        if tag in EMPTY:
            return
        if self.open[-1][0] == "p":
            self._end(len(self.open) - 1)
        if self.names["head"] and tag not in IN_HEAD:
            self._end(next(i for i, (t, _) in enumerate(self.open) if t == "head"))
        if tag in ENDS:
            ended, fence = ENDS[tag]
            for level in range(len(self.open) - 1, 0, -1):
                if self.open[level][0] in fence:
                    break
                if self.open[level][0] in ended:
                    self._end(level)
                    break
        found = dict(attrs)
        flags = _BITS.get(("tag", tag), 0)
        for name in _NAMED:
            for token in _TOKEN.findall(found.get(name) or ""):
                flags |= _BITS.get(("token", token.lower()), 0)
        self._begin(tag, flags, found["data-main"] == "1" if "data-main" in found else None)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = -1
        elif self.names[tag] and tag:
            level = len(self.open) - 1
            while self.open[level][0] != tag:
                level -= 1
            self._end(level)

    def handle_data(self, data: str) -> None:
        node = self.open[-1][1]
        if self.silent[node]:
            return
        if self.fresh:
            self.pieces.append((node, []))
            self.fresh = False
        self.pieces[-1][1].append(data)
        if not data.isspace():
            self.text[node] += len(data)
            self.linked[node] += len(data) * (self.link >= 0)
            self.stops[node] += data.count(".") + data.count(",")

    def features(self) -> np.ndarray:
        """One row per block: its flags and those above it, its text, its siblings and its place."""
        parent, last = np.array(self.parent), np.array(self.last)
        here = np.arange(len(parent))

        def below(values: list[int] | np.ndarray) -> np.ndarray:
            total = np.append(0, np.cumsum(values, dtype="f8"))
            return total[last] - total[here]

        flags = np.array([self.flags, self.above], "u8")
        bits = (flags[:, :, None] >> np.arange(FLAGS, dtype="u8") & np.uint64(1)).astype("f4")
        own = np.array(self.text)
        text, linked, stops, pieces = (below(v) for v in (own, self.linked, self.stops, own > 0))
        paragraphs = below(np.array(self.flags) & 1)
        root = np.maximum.accumulate(np.where(parent == here, here, 0))
        before = np.append(0, np.cumsum(own, dtype="f8"))[:-1]
        whole = np.maximum(text[root], 1)
        dense, long, full = linked / np.maximum(text, 1), text / np.maximum(pieces, 1), stops / np.maximum(text, 1)
        siblings = np.array(self.children)[parent]
        numbers = [np.log1p(text), dense, long, full, np.log1p(pieces), np.log1p(paragraphs), text / whole,
                   (before - before[root]) / whole, np.array(self.depth), np.array(self.place) / np.maximum(siblings, 1),
                   np.log1p(siblings), text / np.maximum(text[parent], 1), dense[parent], long[parent],
                   np.log1p(paragraphs[parent]), text[parent] / whole]
        return np.column_stack([bits[0], bits[1], *numbers]).astype("f4")
