"""The block elements of a web page: their text, and features that tell articles from furniture."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
# Elements whose content is never shown as text of the page.
HIDDEN = frozenset("title script style template noscript svg iframe object select textarea button".split())
# An opening tag ends an open element of the first set, unless one of the second stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
CELLS = frozenset(("td", "th"))
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


class PageTree(HTMLParser):
    """Block elements in page order, and the blocks of text that stand in them.

    Broken markup is read as browsers do in the common cases: missing end tags
    are implied, and end tags without a beginning are ignored.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.depth, self.tokens, self.truth = [-1], [0], [["<html"]], ["0"]
        self.start, self.controls = [0], [0]
        self.blocks: list[tuple[int, str, int]] = []
        self._open: list[tuple[str, int]] = [("html", 0)]
        self._count: Counter[str] = Counter()
        self._text: list[str] = []
        self._links = self._hidden = self._seen = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1][1], text, self._links))
            self._seen += len(text)
        self._text, self._links = [], 0

    def _pop(self, tags: set[str], within: frozenset[str] | set[str] | None) -> None:
        """Close the innermost open element of ``tags`` with all in it.

        Unless one of ``within`` stands between, or any block element if that is None.
        """
        if not any(self._count[tag] for tag in tags):
            return
        for at in range(len(self._open) - 1, 0, -1):
            tag = self._open[at][0]
            if tag in tags:
                if any(name not in INLINE and name not in HIDDEN for name, _ in self._open[at:]):
                    self._end_block()
                for name, _ in self._open[at:]:
                    self._count[name] -= 1
                    self._hidden -= name in HIDDEN
                del self._open[at:]
                return
            if tag not in INLINE if within is None else tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        node = self._open[-1][1]
        if tag in ("input", "button", "select", "textarea"):
            self.controls[node] += 1
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE:
            if tag in ENDS:
                self._pop(*ENDS[tag])
            elif tag not in VOID and tag not in HIDDEN:
                self._pop({"p"}, CELLS)
            if tag not in HIDDEN:
                self._end_block()
        if tag in VOID:
            return
        if tag not in INLINE and tag not in HIDDEN and not self._hidden:
            node = self._add(tag, dict(attrs), self._open[-1][1])
        self._open.append((tag, node))
        self._count[tag] += 1
        self._hidden += tag in HIDDEN

    def _add(self, tag: str, attrs: dict[str, str | None], parent: int) -> int:
        named = " ".join(attrs.get(name) or "" for name in ("class", "id", "role", "itemprop"))
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.tokens.append([f"<{tag}", *{t.lower() for t in _TOKEN.findall(named)}])
        self.truth.append(attrs.get("data-main") or self.truth[parent])
        self.start.append(self._seen)
        self.controls.append(0)
        return len(self.parent) - 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._pop({tag}, None)
        elif tag not in ("html", "head", "body"):
            self._pop({tag}, frozenset() if tag in ("table", "tbody", "thead", "tfoot", "tr", *CELLS) else CELLS)

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            if self._count["a"]:
                self._links += len(data)


def features(page: PageTree, evidence: dict[str, float]) -> np.ndarray:
    """One row per block element.

    ``evidence`` has the log-odds of tag names (as ``<tag``) and words in
    attributes to stand in an article. Other features measure the text below
    an element, its links and punctuation, its depth and its siblings.
    """
    n = len(page.parent)
    parent = np.array(page.parent)
    own = np.zeros((n, 6))
    own[:, 5] = page.controls
    for node, text, links in page.blocks:
        stops = text.count(".") + text.count(",") + text.count("。")
        own[node, :5] += len(text), min(links, len(text)), 1, text[-1] in ".!?…。\"”»", stops
    below, nodes = own.copy(), np.ones(n)
    for i in range(n - 1, 0, -1):
        below[parent[i]] += below[i]
        nodes[parent[i]] += nodes[i]
    said = np.zeros((n, 5))
    children, place = np.zeros(n), np.zeros(n)
    alike: Counter[tuple[int, str]] = Counter()
    for i in range(n):
        tag, *names = (evidence.get(t, 0.0) for t in page.tokens[i])
        low, high = min(names, default=0.0), max(names, default=0.0)
        above = said[parent[i]] if i else said[0]
        said[i] = tag, low, high, min(above[3], above[0], above[1]), max(above[4], above[0], above[2])
        place[i] = children[parent[i]]
        children[parent[i]] += i > 0
        alike[page.parent[i], page.tokens[i][0]] += 1
    chars, total = np.maximum(below[:, 0], 1), max(1.0, below[0, 0])
    siblings = np.maximum(children[parent], 1)
    same = np.array([alike[page.parent[i], page.tokens[i][0]] for i in range(n)])
    log = np.log1p
    return np.column_stack(
        [
            said,
            log(below[:, 0]),
            below[:, 0] / total,
            below[:, 1] / chars,
            log(below[:, 2]),
            log(below[:, 0] / np.maximum(below[:, 2], 1)),
            log(below[:, 0] / nodes),
            below[:, 3] / np.maximum(below[:, 2], 1),
            below[:, 4] / chars,
            log(own[:, 0]),
            log(below[:, 5]),
            np.array(page.depth),
            log(siblings),
            place / siblings,
            same / siblings,
            below[:, 0] / np.maximum(below[parent, 0], 1),
            below[parent, 1] / np.maximum(below[parent, 0], 1),
            log(below[parent, 0]),
            np.array(page.start) / total,
        ]
    )
