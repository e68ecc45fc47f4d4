"""Main text of web pages, by shallow text features.

A page becomes a flat list of text blocks. Each block is described by its own
and its neighbours' word count and link density, and by whether it stands in
an element that names its role. A decision tree, trained on a small table of
labelled blocks, keeps the blocks of the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sevlane.session import ship_package

#: Elements whose content is never text of the page.
DROPPED = "script|style|title|noscript|template|textarea|iframe|svg|select|button|object"
DROP = re.compile(rf"<!--.*?(?:-->|$)|<({DROPPED})\b.*?(?:</\1\s*>|$)|<[!?][^>]*(?:>|$)", re.I | re.S)
TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)|</?[a-zA-Z][^>]*(?:>|$)")
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"div", "section", "nav", "aside", "header", "footer", "form", "article", "main", "ul", "ol", "table", "dialog", "menu", "figure"}
BESIDE = {"nav", "aside", "footer", "form", "dialog", "menu"}
ROLE = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Words in an element's class, id or role that name something beside the article.
BESIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice",
    "popup", "modal", "newsletter", "subscribe", "sidebar", "menu", "nav", "navigation", "navbar", "breadcrumb", "breadcrumbs", "footer",
    "comment", "comments", "disqus", "reply", "replies", "related", "recommended", "share", "social", "toolbar", "widget", "masthead",
    "search", "login", "complementary", "contentinfo", "alert", "disclaimer", "pagination",
}

#: Labelled blocks: words, link density, the same of the block before and after, place (0 unnamed, 1 article, 2 beside it), main text or not.
LABELLED = """
1 1.0 0 0.0 1 1.0 2 0
1 1.0 1 1.0 1 1.0 0 0
3 1.0 2 1.0 2 1.0 0 0
2 1.0 3 1.0 40 0.0 0 0
4 0.5 1 1.0 3 1.0 0 0
6 0.7 9 0.8 5 1.0 0 0
8 0.0 1 1.0 9 0.0 2 0
15 0.0 1 1.0 12 0.0 2 0
30 0.0 60 0.0 0 0.0 2 0
45 0.0 20 0.0 30 0.0 2 0
90 0.1 70 0.0 60 0.0 2 0
12 0.1 50 0.0 0 0.0 2 0
5 0.0 1 1.0 2 1.0 0 0
7 0.0 2 1.0 0 0.0 0 0
10 0.0 4 1.0 1 1.0 0 0
4 0.0 0 0.0 1 1.0 0 0
9 0.2 3 0.9 2 1.0 0 0
6 0.0 45 0.0 3 1.0 0 0
8 0.0 8 0.0 55 0.0 1 1
1 0.0 48 0.0 1 0.0 1 1
1 0.0 1 0.0 48 0.0 1 1
2 0.0 90 0.0 35 0.0 1 1
6 0.0 1 1.0 68 0.0 1 1
14 0.0 24 0.0 43 0.0 1 1
25 0.1 90 0.0 8 0.0 1 1
68 0.0 13 0.0 92 0.0 1 1
92 0.3 68 0.0 98 0.0 1 1
49 0.0 11 0.0 11 1.0 1 1
3 0.0 2 0.0 0 0.0 1 1
5 0.4 40 0.0 60 0.0 1 1
12 0.3 33 0.1 21 0.0 1 1
5 1.0 60 0.0 6 1.0 1 0
6 1.0 5 1.0 7 1.0 1 0
9 0.9 7 1.0 12 0.0 1 0
2 1.0 70 0.0 3 1.0 1 0
40 0.0 2 1.0 50 0.0 0 1
55 0.1 40 0.0 60 0.0 0 1
80 0.0 50 0.0 3 1.0 0 1
120 0.2 6 0.0 90 0.0 0 1
22 0.0 60 0.0 70 0.0 0 1
18 0.0 45 0.0 30 0.0 0 1
9 0.0 50 0.0 64 0.0 0 1
7 0.0 38 0.0 80 0.1 0 1
5 0.0 70 0.0 44 0.0 0 1
28 0.1 3 1.0 41 0.0 0 1
35 0.0 22 0.0 2 1.0 0 1
25 0.7 30 0.8 20 0.9 0 0
60 0.8 5 1.0 8 1.0 0 0
"""


@dataclass
class Node:
    """A test on one feature, or a leaf with its class."""

    keep: bool
    feature: int = -1
    cut: float = 0.0
    sides: list[Node] = field(default_factory=list)

    def decide(self, x: tuple) -> bool:
        node = self
        while node.sides:
            node = node.sides[x[node.feature] > node.cut]
        return node.keep


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Node:
    """A decision tree by Gini impurity."""
    node = Node(bool(2 * y.sum() > len(y)))
    if depth and 0 < y.sum() < len(y):
        gini = lambda part: len(part) * part.mean() * (1 - part.mean()) if len(part) else 0.0
        tests = []
        for f in range(x.shape[1]):
            values = np.unique(x[:, f])
            for cut in (values[1:] + values[:-1]) / 2:
                tests.append((gini(y[x[:, f] <= cut]) + gini(y[x[:, f] > cut]), -f, float(cut)))
        if tests:
            _, f, node.cut = min(tests)
            node.feature = -f
            low = x[:, node.feature] <= node.cut
            node.sides = [fit_tree(x[low], y[low], depth - 1), fit_tree(x[~low], y[~low], depth - 1)]
    return node


def default_tree() -> Node:
    rows = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return fit_tree(rows[:, :-1], rows[:, -1])


def _place(name: str, attributes: str, outer: int) -> int:
    """Place of an element inside one of place ``outer``."""
    words = {w.lower() for m in ROLE.finditer(attributes) for w in re.split(r"[^A-Za-z]+", " ".join(filter(None, m.groups())))}
    if outer == 2 or name in BESIDE or words & BESIDE_WORDS or name == "header" and outer == 0:
        return 2
    return 1 if name in ("article", "main") else outer


def text_blocks(page: str) -> list[tuple[str, int, float, int]]:
    """Text, words, link density and place of each block of a page, in order."""
    page = DROP.sub(" ", page)
    blocks, parts, linked, stack = [], [], 0, [("", 0)]
    link, at = False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            blocks.append((text, words, min(1.0, linked / words), stack[-1][1]))
        parts.clear()
        linked = 0

    for m in [*TAG.finditer(page), None]:
        piece = page[at : m.start() if m else len(page)]
        parts.append(piece)
        if link:
            linked += len(piece.split())
        if m is None:
            break
        at, name = m.end(), (m[2] or "").lower()
        if name == "a":
            link = not m[1]
        if name in INLINE or not name:
            continue
        close()
        if name in CONTAINERS:
            if not m[1]:
                stack.append((name, _place(name, m[3], stack[-1][1])))
            elif any(x == name for x, _ in stack):
                while stack.pop()[0] != name:
                    pass
    close()
    return blocks


def main_text(page: str | None, tree: Node) -> str:
    """The blocks that ``tree`` keeps, joined by single spaces; empty if there are none."""
    blocks = text_blocks(page or "")
    around = [(0, 0.0), *((n, d) for _, n, d, _ in blocks), (0, 0.0)]
    return " ".join(b[0] for i, b in enumerate(blocks) if tree.decide((b[1], b[2], *around[i], *around[i + 2], b[3])))


def extract_text(df: DataFrame, page: str = "html") -> DataFrame:
    """All rows and columns of ``df`` but ``page``, with ``text`` and ``n_chars`` of its main text.

    A null page counts as empty and gives an empty text. Columns named like
    the new ones are replaced.
    """
    ship_package(df.sparkSession)
    kept = [c for c in df.columns if c not in (page, "text", "n_chars")]
    inner = df.select(*kept, page).toDF(*(f"c{i}" for i in range(len(kept))), "page")
    tree = default_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x, tree) for x in batch.column(len(kept)).to_pylist()]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "text", "n_chars"])

    schema = inner.drop("page").schema.add("text", "string").add("n_chars", "long")
    return inner.mapInArrow(run, schema).toDF(*kept, "text", "n_chars")
