"""Main text of web pages, by classifying flat text blocks with a decision tree.

A page is cut into blocks at its block-level tags. A block is described by its number of
words, the share of its text that lies in links, the same two figures of the blocks before
and after it, whether it is a heading, and what the containers around it are named for. A
small decision tree, trained on the labelled block table below, keeps or drops it.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.tables import pick

#: Blocks of typical pages, made up as training data; pages are separated by blank lines.
#: Columns: 1 main text or 0 not, place (main, side or none), words, share in links, h for headings.
LABELLED_BLOCKS = """
0 side 1 1.0
0 side 2 1.0
0 side 12 0.0
1 main 9 0.0 h
1 main 74 0.0
1 main 3 0.0
1 main 41 0.1
1 main 1 0.0
1 main 130 0.05
0 side 14 0.0

0 none 2 1.0
0 none 3 1.0
0 none 1 1.0
1 none 8 0.0 h
1 none 55 0.02
1 none 18 0.0
1 none 4 0.0
1 none 90 0.1
0 none 4 1.0
0 none 6 0.9
0 none 5 0.4

0 side 30 0.0
0 side 45 0.3
1 main 6 0.0 h
1 main 2 0.0
1 main 25 0.5
1 main 12 1.0
1 main 60 0.0
0 side 38 0.0
0 side 70 0.0
0 side 2 0.0 h
0 side 5 1.0

0 none 3 0.0
0 none 5 1.0
1 none 12 0.0 h
1 none 33 0.0
1 none 7 0.0
1 none 28 0.15
0 none 3 1.0
0 none 7 0.6
0 none 2 0.0

1 none 200 0.0

1 none 6 0.0

1 main 1 0.0
"""

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*+>?|[^<]++|<""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template head title svg math iframe object select textarea button".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN_TAGS = frozenset("article main".split())
SIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
#: Words in class, id and role that name a container's purpose.
MAIN_NAMES = frozenset("article content main post entry story".split())
SIDE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising adbox banner breadcrumb breadcrumbs comment comments comentarios "
    "consent contentinfo cookie cookies copyright disclaimer disqus footer form gdpr header login masthead menu nav "
    "navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion "
    "recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "tags toolbar warning widget".split())
PLACES = {"side": -1, "none": 0, "main": 1}


class Block(NamedTuple):
    text: str
    words: int
    links: float
    place: int
    heading: bool


def _place(tag: str, attributes: str, outer: int) -> int:
    """Place of a container: what its own tag and names say, else that of the one around it."""
    names = {w for found in _NAMES.findall(attributes) for w in _WORDS.findall("".join(found).lower())}
    in_article_head = outer == 1 and (tag == "header" or names & {"header"})
    if (tag in SIDE_TAGS or names & SIDE_NAMES) and not in_article_head:
        return -1
    if outer >= 0 and (tag in MAIN_TAGS or names & MAIN_NAMES):
        return 1
    return outer


def blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page in order, white space normalised."""
    found: list[Block] = []
    text: list[str] = []
    linked = heading = 0
    stack: list[tuple[str, int]] = []
    in_link = False
    at, size = 0, len(page)

    def close() -> None:
        nonlocal linked, heading
        words = html.unescape("".join(text)).split()
        if words:
            length = sum(map(len, words))
            place = stack[-1][1] if stack else 0
            found.append(Block(" ".join(words), len(words), min(1.0, linked / length), place, bool(heading)))
        text.clear()
        linked = 0

    while at < size:
        match = _TOKEN.match(page, at)
        if match is None:  # a tag with an open quote ends at the next bracket
            end = page.find(">", at)
            at = size if end < 0 else end + 1
            continue
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            piece = match[0]
            if piece[0] != "<" or piece == "<":
                text.append(piece)
                if in_link:
                    linked += len("".join(piece.split()))
            continue
        closing, attributes = bool(match[1]), match[3]
        if tag in HIDDEN and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                if end:
                    at = end.end()
                elif tag != "head":
                    at = size
        elif tag == "a":
            in_link = not closing
        elif tag not in INLINE:
            close()
            in_link = False
            heading = tag in HEADINGS and not closing
            if tag in EMPTY or tag == "p":
                continue
            if not closing:
                stack.append((tag, _place(tag, attributes, stack[-1][1] if stack else 0)))
            elif any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
    close()
    return found


def features(page: list[Block]) -> np.ndarray:
    """One row per block: words, link share, both of the neighbours, place and heading."""
    own = np.array([(b.words, b.links) for b in page], float).reshape(-1, 2)
    none = np.zeros((1, 2))
    before, after = np.r_[none, own[:-1]], np.r_[own[1:], none]
    rest = np.array([(b.place, b.heading) for b in page], float).reshape(-1, 2)
    return np.hstack([own, before[:len(own)], after[:len(own)], rest])


class Tree(NamedTuple):
    """A node: blocks with ``feature`` up to ``cut`` go left; leaves have no feature."""

    share: float
    feature: int = -1
    cut: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Whether each row is main text."""
        if self.left is None or self.right is None:
            return np.full(len(rows), self.share >= 0.5)
        low = rows[:, self.feature] <= self.cut
        out = np.empty(len(rows), bool)
        out[low], out[~low] = self.left.predict(rows[low]), self.right.predict(rows[~low])
        return out


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
    """A classification tree that splits where the Gini impurity falls most."""
    share = float(labels.mean())
    best = (2 * share * (1 - share) * len(labels) - 1e-9, -1, 0.0)
    for feature in range(rows.shape[1]) if depth and 0 < share < 1 else ():
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= cut
            impurity = sum(2 * part.mean() * (1 - part.mean()) * len(part) for part in (labels[low], labels[~low]))
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, float(cut))
    if best[1] < 0:
        return Tree(share)
    low = rows[:, best[1]] <= best[2]
    return Tree(share, best[1], best[2], grow(rows[low], labels[low], depth - 1),
                grow(rows[~low], labels[~low], depth - 1))


def train(table: str = LABELLED_BLOCKS) -> Tree:
    """The tree for a block table laid out like ``LABELLED_BLOCKS``."""
    rows, labels = [], []
    for page in table.strip().split("\n\n"):
        lines = [line.split() for line in page.splitlines()]
        rows.append(features([Block("", int(w), float(x), PLACES[place], bool(h))
                              for _, place, w, x, *h in lines]))
        labels += [int(line[0]) for line in lines]
    return grow(np.concatenate(rows), np.array(labels))


def main_text(page: str | None, tree: Tree) -> str:
    """The blocks of main text joined by line breaks; empty for null and for pages without any."""
    found = blocks(page or "")
    keep = tree.predict(features(found)) if found else ()
    return "\n".join(b.text for b, k in zip(found, keep, strict=True) if k)


def extracted(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              tree: Tree | None = None) -> DataFrame:
    """Columns (id, url, text, n_chars), one row per page; ``n_chars`` counts code points."""
    tree = tree or train()

    @F.arrow_udf("string")
    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([main_text(t.as_py(), tree) for t in texts], pa.string())

    return (pick(pages, id=id_col, url=url_col, html=html_col)
            .select("id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
