"""The main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks. A classifier prices each block as content and
as boilerplate, and these prices are the capacities to the two terminals of a
graph. Edges between neighbouring blocks, and between a block and the one
before it under the same parent, make it costly to part blocks that belong
together. The minimum cut is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ridelens.llm.text import read_table

# Elements whose text is never shown, or is no text of the page.
HIDDEN = "script|style|title|noscript|template|svg|textarea|select|iframe|object|math"
# What follows a tag's name. Only a quote right after = opens a value that may hold a >.
ATTRIBUTES = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/]){ATTRIBUTES}(?<=/)>"  # closed in itself
    rf"|<({HIDDEN})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>|<[!?/][^>]*>",
    re.S | re.I,
)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the given name ends, if their own end tag is left out.
ENDED_BY = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
SIDE_TAGS = set("nav footer aside form menu dialog button header".split())
MAIN_TAGS = {"article", "main"}
# Words in class, id and role that sites give to boilerplate and to content.
SIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|footer|header|masthead|sidebar|aside|"
    r"comments?|repl(?:y|ies)|respond|disqus|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|"
    r"subscri\w+|signup|login|related|recommend\w*|share|sharing|social|breadcrumbs?|pagination|widget|"
    r"copyright|legal|disclaimer|search|toolbar|complementary|contentinfo|tags)(?![a-z])"
)
MAIN_NAMES = re.compile(
    r"(?<![a-z])(?:article\w*|main|content|post|entry|story|blogpost|body|text|prose)(?![a-z])"
)
NEIGHBOURS, SIBLINGS = 0.8, 0.4  # cost of parting two blocks, less with their distance in the tree

# Made-up pages for training: text that starts with + is content, with - boilerplate.
LABELLED_PAGES = [
    "<nav><ul><li><a>-Home</a><li><a>-About us</a></ul></nav><article><h1>+A title</h1><p>+The river rose in the "
    "night, and by morning the lower road was gone.<p>+Nobody was hurt.</article><footer>-All rights reserved.</footer>",
    "<div class='header'>-Daily News</div><div id='content'><h2>+Bread</h2><p>+Mix flour, water and salt, then wait "
    "for an hour.</p><div class='ad'>-Buy cheap flour today.</div><p>+Bake it until brown.</p></div>"
    "<div class='sidebar'><a>-More recipes</a></div>",
    "<header><a>-Shop</a></header><main><p>+Our test of nine lamps took three weeks, and two of them failed.</p>"
    "<p>+Both were cheap.</p></main><aside>-Read our other tests of lamps, which took many weeks.</aside>",
    "<div class='menu'><a>-News</a> <a>-Sport</a></div><p>+The council met on Monday and agreed on a new bridge over "
    "the canal.</p><p>+Work starts in May.</p><div class='comments'><p>-I think that the old bridge was fine, and "
    "cheaper.</p></div>",
    "<div class='cookie-notice'>-We use cookies to improve this site.</div><table><tr><td><a>-Index</a></td><td>+A "
    "long winter followed, and the stores ran low before the thaw came.</td></tr></table><p>-Copyright</p>",
    "<form><label>-Your name</label> <button>-Send</button></form><div class='post'><p>+She wrote the first chapter "
    "on a train.</p><ul><li>+One pen.</li><li>+Two notebooks, both full.</li></ul></div>"
    "<div class='related'><a>-Other writers on trains and what they wrote</a></div>",
    "<ul><li><a>-Start</a></li><li><a>-Archive</a></li><li><a>-Contact</a></li></ul><p>+It took the team four "
    "years to map the cave, which has nine levels.</p><p>+They found no way out on the far side, but felt a draught.</p>",
]


class Block:
    """Text between two block tags, with what surrounds it."""

    __slots__ = ("linked", "parts", "path", "side")

    def __init__(self, path: tuple[int, ...], side: int):
        self.path, self.side, self.parts, self.linked = path, side, [], 0


def blocks_of(page: str) -> list[tuple[str, Block]]:
    """The page's blocks that have text, in order. Unclosed and stray tags do no harm."""
    out: list[Block] = []
    stack = [("", 0, False)]  # name, side (1 content, -1 boilerplate, by the nearest sign), in a link
    path, count, fresh, at = (0,), 0, True, 0

    def add(text: str) -> None:
        nonlocal fresh
        if not text:
            return
        if fresh:
            out.append(Block(path, stack[-1][1]))
            fresh = False
        text = html.unescape(text) if "&" in text else text
        out[-1].parts.append(text)
        out[-1].linked += len(text) if stack[-1][2] else 0

    for m in TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name not in INLINE:
            fresh = True
        if name in EMPTY:
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
                path = path[: 1 + sum(x[0] not in INLINE for x in stack[1:])]
            continue
        while stack[-1][0] in ENDED_BY.get(name, ()):
            stack.pop()
            path = path[:-1]
        side, hints = stack[-1][1], m[4].lower()
        if name in MAIN_TAGS:
            side = 1
        elif name in SIDE_TAGS and not (name == "header" and side == 1):
            side = -1
        elif hints and re.search(r"\b(?:class|id|role|itemprop)\s*=", hints):
            named = " ".join(re.findall(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|\S+)", hints))
            side = -1 if SIDE_NAMES.search(named) else 1 if MAIN_NAMES.search(named) else side
        stack.append((name, side, name == "a" or (stack[-1][2] and name in INLINE)))
        if name not in INLINE:
            count += 1
            path = (*path, count)
    add(page[at:])
    found = ((" ".join("".join(b.parts).split()), b) for b in out)
    return [(text, b) for text, b in found if text]


def features(text: str, block: Block) -> list[float]:
    size = len(text)
    return [
        1.0,
        float(block.side > 0),
        float(block.side < 0),
        min(block.linked / size, 1.0),
        min(size, 400) / 100,
        float(text[-1] in ".!?:;\"'"),
    ]


@cache
def weights() -> np.ndarray:
    """Logistic regression on the labelled pages, by Newton's method."""
    rows = [(text, b) for page in LABELLED_PAGES for text, b in blocks_of(page)]
    x = np.array([features(text[1:], b) for text, b in rows])
    y = np.array([text[0] == "+" for text, _ in rows], float)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - 0.05 * w)
    return w


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source of a maximum flow.

    A node's ``gain`` is its capacity from the source less that to the sink;
    an edge has its capacity both ways. Each pass measures every node's distance
    from the source and fills all shortest paths at once, so few passes do.
    """
    spare, left = list(gain), [{} for _ in gain]
    for a, b, c in edges:
        left[a][b] = left[a].get(b, 0.0) + c
        left[b][a] = left[b].get(a, 0.0) + c
    least = 1e-9
    while True:
        sources = [i for i, g in enumerate(spare) if g > least]
        steps: list[int | None] = [0 if g > least else None for g in spare]
        queue, reached = deque(sources), False
        while queue:
            i = queue.popleft()
            reached |= spare[i] < -least
            for j, c in left[i].items():
                if c > least and steps[j] is None:
                    steps[j] = steps[i] + 1
                    queue.append(j)
        if not reached:
            return [x is not None for x in steps]
        ways = [iter(list(x)) for x in left]
        for source in sources:
            path = [source]
            while path and spare[source] > least:
                i = path[-1]
                if spare[i] < -least:
                    flow = min(spare[source], -spare[i], *(left[a][b] for a, b in zip(path, path[1:])))
                    for a, b in zip(path, path[1:]):
                        left[a][b] -= flow
                        left[b][a] += flow
                    spare[source] -= flow
                    spare[i] += flow
                    path = [source]
                    ways[source] = iter(list(left[source]))
                    continue
                way = next((j for j in ways[i] if left[i][j] > least and steps[j] == steps[i] + 1), None)
                if way is None:
                    steps[i] = -1  # leads nowhere in this pass
                    path.pop()
                else:
                    path.append(way)


def main_text(page: str | None) -> str:
    """The content blocks of ``page`` in order, joined by spaces; empty if there are none."""
    blocks = blocks_of(page or "")
    if not blocks:
        return ""
    gain = np.clip(np.array([features(*b) for b in blocks]) @ weights(), -8, 8).tolist()
    edges, last = [], {}
    for i, (_, b) in enumerate(blocks):
        if i:
            before = blocks[i - 1][1].path
            common = next((k for k, (x, y) in enumerate(zip(before, b.path)) if x != y), min(len(before), len(b.path)))
            edges.append((i - 1, i, NEIGHBOURS / (1 + len(before) + len(b.path) - 2 * common)))
        parent = b.path[:-1]
        if last.get(parent, i - 1) != i - 1:
            edges.append((last[parent], i, SIBLINGS))
        last[parent] = i
    if min(gain) >= 0 or max(gain) <= 0:  # all on one side: nothing to cut
        content = [g > 0 for g in gain]
    else:
        content = minimum_cut(gain, edges)
    return " ".join(text for (text, _), keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages (page_id, url, html)``.

    A NULL or empty page, and one of boilerplate only, has an empty text. Rows
    are read one by one, so repeated rows and ids do no harm.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(x) for x in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInPandas(
        run, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
