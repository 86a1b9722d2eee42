"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks.  Each has a cost of being labelled content
or boilerplate, a capacity from one terminal.  Neighbouring blocks, and blocks
under one parent, are tied by edges that cost more the closer they are in the
document tree.  The maximum flow between the terminals yields the cheapest labelling.

Many blocks stand in elements whose tag or name settles what they are.  From
those a linear classifier learns how the shape of a block (links, length,
heading, sentences) tells content from boilerplate in these pages; its log-odds
are the cost of the blocks about which tags and names say nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|svg|iframe|object|textarea|title|select|canvas|audio|video|math"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{SILENT})\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*>|<[a-zA-Z][^>]*>",
    re.S | re.I)
MARKS = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not begin a new block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var img wbr br".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button".split())
BOILERPLATE_MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer disqus footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notification pagination popup promo promoted recommended related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Names that begin so tell what an element has or lacks, not what it is.
QUALIFIERS = frozenset("has have no not with without".split())
CONTENT_MARKS = frozenset("article articlebody content entry main post story".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEMS = frozenset("li dt dd td th option".split())

#: Cost of labelling a block against what the elements around it say, and the most that its shape can cost.
INSIDE_BOILERPLATE, INSIDE_CONTENT, SHAPE = 6.0, 3.0, 2.5


@dataclass
class Block:
    text: str
    element: int               #: the innermost element that is not inline
    shape: tuple[float, ...]   #: see ``_shape``
    settled: int = 0           #: 1 inside an article, -1 inside boilerplate, 0 where tags and names say nothing


@dataclass
class Page:
    blocks: list[Block]
    parent: list[int]          #: of each element; element 0 is the page
    depth: list[int]


def _shape(text: str, linked: int, heading: bool, item: bool) -> tuple[float, ...]:
    """Share of links, length, brevity, heading, list item or cell, and whether it ends like a sentence."""
    words = text.count(" ") + 1
    return (min(1.0, linked / len(text)), min(1.0, words / 20), float(words < 5), float(heading), float(item),
            float(text[-1] in ".!?\u2026\u3002"))


def _zone(name: str, more: str, inside_content: bool) -> int:
    """1 if the element holds boilerplate, -1 if it holds the article, else 0."""
    if name in BOILERPLATE_TAGS or name == "header" and not inside_content:
        return 1
    if name in ("article", "main"):
        return -1
    words: set[str] = set()
    for m in MARKS.finditer(more):
        for mark in "".join(filter(None, m.groups())).lower().split():
            parts = re.split(r"[^a-z]+", mark)
            said = next((i for i, w in enumerate(parts) if w in QUALIFIERS), len(parts))
            found = set(parts[:said])
            words |= found - {"search"} if found & {"result", "results"} else found     # results are what was asked for
    if words & BOILERPLATE_MARKS and not (inside_content and words & {"header"}) and name not in ("body", "html"):
        return 1
    return -1 if words & CONTENT_MARKS else 0


def read_page(html: str) -> Page:
    """The page's non-empty text blocks in order, in time and memory proportional to its length."""
    out: list[Block] = []
    parts: list[str] = []
    linked = 0
    parent, depth, bad = [0], [0], [False]
    # Open elements: name, element, and how many links, headings, items and content elements are open there.
    stack: list[tuple[str, int, int, int, int, int]] = [("", 0, 0, 0, 0, 0)]
    opened: dict[str, int] = {}
    at = 0
    around: int | None = None                       # innermost element that holds every article of the page
    chain = [0]                                     # open elements that are not inline, by depth

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, element, _, heading, item, good = stack[-1]
            out.append(Block(text, element, _shape(text, linked, heading > 0, item > 0), int(good > 0)))
        parts.clear()
        linked = 0

    def end(i: int) -> None:
        for name, *_ in stack[i:]:
            opened[name] -= 1
        del stack[i:]
        del chain[depth[stack[-1][1]] + 1:]

    for tag in TAG.finditer(html):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
            if stack[-1][2]:
                linked += tag.start() - at
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            close()
        if tag["end"]:
            for i in range(len(stack) - 1, 0, -1) if opened.get(name) else ():
                if stack[i][0] == name:
                    end(i)
                    break
                if name in INLINE and stack[i][0] not in INLINE:
                    break                             # an inline end tag closes nothing beyond its block
        elif name not in VOID and not tag["more"].endswith("/"):
            if name not in INLINE:                    # a new block ends an open paragraph, a new item the last one
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == "p" or stack[i][0] == name and name in ("li", "dt", "dd", "tr", "td", "th"):
                        end(i)
                        break
                    if stack[i][0] not in INLINE:
                        break
            _, element, links, heading, item, good = stack[-1]
            if name not in INLINE:
                zone = _zone(name, tag["more"], good > 0)
                if zone < 0:
                    around = element if around is None else around
                    while depth[around] >= len(chain) or chain[depth[around]] != around:
                        around = parent[around]
                    good += 1
                parent.append(element)
                depth.append(depth[element] + 1)
                bad.append(zone > 0)
                element = len(parent) - 1
                chain.append(element)
            stack.append((name, element, links + (name == "a"), heading + (name in HEADINGS), item + (name in ITEMS), good))
            opened[name] = opened.get(name, 0) + 1
    parts.append(html[at:])
    close()
    # What holds every article and most of the text is the page's wrapper, whatever it is called.
    held = [0.0] * len(parent)
    for block in out:
        held[block.element] += len(block.text) * (1 - block.shape[0])
    for element in range(len(parent) - 1, 0, -1):
        held[parent[element]] += held[element]
    while around:
        bad[around] = bad[around] and held[around] <= held[0] / 2
        around = parent[around]
    for element in range(1, len(parent)):
        bad[element] = bad[element] or bad[parent[element]]
    for block in out:
        block.settled = -1 if bad[block.element] else block.settled
    return Page(out, parent, depth)


@dataclass(frozen=True)
class Costs:
    """What a block's shape says: log-odds of content, linear in ``_shape``."""
    weights: tuple[float, ...]
    constant: float

    def gain(self, block: Block) -> float:
        """Cost of calling the block boilerplate less that of calling it content."""
        odds = self.constant + sum(w * x for w, x in zip(self.weights, block.shape))
        return (max(-SHAPE, min(SHAPE, odds)) + INSIDE_CONTENT * (block.settled > 0)
                - INSIDE_BOILERPLATE * (block.settled < 0))


#: Blocks as they are on most sites, so that a few pages are enough: each counts as ``TYPICAL_WEIGHT`` seen ones.
TYPICAL = {1: [(0.0, 1.0, 0.0, 0.0, 0.0, 1.0), (0.1, 1.0, 0.0, 0.0, 0.0, 1.0), (0.0, 0.5, 0.0, 0.0, 0.0, 1.0),
               (0.0, 0.9, 0.0, 0.0, 0.0, 0.0), (0.0, 0.1, 1.0, 0.0, 0.0, 1.0), (0.0, 0.3, 0.0, 1.0, 0.0, 0.0),
               (0.0, 0.1, 1.0, 1.0, 0.0, 0.0), (0.0, 0.8, 0.0, 0.0, 1.0, 1.0)],
           -1: [(1.0, 0.05, 1.0, 0.0, 1.0, 0.0), (1.0, 0.1, 1.0, 0.0, 0.0, 0.0), (0.0, 0.1, 1.0, 0.0, 0.0, 0.0),
                (0.5, 0.4, 0.0, 0.0, 0.0, 0.0), (0.9, 0.3, 0.0, 0.0, 1.0, 0.0), (0.0, 0.15, 1.0, 0.0, 0.0, 1.0),
                (0.0, 0.1, 1.0, 1.0, 0.0, 0.0)]}
TYPICAL_WEIGHT = 20


def _moments(shapes: list[tuple[float, ...]]) -> np.ndarray:
    """Count, sums and sums of products, in one row."""
    x = np.array(shapes)
    return np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])


def costs_from(seen: dict[int, np.ndarray]) -> Costs:
    """The linear discriminant between content (1) and boilerplate (-1), from the ``_moments`` of both."""
    size, means, spread = len(TYPICAL[1][0]), [], 0.0
    for label in (1, -1):
        total = _moments(TYPICAL[label]) * TYPICAL_WEIGHT + seen.get(label, 0.0)
        mean = total[1:size + 1] / total[0]
        means.append(mean)
        spread = spread + (total[size + 1:].reshape(size, size) / total[0] - np.outer(mean, mean)) / 2
    weights = np.linalg.solve(spread + 0.02 * np.eye(size), means[0] - means[1])
    # Rounded, so that the order in which tasks end changes nothing.
    return Costs(tuple(weights.round(6).tolist()), round(float(-weights @ (means[0] + means[1]) / 2), 6))


GENERAL = costs_from({})


def fit_costs(pages: DataFrame, html: str = "html", fit_pages: int = 20_000) -> Costs:
    """Learn the costs from the settled blocks of about ``fit_pages`` pages, chosen by a hash of the page."""
    share = max(1, pages.count() // fit_pages)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, list] = {1: [], -1: [], 0: []}
            for page in batch.column(0).to_pylist():
                for block in read_page(page).blocks:
                    seen[block.settled].append(block.shape)
            found = [(label, _moments(seen[label])) for label in (1, -1) if seen[label]]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int32()),
                                              pa.array([x[1].tolist() for x in found], pa.list_(pa.float64()))],
                                             ["label", "moments"])

    sums = (pages.select(html).where(F.col(html).isNotNull() & (F.pmod(F.xxhash64(html), F.lit(share)) == 0))
            .mapInArrow(learn, "label int, moments array<double>").select("label", F.posexplode("moments"))
            .groupBy("label", "pos").agg(F.sum("col").alias("value")).orderBy("label", "pos").collect())
    return costs_from({label: np.array([r.value for r in sums if r.label == label])
                       for label in {r.label for r in sums}})


def smoothness(page: Page) -> list[tuple[int, int, float]]:
    """Edges between neighbours, and between blocks that follow each other under one parent."""
    edges: list[tuple[int, int, float]] = []
    last_under: dict[int, int] = {}
    for i, block in enumerate(page.blocks):
        if i:
            one, other = page.blocks[i - 1].element, block.element
            deepest = max(page.depth[one], page.depth[other], 1)
            while one != other:                       # an element's number is above its parent's
                one, other = (page.parent[one], other) if one > other else (one, page.parent[other])
            edges.append((i - 1, i, 0.2 + 0.8 * (page.depth[one] / deepest) ** 2))
        parent = page.parent[block.element]
        before = last_under.get(parent, i)
        if before < i - 1:
            edges.append((before, i, 0.5))
        last_under[parent] = i
    return edges


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source: ``gain`` is the source's capacity less the sink's.

    Dinic's algorithm: flow is pushed along shortest paths, one layered search at a time.
    """
    n = len(gain)
    source, sink = n, n + 1
    arcs: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[float] = []

    def arc(a: int, b: int, forth: float, back: float) -> None:
        arcs[a].append(len(to))
        arcs[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, g in enumerate(gain):
        arc(source, i, g, 0.0) if g > 0 else arc(i, sink, -g, 0.0)
    for a, b, weight in edges:
        arc(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, [source]
        for a in queue:
            for e in arcs[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        following, path, a = [0] * (n + 2), [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                cut = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                a = to[path[cut] ^ 1]
                del path[cut:]
            elif following[a] < len(arcs[a]):
                e = arcs[a][following[a]]
                if room[e] > 1e-9 and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                else:
                    following[a] += 1
            elif path:
                a = to[path.pop() ^ 1]
                following[a] += 1
            else:
                break


def main_text(html: str | None, costs: Costs = GENERAL) -> str:
    """The blocks on the content side of the cut, one per line."""
    page = read_page(html or "")
    keep = minimum_cut([costs.gain(b) for b in page.blocks], smoothness(page))
    return "\n".join(b.text for b, kept in zip(page.blocks, keep) if kept)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text", costs: Costs | None = None) -> DataFrame:
    """``pages`` with the column ``html`` replaced by the page's main ``text``.

    The costs are learnt from the pages themselves unless given.  NULL and pages
    without an article give an empty text.  Nothing is cut off.
    """
    rest = [c for c in pages.columns if c not in (html, text)]
    schema = pages.select(*rest).withColumn(text, F.lit("")).schema
    learnt = costs or fit_costs(pages, html)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(h, learnt) for h in batch.column(len(rest)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*rest, text])

    return pages.select(*rest, F.col(html)).mapInArrow(extract, schema)
