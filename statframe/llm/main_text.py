"""Main text of web pages: blocks labelled as content or boilerplate by a minimum cut."""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown as text.
_RAW = "script|style|template|noscript|iframe|svg|math|object|canvas|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z]+")
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote".split())

# Elements that stay within a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that one of their kind, or of those named, closes.
_CLOSED_BY = {"p": None, "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th"}
_MAIN = frozenset(["article", "main"])
_ASIDE = frozenset("nav header footer aside form menu dialog button select textarea fieldset option figcaption".split())
# Words in class, id or role that mark menus, adverts, notices, side matter and comments.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo "
    "consent cookie cookies copyright disclaimer discussion disqus footer form gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar "
    "widget".split()
)

# A name with one of these parts, such as content-with-sidebar, marks what lies beside such matter.
_CONTENT_NAMES = frozenset("article content entry has no with without".split())

# Costs, in units of evidence, of going against the classifier or of cutting two blocks apart.
_PLACE, _TEXT, _LENGTH, _LINKS = 12.0, 1.0, 1.5, 3.0
_NEXT, _SIBLING = 0.5, 1.0


@dataclass
class Block:
    """A run of text between block elements, its place in the page and its classifier costs."""

    parent: int
    place: int
    prose: bool
    text: list[str] = field(default_factory=list)
    linked: int = 0


def blocks(page: str) -> list[Block]:
    """Text blocks in page order. ``place`` is 1 inside the article, -1 in side matter, else 0."""
    stack: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, number of the element, place
    out: list[Block] = []
    current: Block | None = None
    elements = links = 0

    def add(text: str) -> None:
        nonlocal current
        if current is None:
            if text.isspace():
                return
            prose = stack[-1][0] in _TEXT_TAGS
            current = Block(stack[-1 - prose][1], stack[-1][2], prose)
            out.append(current)
        current.text.append(text)
        current.linked += len(text) if links else 0

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag, closing = tag.lower(), bool(found[2])
        if tag in _INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br" and current is not None:
                current.text.append(" ")
            names = None if closing or tag in _VOID or not found[4] else _side_name(found[4])
            if not names:
                # a marked span is its own block and is tracked like a block element
                if not closing or all(entry[0] != "+" + tag for entry in stack[-3:]):
                    continue
            tag = "+" + tag
        current = None
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            continue
        if stack[-1][0] in _CLOSED_BY and (ends := _CLOSED_BY[stack[-1][0]], ends is None or tag in ends.split())[1]:
            stack.pop()
        if tag in _VOID:
            continue
        place = stack[-1][2]
        if place >= 0:
            if tag in _ASIDE or tag[0] == "+" or tag not in ("html", "body") and found[4] and _side_name(found[4]):
                place = -1
            elif tag in _MAIN:
                place = 1
        elements += 1
        stack.append((tag, elements, place))
        links = 0
    if at < len(page):
        add(page[at:])
    return out


def _side_name(attributes: str) -> bool:
    for value in _NAMES.findall(attributes):
        for name in "".join(value).lower().split():
            parts = _NAME_PARTS.findall(name)
            if not _ASIDE_NAMES.isdisjoint(parts) and _CONTENT_NAMES.isdisjoint(parts):
                return True
    return False


def minimum_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels of least total cost: which nodes stay with the source.

    ``costs`` is what a node pays for leaving the source, or, negative, for leaving the
    sink; each edge is paid when it is cut. A node whose own cost outweighs its edges is
    settled at once and its edges pass to its neighbours' costs; the rest is solved by
    augmenting along shortest paths.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    costs, label = list(costs), [False] * len(costs)
    todo = deque(range(len(costs)))
    settled = [False] * len(costs)
    while todo:
        node = todo.popleft()
        if settled[node] or abs(costs[node]) < sum(near[node].values()):
            continue
        settled[node], label[node] = True, costs[node] > 0
        for other, weight in near[node].items():
            costs[other] += weight if label[node] else -weight
            del near[other][node]
            todo.append(other)
        near[node] = {}
    left = [n for n in range(len(costs)) if not settled[n]]
    reached: dict[int, int] = {}
    while left:
        reached = {n: -1 for n in left if costs[n] > 1e-9}
        queue, end = deque(reached), -1
        while queue and end < 0:
            node = queue.popleft()
            for other, room in near[node].items():
                if room > 1e-9 and other not in reached:
                    reached[other] = node
                    if costs[other] < -1e-9:
                        end = other
                        break
                    queue.append(other)
        if end < 0:
            break
        path = [end]
        while reached[path[-1]] >= 0:
            path.append(reached[path[-1]])
        flow = min(-costs[end], costs[path[-1]], *(near[b][a] for a, b in zip(path, path[1:])))
        costs[end] += flow
        costs[path[-1]] -= flow
        for a, b in zip(path, path[1:]):
            near[b][a] -= flow
            near[a][b] += flow
    for node in left:
        label[node] = node in reached
    return label


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by line feeds; empty if there is none."""
    found = []
    for block in blocks(page or ""):
        text = "".join(block.text)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            found.append((block, text))
    costs = []
    for block, text in found:
        links = min(1.0, block.linked / len(text))
        length = _LENGTH * (min(len(text), 400) / 100 - 0.5)
        costs.append(_PLACE * block.place + _TEXT * block.prose + length - _LINKS * links)
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, (block, _) in enumerate(found):
        if i:
            edges[i - 1, i] = _NEXT
        if block.parent in last:
            pair = last[block.parent], i
            edges[pair] = edges.get(pair, 0) + _SIBLING
        last[block.parent] = i
    return "\n".join(text for (_, text), keep in zip(found, minimum_cut(costs, edges)) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every row's whole ``html``: page_id, url, text and n_chars.

    Menus, headers, footers, side matter, notices, adverts, forms, scripts, styles, markup
    and comments are left out. Each block gets costs for being content or not, from its
    place in the page, its length and its share of links; blocks next to each other, and
    the more so children of one element, cost extra when they are told apart. A minimum cut
    finds the cheapest labelling. Null and empty pages have an empty text.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(
        run, "page_id bigint, url string, text string, n_chars bigint"
    )
