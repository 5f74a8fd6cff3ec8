"""Main text of web pages: a minimum cut separates content from the rest.

A page is a row of text blocks. Each block is tied to the content side or the other side as strongly
as its length, links and surrounding elements speak for it. A short block counts for as much as the text of the list,
table or section that it stands in, so ingredients, figures and verse stay. Neighbouring blocks, and blocks that
follow each other in one element, are tied to each other, the closer in the document tree the
stronger. The cheapest cut through these ties labels all blocks at once.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import add_computed

_TAG = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTES = re.compile(r"(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+")
_NAMES = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)")
#: Elements whose text is never shown, or never part of an article.
SKIPPED = frozenset("script style title textarea noscript template iframe object svg annotation annotation-xml select button canvas audio video".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br "
                   "math semantics mfrac mi mn mo mover mrow ms mspace msqrt mroot mstyle msub msubsup msup mtext munder munderover mpadded".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that close by themselves when the next block begins, so they hold no others.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 dt dd li option tr td th thead tbody tfoot".split())
ARTICLE = frozenset(("article", "main"))
SURROUNDINGS = frozenset("nav header footer aside form menu dialog head".split())
UNWANTED_NAMES = frozenset("ad ads advert advertisement adverts banner sidebar menu nav navbar navigation footer header cookie cookies consent notice notices "
                           "alert comment comments disqus discussion reply replies share sharing social related promo promotion sponsor sponsored popup modal "
                           "subscribe newsletter breadcrumb breadcrumbs widget form search login signup complementary contentinfo".split())
WANTED_NAMES = frozenset("article content post story entry main body text".split())
#: Parts that hold other articles than the page's own, by element, by a word in a name, or by any unwanted word that is a whole name.
APART = frozenset("nav header footer aside menu dialog".split())
APART_NAMES = frozenset("ad ads advert advertisement adverts comment comments disqus discussion reply replies related promo promotion sponsor sponsored widget".split())
#: Names such as has-sidebar tell what a page has, not what the element is.
_LAYOUT_NAME = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_][^\s\"']*")
#: Strength of the tie between neighbours in one element.
SMOOTHNESS = 1.0


@dataclass
class Block:
    text: str
    linked: int
    #: Number of the element around it, and of the list, table or section.
    element: int
    section: int
    #: How many elements are around it, and around it and the block before alike.
    depth: int
    shared: int
    weight: float

    def score(self, plain: int) -> float:
        """Above 0 for content, in units of log odds; its section has ``plain`` characters in blocks without links."""
        return self.weight + log(1 + max(len(self.text), plain)) - 2.5 - 4 * self.linked / len(self.text)


@dataclass
class _Element:
    name: str
    number: int
    weight: float
    article: bool
    apart: bool


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    open: list[_Element] = field(default_factory=lambda: [_Element("", 0, 0.0, False, False)])
    parts: list[str] = field(default_factory=list)
    names: Counter = field(default_factory=Counter)
    elements: int = 0
    shared: int = 1
    links: int = 0
    linked: int = 0

    def add(self, text: str) -> None:
        text = html.unescape(text)
        self.parts.append(text)
        if self.links:
            self.linked += len("".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            around = self.open[-1]
            section = self.open[-2] if around.name in LEAVES else around
            self.blocks.append(Block(text, self.linked, around.number, section.number, len(self.open), self.shared, around.weight))
            self.shared = len(self.open)
        self.parts, self.linked = [], 0

    def close(self) -> str:
        name = self.open.pop().name
        self.names[name] -= 1
        self.shared = min(self.shared, len(self.open))
        return name

    def tag(self, closing: bool, name: str, attributes: str) -> None:
        if name == "a":
            self.links = 0 if closing else 1
        if name in INLINE:
            if name == "br":
                self.parts.append(" ")
            return
        self.end_block()
        self.links = 0
        if name in VOID or name in LEAVES and not attributes:
            return
        if closing:
            if self.names[name]:
                while self.close() != name:
                    pass
            return
        if name in LEAVES:  # only its own names matter, and it ends where the next one begins
            while self.open[-1].name in LEAVES:
                self.close()
        above = self.open[-1]
        self.elements += 1
        self.names[name] += 1
        self.open.append(self._element(name, attributes, above))

    def _element(self, name: str, attributes: str, above: _Element) -> _Element:
        article = above.article or name in ARTICLE
        names = _LAYOUT_NAME.sub("", " ".join(_NAMES.findall(attributes)).lower()) if attributes else ""
        words = set(re.split(r"[^a-z]+", names))
        unwanted = words & UNWANTED_NAMES if name not in ("html", "body") else set()
        if article:  # the header of an article holds its title
            unwanted -= {"header"}
        weight = 4.0 * (name in ARTICLE) - 12.0 * bool(unwanted) + 2.0 * bool(words & WANTED_NAMES)
        weight -= 12.0 * (name in SURROUNDINGS and not (name == "header" and above.article))
        # What wrappers are called doesn't count against the article that they hold.
        above_apart = above.apart and name != "main"
        inherited = max(above.weight, 0.0) if name in ARTICLE and not above_apart else above.weight
        apart = above_apart or name in APART or bool(unwanted & (APART_NAMES | set(re.split(r"[\s\"']+", names))))
        return _Element(name, self.elements, inherited + weight, article, apart)


def page_blocks(page: str) -> list[Block]:
    """The blocks of text of a page in their order, with decoded character references."""
    reader, at, last = _Reader(), 0, page.rfind(">")
    while match := _TAG.search(page, at):
        if match[0] != "<!--" and match.end() > last:  # no tag ends any more
            break
        reader.add(page[at:match.start()])
        at = match.end()
        if match[0] == "<!--":
            at = end + 3 if (end := page.find("-->", at)) >= 0 else len(page)
        elif not match[2]:
            at = page.find(">", at) + 1
        else:
            end = _ATTRIBUTES.match(page, at).end()
            if page[end:end + 1] != ">":  # a quotation mark without its partner
                end = page.find(">", at)
            attributes, at = page[at:end], end + 1
            closing, name = bool(match[1]), match[2].lower()
            if name in SKIPPED:
                if not closing and not attributes.endswith("/"):
                    end = re.compile(f"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(page, at)
                    at = end.end() if end else len(page)
            else:
                reader.tag(closing, name, attributes.strip(" /\t\r\n"))
    reader.add(page[at:])
    reader.end_block()
    return reader.blocks


def _ties(blocks: list[Block]) -> list[dict[int, float]]:
    """Neighbours of each block and how strongly they belong together."""
    ties: list[dict[int, float]] = [{} for _ in blocks]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        before = last.get(block.element, -1)
        for j in {i - 1, before} - {-1}:
            apart = 0 if j == before else block.depth + blocks[j].depth - 2 * block.shared
            ties[i][j] = ties[j][i] = SMOOTHNESS / (1 + apart)
        last[block.element] = i
    return ties


def minimum_cut(scores: list[float], ties: list[dict[int, float]]) -> list[bool]:
    """For each node whether the cheapest cut leaves it on the positive side.

    A node on the wrong side costs the size of its score, a tie between the sides its strength. Flow runs from
    positive to negative nodes; ``ties`` is used up. Nodes from which no negative one can be reached any more are settled.
    """
    left, settled = list(scores), [False] * len(scores)
    for start in range(len(scores)):
        while left[start] > 1e-9 and not settled[start]:
            came, queue, end = {start: start}, [start], -1
            for node in queue:
                if left[node] < -1e-9:
                    end = node
                    break
                for near, room in ties[node].items():
                    if room > 1e-9 and near not in came and not settled[near]:
                        came[near] = node
                        queue.append(near)
            if end < 0:
                for node in queue:
                    settled[node] = True
                break
            flow, node = min(left[start], -left[end]), end
            while node != start:
                flow, node = min(flow, ties[came[node]][node]), came[node]
            left[start] -= flow
            left[end] += flow
            while end != start:
                ties[came[end]][end] -= flow
                ties[end][came[end]] += flow
                end = came[end]
    return settled


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block; empty for NULL, empty pages and pages without an article."""
    blocks = page_blocks(page or "")
    plain: Counter = Counter()
    for block in blocks:
        if not block.linked:
            plain[block.section] += len(block.text)
    content = minimum_cut([b.score(plain[b.section]) for b in blocks], _ties(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` without ``html`` but with the main ``text`` of each page."""
    return add_computed(pages, ["html"], "text string", lambda found: [[main_text(p) for p in found]])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
