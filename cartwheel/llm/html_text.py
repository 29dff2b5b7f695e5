"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is cut into text blocks. What a block looks like (its region, links, length) gives the
capacity of its edges to the two terminals; neighbouring blocks, and more so those with a common
parent, are tied by edges that make a different label cost something. The minimum cut is the
cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.frames import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|template|noscript|iframe|svg(?![^>]*+(?<=/)>))\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(style|title)\b[^>]*+>.*?(?:</\2\s*>|(?=</head\b|<body\b)|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([A-Za-z][A-Za-z0-9-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea"}
REGION_TAGS = CONTENT_TAGS | BOILERPLATE_TAGS | {
    "body", "section", "div", "ul", "ol", "dl", "table", "figure", "blockquote", "details", "fieldset", "center"}
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "svg", "time", "tt", "u", "var", "wbr"}
# Words in a class, id or role that name something other than the article.
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "login", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Those of them that also mark a single paragraph, heading or list entry inside an article.
ADVERT_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "cookie", "cookies", "newsletter", "promo", "related", "share", "social",
    "sponsor", "sponsored", "subscribe"}
COMMENT_WORDS = {"comment", "comments"}  # readers' comments are often articles of their own

REGION_COST = 20.0  # of labelling a block against the region it lies in
NEIGHBOUR_TIE = 0.2  # of different labels for a block and the next one
SIBLING_TIE = 1.5  # the same for a block and the next one with its parent


@dataclass
class TextBlock:
    """A run of text without a block-level tag inside; ``region`` is 1 in an article, -1 in boilerplate, else 0.

    ``wrappers`` counts the regions around it that only a class word or a form makes boilerplate. They may
    wrap a whole page, so an article inside can still be content.
    """

    text: str
    link_chars: int
    parent: int
    region: int
    wrappers: int = 0

    def leaning(self, marked: bool) -> float:
        """Positive for content: the cost of calling the block boilerplate; negative the other way round.

        Short blocks lean to boilerplate on a page that has its article ``marked``, else to content."""
        links = self.link_chars / max(1, len(self.text))
        words = self.text.count(" ") + 1
        return self.region * REGION_COST + min(words, 40) / 5 - 4 * links + (-0.5 if marked else 0.5)


def text_blocks(page: str) -> list[TextBlock]:
    """The blocks of a page in order, character references decoded and white space made single spaces."""
    blocks: list[TextBlock] = []
    open_regions = [("", 0, 0, 0, False)]  # tag, number, region, wrappers, whether an article inside is boilerplate too
    parts: list[str] = []
    count, links, in_link, at = 0, 0, False, 0
    advert = False  # whether the tag that opened the present block says so

    def close_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            number, region, wrappers = open_regions[-1][1:4]
            blocks.append(TextBlock(text, min(links, len(text)), number, -1 if advert else region, wrappers))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        parts.append(text)
        links += len(text) if in_link else 0

    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token[4] or "").lower()
        if tag == "a":
            in_link = not token[3]
        if not tag or tag in INLINE_TAGS:
            continue
        close_block()
        values = " ".join(found[2] or found[3] or found[4] or "" for found in ATTRIBUTE.finditer(token[5] or ""))
        names = set(re.split(r"[^a-z0-9]+", values.lower()))
        advert = tag not in REGION_TAGS and not token[3] and bool(names & ADVERT_WORDS)
        if tag not in REGION_TAGS:
            continue
        if token[3]:
            for depth in range(len(open_regions) - 1, 0, -1):
                if open_regions[depth][0] == tag:
                    del open_regions[depth:]
                    break
        elif not token[5].endswith("/"):
            count += 1
            _, _, region, wrappers, sealed = open_regions[-1]
            if tag in BOILERPLATE_TAGS - {"form"}:
                region, sealed = -1, True
            elif tag == "form" or (tag not in CONTENT_TAGS | {"body"} and names & BOILERPLATE_WORDS):
                region, wrappers = -1, wrappers + 1
                sealed = sealed or any(outer[0] == "article" for outer in open_regions)
            elif tag in CONTENT_TAGS and (region == 0 or not (sealed or names & COMMENT_WORDS)):
                region = 1
            open_regions.append((tag, count, region, wrappers, sealed))
    add(page[at:])
    close_block()
    drop_inner_articles(blocks)
    return blocks


def drop_inner_articles(blocks: list[TextBlock]) -> None:
    """Make articles boilerplate that lie in more wrappers than most of the page's text, such as teasers in a sidebar."""
    sizes: Counter[int] = Counter()
    for block in blocks:
        if block.region >= 0:
            sizes[block.wrappers] += len(block.text)
    main = max(sorted(sizes), key=sizes.__getitem__, default=0)
    for block in blocks:
        if block.region > 0 and block.wrappers > main:
            block.region = -1


class FlowNetwork:
    """A graph with capacities whose minimum cut is found by augmenting along shortest paths, level by level."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.ends: list[int] = []
        self.room: list[float] = []

    def connect(self, a: int, b: int, capacity: float, back: float = 0.0) -> None:
        for start, end, room in ((a, b, capacity), (b, a, back)):
            self.edges[start].append(len(self.ends))
            self.ends.append(end)
            self.room.append(room)

    def levels(self, source: int) -> list[int]:
        """Steps from the source over edges with room; -1 where none lead."""
        level = [-1] * len(self.edges)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for edge in self.edges[node]:
                if self.room[edge] > 1e-9 and level[self.ends[edge]] < 0:
                    level[self.ends[edge]] = level[node] + 1
                    queue.append(self.ends[edge])
        return level

    def source_side(self, source: int, sink: int) -> list[bool]:
        """For each node, whether a minimum cut leaves it with the source."""
        while (level := self.levels(source))[sink] >= 0:
            untried = [len(edges) for edges in self.edges]
            path: list[int] = []
            node = source
            while True:
                if node == sink:
                    flow = min(self.room[edge] for edge in path)
                    for edge in path:
                        self.room[edge] -= flow
                        self.room[edge ^ 1] += flow
                    path, node = [], source
                elif untried[node]:
                    edge = self.edges[node][untried[node] - 1]
                    if self.room[edge] > 1e-9 and level[self.ends[edge]] == level[node] + 1:
                        path.append(edge)
                        node = self.ends[edge]
                    else:
                        untried[node] -= 1
                elif path:
                    node = self.ends[path.pop() ^ 1]
                    untried[node] -= 1
                else:
                    break
        return [step >= 0 for step in level]


def content_labels(blocks: list[TextBlock]) -> list[bool]:
    """Whether each block is content, by the minimum cut of the page."""
    count = len(blocks)
    marked = any(block.region > 0 for block in blocks)
    network, content, boilerplate = FlowNetwork(count + 2), count, count + 1
    last_of: dict[int, int] = {}
    for i, block in enumerate(blocks):
        leaning = block.leaning(marked)
        if leaning > 0:
            network.connect(content, i, leaning)
        else:
            network.connect(i, boilerplate, -leaning)
        if i:
            network.connect(i - 1, i, NEIGHBOUR_TIE, NEIGHBOUR_TIE)
        if block.parent in last_of:
            network.connect(last_of[block.parent], i, SIBLING_TIE, SIBLING_TIE)
        last_of[block.parent] = i
    return network.source_side(content, boilerplate)[:count]


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by one space; empty for a null or blank page."""
    blocks = text_blocks(page or "")
    return " ".join(block.text for block, kept in zip(blocks, content_labels(blocks), strict=True) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace html by text, the main text, and n_chars, its code points. Null and empty pages give an empty text."""
    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in htmls], dtype=object)

    others = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    texts = pages.select(*others, extract("html").alias("text"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
