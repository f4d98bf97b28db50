"""HTML extraction: a minimum cut separates the article from the rest of a page.

A page becomes a row of text blocks. Each block has a score from its elements, their class
names, its links and its length; scores are the capacities to the two terminals. Blocks that
follow each other or share a parent element are tied, so that a doubtful block goes with
its surroundings. The minimum cut is the cheapest labelling of all blocks together.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "select", "iframe", "svg", "object", "canvas", "audio", "video"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that close an open element of the same group when they begin.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements and class names around text that is not the article.
OTHER_TAGS = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "label", "fieldset"}
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|nav\w*|menu\w*|breadcrumbs?|"
    r"header|masthead|footer|side-?bar|widget|related|share|sharing|social|comments?|replies|disqus|complementary|contentinfo|search|login)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Elements and class names around the article.
ARTICLE_TAGS = {"article", "main"}
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|main|content|post|entry|story|body)(?:$|[\s_-])", re.IGNORECASE)
#: Names that describe a layout, not a part of the page, such as has-sidebar or content-sidebar-wrap.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|(?=\S*(?:content|main|article))\S+[_-]wrap(?:per)?)(?!\S)", re.IGNORECASE)
#: Scores of blocks within other parts and within the article.
OTHER, ARTICLE = -30.0, 8.0
#: Capacities of the ties between blocks in a row, and between blocks of one parent.
NEXT, SIBLING = 1.0, 0.5


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with their scores and parents.

    A class name can be wrong about what is inside, so an article within such an element
    counts as one again. ``text_blocks`` drops it if the page has an article further out.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # element, number, score of it and all around it, elements around it that only a name tells from the article (None: a tag does)
        self.open: list[tuple[str, int, float, int | None]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # places in open of each element's name
        self.blocks: list[int] = []  # places in open of elements that are not inline
        self.found: list[tuple[str, float, int, int | None]] = []  # text, score, parent, such elements around its article (None: not in one)
        self.parts: list[str] = []
        self.count = self.linked = self.silent = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            parent = self.open[self.blocks[-2]][1] if len(self.blocks) > 1 else 0
            around, named = self.open[self.blocks[-1]][2:] if self.blocks else (0.0, None)
            named = named if around > 0 else None
            self.found.append((text, around + min(len(text) / 100, 3.0) - 4 * min(1.0, self.linked / len(text)) - 0.5, parent, named))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
            closes = CLOSES.get(tag, {"p"})
            if self.blocks and self.open[self.blocks[-1]][0] in closes | {"p"}:
                self._close(self.blocks[-1])
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        given = dict(attrs)
        names = LAYOUT_NAMES.sub("", " ".join(given.get(k) or "" for k in ("class", "id", "role")))
        score, named = self.open[-1][2:] if self.open else (0.0, 0)
        if tag in OTHER_TAGS or "hidden" in given:
            score, named = OTHER, None
        elif tag == "main" and named is not None:
            score, named = ARTICLE, 0
        elif tag not in ("html", "body") and OTHER_NAMES.search(names):
            score, named = OTHER, None if named is None else named + 1
        elif tag == "article" and named is not None or score == 0 and (tag in ARTICLE_TAGS or tag != "body" and ARTICLE_NAMES.search(names)):
            score = ARTICLE
        self.count += 1
        self.silent += tag in SILENT
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.open.append((tag, self.count, score, named))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if self.places[tag] and (tag not in INLINE or not self.blocks or self.blocks[-1] < self.places[tag][-1]):
            self._close(self.places[tag][-1])

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            tag = self.open.pop()[0]
            self.places[tag].pop()
            self.silent -= tag in SILENT
            if tag not in INLINE:
                self.blocks.pop()

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.places["a"]:
                self.linked += len(data.strip())


def text_blocks(html: str) -> list[tuple[str, float, int]]:
    """Text, score (positive: article) and parent element of each block of a page."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    least = min((named for *_, named in parser.found if named is not None), default=0)
    return [(text, score if named is None or named == least else score - ARTICLE + OTHER, parent) for text, score, parent, named in parser.found]


def minimum_cut(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the source's side of the minimum cut.

    A positive score is a capacity from the source, a negative one to the sink. Flow is sent
    to one sink node after another along shortest paths. What can still reach a sink node
    that has room left is on the sink's side, and no later flow changes that.
    """
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in ties:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    left, source_side = list(scores), [True] * len(scores)
    for sink in range(len(scores)):
        while left[sink] < 0 and source_side[sink]:
            towards, queue, start = {sink: sink}, deque([sink]), None
            while queue and start is None:
                node = queue.popleft()
                for other in room[node]:
                    if other not in towards and source_side[other] and room[other][node] > 1e-9:
                        towards[other] = node
                        queue.append(other)
                        if left[other] > 1e-9:
                            start = other
                            break
            if start is None:
                for node in towards:
                    source_side[node] = False
                break
            path = [start]
            while path[-1] != sink:
                path.append(towards[path[-1]])
            flow = min(left[start], -left[sink], *(room[a][b] for a, b in zip(path, path[1:])))
            left[start] -= flow
            left[sink] += flow
            for a, b in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return source_side


def main_text(html: str | None) -> str:
    """Text of the article of a page, one line for each block; empty if there is none."""
    blocks = text_blocks(html or "")
    ties, last = [(i, i + 1, NEXT) for i in range(len(blocks) - 1)], {}
    for i, (_, _, parent) in enumerate(blocks):
        if parent in last:
            ties.append((last[parent], i, SIBLING))
        last[parent] = i
    return "\n".join(text for (text, _, _), kept in zip(blocks, minimum_cut([b[1] for b in blocks], ties)) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` (code points) to pages, and drop ``html``.

    ``pages`` has ``page_id, url, html``; other columns are ignored and repeated rows stay.
    A null or empty page has an empty text. Each page is handled by itself.
    """

    def extract(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for frame in frames:
            yield frame.map(main_text)

    text = F.pandas_udf(extract, "string")(F.coalesce("html", F.lit("")))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
