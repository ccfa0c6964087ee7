"""Main text of web pages by a minimum cut over their text blocks.

Each block of text gets evidence for being content or boilerplate from its
place in the page and its wording.  The evidence becomes the capacity of the
block's links to a source or a sink; neighbours in the text and in the element
tree are linked too, so that isolated misjudgements give way.  The minimum cut
separates the article from the rest.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import read_table

# Elements whose text is never shown as running text.
UNSEEN = frozenset("head title script style noscript template svg math iframe object canvas audio video map "
                   "select option datalist button textarea".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p "
                   "pre search section summary table tbody td tfoot th thead tr ul".split())
# A start tag closes an open element of these kinds, up to the nearest element that may hold several of them.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
HOLDERS = frozenset("ul ol menu dl table body".split())

# Evidence for content (positive) or boilerplate (negative), added up over a block's surrounding elements.
TAG_EVIDENCE = {"article": 4.0, "main": 3.0, "nav": -30.0, "footer": -30.0, "aside": -30.0, "form": -30.0, "menu": -30.0,
                "dialog": -30.0, "search": -30.0, "header": -30.0}
CONTENT_NAMES = frozenset("article content post entry story text body main prose".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adbox advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer disqus feedback footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup privacy promo promoted promotion "
    "related recommended replies reply respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe tags teaser toolbar topbar widget widgets".split())
# Article, main or long text inside an element with a boilerplate name outweigh the name.
NAME_EVIDENCE = {True: 2.0, False: -5.0}
# Elements with these names often hold long text that is not the article; there length counts for little.
WORDY_NAMES = frozenset("ad ads advert advertisement advertising adverts comment comments consent cookie cookies disqus gdpr "
                        "notice promo promoted promotion replies reply sidebar sponsor sponsored".split())
WORDY_SHARE = 0.1
# Names that tell how a page is laid out or filed, not what an element holds.
MODIFIER = re.compile(r"(?i)(?:has|with|without|no|category|tag|layout)[-_].*|.*[-_](?:layout|wrapper)")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LINK_EVIDENCE = -5.0
WORD_EVIDENCE = 0.05
MOST_WORDS = 120
BASE_EVIDENCE = 0.0
# Capacity between neighbouring blocks, divided by their distance in the element tree.
SMOOTHNESS = 3.0
NAMES = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Element:
    tag: str
    parent: Element | None
    depth: int
    evidence: float
    unseen: bool
    in_article: bool
    length_counts: float = 1.0
    form: Element | None = None  # the nearest form around or at the element
    # Of a form: characters in it, and whether it holds an article.
    held: int = 0
    holds_article: bool = False


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    linked: int


class BlockReader(HTMLParser):
    """Collects the text blocks of a page, tolerating elements that are never closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = Element("", None, 0, BASE_EVIDENCE, False, False)
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.links = self.linked = 0
        self.open_tags = Counter()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            element = self.open
            while element.parent and element.tag not in BLOCKS:
                element = element.parent
            self.blocks.append(Block(text, element, self.linked))
            form = element.form
            while form:
                form.held += len(text)
                form = form.parent.form
        self.text, self.linked = [], 0

    def leave(self, tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """Close the nearest open element of these kinds, with all that it holds."""
        if not any(self.open_tags[t] for t in tags):
            return
        element, passed = self.open, []
        while element.parent and element.tag not in tags:
            if element.tag in within:
                return
            passed.append(element.tag)
            element = element.parent
        if element.parent:
            self.open = element.parent
            self.open_tags.subtract([*passed, element.tag])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.leave({"p"}, BLOCKS - {"p"})
            if tag in CLOSES:
                self.leave(CLOSES[tag], HOLDERS)
        elif tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        self.links += tag == "a"
        up = self.open
        evidence = TAG_EVIDENCE.get(tag, 0.0)
        if tag == "header" and up.in_article:
            evidence = 0.0
        unseen, around, length_counts = up.unseen or tag in UNSEEN, up.evidence, up.length_counts
        if tag in ("article", "main"):
            length_counts = 1.0
            form = up.form
            while form:
                form.holds_article = True
                form = form.parent.form
        for name, value in attrs:
            if name in ("class", "id", "role") and value and tag not in ("html", "body") and not (
                    name == "id" and tag in HEADINGS):
                names = {n.lower() for part in value.split() if not MODIFIER.fullmatch(part) for n in NAMES.findall(part)}
                if names & BOILERPLATE_NAMES and not (up.in_article and names & {"header", "byline"}):
                    # An advertisement inside an article gains nothing from the article.
                    evidence += NAME_EVIDENCE[False]
                    around = min(around, 0.0)
                    if names & WORDY_NAMES:
                        length_counts = WORDY_SHARE
                elif names & CONTENT_NAMES:
                    evidence += NAME_EVIDENCE[True]
            elif name == "hidden" or name == "aria-hidden" and value == "true" or (
                    name == "style" and "display:none" in (value or "").replace(" ", "").lower()):
                unseen = True
        self.open = Element(tag, up, up.depth + 1, around + evidence, unseen,
                            up.in_article or tag in ("article", "main"), length_counts, up.form)
        self.open_tags[tag] += 1
        if tag == "form":
            self.open.form = self.open

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag == "a" and self.links:
            self.links -= 1
        self.leave({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.open.unseen:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def tree_distance(a: Element, b: Element) -> int:
    """Steps between two elements of the page's tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def evidence(block: Block, page_length: int) -> float:
    """A block's evidence; a form around the article or around most of the page's text costs nothing."""
    words = min(block.text.count(" ") + 1, MOST_WORDS) * block.element.length_counts
    score = block.element.evidence + WORD_EVIDENCE * words + LINK_EVIDENCE * min(1.0, block.linked / len(block.text))
    form = block.element.form
    while form:
        if form.holds_article or 2 * form.held > page_length:
            score -= TAG_EVIDENCE["form"]
        form = form.parent.form
    return score


def minimum_cut(scores: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """True for nodes on the source's side of the minimum cut.

    A positive score is the capacity from the source, a negative one that to
    the sink; ``links`` carry flow both ways.  Flow is pushed along shortest
    paths, level by level.
    """
    room = [dict() for _ in scores]
    for a, b, capacity in links:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    supply, demand = [max(s, 0.0) for s in scores], [max(-s, 0.0) for s in scores]
    while True:
        level = {n: 0 for n, s in enumerate(supply) if s > 0}
        queue, reached = deque(level), False
        while queue:
            node = queue.popleft()
            reached = reached or demand[node] > 0
            for other, capacity in room[node].items():
                if capacity > 1e-9 and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if not reached:
            return [n in level for n in range(len(scores))]
        ahead = {n: iter([o for o in room[n] if level.get(o) == level[n] + 1]) for n in level}
        for start in [n for n, s in enumerate(supply) if s > 0]:
            path = [start]
            while path and supply[start] > 0:
                node = path[-1]
                if demand[node] > 0:
                    flow = min([supply[start], demand[node], *(room[a][b] for a, b in zip(path, path[1:]))])
                    supply[start] -= flow
                    demand[node] -= flow
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= flow
                        room[b][a] += flow
                    path = [start]
                    continue
                onward = next((o for o in ahead[node] if room[node][o] > 1e-9), None)
                if onward is None:
                    path.pop()
                else:
                    path.append(onward)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one a line.

    Gives an empty text for a null or empty page and for one without content.
    """
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    blocks = reader.blocks
    page_length = sum(len(b.text) for b in blocks)
    scores = [evidence(b, page_length) for b in blocks]
    links, last_under = [], {}
    for i, block in enumerate(blocks):
        near = {i - 1} if i else set()
        parent = id(block.element.parent)
        if parent in last_under:
            near.add(last_under[parent])
        last_under[parent] = i
        links += [(j, i, SMOOTHNESS / max(1, tree_distance(blocks[j].element, block.element))) for j in near]
    return "\n".join(b.text for b, content in zip(blocks, minimum_cut(scores, links)) if content)


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id, text`` for every page, from the whole html."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), batch.column(2)],
                                  names=["id", "text", "url"])

    url = F.col("url") if "url" in pages.columns else F.lit(None)
    return pages.select(F.col(id_col).cast("long").alias("id"), F.col(html_col).alias("html"),
                        url.cast("string").alias("url")).mapInArrow(run, "id long, text string, url string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, folder, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
