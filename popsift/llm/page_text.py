"""Main text of web pages: flat blocks of text, classified by a decision tree.

A page is cut into blocks at its block-level tags. A block is described by its number of words and its share of
linked words, those of its neighbours, and whether an enclosing element names itself as part of the article or
as something else (``nav``, ``class="sidebar"``, ...). A small tree, learned from the labelled blocks in
:mod:`popsift.llm.page_examples`, then decides for each block whether it belongs to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.llm.arrow_text import small_batches
from popsift.llm.documents import read_documents
from popsift.llm.page_examples import PAGES

# Elements that separate blocks of text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav noscript object ol optgroup option p pre
section select summary svg table tbody td template textarea tfoot th thead title tr ul video audio canvas""".split())
# Elements that end at the end of an enclosing one; the others need no end tag or never hold text.
CONTAINERS = BLOCKS - frozenset("hr li p dd dt option optgroup td th tr tbody thead tfoot".split())
# Elements whose content is never article text.
FOREIGN = frozenset("""nav aside footer button select textarea title head noscript template iframe object svg menu dialog video
audio canvas""".split())
RAW_TEXT = frozenset("script style title textarea xmp noembed noframes".split())
# Words in class, id and role that name a part of a page.
ARTICLE_NAMES = frozenset("article content post entry story main prose".split())
FOREIGN_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion promoted banner
cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup login register
share sharing social comment comments disqus reply replies respond discussion reviews related recommended recommendations
teaser widget pagination pager breadcrumb breadcrumbs copyright disclaimer footer foot toolbar complementary contentinfo
navigation paywall skip""".split())
# Names that also stand on elements around a whole page or an article's own heading: an article inside them counts.
LAYOUT_NAMES = frozenset("header head masthead sidebar menu nav navbar topbar search hidden aside form".split())

ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})>")
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w=-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
RAW_END = {name: re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE) for name in RAW_TEXT}

ARTICLE, UNMARKED, LAYOUT, OTHER = 1, 0, -1, -2


@dataclass
class Block:
    """A block of text, its words, how many of them are linked, what encloses it, and where it ends in the page."""

    text: str
    words: int
    linked: int
    mark: int
    heading: bool
    end: int


def _mark_of(tag: str, attributes: str, outer: int) -> int:
    """What an element says about its text, given what encloses it."""
    if tag in ("html", "body") or outer == OTHER:
        return outer
    if tag in FOREIGN:
        return OTHER
    names = {w.lower() for found in NAMES.findall(attributes) for w in NAME_WORD.findall(" ".join(found))} if attributes else ()
    if names and FOREIGN_NAMES & names or attributes and HIDDEN.search(attributes):
        return OTHER
    if tag in ("article", "main"):
        return ARTICLE
    if outer == ARTICLE:
        return OTHER if tag == "form" or names and (LAYOUT_NAMES - {"header", "head"}) & names else ARTICLE
    if tag in ("header", "form") or names and LAYOUT_NAMES & names:
        return LAYOUT
    return ARTICLE if outer == UNMARKED and names and ARTICLE_NAMES & names else outer


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, without scripts, styles, comments and markup; character references are decoded."""
    blocks: list[Block] = []
    pieces: list[str] = []
    linked = 0
    in_link = heading = False
    open_elements: list[tuple[str, int]] = []
    mark = UNMARKED
    at, last_end = 0, html.rfind(">")

    def add(piece: str) -> None:
        nonlocal linked
        if "&" in piece:
            piece = unescape(piece)
        pieces.append(piece)
        if in_link:
            linked += len(piece.split())

    def close_block() -> None:
        nonlocal linked
        words = "".join(pieces).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), mark, heading, at))
        pieces.clear()
        linked = 0

    while True:
        opening = html.find("<", at)
        if opening < 0:
            add(html[at:])
            break
        following = html[opening + 1:opening + 2]
        if not (following.isascii() and following.isalpha()) and following not in ("/", "!", "?"):
            add(html[at:opening + 1])  # a plain "less than" sign
            at = opening + 1
            continue
        add(html[at:opening])
        at = opening
        if html.startswith("<!--", opening):
            end = html.find("-->", opening + 2)
            if end < 0:
                break
            at = end + 3
            continue
        if opening > last_end:  # the page ends within a tag
            break
        found = TAG.match(html, opening)
        if not found:
            at = html.find(">", opening) + 1
            continue
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in BLOCKS:
            close_block()
            in_link = False
            heading = not closing and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
        elif tag == "br":
            pieces.append(" ")
        elif tag == "a":
            in_link = not closing
        at = found.end()
        if closing:
            if tag in CONTAINERS:
                for k in range(len(open_elements) - 1, -1, -1):
                    if open_elements[k][0] == tag:
                        mark = open_elements[k][1]
                        del open_elements[k:]
                        break
            continue
        if tag in RAW_TEXT:
            end = RAW_END[tag].search(html, at)
            if end:
                at = end.start()
            elif tag in ("script", "style"):
                break
            else:
                continue
        elif tag in CONTAINERS and not attributes.endswith("/"):
            open_elements.append((tag, mark))
            mark = _mark_of(tag, attributes, mark)
    close_block()
    return blocks


def describe(blocks: list[Block]) -> np.ndarray:
    """One row per block: its mark, whether it is a heading or a copyright line, the words and the share of linked words of
    the block and its two neighbours, and the longest plain block before and after it.

    On a page that marks an article, all blocks outside it count as something else.
    """
    words = np.array([0, *(b.words for b in blocks), 0], np.float64)
    links = np.array([0, *(b.linked for b in blocks), 0]) / np.maximum(words, 1)
    mark = np.array([b.mark for b in blocks])
    if (mark == ARTICLE).any():
        mark = np.where(mark == ARTICLE, ARTICLE, OTHER)
    plain = np.where((mark >= UNMARKED) & (links[1:-1] < 0.3), words[1:-1], 0)
    before = np.maximum.accumulate(np.append(0, plain))[:-1]
    after = np.maximum.accumulate(np.append(0, plain[::-1]))[:-1][::-1]
    return np.stack([mark, [b.heading for b in blocks], [b.text[0] == "©" for b in blocks], words[1:-1], links[1:-1], words[:-2], links[:-2],
                     words[2:], links[2:], before, after], axis=1)


class DecisionTree:
    """A binary tree of thresholds. Each one leaves the least mixed sides; a side with one label only is a leaf."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray) -> None:
        self.label = labels.mean() >= 0.5
        self.column: int | None = None
        best = len(labels) * labels.mean() * (1 - labels.mean())
        for column, values in enumerate(rows.T):
            levels = np.unique(values)
            for threshold in (levels[:-1] + levels[1:]) / 2:
                low = values < threshold
                mixed = sum(len(side) * side.mean() * (1 - side.mean()) for side in (labels[low], labels[~low]))
                if mixed < best - 1e-9:
                    best, self.column, self.threshold = mixed, column, threshold
        if self.column is not None:
            low = rows[:, self.column] < self.threshold
            self.low, self.high = DecisionTree(rows[low], labels[low]), DecisionTree(rows[~low], labels[~low])

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.column is None or not len(rows):
            return np.full(len(rows), self.label)
        low = rows[:, self.column] < self.threshold
        labels = np.empty(len(rows), bool)
        labels[low], labels[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return labels


def learn_tree(pages: list[str], readings: int = 12) -> DecisionTree:
    """Learns from labelled pages as in :mod:`popsift.llm.page_examples`.

    Each page is read several times, with texts up to one and a half times as long or short.
    """
    rows, labels = [], []
    lengths = np.random.default_rng(1)

    def some_words(count: re.Match) -> str:
        return "word " * max(1, round(int(count[1]) * 1.5 ** lengths.uniform(-1, 1)))

    for page in pages * readings:
        lines = page.strip().split("\n")
        html = [re.sub(r"\{(\d+)\}", some_words, line[2:]) for line in lines]
        ends = np.cumsum([len(line) for line in html])
        blocks = page_blocks("".join(html))
        rows.append(describe(blocks))
        labels += [lines[np.searchsorted(ends, b.end)][0] == "+" for b in blocks]
    return DecisionTree(np.concatenate(rows), np.array(labels))


def main_text(pages: DataFrame, examples: list[str] | None = None) -> DataFrame:
    """The article of every page as plain text; all other columns of ``pages`` stay.

    Reads ``html``; ``text`` replaces it. Menus, headers, footers, sidebars, notices, adverts, forms and reader comments go.
    Character references are decoded, white space within a block becomes one space, and blocks are joined by
    one space. A null, empty or purely decorative page gives an empty text. Broken markup is read as far as it goes.
    Repeated rows give repeated results, an empty table gives no rows, and a ``text`` column of ``pages`` gives way to the result.
    """
    tree = learn_tree(PAGES if examples is None else examples)
    kept = [c for c in pages.columns if c.lower() not in ("html", "text")]

    def article(html: str | None) -> str:
        blocks = page_blocks(html or "")
        return " ".join(b.text for b, keep in zip(blocks, tree.predict(describe(blocks))) if keep) if blocks else ""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = pa.array([article(html) for html in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], names=[*kept, "text"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema if f.name in kept)
    return pages.select(*kept, "html").mapInArrow(extract, f"{fields}text string")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article text of every page of the page table, with its length."""
    texts = main_text(read_documents(spark, base_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
