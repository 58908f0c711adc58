"""The main text of web pages by classifying flat blocks of text.

A page is read as a list of text blocks, each between two block-level tags.  A
block is described by its own and its neighbours' word counts and link
densities (Kohlschuetter et al., "Boilerplate Detection using Shallow Text
Features") and by what its surrounding elements say they are.  A decision tree
trained on a small table of labelled blocks picks the blocks of the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.labelled_pages import LABELLED_PAGES
from tallyrank.llm.tables import corpus_table

# what is left open runs to the end of the page, so that nothing is read twice
_QUOTED = r"""(?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+"""


def _part_pattern(attributes: str, end: str) -> re.Pattern[str]:
    """Comments; elements whose content is no text; tags; other markup; text."""
    return re.compile(
        rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|head|select|textarea)\b{attributes}>.*?(?:</\1\s*>|\Z)"
        rf"|<(/?)([a-z][^\s/<>]*+)({attributes})(?:>|{end})|<[!?/][^>]*+(?:>|\Z)|([^<]+|<)", re.S | re.I)


_PART = _part_pattern(_QUOTED, r"(\Z)")
#: For the rest of a page after a quote that is never closed: any bracket ends a tag.
_UNQUOTED_PART = _part_pattern("[^<>]*+", r"((?=<)|\Z)")


def page_parts(page: str) -> Iterator[re.Match[str]]:
    """The parts of a page in order, in time proportional to its length however broken it is."""
    for part in _PART.finditer(page):
        if part[5] is not None:  # a tag that never ends
            yield from _UNQUOTED_PART.finditer(page, part.start())
            return
        yield part


#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements that hold other blocks and say what they are.
CONTAINERS = frozenset("article aside body div dl fieldset footer form header main menu nav ol section table ul".split())
FURNITURE = frozenset("aside button footer form header menu nav".split())
#: Words in a class, id or role that mark furniture.
FURNITURE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                            "cookies disclaimer footer form header masthead menu modal nav navbar navigation newsletter "
                            "notice pagination popup promo related reply respond search share sharing sidebar social "
                            "sponsor sponsored subscribe toolbar widget".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    linked_words: int
    in_article: bool
    in_furniture: bool
    labelled: bool


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    in_article: bool = False
    furniture: bool = False
    #: Furniture by a name or as a form, which may also be a wrapper around the article.
    doubtful: bool = False
    in_furniture: bool = False
    holds_main: bool = False
    words: int = 0


def _mark_furniture(elements: list[Element]) -> None:
    for element in elements:
        element.in_furniture = element.furniture or element.doubtful or bool(element.parent and element.parent.in_furniture)


def _place_furniture(elements: list[Element], blocks: list[Block], holders: list[Element]) -> None:
    """Say which blocks are inside furniture; ``elements`` has parents before children.

    What wraps the main element or the page's article is no furniture, whatever
    its name.  An article in doubtful furniture is the page's only if none
    stands outside and it has more text than all that does; others are comments
    and teasers.
    """
    for block, element in zip(blocks, holders):
        element.words += len(block.text.split()) - block.linked_words
    for element in reversed(elements):
        element.holds_main |= element.tag == "main"
        if element.parent:
            element.parent.words += element.words
            element.parent.holds_main |= element.holds_main
    for element in elements:
        element.doubtful &= not element.holds_main
    _mark_furniture(elements)
    articles = [e for e in elements if e.tag == "article"]
    if articles and all(e.in_furniture for e in articles):
        wrapper = max(articles, key=lambda e: e.words)
        if wrapper.words > sum(len(b.text.split()) - b.linked_words for b, e in zip(blocks, holders) if not e.in_furniture):
            while wrapper:
                wrapper.doubtful = False
                wrapper = wrapper.parent
            _mark_furniture(elements)
    for block, element in zip(blocks, holders):
        block.in_furniture = element.in_furniture


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page in page order, with references decoded and white space single."""
    blocks: list[Block] = []
    holders: list[Element] = []
    around = [Element("")]
    elements = around[:]
    text: list[str] = []
    linked: list[str] = []
    still_open: Counter[str] = Counter()
    in_link = labelled = False

    def end_block() -> None:
        own = " ".join(html.unescape("".join(text)).split())
        if own:
            linked_words = len(html.unescape(" ".join(linked)).split())
            blocks.append(Block(own, linked_words, around[-1].in_article, False, labelled))
            holders.append(around[-1])
        text.clear()
        linked.clear()

    for part in page_parts(page):
        _, closing, tag, attributes, _, words = part.groups()
        if words:
            text.append(words)
            if in_link:
                linked.append(words)
        elif tag:
            tag = tag.lower()
            if tag in INLINE:
                if tag == "a":
                    in_link = not closing
                elif tag in ("br", "img"):
                    text.append(" ")
                continue
            end_block()
            in_link, labelled = False, "data-main" in attributes
            if tag not in CONTAINERS:
                continue
            if not closing:
                names = {w for value in _NAMES.findall(attributes) for w in _WORDS.findall(value.lower())}
                if tag == "body":  # its names tell of the whole page
                    names = set()
                article = around[-1].in_article
                heads_article = article and (tag == "header" or "header" in names)
                around.append(Element(
                    tag, around[-1], article or tag in ("article", "main"),
                    tag in FURNITURE - {"form"} and not (heads_article and tag == "header"),
                    tag == "form" or bool(names & FURNITURE_NAMES - ({"header"} if heads_article else set()))))
                elements.append(around[-1])
                still_open[tag] += 1
            elif still_open[tag]:
                closed = None
                while closed != tag:
                    closed = around.pop().tag
                    still_open[closed] -= 1
    end_block()
    _place_furniture(elements, blocks, holders)
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Word count and link density of the previous, own and next block; article; furniture."""
    words = np.array([len(b.text.split()) for b in blocks], dtype=float)
    density = np.array([b.linked_words for b in blocks]) / np.maximum(words, 1)
    own = np.stack([words, density], axis=1)
    edge = np.zeros((1, 2))
    flags = np.array([[b.in_article, b.in_furniture] for b in blocks], dtype=float).reshape(-1, 2)
    return np.concatenate([np.vstack([edge, own[:-1]]), own, np.vstack([own[1:], edge]), flags], axis=1)


def train_tree(features: np.ndarray, labels: np.ndarray, depth: int = 6, leaf: int = 3) -> tuple | bool:
    """A decision tree by least Gini impurity: (feature, threshold, below, above) or a label.

    Every label is learned from at least ``leaf`` blocks, so that no single block makes a rule.
    """
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = None
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = features[:, feature] < threshold
            if min(below.sum(), (~below).sum()) < leaf:
                continue
            impurity = sum(len(side) * side.mean() * (1 - side.mean()) for side in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, threshold, below
    if best is None:
        return bool(share >= 0.5)
    _, feature, threshold, below = best
    return (feature, threshold, train_tree(features[below], labels[below], depth - 1, leaf),
            train_tree(features[~below], labels[~below], depth - 1, leaf))


def classify(tree: tuple | bool, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    feature, threshold, below, above = tree
    return np.where(features[:, feature] < threshold, classify(below, features), classify(above, features))


def labelled_tree(pages: list[str] = LABELLED_PAGES) -> tuple | bool:
    """The tree trained on pages whose main text is marked."""
    read = [text_blocks(page) for page in pages]
    return train_tree(np.vstack([block_features(b) for b in read]), np.array([x.labelled for b in read for x in b]))


def main_text(page: str, tree: tuple | bool) -> str:
    blocks = text_blocks(page)
    if not blocks:
        return ""
    return " ".join(b.text for b, main in zip(blocks, classify(tree, block_features(blocks))) if main)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, comments, scripts and markup; its blocks are joined by one
    space.  It is empty for null, empty and blank pages and where no block is
    main text.  Other columns are ignored and repeated rows are each returned.
    """
    tree = labelled_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", tree) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of ``pages``."""
    return extract_main_text(corpus_table(spark, data_dir, "pages"))
