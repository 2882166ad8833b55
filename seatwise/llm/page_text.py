"""Extract the main text of web pages by classifying their text blocks.

A page is read as a flat list of text blocks. Each block is described by its own number of words and
share of linked words, those of its two neighbours, and by what the markup around it says. A decision
tree, trained on the small labelled pages of ``seatwise.llm.labelled_pages``, keeps the blocks of the
article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.labelled_pages import LABELLED_PAGES
from seatwise.session import ship_package

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"'<]++|\"[^\"<]*+\"|'[^'<]*+')*+)>"
    r"|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*+\"|'[^']*+'|[^\s>]++)", re.I)

#: Elements whose content is never text of the page.
SILENT = frozenset("script style template textarea select svg iframe object title noscript math".split())
#: Elements that stand inside a line of text; every other one ends the block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold others, whose end tags matter for what is inside.
HOLDERS = frozenset("article aside body div dl figure footer form header main menu nav ol section table "
                    "ul button dialog details".split())
#: Elements, and words in class, id or role, that mark what is around the article.
AROUND = frozenset("aside footer form menu nav button dialog".split())
AROUND_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header menu modal nav navigation navbar newsletter notice "
    "pagination popup promo promoted recommended related share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
ARTICLE = frozenset(("article", "main"))
#: Words that may stand beside those in a compound such as site-footer.
BESIDE_WORDS = frozenset(
    "area bar block bottom box button buttons container global icons items left links list main primary right "
    "reader readers secondary section site top user users visitor wrap wrapper".split())
#: Words that may do so as well, but not beside header: an entry-header holds the title.
ARTICLE_WORDS = frozenset("article blog entry post".split())


@dataclass
class Block:
    """A piece of text between block-level tags."""

    inside: bool
    around: bool
    heading: bool
    label: bool
    wrappers: tuple[int, ...] = ()
    article: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _named_surroundings(attributes: str) -> bool:
    """Whether a whole class, id or role is a word for surroundings, or a compound of such words."""
    for name in " ".join(found[1].strip("\"'") for found in _NAMES.finditer(attributes)).lower().split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        beside = words - AROUND_WORDS
        if beside != words and beside <= (BESIDE_WORDS if "header" in words else BESIDE_WORDS | ARTICLE_WORDS):
            return True
    return False


def _lift_wrappers(found: list[Block], titles: list[Block], holders: set[int], articles: list[tuple[int, ...]]) -> None:
    """Mark what is inside named elements and forms, but not if they hold the page's article or title.

    The article is the longest one, unless more text stands outside all marks. The title is the first
    h1 of an article, else one outside all marks, else the first.
    """
    if not any(block.wrappers for block in found):
        return
    if titles:
        holders |= set(min(titles, key=lambda block: (not block.inside, len(block.wrappers) > 0)).wrappers)
    words = [0] * (len(articles) + 1)
    for block in found:
        if block.article or not block.around and holders.issuperset(block.wrappers):
            words[block.article] += sum(len(part.split()) for part in block.parts)
    if articles and max(words[1:]) >= words[0]:
        holders |= set(articles[words.index(max(words[1:]), 1) - 1])
    for block in found:
        block.around = block.around or not holders.issuperset(block.wrappers)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; tags that are never closed end with what holds them."""
    out: list[Block] = []
    open_tags: list[tuple[str, bool, bool, bool, tuple[int, ...], int]] = [("", False, False, False, (), 0)]
    opened: Counter[str] = Counter()
    titles: list[Block] = []
    holders: set[int] = set()
    articles: list[tuple[int, ...]] = []
    title = False
    current, heading, link, at = None, False, False, 0
    while at < len(page):
        found = _MARKUP.search(page, at)
        text = page[at:found.start()] if found else page[at:]
        if text and (current or not text.isspace()):
            if current is None:
                _, inside, around, label, wrappers, article = open_tags[-1]
                current = Block(inside, around, heading, label, wrappers, article)
                out.append(current)
                if title and not around:
                    titles.append(current)
            current.parts.append(text)
            current.linked += len(text.split()) if link else 0
        if not found:
            break
        at = found.end()
        close, name, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in SILENT and not close:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*+(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            link = not close
        elif name == "br":
            if current:
                current.parts.append(" ")
        elif name not in INLINE:
            current, link = None, False
            heading = name in ("h1", "h2", "h3", "h4", "h5", "h6") and not close
            title = name == "h1" and not close
            if name in HOLDERS and not close:
                _, inside, around, label, wrappers, article = open_tags[-1]
                inside = inside or name in ARTICLE
                if name == "main":
                    holders.update(wrappers)
                elif name == "article" and not article and not around:
                    articles.append(wrappers)
                    article = len(articles)
                elif name in AROUND and name != "form" or name == "header" and not inside:
                    around = True
                elif name == "form" or name not in ("article", "body") and _named_surroundings(attributes):
                    wrappers = (*wrappers, at)
                opened[name] += 1
                open_tags.append((name, inside, around, label or "data-keep" in attributes, wrappers, article))
            elif name in HOLDERS and opened[name]:
                while (ended := open_tags.pop()[0]) != name:
                    opened[ended] -= 1
                opened[name] -= 1
    _lift_wrappers(out, titles, holders, articles)
    return [block for block in out if block.text()]


def features(found: list[Block]) -> np.ndarray:
    """Per block: words and share of linked words of it and its neighbours, and the markup's hints.

    The first and last block have a neighbour on one side only; on the other, they count as their own.
    """
    words = np.array([len(block.text().split()) for block in found], float)
    links = np.minimum(1, np.array([block.linked for block in found], float) / np.maximum(words, 1))
    hints = np.array([[block.inside, block.around, block.heading] for block in found], float)
    near = np.pad(np.stack([words, links], axis=1), ((1, 1), (0, 0)), "edge")
    return np.hstack([near[1:-1], near[:-2], near[2:], hints.reshape(-1, 3)])


@dataclass
class Tree:
    """A binary decision: go left below the limit; a leaf has its answer in ``keep``."""

    keep: bool
    feature: int = -1
    limit: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    def decide(self, rows: np.ndarray) -> np.ndarray:
        if self.left is None or self.right is None:
            return np.full(len(rows), self.keep)
        return np.where(rows[:, self.feature] < self.limit, self.left.decide(rows), self.right.decide(rows))


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Tree:
    """Grow a tree by the splits that leave the least Gini impurity."""
    def impurity(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean()) if len(part) else 0.0

    leaf = Tree(bool(labels.mean() >= 0.5))
    splits = [(impurity(labels[rows[:, k] < limit]) + impurity(labels[rows[:, k] >= limit]), k, limit)
              for k in range(rows.shape[1])
              for limit in (np.unique(rows[:, k])[1:] + np.unique(rows[:, k])[:-1]) / 2]
    if not depth or not impurity(labels) or not splits or min(splits)[0] >= impurity(labels):
        return leaf
    _, leaf.feature, leaf.limit = min(splits)
    low = rows[:, leaf.feature] < leaf.limit
    leaf.left = fit_tree(rows[low], labels[low], depth - 1)
    leaf.right = fit_tree(rows[~low], labels[~low], depth - 1)
    return leaf


@cache
def article_tree() -> Tree:
    """The tree trained on the labelled pages."""
    pages = [blocks(page) for page in LABELLED_PAGES]
    return fit_tree(np.vstack([features(page) for page in pages]),
                    np.array([block.label for page in pages for block in page], float))


def main_text(page: str) -> str:
    """The article of a page: one line per block, white space inside a block as one space."""
    found = blocks(page)
    if not found:
        return ""
    keep = article_tree().decide(features(found))
    return "\n".join(block.text() for block, wanted in zip(found, keep, strict=True) if wanted)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for every page (``html``).

    A null or empty page, and one without an article, has an empty text. Repeated rows are answered
    one by one; other columns are ignored.
    """
    ship_package(pages.sparkSession)

    def extract(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(page) if page else "" for page in frame["html"]]
            yield frame[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
            .mapInPandas(extract, "page_id long, url string, text string, n_chars long"))
