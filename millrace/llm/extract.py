"""Main text of web pages, by shallow features of flat text blocks.

A page is cut into blocks of text at its block-level tags. A decision tree,
trained on the small labelled table below, tells article text from the rest by a
block's number of words and share of linked words, those of the blocks before
and after it, and what the enclosing elements say they are.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.texts import chunks, filled

#: Comments, elements whose content is no text, tags (quoted values may hold ">"), and runs of text.
PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|title|select|button|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("a article aside blockquote body div dl fieldset figure footer form header main menu nav ol section table td ul".split())
#: Elements that hold page furniture, and the words by which classes, ids and roles say so.
FURNITURE_TAGS = frozenset("nav footer aside form menu header".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
    "disclaimer footer header masthead menu nav navbar navigation newsletter notice popup promo promoted related "
    "respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words beside them that only say where the furniture is or what it is made of.
POSITION_WORDS = frozenset(
    "area bar block body bottom box button buttons container global item items left links list main page posts primary right secondary section site text top".split()
)
#: Words of which the names of elements consist that hold the article.
ARTICLE_WORDS = frozenset("article content entry post story".split())
#: An article in an element named by these is a comment.
COMMENT_WORDS = frozenset("comment comments respond".split())
#: A wrapper is a div named like furniture: furniture, but for an article in it.
WRAPPER, FURNITURE, UNKNOWN, ARTICLE = -2.0, -1.0, 0.0, 1.0

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "place")
#: Blocks labelled by hand: the features in order (words; share of linked words; place: -1 page
#: furniture, 1 article, 0 neither), then 1 for article text and 0 for the rest.
LABELLED = np.array([
    # Menus, link lists and bread crumbs.
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (2, 1.0, 1, 1.0, 3, 1.0, 0, 0), (5, 1.0, 4, 1.0, 6, 1.0, 0, 0),
    (12, 0.9, 10, 1.0, 14, 0.9, 0, 0), (30, 0.8, 2, 1.0, 4, 0.5, 0, 0), (60, 0.9, 3, 0.0, 80, 0.0, 0, 0), (9, 1.0, 90, 0.0, 8, 1.0, 0, 0),
    # Short notes between furniture: dates, counters, copyright lines, form labels.
    (2, 0.0, 1, 1.0, 1, 1.0, 0, 0), (4, 0.0, 2, 1.0, 3, 0.5, 0, 0), (6, 0.2, 5, 1.0, 0, 0.0, 0, 0), (8, 0.0, 3, 1.0, 2, 0.0, 0, 0),
    (3, 0.0, 2, 0.0, 1, 1.0, 0, 0), (9, 0.0, 6, 0.0, 4, 0.0, 0, 0), (1, 0.0, 3, 0.0, 2, 0.0, 0, 0), (7, 0.0, 0, 0.0, 5, 1.0, 0, 0),
    # Paragraphs, headings before them and short lines among them.
    (40, 0.0, 6, 0.0, 55, 0.0, 0, 1), (85, 0.05, 40, 0.0, 60, 0.1, 0, 1), (120, 0.1, 3, 1.0, 90, 0.0, 0, 1), (25, 0.0, 70, 0.0, 4, 1.0, 0, 1),
    (18, 0.1, 30, 0.0, 45, 0.0, 0, 1), (7, 0.0, 2, 1.0, 60, 0.0, 0, 1), (3, 0.0, 50, 0.0, 48, 0.0, 0, 1), (10, 0.0, 44, 0.1, 38, 0.0, 0, 1),
    (200, 0.2, 0, 0.0, 0, 0.0, 0, 1), (33, 0.3, 80, 0.0, 75, 0.1, 0, 1), (22, 0.0, 4, 0.0, 5, 0.0, 0, 1), (5, 0.0, 90, 0.0, 35, 0.0, 0, 1),
    # Inside elements that are page furniture, long or short.
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (6, 0.0, 1, 1.0, 40, 0.0, -1, 0), (45, 0.0, 50, 0.0, 50, 0.0, -1, 0), (150, 0.0, 90, 0.0, 60, 0.0, -1, 0),
    (20, 0.1, 35, 0.0, 3, 1.0, -1, 0), (12, 0.0, 80, 0.0, 0, 0.0, -1, 0), (70, 0.2, 4, 0.0, 66, 0.0, -1, 0), (3, 0.0, 60, 0.0, 55, 0.0, -1, 0),
    (45, 0.0, 60, 0.0, 3, 0.0, -1, 0), (50, 0.0, 85, 0.0, 2, 1.0, -1, 0), (120, 0.0, 40, 0.0, 0, 0.0, -1, 0), (200, 0.0, 0, 0.0, 5, 0.5, -1, 0),
    (35, 0.1, 25, 0.0, 1, 1.0, -1, 0), (85, 0.0, 3, 1.0, 4, 0.0, -1, 0), (25, 0.0, 120, 0.0, 6, 0.0, -1, 0), (300, 0.0, 200, 0.0, 2, 0.0, -1, 0),
    # Inside an element marked as the article, long or short.
    (1, 0.0, 5, 0.0, 3, 0.0, 1, 1), (2, 0.0, 1, 1.0, 2, 0.0, 1, 1), (6, 0.0, 8, 0.0, 1, 1.0, 1, 1), (9, 0.0, 0, 0.0, 0, 0.0, 1, 1),
    (50, 0.1, 30, 0.0, 80, 0.0, 1, 1), (180, 0.0, 7, 0.0, 12, 0.0, 1, 1), (4, 1.0, 60, 0.0, 75, 0.0, 1, 1), (14, 0.6, 20, 0.1, 9, 0.0, 1, 1),
    (1, 1.0, 2, 0.0, 3, 0.0, 1, 1), (30, 0.9, 4, 1.0, 3, 1.0, 1, 1), (3, 1.0, 5, 1.0, 4, 1.0, 1, 1), (8, 0.0, 6, 1.0, 5, 1.0, 1, 1),
])


def grow_tree(rows: np.ndarray, depth: int = 5) -> tuple | float:
    """A decision tree on rows of features and a 0/1 label: ``(feature, bound,
    tree up to the bound, tree above it)``, or the share of label 1 in a leaf.
    Each split is the one of least Gini impurity, half-way between two values."""
    labels = rows[:, -1]
    best: tuple = (labels.var() * len(rows) - 1e-9, None)
    for feature in range(rows.shape[1] - 1) if depth else ():
        values = np.unique(rows[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= bound
            impurity = labels[low].var() * low.sum() + labels[~low].var() * (~low).sum()
            if impurity < best[0] - 1e-9:
                best = (impurity, (feature, bound, low))
    if best[1] is None:
        return float(labels.mean())
    feature, bound, low = best[1]
    return feature, bound, grow_tree(rows[low], depth - 1), grow_tree(rows[~low], depth - 1)


@lru_cache(1)
def block_tree() -> tuple | float:
    return grow_tree(LABELLED)


def article_shares(tree: tuple | float, features: np.ndarray) -> np.ndarray:
    """The share of article blocks in the leaf that each row of ``features`` falls into."""
    if not isinstance(tree, tuple):
        return np.full(len(features), tree)
    feature, bound, low, high = tree
    below = features[:, feature] <= bound
    shares = np.empty(len(features))
    shares[below], shares[~below] = article_shares(low, features[below]), article_shares(high, features[~below])
    return shares


def words_of_names(rest: str, meant: frozenset[str]) -> set[str]:
    """The ``meant`` words of those classes, ids and roles that have no other words than these
    and places: of furniture, "site-footer" has one, "no-sidebar" and "content-sidebar-wrap" have none."""
    names = " ".join("".join(groups) for groups in HINTS.findall(rest)).lower().split() if rest else []
    parts = [{w for w in re.split(r"[^a-z]+", name) if w} for name in names]
    return {w for own in parts if own <= meant | POSITION_WORDS for w in own & meant}


def place_of(tag: str, rest: str, outer: float) -> float:
    """What the inside of an element is, given what is around it. Furniture stays
    furniture, except that an article's own header belongs to the article, and that
    a page may hold its article in a div named like furniture."""
    if outer == FURNITURE or tag in ("html", "body"):
        return outer
    words = words_of_names(rest, FURNITURE_WORDS)
    if words and not (outer == ARTICLE and words == {"header"}):
        return WRAPPER if tag == "div" and outer != ARTICLE and not words & COMMENT_WORDS else FURNITURE
    if tag in FURNITURE_TAGS and not (outer == ARTICLE and tag == "header"):
        return FURNITURE
    return ARTICLE if tag in ("article", "main") or words_of_names(rest, ARTICLE_WORDS) else outer


def blocks(page: str) -> list[tuple[str, int, int, float]]:
    """The text blocks of a page in order: text, words, linked words, place."""
    found: list[tuple[str, int, int, float]] = []
    parts: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, float]] = []
    place = UNKNOWN

    def close() -> None:
        if parts:
            words = html.unescape("".join(parts)).split()
            if words:
                found.append((" ".join(words), len(words), len(html.unescape(" ".join(linked)).split()), max(place, FURNITURE)))
        parts.clear()
        linked.clear()

    for piece in PIECES.finditer(page):
        text, tag = piece["text"], piece["tag"]
        if text:
            parts.append(text)
            if any(t == "a" for t, _ in open_tags[-3:]):
                linked.append(text)
        elif tag:
            tag = tag.lower()
            if tag == "br":
                parts.append(" ")
            elif tag not in INLINE:
                close()
            if tag not in CONTAINERS:
                continue
            if not piece["end"]:
                if not piece["rest"].endswith("/"):
                    open_tags.append((tag, place))
                    place = place_of(tag, piece["rest"], place)
            else:
                for i in range(len(open_tags) - 1, -1, -1):
                    if open_tags[i][0] == tag:
                        place = open_tags[i][1]
                        del open_tags[i:]
                        break
    close()
    return found


def main_texts(pages: list[str]) -> list[str]:
    """The article text of each page: its blocks in order, joined by one space."""
    cut = [blocks(p) for p in pages]
    sizes = np.array([(b[1], b[2] / b[1], b[3]) for page in cut for b in page], float).reshape(-1, 3)
    ends = np.cumsum([len(page) for page in cut], dtype=int)
    before, after = np.zeros((len(sizes), 2)), np.zeros((len(sizes), 2))
    before[1:], after[:-1] = sizes[:-1, :2], sizes[1:, :2]
    starts = ends - [len(page) for page in cut]
    before[starts[starts < ends]], after[ends[starts < ends] - 1] = 0, 0
    kept = article_shares(block_tree(), np.column_stack([sizes[:, :2], before, after, sizes[:, 2]])) >= 0.5
    return [" ".join(b[0] for b, keep in zip(page, kept[s:e]) if keep) for page, s, e in zip(cut, starts, ends)]


def extract_text(pages: DataFrame, columns: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """``columns`` of every page, its main ``text`` and ``n_chars``, the text's code points.

    A null or empty page, or one without an article, has an empty text. Repeated
    pages are extracted each; unclosed elements end with the one around them.
    Other columns, whatever their names, are not read.
    """
    given = pages.select(*columns, pages[html_col].cast("string").alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_html"):
            texts = main_texts(filled(batch.column("_html")).to_pylist())
            arrays = [batch.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*columns, "text", "n_chars"]
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[:-1])
    return given.mapInArrow(run, f"{kept}, text string, n_chars bigint")
