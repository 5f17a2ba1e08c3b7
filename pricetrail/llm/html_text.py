"""Main text of web pages: flat text blocks, each kept or dropped by a small decision tree.

A page is cut into blocks at its block-level tags. The tree looks at a block's word count
and link density, at those of the blocks before and after it, and at where the page's
markup places it. It is trained on the labelled blocks below when it is first needed.
"""

from __future__ import annotations

import re
from functools import cache
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame

from pricetrail.llm.texts import text_function

FURNITURE, UNMARKED, ARTICLE = 0, 1, 2

_BREAKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that are followed to their end, to know where a block stands.
_CONTAINERS = frozenset("article aside dialog div fieldset footer form header main nav ol section span table ul".split())
_FURNITURE_TAGS = frozenset("aside dialog footer nav".split())
# Names in class, id and role attributes that mark page furniture, alone or joined with each other and with
# _POSITIONS. Names with any other word say something else: has-sidebar and no-comments stand at articles.
_FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies"
    " copyright disclaimer disqus footer login nav navbar navigation newsletter notice pager pagination"
    " promo promotion related reply respond sidebar signup sponsor sponsored subscribe toolbar".split()
)
# Names of wrappers that may hold a whole article, as forms do: there, word counts and link density decide.
# Two of them joined, as in social-share, name a box of their own.
_WRAPPERS = frozenset("menu modal popup search share social widget".split())
_POSITIONS = frozenset(
    "area bar block body bottom box column container content footer global group header inner item items left links list main outer page panel"
    " post primary right secondary section site slot text thread top unit user wrap wrapper zone".split()
)
# An article or main element is furniture only where it is a reader's comment or an advert.
_NOT_ARTICLES = frozenset("ad ads advert comment comments reply sponsored related".split())
_UNREAD = "noscript|template|svg|math|iframe|object|textarea|select|button|label|legend|title"
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_INSIDE = r"[^<]++|<(?!/?(?P=unread)[\s/>])"
# Scripts, styles and comments without an end run to the end of the page. Of other unread elements without
# an end only the tag is left out. They may hold elements of their own kind; svg and math may close themselves.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<code>script|style)(?=[\s/>]).*?(?:</(?P=code)(?=[\s/>])[^>]*>|\Z)"
    rf"|<(?:svg|math)(?=[\s/>]){_ATTRIBUTES}(?<=/)>"
    rf"|<(?P<unread>{_UNREAD})(?=[\s/>])(?:{_INSIDE}|<(?P=unread)(?:{_INSIDE})*+</(?P=unread)[^>]*>)*+</(?P=unread)[^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z!?][^>]*>""",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
_LINK = re.compile(r"(?:^|[\s\"'])href\s*=", re.I)


class Block(NamedTuple):
    text: str
    words: int
    link_percent: float
    place: int


# Labelled blocks: words and percent of words in links of the block, of the one before and
# of the one after it, the place of the block, and whether it belongs to the main text.
LABELLED_BLOCKS = [
    # menus, footers, sidebars, notices, forms and comments, as the markup names them
    (1, 100, 0, 0, 1, 100, FURNITURE, False), (1, 100, 1, 100, 1, 100, FURNITURE, False), (2, 100, 1, 100, 9, 0, FURNITURE, False),
    (9, 0, 2, 100, 12, 0, FURNITURE, False), (14, 0, 80, 0, 0, 0, FURNITURE, False), (35, 0, 60, 0, 3, 0, FURNITURE, False),
    (60, 0, 90, 0, 40, 0, FURNITURE, False), (120, 0, 60, 0, 80, 2, FURNITURE, False), (25, 10, 5, 100, 30, 0, FURNITURE, False),
    (3, 0, 20, 0, 50, 0, FURNITURE, False), (200, 1, 150, 0, 4, 0, FURNITURE, False), (6, 50, 40, 0, 0, 0, FURNITURE, False),
    # text of an article: headings, short and long paragraphs, quotations with a link
    (12, 0, 9, 0, 90, 0, ARTICLE, True), (90, 0, 12, 0, 60, 0, ARTICLE, True), (2, 0, 60, 0, 45, 0, ARTICLE, True),
    (1, 0, 30, 0, 70, 0, ARTICLE, True), (1, 0, 2, 0, 3, 0, ARTICLE, True), (45, 5, 60, 0, 80, 0, ARTICLE, True), (3, 0, 80, 0, 9, 0, ARTICLE, True),
    (7, 0, 1, 100, 5, 0, ARTICLE, True), (30, 20, 60, 0, 50, 0, ARTICLE, True), (5, 20, 70, 0, 40, 0, ARTICLE, True),
    (150, 0, 0, 0, 0, 0, ARTICLE, True), (4, 0, 0, 0, 0, 0, ARTICLE, True), (10, 40, 50, 0, 60, 0, ARTICLE, True),
    # links that belong to an article, such as its sources
    (4, 100, 60, 0, 5, 100, ARTICLE, True), (5, 100, 4, 100, 6, 100, ARTICLE, True), (8, 90, 5, 100, 9, 0, ARTICLE, True),
    (3, 100, 80, 0, 14, 0, ARTICLE, True), (12, 85, 9, 90, 0, 0, ARTICLE, True),
    # pages without telling markup: long blocks and what stands between them
    (40, 0, 5, 0, 60, 0, UNMARKED, True), (80, 3, 40, 0, 70, 0, UNMARKED, True), (25, 0, 60, 0, 30, 0, UNMARKED, True),
    (18, 0, 30, 0, 22, 0, UNMARKED, True), (6, 0, 70, 0, 60, 0, UNMARKED, True), (4, 0, 40, 0, 55, 0, UNMARKED, True),
    (9, 0, 3, 0, 80, 0, UNMARKED, True), (8, 0, 1, 100, 65, 0, UNMARKED, True), (30, 15, 50, 0, 4, 0, UNMARKED, True),
    (7, 0, 50, 0, 24, 0, UNMARKED, True), (22, 0, 4, 0, 5, 0, UNMARKED, True), (60, 10, 2, 100, 3, 0, UNMARKED, True),
    (2, 100, 1, 100, 2, 100, UNMARKED, False), (3, 0, 2, 100, 2, 100, UNMARKED, False), (5, 0, 4, 0, 6, 0, UNMARKED, False),
    (8, 0, 60, 0, 3, 0, UNMARKED, False), (6, 0, 45, 0, 0, 0, UNMARKED, False), (4, 0, 3, 100, 5, 0, UNMARKED, False),
    (12, 80, 60, 0, 40, 0, UNMARKED, False), (30, 90, 5, 0, 35, 85, UNMARKED, False), (20, 70, 50, 0, 10, 60, UNMARKED, False),
    (10, 0, 4, 50, 6, 0, UNMARKED, False), (3, 0, 0, 0, 2, 100, UNMARKED, False), (7, 60, 70, 0, 60, 0, UNMARKED, False),
]


def _grow(rows: list[tuple], depth: int):
    """A decision tree by the best Gini split: (feature, limit, at most, above), or a leaf."""
    kept = sum(r[-1] for r in rows)
    if depth == 0 or kept in (0, len(rows)):
        return 2 * kept >= len(rows)

    def impurity(part: list[tuple]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            cost = impurity([r for r in rows if r[feature] <= limit]) + impurity([r for r in rows if r[feature] > limit])
            if best is None or cost < best[0] - 1e-9:
                best = cost, feature, limit
    if best is None:
        return 2 * kept >= len(rows)
    _, feature, limit = best
    sides = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
    return feature, limit, *(_grow(side, depth - 1) for side in sides)


@cache
def block_tree():
    return _grow(LABELLED_BLOCKS, depth=6)


def is_main_text(features: tuple) -> bool:
    node = block_tree()
    while isinstance(node, tuple):
        node = node[2] if features[node[0]] <= node[1] else node[3]
    return node


def _place(tag: str, attributes: str, outer: int) -> int:
    names = [{w.lower() for w in _WORD.findall(name)} for m in _NAMES.finditer(attributes) for name in "".join(filter(None, m.groups())).split()]
    marks = lambda words: any(name & words and name <= _FURNITURE_WORDS | _WRAPPERS | _POSITIONS for name in names)
    boxed = any(len(name & _WRAPPERS) > 1 for name in names)
    if tag in ("article", "main"):
        return FURNITURE if marks(_NOT_ARTICLES) else ARTICLE
    if tag in _FURNITURE_TAGS or marks(_FURNITURE_WORDS) or boxed or (tag == "header" and outer != ARTICLE):
        return FURNITURE
    return min(outer, UNMARKED) if tag == "form" or marks(_WRAPPERS) else outer


def text_blocks(html: str) -> list[Block]:
    """The page's text in order, cut at block-level tags, references decoded, spaces joined."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_elements: list[tuple[str, int]] = []
    place, in_link, at = UNMARKED, False, 0
    # A link may wrap whole blocks: those that began inside it and are still open.
    wrapped, wraps, link_text = 0, False, False

    def close_block() -> None:
        words = unescape("".join(parts)).split()
        if words:
            n_linked = len(unescape(" ".join(linked)).split())
            blocks.append(Block(" ".join(words), len(words), min(100.0, 100 * n_linked / len(words)), place))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if in_link:
                linked.append(text)

    for m in _MARKUP.finditer(html):
        text = html[at : m.start()]
        add(text)
        at = m.end()
        tag = (m["tag"] or "").lower()
        link_text = link_text or bool(text.strip())
        if tag == "a":
            in_link = not m["end"] and bool(_LINK.search(m["attributes"]))
            wrapped, wraps, link_text = 0, False, False
        elif tag == "br":
            parts.append(" ")
        elif tag in _BREAKS:
            close_block()
            if m["end"]:
                in_link, wrapped = in_link and wrapped > 0, max(0, wrapped - 1)
            else:
                wraps = wraps or not link_text
                in_link, wrapped = in_link and wraps, wrapped + 1
        if tag not in _CONTAINERS or m["attributes"].endswith("/"):
            continue
        if not m["end"]:
            inner = _place(tag, m["attributes"], place)
            if inner != place:
                close_block()
            open_elements.append((tag, place))
            place = inner
        elif any(name == tag for name, _ in open_elements):
            name, outer = open_elements.pop()
            while name != tag:
                name, outer = open_elements.pop()
            if outer != place:
                close_block()
            place = outer
    add(html[at:])
    close_block()
    return blocks


def main_text(html: str) -> str:
    """The kept blocks, joined by an empty line."""
    blocks = text_blocks(html)
    nothing = Block("", 0, 0.0, UNMARKED)
    kept = []
    for before, b, after in zip([nothing, *blocks], blocks, [*blocks[1:], nothing]):
        if is_main_text((b.words, b.link_percent, before.words, before.link_percent, after.words, after.link_percent, b.place)):
            kept.append(b.text)
    return "\n\n".join(kept)


def _extract(pages: list[bytes]) -> list:
    texts = [main_text(page.decode("utf-8", "replace")) for page in pages]
    return [texts, list(map(len, texts))]


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (code points).

    A null or empty page, or one without main text, has an empty text. Repeated rows give
    repeated results; other columns are ignored.
    """
    extract = text_function("text string, n_chars long", _extract)
    return pages.select("page_id", "url", extract("html").alias("r")).select("page_id", "url", "r.*")
