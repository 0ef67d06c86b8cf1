"""The main text of web pages, by two passes over their blocks.

The first pass decides blocks by their share of stop words, their length and
their share of linked text. What the page says about a block shifts these
limits: nothing in an article is rejected for its words alone, and nothing in
menus, footers, adverts, reader comments and the like is accepted. In the
second pass the blocks left open take the label of the nearest decided
neighbours: a heading that of what follows it, others that of the blocks beside
them in the same element. An article without any decided block is text unless
most of it is linked.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, replace
from enum import Enum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.llm.arrow_columns import add_columns
from marketlens.llm.quality_rules import STOP_WORDS

# Content that is never text: up to its end tag or, without one, the end of the page.
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|iframe|title|textarea)"
                     r"(?=[\s/>]).*?(?:</\1\s*>|\Z)", re.I | re.S)
# Elements that are not text either, but end with the element around them.
HIDDEN = frozenset("template svg select button object".split())
_TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:=\s*[^\s"'<>][^\s<>]*|[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre
section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LINES = HEADINGS | frozenset("p li dt dd td th pre blockquote figcaption".split())
NEVER_TEXT = frozenset("nav footer aside dialog menu".split())
ARTICLE = frozenset("article main".split())
# Class, id and role names that mark other content than the text, alone or as the
# first or last word of a longer name ("cookie-banner"). Elsewhere in a name they
# only cast doubt.
OTHER_CONTENT = frozenset("""ad ads advert adverts advertisement sponsored promo banner cookie cookies consent gdpr
notice alert popup modal newsletter subscribe sidebar menu navigation nav navbar breadcrumb breadcrumbs footer
masthead topbar related recommended share sharing social toolbar widget pagination pager
search login signup copyright complementary contentinfo""".split())
COMMENTS = frozenset("comment comments commentlist disqus respond replies".split())
# Longer names with these words tell how a page is laid out ("has-sidebar").
STATES = frozenset("has no with without open closed on off enabled disabled".split())
_VOID = frozenset("br hr img input link meta area base col embed source track wbr".split())

STOP_LOW, STOP_HIGH, LINKS_HIGH, SHORT, LONG = 0.05, 0.12, 0.2, 70, 200


class Mark(Enum):
    """What the elements around a block say about it."""

    OPEN = "nothing"
    TEXT = "main text"
    DOUBTFUL = "other content, unless it reads like prose"
    HELD = "text only if the page has none elsewhere"
    NAMED = "other content, but an article inside is held back"
    OTHER = "other content"



@dataclass
class Block:
    """The text between two block borders, and how much of it is linked."""

    text: str
    linked: int
    mark: Mark
    parent: int  # number of the article or other element that holds the block and its like
    heading: bool


def blocks(page: str) -> list[Block]:
    """The page's non-empty blocks in order."""
    found, words, linked = [], [], 0
    nesting: list[tuple[str, Mark, int]] = []
    mark, parent, elements, in_link, breaks, at = Mark.OPEN, 0, 0, 0, 0, 0
    hidden: list[str] = []  # the open hidden element and the blocks opened in it
    page = _UNSEEN.sub(" ", page)

    def add(raw: str) -> None:
        nonlocal linked, breaks
        if raw:
            words.append(raw)
            if raw.strip():
                breaks = 0
                linked += len(raw) if in_link else 0

    def close() -> None:
        nonlocal words, linked, breaks
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            found.append(Block(text, linked, mark, parent, bool(nesting) and nesting[-1][0] in HEADINGS))
        words, linked, breaks = [], 0, 0

    for tag in _TAG.finditer(page):
        if not hidden:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if hidden:
            if not tag[1]:
                if (name in BLOCKS or name == hidden[0]) and name not in _VOID and not tag[3].endswith("/"):
                    hidden.append(name)
                continue
            if name in hidden:
                while hidden.pop() != name:
                    pass
                continue
            if name not in BLOCKS or all(x[0] != name for x in nesting):
                continue
            hidden = []
        if name in HIDDEN:
            if not tag[1] and not tag[3].endswith("/"):
                add(" ")
                hidden = [name]
        elif name == "br":
            add(" ")
            breaks += 1
            if breaks == 2:
                close()
        elif name == "a":
            in_link = 0 if tag[1] else 1
        elif name in BLOCKS:
            close()
            if tag[1]:
                if any(x[0] == name for x in nesting):
                    while nesting:
                        last, mark, parent = nesting.pop()
                        if last == name:
                            break
            elif name not in _VOID and not tag[3].endswith("/"):
                if name in ("p", "li") and nesting and nesting[-1][0] == name:
                    _, mark, parent = nesting.pop()
                nesting.append((name, mark, parent))
                if name == "header" and mark is not Mark.TEXT and not any(x[0] in ARTICLE for x in nesting):
                    mark = Mark.OTHER
                mark = _marked(name, tag[3], mark)
                if name in ARTICLE or name not in LINES and mark is not Mark.TEXT:
                    elements += 1
                    parent = elements
            in_link = 0
    if not hidden:
        add(page[at:])
    close()
    return found


def _marked(name: str, attributes: str, outer: Mark) -> Mark:
    """What an element says about its content, given what those around it say."""
    if outer is Mark.OTHER or name in NEVER_TEXT:
        return Mark.OTHER
    said = Mark.NAMED if name == "form" else Mark.OPEN
    # Names of headings and of an article's sections are often made from their titles ("related-work").
    titled = name == "section" and outer is Mark.TEXT
    if said is Mark.OPEN and "=" in attributes and name not in ("html", "body") and name not in HEADINGS:
        names = [n for found in _NAMED.findall(attributes) for n in "".join(found).split()]
        said = max((_said(n, outer) for n in names if not titled or n.lower() in OTHER_CONTENT | COMMENTS),
                   key=_STRENGTH.index, default=said)
    if said is Mark.OTHER:
        return said
    if name in ARTICLE:
        return Mark.HELD if outer in (Mark.NAMED, Mark.HELD) else Mark.TEXT
    return outer if said is Mark.OPEN or outer in (Mark.NAMED, Mark.HELD) else said


_STRENGTH = [Mark.OPEN, Mark.DOUBTFUL, Mark.HELD, Mark.NAMED, Mark.OTHER]


def _said(name: str, outer: Mark) -> Mark:
    """What one class, id or role name says."""
    words = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower().replace("_", "-").strip("-").split("-")
    if len(words) > 1 and not STATES.isdisjoint(words):
        return Mark.OPEN
    ends = {words[0], words[-1]}
    if not COMMENTS.isdisjoint(ends):
        return Mark.OTHER
    if len(words) > 1 and words[-1] == "sidebar" and outer is not Mark.TEXT:
        return Mark.HELD  # "right-sidebar" may name the side column or the layout of the whole page
    if not OTHER_CONTENT.isdisjoint(ends):
        return Mark.NAMED
    return Mark.OPEN if OTHER_CONTENT.isdisjoint(words) else Mark.DOUBTFUL


def by_rules(block: Block) -> bool | None:
    """Main text or not by densities; None where a block is too short to tell,
    or lies between the limits and nothing casts doubt on it."""
    if block.mark in (Mark.NAMED, Mark.OTHER, Mark.HELD):
        return False
    size, words = len(block.text), block.text.lower().split()
    article = block.mark is Mark.TEXT
    if block.linked > LINKS_HIGH * size:
        return None if article else False
    if size < SHORT:
        return None
    share = sum(w in _STOP for w in words) / len(words)
    if share >= STOP_HIGH:
        return True if size >= LONG or block.mark is not Mark.DOUBTFUL else None
    return None if article or block.mark is Mark.OPEN and (share >= STOP_LOW or size < LONG) else False


_STOP = frozenset(STOP_WORDS)


def main_text(page: str | None) -> str:
    """The main blocks of a page, one per line; empty if it has none."""
    found = blocks(page or "")
    labels = [by_rules(b) for b in found]
    if True not in labels and any(b.mark is Mark.HELD for b in found):
        found = [replace(b, mark=Mark.OPEN) if b.mark is Mark.HELD else b for b in found]
        labels = [by_rules(b) for b in found]
    linked = _linked_articles(found)
    before = _nearest(found, labels, range(len(found)))
    after = _nearest(found, labels, range(len(found) - 1, -1, -1))
    return "\n".join(b.text for b, label, x, y in zip(found, labels, before, after[::-1])
                     if (label if label is not None else _inherited(b, x, y, linked)))


def _linked_articles(found: list[Block]) -> set[int]:
    """The articles that mostly consist of linked text, such as teasers."""
    plain: dict[int, int] = {}
    for b in found:
        if b.mark is Mark.TEXT:
            plain[b.parent] = plain.get(b.parent, 0) + len(b.text) - 2 * b.linked
    return {parent for parent, size in plain.items() if size < 0}


def _nearest(found: list[Block], labels: list[bool | None], order: range) -> list[tuple]:
    """For each block, in the given order, the labels of the last decided block
    before it: of the same element, and of the whole page."""
    inside, last, nearest = {}, None, []
    for i in order:
        nearest.append((inside.get(found[i].parent), last))
        if labels[i] is not None:
            inside[found[i].parent] = last = labels[i]
    return nearest


def _inherited(block: Block, before: tuple, after: tuple, linked: set[int]) -> bool:
    """The label of an open block; neighbours that disagree make it other content."""
    if block.mark is Mark.TEXT:
        return True in (before[0], after[0]) or block.parent not in linked
    if block.heading:
        return after[1] is True
    beside = {before[0], after[0]} - {None} or {before[1], after[1]} - {None}
    return beside == {True}


def extract_text(df: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of the whole page: character references decoded, white
    space inside a block turned into one space, blocks joined by line breaks.
    A null or empty page, or one without main text, gives an empty text."""

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(p) for p in rows.column(page).to_pylist()], pa.string())]

    return add_columns(df, page, StructType([StructField(text, StringType())]), lambda: compute)
