"""HTML pages as tables of their block elements, with what tells main text from the rest.

A page is read in one pass over its tags.  Elements that are left open are closed where the
next element of their kind shows that they have ended.  Inline elements belong to the text
around them, and every stretch of text between two block tags is a node of its own.
Nodes stand in page order, so the descendants of a node are the rows that follow it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np

#: Elements that break the text into blocks, and controls that hold no running text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup html iframe legend li main menu nav noscript
    object ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul""".split())
#: Elements of which one ends the other, and the elements within which this holds.
ENDS = {"li": ("li", "ul ol menu dir"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in ENDS.items()}

#: Elements, and words of a class, id or role, that name the main text of a page.
MAIN_TAGS = frozenset("article main".split())
MAIN_WORDS = frozenset("article blogpost body content entry main post story text".split())
#: Those that name what stands around it.
OTHER_TAGS = frozenset("""aside button dialog fieldset footer form head header iframe menu nav noscript object search
    select""".split())
OTHER_WORDS = frozenset("""ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disclaimer discussion dialog disqus footer form gdpr header login masthead
    menu modal nav navbar navigation newsletter notice notification overlay pager pagination popup promo promotion related
    replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:script|style|template|title|textarea|svg)(?=[\s>/]).*?(?:</(?:script|style|template|title|textarea|svg)\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>"""
    r"|<[!?/][^>]*+>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

FEATURES = ["depth", "chars", "link_share", "chars_per_node", "page_share", "parent_share", "marks_per_char", "named_other",
            "named_main", "within_other", "within_main", "holds_main", "siblings", "place_among_siblings", "chars_before", "chars_after"]
NAMING = [FEATURES.index(x) for x in ("named_other", "named_main", "within_other", "within_main", "holds_main")]


@dataclass
class Nodes:
    """Block elements and texts of several pages, in page order."""

    page: list[int] = field(default_factory=list)
    parent: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    names: list[tuple[int, int, int, int]] = field(default_factory=list)  # named other, main; within other, main
    text: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(self, page: int, parent: int, named: tuple[int, int], text: str = "", linked: int = 0) -> int:
        depth, other, main = (self.depth[parent] + 1, *self.names[parent][2:]) if parent >= 0 else (0, 0, 0)
        self.page.append(page)
        self.parent.append(parent)
        self.end.append(len(self.parent))
        self.depth.append(depth)
        self.names.append((*named, other | named[0], main | named[1]))
        self.text.append(text)
        self.linked.append(linked)
        return len(self.parent) - 1


def naming(tag: str, attributes: str, in_main: int) -> tuple[int, int]:
    """Whether an element is named as something around the main text, and as the main text."""
    other, main = tag in OTHER_TAGS and not (tag == "header" and in_main), tag in MAIN_TAGS
    if attributes:
        for match in NAMES.finditer(attributes):
            words = {x.lower() for x in WORD.findall(match[1] or match[2] or match[3] or "")}
            other, main = other or not words.isdisjoint(OTHER_WORDS), main or not words.isdisjoint(MAIN_WORDS)
    return int(other), int(main)


def read_page(nodes: Nodes, page: int, html: str) -> None:
    """Add the nodes of one page."""
    root = nodes.add(page, -1, (0, 0))
    stack, tags, pieces, links, linked = [root], [""], [], 0, 0

    def close(size: int) -> None:
        for node in stack[size:]:
            nodes.end[node] = len(nodes.parent)
        del stack[size:], tags[size:]

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            nodes.add(page, stack[-1], (0, 0), text, min(linked, len(text)))
        pieces.clear()
        linked = 0

    def take(raw: str) -> None:
        nonlocal linked
        if raw:
            raw = unescape(raw) if "&" in raw else raw
            pieces.append(raw)
            if links:
                linked += len(raw.strip())

    at = 0
    for match in TAG.finditer(html):
        take(html[at:match.start()])
        at = match.end()
        tag = match[2]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in BLOCKS:
            if tag == "a":
                links = int(not match[1])
            elif tag in ("br", "hr"):
                pieces.append(" ")
                if tag == "hr":
                    flush()
            continue
        flush()
        links = 0
        if match[1]:
            if tag in tags:
                close(len(tags) - 1 - tags[::-1].index(tag))
            continue
        if tags[-1] == "p":
            close(len(tags) - 1)
        if tag in ENDS:
            ended, within = ENDS[tag]
            place = len(tags) - 1
            while place and tags[place] not in ended and tags[place] not in within:
                place -= 1
            if tags[place] in ended:
                close(place)
        stack.append(nodes.add(page, stack[-1], naming(tag, match[3], nodes.names[stack[-1]][3])))
        tags.append(tag)
    take(html[at:])
    flush()
    close(0)


def features(nodes: Nodes) -> np.ndarray:
    """A row of ``FEATURES`` for each node."""
    n = len(nodes.parent)
    here, end, parent = np.arange(n), np.array(nodes.end), np.array(nodes.parent)
    names = np.array(nodes.names).reshape(-1, 4)

    def below(values: np.ndarray) -> np.ndarray:
        """Sums over each node and its descendants."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[here]

    chars = below(np.array([len(x) for x in nodes.text]))
    marks = below(np.array([x.count(".") + x.count(",") for x in nodes.text]))
    roots = np.flatnonzero(parent < 0)
    root = roots[np.searchsorted(roots, here, "right") - 1]
    up = np.where(parent < 0, here, parent)
    order = np.lexsort((here, parent))
    siblings = np.bincount(up, minlength=n)[up]
    first = np.searchsorted(parent[order], parent[order])
    place = np.empty(n, np.int64)
    place[order] = here - first
    before, after = np.zeros(n), np.zeros(n)
    beside = parent[order][1:] == parent[order][:-1]
    before[order[1:]] = np.where(beside, chars[order[:-1]], 0)
    after[order[:-1]] = np.where(beside, chars[order[1:]], 0)
    some = np.maximum(chars, 1)
    return np.column_stack([
        np.array(nodes.depth), np.log1p(chars), below(np.array(nodes.linked)) / some, np.log1p(chars / (end - here)),
        chars / some[root], chars / some[up], marks / some, names, below(names[:, 1]) > 0, siblings,
        place / np.maximum(siblings, 1), np.log1p(before), np.log1p(after)]).astype(np.float64)


def main_text_below(nodes: Nodes) -> np.ndarray:
    """Whether a node holds text of the main text, as the page's own markup names it."""
    names, end = np.array(nodes.names).reshape(-1, 4), np.array(nodes.end)
    main = (names[:, 3] == 1) & (names[:, 2] == 0) & np.array([bool(x) for x in nodes.text])
    total = np.concatenate([[0], np.cumsum(main)])
    return total[end] > total[:-1]
