"""The main text of web pages, from shallow features of flat text blocks.

A page is read as a flat list of blocks, the runs of text between block elements. A
decision tree decides for each block whether it is main text, by the number of words
and the link density of the block and of its two neighbours, and by whether an element
around it says what it holds (``article`` or ``nav``, or such a word in its class or id).
The tree is grown from a small table of labelled blocks.

Some pages lie as a whole in an element that looks like an extra. So the articles with
the fewest extras around them are the main ones, and a form with most of a page's words
is no extra. Comments and teasers that are articles too lie deeper, or beside a main one.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickweave.llm.labelled_pages import PAGES

INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark
q rp rt ruby s samp small span strike strong sub sup time tt u var wbr
math menclose merror mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup
mtable mtd mtext mtr munder munderover semantics""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open one: which ones, and how far out to look for them.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "table tr"),
        "th": ("td th", "table tr"), "tr": ("tr", "table"), "tbody": ("thead tbody", "table"),
        "tfoot": ("thead tbody", "table")}
ENDS = {tag: (frozenset(ended.split()), frozenset(within.split())) for tag, (ended, within) in ENDS.items()}
#: Elements that end an open paragraph.
ENDS_P = frozenset("""address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section table ul""".split())
UNSEEN = frozenset("script style template noscript head title svg iframe object canvas textarea select "
                   "button annotation annotation-xml".split())
UNSEEN_TAG = re.compile(rf"<(/?)({'|'.join(sorted(UNSEEN, key=len, reverse=True))})(?=[\s/>])", re.I)
MAIN = frozenset("article main".split())
EXTRA = frozenset("nav header footer aside form dialog menu".split())
#: Words in names of elements: for main text, for extras, and words that add nothing to either.
MAIN_WORDS = frozenset("article content post entry story main".split())
HEADER_WORDS = frozenset("header masthead".split())
EXTRA_WORDS = HEADER_WORDS | frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment
comments consent cookie cookies disclaimer footer login menu modal nav navbar navigation newsletter notice pagination
popup promo recommended related reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar
widget widgets""".split())
PLAIN_WORDS = frozenset("""area bar block body bottom box button buttons card container form group inner item items
left link links list message module outer page panel primary right row secondary section site slot text thread top
unit wrap wrapper""".split())


def name_says(names: str, in_main: bool) -> int:
    """What the class names around a text say: 1 for main text, -1 for an extra, 0 for nothing.

    A name counts if all of its words are known, so ``ad-free`` or ``social-history`` says
    nothing; with an extra among them it names an extra. Of several names, one for main text
    decides. A header inside the main text (``in_main``) belongs to it.
    """
    said = 0
    for name in names.lower().split():
        words = {w for w in re.split(r"[-_]+", name) if w and not w.isdigit()}
        extras = words & EXTRA_WORDS
        if words <= MAIN_WORDS | EXTRA_WORDS | PLAIN_WORDS:
            if not extras and words & MAIN_WORDS:
                return 1
            if extras and not (in_main and extras <= HEADER_WORDS):
                said = -1
    return said


def ended_tags(html: str) -> set[int]:
    """Where the unseen elements start that have an end tag before the next one of their kind.

    The others hide nothing, or an end tag that is missing would cost the rest of the page.
    """
    last: dict[str, int] = {}
    ended = set()
    for tag in UNSEEN_TAG.finditer(html):
        kind = tag[2].lower()
        if not tag[1]:
            last[kind] = tag.start()
        elif kind in last:
            ended.add(last.pop(kind))
    return ended


def without_open_comment(html: str) -> str:
    """The page up to a comment that never ends."""
    start = html.rfind("<!--")
    in_script = html.rfind("<script", 0, max(start, 0)) > html.rfind("</script", 0, max(start, 0))
    return html if start < 0 or in_script or html.find("-->", start + 2) >= 0 else html[:start]


@dataclass
class Block:
    """Text between block elements; ``place`` is 1 in an article, -1 in an extra, else 0.

    ``depth`` counts the extras around it.
    """

    place: int
    depth: int = 0
    in_form: bool = False
    labelled: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    words: int = 0


class Blocks(HTMLParser):
    """Collects the non-empty blocks of a page, white space collapsed."""

    def __init__(self, extra: frozenset[str] = EXTRA) -> None:
        super().__init__(convert_charrefs=True)
        self.extra = extra
        self.found: list[Block] = []
        self.open: list[tuple[str, int, int]] = []  # elements around, with their place and depth
        self.forms = self.in_forms = 0  # open forms, and words in forms
        self.links = 0
        self.hidden: list[str] = []  # open elements whose text is not seen
        self.ended: set[int] = set()
        self.lines: list[int] = []  # where each line of the page starts
        self.block = Block(0)

    def read(self, html: str) -> None:
        """Read a whole page."""
        self.ended = ended_tags(html)
        self.lines = [0, *[m.end() for m in re.finditer("\n", html)]]
        self.feed(html)
        self.close()
        self._next()

    def _hides(self) -> bool:
        line, column = self.getpos()
        return self.lines[line - 1] + column in self.ended

    def _next(self, labelled: bool = False) -> None:
        block = self.block
        words = "".join(block.parts).split()
        if words:
            block.text, block.words = " ".join(words), len(words)
            self.found.append(block)
            if block.in_form:
                self.in_forms += block.words
        place, depth = self.open[-1][1:] if self.open else (0, 0)
        self.block = Block(place, depth, self.forms > 0, labelled)

    def _end_before(self, tag: str) -> None:
        """Close what the start of ``tag`` ends without an end tag."""
        if tag in ENDS_P and self.open and self.open[-1][0] == "p":
            self.open.pop()
        if tag in ENDS:
            ended, within = ENDS[tag]
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ended:
                    self._close(i)
                    break
                if self.open[i][0] in within:
                    break

    def _close(self, i: int) -> None:
        self.forms -= sum(tag == "form" for tag, _, _ in self.open[i:])
        del self.open[i:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            if tag == "br":
                self.block.parts.append(" ")
            return
        if tag in UNSEEN:
            if self._hides():
                self.hidden.append(tag)
            return
        if tag == "body":
            self.hidden.clear()  # whatever the head left open
        self._end_before(tag)
        place, depth = self.open[-1][1:] if self.open else (0, 0)
        name, labelled = "", False
        for key, value in attrs:
            if key in ("class", "id", "role"):
                name += f" {value or ''}"
            elif key == "data-text":
                labelled = True
        if tag in ("html", "body"):
            name = ""  # it describes the page, not a part of it
        said = name_says(name, place > 0) if name else 0
        if tag in MAIN and (place >= 0 or said >= 0):
            place = 1
        elif (tag in self.extra and not (tag == "header" and place > 0)) or said < 0:
            place, depth = -1, depth + 1
        elif place >= 0 and said > 0:
            place = 1
        if tag not in VOID:
            self.open.append((tag, place, depth))
            self.forms += tag == "form"
        self._next(labelled)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        if tag in UNSEEN:
            if tag in self.hidden:
                self.hidden.remove(tag)
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close(i)
                self.links = 0
                break
        self._next()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.block.parts.append(data)
            if self.links:
                self.block.linked += len(data.split())


def _parsed(html: str, extra: frozenset[str] = EXTRA) -> Blocks:
    parser = Blocks(extra)
    parser.read(html)
    return parser


def blocks(html: str) -> list[Block]:
    html = without_open_comment(html)
    parser = _parsed(html)
    if 2 * parser.in_forms > sum(b.words for b in parser.found):
        parser = _parsed(html, EXTRA - {"form"})
    least = min((b.depth for b in parser.found if b.place > 0), default=0)
    for b in parser.found:
        if b.place > 0 and b.depth > least:
            b.place = -1
    return parser.found


def features(found: list[Block]) -> list[tuple[float, ...]]:
    """Place, then words and link density of each block and of its neighbours."""
    own = [(0, 0.0), *[(b.words, min(1.0, b.linked / b.words)) for b in found], (0, 0.0)]
    return [(b.place, *own[i + 1], *own[i], *own[i + 2]) for i, b in enumerate(found)]


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree: (feature, threshold, tree up to it, tree above it), or a verdict."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = (2 * share * (1 - share) - 1e-9, 0, 0.0)
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= threshold
            p, q, w = labels[low].mean(), labels[~low].mean(), low.mean()
            impurity = 2 * (w * p * (1 - p) + (1 - w) * q * (1 - q))
            best = min(best, (impurity, f, float(threshold)))
    if best[0] >= 2 * share * (1 - share) - 1e-9:
        return bool(share >= 0.5)
    low = rows[:, best[1]] <= best[2]
    return best[1], best[2], grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def trained_tree() -> tuple | bool:
    """The tree grown from the labelled pages."""
    pages = [blocks(page) for page in PAGES]
    return grow(np.array([row for page in pages for row in features(page)], float),
                np.array([b.labelled for page in pages for b in page], float))


def is_main(tree: tuple | bool, row: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def extractor(tree: tuple | bool) -> Callable[[str], str]:
    """A function from a page's HTML to its main text, one line per block."""
    def extract(html: str) -> str:
        found = blocks(html)
        return "\n".join(b.text for b, row in zip(found, features(found), strict=True)
                         if is_main(tree, row))
    return extract


def main_text(html: str | Column) -> Column:
    """The article of an HTML page: its blocks in page order, joined by newlines.

    Character references are decoded, white space within a block becomes one space, and
    a page without main text (or a NULL one) gives the empty text.
    """
    extract = extractor(trained_tree())

    @F.arrow_udf(StringType())
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py() or "") for page in pages], pa.string())
    return run(html)
