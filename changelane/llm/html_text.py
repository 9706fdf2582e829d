"""Extract the main text of web pages by scoring the tree of their elements.

Each paragraph earns points for length and commas, discounted by the share of
its characters inside links.  Its parent gets them whole and its grandparent
half.  The element with most points lies in the article.  An article or main
element around it is taken whole and alone, as other articles beside it tease
other stories; without one, everything beside the element and beside those
around it belongs to the text unless it is mostly links.  Elements that never
hold article text are left out first: by tag, or by a name in their role, id or
classes.  Neither a name nor being a form says anything about elements that
frame a page or article, nor about one with most of the page's text, unless an
article stands elsewhere on the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SKIPPED = frozenset("script style noscript template head title nav footer aside button select textarea menu iframe svg object dialog".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement banner sponsored promo cookie cookies consent notice popup modal newsletter subscribe nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar footer comments comment disqus respond share social related header masthead".split()
)
#: Of these, the ones that speak against an element as a part of a longer name too, such as comment-list or siteFooter.
SKIPPED_PARTS = frozenset("advert advertisement banner sponsored cookie cookies consent newsletter navbar breadcrumb breadcrumbs sidebar footer comments comment disqus".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th figcaption".split())
#: Start tags that end an open paragraph of the same kind.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
SPACE = re.compile(r"\s+")
#: Elements that hold a whole article, the surest first.
FRAMES = ("article", "main")
#: Share of its characters inside links from which something beside the article is a list of links.
LINKED = 0.5


#: Elements that are never left out because of a name.
FRAMING = frozenset(("html", "body", *FRAMES))


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    skipped: bool
    #: The nearest element from here outwards with a name that speaks against it.
    doubted: Element | None = None
    framed: bool = False
    points: float = 0.0

    def path(self) -> list[Element]:
        """The element and all around it, from the inside."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


@dataclass(eq=False)
class Block:
    owner: Element
    #: Pieces of text, each with the element that holds it and whether it is inside a link.
    parts: list[tuple[str, Element, bool]] = field(default_factory=list)
    linked: int = 0

    def text(self, dropped: set[Element]) -> str:
        """The text outside dropped elements, white space as one blank; counts its characters inside links."""
        parts = [p for p in self.parts if p[1].doubted not in dropped] if dropped else self.parts
        self.linked = sum(len(data) for data, _, linked in parts if linked)
        return SPACE.sub(" ", "".join([data for data, _, _ in parts])).strip()


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None, False)]
        self.links = 0
        self.doubted: list[Element] = []
        self.blocks = [Block(self.open[0])]

    def _new_block(self) -> None:
        owner = next(e for e in reversed(self.open) if e.tag not in INLINE)
        self.blocks.append(Block(owner))

    def _close(self, place: int) -> None:
        self.links -= sum(e.tag == "a" for e in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE:
            closed = CLOSES.get(tag, {"p"} if tag not in VOID else set())
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place].tag in closed:
                    self._close(place)
                    break
                if self.open[place].tag not in INLINE and self.open[place].tag not in PARAGRAPHS:
                    break
        if tag not in VOID:
            around = self.open[-1]
            names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.split()]
            page_header = tag == "header" and not around.framed
            element = Element(tag, around, tag in SKIPPED or page_header or around.skipped, around.doubted, around.framed or tag in FRAMES)
            if tag == "form" or (names and tag not in FRAMING and any(map(_speaks_against, names))):
                element.doubted = element
                self.doubted.append(element)
            self.open.append(element)
            self.links += tag == "a"
        if tag not in INLINE:
            self._new_block()

    def handle_endtag(self, tag: str) -> None:
        place = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), 0)
        if place:
            self._close(place)
        if tag not in INLINE:
            self._new_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.blocks[-1].parts.append((data, self.open[-1], self.links > 0))


def _speaks_against(name: str) -> bool:
    """Whether a role, id or class is that of something beside an article."""
    if name.lower() in SKIPPED_NAMES:
        return True
    parts = [p.lower() for p in NAME_PART.findall(name)]
    return parts[:1] not in (["has"], ["no"], ["with"], ["without"]) and not SKIPPED_PARTS.isdisjoint(parts)


def _misplaced(page: _Page) -> set[Element]:
    """The elements to leave out because of their names."""
    sizes = dict.fromkeys(page.doubted, 0)
    total, article = 0, False
    for data, element, linked in (p for b in page.blocks for p in b.parts):
        size = 0 if linked else len(data.strip())
        total += size
        if element.doubted:
            sizes[element.doubted] += size
        else:
            article |= size > 0 and element.framed
    outer = {e: e.parent and e.parent.doubted for e in page.doubted}
    for e in reversed(page.doubted):
        if outer[e]:
            sizes[outer[e]] += sizes[e]
    dropped: set[Element] = set()
    for e in page.doubted:
        if article or 2 * sizes[e] <= total or outer[e] in dropped:
            dropped.add(e)
    return dropped


def main_text(html: str) -> str:
    """The article's blocks in page order, one per line, white space inside a block as one blank."""
    page = _Page()
    page.feed(html)
    page.close()
    dropped = _misplaced(page)
    blocks = [(b, text) for b in page.blocks if (text := b.text(dropped))]
    scored: dict[Element, None] = {}
    for block, text in blocks:
        points = (1 + text.count(",") + len(text) / 100) * (1 - min(1.0, block.linked / len(text)))
        node = block.owner.parent if block.owner.tag in PARAGRAPHS else block.owner
        for share in (1, 0.5):
            if node:
                node.points += share * points
                scored[node] = None
                node = node.parent
    if not scored:
        return ""
    return "\n".join(text for _, text in _article(blocks, max(scored, key=lambda e: e.points)))


def _article(blocks: list[tuple[Block, str]], best: Element) -> list[tuple[Block, str]]:
    """The blocks that belong to the same article as the best element."""
    around = best.path()
    whole = next((e for tag in FRAMES for e in reversed(around) if e.tag == tag), best)
    around = dict.fromkeys(around[around.index(whole) :])
    branches: dict[Element, Element] = {}

    def branch(node: Element) -> Element:
        """The outermost element around a node that isn't around the article as well."""
        passed = []
        while node not in around and node not in branches and node.parent:
            passed.append(node)
            node = node.parent
        top = branches.get(node) or (passed[-1] if passed and node is not whole else node)
        branches.update(dict.fromkeys(passed, top))
        return top

    places: list[Element | Block] = []
    sizes: dict[Element | Block, list[int]] = {}
    for block, text in blocks:
        top = branch(block.owner)
        places.append(block if top in around and top is not whole else top)
        size = sizes.setdefault(places[-1], [0, 0])
        size[0] += len(text)
        size[1] += block.linked
    kept = {p for p, (length, linked) in sizes.items() if p is whole or linked < LINKED * length}
    if whole.tag in FRAMES:
        kept &= {whole}
    return [b for b, place in zip(blocks, places, strict=True) if place in kept]


def extracted(html: Column) -> Column:
    """The main text of each page; empty for null, empty and text-free pages."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return extract(html)
