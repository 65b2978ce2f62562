"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags. The first pass decides the clear ones: blocks
inside menus, headers, footers, forms and containers named as such, and blocks that are mostly
links, are boilerplate; long blocks of running text, told by their share of stop words, are main
text. On a page without any stop words known here, length and links alone tell. A container named
as boilerplate that encloses the page's article or main element is none, and the headings in an
article's own header are text. The second pass gives each short or unclear block, and each link
on a line of its own in a marked article, the label of the nearest decided block of its section
(the article, if the page marks one).
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sluice.llm.frames import read_table

MAX_LINK_SHARE = 0.5
LONG_CHARS = 100
MIN_STOP_SHARE = 0.08

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been by for from had has have he her his in is it its of on or she that the their they this to was were which with you
    au aux avec ce ces dans de des du elle en est et il la le les leur mais ne nous ou par pas pour qui que sa se son sur un une vous
    als am auch auf aus bei das dem den der des die ein eine einem einen einer es für ich im ist mit nach nicht sich sie sind und von war wie zu zum
    al como con del el ella en entre es esta este la las lo los más mi no para pero por que se sin sobre su sus una y
""".split())

#: Elements without readable text: those whose content is no markup, and others.
_RAW = "script style iframe textarea title".split()
_HIDDEN = frozenset("noscript template svg select button object canvas math".split())
#: Boilerplate elements, block-level elements and elements that mark the main text.
_BOILERPLATE = frozenset("nav header footer aside form menu dialog".split())
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_MAIN = frozenset("article main".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Whole names in a class, id or role that tell a boilerplate container. Layout classes such as "has-sidebar" or "comments-open" are none.
_WORDS = """ads?|advert\\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disclaimer|disqus|footer|gdpr|masthead|menu|
    modal|navbar|navigation|newsletter|notice|popup|promo\\w*|related|replies|reply|respond|share|sharing|sidebar|social|sponsor\\w*|subscribe|widget"""
_NAMED = re.compile(rf"""(?:^|\s)(?:{_WORDS})(?:[_-]+(?:{_WORDS}|area|bar|box|buttons?|form|icons?|links?|list|posts?|section|signup|slot))*(?:$|\s)""", re.I | re.X)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: A tag's attributes. A tag without an end stops at the next tag, and nothing is tried twice, so the time grows with the page's length.
_REST = r"""(?:"[^"]*"|'[^']*'|[^'"<>]|<(?![a-zA-Z/!]))*+"""
_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?!title\s*/>)({'|'.join(_RAW)})\b{_REST}>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)({_REST})(?:>|(?=<))|<[!?][^<>]*+>""",
                    re.I | re.S)


def hidden_ends(tags: list[re.Match]) -> dict[int, int]:
    """Where each hidden element that has an end tag ends, by its start."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {name: [] for name in _HIDDEN}
    for m in tags:
        name = (m[3] or "").lower()
        if name in _HIDDEN:
            if m[2]:
                if opened[name]:
                    ends[opened[name].pop()] = m.end()
            elif not is_empty(name, m[4]):
                if name in ("button", "select"):  # these can't hold one another
                    opened[name].clear()
                opened[name].append(m.start())
    return ends


def is_empty(name: str, attributes: str) -> bool:
    """Whether a tag closes itself, which only drawings and formulas can."""
    return name in ("svg", "math") and attributes.endswith("/")


class Section:
    """An article or main element, the boilerplate containers open around it and the section it is in.

    ``named``: its own class or id is one of a boilerplate container, as with a reader's comment.
    """

    __slots__ = ("around", "depth", "name", "named", "outer")

    def __init__(self, name: str, named: bool, around: tuple[int, ...], outer: Section | None):
        self.name, self.named, self.around, self.outer = name, named, around, outer
        self.depth = outer.depth + 1 if outer else 0


class Block:
    """A text, the length of its links, and where it stands: its section, innermost container and boilerplate containers."""

    __slots__ = ("bars", "holder", "links", "main", "section", "text")

    def __init__(self, text: str, links: int, section: Section | None, holder: int, bars: tuple[int, ...], main: bool | None):
        self.text, self.links, self.section, self.holder, self.bars, self.main = text, links, section, holder, bars, main


def blocks(page: str) -> list[Block]:
    """The page's blocks in order; those in menus, footers and the like are decided (``main`` False)."""
    out: list[Block] = []
    parts: list[str] = []
    opened: list[tuple[str, tuple]] = []  # open containers and what held before them
    section: Section | None = None
    bars: tuple[int, ...] = ()
    links = holder = containers = 0
    in_link = barred = False

    def close() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            out.append(Block(text, links, section, holder, bars, False if barred else None))
        parts.clear()
        links = 0

    def add(raw: str) -> None:
        nonlocal links
        text = html.unescape(raw) if "&" in raw else raw
        parts.append(text)
        if in_link:
            links += len(text.strip())

    at = 0
    unclosed = False  # in a hidden element without an end tag, which lasts up to the next block
    tags = list(_TOKEN.finditer(page))
    ends = hidden_ends(tags)
    for m in tags:
        if m.start() < at:
            continue
        if m.start() > at and not unclosed:
            add(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name in _BLOCKS:
            unclosed = False
        if name in _HIDDEN:
            if m.start() in ends:
                at = ends[m.start()]
            elif not m[2] and not is_empty(name, m[4]):
                unclosed = True
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not m[2]
        elif name in _BLOCKS:
            close()
            in_link = False
            if name in _VOID:
                continue
            if m[2]:
                if any(tag == name for tag, _ in opened):
                    tag = None
                    while tag != name:  # elements left open inside end here too
                        tag, (barred, bars, holder) = opened.pop()
                if name in _MAIN:  # back to the section around it
                    ended = section
                    while ended and ended.name != name:
                        ended = ended.outer
                    section = ended.outer if ended else section
                continue
            named = name not in ("html", "body") and any(_NAMED.search(a or b or c) for a, b, c in _ATTRIBUTE.findall(m[4]))
            if name in _MAIN:
                section, named = Section(name, named, bars, section), False
            if name != "p" or named:  # paragraphs are often left open and never hold other blocks
                opened.append((name, (barred, bars, holder)))
                containers += 1
                holder = containers
                if name == "header" and section and section.name == "article" and not barred:
                    barred = "headline"  # only the headings in it are text
                elif name in _HEADINGS and barred == "headline":
                    barred = False
                elif name in _BOILERPLATE and name != "form":
                    barred = True
                elif named or name == "form":
                    bars += (holder,)
    if at < len(page) and not unclosed:
        rest = page[at:]
        add(rest[:rest.rindex("<")] if re.search(r"<[a-zA-Z/!]", rest[rest.rfind(">") + 1:]) else rest)
    close()
    return out


def is_linked(block: Block) -> bool:
    return block.links > MAX_LINK_SHARE * len(block.text)


def judge_alone(block: Block) -> bool | None:
    """Whether a block is main text as far as its own words tell."""
    if is_linked(block):
        return False
    if len(block.text) >= LONG_CHARS:
        words = block.text.lower().split()
        if sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words):
            return True
    return None


def section_lengths(found: list[Block]) -> Counter[Section]:
    """Length of each section's running text, with that of the sections in it but not of its boilerplate containers."""
    out: Counter[Section] = Counter()
    for b in found:
        section = b.section
        while section and section not in out:
            out[section] = 0
            section = section.outer
        if b.section and b.main and b.bars == b.section.around:
            out[b.section] += len(b.text)
    for section in sorted(out, key=lambda x: -x.depth):
        if section.outer and section.outer.around == section.around:
            out[section.outer] += out[section]
    return out


def lifted(found: list[Block], sections: Counter[Section]) -> set[int]:
    """The forms and named containers that are no boilerplate, as they enclose the page's main element or article.

    Comments and teasers can be articles too. An article in such a container is the page's if no
    other article has running text and no container outside has more of it.
    """
    if not any(b.section and b.section.around for b in found):
        return set()
    free = Counter()
    for b in found:
        if b.main and not b.bars:
            free[b.holder] += len(b.text)
    out = {c for b in found if b.section and b.section.name == "main" for c in b.section.around}
    if not any(n and x.name == "article" and out.issuperset(x.around) for x, n in sections.items()):
        best = max(sections, key=sections.get)
        if sections[best] > max(free.values(), default=0):
            out.update(best.around)
    return out


def is_marked(found: list[Block], sections: Counter[Section], allowed: set[int]) -> bool:
    """Whether the page's sections hold its main text, and not just comments or teasers beside it.

    One of them must have main text, and no less running text than any container outside.
    """
    marks = {x for x in sections if (x.name == "main" or not x.named) and allowed.issuperset(x.around)}
    if not any(b.section in marks and b.main is not False for b in found):
        return False
    outside = Counter()
    for b in found:
        if b.main and not b.section:
            outside[b.holder] += len(b.text)
    return max(sections[x] for x in marks) >= max(outside.values(), default=0)


def label(found: list[Block]) -> list[bool]:
    """Whether each block is main text."""
    linked = [b for b in found if b.main is None and is_linked(b)]
    for b in found:
        if b.main is None:
            b.main = judge_alone(b)
    if not any(b.main for b in found):  # a language without stop words here: length and links tell
        for b in found:
            if b.main is None and len(b.text) >= LONG_CHARS:
                b.main = True
    sections = section_lengths(found)
    allowed = lifted(found, sections)
    for b in found:
        if not allowed.issuperset(b.bars):
            b.main = False
    marked = is_marked(found, sections, allowed)
    for b in found:
        if marked and not b.section:
            b.main = False
    for b in linked:
        if marked and b.section and allowed.issuperset(b.bars):
            b.main = None  # a link on a line of its own in the article, which goes with the text around it
    # Boilerplate inside a marked article says nothing about the text around it.
    decided = [(k, b) for k, b in enumerate(found) if b.main is not None and (b.main or not marked)]
    labels, near = [], 0
    for k, b in enumerate(found):
        if b.main is not None:
            labels.append(b.main)
            continue
        while near < len(decided) and decided[near][0] < k:
            near += 1
        sides = [(abs(decided[j][0] - k), not decided[j][1].main, decided[j][1].main) for j in (near - 1, near)
                 if 0 <= j < len(decided) and decided[j][1].section == b.section]
        labels.append(min(sides)[2] if sides else True)
    return labels


def main_text(page: str | None) -> str:
    """The main blocks, one per line; empty for null, empty and text-free pages."""
    found = blocks(page or "")
    return "\n".join(b.text for b, main in zip(found, label(found)) if main)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``, whatever its values."""
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    return rows.mapInArrow(_extract, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_text(read_table(spark, folder, "pages"))
