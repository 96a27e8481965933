"""Main text of web pages through consensus paths of their hosts.

Pages of one host share a template. Each page votes for the generalised tag and
class path of the smallest container that holds nearly all its running text,
and every page is then read through its host's winning path. A page without
that path is read through its own container.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.language import host_of
from tarmac.llm.shared import map_rows, sized, text_bytes
from tarmac.sources.tables import read_table

# A comment, a raw-text element with its content, or a tag. A quote opens a value only right after an equals sign.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time"
    " tt u var wbr input link meta".split()
)
VOID = frozenset("area base col embed hr param source track".split())
# Elements that never hold an article's text, and words in class, id or role that mark such parts.
BOILERPLATE_TAGS = frozenset("head nav footer aside button select dialog menu".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie"
    " cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that say what kind of part an element is, not what it is about: share-buttons is boilerplate, share-price is not.
PART_NAMES = frozenset(
    "area aside bar block body box button buttons container content feed form group header icon icons inner item items"
    " label link links list main message module nav outer panel post posts row section site slot title top bottom left"
    " right unit wrap wrapper".split()
)
# Readers' remarks can be longer than the text that they are about.
REMARK_NAMES = frozenset("comment comments disqus respond".split())
# Names that tell a page's state, such as has-sidebar or comments-open, not what an element is.
STATE = re.compile(r"(?:has|no|with|without)[-_].*|.*[-_](?:open|opened|closed|enabled|disabled)")
ENDS_ITEM = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ITEM_SCOPE = frozenset("ul ol dl table".split())
# Elements that are parts of a text and never the container of a whole one.
PARTS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre figure figcaption".split()
)
NEARLY_ALL = 0.9  # of a page's running text


@dataclass(eq=False)
class Element:
    """An open block element: its generalised path, whether it is boilerplate, and the words that hint at it."""

    tag: str
    path: str
    skipped: bool
    number: int
    hints: frozenset[str]


@dataclass
class Block:
    """A run of text between block tags, with the elements around it."""

    text: str
    around: tuple[Element, ...]
    linked: int


def _label(tag: str, attributes: str, inside: bool) -> tuple[str, set[str]]:
    """Tag with its class and id names, digits left out, and the words in those names that hint at boilerplate.

    Names of states hint at nothing. Within an article (``inside``) a name only
    counts if each of its words marks boilerplate or a kind of part.
    """
    names = sorted({re.sub(r"\d+", "", n) for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()})
    words = [set(re.split(r"[-_:]+", n)) for n in names if not STATE.fullmatch(n)]
    hints = {w for own in words if not inside or own <= BOILERPLATE_NAMES | PART_NAMES for w in own & BOILERPLATE_NAMES}
    return ".".join([tag, *filter(None, names)]), hints


def running_text(block: Block) -> int:
    """Characters of the block that count as running text; links take away as much again."""
    return max(0, len(block.text) - 2 * block.linked)


def without_boilerplate(blocks: list[Block]) -> list[Block]:
    """The blocks outside elements whose names hint at boilerplate.

    An element that holds the page's article or most of its running text is
    the page's frame, whatever its name.
    """
    if not any(e.hints for b in blocks for e in b.around):
        return blocks
    held: dict[int, int] = {}
    plain, seen = 0, set()  # running text, and articles with such text, outside all hinted elements
    for block in blocks:
        size = running_text(block)
        for element in block.around:
            held[element.number] = held.get(element.number, 0) + size
        if size and not any(e.hints for e in block.around):
            plain += size
            seen.update(e.number for e in block.around if e.tag == "article")
    half = sum(map(running_text, blocks)) / 2

    def is_frame(around: tuple[Element, ...], at: int) -> bool:
        element, inner = around[at], around[at + 1 :]
        if any(e.tag == "main" or (e.tag == "article" and held[e.number] > plain) for e in inner):
            return True
        large = held[element.number] > half and not element.hints & REMARK_NAMES
        return large and seen <= {e.number for e in around[:at]}

    frames = {e.number for b in blocks for at, e in enumerate(b.around) if e.hints and is_frame(b.around, at)}
    return [b for b in blocks if all(not e.hints or e.number in frames for e in b.around)]


def blocks_of(html: str) -> list[Block]:
    """The page's text blocks in order; unclosed paragraphs and items end where the next one begins."""
    blocks: list[Block] = []
    stack: list[Element] = []
    pieces: list[str] = []
    linked = in_link = done = number = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text and not any(e.skipped for e in stack):
            blocks.append(Block(text, tuple(stack), linked))
        pieces.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            linked += len(text) * in_link

    for match in MARKUP.finditer(html):
        take(html[done : match.start()])
        done = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        # Elements of a page's own making, such as svg-icon, don't end the paragraph around them.
        if tag in INLINE or ("-" in tag and stack and stack[-1].tag in PARTS):
            if tag == "a":
                in_link = int(not match[2])
            elif tag == "br":
                pieces.append(" ")
            continue
        flush()
        if match[2]:
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        if tag in VOID:
            continue
        if stack and stack[-1].tag == "p":
            stack.pop()
        if tag in ENDS_ITEM:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag in ENDS_ITEM[tag] | ITEM_SCOPE), None)
            if open_at is not None and stack[open_at].tag not in ITEM_SCOPE:
                del stack[open_at:]
        inside = any(e.tag in ("article", "main") for e in stack)
        label, hints = _label(tag, match[4], inside)
        skipped = tag in BOILERPLATE_TAGS or (tag == "header" and not inside)
        if tag in ("html", "body", "main", "article"):
            hints = set()
        elif tag == "form":
            hints |= {tag}
        parent = stack[-1].path if stack else ""
        number += 1
        stack.append(Element(tag, f"{parent}>{label}" if parent else label, skipped, number, frozenset(hints)))
    take(html[done:])
    flush()
    return without_boilerplate(blocks)


def _with_title(blocks: list[Block], core: Element) -> int:
    """Number of the smallest element around ``core`` that also holds its title and lead.

    That is an article around it, a container that has paragraphs or headings
    of its own beside it, or the one that holds the page's top heading.
    """
    around = next(b.around for b in blocks if core in b.around)
    outer = {e.number: e for e in around[: around.index(core)]}
    wanted = [core.number, *(n for n, e in outer.items() if e.tag == "article")]
    titles = []
    for block in blocks:
        if any(e.tag == "h1" for e in block.around):
            titles.append(max((e.number for e in block.around if e.number in outer or e is core), default=core.number))
        home = next((e for e in reversed(block.around) if e.tag not in PARTS), None)
        if home and home.number in outer and home.tag not in ("html", "body") and running_text(block):
            wanted.append(home.number)
    return min(*wanted, max(titles, default=core.number))


def main_container(blocks: list[Block]) -> Element | None:
    """The smallest container with nearly all running text of the page, and with its title and lead."""
    held: dict[int, int] = {}
    elements: dict[int, Element] = {}
    for block in blocks:
        for element in block.around:
            if element.tag not in PARTS:
                elements[element.number] = element
                held[element.number] = held.get(element.number, 0) + running_text(block)
    least = NEARLY_ALL * sum(map(running_text, blocks))
    # Elements with that much text lie within each other, and inner ones have higher numbers.
    core = max((n for n, size in held.items() if size >= least > 0), default=None)
    if core is None:
        return None
    number = _with_title(blocks, elements[core])
    return elements[number] if number in elements else elements[core]


def main_text(html: str, path: str | None) -> str:
    """Text of the blocks under ``path`` with their title and lead, or under the page's own main container without that path."""
    blocks = blocks_of(html)
    top = next((e for b in blocks for e in b.around if e.path == path), None)
    if top:
        number = _with_title(blocks, top)
        chosen = [b for b in blocks if any(e.path == path or e.number == number for e in b.around)]
    else:
        own = main_container(blocks)
        chosen = [b for b in blocks if own is None or own in b.around]
    return "\n\n".join(b.text for b in chosen)


def winning_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path with the most votes among each host's pages."""

    def votes(source: Iterator[tuple]) -> Iterator[tuple]:
        for host, html in source:
            container = main_container(blocks_of(html.decode("utf-8", "replace")))
            if container:
                yield host, container.path

    cast = map_rows(pages.select("host", text_bytes("html")), "host string, path string", votes, 10_000)
    sums = cast.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    return sums.groupBy("host").agg(F.max(F.struct("votes", "path")).alias("top")).select("host", F.col("top.path").alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every page row.

    Blocks are joined by an empty line; a null or empty page, or one without
    running text, gives an empty text. Pages without a url vote together.
    """
    hosted = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html")
    paths = sized(winning_paths(hosted))

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html, path in source:
            yield page_id, url, main_text(html.decode("utf-8", "replace"), path)

    routed = hosted.join(paths, "host", "left").select("page_id", "url", text_bytes("html"), "path")
    return map_rows(routed, "page_id long, url string, text string", rows, 500)


def run_extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    found = extract_main_text(read_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
