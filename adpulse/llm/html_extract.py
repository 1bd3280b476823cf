"""Main text of web pages by scoring the document tree.

Paragraphs pass points for length and commas on to their ancestors; link
density discounts them.  The container with the best score gives the text,
together with siblings that score well.  Page furniture is cut before scoring.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(/?)>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"""([a-zA-Z][\w:-]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never parsed as markup.
RAW = frozenset("script style noscript template textarea title xmp iframe".split())
#: Elements that never hold article text.
DROPPED = RAW | frozenset("head nav aside form button select fieldset dialog menu svg canvas object audio video map".split())
BLOCKS = frozenset(
    "address article aside blockquote body br center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What an opening tag closes when it follows without an end tag.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = frozenset("html body table ul ol dl article section div main aside td th blockquote".split())
#: Words in class and id names that mark menus, adverts, notices, comments and the like.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?s?|banners?|nav|navbar|navigation|menus?|breadcrumbs?|sidebars?|side-bar|"
    r"foot(?:er)?|masthead|topbar|comments?|commentlist|disqus|respond|replies|cookies?|consent|gdpr|notices?|alerts?|newsletters?|subscribe|subscription|signup|"
    r"share|sharing|social|related|recommend(?:ed|ations)?|popups?|modals?|overlay|widgets?|pagination|pager|login|search|skip|toolbar|disclaimer|site-header|page-header)(?:$|[\s_-])"
)
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert alertdialog menu menubar form".split())
KEEPS_HEADER = frozenset(["article", "main"])


@dataclass
class Tree:
    """Elements in page order; element 0 is the page."""

    tag: list[str] = field(default_factory=lambda: ["html"])
    parent: list[int] = field(default_factory=lambda: [-1])
    dropped: list[bool] = field(default_factory=lambda: [False])
    #: The innermost block around an element's text, and the innermost list outside articles, 0 for none.
    block: list[int] = field(default_factory=lambda: [0])
    menu: list[int] = field(default_factory=lambda: [0])
    #: (element, block number, text, inside a link)
    texts: list[tuple[int, int, str, bool]] = field(default_factory=list)


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element with this tag and attribute text belongs to the page, not to its article."""
    if tag in DROPPED or (tag in ("header", "footer") and not (in_article and tag == "header")):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    values = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)}
    name = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", values.get("class", "")) + " " + values.get("id", "")
    return (
        bool(FURNITURE.search(name)) or values.get("role") in FURNITURE_ROLES or "hidden" in values
        or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", "")
    )


class OpenElements:
    """The stack of open elements; finding one by its tag takes no walk through the others."""

    def __init__(self, tags: list[str]):
        self.tags = tags
        self.stack = [0]
        self.depths: dict[str, list[int]] = {}
        self.scopes = [0]

    def push(self, element: int) -> None:
        tag, depth = self.tags[element], len(self.stack)
        self.stack.append(element)
        self.depths.setdefault(tag, []).append(depth)
        if tag in SCOPE:
            self.scopes.append(depth)

    def close(self, depth: int) -> None:
        while len(self.stack) > depth:
            tag = self.tags[self.stack.pop()]
            self.depths[tag].pop()
            if tag in SCOPE:
                self.scopes.pop()

    def innermost(self, tags: Iterable[str], across_scopes: bool = False) -> int:
        """Depth of the innermost open element with one of ``tags``, 0 if there is none in the innermost scope."""
        depth = max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=0)
        return depth if across_scopes or depth >= self.scopes[-1] else 0

    def inside(self, *tags: str) -> bool:
        return any(self.depths.get(t) for t in tags)


def parse(page: str) -> Tree:
    """The tree of a page, tolerant of missing end tags and stray ones."""
    tree, block, at = Tree(), 0, 0
    opened = OpenElements(tree.tag)

    def text(end: int) -> None:
        if end > at and not tree.dropped[opened.stack[-1]]:
            tree.texts.append((opened.stack[-1], block, html.unescape(page[at:end]), opened.inside("a")))

    position = 0
    while match := TOKEN.search(page, position):
        text(match.start())
        at = position = match.end()
        tag = (match[2] or match[6] or "").lower()
        if not tag:
            if match[0].startswith("<![CDATA[") and not tree.dropped[opened.stack[-1]]:
                tree.texts.append((opened.stack[-1], block, match[0][9:].removesuffix("]]>"), opened.inside("a")))
            continue
        block += tag in BLOCKS
        if match[1] or match[5]:
            # An inline end tag doesn't close the block around it.
            if depth := opened.innermost([tag], across_scopes=tag in BLOCKS):
                opened.close(depth)
            continue
        closes = {"p"} if tag in BLOCKS and tag != "br" else set()
        if depth := opened.innermost(closes | CLOSES.get(tag, set())):
            opened.close(depth)
        if tag in VOID or match[4]:
            continue
        parent, in_article = opened.stack[-1], opened.inside(*KEEPS_HEADER)
        element = len(tree.tag)
        tree.tag.append(tag)
        tree.parent.append(parent)
        tree.dropped.append(tree.dropped[parent] or is_furniture(tag, match[3] or match[7] or "", in_article))
        tree.block.append(element if tag in BLOCKS else tree.block[parent])
        tree.menu.append(0 if in_article else element if tag in ("ul", "ol") else tree.menu[parent])
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = position = end.end() if end else len(page)
            continue
        opened.push(element)
    text(len(page))
    return tree


def best_containers(tree: Tree) -> set[int]:
    """The elements whose text is the article: the best container and siblings that belong to it."""
    n = len(tree.tag)
    score, length, linked = [0.0] * n, [0] * n, [0] * n
    blocks: dict[tuple[int, int], list[str]] = {}
    for element, block, text, link in tree.texts:
        size = len(text.strip())
        length[element] += size
        linked[element] += size * link
        if not link:
            blocks.setdefault((tree.block[element], block), []).append(text)
    for (element, _), parts in blocks.items():
        text = " ".join(" ".join(parts).split())
        if not text or tree.tag[element] in HEADINGS:
            continue
        points, share = 1 + text.count(",") + min(len(text) / 100, 5), 1.0
        # the block's own container gets all points, each further ancestor half as many
        element = element if tree.tag[element] in ("div", "td", "html", "body", "section", "article", "main") else tree.parent[element]
        while element >= 0 and share > 0.1:
            score[element] += points * share
            element, share = tree.parent[element], share / 2
    for k in range(n - 1, 0, -1):
        length[tree.parent[k]] += length[k]
        linked[tree.parent[k]] += linked[k]
    density = [b / a if a else 0.0 for a, b in zip(length, linked, strict=True)]
    final = [s * (1 - d) for s, d in zip(score, density, strict=True)]
    best = max(range(n), key=lambda k: final[k])
    if not final[best]:
        return {0} if density[0] < 0.5 else set()
    around = best
    while around > 0 and tree.tag[around] != "article":
        around = tree.parent[around]
    if around > 0:
        return {around}  # marked up as one article
    keep = {best}
    for k in range(1, n):
        if tree.parent[k] == tree.parent[best] and k != best and not tree.dropped[k]:
            heading = tree.tag[k] in HEADINGS or tree.tag[k] == "header"
            if final[k] >= 0.2 * final[best] or heading or (tree.tag[k] == "p" and density[k] < 0.25):
                keep.add(k)
    return keep


def link_lists(tree: Tree) -> set[int]:
    """Lists outside articles made of short links only: menus that no tag or class gives away."""
    length: dict[int, list[int]] = {}
    for element, _, text, link in tree.texts:
        element = tree.menu[element]
        if element > 0 and (size := len(text.strip())):
            total = length.setdefault(element, [0, 0, 0])
            total[0] += size
            total[1] += size * link
            total[2] += link
    return {k for k, (size, linked, links) in length.items() if links > 2 and linked > 0.9 * size and size < 30 * links}


def main_text(page: str | None) -> str:
    """The article's text: character references decoded, blocks in page order, single spaces."""
    if not page:
        return ""
    tree = parse(page)
    if not tree.texts:
        return ""
    keep, menus = best_containers(tree), link_lists(tree)
    state: list[bool] = []  # an element's parent comes before it
    for k, parent in enumerate(tree.parent):
        state.append((k in keep or (parent >= 0 and state[parent])) and k not in menus)
    out, last = [], -1
    for element, block, text, _ in tree.texts:
        if state[element]:
            out.append(text if block == last else " " + text)
            last = block
    return " ".join("".join(out).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    A null or empty page, and one without an article, gives an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(x) for x in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], text], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
