"""Main text of web pages by tag-path ratios.

Text of one kind sits at one kind of place: the paragraphs of an article share their path of
tags from the root, and so do the links of a menu.  For every path the text per node and the
punctuation per node are added up; both are high for prose and low for navigation.  The
ratios are smoothed along the page, so a short heading between long paragraphs counts as its
surroundings do, then multiplied by the punctuation, and paths above a share of the best one are content.

``<article>`` and ``<main>`` only add weight: a story in a plain ``<div>`` wins over the cards
of other stories around it, whatever their elements are called.

Page furniture that names itself is left out before: menus, page headers and footers,
sidebars, notices, adverts, forms and reader comments.  A name that only holds such a word,
as ``market-share`` does, lowers the weight of its element instead.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame

from quarry.llm.rows import map_rows

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))""",
    re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
FURNITURE = frozenset("head nav footer aside form button select dialog menu".split())
#: Words in class, id and role names that mark page furniture.
FURNITURE_NAMES = frozenset("""
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments contentinfo
    cookie cookies disqus footer login masthead menu nav navbar navigation newsletter notice notices pagination
    popup promo promoted related replies respond search share sharing sidebar signup social sponsor sponsored
    subscribe widget""".split())
#: Words that say where or in what shape an element stands, not what it is about.
LAYOUT_NAMES = frozenset("""
    area article bar block body bottom box button buttons col column consent container content count desktop email
    feed fixed footer form global google group header icon icons inner item items left link links list main mobile
    module outer page panel post posts primary reader readers right row secondary section site slot sticky stories
    story text thread title top unit user users wrap wrapper""".split())
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")
KERNEL = (0.25, 0.5, 1.0, 0.5, 0.25)
SHARE = 0.1
#: Share of the best path that a different section needs to be part of the main text.
SECTION_SHARE = 0.5
#: How much more text inside ``<article>`` or ``<main>`` counts.
LANDMARK_WEIGHT = 1.5
HEADINGS = ("h1", "h2", "h3")
#: Weight of an element whose name holds a furniture word among words of another kind.
DOUBT_WEIGHT = 0.3
#: Characters per link from which a list of links outside an ``<article>`` is not a menu.
LINK_CHARS = 25


class Paths:
    """The element paths of a page as a tree: path 0 is the root, and a path comes after the
    path above it.  Nothing that is kept per path grows with its depth."""

    def __init__(self) -> None:
        self.above = [0]
        self.tag = [""]
        #: The innermost ``<article>`` or ``<main>`` around each path, itself included; 0 without one.
        self.section = [0]
        #: The outermost element around each path whose name is doubtful; 0 without one.
        self.doubt = [0]
        self.numbers: dict[tuple[int, str, str], int] = {}

    def child(self, above: int, tag: str, names: str, doubtful: bool) -> int:
        number = self.numbers.setdefault((above, tag, names), len(self.tag))
        if number == len(self.tag):
            self.above.append(above)
            self.tag.append(tag)
            self.section.append(number if tag in ("article", "main") else self.section[above])
            self.doubt.append(self.doubt[above] or (number if doubtful else 0))
        return number


@dataclass
class Node:
    """A run of text: its element path, its text, and whether it stands in a link."""
    path: int
    text: str
    link: bool
    block: int


@dataclass
class Element:
    """An open element: its path without inline elements, and what holds for all text in it."""
    tag: str
    path: int
    furniture: bool
    link: bool
    outer: int  # place in the stack of the innermost element that is not inline, itself included


def named_furniture(names: str) -> tuple[bool, bool]:
    """Whether one of the names marks furniture, and whether one only may.

    ``social-share`` does: besides furniture it only speaks of layout.  ``market-share`` may.
    """
    parts = [set(re.findall("[a-z]+", name)) for name in names.split()]
    parts = [words for words in parts if words & FURNITURE_NAMES]
    return any(words <= FURNITURE_NAMES | LAYOUT_NAMES for words in parts), bool(parts)


def hidden(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that hides it."""
    low = attributes.lower()
    if "hidden" not in low and "display" not in low:
        return False
    return any(name == "hidden" or name == "style" and HIDING_STYLE.search(unescape("".join(values)))
               for name, *values in ATTRIBUTE.findall(low))


def text_nodes(html: str, paths: Paths) -> Iterator[Node]:
    """The visible text of a page outside its furniture, in page order; fills ``paths``.

    Elements left open, closed twice or cut off by the end of the page are tolerated.  A page
    hidden as a whole is one that its scripts show, so it is read like any other.
    """
    root = Element("", 0, False, False, 0)
    stack = [root]
    opened: Counter = Counter()  # open elements by tag
    at, block = 0, 0
    for m in (*TOKEN.finditer(html), None):
        text = html[at:m.start() if m else len(html)]
        if text and not stack[-1].furniture:
            yield Node(stack[-1].path, unescape(text), stack[-1].link, block)
        if m is None:
            return
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag not in INLINE:
            block += 1
        if m["close"]:
            closes = opened[tag] > 0
            while closes:
                last = stack.pop().tag
                opened[last] -= 1
                closes = last != tag
        elif tag not in VOID and not m["rest"].endswith("/>"):
            outer = stack[-1].outer
            if tag in CLOSES_ITSELF and stack[outer].tag == tag:
                opened.subtract(e.tag for e in stack[outer:])
                del stack[outer:]
            up = stack[-1]
            names = " ".join(filter(None, (x for found in NAMES.findall(m["rest"]) for x in found))).lower()
            named, doubtful = (False, False) if tag in ("html", "body", "article", "main") else named_furniture(names)
            furniture = (up.furniture or tag in FURNITURE or tag == "header" and not paths.section[up.path] or named
                         or tag not in ("html", "body") and hidden(m["rest"]))
            inline = tag in INLINE and not doubtful
            stack.append(Element(tag, up.path if inline else paths.child(up.path, tag, names, doubtful), furniture,
                                 up.link or tag == "a", up.outer if tag in INLINE else len(stack)))
            opened[tag] += 1


def content_paths(nodes: list[Node], paths: Paths) -> set[int]:
    """Paths whose smoothed and fused ratios reach :data:`SHARE` of the best path's, in
    sections that reach :data:`SECTION_SHARE` of it."""
    count: dict = defaultdict(int)
    chars: dict = defaultdict(int)
    stops: dict = defaultdict(int)
    for node in nodes:
        count[node.path] += 1
        chars[node.path] += 0 if node.link else len(node.text.strip())
        stops[node.path] += 0 if node.link else len(PUNCTUATION.findall(node.text))
    text_ratio = [chars[n.path] / count[n.path] for n in nodes]
    stop_ratio = [(stops[n.path] + 0.1) / count[n.path] for n in nodes]
    reach = len(KERNEL) // 2
    fused: dict = defaultdict(float)
    for i, node in enumerate(nodes):
        near = range(max(0, i - reach), min(len(nodes), i + reach + 1))
        weights = [KERNEL[j - i + reach] for j in near]
        smooth = sum(w * text_ratio[j] for w, j in zip(weights, near)) / sum(weights)
        fused[node.path] += smooth * stop_ratio[i] / count[node.path]
    top: dict = defaultdict(float)
    for path in fused:
        fused[path] *= (LANDMARK_WEIGHT if paths.section[path] else 1.0) * (DOUBT_WEIGHT if paths.doubt[path] else 1.0)
        top[paths.section[path]] = max(top[paths.section[path]], fused[path])
    best = max(top.values(), default=0.0)
    return {path for path, value in fused.items()
            if value >= SHARE * best and top[paths.section[path]] >= SECTION_SHARE * best}


def inside_homes(content: set[int], paths: Paths) -> list[bool]:
    """For every path, whether it lies in the home of its section: an ``<article>`` with content
    as a whole, elsewhere the innermost element that holds all content paths of the section."""
    total: Counter = Counter(paths.section[path] for path in content)
    held = [0] * len(paths.tag)
    for path in content:
        held[path if path == paths.section[path] else paths.above[path]] += 1
    for path in range(len(held) - 1, 0, -1):
        if path != paths.section[path]:
            held[paths.above[path]] += held[path]
    homes = {}
    for path, section in enumerate(paths.section):  # the last to hold all is the innermost
        if total[section] and held[path] == total[section]:
            homes[section] = section if paths.tag[section] == "article" else path
    inside: list[bool] = []
    for path, section in enumerate(paths.section):
        inside.append(homes.get(section) == path or path != section and inside[paths.above[path]])
    return inside


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty for null and for pages without one.

    An ``<article>`` with content paths belongs to the text as a whole; elsewhere the element
    that holds the content paths does, short lines and headings included, and what stands
    between the headline before it and its first line.  There, links alone count as text if they
    are a heading beside content or long for a menu.  An element with a doubtful name belongs to
    the text if it holds content itself.  The time grows with the length of the page, however
    deep its elements are nested.
    """
    paths = Paths()
    everything = list(text_nodes(html or "", paths))
    nodes = [n for n in everything if n.text.strip()]
    if not nodes:
        return ""
    content = content_paths(nodes, paths)
    inside = inside_homes(content, paths)
    trusted = {0} | {paths.doubt[path] for path in content}
    beside = {paths.above[path] for path in content}
    links: dict = defaultdict(list)
    for n in nodes:
        links[n.path].append(len(n.text.strip()) if n.link else None)

    def is_text(path: int) -> bool:
        if not inside[path] or paths.doubt[path] not in trusted:
            return False
        if None in links[path] or paths.tag[paths.section[path]] == "article":
            return True
        if paths.tag[path] in HEADINGS:
            return paths.above[path] in beside
        return sum(links[path]) >= LINK_CHARS * len(links[path])

    prose = {path for path in links if is_text(path)}
    first = next((i for i, n in enumerate(everything) if n.path in prose and n.text.strip()), 0)
    around = {0}  # sections around the first line
    path = everything[first].path
    while path:
        around.add(paths.section[path])
        path = paths.above[path]
    # The headline is the last of the highest headings before the first line.
    headings = [(HEADINGS.index(paths.tag[n.path]), -i) for i, n in enumerate(everything[:first])
                if n.text.strip() and paths.tag[n.path] in HEADINGS and paths.section[n.path] in around]
    start = -min(headings)[1] if headings else first
    kept = []
    last = -1
    for i, node in enumerate(everything):
        lead = (start <= i < first and paths.section[node.path] in around and paths.doubt[node.path] in trusted
                and (not node.link or node.path == everything[start].path))
        if node.path in prose or lead:
            kept.append((" " if node.block != last else "") + node.text)
            last = node.block
    return " ".join("".join(kept).split())


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default ``page_id`` and ``url``) of every page with ``text``.

    Repeated rows each give their own row, and an empty table gives an empty one.
    """
    return map_rows(pages, [html_col], "text string", lambda: lambda html: (main_text(html),),
                    keep=keep or ["page_id", "url"])
