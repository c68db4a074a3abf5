"""Main text of web pages by composite text density.

A page becomes a tree of elements without menus, adverts and other boilerplate.
Every element gets its characters per tag, lowered where much of its text lies
in links. The subtree whose children have the largest summed density holds the
article; the smallest density on the way from there to the page body decides
which other dense subtrees belong to it.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabula.llm.common import map_texts

# Elements that never hold article text.
_SKIPPED = frozenset("""head title script style noscript template svg math canvas iframe object audio video map
    nav header footer aside button select textarea input label fieldset dialog menu""".split())
# Elements without content or end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new block of text.
_BLOCKS = frozenset("""html body article section main div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot
    tr td th caption blockquote pre figure figcaption address details summary hgroup center hr""".split())
# Words in a class, id or role that hint at boilerplate; wrappers of the article may have them too.
_NOISE = frozenset("""ad ads adv advert advertisement advertising banner sponsor sponsored promo promotion nav navbar
    navigation menu breadcrumb breadcrumbs sidebar header footer masthead cookie cookies consent gdpr notice notices
    alert popup modal overlay newsletter subscribe subscription signup login search share sharing social related
    recommended widget comment comments commentlist respond replies reply disqus complementary contentinfo dialog
    pagination pager copyright""".split())
# An end tag that may be left out: the elements a start tag closes, and where the search for them stops.
_P_CLOSERS = _BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body", "html"}
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
             "th": ("td", "th"), "option": ("option",)}
_SCOPES = frozenset("html body table ul ol dl article section div main td th blockquote".split())
_HEADINGS = frozenset(("h1", "h2", "h3"))
_CONTAINERS = frozenset(("html", "body", "div", "section", "center", "td"))
_KEPT = frozenset(("html", "body", "article", "main"))
# The start of a tag or comment.
_OPENING = re.compile(r"<[a-zA-Z/!?]")


class _Node:
    __slots__ = ("tag", "parent", "children", "chars", "link_chars", "tags", "link_tags", "density", "skip", "noise")

    def __init__(self, tag: str, parent: _Node | None, skip: bool = False, noise: bool = False):
        self.tag, self.parent, self.skip, self.noise = tag, parent, skip, noise
        self.children: list[_Node | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = 0.0


class _Tree(HTMLParser):
    """Builds the tree; elements to leave out are kept as empty nodes marked ``skip``."""

    CDATA_CONTENT_ELEMENTS = ("script", "style")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.node = _Node("html", None)
        self._path = [self.root]
        self.headers = []  # those within an article
        self._open = defaultdict(list)  # where on the path the elements of each tag are

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.node.children.append(" ")
            return
        if tag in ("html", "body") and self.node.tag == tag:
            return
        closed = _SIBLINGS.get(tag, ()) + (("p",) if tag in _P_CLOSERS else ())
        if closed:
            self._close(closed, _SCOPES - {tag} if tag in _SIBLINGS else _SCOPES)
        headline = tag == "header" and self._open["article"]
        skip = tag in _SKIPPED and not headline or tag not in _KEPT and any(
            name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        # A form may be wrapped around the whole page.
        noise = tag == "form" or not headline and tag not in _KEPT and any(
            name in ("class", "id", "role") and value and not _NOISE.isdisjoint(value.lower().replace("-", " ").replace("_", " ").split())
            for name, value in attrs)
        child = _Node(tag, self.node, skip, noise)
        self.node.children.append(child)
        if headline:
            self.headers.append(child)
        if tag not in _VOID:
            self._open[tag].append(len(self._path))
            self._path.append(child)
            self.node = child

    def _close(self, tags, stops):
        """Close the innermost element of these tags, unless one of the ``stops`` is open within it."""
        at = max((self._open[t][-1] for t in tags if self._open[t]), default=0)
        if at and not any(self._open[t] and self._open[t][-1] > at for t in stops):
            while len(self._path) > at:
                self._open[self._path.pop().tag].pop()
            self.node = self._path[-1]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in _VOID:
            self._close((tag,), _SCOPES - {tag} if tag not in _BLOCKS and tag not in _SKIPPED else frozenset())

    def handle_data(self, data):
        self.node.children.append(data)


def _in_order(root: _Node) -> list[_Node]:
    """Kept elements, parents before children, without recursion (pages may nest deeply)."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        found.append(node)
        stack.extend(c for c in reversed(node.children) if isinstance(c, _Node) and not c.skip)
    return found


def _measure(nodes: list[_Node]) -> None:
    """Count characters and tags of every element, in all and within links."""
    for node in reversed(nodes):
        node.chars = node.link_chars = node.link_tags = 0
        node.tags = 1
        for child in node.children:
            if isinstance(child, str):
                node.chars += len("".join(child.split()))
            elif not child.skip:
                node.chars += child.chars
                node.link_chars += child.link_chars
                node.tags += child.tags
                node.link_tags += child.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1


def _drop_noise(root: _Node) -> None:
    """Skip forms and elements named like boilerplate, unless they seem to wrap the article.

    They do if they hold an ``article`` or ``main`` element, or, where none
    stands beside them, most of the page's unlinked text; a form needs a heading
    or paragraph for that.
    """
    nodes = _in_order(root)
    _measure(nodes)
    holders, around, prose = set(), {}, set()
    for node in nodes:
        article = node.tag in ("article", "main") and node.chars > 0
        around[id(node)] = around.get(id(node.parent), 0) + article
        if article:
            while node is not None and id(node) not in holders:
                holders.add(id(node))
                node = node.parent
        elif node.chars and (node.tag in _HEADINGS or node.tag == "p"):
            while node is not None and id(node) not in prose:
                prose.add(id(node))
                node = node.parent
    plain, articles = root.chars - root.link_chars, sum(n.tag in ("article", "main") and n.chars > 0 for n in nodes)
    dropped = [n for n in nodes if n.noise and id(n) not in holders
               and (articles > around[id(n)] or 2 * (n.chars - n.link_chars) <= plain or n.tag == "form" and id(n) not in prose)]
    for node in dropped:
        node.skip = True
    if root.chars and not any(isinstance(c, str) and c.strip() for n in _in_order(root) for c in n.children):
        for node in dropped:  # nothing else has text, so the names mislead
            node.skip = node.tag == "form"


def _main_part(root: _Node) -> _Node:
    """The element that holds the article."""
    _drop_noise(root)
    nodes = _in_order(root)
    _measure(nodes)
    body = max(root.chars, 1)
    for node in nodes:
        if node.chars:
            links, plain = max(node.link_chars, 1), max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + root.link_chars / body * node.chars + math.e)
            scale = node.chars / links * node.tags / max(node.link_tags, 1)
            node.density = node.chars / node.tags * max(math.log(max(scale, 1.0)), 0.0) / base
    total = {id(n): sum(c.density for c in n.children if isinstance(c, _Node) and not c.skip) for n in nodes}
    best = max(nodes, key=lambda n: total[id(n)])  # the first in page order on a tie
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min((n.density for n in path), default=0.0)
    inner = {id(n): i for i, n in enumerate(path)}

    def belongs(child: _Node | str, before: bool) -> bool:
        """Is this part beside the path as dense as it, or a headline above it?"""
        return (isinstance(child, _Node) and not child.skip and id(child) not in inner and child.chars > 0
                and (child.density >= threshold or before and child.tag in _HEADINGS))

    hint = next((i for i, n in enumerate(path) if n.tag in ("article", "main")), None)
    if hint is not None:
        # The article is marked: add only what belongs to it from the elements around it.
        top = hint
        for i in range(hint + 1, len(path)):
            before = True
            for child in path[i].children:
                if id(child) == id(path[i - 1]):
                    before = False
                elif belongs(child, before):
                    top = i
                elif isinstance(child, _Node):
                    child.skip = True
            path[i].children = [c for c in path[i].children if isinstance(c, _Node)]
        return path[top]
    # No element says that it is the article: take the first container outside of which
    # nothing is as dense as that path, so that headings and further sections stay.
    outer = max((i for i, n in enumerate(path) if any(belongs(c, True) for c in n.children)), default=0)
    return next((n for n in path[outer:] if n.tag in _CONTAINERS), root)


def main_text(html: str) -> str:
    """The article of one page: blocks in page order, joined by an empty line."""
    tree = _Tree()
    unfinished = _OPENING.search(html, html.rfind(">") + 1)  # browsers drop it, and so does this
    tree.feed(html[:unfinished.start()] if unfinished else html)
    tree.close()
    for header in tree.headers:  # only its headings belong to the article
        header.children = [n for n in _in_order(header) if n.tag in _HEADINGS]
    part = _main_part(tree.root)
    blocks, run, stack = [], [], [part]

    def end_block():
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            blocks.append(text)

    while stack:
        item = stack.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            run.append(item)
        elif not item.skip:
            if item.tag in _BLOCKS:
                end_block()
                stack.append(None)
            stack.extend(reversed(item.children))
    end_block()
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame, *, key: str = "page_id", html: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """Main text of every page as ``text`` and its length in characters as ``n_chars``, after the ``keep`` columns.

    Null, empty and text-free pages give an empty text; broken markup is read
    as browsers do in the common cases (missing end tags); repeated rows each
    get their own result; an empty table gives an empty one.
    """
    def work(pages_html):
        texts = [main_text(h.decode("utf-8", "replace")) for h in pages_html]
        return {"text": pa.array(texts, pa.string()), "n_chars": np.fromiter(map(len, texts), np.int64, len(texts))}

    return map_texts(pages, work, "text string, n_chars long", key=key, text=html, keep=keep)
