"""Main text of web pages, by scoring the containers of its paragraphs.

Each page becomes a tree of its block elements. Menus, forms, adverts and the
like are left out by element, role and name; a name alone doesn't drop what
holds most of the page. Every paragraph passes points for
length and commas to its ancestors; a container's points are discounted by its
share of link text. The article around the best container is kept; without
one, the container and its siblings that aren't mostly links. Menus and reader
comments inside what is kept go too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from ridegrid.llm.batches import map_slices

# Elements whose content is never part of the text.
DROPPED = {"script", "style", "noscript", "template", "title", "nav", "footer", "aside", "form", "button",
           "select", "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu"}
DROPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}
# Words in a class or id that mark boilerplate.
DROPPED_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie",
                 "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter", "subscribe", "signup",
                 "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager",
                 "footer", "comment", "comments", "disqus", "respond", "share", "sharing", "social", "related",
                 "recommended", "widget", "toolbar", "skip"}
# Ids inside an article are often made from titles. These words, beside those of LAYOUT_WORDS only, aren't.
COMMENT_NAMES = {"comment", "comments", "disqus", "respond"}
DROPPED_IDS = COMMENT_NAMES | {"ad", "ads", "advert", "sidebar", "nav", "navbar", "breadcrumb", "breadcrumbs", "pagination",
                               "pager", "newsletter", "toolbar"}
LAYOUT_WORDS = {"", "area", "bottom", "box", "container", "content", "form", "left", "list", "main", "right", "section",
                "thread", "top", "user", "wrap", "wrapper"}
BLOCKS = {"html", "body", "main", "article", "section", "div", "header", "hgroup", "p", "h1", "h2", "h3", "h4", "h5", "h6",
          "ul", "ol", "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th",
          "blockquote", "pre", "figure", "figcaption", "address", "center", "details", "summary", "fieldset", "hr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# What an open paragraph can't reach beyond.
AROUND_P = (BLOCKS | DROPPED) - {"p"}
# Elements that the start of another one closes, and where the search for them ends.
CLOSED_BY = {"p": ({"p"}, AROUND_P), "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARTS = {"li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot"}
CONTAINER_POINTS = {"article": 25.0, "main": 20.0}
SPLIT_NAMES = re.compile(r"[^a-z]+")
MENU_LINK_CHARS = 40  # links of a menu are shorter than this on average


@dataclass(eq=False)
class Node:
    tag: str
    parent: Node | None = None
    children: list = field(default_factory=list)  # nodes, and (text, number of its link or 0)
    score: float = 0.0
    chars: int = 0
    link_chars: int = 0
    dropped: bool = False
    named: bool = False  # to be dropped for its name, unless it holds most of the page
    skipped: bool = False  # it or an element around it is one of these
    in_link: int = 0  # link that was open before it
    in_article: bool = False  # it or an element around it is an article


def _is_boilerplate(tag: str, attrs: list[tuple[str, str | None]], inside_article: bool) -> bool:
    """Whether the element is left out whatever its name."""
    if tag in DROPPED or (tag == "header" and not inside_article):
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    for name, value in attrs:
        value = (value or "").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in DROPPED_ROLES):
            return True
        if name == "style" and "display:none" in value.replace(" ", ""):
            return True
    return False


def _has_dropped_name(tag: str, attrs: list[tuple[str, str | None]], inside_article: bool) -> bool:
    """Whether class or id marks boilerplate; articles are dropped for comment names only."""
    if tag in HEADINGS or tag in ("html", "body", "main"):
        return False
    for name, value in attrs:
        value = (value or "").lower()
        if name not in ("class", "id"):
            continue
        if tag == "article":
            if any(_consists_of(v, COMMENT_NAMES) for v in value.split()):
                return True
        elif name == "id" and inside_article:
            if _consists_of(value, DROPPED_IDS):
                return True
        elif not DROPPED_NAMES.isdisjoint(SPLIT_NAMES.split(value)):
            return True
    return False


def _consists_of(name: str, words: set[str]) -> bool:
    """Whether the name has one of the words, and beside them only words about layout."""
    rest = set(SPLIT_NAMES.split(name)) - LAYOUT_WORDS
    return bool(rest) and rest <= words


class PageTree(HTMLParser):
    """The page's block elements and text, boilerplate marked as such."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("root")
        self.in_link = self.links = 0
        self.open: Counter = Counter()  # elements around the current place, by tag

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.at.children.append((" ", self.in_link))
            return
        is_block = tag in BLOCKS or tag in DROPPED
        if is_block:
            self._close(*CLOSED_BY["p"])
        if tag in CLOSED_BY and tag != "p":
            self._close(*CLOSED_BY[tag])
        inside_article = self.at.in_article
        dropped = tag not in VOID and _is_boilerplate(tag, attrs, inside_article)
        named = tag not in VOID and not dropped and _has_dropped_name(tag, attrs, inside_article)
        if tag in VOID and not is_block:
            return
        # In boilerplate, inline elements count too, to find the end of an inline one.
        if is_block or dropped or named or self.at.skipped:
            node = Node(tag, self.at, dropped=dropped, named=named, skipped=dropped or named or self.at.skipped,
                        in_link=self.in_link, in_article=inside_article or tag == "article")
            self.at.children.append(node)
            if tag not in VOID:
                self.at = node
                self.open[tag] += 1
        if tag == "a":
            self.links += 1
            self.in_link = self.links
        elif tag in BLOCKS:
            self.in_link = 0

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "iframe", "script"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = 0
        if tag in BLOCKS or tag in DROPPED or self.at.skipped:
            self._close({tag}, CLOSED_BY[tag][1] if tag in CLOSED_BY else set())

    def handle_data(self, data):
        self.at.children.append((data, self.in_link))

    def _close(self, tags: set[str], until: set[str]) -> None:
        if not any(self.open[t] for t in tags):
            return
        node = self.at
        while node.parent and node.tag not in until:
            if node.tag in tags:
                while self.at is not node.parent:
                    self.open[self.at.tag] -= 1
                    self.at = self.at.parent
                if node.dropped or node.named:
                    self.in_link = node.in_link
                return
            node = node.parent


def _walk(root: Node) -> list[Node]:
    """All nodes, parents before children; no recursion, as pages can nest without end."""
    nodes = [root]
    for node in nodes:
        nodes += [c for c in node.children if isinstance(c, Node)]
    return nodes


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _own_text(node: Node) -> str:
    return "".join(c[0] for c in node.children if not isinstance(c, Node)).strip()


def _drop_boilerplate(root: Node) -> None:
    """Take out what is marked, but for named elements with most of the points and every title and article."""
    nodes = _walk(root)
    points, titles = {}, {}
    for node in reversed(nodes):
        children = []
        for c in node.children:
            if not isinstance(c, Node) or c.named or c.tag in BLOCKS and not c.dropped:
                children.append(c)
            elif not c.dropped:
                children += c.children
        node.children = children
        inner = [c for c in children if isinstance(c, Node)]
        own = _own_text(node)
        points[node] = sum(points[c] for c in inner) + (_points(own) if own and node.tag not in HEADINGS else 0)
        titles[node] = sum(titles[c] for c in inner) + (node.tag == "h1" or (node.tag in CONTAINER_POINTS and points[node] > 0))
    above = {root: 0}
    for node in _walk(root):
        kept = []
        for c in node.children:
            if isinstance(c, Node):
                c.parent = node
                above[c] = above[node] + (node.tag in CONTAINER_POINTS)
                if c.named and (2 * points[c] <= points[root] or titles[c] + above[c] < titles[root]):
                    continue
            kept.append(c)
        node.children = kept


def _score(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        own = _own_text(node)
        node.link_chars += sum(len(c[0].strip()) for c in node.children if not isinstance(c, Node) and c[1])
        node.chars += len(own)
        if node.parent:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
        if own and node.tag not in HEADINGS:
            points = _points(own)
            share, above = 1.0, node.parent or node
            while above and share > 0.1:
                above.score += points * share
                share, above = share / 2, above.parent
    for node in nodes:
        node.score = (node.score + CONTAINER_POINTS.get(node.tag, 0.0) * (node.chars > 0)) * (1 - _link_density(node))


def _link_density(node: Node) -> float:
    return min(1.0, node.link_chars / node.chars) if node.chars else 0.0


def _kept(nodes: list[Node]) -> list[Node]:
    """The best container and its siblings that belong to the text, in page order."""
    containers = [n for n in nodes if n.tag not in HEADINGS | {"p", "li", "tr", "td", "th", "dt", "dd"} and n.chars]
    if not containers:
        return nodes[:1]
    best = max(containers, key=lambda n: n.score)
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    for tag in ("article", "main"):
        # Of nested articles the outermost with text of its own; those inside it are comments.
        for whole in reversed(around):
            if whole.tag == tag and (tag == "main" or _own_paragraphs(whole)):
                kept = [n for n in whole.parent.children if isinstance(n, Node) and (
                    n is whole or (n.tag in HEADINGS | {"p", "header"} and _link_density(n) < 0.3)
                    or (n.tag == "article" and _link_density(n) < 0.3 and (_has_heading(n) or not _has_heading(whole))))]
                while kept[-1].tag in HEADINGS:  # what it was the heading of is gone
                    kept.pop()
                return kept
    if not best.parent:
        return [best]
    return [n for n in best.parent.children if isinstance(n, Node) and (n is best or _link_density(n) < 0.3)]


def _has_heading(node: Node) -> bool:
    return any(n.tag in HEADINGS for n in _walk(node))


def _own_paragraphs(article: Node) -> bool:
    """Whether the article has text outside of headings and of articles inside it."""
    nodes = [article]
    for node in nodes:
        if _own_text(node):
            return True
        nodes += [c for c in node.children if isinstance(c, Node) and c.tag not in HEADINGS | {"article", "header"}]
    return False


def _drop_comments(article: Node) -> None:
    """Take out articles inside the article: by HTML's rules those are comments on it."""
    for node in _walk(article):
        node.children = [c for c in node.children if not isinstance(c, Node) or c.tag != "article"]


def _drop_menus(root: Node) -> None:
    """Take out blocks and loose text below ``root`` that are a few short links and nothing else.

    In a header one link is enough.
    """
    links, linked, letters, titled = {}, {}, {}, {}
    for node in reversed(_walk(root)):
        loose = [c for c in node.children if not isinstance(c, Node)]
        if node.tag == "header" and _is_menu(len({c[1] for c in loose if c[1]}), _letters(c[0] for c in loose if c[1]),
                                             _letters(c[0] for c in loose), 1):
            node.children, loose = [c for c in node.children if isinstance(c, Node)], []
        links[node] = len({c[1] for c in loose if c[1] and c[0].strip()})
        linked[node] = _letters(c[0] for c in loose if c[1])
        letters[node] = _letters(c[0] for c in loose)
        titled[node] = node.tag in HEADINGS
        kept = []
        for c in node.children:
            if isinstance(c, Node):
                least = 1 if node.tag == "header" or c.tag == "header" else 2
                # Items of a list and cells of a table are judged with the whole of it.
                if not titled[c] and c.tag not in PARTS and _is_menu(links[c], linked[c], letters[c], least):
                    continue
                links[node] += links[c]
                linked[node] += linked[c]
                letters[node] += letters[c]
                titled[node] |= titled[c]
            kept.append(c)
        node.children = kept


def _letters(texts: Iterable[str]) -> int:
    return sum(ch.isalnum() for text in texts for ch in text)


def _is_menu(links: int, linked: int, letters: int, least: int) -> bool:
    return links >= least and linked >= 0.9 * letters and linked < MENU_LINK_CHARS * links


def _blocks(roots: list[Node]) -> list[str]:
    """Text of each block in page order, white space in it as single spaces."""
    blocks, parts = [], []

    def close():
        if text := " ".join("".join(parts).split()):
            blocks.append(text)
        parts.clear()

    stack: list = list(reversed(roots))
    while stack:
        item = stack.pop()
        if isinstance(item, Node):
            close()
            stack += [None, *reversed(item.children)]
        elif item is None:
            close()
        else:
            parts.append(item[0])
    close()
    return blocks


def main_text(html: str | None) -> str:
    """The page's article text, one line per block; empty if there is none."""
    tree = PageTree()
    tree.feed(html or "")
    tree.close()
    _drop_boilerplate(tree.root)
    nodes = _walk(tree.root)
    _score(nodes)
    kept = _kept(nodes)
    for node in kept:
        if node.tag == "article" and _own_paragraphs(node):
            _drop_comments(node)
        if node.link_chars:
            _drop_menus(node)
    return "\n".join(_blocks(kept))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    Null, empty and text-free pages have an empty text. Very long and deeply
    nested pages are read whole, in linear time. Repeated rows each keep
    their row; other columns are ignored; no pages give no rows.
    """
    def rows(ids, urls, htmls):
        return ((i, u, main_text(h)) for i, u, h in zip(ids, urls, htmls))

    return map_slices(pages.select("page_id", "url", "html"), rows, "page_id bigint, url string, text string")
