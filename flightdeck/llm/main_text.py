"""Main text of web pages by composite text density.

A page's tree is scored node by node: characters per tag, raised where little
of the text is links (composite text density). A node's density sum adds up its
children's densities, so the element that directly holds many dense paragraphs
stands out. That element is the start of the article. The least density on its
way up to the body is the threshold: as long as a sibling reaches it too, the
article goes on there and their parent is taken instead. An article or main
element bounds this; out of an article the text only goes on in other articles.
Parts that are never
article text, such as menus, adverts or reader comments, are cut from the tree
before. A class such as "has-sidebar" may also stand on the layout around an
article, so a part is not cut for its name if the article may be inside.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NEVER_TEXT = frozenset("head script style noscript template svg annotation annotation-xml iframe object canvas audio video nav footer aside button select textarea dialog menu".split())
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr
math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover
semantics""".split())
# Elements that may stand in a page's head, and those whose start ends an open paragraph.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
ENDS_PARAGRAPH = frozenset("""address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
h5 h6 header hgroup hr li listing main menu nav ol p pre search section summary table ul xmp""".split())
LANDMARKS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup header".split())
# An opening tag ends an open element of these kinds, looked for up to the enclosing container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"}, "tfoot": {"tr", "td", "th", "tbody"}}
CONTAINERS = frozenset("ul ol dl table body html div section article main blockquote".split())
# Words in class, id or role that mark parts around an article.
AROUND = frozenset("""ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
notice notices notification alert navigation nav navbar menu breadcrumb breadcrumbs pagination pager sidebar sidebars complementary
footer contentinfo comment comments commentlist disqus respond reply replies newsletter subscribe subscription signup login share sharing
social related recommended popup modal search toolbar skip masthead""".split())

READERS = frozenset("comment comments commentlist disqus respond reply replies".split())


class Node:
    __slots__ = ("tag", "parent", "parts", "cut", "around", "in_landmark", "chars", "link_chars", "tags", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: "Node | None", cut: bool = False):
        self.tag, self.parent, self.cut = tag, parent, cut
        self.around: str | None = None  # "named" or "mentioned", see Page.around
        self.in_landmark: bool = tag in LANDMARKS or parent is not None and parent.in_landmark
        self.parts: list[Node | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0


class Page(HTMLParser):
    """Builds the tree of a page; ``nodes`` lists it with parents before children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("body", None)
        self.nodes = [self.root]
        self.counts: Counter = Counter()  # open elements by tag
        self.in_vain: dict[str, Node] = {}  # where the search for an open element of a tag last found none to close
        self.feed(html)
        self.close()

    def leave(self, node: Node) -> None:
        """Close an open element with all that is open in it."""
        while self.open is not node:
            self.counts[self.open.tag] -= 1
            self.open = self.open.parent
        self.counts[node.tag] -= 1
        self.open = node.parent

    def leave_head(self) -> None:
        """The head ends with the first thing that can't be in it, whether it is closed or not."""
        if self.counts["head"]:
            node = self.open
            while node.tag != "head":
                node = node.parent
            self.leave(node)

    def handle_starttag(self, tag, attrs):
        if tag == "html" or tag == "head" and len(self.nodes) > 1:
            return
        if tag not in IN_HEAD:
            self.leave_head()
        if tag == "body":
            return
        if tag in ENDS_PARAGRAPH:
            self.end_paragraph()
        if tag in ENDS:
            node = self.open
            found = None
            while node is not self.root and node.tag not in CONTAINERS:
                if node.tag in ENDS[tag]:
                    found = node
                node = node.parent
            if found:
                self.leave(found)
        attrs = dict(attrs)
        hidden = "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style") or "")
        node = Node(tag, self.open, tag in NEVER_TEXT or tag not in LANDMARKS and bool(hidden))
        node.around = self.around(tag, attrs)
        self.open.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open = node
            self.counts[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash closes void elements only

    def handle_endtag(self, tag):
        if not self.counts[tag] or self.in_vain.get(tag) is self.open:
            return
        node, bounded = self.open, tag in INLINE or tag in ("p", "li")
        while node.tag != tag:
            if bounded and node.tag in CONTAINERS:
                self.in_vain[tag] = self.open
                return
            node = node.parent
        self.leave(node)

    def handle_data(self, data):
        if self.open.tag == "head" and data.strip():
            self.leave_head()
        self.open.parts.append(data)

    def end_paragraph(self) -> None:
        if not self.counts["p"] or self.in_vain.get("<p") is self.open:
            return
        node = self.open
        while node.tag in INLINE:
            node = node.parent
        if node.tag == "p":
            self.leave(node)
        else:
            self.in_vain["<p"] = self.open

    def around(self, tag: str, attrs: dict) -> str | None:
        """Whether an element's names say that it stands around an article.

        "named" if one of them consists of such words only, as "cookie-notice" does, and
        "mentioned" if it has others too, as "has-sidebar" does, and for forms and page headers.
        Paragraphs and headings inside an article are text, whatever they are called.
        """
        inside = self.open.in_landmark
        if tag in LANDMARKS or inside and (tag == "p" or tag in HEADINGS):
            return None
        found = "mentioned" if tag == "form" or tag == "header" else None
        names = [(key, name) for key in ("class", "id", "role") for name in (attrs.get(key) or "").split()]
        for key, name in names:
            words = set(re.split(r"[_\-\d]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())) - {""}
            if key == "id" and tag == "section" and inside and READERS.isdisjoint(words):
                continue  # made from the heading of a part of the article
            if words and words <= AROUND:
                return "named"
            if not AROUND.isdisjoint(words):
                found = "mentioned"
        return found


def cut_surroundings(page: Page) -> None:
    """Cut the parts around the article, inner ones first.

    A part stays if it holds most of the text that is left in article and main
    elements, or on a page without these, most of all text. One whose names only
    mention such a part also stays if it holds an article or main element with
    text, or most of all text.
    """
    for node in page.nodes:
        node.cut = node.cut or node.parent is not None and node.parent.cut
    size = {n: sum(len(p.strip()) for p in n.parts if isinstance(p, str)) for n in page.nodes if not n.cut}
    marked = any(n.tag in LANDMARKS for n in size)
    core = {n: chars if n.in_landmark or not marked else 0 for n, chars in size.items()}
    left, core_left = sum(size.values()), sum(core.values())
    holds = set()  # elements with text in an article or main element at or below them
    for node in reversed(list(size)):
        if node.tag in LANDMARKS and size[node]:
            holds.add(node)
        if node.around and 2 * core[node] <= core_left and (
                node.around == "named" or node not in holds and 2 * size[node] <= left):
            node.cut = True
            left -= size[node]
            core_left -= core[node]
        elif node.parent:
            size[node.parent] += size[node]
            core[node.parent] += core[node]
            if node in holds:
                holds.add(node.parent)
    for node in page.nodes:
        node.cut = node.cut or node.parent is not None and node.parent.cut


def score(page: Page) -> None:
    """Fill in every node's counts, density and density sum, children first."""
    for node in reversed(page.nodes):
        if node.cut:
            continue
        node.chars += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.link_chars += node.link_chars
            up.tags += node.tags + 1
            up.link_tags += node.link_tags
    body = page.root
    linked = body.link_chars / max(body.chars, 1)
    for node in reversed(page.nodes):
        if node.cut or not node.chars:
            continue
        node.density = node.chars / max(node.tags, 1)
        if body.link_chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(math.log(node.chars / plain * node.link_chars + linked * node.chars + math.e))
            links = math.log(node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1))
            node.density *= max(links, 0.0) / base
        if node.parent:
            node.parent.total += node.density


def main_nodes(page: Page) -> list[Node]:
    """The elements that hold the article, in page order; more than one if it is spread over several article elements."""
    cut_surroundings(page)
    kept = [node for node in page.nodes if not node.cut]
    score(page)
    best = max(kept, key=lambda n: n.total)  # the first, so the outermost, of equals
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    bound = next((n for tag in ("article", "main") for n in reversed(path) if n.tag == tag), None)

    def goes_on(part: Node | str) -> bool:
        if isinstance(part, str):
            return bool(part.strip())
        # A heading is too short to be dense, but inside a landmark it belongs to the text.
        return part is not best and not part.cut and part.chars > 0 and (part.density >= threshold or bound is not None and part.tag in HEADINGS)

    while best.parent and best is not bound and (best.tag in INLINE or best.tag == "p" or any(map(goes_on, best.parent.parts))):
        best = best.parent
    if bound is None:
        inside = [n for n in outermost(best, LANDMARKS) if n.chars]
        if 2 * sum(n.chars for n in inside) <= best.chars:
            return [best]
    elif bound.tag == "article":
        inside = [n for n in outermost(page.root, {"article"}) if n.chars]
    else:
        return [best]
    # The threshold is close to the articles' average, which some of them never reach, so half of it is enough.
    return [best if n is bound else n for n in inside if n is bound or 2 * n.density >= threshold] or [best]


def outermost(top: Node, tags: Collection[str]) -> list[Node]:
    """The elements of these kinds below ``top`` that are in no other of them, in page order."""
    out, todo = [], [top]
    while todo:
        node = todo.pop()
        if node.tag in tags:
            out.append(node)
        else:
            todo.extend(p for p in reversed(node.parts) if isinstance(p, Node) and not p.cut)
    return out


def blocks(top: Node) -> list[str]:
    """The element's text blocks in page order, white space turned into single spaces."""
    out, current = [], []

    def finish():
        text = " ".join("".join(current).split())
        if text:
            out.append(text)
        current.clear()

    todo: list[Node | str | None] = [top]
    while todo:
        part = todo.pop()
        if part is None:
            finish()
        elif isinstance(part, str):
            current.append(part)
        elif not part.cut:
            if part.tag == "br":
                current.append(" ")
            if part.tag not in INLINE:
                finish()
                todo.append(None)
            todo.extend(reversed(part.parts))
    finish()
    return out


def extract(html: str | None) -> str:
    """The article's text, blocks joined by an empty line; empty for a page without text, null included."""
    return "\n\n".join(block for node in main_nodes(Page(html)) for block in blocks(node)) if html else ""


def main_text(html: Column) -> Column:
    """``extract`` as a column expression."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p) for p in pages.to_pylist()], pa.string())

    return texts(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = table(spark, root, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
