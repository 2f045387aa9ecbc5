"""Main text of web pages by tree scoring.

Each paragraph earns points for its length and commas and passes them to its
ancestors, less to each further one.  A container's sum is discounted by the
share of its text that is link text.  The best container is kept together with
the article element around it and its siblings that hold text rather than links;
page furniture is left out first.

Class names and forms can also stand around a whole page.  Such an element is not
furniture if it holds the article element or most of the paragraphs.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.llm.rows import map_last_column
from boxtally.sources.tables import read_table

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article, and names in class, id or role that mark such elements.
FURNITURE = frozenset(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script search select style "
    "svg template textarea title".split())
MARKS = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice notification pagination popup promo promoted promotion related replies search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
# Marks of text that readers add: it may be longer than the article.
REPLIES = frozenset("comment comments disqus replies".split())
COMMENT_LIST = re.compile(r"comments?(?:area|block|body|box|form|list|section|thread|wrap|wrapper)").fullmatch
ARTICLE_POINTS = 25.0
SIBLING_SHARE = 0.2
LINK_LIMIT = 0.5
FEW_LINKS = 0.2


class Node:
    """A block of the page: its points, text length and link text length, its own and its descendants'."""

    __slots__ = ("tag", "parent", "points", "chars", "linked", "place", "replies", "held")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent = tag, parent
        self.points, self.chars, self.linked = 0.0, 0, 0
        self.place, self.replies = None, False  # where a marked element starts, and if its marks name replies
        self.held = 0.0  # points of all paragraphs inside

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


def is_paragraph(node: Node, text: str) -> bool:
    return node.tag in ("p", "pre", "blockquote") or len(text) >= 100


class PageTree(HTMLParser):
    """Reads a page into text blocks, each under the node that holds it; unclosed tags end with their parent.

    Marked elements and forms are dropped unless they start at one of the `spared`
    places.  Without such a set they are all read, as nodes with a place.
    """

    def __init__(self, spared: set[tuple[int, int]] | None = None):
        super().__init__(convert_charrefs=True)
        self.spared = spared
        self.root = self.node = Node("", None)
        self.nodes, self.blocks = [self.root], []
        self.text: list[str] = []
        self.links, self.linked = 0, 0
        self.dropped: list[str] = []  # open elements from the outermost furniture element inwards

    def handle_starttag(self, tag, attrs):
        if self.dropped:
            if tag not in VOID:
                self.dropped.append(tag)
            return
        if tag == "br":
            self.text.append(" ")
        marks, hidden = set(), False
        if tag not in ("html", "body", "article", "main"):
            for name, value in attrs:
                # Inline elements stand within sentences, whatever their names.
                if value and name in ("class", "id", "role") and tag in BLOCKS | FURNITURE:
                    words = re.split(r"[^a-z0-9]+", value.lower())
                    marks.update(MARKS.intersection(words), ["comments"] if any(map(COMMENT_LIST, words)) else [])
                hidden = hidden or name == "hidden"
        around = not hidden and (tag == "form" or marks and tag in BLOCKS - FURNITURE - VOID)
        if around and self.spared is None:
            self.open_node(tag)
            self.node.place, self.node.replies = self.getpos(), not REPLIES.isdisjoint(marks)
        elif around and self.getpos() in self.spared:
            self.open_node(tag)
        elif (marks or hidden or tag in FURNITURE and not (tag == "header" and self.in_article())) and tag not in VOID:
            if tag in BLOCKS:
                self.end_block()
            self.dropped = [tag]
        elif tag == "a":
            self.links += 1
        elif tag in BLOCKS:
            self.open_node(tag)

    def in_article(self) -> bool:
        """Whether the place is inside an article, whose header holds its title."""
        node = self.node
        while node and node.tag not in ("article", "main"):
            node = node.parent
        return node is not None

    def open_node(self, tag):
        self.end_block()
        if self.node.tag == "p" or tag == self.node.tag in ("li", "dt", "dd", "td", "th", "tr"):
            self.node = self.node.parent
        if tag not in VOID:
            self.node = Node(tag, self.node)
            self.nodes.append(self.node)

    def handle_endtag(self, tag):
        if self.dropped:
            if tag in self.dropped:
                while self.dropped.pop() != tag:
                    pass
                if not self.dropped:
                    self.text.append(" ")
                return
            if tag not in ("article", "main", "body", "html"):
                return
            self.dropped = []  # the element around the unclosed furniture ends
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            self.end_block()
            node = self.node
            while node and node.tag != tag:
                node = node.parent
            if node:
                self.node = node.parent

    def handle_data(self, data):
        if not self.dropped:
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def end_block(self):
        """Close the running text block and pass its points and lengths to its ancestors."""
        text = " ".join("".join(self.text).split())
        linked, self.linked, self.links = min(self.linked, len(text)), 0, 0
        self.text.clear()
        if not text:
            return
        self.blocks.append((self.node, text))
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        held = points * (1 - linked / len(text)) if is_paragraph(self.node, text) else 0.0
        node, step = self.node, 0
        while node:
            node.held += held
            node.chars += len(text)
            node.linked += linked
            if step or node.tag not in ("p", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "th"):
                node.points += points / max(step, 1)
                step += 1
            else:
                step = 1
            node = node.parent


def read_page(html: str, spared: set[tuple[int, int]] | None = None) -> PageTree:
    page = PageTree(spared)
    page.feed(html)
    page.close()
    page.end_block()
    return page


def wrappers(page: PageTree) -> set[tuple[int, int]]:
    """Places of the marked elements that stand around the article's text rather than beside it."""
    marks, inside = {page.root: 0}, {page.root: False}
    for node in page.nodes[1:]:
        marks[node] = marks[node.parent] + (node.place is not None)
        inside[node] = inside[node.parent] or node.tag in ("article", "main")
    # Comments and teasers can be article elements too, but have more marks around them.
    articles = {node for node, text in page.blocks if inside[node] and is_paragraph(node, text)}
    fewest = min((marks[node] for node in articles), default=0)
    around = set()
    for node in articles:
        if marks[node] == fewest:
            while node and node not in around:
                around.add(node)
                node = node.parent
    found, total = set(), page.root.held
    for node in page.nodes:
        most = total - node.held < 1 if node.replies else node.held > total / 2
        if node.place and node.held and (most or node in around):
            found.add(node.place)
    return found


def main_text(html: str | None) -> str:
    """The article's blocks joined by blank lines; an empty text if the page has none."""
    if not html:
        return ""
    page = read_page(html)
    if any(node.place for node in page.nodes):
        page = read_page(html, wrappers(page))
    for node in page.nodes:
        if node.tag in ("article", "main") and node.chars:
            node.points += ARTICLE_POINTS
    best = max(page.nodes, key=Node.score)
    # A long text outscores the article element that also holds its headings and lists.
    around = best
    while around and around.tag not in ("article", "main"):
        around = around.parent
    best = around or best
    kept, parent = {best}, best.parent
    whole = parent and (parent.tag in ("article", "main") or parent.linked < FEW_LINKS * parent.chars)
    for node in page.nodes:
        if node.parent is parent and node.chars and node.linked < LINK_LIMIT * node.chars:
            if whole or node.tag in ("p", "pre", "blockquote") or node.score() >= SIBLING_SHARE * best.score():
                kept.add(node)
    texts = []
    for node, text in page.blocks:
        while node and node not in kept:
            node = node.parent
        if node:
            texts.append(text)
    return "\n\n".join(texts)


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html", carry: tuple[str, ...] = ("url",)) -> DataFrame:
    """Per page: key, the carried columns, text and n_chars (its code points).

    The whole page is read.  A null or empty page, or one without an article,
    gives an empty text.  Repeated rows keep one result row each; columns that
    are neither key, html nor carried are ignored.
    """
    texts = map_last_column(pages.select(key, *carry, html), lambda: lambda value: (main_text(value),), "text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page, ready for cleaning."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
