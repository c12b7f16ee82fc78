"""Main text of web pages by composite text density.

Every element of a page has a density: its characters per tag, lowered where
much of the text is link text.  The subtree whose children have the largest
sum of densities holds the article; an article or main element around it is
text as a whole.  The lowest density between the subtree and the body is the
threshold above which other parts count as text, too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.llm.tables import read_table

#: Elements whose whole content is left out.
SKIPPED = frozenset(
    "script style noscript template head nav header footer aside form button select textarea iframe svg canvas dialog menu".split()
)
#: Elements that a page's head may hold; any other ends it.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Words in class, id or role that mark menus, notices, adverts and reader comments.  Names such as
#: `has-sidebar` or `no-comments` say what stands beside an element, or does not, and mark nothing.
FURNITURE = regex.compile(
    r"(?i)(?<!\S)(?!(?:has|no|with|without|hide|show|is)[_-])(?:[^\s_-]*[_-]+)*(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|"
    r"cookies?|consent|notice|newsletter|subscribe|popup|modal|social|share|related|comments?|disqus|replies|"
    r"complementary|contentinfo|search)(?=$|[\s_-])"
)
EMPTY_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "li main ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: A start tag of a key ends open elements of its set, up to the nearest element of CONTAINERS.
CLOSES = {tag: frozenset({"p"}) for tag in BLOCKS - {"td", "th", "tr", "body", "html", "caption"}}
CLOSES |= {
    "li": frozenset({"li", "p"}),
    "dt": frozenset({"dt", "dd", "p"}),
    "dd": frozenset({"dt", "dd", "p"}),
    "tr": frozenset({"tr", "td", "th"}),
    "td": frozenset({"td", "th"}),
    "th": frozenset({"td", "th"}),
}
#: Blocks that hold running text themselves.
PARAGRAPHS = frozenset("blockquote dl h1 h2 h3 h4 h5 h6 ol p pre ul".split())
#: Elements that a page's author marks as its content.
CONTENT = frozenset({"article", "main"})
CONTAINERS = frozenset("article aside blockquote body div footer form header main nav ol section table td th ul".split())


class Element:
    __slots__ = ("tag", "parent", "children", "skipped", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: Element | None, skipped: bool):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.children: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


class TreeBuilder(HTMLParser):
    """A tree of the page's elements that bears missing and misplaced end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None, False)
        self.elements = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.at.tag == "head" and tag not in HEAD_PARTS:
            self._end_head()
        if tag in ("html", "body"):
            return
        ends, node = CLOSES.get(tag, ()), self.at
        while ends and node.parent is not None:
            if node.tag in ends:
                self.at = node.parent
            elif node.tag in CONTAINERS:
                break
            node = node.parent
        marks = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        hidden = any(name == "hidden" for name, _ in attrs)
        skipped = self.at.skipped or hidden or tag in SKIPPED or bool(marks and FURNITURE.search(marks))
        element = Element(tag, self.at, skipped)
        self.at.children.append(element)
        self.elements.append(element)
        if tag not in EMPTY_ELEMENTS:
            self.at = element

    def _end_head(self) -> None:
        """Leave the head, whose end tag may be missing."""
        node = self.at
        while node is not None and node.tag != "head":
            node = node.parent
        if node is not None:
            self.at = node.parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent is not None and node.tag != tag:
            if node.tag in CONTAINERS and tag not in CONTAINERS:
                return  # an inline end tag does not end the block around it
            node = node.parent
        if node.parent is not None:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self._end_head()
        self.at.children.append(data)


def _measure(elements: list[Element]) -> None:
    """Fill in counts and densities; parents come before their children in `elements`."""
    for node in reversed(elements):
        if node.skipped:
            continue
        own = sum(len(x.strip()) for x in node.children if isinstance(x, str))
        node.chars += own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            above = node.parent
            above.chars += node.chars
            above.tags += node.tags + 1
            above.link_chars += node.link_chars
            above.link_tags += node.link_tags
    body = elements[0]
    link_share = body.link_chars / max(body.chars, 1)
    for node in elements:
        if node.skipped or not node.chars:
            continue
        density = node.chars / max(node.tags, 1)
        if node.link_chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + link_share * node.chars + math.e)
            ratio = node.chars / node.link_chars * max(node.tags, 1) / max(node.link_tags, 1)
            density *= max(math.log(max(ratio, 1.0)) / math.log(max(base, 1.0 + 1e-9)), 0.0)
        node.density = density
        if node.tag in BLOCKS and node.parent is not None:  # bold or linked words are no parts of their own
            around = node.parent
            while around.tag not in BLOCKS:
                around = around.parent
            around.sum += density


def _largest(node: Element) -> Element:
    """The element with the largest sum in a subtree; of equals, the outermost."""
    best, open_nodes = node, [node]
    while open_nodes:
        at = open_nodes.pop()
        if at.sum > best.sum:
            best = at
        open_nodes += [x for x in reversed(at.children) if isinstance(x, Element) and not x.skipped]
    return best


def _chosen(elements: list[Element]) -> set[int]:
    """Ids of the elements whose whole subtree is main text."""
    body = elements[0]
    best = node = _largest(body)
    threshold = best.density
    while node.parent is not None:
        node = node.parent
        threshold = min(threshold, node.density)
        if node.tag in CONTENT:  # its headings and short paragraphs are text, however sparse
            best = node
    chosen = {id(best)}
    above = set()
    node = best
    while node is not None:
        above.add(id(node))
        node = node.parent
    passed = False
    for element in elements:
        passed = passed or element.parent is body and id(element) in above
        beside = element.parent is not None and id(element.parent) in above and id(element) not in above
        if not beside or element.skipped or not element.chars or element.tag not in BLOCKS:
            continue
        # Whole parts as dense as the path's sparsest element are text.  So are the title and short
        # paragraphs of an article without a marked element, unless they are mostly links or
        # stand at the end of the body.
        plain = element.tag in PARAGRAPHS and not (passed and element.parent is body) and 2 * element.link_chars < element.chars
        if element.density >= threshold or plain and best.tag not in CONTENT:
            chosen.add(id(element))
    return chosen


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space inside a block made single spaces.

    Empty for a null or empty page, and for one without text outside menus,
    notices, forms and the like.
    """
    if not html:
        return ""
    page = TreeBuilder()
    page.feed(html)
    page.close()
    _measure(page.elements)
    chosen = _chosen(page.elements)
    lines: list[str] = []
    words: list[str] = []

    def end_block() -> None:
        line = " ".join("".join(words).split())
        if line:
            lines.append(line)
        words.clear()

    steps: list[tuple[Element | str | None, bool]] = [(page.root, False)]
    while steps:
        node, inside = steps.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            if inside:
                words.append(node)
        elif not node.skipped:
            if node.tag == "br":
                words.append(" ")
            inside = inside or id(node) in chosen
            if node.tag in BLOCKS:
                end_block()
                steps.append((None, False))
            steps += [(x, inside) for x in reversed(node.children)]
    end_block()
    return "\n".join(lines)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per row of `pages` (page_id, url, html): its main text and the text's length in code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    schema = T.StructType(
        [pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    )
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
