"""Extract the main text of web pages by wrappers learned from each host.

Pages of one host come from few templates, which a bounded sample of them is
sorted by. Pages of one template are aligned by simple tree matching, which finds the
largest set of node pairs that keeps parents and the order of children. Text that
stays the same in aligned nodes of most of these pages belongs to the template; all
other text varies. The wrapper is the host's template text and the place where most
of the varying text lies.

Every page is read from the innermost container that has all of its varying
text, or all of its articles if they hold most of it. Parts of it that hold nothing
but template text are left out; single headings and paragraphs stay. So are menus,
footers, forms, adverts and the like, unless they are where most of the varying
text lies: some pages are wrapped whole in a form or in an element whose class
speaks of a sidebar.

Reader comments are taken out first, however long they are. They are known by
their names, or as records that follow each other and all have the same link or
button, such as "Reply".

The sample (``SAMPLE`` pages a host) only teaches the wrapper. The only page of
its host, or one that the wrapper finds no text in, is read by its own structure.

Defined cases: a null or empty page has an empty text; broken markup is read as
far as a browser would; repeated rows give repeated results; extra columns are
ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import combinations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarlens.llm.marks import bitmap, marked
from cellarlens.llm.runtime import ship_package, stored
from cellarlens.llm.texts import text_blocks
from cellarlens.operators.joins import spread_join

SAMPLE = 6
#: Share of the varying text that articles must hold for a page to be read from them alone.
MOST = 0.6

# Elements without content of their own, and elements that end an open paragraph
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = frozenset("html body main article section div center form td table tbody tr".split())
ARTICLES = frozenset(["article", "main"])
# Elements that close an open one of the same group when they begin
SIBLINGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
# Elements without readable text
SILENT = frozenset("head script style noscript template iframe object svg canvas select textarea input".split())
# Elements, roles and whole class names or ids that seldom hold the main text
BESIDE = frozenset("nav header footer aside form button label dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
_WORD = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|"
         r"cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|sharing|social|related)")
_PLACE = r"(?:header|footer|aside|widget)"
ASIDE = re.compile(rf"(?!(?:no|not|with|without|has)[_-])(?:{_WORD}(?:[_-].*)?|.*[_-]{_WORD}|(?:site[_-])?{_PLACE}(?:[_-]{_PLACE})*)", re.I)
COMMENTS = re.compile(r"(?:.*[_-])?(?:comments?|commentlist|replies|respond|disqus)(?:[_-].*)?", re.I)
# The most elements that browsers nest; those further in follow each other instead
DEPTH = 400
# Elements that are left out if they hold template text only
PARTS = frozenset("aside details div dl figure footer form header menu nav ol section table ul".split())
# Share of element names that two pages of one template have in common
ALIKE = 0.6


class Node:
    """An element with its children: elements and pieces of text, in order."""

    __slots__ = ("tag", "name", "children", "kept", "comments", "shape")

    def __init__(self, tag: str, attributes: dict[str, str | None], in_article: bool = False):
        classes = (attributes.get("class") or "").split()
        marks = [*classes, *(attributes.get("id") or "").split()]
        self.tag = tag
        self.name = f"{tag}.{' '.join(sorted(classes))}"
        self.children: list[Node | str] = []
        self.comments = tag not in ("html", "body") and any(map(COMMENTS.fullmatch, marks))
        self.shape = 0
        if in_article:  # the header of an article has its title
            marks = [m for m in marks if m.lower() != "header"]
        self.kept = not (tag in BESIDE and not (in_article and tag == "header") or (attributes.get("role") or "") in ROLES
                         or "hidden" in attributes or tag not in ("html", "body", "main", "article") and any(map(ASIDE.fullmatch, marks)))

    def elements(self, every: bool = False) -> list[Node]:
        """Child elements with text: those that are kept, or every one."""
        return [c for c in self.children if isinstance(c, Node) and c.tag not in SILENT and (every or c.kept)]

    def own_text(self) -> str:
        return "".join(c for c in self.children if isinstance(c, str)).strip()


class TreeBuilder(HTMLParser):
    """Builds the tree as browsers do where end tags are missing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("", {})
        self.open = [self.root]

    def close_until(self, tags: set[str], within: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.close_until({"p"}, BLOCKS - {"p"})
        if tag in SIBLINGS:
            self.close_until(SIBLINGS[tag], frozenset({"ul", "ol", "dl", "table", "select", "menu"}))
        node = Node(tag, dict(attrs), any(n.tag in ARTICLES for n in self.open))
        self.open[-1].children.append(node)
        if tag not in VOID and len(self.open) < DEPTH:
            self.open.append(node)

    def handle_endtag(self, tag):
        if tag not in VOID and any(n.tag == tag for n in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_page(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def blocks(node: Node) -> list[str]:
    """The text of a node, one entry per block, without what is never kept."""
    found, line = [], []

    def walk(part: Node) -> Iterator[None]:
        for child in part.children:
            if isinstance(child, str):
                line.append(child)
            elif child.kept and child.tag not in SILENT:
                own = child.tag in BLOCKS
                if own:
                    end()
                elif child.tag == "br":
                    line.append(" ")
                yield child
                if own:
                    end()

    def end() -> None:
        if text := " ".join("".join(line).split()):
            found.append(text)
        line.clear()

    stack = [walk(node)]  # no recursion: broken pages can nest very deeply
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        else:
            stack.append(walk(child))
    end()
    return found


def without_comments(page: Node) -> Node:
    """Take reader comments out of a page, but nothing that has an article or its title inside."""
    order = outline(page, every=True)
    titled, buttons = set(), defaultdict(set)
    for node, parent in reversed(order):
        if node.tag in ("h1", "article", "main") or id(node) in titled:
            titled.add(id(parent))
        if node.tag in ("a", "button") and (text := node.own_text()):
            buttons[id(node)].add(text)
        if parent:
            buttons[id(parent)] |= buttons[id(node)]
    for node, _ in order:
        records = defaultdict(list)
        for child in node.elements(every=True):
            if child.tag in ("article", "div", "li", "section") and len(child.elements(every=True)) > 1:
                records[child.name].append(child)
        for alike in records.values():
            if len(alike) > 1 and set.intersection(*(buttons[id(c)] for c in alike)):
                for child in alike:
                    child.comments = True
    for node, _ in order:
        node.children = [c for c in node.children if isinstance(c, str) or not c.comments or id(c) in titled]
    return page


def shapes(pages: list[Node]) -> None:
    """Number the forms of elements: equal numbers for equal names all the way down."""
    known: dict[tuple, int] = {}
    for page in pages:
        for node, _ in reversed(outline(page, every=True)):
            form = (node.name, *(c.shape for c in node.elements(every=True)))
            node.shape = known.setdefault(form, len(known) + 1)


class Matcher:
    """Simple tree matching. How well two elements match depends on their
    shapes only, so each pair of shapes is compared once."""

    def __init__(self):
        self.sizes: dict[tuple[int, int], int] = {}

    def table(self, left: list[Node], right: list[Node]) -> list[list[int]]:
        """The best alignment of the first i and the first j children."""
        best = [[0] * (len(right) + 1)]
        for x in left:
            above, row, last = best[-1], [0], 0
            for j, y in enumerate(right):
                size = above[j] + self.size(x, y)
                last = max(last, above[j + 1], size)
                row.append(last)
            best.append(row)
        return best

    def size(self, a: Node, b: Node) -> int:
        """The number of node pairs in the best alignment of two elements."""
        both = (a.shape, b.shape)
        if (known := self.sizes.get(both)) is None:
            known = 0 if a.name != b.name else 1 + self.table(a.elements(every=True), b.elements(every=True))[-1][-1]
            self.sizes[both] = known
        return known

    def pairs(self, a: Node, b: Node) -> Iterator[tuple[Node, Node]]:
        """The node pairs of the best alignment of two pages."""
        waiting = [(a, b)] if a.name == b.name else []
        while waiting:
            a, b = waiting.pop()
            yield a, b
            left, right = a.elements(every=True), b.elements(every=True)
            best, i, j = self.table(left, right), len(left), len(right)
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    waiting.append((left[i], right[j]))


def by_template(pages: list[Node]) -> list[list[Node]]:
    """Pages sorted into groups that share most of their element names."""
    groups: list[tuple[set[str], list[Node]]] = []
    for page in pages:
        names = {node.name for node, _ in outline(page, every=True)}
        for known, members in groups:
            if len(names & known) >= ALIKE * len(names | known):
                members.append(page)
                break
        else:
            groups.append((names, [page]))
    return [members for _, members in groups]


def key(*parts: str | int) -> int:
    """A number for a text in a certain element, or for an element in a certain place."""
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def template_text(pages: list[Node]) -> set[int]:
    """Keys of the texts that aligned nodes of most pages of a template share."""
    shapes(pages)
    matcher, template = Matcher(), set()
    for group in by_template(pages):
        having = defaultdict(set)
        for (i, page), (j, other) in combinations(enumerate(group), 2):
            for a, b in matcher.pairs(page, other):
                if (text := a.own_text()) and text == b.own_text():
                    having[key(a.name, text)] |= {i, j}
        template |= {text for text, found in having.items() if len(found) * 2 > len(group)}
    return template


def longest_text(page: Node) -> str:
    return max((node.own_text() for node, _ in outline(page, every=True)), key=len)


def outline(page: Node, every: bool = False) -> list[tuple[Node, Node | None]]:
    """All elements with their parents, which come first."""
    found: list[tuple[Node, Node | None]] = [(page, None)]
    for node, _ in found:
        found += ((c, node) for c in node.elements(every))
    return found


def varying_text(order: list[tuple[Node, Node | None]], template: Collection[int]) -> Counter[int]:
    """Letters under each node that are not of the template; if the page has
    no others, all letters."""
    for known in (template, ()):
        weights = Counter()
        for node, parent in reversed(order):
            text = node.own_text()
            if text and not (known and key(node.name, text) in known):
                weights[id(node)] += len(text)
            weights[id(parent)] += weights[id(node)]
        if weights[id(None)]:
            break
    return weights


def keep_main_places(page: Node, template: Collection[int], places: Collection[int] | None = None) -> list[int]:
    """Keep the elements, one in the other, that each hold most of the varying
    text, whatever their marks; or those at the given places. Returns their
    places if one of them would have been left out."""
    weights, node, place, found, marked = varying_text(outline(page, every=True), template), page, 0, [], False
    while True:
        inside = [(weights[id(c)], key(place, c.name), c) for c in node.elements(every=True)]
        inside = [c for c in inside if (c[0] * 2 > weights[id(page)] if places is None else c[1] in places)]
        if not inside:
            return found if marked else []
        _, place, node = max(inside, key=lambda c: c[0])
        marked |= not node.kept
        node.kept = True
        found.append(place)


def main_container(page: Node, template: Collection[int]) -> Node:
    """The innermost container with all of the varying text, or with all
    articles if they hold most of it. Template text beside it is left out."""
    order = outline(page)
    weights, articles, node = varying_text(order, template), Counter(), page
    for part, parent in reversed(order):
        if part.tag in ARTICLES:
            articles[id(part)] = weights[id(part)]
        articles[id(parent)] += articles[id(part)]
    inner = articles if articles[id(page)] > MOST * weights[id(page)] else weights
    while node.tag not in ARTICLES:
        inside = [c for c in node.elements() if c.tag in CONTAINERS]
        child = next((c for c in inside if 0 < inner[id(c)] == inner[id(node)]), None)
        if child is None:
            for part in inside:
                part.kept = weights[id(part)] > 0
            break
        node = child
    for part, _ in outline(node)[1:]:
        part.kept &= part.tag not in PARTS or weights[id(part)] > 0
    return node


def main_text(html: str | None, template: Collection[int] | None, places: Collection[int] | None) -> str:
    """The blocks of the main text, an empty line between them."""
    attempts = ((frozenset(template or ()), places, without_comments), (frozenset(), None, without_comments),
                (frozenset(), None, lambda page: page))
    for known, kept, prepared in attempts:
        page = prepared(parse_page(html))
        if kept is None or len(kept):
            keep_main_places(page, known, kept)
        if found := blocks(main_container(page, known)):
            return "\n\n".join(found)
    return ""


def learn_wrappers(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """For every host with several pages: keys of its template text, and the
    places of the main text if an element there would otherwise be left out."""
    ship_package(pages.sparkSession)
    order = Window.partitionBy("host").orderBy(F.xxhash64("page_id"), "page_id")
    picked = (pages.select("page_id", "host").where("page_id is not null and host is not null").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= sample).select("page_id").distinct())

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        trees = [without_comments(parse_page(h)) for h in group.sort_values("page_id")["html"]]
        # Copies of an article would make its text look like a part of the template.
        trees = list({longest_text(t): t for t in trees}.values())
        template = template_text(trees)
        found = Counter(p for t in trees for p in keep_main_places(t, template))
        places = [p for p, n in found.items() if n * 2 > len(trees)]
        return pd.DataFrame({"host": [group["host"].iloc[0]], "template": [sorted(template)], "places": [places]})

    # Most pages are not in the sample, and are left out before any are shuffled.
    wanted = pages.sparkSession.sparkContext.broadcast(bitmap(picked, "page_id"))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(marked(wanted.value, batch.column("page_id").to_numpy())))

    sampled = pages.where("page_id is not null and host is not null").select("page_id", "host", "html").mapInArrow(
        likely, "page_id long, host string, html string")
    return sampled.join(picked, "page_id", "left_semi").groupBy("host").applyInPandas(
        learn, "host string, template array<long>, places array<long>")


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text."""
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)).alias("host"))
    wrappers = stored(learn_wrappers(pages), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            texts = [main_text(*page) for page in zip(*(block.column(c).to_pylist() for c in ("html", "template", "places")))]
            yield pa.RecordBatch.from_arrays([block.column("page_id"), block.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    # A host may have a large share of all pages.
    joined = spread_join(pages, wrappers, "host", "left")
    return joined.select("page_id", "url", "html", "template", "places").mapInArrow(
        read, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    found = extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
