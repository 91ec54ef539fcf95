"""Main text of web pages, by wrappers induced from pages of the same host.

The pages of a host may follow several layouts. A few different pages of each
are aligned by simple tree matching. Where the text of aligned nodes varies,
the node is a slot for content; the element that holds these slots is the
layout's content element, and every page of the layout is read through that
wrapper. Texts that most pages of a host have in the same place belong to its
template; they are counted over all pages. Menus, forms, adverts, comments and the like are never content. An
``article`` or ``main`` element is only looked for on pages that the wrapper
doesn't fit, but nothing in one is dropped for being repeated.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqforge.llm.shared import map_texts, staged, table
from dqforge.llm.url_filter import host_of

# Different pages of a layout that are aligned, and nodes of each.
SAMPLE_PAGES = 5
ALIGNED_NODES = 400
# A text is template if at least this many different pages of a host have it in one place, and this share of those with text there.
LEAST_PAGES = 3
LEAST_SHARE = 0.5
# Containers up to this depth make up a layout.
LAYOUT_DEPTH = 3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
SKIPPED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea input iframe object svg canvas dialog menu".split()
)
CONTENT = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that hold a piece of text rather than a page's content.
PIECES = HEADINGS | frozenset("p li dt dd td th tr pre blockquote figcaption caption".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead "
    "comment comments cookie cookies consent notice newsletter subscribe share sharing social related promo popup modal sponsored".split()
)
# Words that say where or how an element is shown; with these only, a listed name still means what it says.
PLACING_NAMES = frozenset(
    "area bar block bottom box center column container content fixed floating global group header inner item items left link links list main "
    "mobile outer overlay page panel post primary right secondary section site sticky top widget wrap wrapper".split()
)
RAW = frozenset(("script", "style", "textarea", "title", "noscript", "iframe"))
CLOSES_ITSELF = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "option"))

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?][^>]*>|<[a-zA-Z][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Node:
    """An element: its tag and names, whether it can hold content, a code for its path from the root, and what it contains."""

    __slots__ = ("tag", "step", "skipped", "path", "parts", "depth", "in_content")

    def __init__(self, tag: str, step: str, skipped: bool, above: Node | None, path: int = 0):
        self.tag, self.step, self.skipped, self.path = tag, step, skipped, path
        self.depth = above.depth + 1 if above else 0
        self.in_content = tag in CONTENT or bool(above and above.in_content)
        self.parts: list[Node | str] = []


def text_code(path: int, text: str) -> int:
    """A 64-bit code for a text, or the name of an element, in its place."""
    return int.from_bytes(hashlib.blake2b(f"{path} {text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _never_content(name: str) -> bool:
    """Whether a class or id stands for menus, adverts and the like: all of its words must, but for those about its place."""
    words = [w for w in re.split(r"[_-]+", name) if w and not w.isdigit() and w not in PLACING_NAMES]
    return bool(words) and SKIPPED_NAMES.issuperset(words)


def parse(page: str) -> Node:
    """The element tree of a page, however broken; text is decoded later."""
    root = Node("", "", False, None)
    open_: list[Node] = [root]
    paths: dict[tuple[int, str], int] = {}  # most elements have siblings of the same path
    at, size = 0, len(page)
    while at < size:
        found = _TAG.search(page, at)
        if found is None:
            open_[-1].parts.append(page[at:])
            break
        if found.start() > at:
            open_[-1].parts.append(page[at : found.start()])
        at = found.end()
        tag = found[2]
        if not tag:
            continue
        tag = tag.lower()
        if found[1]:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag == tag:
                    del open_[i:]
                    break
            continue
        if tag not in INLINE:
            # A block ends an open paragraph; items end the item before them.
            for i in range(len(open_) - 1, max(0, len(open_) - 6), -1):
                if open_[i].tag == "p" or (tag in CLOSES_ITSELF and open_[i].tag == tag):
                    del open_[i:]
                    break
                if open_[i].tag not in INLINE:
                    break
        names = sorted({w for m in _NAMES.finditer(found[3]) for w in (m[1] or m[2] or m[3] or "").lower().split()}) if "=" in found[3] else ()
        above = open_[-1]
        skipped = tag in SKIPPED or any(map(_never_content, names)) or (tag == "header" and not above.in_content)
        if tag in CONTENT or tag in ("html", "body"):
            skipped = False
        step = re.sub(r"\d+", "#", ".".join((tag, *names))) if names else tag
        path = paths.get((above.path, step))
        if path is None:
            path = paths[above.path, step] = text_code(above.path, step)
        node = Node(tag, step, skipped, above, path)
        above.parts.append(node)
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else size
        elif tag not in VOID and not found[3].endswith("/"):
            open_.append(node)
    return root


def placed_blocks(top: Node) -> list[tuple[Node, str]]:
    """(element, text) of the text blocks below an element in page order, without what can't be content."""
    found: list[tuple[Node, str]] = []
    line: list[str] = []
    places = [top]

    def end() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            found.append((places[-1], text))

    stack: list[Iterator] = [iter(top.parts)]
    inline = [True]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if not inline.pop():
                end()
                places.pop()
        elif isinstance(part, str):
            line.append(html.unescape(part))
        elif part.tag == "br":
            line.append(" ")
        elif part.skipped:
            if part.tag not in INLINE:
                end()
        else:
            if part.tag not in INLINE:
                end()
                places.append(part)
            stack.append(iter(part.parts))
            inline.append(part.tag in INLINE)
    end()
    return found


def blocks(top: Node, constants: frozenset[int] = frozenset()) -> list[str]:
    """The text blocks below an element, without constant texts of the template."""
    return [text for place, text in placed_blocks(top) if not constants or text_code(place.path, text) not in constants]


def layout_of(tree: Node) -> int:
    """A code for the containers near the root of a page."""
    stack, paths = [tree], set()
    while stack:
        node = stack.pop()
        paths.add(node.path)
        if node.depth < LAYOUT_DEPTH:
            stack.extend(c for c in _children(node) if c.tag not in INLINE and c.tag not in PIECES and c.tag not in VOID)
    return text_code(0, " ".join(map(str, sorted(paths))))


def _elements(top: Node) -> Iterator[Node]:
    stack = [top]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(p for p in reversed(node.parts) if isinstance(p, Node) and not p.skipped)


def _children(node: Node) -> list[Node]:
    return [p for p in node.parts if isinstance(p, Node) and not p.skipped]


def match_trees(one: Node, other: Node, limit: int = ALIGNED_NODES) -> list[tuple[Node, Node]]:
    """Pairs of nodes that a largest top-down, order-keeping matching of two trees aligns."""
    known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def weigh(a: Node, b: Node, depth: int) -> int:
        if a.step != b.step:
            return 0
        if (id(a), id(b)) in known:
            return known[id(a), id(b)][0]
        left, right = _children(a)[:limit], _children(b)[:limit]
        if depth > 100:
            left = right = []
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        took = {}
        for i, x in enumerate(left, 1):
            for j, y in enumerate(right, 1):
                own = best[i - 1][j - 1] + weigh(x, y, depth + 1)
                best[i][j] = max(best[i - 1][j], best[i][j - 1], own)
                took[i, j] = own == best[i][j] and own > best[i - 1][j - 1]
        chosen, i, j = [], len(left), len(right)
        while i and j:
            if took[i, j]:
                i, j = i - 1, j - 1
                chosen.append((i, j))
            elif best[i - 1][j] >= best[i][j - 1]:
                i -= 1
            else:
                j -= 1
        known[id(a), id(b)] = best[-1][-1] + 1, chosen[::-1]
        return best[-1][-1] + 1

    pairs = []
    if weigh(one, other, 0):
        stack = [(one, other)]
        while stack:
            a, b = stack.pop()
            pairs.append((a, b))
            left, right = _children(a), _children(b)
            stack.extend((left[i], right[j]) for i, j in known.get((id(a), id(b)), (0, []))[1])
    return pairs


def _own_text(node: Node) -> str:
    return " ".join(html.unescape("".join(p for p in node.parts if isinstance(p, str))).split())


def induce(pages: list[str]) -> int:
    """The path of the content element of pages of one layout; 0 if they don't tell."""
    trees = [parse(page) for page in dict.fromkeys(pages)]
    if len(trees) < 2:
        return 0
    first, seen = trees[0], {}
    for other in trees[1:]:
        for a, b in match_trees(first, other):
            seen.setdefault(id(a), (a, []))[1].append(_own_text(b))
    varying = {i: len(text) for i, (a, others) in seen.items() if (text := _own_text(a)) and any(o != text for o in others)}
    # The deepest element that holds nearly all of the varying text, and all headings that vary.
    content, total = first, sum(varying.values())
    while total:
        inside = [(sum(varying.get(id(n), 0) for n in _elements(c)), c) for c in _children(content) if c.tag not in INLINE]
        held, best = max(inside, key=lambda x: x[0], default=(0, None))
        if held < 0.9 * total or best.tag in PIECES or not _children(best):
            break
        if any(n.tag in HEADINGS and any(id(m) in varying for m in _elements(n)) for c in _children(content) if c is not best for n in _elements(c)):
            break
        content = best
    return content.path


def extract(page: str, content: int = 0, constants: frozenset[int] = frozenset()) -> str:
    """The main text of one page, read through its layout's wrapper.

    Blocks are joined by an empty line. A page that the wrapper
    doesn't fit is read from its own ``article`` or ``main``, else as a whole.
    """
    tree = parse(page)
    tops = [n for n in _elements(tree) if n.path == content] if content else []
    tops = tops or [n for n in _elements(tree) if n.tag in CONTENT]
    outer, inside = [], set()
    for node in tops:  # a content element inside another is read with it
        if id(node) not in inside:
            outer.append(node)
            inside.update(id(n) for n in _elements(node))
    return "\n\n".join(b for node in outer or [tree] for b in blocks(node, constants))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, digest, layout, places, texts) of each page; texts are the codes of those that may be template."""
    for batch in batches:
        layouts, places, texts = [], [], []
        for value in batch.column("html"):
            tree = parse(value.as_py())
            layouts.append(layout_of(tree))
            found = {text_code(place.path, text): text_code(place.path, "") for place, text in placed_blocks(tree) if not place.in_content}
            places.append(list(found.values()))
            texts.append(list(found))
        columns = [pa.array(layouts, pa.int64()), *(pa.array(c, pa.list_(pa.int64())) for c in (places, texts))]
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("digest"), *columns], names=["host", "digest", "layout", "places", "texts"])


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """(host, layout, content, constants) for each layout of each host.

    Copies of a page count once, and constant texts are counted over all pages.
    """
    pages = pages.where("html IS NOT NULL").select("host", F.xxhash64("html").alias("digest"), "html")
    described = map_texts(pages, _described, "host string, digest long, layout long, places array<long>, texts array<long>")
    found = F.struct("layout", F.arrays_zip("places", "texts").alias("texts"))
    different = staged(described.groupBy("host", "digest").agg(F.any_value(found).alias("found")).select("host", "digest", "found.*"), "page-layouts")
    texts = different.select("host", F.inline("texts"))
    counts = texts.groupBy("host", "places", "texts").agg(F.count(F.lit(1)).alias("seen")).where(F.col("seen") >= LEAST_PAGES)
    totals = different.select("host", F.explode(F.array_distinct("texts.places")).alias("places")).groupBy("host", "places").agg(F.count(F.lit(1)).alias("pages"))
    common = counts.join(totals, ["host", "places"]).where(F.col("seen") >= LEAST_SHARE * F.col("pages"))
    constants = common.groupBy("host").agg(F.collect_list("texts").alias("constants"))

    place = F.row_number().over(Window.partitionBy("host", "layout").orderBy("digest"))
    chosen = staged(different.select("host", "layout", "digest", place.alias("place")).where(F.col("place") <= SAMPLE_PAGES), "sampled-pages")
    sample = pages.join(chosen, ["host", "digest"]).groupBy("host", "layout", "place").agg(F.any_value("html").alias("html"))

    def wrap(rows: pd.DataFrame) -> pd.DataFrame:
        content = induce(rows.sort_values("place")["html"].tolist())
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "layout": [rows["layout"].iloc[0]], "content": [content]})

    contents = sample.groupBy("host", "layout").applyInPandas(wrap, "host string, layout long, content long")
    return contents.join(constants, "host", "left")


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars (code points).

    A null or empty html gives an empty text. Pages without a host are taken as
    one host's. Rows are read one by one: repeated rows and null ids come back as
    they are, and other columns are ignored.
    """
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.col("html").cast("string").alias("html"))
    wrappers = staged(induce_wrappers(rows), "wrappers")

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("layout", pa.array([layout_of(parse(v.as_py() or "")) for v in batch.column("html")], pa.int64()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, constants = batch.column("content").to_pylist(), batch.column("constants").to_pylist()
            texts = [extract(v.as_py() or "", contents[i] or 0, frozenset(constants[i] or ())) for i, v in enumerate(batch.column("html"))]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    # The wrappers are a written table: a small one is broadcast, a large one meets the pages in a shuffle.
    laid = map_texts(rows, lay, "page_id long, url string, host string, html string, layout long")
    wrapped = laid.join(wrappers, ["host", "layout"], "left").select("page_id", "url", "html", "content", "constants")
    return map_texts(wrapped, read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return extract_pages(table(spark, folder, "pages"))
