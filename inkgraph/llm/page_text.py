"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page's tree is aligned with that of a
reference page of its host by simple tree matching: matched nodes with equal
text are template, the rest varies. Votes of all pages of the host then choose
the content slot, the deepest section that holds nearly all varying text. The
main text of a page is the text of the article around that slot, title and lead
included, without the sections that are never content (menus, forms, adverts,
comments and so on) and without the blocks that most pages of the host repeat.
Where a page has no such slot, its ``article``, ``main`` or ``body`` is used.

Class names also describe the layout around the content, as in ``no-sidebar``,
and some sites wrap a whole page in a ``form``. So neither ever rules out a page's
``body``, ``main`` or ``article``, nor a section that holds most of its text. The
``header`` of an article holds its title and lead and is part of it. A heading that
many pages repeat stays where the text under it differs from page to page.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.llm.arrow_text import slices, texts_of
from inkgraph.session import cut_lineage, table

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(>|\Z)", re.DOTALL)
RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes")
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.IGNORECASE) for tag in RAW}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
SECTIONS = frozenset("html body div main article section td table tbody tr center".split())
NEVER = frozenset("head nav header footer aside button select option dialog menu template svg object canvas audio video".split()) | frozenset(RAW)
# Words in a class, id or role that name sections outside the main text.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs"
    " header masthead footer sidebar aside widget notice notices cookie cookies consent gdpr alert popup modal overlay subscribe subscription"
    " newsletter signup login comment comments reply replies respond disqus share sharing social related recommended".split()
)
UNLABELLED = frozenset("html body main article".split())  # never ruled out by a label
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption legend figcaption".split())
NUMBER = re.compile(r"\d+")
LABEL = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
BLOCK_STARTS = frozenset("p div ul ol li table section article header footer nav aside form h1 h2 h3 h4 h5 h6 pre blockquote main hr dl dt dd figure".split())

DEEPEST = 400  # levels of a tree; texts further down become siblings there, so that walking it needs a bounded stack

STRETCH = 100  # children matched at once; longer lists are matched stretch by stretch

REPEATS = 2  # pages besides the reference that must repeat a block; one alone may share a heading by chance

BROADCAST_BYTES = 16_000_000


class Node:
    __slots__ = ("tag", "label", "labelled", "boilerplate", "children", "text")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        values = [v.strip("\"'").lower() for v in LABEL.findall(attributes)]
        # Numbers in a class or id count items or pages and say nothing about the template.
        self.label = tag + "".join(f".{NUMBER.sub('0', v)}" for v in values)
        self.labelled = tag == "form" or tag not in UNLABELLED and tag not in NEVER and any(not LABELS.isdisjoint(re.split(r"[^a-z]+", v)) for v in values)
        self.boilerplate = tag in NEVER
        self.children: list[Node | str] = []
        self.text: str | None = None  # all text below, once asked for


def parse(page: str) -> Node:
    """The element tree of a page; unclosed and stray tags are mended as browsers do in the common cases."""
    root = Node("")
    stack, at = [root], 0
    while at < len(page):
        m = TAG.search(page, at)
        end = m.start() if m else len(page)
        if end > at:
            _add_text(stack, html.unescape(page[at:end]))
        if not m:
            break
        at = m.end()
        if not m[2] or not m[4]:  # a comment, a declaration, or a tag cut off by the end of the page
            continue
        tag = m[2].lower()
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in BLOCK_STARTS:
            _close(stack, ("li",) if tag == "li" else ("dt", "dd") if tag in ("dt", "dd") else (), ("p",))
        node = Node(tag, m[3])
        if tag == "header" and any(outer.tag == "article" for outer in stack):
            node.boilerplate = False
        if len(stack) <= DEEPEST:
            stack[-1].children.append(node)
        else:
            node.boilerplate |= stack[-1].boilerplate
            node.labelled = not node.boilerplate and (node.labelled or stack[-1].labelled)
        if tag in RAW:
            closing = RAW_END[tag].search(page, at)
            at = closing.start() if closing else len(page)
        elif tag not in VOID:
            stack.append(node)
    rule_out_labelled(root)
    return root


def rule_out_labelled(root: Node) -> None:
    """Make labelled sections boilerplate, except those that hold most of the page's text."""
    sizes: list[tuple[Node, int]] = []

    def size(node: Node) -> int:
        n = 0
        for child in node.children:
            if isinstance(child, str):
                n += len(child.strip())
            elif child.labelled or not child.boilerplate:
                n += size(child)
        if node.labelled:
            sizes.append((node, n))
        return n

    total = size(root)
    for node, n in sizes:
        node.boilerplate = 2 * n <= total


def _add_text(stack: list[Node], text: str) -> None:
    if len(stack) <= DEEPEST:
        stack[-1].children.append(text)
        return
    piece = Node(stack[-1].tag)
    piece.boilerplate, piece.labelled = stack[-1].boilerplate, stack[-1].labelled
    piece.children.append(text)
    stack[DEEPEST - 1].children.append(piece)


def _close(stack: list[Node], siblings: tuple[str, ...], always: tuple[str, ...]) -> None:
    """Close an open paragraph, or an open item of the same list, before a new block."""
    for i in range(len(stack) - 1, 0, -1):
        tag = stack[i].tag
        if tag in siblings or tag in always:
            del stack[i:]
            return
        if tag not in INLINE and not (siblings and tag == "p"):
            return


def main_text(node: Node) -> str:
    """Text below a node without boilerplate; one space for white space and between blocks."""
    pieces: list[str] = []

    def walk(node: Node) -> None:
        for child in node.children:
            if isinstance(child, str):
                pieces.append(child)
            elif not child.boilerplate:
                inline = child.tag in INLINE
                if not inline:
                    pieces.append(" ")
                walk(child)
                if not inline:
                    pieces.append(" ")

    walk(node)
    return " ".join("".join(pieces).split())


def elements(node: Node) -> list[Node]:
    return [c for c in node.children if isinstance(c, Node) and not c.boilerplate and c.tag not in INLINE and c.tag not in VOID]


def match(a: Node, b: Node, pairs: list[tuple[Node, Node]]) -> int:
    """Simple tree matching: size of the largest order-preserving match of two trees with equal roots.

    ``pairs`` gets the matched nodes. Equal childless nodes at the start and end
    of both lists of children always belong to a largest match, so long runs of
    paragraphs cost linear time. Where long lists differ in between, they are cut
    into stretches at the same shares of their lengths and these are matched in
    turn, which also costs linear time but may leave out pairs across the cuts.
    """
    if a.label != b.label:
        return 0
    pairs.append((a, b))
    left, right = elements(a), elements(b)
    if not left or not right:
        return 1
    same = 0
    for end in (0, -1):
        n, step = 0, 1 if end == 0 else -1
        while n < min(len(left), len(right)) and _equal_leaves(left[end + n * step], right[end + n * step]):
            pairs.append((left[end + n * step], right[end + n * step]))
            n += 1
        left, right = (left[n:], right[n:]) if end == 0 else (left[: len(left) - n], right[: len(right) - n])
        same += n
    parts = -(-max(len(left), len(right)) // STRETCH)
    for k in range(parts):
        x, y = (side[len(side) * k // parts : len(side) * (k + 1) // parts] for side in (left, right))
        same += _match_lists(x, y, pairs)
    return 1 + same


def _match_lists(left: list[Node], right: list[Node], pairs: list[tuple[Node, Node]]) -> int:
    """Size of the largest order-preserving match of two lists of trees."""
    found: dict[tuple[int, int], tuple[int, list]] = {}
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            below: list[tuple[Node, Node]] = []
            size = match(x, y, below)
            found[i, j] = size, below
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size)
    i, j = len(left), len(right)
    while i and j:
        size, below = found[i - 1, j - 1]
        if size and best[i][j] == best[i - 1][j - 1] + size:
            pairs.extend(below)
            i, j = i - 1, j - 1
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return best[-1][-1]


def _equal_leaves(a: Node, b: Node) -> bool:
    return a.label == b.label and not elements(a) and not elements(b)


def sections(root: Node) -> dict[str, tuple[Node, str]]:
    """Single sections and the path of the section around each, by path; a section repeated under one parent is a record, not a slot."""
    found, queue = {}, [("", root)]
    while queue:
        path, node = queue.pop()
        inner = [c for c in elements(node) if c.tag in SECTIONS]
        labels = Counter(c.label for c in inner)
        for child in inner:
            if labels[child.label] == 1:
                found[f"{path}/{child.label}"] = child, path
                queue.append((f"{path}/{child.label}", child))
    return found


def blocks(root: Node) -> list[tuple[Node, int]]:
    """All elements without inner elements, each with a hash of its place in the tree."""
    found, queue = [], [(root, 0)]
    while queue:
        node, place = queue.pop()
        inner = elements(node)
        if inner:
            queue.extend((c, zlib.crc32(c.label.encode(), place)) for c in inner)
        else:
            found.append((node, place))
    return found


def block_id(place: int, text: str) -> int:
    return int.from_bytes(blake2b(f"{place} {text}".encode(), digest_size=8).digest(), "big", signed=True)


def compare(page: Node, reference: Node) -> tuple[list[tuple[str, int]], set[int]]:
    """(path, characters that differ from the reference) for each section of the page, and the ids of its blocks that do not differ."""
    pairs: list[tuple[Node, Node]] = []
    match(page, reference, pairs)
    constant = {id(a): text for a, b in pairs if not elements(a) and (text := main_text(a)) == main_text(b)}

    def varying(node: Node) -> int:
        if id(node) in constant:
            return 0
        inner = elements(node)
        own = len(main_text(node)) if not inner else sum(len(c.strip()) for c in node.children if isinstance(c, str))
        return own + sum(map(varying, inner))

    same = {block_id(place, constant[id(node)]) for node, place in blocks(page) if constant.get(id(node))}
    return [(path, varying(node)) for path, (node, _) in sections(page).items()], same


def content_slot(root: Node, slot: str | None) -> Node:
    """The article around the section at a path, else the page's article, main or body, else the page."""
    found = sections(root)
    if slot in found:
        around, path = [], slot
        while path:
            node, path = found[path]
            around.append(node)
        articles = [node for node in around if node.tag == "article"]
        # Without an article element, an article begins with its title.
        return next(iter(articles), None) or next((node for node in around if node.tag == "main" or _has_title(node)), around[0])
    for tag in ("article", "main", "body"):
        for node, _ in found.values():
            if node.tag == tag:
                return node
    return root


def _has_title(node: Node) -> bool:
    return any(child.tag == "h1" or _has_title(child) for child in elements(node))


def _without_headings(root: Node, repeated: list[Node]) -> list[Node]:
    """``repeated`` without the headings that stand right before something that is not."""
    same, kept, queue = set(map(id, repeated)), set(), [root] if repeated else []
    while queue:
        inner = elements(queue.pop())
        kept.update(id(x) for x, y in zip(inner, inner[1:]) if x.tag in HEADINGS and id(x) in same and id(y) not in same)
        queue.extend(inner)
    return [node for node in repeated if id(node) not in kept]


def page_content(page: str, slot: str | None, template: frozenset[int]) -> str:
    """Main text of a page, given its host's slot and the ids of the blocks that the host repeats."""
    root = parse(page)
    repeated = [node for node, place in blocks(root) if block_id(place, main_text(node)) in template] if template else []
    repeated = _without_headings(root, repeated)
    if repeated:
        for node in repeated:
            node.boilerplate, node.labelled = True, False
        rule_out_labelled(root)
    text = main_text(content_slot(root, slot))
    # A page of nothing but repeated blocks, such as one of many copies, keeps them.
    return text if text or not repeated else page_content(page, slot, frozenset())


def _for_join(per_host: DataFrame, n_bytes: Column) -> DataFrame:
    """A stored table of one row per host: sent to every task if measured small, so that pages stay where they are."""
    size = per_host.agg(F.sum(F.coalesce(n_bytes, F.lit(0)) + F.octet_length("host") + 64)).first()[0] or 0
    return F.broadcast(per_host) if size <= BROADCAST_BYTES else per_host


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html", share: float = 0.95) -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every row of ``pages``.

    A null or empty page has an empty text. Pages without a host form one
    group. Repeated rows each get a row; other columns are ignored.
    """
    rows = pages.select(key, url, page, F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"))
    reference = rows.where(F.length(page) > 0).groupBy("host").agg(F.min_by(page, F.xxhash64(url, key)).alias("reference"))
    reference = cut_lineage(reference)  # stored, so that a hot host's pages can be split in the join

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[str, Node] = {}
        for batch in slices(batches, page):
            counts: Counter[tuple[str, str | None, int | None]] = Counter()
            for host, text, sample in zip(*(texts_of(batch, c).to_pylist() for c in ("host", page, "reference"))):
                if host not in trees:
                    trees = {host: parse(sample)} if len(trees) > 100 else trees | {host: parse(sample)}
                varying, same = compare(parse(text), trees[host])
                for path, n in varying:
                    counts[host, path, None] += n
                if text and text != sample:
                    counts[host, None, None] += 1
                    for block in same:
                        counts[host, None, block] += 1
            hosts, paths, ids = zip(*counts) if counts else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(ids, pa.int64()), pa.array(counts.values(), pa.int64())], ["host", "path", "block", "n"])

    votes = rows.join(_for_join(reference, F.octet_length("reference")), "host").mapInArrow(voted, "host string, path string, block long, n long")
    votes = cut_lineage(votes.groupBy("host", "path", "block").agg(F.sum("n").alias("n")))
    is_path, is_block = F.col("path").isNotNull(), F.col("block").isNotNull()
    totals = votes.groupBy("host").agg(F.max(F.when(is_path, F.col("n"))).alias("most"), F.max(F.when(~is_path & ~is_block, F.col("n"))).alias("compared"))
    # What most pages share fits in a page, so only that is gathered per host.
    slot = F.when(is_path & (F.col("n") > 0) & (F.col("n") >= F.col("most") * share), F.struct(F.size(F.split("path", "/")), "path"))
    template = F.when(is_block & (F.col("n") >= REPEATS) & (2 * F.col("n") > F.col("compared")), F.col("block"))
    chosen = votes.join(totals, "host").groupBy("host").agg(F.max(slot).getField("path").alias("slot"), F.collect_list(template).alias("template"))
    slots = cut_lineage(chosen)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, page):
            slot, template = (batch.column(c).to_pylist() for c in ("slot", "template"))
            texts = [page_content(p, s, frozenset(t or ())) for p, s, t in zip(texts_of(batch, page).to_pylist(), slot, template)]
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column(url), pa.array(texts, pa.string())], [key, url, "text"])

    schema = f"`{key}` {pages.schema[key].dataType.simpleString()}, `{url}` string, text string"
    return rows.join(_for_join(slots, F.coalesce(F.octet_length("slot"), F.lit(0)) + 8 * F.size("template")), "host", "left").select(key, url, page, "slot", "template").mapInArrow(extracted, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_pages(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
