"""Main texts of web pages, by wrapper induction.

Pages of one host come from a few templates.  The trees of a host's pages are aligned
by simple tree matching and merged into one wrapper, whose leaves are slots for texts.
Texts that a slot repeats on nearly all pages belong to the template, and slots made of
links are menus; what varies is content.  Elements that say what they are (navigation,
footers, adverts, reader comments) are left out by name, which also serves
hosts with too few pages to compare.

Shapes are counted first, so a host is merged from its different shapes, in parts that
are merged again; the texts are compared by counting.  No task holds a host's pages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.checkpoints import pinned
from muster.llm.arrow import with_arrow_columns
from muster.llm.page_trees import Element, Shape, Text, merge, parse_page, slots

#: Elements that hold no article text, wherever they are.
APART = frozenset("aside dialog dir fieldset form menu nav option search select".split())
#: Elements that hold none outside an article; inside, they hold its title and notes.
APART_OUTSIDE = frozenset(["header", "footer"])
#: Words in class, id and role that mark such elements.
APART_WORDS = frozenset("""
ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent
contentinfo cookie cookies disclaimer discussion gdpr login menu modal nav navbar navigation newsletter notice notices
pager pagination popup promo promoted promotion recommended related replies reply respond share sharing sidebar signup
social sponsor sponsored subscribe subscription toolbar topbar widget widgets
""".split())
APART_WORDS_OUTSIDE = frozenset(["footer", "header", "masthead"])
#: Share of a host's different pages on which a text belongs to the template, and the least number of them.
TEMPLATE_SHARE = 0.9
TEMPLATE_PAGES = 5
#: Share of linked text that makes a slot outside articles a menu.
MENU_SHARE = 0.6
#: Parts in which a host's shapes are merged before the host.
MERGED_PARTS = 64
#: Wrappers up to this size together are sent to all tasks; beyond it, pages are joined by host.
SENT_BYTES = 32 << 20

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def host_of(url: Column) -> Column:
    """The host of an address in lower case, without credentials and port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _main(element: Element) -> bool:
    return element.tag in ("article", "main") or "main" in element.names.split()


def _holds_main(element: Element) -> bool:
    return _main(element) or any(_holds_main(child) for child in element.children if isinstance(child, Element))


def _apart(element: Element, inside: bool) -> bool:
    """Whether the element says that it isn't part of the article."""
    if element.tag in APART or (not inside and element.tag in APART_OUTSIDE):
        return True
    if not element.names:
        return False
    words = {word.lower() for word in _WORD.findall(element.names)}
    named = bool(words & APART_WORDS) or (not inside and bool(words & APART_WORDS_OUTSIDE))
    return named and (inside or not _holds_main(element))


def _texts(element: Element, path: tuple = (), inside: bool = False) -> Iterator[tuple[tuple, Text, bool]]:
    """(path in the page's shape, text, inside an article) of each block that may be content, in page order."""
    places = {shape: i for i, shape in enumerate(element.shape[1])}
    for child in element.children:
        at = (*path, places[child.shape])
        if isinstance(child, Text):
            yield at, child, inside
        elif not _apart(child, inside):
            yield from _texts(child, at, inside or _main(child))


def _candidates(page: Element) -> list[tuple[tuple, Text, bool]]:
    """The blocks of the page's articles or, if it marks none, all that may be content."""
    found = list(_texts(page))
    return [block for block in found if block[2]] or found


def _tree(text: str) -> Shape:
    def build(node: list) -> Shape:
        return node[0], tuple(map(build, node[1]))

    return build(json.loads(text))


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


class _Slots:
    """Looks up the slots of pages; pages of one shape share the answer."""

    def __init__(self) -> None:
        self.trees: dict[str, Shape] = {}
        self.known: dict[tuple[str, Shape], dict] = {}

    def __call__(self, page: Element, wrapper: str) -> dict:
        if len(self.known) > 10_000:
            self.trees, self.known = {}, {}
        if wrapper not in self.trees:
            self.trees[wrapper] = _tree(wrapper)
        key = (wrapper, page.shape)
        if key not in self.known:
            self.known[key] = slots(page.shape, self.trees[wrapper])
        return self.known[key]


def _merge_sorted(shapes: DataFrame, keys: list[str]) -> DataFrame:
    """One wrapper per combination of ``keys``, merged as rows stream by, from the most common shape on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tree, pages = None, None, 0
        for batch in batches:
            for host, part, wrapper, n in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if current != (host, part):
                    if tree:
                        yield out(current, tree, pages)
                    current, tree, pages = (host, part), _tree(wrapper), 0
                tree, pages = merge(tree, _tree(wrapper)), pages + n
        if tree:
            yield out(current, tree, pages)

    def out(key: tuple, tree: Shape, pages: int) -> pa.RecordBatch:
        row = {"host": key[0], "part": 0, "wrapper": json.dumps(tree, ensure_ascii=False), "pages": pages}
        return pa.RecordBatch.from_pylist([row], pa.schema(
            [("host", pa.string()), ("part", pa.int32()), ("wrapper", pa.string()), ("pages", pa.int64())]
        ))

    rows = shapes.select("host", "part", "wrapper", "pages").repartition(*keys)
    return rows.sortWithinPartitions("host", "part", F.desc("pages"), "wrapper").mapInArrow(run, rows.schema)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from pages (host, html)."""
    def shapes(batch: pa.RecordBatch) -> list[pa.Array]:
        trees = [json.dumps(parse_page(source or "").shape, ensure_ascii=False) for source in batch.column(1).to_pylist()]
        return [pa.array(trees, pa.string())]

    counted = with_arrow_columns(pages.select("host", "html"), "wrapper string", shapes).groupBy("host", "wrapper").agg(
        F.count(F.lit(1)).alias("pages")
    )
    parts = counted.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(MERGED_PARTS)).cast("int"))
    return _merge_sorted(_merge_sorted(parts, ["host", "part"]), ["host"]).select("host", "wrapper")


def _with_host_rows(pages: DataFrame, rows: DataFrame, size: Column) -> DataFrame:
    small = rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0] <= SENT_BYTES
    return pages.join(F.broadcast(rows) if small else rows, "host", "left")


def find_templates(pages: DataFrame) -> DataFrame:
    """(host, template, menus) from pages (host, html, wrapper).

    ``template``: hashes of the texts that belong to the host's template, with their
    slots; ``menus``: slots of links.  Copies of an article count once, so a text that
    is on many pages only as they are copies is no template: pages are told apart by their two longest blocks.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_of = _Slots()
        for batch in batches:
            rows = []
            for host, source, wrapper in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                page = parse_page(source or "")
                at = slot_of(page, wrapper)
                found = {}
                for path, text, inside in _candidates(page):
                    found.setdefault((at.get(path, -1), text.text), (0 if inside else text.linked, len(text.text)))
                longest = sorted({text for _, text in found}, key=lambda t: (-len(t), t))[:2]
                rows.append((host, -2, 0, _hash("\n\n".join(longest)), 0, 0))
                for (slot, text), (linked, length) in found.items():
                    others = "\n\n".join(t for t in longest if t != text)
                    rows.append((host, slot, _hash(text), _hash(others), linked, length))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "slot", "text", "page", "linked", "length"]
            )

    seen = pages.select("host", "html", "wrapper").mapInArrow(
        blocks, "host string, slot int, text bigint, page bigint, linked bigint, length bigint"
    )
    texts = pinned(seen.groupBy("host", "slot", "text").agg(
        F.count_distinct("page").alias("pages"), F.sum("linked").alias("linked"), F.sum("length").alias("length")
    ))
    hosts = texts.where("slot = -2").select("host", F.col("pages").alias("host_pages")).where(F.col("host_pages") >= TEMPLATE_PAGES)
    often = texts.where((F.col("slot") != -2) & (F.col("pages") >= TEMPLATE_PAGES)).join(hosts, "host")
    template = often.where(F.col("pages") >= TEMPLATE_SHARE * F.col("host_pages")).groupBy("host").agg(
        F.collect_list(F.struct("slot", "text")).alias("template")
    )
    menus = texts.where("slot >= 0").groupBy("host", "slot").agg(F.sum("linked").alias("linked"), F.sum("length").alias("length"))
    menus = menus.where(F.col("linked") >= MENU_SHARE * F.col("length")).groupBy("host").agg(F.collect_set("slot").alias("menus"))
    return template.join(menus, "host", "full")


def main_texts(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``text``: the article without menus, page headers and footers, notices, adverts and comments.

    Blocks come in page order, joined by empty lines; inside a block white space is
    one space and character references are decoded.  A null or empty page, or one
    without content, has an empty text.  Pages without an address count as one host.
    Repeated pages are all kept.  All other columns stay as they are; one called as the
    new column is replaced.
    """
    known = pages.select(host_of(F.col(url)).alias("host"), F.col(html).cast("string").alias("html"))
    wrappers = pinned(induce_wrappers(known))
    templates = find_templates(_with_host_rows(known, wrappers, F.octet_length("wrapper")))
    models = pinned(wrappers.join(templates, "host", "left"))
    size = F.octet_length("wrapper") + 12 * F.coalesce(F.size("template"), F.lit(0)) + 4 * F.coalesce(F.size("menus"), F.lit(0))

    kept = [c for c in pages.columns if c.lower() != text.lower()]
    rows = pages.select(host_of(F.col(url)).alias("host"), F.col(html).cast("string").alias("html"), F.struct(*kept).alias("row"))
    joined = _with_host_rows(rows, models, size).select("row", "html", "wrapper", "template", "menus")
    slot_of = _Slots()

    def extract(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = []
        for source, wrapper, template, menus in zip(*[batch.column(i).to_pylist() for i in range(1, 5)], strict=True):
            page = parse_page(source or "")
            at = slot_of(page, wrapper)
            fixed, links = {(t["slot"], t["text"]) for t in template or []}, set(menus or [])
            blocks = [(at.get(path, -1), block.text) for path, block, _ in _candidates(page)]
            texts.append("\n\n".join(b for slot, b in blocks if slot not in links and (slot, _hash(b)) not in fixed))
        return [pa.array(texts, pa.string())]

    return with_arrow_columns(joined, "main_text string", extract).select("row.*", F.col("main_text").alias(text))
