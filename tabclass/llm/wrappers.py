"""The main text of web pages by wrappers: union-free regular expressions inferred for each host.

Pages of one host come from few templates.  A page is a stream of elements and texts.  The
streams of a host are aligned one after another with a common expression, its wrapper:

* an element that only some streams have becomes optional;
* where a stream goes back to an element that it had left, all elements since then become
  one repeated group;
* texts become slots, which remember whether their text ever differs.

An expression has each element once at each level, so its size follows the templates and
not the pages.  Tasks align their own pages first; then the tasks' wrappers are aligned in
groups of ``FAN_IN``, so that a host of any size spreads over all tasks.

The wrapper decides which slots hold the article: those in article or main elements, or else
in the part with most text, without slots of menus, adverts, notices, comments and the like,
without lists of links, and without texts that the host repeats on every page.

Defined results: null and empty pages have an empty text; pages without a host share one
wrapper; repeated rows give repeated results; an empty table gives no rows; other columns
are ignored.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.common import text_of
from tabclass.llm.markup import Stream
from tabclass.llm.words import slices
from tabclass.operators.lookup import broadcast_if_small
from tabclass.session import stored, table_path

#: Wrappers aligned by one task at a time.
FAN_IN = 64
#: A task passes its wrappers on when they hold this many slots together.
SLOTS_HELD = 200_000
#: A text is part of the template if it is the same on at least this many pages, and on all that have its slot.
TEMPLATE_PAGES = 5
#: A repeated slot with more than this share of link text is a menu.
MENU_LINKS = 0.8
#: The part with most text is narrowed down while an inner one holds at least this share of it.
DENSE = 0.8

# Elements that never hold article text.
DROPPED_ELEMENTS = frozenset("""aside button canvas datalist dialog footer head map menu nav noscript object select svg
template""".split())
# Words in the class, id or role of menus, adverts, notices, sidebars, footers and reader comments.
DROPPED_WORDS = frozenset("""ad ads advert adverts advertisement advertising alert aside breadcrumb breadcrumbs colophon
comment comments commentlist complementary consent contentinfo cookie cookies copyright disclaimer disqus footer form gdpr
hidden legal login menu modal nav navbar navigation newsletter notice notices overlay pager pagination paywall popup promo
promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe
subscription teaser toolbar widget widgets""".split())
# These are headers of pages, but may hold the title inside an article.
HEADERS = frozenset(["header", "masthead", "banner"])
MAIN_PARTS, ARTICLES = frozenset(["h1", "main"]), frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])


@dataclass
class Slot:
    """The texts that pages have at one place."""

    pages: int
    chars: int
    linked: int
    text: int | None  # a digest of the text that all pages have, None once two differ

    def add(self, other: Slot) -> None:
        self.pages += other.pages
        self.chars += other.chars
        self.linked += other.linked
        self.text = self.text if self.text == other.text else None


@dataclass
class Element:
    """An element of an expression; ``seen`` counts its occurrences, ``present`` the ones around it that have it."""

    name: str
    seen: int = 1
    present: int = 1
    slot: Slot | None = None
    level: list[Group] = field(default_factory=list)


@dataclass
class Group:
    """Elements that follow each other once or, if ``repeated``, again and again."""

    elements: list[Element]
    repeated: bool = False


def align(level: list[Group], stream: list[Group], same_page: bool) -> list[Group]:
    """The expression of both ``level`` and ``stream``.

    Walks along ``stream`` and keeps the place reached in ``level``.  What is new is inserted
    there.  Going back to an earlier place joins everything from there on to a repeated group.
    """
    placed: dict[tuple[int, int], list[Group]] = {(at, 0): [group] for at, group in enumerate(level)}
    where = {element.name: (at, 0) for at, group in enumerate(level) for element in group.elements}
    joined: list[tuple[tuple[int, int], tuple[int, int]]] = []
    reached = (-1, 0)
    for group in stream:
        known = [where[element.name] for element in group.elements if element.name in where]
        first = min(known, default=(reached[0], reached[1] + 1))
        reached = max([first, reached, *known])
        if first < reached:
            joined.append((first, reached))
        placed.setdefault(first, []).append(group)
        for element in group.elements:
            where.setdefault(element.name, first)
    joined.sort(reverse=True)
    result: list[Group] = []
    until = (-1, 0)  # where the repeated group ends that the last place belongs to
    for at in sorted(placed):
        inside = at <= until
        while joined and joined[-1][0] <= at:
            until = max(until, joined.pop()[1])
        if not inside:
            result.append(Group([]))
        for group in placed[at]:
            _merge(result[-1], group, same_page)
        result[-1].repeated |= inside
    return result


def _merge(into: Group, group: Group, same_page: bool) -> None:
    own = {element.name: element for element in into.elements}
    into.repeated |= group.repeated
    for element in group.elements:
        match = own.get(element.name)
        if match is None:
            own[element.name] = element
            into.elements.append(element)
            continue
        match.seen += element.seen
        if same_page:
            into.repeated = True
        else:
            match.present += element.present
        if element.slot and match.slot:
            match.slot.add(element.slot)
        match.slot = match.slot or element.slot
        match.level = align(match.level, element.level, False)


def page_expression(page: str) -> Element:
    """The expression of one page: its stream aligned with itself."""
    path, children = [Element("")], [[]]
    slots = []

    def opened(name: str) -> None:
        path.append(Element(name))
        children.append([])

    def closed() -> None:
        element = path.pop()
        element.level = align([], children.pop(), True)
        children[-1].append(Group([element]))

    def text(words: str, linked: int) -> None:
        slot = Slot(1, len(words), linked, len(words) << 32 | zlib.crc32(words.encode()))
        if path[-1].slot:
            path[-1].slot.add(slot)
        else:
            path[-1].slot = slot
            slots.append(slot)

    Stream(opened, closed, text, is_dropped).read(page)
    path[0].level = align([], children.pop(), True)
    for slot in slots:
        slot.pages = 1
    return path[0]


def combine(one: Element, other: Element) -> Element:
    """The expression of the pages of both."""
    both = Group([one])
    _merge(both, Group([other]), False)
    return one


def expression(element: Element) -> str:
    """The wrapper as text: ``#`` is a text slot; ``?``, ``+`` and ``*`` mark what can be missing, repeat or both."""
    parts = ["#"] if element.slot else []
    for group in element.level:
        own = [expression(inner) for inner in group.elements]
        if len(own) > 1:
            parts.append(f"({' '.join(inner + '?' for inner in own)})+")
        else:
            missing = group.elements[0].present < element.seen
            parts.append(own[0] + ("*" if missing and group.repeated else "?" * missing + "+" * group.repeated))
    inner = " ".join(parts)
    return f"{element.name}({inner})" if element.name else inner


# ---------------------------------------------------------------- which slots hold the article

def is_dropped(name: str) -> bool:
    tag, *words = name.split(".")
    return tag in DROPPED_ELEMENTS or (tag not in ("html", "body", "main") and not DROPPED_WORDS.isdisjoint([tag, *words]))


def _holds(element: Element, tags: frozenset[str]) -> bool:
    return any(inner.name.split(".")[0] in tags or _holds(inner, tags) for group in element.level for inner in group.elements)


@dataclass
class Place:
    """A slot with what lies around it."""

    path: str
    slot: Slot
    repeated: bool
    article: bool
    main: bool


def places(element: Element, path: str = "", repeated: bool = False, article: bool = False, main: bool = False
           ) -> Iterator[Place]:
    """The slots in ``element`` that can hold article text."""
    if element.slot:
        yield Place(path, element.slot, repeated, article, main)
    for group in element.level:
        for inner in group.elements:
            tag, *words = names = inner.name.split(".")
            # An element around the main heading may have any class, and whole pages may be a form.
            if tag in DROPPED_ELEMENTS or is_dropped(inner.name) and not _holds(inner, MAIN_PARTS):
                continue
            if not article and not HEADERS.isdisjoint(names) and not _holds(inner, ARTICLES):
                continue
            yield from places(inner, f"{path}/{inner.name}", repeated or group.repeated,
                              article or tag == "article" or tag != "body" and "article" in words,
                              main or "main" in names)


def _without_template(found: list[Place]) -> list[Place]:
    """``found`` without link lists and the host's repeated texts, unless that leaves nothing."""
    def heading(place: Place) -> bool:
        return not HEADINGS.isdisjoint(part.split(".")[0] for part in place.path.split("/"))

    kept = [p for p in found if heading(p) or not (p.repeated and p.slot.linked > MENU_LINKS * p.slot.chars)]
    varied = [p for p in kept if p.slot.text is None or p.slot.pages < TEMPLATE_PAGES or heading(p)]
    # Where most text is fixed, the pages are copies of each other.
    if 2 * sum(p.slot.chars for p in varied) > sum(p.slot.chars for p in kept):
        kept = varied
    return kept or found


def _densest(found: list[Place]) -> list[Place]:
    """The slots below the innermost element that still has most of the text and all of the main headings."""
    top = ""
    while True:
        inside = [p for p in found if p.path.startswith(top)]
        whole = sum(p.slot.chars - p.slot.linked for p in inside)
        shares: dict[str, int] = {}
        for p in inside:
            below = p.path[len(top):].split("/")
            if len(below) > 2:
                step = f"{top}/{below[1]}/"
                shares[step] = shares.get(step, 0) + p.slot.chars - p.slot.linked
        best = max(shares, key=lambda step: (shares[step], step), default=None)
        if best is None or shares[best] < DENSE * whole or any(
                "/h1" in p.path and not p.path.startswith(best) for p in inside):
            return inside
        top = best[:-1]


def main_slots(wrapper: Element) -> list[list[str]]:
    """Sets of slots that hold the article; a page's text is that of the first set it has text in."""
    found = list(places(wrapper))
    sets = [[p for p in found if p.article], [p for p in found if p.main], _densest(found), found]
    return [[p.path for p in _without_template(s)] for s in sets if s]


_sets = lru_cache(1_000)(json.loads)


def main_text(page: str, slots: str) -> str:
    """The texts of ``page`` in the first of these sets of slots (as JSON) that has any."""
    path, texts = [""], []

    def opened(name: str) -> None:
        path.append(f"{path[-1]}/{name}")

    Stream(opened, path.pop, lambda words, linked: texts.append((path[-1], words)), is_dropped).read(page)
    for wanted in _sets(slots):
        kept = [words for at, words in texts if at in wanted]
        if kept:
            return " ".join(kept)
    return ""


# ---------------------------------------------------------------- over tables

def _packed(element: Element) -> list:
    slot = element.slot and [element.slot.pages, element.slot.chars, element.slot.linked, element.slot.text]
    return [element.name, element.seen, element.present, slot,
            [[group.repeated, [_packed(inner) for inner in group.elements]] for group in element.level]]


def _unpacked(packed: list) -> Element:
    name, seen, present, slot, level = packed
    return Element(name, seen, present, slot and Slot(*slot),
                   [Group([_unpacked(inner) for inner in elements], repeated) for repeated, elements in level])


def _size(element: Element) -> int:
    return 1 + sum(_size(inner) for group in element.level for inner in group.elements)


WRAPPERS = "host string, part bigint, wrapper string"


def _rows(found: dict[str, Element], part: int) -> pa.RecordBatch:
    packed = [json.dumps(_packed(wrapper), ensure_ascii=False) for wrapper in found.values()]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([part] * len(found), pa.int64()),
                                       pa.array(packed, pa.string())], ["host", "part", "wrapper"])


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wrappers of the hosts that one task has pages of."""
    part = TaskContext.get().partitionId()
    found: dict[str, Element] = {}
    held = 0
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"]):
            own, name = page_expression(page.as_py()), host.as_py()
            held += _size(own)
            found[name] = combine(found[name], own) if name in found else own
            if held > SLOTS_HELD:
                yield _rows(found, part)
                found, held = {}, 0
    yield _rows(found, part)


def _align_group(key: tuple, table: pa.Table) -> pa.Table:
    wrapper = None
    for packed in sorted(table["wrapper"].to_pylist()):
        own = _unpacked(json.loads(packed))
        wrapper = combine(wrapper, own) if wrapper else own
    return pa.Table.from_batches([_rows({key[0].as_py(): wrapper}, key[1].as_py())])


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper): one wrapper for each host of ``pages`` (url, html), as JSON."""
    own = pages.select(host_of(pages["url"]).alias("host"), text_of(pages, "html").alias("html"))
    found = stored(own.mapInArrow(_read_pages, WRAPPERS), "wrappers")
    parts = found.agg(F.max("part")).first()[0] or 0
    while True:
        found = found.withColumn("part", F.floor(F.col("part") / FAN_IN))
        found = stored(found.groupBy("host", "part").applyInArrow(_align_group, WRAPPERS), "wrappers")
        parts //= FAN_IN
        if not parts:
            return found.select("host", "wrapper")


def read_wrappers(wrappers: DataFrame) -> DataFrame:
    """(host, expression, slots) of inferred wrappers: the expression as text, and the article's slots as JSON."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_unpacked(json.loads(packed)) for packed in batch["wrapper"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["host"], pa.array(map(expression, found), pa.string()),
                 pa.array([json.dumps(main_slots(w), ensure_ascii=False) for w in found], pa.string())],
                ["host", "expression", "slots"])
    return wrappers.mapInArrow(read, "host string, expression string, slots string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the article of every row of ``pages`` (page_id, url, html)."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "html"):
                texts = [main_text(page.as_py(), slots.as_py()) for page, slots in zip(piece["html"], piece["slots"])]
                yield pa.RecordBatch.from_arrays([piece["page_id"], piece["url"], pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    slots = stored(read_wrappers(infer_wrappers(pages)), "wrapper-slots").select("host", "slots")
    rows = pages.select("page_id", "url", text_of(pages, "html").alias("html"), host_of(pages["url"]).alias("host"))
    # Too many hosts to broadcast are joined by host, where Spark splits the pages of a large one.
    joined = rows.join(broadcast_if_small(slots), "host").select("page_id", "url", "html", "slots")
    return joined.mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page with its length."""
    found = extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
