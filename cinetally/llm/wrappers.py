"""Main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a regular expression without unions over elements and text. The first page of a
host is its own wrapper; every further page is aligned with it. Where the two differ, an element
becomes optional, or repeated if it stands next to an equal one, and text becomes a slot. Each
slot remembers how much text it has held, on how many pages, and whether all of them say the same. The slots of the
article are the main text of a page. On a page without one, they are those of the element that
usually holds the most running text that varies from page to page, among the page's own elements, as pages of a host can differ in layout.

Wrappers align with each other as pages do, so each task infers its own and they are
joined afterwards.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.shared import text_slices

#: Deeper elements count as part of the one around them, unless they tell an article from its surroundings.
DEPTH = 60
#: Stands for text that isn't the same on all pages.
VARIES = -1
#: Partial wrappers of a host that one task joins.
FAN = 64

#: A comment, an element whose content isn't text, a tag, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Numbers to leave out of an id or role, and of a class.
NUMBERS = (re.compile(r"[0-9]+"), re.compile(r"[0-9]{3,}"))

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
#: Elements that end where the next one like them begins.
SELF_CLOSING = set("p li dt dd tr td th option".split())

NOT_TEXT = set("head title nav footer aside form button select iframe object menu dialog".split())
#: Words in class names, ids and roles of what surrounds an article.
NOT_MAIN = re.compile(
    r"(?:^|[-_.\s])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|widget)(?=$|[-_.\s\d])"
)
ARTICLE = re.compile(r"^article\b|[.\s](?:article|post|entry|story)[-_]?(?:body|content|text)\b")


def key_of(name: str, rest: str) -> str:
    """An element's name with its classes, id and role, without the numbers that differ from page to page.

    Short numbers stay in classes, where they tell kinds of elements apart.
    """
    found = ATTRIBUTE.findall(rest) if "=" in rest else []
    names = " ".join(NUMBERS[kind.lower() == "class"].sub("", "".join(value)) for kind, *value in found)
    return f"{name}.{names.lower()}" if names else name


def surrounds(key: str) -> bool:
    """Whether an element stands around the main text."""
    name, _, classes = key.partition(".")
    return name in NOT_TEXT or bool(NOT_MAIN.search(classes))


def is_article(key: str) -> bool:
    return bool(ARTICLE.search(key.replace(".", " ", 1)))


def has_level(key: str, path: list[str]) -> bool:
    """Whether an element gets a level of its own: below `DEPTH`, only an article and surroundings do, once each."""
    deep = path[DEPTH:]
    return len(path) < DEPTH or not any(map(surrounds, deep)) and (surrounds(key) or (not deep and is_article(key)))


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The text of a page in order, each piece with the keys of the elements around it.

    Pieces of one block follow each other; an empty piece stands where a block begins or ends.
    """
    path: list[str] = []
    #: Names of the open elements and whether each has a level in the path.
    opened: list[tuple[str, bool]] = []
    count: Counter[str] = Counter()
    at = 0

    def close(name: str) -> None:
        last = ""
        while last != name:
            last, level = opened.pop()
            count[last] -= 1
            if level:
                path.pop()

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            yield tuple(path), page[at : mark.start()]
        at = mark.end()
        name = (mark["name"] or "").lower()
        if not name or name in INLINE:
            continue
        yield tuple(path), ""
        if name in VOID:
            continue
        if mark["end"]:
            if count[name]:
                close(name)
            continue
        if name in SELF_CLOSING and opened and opened[-1][0] == name:
            close(name)
        key = key_of(name, mark["rest"])
        level = has_level(key, path)
        opened.append((name, level))
        count[name] += 1
        if level:
            path.append(key)
    if at < len(page):
        yield tuple(path), page[at:]


def wrapper_of(page: str) -> list:
    """A page as a wrapper: [key, mark, characters of text, children, pages, hash of the text]; mark is "", "?", "+" or "*"."""
    root: list = ["", "", 0, [], 1, 0]
    open_path: tuple[str, ...] = ()
    elements = [root]
    for path, text in blocks(page):
        if path != open_path:
            same = next((n for n, (a, b) in enumerate(zip(path, open_path, strict=False)) if a != b), min(len(path), len(open_path)))
            del elements[same + 1 :]
            for key in path[same:]:
                elements.append([key, "", 0, [], 1, 0])
                elements[-2][3].append(elements[-1])
            open_path = path
        text = text.strip()
        elements[-1][2] += len(text)
        elements[-1][5] = crc32(text.encode("utf-8", "replace"), elements[-1][5])
    return on_one_page(folded(root))


def on_one_page(element: list) -> list:
    """The element with a page count of one, however often it is repeated."""
    return [*element[:3], [on_one_page(child) for child in element[3]], 1, element[5]]


def folded(element: list) -> list:
    """The element with equal neighbours joined into repeated groups."""
    children: list[list] = []
    for child in map(folded, element[3]):
        if children and children[-1][0] == child[0]:
            said = crc32(b"%d" % child[5], children[-1][5])
            children[-1] = [*aligned(children[-1], child)[:5], said]
            children[-1][1] = "*" if "?" in children[-1][1] or "*" in children[-1][1] else "+"
        else:
            children.append(child)
    return [*element[:3], children, *element[4:]]


def aligned(one: list, other: list) -> list:
    """The wrapper that fits all that either of two wrappers with the same key fits."""
    left, right = one[3], other[3]
    children: list[list] = []
    matcher = SequenceMatcher(None, [c[0] for c in left], [c[0] for c in right], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            children += [aligned(x, y) for x, y in zip(left[a:b], right[c:d], strict=True)]
        else:
            children += [[x[0], "*" if x[1] in ("+", "*") else "?", *x[2:]] for x in left[a:b] + right[c:d]]
    marks = {one[1], other[1]}
    repeated, optional = marks & {"+", "*"}, marks & {"?", "*"}
    return [one[0], "*" if repeated and optional else "+" if repeated else "?" if optional else "", one[2] + other[2], children, one[4] + other[4],
            one[5] if one[5] == other[5] else VARIES]


def main_slots(wrapper: list) -> tuple[list[str], list[str]]:
    """The slots of articles, and all slots that can hold main text, as paths of keys joined by " > ".

    The latter are in the order of the running text that their elements hold on a page that has them: first
    of text that varies from page to page, then of all text, which decides if no text varies.
    """
    articles: set[str] = set()
    found: list[tuple[tuple[float, float], str]] = []

    def visit(element: list, path: tuple[str, ...], inside: bool) -> tuple[int, int]:
        """Notes the slots of an element that aren't surroundings; returns how much text, varying and all, stands right in it."""
        key, _, size, children, pages, said = element
        if surrounds(key) or (key.partition(".")[0] == "header" and not inside):
            return 0, 0
        inside = inside or is_article(key)
        varying, running = size if said == VARIES else 0, size
        for child in children:
            text = visit(child, (*path, child[0]), inside)
            if child[0].partition(".")[0] in ("p", "blockquote", "pre", "ul", "ol", "li"):
                varying, running = varying + text[0], running + text[1]
        slot = " > ".join(path)
        if inside:
            articles.add(slot)
        found.append(((varying / pages, running / pages), slot))
        return varying, running

    visit(wrapper, (), False)
    # The outermost of equals comes last; it also has the headings.
    ranked = sorted(reversed(found), key=lambda one: (-one[0][0], -one[0][1]))
    return sorted(articles), list(dict.fromkeys(slot for _, slot in ranked))


def main_text(page: str, articles: set[str], ranks: dict[str, int]) -> str:
    """The text of a page in its article, or else in the first element by rank that has text on it."""
    pieces = list(blocks(page))
    slots = {path: " > ".join(path) for path, _ in pieces}
    wanted = {path for path, slot in slots.items() if slot in articles}
    if not wanted:
        filled = {path for path, text in pieces if slots[path] in ranks and text.strip()}
        around = {path[:n] for path in filled for n in range(len(path) + 1)}
        main = min(around, key=lambda path: ranks[" > ".join(path)], default=None)
        wanted = {path for path, slot in slots.items() if main is not None and path[: len(main)] == main and slot in ranks}
    return " ".join(html.unescape("".join(text or " " for path, text in pieces if path in wanted)).split())


def with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1))
    return pages.withColumn("_host", host)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host of the pages, inferred from all of them: _host, wrapper (JSON)."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch["_host"].to_pylist(), batch["html"], strict=True):
                own = wrapper_of(page.as_py() or "")
                found[host] = aligned(found[host], own) if host in found else own
        part = TaskContext.get().partitionId()
        columns = [list(found), [json.dumps(own) for own in found.values()], [part] * len(found)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names
        )

    def join(group: pa.Table) -> pa.Table:
        wrapper = None
        for text in group["wrapper"]:
            own = json.loads(text.as_py())
            wrapper = own if wrapper is None else aligned(wrapper, own)
        return pa.table({"_host": group["_host"][:1], "wrapper": [json.dumps(wrapper)], "part": group["part"][:1]})

    names, schema = ["_host", "wrapper", "part"], "_host string, wrapper string, part long"
    partial = with_host(pages).select("_host", "html").mapInArrow(infer, schema)
    some = partial.groupBy("_host", (F.col("part") % FAN).alias("some")).applyInArrow(join, schema)
    return some.groupBy("_host").applyInArrow(join, schema).select("_host", "wrapper")


def extract(pages: DataFrame, column: str = "text") -> DataFrame:
    """The pages with their main text.

    White space within it is one space. A page without main text, and a null page, has an empty text. Pages
    with a null url or none with a host share one wrapper. Repeated rows and other columns stay.
    """

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [json.dumps(main_slots(json.loads(text.as_py()))) for text in batch["wrapper"]]
            yield pa.RecordBatch.from_arrays([batch["_host"], pa.array(found, pa.string())], ["_host", "_slots"])

    @F.arrow_udf("string")
    def read(page: pa.Array, slots: pa.Array) -> pa.Array:
        known: dict[str, tuple[set[str], dict[str, int]]] = {}
        texts: list[str] = []
        own = slots.to_pylist()
        for part in text_slices(page.to_pylist()):
            for text in part:
                host = own[len(texts)]
                if host not in known:
                    articles, ranked = json.loads(host)
                    known[host] = set(articles), {slot: n for n, slot in enumerate(ranked)}
                texts.append(main_text(text, *known[host]))
        return pa.array(texts, pa.string())

    chosen = infer_wrappers(pages).mapInArrow(slots, "_host string, _slots string")
    joined = with_host(pages).join(chosen, "_host", "left")
    return joined.withColumn(column, read("html", "_slots")).drop("_host", "_slots")
