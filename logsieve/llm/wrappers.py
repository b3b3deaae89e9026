"""Extract the main text of web pages with wrappers inferred per host.

The pages of a host come from a few templates. Aligning them one after another
gives a regular expression without alternatives: fixed tags, fixed texts and text
slots, groups that may be missing and groups that repeat. The wrapper shows which
element of the template holds the page's own text. Every page is cut there, and
elements whose text is the same on all pages of the host are left out.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import join_groups, sorted_runs

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+)>|<[!?/][^>]*>|[^<]+|<",
    re.IGNORECASE | re.DOTALL,
)
_NAME = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
_ASIDE_TAGS = frozenset("nav header footer aside form button select iframe svg head dialog menu".split())
_IN_LINES = frozenset("button select iframe svg".split())  # asides that don't break the line around them
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|"
    r"widget|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
_MAIN_TAGS = ("article", "main")
_MOST = 0.7  # of the text: what an element needs to count as the one that holds it
_DEEPEST = 150  # levels that a wrapper describes; the text below them counts to the last one
_HEADING = re.compile(r"h([1-6])(?:\.|$)", re.DOTALL)


@dataclass
class Element:
    """One element of a page or of a wrapper."""

    tag: str
    name: str = ""
    parts: list[Element | str] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    length: int = 0  # characters of text below it that vary or not, over all pages merged
    fixed: frozenset[int] = frozenset()  # of a whole page: keys of the elements whose text is the same on all pages merged

    @property
    def key(self) -> str:
        return f"{self.tag}.{self.name}" if self.name else self.tag

    @property
    def aside(self) -> bool:
        return self.tag in _ASIDE_TAGS or self.named_aside

    @property
    def named_aside(self) -> bool:
        return self.tag not in _ASIDE_TAGS and bool(self.name and _ASIDE_NAMES.search(self.name))

    @property
    def children(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element)]


def parse(page: str) -> Element:
    """The elements of a page; missing end tags are supplied and stray ones ignored."""
    root = Element("")
    open_ = [root]
    blocks = [0]  # for each open element, the place of the block that it is in
    depth = Counter()  # open elements by tag
    for m in _TOKEN.finditer(page):
        text = m.group(0)
        if not m["tag"]:
            if text[0] != "<" or text == "<":
                open_[-1].parts.append(text)
            continue
        tag = m["tag"].lower()
        closed = len(open_)
        if m["end"]:
            if not depth[tag]:
                continue
            closed = next(i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag)
        elif tag in _CLOSES_ITSELF and open_[blocks[-1]].tag == tag:
            closed = blocks[-1]
        depth.subtract(e.tag for e in open_[closed:])
        del open_[closed:], blocks[closed:]
        if m["end"]:
            continue
        element = Element(tag, " ".join(a or b or c for a, b, c in _NAME.findall(m["rest"])) if "=" in m["rest"] else "")
        open_[-1].parts.append(element)
        if tag not in _VOID and not m["rest"].endswith("/"):
            blocks.append(blocks[-1] if tag in _INLINE else len(open_))
            open_.append(element)
            depth[tag] += 1
    return root


def skeleton(element: Element, level: int = 1) -> Element:
    """A page as a first wrapper: block elements with the length of their own text, repeated neighbours folded."""
    own = Element(element.tag, element.name)
    if level == _DEEPEST:
        own.length = sum(len(line) for _, line in text_lines(element, held=frozenset()))
        return own
    for part in element.parts:
        if isinstance(part, str):
            own.length += len(part.strip())
        elif part.tag in _INLINE:
            inner = skeleton(part, level + 1)
            own.length += inner.length
            own.parts += inner.parts
        else:
            own.parts.append(skeleton(part, level + 1))
    own.parts = _folded(own.children)
    return own


def _folded(parts: list[Element]) -> list[Element]:
    out: list[Element] = []
    for part in parts:
        if out and out[-1].key == part.key:
            out[-1] = align(out[-1], part)
            out[-1].repeated = True
        else:
            out.append(part)
    return out


def align(a: Element, b: Element) -> Element:
    """Align two wrappers of one element; what only one of them has becomes optional."""
    out = Element(a.tag, a.name, [], a.optional or b.optional, a.repeated or b.repeated, a.length + b.length, a.fixed & b.fixed)
    left, right = a.children, b.children
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            same = left[i].key == right[j].key
            best[i][j] = best[i + 1][j + 1] + 1 if same else max(best[i + 1][j], best[i][j + 1])
    i = j = 0
    while i < len(left) or j < len(right):
        if i < len(left) and j < len(right) and left[i].key == right[j].key:
            out.parts.append(align(left[i], right[j]))
            i, j = i + 1, j + 1
        elif j == len(right) or i < len(left) and best[i + 1][j] >= best[i][j + 1]:
            left[i].optional = True
            out.parts.append(left[i])
            i += 1
        else:
            right[j].optional = True
            out.parts.append(right[j])
            j += 1
    out.parts = _folded(out.children)
    return out


def holders(wrapper: Element) -> frozenset[str]:
    """Keys of elements that hold the article, although their names are those of asides."""
    found: set[str] = set()
    total: dict[int, int] = {}

    def measure(e: Element) -> int:
        total[id(e)] = 0 if e.tag in _ASIDE_TAGS else e.length + sum(map(measure, e.children))
        return total[id(e)]

    def search(e: Element, tags: tuple[str, ...]) -> bool:
        """Look for elements around these tags, or without tags for those with most of the text."""
        if e.tag in _ASIDE_TAGS:
            return False
        inside = any([search(c, tags) for c in e.children])
        holds = inside or (e.tag in tags if tags else total[id(e)] > _MOST * total[id(wrapper)])
        if holds and e.named_aside:
            found.add(e.key)
        return holds

    measure(wrapper)
    if not search(wrapper, _MAIN_TAGS):
        search(wrapper, ())
    return frozenset(found)


def main_element(wrapper: Element, held: frozenset[str] = frozenset()) -> str:
    """Key of the element that holds the pages' own text.

    A template's article or main element if it has one, else the deepest
    element that still holds most of the text outside menus and the like.
    """
    total: dict[int, int] = {}

    def measure(e: Element) -> int:
        total[id(e)] = 0 if e.aside and e.key not in held else e.length + sum(map(measure, e.children))
        return total[id(e)]

    def named(e: Element) -> Iterator[Element]:
        if not e.aside or e.key in held:
            if e.tag in _MAIN_TAGS:
                yield e
            for child in e.children:
                yield from named(child)

    measure(wrapper)
    if marked := list(named(wrapper)):
        return max(marked, key=lambda e: (total[id(e)], e.tag == "article")).key
    here = wrapper
    while True:
        inner = max((c for c in here.children if not c.repeated), key=lambda c: total[id(c)], default=None)
        if inner is None or inner.tag in ("p", "table", "ul", "ol") or total[id(inner)] <= _MOST * total[id(here)]:
            return here.key
        here = inner


def pack(e: Element) -> list:
    return [e.tag, e.name, e.optional, e.repeated, e.length, [pack(c) for c in e.children], sorted(e.fixed)]


def unpack(v: list) -> Element:
    return Element(v[0], v[1], [unpack(c) for c in v[5]], *v[2:5], frozenset(v[6]))


def element_texts(lines: list[tuple[str, str]]) -> dict[str, int]:
    """A key for the text of all elements of one kind, by element."""
    texts: dict[str, list[str]] = {}
    for element, line in lines:
        texts.setdefault(element, [element]).append(line)
    return {element: xxhash.xxh64_intdigest("\n".join(parts)) >> 1 for element, parts in texts.items()}


def text_lines(page: Element, key: str | None = None, held: frozenset[str] | None = None) -> list[tuple[str, str]]:
    """(element, line) for each block of the elements with this key; of the whole page where it has none.

    Asides are left out, except those ``held``; without ``held`` all text counts.
    """
    blocks: list[tuple[str, list[str]]] = [("", [])]

    def aside(e: Element) -> bool:
        return held is not None and e.aside and e.key not in held

    def read(top: Element) -> None:
        todo: list[tuple[Element | str | None, str]] = [(top, "")]
        while todo:
            part, around = todo.pop()
            if part is None:
                blocks.append((around, []))
            elif isinstance(part, str):
                blocks[-1][1].append(part)
            elif aside(part):
                if part.tag not in _INLINE | _IN_LINES:
                    blocks.append((around, []))
            else:
                if part.tag == "br":
                    blocks[-1][1].append(" ")
                if part.tag not in _INLINE:
                    blocks.append((part.key, []))
                    todo.append((None, around))
                    around = part.key
                todo += [(p, around) for p in reversed(part.parts)]

    found, ahead = False, [page]
    while ahead and key is not None:
        e = ahead.pop()
        if e.key == key:
            read(e)
            found = True
        elif not aside(e):
            ahead += reversed(e.children)
    if not found:
        read(page)
    lines = ((element, " ".join(html.unescape("".join(b)).split())) for element, b in blocks)
    return [(element, line) for element, line in lines if line]


def own_lines(lines: list[tuple[str, str]], same: set[str]) -> list[str]:
    """Lines outside the elements in ``same``, and the headings of these lines, which pages may share."""
    kept = []
    below = [False] * 7  # for each level of headings: whether the section that ends here has own lines
    for element, line in reversed(lines):
        heading = _HEADING.match(element)
        level = int(heading[1]) if heading else 7
        keep = element not in same or level < 7 and below[level]
        if keep:
            kept.append(line)
            below[:level] = [True] * min(level, 7)
        below[level:] = [False] * (7 - level)
    return kept[::-1]


def main_text(page: Element, key: str, held: frozenset[str] = frozenset(), fixed: frozenset[int] = frozenset()) -> str:
    """The page's own text: the lines of its main element outside elements with a fixed text.

    A heading stays with the text below it, also where all pages have the same
    one. Where most of the text is fixed, the pages are copies of one article,
    and all lines stay.
    """
    found = text_lines(page, key, held)
    same = {element for element, text in element_texts(found).items() if text in fixed}
    lines, own = [line for _, line in found], own_lines(found, same)
    return "\n".join(own if 2 * sum(map(len, own)) >= sum(map(len, lines)) else lines)


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, n_pages, main, held, fixed): the element with the main text of each host's pages, and what to keep and drop in it.

    Every page takes part. Each task folds the pages of a host that it reads
    into one wrapper, so few rows per host travel, however many pages it has.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, Element] = {}
            count = Counter(batch.column("host").to_pylist())
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                parsed = parse(page.as_py() or "")
                one = skeleton(parsed)
                one.fixed = frozenset(element_texts(text_lines(parsed)).values())
                known[host] = align(known[host], one) if host in known else one
            columns = [pa.array([json.dumps(pack(e)) for e in known.values()]), pa.array([count[host] for host in known])]
            yield pa.record_batch([pa.array(list(known)), *columns], names=["host", "wrapper", "n_pages"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_runs(batches, ["host"]):
            whole = None
            for text in group.column("wrapper"):
                one = unpack(json.loads(text.as_py()))
                whole = one if whole is None else align(whole, one)
            held = holders(whole)
            n_pages = pa.array([sum(group.column("n_pages").to_pylist())])
            columns = [n_pages, pa.array([main_element(whole, held)]), pa.array([sorted(held)], pa.list_(pa.string())), pa.array([sorted(whole.fixed)], pa.list_(pa.int64()))]
            yield pa.record_batch([group.column("host")[:1].combine_chunks(), *columns], names=["host", "n_pages", "main", "held", "fixed"])

    parts = pages.select(_host().alias("host"), "html").mapInArrow(fold, "host string, wrapper string, n_pages long")
    parts = parts.repartition("host").sortWithinPartitions("host")
    return parts.mapInArrow(choose, "host string, n_pages long, main string, held array<string>, fixed array<long>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: (page_id, url, text).

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Pages
    without a host share one wrapper. Null and empty pages give an empty text,
    and repeated rows are extracted each.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("html"), *(batch.column(c).to_pylist() for c in ("main", "held", "fixed")), strict=True)
            texts = [main_text(parse(page.as_py() or ""), main, frozenset(held), frozenset(fixed)) for page, main, held, fixed in rows]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    # Wrappers of hosts with many pages go to the pages, so that no host's pages have to meet in one task.
    joined = join_groups(pages.select("page_id", "url", "html", _host().alias("host")), infer_wrappers(pages), "host", pages.count(), "n_pages")
    return joined.select(F.col("page_id").cast("long"), "url", "html", "main", "held", "fixed").mapInArrow(cut, "page_id long, url string, text string")
