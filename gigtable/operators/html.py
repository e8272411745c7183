"""Field extraction from stored HTML pages, run on the executors in Arrow batches.

Pages are parsed with the standard library's ``html.parser`` into a flat node list (tag,
attributes, parent, descendant range, text range), which is enough for the selectors listing
sites need: find the n-th descendant by tag and attributes, step to the next matching sibling,
and take an element's text or an attribute. Text is all descendant text joined with nothing in
between, entities decoded, untrimmed; script, style and comment contents are never elements
or text. Unclosed tags are closed by the nearest enclosing end tag; stray end tags are ignored.

The module pickles by value, so executors need nothing installed beyond the standard library
and pyarrow.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW_TEXT = frozenset(("script", "style"))


class _Page(HTMLParser):
    """Flat document: node i has tag, attrs, parent, end (first node index after its subtree),
    and its text as chunks[t0[i]:t1[i]]."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag: list[str] = []
        self.attrs: list[dict] = []
        self.parent: list[int] = []
        self.end: list[int] = []
        self.t0: list[int] = []
        self.t1: list[int] = []
        self.chunks: list[str] = []
        self.stack: list[int] = []
        self.raw = 0
        self.feed(html)
        self.close()
        while self.stack:
            self._pop()

    def _open(self, tag: str, attrs) -> int:
        i = len(self.tag)
        self.tag.append(tag)
        self.attrs.append({k: (v if v is not None else "") for k, v in attrs})
        self.parent.append(self.stack[-1] if self.stack else -1)
        self.end.append(-1)
        self.t0.append(len(self.chunks))
        self.t1.append(-1)
        return i

    def _pop(self) -> None:
        i = self.stack.pop()
        self.end[i] = len(self.tag)
        self.t1[i] = len(self.chunks)
        if self.tag[i] in _RAW_TEXT:
            self.raw -= 1

    def handle_starttag(self, tag, attrs):
        i = self._open(tag, attrs)
        if tag in _VOID:
            self.end[i], self.t1[i] = i + 1, len(self.chunks)
            return
        self.stack.append(i)
        if tag in _RAW_TEXT:
            self.raw += 1

    def handle_startendtag(self, tag, attrs):
        i = self._open(tag, attrs)
        self.end[i], self.t1[i] = i + 1, len(self.chunks)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.tag[self.stack[depth]] == tag:
                while len(self.stack) > depth:
                    self._pop()
                return

    def handle_data(self, data):
        if not self.raw:
            self.chunks.append(data)

    # ---- queries ----
    def matches(self, i: int, tag: str | None, attrs: Sequence[tuple[str, str]]) -> bool:
        if tag is not None and self.tag[i] != tag:
            return False
        a = self.attrs[i]
        for k, v in attrs:
            if k not in a:
                return False
            if k == "class" and " " not in v:
                if v not in a[k].split():
                    return False
            elif a[k] != v:
                return False
        return True

    def find_all(self, within: int, tag, attrs) -> Iterator[int]:
        lo, hi = (0, len(self.tag)) if within < 0 else (within + 1, self.end[within])
        return (j for j in range(lo, hi) if self.matches(j, tag, attrs))

    def next_sibling(self, i: int, tag, attrs) -> int | None:
        p = self.parent[i]
        hi = len(self.tag) if p < 0 else self.end[p]
        j = self.end[i]
        while j < hi:
            if self.parent[j] == p and self.matches(j, tag, attrs):
                return j
            j = self.end[j] if self.end[j] > j else j + 1
        return None

    def text(self, i: int) -> str:
        return "".join(self.chunks[self.t0[i]:self.t1[i]])


@dataclass(frozen=True)
class Step:
    """One selector step from the current element: the ``nth`` descendant matching ``tag`` and
    ``attrs`` (kind 'find'), or the first following sibling matching them (kind 'next')."""

    tag: str | None
    attrs: tuple[tuple[str, str], ...] = ()
    nth: int = 0
    kind: str = "find"


@dataclass(frozen=True)
class Field:
    """A named value: follow ``steps`` from the scope, then take ``attr`` (or the text)."""

    name: str
    steps: tuple[Step, ...]
    attr: str | None = None
    digits_only: bool = False


@dataclass(frozen=True)
class PageSpec:
    """Fields of one kind of page, searched inside the first element matching ``scope``."""

    fields: tuple[Field, ...]
    scope: Step | None = None


@dataclass(frozen=True)
class Element:
    """The ``nth`` element of a page (from 1, in document order) with this tag and exactly this attribute value.

    It gives the attribute ``value_attr``, or its text. Names of tags and attributes ignore case.
    """

    tag: str
    attr: str
    attr_value: str
    nth: int = 1
    value_attr: str | None = None


def _walk(page: _Page, start: int, steps: Sequence[Step]) -> int | None:
    cur = start
    for s in steps:
        if s.kind == "next":
            nxt = page.next_sibling(cur, s.tag, s.attrs)
        else:
            nxt = next((j for k, j in enumerate(page.find_all(cur, s.tag, s.attrs)) if k == s.nth), None)
        if nxt is None:
            return None
        cur = nxt
    return cur


_NON_DIGIT = re.compile(r"\D")


def spec_from_dict(d: dict) -> PageSpec:
    """A page spec from plain data (as read from JSON or YAML), for example::

        {"scope": {"tag": "div", "attrs": {"id": "eventinfo"}},
         "fields": [{"name": "title", "steps": [{"tag": "h1"}]},
                    {"name": "starts", "steps": [{"tag": "meta", "attrs": {"itemprop": "startDate"}}],
                     "attr": "content"}]}

    A step may carry ``nth`` (0-based) and ``kind`` ('find' or 'next' for the next sibling).
    """
    def step(s: dict) -> Step:
        return Step(s.get("tag"), tuple(sorted((s.get("attrs") or {}).items())), int(s.get("nth", 0)),
                    s.get("kind", "find"))

    fields = tuple(Field(f["name"], tuple(step(s) for s in f["steps"]), f.get("attr"), bool(f.get("digits_only", False)))
                   for f in d["fields"])
    return PageSpec(fields=fields, scope=step(d["scope"]) if d.get("scope") else None)


def extract_record(html: str | None, spec: PageSpec) -> tuple[str | None, list[str | None]]:
    """(error, values) for one page: error 'no_html', 'no_scope' or None."""
    n = len(spec.fields)
    if html is None:
        return "no_html", [None] * n
    page = _Page(html)
    root = -1
    if spec.scope is not None:
        root = _walk(page, -1, [spec.scope])
        if root is None:
            return "no_scope", [None] * n
    out: list[str | None] = []
    for f in spec.fields:
        node = _walk(page, root, f.steps)
        if node is None:
            out.append(None)
            continue
        v = page.attrs[node].get(f.attr) if f.attr else page.text(node)
        if v is not None and f.digits_only:
            v = _NON_DIGIT.sub("", v)
        out.append(v)
    return None, out


def element_value(page: _Page, e: Element) -> str | None:
    """What ``e`` gives on ``page``, without spaces around it; None without such an element or attribute."""
    tag, attr = e.tag.lower(), e.attr.lower()
    fitting = (i for i in range(len(page.tag)) if page.tag[i] == tag and page.attrs[i].get(attr) == e.attr_value)
    node = next(islice(fitting, e.nth - 1, None), None)
    if node is None:
        return None
    value = page.text(node) if e.value_attr is None else page.attrs[node].get(e.value_attr.lower())
    return None if value is None else value.strip(" ")


def links(html: str | None, css_class: str, prefix: str) -> list[str]:
    """hrefs of <a> elements whose class attribute is exactly ``css_class`` and whose href
    starts with ``prefix``, in document order, repeats kept."""
    if html is None:
        return []
    page = _Page(html)
    out = []
    for i in range(len(page.tag)):
        if page.tag[i] == "a":
            a = page.attrs[i]
            href = a.get("href")
            if a.get("class") == css_class and href is not None and href.startswith(prefix):
                out.append(href)
    return out


# ---- DataFrame operators ------------------------------------------------------------------

def in_turn(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column one by one, so that a batch of pages is never held twice."""
    return (value.as_py() for value in column)


def rows_in_turn(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one by one, for the same reason."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))


def extract_fields(pages: DataFrame, spec: PageSpec, keep: Sequence[str] = ("page_id", "url"),
                   html_col: str = "html") -> DataFrame:
    """One row per page: ``keep`` columns, ``error`` and one string column per field."""
    names = [f.name for f in spec.fields]
    keep = list(keep)
    in_schema = pages.select(*keep).schema
    schema = StructType(list(in_schema.fields) + [StructField("error", StringType())]
                        + [StructField(n, StringType()) for n in names])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def run(batches):
        for b in batches:
            cols = {k: b.column(k) for k in keep}
            errors, values = [], [[] for _ in names]
            for html in in_turn(b.column(html_col)):
                err, vals = extract_record(html, spec)
                errors.append(err)
                for store, v in zip(values, vals):
                    store.append(v)
            data = [cols[k] for k in keep] + [pa.array(errors, pa.string())] + [pa.array(v, pa.string()) for v in values]
            yield pa.RecordBatch.from_arrays(data, schema=arrow_schema)

    return pages.select(*keep, html_col).mapInArrow(run, schema)


def extract_values(pages: DataFrame, specs: Mapping[str, PageSpec], by: str, keep: Sequence[str] = ("page_id", "url"),
                   html_col: str = "html") -> DataFrame:
    """One row per page and field: ``keep`` columns, ``error``, ``field`` and ``value``.

    The column ``by`` names each page's specification, so pages of many sites take one pass. A page
    without a specification is one row with the error ``no_spec``.
    """
    keep = list(keep)
    schema = StructType(list(pages.select(*keep).schema.fields) + [StructField(n, StringType()) for n in ("error", "field", "value")])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    specs = dict(specs)

    def run(batches):
        for b in batches:
            rows = []
            for i, (site, html) in enumerate(zip(b.column("_by").to_pylist(), in_turn(b.column("_html")))):
                if site not in specs:
                    rows.append((i, "no_spec", None, None))
                    continue
                error, values = extract_record(html, specs[site])
                rows += [(i, error, f.name, v) for f, v in zip(specs[site].fields, values)]
            take, *texts = zip(*rows) if rows else ((), (), (), ())
            idx = pa.array(take, pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(k).take(idx) for k in keep] + [pa.array(t, pa.string()) for t in texts],
                                             schema=arrow_schema)

    return pages.select(*keep, F.col(by).alias("_by"), F.col(html_col).alias("_html")).mapInArrow(run, schema)


def extract_elements(pages: DataFrame, elements: Mapping[str, Sequence[Element]], by: str, keep: Sequence[str],
                     html_col: str = "html") -> DataFrame:
    """One row per page: ``keep`` columns and the array ``found``, what each element gives.

    The column ``by`` names the page's entry in ``elements``; a page without an entry gives an empty array, and one
    without HTML only NULLs.
    """
    keep, elements = list(keep), {k: tuple(v) for k, v in elements.items()}
    schema = StructType(list(pages.select(*keep).schema.fields) + [StructField("found", ArrayType(StringType()))])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def run(batches):
        for b in batches:
            found = []
            for site, source in zip(b.column("_by").to_pylist(), in_turn(b.column("_html"))):
                wanted = elements.get(site, ())
                page = _Page(source or "") if wanted else None
                found.append([element_value(page, e) for e in wanted])
            yield pa.RecordBatch.from_arrays([b.column(k) for k in keep] + [pa.array(found, pa.list_(pa.string()))], schema=arrow_schema)

    return pages.select(*keep, F.col(by).alias("_by"), F.col(html_col).alias("_html")).mapInArrow(run, schema)


def extract_links(pages: DataFrame, css_class: str, prefix: str, keep: Sequence[str] = ("page_id", "year"),
                  html_col: str = "html") -> DataFrame:
    """One row per qualifying anchor: ``keep`` columns, 0-based ``pos`` and ``href``."""
    keep = list(keep)
    schema = StructType(list(pages.select(*keep).schema.fields)
                        + [StructField("pos", IntegerType()), StructField("href", StringType())])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def run(batches):
        for b in batches:
            take, pos, hrefs = [], [], []
            for row, html in enumerate(in_turn(b.column(html_col))):
                for k, h in enumerate(links(html, css_class, prefix)):
                    take.append(row)
                    pos.append(k)
                    hrefs.append(h)
            idx = pa.array(take, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b.column(k).take(idx) for k in keep] + [pa.array(pos, pa.int32()), pa.array(hrefs, pa.string())],
                schema=arrow_schema)

    return pages.select(*keep, html_col).mapInArrow(run, schema)


def _arrow_type(t):
    if isinstance(t, LongType):
        return pa.int64()
    if isinstance(t, IntegerType):
        return pa.int32()
    if isinstance(t, StringType):
        return pa.string()
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(t)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
