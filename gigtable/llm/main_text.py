"""Main text of web pages, with the templates of each site removed.

Pages are parsed twice. The first time every container element is hashed with all it holds, and the
hashes are counted per host; the second time containers that recur on many different pages of their
host are left out, along with what its role marks as menu, notice, advert and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigtable.llm.url_rules import url_host
from gigtable.sources.tables import materialize, read_table

#: An attribute as browsers read it: quotes delimit a value only right after the equals sign, and only if they are closed.
ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))?+"""
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{ATTRIBUTE})*+)>|<[!?][^>]*>|([^<]+|<)""", re.S)
ATTRIBUTES = re.compile(ATTRIBUTE)
NAMING = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr td th "
                   "math maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup "
                   "mtable mtd mtext mtr munder munderover semantics annotation annotation-xml".split())
#: Elements never part of the main text; a header belongs to it only inside an article.
SKIPPED = frozenset("head nav footer aside form button select dialog menu template svg object audio video canvas "
                    "annotation annotation-xml".split()) | RAW
#: Classes, ids and roles that mark adverts, consent notices and discussions, however long these are.
NOISE_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent gdpr newsletter subscribe "
                        "subscription signup comment comments respond replies disqus".split())
#: Those that mark menus and side matter, but at times the frame around a whole page.
SKIPPED_NAMES = NOISE_NAMES | frozenset("banner notice notices alert login popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs "
                                        "footer share sharing social related recommended complementary contentinfo search widget".split())
#: Words that may stand beside them in one name: "site-footer" is a footer, but "no-sidebar" no sidebar.
PLAIN_NAMES = frozenset("site page main global top bottom left right container wrapper wrap box bar block area section list item items link links "
                        "button buttons inner outer primary secondary post posts article articles story stories entry form text message slot unit".split())
MAIN_NAMES = frozenset(("main", "main-content", "main_content"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Text in these says nothing about where the main text is.
LIGHT = SKIPPED - {"form"} | {"a"}
CONTAINERS = frozenset("div section ul ol dl table header figure details center fieldset".split())
#: A start tag of the key ends an open element of the value, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = CONTAINERS | {"article", "main", "body", "html", "td", "th", "aside", "nav", "footer", "blockquote"}


@lru_cache(1 << 14)
def name_marks(name: str) -> tuple[bool, bool]:
    """Whether a whole class, id or role marks an element to skip, and whether it marks noise."""
    parts = set(re.split(r"[_-]+", name)) - {""}
    skipped = parts <= SKIPPED_NAMES | PLAIN_NAMES and not SKIPPED_NAMES.isdisjoint(parts)
    return skipped, skipped and not NOISE_NAMES.isdisjoint(parts)


@dataclass
class Element:
    tag: str
    skipped: bool
    article: int  #: number of the outermost article around it, or 0
    main: bool
    first_block: int
    number: int = 0  #: of its start tag, if the element is marked to be skipped
    light: bool = False
    weight: int = 0  #: characters in it that are not light
    core: bool = False  #: holds the main element, or an article with the page's heading
    parts: list[str] = field(default_factory=list)  #: hashes of children and texts


@dataclass
class Page:
    """Text blocks of a page, in order, and the hashes of its containers."""

    #: Text, number of its article, whether it is in the main element, and characters that are not light.
    blocks: list[tuple[str, int, bool, int]] = field(default_factory=list)
    containers: set[int] = field(default_factory=set)

    def text(self) -> str:
        """The blocks of the articles, if one of them is at least as long as all text outside; else of the main element; else all.

        Shorter articles are teasers beside a story. Links don't count for the length.
        """
        lengths: Counter[int] = Counter()
        for _, article, _, length in self.blocks:
            lengths[article] += length
        outside = lengths.pop(0, 0)
        for place in (1, 2) if max(lengths.values(), default=0) >= outside else (2,):
            if chosen := [b[0] for b in self.blocks if b[place]]:
                return "\n".join(chosen)
        return "\n".join(b[0] for b in self.blocks)


def read_page(html: str, templates: frozenset[int] = frozenset(), spared: frozenset[int] | None = None) -> Page:
    """Parse a page, leaving out containers whose hash is in ``templates``.

    Broken markup is read as browsers do: missing end tags are implied, stray ones ignored. An element marked as
    menu, notice and the like stays if it holds the main element, an article with the page's heading, or most of the page's text.
    Such elements show only at the end; then the page is read again with the numbers of their start tags in ``spared``.
    """
    page, words, number, central, length = Page(), [], 0, set(), 0
    stack = [Element("", False, 0, False, 0)]

    def flush() -> None:
        nonlocal length
        if words:
            text = " ".join("".join(words).split())
            words.clear()
            if text:
                page.blocks.append((text, stack[-1].article, stack[-1].main, length))
            length = 0

    def close() -> None:
        if stack[-1].tag not in INLINE:
            flush()
        done = stack.pop()
        digest = int.from_bytes(blake2b("\0".join(done.parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
        stack[-1].parts.append(f"{done.tag}:{digest}")
        stack[-1].weight += done.weight
        stack[-1].core |= done.core
        if done.number:
            central.add((done.number, done.weight, done.core))
        # Plain paragraphs may recur in articles; outside them they are as likely to be template.
        if not done.skipped and (done.tag in CONTAINERS or done.tag == "p" and not done.article) and len(page.blocks) > done.first_block:
            page.containers.add(digest)
            if digest in templates:
                del page.blocks[done.first_block:]

    def close_open(tags: set[str] | frozenset[str], scopes: frozenset[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                while len(stack) > depth:
                    close()
                return
            if stack[depth].tag in scopes:
                return

    at = 0
    while m := TOKEN.match(html, at):
        at, (slash, tag, attributes, text) = m.end(), m.groups()
        if text is not None:
            stack[-1].parts.append(text)
            if not stack[-1].light:
                stack[-1].weight += len(text.strip())
            if not stack[-1].skipped:
                words.append(unescape(text))
                length += 0 if stack[-1].light else len(text.strip())
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if slash:
            close_open({tag}, frozenset() if tag not in INLINE else SCOPES - {tag})
            continue
        if tag in VOID:
            if tag in ("br", "hr") and words:
                words.append(" ")
                if tag == "hr":
                    flush()
            continue
        if tag not in INLINE:
            close_open({"p"}, SCOPES)
            flush()
        elif tag in ("td", "th"):
            words.append(" ")
        if tag in ENDS:
            close_open(ENDS[tag], SCOPES - ENDS[tag])
        above = stack[-1]
        number += 1
        named = {w for x in ATTRIBUTES.findall(attributes) if (m := NAMING.fullmatch(x)) for w in "".join(filter(None, m.groups())).lower().split()} if "=" in attributes else set()
        marks = [] if tag in HEADINGS or tag in ("html", "body", "main") else [name_marks(w) for w in named]
        marked = tag in SKIPPED or (tag == "header" and not above.article) or any(m[0] for m in marks)
        main = tag == "main" or not MAIN_NAMES.isdisjoint(named)
        stack.append(Element(tag, above.skipped or marked and number not in (spared or ()), above.article or (number if tag == "article" else 0), above.main or main,
                             len(page.blocks), number if marked else 0, above.light or tag in LIGHT or any(m[1] for m in marks),
                             core=tag == "main" or tag == "h1" and above.article > 0))
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
    while len(stack) > 1:
        close()
    flush()
    if spared is None:
        spared = frozenset(n for n, weight, core in central if core or 2 * weight > stack[0].weight)
        if spared:
            return read_page(html, templates, spared)
    return page


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.slice(i, rows)


def page_templates(pages: DataFrame, least_pages: int) -> DataFrame:
    """(_page, templates): the hashes of a page's containers that stand on ``least_pages`` different pages of its host or more.

    Pages with the same main text count once, so a copied article is no template. Templates are rows
    that meet the containers of the pages, so a host may have any number of them.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = []
            for key, host, html in zip(*(batch.column(c).to_pylist() for c in ("_page", "host", "html")), strict=True):
                page = read_page(html or "")
                text = int.from_bytes(blake2b(page.text().encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
                rows.append({"_page": key, "host": host, "text": text, "containers": sorted(page.containers)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("_page", pa.int64()), ("host", pa.string()), ("text", pa.int64()), ("containers", pa.list_(pa.int64()))]))

    found = pages.select("_page", "host", "html").mapInArrow(hashes, "_page long, host string, text long, containers array<long>")
    found = materialize(found.select("_page", "host", "text", F.explode("containers").alias("container")), "containers")
    templates = found.select("host", "text", "container").distinct().groupBy("host", "container").count().where(F.col("count") >= least_pages)
    return found.join(templates, ["host", "container"]).groupBy("_page").agg(F.collect_set("container").alias("templates"))


def extract_main_text(pages: DataFrame, least_pages: int = 10) -> DataFrame:
    """``pages`` (with url and html) with the main ``text`` of each page instead of ``html``.

    Blocks come in page order, one per line; white space inside a block is one space, character
    references are decoded. The text of articles counts if they are more than teasers, else that of the main element, else all. Null or empty
    html gives an empty text; pages without host share one, repeated rows stay, and an existing
    column ``text`` is replaced.
    """
    pages = pages.drop(*[c for c in pages.columns if c.lower() in ("text", "host", "templates")]) \
        .withColumns({"host": url_host(F.col("url")), "_page": F.xxhash64("url", "html")})
    kept = [f.name for f in pages.schema.fields if f.name not in ("html", "host", "_page")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = [read_page(html or "", frozenset(t or ())).text() for html, t in
                     zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    marked = pages.join(page_templates(pages, least_pages), "_page", "left")
    return marked.select(*kept, "html", "templates").mapInArrow(extract, pages.select(*kept).schema.add("text", "string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, url, main text and its length in code points, of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
