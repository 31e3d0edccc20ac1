"""The main text of web pages: what a page doesn't share with its neighbours on the same host."""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from evotrace.llm import shared, words

#: A comment, a tag (end mark, name, attributes), other markup, or a tag that the page's end cuts off.
_TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>"""
                    r"""|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search "
    "section summary table tbody td tfoot th thead tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that never hold main text.
DROPPED = frozenset("aside button canvas dialog footer menu nav noscript object search select svg template".split())
#: Words in class names and ids that mark what is not main text.
UNWANTED = frozenset(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo recommended related replies respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Which open elements a start tag closes, and where the search for them stops.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}

#: Where a line stands: anywhere in the page, in its main part, or in its article.
PAGE, MAIN, ARTICLE = range(3)
_FORM, _OUT = 1, 2      # why text is left out
_UNCUT = np.zeros(256, bool)


class Line(NamedTuple):
    scope: int
    text: str


@functools.lru_cache(100_000)
def _marked(name: str, attributes: str) -> tuple[bool, bool, int]:
    """Whether attributes rule an element out, whether they name it a header, and its scope."""
    found = {k.lower(): html.unescape(a or b or c) for k, a, b, c in _ATTRIBUTE.findall(attributes)}
    role, style = found.get("role", "").lower(), found.get("style", "").replace(" ", "").lower()
    scope = (ARTICLE if name == "article" or role == "article" or found.get("itemprop") == "articleBody"
             else MAIN if name == "main" or role == "main" else PAGE)
    named = found.get("class", "") + " " + found.get("id", "")
    # Class names of a whole page or article also tell its topic and layout, so only full names count there.
    parts = set(named.lower().split() if scope or name in ("html", "body") else map(str.lower, _NAME_PART.findall(named)))
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in style
    out = name not in ("html", "body") and (hidden or role in ROLES or bool(parts & UNWANTED))
    return out, "header" in parts and not scope, scope


def lines(page: str | None) -> list[Line]:
    """The blocks of text of a page that its markup doesn't rule out, in page order.

    Left out are menus, footers, sidebars, notices, adverts, forms, comments (also articles inside
    an article), scripts, styles, hidden elements, and headers outside the article. White space
    in a block becomes one space; character references are decoded. Markup may be
    incomplete: elements end where a browser would end them.
    """
    page = page or ""
    found: list[Line] = []
    text: list[str] = []
    open_: list[tuple[str, int, int]] = []      # name of each open element, and what held before it
    count: Counter[str] = Counter()
    out, scope, at = 0, PAGE, 0

    def close(upto: int) -> None:
        nonlocal out, scope
        _, out, scope = open_[upto]
        for name, _, _ in open_[upto:]:
            count[name] -= 1
        del open_[upto:]

    def flush() -> None:
        if text:
            block = " ".join("".join(text).split())
            text.clear()
            if block:
                found.append(Line(scope, block))

    while True:
        tag = _TOKEN.search(page, at)
        piece = page[at:tag.start() if tag else len(page)]
        if piece and not out:
            text.append(html.unescape(piece) if "&" in piece else piece)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in BLOCKS:
            flush()
        if tag[1]:
            if count[name]:
                close(next(k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name))
            continue
        if name == "br" and not out:
            text.append(" ")
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        if name in VOID or name in RAW:
            continue
        if name in BLOCKS and count["p"]:
            close(next(k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == "p"))
        if name in CLOSES:
            ends, stops = CLOSES[name]
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] in stops:
                    break
                if open_[k][0] in ends:
                    close(k)
                    break
        open_.append((name, out, scope))
        count[name] += 1
        ruled_out, header, own = _marked(name, tag[3])
        if own:
            out &= ~_FORM       # some pages are one form as a whole
        if (ruled_out or name in DROPPED or own == ARTICLE == scope or (header or name == "header") and not scope):
            out |= _OUT
        elif name == "form":
            out |= _FORM
        scope = max(scope, own)
    flush()
    return found


def common(a: list, b: list) -> set[int]:
    """Positions in a of a longest common subsequence of a and b.

    Bits of one integer hold a row of the usual table, one for each item of b. Only every
    few rows are kept, and those between are made again on the way back.
    """
    both = set(a) & set(b)
    left = [k for k, x in enumerate(a) if x in both]
    b = [x for x in b if x in both]
    at: dict = {}
    for k, x in enumerate(b):
        at[x] = at.get(x, 0) | 1 << k
    full = (1 << len(b)) - 1

    def after(row: int, k: int) -> int:
        hit = row & at[a[left[k]]]
        return (row + hit | row - hit) & full

    step = int(len(left) ** 0.5) + 1
    kept, row = [], full
    for k in range(len(left)):
        if k % step == 0:
            kept.append(row)
        row = after(row, k)
    chosen, j, k = set(), len(b), len(left)
    while kept and j:
        rows = [kept.pop()]
        first = len(kept) * step
        while first + len(rows) <= k:
            rows.append(after(rows[-1], first + len(rows) - 1))
        while k > first and j:
            if a[left[k - 1]] == b[j - 1]:
                chosen.add(left[k - 1])
                k, j = k - 1, j - 1
            elif rows[k - first] >> (j - 1) & 1:
                j -= 1
            else:
                k -= 1
    return chosen


def _template(page: tuple, others: Iterable[tuple | None]) -> list[int]:
    """Hashes of the lines that a page shares with its neighbours.

    A neighbour that would leave less than a tenth of the text is a copy and tells nothing.
    """
    _, host, hashes, sizes = page
    gone: set[int] = set()
    for other in others:
        if other and other[1] == host:
            found = common(hashes, other[2])
            if sum(sizes[k] for k in found) <= 0.9 * sum(sizes):
                gone |= found
    return [hashes[k] for k in sorted(gone)]


def shared_lines(pages: DataFrame) -> DataFrame:
    """(page_key, template): hashes of the lines that pages share with the nearest pages of their host.

    pages has page_key, url and html. Pages are sorted by host and URL path, and each is aligned with the one
    before and the one after it. Only hashes of lines are sorted, over ranges of about
    equal size, so a host with many pages spreads over many tasks.
    """
    address = r"^[A-Za-z][\w+.-]*://([^/?#]*)([^?#]*)"
    listed = pages.select("page_key", F.lower(F.regexp_extract("url", address, 1)).alias("host"),
                          F.regexp_extract("url", address, 2).alias("place"), "html").where("host <> ''")

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "html"):
            found = [[x.text for x in lines(page)] for page in batch["html"].to_pylist()]
            flat = words.split(pa.array([x for page in found for x in page], pa.string()), between=_UNCUT)
            sizes = [len(page) for page in found]
            offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["page_key"], batch["host"], batch["place"],
                 pa.ListArray.from_arrays(offsets, pa.array(flat.hash.view(np.int64))),
                 pa.ListArray.from_arrays(offsets, pa.array(flat.end - flat.start))],
                ["page_key", "host", "place", "hashes", "sizes"])

    narrow = shared.cut(listed.mapInArrow(
        hashed, "page_key long, host string, place string, hashes array<long>, sizes array<long>")
        .where(F.size("hashes") > 0).dropDuplicates(["page_key"]))
    order = shared.cut(narrow.repartitionByRange("host", "place", "page_key")
                       .sortWithinPartitions("host", "place", "page_key").drop("place"))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    edge = pa.schema([("page_key", pa.int64()), ("host", pa.string()), ("hashes", pa.list_(pa.int64())),
                      ("sizes", pa.list_(pa.int64())), ("part", pa.int64())])

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for last in rows(batches):
            first = first or last
        if first:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                zip((*first, part), (*last, part)), edge.types)], schema=edge)

    # Two pages for each task: the neighbours of those at its edges.
    edges = [tuple(r) for r in order.mapInArrow(ends, from_arrow_schema(edge)).collect()]
    edges.sort(key=lambda page: page[4])

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before = next((page[:4] for page in reversed(edges) if page[4] < part), None)
        behind = next((page[:4] for page in edges if page[4] > part), None)
        page, done = None, []
        for after in rows(batches):
            if page:
                done.append((page[0], _template(page, (before, after))))
                before = page
            page = after
            if len(done) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["page_key", "template"])
                done = []
        if page:
            done.append((page[0], _template(page, (before, behind))))
            keys, gone = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(gone, pa.list_(pa.int64()))], ["page_key", "template"])

    return order.mapInArrow(aligned, "page_key long, template array<long>")


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars and n_shared: the main text of each row of pages.

    pages has page_id, url and html; other columns are left behind. Lines that a page shares
    with its neighbours (n_shared of them) are taken for the site's template and deleted. The
    markup then checks that: where a page marks an article, or else a main part, exactly its lines
    are the text, since articles share lines too, and menus can differ from page to page.

    Blocks are joined by newlines. Every row gives one row, repeated ones too. Null and empty
    pages have an empty text; pages without a URL have no neighbours.
    """
    keyed = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("page_key"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "html"):
            texts, shared_ = [], []
            for page, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist()):
                found = lines(page)
                hashes = words.split(pa.array([x.text for x in found], pa.string()), between=_UNCUT).hash.view(np.int64)
                known = np.isin(hashes, np.array(template or [], np.int64))
                best = max((x.scope for x in found), default=PAGE)
                texts.append("\n".join(x.text for x, gone in zip(found, known) if x.scope == best and (best or not gone)))
                shared_.append(int(known.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64()),
                 pa.array(shared_, pa.int64())], ["page_id", "url", "text", "n_chars", "n_shared"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return keyed.join(shared_lines(keyed), "page_key", "left").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long, n_shared long")


def pages_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
