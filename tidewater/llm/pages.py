"""Extract the main text of web pages by comparing neighbours of a site.

Pages of one host whose paths are next to each other mostly share a template.
Their lines are aligned by a longest common subsequence; lines that both have
are template and go. Copies share their story too, so a page is compared with
one that isn't a copy of it. A page's own mark-up has a say too: what stands inside
an ``article`` or ``main`` element stays even if the neighbour has it, since
two pages may carry the same story, and what the mark-up calls navigation, an
advert, a form or the like goes even if no neighbour has it.
"""

from __future__ import annotations

import html
import pickle
import re
import tempfile
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
#: Elements whose content is never read as text.
_RAW = {"script", "style", "template", "noscript", "svg", "iframe", "object", "canvas", "textarea", "title"}
#: Elements that are not part of an article.
_ASIDE = {"nav", "footer", "aside", "form", "header", "button", "select", "menu", "dialog"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Words in a class, id or role that name something other than the article.
_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|share|sharing|sidebar|social|sponsored|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.I,
)
#: Names of a layout, such as "with-sidebar" or "no-header", say what stands in it or doesn't, not what it is.
_LAYOUT = re.compile(r"(?<![a-z])(?:with|without|no|has)[_-]\S*", re.I)
#: Blocks whose articles are comments, teasers or adverts. An article in any other block, such as a form, is the page's own.
_OTHERS = {"nav", "footer", "aside"}
_OTHERS_NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|comments?|disqus|promo|promoted|related|replies|sidebar|sponsored)(?:$|[\s_-])", re.I,
)
#: Pages with more than this share of their characters in common are copies; a template alone is less.
TEMPLATE_SHARE = 0.9
#: Bytes of the copies that wait in memory for a page that differs; more of them wait in a temporary file.
WAITING_BYTES = 20_000_000
#: Characters of the texts that are handed on at once.
BATCH_CHARACTERS = 4_000_000


@dataclass(frozen=True)
class Line:
    text: str
    in_article: bool
    set_apart: bool  # the mark-up says that it isn't part of the article


def lines_of(page: str) -> list[Line]:
    """A page's visible blocks in order, white space folded; unclosed elements end with those around them."""
    out: list[Line] = []
    words: list[str] = []
    open_tags: list[tuple[str, bool, bool, bool]] = []  # name, in an article, set apart, among others' articles

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            _, article, apart, _ = open_tags[-1] if open_tags else ("", False, False, False)
            out.append(Line(text, article, apart))
        words.clear()

    at = 0
    while found := _TOKEN.search(page, at):
        words.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name in _RAW and not found[1]:
            close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name in _INLINE and not (name == "span" and _is_boilerplate(found[3])):
            words.append(" " if name == "br" else "")
        else:
            end_block()
            if found[1]:
                if any(name == tag for tag, *_ in open_tags):
                    while open_tags.pop()[0] != name:
                        pass
            elif name not in _VOID and not found[3].endswith("/"):
                if name == "p" and open_tags and open_tags[-1][0] == "p":  # a paragraph ends the one before
                    open_tags.pop()
                _, article, apart, others = open_tags[-1] if open_tags else ("", False, False, False)
                if name == "main" or name == "article" and not others and not _is_named(_OTHERS_NAMED, found[3]):
                    apart = others = False
                elif name not in ("body", "html", "article"):
                    apart = apart or name in _ASIDE and not (name == "header" and article) or _is_boilerplate(found[3])
                    others = others or name in _OTHERS or _is_named(_OTHERS_NAMED, found[3])
                open_tags.append((name, article or name in ("article", "main"), apart, others))
    words.append(re.sub(r"<[^<>]*\Z", "", page[at:]))
    end_block()
    return out


def _is_boilerplate(attributes: str) -> bool:
    return _is_named(_BOILERPLATE, attributes)


def _is_named(names: re.Pattern[str], attributes: str) -> bool:
    return any(names.search(_LAYOUT.sub("", "".join(filter(None, m.groups())))) for m in _NAMED.finditer(attributes))


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Numbers of the own lines in a longest common subsequence; the k-th copy of a line is matched with the k-th."""
    copies: Counter[str] = Counter()
    places: dict[tuple[str, int], int] = {}
    for i, line in enumerate(other):
        places[line, copies[line]] = i
        copies[line] += 1
    copies.clear()
    tails: list[int] = []
    ends: list[int] = []  # own line that ends the best subsequence of each length
    before: dict[int, int] = {}
    for i, line in enumerate(own):
        place = places.get((line, copies[line]))
        copies[line] += 1
        if place is not None:
            k = bisect_left(tails, place)
            tails[k:k + 1], ends[k:k + 1] = [place], [i]
            before[i] = ends[k - 1] if k else -1
    shared, i = set(), ends[-1] if ends else -1
    while i >= 0:
        shared.add(i)
        i = before[i]
    return shared


def template_lines(own: list[Line], other: list[Line]) -> set[int] | None:
    """Numbers of the own lines that the other page has too; None if one page is a copy of the other or of a part of it."""
    shared = shared_lines([x.text for x in own], [x.text for x in other])
    size = min(sum(len(x.text) for x in page if not x.set_apart) for page in (own, other))
    return shared if sum(len(own[i].text) for i in shared if not own[i].set_apart) <= TEMPLATE_SHARE * size and size else None


def main_text(own: list[Line], template: set[int] | None) -> str:
    """The lines that are left without the template, one under the other; None: there was no page to compare with."""
    if template is None:  # a marked article stands alone
        marked = any(x.in_article and not x.set_apart for x in own)
        kept = [x.text for x in own if x.in_article or not marked if not x.set_apart]
    else:
        kept = [x.text for i, x in enumerate(own) if x.in_article or i not in template if not x.set_apart]
    return "\n".join(kept)


class _Site:
    """Pages of one host in order; each gets its text once a page that isn't a copy of it is known."""

    def __init__(self) -> None:
        self._last: list[Line] | None = None
        self._other: list[Line] | None = None  # the nearest page before the last one and its copies
        self._waiting = None
        self._written: list[Line] | None = None  # lines of the page that waits last

    def add(self, page_id: int, url: str, lines: list[Line]) -> Iterator[tuple[int, str, str]]:
        """The pages whose texts are now known."""
        if lines == self._last:
            lines = self._last  # exact copies are held once
        template = template_lines(lines, self._last) if self._last is not None else None
        if template is not None:
            yield from self._release(lines)
            self._other = self._last
        elif self._other is not None:
            template = template_lines(lines, self._other)
        if template is not None:
            yield page_id, url, main_text(lines, template)
        else:
            if self._waiting is None:
                self._waiting = tempfile.SpooledTemporaryFile(WAITING_BYTES)
            pickle.dump((page_id, url, None if lines is self._written else lines), self._waiting)
            self._written = lines
        self._last = lines

    def end(self) -> Iterator[tuple[int, str, str]]:
        """The pages that had only copies around them."""
        yield from self._release(None)

    def _release(self, other: list[Line] | None) -> Iterator[tuple[int, str, str]]:
        """The waiting pages, compared with the other page if there is one."""
        if self._waiting is None:
            return
        with self._waiting as waiting:
            size, text = waiting.tell(), ""
            waiting.seek(0)
            while waiting.tell() < size:
                page_id, url, lines = pickle.load(waiting)
                if lines is not None:
                    text = main_text(lines, template_lines(lines, other) if other is not None else None)
                yield page_id, url, text
        self._waiting = self._written = None


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page (page_id, url, html); no text is an empty one.

    Pages are sorted by host and path over the cluster. Each is compared with
    the nearest one before it that isn't a copy, the first ones of a host or
    of a task with one after them, and a page with only copies around it with
    none. Pages without a URL are treated as pages of one nameless host.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:www\.)?([^/?#]*)", 1))
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)
    placed = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    placed = placed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
        host, site = None, _Site()
        for batch in batches:
            for row in batch.to_pylist():
                if row["host"] != host:
                    yield from site.end()
                    host, site = row["host"], _Site()
                yield from site.add(row["page_id"], row["url"], lines_of(row["html"] or ""))
        yield from site.end()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in texts(batches):
            rows.append(row)
            held += 200 + len(row[2])
            if held > BATCH_CHARACTERS:
                yield _batch(rows)
                rows, held = [], 0
        yield _batch(rows)

    return placed.mapInArrow(run, "page_id long, url string, text string")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, urls, texts = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
