"""Extracts the main text of web pages by comparing pages of the same site.

Each page is read as text lines, one for each block element. Within a host,
pages with different lines are put in the order of their URL paths, and each is
aligned with the one before it (the first with the one after it) by the longest
common subsequence of their lines. Lines that both have, in the same order, may
be the site's, and are deleted if they are. Pages with the same lines are
aligned once, so copies do not hide what the site repeats.

Markup and the rest of the site are a check on that. Menus, forms, notices and
the like are never text. The neighbour may be another version of the same
story, so on a page that marks no article a shared line is the site's only if
most of its pages have it; a line within an article, if nearly all have it.

Only hashes of lines are compared and sent between tasks; the pages are read
again for their texts. They are dealt out in runs of that order, so a host with
a large share of all pages is the work of many tasks; the pages next to a run's
ends are sent along as neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import settled

#: Elements that never hold the page's text.
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "script", "style",
          "noscript", "template", "iframe", "object", "svg", "math", "head", "title"}
#: Of these, the ones that may also be wrapped around the whole page.
_WRAPPERS = {"form", "header"}
#: A class, id or role that says the same.
_ASIDE_NAMES = re.compile(
    r"(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)", re.I)
_ARTICLE = {"article", "main"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: An open paragraph, list item and so on ends where one of these begins.
_CLOSED_BY = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


class _Lines(HTMLParser):
    """The text lines of a page and whether each is part of its article.

    An element that seems to be an aside, but turns out to hold the article, is
    none. Text in such elements is therefore kept with them until the end."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[list[tuple[str, tuple[int, ...]]], bool]] = []
        self.open: list[tuple[str, bool, tuple[int, ...], bool]] = [("", False, (), False)]  # element, aside, seeming asides, article
        self.text: list[tuple[str, tuple[int, ...]]] = []
        self.seeming = 0
        self.wrappers: set[int] = set()  # seeming asides that hold an article

    def end_line(self) -> None:
        if self.text:
            self.lines.append((self.text, self.open[-1][3]))
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_line()
        if tag in _EMPTY:
            return
        if tag in _CLOSED_BY and self.open[-1][0] == tag:
            self.open.pop()
        _, aside, seeming, article = self.open[-1]
        if not aside and tag in _ARTICLE:
            if not article:  # one within another is a comment or the like
                self.wrappers.update(seeming)
            article = True
        elif not aside and tag not in ("html", "body"):
            aside = tag in _ASIDE - _WRAPPERS or any(name == "hidden" for name, _ in attrs)
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).split()
            # An article's own header holds its title.
            if tag in _WRAPPERS and not (tag == "header" and article) or any(map(_ASIDE_NAMES.fullmatch, names)):
                self.seeming += 1
                seeming = (*seeming, self.seeming)
        self.open.append((tag, aside, seeming, article and not aside))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_line()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append((data, self.open[-1][2]))


def text_lines(html: str | None) -> list[tuple[str, bool]]:
    """(line, in the article) of a page's blocks, in page order."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = ((" ".join("".join(text for text, seeming in parts if parser.wrappers.issuperset(seeming)).split()), article) for parts, article in parser.lines)
    return [(line, article) for line, article in lines if line]


def _row(a: list[int], b: list[int]) -> list[int]:
    """Length of the longest common subsequence of ``a`` and each start of
    ``b``."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row


def common_lines(a: list, b: list) -> list[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``, in
    memory that grows with their length only."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    ends = [*range(start), *range(len(a) - end, len(a))]
    in_b, in_a = set(b[start : len(b) - end]), set(a[start : len(a) - end])
    places = [k for k in range(start, len(a) - end) if a[k] in in_b]
    other = [y for y in b[start : len(b) - end] if y in in_a]
    if not places or not other:
        return ends
    if len(places) == 1:
        return sorted([*ends, places[0]])
    rest = [a[k] for k in places]
    half = len(rest) // 2
    left, right = _row(rest[:half], other), _row(rest[half:][::-1], other[::-1])
    cut = max(range(len(other) + 1), key=lambda j: left[j] + right[len(other) - j])
    inner = [places[k] for k in common_lines(rest[:half], other[:cut])] + [places[half + k] for k in common_lines(rest[half:], other[cut:])]
    return sorted([*ends, *inner])


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A number for each line of a page: its hash, odd if in the article."""
    mark = lambda line, article: int.from_bytes(blake2b(line.encode(), digest_size=8).digest(), "little", signed=True) & ~1 | article
    for batch in batches:
        marks = [[mark(*line) for line in text_lines(html.as_py())] for html in batch.column(3)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(marks, pa.list_(pa.int64()))], ["page", "host", "path", "marks"])


def site_lines(marks: list[int], neighbour: list[int], most: set[int], nearly_all: set[int]) -> list[int]:
    """Places of a page's lines that are the site's: shared with its neighbour,
    and held by enough of the site's pages."""
    lines, marked = [m >> 1 for m in marks], any(m & 1 for m in marks)
    shared = common_lines(lines, [m >> 1 for m in neighbour])
    return [k for k in shared if (lines[k] in nearly_all if marks[k] & 1 else marked or lines[k] in most)]


def _site_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The site's lines of pages that come in the order of run, host and path.
    One page is held back, as its neighbour may be the next."""
    kind = pa.list_(pa.int32())
    held = last = None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        version, places = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(version, pa.int64()), pa.array(places, kind)], ["version", "site"])

    for batch in batches:
        rows = []
        for run, host, version, marks, own, often in zip(*(column.to_pylist() for column in batch.columns)):
            page = (run, host), version, marks, {line >> 1 for line in often or ()}, {line >> 1 for line in often or () if line & 1}
            if held:
                if held[0] == page[0]:
                    rows.append((held[1], site_lines(held[2], page[2], *held[3:])))
                held = None
            if own and last and last[0] == page[0]:
                rows.append((version, site_lines(page[2], last[2], *page[3:])))
            elif own:
                held = page
            last = page
        yield batch_of(rows)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part, texts = batch.slice(low, 500), []
            for html, site in zip(part.column(2), part.column(3).to_pylist()):
                site = set(site or ())
                texts.append(" ".join(line for k, (line, _) in enumerate(text_lines(html.as_py())) if k not in site))
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame, runs: int | None = None) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): ``page_id``, ``url``
    and ``text``, the page's main text: its lines, white space within a line
    as one space, joined by one space.

    These are all lines but those in an element for other purposes and those of
    the site. The site's are shared with the nearest page of the host that has
    different lines, and on more than half of its pages if the page marks no
    article; a line of an article is the site's only on nine in ten of five
    pages or more. Null html is an empty page; pages without a URL count as one
    host. Repeated rows stay. Other columns are ignored. ``runs`` is how many
    pieces the work is cut into.
    """
    spark = pages.sparkSession
    runs = runs or int(spark.conf.get("spark.sql.shuffle.partitions"))
    address = F.lower(F.coalesce("url", F.lit("")))
    host = F.regexp_extract(address, r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    path = F.regexp_replace(address, r"^(?:[a-z][a-z0-9+.-]*:)?//[^/?#]*", "")
    page = F.xxhash64(host, "html").alias("page")
    marked = settled(pages.select(page, host.alias("host"), path.alias("path"), "html")
                     .mapInArrow(_marks, "page long, host string, path string, marks array<long>").where("size(marks) > 0")
                     .withColumn("version", F.xxhash64("host", "marks")))
    different = settled(marked.groupBy("version").agg(F.min(F.struct("host", "path", "marks")).alias("p"))
                        .select(F.struct("p.host", "p.path", "version").alias("key"), "p.marks"))
    # The first and last key of each run, from the addresses alone.
    ends = (different.select("key").repartitionByRange(runs, "key").groupBy(F.spark_partition_id().alias("run"))
            .agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("first").collect())
    if not ends:
        return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.lit("").alias("text"))
    # A line that more than half of a host's pages have is one of few: there are
    # at most twice as many as a page has lines, however large the host is.
    site_of = F.xxhash64("key.host").alias("of")
    lines = different.select(site_of, F.explode(F.array_distinct(F.transform("marks", lambda m: F.shiftright(m, 1)))).alias("line"))
    sizes = different.groupBy(site_of).agg(F.count(F.lit(1)).alias("pages"))
    nearly_all = (F.col("pages") >= 5) & (10 * F.col("count") >= 9 * F.col("pages"))
    often = (lines.groupBy("of", "line").count().where("count > 1").join(sizes, "of").where(2 * F.col("count") > F.col("pages"))
             .groupBy("of").agg(F.collect_list(F.shiftleft("line", 1) + nearly_all.cast("long")).alias("often")))
    literal = lambda k: F.struct(F.lit(k["host"]).alias("host"), F.lit(k["path"]).alias("path"), F.lit(k["version"]).cast("long").alias("version"))
    starts = F.array(*[literal(e["first"]) for e in ends])
    keyed = different.withColumn("run", F.size(F.filter(starts, lambda s: s <= F.col("key"))) - 1)
    # A run's last page is also sent to the next run, its first to the one before.
    lasts = F.array(*[literal(e["last"]) for e in ends])
    targets = F.array_compact(F.array(
        F.col("run"), F.when(F.array_contains(lasts, F.col("key")) & (F.col("run") < len(ends) - 1), F.col("run") + 1),
        F.when(F.array_contains(starts, F.col("key")) & (F.col("run") > 0), F.col("run") - 1)))
    dealt = (keyed.withColumn("target", F.explode(targets)).withColumn("own", F.col("target") == F.col("run"))
             .join(often, site_of == F.col("of"), "left")
             .repartition(len(ends), "target").sortWithinPartitions("target", "key"))
    site = (dealt.select("target", "key.host", "key.version", "marks", "own", "often")
            .mapInArrow(_site_lines, "version long, site array<int>").where("size(site) > 0"))
    site = marked.select("page", "version").distinct().join(site, "version").select("page", "site")
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", page).join(site, "page", "left")
            .select("page_id", "url", "html", "site").mapInArrow(_texts, "page_id long, url string, text string"))
