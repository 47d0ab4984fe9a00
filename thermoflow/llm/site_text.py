"""Main text of web pages, by a style tree of each site.

The pages of a host are merged into one tree of element paths, with menus,
adverts and all else in it.  Each branch gets two importances, both measured
as entropy over the pages that have it: that of its content (do its texts
differ from page to page?) and that of its presentation (do the kinds and
lengths of its parts?).  The tree decides in both ways:

* A branch whose texts and presentation hardly vary is the site's frame and
  goes from every page, whatever its markup is called.
* A branch that the markup names as a menu, header, sidebar, notice or the
  like goes too, unless both importances are high on many pages: then it holds
  the site's articles, and the name only speaks of their layout.

What can't be main text under any name (scripts, forms, adverts, readers'
comments, hidden elements) is left out before.  On hosts with few pages the
names alone decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tasks import add_columns, column_bytes, field_bytes, record_batch, run_tasks, save

#: Elements that never hold main text.
NEVER = frozenset("head form script style template noscript iframe object svg canvas button select textarea dialog title".split())
#: Elements that frame a page, or an article's own heading if they stand in one.
FRAME = frozenset("nav header footer aside menu".split())
#: Elements that stand alone, without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text; all others part blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Words of a class, id or role that name adverts and readers' comments.
NEVER_NAMED = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|advertising|sponsor|sponsored|promo|comment|comments|disqus|replies)(?:$|[\s_-])")
#: Words of a class, id or role that name other parts of a page's frame.
FRAME_NAMED = re.compile(r"(?:^|[\s_-])(?:banner|cookie|cookies|consent|notice|notices|popup|modal|newsletter|subscribe|menu|nav|navbar|navigation|"
                         r"breadcrumb|breadcrumbs|sidebar|aside|header|footer|masthead|share|social|related|widget|toolbar|pagination|"
                         r"complementary|contentinfo|search)(?:$|[\s_-])")
#: Elements that an element of the same group ends when its end tag was left out.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Block:
    """Text between block elements: its path, the outermost branch around it that is named as frame, and whether it stands in an article."""

    path: str
    frame: str
    inner: bool
    text: str


@dataclass
class Element:
    """An open element; ``out`` if nothing in it can be main text."""

    tag: str = ""
    path: str = ""
    frame: str = ""
    inner: bool = False
    out: bool = False


class PageParser(HTMLParser):
    """Blocks of one page, in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element()]
        self.parts: list[str] = []

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            at = next(e for e in reversed(self.open) if e.tag not in INLINE)
            self.blocks.append(Block(at.path, at.frame, at.inner, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._flush()
            if tag in ENDS or tag in ("div", "ul", "ol", "table", "section", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"):
                self._end_left_open(ENDS.get(tag, {"p"}))
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID or tag in INLINE and not attrs:
            return
        around = self.open[-1]
        about = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")}
        named = "" if tag in ("html", "body", "article", "main") else " ".join(about.get(k, "") for k in ("class", "id", "role")).strip()
        out = around.out or tag in NEVER or "hidden" in about or about.get("aria-hidden") == "true" or bool(named and NEVER_NAMED.search(named))
        if tag in INLINE:
            if out and not around.out:  # only what leaves the line's text needs to be kept track of
                self.open.append(Element(tag, around.path, around.frame, around.inner, True))
            return
        path = f"{around.path}/{tag}{'.' + about['class'] if about.get('class') else ''}"
        heading = tag == "header" and around.inner
        frame = around.frame or (path if not heading and (tag in FRAME or named and FRAME_NAMED.search(named)) else "")
        self.open.append(Element(tag, path, frame, around.inner or tag in ("article", "main"), out))

    def _end_left_open(self, tags: set[str]) -> None:
        """End the innermost open element of ``tags``, unless another kind of block stands inside it."""
        at = len(self.open) - 1
        while self.open[at].tag in INLINE:
            at -= 1
        if self.open[at].tag in tags:
            del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if self.open[-1].tag == tag:
                self.open.pop()
            return
        self._flush()
        if any(e.tag == tag for e in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.open[-1].out:
            self.parts.append(data)


def parse(html: str) -> list[Block]:
    parser = PageParser()
    cut = html.rfind("<")
    if cut >= 0 and ">" not in html[cut:] and re.match(r"<[a-zA-Z/!?]", html[cut:]):
        html = html[:cut]  # a tag that the page's end cuts off is markup still
    parser.feed(html)
    parser.close()
    parser._flush()
    return parser.blocks


def host_of(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(url).cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def branches(blocks: list[Block]) -> dict[str, list[Block]]:
    """The blocks of each path, and those of each branch that is named as frame (its path with a ``/`` at the end)."""
    found: dict[str, list[Block]] = {}
    for b in blocks:
        found.setdefault(b.path, []).append(b)
        if b.frame:
            found.setdefault(b.frame + "/", []).append(b)
    return found


def digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def style_tree(pages: DataFrame, html: str, url: str) -> DataFrame:
    """``host, path, pages, content, presentation``: importance of each branch's texts and of their kinds and lengths, from 0 to 1.

    Pages with equal texts count once, so copies of an article don't look
    like a site's frame.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for host, raw in zip(batch.column(0).to_pylist(), column_bytes(batch.column(1)), strict=True):
                blocks = parse(raw.decode(errors="replace"))
                own = [b.text for b in blocks if not b.frame]
                if 2 * sum(map(len, own)) < sum(len(b.text) for b in blocks):
                    own = [b.text for b in blocks]
                page = digest("\n".join(own))
                for path, held in branches(blocks).items():
                    rows.update((host, path, page, True, digest(b.text)) for b in held)
                    kinds = {f"{b.path} {b.text.count(' ').bit_length()}" for b in held}
                    rows.add((host, path, page, False, digest("\n".join(sorted(kinds)))))
            if rows:
                yield record_batch(list(map(pa.array, zip(*rows, strict=True))), ["host", "path", "page", "is_text", "value"])

    seen = run_tasks(pages.select(host_of(url).alias("host"), F.col(html).alias("html")), nodes,
                     "host string, path string, page long, is_text boolean, value long").distinct()
    values = seen.groupBy("host", "path", "is_text", "value").agg(F.count("*").alias("k"))
    # Every page has one presentation for each path that it has (copies differ only in their frame), so these add up to the path's pages.
    sums = values.groupBy("host", "path").agg(
        F.sum(F.expr("if(is_text, 0, k)")).alias("pages"), F.sum(F.expr("if(is_text, k, 0)")).alias("texts"),
        F.sum(F.expr("if(is_text, k * ln(k), 0)")).alias("text_sum"), F.sum(F.expr("if(is_text, 0, k * ln(k))")).alias("kind_sum"))
    return sums.select("host", "path", "pages", F.expr("if(pages > 1, 1 - text_sum / texts / ln(pages), 1)").alias("content"),
                       F.expr("if(pages > 1, 1 - kind_sum / pages / ln(pages), 1)").alias("presentation"))


def judged(tree: DataFrame, least_pages: int, low: float, high: float) -> DataFrame:
    """``host, paths``: the branches for which the tree overrules the markup.

    These are frames without a name (both importances under ``low`` on
    ``least_pages`` pages) and articles in a branch named as frame (both at
    least ``high`` on four times as many pages).
    """
    named = F.col("path").endswith("/")
    frame = ~named & (F.col("pages") >= least_pages) & (F.greatest("content", "presentation") < low)
    article = named & (F.col("pages") >= 4 * least_pages) & (F.least("content", "presentation") >= high)
    return tree.where(frame | article).groupBy("host").agg(F.collect_list("path").alias("paths"))


def with_paths(pages: DataFrame, url: str, found: DataFrame, most_bytes: int = 32 << 20, parts: int = 64) -> DataFrame:
    """``pages`` packed in ``page``, beside the judged ``paths`` of their host.

    Pages stay where they are if the table of judged paths has at most
    ``most_bytes`` of text.  Else they are dealt by host, and hosts with more
    than a thousandth of all pages, so fewer than a thousand hosts, over
    ``parts`` groups each.
    """
    found = save(found, "site_tree")
    rows = pages.select(F.struct("*").alias("page"), host_of(url).alias("host"))
    size = found.agg(F.expr("sum(octet_length(host) + octet_length(array_join(paths, ' ')))")).first()[0] or 0
    if size <= most_bytes:
        return rows.join(F.broadcast(found), "host", "left").select("page", "paths")
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"))
    large = F.broadcast(hosts.where(F.col("n") > pages.count() / 1000).select("host", F.lit(parts).alias("parts")))
    rows = rows.join(large, "host", "left").withColumn("part", F.expr("if(parts IS NULL, 0L, pmod(xxhash64(page), parts))"))
    spread = found.join(large, "host", "left").withColumn("part", F.explode(F.expr("sequence(0L, coalesce(parts, 1) - 1L)"))).drop("parts")
    return rows.join(spread, ["host", "part"], "left").select("page", "paths")


def kept_text(blocks: list[Block], overruled: set[str]) -> str:
    """The blocks that are main text; if the article element holds most of it, only those in there."""
    kept = [b for b in blocks if b.path not in overruled and (not b.frame or b.frame + "/" in overruled)]
    inner = [b for b in kept if b.inner]
    if 2 * sum(len(b.text) for b in inner) >= sum(len(b.text) for b in kept):
        kept = inner
    return "\n\n".join(b.text for b in kept)


def main_text(pages: DataFrame, html: str = "html", url: str = "url", least_pages: int = 5, low: float = 0.3, high: float = 0.7) -> DataFrame:
    """``pages`` packed in ``row``, beside ``text``: the page's blocks in order, parted by an empty line.

    The tree judges a branch as :func:`judged` says.  Null and empty pages,
    and pages without main text, give an empty text; pages without a url share
    one tree.  Repeated rows give equal texts, an empty table none.  Names of
    other columns don't matter.
    """
    found = judged(style_tree(pages, html, url), least_pages, low, high)

    def extract(row: pa.StructArray, _: int) -> list:
        htmls, paths = field_bytes(pc.struct_field(row, "page"), html), pc.struct_field(row, "paths").to_pylist()
        texts = [kept_text(parse(raw.decode(errors="replace")), set(p or ())) for raw, p in zip(htmls, paths, strict=True)]
        return [pa.array(texts, pa.string())]

    return add_columns(with_paths(pages, url, found), "text string", extract).select(F.col("row.page").alias("row"), "text")
