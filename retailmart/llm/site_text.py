"""Main text of web pages, by the style trees of their sites.

All pages of a host are merged into one tree: pages share a node where they have
the same path of tags, roles and classes. A site's own furniture shows in that
tree. Its branches look the same on every page and say the same things, while an
article's branches vary; the entropy of what the pages put at a node, in shape and
in words, measures its importance. Nodes of low importance are cut from each page,
inside its article too, and what is left is its main text. Where pages are copies
of each other, all their nodes repeat; so a node is measured against the entropy
of the whole pages that have it.

A paragraph of an article is no branch of its own. It is as important as the element
around it with all that this holds, so a line that every article repeats, such as
its author's name, stays.

What markup itself declares counts as known importance: navigation, footers,
forms, adverts, notices and comments have none, an article has full importance. So
has an article in an element that only seems to be furniture and wraps the whole
page, such as a form or a division of class ``no-sidebar``. A
site with few pages has little entropy to measure, so there the declarations
decide alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.functions.ids import scratch_path

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg iframe object select textarea button".split())
FURNITURE = frozenset("nav footer aside form menu dialog".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Words in class, id and role attributes that declare furniture; headers, by word or tag, do so only outside an article.
FURNITURE_WORDS = re.compile(
    r"(?i)(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|menu|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"complementary|contentinfo|search)(?:$|[\s_-])"
)
HEADER_WORDS = re.compile(r"(?i)(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])")
MAIN = frozenset(("article", "main"))
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption address".split())
# A word of an element's marks that says who wrote an article or when; such an element is a paragraph of it.
BYLINES = frozenset(("author", "byline", "dateline"))
SPACES = re.compile(r"\s+")
# Elements whose marks tell what the page is about, and numbers in marks, also hexadecimal ones, that tell which page it is.
ABOUT_PAGE = frozenset(("html", "body", "article"))
NUMBERS = re.compile(r"[0-9a-fA-F]*[0-9][0-9a-fA-F]*")
# Opening one of these ends an open paragraph or item of its own kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


Block = tuple[int, int | None, str, tuple[int, ...]]


class _Page(HTMLParser):
    """A page's visible blocks in order: node, declared importance (0, 1 or none), text and branches.

    A node is the hash of a path of tags and marks, without what names a single page,
    so that the pages of a site share it. All paragraphs right inside one element of an
    article share a node; a block's ``branches`` are these nodes of all elements around it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Per open element: tag, node, declared importance, in an article, hidden, and the number of possible
        # wrappers of the page that it is in, or none in what is certainly furniture.
        self.open: list[tuple[str, int, int | None, bool, bool, int | None]] = [("", 0, None, False, False, 0)]
        self.blocks: list[Block] = []
        self.branches: dict[int, tuple[int, ...]] = {0: ()}  # per node, those of the elements around its blocks
        self.text: list[str] = []
        self.has_article = False  # one outside all furniture

    def end_block(self) -> None:
        text = SPACES.sub(" ", "".join(self.text)).strip()
        if text:
            node = self.open[-1][1]
            self.blocks.append((node, self.open[-1][2], text, self.branches[node]))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.text.append("\n")
            return
        if tag not in INLINE:
            self.end_block()
            # A new block ends inline elements that were left open, and an open paragraph.
            while self.open[-1][0] in INLINE or self.open[-1][0] == "p" or self.open[-1][0] in CLOSES.get(tag, ()):
                self.open.pop()
        _, node, declared, inside, hidden, wraps = self.open[-1]
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if tag not in INLINE:
            shared = "" if tag in ABOUT_PAGE else NUMBERS.sub("0", marks)
            branches = self.branches[node]
            if inside and (tag in PARAGRAPHS or not BYLINES.isdisjoint(marks.lower().split())):
                node = branches[-1]
            else:
                node = xxhash.xxh64_intdigest(f"{node}/{tag}.{shared}") >> 1
                if inside or tag in MAIN:
                    branches = (*branches, xxhash.xxh64_intdigest(f"{node}/") >> 1)
            self.branches[node] = branches
        furniture = tag in FURNITURE or marks and FURNITURE_WORDS.search(marks)
        if tag in MAIN:
            if declared is None:
                declared = 1
            elif declared == 0 and wraps and not furniture:
                declared = -wraps
            self.has_article |= tag == "article" and declared == 1
            inside = True
            wraps = None if tag == "article" else wraps
        elif tag not in ("html", "body") and (
            furniture
            or not inside and (tag == "header" or marks and HEADER_WORDS.search(marks))
        ):
            declared = 0
            sure = tag == "header" or tag in FURNITURE and tag != "form" or any(
                FURNITURE_WORDS.fullmatch(m) or HEADER_WORDS.fullmatch(m) for m in marks.split()
            )
            wraps = None if sure or wraps is None else wraps + 1
        self.open.append((tag, node, declared, inside, hidden or tag in HIDDEN, wraps))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][4]:
            self.text.append(data)


def _unwrapped(blocks: list[Block], has_article: bool) -> list[Block]:
    """Blocks with the importance of articles in wrappers decided; it comes as less than 0, by the number of wrappers.

    On a page without an article outside, those in the fewest wrappers are its own if
    they say more than all that would be its main text without them.
    """
    sizes: Counter = Counter()
    for _, declared, text, _ in blocks:
        sizes[declared] += len(text)
    fewest = max((d for d in sizes if d is not None and d < 0), default=0)
    if not fewest:
        return blocks
    own = not has_article and sizes[fewest] > (sizes[1] or sizes[None])
    return [(n, d if d is None or d >= 0 else int(own and d == fewest), text, b) for n, d, text, b in blocks]


def page_blocks(html: str | None) -> list[Block]:
    """Visible blocks of a whole page: node, declared importance, text with single spaces, branches."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    return _unwrapped(page.blocks, page.has_article)


def _candidates(html: str | None) -> list[tuple[int, str, tuple[int, ...]]]:
    """Node, text and branches of the declared article's blocks; on pages without one, of all that are not furniture."""
    blocks = page_blocks(html)
    wanted = 1 if any(declared == 1 for _, declared, _, _ in blocks) else None
    return [(node, text, branches) for node, declared, text, branches in blocks if declared == wanted]


def _by_node(blocks: list[tuple[int, str, tuple[int, ...]]]) -> dict[int, list[str]]:
    """What a page says at each node; at paragraphs that is all in the element around them."""
    nodes: dict[int, list[str]] = {node: [] for node, _, _ in blocks}
    for node, text, branches in blocks:
        for at in {node, *branches}:
            if at in nodes:
                nodes[at].append(text)
    return nodes


def main_text(html: str | None, cut: frozenset[int] = frozenset()) -> str:
    """What the markup allows in the main text, without the nodes of ``cut``."""
    return "\n".join(text for node, text, _ in _candidates(html) if node not in cut)


def _host() -> Column:
    """The site of a page; all pages without an address are one site."""
    return F.lower(F.coalesce(F.regexp_extract("url", r"^(?:\w+:)?(?://)?(?:[^/@]*@)?([^/?#]*)", 1), F.lit("")))


def _content(texts: Iterable[str], contents: int) -> int:
    return crc32("\n".join(texts).encode("utf-8", "replace")) % contents


def style_trees(pages: DataFrame, contents: int = 64) -> DataFrame:
    """Per host and node: the number of ``pages`` that have it, and its ``importance`` from 0 to 1.

    Measured are all nodes but declared furniture and what lies outside a declared
    article. The importance is the larger entropy of two things, a page's number of
    blocks at the node and their text, over that of the pages' whole main texts. Texts
    count as one of ``contents`` hash classes. So a node has a bounded number of
    counts, and they are summed before they are shuffled.
    """

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                blocks = _candidates(html.as_py())
                whole = _content((text for _, text, _ in blocks), contents)
                for node, texts in _by_node(blocks).items():
                    seen[host, node, "shape", min(len(texts), contents)] += 1
                    seen[host, node, "content", _content(texts, contents)] += 1
                    seen[host, node, "page", whole] += 1
            columns = list(zip(*seen, strict=True)) or [()] * 4
            types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)] + [pa.array(list(seen.values()), pa.int64())],
                ["host", "node", "of", "value", "n"],
            )

    seen = pages.select(_host().alias("host"), "html").mapInArrow(
        observe, "host string, node long, of string, value long, n long"
    )
    counts = seen.groupBy("host", "node", "of", "value").agg(F.sum("n").alias("n"))
    # With N pages and counts n, the entropy is log N - sum(n log n) / N.
    entropy = F.log("pages") - F.col("n_log_n") / F.col("pages")
    whole, part = (F.max(F.when(c, F.col("entropy"))) for c in (F.col("of") == "page", F.col("of") != "page"))
    return (
        counts.groupBy("host", "node", "of")
        .agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("n_log_n"))
        .withColumn("entropy", entropy)
        .groupBy("host", "node")
        .agg(F.max("pages").alias("pages"), F.when(whole > 1e-9, F.least(part / whole, F.lit(1.0))).otherwise(1.0).alias("importance"))
    )


def extract_text(pages: DataFrame, least: float = 0.3, least_pages: int = 5) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and its code points ``n_chars``.

    Needs ``page_id``, ``url`` and ``html``. A node's text is cut where its site's tree gives
    it an importance below ``least`` on ``least_pages`` pages or more. Blocks are joined
    in page order by a line break. A page without html or main text has an empty one.
    Repeated rows are extracted each.
    """
    spark = pages.sparkSession
    stored = scratch_path(spark, "cuts")
    low = style_trees(pages).where((F.col("importance") < least) & (F.col("pages") >= least_pages))
    low.groupBy("host").agg(F.collect_list("node").alias("cut")).write.parquet(stored)
    cuts = spark.read.parquet(stored)  # of known size, so Spark broadcasts it only where it is small
    known = pages.select("page_id", "url", "html", _host().alias("host")).join(cuts, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [frozenset(c or ()) for c in batch.column("cut").to_pylist()]
            texts = [main_text(h.as_py(), c) for h, c in zip(batch.column("html"), cut, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return known.select("page_id", "url", "html", "cut").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )
