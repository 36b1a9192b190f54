"""Main text of web pages: markup first, then what a host repeats from page to page.

Menus, forms, adverts, comments and the like go by their elements, roles and
names. Every page is then judged against its whole host: its words outside of
article elements form one stream, the stream's suffixes are grouped by their first
RUN words over all pages, and a run that distinct pages share is boilerplate. What
an article holds is kept, and so is what no other page repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trialspark.llm.common import stored, stream_rows, those_in
from trialspark.operators.skew import expanding_join

#: Words of a repeated run; different pages of a host that must share it.
RUN, SHARED_BY = 8, 3

CHROME_TAGS = frozenset(
    "nav header footer aside form script style noscript template iframe svg canvas object select button textarea dialog head menu".split()
)
CHROME_NAMES = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|masthead|menu|nav(bar|igation)?|"
    r"newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)($|[\s_-])",
    re.IGNORECASE,
)
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
ARTICLE_TAGS = frozenset(("article", "main"))
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html"
    " li main ol p pre section summary table tbody td tfoot th thead title tr ul".split()
) | CHROME_TAGS
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


#: A comment or declaration, or a tag: its slash, name and attributes. Quotes count only right after an equals sign.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)"""
    r"""((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z))""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
#: What attributes must mention for ``is_chrome`` to hold by them.
TELLING = re.compile("class|id|role|hidden", re.IGNORECASE)
#: Their content isn't markup; it ends at their own end tag only.
RAW_TAGS = frozenset("script style textarea title iframe noscript".split())


def is_chrome(tag: str, attributes: str) -> bool:
    """Whether the element surrounds an article rather than being part of it."""
    if tag in CHROME_TAGS:
        return True
    if tag in ("html", "body") or not TELLING.search(attributes):
        return False
    own = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)}
    return (
        "hidden" in own
        or own.get("role", "").lower() in CHROME_ROLES
        or any(CHROME_NAMES.search(own.get(k, "")) is not None for k in ("class", "id"))
    )


def blocks_of(html: str) -> list[tuple[list[str], bool]]:
    """The words of each visible block in page order, and whether an article holds it."""
    blocks: list[tuple[list[str], bool]] = []
    opened: list[tuple[str, bool, bool]] = []  # tag, chrome from here on, article from here on
    chrome = article = False
    parts: list[str] = []

    def cut() -> None:
        text = "".join(parts)
        if words := (unescape(text) if "&" in text else text).split():
            blocks.append((words, article))
        parts.clear()

    at, size = 0, len(html)
    while at < size:
        found = MARKUP.search(html, at)
        if not chrome:
            parts.append(html[at : found.start() if found else size])
        if not found:
            break
        at = found.end()
        slash, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        inline = tag not in BLOCK_TAGS
        if inline and not chrome and (slash or not is_chrome(tag, attributes)):
            continue
        if not inline:
            if parts:
                cut()
            # A paragraph ends where the next block begins.
            while opened and (opened[-1][0] == "p" or opened[-1][0] not in BLOCK_TAGS) and (not slash or tag != opened[-1][0]):
                opened.pop()
        if tag in RAW_TAGS and not slash:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            at = end.start() if end else size
        elif tag not in VOID_TAGS:
            if not slash:
                outer = opened[-1][1:] if opened else (False, False)
                opened.append((tag, outer[0] or is_chrome(tag, attributes), outer[1] or tag in ARTICLE_TAGS))
            else:
                for k in range(len(opened) - 1, -1, -1):
                    if opened[k][0] == tag:
                        del opened[k:]
                        break
        chrome, article = opened[-1][1:] if opened else (False, False)
    cut()
    return blocks


def runs_of(host: str, words: list[str]) -> list[int]:
    """A signed 64-bit hash of the RUN words from each position, told apart by host."""
    return [
        xxh3_64_intdigest(" ".join((host, *words[k : k + RUN]))) - (1 << 63) for k in range(len(words) - RUN + 1)
    ]


def parse_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The text of each page, and which of its blocks an article holds; an empty text is one block without a word."""
    for *ids, html in rows:
        blocks = blocks_of(html or "")
        yield *ids, "\n\n".join(" ".join(words) for words, _ in blocks), [inside for _, inside in blocks] or [True]


def loose_words(text: str, sure: list[bool]) -> list[str]:
    """The words of the blocks that no article holds."""
    return [w for block, inside in zip(text.split("\n\n"), sure, strict=True) if not inside for w in block.split(" ")]


def page_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(row, page, run) for each different run of a page."""
    for row, page, host, text, sure in rows:
        for run in set(runs_of(host, loose_words(text, sure))):
            yield row, page, run


def without_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Pages without the words that common runs cover."""
    for page_id, url, host, text, sure, common in rows:
        common, left, gone_to, at = set(common or ()), [], 0, 0
        runs = runs_of(host, loose_words(text, sure)) if common else []
        for block, inside in zip(text.split("\n\n"), sure, strict=True):
            if inside:
                left.append(block)
                continue
            kept = []
            for word in block.split(" "):
                if at < len(runs) and runs[at] in common:
                    gone_to = at + RUN
                if at >= gone_to:
                    kept.append(word)
                at += 1
            left.append(" ".join(kept))
        yield page_id, url, "\n\n".join(filter(None, left))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html).

    ``text`` is empty for a null or empty page. White space inside a block becomes
    one space. A header or footer element goes wherever it stands, also inside an
    article. Exact copies of a page count as one when a host's pages are compared,
    and pages without a host are compared with each other. Repeated rows are
    extracted one by one; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[^/]*//([^/?#]*)", 1)), F.lit(""))
    own = pages.select("page_id", "url", host, F.xxhash64("page_id", "url", "html"), F.xxhash64("html"), "html")
    parsed = stored(
        stream_rows(own, parse_pages, "page_id long, url string, host string, row long, page long, text string, sure array<boolean>"),
        "page-blocks",
    )
    runs = stored(stream_rows(parsed.select("row", "page", "host", "text", "sure"), page_runs, "row long, page long, run long"), "page-runs")
    common = runs.select("run", "page").distinct().groupBy("run").count().where(F.col("count") >= SHARED_BY).select("run")
    by_row = expanding_join(runs.select("row", "run"), common, ["run"]).groupBy("row").agg(F.collect_set("run").alias("common"))
    by_row = stored(by_row, "page-common")
    # Only pages with common runs lose words, so only they are moved.
    repeating, whole = those_in(parsed, by_row, "row")
    judged = repeating.join(by_row, "row", "left").select("page_id", "url", "host", "text", "sure", "common")
    return whole.select("page_id", "url", "text").unionByName(stream_rows(judged, without_runs, "page_id long, url string, text string"))
