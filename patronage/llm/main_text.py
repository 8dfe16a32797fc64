"""Main text of web pages by comparing each page with its neighbour.

Pages of a host are put in order of their URL paths.  The text lines of a page
are aligned with those of the page before it by longest common subsequence;
what both share is the site's template and goes, teasers in article elements
included.  Markup helps where it speaks for itself: a page's longest article stays
even if a neighbour carries it too, and menus, forms or adverts go even if no other
page has them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.url_filter import host

#: Markup and text between it.  In a tag, quotes enclose a value only right after an equals sign.
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>?|</?[a-zA-Z](?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|[=\"'])*+>|[^<]+|<", re.S)
TAG = re.compile(r"</?([a-zA-Z][^\s/>]*)")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
RAW_END = {name: re.compile(rf"</{name}(?=[\s/>]|$)", re.I) for name in RAW}
#: Elements around the article.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
#: Words in a class, id or role that mark what surrounds an article.
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer footer header menu nav navbar navigation newsletter notice notices popup promo "
    "promotion related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Elements that do not interrupt a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose end tag may be left out.
MAY_STAY_OPEN = set("p li dt dd tr td th option".split())
#: Elements without content.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Places of a line: in an article, elsewhere, in something that may be around the
#: article, or in something that never holds it.  An article's place grows by one
#: with each form or marked element around it.
ARTICLE, ELSEWHERE, AROUND, APART = 2, 1, 0, -1


class Line(tuple):
    """``(place, text)`` of a line; ``article`` is the number of the innermost article element around it."""

    def __new__(cls, place: int, text: str, article: int):
        line = super().__new__(cls, (place, text))
        line.article = article
        return line


def text_lines(page: str) -> list[Line]:
    """The text lines of a page in order, each with its place.

    Character references are decoded and white space becomes single spaces.
    Unclosed elements end with the element around them.
    """
    lines: list[Line] = []
    held: list[str] = []
    stack: list[tuple[str, int, int, int]] = []  # open elements that set a place
    outside = ELSEWHERE, 0, 0
    place, wrappers, article = outside
    articles = at = 0

    def end_line():
        line = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if line:
            lines.append(Line(place, line, article))

    while found := TOKEN.match(page, at):
        token, at = found[0], found.end()
        if token[0] != "<" or token == "<":
            held.append(token)
            continue
        named = TAG.match(token)
        if not named:
            continue
        name, closing = named[1].lower(), token[1] == "/"
        if name in INLINE:
            continue
        if name == "br":
            held.append(" ")
            continue
        end_line()
        if closing:
            if any(name == open_name for open_name, *_ in stack):
                while stack.pop()[0] != name:
                    pass
                place, wrappers, article = stack[-1][1:] if stack else outside
            continue
        if name in RAW:
            if not token.endswith("/>"):  # what is inside is no markup, so only the end tag counts
                end = RAW_END[name].search(page, at)
                at = end.start() if end else len(page)
            continue
        if name in EMPTY or token.endswith("/>"):
            continue
        if stack and stack[-1][0] == name in MAY_STAY_OPEN:  # the next item ends the one before
            stack.pop()
            place, wrappers, article = stack[-1][1:] if stack else outside
        words = {w for found in NAMED.findall(token) for w in re.split(r"[\s_-]+", "".join(found).lower())} if "=" in token else set()
        outer = place, wrappers
        if place == APART or name in ASIDE - {"form"}:
            place = APART
        else:
            if name == "form" or (name not in ("body", "html") and words & ASIDE_WORDS):
                place, wrappers = AROUND, wrappers + 1
            if name in ("article", "main") or ("main" in words and place != AROUND):
                place = ARTICLE + wrappers
                article = articles = articles + 1
            elif name == "header" and place < ARTICLE:
                place = AROUND
        if name not in MAY_STAY_OPEN:
            stack.append((name, place, wrappers, article))
        elif place <= AROUND and (place, wrappers) != outer:
            stack.append((name, place, wrappers, article))
    end_line()
    return lines


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Numbers of the lines of ``page`` in a longest common subsequence with ``other``."""
    start = 0
    while start < min(len(page), len(other)) and page[start] == other[start]:
        start += 1
    end = 0
    while end < min(len(page), len(other)) - start and page[-1 - end] == other[-1 - end]:
        end += 1
    shared = {*range(start), *range(len(page) - end, len(page))}
    common = set(page[start : len(page) - end]) & set(other[start : len(other) - end])
    a = [i for i in range(start, len(page) - end) if page[i] in common]
    b = [line for line in other[start : len(other) - end] if line in common]
    # Lengths of common subsequences row by row, as bits (a cleared bit is a gain).
    where: dict[str, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1

    def gains(row: int, part: list[int]) -> list[int]:
        rows = [row]
        for i in part:
            match = row & where[page[i]]
            row = (row + match | row - match) & full
            rows.append(row)
        return rows

    # Only the first row of each part is kept; going back, a part's rows are made again.
    size = isqrt(len(a)) + 1
    parts = [a[n : n + size] for n in range(0, len(a), size)]
    firsts = [full]
    for part in parts:
        firsts.append(gains(firsts[-1], part)[-1])
    j = len(b)
    for part, first in zip(reversed(parts), reversed(firsts[:-1])):
        rows = gains(first, part)
        for n in range(len(part), 0, -1):
            low = (1 << j) - 1
            length = j - (rows[n] & low).bit_count()
            if length == j - (rows[n - 1] & low).bit_count():
                continue  # as long without this line
            shared.add(part[n - 1])
            while j and j - (rows[n] & ((1 << j) - 1)).bit_count() == length:
                j -= 1
    return shared


def article_lengths(lines: list[Line]) -> Counter[int]:
    """Characters in each article, of those with the fewest forms and marked elements around them."""
    nearest = min((place for place, _ in lines if place >= ARTICLE), default=None)
    lengths = Counter()
    for line in lines:
        if line[0] == nearest:
            lengths[line.article] += len(line[1])
    return lengths


def main_text(lines: list[Line], other: list[Line]) -> str:
    """The main text of a page, given the lines of a neighbour.

    What both pages share goes.  Articles are compared whole: one that both pages
    carry goes if each of them has a longer one, as teasers and notices do; otherwise it is what
    one of the pages is about.  Of several articles, only those count that have the fewest forms and
    marked elements around them, so that comments go.  On a page without an article, those lines stay
    that are not around it and not shared.
    """
    shared = shared_lines([line for _, line in lines], [line for _, line in other])
    articles = article_lengths(lines)
    if not articles:
        return " ".join(line for i, (place, line) in enumerate(lines) if place == ELSEWHERE and i not in shared)
    longest = min(max(articles.values()), max(article_lengths(other).values(), default=0))
    own = {line.article for i, line in enumerate(lines) if i not in shared}
    stay = {article for article, length in articles.items() if article in own or length >= longest}
    nearest = min(place for place, _ in lines if place >= ARTICLE)
    return " ".join(line[1] for line in lines if line[0] == nearest and line.article in stay)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Pages are dealt out by host and URL path in ranges, so that a large host is
    spread over tasks.  A page is compared with the nearest one before it that has other
    lines, because a copy does not show what is template.  The first pages of a host, or of a host's
    part in a range, are compared with the one after them.  Null html counts as empty and gives an
    empty text.  Pages without a host have no neighbour.  Repeated rows come back
    repeated.
    """

    def run(batches):
        import pyarrow as pa

        names = ["page_id", "url", "text", "n_chars"]
        site_before, lines, before = None, [], None
        waiting = []  # a host's first page and its copies wait for a page with other lines
        for batch in batches:
            found = []
            for page_id, url, site, page in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "site", "html"))):
                latest, lines = lines, text_lines(page or "")
                same = site == site_before and site is not None
                if not same or lines != latest:
                    if waiting:
                        text = main_text(latest, lines if same else [])
                        found += [(*waited, text) for waited in waiting]
                        waiting = []
                    before = latest if same else None
                if before is None:
                    waiting.append((page_id, url))
                else:
                    found.append((page_id, url, main_text(lines, before)))
                site_before = site
            yield result(pa, found, names)
        if waiting:
            text = main_text(lines, [])
            yield result(pa, [(*waited, text) for waited in waiting], names)

    def result(pa, found, names):
        page_ids, urls, texts = zip(*found) if found else ((), (), ())
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip((page_ids, urls, texts, map(len, texts)), kinds)], names)

    path = F.regexp_replace(F.regexp_replace("url", r"^[^/]*//[^/?#]*", ""), r"[?#].*$", "")
    named = pages.select("page_id", "url", "html", host(F.col("url")).alias("site"), path.alias("path"))
    ordered = named.repartitionByRange("site", "path", "page_id").sortWithinPartitions("site", "path", "page_id")
    return ordered.select("page_id", "url", "site", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
