"""The main text of web pages by line-block distribution.

The page becomes a list of lines, one per block element with text, with markup stripped. Text that
a page declares as something else (menus, footers, forms, adverts, comments) is left out and leaves
a gap. Where only a vague name says so, the element stays if it has most of the running text. Running
text is text outside links; in an article, links to other sites belong to it, as references do. Its
lengths are summed over sliding windows; the sums surge where running text begins and dive where it ends. Between the two lies a stretch of
text. Stretches that belong to one body make the main text: those of the page's declared article,
or else the large ones and all that share an element with them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from radarwatch.llm.common import read_table

WINDOW = 3  # lines in a window
#: Elements whose content is no text of the page.
RAW = "script style noscript template iframe svg canvas object textarea title math"
#: Elements that hold something other than the article.
ASIDE = "nav footer aside form menu dialog button select"
#: Whole names in class, id or role attributes that mark such parts.
ASIDE_NAMES = ("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus "
               "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion "
               "related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget "
               "ad-banner ad-container ad-slot adsbygoogle comment-form comment-list comments-area cookie-banner cookie-bar cookie-consent "
               "cookie-notice main-menu main-nav main-navigation nav-menu navbar-nav newsletter-signup page-footer related-articles "
               "related-posts share-buttons sidebar-left sidebar-right site-footer site-header site-nav social-links social-share widget-area "
               "contentinfo complementary dialog search")
#: Those of them that also stand for parts with ordinary text.
VAGUE_NAMES = "banner dialog masthead header modal notice popup promo promotion search widget widget-area"
#: Names that mark an article's own head inside an article.
HEAD_NAMES = "header masthead"
#: Elements that hold paragraphs.
HOLDERS = "body div section article main td blockquote"
HEADINGS = "h1 h2 h3 h4 h5 h6"
LARGE = 0.1  # share of the highest window sum that makes a stretch a large one
#: Elements that run on inside a line; all others end it.
INLINE = ("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
          "strong sub sup time tt u var wbr img")
#: Elements without an end tag.
VOID = "area base br col embed hr img input link meta param source track wbr"

_raw, _aside, _names, _vague, _head_names, _inline, _void, _holders, _headings = (
    frozenset(x.split()) for x in (RAW, ASIDE, ASIDE_NAMES, VAGUE_NAMES, HEAD_NAMES, INLINE, VOID, HOLDERS, HEADINGS))
# Quotes only count after an equals sign, and nothing is read twice. A tag that never ends takes the rest of the page.
_token = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)(?:>|\Z)""", re.S | re.X)
_elsewhere = re.compile(r"""\bhref\s*=\s*["']?\s*(?:https?:)?//""", re.I).search
_marks = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _marking_names(tag: str, attributes: str, in_article: bool) -> frozenset[str]:
    """The names that mark an element as something other than the article."""
    if not attributes or tag in ("html", "body", "main"):
        return frozenset()
    names = {name for found in _marks.findall(attributes) for name in "".join(found).lower().replace("_", "-").split()}
    return (_names - _head_names if in_article else _names) & names


class Line(NamedTuple):
    """A line of text without markup, or a gap without text."""
    text: str
    running: int  # characters outside links
    inside: bool  # in an article or main element
    holder: int  # the element that holds it
    marked: int  # the outermost element around it that a vague name marks as something else, or 0


GAP = Line("", 0, False, 0, 0)


def lines_of(html: str) -> list[Line]:
    """Lines of text. Tags alone make no line; elements that hold something else leave a gap.

    Elements left open end with the page or with the element around them.
    """
    lines: list[Line] = []
    held: list[tuple[str, bool]] = []  # text, and whether it is in a link
    open_tags: list[tuple[str, bool, int]] = []  # name, whether it opened a part to leave out, and its number
    open_names: Counter[str] = Counter()
    holders = [0]
    left_out = article = at = marked = 0
    mark_inside = False
    in_link = False

    def end_line() -> None:
        nonlocal in_link
        text = " ".join(unescape("".join(t for t, _ in held)).split())
        if text:
            heading = any(open_names[name] for name in _headings)
            linked = 0 if heading else len(" ".join(unescape("".join(t for t, link in held if link)).split()))
            lines.append(Line(text, max(0, len(text) - linked), mark_inside if marked else article > 0, holders[-1], marked))
        held.clear()
        in_link = False  # links left open end with their line

    while found := _token.search(html, at):
        if not left_out:
            held.append((html[at:found.start()], in_link))
        at = found.end()
        if not (tag := (found[2] or "").lower()):
            continue
        if tag in _raw and not found[1]:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if tag not in _inline and not left_out:
            end_line()
        if tag == "a":
            in_link = not found[1] and not (article and _elsewhere(found[3]))
        elif found[1]:
            if open_names[tag]:
                while open_tags:
                    name, aside, number = open_tags.pop()
                    open_names[name] -= 1
                    if name in _holders:
                        holders.pop()
                    marked = 0 if number == marked else marked
                    left_out -= aside
                    article -= name in ("article", "main")
                    if name == tag:
                        break
        elif tag not in _void and tag not in ("p", "li") and not found[3].endswith("/"):
            names = _marking_names(tag, found[3], article > 0)
            aside = tag in _aside or tag == "header" and not article or not names <= _vague
            if aside and not left_out:
                lines.extend([GAP] * WINDOW)
            elif not left_out and not marked and names:
                marked, mark_inside = at, article > 0
            left_out += aside
            article += tag in ("article", "main")
            open_tags.append((tag, aside, at))
            open_names[tag] += 1
            if tag in _holders:
                holders.append(at)
    if not left_out:
        held.append((html[at:], in_link))
    end_line()
    return lines


def stretches(lengths: list[int], window: int = WINDOW) -> list[tuple[int, int]]:
    """Where window sums surge from nothing and dive back to it: ranges of lines."""
    out, start, total = [], None, 0
    for i in range(len(lengths) + window):
        total += lengths[i] if i < len(lengths) else 0
        total -= lengths[i - window] if i >= window else 0
        if total and start is None:
            start = i
        elif not total and start is not None:
            out.append((start, i - window + 1))
            start = None
    return out


def main_text(html: str | None) -> str:
    """The main text, a line per block. Null, empty and text-free pages give an empty text."""
    lines = lines_of(html or "")
    declared = any(line.inside and line.text for line in lines)
    if declared:
        lines = [line for line in lines if line.inside and line.text]
    size, marked = sum(line.running for line in lines), Counter()
    for line in lines:
        marked[line.marked] += line.running
    # Names can mislead: a marked element with most of the running text is the text.
    lines = [x for line in lines for x in ([line] if not line.marked or 2 * marked[line.marked] > size else [GAP] * (0 if declared else WINDOW))]
    lengths = [line.running for line in lines]
    if not any(lengths):
        lengths = [len(line.text) for line in lines]
    if not (found := stretches(lengths)):
        return ""
    if declared:  # a few links at either end are part of an article, long lists of them aren't
        first, last = found[0][0], found[-1][1]
        found = [(0, first)] * (first < WINDOW) + found + [(last, len(lines))] * (len(lines) - last < WINDOW)
    else:
        peaks = [max(sum(lengths[i:min(i + WINDOW, end)]) for i in range(start, end)) for start, end in found]
        large = [s for s, peak in zip(found, peaks) if peak >= LARGE * max(peaks)]
        body = {line.holder for start, end in large for line in lines[start:end] if line.text}
        found = [s for s in found if s in large or any(line.text and line.holder in body for line in lines[slice(*s)])]
    return "\n".join(line.text for start, end in found for line in lines[start:end] if line.text)


@F.arrow_udf(StringType())
def main_text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """`main_text` as a column function."""
    for pages in batches:
        yield pa.array((main_text(p.as_py()) for p in pages), pa.string())


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of each page and its length in characters. One row per input row."""
    return pages.select("page_id", "url", main_text_of(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def all_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(read_table(spark, root, "pages"))
