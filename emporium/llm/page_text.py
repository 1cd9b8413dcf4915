"""Main text of web pages by nearest-URL page differencing.

Pages of one host come from one template. Sorted by address, a page's neighbours
are its most similar relatives, so what a page shares with them, line for line
and in the same order, is template: the longest common subsequence of their text
lines is deleted. A neighbour that is a copy of the page shares its article as
well and is not used.

Markup decides where it is explicit. Menus, headers, footers, sidebars, notices,
adverts, forms and reader comments that are marked as such never count as text.
Lines of an ``article`` or ``main`` element are text even if neighbours repeat
them, and on such a page nothing else is.
"""

from __future__ import annotations

import hashlib
import html as html_entities
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.ordering import with_positions

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|math)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[a-z][^>]*(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?(?:false|until))|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

NOT_TEXT = frozenset("head nav header footer aside form button select menu dialog object audio video canvas".split())
MAIN = frozenset(["article", "main"])
MAIN_TAG = re.compile(r"<(?:article|main)\b", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next of their kind begins.
SELF_ENDING = frozenset("p li dt dd option tr td th".split())
# Words in class names, ids and roles that mark what is not the article.
ROLES = frozenset("ad ads advert adverts advertisement advertising sponsored promo promotion banner nav navbar navigation "
                  "menu menubar breadcrumb breadcrumbs header masthead footer sidebar aside complementary related "
                  "recommended cookie cookies consent notice notices alert popup modal overlay newsletter subscribe "
                  "subscription signup login search share sharing social comment comments respond replies disqus "
                  "contentinfo widget pagination pager toolbar".split())


def _is_marked(name: str, attributes: str) -> bool:
    """Whether a name, role or style says that an element is not the article."""
    return _is_named_so(name, attributes) or bool(ROLES.intersection(re.split(r"[^a-z]+", _names(attributes))))


def _is_named_so(name: str, attributes: str) -> bool:
    """As ``_is_marked``, but by whole names only: "sidebar" is marked, "with-sidebar" isn't."""
    return name in NOT_TEXT or bool(ROLES.intersection(_names(attributes).split())) or bool(HIDDEN.search(attributes))


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower() if attributes else ""


def text_blocks(html: str | None) -> list[tuple[str, bool]]:
    """The text lines outside marked parts, and whether each lies in the main element.

    Part of a name, as in "with-sidebar", marks an element too, unless this would
    hide the page's only main elements.
    """
    blocks = _text_blocks(html or "", False)
    if html and not any(inside for _, inside in blocks) and MAIN_TAG.search(html):
        around = _text_blocks(html, True)
        if any(inside for _, inside in around):
            return around
    return blocks


def _text_blocks(html: str, seeks_main: bool) -> list[tuple[str, bool]]:
    blocks: list[tuple[str, bool]] = []
    line: list[str] = []
    skipped, depth = "", 0      # the marked element that is open, and how often its name is
    may_hold_main = False       # whether that element ends where a main element begins
    inside = at = 0             # open main elements; end of the last piece of markup

    def end_line() -> None:
        text = "".join(line)
        line.clear()
        words = " ".join((html_entities.unescape(text) if "&" in text else text).split())
        if words:
            blocks.append((words, inside > 0))

    for tag in MARKUP.finditer(html):
        if not depth and tag.start() > at:
            line.append(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        closing, attributes = bool(tag["close"]), tag["rest"]
        if depth and may_hold_main and name in MAIN and not closing and not _is_named_so(name, attributes):
            depth = 0
        if depth:
            if name == skipped:
                restarts = not closing and name in SELF_ENDING
                depth += -1 if closing or restarts else 1
                if not restarts:
                    continue
            elif not (skipped in SELF_ENDING and (closing and name not in INLINE or name in MAIN)):
                continue
            else:
                depth = 0
            if depth:
                continue
        if name not in INLINE:
            end_line()
        if closing:
            inside -= name in MAIN and inside > 0
        elif name not in VOID and not (attributes.endswith("/") and name in INLINE) \
                and name not in ("html", "body") and _is_marked(name, attributes):
            may_hold_main = seeks_main and not _is_named_so(name, attributes)
            if may_hold_main and name in MAIN:
                inside += 1
            else:
                skipped, depth = name, 1
        elif name in MAIN:
            inside += 1
    if not depth and at < len(html):
        line.append(html[at:])
    end_line()
    return blocks


def _line_hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def common_lines(own: list[int], other: list[int]) -> list[int]:
    """Indexes in ``own`` of a longest common subsequence with ``other``."""
    both = set(own) & set(other)
    mine = [i for i, line in enumerate(own) if line in both]
    theirs = [line for line in other if line in both]
    head = 0
    while head < min(len(mine), len(theirs)) and own[mine[head]] == theirs[head]:
        head += 1
    tail = 0
    while tail < min(len(mine), len(theirs)) - head and own[mine[-1 - tail]] == theirs[-1 - tail]:
        tail += 1
    rest, theirs = mine[head:len(mine) - tail], theirs[head:len(theirs) - tail]
    # Each row of the length table is one integer; its zero bits mark growth.
    places: dict[int, int] = {}
    for i, line in enumerate(theirs):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(theirs)) - 1
    rows = [full]
    for i in rest:
        row, hits = rows[-1], places.get(own[i], 0)
        rows.append((row + (row & hits) | row & ~hits) & full)
    found, column = [], len(theirs)
    for i in range(len(rest), 0, -1):
        grown = [(~rows[r] & full & ((1 << column) - 1)).bit_count() for r in (i, i - 1)]
        if grown[0] > grown[1]:
            found.append(rest[i - 1])
            # The match is the last growth before this column.
            column = (~rows[i] & full & ((1 << column) - 1)).bit_length() - 1
    return mine[:head] + found[::-1] + mine[len(mine) - tail:]


def main_texts(pages: DataFrame, copy_share: float = 0.8) -> DataFrame:
    """(page_id, url, text), one row per page.

    The text is the page's article with character references decoded, white
    space inside a block reduced to one space, and blocks joined by one space.
    It is empty for pages without text and for NULL or empty html. Pages without
    an address are neighbours of each other. Repeated rows are treated alike.
    """
    key = F.xxhash64("page_id", "url", "html")
    address = F.regexp_replace(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z]+://|[?#].*$", "")
    keyed = pages.select("page_id", "url", "html", key.alias("key"))

    def hash_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [[_line_hash(text) for text, _ in text_blocks(h)] for h in batch.pop("html")]
            yield batch.assign(lines=lines)

    lines = keyed.select("key", address.alias("address"), "html") \
        .mapInPandas(hash_lines, "key long, address string, lines array<long>") \
        .withColumn("host", F.substring_index("address", "/", 1)).dropDuplicates(["key"])
    placed = with_positions(lines, [F.col("host"), F.col("address"), F.col("key")]) \
        .select("key", "host", "lines", "_position")

    # Every page meets its two neighbours by position, whatever its host's size.
    meetings = placed.select("_position", "host", "key", F.col("lines").alias("own")).withColumn(
        "_position", F.explode(F.array(F.col("_position") - 1, F.col("_position") + 1)))
    pairs = meetings.join(placed.select("_position", "host", "lines"), ["_position", "host"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = [common_lines(list(a), list(b)) for a, b in zip(batch["own"], batch["lines"])]
            shared = [s if len(s) < copy_share * max(len(a), len(b)) else []
                      for s, a, b in zip(shared, batch["own"], batch["lines"])]
            yield pd.DataFrame({"key": batch["key"], "shared": shared})

    template = pairs.select("key", "own", "lines").mapInPandas(compare, "key long, shared array<int>") \
        .groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, shared in zip(batch.pop("html"), batch.pop("shared")):
                blocks = text_blocks(html)
                if any(inside for _, inside in blocks):
                    kept = [text for text, inside in blocks if inside]
                else:
                    drop = set() if shared is None else set(shared)
                    kept = [text for i, (text, _) in enumerate(blocks) if i not in drop]
                texts.append(" ".join(kept))
            yield batch.assign(text=pd.Series(texts, index=batch.index, dtype=object))

    return keyed.join(template, "key", "left").select("page_id", "url", "html", "shared") \
        .mapInPandas(extract, "page_id long, url string, text string")
