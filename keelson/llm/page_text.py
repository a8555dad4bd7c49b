"""Main text of web pages through site style trees.

The element trees of all pages of a host are merged. Two things are measured for every place in
the merged tree: how varied its presentation is, by the entropy of the child elements it has, and
how particular its content is, by how evenly each text spreads over the pages. Menus, notices and
footers look and read alike from page to page; an article does not. What an element is called shifts
the measured importance up or down, and decides alone where there is nothing to measure, as on a
page without neighbours. The branches of low importance are then removed from each page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.url_filter import host_and_path
from keelson.session import stored_table

MIN_IMPORTANCE = 0.5
CONTENT_WEIGHT = 0.9
# Importance of a place that only one page of its host has.
UNMEASURED = 0.8
# What names add to the importance. Texts that differ on every page measure 0.9: they outweigh a name such as
# has-sidebar, which may belong to the wrapper of a whole page, but advertisements differ too, so a plain
# "sidebar" also needs a varied presentation.
STORY, HINTED, FURNITURE = 0.3, -0.25, -0.45
# Reader comments differ from page to page as articles do, and sidebars may hold articles of their own: no measure
# and no element inside brings these back.
CLOSED = -0.6

# Elements without an end tag, and those whose text is never shown or belongs to a control.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template iframe object svg math canvas audio video select textarea button".split())
# Elements that don't begin a new block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
MAIN = frozenset(["article", "main"])
NOISE = frozenset("header form menu dialog".split())
CLOSED_TAGS = frozenset("nav footer aside".split())
_NOISE_WORDS = (r"(?:ads?|adverts?|advertisement|banner|promo|sponsor(?:ed)?|sidebar|menu|nav(?:bar|igation)?|breadcrumbs?|header|"
                r"footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|comment-list|disqus|"
                r"respond|replies)")
NOISE_NAMES = re.compile(rf"(?:^| ){_NOISE_WORDS}(?:$| )", re.I)
PARTLY_NOISE_NAMES = re.compile(rf"(?:^|[-_ ]){_NOISE_WORDS}(?:$|[-_ ])", re.I)
# Not the marks of a page or article that has comments, such as has-comments or comments-open.
CLOSED_NAMES = re.compile(
    r"(?:^| )(?:(?:user|reader|post|article|page|fb|facebook|the|all)[-_]?)?comments?(?:[-_]?(?:section|area|body|list|thread|container|wrapper|wrap|"
    r"box|block|form|item|content|text|author|meta|reply|replies|respond|\d))*(?:$| )"
    r"|(?:^| )related(?:[-_]?(?:posts?|articles?|stories|links?|content|items?|news|reading))+(?:$| )", re.I)
MAIN_NAMES = re.compile(r"(?:^|[-_ ])(?:article|post|entry|main|story)(?:[-_](?:body|content|text))?(?:$| )", re.I)

_PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WHITE = re.compile(r"[\x20\x09-\x0D]+")


ROOT = 0


def _own_shift(tag: str, names: str) -> float:
    """What an element's own tag and names add to its importance."""
    if tag in ("html", "body"):
        return 0.0
    if tag in CLOSED_TAGS or CLOSED_NAMES.search(names):
        return CLOSED
    if tag in NOISE or NOISE_NAMES.search(names):
        return FURNITURE
    if PARTLY_NOISE_NAMES.search(names):
        return HINTED
    return STORY if tag in MAIN or MAIN_NAMES.search(names) else 0.0


class Element:
    """One open element: its place in the style tree and what names add to its importance.

    ``shift`` is None in hidden elements. Elements inside a branch of noise belong to it, up to an
    article or main element, which begins a branch of its own unless the branch is closed. ``place`` is a hash of the tags and
    names from the root down, ``above`` that of the element around it.
    """

    __slots__ = ("tag", "place", "above", "shift")

    def __init__(self, tag: str, names: str, parent: Element | None):
        self.tag = tag
        style = re.sub(r"[0-9]+", "0", f"{tag}.{names}" if names else tag)
        self.above = parent.place if parent else ROOT
        self.place = xxhash.xxh3_64_intdigest(style, self.above)
        inside, own = parent.shift if parent else 0.0, _own_shift(tag, names)
        if tag in HIDDEN or inside is None:
            self.shift = None
        elif inside == CLOSED:
            self.shift = CLOSED
        elif tag == "header" and inside == STORY:
            self.shift = STORY
        elif own < 0:
            self.shift = min(own, inside)
        elif tag in MAIN:
            self.shift = STORY
        else:
            self.shift = inside if inside < 0 else own or inside


def walk(page: str) -> Iterator[tuple[str, Element | None, str]]:
    """``("open", element, tag)`` for every element and ``("text", element, raw)`` for text in it.

    Missing end tags are supplied: an end tag closes what is open inside its element, and one
    without an element is ignored. A paragraph or list item ends where the next one begins.
    """
    open_elements: list[Element] = []
    at = 0
    while True:
        piece = _PIECE.search(page, at)
        end = piece.start() if piece else len(page)
        if end > at:
            yield "text", open_elements[-1] if open_elements else None, page[at:end]
        if piece is None:
            return
        at = piece.end()
        if piece[2] is None:
            continue
        tag = piece[2].lower()
        if piece[1]:
            if any(e.tag == tag for e in open_elements):
                while open_elements.pop().tag != tag:
                    pass
                yield "close", open_elements[-1] if open_elements else None, tag
            continue
        if tag not in INLINE and any(e.tag == "p" for e in open_elements[-8:]):
            while open_elements.pop().tag != "p":
                pass
        elif tag in ("li", "tr", "td", "th", "dd", "dt", "option") and open_elements and open_elements[-1].tag == tag:
            open_elements.pop()
        names = " ".join(filter(None, (g for m in _NAMES.finditer(piece[3]) for g in m.groups()))) if "=" in piece[3] else ""
        element = Element(tag, names, open_elements[-1] if open_elements else None)
        yield "open", element, tag
        if tag in ("script", "style", "textarea", "title"):
            stop = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
        elif tag not in VOID and not piece[3].endswith("/"):
            open_elements.append(element)


def blocks(page: str) -> list[tuple[int, float, str]]:
    """``(place, shift, text)`` of every shown block, with references decoded and white space closed up."""
    found, parts, owner = [], [], None
    def finish():
        text = _WHITE.sub(" ", html.unescape("".join(parts))).strip(" ")
        if text:
            found.append((owner.place if owner else ROOT, owner.shift if owner else 0.0, text))
        parts.clear()
    for kind, element, value in walk(page):
        if kind == "text":
            if element is None or element.shift is not None:
                if not parts:
                    owner = element
                parts.append(value)
        elif value == "br":
            parts.append(" ")
        elif value not in INLINE:
            finish()
    finish()
    return found


def _signed(hashes: list[int]) -> pa.Array:
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def _content_key(shown: list[tuple[int, float, str]]) -> int:
    """A hash that copies of a page share, also if the notices around their text differ."""
    story = [text for _, shift, text in shown if shift > FURNITURE]
    if 2 * sum(map(len, story)) < sum(len(text) for _, _, text in shown):
        story = [text for _, _, text in shown]
    return xxhash.xxh3_64_intdigest("\n".join(story))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``host, content, features`` of every page.

    The features are distinct ``place, shift, kind, feature``: kind 0 for presentation, 1 for content.
    """
    for batch in batches:
        contents, ends, places, shifts, kinds, features = [], [0], [], [], [], []
        for page in batch.column("body").to_pylist():
            children, shift_of = {}, {ROOT: 0.0}
            for kind, element, _ in walk(page or ""):
                if kind != "open" or element.shift is None:
                    continue
                shift_of[element.place] = element.shift
                if element.above != ROOT:
                    children.setdefault(element.above, {})[element.tag] = None
                    children.setdefault(element.place, {})
            shown = blocks(page or "")
            rows = {(place, 0, xxhash.xxh3_64_intdigest(" ".join(tags))) for place, tags in children.items()}
            rows.update((place, 1, xxhash.xxh3_64_intdigest(text)) for place, _, text in shown)
            for place, kind, feature in sorted(rows):
                places.append(place)
                shifts.append(shift_of[place])
                kinds.append(kind)
                features.append(feature)
            contents.append(_content_key(shown))
            ends.append(len(places))
        rows = pa.StructArray.from_arrays([_signed(places), pa.array(shifts, pa.float64()), pa.array(kinds, pa.int32()),
                                           _signed(features)], ["place", "shift", "kind", "feature"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), _signed(contents), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)],
            ["host", "content", "features"])


def style_tree(pages: DataFrame) -> DataFrame:
    """``host, place, shift, importance`` of the merged trees of ``pages`` (``host, body``).

    Copies of a page count once. With n pages that have the place, a text on k of them counts
    1 - log k / log n; presentation counts by its entropy to the base n. The importance of a place
    that only one page has is null.
    """
    distinct = pages.mapInArrow(
        _features, "host string, content bigint, features array<struct<place:bigint,shift:double,kind:int,feature:bigint>>"
    ).groupBy("host", "content").agg(F.min("features").alias("features"))
    seen = distinct.select("host", F.inline("features")).groupBy("host", "place", "shift", "kind", "feature").agg(
        F.count("*").alias("k"))
    style, text = F.col("kind") == 0, F.col("kind") == 1
    sums = seen.groupBy("host", "place", "shift").agg(
        F.greatest(F.sum(F.when(style, F.col("k"))), F.max("k"), F.lit(1)).alias("n"),
        F.sum(F.when(style, F.col("k") * F.log("k"))).alias("styles"),
        F.avg(F.when(text, F.log("k"))).alias("spread"))
    scale = F.log("n")
    varied = F.coalesce((scale - F.col("styles") / F.col("n")) / scale, F.lit(0.0))
    particular = 1 - F.coalesce(F.col("spread"), F.lit(0.0)) / scale
    return sums.select("host", "place", "shift", F.when(F.col("n") >= 2,
        CONTENT_WEIGHT * particular + (1 - CONTENT_WEIGHT) * varied).alias("importance"))


def main_text(page: str, overturned: set[int]) -> str:
    """Blocks of the important branches, one a line.

    Names decide, except at the places ``overturned``, where what was measured says otherwise.
    """
    return "\n".join(text for place, shift, text in blocks(page)
                     if (UNMEASURED + shift >= MIN_IMPORTANCE) != (place in overturned))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: tuple[str | None, set[int]] = (None, set())
    for batch in batches:
        texts = []
        for host, page, tree in zip(*(batch.column(c) for c in ("host", "body", "tree"))):
            if known[0] != host.as_py():
                known = host.as_py(), {place % (1 << 64) for place in tree.as_py() or []}
            texts.append(main_text(page.as_py() or "", known[1]))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    Pages without a host in their url share one style tree. Null and empty pages have an empty
    text. Repeated rows stay; other columns are ignored.
    """
    host, _ = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", F.col("html").alias("body"), host.alias("host"))
    # A page needs only the places where measuring changes what names alone would decide.
    by_name = F.lit(UNMEASURED) + F.col("shift") >= MIN_IMPORTANCE
    overturned = style_tree(rows.select("host", "body")).where((F.col("importance") + F.col("shift") >= MIN_IMPORTANCE) != by_name)
    by_host = stored_table(overturned.groupBy("host").agg(F.collect_list("place").alias("tree")), "style-trees")
    return rows.join(by_host, "host", "left").select("page_id", "url", "host", "body", "tree").mapInArrow(
        _extracted, "page_id bigint, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))
