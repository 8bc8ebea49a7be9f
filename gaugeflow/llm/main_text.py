"""Main text of web pages by the ratios of their tag paths.

All text blocks with the same path of tags from the root count as one kind. A path with much
text and punctuation, and few links, marks content; its score passes to the blocks around it in
the same container, so headings and short paragraphs stay with their article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.shipping import ship

#: Elements that never hold main text.
ASIDE = frozenset(
    "head title script style noscript template nav footer aside button select option textarea"
    " iframe object svg canvas audio video dialog menu".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small"
    " span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark page furniture and readers' comments.
FURNITURE = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|complementary"
    r"|contentinfo|cookies?|consent|disqus|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|widget)(?![a-z])")
#: Furniture names and forms may also stand on a wrapper of the whole page. Such an element counts as a wrapper
#: if it holds this share of the page's text, or the smaller one with the main heading or the first article.
WRAPPER, TITLED_WRAPPER = 0.8, 0.5
REPLIES = re.compile(r"(?<![a-z])(?:comments?|comment-?list|disqus|replies)(?![a-z])")
#: Elements whose end tag may be missing, and what ends them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
ENDERS = frozenset().union(*ENDED_BY.values())
#: Elements inside so many others count as part of the innermost, as in browsers.
DEEPEST = 512
HOLDERS = frozenset("ul ol dl table article section main body".split())

#: A path is content from this share of the best score; a container's score fades this much
#: with each level below it; a punctuation mark counts as so many characters.
SHARE, FADE, MARK = 0.15, 0.8, 10

_MARKUP = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)|<!--|<[!?]")
_STOP = re.compile("[>\"']")
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in ("script", "style", "title", "textarea")}
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NUMBER = re.compile(r"\d+")
_MARKS = re.compile(r"[.,;:!?…。、，！？]")


class Block(NamedTuple):
    """A run of text with its path of block elements, how many characters are in links, and the elements
    around it that may be furniture."""

    path: tuple[str, ...]
    text: str
    linked: int
    doubtful: tuple[int, ...] = ()


class Tag(NamedTuple):
    """A piece of markup with its place. Without a name it is a comment or the like."""

    start: int
    end: int
    closing: bool = False
    name: str = ""
    attributes: str = ""


def tags_of(page: str) -> Iterator[Tag]:
    """Markup of a page from start to end, in time that grows with its length however broken it is."""
    at, last = 0, {quote: page.rfind(quote) for quote in "\"'"}
    while found := _MARKUP.search(page, at):
        if not found[2]:
            mark = "-->" if found[0] == "<!--" else ">"
            end = page.find(mark, found.end())
            at = len(page) if end < 0 else end + len(mark)
            yield Tag(found.start(), at)
            continue
        end = found.end()
        while (stop := _STOP.search(page, end)) and stop[0] != ">":
            # A quote without a partner is a plain character.
            alone = stop.start() == last[stop[0]]
            end = stop.end() if alone else page.index(stop[0], stop.end()) + 1
        if not stop:
            return
        at, name = stop.end(), found[2].lower()
        if name in _RAW_END and not found[1]:
            ending = _RAW_END[name].search(page, at)
            at = ending.end() if ending else len(page)
            yield Tag(found.start(), at)
        else:
            yield Tag(found.start(), at, bool(found[1]), name, page[found.end():stop.start()])


class _Page:
    """Collects the blocks of a page while its tags go by."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open: list[tuple[str, str, bool, tuple[int, ...], bool]] = []
        self._doubtful = self._articles = 0
        self._titled: set[int] = set()
        self._replies: set[int] = set()
        self._parts: list[str] = []
        self._linked = self._links = 0

    def text(self, raw: str) -> None:
        if raw and not (self._open and self._open[-1][2]):
            self._parts.append(raw)
            self._linked += len(raw) * bool(self._links)

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        if text:
            doubtful = self._open[-1][3] if self._open else ()
            self.blocks.append(Block(tuple(x[1] for x in self._open), text, self._linked, doubtful))
        self._parts, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            self._links += tag == "a"
            if tag == "br":
                self._parts.append(" ")
            return
        self.end_block()
        if self._open and self._open[-1][0] == "p":
            self._open.pop()
        for depth in range(len(self._open) - 1, -1, -1) if tag in ENDERS else ():
            name = self._open[depth][0]
            if tag in ENDED_BY.get(name, ()):
                del self._open[depth:]
            if name in HOLDERS:
                break
        if tag in VOID or len(self._open) >= DEEPEST:
            return
        names = " ".join(filter(None, (x for m in _NAMED.findall(attributes) for x in m))).lower()
        inside = bool(self._open) and self._open[-1][4]
        hidden = (tag in ASIDE or bool(self._open) and self._open[-1][2]
                  or tag == "header" and not inside)
        doubtful = self._open[-1][3] if self._open else ()
        if tag == "form" or tag not in ("html", "body", "article", "main") and FURNITURE.search(names):
            self._doubtful += 1
            doubtful += (self._doubtful,)
            if REPLIES.search(names):
                self._replies.add(self._doubtful)
        if tag in ("h1", "main") or tag == "article" and not self._articles:
            self._titled.update(doubtful)
        self._articles += tag == "article"
        # Sections of one article are judged together, whatever their names, and so are numbered parts.
        named = names and tag != "section" and not inside
        self._open.append((tag, f"{tag}.{_NUMBER.sub('', names)}" if named else tag, hidden, doubtful,
                           inside or tag in ("article", "main")))

    def without_furniture(self) -> list[Block]:
        """The blocks outside furniture. Elements that hold most of the page's text are wrappers."""
        sizes: dict[int, int] = defaultdict(int)
        for block in self.blocks:
            for k in block.doubtful:
                sizes[k] += len(block.text)
                if k in self._replies:
                    break
        total = sum(len(b.text) for b in self.blocks if not self._replies.intersection(b.doubtful))
        wrappers = {k for k, size in sizes.items() if k not in self._replies - self._titled
                    and size >= total * (TITLED_WRAPPER if k in self._titled else WRAPPER)}
        return [b for b in self.blocks if wrappers.issuperset(b.doubtful)]

    def end(self, tag: str) -> None:
        if tag in INLINE:
            self._links = max(0, self._links - (tag == "a"))
            return
        self.end_block()
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                break


def blocks_of(page: str) -> list[Block]:
    """Text blocks of a page outside menus, forms, scripts and the like, in page order."""
    found, at = _Page(), 0
    for tag in tags_of(page):
        found.text(page[at:tag.start])
        at = tag.end
        if tag.name:
            (found.end(tag.name) if tag.closing else found.start(tag.name, tag.attributes))
    found.text(page[at:])
    found.end_block()
    return found.without_furniture()


def content_paths(blocks: list[Block]) -> set[tuple[str, ...]]:
    """Paths whose smoothed and fused ratio reaches a share of the page's best."""
    weight = [max(0, len(b.text) - 2 * b.linked) + MARK * len(_MARKS.findall(b.text))
              for b in blocks]
    # Smoothing over neighbours in the page evens out single short or long blocks.
    padded = [weight[0], *weight, weight[-1]] if weight else []
    totals: dict[tuple[str, ...], float] = defaultdict(float)
    for k, block in enumerate(blocks):
        smooth = (padded[k] + 2 * padded[k + 1] + padded[k + 2]) / 4
        totals[block.path[:-1]] += min(smooth, 2 * weight[k])
    score = {path: max(totals.get(path[:-1 - up], 0) * FADE ** up
                       for up in range(max(1, len(path))))
             for path in {b.path for b in blocks}}
    best = max(score.values(), default=0)
    return {path for path, value in score.items() if value >= SHARE * best}


def main_text_of(page: str | None) -> str:
    """The content blocks of a page, one on each line. Empty if there are none."""
    blocks = blocks_of(page or "")
    chosen = content_paths(blocks)
    return "\n".join(b.text for b in blocks if b.path in chosen)


def main_texts(pages: DataFrame, page: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` of each row with ``text``, the main text of its whole page.

    Null and empty pages, and pages without text, give an empty text.
    """
    ship(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text_of(x.as_py()) for x in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts],
                                             names=[*batch.schema.names[1:], "text"])

    rows = pages.select(F.col(page).alias("_page"), *keep)
    return rows.mapInArrow(extract, pages.select(*keep).withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return (main_texts(pages, keep=("page_id", "url"))
            .withColumn("n_chars", F.length("text").cast("long")))
