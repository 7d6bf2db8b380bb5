"""The main text of web pages: what the markup says, and what their host's other pages repeat.

The texts of a host's pages are read as one stream of words.  In a suffix array of the
stream, repeated runs are neighbours that agree on their first words.  It is built in parts
that each hold the suffixes of equal first words, so no task needs a whole host.

The array decides on every page.  Where no article is marked, a run that another page of the
host has as well is boilerplate.  Marked articles often quote or repeat each other, so there
only whole blocks are boilerplate that most articles of the host hold, such as a request to
subscribe.  Such blocks are found by the suffixes that start at their beginning, at every
eighth word from there, and eight words before their end.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import slices
from starmart.llm.windows import batch_word_hashes, mixed, window_hashes
from starmart.session import checkpointed, small_enough

#: words of the shortest run that counts as repeated
RUN_WORDS = 8
#: articles that must hold a block, besides being most of their host's, before it counts as boilerplate
FRAME_ARTICLES = 10
#: covered places that are sent to every executor at most
BROADCAST_PLACES = 5_000_000

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: elements without any article text
NOT_TEXT = set(
    "audio button canvas datalist dialog form head iframe math menu nav noscript object script select style svg"
    " template textarea title video aside footer".split()
)
NOT_TEXT_ROLES = set("alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: first words of class names and ids of such elements
NOT_TEXT_NAMES = re.compile(
    r"(?i)(ads?|adverts?|advertisement|adsense|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|respond|share|sharing|sidebar|social"
    r"|sponsor(ed)?|subscribe|toolbar|widget)(?![a-z])"
)
#: elements that hold the whole page and are never left out by their name
WHOLE = {"html", "body", "main"}
#: menus that an article ends if they were never closed
UNCLOSED = {"header", "menu", "nav"}
#: an end tag that is left out: the element ends where one of these starts
ENDS_AT = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "head": {"body", *BLOCKS}}

#: a comment, a tag with its attributes, or other markup
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*+)>|<[!?/][^>]*>""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: elements whose content has no tags, with their end
RAW_TEXT = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "textarea", "title", "iframe")}


class PageReader:
    """Collects a page's blocks of text in order, each with how sure it is part of the article.

    That is 3 in an article, 2 in the main part, 1 elsewhere, and 0 in menus, notices and
    the like.
    """

    def __init__(self) -> None:
        self.blocks: list[tuple[str, int]] = []
        self.parts: list[str] = []
        self.articles = self.mains = 0
        #: the element without text that is open, and how many of its name are
        self.skipped: str | None = None
        self.depth = 0

    def read(self, html: str) -> None:
        at = 0
        while tag := TAG.search(html, at):
            if tag.start() > at:
                self.parts.append(html[at : tag.start()])
            at, name = tag.end(), (tag["name"] or "").lower()
            if name in RAW_TEXT and not tag["end"]:
                self.end_block()
                close = RAW_TEXT[name].search(html, at)
                at = close.end() if close else len(html)
            elif name and tag["end"]:
                self.end(name)
            elif name:
                self.start(name, tag["attrs"])
        self.parts.append(html[at:])
        self.end_block()

    def end_block(self) -> None:
        text = "".join(self.parts)
        # a reference can stand for a blank, so references are decoded first
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            self.blocks.append((text, 0 if self.skipped else 3 if self.articles else 2 if self.mains else 1))
        self.parts = []

    def _without_text(self, name: str, attrs: dict[str, str]) -> bool:
        if name in WHOLE:
            return False
        if name in NOT_TEXT or (name == "header" and not self.articles) or "hidden" in attrs:
            return True
        if attrs.get("role", "").lower() in NOT_TEXT_ROLES or attrs.get("aria-hidden") == "true":
            return True
        return any(map(NOT_TEXT_NAMES.match, f"{attrs.get('class', '')} {attrs.get('id', '')}".split()))

    def start(self, name: str, text: str) -> None:
        if name in BLOCKS or name in NOT_TEXT:
            self.end_block()
        elif name in ("br", "td", "th"):
            self.parts.append(" ")
        if name in VOID:
            return
        if self.skipped:
            if name not in ENDS_AT.get(self.skipped, ()) and not (name in ("article", "main") and self.skipped in UNCLOSED):
                self.depth += name == self.skipped
                return
            self.skipped = None
        attrs = {key.lower(): value.strip("\"'") for key, value in ATTRIBUTE.findall(text)} if text else {}
        if self._without_text(name, attrs):
            self.skipped, self.depth = name, 1
        elif name == "article":
            self.articles += 1
        elif name == "main" or attrs.get("role") == "main":
            self.mains += 1

    def end(self, name: str) -> None:
        if name in BLOCKS or name in NOT_TEXT:
            self.end_block()
        if self.skipped:
            self.depth -= name == self.skipped
            if self.depth == 0:
                self.skipped = None
        elif name == "article":
            self.articles = max(0, self.articles - 1)
        elif name == "main":
            self.mains = max(0, self.mains - 1)


def page_blocks(html: str) -> tuple[list[tuple[str, int]], bool]:
    """A page's blocks of text in order, and whether the page marks its article.

    With each block comes 2 if it is in the marked article, 1 if it can be article text,
    and 0 if it cannot.
    """
    reader = PageReader()
    reader.read(html)
    best = max((place for _, place in reader.blocks), default=0)
    marked = best > 1
    return [(text, 2 if marked and place == best else min(place, 1)) for text, place in reader.blocks], marked


def _host(url: str | None) -> str:
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def _text_hash(windows: np.ndarray) -> int:
    """One hash for a text's windows in their order."""
    return int(np.bitwise_xor.reduce(mixed(windows + np.arange(len(windows), dtype=np.uint64))).view(np.int64)) if len(windows) else 0


def _block_starts(lengths: list[int]) -> np.ndarray:
    """Places of the runs that together cover each block of an article, given the blocks' words."""
    ends = np.cumsum(lengths)
    last = ends[-1] - RUN_WORDS if lengths else -1
    if last < 0:
        return np.empty(0, np.int64)
    starts = [np.r_[end - own : end - RUN_WORDS + 1 : RUN_WORDS, end - own, end - RUN_WORDS] for own, end in zip(lengths, ends, strict=True)]
    return np.unique(np.clip(np.concatenate(starts), 0, last))


def _lists(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).astype(kind)))


def _suffix_heads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page its suffixes, each as a hash of the host and the suffix's first words.

    ``heads`` has those of the text around a marked article, or of the whole page if none is
    marked; ``article_heads`` those that cover the marked article's blocks, with their places.
    """
    for batch in slices(batches):
        streams, articles, lengths, hosts, doubtful = [], [], [], [], []
        for url, html in zip(batch["url"].to_pylist(), batch["html"].to_pylist(), strict=True):
            blocks, marked = page_blocks(html or "")
            streams.append(" ".join(text for text, place in blocks if place < 2).encode("utf-8", "surrogatepass"))
            article = [text for text, place in blocks if place == 2]
            articles.append(" ".join(article).encode("utf-8", "surrogatepass"))
            lengths.append([text.count(" ") + 1 for text in article])
            hosts.append(_host(url).encode())
            doubtful.append(not marked)
        words, counts = batch_word_hashes(streams + articles)
        names, _ = batch_word_hashes([host or b"-" for host in hosts])
        windows = [window_hashes(own, RUN_WORDS) for own in np.split(words, np.cumsum(counts)[:-1])]
        around, inside = windows[: len(streams)], windows[len(streams) :]
        starts = [_block_starts(own) for own in lengths]
        columns = {
            "key": batch["key"],
            # pages of equal text count as one, and so do articles
            "page": pa.array(map(_text_hash, around), pa.int64()),
            "article": pa.array(map(_text_hash, inside), pa.int64()),
            "host": pa.array(names.view(np.int64)),
            "doubtful": pa.array(doubtful),
            "heads": _lists([mixed(own ^ name).view(np.int64) for own, name in zip(around, names, strict=True)], np.int64),
            "starts": _lists(starts, np.int32),
            "article_heads": _lists([mixed(own[at] ^ name).view(np.int64) for own, at, name in zip(inside, starts, names, strict=True)], np.int64),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


HEADS_SCHEMA = (
    "key binary, page long, article long, host long, doubtful boolean, heads array<long>, starts array<int>, article_heads array<long>"
)


def _common_in_articles(found: DataFrame) -> DataFrame:
    """``(head)`` of the runs that most marked articles of their host hold."""
    articles = found.where(F.size("article_heads") > 0)
    hosts = articles.groupBy("host").agg(F.count_distinct("article").alias("articles")).where(F.col("articles") >= FRAME_ARTICLES)
    heads = articles.select("host", "article", F.explode("article_heads").alias("head"))
    held = heads.groupBy("host", "head").agg(F.count_distinct("article").alias("holding")).where(F.col("holding") >= FRAME_ARTICLES)
    return held.join(hosts, "host").where("2 * holding > articles").select("head").distinct()


def repeated_runs(rows: DataFrame) -> DataFrame:
    """``(key, starts)``: where boilerplate runs start in a page's words.

    In pages without a marked article these are the runs that another page of the host has
    too, and in marked articles those that most articles of the host hold.  Places count from
    the start of the page or of the marked article.
    """
    found = checkpointed(rows.mapInArrow(_suffix_heads, HEADS_SCHEMA))
    shared = (
        found.select("page", "doubtful", F.explode("heads").alias("head"))
        .groupBy("head")
        .agg(F.min("page").alias("least"), F.max("page").alias("most"), F.max("doubtful").alias("asked"))
        .where("asked AND least < most")
        .select("head")
    )
    asked = found.where("doubtful").dropDuplicates(["key"]).select("key", F.posexplode("heads").alias("start", "head"))
    common = checkpointed(_common_in_articles(found))
    if small_enough(common, BROADCAST_PLACES):
        common = F.broadcast(common)
    inside = found.select("key", F.explode(F.arrays_zip("starts", "article_heads")).alias("at")).select(
        "key", F.col("at.starts").alias("start"), F.col("at.article_heads").alias("head")
    )
    runs = asked.join(shared, "head").unionByName(inside.join(common, "head"))
    return runs.groupBy("key").agg(F.collect_set("start").alias("starts"))


def _main_text(html: str | None, starts: list[int] | None) -> str:
    """The page's article, without the boilerplate runs that begin at ``starts``."""
    blocks, marked = page_blocks(html or "")
    if marked:
        blocks = [(text, place) for text, place in blocks if place == 2]
    if not starts:
        return "\n\n".join(text for text, place in blocks if place)
    words = [text.split(" ") for text, _ in blocks]
    edges = np.cumsum([0, *map(len, words)])
    covered = np.zeros(edges[-1], bool)
    for start in starts:
        covered[start : start + RUN_WORDS] = True
    left = []
    for (text, place), own, first in zip(blocks, words, edges, strict=False):
        gone = covered[first : first + len(own)]
        if marked:
            # an article loses whole blocks only
            left.append("" if gone.all() else text)
        elif place == 1:
            left.append(" ".join(word for word, out in zip(own, gone, strict=True) if not out))
    return "\n\n".join(filter(None, left))


def main_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the page's main text, in place of the page itself.

    Of a marked article all is kept but the menus, notices, forms, adverts and comments in it
    and the blocks that most articles of the host hold, ``FRAME_ARTICLES`` at least.  Of other
    pages, runs of ``RUN_WORDS`` words or more that a page of other text on the same host
    repeats are removed.  Character references are decoded, blanks in a block
    become one, and blocks are joined by an empty line.  Null or empty pages have the empty
    text, pages without a host count as one host, and repeated rows as one page.  A column
    named ``text`` is replaced.
    """
    own = [c for c in pages.columns if c not in ("text", html_col)]
    given = [F.col(url_col).cast("string"), F.col(html_col)]
    rows = pages.select(
        F.struct(*own).alias("row"),
        F.col(url_col).alias("url"),
        F.col(html_col).alias("html"),
        F.unhex(F.concat(F.hex(F.xxhash64(*given)), F.lpad(F.hex(F.xxhash64(*reversed(given))), 16, "0"))).alias("key"),
    )
    runs = checkpointed(repeated_runs(rows.select("url", "html", "key")))
    places = runs.agg(F.sum(F.size("starts") + 1)).first()[0] or 0
    joined = rows.join(F.broadcast(runs) if places <= BROADCAST_PLACES else runs, "key", "left").select("row", "html", "starts")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [_main_text(*page) for page in zip(batch["html"].to_pylist(), batch["starts"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], names=["row", "text"])

    return joined.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string").select("row.*", "text")
