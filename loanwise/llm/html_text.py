"""The main text of web pages, found by what the pages of a host have in common.

Each page names the container that seems to hold its article. These votes are
counted per host by generalised path, such as ``body/div.page/div.post-#``, in
which equal steps in a row are one, and every page is then read again through the paths that won on its host. A
page on which none of them fits keeps its own choice.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanwise.llm.staging import broadcast_if_small, staged

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
#: Elements that the next one of these kinds, or any block in the case of ``p``, ends.
REPEATING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table select".split())
NEVER_TEXT = frozenset("head script style noscript template nav footer aside button select textarea iframe svg "
                       "object canvas dialog menu".split())
#: What may stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Parts of class and id names, and roles, that mark what surrounds an article, unless most of the text is there.
AROUND = frozenset("ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs "
                   "consent cookie cookies footer gdpr login masthead menu modal nav navbar navigation "
                   "newsletter notification overlay pager pagination popup promo promotion recommended "
                   "share sharing sidebar signup social sponsor sponsored subscribe subscription "
                   "toolbar complementary contentinfo search".split())
#: Those of what readers add, which can be longer than the article; only an element with the page's h1 is more than that.
REPLIES = frozenset("comment comments disqus replies respond".split())
#: Those that parts of an article have as well. They are left out where they stand beside it, and in it if they are links.
EITHER = frozenset("alert notice notices related widget widgets".split())
HEADER = frozenset(["header"])
CONTAINERS = frozenset("html body div section article main td center".split())
#: A container must hold this part of the text around it to be preferred to its parent.
MOST = 0.7
#: A text with fewer words and characters is a label, which may stand beside an article without being part of it.
LABEL_WORDS, LABEL_CHARACTERS = 4, 25
#: A text that stands beside so many different articles of a host belongs to none of them.
REPEATS = 3
#: Paths with a smaller part of a host's votes do not win.
LEAST_VOTES = 0.1
#: Hosts whose paths are broadcast at most, so that pages need not be shuffled.
BROADCAST_HOSTS = 100_000


def is_label(text: str) -> bool:
    return len(text) < LABEL_CHARACTERS and len(text.split()) < LABEL_WORDS


class Page(HTMLParser):
    """The text blocks of a page, each with the element that holds it; scripts, menus and the like are left out.

    ``parent``, ``path``, ``tag``, ``size`` and ``last`` describe elements, which
    are numbered in page order. ``size`` is the text below an element, less
    what is in links, and ``last`` the last element within it. Names of
    elements are judged when the whole page is known.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.path, self.tag, self.size, self.hidden, self.holder = [-1], [""], [""], [0], [False], [-1]
        self.names: dict[int, set[str]] = {}
        self.in_article = [False]
        self.unseen: list[int] = []
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []
        self.titles: list[int] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()
        self.last = list(range(len(self.tag)))
        for own in range(len(self.tag) - 1, 0, -1):
            self.last[self.parent[own]] = max(self.last[self.parent[own]], self.last[own])
        self.titles.sort()
        self.beside: set[int] = set()
        if self.unseen:
            self.judge_unseen()
        if self.names:
            self.judge_names()
        self.telling: dict[int, list[int]] = {}
        for own, text, counted in self.blocks:
            if own not in self.beside:
                self.size[own] += counted
                if counted and not is_label(text):
                    self.telling.setdefault(own, []).append(zlib.crc32(text.encode("utf-8", "replace")))
        self.inner: dict[int, list[int]] = {}
        for own in range(len(self.tag) - 1, 0, -1):
            self.size[self.parent[own]] += self.size[own]
            if self.tag[own] in CONTAINERS and self.size[own]:
                self.inner.setdefault(self.holder[own], []).append(own)

    def below(self, elements: Iterable[int]) -> set[int]:
        """These elements and all within them."""
        found, end = set(), -1
        for own in sorted(elements):
            if own > end:
                end = self.last[own]
                found.update(range(own, end + 1))
        return found

    def count(self, ordered: list[int], outer: int) -> int:
        """How many of these elements, which are in page order, are ``outer`` or within it."""
        return bisect_left(ordered, self.last[outer] + 1) - bisect_left(ordered, outer)

    def marked(self) -> list[int]:
        return [i for i, tag in enumerate(self.tag) if tag in ("article", "main") and not self.hidden[i]]

    def running_size(self, labels: bool = True) -> list[int]:
        """The text in all elements before each one, and in the end that of the page."""
        held = [0] * len(self.tag)
        for own, text, counted in self.blocks:
            held[own] += counted if labels or not is_label(text) else 0
        return [0, *accumulate(held)]

    def judge_unseen(self) -> None:
        """Drop forms and what is not displayed, but for those around the page's text, as some sites have them."""
        before, marked = self.running_size(labels=False), self.marked()
        dropped = self.below([i for i in self.unseen
                              if before[self.last[i] + 1] - before[i] < max(1, MOST * before[-1])
                              or marked and not self.count(marked, i)])
        self.drop(dropped)
        for own in dropped:
            self.hidden[own] = True

    def judge_names(self) -> None:
        """Drop the blocks of elements that surround the article by their names, and note in ``beside`` those that may."""
        heads = [t for t in self.titles if self.tag[t] == "h1"]
        self.drop(self.below([i for i, names in self.names.items() if names & REPLIES and not self.count(heads, i)]))
        before, marked = self.running_size(), self.marked()
        self.drop(self.below([i for i, names in self.names.items()
                              if names & (AROUND | HEADER) and not self.count(marked, i)
                              and (marked or 2 * (before[self.last[i] + 1] - before[i]) <= before[-1])]))
        either = self.below([i for i, names in self.names.items() if names & EITHER])
        self.blocks = [b for b in self.blocks if b[2] or b[0] not in either]
        if 2 * sum(b[2] for b in self.blocks if b[0] in either) < sum(b[2] for b in self.blocks):
            self.beside = either

    def drop(self, elements: set[int]) -> None:
        self.blocks = [b for b in self.blocks if b[0] not in elements]
        self.titles = [t for t in self.titles if t not in elements]

    def end_block(self) -> None:
        text, own = " ".join("".join(self.pieces).split()), self.block_owner if self.pieces else 0
        if text:
            self.blocks.append((own, text, max(0, len(text) - 2 * self.linked)))
            if self.tag[own] in ("h1", "h2"):
                self.titles.append(own)
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag == "body" or tag not in IN_HEAD and self.tag[self.open[-1]] == "head":
            self.leave({"head"}, until=frozenset())
        if tag in VOID:
            return
        if tag not in INLINE:
            self.leave({"p"}, until=CONTAINERS | LISTS)
        if tag in REPEATING:
            self.leave(REPEATING[tag], until=LISTS)
        values = {k: v or "" for k, v in attrs}
        classes = values.get("class", "").lower().split()
        names = set(re.split(r"[\W_]+", " ".join([*classes, values.get("id", "").lower(), values.get("role", "").lower()])))
        up = self.open[-1]
        inside = self.in_article[up]
        unseen = tag == "form" or "hidden" in values or re.search(r"display:\s*none", values.get("style", ""))
        around = tag in NEVER_TEXT or (not inside and tag == "header") or (unseen and tag in INLINE)
        if unseen and not around:
            self.unseen.append(len(self.tag))
        telling = names & (AROUND | REPLIES | EITHER if inside else AROUND | REPLIES | EITHER | HEADER)
        if telling and tag not in ("html", "body", "article", "main"):
            self.names[len(self.tag)] = telling
        self.in_article.append(inside or tag in ("article", "main")
                               or tag not in ("html", "body") and "article" in names)
        step = ".".join([tag, *(re.sub(r"\d+", "#", c) for c in classes)])
        self.open.append(len(self.tag))
        self.parent.append(up)
        self.holder.append(up if self.tag[up] in CONTAINERS or not up else self.holder[up])
        self.path.append(self.path[up] if tag in INLINE or self.path[up].endswith(f"/{step}") else f"{self.path[up]}/{step}")
        self.tag.append(tag)
        self.size.append(0)
        self.hidden.append(self.hidden[up] or bool(around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def leave(self, tags: set[str], until: frozenset[str]) -> None:
        """Close the innermost open element with one of these tags, unless one of ``until`` holds it apart."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[at]]
            if tag in tags:
                del self.open[at:]
                return
            if tag in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave({tag}, until=frozenset() if tag not in INLINE else CONTAINERS | LISTS)

    def handle_data(self, data: str) -> None:
        if self.tag[self.open[-1]] == "head" and data.strip():
            self.leave({"head"}, until=frozenset())
        own = self.open[-1]
        if self.hidden[own]:
            return
        if self.tag[own] in INLINE:
            self.linked += len(data) if any(self.tag[i] == "a" for i in self.open[-4:]) else 0
            while self.tag[own] in INLINE:
                own = self.parent[own]
        if not self.pieces:
            self.block_owner = own
        self.pieces.append(data)

    def left_out(self, outer: int, chosen: list[int]) -> set[int]:
        """Digests of the texts in ``outer`` that choosing these elements would lose, without labels and links."""
        lost, at, end = set(), outer, self.last[outer] + 1
        for own in [*sorted(chosen), end]:
            for i in range(at, min(own, end)):
                lost.update(self.telling.get(i, ()))
            at = max(at, self.last[own] + 1) if own < end else end
        return lost

    def descent(self) -> list[tuple[int, set[int]]]:
        """Containers from the page inwards that still have most of the text and the titles next to it.

        Each comes with what the step to it leaves out. An article or main
        element says itself that nothing around it belongs to it.
        """
        at, steps = 0, [(0, set())]
        largest = [size if tag in ("article", "main") else 0 for tag, size in zip(self.tag, self.size)]
        for own in range(len(self.tag) - 1, 0, -1):
            largest[self.parent[own]] = max(largest[self.parent[own]], largest[own])
        while self.tag[at] != "article":
            best = max(self.inner.get(at, []), key=lambda i: self.size[i], default=0)
            if not best or self.size[best] < MOST * self.size[at]:
                break
            if self.count(self.titles, at) > self.count(self.titles, best):
                break
            steps.append((best, set() if largest[best] >= MOST * self.size[best] else self.left_out(at, [best])))
            at = best
        return steps

    def main_container(self, repeated: frozenset[int] = frozenset()) -> int:
        """The innermost container that loses no text but what is ``repeated`` on other pages."""
        at = 0
        for inner, lost in self.descent():
            if not lost <= repeated:
                break
            at = inner
        return at

    def text(self, winning: list[str], repeated: frozenset[int] = frozenset()) -> str:
        """The blocks in the containers of the first winning path that has what the page's own choice has."""
        own = self.main_container(repeated)
        chosen = [own]
        for path in winning:
            matching = [i for i, p in enumerate(self.path)
                        if p == path and self.tag[i] in CONTAINERS and self.path[self.parent[i]] != path]
            if sum(self.size[i] for i in matching) >= MOST * self.size[own] > 0 and self.left_out(own, matching) <= repeated:
                chosen = matching
                break
        inside = self.below(chosen)
        return " ".join(text for holder, text, _ in self.blocks if holder in inside)


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def winning_paths(pages: DataFrame) -> DataFrame:
    """For pages with ``host`` and ``html``: per host, the ``paths`` that most pages choose, most votes first.

    ``repeated`` has the digests of texts that stand beside several articles of the host.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, articles, steps = [], [], []
            for host, html in zip(batch.column(0), batch.column(1)):
                page = Page(html.as_py() or "")
                if page.size[0]:
                    descent = page.descent()
                    inmost = " ".join(text for own, text, _ in page.blocks if descent[-1][0] <= own <= page.last[descent[-1][0]])
                    hosts.append(host.as_py())
                    articles.append(zlib.crc32(inmost.encode("utf-8", "replace")))
                    steps.append([{"path": page.path[i], "lost": sorted(lost)} for i, lost in descent])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(articles, pa.int64()),
                 pa.array(steps, pa.list_(pa.struct([("path", pa.string()), ("lost", pa.list_(pa.int64()))])))],
                names=["host", "article", "steps"])

    found = staged(pages.select("host", "html").mapInArrow(
        read, "host string, article long, steps array<struct<path: string, lost: array<long>>>"), "page-containers")
    lost = found.select("host", "article", F.explode(F.flatten("steps.lost")).alias("text")).distinct()
    repeated = (lost.groupBy("host", "text").count().where(F.col("count") >= REPEATS)
                .groupBy("host").agg(F.collect_list("text").alias("repeated")))
    repeated = broadcast_if_small(staged(repeated, "host-repeats"), rows=BROADCAST_HOSTS)
    none = F.array().cast("array<long>")
    stops = F.array_position(F.transform("steps", lambda s: F.size(F.array_except(
        s["lost"], F.coalesce("repeated", none))) == 0), F.lit(False))
    path = F.element_at("steps.path", F.when(stops > 0, stops - 1).otherwise(-1).cast("int"))
    votes = found.join(repeated, "host", "left").select("host", path.alias("path")).groupBy("host", "path").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("host"))
    ranked = votes.withColumn("share", share).where(F.col("share") >= LEAST_VOTES)
    paths = ranked.groupBy("host").agg(F.transform(
        F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("votes"), "path"))), lambda v: v["path"]).alias("paths"))
    return paths.join(repeated, "host", "left").select("host", "paths", F.coalesce("repeated", none).alias("repeated"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
              name: str = "text") -> DataFrame:
    """One row per page: the key, the url and the article's text in column ``name``.

    White space within a block becomes one space, and so does what lies
    between blocks. A null or empty html, and one without an article, gives an
    empty text. Pages without a usable url share one list of paths. Repeated
    rows each give a row. Other columns are ignored.
    """
    hosted = pages.select(F.col(key), F.col(url), _host(F.col(url)).alias("host"), F.col(html).alias("html"))
    schema = StructType(hosted.schema.fields[:2]).add(name, "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(page.as_py() or "").text(paths.as_py() or [], frozenset(repeated.as_py() or []))
                     for page, paths, repeated in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=schema.names)

    paths = broadcast_if_small(staged(winning_paths(hosted), "host-paths"), rows=BROADCAST_HOSTS)
    return hosted.join(paths, "host", "left").select(key, url, "html", "paths", "repeated").mapInArrow(extract, schema)
