"""The main text of web pages, found as the page's maximum-scoring run of words and tags.

Words score positive and tags negative. How much depends on the element that holds the
word and on the tag, and is learned from pages whose markup names their article. One scan
finds the contiguous region with the highest sum; menus, adverts and the like inside it
are left out of its text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: About so many pages are learned from, chosen by a hash of their id.
SAMPLE_PAGES = 2_000
#: Elements that start a new block of text.
BLOCKS = frozenset("address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre "
                   "section summary table tbody td tfoot th thead title tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose words are never part of an article.
ASIDES = frozenset("nav aside footer form button select menu dialog title iframe object".split())
#: Words in a class, id or role that mark such an element as well.
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|masthead|menu|"
    r"modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?![a-z])")
PARSE = re.compile(
    r"<!--(?:.*?-->|.*)|<(script|style|noscript|template|textarea|svg)(?=[\s>/])(?:.*?</\1\s*>|.*)|<[!?][^>]*>?"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S | re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: An element is an aside for its class, id or role, or whatever it is called.
NAMED, TAGGED = 1, 1_000_000
WORD_SCORE, TAG_SCORE, ASIDE_SCORE, LIMIT = 1.0, -0.5, -4.0, 6.0


class Element:
    """An element of a page and the one that holds it.

    ``own`` tells what makes it an aside: nothing, ``NAMED`` or ``TAGGED``. ``aside`` and
    ``cut``, for an aside inside the article, are known once the page is read to its end.
    """
    __slots__ = ("name", "parent", "block", "article", "own", "named", "at", "end", "words",
                 "depth", "holds", "inside", "aside", "cut")

    def __init__(self, name: str, parent: Element | None, own: int = 0, named: bool = False, at: int = 0, words: int = 0):
        self.name, self.parent, self.own, self.named = name, parent, own, named
        self.at, self.end = at, at  # the tokens of its tags
        self.words = words  # before it, then in it
        self.block = name if name in BLOCKS or not parent else parent.block
        self.article = name in ("article", "main") or bool(parent and parent.article)
        self.depth, self.holds, self.inside, self.aside, self.cut = 0, False, False, False, False


def keep_holders(element: Element) -> None:
    """Let no element around this one be an aside for its class, id or role, or as a form."""
    holder = element.parent
    while holder and not holder.holds:
        holder.holds = True
        if holder.own == NAMED:
            holder.own = 0
        holder = holder.parent


def settle_asides(elements: list[Element]) -> None:
    """Decide which elements are asides; ``elements`` has each after the one that holds it.

    Layout wrappers often have names such as "has-sidebar", so an element that holds the
    page's ``main`` or article is judged by its words. The page's article is the one in the
    fewest asides, the longest of those. A comment or teaser can be an ``article`` too; one
    with such a name counts only if the page has nothing else. All words outside the page's
    article, or outside ``main`` if it has none, are asides.
    """
    mains = [e for e in elements if e.name == "main"]
    for element in mains:
        keep_holders(element)
    for element in elements[1:]:
        element.depth = element.parent.depth + element.own
    articles = [e for e in elements if e.name == "article" and e.depth < TAGGED]
    bodies = mains
    if articles := [e for e in articles if not e.named] or ([] if mains else articles):
        bodies = [max(articles, key=lambda e: (-e.depth, e.words))]
        keep_holders(bodies[0])
    for element in elements[1:]:
        holder = element.parent
        element.inside = holder.inside or element in bodies
        element.aside = holder.aside or element.own > 0
        element.cut = holder.cut or element.own > 0 and holder.inside and not holder.aside
    if any(e.words for e in bodies if not e.aside):
        for element in elements:
            element.aside = element.aside or not element.inside


class Page:
    """A page as a row of tokens: tags, and texts with the element that holds them."""

    def __init__(self, html: str):
        self.tokens: list[tuple[str, str, int]] = []  # kind, text, words
        self.holders: list[Element] = []
        self.words = 0
        elements = [Element("", None)]
        open_tags = elements[:]
        places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each name

        def close(at: int) -> None:
            for element in open_tags[at:]:
                places[element.name].pop()
                element.words = self.words - element.words
            del open_tags[at:]
        at = 0
        for match in PARSE.finditer(html):
            self._add_text(html[at:match.start()], open_tags[-1])
            at = match.end()
            if not (name := match[3]):
                continue
            name = name.lower()
            if match[2]:
                if places[name]:
                    open_tags[places[name][-1]].end = len(self.tokens)
                    close(places[name][-1])
                self._add(f"/{name}", "", 0, open_tags[-1])
                continue
            if name in ("p", "li") and open_tags[-1].name == name:
                close(len(open_tags) - 1)  # its end tag was left out
            holder = open_tags[-1]
            marks = " ".join(filter(None, (x for m in NAMES.findall(match[4]) for x in m))).lower()
            named = bool(marks and ASIDE_NAMES.search(marks.replace("_", "-")))
            if name in ("html", "body", "main", "article"):
                own = 0
            elif name in ASIDES and name != "form" or name == "header" and not holder.article:
                own = TAGGED
            else:
                own = NAMED if named or name == "form" else 0
            self._add(f"{name}!" if own else name, "", 0, holder)
            filled = name not in VOID and not match[4].endswith("/")
            if filled or own:
                elements.append(Element(name, holder, own, named, len(self.tokens) - 1, self.words))
            if filled:
                places[name].append(len(open_tags))
                open_tags.append(elements[-1])
        self._add_text(html[at:], open_tags[-1])
        close(1)
        settle_asides(elements)
        for element in elements[1:]:
            if not element.own:
                self.tokens[element.at] = (element.name, "", 0)
            elif element.cut:  # its tags go with it
                self.holders[element.at] = self.holders[element.end] = element
        self.aside = [holder.aside for holder in self.holders]
        self.in_article = [holder.article for holder in self.holders]
        self.cut = [holder.cut for holder in self.holders]

    def _add(self, kind: str, text: str, words: int, holder: Element) -> None:
        self.tokens.append((kind, text, words))
        self.holders.append(holder)
        self.words += words

    def _add_text(self, raw: str, holder: Element) -> None:
        if raw:
            text = unescape(raw)
            self._add(f"#{holder.block}", text, len(text.split()), holder)

    def counts(self) -> tuple[Counter, Counter] | None:
        """How often each kind stands in the article and outside; None if no element names it."""
        names = [kind for kind, *_ in self.tokens]
        if names.count("article") != 1:
            return None
        inside, outside = Counter(), Counter()
        for (kind, _, words), aside, article in zip(self.tokens, self.aside, self.in_article):
            (inside if article and not aside and kind != "article" else outside)[kind] += words if kind[0] == "#" else 1
        return inside, outside

    def main_text(self, weights: dict[str, float]) -> str:
        """The text of the highest-scoring region, one line for each block.

        An aside inside the article scores nothing, so that it does not split the region.
        """
        best, region, total, start = 0.0, (0, 0), 0.0, 0
        for i, ((kind, _, words), aside, cut) in enumerate(zip(self.tokens, self.aside, self.cut)):
            if cut:
                continue
            if kind[0] == "#":
                total += words * (ASIDE_SCORE if aside else max(weights.get(kind, WORD_SCORE), 0.05))
            else:
                total += min(weights.get(kind, TAG_SCORE), -0.01) if not aside else 0
            if total <= 0:
                total, start = 0.0, i + 1
            elif total > best:
                best, region = total, (start, i + 1)
        blocks = [[]]
        for (kind, text, _), aside in zip(self.tokens[slice(*region)], self.aside[slice(*region)]):
            if kind[0] != "#":
                if kind.strip("/!") in BLOCKS:
                    blocks.append([])
                elif kind == "br":
                    blocks[-1].append(" ")
            elif not aside:
                blocks[-1].append(text)
        return "\n".join(filter(None, (" ".join("".join(block).split()) for block in blocks)))


def learn_weights(pages: DataFrame, sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """Scores of words by the element that holds them and of tags by name.

    A score is the logarithm of how much more often the kind stands inside an article than
    outside, on a bounded sample of pages with one ``article`` element. Kinds that the
    sample lacks get fixed scores, and so do all when no page is labelled.
    """
    share = min(1_000_000, sample * 1_000_000 // max(1, pages.count()) + 1)
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside, outside = Counter(), Counter()
            for html in batch.column(0):
                if found := Page(html.as_py() or "").counts():
                    inside += found[0]
                    outside += found[1]
            kinds = sorted(inside | outside)
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array([inside[k] for k in kinds], pa.int64()),
                                              pa.array([outside[k] for k in kinds], pa.int64())], ["kind", "inside", "outside"])
    totals = (chosen.mapInArrow(count, "kind string, inside long, outside long")
              .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    return {r["kind"]: max(-LIMIT, min(LIMIT, log((r["inside"] + 0.5) / (r["outside"] + 0.5)))) for r in totals}


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; an empty text where nothing scores."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html.as_py() or "").main_text(weights) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])
    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_main_text(pages, learn_weights(pages))
