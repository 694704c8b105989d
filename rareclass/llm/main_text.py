"""The main text of web pages: flat text blocks judged by a decision tree.

A page becomes a flat list of text blocks.  Each block is described by its
word count and link density, those of its neighbours, and where it stands (in
an article, in page furniture, or neither).  A small decision tree, trained on
a labelled table of blocks, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.llm.decision_trees import Split, tree_of, tree_value
from rareclass.session import ship_package

_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
_FURNITURE = frozenset("nav footer header aside form menu dialog".split())
_UNSEEN = ("script", "style", "title", "noscript", "template", "svg", "math", "iframe", "object", "textarea",
           "select", "button", "audio", "video", "canvas")
#: Their content is no markup: left open, they reach to the end of the page, as in browsers.
_RAW = frozenset("script style title textarea iframe".split())
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in _UNSEEN}
_VOID = frozenset("head area base br col embed hr img input link meta param source track wbr p li dt dd tr td th option".split())
#: Words in class, id and role attributes that mark page furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header login masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination popup promo promoted promotion related replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<unseen>" + "|".join(_UNSEEN) + r")(?=[\s/>])[^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
_HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)
_PARTS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    words: int
    links: float
    place: int


ELSEWHERE, ARTICLE, FURNITURE = 0, 1, 2


def _is_furniture(tag: str, rest: str) -> bool:
    if tag in _FURNITURE:
        return True
    if not rest or tag in ("html", "head", "body", "main", "article"):
        return False
    names = " ".join(x or y or z for x, y, z in _NAMES.findall(rest)).lower()
    return not _FURNITURE_NAMES.isdisjoint(_PARTS.findall(names)) or bool(
        _HIDDEN.search(rest) or _HIDDEN_ATTRIBUTE.search(_QUOTED.sub(" ", rest)))


def text_blocks(page: str | None) -> list[Block]:
    """The text blocks of ``page`` in order.  Tags may be left open; an end tag
    without a start is ignored.  Null or empty pages have none."""
    blocks: list[Block] = []
    held: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, int]] = []
    in_link = False
    page = page or ""

    def close_block() -> None:
        words = html.unescape("".join(held)).split()
        if words:
            in_links = len(html.unescape("".join(linked)).split())
            blocks.append(Block(" ".join(words), len(words), min(1.0, in_links / len(words)),
                                open_tags[-1][1] if open_tags else ELSEWHERE))
        held.clear()
        linked.clear()

    def add(text: str) -> None:
        held.append(text)
        if in_link:
            linked.append(text + " ")

    at = 0
    endless: set[str] = set()
    while found := _TAG.search(page, at):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        tag = found["tag"]
        if tag is None:
            if found["unseen"]:
                close_block()
                name = found["unseen"].lower()
                if name in ("svg", "math") and found[0].endswith("/>"):
                    continue
                end = None if name in endless else _ENDS[name].search(page, at)
                if end:
                    at = end.end()
                    continue
                endless.add(name)
                if name in _RAW:
                    at = len(page)
            continue
        tag = tag.lower()
        if tag in _INLINE:
            in_link = not found["end"] if tag == "a" else in_link
            continue
        close_block()
        in_link = False
        if tag in _VOID and not (found["rest"] and _is_furniture(tag, found["rest"])):
            continue
        if found["end"]:
            names = [t for t, _ in open_tags]
            if tag in names:
                del open_tags[len(names) - 1 - names[::-1].index(tag):]
            continue
        place = open_tags[-1][1] if open_tags else ELSEWHERE
        if place != FURNITURE:
            place = FURNITURE if _is_furniture(tag, found["rest"]) else ARTICLE if tag in ("article", "main") else place
        if not found["rest"].endswith("/"):
            open_tags.append((tag, place))
    if at < len(page):
        add(page[at:])
    close_block()
    return blocks


def block_features(blocks: list[Block]) -> list[list[float]]:
    """Word count and link density of each block, the one before and the one
    after, and whether it stands in an article or in page furniture."""
    none = Block("", 0, 0.0, ELSEWHERE)
    rows = []
    for before, b, after in zip([none, *blocks[:-1]], blocks, [*blocks[1:], none]):
        rows.append([float(b.words), b.links, float(before.words), before.links, float(after.words), after.links,
                     float(b.place == ARTICLE), float(b.place == FURNITURE)])
    return rows


_LONG = "Rain fell on the valley for most of the week and the river rose above the old stone bridge near the mill "
#: Labelled pages, invented for training: each text starts with + where it belongs to the main text, else with -.
LABELLED_PAGES = (
    f"<header><h1>-The Valley Post</h1></header><nav><ul><li><a>-Home</a><li><a>-World</a></ul></nav><article><h1>+Flood</h1>"
    f"<p>+{_LONG}<p>+So it goes.<p>+Yes.<p>+{_LONG}<ul><li>+One<li>+Two words</ul><p><a>+More on this</a></article>"
    f"<aside>-{_LONG}</aside><div class=comments><p>-{_LONG}<p>-Nice!</div><footer>-All rights reserved by the paper</footer>",
    f"<div><a>-Home</a> <a>News</a></div><div><a>-Sport</a></div><p>+{_LONG}<p>+A short line here stays.<p>+{_LONG}{_LONG}<p>+Yes."
    f"<p>+{_LONG}<p>+So be it.<p>+{_LONG}<div><a>-Ten more stories from the same town this week</a></div><div><a>-Next page</a></div><div><a>-Contact us</a></div>",
    f"<div class=cookie-notice>-We use cookies. {_LONG}</div><main><h2>+Prices</h2><p>+Up.<p>+{_LONG}<div class=ad>-Buy now"
    f"</div><p>+Down.<form>-Your mail address {_LONG}</form><p>+{_LONG}</main><div><a>-Imprint</a></div>",
    f"<nav><a>-A</a></nav><p>-Menu</p><div><a>-Login</a></div>"
    f"<div><a>-Weather for the whole valley</a> <a>Letters to the editor</a></div><div>+{_LONG}</div><div>+{_LONG}{_LONG}</div><div><a>-Top</a></div>",
    f"<article><p>+Ok.</article><article><p><a>+Link</a><p>+{_LONG}</article><div class=sidebar>-{_LONG}{_LONG}</div>",
)


def labelled_blocks(spark: SparkSession) -> DataFrame:
    """The labelled table: ``x`` (features) and ``main`` (0 or 1)."""
    rows = []
    for page in LABELLED_PAGES:
        blocks = text_blocks(page)
        rows += [(x, int(b.text[0] == "+")) for x, b in zip(block_features(blocks), blocks)]
    return spark.createDataFrame(rows, "x array<double>, main int")


def fit_block_tree(labelled: DataFrame, depth: int = 5) -> Split | float:
    """A decision tree over ``x`` that predicts ``main``."""
    rows = labelled.select(array_to_vector("x").alias("features"), F.col("main").cast("double").alias("label")).coalesce(1)
    return tree_of(DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=1, seed=1).fit(rows))


def extract_main_text(pages: DataFrame, tree: Split | float) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``
    (``page_id``, ``url``, ``html``).  Main blocks are joined by one space in
    page order.  Null, empty or textless pages give an empty text."""
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page in batch["html"]:
                blocks = text_blocks(page)
                texts.append(" ".join(b.text for b, x in zip(blocks, block_features(blocks)) if tree_value(tree, x) >= 0.5))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
