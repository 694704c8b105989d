"""Finds test items inside documents, also where some characters differ.

An item of ``m`` characters may differ from a passage by ``k`` edits, a fixed
share of ``m``.  Cut into ``k + 1`` pieces, at least one piece of it must occur
unchanged.  One automaton finds all pieces in one pass over a document, and
each place they point to is verified by Myers' bit-parallel edit distance.

Items and texts are compared with A-Z in lower case and each run of white
space as one space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.session import ship_package

#: Test items that one pass over the documents looks for.
ITEMS_PER_PASS = 20_000
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_FOUND = "doc_id long, item_id long, edits int, passage string"


class Item(NamedTuple):
    item_id: int
    text: str
    budget: int


def plain(text: str | None) -> str:
    return " ".join((text or "").translate(_LOWER).split())


def pieces(item: Item) -> list[tuple[int, str]]:
    """``budget + 1`` pieces that make up the item, each with its place."""
    n, parts = len(item.text), item.budget + 1
    cuts = [n * i // parts for i in range(parts + 1)]
    return [(a, item.text[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``pattern`` and any part of ``text``, and where the
    first such part ends."""
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    m = len(pattern)
    mask, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score = mask, 0, m
    best, end = m, 0
    for j, c in enumerate(text):
        eq = where.get(c, 0)
        x = eq | minus
        d = (((x & plus) + plus) ^ plus) | x
        up, down = minus | ~(d | plus), plus & d
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = up << 1 & mask, down << 1 & mask
        plus, minus = (down | ~(d | up)) & mask, up & d & mask
        if score < best:
            best, end = score, j + 1
    return best, end


def _automaton(items: list[Item]) -> ahocorasick.Automaton:
    by_piece: dict[str, list[tuple[int, int, int]]] = {}
    for i, item in enumerate(items):
        for start, piece in pieces(item):
            by_piece.setdefault(piece, []).append((i, start, len(piece)))
    automaton = ahocorasick.Automaton()
    for piece, hits in by_piece.items():
        automaton.add_word(piece, hits)
    automaton.make_automaton()
    return automaton


def _matches(text: str, items: list[Item], automaton: ahocorasick.Automaton) -> Iterator[tuple[int, int, str]]:
    places: dict[int, set[int]] = {}
    for end, hits in automaton.iter(text):
        for i, start, length in hits:
            places.setdefault(i, set()).add(end + 1 - length - start)
    for i, starts in places.items():
        item, best, covered = items[i], None, -1 - len(text)
        for start in sorted(starts):
            if start <= covered:
                continue
            covered = start + item.budget
            window = text[max(0, start - item.budget):max(0, covered + len(item.text) + item.budget)]
            edits, end = best_match(item.text, window)
            if edits <= item.budget and (best is None or edits < best[0]):
                best = edits, window[max(0, end - len(item.text)):end]
        if best:
            yield item.item_id, *best


def _searched(shared):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = shared.value
        automaton = _automaton(items)
        for batch in batches:
            rows = [(doc, *hit) for doc, text in zip(batch["doc_id"], batch["text"]) if text
                    for hit in _matches(plain(text), items, automaton)]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "passage"])
    return search


def find_test_items(docs: DataFrame, items: DataFrame, edit_share: float = 0.05, min_chars: int = 20) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``passage`` for every document
    and test item that it holds with at most ``edit_share`` of the item's
    characters edited, once per pair.

    ``items`` has ``item_id`` and ``text``; items shorter than ``min_chars``
    characters (null and empty ones too) are too common to tell and match
    nothing.  The items are read in blocks of ``ITEMS_PER_PASS``, and every
    block is searched for in all documents.  Null texts hold nothing."""
    spark = docs.sparkSession
    ship_package(spark)
    source = (Item(r["item_id"], t, int(len(t) * edit_share)) for r in items.select("item_id", "text").dropDuplicates().toLocalIterator()
              if len(t := plain(r["text"])) >= min_chars)
    found = [docs.select("doc_id", "text").mapInPandas(_searched(spark.sparkContext.broadcast(block)), _FOUND)
             for block in _blocks(source)]
    if not found:
        return spark.createDataFrame([], _FOUND)
    best = F.min(F.struct("edits", "passage")).alias("best")
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.edits", "best.passage")


def _blocks(items: Iterable[Item]) -> Iterator[list[Item]]:
    items = iter(items)
    while block := list(islice(items, ITEMS_PER_PASS)):
        yield block
