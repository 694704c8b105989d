"""Ranked word search over whole documents with bit-sliced signatures.

A term that occurs in a document counts more the rarer it is and the more often
the document has it, and less the longer the document is.

1. One pass turns every document into a Bloom signature of its terms.  A term that
   occurs 2, 4, 8, ... times or more is entered once more for each of these levels.
   Signatures are stored by bit position: a slice is a bitmap of the documents of a
   block that have the bit.
2. The slices of a query term's bits, combined by AND, mark all documents that may
   hold it, and some that do not.  Slices weighted by the terms give an upper bound
   of every document's score.
3. The documents with the highest bounds are scored exactly from their texts.  Their
   scores exclude every document whose bound is lower than the last of the best ones;
   all others are scored exactly too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareclass.llm.words import chunks, mixed, word_starts
from rareclass.session import run_dir, ship_package

#: Bits of a signature for every entry, and bits that an entry sets.
BITS_PER_ENTRY, HASHES = 12, 3
#: Documents of a block; fewer where signatures are long.
BLOCK_DOCS, BLOCK_BITS = 1024, 1 << 23
#: Characters of queries that are searched for together.
QUERY_CHARS = 1 << 25

_GAPS = np.ones(256, dtype=bool)
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class _Queries(NamedTuple):
    """Item ids, all their terms as sorted hashes, and the terms of each item."""

    ids: list
    terms: np.ndarray
    of_item: list[np.ndarray]


class _Corpus(NamedTuple):
    """Documents with a term, terms in all of them, and the weight of each query term."""

    docs: int
    length: int
    weights: np.ndarray


def _counted_terms(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct terms of each text and how often it has them."""
    _, starts, ends, at, hashed = word_starts(texts, gaps=_GAPS)
    terms = hashed(starts, ends)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        yield np.unique(terms[a:b], return_counts=True)


def _positions(terms: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The signature bits of entries, a line per hash."""
    entries = mixed(terms + np.uint64(level))
    return np.array([mixed(entries ^ np.uint64(k)) % np.uint64(bits) for k in range(1, HASHES + 1)], dtype=np.int64)


def _gain(times, length, corpus: _Corpus):
    """What ``times`` occurrences in a document of ``length`` terms are worth."""
    return 1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * length * corpus.docs // corpus.length))


def _indexed(queries):
    def blocks_of(ids: list, counted: list) -> Iterator[dict]:
        entries = [sum(int((n >= 1 << k).sum()) for k in range(int(n.max(initial=0)).bit_length())) for _, n in counted]
        order = sorted((i for i in range(len(ids)) if entries[i]), key=entries.__getitem__, reverse=True)
        while order:
            bits = BITS_PER_ENTRY * entries[order[0]]
            rows, order = order[:max(8, min(BLOCK_DOCS, BLOCK_BITS // bits))], order[max(8, min(BLOCK_DOCS, BLOCK_BITS // bits)):]
            marks, levels = np.zeros((bits, len(rows)), dtype=bool), 0
            for column, i in enumerate(rows):
                terms, n = counted[i]
                for level in range(int(n.max()).bit_length()):
                    marks[_positions(terms[n >= 1 << level], level, bits), column] = True
                    levels = max(levels, level + 1)
            held = np.concatenate([counted[i][0] for i in rows])
            at = np.searchsorted(queries.value.terms, held)
            at[at == len(queries.value.terms)] = 0
            known, holders = np.unique(at[queries.value.terms[at] == held], return_counts=True)
            yield {"doc_ids": [ids[i] for i in rows], "lengths": [int(counted[i][1].sum()) for i in rows], "levels": levels,
                   "slices": np.packbits(marks, axis=1).tobytes(), "terms": known, "holders": holders}

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, held in chunks(batch["text"].tolist(), 4 << 20):
                found = list(blocks_of(batch["doc_id"].tolist()[first:first + len(held)], list(_counted_terms(held))))
                if found:
                    yield pd.DataFrame(found)
    return index


_INDEX = "doc_ids array<long>, lengths array<long>, levels int, slices binary, terms array<long>, holders array<long>"


def _bounds(block, queries: _Queries, corpus: _Corpus) -> np.ndarray:
    """Upper bounds of the scores: a line per item, a column per document."""
    lengths = np.array(block.lengths)
    width = -(-len(lengths) // 8)
    slices = np.frombuffer(block.slices, dtype=np.uint8).reshape(-1, width)
    bounds, below = np.zeros((len(queries.ids), len(lengths))), 0
    for level in range(block.levels):
        marks = np.bitwise_and.reduce(slices[_positions(queries.terms, level, len(slices))], axis=0)
        may_hold = np.unpackbits(marks, axis=1, count=len(lengths)).astype(np.float32)
        most = _gain((2 << level) - 1, lengths, corpus)
        for item, terms in enumerate(queries.of_item):
            bounds[item] += (corpus.weights[terms] @ may_hold[terms]) * (most - below)
        below = most
    return bounds


def _highest(shared, top: int):
    """Each task's ``top`` documents by bound for every item."""
    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, corpus = shared.value
        best, docs = np.zeros((len(queries.ids), 0)), np.zeros((len(queries.ids), 0), dtype=np.int64)
        for batch in batches:
            for block in batch.itertuples():
                best = np.concatenate([best, _bounds(block, queries, corpus)], axis=1)
                docs = np.concatenate([docs, np.broadcast_to(block.doc_ids, (len(docs), len(block.doc_ids)))], axis=1)
                keep = np.argsort(-best, axis=1, kind="stable")[:, :top]
                best, docs = np.take_along_axis(best, keep, 1), np.take_along_axis(docs, keep, 1)
        item = np.repeat(np.arange(len(docs)), docs.shape[1])
        yield pd.DataFrame({"item": item, "doc_id": docs.ravel(), "bound": best.ravel()})[best.ravel() > 0]
    return highest


def _not_excluded(shared, least: np.ndarray):
    """All documents whose bound reaches the ``least`` score of an item."""
    def reaching(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, corpus = shared.value
        for batch in batches:
            for block in batch.itertuples():
                bounds = _bounds(block, queries, corpus)
                item, column = np.nonzero(bounds >= least[:, None])
                yield pd.DataFrame({"item": item, "doc_id": np.array(block.doc_ids)[column], "bound": bounds[item, column]})
    return reaching


def _scored(shared):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, corpus = shared.value
        for batch in batches:
            for first, held in chunks(batch["text"].tolist()):
                rows = batch.iloc[first:first + len(held)]
                found = []
                for doc, items, (terms, n) in zip(rows["doc_id"], rows["items"], _counted_terms(held)):
                    at = np.searchsorted(queries.terms, terms)
                    at[at == len(queries.terms)] = 0
                    times = np.zeros(len(queries.terms), dtype=np.int64)
                    hit = queries.terms[at] == terms
                    times[at[hit]] = n[hit]
                    worth = corpus.weights * _gain(times, int(n.sum()), corpus)
                    found += [(item, doc, int(worth[queries.of_item[item]].sum())) for item in items]
                yield pd.DataFrame(found, columns=["item", "doc_id", "score"])
    return score


def _best(scores: DataFrame, by: str, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc(by), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _exact(pairs: DataFrame, docs: DataFrame, shared, work: str) -> DataFrame:
    """Exact scores of pairs ``(item, doc_id)``.  The pairs are written first, so that
    Spark knows their size and shuffles no texts to find few of them."""
    pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items")).write.parquet(work)
    rows = docs.join(docs.sparkSession.read.parquet(work), "doc_id")
    return rows.select("doc_id", "text", "items").mapInPandas(_scored(shared), "item int, doc_id long, score long").where("score > 0")


def _read_queries(items: DataFrame) -> _Queries:
    found: dict = {}
    rows = items.where("text is not null").select("item_id", "text").collect()
    for row, (terms, _) in zip(rows, _counted_terms([r["text"].encode("utf-8", "replace") for r in rows])):
        found[row["item_id"]] = np.union1d(found[row["item_id"]], terms) if row["item_id"] in found else terms
    terms = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *found.values()]))
    return _Queries(list(found), terms, [np.searchsorted(terms, t) for t in found.values()])


def _search(spark: SparkSession, docs: DataFrame, queries: _Queries, top: int) -> DataFrame:
    work = run_dir(spark, "lexical_search")
    docs.mapInPandas(_indexed(spark.sparkContext.broadcast(queries)), _INDEX).write.parquet(f"{work}/index")
    index = spark.read.parquet(f"{work}/index")
    size = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n))).first()
    holders = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders").alias("n")).collect()
    weights = np.zeros(len(queries.terms), dtype=np.int64)
    for row in holders:
        weights[row["terms"]] = math.floor(1000 * math.log((2 * size[0] + 2) / (2 * row["n"] + 1)))
    shared = spark.sparkContext.broadcast((queries, _Corpus(size[0] or 0, size[1] or 0, weights)))

    first = _best(index.mapInPandas(_highest(shared, 3 * top), "item int, doc_id long, bound double"), "bound", 3 * top)
    known = _best(_exact(first, docs, shared, f"{work}/first"), "score", top).where(F.col("rank") == top).collect()
    least = np.ones(len(queries.ids))
    for row in known:
        least[row["item"]] = row["score"]
    rest = index.mapInPandas(_not_excluded(shared, least), "item int, doc_id long, bound double")
    best = _best(_exact(rest, docs, shared, f"{work}/rest"), "score", top)
    return best.select("item", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``
    and ``score`` (above 0); of equal scores the smaller ``doc_id`` comes first.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``;
    other columns are ignored.  Terms are runs of digits, letters and characters
    beyond ASCII, of which A-Z count as a-z.  A null or empty text matches
    nothing.  Rows that repeat a ``doc_id`` are documents of their own; rows that
    repeat an ``item_id`` are one item with the terms of all."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS))
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for part in range(parts):
        queries = _read_queries(items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part))
        if len(queries.terms):
            ids = spark.createDataFrame(list(enumerate(queries.ids)), f"item int, item_id {kind}")
            found = found.union(_search(spark, docs, queries, top).join(ids, "item").select("item_id", "rank", "doc_id", "score"))
    return found
