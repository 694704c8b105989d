"""Toxic documents and the sentences that make them so, from document labels.

A document is a bag of sentences.  A sentence's chance of being toxic is a
logistic function of its terms, and a document is toxic unless all of its
sentences are harmless: ``1 - prod(1 - p)`` (noisy-or).  Only documents carry
labels; training through the noisy-or finds the sentences.

Terms are, in lower case, whole words, the first 4 to 10 bytes of words, so that
inflected and compound forms share terms, and all runs of 6 bytes further inside
words, for late parts of compounds and scripts without spaces.  A sentence without a
known term has chance 0.  Terms are counted in Spark tasks; the fit itself sees only
numbers of the terms that it keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.llm.labelled import draw_labelled
from rareclass.llm.words import chunks, word_starts
from rareclass.session import ship_package

LENGTHS = (4, 5, 6, 7, 8, 10)
INSIDE = 6
#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 1 << 20


class Toxicity(NamedTuple):
    """Sorted term hashes, their weights, and the weight of any sentence."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


class _Sentences(NamedTuple):
    doc: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, _Sentences]:
    """Term hashes, the sentence of each, and the sentences of ``texts``."""
    data, starts, ends, first, prefix = word_starts(texts, fold_latin=True)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, _Sentences(none, none, none)
    newlines = np.concatenate([[0], np.cumsum(data == 10)])
    stops = np.isin(data[ends - 1], np.frombuffer(b".!?", dtype=np.uint8))
    new = np.ones(len(starts), dtype=bool)
    new[1:] = stops[:-1] | (doc[1:] != doc[:-1]) | (newlines[starts[1:]] != newlines[ends[:-1]])
    sentence = np.cumsum(new) - 1
    hashes, owners = [prefix(starts, ends)], [sentence]
    inner = np.maximum(ends - starts - INSIDE, 0)
    at = np.repeat(starts + 1 - np.cumsum(inner) + inner, inner) + np.arange(inner.sum())
    hashes.append(prefix(at, at + INSIDE) ^ np.uint64(1))
    owners.append(np.repeat(sentence, inner))
    for n in LENGTHS:
        long_enough = np.flatnonzero(ends - starts >= n)
        hashes.append(prefix(starts[long_enough], starts[long_enough] + n) ^ np.uint64(n))
        owners.append(sentence[long_enough])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(starts)) - 1
    return np.concatenate(hashes), np.concatenate(owners), _Sentences(doc[heads], starts[heads], ends[tails])


def _known(terms: np.ndarray, hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (sentence, index of a known term) pairs."""
    if not len(terms) or not len(hashes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at = np.searchsorted(terms, hashes)
    at[at == len(terms)] = 0
    hit = terms[at] == hashes
    pairs = np.unique(owners[hit] * len(terms) + at[hit])
    return pairs // len(terms), pairs % len(terms)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean documents with each term, as far as a task has seen them."""
    held = pd.DataFrame({"term": [], "toxic": [], "clean": []}).astype("int64")
    for batch in batches:
        y = batch["y"].to_numpy()
        for first, texts in chunks(batch["text"].tolist()):
            hashes, owners, sentences = _terms(texts)
            doc = sentences.doc[owners] if len(owners) else owners
            rows = pd.DataFrame({"term": hashes.view(np.int64), "doc": doc}).drop_duplicates()
            toxic = y[first + rows["doc"].to_numpy()].astype("int64")
            found = pd.DataFrame({"term": rows["term"], "toxic": toxic, "clean": 1 - toxic})
            held = pd.concat([held, found]).groupby("term", as_index=False).sum()
            if len(held) > HELD_TERMS:
                yield held
                held = held.iloc[:0]
    yield held


def _located(terms: np.ndarray):
    """Which kept terms the sentences of each document have."""
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in chunks(batch["text"].tolist()):
                hashes, owners, sentences = _terms(texts)
                s, t = _known(terms, hashes, owners)
                if len(s):
                    yield pd.DataFrame({"doc": batch["draw"].to_numpy()[first + sentences.doc[s]], "sentence": s, "term": t})
    return locate


def fit_toxicity(docs: DataFrame, labels: DataFrame | None = None, label: str = "toxic", max_rows: int = 4000, max_terms: int = 4000,
                 min_docs: int = 3, seed: int = 7, steps: int = 400) -> Toxicity:
    """Learns from the texts of ``docs`` and the 0/1 ``label`` that ``labels`` (by
    default ``docs`` itself) gives for their ``doc_id``.

    The fit uses at most ``max_rows`` documents of each class, chosen by a
    hash of the id, and keeps the ``max_terms`` terms that lean most towards
    toxic documents and occur in at least ``min_docs`` of them.  With no toxic
    label every document scores 0."""
    ship_package(docs.sparkSession)
    rows = draw_labelled(docs, docs if labels is None else labels, label, max_rows, seed).rows
    known = {r["draw"]: r["y"] for r in rows.select("draw", "y").collect()}
    y = np.array(list(known.values()), dtype=float)
    nothing = Toxicity(np.zeros(0, dtype=np.uint64), np.zeros(0), 0.0)
    if not y.sum():
        return nothing
    counts = rows.select("text", "y").mapInPandas(_counted, "term long, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= min_docs)
    share = lambda c, n: F.log((F.col(c) + 0.1) / F.lit(float(n) + 0.2))
    rated = counts.withColumn("rate", share("toxic", y.sum()) - share("clean", (1 - y).sum())).where("rate > 1.5")
    kept = rated.orderBy(F.desc(F.col("rate") * F.sqrt("toxic")), "term").limit(max_terms).select("term", "rate").collect()
    if not kept:
        return nothing
    terms, rates = np.array([r["term"] for r in kept]).view(np.uint64), np.array([r["rate"] for r in kept])
    order = np.argsort(terms)
    terms, rates = terms[order], rates[order]
    found = rows.select("draw", "text").mapInPandas(_located(terms), "doc long, sentence long, term int").toPandas()
    number = {draw: i for i, draw in enumerate(known)}
    sentence = found.groupby(["doc", "sentence"]).ngroup().to_numpy()
    doc = np.zeros(sentence.max() + 1, dtype=np.int64)
    doc[sentence] = found["doc"].map(number)
    weights, bias = _noisy_or(sentence, found["term"].to_numpy(), doc, y, np.minimum(rates, 3) / len(LENGTHS), steps)
    return Toxicity(terms, weights, bias)


def _noisy_or(s, t, doc, y, start, steps: int) -> tuple[np.ndarray, float]:
    """Maximum likelihood by Adam, with a pull towards small weights."""
    used, s = np.unique(s, return_inverse=True)
    doc = doc[used]
    x = np.append(start, -1.0)
    m, v = np.zeros_like(x), np.zeros_like(x)
    balance = np.where(y == 1, 1 / max(1, y.sum()), 1 / max(1, (1 - y).sum()))
    for k in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(s, weights=x[t], minlength=len(used)) + x[-1], -30, 30)))
        harmless = np.exp(np.bincount(doc, weights=np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(y)))
        toxic = np.clip(1 - harmless, 1e-6, 1)
        pull = balance * np.where(y == 1, harmless / toxic, -1.0)
        g = pull[doc] * p
        grad = np.append(np.bincount(t, weights=g[s], minlength=len(start)), g.sum()) - 1e-4 * x
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        x = x + 0.05 * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.999 ** k)) + 1e-8)
    return x[:-1], float(x[-1])


def _scored(model):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, weights, bias = model.value
        for batch in batches:
            scores, found = np.zeros(len(batch)), [[] for _ in range(len(batch))]
            for first, held in chunks(batch["text"].tolist()):
                h, o, sentences = _terms(held)
                s, t = _known(terms, h, o)
                if not len(s):
                    continue
                used, s = np.unique(s, return_inverse=True)
                p = 1 / (1 + np.exp(-np.clip(np.bincount(s, weights=weights[t]) + bias, -30, 30)))
                doc = sentences.doc[used]
                harmless = np.bincount(doc, weights=np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(held))
                scores[first:first + len(held)] = 1 - np.exp(harmless)
                data = b" ".join(held)
                for k in np.flatnonzero(p >= 0.5):
                    a, b = sentences.first[used[k]], sentences.last[used[k]]
                    found[first + doc[k]].append(data[a:b].decode("utf-8", "replace"))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "toxic_sentences": found})
    return score


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``toxic_sentences`` of each row of
    ``docs``; a null or empty text scores 0 and has none."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return docs.select("doc_id", "text").mapInPandas(_scored(shared), "doc_id long, score double, toxic_sentences array<string>")
