"""The language of web pages from several kinds of evidence (naive Bayes).

The text gives a likelihood for each language from its letter groups.  The
page's declared language and the language part of its address each have a
chance under every language, learnt from the pages themselves.  The prior is
that of the page's host, smoothed towards its domain and that towards all
pages, so that a host with few pages follows its domain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.llm.main_text import text_blocks
from rareclass.llm.url_rules import host_of, path_of
from rareclass.llm.words import chunks, mixed
from rareclass.session import run_dir, ship_package

CLASSES = 1 << 14
#: Letter groups of one text count as so many at most; neighbours overlap and
#: are no independent evidence.
MOST_GROUPS = 200.0


class Languages(NamedTuple):
    """Names of the languages, and the log chance of each letter group."""

    names: list[str]
    chances: np.ndarray


def _groups(data: bytes) -> np.ndarray:
    """Hash classes of the three-byte groups of a text, A-Z as a-z."""
    x = np.frombuffer(data.lower(), dtype=np.uint8).astype(np.uint64)
    if len(x) < 3:
        return np.zeros(0, dtype=np.int64)
    return (mixed(x[:-2] << np.uint64(16) | x[1:-1] << np.uint64(8) | x[2:]) & np.uint64(CLASSES - 1)).astype(np.int64)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            total = totals.setdefault(lang, np.zeros(CLASSES, dtype=np.int64))
            for _, held in chunks(rows["text"].tolist()):
                total += np.bincount(_groups(b" \n".join(held)), minlength=CLASSES)
    if totals:
        yield pd.DataFrame({"lang": list(totals), "counts": [x.tobytes() for x in totals.values()]})


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, counts in zip(batch["lang"], batch["counts"]):
            new = np.frombuffer(counts, dtype=np.int64)
            totals[lang] = totals[lang] + new if lang in totals else new
    if totals:
        yield pd.DataFrame({"lang": list(totals), "counts": [x.tobytes() for x in totals.values()]})


def fit_languages(documents: DataFrame) -> Languages:
    """Letter-group chances from all rows of ``documents`` (``text``, ``lang``)
    that name a language.  Each language is a row of fixed size."""
    ship_package(documents.sparkSession)
    schema = "lang string, counts binary"
    known = documents.select("text", "lang").where("lang is not null and text is not null")
    rows = known.mapInPandas(_counted, schema).repartition("lang").mapInPandas(_summed, schema).orderBy("lang").collect()
    counts = np.array([np.frombuffer(r["counts"], dtype=np.int64) for r in rows], dtype=float).reshape(-1, CLASSES) + 0.5
    return Languages([r["lang"] for r in rows], np.log(counts / counts.sum(axis=1, keepdims=True)))


_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z]{2,3})", re.I)


def _evidence(shared):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, chances = shared.value
        for batch in batches:
            declared, texts = [], []
            for page in batch["html"]:
                found = _DECLARED.search(page or "")
                declared.append(found[1].lower() if found else None)
                groups = _groups(" ".join(b.text for b in text_blocks(page) if b.links < 0.5).encode("utf-8", "replace"))
                fit = chances[:, groups].sum(axis=1) * min(1.0, MOST_GROUPS / max(1, len(groups)))
                fit = np.exp(fit - fit.max())
                texts.append(fit / fit.sum())
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "declared": declared, "by_text": texts})
    return read


def address_language(url: Column, names: list[str]) -> Column:
    """The language that the first path part or the top-level domain names."""
    first = F.lower(F.regexp_extract(path_of(url), "^/([A-Za-z]{2,3})(?:/|$)", 1))
    suffix = F.regexp_extract(host_of(url), r"\.([a-z]{2,3})$", 1)
    return F.when(first.isin(names), first).when(suffix.isin(names), suffix)


def identify_languages(pages: DataFrame, languages: Languages, host_weight: float = 10.0) -> DataFrame:
    """``page_id``, ``url``, ``lang``, ``confidence`` (0 to 1), ``declared`` and
    ``in_address`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``host_weight`` is how many pages of a host count as much as its domain.
    A page without text, declaration or address gets the most likely language
    of its host.  Without known languages ``lang`` is null."""
    spark = pages.sparkSession
    names = languages.names
    if not names:
        return pages.select("page_id", "url", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("lang", "string"), ("confidence", "double"), ("declared", "string"), ("in_address", "string"))])
    ship_package(spark)
    work = run_dir(spark, "language_evidence")
    read = pages.select("page_id", "url", "html").mapInPandas(
        _evidence(spark.sparkContext.broadcast(tuple(languages))), "page_id long, url string, declared string, by_text array<double>")
    read.withColumn("in_address", address_language(F.col("url"), names)).withColumn("host", host_of(F.col("url"))).withColumn(
        "domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)).write.parquet(f"{work}/evidence")
    evidence = spark.read.parquet(f"{work}/evidence")

    sums = [F.sum(F.get("by_text", F.lit(i))).alias(f"n{i}") for i in range(len(names))]
    counts = lambda df, c: F.array(*[F.coalesce(df[f"n{i}"], F.lit(0.0)) for i in range(len(names))]).alias(c)
    overall = evidence.agg(*sums).first()
    total = sum(x or 0.0 for x in overall) + len(names)
    base = F.array(*[F.lit(((x or 0.0) + 1.0) / total) for x in overall])

    def smoothed(n: Column, towards: Column) -> Column:
        whole = F.aggregate(n, F.lit(0.0), lambda s, x: s + x) + host_weight
        return F.zip_with(n, towards, lambda x, p: (x + F.lit(host_weight) * p) / whole)

    domains = evidence.groupBy("domain").agg(*sums)
    domains = domains.select("domain", smoothed(counts(domains, "n"), base).alias("of_domain"))
    hosts = evidence.groupBy("host", "domain").agg(*sums)
    hosts = hosts.select("host", "domain", counts(hosts, "n")).join(domains, "domain").select(
        "host", smoothed(F.col("n"), F.col("of_domain")).alias("prior"))

    def chance(column: str) -> Column:
        """Chance of the value of ``column`` under each language; 1 where it is missing."""
        rows = evidence.where(F.col(column).isin(names)).groupBy(column).agg(*sums).collect()
        seen = {r[column]: [r[f"n{i}"] for i in range(len(names))] for r in rows}
        whole = [sum(v[i] for v in seen.values()) + len(names) for i in range(len(names))]
        out = F.array(*[F.lit(1.0)] * len(names))
        for value, n in seen.items():
            out = F.when(F.col(column) == value, F.array(*[F.lit((x + 1.0) / w) for x, w in zip(n, whole)])).otherwise(out)
        return out

    both = lambda x, y: F.zip_with(x, y, lambda p, q: p * q)
    fused = both(both(F.transform("by_text", lambda p: F.greatest(p, F.lit(1e-12))), F.col("prior")), both(chance("declared"), chance("in_address")))
    out = evidence.join(hosts, "host").withColumn("fused", fused)
    best = F.array_max("fused")
    return out.select("page_id", "url", F.get(F.array(*[F.lit(n) for n in names]), F.array_position("fused", best).cast("int") - 1).alias("lang"),
                      (best / F.aggregate("fused", F.lit(0.0), lambda s, x: s + x)).alias("confidence"), "declared", "in_address")
