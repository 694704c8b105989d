"""URL filtering: fixed address rules first, then rules mined from labels.

Spark's FP-growth finds combinations of address words that go with blocked
addresses.  Combinations of enough support and confidence become rules, and a
rule already implied by a shorter one is pruned.  An inverted index from word
to rules finds the rules that an address fulfils, inside one projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AddressRule(NamedTuple):
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


_ASCII = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), *_ASCII)


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_words(url: Column) -> Column:
    """Distinct words of host, path and query, without common prefixes and suffixes."""
    address = F.regexp_replace(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^#]*)", 1), F.lit("")), "%[0-9A-Fa-f]{2}", " ")
    parts = F.split(F.translate(address, *_ASCII), "[^a-z0-9]+")
    return F.array_except(parts, F.array(*[F.lit(w) for w in ("", "www", "m", "blog", "com", "org", "net", "example")]))


def mine_block_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8, max_rules: int = 2000,
                     min_addresses: int = 5) -> list[tuple[str, ...]]:
    """Word combinations that mark blocked addresses, shortest first.

    ``labelled`` has ``url`` and ``blocked`` (0 or 1).  A rule holds for at
    least ``min_support`` of the blocked addresses and ``min_addresses`` of
    them, however rare those are among all.  ``max_rules`` bounds what is sent
    to every task; the rules of highest support are kept.

    A word that suffices alone makes every longer rule with it needless, so
    only the other words are combined; of words that always occur together,
    one stands for all."""
    rows = labelled.select("url", "blocked", url_words(F.col("url")).alias("words"))
    least = max(min_addresses, min_support * rows.where("blocked = 1").count())
    found = rows.select(F.explode("words").alias("word"), "blocked", F.xxhash64("url").cast("decimal(20,0)").alias("at")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("blocked").alias("hits"), F.sum("at").alias("places")).where(F.col("hits") >= least).collect()
    alone = sorted((r for r in found if r["hits"] >= min_confidence * r["n"]), key=lambda r: (-r["hits"], r["word"]))
    kept = [(r["word"],) for r in alone][:max_rules]
    weak = {(r["n"], r["places"]): r["word"] for r in sorted(found, key=lambda r: r["word"], reverse=True) if r["hits"] < min_confidence * r["n"]}
    if len(weak) < 2:
        return kept
    blocked = F.lit("\0blocked")
    words = F.array_intersect("words", F.array(*[F.lit(w) for w in sorted(weak.values())]))
    several = rows.select("blocked", words.alias("words")).where(F.size("words") > 1)
    items = several.select(F.when(F.col("blocked") == 1, F.array_append("words", blocked)).otherwise(F.col("words")).alias("items"))
    total = items.count()
    if total < least:
        return kept
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.array_contains("consequent", blocked) & (F.size("antecedent") > 1))
    for row in rules.orderBy(F.size("antecedent"), F.desc("support"), "antecedent").select("antecedent").limit(max_rules - len(kept)).collect():
        combination = tuple(sorted(row["antecedent"]))
        if not any(set(k) <= set(combination) for k in kept):
            kept.append(combination)
    return kept


def matched_rule(words: Column, rules: Sequence[Sequence[str]]) -> Column:
    """Number of the first rule whose words all occur in ``words``, or null."""
    if not rules:
        return F.lit(None).cast("int")
    index: dict[str, list[int]] = {}
    for i, rule in enumerate(rules):
        for word in rule:
            index.setdefault(word, []).append(i)
    lookup = F.create_map(*[x for w, at in index.items() for x in (F.lit(w), F.array(*[F.lit(i) for i in at]))])
    sizes = F.array(*[F.lit(len(r)) for r in rules])
    known = F.filter(words, lambda w: w.isin(list(index)))
    hits = F.flatten(F.transform(known, lambda w: F.element_at(lookup, w)))
    full = F.filter(F.array_distinct(hits), lambda i: F.size(F.filter(hits, lambda j: j == i)) == F.get(sizes, i))
    return F.array_min(full)


def judge_urls(pages: DataFrame, fixed: Sequence[AddressRule], mined: Sequence[Sequence[str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the longest fixed rule that
    fits, as ``host`` + ``path``, else null), ``verdict`` (``allow`` or
    ``block``) and ``mined_rule`` (words of the mined rule, else null).  An
    address without ``://`` has an empty host and path and is allowed."""
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), url_words(F.col("url")).alias("words"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(fixed, key=lambda r: len(r.host) + len(r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, F.lit(r.host + r.path)).otherwise(rule), F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    named = F.array(*[F.lit(" ".join(r)) for r in mined]) if mined else F.array().cast("array<string>")
    out = rows.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("fixed"), F.get(named, matched_rule(F.col("words"), mined)).alias("mined_rule"))
    return out.select("page_id", "host", "path", "rule", F.coalesce("fixed", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")).alias("verdict"), "mined_rule")
