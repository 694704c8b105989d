"""Ranked search against a score of every document for every item."""

import math
import re
from collections import Counter
from random import Random

from rareclass.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, top):
    counts = [(doc, Counter(terms_of(text))) for doc, text in docs]
    holders = Counter(t for _, c in counts for t in c)
    n, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    found = []
    for item in {i for i, _ in items}:
        query = {t for i, text in items if i == item for t in terms_of(text)}
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in query if t in c)
            scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1) if score < 0]
    return sorted(found)


def test_search_equals_brute_force(spark):
    r = Random(2)
    words = ["".join(r.choices("abcdé9", k=r.randint(1, 4))) for _ in range(150)]
    text = lambda n: r.choice([" ", ", ", "-"]).join(r.choices(words, k=n, weights=[1 / (i + 1) for i in range(150)]))
    docs = [(i, text(r.choice([1, 5, 40, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(20)] + [(5, "again " + words[3]), (2000, None), (2001, ""), (2002, "?!"), (2003, text(20000))]
    items = [(i, text(12)) for i in range(12)] + [(50, None), (51, ""), (52, "zzzz"), (3, words[100].upper()), (53, docs[7][1])]
    table = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, lexical_search.rank_documents(table, queries, top=7).collect()))
    assert got == brute_force(docs, items, 7)
    assert lexical_search.rank_documents(table, queries.limit(0)).count() == 0
    assert lexical_search.rank_documents(table.limit(0), queries).count() == 0


def test_queries_in_parts_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 3} w{i % 5} w{i % 7}") for i in range(60)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"w{i} w{i + 1}") for i in range(5)], "item_id long, text string")
    whole = sorted(map(tuple, lexical_search.rank_documents(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 10)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items).collect())) == whole
