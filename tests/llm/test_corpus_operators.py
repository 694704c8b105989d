"""Corpus operators against brute force and hand-made cases.

All texts, addresses and credentials here are made up for the tests.
"""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from rareclass.llm import (decontamination, jobs, language_evidence, main_text, near_duplicates, quality_ranking,
                           quality_rules, secret_scan, source_mixing, toxicity, url_rules)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string"


def prose(seed, n):
    r = Random(seed)
    return [r.choice(["the", "of", "and"]) if r.random() < 0.3 else "".join(r.choices("abcdefgh", k=5)) for _ in range(n)]


def odd_texts():
    return [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "One"), (5, "a b c d"), (6, "a\x0bb c\x0cd"), (7, "é É x"),
            (8, "x " * 3000), (8, "x " * 3000)]


def brute_components(rows):
    sets, parent = {}, {}
    for doc, text in rows:
        w = WORD.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
        parent[doc] = doc

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def test_near_duplicates_equal_brute_force(spark):
    rows = odd_texts()
    for family in range(6):
        base = prose(family, 80)
        for k in range(12):
            r = Random(100 * family + k)
            text = list(base)
            for _ in range(k // 3):
                text[r.randrange(len(text))] = f"new{k}{r.random()}"
            rows.append((100 + 12 * family + k, " ".join(text)))
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_components(rows)


def test_quality_counts_equal_brute_force(spark):
    rows = odd_texts() + [(20, "a b c d e f a b c d e x"), (21, "l one\nl one\n\n\nl one\nz #$ <b>"), (22, "q " * 7),
                          (23, " ".join(prose(1, 60))), (24, " ".join(w + "###" for w in prose(2, 60)))]
    got = {r["doc_id"]: r["quality"] for r in quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    for doc, text in rows:
        w = WORD.findall(text or "")
        runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        inside = {j for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        q = got[doc]
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert q["base_failed"] == (len(w) < 10 or 100 * len(inside) > 20 * len(w))
    assert got[23]["kept"] and not got[24]["kept"]


def test_missing_stop_words_reject_only_suspect_texts(spark):
    plain = "Cats chase mice while dogs sleep near warm stoves tonight"
    texts = [plain, plain + " #tag1 #tag2 #tag3", "Pas. " + plain + " #tag1 #tag2 #tag3"]
    got = {r["doc_id"]: r["quality"]["broken"] for r in quality_rules.judge_quality(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert got == {0: [], 1: ["stop_words"], 2: []}


def test_main_text_leaves_out_page_furniture(spark):
    page = ("<!DOCTYPE html><html><head><title>T</title></head><body><nav><a href=/>Home of the whole big site</a></nav>"
            "<div class='cookie notice'>We use cookies on this site to count the visits of our readers</div>"
            "<article><h1>A &amp; B</h1><p>First  <b>bo</b>ld\n text<br>goes on.<p>Ok.<script>var a='</p>'</script></article>"
            "<div id=comments><p>I think that this is a very good article and I like it</div><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>")], "page_id long, url string, html string")
    tree = main_text.fit_block_tree(main_text.labelled_blocks(spark))
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages, tree).collect()}
    expected = "A & B First bold text goes on. Ok."
    assert got == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


#: Made-up names of sites: unwanted ones, and harmless ones that share a word with them.
UNWANTED = ("casino win", "casino bonus", "free casino", "free bets", "live bets", "cheap pills", "diet pills", "spam farm",
            "link farm", "ads track", "ads click", "adult x", "adult cams", "free cams")
HARMLESS = ("free library", "free software", "win history", "cheap travel", "farm news", "track field", "live music",
            "link guide", "bonus reading", "diet science", "adult learning", "click chemistry", "x ray", "city casino history")


def labelled_urls(spark, address):
    rows = [(address.format("-".join(name.split()), k), int(names is UNWANTED)) for names in (UNWANTED, HARMLESS) for name in names for k in range(5)]
    return spark.createDataFrame(rows, "url string, blocked int")


def test_main_text_survives_open_and_harmless_tags(spark):
    text = " ".join(prose(3, 40))
    starts = ["<html><head><meta charset=utf-8><title>T</title><body>", "<svg/>", "<svg width=1 />", "<button>", "<div class='overflow-hidden'>",
              '<div style="overflow:hidden">', '<div aria-hidden="false">', "<div hidden>", "<div aria-hidden=true>", "<script>"]
    pages = spark.createDataFrame([(i, "u", f"{s}<p>{text}</p><p>{text}</p>") for i, s in enumerate(starts)], "page_id long, url string, html string")
    tree = main_text.fit_block_tree(main_text.labelled_blocks(spark))
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages, tree).collect()}
    assert got == {i: f"{text} {text}" if i < 7 else "" for i in range(len(starts))}


def test_url_rules_read_path_and_query(spark):
    mined = url_rules.mine_block_rules(labelled_urls(spark, "http://shared.example.org/{}/{}"))
    urls = ["http://example.org/casino/win", "http://example.org/?q=Free%20Bets", "http://example.org/win/history", "http://example.org/#casino-win"]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [], mined).collect()
    assert [r["verdict"] for r in sorted(rows)] == ["block", "block", "allow", "allow"]


def test_addresses_are_judged_by_what_their_pages_say(spark, tmp_path):
    docs, labels, pages = [], [], []
    for i in range(240):
        text = " ".join(prose(i, 60)) + "." + (" You utter nincompoop go away." if i % 4 == 0 else "")
        text = text if i % 4 != 1 else " ".join(w + "$$$" for w in prose(i, 60))
        docs.append((i, text))
        labels.append((i, int(i % 4 != 1), int(i % 4 == 0)))
        pages.append((i, f"http://h{i % 7}.org/{('rants', 'junk', 'essays', 'letters')[i % 4]}/{i}", f"<article><p>{text}</article>"))
    for name, rows, schema in (("documents", docs, DOCS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("pages", pages, "page_id long, url string, html string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r["page_id"]: r["verdict"] for r in jobs.filter_urls(spark, str(tmp_path)).collect()}
    assert got == {i: "block" if i % 4 < 2 else "allow" for i in range(240)}


def test_url_rules(spark):
    mined = url_rules.mine_block_rules(labelled_urls(spark, "http://{}.example.com/{}"))
    fixed = [url_rules.AddressRule("com", "/", "allow"), url_rules.AddressRule("a.com", "/en/", "block")]
    urls = ["HTTP://X.A.com/en/1?q", "http://a.com/fr/", "http://ba.com/en/1", "http://free-bets.org/x#y", "nothing", None, "http://casino.org",
            "http://casino-win.org", "http://a.com"]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), fixed, mined).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert got == {0: ("x.a.com", "/en/1", "a.com/en/", "block"), 1: ("a.com", "/fr/", "com/", "allow"), 2: ("ba.com", "/en/1", "com/", "allow"),
                   3: ("free-bets.org", "/x", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("casino.org", "", None, "allow"), 7: ("casino-win.org", "", None, "block"), 8: ("a.com", "", None, "allow")}


def edit_distance_to_part(pattern, text):
    before = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        now = [i]
        for j, t in enumerate(text, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (p != t)))
        before = now
    return min(before), before.index(min(before))


def test_bit_parallel_distance_equals_table():
    r = Random(3)
    for _ in range(300):
        p, t = "".join(r.choices("abc", k=r.randint(1, 12))), "".join(r.choices("abc", k=r.randint(0, 25)))
        assert decontamination.best_match(p, t) == edit_distance_to_part(p, t)


def test_edited_test_items_are_found(spark):
    item = " ".join(prose(9, 40))
    edited = item.replace("a", "", 3).replace("b", "xb", 2)
    docs = spark.createDataFrame([(1, "start " + item.upper() + " end"), (2, f"q\n{edited}"), (3, " ".join(prose(10, 90))), (4, None), (5, "")], DOCS)
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "the")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.find_test_items(docs, items).collect()}
    assert got == {(1, 7): 0, (2, 7): 5}
    assert decontamination.find_test_items(docs, items.limit(0)).count() == 0


def test_secrets_are_masked_and_look_alikes_kept(spark):
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(1, f'see token = "{secret}" here'), (2, f"commit {secret}"), (3, "card number 4111111111111111"), (4, None), (5, "")]
    forest = secret_scan.fit_secret_forest(secret_scan.labelled_findings(spark))
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, DOCS), forest)
    got = {r["doc_id"]: r["clean"] for r in found.withColumn("clean", secret_scan.mask_secrets(found["text"], found["secrets"])).collect()}
    assert got == dict(rows) | {1: f'see token = "{secret_scan.MASK}" here'}


def test_secrets_are_found_wherever_they_stand(spark):
    # Made-up credentials.
    key, word = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "xkqzwmrtpluvb"
    texts = ['{"id":"a1","token":"%s"}' % key, f"go to https://h1.example.com/x?id=7&token={key}&page=2.", f"user1:{key[:8]}Qx7Lw/{key[8:24].upper()}+z",
             f"Password: {word}.", "password=k3Xq9Zt1 (a1)", "  Reset your password: the secret is to read a1, b2 and this page.\n"]
    secrets = [key, key, texts[2][6:], word, "k3Xq9Zt1", None]
    forest = secret_scan.fit_secret_forest(secret_scan.labelled_findings(spark))
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS), forest)
    got = {r["doc_id"]: r["clean"] for r in found.withColumn("clean", secret_scan.mask_secrets(found["text"], found["secrets"])).collect()}
    assert got == {i: t.replace(s, secret_scan.MASK) if s else t for i, (t, s) in enumerate(zip(texts, secrets))}


def test_mix_meets_weights_and_uses_every_document(spark):
    rows = [(i, " ".join(["w"] * 10), "big" if i < 800 else "small" if i < 1000 else None) for i in range(1100)] + [(5000, None, "void")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = defaultdict(Counter)
    for r in source_mixing.mix_sources(docs, max_repeats=2.0).collect():
        copies[r["source"]][r["doc_id"]] += 1
        assert 0 <= r["place"] <= 1
    assert sum(len(c) for c in copies.values()) == len(rows)
    assert set(copies["big"].values()) == {1} and set(copies[None].values()) == {2} and set(copies["void"].values()) == {1}
    share = (800 / 200) ** (1 / 3)
    assert abs(sum(copies["small"].values()) - 200 * share) <= 2
    budget = source_mixing.mix_sources(docs, max_repeats=None, budget_words=3000).groupBy("source").count().collect()
    assert all(abs(r["count"] - 100) <= 1 for r in budget if r["source"] != "void")
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def accuracy(rows, truth):
    return sum((r["score"] >= 0.7) == (truth[r["doc_id"]] == 1) for r in rows) / len(rows)


def test_quality_ranking_on_held_out_texts(spark):
    rows = [(i, " ".join(prose(i, 60) if i % 2 else [w + "$$$" for w in prose(i, 60)]), i % 2) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = quality_ranking.fit_ranking(docs.where("doc_id < 100"))
    got = quality_ranking.score_quality(docs.where("doc_id >= 100"), ranking).collect()
    assert accuracy(got, {d: q for d, _, q in rows}) > 0.95
    empty = quality_ranking.score_quality(spark.createDataFrame([(1, None), (2, "")], DOCS), ranking).collect()
    assert empty[0]["score"] == empty[1]["score"] and 0 <= empty[0]["score"] <= 1
    one_class = quality_ranking.fit_ranking(docs.where("quality = 1"))
    assert {r["score"] for r in quality_ranking.score_quality(docs, one_class).collect()} == {0.5}


def test_toxicity_finds_the_sentence(spark):
    rows = []
    for i in range(200):
        sentences = [" ".join(prose(100 * i + k, 8)) + "." for k in range(6)]
        if i % 2:
            sentences[i % 6] = "You utter nincompoop go away."
        rows.append((i, " ".join(sentences), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 120"))
    got = toxicity.score_toxicity(docs.where("doc_id >= 120"), model).collect()
    assert accuracy(got, {d: t for d, _, t in rows}) > 0.95
    located = [r["toxic_sentences"] for r in got if r["doc_id"] % 2]
    assert all("You utter nincompoop go away." in found for found in located)
    assert sum(map(len, located)) < 1.2 * len(located)
    assert [r["score"] for r in toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, "")], DOCS), model).collect()] == [0, 0]
    assert not len(toxicity.fit_toxicity(docs.where("toxic = 0")).terms)


def test_language_evidence_corrects_a_wrong_declaration(spark):
    known = {"en": "the house and the garden with that other thing ", "de": "das haus und der garten mit einer anderen sache "}
    documents = spark.createDataFrame([(t * 20, lang) for lang, t in known.items()] + [(None, "en"), ("x", None)], "text string, lang string")
    pages = [(i, f"http://h{i % 3}.org/{lang}/x", f'<html lang="{lang}"><p>{known[lang] * 3}') for i, lang in enumerate(["en", "de"] * 20)]
    pages += [(100, "http://h1.org/en/x", f'<html lang="en"><p>{known["de"] * 3}'), (101, None, None)]
    got = language_evidence.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                               language_evidence.fit_languages(documents)).collect()
    langs = {r["page_id"]: r["lang"] for r in got}
    assert len(got) == len(pages)
    assert all(langs[i] == ["en", "de"][i % 2] for i in range(40)) and langs[100] == "de" and langs[101] in known


@pytest.mark.parametrize("stage", range(5))
def test_pipeline_stages_take_odd_and_empty_tables(spark, small_dir, stage):
    import corpus_pipeline

    rows = [(d, t, "en", "s", len(t or "")) for d, t in odd_texts()] + [(50, " ".join(prose(5, 50)), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    name, run = corpus_pipeline.STAGES[stage]
    for table in (docs, docs.limit(0)):
        out = run(spark, table, small_dir)
        assert out.columns[:5] == docs.columns and out.count() <= 2 * table.count()
        assert not table.count() or 50 in {r["doc_id"] for r in out.collect()}, name


@pytest.mark.parametrize("stage", range(5))
def test_pipeline_stages_keep_other_columns(spark, small_dir, stage):
    import corpus_pipeline

    names = ["quality", "secrets", "full", "rounds", "more", "cut_bucket", "_bucket", "_draw", "_source", "left_words", "a.b"]
    rows = [(i, " ".join(prose(i, 50)), "en", "s", 7, *names) for i in range(3)] + [(9, None, "en", "s", 0, *names)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{n}` string" for n in names)
    out = corpus_pipeline.STAGES[stage][1](spark, spark.createDataFrame(rows, schema), small_dir).collect()
    assert {r["doc_id"] for r in out} >= {0, 1, 2}
    assert all(tuple(r)[5:5 + len(names)] == tuple(names) for r in out)
    assert all(r["n_chars"] == 0 for r in out if r["text"] is None)


def test_a_repeated_document_holds_an_item_once(spark):
    item = " ".join(prose(9, 40))
    docs = spark.createDataFrame([(1, item), (1, item), (1, "x" + item)], DOCS)
    found = decontamination.find_test_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in found] == [(1, 7, 0)]
