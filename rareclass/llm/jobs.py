"""Corpus jobs: each applies one operator to its whole table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet
tables ``documents``, ``labels``, ``pages`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.llm import (byte_pairs, decontamination, language_evidence, lexical_search, main_text, near_duplicates, quality_ranking, quality_rules,
                           secret_scan, source_mixing, toxicity, url_rules, whitening)
from rareclass.session import cut_lineage, run_dir

#: Score from which a text counts as toxic.
TOXIC = 0.7

#: Address rules that override what the miner finds; the longest that fits wins.
ADDRESS_RULES = (
    url_rules.AddressRule("com", "/", "allow"),
    url_rules.AddressRule("example.com", "/en/", "block"),
    url_rules.AddressRule("www.example.com", "/en/", "allow"),
    url_rules.AddressRule("net", "/es/", "block"),
    url_rules.AddressRule("net", "/fr/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _share(parts: int, which: int) -> Column:
    """True for the documents that a classifier never learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == which


def _texts_and_labels(spark: SparkSession, data_dir: str, held_out: Column) -> tuple[DataFrame, DataFrame]:
    return _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels").where(~held_out)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    tree = main_text.fit_block_tree(main_text.labelled_blocks(spark))
    return main_text.extract_main_text(_table(spark, data_dir, "pages"), tree)


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word shingles."""
    return near_duplicates.near_duplicate_components(_table(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on, how often and in which order, so that small
    sources count for more than their share."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return source_mixing.mix_sources(docs).drop("text")


def rank_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from labelled ones."""
    held_out = _share(4, 2)
    docs, labels = _texts_and_labels(spark, data_dir, held_out)
    measured = cut_lineage(quality_ranking.measure_texts(docs).drop("text"))
    scored = quality_ranking.score_quality(measured, quality_ranking.fit_ranking(measured, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= quality_ranking.ACCEPT).cast("int").alias("predicted"))


def judge_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``url`` and ``blocked`` (0 or 1) of every page with a main text: blocked
    where that text is toxic or poor by what the labelled documents teach."""
    work = run_dir(spark, "addresses")
    extract_pages(spark, data_dir).where("text != ''").write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")
    ranking = quality_ranking.fit_ranking(*_texts_and_labels(spark, data_dir, F.lit(False)), max_rows=20_000)
    model = toxicity.fit_toxicity(*_texts_and_labels(spark, data_dir, F.lit(False)))
    poor = (F.col("score") < quality_ranking.ACCEPT) & F.lit(any(ranking.weights))
    toxic = toxicity.score_toxicity(texts.withColumnRenamed("page_id", "doc_id"), model).where(F.col("score") >= TOXIC)
    judged = quality_ranking.score_quality(texts, ranking).select("page_id", "url", poor.alias("poor")).join(
        toxic.select(F.col("doc_id").alias("page_id"), F.lit(True).alias("toxic")).distinct(), "page_id", "left")
    judged.select("url", (F.col("poor") | F.col("toxic").isNotNull()).cast("int").alias("blocked")).write.parquet(f"{work}/judged")
    return spark.read.parquet(f"{work}/judged")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks the address of every web page."""
    mined = url_rules.mine_block_rules(judge_addresses(spark, data_dir))
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), ADDRESS_RULES, mined)


def find_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document and the sentences behind it."""
    held_out = _share(3, 1)
    model = toxicity.fit_toxicity(*_texts_and_labels(spark, data_dir, held_out))
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"),
                         "toxic_sentences")


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page."""
    languages = language_evidence.fit_languages(_table(spark, data_dir, "documents"))
    return language_evidence.identify_languages(_table(spark, data_dir, "pages"), languages)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontamination.find_test_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    judged = quality_rules.judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
    return judged.select("doc_id", *[F.col(f"quality.{c}").alias(c) for c in counts])


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential found in the documents, one row each."""
    forest = secret_scan.fit_secret_forest(secret_scan.labelled_findings(spark))
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"), forest)
    return found.select("doc_id", F.posexplode("secrets").alias("position", "s")).select("doc_id", "position", "s.value", "s.score")


def whiten_embeddings(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """Every embedding on the ``components`` directions of largest variance, scaled
    to variance one, with a row per direction."""
    vectors = whitening.whole_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    fitted = whitening.fit_whitening(vectors, components)
    error = whitening.whitening_error(vectors, fitted)
    shares = F.array(*[F.lit(float(e / fitted.total)) for e in fitted.eigenvalues]).cast("array<double>")
    rows = whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to each item of the benchmark."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def tokenize_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """How many tokens each document has, and digests of their ids and of the text
    that they decode to.  ``ranks_path`` names the vocabulary; by default it is a
    file of the folder that ``TOKENIZER_DIR`` names."""
    ranks = byte_pairs.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = byte_pairs.encode_texts(docs, ranks, decoded="decoded")
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
