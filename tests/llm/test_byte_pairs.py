"""Token ids against the tokenizer library, and the way back to the text."""

import os
from random import Random

import pytest
import tiktoken
from pyspark.sql import functions as F

from rareclass.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_equal_the_library_and_decode_to_the_text(spark, ranks):
    r = Random(5)
    alphabet = "abcdeest  \n\t'.,=é日本 ​🙂0123"
    texts = [None, "", " ", "\n\n x", "it's  we'll DON'T", "<|endoftext|>", "a" * 1001, "=" * 3000, " " * 2000, "the" * 300,
             "".join(r.choices("abcdefghij", k=2000))] + ["".join(r.choices(alphabet, k=r.randrange(80))) for _ in range(300)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(0, None, "kept"), (4, texts[4], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    encoded = byte_pairs.encode_texts(docs, ranks, into="ids", decoded="same")
    got = byte_pairs.decode_tokens(encoded, ranks, "ids").collect()
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks={bytes.fromhex(t): i for t, i in ranks}, special_tokens={})
    assert len(got) == len(rows)
    for row in got:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text), text[:50]
        assert bytes(row["decoded"]) == bytes(row["same"]) == text.encode() and row["tokens"] == "kept"


def test_known_words_are_forgotten_at_the_limit(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_WORDS", 3)
    partition = byte_pairs._Partition(ranks)
    first = partition.encode([["some", " words", " here", " xqzj"], []]).to_pylist()
    again = partition.encode([[], [" xqzj"]]).to_pylist()
    assert first[1] == again[0] == [] and first[0][-len(again[1]):] == again[1] and len(partition.words) == 1


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, ranks), ranks).where(F.col("decoded").isNotNull()).count() == 0
