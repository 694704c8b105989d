"""Byte-level byte-pair encoding and decoding of whole texts.

Each partition runs recursive SQL in a DuckDB of its own.  A word starts as one
row per byte.  Every step joins neighbouring rows with the merge table, finds
the lowest rank in each word and contracts its pairs from the left, until no
word has a pair that the vocabulary knows.  Only distinct words take part;
texts refer to them.  Decoding joins token ids with the vocabulary and
concatenates the bytes in order.

The vocabulary is a rank file: a line per token with its bytes in base64 and its
rank, which is also its id.  Texts are split into words by a pattern first, and
no token crosses a word.  Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain, islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from rareclass.session import ship_package

#: How texts are split into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters or tokens that one SQL statement handles (a longer text is still
#: handled whole), and the distinct words after which a partition starts anew.
CHUNK = 1 << 21
REMEMBERED_WORDS = 1 << 19
#: Bytes from which a word counts as long.
LONG = 64
#: Memory that the DuckDB of one task may take.
MEMORY = "400MB"

_SETUP = """
CREATE OR REPLACE TABLE merges AS
SELECT l.id AS l, r.id AS r, t.id
FROM (SELECT id, token, unnest(range(2, length(token), 2)) AS cut FROM vocabulary) t
JOIN vocabulary l ON l.token = t.token[:cut] JOIN vocabulary r ON r.token = t.token[cut + 1:];
CREATE OR REPLACE TABLE early AS FROM merges WHERE id < greatest(l, r);
CREATE OR REPLACE TABLE known (word INTEGER, ids INTEGER[]);
"""

# A step contracts the leftmost pair of the lowest rank in each word.  Every row knows
# its right neighbour, so that no step sorts; the three numbers that name a pair are
# packed into one, whose minimum is the pair to contract.
_CONTRACT = """
INSERT INTO known
WITH RECURSIVE part (word, pos, id, next, next_pos, step) AS (
    SELECT word, pos, id, next, next_pos, 0 FROM bytes
    UNION ALL
    (WITH
    lowest AS (
        SELECT word, min(m.id * 65536::BIGINT + pos * 256 + next_pos) AS pair
        FROM part JOIN merges m ON m.l = part.id AND m.r = next GROUP BY word),
    chosen AS (
        SELECT word, (pair // 65536)::INTEGER AS merged, (pair // 256 % 256)::INTEGER AS a, (pair % 256)::INTEGER AS b FROM lowest)
    SELECT word, if(pos = b, a, pos), if(pos = b, merged, id), if(next_pos = a, merged, next), next_pos, step + 1
    FROM part JOIN chosen USING (word) WHERE pos <> a))
SELECT word, list(id ORDER BY pos)
FROM part JOIN (SELECT word, max(step) AS step FROM part GROUP BY word) USING (word, step) GROUP BY word
"""

# Long words would take too many steps of one pair each.  Here a step contracts all
# pairs of the lowest rank from the left, up to the first whose contraction may bring
# up a pair of a still lower rank, which is next then.
_CONTRACT_LONG = """
INSERT INTO known
WITH RECURSIVE part (word, pos, id) USING KEY (word, pos) AS (
    SELECT word, pos, id FROM bytes
    UNION
    (WITH
    pair AS (
        SELECT word, pos, id, row_number() OVER w AS place, lead(id) OVER w AS next, lead(pos) OVER w AS next_pos,
               lag(id) OVER w AS before, lead(id, 2) OVER w AS after
        FROM recurring.part WHERE id IS NOT NULL AND word IN (SELECT word FROM part)
        WINDOW w AS (PARTITION BY word ORDER BY pos)),
    lowest AS (
        SELECT pair.*, m.id AS merged FROM pair JOIN merges m ON m.l = pair.id AND m.r = pair.next
        QUALIFY m.id = min(m.id) OVER (PARTITION BY word)),
    run AS (SELECT *, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run FROM lowest),
    apart AS (SELECT * FROM run QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY place) % 2 = 1),
    marked AS (
        SELECT *, EXISTS (FROM early e WHERE e.l = before AND e.r = merged AND e.id < merged)
               OR EXISTS (FROM early e WHERE e.l = merged AND e.r = after AND e.id < merged)
               OR EXISTS (FROM early e WHERE e.l = merged AND e.r = merged AND e.id < merged) AS stops
        FROM apart),
    chosen AS (
        SELECT * FROM marked QUALIFY coalesce(count_if(stops) OVER (
            PARTITION BY word ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0)
    SELECT word, pos, merged FROM chosen
    UNION ALL SELECT word, next_pos, NULL FROM chosen))
SELECT word, list(id ORDER BY pos) FROM part WHERE id IS NOT NULL GROUP BY word
"""

_TOKENS = """
SELECT text, coalesce(flatten(list(ids ORDER BY pos)), []) AS tokens
FROM texts LEFT JOIN given USING (text) LEFT JOIN known USING (word) GROUP BY text ORDER BY text
"""

_DECODE = """
SELECT text, unhex(coalesce(string_agg(v.token, '' ORDER BY pos), '')) AS bytes
FROM texts LEFT JOIN given USING (text) LEFT JOIN vocabulary v USING (id) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> list[tuple[str, int]]:
    """The tokens of a rank file as (bytes in hexadecimal, id)."""
    with open(path, "rb") as lines:
        return [(base64.b64decode(token).hex(), int(rank)) for token, rank in map(bytes.split, lines) if token]


class _Partition:
    """The DuckDB and the known words of one partition."""

    def __init__(self, ranks: list[tuple[str, int]]) -> None:
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY})
        self.db.register("tokens", pa.table({"token": [t for t, _ in ranks], "id": pa.array([i for _, i in ranks], pa.int32())}))
        self.db.execute("CREATE TABLE vocabulary AS FROM tokens")
        self.ids = {bytes.fromhex(token): i for token, i in ranks}
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int32)
        self.words: dict[str, int] = {}

    def encode(self, words_of: list[list[str]]) -> pa.Array:
        """Token ids of texts that are given as their words."""
        if len(self.words) > REMEMBERED_WORDS or not self.words:
            self.words = {}
            self.db.execute(_SETUP)
        distinct = pa.array(chain.from_iterable(words_of), pa.string()).dictionary_encode()
        before = len(self.words)
        numbers = [self.words.setdefault(w, len(self.words)) for w in distinct.dictionary.to_pylist()]
        self._learn([(number, w.encode()) for number, w in enumerate(islice(self.words, before, None), before)])
        return self._joined(_TOKENS, [len(words) for words in words_of], word=pa.array(numbers, pa.int32()).take(distinct.indices))

    def _learn(self, words: list[tuple[int, bytes]]) -> None:
        """Adds the tokens of new words to the table ``known``."""
        whole = [(number, [self.ids[w]]) for number, w in words if w in self.ids]
        self.db.register("whole", pa.table({"word": pa.array([n for n, _ in whole], pa.int32()), "ids": pa.array([i for _, i in whole], pa.list_(pa.int32()))}))
        self.db.execute("INSERT INTO known FROM whole")
        for statement, fits in ((_CONTRACT, lambda w: len(w) <= LONG), (_CONTRACT_LONG, lambda w: len(w) > LONG)):
            some = [(number, w) for number, w in words if w not in self.ids and fits(w)]
            if some:
                self.db.register("bytes", self._bytes(some))
                self.db.execute(statement)

    def _bytes(self, words: list[tuple[int, bytes]]) -> pa.Table:
        """A row per byte, with the byte that follows it in its word."""
        sizes = np.array([len(w) for _, w in words])
        ids = self.byte_ids[np.frombuffer(b"".join(w for _, w in words), dtype=np.uint8)]
        ends = np.cumsum(sizes)
        pos = (np.arange(len(ids)) - np.repeat(ends - sizes, sizes)).astype(np.int32)
        last = np.zeros(len(ids), dtype=bool)
        last[ends - 1] = True
        return pa.table({"word": np.repeat(np.array([n for n, _ in words], dtype=np.int32), sizes), "pos": pos, "id": ids,
                         "next": pa.array(np.roll(ids, -1), mask=last), "next_pos": pa.array(pos + 1, mask=last)})

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The bytes that lists of token ids stand for."""
        return self._joined(_DECODE, pc.fill_null(pc.list_value_length(tokens), 0), id=tokens.flatten())

    def _joined(self, query: str, sizes, **column) -> pa.Array:
        text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.db.register("given", pa.table({"text": text, "pos": np.arange(len(text)), **column}))
        self.db.register("texts", pa.table({"text": np.arange(len(sizes), dtype=np.int32)}))
        return self.db.sql(query).to_arrow_table().column(1).combine_chunks()


def _slices(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Runs of rows of about ``CHUNK`` in total size."""
    edges = (np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK)) + 1).tolist()
    return list(zip([0, *edges], [*edges, len(sizes)]))


def _mapped(df: DataFrame, source: str, into: dict[str, DataType], ranks: list[tuple[str, int]], size_of, convert) -> DataFrame:
    """``df`` with the columns ``into``, which ``convert`` makes of ``source``."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = _Partition(shared.value)
        for batch in batches:
            for a, b in _slices(pc.fill_null(size_of(batch.column(1)), 0).to_numpy()) if batch.num_rows else ():
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part.column(0), *convert(partition, part.column(1))], ["row", *into])

    kept = [c for c in df.columns if c not in into]
    rows = df.select(F.struct(F.lit(0), *[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(source))
    made = rows.mapInArrow(run, StructType([rows.schema["row"], *[StructField(name, kind) for name, kind in into.items()]]))
    return made.select(*[F.col(f"row.`{c}`") for c in kept], *[F.col(f"`{c}`") for c in into])


def encode_texts(docs: DataFrame, ranks: list[tuple[str, int]], text: str = "text", into: str = "tokens",
                 decoded: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the token ids of its column ``text`` as ``into`` (array<int>)
    and, if asked for, the bytes that they decode to as ``decoded`` (binary).

    ``ranks`` comes from :func:`read_ranks` and must hold all 256 single bytes.
    A null or empty text has no tokens.  Every row is encoded on its own, so
    repeated rows and ids stay; columns of the same names are replaced."""
    split = regex.compile(pattern).findall

    def convert(partition: _Partition, texts: pa.Array) -> list[pa.Array]:
        tokens = partition.encode([split(t or "") for t in texts.to_pylist()])
        return [tokens, partition.decode(tokens)] if decoded else [tokens]

    columns = {into: ArrayType(IntegerType())} | ({decoded: BinaryType()} if decoded else {})
    return _mapped(docs, text, columns, ranks, pc.utf8_length, convert)


def decode_tokens(docs: DataFrame, ranks: list[tuple[str, int]], tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes of its token ids as ``into`` (binary; no bytes for
    null or no tokens).  Ids that the vocabulary lacks stand for nothing."""
    return _mapped(docs, tokens, {into: BinaryType()}, ranks, pc.list_value_length, lambda partition, ids: [partition.decode(ids)])
