"""Near-duplicate documents by an exact Jaccard join on five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent`` / 100.  The join works on groups of documents:

1. One pass counts shingles in a fixed-size table of counters, so that every
   later step can order a document's shingles from rare to common.  The order
   only has to be the same everywhere; its quality affects speed, not results.
2. Similar sets must share one of their first ``n - ceil(t * n) + 1``
   shingles in that order.  Documents with the same size and the same such
   prefix become one group.
3. Groups meet where they share a prefix shingle.  Each first compares with
   one centre: the group that has the shingle earliest, which is the least
   altered text of a family of copies.  What is linked then needs no further
   comparison, so a family of thousands of copies costs a comparison each,
   not one for every pair.
4. All pairs of groups that still lie in different components are filtered by
   size and by the positions of their common prefix shingles.
5. Pairs are expanded to the distinct sets of their members and verified on
   the whole texts.

No candidate is dropped, so no link between two different texts that would
join two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareclass.llm.components import connected_components
from rareclass.llm.words import shingle_sets
from rareclass.session import run_dir, ship_package

COUNTERS = 1 << 18
_SLICE = 1 << 12
PARTNERS_PER_BLOCK = 2000


def _counts(width: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for s in shingle_sets(batch["text"].tolist(), width):
                np.add.at(total, (s & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        parts = total.astype(np.int64).reshape(-1, _SLICE)
        yield pd.DataFrame({"part": np.arange(len(parts), dtype=np.int32), "counts": [p.tobytes() for p in parts]})
    return count


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"], batch["counts"]):
            new = np.frombuffer(counts, dtype=np.int64)
            totals[part] = totals[part] + new if part in totals else new
    yield pd.DataFrame({"part": np.array(list(totals), dtype=np.int32), "counts": [x.tobytes() for x in totals.values()]})


def shingle_counters(docs: DataFrame, width: int = 5) -> np.ndarray:
    """How many documents hold a shingle of each of the ``COUNTERS`` hash
    classes.  The table has a fixed size (2 MB), whatever the corpus."""
    schema = "part int, counts binary"
    parts = docs.select("text").mapInPandas(_counts(width), schema)
    rows = parts.repartition(COUNTERS // _SLICE, "part").mapInPandas(_summed, schema).collect()
    out = np.zeros(COUNTERS, dtype=np.int64)
    for row in rows:
        out[row["part"] * _SLICE:(row["part"] + 1) * _SLICE] = np.frombuffer(row["counts"], dtype=np.int64)
    return out


def _prefixes(counters, width: int, percent: int):
    def prefix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = counters.value
        for batch in batches:
            sizes, first, second, keys, tokens = [], [], [], [], []
            for s in shingle_sets(batch["text"].tolist(), width):
                n = len(s)
                sizes.append(n)
                first.append(int(s.sum(dtype=np.uint64).view(np.int64)) if n else 0)
                second.append(int(np.bitwise_xor.reduce(s * (s | np.uint64(1))).view(np.int64)) if n else 0)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                if keep:
                    order = common[(s & np.uint64(COUNTERS - 1)).astype(np.int64)]
                    if keep < n:
                        edge = np.partition(order, keep - 1)[keep - 1]
                        s, order = s[order <= edge], order[order <= edge]
                    s = s[np.argsort(order, kind="stable")][:keep]
                else:
                    s = s[:0]
                tokens.append(s.view(np.int64))
                steps = np.arange(1, len(s) + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
                keys.append(int((s * steps).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": np.array(sizes, dtype=np.int64), "h1": first,
                                "h2": second, "prefix_key": keys, "prefix": tokens})
    return prefix


def _verified(width: int, percent: int):
    """Compares each text with the centre that stands before it."""
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, centre = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            found = []
            sets = shingle_sets(batch["text"].tolist(), width)
            for a, salt, is_centre, b, s in zip(batch["a"], batch["salt"], batch["is_centre"], batch["b"], sets):
                if is_centre:
                    block, centre = (a, salt), s
                    continue
                if block != (a, salt):
                    raise ValueError(f"no text for document {a}")
                at = np.searchsorted(centre, s)
                at[at == len(centre)] = 0
                both = int((centre[at] == s).sum())
                if 100 * both >= percent * (len(centre) + len(s) - both):
                    found.append((a, b))
            yield pd.DataFrame(found, columns=["a", "b"]).astype("int64")
    return verify


def _links(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar.  Rows stream past the
    set of their centre ``a``; a centre with very many partners is repeated
    for blocks of them.  The ids to compare are written first, so that Spark
    knows their size and shuffles no texts to find few of them."""
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS_PER_BLOCK).cast("int").alias("blocks"))
    dealt = pairs.join(blocks, "a").select("a", F.expr("cast(pmod(xxhash64(b), blocks) as int)").alias("salt"), "b")
    centres = blocks.select("a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("salt"), F.col("a").alias("b"))
    work = run_dir(docs.sparkSession, "near_duplicate_ids")
    dealt.withColumn("is_centre", F.lit(False)).union(centres.withColumn("is_centre", F.lit(True))).write.parquet(work)
    needs = docs.sparkSession.read.parquet(work)
    rows = needs.join(docs.select(F.col("doc_id").alias("b"), "text"), "b")
    sorted_rows = rows.repartition("a", "salt").sortWithinPartitions("a", "salt", F.desc("is_centre"))
    return sorted_rows.select("a", "salt", "is_centre", "b", "text").mapInPandas(_verified(width, percent), "a long, b long")


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest ``doc_id`` reachable by links, itself included).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text, or one without words, has no shingles and links with nothing.  Rows
    that repeat a ``doc_id`` keep their own row and take the smallest
    component of that id."""
    spark = docs.sparkSession
    ship_package(spark)
    work = run_dir(spark, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    counters = spark.sparkContext.broadcast(shingle_counters(docs, width))
    sets = written(docs.mapInPandas(
        _prefixes(counters, width, percent),
        "doc_id long, n long, h1 long, h2 long, prefix_key long, prefix array<long>"), "sets")
    some = sets.where("n > 0")
    # Most groups are one document, so only the others' ids are gathered, not all prefixes.
    several = written(some.groupBy("n", "prefix_key").agg(F.min("doc_id").alias("g"), F.max("doc_id").alias("last")).where("g != last"), "several")
    groups = some.join(several.select("n", "prefix_key", "g"), ["n", "prefix_key"], "left").where("g is null or g = doc_id").select(
        F.col("doc_id").alias("g"), "n", "prefix")
    shared = written(_meetings(groups), "shared")

    classes = written(some.groupBy("n", "prefix_key", "h1", "h2").agg(F.min("doc_id").alias("c")), "classes")
    of_group = classes.withColumn("g", F.min("c").over(Window.partitionBy("n", "prefix_key")))
    members = written(of_group.select("g", "c"), "members")

    alike = members.where("g != c").select("g", "c")
    first = _first_pairs(shared, percent)
    inside = alike.select(F.col("g").alias("a"), F.col("c").alias("b"))
    links = written(_links(_expanded(first, members).union(inside).distinct(), docs, width, percent), "first_links")
    found = written(connected_components(links), "first_components")
    rest = _expanded(_other_pairs(shared, members, found, percent), members).union(_inside_pairs(alike, found)).distinct()
    seen = rest.join(found.select(F.col("id").alias("a"), F.col("component").alias("x")), "a", "left").join(
        found.select(F.col("id").alias("b"), F.col("component").alias("y")), "b", "left")
    rest = seen.where(F.coalesce("x", "a") != F.coalesce("y", "b")).select("a", "b")
    more = written(_links(rest, docs, width, percent), "other_links")
    joined = connected_components(more.union(found.select(F.col("id").alias("a"), F.col("component").alias("b"))))

    of_class = classes.join(joined.withColumnRenamed("id", "c"), "c", "left").select(
        "n", "h1", "h2", F.coalesce("component", "c").alias("component_id"))
    return sets.select("doc_id", "n", "h1", "h2").join(of_class, ["n", "h1", "h2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _meetings(groups: DataFrame) -> DataFrame:
    """Rows ``(token, g, n, pos, centre)`` for every prefix shingle that two or
    more groups have; ``centre`` is the ``(pos, g, n)`` of the first of them."""
    tokens = groups.select("g", F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("pos", "token"))
    bucket = Window.partitionBy("token")
    centre = F.min(F.struct("pos", "g", "n")).over(bucket)
    met = tokens.withColumn("centre", centre).withColumn("others", F.max("g").over(bucket) != F.min("g").over(bucket))
    return met.where("others").select("token", "g", "n", "pos", "centre")


def _plausible(met: DataFrame, percent: int, all_common: bool = False) -> DataFrame:
    """Of pairs ``(a, na, pa, b, nb, pb)``, one row per common prefix shingle
    and its positions, the pairs ``(a, b, common)`` that can still be similar:
    after the last common shingle, all the rest of the smaller side may match.
    Where ``met`` has ``all_common`` prefix shingles of similar pairs, two texts that
    share one passage are told from two similar ones by how many these are."""
    pairs = met.groupBy("a", "b", "na", "nb").agg(
        F.count("*").alias("common"), F.max("pa").alias("pa"), F.max("pb").alias("pb"))
    most = F.col("common") + F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb")) - 1
    if all_common:
        # What follows the prefix that ends first in the common order is all that may still match.
        after = F.greatest(*[F.ceil(F.lit(percent) * F.col(n) / 100) - 1 for n in ("na", "nb")])
        most = F.least(most, F.col("common") + after)
    return pairs.where(F.lit(100 + percent) * most >= F.lit(percent) * (F.col("na") + F.col("nb"))).select("a", "b", "common")


def _first_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Each group with the centre that it shares most prefix shingles with."""
    met = shared.where("g != centre.g").select(
        F.col("centre.g").alias("a"), F.col("centre.n").alias("na"), F.col("centre.pos").alias("pa"),
        F.col("g").alias("b"), F.col("n").alias("nb"), F.col("pos").alias("pb"))
    best = _plausible(met, percent).groupBy("b").agg(F.max(F.struct("common", "a")).alias("best"))
    return best.select(F.col("best.a").alias("a"), "b")


def _expanded(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of groups as pairs of the distinct sets in them."""
    return pairs.join(members.select(F.col("g").alias("a"), F.col("c").alias("ca")), "a").join(
        members.select(F.col("g").alias("b"), F.col("c").alias("cb")), "b").select(
        F.col("ca").alias("a"), F.col("cb").alias("b"))


def _inside_pairs(alike: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of distinct sets ``c`` of the same group ``g`` that lie in different
    components so far.  Components meet first, so that a group whose members are
    all linked already forms no pair at all."""
    held = alike.join(found.withColumnRenamed("id", "c"), "c", "left").select("g", "c", F.coalesce("component", "c").alias("k"))
    kinds = held.select("g", "k").distinct()
    apart = kinds.withColumnRenamed("k", "kx").join(kinds.withColumnRenamed("k", "ky"), "g").where("kx < ky")
    return apart.join(held.select("g", F.col("k").alias("kx"), F.col("c").alias("a")), ["g", "kx"]).join(
        held.select("g", F.col("k").alias("ky"), F.col("c").alias("b")), ["g", "ky"]).select("a", "b")


def _other_pairs(shared: DataFrame, members: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups that share a prefix shingle, may be similar by size and
    position, and have members in different components so far."""
    of_group = members.join(found.withColumnRenamed("id", "c"), "c", "left").select(
        "g", F.coalesce("component", "c").alias("k")).distinct()
    rank = F.row_number().over(Window.partitionBy("g").orderBy("pos"))
    rows = shared.select("token", "g", "n", "pos", rank.alias("rank")).join(of_group, "g")
    kinds = rows.groupBy("token", "k").agg(F.min("n").alias("low"), F.max("n").alias("high"),
                                           F.max("rank").alias("upto"), F.max(F.col("n") - F.col("pos")).alias("after"),
                                           F.count("*").alias("groups"))
    x, y = kinds.alias("x"), kinds.alias("y")
    fits = lambda p, q: F.lit(100) * p >= F.lit(percent) * q
    apart = x.join(y, "token").where("x.k < y.k").where(
        fits(F.col("x.high"), F.col("y.low")) & fits(F.col("y.high"), F.col("x.low"))).where(
        # No pair of the two components can share more than this, so most meet no further.
        F.lit(100 + percent) * (F.least("x.upto", "y.upto") + F.least("x.after", "y.after") - 1)
        >= F.lit(percent) * (F.col("x.low") + F.col("y.low"))).select(
        "token", *[F.when((F.col("x.groups") <= F.col("y.groups")) == first, F.col("x.k")).otherwise(F.col("y.k")).alias(name)
                   for name, first in (("kx", True), ("ky", False))])
    side = lambda k, x: rows.select("token", F.col("k").alias(k), F.col("g").alias(x), F.col("n").alias(f"n{x}"),
                                    F.col("pos").alias(f"p{x}"), F.col("rank").alias(f"r{x}"))
    # Only prefix shingles that others have too can be common up to here, and at most all that follow.
    most = F.least("ra", "rb") + F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb")) - 1
    may_link = F.lit(100 + percent) * most >= F.lit(percent) * (F.col("na") + F.col("nb"))
    # The component with fewer groups joins first, so that a large one is not repeated for each that it meets.
    left, right = apart.join(side("kx", "a"), ["token", "kx"]).alias("l"), side("ky", "b").alias("r")
    pairs = left.join(right, (F.col("l.token") == F.col("r.token")) & (F.col("l.ky") == F.col("r.ky")) & may_link)
    ends = [F.struct(F.col(g).alias("g"), F.col(f"n{g}").alias("n"), F.col(f"p{g}").alias("p")) for g in ("a", "b")]
    met = pairs.select(F.col("l.token").alias("token"), F.least(*ends).alias("s"), F.greatest(*ends).alias("t")).select(
        "token", F.col("s.g").alias("a"), F.col("s.n").alias("na"), F.col("s.p").alias("pa"),
        F.col("t.g").alias("b"), F.col("t.n").alias("nb"), F.col("t.p").alias("pb")).dropDuplicates(["a", "b", "token"])
    return _plausible(met, percent, all_common=True).select("a", "b")
