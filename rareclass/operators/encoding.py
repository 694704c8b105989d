"""Categorical encodings: vocabularies, codes, one-hot positions, layouts.

A vocabulary is a small DataFrame ``(feature, value, code)``: per feature,
the distinct non-null values in code-point order numbered from 0, and null
after them when the column holds a null.  Its size is bounded by the number
of distinct categories, not by the number of rows.  Applying it is one
equi-join per feature; a side is broadcast only after its row count has been
checked, otherwise Spark's shuffle join takes over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rareclass.functions.columns import CATEGORICAL, FEATURES, KEY, NUMERIC

# Largest vocabulary (rows over all features) joined by broadcast.
BROADCAST_VOCABULARY_ROWS = 2_000_000


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(feature, value)`` rows, one per input row and column."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols]
    return df.select(F.inline(F.array(*pairs)))


def vocabulary_from_values(values: DataFrame, code: str = "code") -> DataFrame:
    """Numbers distinct ``(feature, value)`` pairs per feature, null last."""
    distinct = values.distinct()
    w = Window.partitionBy("feature").orderBy(F.col("value").asc_nulls_last())
    return distinct.withColumn(code, (F.row_number().over(w) - 1).cast("int"))


def label_encode(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Vocabulary ``(feature, value, code)`` fitted on ``df``."""
    return vocabulary_from_values(long_values(df, cols))


def shared_vocabulary(dfs: Sequence[DataFrame], cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """One vocabulary over several tables together: ``(feature, value, index)``."""
    values = None
    for d in dfs:
        v = long_values(d, cols).distinct()
        values = v if values is None else values.unionByName(v)
    return vocabulary_from_values(values, code="index")


def code_counts(vocab: DataFrame) -> dict[str, int]:
    """Number of codes per feature (a few integers on the driver)."""
    return {r["feature"]: r["n"] for r in vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}


def apply_vocabulary(df: DataFrame, vocab: DataFrame, cols: Sequence[str] = CATEGORICAL,
                     code: str = "code", sizes: dict[str, int] | None = None) -> DataFrame:
    """Replaces each column by its code; unseen values, and nulls without a
    null code, get the feature's number of codes.  No row is dropped."""
    sizes = sizes if sizes is not None else code_counts(vocab)
    small = sum(sizes.values()) <= BROADCAST_VOCABULARY_ROWS
    out = df
    for c in cols:
        side = vocab.where(F.col("feature") == c).select(F.col("value").alias(f"_v_{c}"),
                                                            F.col(code).alias(f"_c_{c}"))
        side = F.broadcast(side) if small else side
        out = out.join(side, out[c].cast("string").eqNullSafe(side[f"_v_{c}"]), "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.lit(sizes.get(c, 0))).cast("int"))
        out = out.drop(f"_v_{c}", f"_c_{c}")
    return out


def one_hot_layout(sizes: dict[str, int], cols: Sequence[str] = CATEGORICAL) -> tuple[dict[str, int], int]:
    """Offsets of each feature's block in the wide vector, and its width."""
    offsets, total = {}, 0
    for c in cols:
        offsets[c] = total
        total += sizes.get(c, 0)
    return offsets, total


def one_hot_encode(coded: DataFrame, sizes: dict[str, int], cols: Sequence[str] = CATEGORICAL,
                   key: str = KEY) -> DataFrame:
    """``(key, active, width)``: positions of the ones, ascending, in one
    wide indicator vector where feature f owns positions offset_f ..
    offset_f + m_f - 1 and no indicator is dropped."""
    offsets, width = one_hot_layout(sizes, cols)
    active = F.array(*[(F.col(c) + F.lit(offsets[c])).cast("int") for c in cols])
    return coded.select(key, active.alias("active"), F.lit(width).alias("width"))


def feature_layout(spark, sizes: dict[str, int], categorical: Sequence[str] = CATEGORICAL,
                   numeric: Sequence[str] = NUMERIC) -> DataFrame:
    """``(feature, position, nominal, n_codes)`` of the assembled vector:
    categoricals then numerics, each in table order."""
    rows = [(c, i, True, sizes.get(c, 0)) for i, c in enumerate(categorical)]
    rows += [(c, len(categorical) + i, False, None) for i, c in enumerate(numeric)]
    return spark.createDataFrame(rows, "feature string, position int, nominal boolean, n_codes int")


def embedding_inputs(coded: DataFrame, cols: Sequence[str] = CATEGORICAL, numeric: Sequence[str] = NUMERIC,
                     key: str = KEY) -> DataFrame:
    """``(key, cat_index, numeric)`` as the embedding network reads a row."""
    return coded.select(
        key,
        F.array(*[F.col(c).cast("int") for c in cols]).alias("cat_index"),
        F.array(*[F.col(c).cast("double") for c in numeric]).alias("numeric"),
    )


__all__ = [
    "label_encode", "shared_vocabulary", "apply_vocabulary", "code_counts", "one_hot_encode",
    "feature_layout", "embedding_inputs", "long_values", "FEATURES",
]
