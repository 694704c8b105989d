"""Numeric scaling fitted with one aggregate pass.

The fitted statistics are a few doubles that become literals in the scaling
expression, so applying a scaler is a projection inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import NUMERIC


@dataclass
class StandardScaler:
    """``(x - mean) / population std``; a constant column gives 0; nulls stay null."""

    mean: dict[str, float | None]
    std: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str] = NUMERIC) -> "StandardScaler":
        aggs = []
        for c in cols:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        r = df.agg(*aggs).collect()[0]
        return cls({c: r[f"m_{c}"] for c in cols}, {c: r[f"s_{c}"] for c in cols})

    def transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for c, m in self.mean.items():
            s = self.std[c]
            x = F.col(c).cast("double")
            if m is None:
                cols[c] = x
            elif not s:
                cols[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                cols[c] = (x - F.lit(m)) / F.lit(s)
        return df.withColumns(cols)

    def to_rows(self) -> list[tuple]:
        return [("standard", c, self.mean[c], self.std[c]) for c in self.mean]


@dataclass
class MaxAbsScaler:
    """``x / max|x|``; an all-zero column stays 0; nulls stay null."""

    scale: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str] = NUMERIC) -> "MaxAbsScaler":
        r = df.agg(*[F.max(F.abs(F.col(c).cast("double"))).alias(c) for c in cols]).collect()[0]
        return cls({c: r[c] for c in cols})

    def transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for c, m in self.scale.items():
            x = F.col(c).cast("double")
            cols[c] = x / F.lit(m) if m else F.when(x.isNotNull(), F.lit(0.0))
        return df.withColumns(cols)

    def to_rows(self) -> list[tuple]:
        return [("maxabs", c, None, self.scale[c]) for c in self.scale]


def standard_scale(df: DataFrame, cols: Sequence[str] = NUMERIC) -> DataFrame:
    return StandardScaler.fit(df, cols).transform(df)


def maxabs_scale(df: DataFrame, cols: Sequence[str] = NUMERIC) -> DataFrame:
    return MaxAbsScaler.fit(df, cols).transform(df)
