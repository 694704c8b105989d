"""What was known about an account when a sale was made.

A past sale counts for a later one once it is both made and loaded, so it has one
moment from which it is known.  Past sales and the sales that ask about them are
put in one order of time; running sums per account then answer all questions, and
no account is joined with itself.  Sums are taken within account and day, on top
of what the account's earlier days add up to, so that an account with very many
sales is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMS = ("n_prior", "n_fraud", "_prix", "_priced")


def account_history(sales: DataFrame, past: DataFrame, keep: list[str], account: str = "account_id") -> DataFrame:
    """``keep`` columns of every row of ``sales`` with ``n_prior``, ``n_fraud``,
    ``mean_prix`` and ``last_sold_at`` of the account's rows in ``past`` that were
    made and loaded before the sale's ``sold_at``.

    ``past`` also needs ``loaded_at``, ``prix`` and ``fraud``.  A sale without an
    account or history gets 0, 0, null and null.  Prices are summed exactly, to
    nine decimals, so that later sales never change an earlier result."""
    prix = F.col("prix").cast("decimal(28,9)")
    known = past.where(F.col(account).isNotNull()).select(
        F.col(account).alias("_account"), F.greatest("sold_at", "loaded_at").alias("_at"), F.lit(1).alias("_asks_first"),
        F.lit(1).alias("n_prior"), F.coalesce((F.col("fraud") == 1).cast("int"), F.lit(0)).alias("n_fraud"),
        F.coalesce(prix, F.lit(0)).alias("_prix"), prix.isNotNull().cast("int").alias("_priced"), F.col("sold_at").alias("last_sold_at"))
    asked = sales.where(F.col(account).isNotNull()).select(
        F.col(account).alias("_account"), F.col("sold_at").alias("_at"), F.lit(0).alias("_asks_first"), *keep)
    rows = known.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))

    days = known.withColumn("_day", F.to_date("_at")).groupBy("_account", "_day").agg(
        *[F.sum(c).alias(c) for c in SUMS], F.max("last_sold_at").alias("last_sold_at"))
    # A day counts for the next one on which the account appears.
    seen = rows.select("_account", "_day").distinct().join(days, ["_account", "_day"], "left")
    earlier = Window.partitionBy("_account").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = seen.select("_account", "_day", *[F.sum(c).over(earlier).alias(f"_before_{c}") for c in SUMS],
                         F.max("last_sold_at").over(earlier).alias("_before_last"))
    same_day = Window.partitionBy("_account", "_day").orderBy("_at", "_asks_first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.coalesce(F.sum(c).over(same_day), F.lit(0)) + F.coalesce(F.col(f"_before_{c}"), F.lit(0))
    answered = rows.join(before, ["_account", "_day"]).select(
        "_asks_first", *keep, *[total(c).alias(c) for c in SUMS], F.greatest(F.max("last_sold_at").over(same_day), "_before_last").alias("last_sold_at"))
    found = answered.where("_asks_first = 0").select(
        *keep, F.col("n_prior").cast("long").alias("n_prior"), F.col("n_fraud").cast("long").alias("n_fraud"),
        F.when(F.col("_priced") > 0, F.col("_prix").cast("double") / F.col("_priced")).alias("mean_prix"), "last_sold_at")
    nothing = sales.where(F.col(account).isNull()).select(
        *keep, F.lit(0).cast("long").alias("n_prior"), F.lit(0).cast("long").alias("n_fraud"), F.lit(None).cast("double").alias("mean_prix"),
        F.lit(None).cast("timestamp").alias("last_sold_at"))
    return found.union(nothing)
