"""Counts and ratios of whole texts as Spark columns, without user functions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The column that :func:`with_text_metrics` adds.
COUNTS = "_text_counts"
_GAP = r"[\x20\x09-\x0D]+"
_WORD_CHAR = r"[^\x20\x09-\x0D]"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is a that for it was on with as be by this at from or are an "
    "de la le et les des en un une du que est pour qui dans au sur par pas avec "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als auch es "
    "el los las se una por con para al lo como más no su y o"
).split()

#: What may stand around a word in a sentence.
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-«»„“”‘’…¿¡"


def let(value: Column, body) -> Column:
    """``body`` of ``value``, computed once even where ``body`` uses it per
    element of an array."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, _GAP), lambda w: w != "")


def _windows(hashes: Column, width: int) -> Column:
    """A hash of every run of ``width`` neighbouring words."""
    starts = F.sequence(F.lit(0), F.size(hashes) - width)
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))
    return F.when(F.size(hashes) >= width, runs).otherwise(F.array().cast("array<bigint>"))


def _covered(windows: Column, width: int) -> Column:
    """Words inside windows that occur twice or more."""
    def repeated(order: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(order, i)["h"] == x["h"], F.lit(False))
        marks = F.transform(order, lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["i"]))
        return F.array_sort(F.filter(marks, lambda i: i.isNotNull()))

    def total(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - x, F.lit(width))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda s, x: s + x)

    order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(let(order, repeated), total)


def repeated_words(words: Column, width: int = 5) -> Column:
    """How many words lie in a ``width``-word window that the text has twice
    or more, the first occurrence included.  Only texts with a repeated window
    pay for the sort that finds them all."""
    count = lambda w: F.when(F.size(w) == F.size(F.array_distinct(w)), F.lit(0).cast("bigint")).otherwise(_covered(w, width))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(hashes, lambda h: _windows(h, width)), count)


def text_counts(text: Column, distinct: bool = False) -> Column:
    """A struct of counts of a whole text.

    Fields (long): ``n_chars``, ``n_words``, ``word_chars``, ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_upper`` (A-Z), ``n_exclaims``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier line),
    ``n_repeat_words``, ``n_stop_words`` (punctuation around them left out) and,
    if asked for, ``n_distinct`` (different words).  Use it through :func:`let`
    where several columns need it, since Spark repeats an expression that a
    filter refers to."""
    t = F.coalesce(text, F.lit(""))
    without = lambda pattern: (F.length(t) - F.length(F.regexp_replace(t, pattern, ""))).cast("long")
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(_WORD_CHAR))
    sizes = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct")))

    def measured(words: Column) -> Column:
        more = [F.size(F.array_distinct(words)).cast("long").alias("n_distinct")] if distinct else []
        return F.struct(
            F.length(t).cast("long").alias("n_chars"),
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            without(r"[#*$%&|<>]+").alias("n_symbols"),
            without(r"[A-Z]+").alias("n_upper"),
            without(r"!+").alias("n_exclaims"),
            sizes.alias("lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.btrim(F.lower(w), F.lit(PUNCTUATION)).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            *more,
        )

    counts = lambda c: c.withField("n_lines", c["lines"]["n"]).withField(
        "n_dup_lines", c["lines"]["n"] - c["lines"]["distinct"]).dropFields("lines")
    return let(let(words_of(t), measured), counts)


def with_text_metrics(docs: DataFrame, text: str = "text", distinct: bool = False) -> DataFrame:
    """``docs`` with :func:`text_counts` of its column ``text`` as the struct
    column ``COUNTS``."""
    return docs.withColumn(COUNTS, text_counts(F.col(text), distinct))
