"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule names a ratio of counts and the range it may lie in.  The table is
plain data, so a team changes limits without touching code; the compiled
columns stay inside one projection, with no shuffle and no user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.llm.text_metrics import let, text_counts


class Rule(NamedTuple):
    """``low <= 100 * part / whole <= high``; ``whole`` ``None`` compares the
    count ``part`` itself.  A null limit is open.  An empty whole passes.

    A rule that is no proof ``alone`` counts only where the text also goes
    beyond half the ``high`` limit of a rule without a ``low`` one."""

    name: str
    part: str
    whole: str | None
    low: float | None
    high: float | None
    alone: bool = True


#: Texts that fail one of these are junk whatever else they hold.
BASE_RULES = (
    Rule("too_short", "n_words", None, 10, None),
    Rule("repeated_passages", "n_repeat_words", "n_words", None, 20),
)
#: Length, symbol, stop-word and line ratios of prose, in percent.  Clean short
#: texts, and those in other languages, may hold none of the stop words.
PROSE_RULES = (
    Rule("word_length", "word_chars", "n_words", 200, 1500),
    Rule("symbols", "n_symbols", "word_chars", None, 8),
    Rule("exclamations", "n_exclaims", "word_chars", None, 5),
    Rule("capitals", "n_upper", "word_chars", None, 40),
    Rule("stop_words", "n_stop_words", "n_words", 1, None, alone=False),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 60),
)


def broken(rule: Rule, count) -> Column:
    """True where a text breaks ``rule``; ``count`` gives the column of a count."""
    part = count(rule.part) * (100 if rule.whole else 1)
    whole = count(rule.whole) if rule.whole else F.lit(1)
    out = F.lit(False)
    if rule.low is not None:
        out = out | (part < F.lit(rule.low) * whole)
    if rule.high is not None:
        out = out | (part > F.lit(rule.high) * whole)
    return out


def judge_quality(docs: DataFrame, base: Sequence[Rule] = BASE_RULES, prose: Sequence[Rule] = PROSE_RULES,
                  text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts, ``base_failed``,
    ``broken`` (names of the rules that the text breaks) and ``kept``.

    A null or empty text has no words and is not kept.  Rows are judged one by
    one, so repeated rows get the same verdict and an empty table gives none."""
    kept_counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    signs = [r._replace(high=r.high / 2) for r in (*base, *prose) if r.alone and r.low is None and r.high is not None]

    def judged(counts: Column) -> Column:
        breaks = lambda r: broken(r, lambda c: counts[c])
        suspect = reduce(or_, map(breaks, signs), F.lit(False))
        fails = lambda rules: F.array_compact(F.array(*[F.when(breaks(r) if r.alone else breaks(r) & suspect, F.lit(r.name)) for r in rules]))
        return F.struct(*[counts[c].alias(c) for c in kept_counts], (F.size(fails(base)) > 0).alias("base_failed"),
                        fails([*base, *prose]).alias("broken"), (F.size(fails([*base, *prose])) == 0).alias("kept"))

    return docs.withColumn("quality", let(text_counts(F.col(text)), judged))
