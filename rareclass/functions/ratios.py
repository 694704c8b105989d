"""Division that yields 0 for an empty denominator instead of failing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num, den, scale: float = 1.0) -> Column:
    """``scale * num / den`` as double, or 0 when ``den`` is 0 or null."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.coalesce(F.try_divide(num.cast("double") * F.lit(float(scale)), den.cast("double")), F.lit(0.0))


def null_ratio(num, den) -> Column:
    """``num / den`` as double, or null when ``den`` is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))
