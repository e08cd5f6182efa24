"""Column expressions for counts and measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_or_zero(count: Column | str) -> Column:
    """Coalesce a null count, such as one from an unmatched join row, to 0."""
    return F.coalesce(count, F.lit(0)).cast("bigint")


def sum_if(condition: Column, count: Column | str) -> Column:
    """Sum ``count`` over the rows matching ``condition``, returning 0 if none match."""
    count_col = F.col(count) if isinstance(count, str) else count
    return count_or_zero(F.sum(F.when(condition, count_col)))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
