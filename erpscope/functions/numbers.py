"""Exact decimal arithmetic and the two rounding rules of the reports.

Order-grain reports round half away from zero on exact decimals; display
figures of the analysis frame round half to even. Ratios and means are formed
as decimal quotients (scale 14 or more) before rounding, so the result equals
rounding the exact rational value; floating-point division would round
values such as 0.145 the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _dec(c: Column, scale: int) -> Column:
    return c.cast(DecimalType(24, scale))


def exact_ratio(num: Column, den: Column, num_scale: int = 0, den_scale: int = 0) -> Column:
    """num / den as a decimal quotient; null when den is 0 or null."""
    return F.when(den != 0, _dec(num, num_scale) / _dec(den, den_scale))


def ratio_half_up(
    num: Column, den: Column, digits: int = 2, num_scale: int = 0, den_scale: int = 0
) -> Column:
    """num / den rounded half away from zero to ``digits``, as double."""
    return F.round(exact_ratio(num, den, num_scale, den_scale), digits).cast("double")


def pct_half_up(part: Column, whole: Column, digits: int = 2, scale: int = 0) -> Column:
    """part * 100 / whole rounded half away from zero, as double."""
    return ratio_half_up(part * F.lit(100), whole, digits, scale, scale)


def mean_half_up(col: Column, digits: int = 2, scale: int = 0) -> Column:
    """Aggregate: exact mean of the non-null values, rounded half up, as double.

    Integer inputs are summed as bigint, decimal inputs as decimal, so the sum
    and count are exact and the rounding sees the exact mean.
    """
    if scale == 0:
        total = F.sum(col.cast("bigint"))
    else:
        total = F.sum(col)
    return ratio_half_up(total, F.count(col), digits, scale, 0)


def round_half_even(col: Column, digits: int) -> Column:
    """Round half to even (0.25 -> 0.2 at one digit), as double."""
    return F.bround(col, digits).cast("double")


def double_ratio(num: Column, den: Column) -> Column:
    """num / den in double arithmetic on exact inputs; null when den is 0 or null.

    Unrounded figures are formed this way: the exact sum is converted to
    double once and divided once, so the result is the correctly rounded
    quotient and equals what any SQL engine computes from the same sums.
    """
    return F.try_divide(num.cast("double"), den.cast("double"))


def mean_double(col: Column, scale: int = 0) -> Column:
    """Aggregate: mean of the non-null values as double (exact sum, one division).

    Spark's own ``avg`` of a decimal keeps only four more digits than the
    input; here the sum is exact and only the final division rounds.
    """
    total = F.sum(col.cast("bigint")) if scale == 0 else F.sum(col)
    return double_ratio(total, F.count(col))


def pct_mean_double(col: Column) -> Column:
    """Aggregate: mean of the non-null integer values times 100, as double."""
    return double_ratio(F.sum(col.cast("bigint")).cast("double") * F.lit(100.0), F.count(col))
