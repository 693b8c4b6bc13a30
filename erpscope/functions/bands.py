"""Discount bands closed on the right."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges of discount_rate and their labels: (-0.01, 0.05] is 0-5%, ...,
# (0.20, 1.0] is 20%+. Rates outside (-0.01, 1.0] and nulls have no band.
DISCOUNT_EDGES = [Decimal(x) for x in ("-0.01", "0.05", "0.10", "0.15", "0.20", "1.0")]
DISCOUNT_LABELS = ["0-5%", "5-10%", "10-15%", "15-20%", "20%+"]


def band_no(rate: Column) -> Column:
    """Band number 1..5 of a rate, null when it has no band."""
    expr = None
    for i in range(len(DISCOUNT_LABELS)):
        lo, hi = DISCOUNT_EDGES[i], DISCOUNT_EDGES[i + 1]
        cond = (rate > F.lit(lo)) & (rate <= F.lit(hi))
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return expr.cast("int")


def band_label(no: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in DISCOUNT_LABELS]), no)
