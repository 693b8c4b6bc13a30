"""Joins with a size-checked broadcast side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) shipped to every task instead of shuffling.
DEFAULT_BROADCAST_ROWS = 200_000


def fits(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows (a limited count stops
    early), so it is cheap on a large table.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, known_small: bool | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven to hold <= max_rows.

    ``known_small`` passes a result of ``fits`` obtained earlier for the same
    input. Beyond the bound the frame is returned unmarked and AQE picks a
    shuffle join and splits skewed keys.
    """
    small = fits(df, max_rows) if known_small is None else known_small
    return F.broadcast(df) if small else df


def broadcast_table(t, name: str, df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``bounded_broadcast`` of a projection of table ``name`` of ``t`` (a Tables).

    The row bound is a property of the whole table, checked once per session
    and input files.
    """
    small = t.fact(f"fits:{name}:{max_rows}", [name], lambda: fits(t.get(name), max_rows))
    return bounded_broadcast(df, max_rows, known_small=small)
