"""Helpers that write exact rounding into reference SQL text (DuckDB dialect).

DuckDB divides decimals in floating point, so a quotient such as 0.145 can
round down. These helpers round ``num / den`` half away from zero with
integer arithmetic on exactly scaled operands instead.
"""

from __future__ import annotations


def scaled(expr: str, scale: int) -> str:
    """An exact decimal expression with ``scale`` digits as an integer."""
    return f"CAST(({expr}) * {10 ** scale} AS HUGEINT)"


def half_up(num_int: str, den_int: str, digits: int = 2) -> str:
    """``num_int / den_int`` rounded half away from zero, as DOUBLE."""
    return (
        f"(CASE WHEN ({den_int}) IS NULL OR ({den_int}) = 0 OR ({num_int}) IS NULL THEN NULL "
        f"ELSE sign({num_int}) * sign({den_int}) * CAST((abs({num_int}) * {2 * 10 ** digits} "
        f"+ abs({den_int})) // (2 * abs({den_int})) AS DOUBLE) / {10 ** digits} END)"
    )


def ratio(num: str, num_scale: int, den: str, den_scale: int, digits: int = 2) -> str:
    """Exact ``num / den`` of two decimals rounded half up to ``digits``."""
    n = f"{scaled(num, num_scale)} * {10 ** den_scale}"
    d = f"{scaled(den, den_scale)} * {10 ** num_scale}"
    return half_up(n, d, digits)


def full_name(f: str, l: str) -> str:
    return f"(coalesce({f}, '') || ' ' || coalesce({l}, ''))"


def half_even(num_int: str, den_int: str, digits: int) -> str:
    """``num_int / den_int`` rounded half to even, as DOUBLE."""
    n = f"(abs({num_int}) * {10 ** digits})"
    d = f"abs({den_int})"
    return (
        f"(CASE WHEN ({den_int}) IS NULL OR ({den_int}) = 0 OR ({num_int}) IS NULL THEN NULL "
        f"ELSE sign({num_int}) * sign({den_int}) * CAST(({n} // {d}) + CASE "
        f"WHEN 2 * ({n} % {d}) > {d} THEN 1 "
        f"WHEN 2 * ({n} % {d}) = {d} AND ({n} // {d}) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) "
        f"/ {10 ** digits} END)"
    )
