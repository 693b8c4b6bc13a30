"""Text rules of the extract and of customer names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the extract writes for a missing field, compared after trimming blanks.
NULL_MARKERS = ["NA", "n/a", "null", "None", "NaN"]


def is_null_marker(col: Column) -> Column:
    """True for null, empty, blank-only or a null marker after trimming."""
    return col.isNull() | F.trim(col).isin(["", *NULL_MARKERS])


def clean_text(col: Column) -> Column:
    """Null for missing-value markers; every other string unchanged."""
    return F.when(~is_null_marker(col), col)


def full_name(fname: Column, lname: Column) -> Column:
    """First name, one blank, last name; a null part counts as empty."""
    return F.concat(F.coalesce(fname, F.lit("")), F.lit(" "), F.coalesce(lname, F.lit("")))
