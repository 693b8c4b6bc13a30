"""Date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of times in the landed extract, e.g. 1/31/2018 22:56.
EXTRACT_TIME_FORMAT = "M/d/yyyy H:mm"


def is_time(col: Column, fmt: str = EXTRACT_TIME_FORMAT) -> Column:
    """True for text that ``parse_time`` can parse."""
    return F.try_to_timestamp(col, F.lit(fmt)).isNotNull()


def parse_time(col: Column, fmt: str = EXTRACT_TIME_FORMAT) -> Column:
    """Parse text to timestamp_ntz; invalid text gives null instead of failing.

    Validity is tested with ``try_to_timestamp``; valid text is then parsed
    straight to a zone-less timestamp, so no session time zone (or its
    daylight-saving gaps) can shift the value.
    """
    return F.when(is_time(col, fmt), F.to_timestamp_ntz(col, F.lit(fmt)))


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal from a datetime, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def month_key(col: Column) -> Column:
    """Calendar month of a timestamp as yyyy-MM text (null stays null)."""
    return F.date_format(col, "yyyy-MM")


def months_since_year_0(col: Column) -> Column:
    """Running number of a timestamp's calendar month: 12 times the year, plus 0 for January to 11."""
    return F.year(col) * 12 + F.month(col) - 1
