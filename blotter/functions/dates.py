"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading month/day/four-digit-year part of a report date such as ``08/30/2011 12:00:00 AM``.
# A fifth digit right after the year means the year is not four digits, so it does not match.
LEADING_DATE_PATTERN = r"^\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?![0-9])"


def parse_report_date(text: Column | str) -> Column:
    """The leading ``M/d/yyyy`` part of the text as a date; trailing text is ignored.

    Impossible dates (``02/30/2020``), two-digit years and other text give NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(F.regexp_extract(c, LEADING_DATE_PATTERN, 1), "M/d/yyyy")


def year_of(date: Column | str) -> Column:
    c = F.col(date) if isinstance(date, str) else date
    return F.year(c).cast("bigint")


def month_of(date: Column | str) -> Column:
    c = F.col(date) if isinstance(date, str) else date
    return F.month(c).cast("bigint")


def in_year(date: Column | str, year: int) -> Column:
    """Half-open date range for one calendar year; a range, unlike ``year(d) = y``, can be
    pushed to a Parquet scan of a stored table with a date column."""
    c = F.col(date) if isinstance(date, str) else date
    return (c >= F.lit(f"{year:04d}-01-01").cast("date")) & \
        (c < F.lit(f"{year + 1:04d}-01-01").cast("date"))


def iso_weekday(date: Column | str) -> Column:
    """ISO day of the week, 1 Monday to 7 Sunday."""
    c = F.col(date) if isinstance(date, str) else date
    return ((F.dayofweek(c) + 5) % 7 + 1).cast("bigint")
