"""Readings of the ``HHmm`` time-of-occurrence text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import stripped

# Parts of the day by hour: 5-11 Morning, 12-16 Afternoon, 17-20 Evening, other hours Night.
DAY_SEGMENTS = ("Morning", "Afternoon", "Evening", "Night", "Unknown")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_hour(hhmm: Column | str) -> Column:
    """The first two characters of the text read as an integer, without padding.

    ``0930`` gives 9, but an unpadded ``930`` gives 93. Non-numeric text gives NULL.
    """
    head = F.trim(F.substring(_col(hhmm), 1, 2))
    return F.when(head.rlike(r"^[+-]?[0-9]+$"), head.try_cast("int"))


def day_segment(hhmm: Column | str) -> Column:
    """Part of the day from the leading hour: Morning, Afternoon, Evening, Night or Unknown.

    Any integer outside 5-20 is Night (including 24 and the 93 of an unpadded ``930``);
    NULL or non-numeric text is Unknown. Minutes play no part.
    """
    hour = leading_hour(hhmm)
    return (F.when(hour.isNull(), F.lit("Unknown"))
            .when(hour.between(5, 11), F.lit("Morning"))
            .when(hour.between(12, 16), F.lit("Afternoon"))
            .when(hour.between(17, 20), F.lit("Evening"))
            .otherwise(F.lit("Night")))


def _clock_value(hhmm: Column | str) -> Column:
    t = stripped(hhmm)
    return F.when(t.rlike(r"^[0-9]{1,4}$"), t.try_cast("int"))


def clock_hour(hhmm: Column | str) -> Column:
    """Hour of a clock time written as one to four digits (``730`` is 07:30, ``0001`` 00:00).

    An hour above 23, a minute above 59, NULL or other text gives NULL.
    """
    v = _clock_value(hhmm)
    hour = F.floor(v / 100)
    minute = v % 100
    return F.when((hour <= 23) & (minute <= 59), hour.cast("bigint"))


def minute_of_day(hhmm: Column | str) -> Column:
    """Minutes since midnight of a clock time, read as in :func:`clock_hour`; else NULL."""
    return clock_hour(hhmm) * 60 + _clock_value(hhmm) % 100


def is_hhmm(hhmm: Column | str) -> Column:
    """True when the text is exactly four digits with hour 00-23 and minute 00-59.

    NULL text is not a valid time, so the result is never NULL.
    """
    t = _col(hhmm)
    ok = (t.rlike(r"^[0-9]{4}$")
          & (F.substring(t, 1, 2).try_cast("int") <= 23)
          & (F.substring(t, 3, 2).try_cast("int") <= 59))
    return F.coalesce(ok, F.lit(False))
