"""Parsing numbers out of text columns with native expressions.

External text is never cast directly: Spark's cast also accepts forms such as ``1.5d`` or
``Infinity``, and under ANSI mode a bad value raises. Each parser first checks the trimmed
text against a pattern and then casts, so anything else becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number: optional sign and digits (leading zeros allowed).
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(text: Column | str) -> Column:
    """Text without surrounding white space of any kind."""
    return F.btrim(_col(text), F.lit(" \t\n\v\f\r"))


def decimal_number(text: Column | str) -> Column:
    """Text read as a double; surrounding white space ignored, anything else NULL."""
    t = stripped(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def whole_number(text: Column | str) -> Column:
    """Text read as a bigint; white space and leading zeros ignored, anything else NULL."""
    t = stripped(text)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint"))


def currency_amount(text: Column | str) -> Column:
    """Currency text such as ``$52,806`` as a double: every ``$`` and ``,`` removed first."""
    return decimal_number(F.regexp_replace(_col(text), r"[$,]", ""))


def leading_number(text: Column | str) -> Column:
    """The first run of digits and dots as a double (``$52,806`` gives 52.0).

    This is the narrower reading of currency text that stops at the first comma; it is kept
    for callers that need it, while income parsing uses :func:`currency_amount`.
    """
    return decimal_number(F.regexp_extract(_col(text), r"([0-9.]+)", 1))


def tokens(text: Column | str) -> Column:
    """Array of the white-space separated tokens of a text; NULL text gives an empty array."""
    t = stripped(text)
    return F.coalesce(
        F.filter(F.split(t, r"\s+"), lambda s: F.length(s) > 0),
        F.array().cast("array<string>"))
