"""Code dictionaries and bands, as native map and CASE expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Victim descent code -> label. Any other code, and NULL, reads as "Unknown".
DESCENT_LABELS: dict[str, str] = {
    "A": "Asian",
    "B": "Black",
    "C": "Caucasian",
    "D": "Indian",
    "F": "Filipino",
    "G": "German",
    "H": "Hispanic",
    "I": "Italian",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
    "-": "Not Specified",
}
UNKNOWN_LABEL = "Unknown"

# Victim age bands: (label, lowest age, highest age), inclusive; other ages read "unknown".
AGE_BANDS: list[tuple[str, int, int]] = [
    ("0-17", 1, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, 110),
]
UNKNOWN_AGE_BAND = "unknown"

# Case status codes that mean an arrest (adult arrest, juvenile arrest).
ARREST_STATUSES = ("AA", "JA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(code: Column | str, mapping: dict[str, str], default: str) -> Column:
    """Look a code up in a literal map; unknown codes and NULL give ``default``."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, _col(code)), F.lit(default))


def descent_label(code: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Label of a victim descent code; other codes and NULL give ``Unknown``."""
    return decode(code, mapping or DESCENT_LABELS, UNKNOWN_LABEL)


def case_ranges(value: Column | str, ranges: list[tuple[str, int, int]],
                default: str | None) -> Column:
    """Searched CASE over inclusive ranges; NULL when nothing matches and no default."""
    v = _col(value)
    expr = None
    for label, low, high in ranges:
        expr = (F.when(v.between(low, high), F.lit(label)) if expr is None
                else expr.when(v.between(low, high), F.lit(label)))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def age_band(age: Column | str) -> Column:
    """Victim age band; NULL, zero, negative and above 110 read ``unknown``."""
    return case_ranges(age, AGE_BANDS, UNKNOWN_AGE_BAND)


def code_block(code: Column | str, width: int = 100) -> Column:
    """Block of ``width`` codes a code falls in, rounded down (firearms 100-199 give 1)."""
    return F.floor(_col(code) / width).cast("bigint")


def is_arrest(status: Column | str) -> Column:
    return F.coalesce(_col(status).isin(*ARREST_STATUSES), F.lit(False))
