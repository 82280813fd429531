"""Column expressions built from native Spark functions (no Python UDFs)."""

from blotter.functions.clock import clock_hour, day_segment, is_hhmm, leading_hour
from blotter.functions.dates import (in_year, iso_weekday, month_of, parse_report_date,
                                     year_of)
from blotter.functions.geo import (EARTH_RADIUS_KM, haversine_km, is_located,
                                   register_sql_functions)
from blotter.functions.labels import (DESCENT_LABELS, age_band, case_ranges, code_block,
                                      decode, descent_label, is_arrest)
from blotter.functions.text import (currency_amount, decimal_number, leading_number, tokens,
                                    whole_number)

__all__ = [
    "clock_hour", "day_segment", "is_hhmm", "leading_hour",
    "in_year", "iso_weekday", "month_of", "parse_report_date", "year_of",
    "EARTH_RADIUS_KM", "haversine_km", "is_located", "register_sql_functions",
    "DESCENT_LABELS", "age_band", "case_ranges", "code_block", "decode", "descent_label",
    "is_arrest",
    "currency_amount", "decimal_number", "leading_number", "tokens", "whole_number",
]
