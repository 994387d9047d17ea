"""Column expressions: capture times and periods, distances, text helpers."""

from tasador.functions.dates import (
    capture_digits, capture_time, period_quarter, period_year,
    quarter_end_period, timestamped_capture,
)
from tasador.functions.text import (
    clean_flag, dedupe_names, plain_decimal, sanitize_name, strip_space,
)

__all__ = [
    "capture_digits", "capture_time", "period_quarter", "period_year",
    "quarter_end_period", "timestamped_capture",
    
    "clean_flag", "dedupe_names", "plain_decimal", "sanitize_name", "strip_space",
]
