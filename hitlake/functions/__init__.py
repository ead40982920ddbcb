"""Column expressions shared by every job.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none evaluates Python per row.
"""

from hitlake.functions.numeric import percent, round_half_even, wrap_int8
from hitlake.functions.text import ascii_lower, normalize, trim_spaces
from hitlake.functions.time import month_key, plus_years, utc_date
from hitlake.functions.urls import HOST_PATTERN, host_of

__all__ = [
    "HOST_PATTERN",
    "ascii_lower",
    "host_of",
    "month_key",
    "normalize",
    "percent",
    "plus_years",
    "round_half_even",
    "trim_spaces",
    "utc_date",
    "wrap_int8",
]
