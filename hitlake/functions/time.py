"""Date and time helpers. Jobs run with the session time zone set to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlake.functions.util import as_column


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in the session zone (UTC in every job)."""
    return F.to_date(as_column(col))


def month_key(date_col: Column | str) -> Column:
    """Integer month key year x 100 + month, e.g. 202405."""
    d = as_column(date_col)
    return (F.year(d) * F.lit(100) + F.month(d)).cast("int")


def plus_years(ts_col: Column | str, years: int) -> Column:
    """Timestamp plus calendar years; 29 February maps to 28 February.

    Uses a year-month interval, which keeps the time of day (add_months
    would drop it).
    """
    return as_column(ts_col) + F.make_ym_interval(F.lit(years), F.lit(0))
