"""Numeric helpers: banker's rounding, guarded percentages, 8-bit wrapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlake.functions.util import as_column


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round a double to `places` decimals, ties to even (3.125 -> 3.12).

    Spark's `round` rounds ties away from zero; reports here follow the
    tie-to-even rule, so the value is scaled, rounded with `rint` and scaled
    back, all in doubles.
    """
    scale = float(10**places)
    return F.rint(as_column(col).cast("double") * F.lit(scale)) / F.lit(scale)


def percent(part: Column | str, whole: Column | str) -> Column:
    """part x 100 / whole as a double; NULL when whole is 0 or NULL."""
    whole_c = as_column(whole).cast("double")
    return F.when(whole_c != 0, as_column(part).cast("double") * F.lit(100.0) / whole_c)


def wrap_int8(col: Column | str) -> Column:
    """Narrow an integer to tinyint by wrapping: 300 -> 44, 256 -> 0, -129 -> 127.

    A plain cast would raise on out-of-range codes, which are exactly the
    codes the quarantine layer receives.
    """
    c = as_column(col).cast("int")
    return (F.pmod(c + F.lit(128), F.lit(256)) - F.lit(128)).cast("tinyint")
