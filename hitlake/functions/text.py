"""Text normalisation of tracker tags.

Lower-casing folds only ASCII letters: Cyrillic or accented capitals are
kept, so tags that differ only in those letters stay apart in reports.
Trimming removes only U+0020 spaces; tabs and no-break spaces are kept.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlake.functions.util import as_column


def ascii_lower(col: Column | str) -> Column:
    """Map A-Z to a-z and keep every other character."""
    return F.translate(as_column(col), string.ascii_uppercase, string.ascii_lowercase)


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.btrim(as_column(col), F.lit(" "))


def normalize(col: Column | str) -> Column:
    """ASCII lower-case, then trim spaces: the clean layer's text form."""
    return trim_spaces(ascii_lower(col))
