"""Host extraction from tracker URLs.

The host is the first capture group of HOST_PATTERN matched from the start
of the text, or '' when it does not match. It accepts scheme-less URLs and
protocol-relative ones, drops user info and port, and keeps case, a leading
'www.' and non-ASCII letters. A host needs at least one dot, so 'localhost'
and plain paths give ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlake.functions.util import as_column

# Optional scheme or '//', optional user info, then a dotted host that ends
# at a path, query, fragment, port or the end of the text.
HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:@ ]+[.][^/?#:@ ]+)(?:[/?#:]|$)"


def host_of(col: Column | str) -> Column:
    """Host of a URL column, '' when there is none."""
    return F.regexp_extract(as_column(col), HOST_PATTERN, 1)
