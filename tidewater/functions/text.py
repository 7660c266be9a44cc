"""Text column expressions.  Patterns use Unicode character classes so no-break
spaces, tabs and other Unicode whitespace count as whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing whitespace (NULL stays NULL)."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def clean_text(c: Column) -> Column:
    """NULL becomes '', runs of whitespace become one space, ends trimmed."""
    return strip_space(F.regexp_replace(F.coalesce(c, F.lit("")), _SPACE_RUN, " "))


def preview(c: Column, n: int = 200) -> Column:
    """First ``n`` characters, with '...' appended only when the text is longer."""
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("..."))).otherwise(c)
