"""View-count parsing.

Raw view counts are free text ("900", " 42", "12 views", "1,234", "n/a").
The watch-next ranking reads the leading integer of the text, the way a
JavaScript ``parseInt`` does: optional leading white space, one optional sign,
then the run of ASCII digits; anything after stops the read. Values that do
not fit a signed 64-bit integer read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_INTEGER = r"^\s*([+-]?[0-9]+)"
_CLEAN_INTEGER = r"\A[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_integer(c) -> Column:
    """The leading integer of a text as bigint, NULL when absent or out of range."""
    text = F.regexp_extract(_col(c), _LEADING_INTEGER, 1)
    return F.when(text != "", text.try_cast("bigint"))


def is_clean_integer(c) -> Column:
    """True when the text is exactly a signed run of digits that fits in 64 bits."""
    col = _col(c)
    return F.coalesce(col.rlike(_CLEAN_INTEGER) & col.try_cast("bigint").isNotNull(), F.lit(False))


def descending_key(c) -> Column:
    """A bigint that sorts ascending in the reverse order of ``c`` without overflow."""
    return F.bitwise_not(_col(c))
