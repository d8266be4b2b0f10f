"""Text cleaning: Unicode white-space stripping and blank tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strips Unicode white space (tabs, no-break spaces, ...) at both ends.  Spark's
# ``trim`` removes plain spaces only.
_OUTER_WS = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(col_of(c), _OUTER_WS, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL, empty or only white space.  Never NULL."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def blank_to_null(c: Column | str) -> Column:
    """The stripped value, or NULL when nothing is left."""
    return F.nullif(strip_ws(c), F.lit(""))


def norm_label(c: Column | str) -> Column:
    """Stripped and Unicode lower-cased text, the form item types are compared in."""
    return F.lower(strip_ws(c))
