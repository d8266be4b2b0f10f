"""Human-readable amounts for summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.functions.text import col_of


def format_money(c: Column | str) -> Column:
    """Comma thousands separators and exactly two decimals: ``1,234,567.80``."""
    return F.format_number(col_of(c), 2)


def format_percent(ratio: Column | str) -> Column:
    """A ratio as a percentage with one decimal, half-to-even: ``45.6%``."""
    return F.concat(F.format_number(col_of(ratio).cast("double") * F.lit(100.0), 1), F.lit("%"))
