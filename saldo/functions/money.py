"""Money arithmetic on ``decimal(18,2)``.

Amounts are summed as decimals so totals do not depend on how rows are
partitioned; ratios are computed on doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldo.functions.text import col_of

MONEY = DecimalType(18, 2)


def zero() -> Column:
    """A ``decimal(18,2)`` zero literal."""
    return F.lit(0).cast(MONEY)


def money(c: Column | str) -> Column:
    """Cast to ``decimal(18,2)``."""
    return col_of(c).cast(MONEY)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(money(c), zero())


def sum_money(c: Column | str) -> Column:
    """Sum of non-NULL amounts, 0 when there are none."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(MONEY)


def sum_money_or_null(c: Column | str) -> Column:
    """Sum of non-NULL amounts, NULL when there are none (SQL semantics)."""
    return F.sum(col_of(c)).cast(MONEY)


def outstanding_debt(price: Column | str, paid: Column | str) -> Column:
    """Price minus paid, floored at zero."""
    return F.greatest(money(col_of(price) - col_of(paid)), zero())


def paid_ratio(paid: Column | str, price: Column | str) -> Column:
    """Paid over price as a double; 0 when the price is 0.  Not capped at 1."""
    price, paid = col_of(price), col_of(paid)
    return (
        F.when(price == 0, F.lit(0.0))
        .otherwise(paid.cast("double") / price.cast("double"))
        .cast("double")
    )
