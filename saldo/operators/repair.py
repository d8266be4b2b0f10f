"""Proposing contracts for payments whose contract code is missing or mistyped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.text import blank_to_null, is_blank
from saldo.operators.joins import hot_keys, left_join_scattered
from saldo.operators.payments import PAYMENT_COLUMNS
from saldo.operators.quality import row_hash

# Rule and the column that it compares, in the order in which they are tried.
RULES = {"codigo": "codigo_proforma", "unidad": "codigo_unidad", "documento": "documento_cliente"}


def _key(column: str):
    """Text as it is compared: stripped and lower-cased, NULL when blank."""
    return F.lower(blank_to_null(column))


def repair_payment_codes(pagos: DataFrame, procesos: DataFrame) -> DataFrame:
    """Payments that reach no contract, with the contract that they probably belong to.

    The first rule that leads to exactly one contract decides (``regla``): the code but for
    case and outer white space, the unit, or the client's document.  ``ninguna`` when none does.
    """
    known = procesos.where(~is_blank("codigo_proforma")).select(F.col("codigo_proforma").alias("_known")).distinct()
    hot = hot_keys(pagos, code=F.col("codigo_proforma"), **{name: _key(column) for name, column in RULES.items()})
    df = left_join_scattered(pagos, "codigo_proforma", known, "_known", row_hash(pagos), hot["code"])
    df = df.where(F.col("_known").isNull()).select(*PAYMENT_COLUMNS)
    rule = code = None
    for name, column in RULES.items():
        single = (
            procesos.where(~is_blank("codigo_proforma"))
            .groupBy(_key(column).alias(f"_k_{name}"))
            .agg(F.min("codigo_proforma").alias(f"_{name}"), F.max("codigo_proforma").alias("_last"))
            .where(F.col(f"_k_{name}").isNotNull() & (F.col(f"_{name}") == F.col("_last")))
            .drop("_last")
        )
        df = df.withColumn(f"_p_{name}", _key(column))
        df = left_join_scattered(df, f"_p_{name}", single, f"_k_{name}", row_hash(df.select(*PAYMENT_COLUMNS)), hot[name])
        found = F.col(f"_{name}")
        code = found if code is None else F.coalesce(code, found)
        rule = F.when(found.isNotNull(), F.lit(name)) if rule is None else rule.when(found.isNotNull(), F.lit(name))
    return df.select(*PAYMENT_COLUMNS, code.alias("codigo_propuesto"), rule.otherwise(F.lit("ninguna")).alias("regla"))
