"""Pseudonymised receivables: open instalments that can be shared outside the team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import iso_date
from saldo.functions.hashing import client_pseudonym, require_salt, unit_pseudonym
from saldo.functions.labels import OPEN_INSTALMENT_STATES, item_code_three_way
from saldo.functions.money import MONEY, sum_money

PSEUDONYM_KEYS = ("cliente_anon", "unidad_anon", "tipo_item")


def pseudonymised_rows(cuotas_planas: DataFrame, salt: str) -> DataFrame:
    """Open flat instalments, one by one, with hashes in place of names and codes."""
    salt = require_salt(salt)
    open_rows = cuotas_planas.where(F.col("estado").isin(*OPEN_INSTALMENT_STATES))
    return open_rows.select(
        client_pseudonym("nombres_cliente", "apellidos_cliente", "documento_cliente", salt).alias("cliente_anon"),
        unit_pseudonym("codigo_proforma", salt).alias("unidad_anon"),
        item_code_three_way("tipo").alias("tipo_item"),
        F.col("monto_programado").try_cast(MONEY).alias("_monto"),
        iso_date("fecha_vcto").alias("_vcto"),
    )


def pseudonymised_receivables(cuotas_planas: DataFrame, salt: str) -> DataFrame:
    """Open flat instalments summed per salted client hash, salted contract hash and
    item code.  No name or document leaves this function.

    Amounts are read as decimals (unreadable ones ignored, 0 when none) and due dates
    as ``yyyy-MM-dd`` (other text NULL).  Hashing runs in Spark's built-in ``sha2``.
    """
    return pseudonymised_rows(cuotas_planas, salt).groupBy(*PSEUDONYM_KEYS).agg(
        sum_money("_monto").alias("total_por_cobrar"), F.max("_vcto").alias("fecha_vencimiento")
    )


def receivables_kpis(pseudonymised: DataFrame) -> DataFrame:
    """One record: rows, exact distinct clients, total receivable, latest due date."""
    return pseudonymised.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cliente_anon").alias("clientes_unicos"),
        sum_money("total_por_cobrar").alias("total_por_cobrar"),
        F.max("fecha_vencimiento").alias("fecha_max_vcto"),
    )
