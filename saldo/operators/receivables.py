"""Scheduled instalments: open receivables, client payments, balances and arrears."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import as_date, month_start
from saldo.functions.labels import AGING_BUCKETS, OPEN_INSTALMENT_STATES, aging_bucket, item_code_parking_or_other
from saldo.functions.money import MONEY, zero, sum_money, sum_money_or_null
from saldo.operators.payments import conditional_totals

RECEIVABLE_KEYS = ("cliente", "unidad", "tipo_item")
PAYMENT_KEYS = ("cliente", "unidad")


def open_instalments(cuotas: DataFrame) -> DataFrame:
    """Instalments still to collect: state exactly ``pendiente`` or ``por_cobrar``."""
    return cuotas.where(F.col("estado").isin(*OPEN_INSTALMENT_STATES))


def open_receivables(cuotas: DataFrame, unidades: DataFrame, clientes: DataFrame) -> DataFrame:
    """Open instalment amounts and latest due date per client given names, contract
    and item code (``EST`` for parking, ``DEP`` otherwise).

    Instalments are first summed per (unit, client) pair, so the joins see one row
    per pair instead of one per instalment and a client holding many instalments
    does not skew them.  Sums of partial sums are exact on decimals, and the result
    stays NULL when every amount is NULL.
    """
    pairs = (
        open_instalments(cuotas)
        .where(F.col("unidad_id").isNotNull() & F.col("cliente_id").isNotNull())
        .groupBy("unidad_id", "cliente_id")
        .agg(F.sum("monto_programado").alias("_monto"), F.max("fecha_vcto").alias("_vcto"))
    )
    units = unidades.select(
        F.col("id").alias("_u_id"),
        F.col("codigo_proforma").alias("unidad"),
        item_code_parking_or_other("tipo").alias("tipo_item"),
    )
    clients = clientes.select(F.col("id").alias("_c_id"), F.col("nombres_cliente").alias("cliente"))
    df = pairs.join(units, pairs["unidad_id"] == units["_u_id"], "inner").join(
        clients, F.col("cliente_id") == clients["_c_id"], "inner"
    )
    return df.groupBy(*RECEIVABLE_KEYS).agg(
        sum_money_or_null("_monto").alias("total_por_cobrar"),
        F.max("_vcto").alias("fecha_vencimiento"),
    )


def paid_by_client_unit(pagos_cliente: DataFrame) -> DataFrame:
    """Client payments per given names and contract, exact text."""
    return (
        pagos_cliente.where(F.col("cliente").isNotNull() & F.col("unidad").isNotNull())
        .groupBy(*PAYMENT_KEYS)
        .agg(sum_money("monto").alias("total_pagado"), F.max("fecha_pago").alias("ultima_fecha_pago"))
    )


def days_overdue(due, as_of: _dt.date):
    """Whole days from the due date to ``as_of``, floored at 0; NULL without a due date."""
    return F.when(
        due.isNotNull(), F.greatest(F.datediff(F.lit(as_of), due), F.lit(0))
    ).cast("int")


def balances_with_arrears(receivables: DataFrame, paid: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Receivables net of client payments, with days overdue as of a date.

    Payments join on client and contract only, so a contract with both ``EST`` and
    ``DEP`` rows has its payments subtracted on each: do not sum balances across
    item codes.
    """
    as_of = as_date(as_of)
    p = paid.select(
        F.col("cliente").alias("_p_cliente"), F.col("unidad").alias("_p_unidad"), "total_pagado", "ultima_fecha_pago"
    )
    cond = (receivables["cliente"] == p["_p_cliente"]) & (receivables["unidad"] == p["_p_unidad"])
    df = receivables.join(p, cond, "left").withColumn(
        "total_pagado", F.coalesce(F.col("total_pagado"), zero()).cast(MONEY)
    )
    return df.select(
        "cliente",
        "unidad",
        "tipo_item",
        "total_por_cobrar",
        "fecha_vencimiento",
        "total_pagado",
        "ultima_fecha_pago",
        (F.col("total_por_cobrar") - F.col("total_pagado")).cast(MONEY).alias("saldo_pendiente"),
        days_overdue(F.col("fecha_vencimiento"), as_of).alias("dias_mora"),
    )


def aging_report(balances: DataFrame) -> DataFrame:
    """Exactly six overdue buckets, empty ones included."""
    return conditional_totals(
        balances,
        aging_bucket("dias_mora"),
        "tramo",
        AGING_BUCKETS,
        {
            "filas": ("count", None, "bigint"),
            "por_cobrar": ("sum", F.col("total_por_cobrar"), MONEY),
            "saldo": ("sum", F.col("saldo_pendiente"), MONEY),
        },
    )


def receivables_by_due_month(cuotas: DataFrame) -> DataFrame:
    """Open instalments per calendar month of due date, unknown parties included."""
    return (
        open_instalments(cuotas)
        .where(F.col("fecha_vcto").isNotNull())
        .groupBy(month_start("fecha_vcto").alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("cuotas"),
            sum_money("monto_programado").alias("monto"),
            F.count_if(F.col("monto_programado").isNull()).alias("cuotas_sin_monto"),
        )
    )


def overdue_instalments(
    cuotas: DataFrame, unidades: DataFrame, clientes: DataFrame, as_of: _dt.date | str | None = None
) -> DataFrame:
    """The collectors' call list: each open instalment past due, with its client,
    document, contract and days overdue."""
    as_of = as_date(as_of)
    due = open_instalments(cuotas).where(F.col("fecha_vcto") < F.lit(as_of))
    units = unidades.select(F.col("id").alias("_u_id"), F.col("codigo_proforma").alias("unidad"))
    clients = clientes.select(
        F.col("id").alias("_c_id"), F.col("nombres_cliente").alias("cliente"), F.col("documento")
    )
    df = due.join(units, due["unidad_id"] == units["_u_id"], "inner").join(
        clients, F.col("cliente_id") == clients["_c_id"], "inner"
    )
    return df.select(
        "id_cuota",
        "cliente",
        "documento",
        "unidad",
        "monto_programado",
        "fecha_vcto",
        F.datediff(F.lit(as_of), F.col("fecha_vcto")).cast("int").alias("dias_mora"),
    )


def balances_by_client(balances: DataFrame) -> DataFrame:
    """One line per client given names (NULL one group)."""
    return balances.groupBy("cliente").agg(
        F.count_distinct("unidad").alias("unidades"),
        sum_money("total_por_cobrar").alias("por_cobrar"),
        sum_money("total_pagado").alias("pagado"),
        sum_money("saldo_pendiente").alias("saldo"),
        F.max("dias_mora").cast("int").alias("max_dias_mora"),
    )
