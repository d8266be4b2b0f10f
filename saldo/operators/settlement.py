"""Settling instalments: receipts booked to them, and client payments applied to them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.labels import OPEN_INSTALMENT_STATES
from saldo.functions.money import MONEY, sum_money, zero
from saldo.operators.receivables import open_instalments
from saldo.operators.running import running_totals

_NEVER = _dt.date(9999, 12, 31)


def apply_oldest_first(cuotas: DataFrame, unidades: DataFrame, clientes: DataFrame, paid: DataFrame) -> DataFrame:
    """Open instalments with the part of their client's and contract's money that they take.

    ``paid`` holds ``total_pagado`` per client and contract.  Instalments take it in order of
    due date (none last), then id: ``aplicado`` is what each takes, ``saldo`` what it still
    lacks.  Without an amount above 0 an instalment takes nothing; a negative total counts
    as 0.
    """
    units = unidades.select(F.col("id").alias("unidad_id"), F.col("codigo_proforma").alias("unidad"))
    clients = clientes.select(F.col("id").alias("cliente_id"), F.col("nombres_cliente").alias("cliente"))
    due = open_instalments(cuotas).join(units, "unidad_id").join(clients, "cliente_id")
    money = paid.select("cliente", "unidad", F.greatest("total_pagado", zero()).alias("_money"))
    due = due.join(money, ["cliente", "unidad"], "left")
    need = F.greatest(F.coalesce("monto_programado", zero()), zero())
    # One pair may hold most instalments, so the running total isn't a window over pairs.
    oldest_first = [F.col("fecha_vcto").asc_nulls_last(), F.col("id_cuota")]
    due = running_totals(due, ["cliente", "unidad"], oldest_first, {"_until": need})
    left = F.greatest(F.coalesce("_money", zero()) - (F.col("_until") - need), F.lit(0))
    taken = due.withColumn("aplicado", F.least(need, left).cast(MONEY))
    return taken.select(
        "id_cuota",
        "cliente",
        "unidad",
        "fecha_vcto",
        "monto_programado",
        "aplicado",
        (F.col("monto_programado") - F.col("aplicado")).cast(MONEY).alias("saldo"),
    )


def unused_money(paid: DataFrame, applied: DataFrame) -> DataFrame:
    """``credito`` above 0 per client and contract: money that no open instalment took."""
    used = applied.groupBy("cliente", "unidad").agg(F.sum("aplicado").alias("_used"))
    credit = (F.col("total_pagado") - F.coalesce("_used", F.lit(0))).cast(MONEY)
    return paid.join(used, ["cliente", "unidad"], "left").select("cliente", "unidad", credit.alias("credito")).where("credito > 0")


def settle_instalments(cuotas: DataFrame, abonos: DataFrame) -> DataFrame:
    """Every instalment with the receipts booked to it.

    ``fecha_saldada`` is the first day from which on the received total never falls below the
    scheduled amount again, so a bounced payment reopens an instalment.  ``conciliacion``
    tells open ones that are paid (``abierta_ya_pagada``) and closed ones with a balance
    (``cerrada_con_saldo``) from the rest (``conforme``).
    """
    booked = abonos.where(F.col("id_cuota").isNotNull())
    per_day = booked.groupBy("id_cuota", "fecha_abono").agg(F.sum("monto").alias("_day"))
    received = per_day.groupBy("id_cuota").agg(sum_money("_day").alias("abonado"))

    by_day = Window.partitionBy("id_cuota").orderBy("fecha_abono")
    running = per_day.where(F.col("fecha_abono").isNotNull() & F.col("_day").isNotNull()).select(
        "id_cuota",
        "fecha_abono",
        F.sum("_day").over(by_day).alias("_total"),
        F.coalesce(F.lead("fecha_abono").over(by_day), F.lit(_NEVER)).alias("_next"),
    )
    scheduled = cuotas.where(F.col("monto_programado").isNotNull()).select("id_cuota", "monto_programado").distinct()
    # Settled on the receipt day after the last one that ended below the amount.
    after_last_short = F.max(F.when(F.col("_total") < F.col("monto_programado"), F.col("_next")))
    settled = (
        running.join(scheduled, "id_cuota")
        .groupBy("id_cuota", "monto_programado")
        .agg(F.coalesce(after_last_short, F.min("fecha_abono")).alias("_settled"))
        .withColumn("fecha_saldada", F.nullif("_settled", F.lit(_NEVER)))
    )
    df = cuotas.join(received, "id_cuota", "left").join(settled, ["id_cuota", "monto_programado"], "left")
    df = df.withColumn("abonado", F.coalesce("abonado", zero()).cast(MONEY))
    df = df.withColumn("saldo", (F.col("monto_programado") - F.col("abonado")).cast(MONEY))
    is_open = F.coalesce(F.col("estado").isin(*OPEN_INSTALMENT_STATES), F.lit(False))
    annulled = F.coalesce(F.col("estado") == "anulado", F.lit(False))
    return df.select(
        "id_cuota",
        "estado",
        "monto_programado",
        "fecha_vcto",
        "abonado",
        "saldo",
        "fecha_saldada",
        F.datediff("fecha_saldada", "fecha_vcto").alias("dias_atraso"),
        F.when(is_open & (F.col("saldo") <= 0), F.lit("abierta_ya_pagada"))
        .when(~is_open & ~annulled & (F.col("saldo") > 0), F.lit("cerrada_con_saldo"))
        .otherwise(F.lit("conforme"))
        .alias("conciliacion"),
    )


def unidentified_receipts(cuotas: DataFrame, abonos: DataFrame) -> DataFrame:
    """Receipts without an instalment, or with one that doesn't exist."""
    booked = abonos.where(F.col("id_cuota").isNotNull())
    return abonos.where(F.col("id_cuota").isNull()).unionByName(
        booked.join(cuotas.select("id_cuota"), "id_cuota", "left_anti").select(*abonos.columns)
    )


def movements(cuotas: DataFrame, unidades: DataFrame, abonos: DataFrame) -> DataFrame:
    """Instalments due (``cargo``) and receipts (``abono``, negative) with their contract, NULL
    for those that reach none.  Annulled instalments are no charges, but keep their receipts."""
    units = unidades.select(F.col("id").alias("unidad_id"), "codigo_proforma")
    owed = cuotas.join(units, "unidad_id", "left")
    charge = owed.where(~F.col("estado").eqNullSafe(F.lit("anulado")))
    booked = abonos.join(owed.select("id_cuota", "codigo_proforma"), "id_cuota", "left")
    row = lambda kind, key, day, amount: ["codigo_proforma", F.col(day).alias("fecha"), F.lit(kind).alias("tipo"), F.col(key).alias("id_movimiento"), F.coalesce(amount, zero()).cast(MONEY).alias("importe")]
    return charge.select(*row("cargo", "id_cuota", "fecha_vcto", F.col("monto_programado"))).unionByName(
        booked.select(*row("abono", "id_abono", "fecha_abono", -F.col("monto")))
    )


def statements(moves: DataFrame) -> DataFrame:
    """Each contract's movements in order of date (none last), charges first, with the balance
    after each."""
    order = [F.col("fecha").asc_nulls_last(), F.col("tipo").desc(), F.col("id_movimiento")]
    known = moves.where("codigo_proforma is not null")
    ordered = running_totals(known, ["codigo_proforma"], order, {"orden": F.lit(1), "saldo": F.col("importe")})
    return ordered.select("codigo_proforma", F.col("orden").cast("bigint"), "fecha", "tipo", "id_movimiento", "importe", F.col("saldo").cast(MONEY))
