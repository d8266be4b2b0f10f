"""The contract ledger's daily history as one row per change instead of one copy per day.

A contract's figures only change on days when one of its sales enters or leaves the ledger or
a payment of it is keyed.  Those days are gathered as dated events; payments are summed per
contract and day before anything else, so even a contract with a tenth of all payments has no
more events than there are days.  A running sum over the events gives what was paid by then,
and neighbouring days with equal figures are merged into one interval.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import as_date, utc_date
from saldo.functions.money import outstanding_debt, sum_money, zero
from saldo.operators.payments import contract_level_payments
from saldo.operators.sales import ACTIVE_STATE, sales_with_dimensions
from saldo.sources import sinks
from saldo.sources.tables import SourceTables

FIRST_DAY = _dt.date(2022, 1, 1)
LAST_DAY = _dt.date(2026, 12, 31)


def state_spans(procesos: DataFrame, cambios: DataFrame) -> DataFrame:
    """Each step's states with the days ``desde`` to ``hasta`` on whose end it had them; NULL
    leaves a side open.

    The first change of a day tells the state since the last day with changes before it; since
    the last change a step has its present state."""
    per_day = (
        cambios.where(F.col("cambiado_en").isNotNull() & F.col("id_proceso").isNotNull())
        .groupBy("id_proceso", utc_date("cambiado_en").alias("dia"))
        .agg(F.min(F.struct("cambiado_en", "id_cambio", "estado_anterior")).alias("primero"))
    )
    before = F.lag("dia").over(Window.partitionBy("id_proceso").orderBy("dia"))
    past = per_day.select("id_proceso", F.col("primero.estado_anterior").alias("estado"), before.alias("desde"), F.date_sub("dia", 1).alias("hasta"))
    last = per_day.groupBy(F.col("id_proceso").alias("_id")).agg(F.max("dia").alias("desde"))
    present = procesos.join(last, procesos["id_proceso"] == last["_id"], "left").select("id_proceso", "estado", "desde", F.lit(None).cast("date").alias("hasta"))
    return past.unionByName(present)


def _sales_on_days(tables: SourceTables, first: _dt.date, last: _dt.date) -> DataFrame:
    """Prices of the ledger's sales with the days, within the range, on which they are in it."""
    any_state = tables.procesos.withColumn("estado", F.lit(ACTIVE_STATE))
    sales = sales_with_dimensions(any_state, tables.clientes, tables.unidades, tables.proyectos).where("codigo_proforma is not null")
    active = state_spans(tables.procesos, tables.cambios_estado).where(F.col("estado") == ACTIVE_STATE)
    spans = active.select("id_proceso", F.greatest("desde", F.lit(first)).alias("_desde"), F.least("hasta", F.lit(last)).alias("hasta"))
    return (
        sales.join(spans, sales["_id_proceso"] == spans["id_proceso"])
        .select("codigo_proforma", "precio_total_venta", F.greatest("_desde", "fecha_minuta").alias("desde"), "hasta")
        .where("desde <= hasta")
    )


def contract_debt_timeline(tables: SourceTables, first: _dt.date | str = FIRST_DAY, last: _dt.date | str = LAST_DAY) -> DataFrame:
    """One row per contract and longest run of days, within ``first`` to ``last``, on which it
    is in the ledger with the same debt and paid total."""
    first, last = as_date(first), as_date(last)
    sales = _sales_on_days(tables, first, last)
    nothing = zero().alias("monto")
    keyed = contract_level_payments(tables.pagos_recibidos).select(
        "codigo_proforma", F.greatest(utc_date("registrado_en"), F.lit(first)).alias("dia"), F.col("monto_pagado").alias("monto"), F.col("registrado_en").isNotNull().alias("_dated")
    )
    events = (
        keyed.where("_dated and codigo_proforma is not null")
        .drop("_dated")
        .unionByName(sales.select("codigo_proforma", F.col("desde").alias("dia"), nothing))
        .unionByName(sales.select("codigo_proforma", F.date_add("hasta", 1).alias("dia"), nothing))
        .where(F.col("dia") <= F.lit(last))
        .groupBy("codigo_proforma", "dia")
        .agg(sum_money("monto").alias("monto"))
    )
    in_order = Window.partitionBy("codigo_proforma").orderBy("dia")
    paid = events.select(
        "codigo_proforma",
        "dia",
        F.coalesce(F.sum("monto").over(in_order), zero()).alias("total_pagado"),
        F.coalesce(F.date_sub(F.lead("dia").over(in_order), 1), F.lit(last)).alias("hasta"),
    )
    sold = sales.select(F.col("codigo_proforma").alias("_codigo"), "precio_total_venta", F.col("desde").alias("_desde"), F.col("hasta").alias("_hasta"))
    figures = (
        paid.join(sold, (F.col("codigo_proforma") == F.col("_codigo")) & F.col("dia").between(F.col("_desde"), F.col("_hasta")))
        .groupBy("codigo_proforma", "dia", "hasta")
        .agg(sum_money(outstanding_debt("precio_total_venta", "total_pagado")).alias("deuda"), sum_money("total_pagado").alias("pagado"))
    )
    same = (F.lag("hasta").over(in_order) == F.date_sub("dia", 1)) & (F.lag("deuda").over(in_order) == F.col("deuda")) & (F.lag("pagado").over(in_order) == F.col("pagado"))
    runs = figures.withColumn("nuevo", F.when(same, 0).otherwise(1)).withColumn("tramo", F.sum("nuevo").over(in_order))
    return (
        runs.groupBy("codigo_proforma", "tramo", "deuda", "pagado")
        .agg(F.min("dia").alias("desde"), F.max("hasta").alias("hasta"))
        .select("codigo_proforma", "desde", "hasta", "deuda", "pagado")
    )


def store_timeline(tables: SourceTables, path: str, first: _dt.date | str = FIRST_DAY, last: _dt.date | str = LAST_DAY) -> DataFrame:
    """Writes the timeline as a table and returns it as stored."""
    sinks.write_parquet(contract_debt_timeline(tables, first, last), path)
    return tables.spark.read.parquet(path)


def debts_on(timeline: DataFrame, day: _dt.date | str) -> DataFrame:
    """The ledger's contracts and figures on one day, from the timeline."""
    return timeline.where(F.lit(as_date(day)).between(F.col("desde"), F.col("hasta"))).select("codigo_proforma", "deuda", "pagado")
