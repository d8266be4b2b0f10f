"""How contracts move between arrears buckets from month to month."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import as_date
from saldo.functions.labels import OPEN_INSTALMENT_STATES

_NEVER = _dt.date(9999, 12, 31)


def month_end_sequence(first: Column, last: Column) -> Column:
    """The month ends from ``first`` to ``last``, both included."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    return F.filter(F.transform(months, F.last_day), lambda m: m.between(first, last))


def bucket_of(days: Column) -> Column:
    """The bucket of a contract's oldest arrears; without any it is up to date."""
    return F.when(days.isNull(), "al_dia").when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("91+")


def contract_buckets(cuotas: DataFrame, unidades: DataFrame, abonos: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Each contract's array ``tramos``: its bucket (``tramo``) at each month end (``mes``) since
    its first due date, in their order.

    An instalment is in arrears from its due date on while it is open, or until the last
    receipt booked to it.  Of those in arrears at the same month ends only the oldest
    counts, so a contract never has more entries than there are such spans."""
    paid = abonos.groupBy("id_cuota").agg(F.max("fecha_abono").alias("_paid"))
    units = unidades.where("codigo_proforma is not null").select(F.col("id").alias("unidad_id"), "codigo_proforma")
    due = cuotas.where(F.col("fecha_vcto").isNotNull() & ~F.col("estado").eqNullSafe(F.lit("anulado"))).join(units, "unidad_id").join(paid, "id_cuota", "left")
    until = F.when(F.col("estado").isin(*OPEN_INSTALMENT_STATES), F.lit(_NEVER)).otherwise(F.col("_paid"))
    start, end = F.lit(first), F.lit(last)
    stop = F.least(F.date_sub(until, 1), end)
    from_month = F.last_day(F.greatest(F.date_add("fecha_vcto", 1), start))
    to_month = F.when(until.isNotNull(), F.date_sub(F.trunc(F.date_add(stop, 1), "month"), 1))
    late = to_month.isNotNull() & (from_month <= to_month)
    spans = (
        due.select("codigo_proforma", "fecha_vcto", F.when(late, from_month).alias("desde"), F.when(late, to_month).alias("hasta"))
        .groupBy("codigo_proforma", "desde", "hasta")
        .agg(F.min("fecha_vcto").alias("vcto"))
    )
    contracts = (
        spans.groupBy("codigo_proforma")
        .agg(F.greatest(F.min("vcto"), start).alias("_since"), F.collect_list(F.struct("desde", "hasta", "vcto")).alias("_spans"))
        .where(F.col("_since") <= end)
    )

    def at(month: Column) -> Column:
        open_then = F.filter("_spans", lambda s: (s["desde"] <= month) & (s["hasta"] >= month))
        oldest = F.array_min(F.transform(open_then, lambda s: s["vcto"]))
        return F.struct(month.alias("mes"), bucket_of(F.datediff(month, oldest)).alias("tramo"))

    return contracts.select("codigo_proforma", F.transform(month_end_sequence(F.col("_since"), end), at).alias("tramos"))


def roll_rates(cuotas: DataFrame, unidades: DataFrame, abonos: DataFrame, first: _dt.date | str = "2022-01-31", last: _dt.date | str = "2026-06-30") -> DataFrame:
    """Per month end and pair of buckets, the contracts that moved from the earlier to the
    present one, and their share of those that were in the earlier one."""
    buckets = contract_buckets(cuotas, unidades, abonos, as_date(first), as_date(last))
    earlier = F.slice("tramos", F.lit(1), F.greatest(F.size("tramos") - 1, F.lit(0)))
    later = F.slice("tramos", F.lit(2), F.size("tramos"))
    pairs = F.zip_with(earlier, later, lambda a, b: F.struct(b["mes"].alias("mes"), a["tramo"].alias("tramo_anterior"), b["tramo"].alias("tramo")))
    moves = buckets.select(F.inline(pairs))
    counts = moves.groupBy("mes", "tramo_anterior", F.col("tramo").alias("tramo_actual")).agg(F.count("*").alias("contratos"))
    share = F.col("contratos") / F.sum("contratos").over(Window.partitionBy("mes", "tramo_anterior"))
    return counts.withColumn("proporcion", share)
