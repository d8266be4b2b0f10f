"""Debts with dollar payments converted at the day's exchange rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import payment_date, utc_date
from saldo.functions.money import MONEY, outstanding_debt, sum_money, zero
from saldo.functions.text import strip_ws
from saldo.operators.payments import contract_level_payments

#: Day of payments without any date.
UNDATED = "2026-12-31"


def daily_rates(rates: DataFrame) -> DataFrame:
    """A rate for each calendar day between the first and last one of ``rates`` (``dia``,
    ``tasa``): that of the latest day with one."""
    following = F.lead("dia").over(Window.orderBy("dia"))  # a few hundred rows a year
    until = F.coalesce(F.date_sub(following, 1), F.col("dia"))
    return rates.withColumn("_until", until).select(F.explode(F.sequence("dia", "_until")).alias("dia"), "tasa")


def debt_in_soles(ledger: DataFrame, pagos: DataFrame, rates: DataFrame) -> DataFrame:
    """The contract ledger's debts beside those with dollar payments in soles.

    A payment counts at the rate of its day, or of the nearest day with one before it; before
    all rates, at the first one.
    """
    first, last = rates.agg(F.min("dia"), F.max("dia")).first()
    day = F.coalesce(payment_date("fecha_pago"), utc_date("registrado_en"), F.lit(UNDATED).cast("date"))
    paid = contract_level_payments(pagos).where("codigo_proforma is not null and monto_pagado is not null")
    in_dollars = F.coalesce(F.upper(strip_ws("moneda")) == "USD", F.lit(False))
    paid = paid.select("codigo_proforma", "monto_pagado", F.when(in_dollars, F.least(F.greatest(day, F.lit(first)), F.lit(last))).alias("dia"))
    # Payments of one contract, day and amount convert alike: they are counted before the join.
    paid = paid.groupBy("codigo_proforma", "dia", "monto_pagado").agg(F.count("*").alias("_times")).join(daily_rates(rates), "dia", "left")
    soles = F.coalesce(F.round(F.col("monto_pagado") * F.col("tasa"), 2), F.col("monto_pagado")).cast(MONEY)
    totals = paid.groupBy(F.col("codigo_proforma").alias("_codigo")).agg(sum_money(soles * F.col("_times")).alias("_soles"))
    return ledger.join(totals, ledger["codigo_proforma"] == totals["_codigo"], "left").select(
        "codigo_proforma",
        "codigo_unidad",
        "precio_total_venta",
        "deuda_pendiente",
        F.coalesce("_soles", zero()).alias("pagado_soles"),
        outstanding_debt("precio_total_venta", F.coalesce("_soles", zero())).alias("deuda_soles"),
    )
