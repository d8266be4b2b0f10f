"""Forward-looking and dashboard outputs: the denormalised reporting view and the
monthly cash-flow forecast."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import as_date
from saldo.functions.labels import OPEN_INSTALMENT_STATES, payment_level
from saldo.functions.money import MONEY, sum_money, zero
from saldo.functions.text import norm_label
from saldo.operators.ledger import LEDGER_COLUMNS
from saldo.operators.payments import item_level_payments

BI_EXTRA_COLUMNS = (
    "pagado_items",
    "n_pagos_items",
    "pagos_medio_etiquetados",
    "por_cobrar_cuotas",
    "cuotas_abiertas",
    "cuotas_vencidas",
    "max_dias_mora_cuotas",
    "pagado_cliente",
    "saldo_cuotas",
)


def bi_gold_view(
    ledger: DataFrame,
    pagos: DataFrame,
    cuotas: DataFrame,
    unidades: DataFrame,
    pagos_cliente: DataFrame,
    as_of: _dt.date | str | None = None,
) -> DataFrame:
    """The contract ledger with per-contract item payments, half-tagged payments,
    open-instalment figures and the balance after client payments, for a dashboard tool.

    Every attached side is aggregated per contract code before its join, so no join
    can multiply ledger rows; a contract with two ledger rows shows the same
    contract figures on both.
    """
    as_of = as_date(as_of)
    items = (
        item_level_payments(pagos)
        .where(F.col("codigo_proforma").isNotNull())
        .groupBy(F.col("codigo_proforma").alias("_i_codigo"))
        .agg(sum_money("monto_pagado").alias("pagado_items"), F.count("monto_pagado").alias("n_pagos_items"))
    )
    half = (
        pagos.where(F.col("codigo_proforma").isNotNull() & (payment_level("tipo_item", "codigo_item") == "ninguno"))
        .groupBy(F.col("codigo_proforma").alias("_h_codigo"))
        .agg(F.count(F.lit(1)).alias("pagos_medio_etiquetados"))
    )
    per_unit = (
        cuotas.where(F.col("estado").isin(*OPEN_INSTALMENT_STATES) & F.col("unidad_id").isNotNull())
        .groupBy("unidad_id")
        .agg(
            F.sum("monto_programado").alias("_monto"),
            F.count(F.lit(1)).alias("_abiertas"),
            F.count_if(F.col("fecha_vcto") < F.lit(as_of)).alias("_vencidas"),
            F.min("fecha_vcto").alias("_primera"),
        )
    )
    units = unidades.where(F.col("codigo_proforma").isNotNull()).select(
        F.col("id").alias("_u_id"), F.col("codigo_proforma").alias("_q_codigo")
    )
    instalments = (
        per_unit.join(units, per_unit["unidad_id"] == units["_u_id"], "inner")
        .groupBy("_q_codigo")
        .agg(
            sum_money("_monto").alias("por_cobrar_cuotas"),
            F.sum("_abiertas").cast("bigint").alias("cuotas_abiertas"),
            F.sum("_vencidas").cast("bigint").alias("cuotas_vencidas"),
            F.min("_primera").alias("_primera"),
        )
        .withColumn(
            "max_dias_mora_cuotas",
            F.when(
                F.col("_primera").isNotNull(), F.greatest(F.datediff(F.lit(as_of), F.col("_primera")), F.lit(0))
            ).cast("int"),
        )
        .drop("_primera")
    )
    by_client = (
        pagos_cliente.where(F.col("unidad").isNotNull())
        .groupBy(F.col("unidad").alias("_c_codigo"))
        .agg(sum_money("monto").alias("pagado_cliente"))
    )
    df = ledger.join(items, ledger["codigo_proforma"] == items["_i_codigo"], "left")
    df = df.join(half, df["codigo_proforma"] == half["_h_codigo"], "left")
    df = df.join(instalments, df["codigo_proforma"] == instalments["_q_codigo"], "left")
    df = df.join(by_client, df["codigo_proforma"] == by_client["_c_codigo"], "left")
    paid, due = F.coalesce("pagado_cliente", zero()), F.coalesce("por_cobrar_cuotas", zero())
    return df.select(
        *LEDGER_COLUMNS,
        F.coalesce("pagado_items", zero()).cast(MONEY).alias("pagado_items"),
        F.coalesce("n_pagos_items", F.lit(0)).cast("bigint").alias("n_pagos_items"),
        F.coalesce("pagos_medio_etiquetados", F.lit(0)).cast("bigint").alias("pagos_medio_etiquetados"),
        F.coalesce("por_cobrar_cuotas", zero()).cast(MONEY).alias("por_cobrar_cuotas"),
        F.coalesce("cuotas_abiertas", F.lit(0)).cast("bigint").alias("cuotas_abiertas"),
        F.coalesce("cuotas_vencidas", F.lit(0)).cast("bigint").alias("cuotas_vencidas"),
        "max_dias_mora_cuotas",
        paid.cast(MONEY).alias("pagado_cliente"),
        (due - paid).cast(MONEY).alias("saldo_cuotas"),
    )


def _add_months(d: _dt.date, n: int) -> _dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return _dt.date(d.year + y, m + 1, 1)


def cashflow_forecast(
    cuotas: DataFrame,
    pagos_cliente: DataFrame,
    as_of: _dt.date | str | None = None,
    horizon_months: int = 6,
    history_months: int = 12,
) -> DataFrame:
    """Expected collections for each of the next ``horizon_months`` calendar months.

    The collection rate is what clients paid over the ``history_months`` months
    before ``as_of`` divided by what fell due in those months (instalments not
    annulled).  A future month's expected collection is its open scheduled amount
    times that rate.  Months without instalments are listed with zeros.
    """
    as_of = as_date(as_of)
    first_future = _add_months(as_of.replace(day=1), 1)
    months = [_add_months(first_future, i) for i in range(horizon_months)]
    window_start = _add_months(as_of.replace(day=1), -history_months + 1) if history_months > 0 else as_of
    window_start = min(window_start, as_of)

    due_month = F.trunc("fecha_vcto", "month")
    is_open = F.col("estado").isin(*OPEN_INSTALMENT_STATES)
    in_window = (F.col("fecha_vcto") >= F.lit(window_start)) & (F.col("fecha_vcto") < F.lit(as_of))
    not_annulled = F.coalesce(norm_label("estado") != "anulado", F.lit(True))
    aggs = [F.coalesce(F.sum(F.when(in_window & not_annulled, F.col("monto_programado"))), zero()).alias("_vencido")]
    for i, m in enumerate(months):
        hit = is_open & (due_month == F.lit(m))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("monto_programado"))), zero()).alias(f"_p{i}"))
        aggs.append(F.count_if(hit).alias(f"_n{i}"))
    scheduled = cuotas.agg(*aggs)
    collected = pagos_cliente.where(
        (F.col("fecha_pago") >= F.lit(window_start)) & (F.col("fecha_pago") < F.lit(as_of))
    ).select(F.coalesce(F.sum("monto"), zero()))
    rate = F.when(F.col("_vencido") == 0, F.lit(0.0)).otherwise(
        collected.scalar().cast("double") / F.col("_vencido").cast("double")
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("mes"),
                F.col(f"_n{i}").alias("cuotas"),
                F.col(f"_p{i}").cast(MONEY).alias("programado"),
            )
            for i, m in enumerate(months)
        ]
    )
    out = scheduled.select(rate.alias("tasa_cobro"), F.inline(rows))
    return out.select(
        "mes",
        F.col("cuotas").cast("bigint"),
        "programado",
        "tasa_cobro",
        (F.col("programado").cast("double") * F.col("tasa_cobro")).alias("cobro_esperado"),
    )
