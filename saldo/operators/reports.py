"""Reports over the contract and item ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import month_start
from saldo.functions.formatting import format_money, format_percent
from saldo.functions.labels import BUNDLE_LABELS, ITEM_TYPES, PRIORITY_LABELS
from saldo.functions.money import MONEY, zero, paid_ratio, sum_money
from saldo.functions.text import is_blank, norm_label
from saldo.operators.payments import conditional_totals

TOP_DEBT_COLUMNS = (
    "codigo_proforma",
    "proyecto",
    "cliente",
    "asesor",
    "deuda_pendiente",
    "total_pagado",
    "precio_total_venta",
    "avance_pct",
    "tipo_compra",
)


def _has_debt():
    return F.col("deuda_pendiente") > 0


def portfolio_kpis(ledger: DataFrame) -> DataFrame:
    """One row: ledger rows, total debt, sales with debt and the largest debt."""
    return ledger.agg(
        F.count(F.lit(1)).alias("rows_out"),
        sum_money("deuda_pendiente").alias("deuda_total"),
        F.count_if(_has_debt()).alias("ventas_con_deuda"),
        F.coalesce(F.max("deuda_pendiente"), zero()).cast(MONEY).alias("top_deuda_max"),
    )


def debt_order():
    """Largest debt first; ties by contract code, then main unit code, NULLs last."""
    return [
        F.col("deuda_pendiente").desc(),
        F.col("codigo_proforma").asc_nulls_last(),
        F.col("codigo_unidad").asc_nulls_last(),
    ]


def top_debts(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k ledger rows with the largest debt, zero debts included.

    ``orderBy`` followed by ``limit`` plans as a top-k (each partition keeps its
    k best rows), so no global sort of the ledger takes place.
    """
    return ledger.orderBy(*debt_order()).limit(k).select(*TOP_DEBT_COLUMNS)


def collections_summary(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The top-k debts as readable text: amounts with thousands separators and
    two decimals, progress as a percentage with one decimal."""
    return top_debts(ledger, k).select(
        "codigo_proforma",
        "proyecto",
        "cliente",
        "asesor",
        format_money("deuda_pendiente").alias("deuda"),
        format_money("total_pagado").alias("pagado"),
        format_money("precio_total_venta").alias("total_venta"),
        format_percent("avance_pct").alias("avance"),
        "tipo_compra",
    )


def summary_record(ledger: DataFrame) -> DataFrame:
    """One row: formatted total debt and the number of indebted sales."""
    return ledger.agg(
        format_money(sum_money("deuda_pendiente")).alias("deuda_total"),
        F.count_if(_has_debt()).alias("ventas_con_deuda"),
    )


def sort_by_deed_date(df: DataFrame) -> DataFrame:
    """Deed date, then contract code, then unit code ascending (NULLs last)."""
    return df.orderBy(
        F.col("fecha_minuta").asc_nulls_last(),
        F.col("codigo_proforma").asc_nulls_last(),
        F.col("codigo_unidad").asc_nulls_last(),
    )


def debt_by_project(ledger: DataFrame) -> DataFrame:
    df = ledger.groupBy("proyecto").agg(
        F.count(F.lit(1)).alias("ventas"),
        sum_money("precio_total_venta").alias("precio_total"),
        sum_money("total_pagado").alias("pagado_total"),
        sum_money("deuda_pendiente").alias("deuda_total"),
        F.count_if(_has_debt()).alias("ventas_con_deuda"),
    )
    return df.withColumn("avance", paid_ratio("pagado_total", "precio_total"))


def debt_by_agent(ledger: DataFrame) -> DataFrame:
    df = ledger.groupBy("asesor").agg(
        F.count(F.lit(1)).alias("ventas"),
        sum_money("deuda_pendiente").alias("deuda_total"),
        sum_money("total_pagado").alias("pagado_total"),
        F.count_if(F.col("prioridad") == "alta").alias("ventas_alta"),
        sum_money("precio_total_venta").alias("_precio"),
    )
    return df.withColumn("avance", paid_ratio("pagado_total", "_precio")).drop("_precio")


def debt_by_capture_channel(ledger: DataFrame) -> DataFrame:
    canal = F.nullif(norm_label("medio_captacion"), F.lit(""))
    return ledger.groupBy(canal.alias("canal")).agg(
        F.count(F.lit(1)).alias("ventas"),
        sum_money("precio_total_venta").alias("precio_total"),
        sum_money("deuda_pendiente").alias("deuda_total"),
        F.count_if(_has_debt()).alias("ventas_con_deuda"),
    )


def priority_distribution(ledger: DataFrame) -> DataFrame:
    """Exactly four rows, one per priority, empty priorities included."""
    return conditional_totals(
        ledger,
        F.col("prioridad"),
        "prioridad",
        PRIORITY_LABELS,
        {
            "ventas": ("count", None, "bigint"),
            "deuda_total": ("sum", F.col("deuda_pendiente"), MONEY),
            "pagado_total": ("sum", F.col("total_pagado"), MONEY),
        },
    )


def bundle_mix(ledger: DataFrame) -> DataFrame:
    """Exactly four rows, one per purchase bundle, empty bundles included."""
    return conditional_totals(
        ledger,
        F.col("tipo_compra"),
        "tipo_compra",
        BUNDLE_LABELS,
        {
            "ventas": ("count", None, "bigint"),
            "precio_total": ("sum", F.col("precio_total_venta"), MONEY),
            "deuda_total": ("sum", F.col("deuda_pendiente"), MONEY),
        },
    )


def top_debts_per_project(ledger: DataFrame, k: int = 3) -> DataFrame:
    """The k largest debts within each project (NULL project one group)."""
    w = Window.partitionBy("proyecto").orderBy(*debt_order())
    return (
        ledger.withColumn("puesto", F.row_number().over(w))
        .where(F.col("puesto") <= k)
        .select(
            "proyecto",
            F.col("puesto").cast("int"),
            "codigo_proforma",
            "codigo_unidad",
            "cliente",
            "asesor",
            "deuda_pendiente",
        )
    )


def client_exposure(ledger: DataFrame) -> DataFrame:
    """Open debt per client document across all their contracts."""
    return (
        ledger.where(F.col("documento_cliente").isNotNull())
        .groupBy("documento_cliente")
        .agg(
            F.count_distinct("codigo_proforma").alias("contratos"),
            F.count(F.lit(1)).alias("filas"),
            sum_money("deuda_pendiente").alias("deuda_total"),
            sum_money("total_pagado").alias("pagado_total"),
            F.max("deuda_pendiente").alias("deuda_maxima"),
        )
    )


def overpaid_contracts(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("total_pagado") > F.col("precio_total_venta")).select(
        "codigo_proforma",
        "codigo_unidad",
        "cliente",
        "precio_total_venta",
        "total_pagado",
        (F.col("total_pagado") - F.col("precio_total_venta")).cast(MONEY).alias("exceso"),
    )


def deed_month_cohorts(ledger: DataFrame) -> DataFrame:
    df = ledger.groupBy(month_start("fecha_minuta").alias("mes")).agg(
        F.count(F.lit(1)).alias("ventas"),
        sum_money("precio_total_venta").alias("precio_total"),
        sum_money("total_pagado").alias("pagado_total"),
        sum_money("deuda_pendiente").alias("deuda_total"),
        F.count_if(F.col("n_pagos") == 0).alias("ventas_sin_pago"),
    )
    return df.withColumn("avance", paid_ratio("pagado_total", "precio_total"))


def item_debt_by_type(items: DataFrame) -> DataFrame:
    """Exactly three rows: apartment, parking, storage."""
    return conditional_totals(
        items,
        F.col("tipo_item"),
        "tipo_item",
        ITEM_TYPES,
        {
            "items": ("count", None, "bigint"),
            "precio_total": ("sum", F.col("precio_item"), MONEY),
            "pagado_total": ("sum", F.col("total_pagado"), MONEY),
            "deuda_total": ("sum", F.col("deuda_item"), MONEY),
            "items_con_pago": ("count_if", F.col("n_pagos") > 0, "bigint"),
        },
    )


def item_price_reconciliation(sales: DataFrame) -> DataFrame:
    """Sales whose item prices do not add up to the total price.

    The item sum is computed per row from the same rule that derives the items
    (apartment always, add-ons only with a non-blank code), so no shuffle is needed.
    """
    def addon_price(code: str, price: str):
        return F.when(~is_blank(code), F.coalesce(F.col(price), zero())).otherwise(zero())

    items_sum = (
        F.coalesce(F.col("precio_venta_depa_soles"), zero())
        + addon_price("codigo_estacionamiento_proforma", "precio_estacionamiento_proforma")
        + addon_price("codigo_deposito_proforma", "precio_deposito_proforma")
    )
    df = sales.withColumn("suma_items", items_sum.cast(MONEY))
    return df.where(F.col("suma_items") != F.col("precio_total_venta")).select(
        "codigo_proforma",
        "codigo_unidad",
        "tipo_compra",
        "precio_total_venta",
        "suma_items",
        (F.col("precio_total_venta") - F.col("suma_items")).cast(MONEY).alias("diferencia"),
    )
