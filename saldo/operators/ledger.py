"""Contract and item ledgers: what each sale and each sold item still owes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.labels import priority_bucket
from saldo.functions.money import MONEY, zero, outstanding_debt, paid_ratio
from saldo.functions.text import is_blank
from saldo.operators.sales import SALES_BASE_COLUMNS

LEDGER_COLUMNS = SALES_BASE_COLUMNS + (
    "total_pagado",
    "n_pagos",
    "fecha_ultimo_pago",
    "deuda_pendiente",
    "avance_pct",
    "prioridad",
)

ITEM_LEDGER_COLUMNS = (
    "codigo_proforma",
    "tipo_item",
    "codigo_item",
    "precio_item",
    "cliente",
    "proyecto",
    "asesor",
    "total_pagado",
    "n_pagos",
    "fecha_ultimo_pago",
    "deuda_item",
    "avance_item_pct",
)


def _fill_unpaid(df: DataFrame) -> DataFrame:
    """After the outer join, no payments means 0 paid, 0 payments, no date."""
    return df.withColumns(
        {
            "total_pagado": F.coalesce(F.col("total_pagado"), zero()).cast(MONEY),
            "n_pagos": F.coalesce(F.col("n_pagos"), F.lit(0)).cast("bigint"),
        }
    )


def derive_contract_debt(df: DataFrame) -> DataFrame:
    """Debt, share paid and priority from ``precio_total_venta`` and ``total_pagado``."""
    df = df.withColumn("deuda_pendiente", outstanding_debt("precio_total_venta", "total_pagado"))
    return df.withColumns(
        {
            "avance_pct": paid_ratio("total_pagado", "precio_total_venta"),
            "prioridad": priority_bucket("deuda_pendiente"),
        }
    )


def contract_ledger(sales: DataFrame, paid: DataFrame) -> DataFrame:
    """Sales base rows with contract-level paid totals, debt, share paid and priority.

    ``paid`` is the per-contract aggregate of contract-level payments, so joining it
    cannot multiply rows; a contract with two sales rows gets the full total on each.
    Item-tagged payments never count here.
    """
    p = paid.select(
        F.col("codigo_proforma").alias("_paid_codigo"), "total_pagado", "n_pagos", "fecha_ultimo_pago"
    )
    df = sales.join(p, sales["codigo_proforma"] == p["_paid_codigo"], "left").drop("_paid_codigo")
    return derive_contract_debt(_fill_unpaid(df)).select(*LEDGER_COLUMNS)


def sale_items(sales: DataFrame) -> DataFrame:
    """One row per sold item: the apartment always, parking and storage when their
    code is non-blank.  Missing prices are 0; codes are not trimmed.  No shuffle."""
    item_type = "struct<tipo_item:string,codigo_item:string,precio_item:decimal(18,2),keep:boolean>"
    items = F.array(
        F.struct(
            F.lit("departamento").alias("tipo_item"),
            F.col("codigo_unidad").alias("codigo_item"),
            F.coalesce(F.col("precio_venta_depa_soles"), zero()).alias("precio_item"),
            F.lit(True).alias("keep"),
        ).cast(item_type),
        F.struct(
            F.lit("estacionamiento").alias("tipo_item"),
            F.col("codigo_estacionamiento_proforma").alias("codigo_item"),
            F.coalesce(F.col("precio_estacionamiento_proforma"), zero()).alias("precio_item"),
            ~is_blank("codigo_estacionamiento_proforma").alias("keep"),
        ).cast(item_type),
        F.struct(
            F.lit("deposito").alias("tipo_item"),
            F.col("codigo_deposito_proforma").alias("codigo_item"),
            F.coalesce(F.col("precio_deposito_proforma"), zero()).alias("precio_item"),
            ~is_blank("codigo_deposito_proforma").alias("keep"),
        ).cast(item_type),
    )
    return sales.select(
        "codigo_proforma",
        "cliente",
        "proyecto",
        "asesor",
        F.inline(F.filter(items, lambda s: s["keep"])),
    ).select("codigo_proforma", "tipo_item", "codigo_item", F.col("precio_item").cast(MONEY), "cliente", "proyecto", "asesor")


def item_ledger(sales: DataFrame, paid_items: DataFrame) -> DataFrame:
    """Debt per sold item from item-tagged payments matched on contract, type and
    code.  Parking and storage codes are unit names, so a payment naming the unit
    code matches nothing."""
    items = sale_items(sales)
    p = paid_items.select(
        F.col("codigo_proforma").alias("_p_codigo"),
        F.col("tipo_item").alias("_p_tipo"),
        F.col("codigo_item").alias("_p_item"),
        "total_pagado",
        "n_pagos",
        "fecha_ultimo_pago",
    )
    cond = (
        (items["codigo_proforma"] == p["_p_codigo"])
        & (items["tipo_item"] == p["_p_tipo"])
        & (items["codigo_item"] == p["_p_item"])
    )
    df = _fill_unpaid(items.join(p, cond, "left"))
    df = df.withColumn("deuda_item", outstanding_debt("precio_item", "total_pagado"))
    df = df.withColumn("avance_item_pct", paid_ratio("total_pagado", "precio_item"))
    return df.select(*ITEM_LEDGER_COLUMNS)
