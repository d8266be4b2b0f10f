"""Data-quality checks: payments that reach nothing, duplicated steps, gaps in the
warehouse dimensions and instalments with unknown parties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.labels import ITEM_TYPES
from saldo.functions.money import MONEY
from saldo.functions.text import is_blank
from saldo.operators.joins import hot_keys, left_join_scattered
from saldo.operators.ledger import sale_items
from saldo.operators.payments import PAYMENT_COLUMNS, item_level_payments
from saldo.operators.sales import reservations


def row_hash(df: DataFrame):
    """Deterministic per-row value that scatters NULL and hot join keys."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def contract_catalog(procesos: DataFrame, sales: DataFrame) -> DataFrame:
    """Every contract code known to the warehouse, flagged when it has sales-base
    rows.  Codes of the sales base always come from procesos."""
    known = procesos.where(F.col("codigo_proforma").isNotNull()).select(
        F.col("codigo_proforma").alias("_k_codigo")
    ).distinct()
    in_scope = sales.where(F.col("codigo_proforma").isNotNull()).select(
        F.col("codigo_proforma").alias("_s_codigo")
    ).distinct()
    return known.join(in_scope, known["_k_codigo"] == in_scope["_s_codigo"], "left").select(
        "_k_codigo", F.col("_s_codigo").isNotNull().alias("_in_scope")
    )


def unmatched_payments(pagos: DataFrame, procesos: DataFrame, sales: DataFrame) -> DataFrame:
    """Payment rows whose contract code matches no sales-base row, with the reason:
    ``sin_codigo`` (NULL or blank), ``desconocido`` (unknown to the warehouse,
    exact text) or ``fuera_de_alcance`` (a known contract outside the sales base)."""
    catalog = contract_catalog(procesos, sales)
    hot = hot_keys(pagos, code=F.col("codigo_proforma"))["code"]
    df = left_join_scattered(pagos, "codigo_proforma", catalog, "_k_codigo", row_hash(pagos), hot)
    df = df.where(~F.coalesce(F.col("_in_scope"), F.lit(False)))
    motivo = (
        F.when(is_blank("codigo_proforma"), F.lit("sin_codigo"))
        .when(F.col("_k_codigo").isNull(), F.lit("desconocido"))
        .otherwise(F.lit("fuera_de_alcance"))
    )
    return df.select(*PAYMENT_COLUMNS, motivo.alias("motivo"))


def item_payment_mismatches(pagos: DataFrame, sales: DataFrame) -> DataFrame:
    """Item-tagged payments that reach no sold item, with the reason.

    The sold items are gathered per contract into a small array, so the payments
    are shuffled once, on the contract code, and matched by array membership.
    """
    items = sale_items(sales).where(F.col("codigo_proforma").isNotNull())
    per_contract = items.groupBy(F.col("codigo_proforma").alias("_i_codigo")).agg(
        F.collect_set(F.struct(F.col("tipo_item").alias("t"), F.col("codigo_item").alias("c"))).alias("_items")
    )
    tagged = item_level_payments(pagos)
    hot = hot_keys(tagged, code=F.col("codigo_proforma"))["code"]
    df = left_join_scattered(tagged, "codigo_proforma", per_contract, "_i_codigo", row_hash(pagos), hot)
    matched = F.coalesce(
        F.array_contains(F.col("_items"), F.struct(F.col("tipo_norm").alias("t"), F.col("codigo_norm").alias("c"))),
        F.lit(False),
    )
    motivo = (
        F.when(F.col("_i_codigo").isNull(), F.lit("contrato_desconocido"))
        .when(~F.col("tipo_norm").isin(*ITEM_TYPES), F.lit("tipo_no_reconocido"))
        .otherwise(F.lit("codigo_no_coincide"))
    )
    return df.where(~matched).select(*PAYMENT_COLUMNS, "tipo_norm", "codigo_norm", motivo.alias("motivo"))


def duplicate_reservations(procesos: DataFrame) -> DataFrame:
    """Contracts with two or more reservation steps."""
    return (
        reservations(procesos)
        .where(F.col("codigo_proforma").isNotNull())
        .groupBy("codigo_proforma")
        .agg(
            F.count(F.lit(1)).alias("reservas"),
            F.min("precio_venta").cast(MONEY).alias("precio_min"),
            F.max("precio_venta").cast(MONEY).alias("precio_max"),
            F.min("fecha_inicio").alias("primera"),
            F.max("fecha_inicio").alias("ultima"),
        )
        .where(F.col("reservas") >= 2)
    )


def sales_dimension_gaps(wide_sales: DataFrame) -> DataFrame:
    """Counts of sales-base rows lacking a reservation, client, main unit or project,
    or with a zero total price.  Takes the sales base with its matched keys."""
    return wide_sales.agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(F.col("_r_codigo").isNull()).alias("sin_reserva"),
        F.count_if(F.col("_c_documento").isNull()).alias("sin_cliente"),
        F.count_if(F.col("_m_codigo").isNull()).alias("sin_unidad"),
        F.count_if(F.col("_p_codigo").isNull()).alias("sin_proyecto"),
        F.count_if(F.col("precio_total_venta") == 0).alias("sin_precio"),
    )


def orphan_instalments(cuotas: DataFrame, unidades: DataFrame, clientes: DataFrame) -> DataFrame:
    """Instalments whose unit or client is unknown: ``unidad``, ``cliente`` or ``ambos``."""
    unit_ids = unidades.where(F.col("id").isNotNull()).select(F.col("id").alias("_u_id")).distinct()
    client_ids = clientes.where(F.col("id").isNotNull()).select(F.col("id").alias("_c_id")).distinct()
    df = left_join_scattered(cuotas, "unidad_id", unit_ids, "_u_id", "id_cuota")
    df = left_join_scattered(df, "cliente_id", client_ids, "_c_id", "id_cuota")
    no_unit, no_client = F.col("_u_id").isNull(), F.col("_c_id").isNull()
    motivo = (
        F.when(no_unit & no_client, F.lit("ambos"))
        .when(no_unit, F.lit("unidad"))
        .when(no_client, F.lit("cliente"))
    )
    return df.withColumn("motivo", motivo).where(F.col("motivo").isNotNull()).select(*cuotas.columns, "motivo")
