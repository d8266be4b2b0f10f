"""Payment-time model: how many days after its due date an open instalment is
likely to be paid.

History: each client payment is matched to the latest due date of the same client
and contract on or before the payment day, however long ago; the lag is the days between
them.  Payment days and due dates are de-duplicated, put in one order per client and
contract, and each payment day takes the last due date before it.

Prediction: the median lag of the instalment's own client and contract, else of the
client, else of everyone (``base`` says which), added to the due date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.labels import OPEN_INSTALMENT_STATES
from saldo.functions.text import norm_label
from saldo.workspace import materialize

MEDIAN_ACCURACY = 10_000


def _due_dates(cuotas: DataFrame, unidades: DataFrame, clientes: DataFrame) -> DataFrame:
    """Instalments with client given names and contract, annulled ones left out."""
    units = unidades.select(F.col("id").alias("_u_id"), F.col("codigo_proforma").alias("unidad"))
    clients = clientes.select(F.col("id").alias("_c_id"), F.col("nombres_cliente").alias("cliente"))
    q = cuotas.where(F.col("fecha_vcto").isNotNull() & F.coalesce(norm_label("estado") != "anulado", F.lit(True)))
    return q.join(units, q["unidad_id"] == units["_u_id"], "inner").join(
        clients, F.col("cliente_id") == clients["_c_id"], "inner"
    )


def payment_lags(pagos_cliente: DataFrame, cuotas: DataFrame, unidades: DataFrame, clientes: DataFrame) -> DataFrame:
    """One row per distinct (client, contract, payment day) with the latest due date
    on or before it (``fecha_vcto``) and the lag in days; NULL when none was due yet."""
    events = (
        pagos_cliente.where(
            F.col("cliente").isNotNull() & F.col("unidad").isNotNull() & F.col("fecha_pago").isNotNull()
        )
        .select("cliente", "unidad", F.col("fecha_pago").alias("_dia"), F.lit(None).cast("date").alias("_vcto"))
        .distinct()
    )
    due = (
        _due_dates(cuotas, unidades, clientes)
        .where(F.col("cliente").isNotNull() & F.col("unidad").isNotNull())
        .select("cliente", "unidad", F.col("fecha_vcto").alias("_dia"), F.col("fecha_vcto").alias("_vcto"))
        .distinct()
    )
    until_day = Window.partitionBy("cliente", "unidad").orderBy("_dia").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        events.unionByName(due)
        .withColumn("fecha_vcto", F.max("_vcto").over(until_day))
        .where(F.col("_vcto").isNull())
        .select("cliente", "unidad", F.col("_dia").alias("fecha_pago"), "fecha_vcto")
        .withColumn("dias", F.datediff("fecha_pago", "fecha_vcto"))
    )


def days_to_pay(
    pagos_cliente: DataFrame,
    cuotas: DataFrame,
    unidades: DataFrame,
    clientes: DataFrame,
) -> DataFrame:
    """Predicted payment lag for every open instalment with a due date."""
    lags = payment_lags(pagos_cliente, cuotas, unidades, clientes).where(F.col("dias").isNotNull())
    lags = materialize(lags, "payment-lags")  # three aggregates read them
    median = F.percentile_approx("dias", 0.5, MEDIAN_ACCURACY)
    by_contract = lags.groupBy(F.col("cliente").alias("_k_cliente"), F.col("unidad").alias("_k_unidad")).agg(
        median.alias("_m_contrato")
    )
    by_client = lags.groupBy(F.col("cliente").alias("_l_cliente")).agg(median.alias("_m_cliente"))
    overall = lags.select(median).scalar()

    open_due = _due_dates(cuotas, unidades, clientes).where(F.col("estado").isin(*OPEN_INSTALMENT_STATES))
    df = open_due.join(
        by_contract,
        (open_due["cliente"] == by_contract["_k_cliente"]) & (open_due["unidad"] == by_contract["_k_unidad"]),
        "left",
    ).join(by_client, F.col("cliente") == by_client["_l_cliente"], "left")
    dias = F.coalesce("_m_contrato", "_m_cliente", overall)
    base = (
        F.when(F.col("_m_contrato").isNotNull(), F.lit("contrato"))
        .when(F.col("_m_cliente").isNotNull(), F.lit("cliente"))
        .otherwise(F.lit("general"))
    )
    return df.select(
        "id_cuota",
        "cliente",
        "unidad",
        "fecha_vcto",
        dias.cast("int").alias("dias_estimados"),
        F.date_add("fecha_vcto", dias.cast("int")).alias("fecha_pago_estimada"),
        base.alias("base"),
    )
