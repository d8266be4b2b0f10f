"""The sales base: signed apartment sales with reservation, add-ons, client, unit
and project, priced and classified by purchase bundle."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.labels import bundle_label
from saldo.functions.money import MONEY, zero
from saldo.operators.joins import left_join_scattered

# Step names, compared after Unicode lower-casing but without trimming.
SALE_STEP = "venta"
RESERVATION_STEPS = ("separación", "separacion")
# Main unit types of apartment contracts, compared exactly.
APARTMENT_TYPES = ("departamento flat", "departamento duplex")
# Add-on unit types, compared after lower-casing but without trimming.
PARKING_TYPES = (
    "estacionamiento simple",
    "estacionamiento doble",
    "estacionamiento con depósito",
    "estacionamiento con deposito",
)
STORAGE_TYPES = ("depósito", "deposito")

DEFAULT_CUTOFF = _dt.date(2022, 1, 1)
ACTIVE_STATE = "Activo"
DEED_LABEL = "Minuta"

SALES_BASE_COLUMNS = (
    "codigo_proforma",
    "codigo_unidad",
    "documento_cliente",
    "proyecto",
    "asesor",
    "cliente",
    "medio_captacion",
    "unidad",
    "dorms",
    "unidades_adicionales",
    "precio_venta_depa_soles",
    "fecha_separacion",
    "fecha_minuta",
    "estado_minuta",
    "codigo_estacionamiento_proforma",
    "precio_estacionamiento_proforma",
    "codigo_deposito_proforma",
    "precio_deposito_proforma",
    "tipo_compra",
    "precio_total_venta",
)


def _is_apartment_contract() -> Column:
    return F.col("tipo_unidad_principal").isin(*APARTMENT_TYPES)


def reservations(procesos: DataFrame) -> DataFrame:
    """Reservation steps of apartment contracts, all columns unchanged.

    Neither status nor repeats are filtered: a contract with two reservations
    yields two rows, and so doubles its rows in the sales base.
    """
    return procesos.where(F.lower("nombre").isin(*RESERVATION_STEPS) & _is_apartment_contract())


def closed_sales(procesos: DataFrame) -> DataFrame:
    """Signed apartment sales: sale steps with a deed date."""
    return procesos.where(
        (F.lower("nombre") == SALE_STEP) & _is_apartment_contract() & F.col("fecha_fin").isNotNull()
    ).select(
        "id_proceso",
        F.col("fecha_fin").alias("fecha_minuta"),
        "codigo_proforma",
        "documento_cliente",
        "codigo_unidad",
        "codigo_proyecto",
        "usuario_separacion",
        "tipo_unidad_principal",
        "estado",
        F.col("codigo_unidades_asignadas").alias("unidades_adicionales_raw"),
    )


def addon_code(packed: Column, position: int) -> Column:
    """The n-th comma-separated add-on code, space-trimmed; empty or absent is NULL."""
    return F.nullif(F.trim(F.split_part(packed, F.lit(","), F.lit(position))), F.lit(""))


def _resolve_addons(sales: DataFrame, unidades: DataFrame) -> DataFrame:
    """Adds codigo_1/codigo_2 and the parking/storage columns plus ``tipo_compra``.

    Each slot is left-joined to the units on their code; a code held by several
    units multiplies rows.  A third code is ignored, and of two add-ons of one kind
    only the first is priced.
    """
    df = sales.withColumns(
        {
            "codigo_1": addon_code(F.col("unidades_adicionales_raw"), 1),
            "codigo_2": addon_code(F.col("unidades_adicionales_raw"), 2),
        }
    )
    for slot in (1, 2):
        units = unidades.select(
            F.col("codigo").alias(f"_u{slot}_codigo"),
            F.col("nombre").alias(f"_u{slot}_nombre"),
            F.lower("tipo_unidad").alias(f"_u{slot}_tipo"),
            F.col("precio_venta").alias(f"_u{slot}_precio"),
        )
        df = left_join_scattered(df, f"codigo_{slot}", units, f"_u{slot}_codigo", "id_proceso")

    parking = [F.coalesce(F.col(f"_u{s}_tipo").isin(*PARKING_TYPES), F.lit(False)) for s in (1, 2)]
    storage = [F.coalesce(F.col(f"_u{s}_tipo").isin(*STORAGE_TYPES), F.lit(False)) for s in (1, 2)]

    def first_of(flags: list, field: str) -> Column:
        return F.coalesce(*[F.when(flags[i], F.col(f"_u{i + 1}_{field}")) for i in range(2)])

    has_parking = parking[0] | parking[1]
    has_storage = storage[0] | storage[1]
    df = df.withColumns(
        {
            "codigo_estacionamiento_proforma": first_of(parking, "nombre"),
            "precio_estacionamiento_proforma": first_of(parking, "precio").cast(MONEY),
            "codigo_deposito_proforma": first_of(storage, "nombre"),
            "precio_deposito_proforma": first_of(storage, "precio").cast(MONEY),
            "tipo_compra": bundle_label(has_parking, has_storage),
        }
    )
    return df.drop(*[f"_u{s}_{f}" for s in (1, 2) for f in ("codigo", "nombre", "tipo", "precio")])


def sale_addons(procesos: DataFrame, unidades: DataFrame) -> DataFrame:
    """Each signed sale's add-on codes resolved to parking and storage units."""
    return _resolve_addons(closed_sales(procesos), unidades).select(
        "id_proceso",
        "codigo_proforma",
        "codigo_1",
        "codigo_2",
        "codigo_estacionamiento_proforma",
        "precio_estacionamiento_proforma",
        "codigo_deposito_proforma",
        "precio_deposito_proforma",
        "tipo_compra",
    )


def sales_in_scope(procesos: DataFrame, cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Active signed sales with a deed on or after the cut-off."""
    return closed_sales(procesos).where(
        (F.col("estado") == ACTIVE_STATE) & (F.col("fecha_minuta") >= F.lit(cutoff))
    )


def sales_with_dimensions(
    procesos: DataFrame,
    clientes: DataFrame,
    unidades: DataFrame,
    proyectos: DataFrame,
    cutoff: _dt.date = DEFAULT_CUTOFF,
    project: str | None = None,
) -> DataFrame:
    """The sales base plus the step's id ``_id_proceso`` and the matched dimension keys
    ``_r_codigo``, ``_c_documento``, ``_m_codigo`` and ``_p_codigo`` (NULL when unmatched)."""
    sales = _resolve_addons(sales_in_scope(procesos, cutoff), unidades)

    res = reservations(procesos).select(
        F.col("codigo_proforma").alias("_r_codigo"),
        F.col("precio_venta").alias("precio_venta_depa_soles"),
        F.col("fecha_inicio").alias("fecha_separacion"),
    )
    cli = clientes.select(
        F.col("documento").alias("_c_documento"),
        F.col("nombres").alias("_c_nombres"),
        F.col("apellidos").alias("_c_apellidos"),
        F.col("medio_captacion"),
    )
    main_unit = unidades.select(
        F.col("codigo").alias("_m_codigo"),
        F.col("nombre").alias("unidad"),
        F.col("total_habitaciones").alias("dorms"),
        F.col("nombre_proyecto").alias("_m_proyecto"),
    )
    proj = proyectos.select(F.col("codigo").alias("_p_codigo"), F.col("nombre").alias("_p_nombre"))

    df = left_join_scattered(sales, "documento_cliente", cli, "_c_documento", "id_proceso")
    df = left_join_scattered(df, "codigo_unidad", main_unit, "_m_codigo", "id_proceso")
    df = left_join_scattered(df, "codigo_proyecto", proj, "_p_codigo", "id_proceso")
    # The reservation join comes last and on the plain contract code: the result is
    # then hash-partitioned by contract, which the ledger's join with the paid totals
    # (aggregated by contract) reuses without another shuffle of the sales.
    df = df.join(res, df["codigo_proforma"] == res["_r_codigo"], "left")

    df = df.select(
        F.col("id_proceso").alias("_id_proceso"),
        "_r_codigo",
        "_c_documento",
        "_m_codigo",
        "_p_codigo",
        "codigo_proforma",
        "codigo_unidad",
        "documento_cliente",
        F.coalesce("_p_nombre", "_m_proyecto").alias("proyecto"),
        F.col("usuario_separacion").alias("asesor"),
        F.concat("_c_nombres", F.lit(" "), "_c_apellidos").alias("cliente"),
        "medio_captacion",
        "unidad",
        F.col("dorms").cast("int").alias("dorms"),
        F.col("unidades_adicionales_raw").alias("unidades_adicionales"),
        F.col("precio_venta_depa_soles").cast(MONEY).alias("precio_venta_depa_soles"),
        "fecha_separacion",
        "fecha_minuta",
        F.lit(DEED_LABEL).alias("estado_minuta"),
        "codigo_estacionamiento_proforma",
        "precio_estacionamiento_proforma",
        "codigo_deposito_proforma",
        "precio_deposito_proforma",
        "tipo_compra",
        (
            F.coalesce("precio_venta_depa_soles", zero())
            + F.coalesce("precio_estacionamiento_proforma", zero())
            + F.coalesce("precio_deposito_proforma", zero())
        )
        .cast(MONEY)
        .alias("precio_total_venta"),
    )
    if project is not None:
        df = df.where(F.col("proyecto") == F.lit(project))
    return df


def sales_base(
    procesos: DataFrame,
    clientes: DataFrame,
    unidades: DataFrame,
    proyectos: DataFrame,
    cutoff: _dt.date = DEFAULT_CUTOFF,
    project: str | None = None,
) -> DataFrame:
    """One priced, classified row per active signed sale and matching reservation.

    Reservations, clients (by document), the main unit (by code) and the project
    (by code) are left-joined with exact matching; repeated matches multiply rows.
    ``proyecto`` is the project's name, else the main unit's project name; a given
    ``project`` keeps only rows whose ``proyecto`` equals it.  The add-on and
    dimension joins scatter NULL keys so no partition collects all sales without
    add-ons.
    """
    return sales_with_dimensions(procesos, clientes, unidades, proyectos, cutoff, project).select(
        *SALES_BASE_COLUMNS
    )
