"""Declared schemas of the source tables.

Identifiers are always text (documents keep leading zeros), money is
``decimal(18,2)`` and dates are ``date``.  Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROCESOS = _schema(
    ("id_proceso", LongType()),
    ("nombre", StringType()),
    ("codigo_proforma", StringType()),
    ("documento_cliente", StringType()),
    ("codigo_unidad", StringType()),
    ("codigo_proyecto", StringType()),
    ("usuario_separacion", StringType()),
    ("tipo_unidad_principal", StringType()),
    ("estado", StringType()),
    ("codigo_unidades_asignadas", StringType()),
    ("precio_venta", MONEY),
    ("fecha_inicio", DateType()),
    ("fecha_fin", DateType()),
)

CLIENTES = _schema(
    ("id", LongType()),
    ("documento", StringType()),
    ("nombres", StringType()),
    ("apellidos", StringType()),
    ("nombres_cliente", StringType()),
    ("medio_captacion", StringType()),
    ("canal_entrada", StringType()),
)

UNIDADES = _schema(
    ("id", LongType()),
    ("codigo", StringType()),
    ("nombre", StringType()),
    ("codigo_proyecto", StringType()),
    ("nombre_proyecto", StringType()),
    ("tipo_unidad", StringType()),
    ("tipo", StringType()),
    ("total_habitaciones", IntegerType()),
    ("precio_venta", MONEY),
    ("area_techada", DoubleType()),
    ("area_libre", DoubleType()),
    ("codigo_proforma", StringType()),
)

PROYECTOS = _schema(("codigo", StringType()), ("nombre", StringType()))

# The payments sheet as keyed by hand; registrado_en is the UTC instant of keying.
PAGOS_RECIBIDOS = _schema(
    ("codigo_proforma", StringType()),
    ("documento_cliente", StringType()),
    ("codigo_unidad", StringType()),
    ("tipo_item", StringType()),
    ("codigo_item", StringType()),
    ("fecha_pago", StringType()),
    ("monto_pagado", MONEY),
    ("moneda", StringType()),
    ("metodo_pago", StringType()),
    ("referencia", StringType()),
    ("observaciones", StringType()),
    ("registrado_en", TimestampType()),
)

# Columns of a payments sheet, without the keying instant.
SHEET_COLUMNS = tuple(f.name for f in PAGOS_RECIBIDOS.fields if f.name != "registrado_en")
SHEET_REQUIRED = ("codigo_proforma", "monto_pagado")
PAGOS_SHEET = StructType([f for f in PAGOS_RECIBIDOS.fields if f.name != "registrado_en"])

CUOTAS = _schema(
    ("id_cuota", LongType()),
    ("unidad_id", LongType()),
    ("cliente_id", LongType()),
    ("estado", StringType()),
    ("monto_programado", MONEY),
    ("fecha_vcto", DateType()),
)

# Flat instalment export: every column is text as in the file.
CUOTAS_PLANAS = _schema(
    ("estado", StringType()),
    ("codigo_proforma", StringType()),
    ("tipo", StringType()),
    ("monto_programado", StringType()),
    ("fecha_vcto", StringType()),
    ("nombres_cliente", StringType()),
    ("apellidos_cliente", StringType()),
    ("documento_cliente", StringType()),
)

PAGOS_CLIENTE = _schema(
    ("cliente", StringType()),
    ("unidad", StringType()),
    ("monto", MONEY),
    ("fecha_pago", DateType()),
)

# State changes of commercial steps, and receipts booked to scheduled instalments.
CAMBIOS_ESTADO = _schema(
    ("id_cambio", LongType()),
    ("id_proceso", LongType()),
    ("estado_anterior", StringType()),
    ("estado_nuevo", StringType()),
    ("cambiado_en", TimestampType()),
)

ABONOS_CUOTA = _schema(
    ("id_abono", LongType()),
    ("id_cuota", LongType()),
    ("monto", MONEY),
    ("fecha_abono", DateType()),
)

TABLES = {
    "procesos": PROCESOS,
    "clientes": CLIENTES,
    "unidades": UNIDADES,
    "proyectos": PROYECTOS,
    "pagos_recibidos": PAGOS_RECIBIDOS,
    "cuotas": CUOTAS,
    "cuotas_planas": CUOTAS_PLANAS,
    "pagos_cliente": PAGOS_CLIENTE,
    "cambios_estado": CAMBIOS_ESTADO,
    "abonos_cuota": ABONOS_CUOTA,
}
