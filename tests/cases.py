"""Hand-built tables with known answers.  All names, documents and codes are made up
for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from saldo.sources.schemas import CLIENTES, PAGOS_RECIBIDOS, PROCESOS, PROYECTOS, UNIDADES

D = Decimal
DEED = dt.date(2024, 3, 15)
RES = dt.date(2024, 2, 1)

# Add-on units: two parking spaces, a storage room and a shop.
UNITS = [
    (1, "P-1", "E1", "PR1", "Torre Uno", "Estacionamiento Simple", "estacionamiento", None, D("40000"), None, None, None),
    (2, "P-2", "E2", "PR1", "Torre Uno", "estacionamiento con depósito", "estacionamiento", None, D("55000"), None, None, None),
    (3, "S-1", "D1", "PR1", "Torre Uno", "Depósito", "Depósito", None, D("15000"), None, None, None),
    (4, "L-1", "L1", "PR1", "Torre Uno", "local", None, None, D("90000"), None, None, None),
    (10, "A-1", "DPTO 101", "PR1", "Torre Uno", "departamento flat", "departamento", 2, D("300000"), 70.0, 0.0, None),
]

# Contract, reservation price (None: no reservation), packed add-on codes.
CONTRACTS = [
    ("C1", D("300000"), None),
    ("C2", D("200000"), "P-1"),
    ("C3", D("100000"), "S-1, P-1"),
    ("C4", D("100000"), "P-2,P-1,S-1"),
    ("C5", None, "L-1"),
    ("C6", D("50000"), ",S-1"),
]


def procesos_rows(extra_reservation_for: str | None = None):
    rows = []
    pid = 100
    for code, price, addons in CONTRACTS:
        pid += 1
        rows.append((pid, "Venta", code, "00000042", "A-1", "PR1", "agente1", "departamento flat", "Activo", addons, None, None, DEED))
        if price is not None:
            pid += 1
            rows.append((pid, "Separación", code, "00000042", "A-1", "PR1", "agente1", "departamento flat", "Activo", None, price, RES, None))
    if extra_reservation_for:
        rows.append((999, "separacion", extra_reservation_for, "00000042", "A-1", "PR1", "agente1", "departamento flat", "Activo", None, D("300000"), RES, None))
    return rows


CLIENT_ROWS = [(1, "00000042", "Ana", "Núñez", "Ana", "facebook", "web")]
PROJECT_ROWS = [("PR1", "Torre Uno")]


def payment(code, amount, tipo=None, item=None, fecha="2024-04-01"):
    return (code, "00000042", "A-1", tipo, item, fecha, amount, "PEN", "transferencia", "op-1", None, dt.datetime(2024, 4, 2, 12, 0))


BASE_PAYMENTS = [
    payment("C1", D("100000")),
    payment("C1", D("50000")),
    payment("C1", None),
    payment("C2", D("220000")),
    payment("C3", D("150000")),
    payment("C4", D("186000")),
]


def tables(spark, payments=BASE_PAYMENTS, extra_reservation_for=None):
    return {
        "procesos": spark.createDataFrame(procesos_rows(extra_reservation_for), PROCESOS),
        "clientes": spark.createDataFrame(CLIENT_ROWS, CLIENTES),
        "unidades": spark.createDataFrame(UNITS, UNIDADES),
        "proyectos": spark.createDataFrame(PROJECT_ROWS, PROYECTOS),
        "pagos_recibidos": spark.createDataFrame(payments, PAGOS_RECIBIDOS),
    }
