"""Receivables, balances and arrears on small made-up tables."""

import datetime as dt
from decimal import Decimal

from saldo.operators import receivables as r
from saldo.sources.schemas import CLIENTES, CUOTAS, PAGOS_CLIENTE, UNIDADES

D = Decimal


def _tables(spark):
    units = spark.createDataFrame(
        [
            (1, "U1", "E1", "PR1", "T", "Estacionamiento Simple", "estacionamiento", None, None, None, None, "PF1"),
            (2, "U2", "D1", "PR1", "T", "Depósito", "Depósito", None, None, None, None, "PF1"),
            (3, "U3", "X", "PR1", "T", "x", None, None, None, None, None, "PF2"),
        ],
        UNIDADES,
    )
    clients = spark.createDataFrame([(7, "00000007", "Ana", "Ruiz", "Ana", None, None)], CLIENTES)
    cuotas = spark.createDataFrame(
        [
            (1, 1, 7, "pendiente", D("60"), dt.date(2025, 1, 1)),
            (2, 2, 7, "por_cobrar", D("40"), dt.date(2025, 2, 1)),
            (3, 3, 7, "pagado", D("99"), dt.date(2025, 1, 1)),
            (4, 3, 7, "Pendiente", D("99"), dt.date(2025, 1, 1)),
            (5, 99, 7, "pendiente", D("5"), dt.date(2025, 1, 1)),
            (6, 3, 7, "pendiente", None, None),
        ],
        CUOTAS,
    )
    paid = spark.createDataFrame(
        [("Ana", "PF1", D("130"), dt.date(2025, 1, 5)), ("Ana", "PF1", None, None), (None, "PF1", D("1"), None)],
        PAGOS_CLIENTE,
    )
    return cuotas, units, clients, paid


def test_open_receivables_and_balances(spark):
    cuotas, units, clients, paid = _tables(spark)
    rec = r.open_receivables(cuotas, units, clients)
    rows = {(x["unidad"], x["tipo_item"]): x for x in rec.collect()}
    assert rows[("PF1", "EST")]["total_por_cobrar"] == D("60")
    assert rows[("PF1", "DEP")]["total_por_cobrar"] == D("40")
    assert rows[("PF2", "DEP")]["total_por_cobrar"] is None and rows[("PF2", "DEP")]["fecha_vencimiento"] is None
    bal = r.balances_with_arrears(rec, r.paid_by_client_unit(paid), dt.date(2025, 1, 10))
    b = {(x["unidad"], x["tipo_item"]): x for x in bal.collect()}
    # A contract with both item codes gets its full payments on each row.
    assert b[("PF1", "EST")]["saldo_pendiente"] == D("-70")
    assert b[("PF1", "DEP")]["saldo_pendiente"] == D("-90")
    assert b[("PF1", "EST")]["dias_mora"] == 9 and b[("PF1", "DEP")]["dias_mora"] == 0
    assert b[("PF2", "DEP")]["dias_mora"] is None and b[("PF2", "DEP")]["saldo_pendiente"] is None
    aging = {x["tramo"]: x["filas"] for x in r.aging_report(bal).collect()}
    assert len(aging) == 6 and sum(aging.values()) == bal.count()


def test_receivable_100_paid_130(spark):
    rec = spark.createDataFrame([("Ana", "PF1", "DEP", D("100"), None)], "cliente string, unidad string, tipo_item string, total_por_cobrar decimal(18,2), fecha_vencimiento date")
    paid = spark.createDataFrame([("Ana", "PF1", D("130"), None)], "cliente string, unidad string, total_pagado decimal(18,2), ultima_fecha_pago date")
    assert r.balances_with_arrears(rec, paid, dt.date(2025, 1, 1)).first()["saldo_pendiente"] == D("-30")


def test_orphans_and_overdue(spark):
    from saldo.operators.quality import orphan_instalments

    cuotas, units, clients, _ = _tables(spark)
    orphans = {x["id_cuota"]: x["motivo"] for x in orphan_instalments(cuotas, units, clients).collect()}
    assert orphans == {5: "unidad"}
    overdue = r.overdue_instalments(cuotas, units, clients, dt.date(2025, 1, 10)).collect()
    assert sorted((x["id_cuota"], x["dias_mora"]) for x in overdue) == [(1, 9)]
