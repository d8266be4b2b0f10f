"""Contract and item ledgers on hand-computed contracts."""

from decimal import Decimal

import pytest

from saldo.operators import ledger, payments, reports, sales
from tests import cases

D = Decimal


def _ledgers(spark, pays=cases.BASE_PAYMENTS, extra_reservation_for=None):
    t = cases.tables(spark, pays, extra_reservation_for)
    base = sales.sales_base(t["procesos"], t["clientes"], t["unidades"], t["proyectos"])
    contract = ledger.contract_ledger(base, payments.paid_by_contract(t["pagos_recibidos"]))
    items = ledger.item_ledger(base, payments.paid_by_item(t["pagos_recibidos"]))
    return base, contract, items


def _by_contract(df):
    return {r["codigo_proforma"]: r for r in df.collect()}


def test_contract_ledger_rows(spark):
    _, contract, _ = _ledgers(spark)
    rows = _by_contract(contract)
    expected = {
        "C1": ("departamento solo", D("300000"), D("150000"), 0.5, "alta"),
        "C2": ("depa + estacionamiento", D("240000"), D("20000"), 11 / 12, "media"),
        "C3": ("depa + estacionamiento + deposito", D("155000"), D("5000"), 30 / 31, "baja"),
        "C4": ("depa + estacionamiento", D("155000"), D("0"), 1.2, "sin_deuda"),
        "C5": ("departamento solo", D("0"), D("0"), 0.0, "sin_deuda"),
        "C6": ("depa + deposito", D("65000"), D("65000"), 0.0, "alta"),
    }
    assert set(rows) == set(expected)
    for code, (bundle, price, debt, ratio, prio) in expected.items():
        r = rows[code]
        assert r["tipo_compra"] == bundle, code
        assert r["precio_total_venta"] == price, code
        assert r["deuda_pendiente"] == debt, code
        assert r["avance_pct"] == pytest.approx(ratio), code
        assert r["prioridad"] == prio, code
    assert rows["C1"]["n_pagos"] == 2
    assert rows["C4"]["codigo_estacionamiento_proforma"] == "E2"
    assert rows["C4"]["codigo_deposito_proforma"] is None


def test_kpis_and_item_count(spark):
    _, contract, items = _ledgers(spark)
    k = reports.portfolio_kpis(contract).first()
    assert (k["rows_out"], k["deuda_total"], k["ventas_con_deuda"], k["top_deuda_max"]) == (6, D("240000"), 4, D("150000"))
    assert items.count() == 11
    c5 = [r for r in items.collect() if r["codigo_proforma"] == "C5"]
    assert [(r["tipo_item"], r["precio_item"], r["deuda_item"]) for r in c5] == [("departamento", D("0"), D("0"))]


def test_empty_ledger_kpis_is_one_row(spark):
    _, contract, _ = _ledgers(spark)
    k = reports.portfolio_kpis(contract.limit(0)).collect()
    assert len(k) == 1 and k[0]["rows_out"] == 0 and k[0]["deuda_total"] == 0 and k[0]["top_deuda_max"] == 0


def test_item_payment_reduces_item_debt_only(spark):
    pays = cases.BASE_PAYMENTS + [cases.payment("C2", D("10000"), "Estacionamiento", "E1")]
    _, contract, items = _ledgers(spark, pays)
    assert _by_contract(contract)["C2"]["deuda_pendiente"] == D("20000")
    parking = [r for r in items.collect() if r["codigo_proforma"] == "C2" and r["tipo_item"] == "estacionamiento"][0]
    assert parking["deuda_item"] == D("30000")
    assert parking["avance_item_pct"] == pytest.approx(0.25)


def test_unit_code_and_accented_type_match_no_item(spark):
    pays = cases.BASE_PAYMENTS + [
        cases.payment("C2", D("1000"), "estacionamiento", "P-1"),
        cases.payment("C6", D("1000"), "depósito", "D1"),
    ]
    _, _, items = _ledgers(spark, pays)
    assert all(r["total_pagado"] == 0 for r in items.collect() if r["codigo_proforma"] in ("C2", "C6"))


def test_half_tagged_and_unknown_payments_count_nowhere(spark):
    pays = cases.BASE_PAYMENTS + [
        cases.payment("C6", D("1000"), "deposito", None),
        cases.payment("C9", D("1000")),
        cases.payment(None, D("1000")),
    ]
    _, contract, items = _ledgers(spark, pays)
    rows = _by_contract(contract)
    assert rows["C6"]["total_pagado"] == 0
    assert "C9" not in rows and None not in rows
    assert all(r["total_pagado"] == 0 for r in items.collect() if r["codigo_proforma"] == "C6")


def test_second_reservation_doubles_rows(spark):
    _, contract, _ = _ledgers(spark, extra_reservation_for="C1")
    c1 = [r for r in contract.collect() if r["codigo_proforma"] == "C1"]
    assert len(c1) == 2
    assert all(r["total_pagado"] == D("150000") for r in c1)


@pytest.mark.parametrize("debt,label", [("0", "sin_deuda"), ("0.01", "baja"), ("5000.00", "baja"), ("5000.01", "media"), ("20000.01", "alta")])
def test_priority_limits(spark, debt, label):
    from pyspark.sql import functions as F

    from saldo.functions.labels import priority_bucket

    df = spark.range(1).select(F.lit(D(debt)).cast("decimal(18,2)").alias("d"))
    assert df.select(priority_bucket("d")).first()[0] == label


def test_payment_levels_add_up(spark):
    pays = cases.BASE_PAYMENTS + [cases.payment("C6", D("1000"), "deposito", "  "), cases.payment("C2", D("5"), " x ", "E1")]
    t = cases.tables(spark, pays)
    levels = {r["nivel"]: r for r in payments.payment_levels(t["pagos_recibidos"]).collect()}
    assert set(levels) == {"contrato", "item", "ninguno"}
    assert sum(r["filas"] for r in levels.values()) == len(pays)
    assert levels["ninguno"]["filas"] == 1 and levels["item"]["filas"] == 1
