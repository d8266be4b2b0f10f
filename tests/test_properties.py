"""Properties of the ledgers over generated payment sheets.  All generated codes and
amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saldo.operators import ledger, payments, sales
from saldo.sources.schemas import PAGOS_RECIBIDOS
from tests import cases

CODES = st.sampled_from(["C1", "C2", "C3", "C4", "C5", "C6", "C9", "c1", "C1 ", None])
TAGS = st.sampled_from([None, "", " ", "\t", "departamento", " Estacionamiento ", "deposito", "depósito", "x"])
ITEMS = st.sampled_from([None, "", "  ", "A-1", "E1", "E2", "D1", "P-1"])
AMOUNTS = st.one_of(st.none(), st.decimals(min_value=-5000, max_value=400000, places=2, allow_nan=False))
DATES = st.sampled_from([None, "", "n/a", "2024-01-05", "2024-01-05 10:00:00", "05/01/2024", "2024-13-01"])

ROW = st.tuples(CODES, TAGS, ITEMS, AMOUNTS, DATES)


def _sheet(spark, rows):
    ts = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    data = [(c, "1", "A-1", t, i, f, a, "PEN", "t", "r", None, ts) for c, t, i, a, f in rows]
    return spark.createDataFrame(data, PAGOS_RECIBIDOS)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, max_size=25))
def test_ledger_properties(spark, rows):
    t = cases.tables(spark)
    pagos = _sheet(spark, rows)
    base = sales.sales_base(t["procesos"], t["clientes"], t["unidades"], t["proyectos"])
    contract = ledger.contract_ledger(base, payments.paid_by_contract(pagos))
    items = ledger.item_ledger(base, payments.paid_by_item(pagos))

    got = contract.collect()
    assert len(got) == base.count()
    assert all(r["deuda_pendiente"] >= 0 for r in got)
    assert all(r["prioridad"] is not None for r in got)
    assert all(r["deuda_item"] >= 0 for r in items.collect())

    levels = {r["nivel"]: r for r in payments.payment_levels(pagos).collect()}
    assert sum(r["filas"] for r in levels.values()) == len(rows)
    total = sum((a for _c, _t, _i, a, _f in rows if a is not None), Decimal(0))
    assert sum(r["monto"] for r in levels.values()) == total

    paid_contract = payments.paid_by_contract(pagos).agg(F.sum("total_pagado")).first()[0] or 0
    paid_items = payments.paid_by_item(pagos).agg(F.sum("total_pagado")).first()[0] or 0
    keyed = sum(
        (a for c, _t, _i, a, _f in rows if a is not None and c is not None), Decimal(0)
    )
    half = sum(
        (
            a
            for c, t_, i, a, _f in rows
            if a is not None and c is not None and ((t_ or "").strip() == "") != ((i or "").strip() == "")
        ),
        Decimal(0),
    )
    assert paid_contract + paid_items + half == keyed


def test_item_prices_add_up_when_addons_have_names(spark):
    from saldo.operators.reports import item_price_reconciliation

    t = cases.tables(spark)
    base = sales.sales_base(t["procesos"], t["clientes"], t["unidades"], t["proyectos"])
    assert item_price_reconciliation(base).count() == 0
