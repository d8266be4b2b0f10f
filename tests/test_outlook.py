"""The reporting view keeps the ledger's rows; the forecast follows its rule."""

import datetime as dt
from decimal import Decimal

import pytest

from saldo import queries
from saldo.operators import outlook
from saldo.sources.schemas import CUOTAS, PAGOS_CLIENTE


def test_bi_view_keeps_every_ledger_row(spark, odd_dir):
    view = queries.bi_gold_view(spark, odd_dir)
    ledger = queries.contract_ledger(spark, odd_dir)
    assert view.count() == ledger.count()
    assert view.select(*ledger.columns).exceptAll(ledger).count() == 0


def test_forecast_rule_on_made_up_schedule(spark):
    as_of = dt.date(2025, 3, 15)
    cuotas = spark.createDataFrame(
        [
            (1, 1, 1, "pagado", Decimal("100"), dt.date(2025, 1, 10)),
            (2, 1, 1, "pendiente", Decimal("100"), dt.date(2025, 2, 10)),
            (3, 1, 1, "anulado", Decimal("999"), dt.date(2025, 2, 11)),
            (4, 1, 1, "pendiente", Decimal("40"), dt.date(2025, 4, 1)),
            (5, 1, 1, "por_cobrar", Decimal("60"), dt.date(2025, 4, 30)),
            (6, 1, 1, "pendiente", Decimal("10"), dt.date(2025, 6, 5)),
        ],
        CUOTAS,
    )
    paid = spark.createDataFrame([("Ana", "PF1", Decimal("150"), dt.date(2025, 2, 1))], PAGOS_CLIENTE)
    rows = outlook.cashflow_forecast(cuotas, paid, as_of, horizon_months=3, history_months=12).collect()
    assert [r["mes"] for r in rows] == [dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1)]
    assert [r["programado"] for r in rows] == [Decimal("100"), Decimal("0"), Decimal("10")]
    assert all(r["tasa_cobro"] == pytest.approx(0.75) for r in rows)
    assert rows[0]["cobro_esperado"] == pytest.approx(75.0)
