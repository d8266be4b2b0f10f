"""The payment-time model's as-of match against a brute-force search, and its
prediction rule."""

import datetime as dt

import pandas as pd

from saldo import queries
from saldo.operators import paytime
from saldo.sources.tables import SourceTables


def test_lags_match_brute_force(spark, small_dir):
    t = SourceTables(spark, small_dir)
    got = paytime.payment_lags(t.pagos_cliente, t.cuotas, t.unidades, t.clientes).toPandas()

    pagos = t.pagos_cliente.toPandas().dropna(subset=["cliente", "unidad", "fecha_pago"])
    events = pagos[["cliente", "unidad", "fecha_pago"]].drop_duplicates()
    cu = t.cuotas.toPandas()
    un = t.unidades.toPandas()[["id", "codigo_proforma"]].rename(columns={"id": "unidad_id", "codigo_proforma": "unidad"})
    cl = t.clientes.toPandas()[["id", "nombres_cliente"]].rename(columns={"id": "cliente_id", "nombres_cliente": "cliente"})
    cu = cu[cu["fecha_vcto"].notna() & (cu["estado"].fillna("").str.strip().str.lower() != "anulado")]
    due = cu.merge(un, on="unidad_id").merge(cl, on="cliente_id")[["cliente", "unidad", "fecha_vcto"]].drop_duplicates()

    expected = {}
    for ev in events.itertuples(index=False):
        cand = due[(due["cliente"] == ev.cliente) & (due["unidad"] == ev.unidad)]
        cand = cand[cand["fecha_vcto"] <= ev.fecha_pago]
        expected[(ev.cliente, ev.unidad, ev.fecha_pago)] = cand["fecha_vcto"].max() if len(cand) else None

    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        want = expected[(r.cliente, r.unidad, r.fecha_pago)]
        if want is None or pd.isna(want):
            assert pd.isna(r.fecha_vcto)
        else:
            assert r.fecha_vcto == want and r.dias == (r.fecha_pago - want).days


def test_predictions_cover_open_instalments(spark, small_dir):
    df = queries.days_to_pay_model(spark, small_dir)
    rows = df.collect()
    assert all(r["fecha_pago_estimada"] == r["fecha_vcto"] + dt.timedelta(days=r["dias_estimados"]) for r in rows)
    assert {r["base"] for r in rows} <= {"contrato", "cliente", "general"}
    assert len({r["id_cuota"] for r in rows}) == len(rows)
