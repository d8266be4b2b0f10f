"""Arrears buckets of contracts with instalments that stay open for years."""

import datetime as dt

from saldo.operators.arrears import contract_buckets, roll_rates


def test_a_contract_is_one_row_however_long_it_is_late(spark):
    """The instalments are made up for the test: A pays nothing, B pays its first one after 40 days."""
    day = dt.date(2022, 3, 10)
    cuotas = [(i, 1, day + dt.timedelta(days=i // 2), "pendiente") for i in range(60)] + [(100, 2, day, "pagado"), (101, 2, dt.date(2022, 5, 31), "anulado")]
    tables = (
        spark.createDataFrame(cuotas, "id_cuota long, unidad_id long, fecha_vcto date, estado string"),
        spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "id long, codigo_proforma string"),
        spark.createDataFrame([(100, day + dt.timedelta(days=40))], "id_cuota long, fecha_abono date"),
    )
    rows = contract_buckets(*tables, dt.date(2022, 1, 31), dt.date(2022, 7, 31)).collect()
    found = {r["codigo_proforma"]: [t["tramo"] for t in r["tramos"]] for r in rows}
    assert len(rows) == 2
    assert found == {"A": ["1-30", "31-60", "61-90", "91+", "91+"], "B": ["1-30", "al_dia", "al_dia", "al_dia", "al_dia"]}
    moves = {tuple(r) for r in roll_rates(*tables, "2022-01-31", "2022-04-30").collect()}
    assert moves == {(dt.date(2022, 4, 30), "1-30", "31-60", 1, 0.5), (dt.date(2022, 4, 30), "1-30", "al_dia", 1, 0.5)}
