"""Physical plans: no cartesian products, no Python evaluation in the ledgers, and
filters and column pruning reaching the Parquet scans."""

import pytest

from saldo import queries
from saldo.operators.ledger import contract_ledger
from saldo.operators.payments import paid_by_contract
from tests.compare import norm_rows

LEDGER_QUERIES = [
    "sales_base",
    "contract_ledger",
    "item_ledger",
    "unmatched_payments",
    "item_payment_mismatches",
    "balances_with_arrears",
    "top_debts_per_project",
    "collections_summary",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LEDGER_QUERIES)
def test_no_cartesian_or_python(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name}: {bad}"


def test_scans_are_pruned_and_filtered(spark, small_dir):
    plan = _plan(queries.open_receivables(spark, small_dir))
    assert "PushedFilters: [In(estado" in plan or "PushedFilters: [IsNotNull" in plan
    scan = [line for line in plan.splitlines() if "cuotas.parquet" in line][0]
    assert "id_cuota" not in scan.split("ReadSchema")[1]


def test_top_debts_is_a_top_k_not_a_sort(spark, small_dir):
    plan = _plan(queries.top_debts(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_payments_are_combined_before_the_shuffle(spark, tmp_path):
    # Made-up sheet where one contract holds a third of the rows.
    from saldo.operators.payments import paid_by_contract
    from saldo.sources.schemas import PAGOS_RECIBIDOS

    rows = [("HOT" if i % 3 == 0 else f"C{i}", None, None, None, None, "2024-01-01", None, None, None, None, None, None) for i in range(300)]
    df = spark.createDataFrame(rows, PAGOS_RECIBIDOS)
    path = str(tmp_path / "pagos")
    df.write.parquet(path)
    plan = _plan(paid_by_contract(spark.read.schema(PAGOS_RECIBIDOS).parquet(path)))
    exchange_at = plan.index("Exchange hashpartitioning(codigo_proforma")
    assert "partial_sum" in plan[exchange_at:], "partial aggregation must run below the shuffle"


def test_sales_scope_reaches_the_procesos_scan(spark, small_dir):
    plan = _plan(queries.sales_base(spark, small_dir))
    scans = [line for line in plan.splitlines() if "procesos.parquet" in line]
    assert any("PushedFilters: [IsNotNull(nombre), IsNotNull(estado), In(tipo_unidad_principal" in s for s in scans)


@pytest.mark.parametrize("name", ["unmatched_payments", "item_payment_mismatches", "repair_payment_codes"])
def test_payments_of_one_contract_are_dealt_over_many_tasks(spark, small_dir, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(queries, name)(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "pmod(xxhash64(" in plan and "_salt" in plan


def test_history_lists_its_days_when_there_are_no_sales(spark, small_dir, tmp_path):
    from datetime import date

    from saldo.plans import history

    days = [date(2025, 1, 31), date(2025, 2, 28)]
    sales = queries.sales_base(spark, small_dir).limit(0)
    pagos = queries._tables(spark, small_dir).pagos_recibidos
    stored = history.store_ledger_snapshots(sales, pagos, days, str(tmp_path / "ledgers"))
    rows = history.history_from_snapshots(stored, days).orderBy("snapshot_date").collect()
    assert [tuple(r) for r in rows] == [(d, 0, 0, 0, 0) for d in days]


def test_snapshots_of_many_days_shuffle_sales_once(spark, small_dir):
    """A day's ledger comes from sales that have met their payments, without another shuffle."""
    from datetime import date

    from saldo.plans import history
    from saldo.workspace import materialize

    tables = queries._tables(spark, small_dir)
    sales, day = queries.sales_base(spark, small_dir), date(2025, 6, 30)
    paid = history.paid_by_contract_until(tables.pagos_recibidos, [date(2025, 1, 31), day, date(2025, 7, 31)])
    got = history.ledger_on(materialize(sales.join(paid, "codigo_proforma", "left"), "joined"), day)
    keyed = tables.pagos_recibidos.where("to_date(registrado_en) <= '2025-06-30'")
    expected = contract_ledger(sales, paid_by_contract(keyed))
    assert norm_rows(map(tuple, got.collect())) == norm_rows(map(tuple, expected.collect()))
    assert "Exchange" not in _plan(got) and "Generate" not in _plan(got)


def test_merges_share_a_written_sales_base(spark, small_dir, monkeypatch):
    """Each merge joins the sales; their own joins are done once, before the first."""
    from saldo.plans import history

    given = []

    class Store(history.LedgerStore):
        def __init__(self, spark, root, sales):
            given.append(sales)
            super().__init__(spark, root, sales)

    monkeypatch.setattr(history, "LedgerStore", Store)
    merged = history.incremental_ledger_merge(spark, small_dir)
    assert "Join" not in _plan(given[0])
    assert norm_rows(map(tuple, merged.collect())) == norm_rows(map(tuple, queries.contract_ledger(spark, small_dir).collect()))
