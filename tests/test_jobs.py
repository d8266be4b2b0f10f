"""Jobs that write: the daily run and its audit, the incremental merge, streaming."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo import queries
from saldo.operators.payments import MissingColumnsError
from saldo.plans.daily_run import STAGES, DailyRun, read_output
from saldo.plans.history import LedgerStore, ledger_history
from saldo.sources.schemas import PAGOS_RECIBIDOS
from saldo.sources.tables import SourceTables
from saldo.streaming import payments as sp
from tests.compare import norm_rows

D = Decimal


def _same(a, b):
    return norm_rows(map(tuple, a.collect())) == norm_rows(map(tuple, b.collect()))


def test_daily_run_refuses_sheet_without_amount_after_auditing(spark, small_dir, tmp_path):
    sheet = SourceTables(spark, small_dir).pagos_recibidos.drop("monto_pagado")
    run = DailyRun(spark, small_dir, str(tmp_path / "out"), payments=sheet)
    run.extract_sales()
    with pytest.raises(MissingColumnsError, match="monto_pagado"):
        run.extract_payments()
    audit = {r["etapa"]: r["metricas"] for r in run.audit.read().collect()}
    assert audit["extract_excel_pagos"]["missing_required_columns"] == "monto_pagado"
    assert int(audit["extract_excel_pagos"]["rows"]) == sheet.count()


def test_rerun_of_a_day_gives_the_same_outputs(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    first = DailyRun(spark, small_dir, out, as_of="2026-06-30", snapshot=True).run()
    expected = sorted(map(tuple, first.collect()), key=str)
    stopped = DailyRun(spark, small_dir, out, as_of="2026-06-30", snapshot=True)
    stopped.extract_sales()
    again = DailyRun(spark, small_dir, out, as_of="2026-06-30", snapshot=True)
    assert sorted(map(tuple, again.run().collect()), key=str) == expected
    assert again.snapshots().count() == len(expected)
    stages = [r["etapa"] for r in again.audit.read().collect()]
    assert stages.count("extract_redshift_ventas") == 3 and stages.count("snapshot") == 2


def test_merge_twice_changes_nothing(spark, small_dir, tmp_path):
    t = SourceTables(spark, small_dir)
    sales = queries.load_sales_base(t)
    store = LedgerStore(spark, str(tmp_path / "store"), sales)
    day = F.date_format("registrado_en", "yyyy-MM")
    store.merge(t.pagos_recibidos.where(F.year("registrado_en") < 2024), day)
    once = store.ledger()
    snapshot = sorted(map(tuple, once.collect()), key=str)
    store.merge(t.pagos_recibidos.where(F.year("registrado_en") < 2024), day)
    assert sorted(map(tuple, store.ledger().collect()), key=str) == snapshot
    store.merge(t.pagos_recibidos, day)
    assert _same(store.ledger(), queries.contract_ledger(spark, small_dir).where(F.lit(True)))


def test_merges_with_folding_equal_the_ledger(spark, small_dir, tmp_path):
    t = SourceTables(spark, small_dir)
    store = LedgerStore(spark, str(tmp_path / "store"), queries.load_sales_base(t), fold_after=2)
    year = F.year("registrado_en").cast("string")
    for limit in (2021, 2022, 2023, 2024, 2025):
        store.merge(t.pagos_recibidos.where(F.year("registrado_en") < limit), year)
    assert any(m.startswith("fold-") for m in store._committed_merges())
    store.merge(t.pagos_recibidos, F.coalesce(year, F.lit("sin_fecha")))
    assert _same(store.ledger(), queries.contract_ledger(spark, small_dir))


def test_ledger_history_paid_never_drops_without_reversals(spark, small_dir):
    rows = ledger_history(spark, small_dir).orderBy("snapshot_date").collect()
    assert len(rows) == 24
    assert all(a["ventas"] == b["ventas"] for a, b in zip(rows, rows[1:]))


def _stream_source(spark, pagos, folder, n):
    pagos.repartitionByRange(n, "registrado_en").sortWithinPartitions("registrado_en").write.parquet(folder)
    for i, f in enumerate(sorted(glob.glob(os.path.join(folder, "part-*.parquet")))):
        os.utime(f, (1_000_000 + i, 1_000_000 + i))


def test_streaming_totals_equal_batch_totals(spark, small_dir, tmp_path):
    pagos = SourceTables(spark, small_dir).pagos_recibidos
    src = str(tmp_path / "src")
    _stream_source(spark, pagos, src, 4)
    sink, chk = str(tmp_path / "sink"), str(tmp_path / "chk")
    sp.start_paid_by_contract(sp.payment_stream(spark, src), sink, chk).awaitTermination()
    assert _same(sp.read_paid_by_contract(spark, sink), queries.paid_by_contract(spark, small_dir))
    # A restart with nothing new leaves the sink as it is.
    sp.start_paid_by_contract(sp.payment_stream(spark, src), sink, chk).awaitTermination()
    assert _same(sp.read_paid_by_contract(spark, sink), queries.paid_by_contract(spark, small_dir))


@pytest.mark.parametrize("full_every", [2, 3])
def test_streaming_ledger_with_full_batches(spark, small_dir, tmp_path, full_every):
    t = SourceTables(spark, small_dir)
    sales_path = str(tmp_path / "sales")
    queries.load_sales_base(t).write.parquet(sales_path)
    src = str(tmp_path / "src")
    _stream_source(spark, t.pagos_recibidos, src, 7)
    ledger_dir, chk = str(tmp_path / "ledger"), str(tmp_path / "chk")
    sp.start_contract_ledger(
        sp.payment_stream(spark, src), spark.read.parquet(sales_path), ledger_dir, chk, full_every=full_every
    ).awaitTermination()
    assert os.path.isdir(os.path.join(ledger_dir, "_full"))
    assert _same(sp.read_contract_ledger(spark, ledger_dir), queries.contract_ledger(spark, small_dir))


def test_streaming_ledger_shuffles_only_the_totals_of_a_batch(spark, tmp_path, monkeypatch):
    """Contracts and payments are made up for the test."""
    code, plans = F.concat(F.lit("PF"), F.col("id") % 100).alias("codigo_proforma"), []
    spark.range(100).select(code).write.parquet(str(tmp_path / "sales"))
    values = {"codigo_proforma": code, "monto_pagado": F.lit(1), "registrado_en": F.timestamp_seconds("id")}
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PAGOS_RECIBIDOS]
    _stream_source(spark, spark.range(1000).select(*columns), str(tmp_path / "src"), 3)

    def ledger(sales, paid):
        plans.append(sales._jdf.queryExecution().executedPlan().toString())
        return sales

    monkeypatch.setattr(sp, "contract_ledger", ledger)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stream, sales = sp.payment_stream(spark, str(tmp_path / "src")), spark.read.parquet(str(tmp_path / "sales"))
        sp.start_contract_ledger(stream, sales, str(tmp_path / "ledger"), str(tmp_path / "chk")).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The first batch is planned before the sales are dealt out.
    assert [plan.count("ENSURE_REQUIREMENTS") for plan in plans[2:]] == [1, 1]


def test_streaming_dedup_keeps_case_and_space_variants(spark, tmp_path):
    from saldo.sources.schemas import PAGOS_RECIBIDOS

    ts = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
    base = ("PF1", "1", "U", None, None, "2024-01-01", D("1.00"), "PEN", "t", "r", None, ts)
    variant = ("pf1",) + base[1:]
    spaced = ("PF1 ",) + base[1:]
    df = spark.createDataFrame([base, base, variant, spaced, base], PAGOS_RECIBIDOS)
    src = str(tmp_path / "src")
    df.coalesce(1).write.parquet(src)
    sink, chk = str(tmp_path / "sink"), str(tmp_path / "chk")
    sp.start_payment_dedup(sp.payment_stream(spark, src), sink, chk).awaitTermination()
    assert sorted(r["codigo_proforma"] for r in sp.read_parquet_sink(spark, sink).collect()) == ["PF1", "PF1 ", "pf1"]


def test_streaming_dedup_keeps_seen_rows_on_disk(spark, tmp_path):
    """Payments made up for the test: each stands twice, in different files."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    values = {"codigo_proforma": F.concat(F.lit("PF"), F.col("id") % 50)}
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PAGOS_RECIBIDOS]
    src, sink, chk = (str(tmp_path / name) for name in ("src", "sink", "chk"))
    spark.range(0, 100, numPartitions=2).select(*columns).write.parquet(src)
    query = sp.start_payment_dedup(sp.payment_stream(spark, src), sink, chk)
    assert spark.conf.get(provider, None) is None
    query.awaitTermination()
    assert sp.read_parquet_sink(spark, sink).count() == 50
    metrics = query.recentProgress[0]["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in metrics)


def test_command_line_daily_run(spark, small_dir, tmp_path):
    from saldo import jobs

    out = str(tmp_path / "cli")
    jobs.main(["daily", "--tables", small_dir, "--out", out, "--as-of", "2026-06-30", "--snapshot"])
    assert read_output(spark, out, "ledger").count() == queries.contract_ledger(spark, small_dir).count()
    assert os.path.isdir(out + "/snapshots/snapshot_date=2026-06-30")


def test_command_line_pseudonymise_reads_salt_from_file(spark, small_dir, tmp_path):
    from saldo import jobs

    salt_file = tmp_path / "salt"
    salt_file.write_text("made-up-test-salt\n")
    out = str(tmp_path / "anon")
    jobs.main(["pseudonymise", "--tables", small_dir, "--out", out, "--salt-file", str(salt_file)])
    written = spark.read.parquet(out + "/cuentas_por_cobrar_anon")
    assert written.count() == queries.pseudonymised_receivables(spark, small_dir, "made-up-test-salt").count()


def test_audit_metrics_agree_with_reports(spark, small_dir, tmp_path):
    from saldo.operators.payments import payment_levels
    from saldo.operators.reports import portfolio_kpis

    run = DailyRun(spark, small_dir, str(tmp_path / "out"), as_of="2026-06-30")
    ledger = run.run()
    audit = {r["etapa"]: r for r in run.audit.read().collect()}
    assert set(audit) == {"extract_redshift_ventas", "extract_excel_pagos", "transform_cobranzas", "report_summary"}
    assert all(r["fin"] >= r["inicio"] for r in audit.values())
    sales_m = audit["extract_redshift_ventas"]["metricas"]
    assert sales_m["columns"] == ",".join(queries.sales_base(spark, small_dir).columns)
    kpis = portfolio_kpis(ledger).first()
    m = audit["transform_cobranzas"]["metricas"]
    assert int(m["rows_out"]) == kpis["rows_out"] and int(m["ventas_con_deuda"]) == kpis["ventas_con_deuda"]
    assert m["deuda_total"] == f"{kpis['deuda_total']:.2f}" and m["top_deuda_max"] == f"{kpis['top_deuda_max']:.2f}"
    levels = {r["nivel"]: r["filas"] for r in payment_levels(SourceTables(spark, small_dir).pagos_recibidos).collect()}
    assert int(m["filas_ninguno"]) == levels["ninguno"]
    assert m["item_report_generated"] == ("true" if levels["item"] > 0 else "false")
    assert audit["extract_excel_pagos"]["metricas"]["missing_required_columns"] == ""


def test_run_without_item_payments_leaves_no_earlier_item_rows(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    sheet = SourceTables(spark, small_dir).pagos_recibidos
    first = DailyRun(spark, small_dir, out)
    first.run()
    assert spark.read.parquet(first.path("items")).count() > 0
    assert _same(spark.read.parquet(first.path("payments")), sheet), "the extract holds the sheet as read"
    DailyRun(spark, small_dir, out, payments=sheet.where("tipo_item IS NULL").drop("codigo_item")).run()
    assert spark.read.parquet(first.path("items")).count() == 0


def test_workbooks_without_required_columns_are_refused_by_name(spark, small_dir, tmp_path):
    from saldo.plans.daily_run import collections_from_workbooks
    from saldo.plans.ingest import WorkbookColumnsError
    from tests.test_sources import PAGOS_SHEET, _workbook

    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    # Made-up sheets: one lacks the amount and the contract code.
    (folder / "bueno.xlsx").write_bytes(_workbook({"pagos": PAGOS_SHEET}, ["codigo_proforma", "tipo_item", "PF1", "PF2"]))
    (folder / "malo.xlsx").write_bytes(_workbook({"pagos": '<row r="1"><c r="A1" t="str"><v>moneda</v></c></row>'}, []))
    with pytest.raises(WorkbookColumnsError, match="malo.xlsx: codigo_proforma,monto_pagado") as refused:
        collections_from_workbooks(spark, small_dir, str(folder), out)
    assert len(refused.value.missing) == 1
    assert os.listdir(out) == ["audit"]
    books = [r["metricas"] for r in spark.read.parquet(out + "/audit").where("etapa = 'libro_pagos'").collect()]
    assert {m["archivo"].rsplit("/", 1)[1]: m["columnas_faltantes"] for m in books} == {"bueno.xlsx": "", "malo.xlsx": "codigo_proforma,monto_pagado"}


@pytest.mark.parametrize("stages", range(1, len(STAGES) + 1))
def test_stopped_run_leaves_all_earlier_outputs(spark, small_dir, tmp_path, stages):
    """The second run sees no payments and stops after some stages."""
    out = str(tmp_path / "out")
    DailyRun(spark, small_dir, out, as_of="2026-06-29", snapshot=True).run()
    names = ("sales", "payments", "ledger", "items", "summary", "top")
    before = {name: read_output(spark, out, name).collect() for name in names}
    assert len(before["ledger"]) > 0
    sheet = SourceTables(spark, small_dir).pagos_recibidos.limit(0)
    stopped = DailyRun(spark, small_dir, out, as_of="2026-06-29", snapshot=True, payments=sheet, project="Ninguno")
    for stage in list(STAGES)[:stages]:
        stopped.run_stage(stage)
    if stages == len(STAGES):
        stopped.take_snapshot()
    assert {name: read_output(spark, out, name).collect() for name in names} == before
    assert stopped.snapshots().count() == len(before["ledger"])
    stopped.publish()
    assert read_output(spark, out, "sales").count() == 0


def test_resumed_run_redoes_only_what_changed(spark, small_dir, tmp_path):
    out, sheet = str(tmp_path / "out"), SourceTables(spark, small_dir).pagos_recibidos
    run = lambda payments, **more: DailyRun(spark, small_dir, out, as_of="2026-06-30", payments=payments, resumable=True, **more)
    first = run(sheet)
    first.run_stage("extract_redshift_ventas")
    second = run(sheet.orderBy("monto_pagado"))
    assert _same(second.run(), queries.contract_ledger(spark, small_dir))
    assert list(second.actions.values()) == ["omitida", "ejecutada", "ejecutada", "ejecutada"]
    once = run(sheet.unionByName(sheet.limit(1)))
    once.run()
    assert list(once.actions.values()) == ["omitida", "ejecutada", "ejecutada", "ejecutada"]
    back = run(sheet)
    assert _same(back.run(), queries.contract_ledger(spark, small_dir)), "only the last finished run counts"
    assert back.actions["extract_excel_pagos"] == "ejecutada"
    other = run(sheet, project="Ninguno")
    assert other.run().count() == 0 and "omitida" not in other.actions.values()


def test_small_batch_writes_only_its_own_contracts(spark, small_dir, tmp_path):
    t = SourceTables(spark, small_dir)
    store = LedgerStore(spark, str(tmp_path / "store"), queries.load_sales_base(t))
    day = F.coalesce(F.to_date("registrado_en").cast("string"), F.lit("sin_fecha"))
    last = t.pagos_recibidos.agg(F.max(day)).first()[0]
    days = [r[0] for r in t.pagos_recibidos.select(day).distinct().orderBy(F.desc(day)).limit(4).collect()]
    store.merge(t.pagos_recibidos.where(~day.isin(days)), day)
    before = {r["merge"] for r in spark.read.parquet(store.root + "/ledger").select("merge").distinct().collect()}
    store.merge(t.pagos_recibidos, day)
    written = spark.read.parquet(store.root + "/ledger").where(~F.col("merge").isin(*before))
    paid = {r[0] for r in t.pagos_recibidos.where(day.isin(days)).select("codigo_proforma").distinct().collect()}
    assert last in days and 0 < written.count() < store.ledger().count() / 2
    assert {r[0] for r in written.select("codigo_proforma").collect()} <= paid
    assert _same(store.ledger(), queries.contract_ledger(spark, small_dir))
