"""The daily collections run.

Stages, each audited:

1. ``extract_redshift_ventas`` -- build the sales base from the warehouse tables and
   write the sales extract.
2. ``extract_excel_pagos`` -- write the payments sheet as read, only its headers
   stripped and lower-cased; a sheet without contract code or amount fails the run
   after its audit row is written.
3. ``transform_cobranzas`` -- conform the written sheet, build and write the contract
   ledger, and the item ledger (empty when no item-tagged payment exists).
4. ``report_summary`` -- write the summary record and the top ten debts.
5. ``snapshot`` (optional) -- replace the as-of day of the ledger snapshot table.

Each run writes new versions of its outputs, which become current together when the last
stage has ended.  So a run that stops anywhere leaves all earlier outputs readable, and one
that is started again ends with the outputs of a clean run; the audit table keeps both
attempts.  A resumable run also keeps the stages that an earlier run has finished with the
same parameters and the same rows in their tables.  Each stage reads its inputs back from the
previous stage's written output, which cuts the lineage: a lost executor recomputes from
files, not from the sources.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saldo.functions.dates import as_date
from saldo.functions.labels import payment_level
from saldo.functions.money import zero
from saldo.operators import ledger as ledger_ops
from saldo.operators import payments as payment_ops
from saldo.operators import reports
from saldo.operators.sales import DEFAULT_CUTOFF, sales_base
from saldo.plans.audit import AuditLog
from saldo.plans.ingest import ingest_payment_workbooks
from saldo.plans.publications import Publications, fingerprint
from saldo.sources import sinks
from saldo.sources.tables import SourceTables
from saldo.workspace import materialize, new_work_dir

OUTPUTS = {
    "sales": "extract_ventas",
    "payments": "extract_pagos",
    "ledger": "cobranzas_report",
    "items": "cobranzas_items_report",
    "summary": "cobranzas_summary",
    "top": "cobranzas_top10",
}

SALES_TABLES = ("procesos", "clientes", "unidades", "proyectos")
#: Stages in order: the method that runs each, its outputs, and the tables that it depends on.
STAGES = {
    "extract_redshift_ventas": ("extract_sales", ("sales",), SALES_TABLES),
    "extract_excel_pagos": ("extract_payments", ("payments",), ("pagos_recibidos",)),
    "transform_cobranzas": ("build_ledgers", ("ledger", "items"), (*SALES_TABLES, "pagos_recibidos")),
    "report_summary": ("report", ("summary", "top"), (*SALES_TABLES, "pagos_recibidos")),
}


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name if "://" in root or root.startswith("file:") else os.path.join(root, name)


def write_summary(ledger: DataFrame, summary_path: str, top_path: str, audit: AuditLog) -> None:
    """Write the formatted total debt and number of indebted sales as a record, and the ten
    largest debts as a table in their order."""
    with audit.stage("report_summary") as st:
        sinks.write_json_record(reports.summary_record(ledger), summary_path)
        obs = Observation("top")
        top = reports.collections_summary(ledger, 10).observe(obs, F.count(F.lit(1)).alias("rows"))
        sinks.write_parquet(top.coalesce(1), top_path)
        st.record(top_rows=obs.get["rows"], path=summary_path)


class DailyRun:
    """One daily run over a folder of source tables, writing under ``out_root``.

    ``payments`` replaces the ``pagos_recibidos`` table as the payments sheet (for
    example a sheet read from workbooks); ``sales`` replaces the built sales base
    (for example the result of caller-supplied SQL).  With ``resumable`` every stage leaves a
    fingerprint of its tables and parameters, and is skipped if the last resumable run that
    finished it left the same.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        out_root: str,
        cutoff: _dt.date = DEFAULT_CUTOFF,
        project: str | None = None,
        as_of: _dt.date | str | None = None,
        snapshot: bool = False,
        payments: DataFrame | None = None,
        sales: DataFrame | None = None,
        resumable: bool = False,
    ):
        self.spark = spark
        self.tables = SourceTables(spark, tables_dir)
        self.out_root = out_root
        self.cutoff = cutoff
        self.project = project
        self.as_of = as_date(as_of)
        self.snapshot = snapshot
        self.payments = payments
        self.sales = sales
        self.resumable = resumable
        self.audit = AuditLog(spark, _join(out_root, "audit"))
        self.versions = Publications(spark, out_root)
        self.actions: dict[str, str] = {}
        self._new: dict[str, str] = {}
        self._marks: dict[str, str] = {}
        self.item_payments_found: bool | None = None
        self.half_tagged_rows: int | None = None

    def path(self, output: str) -> str:
        """Where this run has written an output; otherwise its current version."""
        return self.versions.path(self._new.get(output) or self.versions.current()[output])

    def _new_path(self, output: str, folder: str | None = None) -> str:
        self._new[output] = self.versions.new_place(folder or OUTPUTS[output])
        return self.path(output)

    def publish(self) -> None:
        """Makes everything that this run has written current, in one step."""
        self.versions.publish(self._new)
        self._new = {}

    # -- stages ------------------------------------------------------------------

    def extract_sales(self) -> None:
        with self.audit.stage("extract_redshift_ventas") as st:
            t = self.tables
            sales = self.sales
            if sales is None:
                sales = sales_base(t.procesos, t.clientes, t.unidades, t.proyectos, self.cutoff, self.project)
            obs = Observation("sales")
            sinks.write_parquet(sales.observe(obs, F.count(F.lit(1)).alias("rows")), self._new_path("sales"))
            st.record(rows=obs.get["rows"], columns=list(sales.columns), path=self.path("sales"))

    def extract_payments(self) -> None:
        with self.audit.stage("extract_excel_pagos") as st:
            sheet = self.payments if self.payments is not None else self.tables.pagos_recibidos
            missing = payment_ops.missing_required_columns(sheet)
            if missing:
                st.record(rows=sheet.count(), missing_required_columns=missing)
                raise payment_ops.MissingColumnsError(missing)
            obs = Observation("payments")
            as_read = payment_ops.with_normal_headers(sheet).observe(obs, F.count(F.lit(1)).alias("rows"))
            sinks.write_parquet(as_read, self._new_path("payments"))
            self.item_payments_found = self.half_tagged_rows = None
            st.record(rows=obs.get["rows"], missing_required_columns=[], path=self.path("payments"))

    def _written(self, output: str) -> DataFrame:
        return self.spark.read.parquet(self.path(output))

    def _written_payments(self) -> DataFrame:
        return payment_ops.conform_payment_sheet(self._written("payments"))

    def _payment_facts(self) -> None:
        """Half-tagged row count and item-payment presence from the written sheet."""
        if self.item_payments_found is None:
            level = payment_level("tipo_item", "codigo_item")
            row = self._written_payments().agg(
                F.count_if(level == "ninguno").alias("ninguno"), F.count_if(level == "item").alias("item")
            ).first()
            self.half_tagged_rows = row["ninguno"]
            self.item_payments_found = row["item"] > 0

    def build_ledgers(self) -> None:
        with self.audit.stage("transform_cobranzas") as st:
            self._payment_facts()
            sales = self._written("sales")
            pagos = self._written_payments()
            ledger = ledger_ops.contract_ledger(sales, payment_ops.paid_by_contract(pagos))
            obs = Observation("ledger")
            observed = ledger.observe(
                obs,
                F.count(F.lit(1)).alias("rows_out"),
                F.coalesce(F.sum("deuda_pendiente"), zero()).alias("deuda_total"),
                F.count_if(F.col("deuda_pendiente") > 0).alias("ventas_con_deuda"),
                F.coalesce(F.max("deuda_pendiente"), zero()).alias("top_deuda_max"),
            )
            sinks.write_parquet(observed, self._new_path("ledger"))
            items = ledger_ops.item_ledger(sales, payment_ops.paid_by_item(pagos))
            # Written empty without item payments, so that no earlier run's rows stay.
            sinks.write_parquet(items if self.item_payments_found else items.limit(0), self._new_path("items"))
            m = obs.get
            st.record(
                rows_out=m["rows_out"],
                deuda_total=m["deuda_total"],
                ventas_con_deuda=m["ventas_con_deuda"],
                top_deuda_max=m["top_deuda_max"],
                filas_ninguno=self.half_tagged_rows,
                item_report_generated=bool(self.item_payments_found),
                path=self.path("ledger"),
            )

    def report(self) -> None:
        write_summary(self._written("ledger"), self._new_path("summary"), self._new_path("top"), self.audit)

    def take_snapshot(self) -> None:
        with self.audit.stage("snapshot") as st:
            ledger = self._written("ledger")
            obs = Observation("snapshot")
            day = f"snapshot_date={self.as_of.isoformat()}"
            sinks.write_parquet(ledger.observe(obs, F.count(F.lit(1)).alias("rows")), self._new_path(day, f"snapshots/{day}"))
            st.record(snapshot_date=self.as_of.isoformat(), rows=obs.get["rows"])

    def snapshots(self) -> DataFrame:
        """The current version of each snapshot day as one table with ``snapshot_date``."""
        places = [place for name, place in self.versions.current().items() if name.startswith("snapshot_date=")]
        reader = self.spark.read.option("basePath", self.versions.path("snapshots"))
        return reader.parquet(*map(self.versions.path, places)).drop("version")

    def _fingerprint(self, tables: tuple[str, ...]) -> str:
        """Of the parameters and the rows of some tables, each read once a run."""
        given = {"pagos_recibidos": self.payments, "procesos": self.sales}
        for name in tables:
            if name not in self._marks:
                self._marks[name] = fingerprint(getattr(self.tables, name) if given.get(name) is None else given[name])
        return repr([str(self.cutoff), self.project, str(self.as_of), *(self._marks[name] for name in tables)])

    def run_stage(self, stage: str) -> None:
        method, outputs, tables = STAGES[stage]
        if self.resumable:
            mark = self._fingerprint(tables)
            before, places = self.versions.finished(stage)
            if mark == before:
                self._new |= places
                self.actions[stage] = "omitida"
                return
        getattr(self, method)()
        if self.resumable:
            self.versions.finish(stage, mark, {name: self._new[name] for name in outputs})
        self.actions[stage] = "ejecutada"

    def run(self) -> DataFrame:
        """All stages in order, then their outputs become current; returns the written
        contract ledger."""
        for stage in STAGES:
            self.run_stage(stage)
        if self.snapshot:
            self.take_snapshot()
        self.publish()
        return self._written("ledger")


def run_daily_collections(spark: SparkSession, tables_dir: str, out_root: str, **params) -> DataFrame:
    return DailyRun(spark, tables_dir, out_root, **params).run()


def read_output(spark: SparkSession, out_root: str, output: str) -> DataFrame:
    """The current version of an output (a key of ``OUTPUTS``) of the daily run."""
    versions = Publications(spark, out_root)
    path = versions.path(versions.current()[output])
    return spark.read.json(path) if output == "summary" else spark.read.parquet(path)


def daily_collections_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run with default parameters into a fresh folder; the written
    contract ledger."""
    return run_daily_collections(spark, tables_dir, new_work_dir(spark, "daily-run"))


def collections_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the summary of the contract ledger into a fresh folder; the ten largest debts."""
    from saldo.queries import contract_ledger

    out_root = new_work_dir(spark, "summary")
    ledger = materialize(contract_ledger(spark, tables_dir), "ledger")
    top_path = _join(out_root, OUTPUTS["top"])
    write_summary(ledger, _join(out_root, OUTPUTS["summary"]), top_path, AuditLog(spark, _join(out_root, "audit")))
    return spark.read.parquet(top_path)


def collections_from_workbooks(spark: SparkSession, tables_dir: str, workbooks: str, out_root: str, **params) -> DataFrame:
    """The daily run with the payments of a folder of workbooks; stops before any output is
    replaced when a workbook lacks a required column."""
    audit = AuditLog(spark, _join(out_root, "audit"))
    payments = ingest_payment_workbooks(spark, workbooks, new_work_dir(spark, "workbook-rows"), audit)
    return run_daily_collections(spark, tables_dir, out_root, payments=payments, **params)


def stage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit rows of one daily run with default parameters."""
    run = DailyRun(spark, tables_dir, new_work_dir(spark, "daily-run"))
    run.run()
    return run.audit.read()


def snapshot_contract_ledger(
    spark: SparkSession, tables_dir: str, days=("2026-06-29", "2026-06-30", "2026-06-30")
) -> DataFrame:
    """Run the ledger snapshot for each day in order (a day may repeat) and return
    the snapshot table read as one table."""
    out_root = new_work_dir(spark, "snapshots")
    first = DailyRun(spark, tables_dir, out_root)
    first.extract_sales()
    first.extract_payments()
    first.build_ledgers()
    first.publish()
    for day in days:
        run = DailyRun(spark, tables_dir, out_root, as_of=day, snapshot=True)
        run.take_snapshot()
        run.publish()
    return first.snapshots()


def export_ledgers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job, export its ledgers and extracts as headed CSV, and return
    the contract ledger read back from CSV with its own schema."""
    from saldo.plans.publish import export_run_csv

    root = new_work_dir(spark, "csv-export")
    run = DailyRun(spark, tables_dir, _join(root, "run"))
    ledger = run.run()
    outputs = {name: run.path(name) for name in ("sales", "payments", "ledger", "items", "top")}
    exported = export_run_csv(spark, outputs, _join(root, "csv"))
    return sinks.read_csv(spark, exported["ledger"], ledger.schema)
