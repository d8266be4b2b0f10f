"""Ledger history: day-over-day changes, dated snapshots and incremental merges.

All three rebuild the contract ledger "as known at the end of day D": from only
the payment rows keyed (``registrado_en``, UTC) on or before D.  Day-over-day changes
also take sales back to the state they had then.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.functions.dates import as_date, payment_date, utc_date
from saldo.functions.money import MONEY, sum_money, zero
from saldo.operators.ledger import LEDGER_COLUMNS, contract_ledger, derive_contract_debt
from saldo.operators.payments import contract_level_payments, paid_by_contract
from saldo.operators.sales import SALES_BASE_COLUMNS, sales_base
from saldo.sources import sinks
from saldo.sources.tables import SourceTables
from saldo.workspace import materialize, new_work_dir

DEFAULT_DAY = _dt.date(2026, 6, 30)


def month_ends(first: str = "2025-01", last: str = "2026-12") -> list[_dt.date]:
    """Last day of each month from ``first`` to ``last`` (``yyyy-MM``), inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - _dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def _keyed_contract_payments(pagos: DataFrame) -> DataFrame:
    """Contract-level payments with a contract code and a keying day."""
    return (
        contract_level_payments(pagos)
        .where(F.col("codigo_proforma").isNotNull() & F.col("registrado_en").isNotNull())
        .withColumn("_keyed_on", utc_date("registrado_en"))
    )


def paid_by_contract_until(pagos: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Contract-level paid totals as they grew: a row per contract whose array ``pagado`` has
    the totals at the end of each of ``days`` on which they were others than before.

    Each payment is assigned to the first requested day on or after its keying day, and
    what each contract has on these days is added up in their order.
    """
    day_list = F.array(*[F.lit(d) for d in sorted(set(days))])
    keyed = _keyed_contract_payments(pagos).withColumn(
        "_day", F.try_element_at(F.filter(day_list, lambda d: d >= F.col("_keyed_on")), F.lit(1))
    )
    per_day = (
        keyed.where(F.col("_day").isNotNull())
        .groupBy("codigo_proforma", "_day")
        .agg(
            F.sum("monto_pagado").alias("_total"),
            F.count("monto_pagado").alias("_n"),
            F.max(payment_date("fecha_pago")).alias("_last"),
        )
    )
    until = Window.partitionBy("codigo_proforma").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    totals = F.struct(
        F.col("_day").alias("dia"),
        F.coalesce(F.sum("_total").over(until), F.lit(0)).cast(MONEY).alias("total_pagado"),
        F.sum("_n").over(until).cast("bigint").alias("n_pagos"),
        F.max("_last").over(until).alias("fecha_ultimo_pago"),
    )
    known = per_day.select("codigo_proforma", totals.alias("_known"))
    return known.groupBy("codigo_proforma").agg(F.sort_array(F.collect_list("_known")).alias("pagado"))


def ledger_on(sales: DataFrame, day: _dt.date) -> DataFrame:
    """The contract ledger at the end of ``day``, from sales with the array ``pagado`` of
    :func:`paid_by_contract_until`."""
    known = F.try_element_at(F.filter("pagado", lambda p: p["dia"] <= F.lit(day)), F.lit(-1))
    df = sales.withColumn("_known", known).withColumns(
        {
            "total_pagado": F.coalesce("_known.total_pagado", zero()).cast(MONEY),
            "n_pagos": F.coalesce("_known.n_pagos", F.lit(0)).cast("bigint"),
            "fecha_ultimo_pago": F.col("_known.fecha_ultimo_pago"),
        }
    )
    return derive_contract_debt(df).select(*LEDGER_COLUMNS)


def procesos_as_of(procesos: DataFrame, cambios: DataFrame, day: _dt.date) -> DataFrame:
    """Commercial steps with the state they had at the end of ``day`` (UTC): what the first
    later change replaced, or today's state without one."""
    later = (
        cambios.where(utc_date("cambiado_en") > F.lit(day))
        .groupBy(F.col("id_proceso").alias("_id"))
        .agg(F.min(F.struct("cambiado_en", "id_cambio", "estado_anterior")).alias("_change"))
    )
    then = F.when(F.col("_id").isNull(), F.col("estado")).otherwise(F.col("_change.estado_anterior"))
    return procesos.join(later, procesos["id_proceso"] == later["_id"], "left").withColumn("estado", then).select(*procesos.columns)


def ledger_as_of(tables: SourceTables, day: _dt.date) -> DataFrame:
    """The contract ledger at the end of ``day``: sales deeded by then, in the state of then,
    and payments keyed by then."""
    procesos = procesos_as_of(tables.procesos, tables.cambios_estado, day)
    sales = sales_base(procesos, tables.clientes, tables.unidades, tables.proyectos).where(F.col("fecha_minuta") <= F.lit(day))
    return contract_ledger(sales, paid_by_contract(tables.pagos_recibidos.where(utc_date("registrado_en") <= F.lit(day))))


def day_over_day_changes(tables: SourceTables, day: _dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Contracts whose debt or paid total differs between the ledger at the end of ``day``
    and at the end of the day before, with the kind of change."""
    today = as_date(day)
    yesterday = today - _dt.timedelta(days=1)
    both = (
        ledger_as_of(tables, yesterday)
        .withColumn("snapshot_date", F.lit(yesterday))
        .unionByName(ledger_as_of(tables, today).withColumn("snapshot_date", F.lit(today)))
        .where(F.col("codigo_proforma").isNotNull())
    )
    is_today = F.col("snapshot_date") == F.lit(today)

    def on(day_flag: Column, column: str) -> Column:
        return F.sum(F.when(day_flag, F.col(column))).cast(MONEY)

    per_contract = both.groupBy("codigo_proforma").agg(
        on(~is_today, "deuda_pendiente").alias("deuda_ayer"),
        on(is_today, "deuda_pendiente").alias("deuda_hoy"),
        on(~is_today, "total_pagado").alias("pagado_ayer"),
        on(is_today, "total_pagado").alias("pagado_hoy"),
    )
    changed = ~(
        F.col("deuda_ayer").eqNullSafe(F.col("deuda_hoy")) & F.col("pagado_ayer").eqNullSafe(F.col("pagado_hoy"))
    )
    cambio = (
        F.when(F.col("deuda_ayer").isNull(), F.lit("alta"))
        .when(F.col("deuda_hoy").isNull(), F.lit("baja"))
        .when((F.col("deuda_ayer") == 0) & (F.col("deuda_hoy") > 0), F.lit("nuevo_deudor"))
        .when(F.col("pagado_hoy") > F.col("pagado_ayer"), F.lit("pago_recibido"))
        .otherwise(F.lit("otro"))
    )
    return per_contract.where(changed).withColumn("cambio", cambio)


def store_ledger_snapshots(sales: DataFrame, pagos: DataFrame, days: list[_dt.date], root: str) -> DataFrame:
    """Write the ledger of each day as its own ``snapshot_date`` partition, replacing only
    the days written, and return the stored table.  Sales meet their payments once for all
    days, so that only the days' ledgers themselves grow with the number of days."""
    paid = paid_by_contract_until(pagos, days)
    joined = materialize(sales.join(paid, "codigo_proforma", "left"), "sales-with-payments")
    for day in sorted(set(days)):
        sinks.write_snapshot(ledger_on(joined, day), root, day)
    schema = ledger_on(joined, days[0]).withColumn("snapshot_date", F.lit(days[0])).schema
    return sinks.read_snapshots(sales.sparkSession, root, schema)


def history_from_snapshots(snapshots: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Total debt and payments of each day; zeros for a day whose ledger has no rows."""
    stored = (
        snapshots.where(F.col("snapshot_date").isin(*[F.lit(d) for d in days]))
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("ventas"),
            sum_money("deuda_pendiente").alias("deuda_total"),
            sum_money("total_pagado").alias("pagado_total"),
            F.count_if(F.col("deuda_pendiente") > 0).alias("ventas_con_deuda"),
        )
    )
    asked = snapshots.sparkSession.createDataFrame([(d,) for d in sorted(set(days))], "snapshot_date date")
    return asked.join(stored, "snapshot_date", "left").na.fill(0)


def _load(spark: SparkSession, tables_dir: str):
    from saldo.queries import load_sales_base

    t = SourceTables(spark, tables_dir)
    return load_sales_base(t), t.pagos_recibidos


def day_over_day_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_over_day_changes(SourceTables(spark, tables_dir))


def ledger_history(spark: SparkSession, tables_dir: str, days: list | None = None) -> DataFrame:
    """Store month-end ledger snapshots, then trace debt over them."""
    days = sorted({as_date(d) for d in (days or month_ends())})
    sales, pagos = _load(spark, tables_dir)
    root = new_work_dir(spark, "ledger-history")
    return history_from_snapshots(store_ledger_snapshots(sales, pagos, days, root), days)


# -- incremental merge ------------------------------------------------------------------

FOLD_AFTER = 30


def _summed(totals: DataFrame, *keys: str) -> DataFrame:
    """Partial paid totals added up."""
    return totals.groupBy(*keys).agg(
        sum_money("total_pagado").alias("total_pagado"),
        F.sum("n_pagos").cast("bigint").alias("n_pagos"),
        F.max("fecha_ultimo_pago").alias("fecha_ultimo_pago"),
    )


class LedgerStore:
    """A stored contract ledger kept current by merging payment batches.

    Layout under ``root``:

    * ``totals/merge=<id>`` -- contract-level partial totals per batch and contract;
    * ``ledger/merge=<id>`` -- ledger rows of the contracts that the merge changed, with the
      merge's number; the first merge writes all contracts;
    * ``applied`` -- the commit log: each merged batch id with its merge id.

    A merge writes only what changes: the partial totals of the batches not yet applied, and
    new ledger rows of the contracts that they paid.  It then commits by appending its batch
    ids to the log.  Readers take each contract's rows from its latest committed merge.
    Folders without a commit are ignored, so a merge stopped part-way and run again counts
    every payment once, and a batch offered twice is skipped.

    When more than ``fold_after`` merges have been committed, the next one first folds them:
    one folder of per-contract sums and one of current ledger rows replace theirs, which the
    table ``folds`` records.  So reads touch a bounded number of folders however many days have
    been merged.
    """

    def __init__(self, spark: SparkSession, root: str, sales: DataFrame, fold_after: int = FOLD_AFTER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sales = sales
        self.fold_after = fold_after

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str) -> DataFrame | None:
        return sinks.read_if_written(self.spark, self._path(name))

    def _committed_merges(self) -> list[str]:
        """Folders in force: committed merges and folds, minus folded ones."""
        log = self._read("applied")
        merges = set() if log is None else {r["merge_id"] for r in log.select("merge_id").distinct().collect()}
        folds = self._read("folds")
        if folds is not None:
            rows = folds.collect()
            merges |= {r["fold_id"] for r in rows}
            merges -= {r["folded"] for r in rows}
        return sorted(merges)

    def _committed(self, name: str, merges: list[str]) -> DataFrame:
        return self._read(name).where(F.col("merge").isin(*merges))

    def _current_rows(self, merges: list[str]) -> DataFrame:
        """Each contract's ledger rows of its latest merge; sales without a contract code never
        change."""
        rows = self._committed("ledger", merges)
        latest = rows.groupBy(F.col("codigo_proforma").alias("_codigo")).agg(F.max("numero").alias("_numero"))
        same = rows["codigo_proforma"].eqNullSafe(latest["_codigo"]) & (rows["numero"] == latest["_numero"])
        return rows.join(latest, same, "left_semi")

    def fold(self) -> None:
        """Replace the committed folders by one of sums and one of current ledger rows."""
        merges = self._committed_merges()
        if len(merges) < 2:
            return
        fold_id = f"fold-{uuid.uuid4().hex}"
        sums = _summed(self._committed("totals", merges), "codigo_proforma").withColumn("batch", F.lit(fold_id))
        sums.write.parquet(self._path(f"totals/merge={fold_id}"))
        self._current_rows(merges).drop("merge").write.parquet(self._path(f"ledger/merge={fold_id}"))
        self.spark.createDataFrame([(fold_id, m) for m in merges], "fold_id string, folded string").coalesce(1).write.mode(
            "append"
        ).parquet(self._path("folds"))

    def merge(self, payments: DataFrame, batch: Column | str) -> None:
        """Merge every batch of ``payments`` (batch id from ``batch``) not yet applied."""
        if len(self._committed_merges()) > self.fold_after:
            self.fold()
        committed = self._committed_merges()
        batch_col = F.col(batch) if isinstance(batch, str) else batch
        keyed = payments.withColumn("batch", batch_col.cast("string"))
        log = self._read("applied")
        if log is not None:
            keyed = keyed.join(log.select("batch").distinct(), "batch", "left_anti")
        merge_id = f"m-{uuid.uuid4().hex}"
        pending_path = self._path(f"pending/merge={merge_id}")
        keyed.select("batch").distinct().write.parquet(pending_path)
        pending = self.spark.read.parquet(pending_path)
        if committed and pending.isEmpty():
            return
        partial = contract_level_payments(keyed).where(F.col("codigo_proforma").isNotNull()).groupBy("batch", "codigo_proforma").agg(
            sum_money("monto_pagado").alias("total_pagado"),
            F.count("monto_pagado").alias("n_pagos"),
            F.max(payment_date("fecha_pago")).alias("fecha_ultimo_pago"),
        )
        partial.write.parquet(self._path(f"totals/merge={merge_id}"))
        self._write_changed(committed, merge_id)
        pending.withColumns({"merge_id": F.lit(merge_id), "aplicado_en": F.current_timestamp()}).write.mode("append").parquet(
            self._path("applied")
        )

    def _write_changed(self, committed: list[str], merge_id: str) -> None:
        """New ledger rows of the contracts that the merge paid; of all contracts the first time."""
        totals, sales, number = self._committed("totals", [*committed, merge_id]), self.sales, 1
        if committed:
            changed = self.spark.read.parquet(self._path(f"totals/merge={merge_id}")).select("codigo_proforma").distinct()
            totals, sales = (x.join(changed, "codigo_proforma", "left_semi") for x in (totals, sales))
            number += self._committed("ledger", committed).agg(F.max("numero")).first()[0] or 0
        ledger = contract_ledger(sales.select(*SALES_BASE_COLUMNS), _summed(totals, "codigo_proforma"))
        ledger.withColumn("numero", F.lit(number).cast("bigint")).write.parquet(self._path(f"ledger/merge={merge_id}"))

    def ledger(self) -> DataFrame:
        return self._current_rows(self._committed_merges()).select(*LEDGER_COLUMNS)


def incremental_ledger_merge(
    spark: SparkSession, tables_dir: str, offer_limits=("2023-01-01", "2025-01-01", None)
) -> DataFrame:
    """Merge the payments sheet in daily batches (UTC keying day), in date order:
    each merge offers every batch keyed before its limit (``None``: all), so batches
    merged earlier are offered again and skipped.  Returns the stored ledger."""
    sales, pagos = _load(spark, tables_dir)
    # Every merge joins the sales, so they are computed once.
    store = LedgerStore(spark, new_work_dir(spark, "ledger-store"), materialize(sales, "sales"))
    batch_day = F.coalesce(utc_date("registrado_en").cast("string"), F.lit("sin_fecha"))
    for limit in offer_limits:
        offered = pagos if limit is None else pagos.where(utc_date("registrado_en") < F.lit(as_date(limit)))
        store.merge(offered, batch_day)
    return store.ledger()
