"""Publishing jobs: the pseudonymised receivables extract, the payment quarantine
table and CSV exports of the ledgers and extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saldo.functions.hashing import require_salt
from saldo.operators import payments as payment_ops
from saldo.operators.privacy import pseudonymised_receivables, receivables_kpis
from saldo.plans.audit import AuditLog
from saldo.sources import sinks


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def publish_pseudonymised_receivables(
    spark: SparkSession, cuotas_planas: DataFrame, out_root: str, salt: str | None
) -> DataFrame:
    """Write the pseudonymised receivables as headed CSV and as Parquet, their KPI
    record as JSON (NULL fields kept), and a run row with start and finish instants
    in ``<out_root>/audit``.  Fails, naming the salt, when it is missing or empty.
    The salt is not written anywhere.  Returns the rows read back from Parquet."""
    salt = require_salt(salt)
    audit = AuditLog(spark, _join(out_root, "audit"))
    with audit.stage("pseudonymised_receivables") as st:
        rows = pseudonymised_receivables(cuotas_planas, salt)
        parquet_path = _join(out_root, "cuentas_por_cobrar_anon")
        obs = Observation("pseudonymised")
        sinks.write_parquet(rows.observe(obs, F.count(F.lit(1)).alias("rows")), parquet_path)
        written = spark.read.parquet(parquet_path)
        sinks.write_csv(written, _join(out_root, "cuentas_por_cobrar_anon_csv"))
        sinks.write_json_record(receivables_kpis(written), _join(out_root, "kpis"))
        st.record(rows=obs.get["rows"], columns=list(written.columns))
    return written


def quarantine_payments(spark: SparkSession, pagos: DataFrame, out_path: str, audit: AuditLog) -> DataFrame:
    """Write the suspect payment rows to a quarantine table and record the count
    per reason in the audit table; the ledgers keep using every row."""
    flagged = payment_ops.payment_quarantine(pagos)
    obs = Observation("quarantine")
    counts = [F.count_if(F.col("motivo") == m).alias(m) for m in payment_ops.QUARANTINE_REASONS]
    with audit.stage("payment_quarantine") as st:
        sinks.write_parquet(flagged.observe(obs, F.count(F.lit(1)).alias("rows"), *counts), out_path)
        st.record(**obs.get)
    return spark.read.parquet(out_path)


def export_run_csv(spark: SparkSession, run_outputs: dict[str, str], csv_root: str) -> dict[str, str]:
    """Write each Parquet output of a run (name -> path) as a CSV folder under
    ``csv_root``, replacing previous exports; returns name -> CSV folder."""
    written = {}
    for name, path in run_outputs.items():
        target = _join(csv_root, name)
        sinks.write_csv(spark.read.parquet(path), target)
        written[name] = target
    return written
