"""Audited loading of payment sheets: workbooks, and conforming of any sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators.payments import MissingColumnsError, conform_payment_sheet, missing_required_columns
from saldo.plans.audit import AuditLog
from saldo.sources import sinks
from saldo.sources.workbooks import read_workbook_rows, sheet_rows, workbook_counts


class WorkbookColumnsError(ValueError):
    """Workbooks lack required columns."""

    def __init__(self, missing: dict[str, str]):
        self.missing = missing
        super().__init__("missing required columns: " + "; ".join(f"{path}: {columns}" for path, columns in missing.items()))


def ingest_payment_workbooks(spark: SparkSession, folder: str, out_path: str, audit: AuditLog) -> DataFrame:
    """Load every ``pagos`` sheet of a folder of workbooks into one payments table.

    The decoded rows are written once.  Each workbook gets an audit row ``libro_pagos`` with
    its rows and missing columns; then workbooks without a required column are refused,
    all of them by name.
    """
    with audit.stage("extract_excel_pagos") as st:
        sinks.write_parquet(read_workbook_rows(spark, folder), out_path)
        written = spark.read.parquet(out_path)
        per_file = workbook_counts(written)
        audit.append_each("libro_pagos", per_file, st.started)
        refused = F.col("columnas_faltantes") != ""
        totals = per_file.agg(F.count(F.lit(1)).alias("files"), F.sum("filas").alias("rows"), F.count_if(refused).alias("refused")).first()
        st.record(files=totals["files"], rows=totals["rows"] or 0, refused=totals["refused"])
        if totals["refused"]:
            raise WorkbookColumnsError({r["archivo"]: r["columnas_faltantes"] for r in per_file.where(refused).orderBy("archivo").toLocalIterator()})
    return conform_payment_sheet(sheet_rows(written))


def validate_payment_sheet(sheet: DataFrame, audit: AuditLog | None = None) -> DataFrame:
    """Conform a sheet's headers and columns; refuse one without contract code or
    amount after recording its row count and missing columns."""
    missing = missing_required_columns(sheet)
    if audit is not None:
        with audit.stage("extract_excel_pagos") as st:
            st.record(rows=sheet.count(), missing_required_columns=missing)
    if missing:
        raise MissingColumnsError(missing)
    return conform_payment_sheet(sheet)
