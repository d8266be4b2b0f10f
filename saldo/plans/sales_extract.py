"""Sales extract from caller-supplied SQL text.

The text runs over the source tables registered as temporary views under their own
names, with the cut-off date and project passed as bound parameters (never spliced
into the text).  The shipped text, ``sales_base_query.sql``, yields the sales base
ordered by deed date; other texts return whatever they select.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saldo.operators.sales import DEFAULT_CUTOFF
from saldo.plans.audit import AuditLog
from saldo.sources import sinks
from saldo.sources.tables import SourceTables
from saldo.workspace import new_work_dir

SOURCE_TABLES = ("procesos", "clientes", "unidades", "proyectos")
SHIPPED_SQL = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sales_base_query.sql")


def read_sql_text(path: str = SHIPPED_SQL) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def sales_from_sql(
    spark: SparkSession,
    tables_dir: str,
    sql_text: str | None = None,
    cutoff: _dt.date = DEFAULT_CUTOFF,
    project: str | None = None,
) -> DataFrame:
    """Run the SQL text with ``:cutoff`` and ``:project`` bound."""
    SourceTables(spark, tables_dir).register_views(SOURCE_TABLES)
    text = sql_text if sql_text is not None else read_sql_text()
    args = {}
    if ":cutoff" in text:
        args["cutoff"] = cutoff
    if ":project" in text:
        args["project"] = project
    return spark.sql(text, args=args)


def extract_sales_with_sql(
    spark: SparkSession,
    tables_dir: str,
    out_path: str,
    audit: AuditLog,
    sql_path: str = SHIPPED_SQL,
    cutoff: _dt.date = DEFAULT_CUTOFF,
    project: str | None = None,
) -> DataFrame:
    """Read the SQL text from a file, write its result as the sales extract and
    record the row count and column list in the audit table."""
    with audit.stage("extract_redshift_ventas") as st:
        sales = sales_from_sql(spark, tables_dir, read_sql_text(sql_path), cutoff, project)
        obs = Observation("sql_sales")
        sinks.write_parquet(sales.observe(obs, F.count(F.lit(1)).alias("rows")), out_path)
        st.record(rows=obs.get["rows"], columns=list(sales.columns), path=out_path)
    return sales


def sales_extract_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped SQL with default parameters, written as an audited extract; the
    rows in deed-date order."""
    work = new_work_dir(spark, "sales-sql")
    audit = AuditLog(spark, work + "/audit")
    return extract_sales_with_sql(spark, tables_dir, work + "/extract_ventas", audit)
