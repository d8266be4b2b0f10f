"""The audit table: one row per stage of a run with its start, finish and metrics.

Rows are appended, so the attempts of a restarted run are all kept.  Metrics are
names mapped to text; no salt or personal data belongs in them.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType, TimestampType

AUDIT_SCHEMA = StructType(
    [
        StructField("etapa", StringType(), False),
        StructField("inicio", TimestampType(), False),
        StructField("fin", TimestampType(), False),
        StructField("metricas", MapType(StringType(), StringType()), True),
    ]
)


def metric_text(value) -> str:
    """Counts as plain integers, money with two decimals, flags as true/false."""
    if value is None:
        return ""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, Decimal):
        return f"{value.quantize(Decimal('0.01'))}"
    if isinstance(value, (list, tuple)):
        return ",".join(str(v) for v in value)
    return str(value)


class Stage:
    """Metrics of one running stage."""

    def __init__(self, name: str):
        self.name = name
        self.metrics: dict[str, str] = {}
        self.started = _dt.datetime.now(_dt.timezone.utc)

    def record(self, **metrics) -> None:
        for key, value in metrics.items():
            self.metrics[key] = metric_text(value)


class AuditLog:
    """Appends stage rows to the audit table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextlib.contextmanager
    def stage(self, name: str):
        """Time a stage; its row is appended even when the stage fails."""
        st = Stage(name)
        try:
            yield st
        finally:
            self.append(st)

    def append(self, st: Stage) -> None:
        finished = _dt.datetime.now(_dt.timezone.utc)
        row = (st.name, st.started, max(finished, st.started), dict(st.metrics))
        self.spark.createDataFrame([row], AUDIT_SCHEMA).write.mode("append").parquet(self.path)

    def append_each(self, name: str, rows: DataFrame, started: _dt.datetime) -> None:
        """One audit row for each of ``rows``, its columns as metrics, written in parallel."""
        metrics = F.create_map(*[x for c in rows.columns for x in (F.lit(c), F.col(c).cast("string"))])
        rows.select(
            F.lit(name).alias("etapa"), F.lit(started).alias("inicio"), F.current_timestamp().alias("fin"), metrics.alias("metricas")
        ).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)
