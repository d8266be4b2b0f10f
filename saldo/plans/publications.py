"""Outputs that become current together, and stages that needn't run again.

A run writes every output into a folder of its own.  When all are complete, one row that names
them is appended to a small table, and only then do readers see them, all at once.  A run that
stops before that leaves the earlier outputs as they are.  Old versions stay on disk for readers
that still use them; deleting those is up to a retention job.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.sources import sinks

_PUBLISHED = "numero long, publicado_en timestamp, salidas map<string, string>"
_FINISHED = "etapa string, terminada_en timestamp, huella string, salidas map<string, string>"


def fingerprint(df: DataFrame) -> str:
    """Tells tables with other rows apart, whatever their order; repeated rows count."""
    hashed = [F.xxhash64(F.lit(seed), *df.columns) for seed in (1, 2)]
    sums = [F.sum(h.cast("decimal(38,0)")) for h in hashed]
    return ":".join(map(str, [",".join(df.columns), *df.agg(F.count(F.lit(1)), *sums).first()]))


class Publications:
    """The versions of a job's outputs under one folder.  Outputs are named by their place
    below it, so the folder can be moved."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_place(self, output: str) -> str:
        """A place for a new version of an output, which no reader sees yet."""
        return f"{output}/version={uuid.uuid4().hex[:12]}"

    def path(self, place: str) -> str:
        return f"{self.root}/{place}"

    def _last(self):
        log = sinks.read_if_written(self.spark, self.path("publicaciones"), _PUBLISHED)
        return log and log.orderBy(F.desc("numero"), F.desc("publicado_en")).first()

    def current(self) -> dict[str, str]:
        """The place of each output's current version."""
        last = self._last()
        return dict(last["salidas"]) if last else {}

    def publish(self, outputs: dict[str, str]) -> None:
        """Makes the given versions current in one step; other outputs stay as they are."""
        last = self._last()
        number, before = (last["numero"], dict(last["salidas"])) if last else (0, {})
        self._append("publicaciones", (number + 1, _dt.datetime.now(_dt.timezone.utc), before | outputs), _PUBLISHED)

    def finished(self, stage: str) -> tuple[str | None, dict[str, str]]:
        """The fingerprint and outputs of the last resumable run that finished the stage."""
        log = sinks.read_if_written(self.spark, self.path("etapas"), _FINISHED)
        last = log and log.where(F.col("etapa") == stage).orderBy(F.desc("terminada_en")).first()
        return (last["huella"], dict(last["salidas"])) if last else (None, {})

    def finish(self, stage: str, mark: str, outputs: dict[str, str]) -> None:
        self._append("etapas", (stage, _dt.datetime.now(_dt.timezone.utc), mark, outputs), _FINISHED)

    def _append(self, table: str, row: tuple, schema: str) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(self.path(table))
