"""A changelog table fed by micro-batches: each batch's updated rows go to their own
``batch_id=<n>`` folder, and the current table is, per key, the row of the latest
batch that touched it.

Writing a batch replaces its folder, so a micro-batch that Spark replays after a
failure rewrites the same rows instead of adding them again.

Every ``full_every`` batches the batch folder holds the whole current table instead
of the changed rows, and a marker row records it under ``_full``.  Readers start at
the latest full batch, so reading costs one full table plus the batches since,
however long the stream has run.  Older folders are left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.sources.sinks import write_parquet

DEFAULT_FULL_EVERY = 50


class Changelog:
    def __init__(self, path: str, keys: list[str], full_every: int = DEFAULT_FULL_EVERY):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.full_every = full_every

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _full_marker_path(self) -> str:
        return f"{self.path}/_full"

    def _latest_full(self, spark: SparkSession) -> int | None:
        try:
            row = spark.read.parquet(self._full_marker_path()).agg(F.max("batch_id")).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        return row[0]

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        if self.full_every and batch_id > 0 and batch_id % self.full_every == 0:
            # The whole current table, this batch's rows winning, becomes this batch.
            current = self._current(spark, before=batch_id)
            if current is not None:
                cond = [current[k].eqNullSafe(rows[k]) for k in self.keys]
                untouched = current.join(rows.select(*self.keys), cond, "left_anti")
                full = untouched.select(*rows.columns).unionByName(rows)
                write_parquet(full, self.batch_path(batch_id))
                spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(
                    self._full_marker_path()
                )
                return
        write_parquet(rows, self.batch_path(batch_id))

    def _log(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        try:
            log = spark.read.option("basePath", self.path).parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        start = self._latest_full(spark)
        if before is not None:
            log = log.where(F.col("batch_id") < before)
            if start is not None and start >= before:
                start = None
        if start is not None:
            log = log.where(F.col("batch_id") >= start)
        return log

    def _current(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        log = self._log(spark, before)
        if log is None:
            return None
        keys = self.keys
        latest = log.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(F.max("batch_id").alias("_latest"))
        cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col("batch_id") == F.col("_latest")]
        joined = log.join(latest, cond, "inner")
        return joined.select(*[c for c in log.columns if c != "batch_id"])

    def current(self, spark: SparkSession) -> DataFrame:
        """For each key, the rows written by the latest batch that touched it.

        The latest batch per key is found with a partial aggregation, then joined
        back, so a key touched by every batch is still combined map-side.
        """
        current = self._current(spark)
        if current is None:
            raise FileNotFoundError(self.path)
        return current
