"""Reading the source tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.sources.schemas import TABLES


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One source table, ``<tables_dir>/<name>.parquet``, read with its declared
    schema: no footer scan to infer it, and only the columns a query uses are read."""
    return spark.read.schema(TABLES[name]).parquet(os.path.join(tables_dir, f"{name}.parquet"))


class SourceTables:
    """Lazy access to the source tables of one folder, e.g. ``tables.procesos``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        frames = self.__dict__.setdefault("_frames", {})
        if name not in frames:
            frames[name] = read_table(self.spark, self.tables_dir, name)
        return frames[name]

    def register_views(self, names=None) -> None:
        """Register tables as temporary views under their own names."""
        for name in names or TABLES:
            getattr(self, name).createOrReplaceTempView(name)
