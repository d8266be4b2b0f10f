"""Writers for extracts, ledgers, records and snapshots.

Outputs are replaced, never appended (the audit table and other days' snapshots
excepted).  Spark's commit protocol stages task files under ``_temporary`` and
publishes them at job commit, so a stopped write leaves no readable partial output.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Written CSV: standard double-quote escaping, untouched values, NULL as an empty
# field and empty text as a quoted empty string.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

# Reading it back: an unquoted empty field is NULL, a quoted empty field is "".
# The stand-in NULL marker below never occurs in written files; it only makes the
# reader keep the two cases apart.
_NULL_MARKER = "\u0000null\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


#: Takes about a third less room than Spark's default for these tables.
PARQUET_COMPRESSION = "zstd"


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace ``path`` with the rows of ``df``; write errors propagate."""
    df.write.mode("overwrite").parquet(path, compression=PARQUET_COMPRESSION)


def read_if_written(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` before anything is written there."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with a folder of headed CSV part files."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its own schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a small record (one or a few rows) as JSON, keeping NULL fields."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def snapshot_path(root: str, day: _dt.date) -> str:
    return f"{root.rstrip('/')}/snapshot_date={day.isoformat()}"


def write_snapshot(df: DataFrame, root: str, day: _dt.date) -> None:
    """Replace one day of a snapshot table, even with an empty result, leaving the
    other days untouched.  The day's folder is written directly: a dynamic partition
    overwrite would keep the old day when the new result is empty."""
    df.write.mode("overwrite").parquet(snapshot_path(root, day))


def read_snapshots(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """All days of a snapshot table as one table with a ``snapshot_date`` column.  With a
    ``schema`` a table that holds no day yet reads as empty."""
    reader = spark.read.option("basePath", root)
    return (reader.schema(schema) if schema else reader).parquet(root)
