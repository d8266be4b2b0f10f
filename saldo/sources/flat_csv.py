"""The flat instalment export as headed CSV.

Columns are found by their names in the header, in any order, and a missing one is an
error; the files of a folder share one header.  Every column is read as text, so
identifiers keep their leading zeros; then the amount becomes ``decimal(18,2)`` and the due
date a ``yyyy-MM-dd`` date, unreadable values NULL.  Empty fields are NULL; any other text is kept exactly, white space
included.  One large file is read by many tasks, quoted line breaks or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.dates import iso_date
from saldo.functions.money import MONEY
from saldo.sources.csv_records import csv_records
from saldo.sources.schemas import CUOTAS_PLANAS

READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def read_flat_instalments_csv(spark: SparkSession, path: str) -> DataFrame:
    header = spark.read.options(header="true", encoding="UTF-8", **READ_OPTIONS).csv(path).columns
    names = [name.lower() for name in header]
    missing = [f.name for f in CUOTAS_PLANAS.fields if f.name not in names]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    fields = F.from_csv("record", ", ".join(f"_{i} string" for i in range(len(names))), READ_OPTIONS)
    raw = csv_records(spark, path).select("is_first", fields.alias("fields"))
    own_header = F.array(*[F.lower(F.ltrim(F.col(f"fields._{i}"), F.lit("\ufeff"))) for i in range(len(names))])
    is_header = F.when(own_header == F.array(*map(F.lit, names)), True).otherwise(F.raise_error(F.lit(f"the files in {path} have different headers")).cast("boolean"))
    raw = raw.where(~F.when(F.col("is_first"), is_header).otherwise(False))
    text = {f.name: F.nullif(F.col(f"fields._{names.index(f.name)}"), F.lit("")) for f in CUOTAS_PLANAS.fields}
    return raw.select(
        text["estado"].alias("estado"),
        text["codigo_proforma"].alias("codigo_proforma"),
        text["tipo"].alias("tipo"),
        text["monto_programado"].try_cast(MONEY).alias("monto_programado"),
        iso_date(text["fecha_vcto"]).alias("fecha_vcto"),
        text["nombres_cliente"].alias("nombres_cliente"),
        text["apellidos_cliente"].alias("apellidos_cliente"),
        text["documento_cliente"].alias("documento_cliente"),
    )
