"""Master data: one record per person, and units that were sold twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.text import blank_to_null, strip_ws
from saldo.operators.running import running_totals
from saldo.operators.sales import ACTIVE_STATE, closed_sales


def client_master(clientes: DataFrame) -> DataFrame:
    """Every client registration with its master record, the lowest id of the same person.

    Registrations with one document are one person.  One without a document joins the person of
    its name if all documents under that name are one; else it stands alone.
    """
    text = {c: F.lower(blank_to_null(c)) for c in ("documento", "nombres", "apellidos")}
    rows = clientes.select("id", *[x.alias(c) for c, x in text.items()])
    named = rows.where("documento is not null and nombres is not null and apellidos is not null").groupBy("nombres", "apellidos")
    known = named.agg(F.min("documento").alias("_first"), F.max("documento").alias("_last")).where("_first = _last").drop("_last")
    open_rows = rows.where("documento is null").join(known, ["nombres", "apellidos"], "left")
    people = rows.where("documento is not null").select("id", "documento", F.lit("documento").alias("regla")).unionByName(
        open_rows.select("id", F.col("_first").alias("documento"), F.when(F.col("_first").isNull(), "ninguna").otherwise("nombre").alias("regla"))
    )
    masters = people.where("documento is not null").groupBy("documento").agg(F.min("id").alias("_id"), F.count("*").alias("_n"))
    return people.join(masters, "documento", "left").select(
        "id", F.coalesce("_id", "id").alias("id_maestro"), F.coalesce("_n", F.lit(1)).cast("bigint").alias("registros"), "regla"
    )


def double_sold_units(procesos: DataFrame) -> DataFrame:
    """Units that two or more contracts with active signed sales hold, a row per contract, in
    order of the deed date."""
    sales = closed_sales(procesos).where((F.col("estado") == ACTIVE_STATE) & F.col("codigo_proforma").isNotNull())
    listed = F.concat(F.array("codigo_unidad"), F.coalesce(F.split("unidades_adicionales_raw", ","), F.array().cast("array<string>")))
    held = sales.select("codigo_proforma", "fecha_minuta", F.explode(listed).alias("codigo_unidad")).withColumn("codigo_unidad", strip_ws("codigo_unidad"))
    held = held.where("codigo_unidad != ''").groupBy("codigo_unidad", "codigo_proforma").agg(F.min("fecha_minuta").alias("fecha_minuta"))
    several = held.groupBy("codigo_unidad").agg(F.count("*").alias("contratos")).where("contratos > 1")
    place = running_totals(held.join(several, "codigo_unidad"), ["codigo_unidad"], [F.col("fecha_minuta"), F.col("codigo_proforma")], {"puesto": F.lit(1)})
    return place.select(
        "codigo_unidad", "codigo_proforma", "fecha_minuta", "contratos", F.col("puesto").cast("bigint")
    )
