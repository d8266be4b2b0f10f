"""The payments sheet: conforming, levels, paid totals and sheet-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import month_start, payment_date
from saldo.functions.labels import PAYMENT_LEVELS, payment_level
from saldo.functions.money import MONEY, sum_money
from saldo.functions.text import is_blank, norm_label, strip_ws
from saldo.sources.schemas import PAGOS_RECIBIDOS, SHEET_COLUMNS, SHEET_REQUIRED

PAYMENT_COLUMNS = tuple(f.name for f in PAGOS_RECIBIDOS.fields)


class MissingColumnsError(ValueError):
    """A payments sheet lacks required columns."""

    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__("payments sheet is missing required columns: " + ", ".join(self.missing))


def normalise_header(name: str) -> str:
    return name.strip().lower()


def missing_required_columns(df: DataFrame) -> list[str]:
    present = {normalise_header(c) for c in df.columns}
    return sorted(c for c in SHEET_REQUIRED if c not in present)


def with_normal_headers(df: DataFrame) -> DataFrame:
    """The sheet as read, its headers stripped and lower-cased; of equal ones the first stays."""
    by_name = {}
    for c in df.columns:
        by_name.setdefault(normalise_header(c), c)
    return df.select([F.col(f"`{c}`").alias(name) for name, c in by_name.items()])


def conform_payment_sheet(df: DataFrame) -> DataFrame:
    """Strip and lower-case headers and return the eleven sheet columns.

    Raises :class:`MissingColumnsError` naming, in sorted order, every missing
    required column.  Absent optional columns are NULL; if either item tag is absent
    both are NULL, so a sheet without tags is read as contract-level payments.
    The amount becomes ``decimal(18,2)``, unreadable values NULL; other values are
    unchanged.
    """
    missing = missing_required_columns(df)
    if missing:
        raise MissingColumnsError(missing)
    by_name = {}
    for c in df.columns:
        by_name.setdefault(normalise_header(c), c)
    tags_present = "tipo_item" in by_name and "codigo_item" in by_name
    cols = []
    for name in SHEET_COLUMNS:
        source = by_name.get(name)
        if source is None or (name in ("tipo_item", "codigo_item") and not tags_present):
            value = F.lit(None)
        elif name == "monto_pagado":
            value = F.col(f"`{source}`").try_cast(MONEY)
        else:
            value = F.col(f"`{source}`").cast("string")
        dtype = MONEY if name == "monto_pagado" else "string"
        cols.append(value.cast(dtype).alias(name))
    return df.select(cols)


def contract_level_payments(pagos: DataFrame) -> DataFrame:
    """Rows whose item type and item code are both blank."""
    return pagos.where(is_blank("tipo_item") & is_blank("codigo_item"))


def item_level_payments(pagos: DataFrame) -> DataFrame:
    """Rows whose item type and code are both non-blank, with normalised tags:
    ``tipo_norm`` stripped and lower-cased, ``codigo_norm`` stripped."""
    return pagos.where(~is_blank("tipo_item") & ~is_blank("codigo_item")).withColumns(
        {"tipo_norm": norm_label("tipo_item"), "codigo_norm": strip_ws("codigo_item")}
    )


def _paid_measures():
    return [
        sum_money("monto_pagado").alias("total_pagado"),
        F.count("monto_pagado").alias("n_pagos"),
        F.max(payment_date("fecha_pago")).alias("fecha_ultimo_pago"),
    ]


def paid_by_contract(pagos: DataFrame) -> DataFrame:
    """Contract-level paid total, count of amounts and latest payment date per
    contract code as keyed (no trimming or case folding)."""
    return (
        contract_level_payments(pagos)
        .where(F.col("codigo_proforma").isNotNull())
        .groupBy("codigo_proforma")
        .agg(*_paid_measures())
    )


def paid_by_item(pagos: DataFrame) -> DataFrame:
    """Item-tagged paid totals per contract, normalised item type and item code."""
    return (
        item_level_payments(pagos)
        .where(F.col("codigo_proforma").isNotNull())
        .groupBy(
            "codigo_proforma",
            F.col("tipo_norm").alias("tipo_item"),
            F.col("codigo_norm").alias("codigo_item"),
        )
        .agg(*_paid_measures())
    )


def _stack_labels(one_row: DataFrame, label: str, labels: tuple, measures: dict) -> DataFrame:
    """Turn a one-row frame of ``<measure>_<i>`` columns into one row per label."""
    structs = [
        F.struct(F.lit(lab).alias(label), *[F.col(f"{m}_{i}").alias(m) for m in measures])
        for i, lab in enumerate(labels)
    ]
    out = one_row.select(F.inline(F.array(*structs)))
    return out.select(label, *[F.col(m).cast(t).alias(m) for m, t in measures.items()])


def conditional_totals(df: DataFrame, label_col, label: str, labels: tuple, measures: dict) -> DataFrame:
    """Exactly one row per label, empty labels included, in one aggregation pass.

    ``measures`` maps an output name to ``(kind, column, type)`` with kind ``count``
    (rows), ``count_if`` (rows where the column is true), ``sum`` (0 when none) or
    ``max``.
    """
    aggs = []
    types = {}
    for i, lab in enumerate(labels):
        hit = label_col == F.lit(lab)
        for name, (kind, column, dtype) in measures.items():
            types[name] = dtype
            if kind == "count":
                a = F.count_if(hit)
            elif kind == "count_if":
                a = F.count_if(hit & F.coalesce(column, F.lit(False)))
            elif kind == "sum":
                a = F.coalesce(F.sum(F.when(hit, column)), F.lit(0))
            elif kind == "max":
                a = F.max(F.when(hit, column))
            else:
                raise ValueError(kind)
            aggs.append(a.alias(f"{name}_{i}"))
    return _stack_labels(df.agg(*aggs), label, labels, types)


def payment_levels(pagos: DataFrame) -> DataFrame:
    """Rows, amount and rows without amount per level: contract, item, half-tagged."""
    return conditional_totals(
        pagos,
        payment_level("tipo_item", "codigo_item"),
        "nivel",
        PAYMENT_LEVELS,
        {
            "filas": ("count", None, "bigint"),
            "monto": ("sum", F.col("monto_pagado"), MONEY),
            "filas_sin_monto": ("count_if", F.col("monto_pagado").isNull(), "bigint"),
        },
    )


def collections_by_month(pagos: DataFrame) -> DataFrame:
    """Cash collected per payment month and level; unreadable dates are left out."""
    return (
        pagos.withColumn("_dia", payment_date("fecha_pago"))
        .where(F.col("_dia").isNotNull())
        .groupBy(month_start("_dia").alias("mes"), payment_level("tipo_item", "codigo_item").alias("nivel"))
        .agg(F.count(F.lit(1)).alias("pagos"), sum_money("monto_pagado").alias("monto"))
    )


def payments_by_currency_method(pagos: DataFrame) -> DataFrame:
    """Rows and amount per currency and payment method as keyed."""
    return pagos.groupBy("moneda", "metodo_pago").agg(
        F.count(F.lit(1)).alias("filas"), sum_money("monto_pagado").alias("monto")
    )


def repeated_payments(pagos: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) seen twice or more."""
    cols = list(PAYMENT_COLUMNS)
    return (
        pagos.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("veces"))
        .where(F.col("veces") >= 2)
    )


def quarantine_reason():
    """First failed check of a payment row, NULL when it passes them all."""
    unreadable_date = F.col("fecha_pago").isNotNull() & payment_date("fecha_pago").isNull()
    half_tagged = is_blank("tipo_item") != is_blank("codigo_item")
    return (
        F.when(F.col("monto_pagado").isNull(), F.lit("monto_nulo"))
        .when(is_blank("codigo_proforma"), F.lit("sin_contrato"))
        .when(unreadable_date, F.lit("fecha_invalida"))
        .when(half_tagged, F.lit("medio_etiquetado"))
    )


QUARANTINE_REASONS = ("monto_nulo", "sin_contrato", "fecha_invalida", "medio_etiquetado")


def payment_quarantine(pagos: DataFrame) -> DataFrame:
    """Suspect payment rows with the first check they fail; ledgers still use them."""
    return pagos.withColumn("motivo", quarantine_reason()).where(F.col("motivo").isNotNull())
