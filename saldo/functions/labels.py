"""Business labels: collection priority, item codes, payment levels, ageing buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.functions.text import col_of, is_blank, norm_label

# Collection priority by outstanding debt, right-closed bins:
# 0 -> sin_deuda, (0, 5000] -> baja, (5000, 20000] -> media, above -> alta.
PRIORITY_LABELS = ("sin_deuda", "baja", "media", "alta")
PRIORITY_LIMITS = (0, 5000, 20000)

# Purchase bundles of a sale, by the add-ons it carries.
BUNDLE_LABELS = (
    "departamento solo",
    "depa + estacionamiento",
    "depa + deposito",
    "depa + estacionamiento + deposito",
)

# Item types of the item ledger.
ITEM_TYPES = ("departamento", "estacionamiento", "deposito")

# Levels of a payment-sheet row by its item tags.
PAYMENT_LEVELS = ("contrato", "item", "ninguno")

# Overdue buckets of the ageing report.
AGING_BUCKETS = ("al_dia", "1-30", "31-60", "61-90", "91+", "sin_vencimiento")

# Instalment states that are still to be collected.
OPEN_INSTALMENT_STATES = ("pendiente", "por_cobrar")


def priority_bucket(debt: Column | str, limits: tuple = PRIORITY_LIMITS) -> Column:
    """Collection priority of a non-negative debt; NULL debt gives NULL."""
    d = col_of(debt)
    zero, low, mid = limits
    return (
        F.when(d <= zero, F.lit(PRIORITY_LABELS[0]))
        .when(d <= low, F.lit(PRIORITY_LABELS[1]))
        .when(d <= mid, F.lit(PRIORITY_LABELS[2]))
        .when(d > mid, F.lit(PRIORITY_LABELS[3]))
    )


def bundle_label(has_parking: Column, has_storage: Column) -> Column:
    return (
        F.when(has_parking & has_storage, F.lit(BUNDLE_LABELS[3]))
        .when(has_parking, F.lit(BUNDLE_LABELS[1]))
        .when(has_storage, F.lit(BUNDLE_LABELS[2]))
        .otherwise(F.lit(BUNDLE_LABELS[0]))
    )


def item_code_parking_or_other(tipo: Column | str) -> Column:
    """Receivables item code: exactly ``estacionamiento`` is ``EST``, anything else
    (NULL and other spellings included) is ``DEP``."""
    return F.when(col_of(tipo) == "estacionamiento", F.lit("EST")).otherwise(F.lit("DEP"))


def item_code_three_way(tipo: Column | str) -> Column:
    """Pseudonymised-extract item code from a stripped, lower-cased type:
    parking ``EST``, storage ``DEP``, anything else ``DEPTO``."""
    t = norm_label(tipo)
    return (
        F.when(t == "estacionamiento", F.lit("EST"))
        .when(t.isin("deposito", "depósito"), F.lit("DEP"))
        .otherwise(F.lit("DEPTO"))
    )


def payment_level(tipo_item: Column | str, codigo_item: Column | str) -> Column:
    """``contrato`` when both tags are blank, ``item`` when both are filled,
    ``ninguno`` when only one is: such rows count in neither ledger."""
    t_blank, c_blank = is_blank(tipo_item), is_blank(codigo_item)
    return (
        F.when(t_blank & c_blank, F.lit("contrato"))
        .when(~t_blank & ~c_blank, F.lit("item"))
        .otherwise(F.lit("ninguno"))
    )


def aging_bucket(days_overdue: Column | str) -> Column:
    d = col_of(days_overdue)
    return (
        F.when(d.isNull(), F.lit("sin_vencimiento"))
        .when(d <= 0, F.lit("al_dia"))
        .when(d <= 30, F.lit("1-30"))
        .when(d <= 60, F.lit("31-60"))
        .when(d <= 90, F.lit("61-90"))
        .otherwise(F.lit("91+"))
    )
