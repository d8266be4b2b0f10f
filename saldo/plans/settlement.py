"""Settlement jobs: each writes its result and the money that reached no instalment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.operators import settlement
from saldo.operators.receivables import paid_by_client_unit
from saldo.sources import sinks
from saldo.sources.tables import SourceTables


def apply_payments_oldest_first(tables: SourceTables, out_root: str) -> DataFrame:
    """Write client payments applied to open instalments (``aplicaciones``) and the credit
    left over (``creditos``); returns the applications."""
    paid = paid_by_client_unit(tables.pagos_cliente).select("cliente", "unidad", "total_pagado")
    applied = settlement.apply_oldest_first(tables.cuotas, tables.unidades, tables.clientes, paid)
    sinks.write_parquet(applied, f"{out_root}/aplicaciones")
    applied = tables.spark.read.parquet(f"{out_root}/aplicaciones")
    sinks.write_parquet(settlement.unused_money(paid, applied), f"{out_root}/creditos")
    return applied


def instalment_settlement(tables: SourceTables, out_root: str) -> DataFrame:
    """Write receipts that reach no instalment (``abonos_sin_cuota``) and return every
    instalment settled against its own receipts."""
    sinks.write_parquet(settlement.unidentified_receipts(tables.cuotas, tables.abonos_cuota), f"{out_root}/abonos_sin_cuota")
    return settlement.settle_instalments(tables.cuotas, tables.abonos_cuota)


def account_statements(tables: SourceTables, out_root: str) -> DataFrame:
    """Write movements that reach no contract (``movimientos_sin_contrato``) and return every
    contract's statement of account."""
    moves = settlement.movements(tables.cuotas, tables.unidades, tables.abonos_cuota)
    sinks.write_parquet(moves.where("codigo_proforma is null"), f"{out_root}/movimientos_sin_contrato")
    return settlement.statements(moves)
