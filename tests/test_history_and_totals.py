"""The debt timeline against day-by-day ledgers, and running totals of hot groups."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.operators.running import running_totals
from saldo.plans.history import ledger_as_of
from saldo.plans.timeline import contract_debt_timeline, debts_on
from saldo.sources.tables import SourceTables
from saldo.workspace import materialize
from tests.compare import norm_rows


@pytest.fixture(scope="module")
def timeline(spark, small_dir):
    return materialize(contract_debt_timeline(SourceTables(spark, small_dir)), "timeline")


@pytest.mark.parametrize("day", ["2022-01-01", "2024-02-29", "2026-06-29", "2026-06-30", "2026-12-31"])
def test_rows_that_cover_a_day_are_its_ledger(spark, small_dir, timeline, day):
    ledger = ledger_as_of(SourceTables(spark, small_dir), dt.date.fromisoformat(day)).where("codigo_proforma is not null")
    figures = ledger.groupBy("codigo_proforma").agg(F.sum("deuda_pendiente"), F.sum("total_pagado"))
    assert norm_rows(map(tuple, debts_on(timeline, day).collect())) == norm_rows(map(tuple, figures.collect()))


def test_intervals_are_apart_and_longest(timeline):
    rows = sorted(map(tuple, timeline.collect()))
    assert len(rows) > 100 and all(r[1] <= r[2] for r in rows)
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert a[2] < b[1]
            assert (b[1] - a[2]).days > 1 or a[3:] != b[3:]


def test_running_totals_of_a_hot_group_span_tasks(spark):
    """Nine in ten rows belong to one group; some have no group, and some no amount."""
    choose = random.Random(4)
    rows = [(i, choose.choice(["hot"] * 9 + ["b", None]), choose.choice([None, *range(-5, 40)]), Decimal(i % 7) if i % 5 else None) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, key string, day int, amount decimal(18,2)")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running_totals(df, ["key"], [F.col("day").asc_nulls_last(), F.col("id")], {"n": F.lit(1), "total": F.col("amount")})
        found = {r.id: (r.n, r.total) for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sums = {}
    for i, key, _, amount in sorted(rows, key=lambda r: (r[2] is None, r[2] or 0, r[0])):
        n, total = sums.get(key, (0, Decimal(0)))
        sums[key] = (n + 1, total + (amount or 0))
        assert found[i] == sums[key]
    assert running_totals(df.limit(0), ["key"], [F.col("id")], {"n": F.lit(1)}).count() == 0
