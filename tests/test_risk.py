"""The risk model beats chance on held-out contracts and scores every contract."""

import datetime as dt
import os

from pyspark.sql import functions as F

from saldo import queries
from saldo.operators import risk
from saldo.sources.tables import SourceTables
from tests.conftest import data_root


def test_risk_scores_held_out(spark):
    tables = os.path.join(data_root(), "sf0.01")
    t = SourceTables(spark, tables)
    ledger = queries.load_contract_ledger(t)
    scores = risk.default_risk_scores(ledger, t.pagos_recibidos, t.cuotas, t.unidades, t.pagos_cliente, as_of="2026-06-30")
    n_contracts = ledger.where(F.col("codigo_proforma").isNotNull()).select("codigo_proforma").distinct().count()
    assert scores.count() == n_contracts
    assert scores.where((F.col("riesgo") < 0) | (F.col("riesgo") > 1)).count() == 0
    shares = {r["conjunto"]: r["count"] for r in scores.groupBy("conjunto").count().collect()}
    assert 0.1 < shares["prueba"] / n_contracts < 0.3
    assert risk.holdout_auc(scores) > 0.6
    assert scores.where("riesgo_previo is null").count() == ledger.where("codigo_proforma is not null and fecha_minuta >= '2025-10-03'").select("codigo_proforma").distinct().count()


def test_later_payments_do_not_reach_earlier_features(spark, small_dir):
    """The later payments are made up for the test."""
    t = SourceTables(spark, small_dir)
    ledger, day = queries.load_contract_ledger(t), dt.date(2025, 6, 1)
    later = t.pagos_recibidos.withColumn("fecha_pago", F.lit("2025-06-01"))
    later_client = t.pagos_cliente.withColumn("fecha_pago", F.lit(day))
    known = risk.features_on(ledger, t.pagos_recibidos, t.pagos_cliente, day)
    more = risk.features_on(ledger, t.pagos_recibidos.unionByName(later), t.pagos_cliente.unionByName(later_client), day)
    assert known.count() > 0 and sorted(known.collect()) == sorted(more.collect())
