"""Approximate answers against exact brute force, and the k-means laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo import queries
from saldo.operators import sketches
from saldo.operators.clusters import payer_clusters


def test_debt_quantiles_within_rank_tolerance(spark, small_dir):
    ledger = queries.contract_ledger(spark, small_dir)
    debts = sorted(r[0] for r in ledger.select("deuda_pendiente").collect())
    n = len(debts)
    for row in sketches.approx_debt_quantiles(ledger).collect():
        ranks = [i + 1 for i, d in enumerate(debts) if d == row["deuda"]]
        assert any(abs(r / n - row["cuantil"]) <= 0.01 for r in ranks), row


def test_heavy_payers_match_brute_force(spark, odd_dir):
    pagos = queries._tables(spark, odd_dir).pagos_recibidos
    n = pagos.count()
    exact = {r["codigo_proforma"]: r["count"] for r in pagos.where(F.col("codigo_proforma").isNotNull()).groupBy("codigo_proforma").count().collect()}
    got = {r["codigo_proforma"]: r["filas_aprox"] for r in sketches.heavy_payers(pagos).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.005 * n for k, v in got.items())


def test_distinct_clients_by_project_within_5_percent(spark, odd_dir):
    base = queries.sales_base(spark, odd_dir)
    exact = {r["proyecto"]: r["n"] for r in base.groupBy("proyecto").agg(F.count_distinct("documento_cliente").alias("n")).collect()}
    got = {r["proyecto"]: r["clientes_aprox"] for r in sketches.approx_distinct_clients_by_project(base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_unique_clients_within_2_percent(spark, odd_dir):
    # The salt is a made-up test value.
    pseud = queries.pseudonymised_receivables(spark, odd_dir, "otra-sal")
    exact = pseud.select("cliente_anon").distinct().count()
    est = sketches.approx_unique_clients(pseud).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    assert "otra-sal" not in " ".join(str(v) for r in pseud.limit(20).collect() for v in r)


def test_clusters_are_a_fixed_point(spark, small_dir):
    pdf = payer_clusters(queries.contract_ledger(spark, small_dir), k=4).toPandas()
    assert pdf["documento_cliente"].is_unique
    means = pdf.groupby("cluster")[["x", "y"]].mean()
    assert np.allclose(means.loc[pdf["cluster"], "x"].to_numpy(), pdf["cx"], atol=1e-6)
    assert np.allclose(means.loc[pdf["cluster"], "y"].to_numpy(), pdf["cy"], atol=1e-6)
    cents = pdf.groupby("cluster")[["cx", "cy"]].first()
    pts = pdf[["x", "y"]].to_numpy()
    d = ((pts[:, None, :] - cents.to_numpy()[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(pts)), [list(cents.index).index(c) for c in pdf["cluster"]]]
    assert (own <= d.min(axis=1) + 1e-6).all()
    if len(pdf[["x", "y"]].drop_duplicates()) >= 4:
        assert pdf["cluster"].nunique() == 4


@pytest.mark.parametrize("k", [1, 3])
def test_clusters_other_k(spark, small_dir, k):
    pdf = payer_clusters(queries.contract_ledger(spark, small_dir), k=k).toPandas()
    assert pdf["cluster"].between(0, k - 1).all()
