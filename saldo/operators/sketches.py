"""Approximate answers that stay cheap on very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import MONEY

# Relative standard deviation of the HyperLogLog++ distinct counts.  0.5% keeps the
# error allowed for a count (2%) at four standard deviations.
DISTINCT_RSD = 0.005
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
DEBT_QUANTILES = (0.5, 0.9, 0.99)


def approx_unique_clients(pseudonymised: DataFrame) -> DataFrame:
    """Estimated number of distinct client pseudonyms (HyperLogLog++), summed up or not."""
    return pseudonymised.agg(
        F.approx_count_distinct("cliente_anon", DISTINCT_RSD).cast("double").alias("clientes_unicos_aprox")
    )


def approx_debt_quantiles(ledger: DataFrame, quantiles=DEBT_QUANTILES) -> DataFrame:
    """Median, 90th and 99th percentile of contract debt from a mergeable
    quantile summary, without sorting the ledger."""
    qs = F.percentile_approx("deuda_pendiente", list(quantiles), QUANTILE_ACCURACY)
    values = ledger.agg(qs.alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("cuantil"), F.col("_v").alias("deuda"))
    out = values.select(F.inline(pairs))
    return out.select(F.col("cuantil").cast("double"), F.col("deuda").cast(MONEY))


def approx_distinct_clients_by_project(sales: DataFrame) -> DataFrame:
    """Estimated distinct client documents per project (NULL project one group)."""
    return sales.groupBy("proyecto").agg(
        F.approx_count_distinct("documento_cliente", DISTINCT_RSD).cast("double").alias("clientes_aprox")
    )


def heavy_payers(pagos: DataFrame, share: float = 0.01) -> DataFrame:
    """Contracts holding at least ``share`` of all payment rows, with their estimated rows.

    A frequent-items sketch and the row count come from one pass, and only sketches are
    shuffled.  An estimate is off by less than a tenth of ``share``, and contracts are
    listed from nine tenths of it on, so none with that share is missed.
    """
    most = int(2 / share) + 2  # no more contracts can have half the share, and NULL may be one item
    found = pagos.agg(
        F.expr(f"approx_top_k(codigo_proforma, {most}, {int(60 / share)})").alias("_top"), F.count(F.lit(1)).alias("_n")
    )
    return (
        found.select("_n", F.inline("_top").alias("codigo_proforma", "_filas"))
        .where(F.col("codigo_proforma").isNotNull() & (F.col("_filas") >= F.lit(0.9 * share) * F.col("_n")))
        .select("codigo_proforma", F.col("_filas").cast("double").alias("filas_aprox"))
    )
