"""Default-risk scores: the probability that a contract falls into serious arrears.

The model looks ahead.  It learns from what was known ``AHEAD_DAYS`` days before the as-of
date: the label is whether an instalment that came due after that day is still open and more
than ``serious_days`` past due now.  The fitted model is then applied to what is known today.

Features come from the contract ledger, the payments sheet and the client payment list, each
as of the day in question (share paid, debt, price, number of payments, days since the last
payment, age of the deed, add-on flags, share of reversals, amount the client paid), never
from the instalments.  A logistic regression (Spark ML, trained by distributed gradient
aggregation) is fitted on a deterministic 80 % of the contracts signed by then, chosen by a
hash of the contract code; the other 20 % are held out to measure it.  Scores are the fitted
coefficients applied as column expressions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import as_date, payment_date
from saldo.functions.labels import OPEN_INSTALMENT_STATES
from saldo.operators.ledger import contract_ledger
from saldo.operators.payments import contract_level_payments, paid_by_contract
from saldo.operators.sales import SALES_BASE_COLUMNS
from saldo.workspace import materialize

SERIOUS_DAYS = 90
AHEAD_DAYS = 270
HOLDOUT_PERCENT = 20
FEATURES = (
    "avance_pct",
    "log_deuda",
    "log_precio",
    "n_pagos",
    "dias_sin_pago",
    "antiguedad_dias",
    "con_estacionamiento",
    "con_deposito",
    "share_reversiones",
    "log_pagado_cliente",
)


def contract_features(ledger: DataFrame, pagos: DataFrame, pagos_cliente: DataFrame, as_of: _dt.date) -> DataFrame:
    """One row of model features per contract code."""
    per_contract = ledger.where(F.col("codigo_proforma").isNotNull()).groupBy("codigo_proforma").agg(
        F.max("avance_pct").alias("avance_pct"),
        F.max("deuda_pendiente").alias("_deuda"),
        F.max("precio_total_venta").alias("_precio"),
        F.max("n_pagos").alias("n_pagos"),
        F.max("fecha_ultimo_pago").alias("_ultimo"),
        F.min("fecha_minuta").alias("_minuta"),
        F.max(F.col("codigo_estacionamiento_proforma").isNotNull().cast("int")).alias("con_estacionamiento"),
        F.max(F.col("codigo_deposito_proforma").isNotNull().cast("int")).alias("con_deposito"),
    )
    reversals = (
        contract_level_payments(pagos)
        .where(F.col("codigo_proforma").isNotNull())
        .groupBy(F.col("codigo_proforma").alias("_r_codigo"))
        .agg((F.count_if(F.col("monto_pagado") < 0) / F.count(F.lit(1))).alias("share_reversiones"))
    )
    df = per_contract.join(reversals, per_contract["codigo_proforma"] == reversals["_r_codigo"], "left")
    by_client = (
        pagos_cliente.where(F.col("unidad").isNotNull())
        .groupBy(F.col("unidad").alias("_c_codigo"))
        .agg(F.sum("monto").cast("double").alias("_cliente"))
    )
    df = df.join(by_client, df["codigo_proforma"] == by_client["_c_codigo"], "left")
    age = F.datediff(F.lit(as_of), F.col("_minuta"))
    return df.select(
        "codigo_proforma",
        F.col("avance_pct").cast("double"),
        F.log1p(F.col("_deuda").cast("double")).alias("log_deuda"),
        F.log1p(F.col("_precio").cast("double")).alias("log_precio"),
        F.col("n_pagos").cast("double"),
        F.coalesce(F.datediff(F.lit(as_of), F.col("_ultimo")), age).cast("double").alias("dias_sin_pago"),
        age.cast("double").alias("antiguedad_dias"),
        F.col("con_estacionamiento").cast("double"),
        F.col("con_deposito").cast("double"),
        F.coalesce(F.col("share_reversiones"), F.lit(0.0)).cast("double").alias("share_reversiones"),
        F.log1p(F.greatest(F.coalesce("_cliente", F.lit(0.0)), F.lit(0.0))).alias("log_pagado_cliente"),
    )


def features_on(ledger: DataFrame, pagos: DataFrame, pagos_cliente: DataFrame, day: _dt.date) -> DataFrame:
    """The features as they stood on an earlier ``day``, for the contracts signed before it."""
    pagos = pagos.where(payment_date("fecha_pago") < F.lit(day))
    sales = ledger.where(F.col("fecha_minuta") < F.lit(day)).select(*SALES_BASE_COLUMNS)
    return contract_features(contract_ledger(sales, paid_by_contract(pagos)), pagos, pagos_cliente.where(F.col("fecha_pago") < F.lit(day)), day)


def serious_arrears(cuotas: DataFrame, unidades: DataFrame, since: _dt.date, as_of: _dt.date, serious_days: int = SERIOUS_DAYS) -> DataFrame:
    """Contracts with an open instalment that came due from ``since`` on and is more than
    ``serious_days`` past due."""
    limit = as_of - _dt.timedelta(days=serious_days)
    late_units = (
        cuotas.where(F.col("estado").isin(*OPEN_INSTALMENT_STATES) & (F.col("fecha_vcto") >= F.lit(since)) & (F.col("fecha_vcto") < F.lit(limit)))
        .select("unidad_id")
        .distinct()
    )
    units = unidades.where(F.col("codigo_proforma").isNotNull()).select(F.col("id").alias("unidad_id"), "codigo_proforma")
    return units.join(late_units, "unidad_id", "left_semi").select("codigo_proforma").distinct()


def default_risk_scores(
    ledger: DataFrame,
    pagos: DataFrame,
    cuotas: DataFrame,
    unidades: DataFrame,
    pagos_cliente: DataFrame,
    as_of: _dt.date | str | None = None,
    holdout_percent: int = HOLDOUT_PERCENT,
    ahead_days: int = AHEAD_DAYS,
) -> DataFrame:
    """Per contract: ``riesgo`` (probability of falling into serious arrears from today on),
    ``riesgo_previo`` (what the model says for ``ahead_days`` ago), ``mora_grave`` (what came of
    it), ``conjunto`` (``entrenamiento`` or ``prueba``) and today's features.  Contracts signed
    since have only the first and the last."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    as_of = as_date(as_of)
    earlier = as_of - _dt.timedelta(days=ahead_days)
    late = serious_arrears(cuotas, unidades, earlier, as_of).withColumn("_late", F.lit(1))
    data = materialize(
        features_on(ledger, pagos, pagos_cliente, earlier).join(late, "codigo_proforma", "left")
        .withColumn("mora_grave", F.coalesce(F.col("_late"), F.lit(0)).cast("int"))
        .drop("_late")
        .withColumn("label", F.col("mora_grave").cast("double"))
        .withColumn(
            "conjunto",
            F.when(F.pmod(F.xxhash64("codigo_proforma"), F.lit(100)) < holdout_percent, F.lit("prueba")).otherwise(
                F.lit("entrenamiento")
            ),
        ),
        "risk-features",
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.where(F.col("conjunto") == "entrenamiento"))
    scaler, logistic = model.stages[1], model.stages[2]
    # Score with the fitted numbers as column expressions: one linear term per
    # feature inside whole-stage code generation, no model object in the tasks.
    linear = F.lit(float(logistic.intercept))
    for name, mean, std, coef in zip(FEATURES, scaler.mean, scaler.std, logistic.coefficients):
        if std > 0 and coef != 0:
            linear = linear + F.lit(float(coef)) * (F.col(name) - F.lit(float(mean))) / F.lit(float(std))
    riesgo = F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))
    known = data.select("codigo_proforma", riesgo.alias("riesgo_previo"), "mora_grave", "conjunto")
    today = contract_features(ledger, pagos, pagos_cliente, as_of).withColumn("riesgo", riesgo)
    return today.join(known, "codigo_proforma", "left").select("codigo_proforma", "riesgo", "riesgo_previo", "mora_grave", "conjunto", *FEATURES)


def holdout_auc(scores: DataFrame) -> float:
    """Area under the ROC curve of ``riesgo_previo`` on the held-out contracts."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    held = scores.where(F.col("conjunto") == "prueba").select(
        F.col("riesgo_previo").alias("rawPrediction"), F.col("mora_grave").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)
