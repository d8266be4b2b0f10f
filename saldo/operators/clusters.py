"""Payment-behaviour clusters of clients (k-means).

Each client document is a point: x = log10(1 + total debt), y = share of the total
price paid (0 without a price, capped at 2).  Spark ML's k-means|| seeds the
centroids; Lloyd steps written as column expressions then run until the centroids
no longer move, so the result is an exact fixed point: every centroid is the mean
of its members and every point is nearest to its own centroid.  Each step is one
pass over the points with a k-row result; the points are written once and read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.workspace import materialize

DEFAULT_K = 4
MAX_STEPS = 200
# Means of the same points differ by less than this when they are added up in another order.
SETTLED = 1e-11
RATIO_CAP = 2.0


def client_points(ledger: DataFrame) -> DataFrame:
    per_client = ledger.where(F.col("documento_cliente").isNotNull()).groupBy("documento_cliente").agg(
        F.sum("deuda_pendiente").alias("_deuda"),
        F.sum("total_pagado").alias("_pagado"),
        F.sum("precio_total_venta").alias("_precio"),
    )
    ratio = F.when(F.col("_precio") == 0, F.lit(0.0)).otherwise(
        F.col("_pagado").cast("double") / F.col("_precio").cast("double")
    )
    return per_client.select(
        "documento_cliente",
        F.log10(F.lit(1.0) + F.col("_deuda").cast("double")).alias("x"),
        F.least(ratio, F.lit(RATIO_CAP)).alias("y"),
    )


def _nearest(centroids: list[tuple[float, float]]) -> Column:
    """Index of the nearest centroid (lowest index on ties)."""
    dists = [(F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2 for cx, cy in centroids]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best


def _seed(points: DataFrame, k: int, seed: int) -> list[tuple[float, float]]:
    if k < 2:
        first = points.select("x", "y").limit(1).collect()
        return [(first[0]["x"], first[0]["y"])] if first else []
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=20, initMode="k-means||").fit(features)
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def _lloyd(points: DataFrame, centroids: list[tuple[float, float]], k: int) -> list[tuple[float, float]]:
    for _ in range(MAX_STEPS):
        assigned = points.withColumn("cluster", _nearest(centroids))
        rows = assigned.groupBy("cluster").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy")).collect()
        means = {r["cluster"]: (r["cx"], r["cy"]) for r in rows}
        new = list(centroids)
        for i in range(len(centroids)):
            if i in means:
                new[i] = means[i]
        missing = [i for i in range(len(centroids)) if i not in means]
        if missing:
            # Re-seed an empty cluster with the point farthest from its centroid.
            d = (F.col("x") - F.col("_cx")) ** 2 + (F.col("y") - F.col("_cy")) ** 2
            cx = F.element_at(F.array(*[F.lit(c[0]) for c in new]), F.col("cluster") + 1)
            cy = F.element_at(F.array(*[F.lit(c[1]) for c in new]), F.col("cluster") + 1)
            far = assigned.withColumns({"_cx": cx, "_cy": cy}).select("x", "y", d.alias("d")).orderBy(F.desc("d")).limit(1).collect()
            if not far or far[0]["d"] < SETTLED:
                return new  # fewer distinct points than clusters: some stay empty
            new[missing[0]] = (far[0]["x"], far[0]["y"])
            centroids = new
            continue
        if all(abs(a - b) < SETTLED for old, now in zip(centroids, new) for a, b in zip(old, now)):
            return new
        centroids = new
    raise RuntimeError(f"clusters still move after {MAX_STEPS} steps")


def payer_clusters(ledger: DataFrame, k: int = DEFAULT_K, seed: int = 7) -> DataFrame:
    points = materialize(client_points(ledger), "payer-points")
    centroids = _seed(points, k, seed)
    while len(centroids) < k:
        centroids.append(centroids[-1] if centroids else (0.0, 0.0))
    centroids = _lloyd(points, centroids, k)
    cxs = F.array(*[F.lit(c[0]) for c in centroids])
    cys = F.array(*[F.lit(c[1]) for c in centroids])
    return (
        points.withColumn("cluster", _nearest(centroids).cast("int"))
        .withColumns({"cx": F.element_at(cxs, F.col("cluster") + 1), "cy": F.element_at(cys, F.col("cluster") + 1)})
        .select("documento_cliente", "x", "y", "cluster", "cx", "cy")
    )
