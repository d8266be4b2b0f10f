"""Nearest vectors by shifted Hilbert curves.

Vectors are projected at random to a few dimensions, and the cells of a grid over them are
numbered along a Hilbert curve, so that near vectors tend to have near numbers.  Several
curves, each over another projection and shift, give several orderings.  Spark
range-partitions the vectors by their numbers into blocks; a query visits the block its own
number is in and its neighbours on every curve, and its finds are merged and ranked by the
exact inner product.

While a wider window still finds nearer vectors for a query, its window is doubled.  A
query with a tight neighbourhood is done after two rounds; one that is about as far from
everything as random vectors are, for which no index helps, may see the whole curve in the
end.  Work per query block is a matrix product, and no task holds more than one block.  A query
takes the score of its worst find so far along, and a block returns only what beats it, so
wider windows add few rows.

Nearness is the inner product in double precision; ties go to the smaller id.  Vectors that
are null, zero, of another length than most, or have null or non-finite components take no
part.  Equal vectors are searched once: each distinct vector keeps its ``k + 1`` smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.workspace import materialize

CURVES = 4
#: Projected dimensions, and bits of the grid in each.
DIMENSIONS = 6
BITS = 8
#: Distinct vectors in a block.
BLOCK = 2048
_SCALE = 2.5  # projections of unit vectors beyond this share a cell at the edge


def hilbert_numbers(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve through a grid, for rows of cell coordinates (Skilling's
    transform)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    number = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            number = number << 1 | (x[i] >> bit & 1)
    return number


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.float64)


def _with_numbers(vectors: DataFrame, size: int) -> DataFrame:
    """The vectors once for each curve, with their numbers on it."""

    def run(batches):
        random = np.random.default_rng(7)
        for_curve = [(random.normal(size=(size, DIMENSIONS)), random.random(DIMENSIONS)) for _ in range(CURVES)]
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"))
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            for curve, (projection, shift) in enumerate(for_curve):
                cells = np.clip(((x @ projection) / _SCALE + 1) / 2 * (1 << BITS) + shift * 16 - 8, 0, (1 << BITS) - 1)
                numbers = hilbert_numbers(cells.astype(np.int64), BITS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("vector"), pa.array(np.full(len(x), curve, np.int32)), pa.array(numbers)],
                    names=["key", "vector", "curve", "number"],
                )

    return vectors.select("key", "vector").mapInArrow(run, "key long, vector array<double>, curve int, number long")


def _visit(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of one block for each query that visits it, if they reach the
    query's ``floor``."""
    out = {"query": [], "key": [], "score": []}
    if len(queries) and len(block):
        keys, first = np.unique(block.column("key").to_numpy(), return_index=True)  # a block may hold the ends of two curves
        vectors = _matrix(block.column("vector").combine_chunks())[first]
        asked = queries.column("query").to_numpy()
        for first in range(0, len(asked), 2048):
            part = queries.slice(first, 2048).column("vector").combine_chunks()
            scores = _matrix(part) @ vectors.T
            # equal scores at the edge all stay, as ids decide between them later
            edge = np.partition(scores, -min(k, len(keys)), axis=1)[:, [-min(k, len(keys))]]
            floor = queries.column("floor").to_numpy()[first : first + 2048, None]
            row, at = np.nonzero(scores >= np.maximum(edge, floor) - 1e-12)
            out["query"].append(asked[first : first + 2048][row])
            out["key"].append(keys[at])
            out["score"].append(scores[row, at])
    join = lambda name, kind: pa.array(np.concatenate([np.zeros(0, kind), *out[name]]))
    return pa.table({"query": join("query", np.int64), "key": join("key", np.int64), "score": join("score", np.float64)})


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id_column`` and ``score`` of the nearest ``k`` vectors
    found for each query, itself left out.  Queries must be among the vectors; ids are
    integers, and of rows that share an id one counts."""
    spark = vectors.sparkSession
    own = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = own.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0))
    sizes = own.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = spark.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    if sizes is None:
        return empty
    same = own.where(F.size("vector") == sizes[0]).dropDuplicates(["id"]).withColumn("hash", F.xxhash64("vector"))
    by_id = Window.partitionBy("hash", "vector").orderBy("id")
    same = materialize(same, "vectors")
    # ids of equal vectors; the window keeps k + 1 in each task before it shuffles them
    ids = materialize(same.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1), "distinct-vectors")
    heads = ids.where("nth = 1").select(F.col("id").alias("key"), "hash", "vector")
    members = materialize(ids.join(heads.withColumnRenamed("vector", "same"), "hash").where(F.col("vector") == F.col("same")).select("key", "id"), "equal-vectors")

    blocks = max(1, -(-heads.count() * CURVES // BLOCK))
    numbered = _with_numbers(heads, sizes[0]).repartitionByRange(blocks, "curve", "number").withColumn("block", F.spark_partition_id())
    numbered = materialize(numbered, "curve-blocks")
    asked = queries.select(F.col(id_column).cast("long").alias("query")).distinct().join(same.select(F.col("id").alias("query"), "hash", "vector"), "query")
    edges = F.broadcast(numbered.groupBy("curve").agg(F.min("block").alias("low"), F.max("block").alias("high")))  # one row a curve
    places = numbered.select("key", "curve", "block").join(edges, "curve")
    asked = materialize(
        asked.join(heads.select("key", "hash", F.col("vector").alias("same")), "hash").where(F.col("vector") == F.col("same")).select("query", "key", "vector"), "queries"
    )
    anything = F.lit(float("-inf"))
    found, open_queries, inner, width = None, asked.withColumn("floor", anything), -1, 1
    while True:
        visits = (
            open_queries.join(places, "key")
            .select("query", "vector", "floor", "low", "high", F.col("block").alias("home"), F.explode(F.sequence(F.greatest("low", F.col("block") - width), F.least("high", F.col("block") + width))).alias("block"))
            .where(F.abs(F.col("block") - F.col("home")) > inner)
            .select("query", "vector", "floor", "block")
        )
        new = visits.groupBy("block").cogroup(numbered.select("key", "vector", "block").groupBy("block")).applyInArrow(
            lambda q, b: _visit(q, b, k + 1), "query long, key long, score double"
        )
        best = _best(new if found is None else found.unionByName(new), k + 1)
        best = materialize(best, "nearest-so-far")
        if found is not None:
            better = best.join(found, ["query", "key"], "left_anti").select("query").distinct()
            open_queries = open_queries.join(better, "query", "left_semi")
        floors = best.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).otherwise(anything).alias("floor"))
        open_queries = open_queries.drop("floor").join(floors, "query")
        found, inner, width = best, width, 2 * width
        open_queries = materialize(open_queries, "open-queries")
        if inner >= blocks or open_queries.isEmpty():
            break
    ranked = found.join(members, "key").where(F.col("id") != F.col("query"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (
        ranked.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_column), "score")
    )


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    found = found.groupBy("query", "key").agg(F.max("score").alias("score"))
    return found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k).drop("nth")
