"""Copying a warehouse table or query result into the lake over JDBC.

Reads are split into ranges of an integer column and run in parallel, one task per
range.  Spark's range split puts rows below the lowest and above the highest bound
into the first and last range, so every row is read exactly once whatever bounds
are given; rows with a NULL split value go to the first range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_warehouse_table(
    spark: SparkSession,
    url: str,
    table: str | None,
    split_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
    fetch_size: int = 10_000,
    query: str | None = None,
) -> DataFrame:
    """A table, or the result of a query instead, read in ranges."""
    if (table is None) == (query is None):
        raise ValueError("give either a table or a query")
    source = table or f"({query}) AS warehouse_query"
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(
        url,
        source,
        column=split_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
