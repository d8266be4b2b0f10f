"""Running totals of groups of any size.

A window function orders each group in one task, which a group with a third of all rows would
hold up.  Here rows are sorted across the whole cluster first, so that a large group spans many
partitions; each part is summed by itself, and gets what the group's earlier parts add up to.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.workspace import materialize


def running_totals(df: DataFrame, group: list[str], order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """``df`` with a column for each of ``totals``: the sum of its value over the row and all
    earlier ones of its group.  NULL is a group of its own; ``order`` must tell a group's rows
    apart."""
    values = {f"_v{i}": value for i, value in enumerate(totals.values())}
    spread = df.withColumns(values).repartitionByRange(*[F.col(g) for g in group], *order)
    parts = materialize(spread.withColumn("_part", F.spark_partition_id()), "running-parts")
    own = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(*group, "_part").agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in values])
    # Only groups that span partitions have earlier parts: two of each partition at most.
    keys = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]
    before = sums.select(*keys, F.col("_part").alias("_at"), *[F.sum(v).over(earlier).alias(f"_before{v}") for v in values]).where("_before_v0 is not null")
    here = parts.select("*", *[F.coalesce(F.sum(v).over(own), F.lit(0)).alias(f"_own{v}") for v in values])
    same = reduce(and_, [here[g].eqNullSafe(before[f"_g{i}"]) for i, g in enumerate(group)], here["_part"] == before["_at"])
    return here.join(before, same, "left").select(*df.columns, *[(F.col(f"_own{v}") + F.coalesce(f"_before{v}", F.lit(0))).alias(to) for to, v in zip(totals, values, strict=True)])
