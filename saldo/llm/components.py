"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``doc`` and ``group``, the smallest id that it is connected with, for each id in the
    links (``a``, ``b``).

    In each step every id takes the smallest group among its neighbours and then the group
    of that group, so that long chains shorten by half at least.  Groups are minima, so no
    id's links are ever gathered in one task.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links-both-ways")
    groups = materialize(both.groupBy(F.col("a").alias("doc")).agg(F.least(F.min("b"), F.min("a")).alias("group")), "groups")
    while True:
        near = both.join(groups.select(F.col("doc").alias("b"), "group"), "b").groupBy(F.col("a").alias("doc")).agg(F.min("group").alias("near"))
        nearer = groups.join(near, "doc").select("doc", F.col("group").alias("old"), F.least("group", "near").alias("via"))
        jumped = nearer.join(groups.select(F.col("doc").alias("via"), F.col("group").alias("next")), "via", "left")
        step = materialize(jumped.select("doc", "old", F.least("via", "next").alias("group")), "groups")
        groups = step.select("doc", "group")
        if step.where("group != old").isEmpty():
            return groups
