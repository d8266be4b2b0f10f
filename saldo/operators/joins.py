"""Join helpers that keep NULL keys and hot keys from piling up in one shuffle partition."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix of a scattered stand-in for a NULL join key.  A NUL character cannot start
# a real unit, client or contract code, and the join condition also requires the
# original key to be non-NULL, so a scattered key never matches.
_SCATTER_PREFIX = "\u0000"


#: A key is hot if it holds at least this share of the rows.
HOT_SHARE = 0.01
#: Partitions over which the rows of a hot key are dealt.
SALTS = 16


def hot_keys(df: DataFrame, **keys: Column) -> dict[str, list]:
    """For each of ``keys``, its values that hold ``HOT_SHARE`` of the rows or more.

    Frequent-items sketches find them in one pass that shuffles nothing but the sketches; at
    most a few hundred values are returned, at any size of the table."""
    most, tracked = int(1 / HOT_SHARE) + 2, int(60 / HOT_SHARE)  # NULL may be one of the items
    named = df.select(*[key.alias(name) for name, key in keys.items()])
    top = named.agg(F.count(F.lit(1)).alias("_n"), *[F.expr(f"approx_top_k(`{name}`, {most}, {tracked})").alias(name) for name in keys]).first()
    return {name: [x["item"] for x in top[name] or () if x["item"] is not None and x["count"] >= HOT_SHARE * top["_n"]] for name in keys}


def copied_for_hot_keys(right: DataFrame, key: str, hot: Collection) -> DataFrame:
    """``right`` with a column ``_salt``: rows of hot keys once for each salt, others once."""
    salts = F.when(F.col(key).isin(*hot), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return right.withColumn("_salt", F.explode(salts))


def left_join_scattered(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    scatter_by: str | Column,
    hot: Collection = (),
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key``.

    When a shuffle join is used, every row whose key is NULL would hash to the same
    partition; most sales have no add-on code, so that partition would hold most of
    the table.  Such rows get a distinct stand-in key derived from ``scatter_by``
    instead, which spreads them evenly and matches nothing.  ``scatter_by`` must
    be deterministic (a row id or a hash of the row), so a recomputed task after an
    executor loss sees the same keys.  Repeated right-hand keys
    multiply rows exactly as a plain left join does.

    Rows of the keys in ``hot`` (see :func:`hot_keys`) are dealt over several partitions, and
    only their matches on the right side are repeated for each.
    """
    spread = left[scatter_by] if isinstance(scatter_by, str) else scatter_by
    # Compared as text, so that the stand-in also fits numeric keys.
    scattered = F.coalesce(left[left_key].cast("string"), F.concat(F.lit(_SCATTER_PREFIX), spread.cast("string")))
    if not hot:
        return left.join(right, (scattered == right[right_key].cast("string")) & left[left_key].isNotNull(), "left")
    right = copied_for_hot_keys(right, right_key, hot)
    salt = F.when(left[left_key].isin(*hot), F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int")).otherwise(0)
    cond = (scattered == right[right_key].cast("string")) & (salt == right["_salt"]) & left[left_key].isNotNull()
    return left.join(right, cond, "left").drop("_salt")
