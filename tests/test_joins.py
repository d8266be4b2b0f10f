"""Joins that deal out the rows of hot keys."""

from pyspark.sql import functions as F

from saldo.operators.joins import SALTS, copied_for_hot_keys, hot_keys, left_join_scattered


def test_only_hot_keys_are_found_and_copied(spark):
    """Half of the rows have one contract, a tenth have none; the others are spread."""
    left = spark.range(20_000).select(
        "id", F.when(F.col("id") % 2 == 0, "PF-hot").when(F.col("id") % 10 == 1, None).otherwise(F.concat(F.lit("PF"), F.col("id") % 3000)).alias("code")
    )
    right = spark.range(3000).select(F.concat(F.lit("PF"), F.col("id")).alias("known")).unionByName(spark.createDataFrame([("PF-hot",), (None,)], "known string"))
    hot = hot_keys(left, code=F.col("code"), id=F.col("id").cast("string"))
    assert hot == {"code": ["PF-hot"], "id": []}
    copied = copied_for_hot_keys(right, "known", hot["code"])
    assert copied.count() == 3001 + SALTS
    assert copied.groupBy("known").count().where("count > 1").first()["known"] == "PF-hot"
    joined = left_join_scattered(left, "code", right, "known", "id", hot["code"])
    plain = left.join(right, F.col("code") == F.col("known"), "left")
    assert sorted(joined.collect(), key=lambda r: r.id) == sorted(plain.collect(), key=lambda r: r.id)


def test_an_empty_table_has_no_hot_keys(spark):
    assert hot_keys(spark.createDataFrame([], "code string"), code=F.col("code")) == {"code": []}
