"""The records of CSV files, found by many tasks in one file.

A quoted field may hold line breaks, so a task that starts in the middle of a file can't tell
by itself whether a line starts a record.  It can count quotes, though: a line starts a record
if the quotes before it in the file are even.  Every task counts the quotes of the blocks it
reads; the running parity over the blocks of a file, one row each, then tells where every block
stands.  Only records of several lines are shuffled, each as a group of its own.

A quote inside a field must be doubled and the field quoted, as CSV writers do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.workspace import materialize

_COUNTS = ("line", "quotes", "odd_before", "even_starts", "odd_starts")


def _count_quotes(batches):
    """For each line its number in the block, its quotes, whether the block's quotes before it
    are odd, and how many lines up to it have even and odd quotes before them."""
    key, carried = None, np.zeros(4, np.int64)
    for batch in batches:
        quotes = pc.count_substring(batch.column("text"), '"').to_numpy().astype(np.int64)
        files, blocks = batch.column("file"), batch.column("block").to_numpy()
        new = (blocks[1:] != blocks[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(blocks)] if len(blocks) else [0]
        parts = []
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            if key != (files[first].as_py(), blocks[first]):
                key, carried = (files[first].as_py(), blocks[first]), np.zeros(4, np.int64)
            own = quotes[first:last]
            odd = (carried[1] + np.cumsum(own) - own) % 2
            counts = np.stack([np.ones_like(own), own, 1 - odd, odd]).cumsum(axis=1) + carried[:, None]
            carried = counts[:, -1]
            parts.append(np.stack([counts[0], own, odd, counts[2], counts[3]]))
        if parts:
            columns = [pa.array(c) for c in np.concatenate(parts, axis=1)]
            yield pa.RecordBatch.from_arrays([files, batch.column("block"), batch.column("text"), *columns], names=["file", "block", "text", *_COUNTS])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``, the text of each record without its final line break, and ``is_first``,
    whether its file begins with it."""
    text = spark.read.option("lineSep", "\n").text(path)
    text = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"))
    lines = text.mapInArrow(_count_quotes, "file string, block long, text string, " + ", ".join(f"{c} long" for c in _COUNTS))

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.max("even_starts").alias("even"), F.max("odd_starts").alias("odd"))
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(before) % 2, F.lit(0)))
    own = F.when(F.col("inside") == 1, F.col("odd")).otherwise(F.col("even"))  # records that start in the block
    begun = F.last(F.when(own > 0, F.struct("block", own.alias("number"))), ignorenulls=True).over(before)
    blocks = materialize(blocks.select("file", "block", "inside", begun.alias("begun")), "csv-blocks")

    number = F.when(F.col("inside") == 1, F.col("odd_starts")).otherwise(F.col("even_starts"))
    placed = lines.join(blocks, ["file", "block"], "left").withColumn(
        "id", F.when(number > 0, F.struct("block", number.alias("number"))).otherwise(F.col("begun"))
    )
    is_first = ((F.col("id.block") == 0) & (F.col("id.number") == 1)).alias("is_first")
    # null-safe, so that the join stays a left one and never sends the lines around
    is_whole = F.col("odd_before").eqNullSafe(F.col("inside")) & (F.col("quotes") % 2 == 0)
    whole = placed.where(is_whole).select("text", is_first)
    in_order = F.array_sort(F.collect_list(F.struct("block", "line", "text")))
    broken = placed.where(~is_whole).groupBy("file", "id").agg(F.array_join(F.transform(in_order, lambda x: x["text"]), "\n").alias("text"))
    found = whole.unionByName(broken.select("text", is_first))
    return found.select(F.regexp_replace("text", "\r\\z", "").alias("record"), "is_first").where("record != ''")
