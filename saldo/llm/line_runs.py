"""Removes runs of lines that earlier documents already hold, by winnowing line hashes.

In every window of neighbouring lines that together hold ``MIN_WORDS`` words, the longest
line (ties: the smallest hash) is a fingerprint.  The choice depends on the lines alone,
so wherever a run of that many words is repeated, the same line of it is chosen.  Each
fingerprint is joined with the first place anywhere that has it amid the same window, the
match is extended line by line both ways, and a run of at least ``MIN_WORDS`` words is
removed where it comes later.  The order is by document id, then by line; each removed line
stays at an earlier place.

The windows are the shortest ones that start, and that end, at each line.  Any line of a
repeated run is in one of them that the run holds whole, so it is found even if parts of the
run stand first in different documents.

Lines count as equal if they are so without spaces at their ends.  Null texts stay null,
empty texts empty.  Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from saldo.workspace import materialize

MIN_WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _equal_lines(a: Column, b: Column) -> Column:
    """How many lines two arrays of hashes have in common from their first on."""
    end = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(end > 0, end - 1).otherwise(F.least(F.size(a), F.size(b))).cast("int")


def _from(array: Column, line: Column) -> Column:
    return F.slice(array, line, F.size(array))


def _up_to(array: Column, line: Column) -> Column:
    return F.reverse(F.slice(array, F.lit(1), line))


def _fingerprint(window: WindowSpec) -> Column:
    """The line chosen in a window, a hash of it and all the window's lines, and their words."""
    best = F.min(F.struct(-F.col("words"), F.col("hash"), F.col("line"))).over(window)
    steps = F.collect_list("step").over(window)
    key = F.xxhash64(best["hash"], steps[0]["hash"], F.slice(steps, F.lit(2), F.size(steps)))
    return F.struct(best["line"].alias("line"), key.alias("key"), F.sum("words").over(window).alias("held"))


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc`` and ``runs``, its repeated runs as an array of (first, last) lines counted
    from 1, for each document that has any.  Rows that share an id or have none take no part."""
    own = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text")).where("doc is not null and text is not null")
    trimmed = F.transform(_lines(F.col("text")), F.trim)
    lines = materialize(
        own.select("doc", trimmed.alias("lines")).select(
            "doc",
            F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
            F.transform("lines", lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, "\\s+")))).alias("words"),
        ),
        "line-hashes",
    )
    lines = lines.join(lines.groupBy("doc").count().where("count > 1"), "doc", "left_anti")
    each = lines.select("doc", F.posexplode(F.arrays_zip("hashes", "words")).alias("line", "at")).select(
        "doc", (F.col("line") + 1).alias("line"), F.col("at.hashes").alias("hash"), F.col("at.words").alias("words")
    )
    in_order = Window.partitionBy("doc").orderBy("line")
    each = (
        each.where("words > 0")
        .withColumn("total", F.sum("words").over(in_order).cast("long"))
        .withColumn("before", F.col("total") - F.col("words"))
        .withColumn("step", F.struct((F.col("line") - F.lag("line", 1, 0).over(in_order)).alias("lines"), "hash"))
    )
    ending = Window.partitionBy("doc").orderBy("total").rangeBetween(-(MIN_WORDS - 1), Window.currentRow)
    starting = Window.partitionBy("doc").orderBy("before").rangeBetween(Window.currentRow, MIN_WORDS - 1)
    windows = F.array(*(_fingerprint(window) for window in (ending, starting)))
    chosen = each.select("doc", windows.alias("windows")).select("doc", F.explode("windows").alias("at")).where(F.col("at.held") >= MIN_WORDS)
    chosen = materialize(chosen.select("doc", "at.line", "at.key").distinct(), "fingerprints")
    first = chosen.groupBy("key").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = chosen.join(first, "key").where(F.struct("doc", "line") > F.col("first"))
    matches = (
        later.select("doc", "line", F.col("first.doc").alias("source"), F.col("first.line").alias("source_line"))
        .distinct()
        .join(lines, "doc")
        .join(lines.select(F.col("doc").alias("source"), F.col("hashes").alias("there")), "source")
        .withColumn("after", _equal_lines(_from(F.col("hashes"), F.col("line")), _from(F.col("there"), F.col("source_line"))))
        .withColumn("before", _equal_lines(_up_to(F.col("hashes"), F.col("line")), _up_to(F.col("there"), F.col("source_line"))))
        .withColumn("run", F.struct((F.col("line") - F.col("before") + 1).alias("first"), (F.col("line") + F.col("after") - 1).alias("last")))
    )
    held = F.aggregate(F.slice("words", F.col("run.first"), F.col("run.last") - F.col("run.first") + 1), F.lit(0), lambda a, x: a + x)
    return matches.where(held >= MIN_WORDS).groupBy("doc").agg(F.sort_array(F.collect_set("run")).alias("runs"))


def without_runs(text: Column, runs: Column) -> Column:
    """The text without the lines in its runs."""
    kept = F.filter(_lines(text), lambda _, i: ~F.exists(runs, lambda r: (i + 1).between(r["first"], r["last"])))
    return F.when(runs.isNull(), text).otherwise(F.array_join(kept, "\n"))


def mark_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``text`` without repeated runs, and ``removed_runs`` (null: none), a
    row for each row of ``docs``."""
    runs = repeated_runs(docs, id_column, text_column)
    own = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    return own.join(runs, "doc", "left").select(F.col("doc").alias(id_column), without_runs(F.col("text"), F.col("runs")).alias("text"), F.col("runs").alias("removed_runs"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without repeated runs of lines; those of which nothing is left go.
    Other columns stay as they are."""
    runs = repeated_runs(docs, id_column, text_column).select(F.col("doc").alias("__doc"), F.col("runs").alias("__runs"))
    text = without_runs(F.col(text_column), F.col("__runs"))
    return (
        docs.join(runs, docs[id_column] == F.col("__doc"), "left")
        .withColumn(text_column, text)
        .where(F.col("__runs").isNull() | (F.trim(F.col(text_column)) != ""))
        .select(docs.columns)
    )
