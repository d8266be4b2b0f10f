"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is the bag of its five-word shingles, each weighted by how often it occurs.
Every shingle is a Poisson process whose rate is its weight: its arrivals hit random
registers, and each register keeps the shingle that came first.  A shingle's arrivals end
as soon as they come after every register's first, so a signature takes little more than
one arrival for each shingle.  Two documents agree in a register with a probability equal
to their probability Jaccard similarity.

Documents that agree in all registers of a band are candidates.  In each band's bucket the
members are compared with one leader, not with each other; then, of the buckets that still
hold several groups, those documents of different groups are compared that have one of
their rarest shingles in common.  Two documents are
near duplicates if they share at least ``SIMILARITY`` of their distinct shingles, and a
class is what such links connect, directly or over others.

Words are runs of non-space bytes, A-Z in lower case.  Documents of fewer than five words
have one shingle, all their words.  Texts with the same words are copies whatever their
spaces.  Documents without any word (null or empty texts) are each a class of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm import arrays
from saldo.llm.components import connected_components
from saldo.workspace import materialize

WORDS = 5
SIMILARITY = 0.8
#: 32 bands of 6 registers miss a pair of similarity 0.8 once in 17,000 times.
BANDS = 32
ROWS = 6


def _shingles(data: np.ndarray, offsets: np.ndarray):
    """(text, hash, count) of each text's distinct shingles, sorted by both; and a hash of
    each text's words in order, 0 if it has none."""
    lower = arrays.LOWER[data]
    starts, ends = arrays.find_tokens(lower, offsets, arrays.NOT_SPACE)
    words, rows = arrays.span_hashes(lower, starts, ends), arrays.rows_of(starts, offsets)
    n = len(offsets) - 1
    count = np.bincount(rows, minlength=n)
    first = np.cumsum(count) - count
    index = np.arange(len(words)) - first[rows]
    whole = np.zeros(n + 1, np.uint64)
    np.add.at(whole, rows, arrays.combine(words, index.astype(np.uint64)))
    begins = np.flatnonzero(index <= np.maximum(count[rows] - WORDS, 0))
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    parts = [np.where(index[begins] + i < count[rows[begins]], padded[begins + i], np.uint64(0)) for i in range(WORDS)]
    hashes, rows = arrays.combine(*parts), rows[begins]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])]) if len(rows) else np.zeros(0, int)
    return rows[new], hashes[new], np.diff(np.append(new, len(rows))), np.where(count > 0, whole[:n] | np.uint64(1), 0)


def _signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """For each text and register a hash of the shingle that arrived first."""
    registers = BANDS * ROWS
    # the time in the high bits and the shingle in the low ones, so that one minimum finds both
    first = np.full(n * registers, np.uint64(2**64 - 1))
    time, arrival = np.zeros(len(rows)), 0
    while len(rows):
        draw = arrays.mix(hashes + np.uint64(arrival * 0x9E3779B1 + 1))
        time = time - np.log((draw >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weights
        register = (arrays.mix(draw) % np.uint64(registers)).astype(np.int64)
        value = (time.view(np.uint64) & np.uint64(0xFFFFFFFFFF000000)) | (hashes & np.uint64(0xFFFFFF))
        np.minimum.at(first, rows * registers + register, value)
        arrival += 1
        latest = first.reshape(n, registers).max(1)
        go_on = (time.view(np.uint64) & np.uint64(0xFFFFFFFFFF000000)) <= latest[rows]
        rows, hashes, weights, time = rows[go_on], hashes[go_on], weights[go_on], time[go_on]
    return (first & np.uint64(0xFFFFFF)).reshape(n, registers)


def _describe(batches):
    """Each text's hash of all words, band keys and distinct shingles (as 32-bit hashes)."""
    for batch, data, offsets in arrays.text_slices(batches, "text"):
        rows, hashes, weights, whole = _shingles(data, offsets)
        n = len(offsets) - 1
        signature = _signatures(rows, hashes, weights.astype(np.float64), n).reshape(n, BANDS, ROWS)
        bands = arrays.combine(*(signature[:, :, i] for i in range(ROWS)), np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)))
        ends = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc"),
                pa.array(whole.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))),
            ],
            names=["doc", "words", "bands", "shingles"],
        )


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets of shingles are similar enough."""
    joined = pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return joined.where(shared >= SIMILARITY * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _regrouped(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The buckets' members with the group of each, without buckets of a single group."""
    members = buckets.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    several = members.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return members.join(several.select("band"), "band", "left_semi")


def classify(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``class_id`` (the smallest id of the document's class) and ``copy_of``
    (the smallest id with the same words), a row for each row of ``docs``.

    The ids must be integers.  A null id gets null classes unless its text has copies.
    """
    described = materialize(
        docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text")).mapInArrow(
            _describe, "doc long, words long, bands array<long>, shingles array<int>"
        ),
        "signatures",
    )
    # Copies stand for each other: only the first of each text goes on.
    firsts = described.where("words != 0").groupBy("words").agg(F.min("doc").alias("doc"))
    copies = materialize(
        described.select("doc", "words")
        .join(firsts.withColumnRenamed("doc", "first"), "words", "left")
        .select("doc", F.coalesce("first", "doc").alias("copy_of"), (F.col("words") != 0).alias("worded")),
        "copies",
    )
    texts = described.join(copies.where("worded and doc = copy_of").select("doc").distinct(), "doc", "left_semi")
    members = texts.select("doc", F.explode("bands").alias("band")).distinct()
    leaders = members.groupBy("band").agg(F.min("doc").alias("leader"), F.count("*").alias("size")).where("size > 1")
    buckets = materialize(members.join(leaders, "band").select("band", "doc", "leader"), "buckets")
    sets = described.select("doc", "shingles").join(buckets.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
    sets = materialize(sets, "shingle-sets")

    links = materialize(_similar(buckets.where("doc != leader").select(F.col("leader").alias("a"), F.col("doc").alias("b")).distinct(), sets), "links")
    groups = connected_components(links)
    rest = materialize(_regrouped(buckets.select("band", "doc"), groups), "open-buckets")
    pairs = _pairs_by_rare_shingles(rest, sets)
    more = _similar(pairs.join(links, ["a", "b"], "left_anti"), sets)
    groups = connected_components(materialize(links.unionByName(more), "links"))
    return (
        copies.join(groups.withColumnRenamed("doc", "copy_of"), "copy_of", "left")
        .select(F.col("doc").alias(id_column), F.coalesce("group", "copy_of").alias("class_id"), "copy_of")
    )


def _pairs_by_rare_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of different groups that may be similar enough; none that is so is left out.

    With the shingles of each set in one order, rarest first, what two sets share is at most
    what follows their first common shingle.  So similar sets have a common one early on,
    and a passage that many texts share, which comes late, joins none of them.
    """
    own = members.select("doc", "group").distinct()
    each = sets.join(own, "doc").select("doc", "group", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    found = each.groupBy("shingle").agg(F.count("*").alias("found"), (F.min("group") < F.max("group")).alias("shared"))
    rarest_first = Window.partitionBy("doc").orderBy("found", "shingle")
    left = F.col("n") - F.row_number().over(rarest_first) + 1
    early = each.join(found, "shingle").withColumn("left", left).where(F.col("shared") & (F.col("left") >= SIMILARITY * F.col("n") - 1e-6))
    early = materialize(early.select("shingle", "doc", "group", "n", "left"), "rare-shingles")
    shorter = early.where((1 + SIMILARITY) * F.col("left") >= 2 * SIMILARITY * F.col("n") - 1e-6).alias("x")
    enough = (1 + SIMILARITY) * F.least("x.left", "y.left") >= SIMILARITY * (F.col("x.n") + F.col("y.n")) - 1e-6
    pairs = shorter.join(
        early.alias("y"),
        (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") != F.col("y.group")) & (F.struct("x.n", "x.doc") < F.struct("y.n", "y.doc")) & enough,
    )
    return pairs.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()


def is_first(id_column: str = "doc_id") -> Column:
    """Whether a row of :func:`classify` is the document that stays of its class."""
    return F.coalesce(F.col(id_column) == F.col("class_id"), F.lit(True))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest id; columns as they are.
    Of rows that repeat one id all stay or none; rows without an id stay."""
    dropped = classify(docs, id_column, text_column).where(~is_first(id_column)).select(id_column).distinct()
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)
