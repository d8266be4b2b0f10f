"""Removes long byte strings that occur more than once, by sorting suffixes.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else, in
another text or the same one.  The suffixes of a whole corpus are never sorted together:

1. Each string of ``LENGTH`` bytes has an anchor, the ``GRAM`` bytes in it with the smallest
   hash (the first such).  Equal strings have equal anchors at the same place, so strings
   need to be compared only if their anchors are equal.  Neighbouring strings with one
   anchor form a stretch of text.
2. Equal stretches are counted.  Those that occur twice are repeated as a whole.  Two
   different stretches can share a string only if they also agree on the ``SIDE`` bytes before
   their anchors or on those after: a string has so many on one side at least.  Stretches that
   agree with no other on either side are done.
3. Those are dealt out by anchor, and the suffixes of some megabytes of them at a time are
   sorted in two stages: directly where a byte is not greater than the next, and the rest
   induced from these, one scan for each first byte.  A string is repeated if it shares
   ``LENGTH`` bytes with the suffix sorted before or after it.

An anchor with more than ``CROWD`` different stretches would not fit in a task; the strings
around it are counted by their hashes instead, which Spark adds up in every task first.

Null texts are empty.  Equal texts of ``LENGTH`` bytes or more are removed as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm import arrays
from saldo.workspace import materialize

LENGTH = 400
GRAM = 32
SIDE = (LENGTH - GRAM) // 2
CROWD = 10_000
#: Text that is sorted together, on average.
BLOCK_BYTES = 4 << 20


def _fixed_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on that has as many."""
    starts = np.arange(max(0, len(data) - size + 1))
    return arrays.span_hashes(data, starts, starts + size)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 :][:n])


def _stretches(batches):
    """The stretches of each text: anchor, first and last start, a hash of their bytes, and
    one of the anchor with each side that the stretch holds in full."""
    for batch, data, offsets in arrays.text_slices(batches, "text"):
        if len(data) < LENGTH:
            continue
        grams = _fixed_hashes(data, GRAM)
        low = np.uint64((1 << 31) - 1)
        anchor = (_smallest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1) & low).astype(np.int64)
        row = np.searchsorted(offsets, np.arange(len(anchor)), "right") - 1
        inside = np.arange(len(anchor)) + LENGTH <= offsets[row + 1]
        at = np.flatnonzero(inside)
        if not len(at):
            continue
        new = np.r_[True, (anchor[at[1:]] != anchor[at[:-1]]) | (row[at[1:]] != row[at[:-1]])]
        first = at[new]
        last = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1]
        digest = arrays.span_hashes(data, first, last + LENGTH)
        begin = offsets[row[first]]
        middle = anchor[first]
        has_left, has_right = middle - SIDE >= first, middle + GRAM + SIDE <= last + LENGTH
        left = arrays.span_hashes(data, np.where(has_left, middle - SIDE, middle), middle + GRAM)
        right = arrays.span_hashes(data, middle, np.where(has_right, middle + GRAM + SIDE, middle + GRAM)) ^ np.uint64(1)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(grams[anchor[first]].view(np.int64)),
                pa.array(digest.view(np.int64)),
                batch.column("doc").take(pa.array(row[first])),
                pa.array((first - begin).astype(np.int32)),
                pa.array((last - begin).astype(np.int32)),
                pa.array(left.view(np.int64), mask=~has_left),
                pa.array(right.view(np.int64), mask=~has_right),
            ],
            names=["anchor", "digest", "doc", "first", "last", "left", "right"],
        )


_STRETCH = "anchor long, digest long, doc long, first int, last int, left long, right long"


class _Text:
    """A block of text with what comparing its parts needs."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        padded = np.concatenate([data, np.zeros(2 * LENGTH, np.uint8)])
        self.data = padded
        self.words = np.zeros(len(padded) - 7, np.uint64)  # eight bytes from each place on, as a number
        for i in range(8):
            self.words = (self.words << np.uint64(8)) | padded[i : len(padded) - 7 + i]

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        return arrays.span_hashes_at(self.data, at, size)


def _sort_directly(text: _Text, places: np.ndarray) -> np.ndarray:
    """The places in the order of the ``LENGTH`` bytes from each on."""
    order = np.argsort(text.words[places], kind="stable")
    at = places[order]
    key = text.words[at]
    slot = np.arange(len(at))
    new = np.r_[True, key[1:] != key[:-1]] if len(at) else np.zeros(0, bool)
    depth = np.full(len(at), 8)
    while len(slot):
        # groups of one are in place; so are groups that agree to the end
        group = np.cumsum(new) - 1
        go_on = (np.bincount(group)[group] > 1) & (depth < LENGTH)
        slot, group, depth = slot[go_on], group[go_on], depth[go_on]
        if not len(slot):
            break
        new = np.r_[True, group[1:] != group[:-1]]
        begins = np.flatnonzero(new)
        sizes = np.diff(np.append(begins, len(slot)))
        for span in (256, 128, 64, 32, 16, 8):  # to the word where the group first differs
            found = text.hashes(at[slot] + np.minimum(depth, LENGTH), span)
            same = np.logical_and.reduceat(np.r_[True, found[1:] == found[:-1]] | new, begins)
            depth = depth + span * np.repeat(same, sizes)
        key = text.words[at[slot] + np.minimum(depth, LENGTH)]
        number = np.repeat(np.arange(len(begins)), sizes)
        order = np.lexsort((key, number))
        at[slot] = at[slot][order]
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
        depth = depth + 8
    return at


def sort_suffixes(data: np.ndarray) -> np.ndarray:
    """All places of ``data`` in the order of the ``LENGTH`` bytes from each on.

    A suffix whose first byte is not greater than its second is sorted directly.  Any other
    one, c + s with s starting below c, is induced: reading the sorted suffixes s in order
    gives the order of all c + s, and they come before the direct ones with that byte."""
    text = _Text(data)
    n = text.size
    own, after = text.data[:n], text.data[1 : n + 1].copy()
    if n:
        after[-1] = 0
    direct = _sort_directly(text, np.flatnonzero(own <= after))
    cuts = np.searchsorted(own[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n and own[-1] > 0:
        induced[own[-1]].append(np.array([n - 1]))  # before the empty suffix
    out = []
    for byte in range(256):
        bucket = np.concatenate([*induced[byte], direct[cuts[byte] : cuts[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[own[before] > byte]
        before = before[np.argsort(own[before], kind="stable")]
        edges = np.flatnonzero(np.diff(own[before], prepend=own[before][:1])).tolist()
        for part in np.split(before, edges):
            if len(part):
                induced[own[part[0]]].append(part)
    return np.concatenate(out).astype(np.int64)


def _repeated_starts(table: pa.Table) -> pa.Table:
    """Runs of starts whose strings occur in another stretch of the table as well."""
    data, offsets = arrays.text_bytes(table.column("part").combine_chunks())
    doc, first = table.column("doc").to_numpy(), table.column("first").to_numpy()
    valid = np.zeros(len(data) + 1, np.int64)
    np.add.at(valid, offsets[:-1], 1)
    np.add.at(valid, offsets[1:] - LENGTH + 1, -1)
    valid = np.cumsum(valid)[:-1] > 0
    order = sort_suffixes(data)
    order = order[valid[order]]
    hashes = arrays.span_hashes(data, order, order + LENGTH)
    shared = hashes[1:] == hashes[:-1]
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][shared]] = True
    repeated[order[:-1][shared]] = True
    return _runs(np.flatnonzero(repeated), offsets, doc, first)


def _runs(at: np.ndarray, offsets: np.ndarray, doc: np.ndarray, first: np.ndarray) -> pa.Table:
    row = np.searchsorted(offsets, at, "right") - 1
    new = np.r_[True, (at[1:] != at[:-1] + 1) | (row[1:] != row[:-1])] if len(at) else np.zeros(0, bool)
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(at))[: len(begins)] - 1
    shift = first[row] - offsets[row]
    return pa.table(
        {
            "doc": pa.array(doc[row[begins]], pa.int64()),
            "first": pa.array((at + shift)[begins].astype(np.int32)),
            "last": pa.array((at + shift)[ends].astype(np.int32)),
        }
    )


def _cut(batches):
    """The text of each wanted stretch."""
    for batch in batches:
        for doc, text, wanted in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
            data = text.as_buffer()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([w["anchor"] for w in wanted], pa.int64()),
                    pa.array([w["crowded"] for w in wanted], pa.bool_()),
                    pa.array([doc] * len(wanted), pa.int64()),
                    pa.array([w["first"] for w in wanted], pa.int32()),
                    pa.array([data[w["first"] : w["last"] + LENGTH].to_pybytes() for w in wanted], pa.binary()),
                ],
                names=["anchor", "crowded", "doc", "first", "part"],
            )


def _each_string(batches):
    """A hash of every string in the stretches, with its place."""
    for batch, data, offsets in arrays.text_slices(batches, "part"):
        hashes = _fixed_hashes(data, LENGTH)
        row = np.searchsorted(offsets, np.arange(len(hashes)), "right") - 1
        at = np.flatnonzero(np.arange(len(hashes)) + LENGTH <= offsets[row + 1])
        start = batch.column("first").to_numpy()[row[at]] + at - offsets[row[at]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[at].view(np.int64)), batch.column("doc").take(pa.array(row[at])), pa.array(start.astype(np.int32))], names=["string", "doc", "first"]
        )


def _repeated(texts: DataFrame) -> DataFrame:
    """``doc`` (a hash of the text), ``first`` and ``last``: runs of starts of repeated
    strings, in all texts together."""
    stretches = materialize(texts.mapInArrow(_stretches, _STRETCH), "stretches")
    kinds = stretches.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "last", "left", "right")).alias("at"))
    kinds = materialize(kinds, "stretch-kinds")
    whole = stretches.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi").select("doc", "first", "last")
    sides = kinds.select("anchor", "digest", "at.doc", "at.first", "at.last", F.explode(F.array("at.left", "at.right")).alias("side")).where("side is not null")
    agreed = sides.groupBy("side").agg(F.count("*").alias("kinds")).where("kinds > 1").select("side")
    agreeing = materialize(sides.join(agreed, "side", "left_semi").drop("side").distinct(), "agreeing-stretches")
    anchors = agreeing.groupBy("anchor").agg(F.count("*").alias("kinds"))
    wanted = agreeing.join(anchors, "anchor").select("doc", "first", "last", "anchor", (F.col("kinds") > CROWD).alias("crowded"))
    wanted = materialize(wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "crowded", "first", "last")).alias("wanted")), "wanted")
    parts = texts.join(wanted, "doc").select("doc", "text", "wanted").mapInArrow(_cut, "anchor long, crowded boolean, doc long, first int, part binary")
    parts = materialize(parts, "stretch-texts")  # copies of a text give the same rows
    size = parts.agg(F.sum(F.length("part"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    sorted_ = (
        parts.where("not crowded")
        .dropDuplicates(["anchor", "doc", "first"])
        .groupBy(F.pmod("anchor", F.lit(blocks)).alias("block"))
        .applyInArrow(_repeated_starts, "doc long, first int, last int")
    )
    strings = parts.where("crowded").dropDuplicates(["anchor", "doc", "first"]).select("doc", "first", "part").mapInArrow(_each_string, "string long, doc long, first int")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    counted = strings.join(twice, "string", "left_semi").select("doc", "first", F.col("first").alias("last"))
    return whole.unionByName(sorted_).unionByName(counted)


def _without(batches):
    """Each text's bytes that stay, and how many go in how many spans."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8)
            gone = np.zeros(len(data) + 1, np.int64)
            for run in starts.as_py() or ():
                gone[run["first"]] += 1
                gone[run["last"] + LENGTH] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((gone[1:] & ~gone[:-1]).sum() + (gone[:1]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and the
    bytes ``kept``, a row for each row of ``docs``."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    own = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("doc", F.xxhash64("text"))
    starts = _repeated(own.select("doc", "text")).groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("starts"))
    joined = own.join(materialize(starts, "repeated-starts"), "doc", "left").select("id", "text", "starts")
    kind = own.schema["id"].dataType.simpleString()
    return joined.mapInArrow(_without, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)
