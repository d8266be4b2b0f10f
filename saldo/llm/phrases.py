"""Frequent phrases by Toivonen's method, and how closely their words belong together.

A phrase can only be frequent if the phrases without its first and without its last word are.
A sample of the texts, mined with a lower threshold, proposes phrases.  One pass over all texts
then counts the proposed ones and their negative border: every phrase that isn't proposed while
its two shorter ones are.  If something in the border turns out frequent, longer phrases may have
been missed, so an expansion pass counts what the frequent phrases found so far lead to, and what
that leads to in turn, until nothing is left to count.  The result is exact whatever the sample
holds; a poor one only leaves more to the expansion.

The proposed phrases go to the tasks as a table of hashed bits of fixed size.  Hashes that
collide let some needless phrases be counted, and no phrase is missed.

Phrases are counted for each language by itself.  Texts are split into pieces at ``.,;:!?`` and
line breaks, and pieces into words at spaces and tabs; A-Z are in lower case.  Null texts have
no words, and a null language counts as ``und``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm import arrays
from saldo.workspace import materialize

#: One text in so many is in the sample, chosen by a hash of its id.
SAMPLED = 4
#: Words of the longest phrases.
LONGEST = 4
#: Bits of the table of proposed phrases; 8 MB at any size of the input.
TABLE_BITS = 1 << 26

_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IS_WORD = ~_IS_BREAK
_IS_WORD[[0x20, 0x09]] = False


def _phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The texts' words end to end with one space between, where each starts and ends there,
    its text, and how many words of its piece follow it, up to the longest phrase."""
    lower = arrays.LOWER[data]
    starts, ends = arrays.find_tokens(lower, offsets, _IS_WORD)
    sizes = ends - starts
    out = np.cumsum(sizes + 1) - sizes - 1
    spaced = np.append(lower, np.uint8(0x20))
    at = np.repeat(starts - out, sizes + 1) + np.arange(int(sizes.sum()) + len(sizes))
    at[out + sizes] = len(lower)
    broken = np.append(0, np.cumsum(_IS_BREAK[lower]))
    text = arrays.rows_of(starts, offsets)
    linked = np.append((broken[ends[:-1]] == broken[starts[1:]]) & (text[:-1] == text[1:]), False) if len(starts) else np.zeros(0, bool)
    follow = linked.astype(np.int8)
    for _ in range(LONGEST - 2):
        follow = np.where(linked, 1 + np.append(follow[1:], 0), 0)
    return spaced[at], out, out + sizes, text, follow
#: Phrases that longer ones can be made of.
_IS_SHORTER = f"words between 1 and {LONGEST - 1}"
#: ``kind`` is twice the number of words, and one more for phrases outside the last table.
_COUNTED = "lang string, phrase string, kind int, n long"
#: Texts are handled in slices of about this many bytes.
SLICE_BYTES = 3 << 20


def _keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lang: pa.DictionaryArray) -> np.ndarray:
    """A hash of each phrase in its language."""
    names = [hashlib.blake2b((x or "").encode(), digest_size=8).digest() for x in lang.dictionary.to_pylist()]
    return arrays.combine(arrays.span_hashes(data, starts, ends), np.frombuffer(b"".join(names), np.uint64)[lang.indices.to_numpy()])


def _holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(TABLE_BITS - 1)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _rows(lang: pa.DictionaryArray, phrases: pa.Array, kind: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [lang.dictionary.take(lang.indices), phrases, pa.array(kind.astype(np.int32)), pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "kind", "n"])


def _whole_table(slots: np.ndarray, bits: np.ndarray) -> np.ndarray:
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[slots] = bits
    return table


def _count(batches: Iterator[pa.RecordBatch], tables: list[np.ndarray], expand: bool) -> Iterator[pa.RecordBatch]:
    """Counts the phrases whose two shorter ones are in the last of the tables, and that no pass
    with an earlier table has counted.  The first pass also counts all words, and their total as
    the phrase of no words.  With ``expand``, phrases that are counted for the first time lead on
    to longer ones, as if they were in the table."""
    for batch, data, offsets in arrays.text_slices(batches, "text", SLICE_BYTES):
        joined, starts, ends, text, follow = _phrases(data, offsets)
        names = batch.column("lang").dictionary_encode()
        lang = names.indices.to_numpy()[text]
        of = lambda at: pa.DictionaryArray.from_arrays(pa.array(lang[at], pa.int32()), names.dictionary)
        if len(tables) == 1:
            total = np.bincount(lang, minlength=len(names.dictionary))
            each = pa.DictionaryArray.from_arrays(pa.array(np.arange(len(total)), pa.int32()), names.dictionary)
            yield _rows(each, pa.array([""] * len(total)), np.zeros(len(total)), total)
        at = np.arange(len(starts))
        # By table, the places where a phrase of so many words starts that its pass has followed.
        followed = np.ones((len(tables), len(starts) + 1), bool)
        for words in range(1, LONGEST + 1):
            if words > 1:
                at = at[follow[at] >= words - 1]
                at = at[followed[-1, at] & followed[-1, at + 1]]
            reached = followed[:, at] & (followed[:, at + 1] | (words == 1))
            keys = _keys(joined, starts[at], ends[at + words - 1], of(at))
            held = np.array([_holds(table, keys) for table in tables])
            new = ~reached[:-1].any(0)
            held[-1] |= new & expand
            followed = np.zeros_like(followed)
            followed[:, at] = reached & held
            _, first, n = np.unique(keys[new], return_index=True, return_counts=True)
            border, first = ~held[-1][new][first], at[new][first]
            sizes = ends[first + words - 1] - starts[first]
            cuts = np.append(0, np.cumsum(sizes)).astype(np.int32)
            phrases = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(cuts), pa.py_buffer(arrays.gather(joined, starts[first], sizes))])
            yield _rows(of(first), phrases, 2 * words + border, n)


def _table_of(phrases: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The words of 64 bits in the table of the phrases' hashes that aren't 0, and their places:
    TABLE_BITS at most, however many phrases there are."""

    def bits(batches):
        for batch, data, offsets in arrays.text_slices(batches, "phrase"):
            keys = _keys(data, offsets[:-1], offsets[1:], batch.column("lang").dictionary_encode()) & np.uint64(TABLE_BITS - 1)
            slots, which = np.unique(keys >> np.uint64(6), return_inverse=True)
            own = np.zeros(len(slots), np.uint64)
            np.bitwise_or.at(own, which, np.uint64(1) << (keys & np.uint64(63)))
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(own.view(np.int64))], names=["slot", "bits"])

    found = phrases.select("lang", "phrase").mapInArrow(bits, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    return found.column("slot").to_numpy().astype(np.int32), found.column("bits").to_numpy().view(np.uint64)


def _leads_on(found: DataFrame) -> bool:
    """Whether a frequent phrase from the border and another frequent one overlap so that they
    make a longer phrase."""
    border = found.where("border").where(_IS_SHORTER)
    words = F.split("phrase", " ")
    first, last = (F.array_join(F.slice(words, start, F.size(words) - 1), " ") for start in (1, 2))
    ends = lambda frame, side: frame.select("lang", "words", side.alias("shared")).distinct()
    other = found.where("words > 0")
    follow = ends(border, last).join(ends(other, first), ["lang", "words", "shared"], "left_semi")
    lead = ends(border, first).join(ends(other, last), ["lang", "words", "shared"], "left_semi")
    return not follow.unionByName(lead).isEmpty()


def _mine(texts: DataFrame, least: int, proposed: DataFrame | None = None) -> DataFrame:
    """All phrases that occur ``least`` times, by passes that start from the proposed ones, or
    that find phrases of one word more each without any."""
    shared, found = [], None
    table = (np.zeros(0, np.int32), np.zeros(0, np.uint64)) if proposed is None else _table_of(proposed.where(_IS_SHORTER))
    while True:
        shared.append(texts.sparkSession.sparkContext.broadcast(table))
        expand = proposed is not None and len(shared) > 1
        counts = texts.mapInArrow(lambda batches, shared=tuple(shared), expand=expand: _count(batches, [_whole_table(*t.value) for t in shared], expand), _COUNTED)
        # Each slice's phrases are summed already and most are rare, so they are dealt out as they are.
        counts = counts.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.max("kind").alias("kind"))
        counts = counts.where((F.col("n") >= least) | (F.col("kind") == 0))
        counts = counts.select("lang", F.floor(F.col("kind") / 2).cast("int").alias("words"), "phrase", (F.col("kind") % 2 == 1).alias("border"), "n")
        new = materialize(counts, "phrase-counts")
        found = new if found is None else found.withColumn("border", F.lit(False)).unionByName(new)
        if not _leads_on(found):
            for table in shared:  # all counts are written
                table.destroy()
            return found.drop("border")
        table = _table_of(found.where(_IS_SHORTER))


def frequent_phrases(docs: DataFrame, least: int = 30, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Every phrase of up to four words that occurs ``least`` times in a language, with its exact
    count: ``lang``, ``words``, ``phrase`` (one space between words) and ``n``.  The phrase of no
    words has the number of all words."""
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text")
    )
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0).drop("id")
    expected = least / SAMPLED
    proposed = _mine(sample, max(2, int(expected - expected**0.5)))
    return _mine(texts.drop("id"), least, proposed)


def _whole(column: Column) -> Column:
    return column.cast("decimal(20,0)")


def collocations(found: DataFrame, absorbed: float = 0.8) -> DataFrame:
    """Phrases of two words and more whose words belong together, from all frequent phrases.

    A phrase with ``a`` occurrences is cut after each of its words; the parts occur ``l`` and
    ``r`` times.  ``score`` is floor(2000000 a / (l + r)) of the weakest cut, the first one if
    several are.  Phrases go that stand inside a longer one with ``absorbed`` of their
    occurrences or more.  ``n`` is the number of the language's words."""
    words, percent = F.split("phrase", " "), round(100 * absorbed)
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    counts = found.where("words > 0").select("lang", "phrase", F.col("n"))
    phrases = found.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("cast(2000000 * cast(a as decimal(20,0)) as decimal(30,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
    inner = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    around = inner.select("lang", part(F.col("at"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = F.col("longer").isNull() | (100 * _whole(F.col("longer")) < percent * _whole(F.col("a")))
    total = found.where("words = 0").select("lang", "n")  # a row for each language
    kept = scored.join(around, ["lang", "phrase"], "left").where(free).join(total, "lang")
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
