"""Language-model scores from a log-frequency Bloom filter.

Words and word pairs of the training texts are counted with Spark.  Their counts are
quantised on a log scale, and a Bloom filter holds each of them once for every level up
to its own; a count is read back by probing for level 1, 2, ... until one is missing.
The filter goes to every worker, where

    P(w | v) = (count of v w + PRIOR * P(w)) / (count of v + PRIOR)

and words outside the filter share the probability of an unknown word: that of the words
seen once (Good-Turing).  All words and pairs are kept, so the filter grows with the
training texts.  It is split by key into pieces of bounded size, and a worker reads one
after the other, so its memory doesn't grow.

Tokens are runs of bytes other than white space, with A-Z in lower case, then one end of
text.  Null texts are empty: one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm import arrays
from saldo.workspace import materialize

#: Words that make up at least one in so many tokens have their exact count in every task.
EXACT_WORDS = 4_000_000
#: Growth of the count from one level of the quantisation to the next.
LEVEL_BASE = 1.5
#: Weight of a word's own probability beside the counts of what followed the word before.
PRIOR = 100.0
PROBES = 7
BITS_PER_ENTRY = 11
#: The filter is built in so many parts at least, each from the keys that end in its number.
PARTS = 64
#: Entries that a part has at most, but for chance.
PART_ENTRIES = 4_000_000
#: Neighbouring parts go to the workers in pieces of about so many bytes.
PIECE_BYTES = 8 << 20
#: Texts are scored in slices of about so many bytes; each slice reads the whole filter.
SCORED_BYTES = 4 << 20
#: Hash that stands for the end of a text.
END = np.uint64(1)
#: Distinct counts that a task gathers before it passes them on.
GATHERED = 2_000_000


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def tokenize(data: np.ndarray, offsets: np.ndarray):
    """All texts' tokens in order, ends included: the bytes in lower case, the tokens'
    hashes, and the text that each is from."""
    lower = arrays.LOWER[data]
    starts, stops = arrays.find_tokens(lower, offsets, arrays.NOT_SPACE)
    rows = arrays.rows_of(starts, offsets)
    hashes = arrays.span_hashes(lower, starts, stops)
    at = np.searchsorted(starts, offsets[1:])
    return lower, np.insert(hashes, at, END), np.insert(rows, at, np.arange(len(offsets) - 1))


def _counted(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Adds up (key, count) arrays and passes them on whenever many have gathered."""
    keys, counts, held = [], [], 0

    def total():
        unique, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        return unique, np.bincount(inverse, np.concatenate(counts)).astype(np.int64)

    def out(unique, sums):
        return pa.RecordBatch.from_arrays([pa.array(_signed(unique)), pa.array(sums)], names=["key", "n"])

    for key, count in parts:
        keys.append(key), counts.append(count)
        held += len(key)
        if held > GATHERED:
            unique, sums = total()
            if len(unique) > GATHERED // 2:
                yield out(unique, sums)
                keys, counts, held = [], [], 0
            else:
                keys, counts, held = [unique], [sums], len(unique)
    if held:
        yield out(*total())


def _count_words(batches):
    def parts():
        for _, data, offsets in arrays.text_slices(batches, "text"):
            yield np.unique(tokenize(data, offsets)[1], return_counts=True)

    return _counted(parts())


def _places(keys: np.ndarray, level: int, part_bits: int):
    """The bits of (key, level) in the key's part, one array for each probe."""
    one = arrays.mix(keys + np.uint64(level * 0x9E3779B1))
    other = (one >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield (one + np.uint64(i) * other) % np.uint64(part_bits)


def _read(piece: Broadcast) -> np.ndarray:
    """The piece's value; unlike ``piece.value``, the worker doesn't keep it.  (Sessions
    that encrypt their files have no path here, and their workers hold all pieces.)"""
    path = getattr(piece, "_path", None)
    return piece.load_from_path(path) if path else piece.value


class CountFilter:
    """A Bloom filter of (key, level) for each level up to that of the key's count.

    ``counts`` has a row for each key (``key``, ``n``)."""

    def __init__(self, counts: DataFrame):
        level = (1 + F.floor(F.log(F.col("n").cast("double")) / float(np.log(LEVEL_BASE)) + 1e-9)).cast("int")
        counts = counts.select("key", "n", level.alias("level"))
        rows = counts.groupBy("level").agg(F.count("n"), F.sum("n")).collect()  # a row for each level
        self.means = np.zeros(max((r[0] for r in rows), default=0) + 1)
        for at, number, total in rows:
            self.means[at] = total / number
        entries = sum(r[0] * r[1] for r in rows)
        parts = PARTS
        while entries > parts * PART_ENTRIES:
            parts *= 2
        self.part_bits = part_bits = 8 * max(16, -(-entries * BITS_PER_ENTRY // (8 * parts)) * 11 // 10)

        def build(table: pa.Table) -> pa.Table:
            keys, levels = table.column("key").to_numpy().view(np.uint64), table.column("level").to_numpy()
            part, bits = int(keys[0]) & (parts - 1), np.zeros(part_bits, bool)
            for level in range(1, levels.max() + 1):
                for at in _places(keys[levels >= level], level, part_bits):
                    bits[at.astype(np.int64)] = True
            return pa.table({"part": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

        built = materialize(
            counts.select("key", "level", F.col("key").bitwiseAND(parts - 1).alias("part"))
            .groupBy("part")
            .applyInArrow(build, "part int, bits binary"),
            "filter-parts",
        )
        #: Each part's place in the order in which the parts were sent; -1 for parts without keys.
        self.slots = np.full(parts, -1)
        self.in_piece = max(1, PIECE_BYTES * 8 // part_bits)
        self.pieces: list[Broadcast] = []
        held: list[np.ndarray] = []
        send = counts.sparkSession.sparkContext.broadcast
        for slot, (part, bits) in enumerate(built.toLocalIterator()):
            self.slots[part] = slot
            held.append(np.frombuffer(bits, np.uint8))
            if len(held) == self.in_piece:
                self.pieces.append(send(np.concatenate(held)))
                held = []
        if held:
            self.pieces.append(send(np.concatenate(held)))

    def estimates(self, keys: np.ndarray) -> np.ndarray:
        """Counts read back by probing one level after the other: the mean count of the
        last level found, or 0."""
        levels = np.zeros(len(keys), np.int64)
        slots = self.slots[(keys & np.uint64(len(self.slots) - 1)).astype(np.int64)]
        pieces = np.where(slots < 0, -1, slots // self.in_piece)
        order = np.argsort(pieces, kind="stable")
        ends = np.searchsorted(pieces[order], np.arange(-1, len(self.pieces)), "right")
        for piece, start, end in zip(self.pieces, ends[:-1], ends[1:], strict=True):
            if start == end:
                continue
            bits, alive = _read(piece), order[start:end]
            for level in range(1, len(self.means)):
                first = (slots[alive] % self.in_piece * self.part_bits).astype(np.uint64)
                found = np.ones(len(alive), bool)
                for at in _places(keys[alive], level, self.part_bits):
                    at = first + at
                    found &= (bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1
                alive = alive[found]
                if not len(alive):
                    break
                levels[alive] = level
        return self.means[levels]


@dataclass
class Model:
    """What the workers need."""

    n: int  #: training tokens
    v: int  #: distinct ones
    keys: np.ndarray | None  #: hashes of the words with exact counts, sorted; EXACT_WORDS at most
    counts: np.ndarray | None  #: those counts
    words: CountFilter
    pairs: CountFilter
    unknown: float  #: probability of a word that the filter doesn't hold

    def index(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes among the exact words, -1 for others."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


def _pairs(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens that another one of their text follows, and the pairs' keys."""
    at = np.flatnonzero(rows[:-1] == rows[1:])
    return at, arrays.combine(hashes[at], hashes[at + 1])


def _count_pairs(batches):
    def parts():
        for _, data, offsets in arrays.text_slices(batches, "text"):
            yield np.unique(_pairs(*tokenize(data, offsets)[1:])[1], return_counts=True)

    return _counted(parts())


def _summed(texts: DataFrame, count, purpose: str) -> DataFrame:
    return materialize(texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), purpose)


def fit(texts: DataFrame) -> tuple[Model, DataFrame]:
    """The model of the column ``text`` of ``texts``, and the table of all distinct
    training tokens (``key``) with their counts (``n``).  Without texts, nothing is known."""
    texts = texts.select(F.col("text").cast("string").alias("text"))
    counts = _summed(texts, _count_words, "word-counts")
    n, v, once = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1)).first())
    exact = counts.where(F.col("n") >= n / EXACT_WORDS).toArrow()  # EXACT_WORDS rows at most, as each holds that share
    keys = exact.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    pairs = _summed(texts, _count_pairs, "pair-counts")
    unknown = min(1.0, (once + 0.5) / (n + 1))
    return Model(n, v, keys[order], exact.column("n").to_numpy()[order], CountFilter(counts), CountFilter(pairs), unknown), counts


def log_probabilities(model: Model, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """log10 P(token | the one before) for each token of some texts."""
    unique, inverse = np.unique(hashes, return_inverse=True)
    count = model.words.estimates(unique)
    single = np.where(count > 0, count / max(1, model.n) * (1 - model.unknown), model.unknown)[inverse]
    at = model.index(unique)
    count[at >= 0] = model.counts[at[at >= 0]]
    first, keys = _pairs(hashes, rows)
    before = count[inverse[first]]
    keys, inverse = np.unique(keys, return_inverse=True)
    both = np.minimum(before, model.pairs.estimates(keys)[inverse])
    single[first + 1] = (both + PRIOR * single[first + 1]) / (before + PRIOR)
    return np.log10(single)


_PART = "id long, key long, tokens long, known long, base double, score double"


def _score(batches, model: Model):
    """For each text a row of sums over kept words, and a row for each other word."""
    for batch, data, offsets in arrays.text_slices(batches, "text", SCORED_BYTES):
        _, hashes, rows = tokenize(data, offsets)
        at = model.index(hashes)
        kept = at >= 0
        n = len(offsets) - 1
        base = np.log10(((model.counts[at[kept]] if len(model.keys) else 0) + 0.5) / (model.n + 0.5 * (model.v + 1)))
        score = log_probabilities(model, hashes, rows)
        ids = batch.column("id")
        whole = [ids, pa.nulls(n, pa.int64()), *map(pa.array, (np.bincount(rows, minlength=n), np.bincount(rows[kept], minlength=n), np.bincount(rows[kept], base, n), np.bincount(rows, score, n)))]
        yield pa.RecordBatch.from_arrays(whole, schema=_arrow_schema())
        other = np.flatnonzero(~kept)
        order = np.lexsort((hashes[other], rows[other]))
        row, key = rows[other][order], hashes[other][order]
        new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (key[1:] != key[:-1])]) if len(row) else np.zeros(0, int)
        times = np.diff(np.append(new, len(row)))
        nothing = pa.nulls(len(new), pa.float64())
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(row[new])), pa.array(_signed(key[new])), pa.array(times), pa.nulls(len(new), pa.int64()), nothing, nothing], schema=_arrow_schema())


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "double": pa.float64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in _PART.split(", "))])


def score_texts(docs: DataFrame, model: Model, counts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores every text: ``id_column``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``base_score`` (add-half unigram model with exact counts) and ``score``
    (log10 probability under the filter's model).  Repeated ids are summed into one row.

    Exact counts of frequent words are at hand in every task; only the other words are
    joined with the table of counts, and none of those has more than n / EXACT_WORDS rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.keys, model.counts))
    rest = replace(model, keys=None, counts=None)
    parts = materialize(
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        .mapInArrow(lambda batches: _score(batches, replace(rest, keys=shared.value[0], counts=shared.value[1])), _PART),
        "score-parts",
    )
    whole = parts.where(F.col("key").isNull()).drop("key")
    found = F.coalesce("n", F.lit(0))
    other = (
        parts.where(F.col("key").isNotNull())
        .select("id", "key", F.col("tokens").alias("times"))
        .join(counts.where(F.col("n") < model.n / EXACT_WORDS), "key", "left")
        .select(
            "id",
            F.lit(0).cast("long").alias("tokens"),
            F.when(found > 0, F.col("times")).otherwise(0).alias("known"),
            (F.col("times") * F.log10((found + 0.5) / F.lit(model.n + 0.5 * (model.v + 1)))).alias("base"),
            F.lit(0.0).alias("score"),
        )
    )
    return (
        whole.unionByName(other)
        .groupBy("id")
        .agg(*(F.sum(x).alias(y) for x, y in (("tokens", "n_tokens"), ("known", "n_known"), ("base", "base_score"), ("score", "score"))))
        .withColumnRenamed("id", id_column)
    )
