"""Groups of spelling variants: each word with the far more frequent word one edit away.

Two words that differ by one inserted, deleted or replaced character share a half: the edit
lies in one half, and the other is the same in both.  So a search scheme of two parts finds
every such pair.  One reads words from their ends: it matches the second half exactly and
extends across the first one, allowing one error.  The other does the same from the words'
beginnings.  Each runs on an FM-index of the words of a block, with a mark after each word: a
match is an interval of suffix ranks, and one more character narrows it by two rank queries.

Blocks are made by Spark.  A word goes to the block of its own half, and of the halves that
words one character shorter or longer would share with it, so everything that a search can find
lies in its block.  A half that very many words share is spread over several blocks, and its
words are searched in each of them.  What a search finds is summed up at once, so pairs of
words are never listed.

Null texts have no words; without words the result is empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.workspace import materialize

#: Words of a block; a half with more words than this is spread over several blocks.
BLOCK_WORDS = 50_000
#: Searches that run together.
TOGETHER = 1 << 14
_FOUND = "word string, n_near long, form string, form_n long"


class RankIndex:
    """The FM-index of some texts: counts of each symbol in the Burrows-Wheeler transform.

    ``symbols`` holds the texts end to end, each with a 0 after it.  Suffixes are compared up to
    their 0; equal ones keep the order of their texts."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        stops = np.flatnonzero(symbols == 0)
        self.texts = len(stops)
        stop = np.repeat(stops, np.diff(np.append(-1, stops)))
        rank, step, at = symbols.astype(np.int64), 1, np.arange(n)
        longest = int(np.diff(np.append(-1, stops)).max())
        while step < longest:  # orders suffixes by twice as many symbols each time
            later = np.where(at + step <= stop, rank[np.minimum(at + step, n - 1)], 0)
            rank = np.unique(rank * (n + 1) + later, return_inverse=True)[1]
            step *= 2
        order = np.argsort(rank, kind="stable")
        before = symbols[order - 1]
        self.whole = np.searchsorted(stops, order[before == 0])  # texts by the rank of their first suffix
        alphabet = int(symbols.max()) + 1
        self.first = np.append(0, np.cumsum(np.bincount(symbols, minlength=alphabet)))[:-1]
        words = n // 64 + 1
        self.bits, self.counts = np.zeros((alphabet, words), np.uint64), np.zeros((alphabet, words), np.int64)
        for symbol in range(alphabet):
            packed = np.zeros(words * 8, np.uint8)
            own = np.packbits(before == symbol, bitorder="little")
            packed[: len(own)] = own
            self.bits[symbol] = packed.view("<u8")
            self.counts[symbol, 1:] = np.cumsum(np.bitwise_count(self.bits[symbol]), dtype=np.int64)[:-1]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often the symbol stands in the transform before the row."""
        word, bit = row >> 6, (row & 63).astype(np.uint64)
        return self.counts[symbol, word] + np.bitwise_count(self.bits[symbol, word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of what is matched with one more symbol on its left."""
        return self.first[symbol] + self.rank(symbol, low), self.first[symbol] + self.rank(symbol, high)


def search(index: RankIndex, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, exact: np.ndarray, held: np.ndarray, at_edge: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word asked for and a text of the index that differs by one edit, each once.

    The last ``exact`` symbols of a word must match, and the edit lies before them.  ``held``
    tells whether the word itself is in the index.  An insertion right before the exact part,
    and whatever gives the same text, is left out unless ``at_edge``."""
    alphabet = np.arange(1, len(index.first))
    word = np.arange(len(starts))
    low, high = np.zeros(len(word), np.int64), np.full(len(word), index.texts)
    edited = tuple(np.zeros(0, np.int64) for _ in range(4))  # word, symbols left, low, high
    asked, found = [], []
    depth = 0
    while len(word) or len(edited[0]):
        left = sizes[word] - depth
        own = symbols[starts[word] + np.maximum(left, 1) - 1]
        right = np.where(depth > 0, symbols[np.minimum(starts[word] + left, len(symbols) - 1)], 0)
        new = []
        open_ = np.flatnonzero(depth >= exact[word])
        if len(open_):
            w, rest, lo, hi = word[open_], left[open_], low[open_], high[open_]
            edge = (depth == exact[w]) & at_edge
            drop = (rest > 0) & (edge | (own[open_] != right[open_]))  # of a run of one letter one goes
            new.append((w[drop], rest[drop] - 1, lo[drop], hi[drop]))
            each, symbol = np.repeat(np.arange(len(w)), len(alphabet)), np.tile(alphabet, len(w))
            below, above = index.extend(symbol, lo[each], hi[each])
            some = above > below
            each, symbol, below, above = each[some], symbol[some], below[some], above[some]
            add = edge[each] | ((symbol != right[open_][each]) & (depth > exact[w[each]]))
            new.append((w[each][add], rest[each][add], below[add], above[add]))
            change = (rest[each] > 0) & (symbol != own[open_][each])
            new.append((w[each][change], rest[each][change] - 1, below[change], above[change]))
        if len(edited[0]):  # goes on without another edit
            w, rest, lo, hi = edited
            done = rest == 0
            row, end = index.rank(np.zeros(done.sum(), np.int64), lo[done]), index.rank(np.zeros(done.sum(), np.int64), hi[done])
            asked.append(w[done][end > row]), found.append(index.whole[row[end > row]])
            w, rest, lo, hi = (x[~done] for x in edited)
            lo, hi = index.extend(symbols[starts[w] + rest - 1], lo, hi)
            new.append((w[hi > lo], rest[hi > lo] - 1, lo[hi > lo], hi[hi > lo]))
        edited = tuple(np.concatenate(x) for x in zip(*new, strict=True)) if new else tuple(x[:0] for x in edited)
        more = left > 0
        word, own = word[more], own[more]
        low, high = index.extend(own, low[more], high[more])
        alone = high - low <= held[word]  # nothing is left but the word itself
        word, low, high = word[~alone], low[~alone], high[~alone]
        depth += 1
    return (np.concatenate(asked), np.concatenate(found)) if asked else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _search_block(table: pa.Table) -> pa.Table:
    """Counts each asked word's near ones in the block, and takes the most frequent."""
    column = table.column("view").combine_chunks().dictionary_encode()
    which = column.indices.to_numpy()
    views, n = column.dictionary.to_pylist(), np.zeros(len(column.dictionary), np.int64)
    asks, held = np.zeros(len(views), bool), np.zeros(len(views), bool)
    n[which] = table.column("n").to_numpy()
    asks[which[table.column("asks").to_numpy(zero_copy_only=False)]] = True
    held[which[table.column("held").to_numpy(zero_copy_only=False)]] = True
    forward = not table.column("backward")[0].as_py()
    points = np.frombuffer("\0".join([*views, ""]).encode("utf-32-le"), np.uint32)
    symbols = np.unique(points, return_inverse=True)[1]
    sizes = np.array([len(v) for v in views])
    starts = np.cumsum(sizes + 1) - sizes - 1
    inside = np.flatnonzero(held)
    asked, near = [], []
    if len(inside):
        index = RankIndex(symbols[np.repeat(held, sizes + 1)])
        questions = np.flatnonzero(asks)
        for at in range(0, len(questions), TOGETHER):
            some = questions[at : at + TOGETHER]
            exact = sizes[some] // 2 if forward else sizes[some] - sizes[some] // 2
            a, b = search(index, symbols, starts[some], sizes[some], exact, held[some].astype(np.int64), at_edge=forward)
            asked.append(some[a]), near.append(inside[b])
    asked, near = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (asked, near))
    turned = [v[::-1] for v in views] if forward else views
    place = np.argsort(np.argsort(np.array(turned, object))) if len(asked) else np.zeros(0, np.int64)
    order = np.lexsort((place[near], -n[near], asked))
    asked, near = asked[order], near[order]
    first = np.flatnonzero(np.append(True, asked[1:] != asked[:-1])) if len(asked) else np.zeros(0, np.int64)
    pick = lambda rows: pa.array([turned[i] for i in rows], pa.string())
    return pa.table([pick(asked[first]), pa.array(np.diff(np.append(first, len(asked)))), pick(near[first]), pa.array(n[near[first]])], names=["word", "n_near", "form", "form_n"])


def _half(size: Column, backward: Column) -> Column:
    """How many characters a word of a size must share with its variants, seen from its end."""
    return F.when(backward, size - F.floor(size / 2)).otherwise(F.floor(size / 2)).cast("int")


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct words (``word``, ``n``) that has others one edit away: their
    number ``n_near``, and the most frequent one with its count (``form``, ``form_n``); of
    equally frequent ones the first in code-point order."""
    backward, size = F.col("backward"), F.length("word")
    views = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward")).withColumn(
        "view", F.when(backward, F.col("word")).otherwise(F.reverse("word"))
    )
    halves = F.array_distinct(F.array(*(_half(size + i, backward) for i in (-1, 0, 1))))
    keyed = views.withColumn("half", F.explode(halves)).select(
        "backward", "view", "n", F.substring(F.col("view"), size - F.col("half") + 1, F.col("half")).alias("key"), (F.col("half") == _half(size, backward)).alias("asks")
    )
    keyed = materialize(keyed, "words-by-half")
    crowded = keyed.groupBy("backward", "key").count().where(F.col("count") > BLOCK_WORDS)
    crowded = crowded.select("backward", "key", F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("view"), F.col("pieces")).cast("int")
    dealt = (
        keyed.join(crowded, ["backward", "key"], "left")
        .na.fill(1, ["pieces"])
        .withColumn("piece", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("pieces") - 1)).otherwise(F.array(own))))
        .withColumn("held", F.col("piece") == own)
    )
    blocks = max(1, -(-keyed.count() // (2 * BLOCK_WORDS)))
    spread = F.col("pieces") > 1  # then each piece is a block of its own, so that nothing is found in two of them
    block = F.when(spread, F.col("piece")).otherwise(F.pmod(F.xxhash64("key"), F.lit(blocks))).alias("block")
    dealt = dealt.select("backward", block, F.when(spread, F.col("key")).alias("half"), "view", "n", "asks", "held")
    found = dealt.groupBy("backward", "block", "half").applyInArrow(_search_block, _FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each distinct word (``word``, ``n``) with ``n_near``, its ``form``, the most frequent
    word one edit away if that is at least ``times`` as frequent, with ``form_n``, and its
    ``root``, which the forms lead to; the word itself if it has no form."""
    near = near_words(words)
    far = F.col("form_n") >= times * F.col("n")
    linked = materialize(
        words.join(near, "word", "left").select(
            "word", F.when(far, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(far, F.col("form_n")).alias("form_n")
        ),
        "spelling-forms",
    )
    # Forms grow by ``times`` at each step, so chains are short; each join doubles the way that
    # is covered.
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
