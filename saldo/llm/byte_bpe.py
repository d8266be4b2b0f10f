"""Byte-level BPE by replaying all merges over the distinct words of many texts at once.

Texts are split into words as the pattern of the rank files says: a contraction, or letters,
digits or other signs with a space before them, or white space.  The distinct words of many
megabytes of text are laid end to end, with an inverted index from merge to word positions.
The merges are then applied in the order of their rank, each to all its positions together,
and only the pairs next to a merged one are looked up again.  This gives the tokens that
merging each word by itself would give.

Null texts are empty, and empty texts have no tokens.  Decoding gives back the text's
UTF-8 bytes exactly; ids that the vocabulary lacks stand for no bytes.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm import arrays

#: Merges are replayed once for so many bytes of text, or fewer at a partition's end.
REPLAY_BYTES = 6 << 20
_NONE = 1 << 30
_SIGN, _LETTER, _DIGIT, _BLANK = range(4)
_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
_BLANKS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_kinds: list[np.ndarray] = []


@dataclass
class Vocabulary:
    """The tokens' bytes end to end, and all pairs of tokens that make up a third one."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray  #: left << 32 | right, sorted
    ranks: np.ndarray  #: by pair, the token that it makes


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    size = max(ranks.values()) + 1
    tokens = [b""] * size
    for token, rank in ranks.items():
        tokens[rank] = token
    pairs = {
        ranks[token[:i]] << 32 | ranks[token[i:]]: rank
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    }
    keys = np.array(sorted(pairs), np.int64)
    ends = np.cumsum([len(t) for t in tokens])
    return Vocabulary(
        np.frombuffer(b"".join(tokens), np.uint8), ends - [len(t) for t in tokens], ends,
        np.array([ranks[bytes([i])] for i in range(256)], np.int64), keys, np.array([pairs[k] for k in keys.tolist()], np.int64),
    )


def split_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each word starts; words fill the texts without gaps."""
    if not _kinds:
        first = {"L": _LETTER, "N": _DIGIT}
        table = np.array([first.get(unicodedata.category(chr(i))[0], _SIGN) for i in range(0x110000)], np.uint8)
        table[_BLANKS] = _BLANK
        _kinds.append(table)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(points)
    kind = _kinds[0][points]
    opens = np.zeros(n + 1, bool)  # the first character of each text
    opens[np.searchsorted(lead, offsets)] = True
    start = opens[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    last_blank = np.flatnonzero((kind[:-1] == _BLANK) & (kind[1:] != _BLANK) & ~opens[1:n])
    start[last_blank] = True
    start[last_blank[points[last_blank] == 0x20] + 1] = False
    at = np.flatnonzero(start & (points == ord("'")))
    padded, closed = np.append(points, [0, 0, 0]), np.append(opens, [True, True])
    for suffix in _SUFFIXES:
        found = np.ones(len(at), bool)
        for i, letter in enumerate(suffix, 1):
            found &= (padded[at + i] == ord(letter)) & ~closed[at + i]
        start[at[found] + 1] = False
        after = at[found] + 1 + len(suffix)
        start[after[after < n]] = True
    return lead[start]


def merge_words(data: np.ndarray, starts: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words, which lie end to end from ``starts`` on, and how many each
    word has."""
    n = len(data)
    token = np.append(words.byte_ids[data], -1)
    following, previous = np.arange(1, n + 2), np.arange(-1, n)
    previous[starts] = n  # place n stands for no neighbour
    following[np.append(starts[1:], n)[: len(starts)] - 1] = n
    alive = np.ones(n + 1, bool)

    def rank_of(at: np.ndarray) -> np.ndarray:
        other = following[at]
        key = token[at] << 32 | token[other]
        place = np.minimum(np.searchsorted(words.pairs, key), len(words.pairs) - 1)
        return np.where((other < n) & (words.pairs[place] == key), words.ranks[place], _NONE)

    rank = np.append(rank_of(np.arange(n)), _NONE)
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def add(at: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        edges = [0, *cuts.tolist(), len(at)]
        for first, end, r in zip(edges[:-1], edges[1:], ranks[edges[:-1]].tolist(), strict=True):
            if r in index:
                index[r].append(at[first:end])
            else:
                index[r] = [at[first:end]]
                heapq.heappush(queue, r)

    if (some := np.flatnonzero(rank < _NONE)).size:
        add(some, rank[some])
    while queue:
        r = heapq.heappop(queue)
        at = index.pop(r)
        at = np.unique(np.concatenate(at)) if len(at) > 1 else np.sort(at[0])
        at = at[rank[at] == r]
        if not len(at):
            continue
        if (following[at[:-1]] == at[1:]).any():  # of overlapping pairs the first one merges
            kept, taken = [], -1
            for place in at.tolist():
                if place != taken:
                    kept.append(place)
                    taken = int(following[place])
            at = np.array(kept)
        gone = following[at]
        after = following[gone]
        token[at], following[at], previous[after] = r, after, at
        alive[gone], rank[gone] = False, _NONE
        before = previous[at]
        touched = np.concatenate([at, before[before < n]])
        rank[touched] = new = rank_of(touched)
        if (some := new < _NONE).any():
            add(touched[some], new[some])
    alive[n] = False
    return token[alive].astype(np.int32), np.add.reduceat(alive[:n], starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)


def _bytes_of(ids: np.ndarray, per_row: np.ndarray, words: Vocabulary) -> pa.Array:
    """What each row's tokens stand for, from all rows' tokens and their number in each row."""
    known = (ids >= 0) & (ids < len(words.starts))
    ids = np.where(known, ids, 0)
    sizes = np.where(known, words.ends[ids] - words.starts[ids], 0)
    ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(per_row))].astype(np.int64)
    data = arrays.gather(words.data, words.starts[ids], sizes)
    return pa.Array.from_buffers(pa.large_binary(), len(per_row), [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary())


def _encode(batches: Iterator[pa.RecordBatch], words: Vocabulary, decoded: bool) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def replay():
        hashes, first, inverse = np.unique(np.concatenate([h[2] for h in held]), return_index=True, return_inverse=True)
        data, sizes = np.concatenate([h[3] for h in held]), np.concatenate([h[4] for h in held])
        starts = (np.cumsum(sizes) - sizes)[first]
        sizes = sizes[first]
        tokens, counts = merge_words(arrays.gather(data, starts, sizes), np.cumsum(sizes) - sizes, words)
        begins, done = np.cumsum(counts) - counts, 0
        for ids, per_text, own, _, _, places in held:
            word = inverse[done : done + len(own)][places]
            done += len(own)
            totals = np.concatenate([[0], np.cumsum(counts[word])])
            lists = totals[np.concatenate([[0], np.cumsum(per_text)])].astype(np.int32)
            own_tokens = arrays.gather(tokens, begins[word], counts[word])
            out = [ids, pa.ListArray.from_arrays(pa.array(lists), pa.array(own_tokens))]
            if decoded:
                out.append(_bytes_of(own_tokens, np.diff(lists), words))
            yield pa.RecordBatch.from_arrays(out, names=["id", "tokens", "decoded"][: len(out)])

    for batch, data, offsets in arrays.text_slices(batches, "text"):
        starts = split_words(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        own, first, places = np.unique(arrays.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[first]
        held.append((batch.column("id"), np.diff(np.searchsorted(starts, offsets)), own, arrays.gather(data, starts[first], sizes), sizes, places.astype(np.int32)))
        size += len(data)
        if size >= REPLAY_BYTES:
            yield from replay()
            held, size = [], 0
    if held:
        yield from replay()


def encode(docs: DataFrame, words: Vocabulary, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False) -> DataFrame:
    """``id_column`` and ``tokens``, the token ids of the text, a row for each row of ``docs``;
    with ``decoded`` also the bytes that the ids give back, made in the same pass."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(lambda batches: _encode(batches, shared.value, decoded), f"id {kind}, tokens array<int>" + ", decoded binary" * decoded).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, words: Vocabulary, tokens_column: str = "tokens", to: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that each row's tokens stand for in the column ``to``;
    a null list gives no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(words)
    encoded = encoded.drop(to)

    def run(batches):
        words = shared.value
        for batch in batches:
            lists = batch.column(tokens_column)
            ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            out = _bytes_of(ids, lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), words)
            yield pa.RecordBatch.from_arrays([*batch.columns, out], names=[*batch.schema.names, to])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{schema}, `{to}` binary")
