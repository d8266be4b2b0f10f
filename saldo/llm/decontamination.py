"""Finds benchmark passages in documents with the q-gram lemma and banded alignment.

A benchmark text of m characters that occurs in a document with at most k edits shares at
least m - Q + 1 - k * Q of its q-grams with that place, and the shared ones lie on
diagonals that differ by at most k.  So a document's q-grams are looked up among those of
the benchmark, hits are counted in bands of diagonals (each band overlaps the next by
half, so that some band holds all of a match), bands with too few are dropped, and the
rest are verified by banded alignment.

Texts are compared as letters and digits in lower case, with one space between words.
Benchmark texts of over ``LONGEST`` such characters are cut into even pieces, and each
piece is looked for.  Texts shorter than ``SHORTEST`` are only found as whole words without
edits.  Empty and null texts contain nothing and are never found.

The benchmark may have any size: its pieces are dealt into blocks of ``BLOCK_CHARS``, and
the documents are read once for each block, which goes to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm import arrays

Q = 8
EDITS = 0.08
SHORTEST = 40
LONGEST = 400
BLOCK_CHARS = 8_000_000
#: Hash bits that a first, coarse lookup uses.
_COARSE = 22
_SPACE = ord(" ")


def _word_table() -> np.ndarray:
    """For each code point of the basic plane: its lower case if it is a letter or digit, else a space."""
    table = np.full(1 << 16, _SPACE, np.uint32)
    for point in range(1 << 16):
        letter = chr(point)
        if letter.isalnum():
            lower = letter.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


_TABLE: list[np.ndarray] = []


def normalized(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts as compared, and where each text starts.  Each text ends
    with a space."""
    if not _TABLE:
        _TABLE.append(_word_table())
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    points = np.where(points < 1 << 16, _TABLE[0][points & 0xFFFF], points)
    points, begins = np.insert(points, begins[1:], _SPACE), begins + np.arange(len(begins))
    kept = np.ones(len(points), bool)
    kept[1:] = (points[1:] != _SPACE) | (points[:-1] != _SPACE)
    if len(points):
        kept[0] = points[0] != _SPACE
    return points[kept], np.concatenate([[0], np.cumsum(kept)])[begins]


def _grams(points: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each place on (the last Q - 1 places have none)."""
    out, width, base = points.astype(np.uint64) + np.uint64(1), 1, np.full(1, 0x9E3779B97F4A7C15, np.uint64)
    while width < Q:
        out = out[:-width] * base + out[width:] if len(out) > width else out[:0]
        base, width = base * base, width * 2
    return arrays.mix(out)


@dataclass
class Block:
    """Some pieces of the benchmark, indexed by their q-grams."""

    items: np.ndarray  #: the item that each piece is from
    points: np.ndarray  #: the pieces' characters end to end
    offsets: np.ndarray
    edits: np.ndarray  #: by piece, at most so many
    least: np.ndarray  #: by piece, at least so many shared q-grams
    grams: np.ndarray  #: sorted
    places: np.ndarray  #: of each gram, in ``points``
    pieces: np.ndarray  #: of each gram
    coarse: np.ndarray


def _index(items: list[int], texts: list[str]) -> Block:
    encoded = "".join(texts).encode()
    sizes = [len(t.encode()) for t in texts]
    points, offsets = normalized(np.frombuffer(encoded, np.uint8), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))
    owner, chars, starts = [], [], [0]
    for item, first, end in zip(items, offsets[:-1], offsets[1:], strict=True):
        size = end - first - 1  # without the last space
        if size < Q:
            continue
        for piece in np.array_split(points[first : end - 1], -(-size // LONGEST)):
            owner.append(item), chars.append(piece), starts.append(starts[-1] + len(piece))
    points, offsets = np.concatenate([np.zeros(0, np.uint32), *chars]), np.array(starts)
    length = np.diff(offsets)
    edits = np.where(length < SHORTEST, 0, (length * EDITS).astype(int))
    grams = [_grams(x) for x in chars]
    hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
    places = np.concatenate([np.zeros(0, int), *(first + np.arange(len(g)) for first, g in zip(starts, grams, strict=False))])
    order = np.argsort(hashes, kind="stable")
    coarse = np.zeros(1 << _COARSE, bool)
    coarse[hashes >> np.uint64(64 - _COARSE)] = True
    pieces = np.repeat(np.arange(len(chars)), [len(g) for g in grams])
    return Block(np.array(owner, np.int64), points, offsets, edits, length - Q + 1 - edits * Q, hashes[order], places[order], pieces[order], coarse)


def _distances(pattern: np.ndarray, text: np.ndarray, band: int) -> np.ndarray:
    """For each row, the fewest edits that turn the pattern into a part of the text that
    starts up to ``band`` places after the text's first; text rows hold ``band`` more
    characters than patterns at least.  Alignments stray from the diagonals 0 to ``band``
    at no time."""
    rows, size = pattern.shape
    width = np.arange(band + 1, dtype=np.int32)
    cost = np.zeros((rows, band + 1), np.int32)
    for i in range(size):
        new = cost + (text[:, i : i + band + 1] != pattern[:, i : i + 1])
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(new - width, axis=1) + width
    return cost.min(1)


def _matches(block: Block, points: np.ndarray, offsets: np.ndarray):
    """(text, piece, edits) of the pieces found in texts, the fewest edits for each pair."""
    grams = _grams(points)
    at = np.flatnonzero(block.coarse[grams >> np.uint64(64 - _COARSE)])
    low = np.searchsorted(block.grams, grams[at])
    hit = block.grams[np.minimum(low, len(block.grams) - 1)] == grams[at]
    at, low = at[hit], low[hit]
    count = np.searchsorted(block.grams, grams[at], "right") - low
    gram = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum()) if len(at) else low
    at, piece = np.repeat(at, count), block.pieces[gram]
    diagonal = at - (block.places[gram] - block.offsets[piece]) + LONGEST  # where the piece would start
    wide = 2 * (block.edits[piece] + 1)  # bands of this width, each half a width after the one before
    half = diagonal // (wide // 2)
    keys = np.concatenate([half, half - 1]) * len(block.items) + np.tile(piece, 2)
    keys, shared = np.unique(keys, return_counts=True)
    piece, half = keys % len(block.items), keys // len(block.items)
    enough = shared >= np.maximum(1, block.least[piece])
    piece, half = piece[enough], half[enough]
    edits = block.edits[piece]
    start = half * (edits + 1) - LONGEST
    out = []
    padded = np.concatenate([np.zeros(2 * LONGEST, np.uint32), points, np.zeros(3 * LONGEST, np.uint32)])
    size = np.diff(block.offsets)[piece]
    for length in np.unique(size):
        for chosen in np.array_split(rows := np.flatnonzero(size == length), -(-len(rows) // 2000)):
            k = int(edits[chosen[0]])
            band = 4 * k + 2  # the band of starts, and k diagonals to either side
            first = start[chosen] - k
            pattern = block.points[block.offsets[piece[chosen]][:, None] + np.arange(length)]
            middle = np.clip(first + band // 2 + length // 2, 0, len(points) - 1)
            text_row = np.searchsorted(offsets, middle, "right") - 1
            place = first[:, None] + np.arange(length + band)
            inside = (place >= offsets[text_row, None]) & (place < offsets[text_row + 1, None])  # no match crosses texts
            text = np.where(inside, padded[np.clip(place + 2 * LONGEST, 0, len(padded) - 1)], 0)
            found = _distances(pattern, text, band)
            good = found <= k
            if k == 0:  # short texts must be whole words
                good &= _whole(points, padded, pattern, first + 2 * LONGEST, band)
            out.append(np.stack([text_row, piece[chosen], found], 1)[good])
    return np.concatenate([np.zeros((0, 3), int), *out])


def _whole(points, padded, pattern, first, band) -> np.ndarray:
    good = np.zeros(len(pattern), bool)
    size = pattern.shape[1]
    for shift in range(band + 1):
        text = padded[(first + shift)[:, None] + np.arange(-1, size + 1)]
        good |= (text[:, 1:-1] == pattern).all(1) & np.isin(text[:, 0], (0, _SPACE)) & np.isin(text[:, -1], (0, _SPACE))
    return good


def _blocks(benchmark: DataFrame, id_column: str, text_column: str):
    """The benchmark's texts in parts of about ``BLOCK_CHARS`` characters, one at a time.
    A text longer than that is a part of its own."""
    texts = benchmark.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(2 * size // BLOCK_CHARS) + 1
    for part in range(parts):
        items, held, chars = [], [], 0
        rows = texts if parts == 1 else texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        for item, text in rows.toLocalIterator():
            if held and chars + len(text) > BLOCK_CHARS:
                yield _index(items, held)
                items, held, chars = [], [], 0
            if item is not None:
                items.append(item), held.append(text)
                chars += len(text)
        yield _index(items, held)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row for each document and benchmark item found in it: ``id_column``,
    ``item_column`` and ``edits``, the fewest over all its occurrences (and pieces)."""
    docs = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()
    out = None
    for block in _blocks(benchmark, item_column, item_text):
        found = _search(docs, block, kind)
        out = found if out is None else out.unionByName(found)
    return out.groupBy(F.col("doc").alias(id_column), F.col("item").alias(item_column)).agg(F.min("edits").alias("edits"))


def _search(docs: DataFrame, block: Block, kind: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches):
        block = shared.value
        for batch, data, offsets in arrays.text_slices(batches, "text"):
            if not len(block.items):
                continue
            found = _matches(block, *normalized(data, offsets))
            if len(found):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(found[:, 0])), pa.array(block.items[found[:, 1]]), pa.array(found[:, 2].astype(np.int32))],
                    names=["doc", "item", "edits"],
                )

    return docs.mapInArrow(search, f"doc {kind}, item long, edits int")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents in which no benchmark text is found, columns as they are.  Documents
    without an id stay."""
    leaked = find_leaks(docs, benchmark, id_column, text_column).select(id_column).distinct()
    return docs.join(leaked, id_column, "left_anti").select(docs.columns)
