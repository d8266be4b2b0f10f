"""Texts of Arrow batches as flat byte arrays, so that numpy handles many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Bytes that are neither a space nor one of tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Maps A-Z to a-z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text starts (one more entry
    than texts).  A null text is empty."""
    column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch in runs of rows whose texts hold about ``max_bytes`` together, with
    their bytes and offsets as of :func:`text_bytes`.

    What earlier batches took goes back to the system after each one: Arrow would keep it as
    long as the worker lives, also while the worker waits for its next task."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            yield (
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last
        del batch, data, offsets
        pa.default_memory_pool().release_unused()


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given spans of ``data`` end to end."""
    before = np.cumsum(sizes) - sizes
    return data[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def find_tokens(data: np.ndarray, offsets: np.ndarray, is_token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of token bytes; no run crosses two texts."""
    inside = is_token[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def rows_of(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The text that each (sorted) start lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; equal bytes have equal hashes anywhere."""
    if len(_powers[0]) <= len(data):
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(len(data), SLICE_BYTES) + 1, factor)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[0][: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def combine(*parts: np.ndarray) -> np.ndarray:
    """One 64-bit hash of several per row; their order counts."""
    out = mix(parts[0])
    for part in parts[1:]:
        out = mix(out * _BASE + part)
    return out


def span_hashes_at(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """As :func:`span_hashes`, for many calls on the same bytes and spans of one size."""
    held = _sums.get("of")
    if held is None or held[0] is not data:
        span_hashes(data, starts[:0], starts[:0])  # makes sure of enough powers
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers[0][: len(data)], out=sums[1:])
        _sums["of"] = held = (data, sums)
    return (held[1][starts + size] - held[1][starts]) * _powers[1][starts]


_sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
