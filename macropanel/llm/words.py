"""Words of many texts at once, as numpy arrays.

Tasks that need every word of every text work on the bytes of an Arrow
column instead of on Python strings: one pass finds the words' borders and a
64-bit hash of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from macropanel.executor_code import ship_by_value

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 16
_PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def byte_set(members: bytes) -> np.ndarray:
    """Table of 256 flags, true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_set(b" \t\n\v\f\r")
# Digits, letters and all bytes of characters beyond ASCII.
ALPHANUMERIC = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, _PIECE_BYTES + 4096)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``size`` bytes of text each, and at most ``SLICE_ROWS`` rows.

    A longer text comes alone, whole.  This bounds a task's memory by the
    longest text, however many rows a batch has.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends, _ = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + size, "right")) - 1
            last = min(max(last, first + 1), first + SLICE_ROWS, batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of each text (one more than rows) and the bytes they point into."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def find_words(
    column: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of every text: ``(bounds, hashes, starts, ends)``.

    The words of row ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    ``starts`` and ``ends`` are byte positions in :func:`text_bytes`.
    ``lower`` folds A-Z before hashing.  Two different words share a hash with
    a chance of about one in 2**60.
    """
    offsets, data = text_bytes(column)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    low, high = int(offsets[0]), int(offsets[-1])
    while low < high:
        cut = min(low + _PIECE_BYTES, high)
        while cut < high:  # a piece ends where no word can span the cut
            gap = np.flatnonzero(~word_bytes[LOWER[data[cut : cut + 4096]]])
            if len(gap):
                cut += int(gap[0])
                break
            cut = min(cut + 4096, high)
        part = data[low:cut]
        part = LOWER[part] if lower else part
        inside = word_bytes[LOWER[part]]
        edge = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, cut, "left")] - low
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[edge] = inside[edge]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        closes[edge - 1] = inside[edge - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        found.append((hashes, starts + low, ends + low))
        low = cut
    if not found:
        none = np.zeros(0, np.int64)
        return np.zeros(len(offsets), np.int64), none.astype(np.uint64), none, none
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return np.searchsorted(starts, offsets), hashes, starts, ends


def shingles(bounds: np.ndarray, hashes: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each row: ``(row, hash)``.

    A row with fewer words has one shingle of all its words, a row without
    words none.
    """
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(bounds[1:], counts) - np.arange(len(hashes))
    first = np.arange(len(hashes)) == np.repeat(bounds[:-1], counts)
    starts = np.flatnonzero((left >= size) | first)
    span = np.minimum(left[starts], size)
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        at = np.minimum(starts + k, max(len(hashes) - 1, 0))
        total = np.where(k < span, mix(total * np.uint64(_BASE) + hashes[at]), total)
    return row[starts], total


ship_by_value(__name__)
