"""Words, shingles and their hashes for many texts at once, on Arrow buffers.

Python tasks get texts as Arrow columns.  These helpers split and hash the
UTF-8 bytes of a whole column with numpy, so no Python code runs per word.
A word is a run of bytes other than space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``), with A-Z read as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, with arrays of eight times the size; a longer text is handled alone.
CHUNK_BYTES = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    base = 0xD6E8FEB86659FD93
    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << max(16, (n - 1).bit_length())
            for name, b in (("up", cls.base), ("down", pow(cls.base, -1, 1 << 64))):
                steps = np.full(size, b, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def text_chunks(batches: Iterator[pa.RecordBatch], text: str,
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold at most ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, where, data = column.buffers()
    if where is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and the row its text is in."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    opens[cuts] = inside[cuts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    up, down = _Powers.to(n)
    sums = _BYTE[data]
    sums *= up[:n]
    sums = np.cumsum(sums, out=sums)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends] - before) * down[starts])
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words per text, sorted within each row.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    n = len(hashes)
    if not n:
        return hashes, rows
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    counts = np.diff(np.r_[first, n])
    got = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        got = (got + hashes[k:k + len(got)]) * _STEP
    whole = rows[:len(got)] == rows[size - 1:] if len(got) else np.zeros(0, bool)
    got, at = got[whole], rows[:len(whole)][whole]
    short = counts < size
    if short.any():
        begin, many = first[short], counts[short]
        value = many.astype(np.uint64)
        for k in range(size - 1):
            has = many > k
            value[has] = (value[has] + hashes[begin[has] + k]) * _STEP
        got, at = np.r_[got, value], np.r_[at, rows[begin]]
    return distinct(mix(got), at)


def distinct(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each row, sorted by row and value."""
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    keep = np.r_[True, (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])] if len(values) else []
    return values[keep], rows[keep]
