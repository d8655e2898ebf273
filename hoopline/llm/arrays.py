"""NumPy helpers for text held in Arrow columns.

They work on a whole batch of texts at once: an Arrow string column is one
byte buffer with offsets, so hashing runs over the buffer without a Python
loop per text. Hashes are 64-bit polynomials over random byte values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(20_240_607)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same for letters A to Z as for a to z.
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20
#: Bytes of text worked on at once: hashes and places take many times their room.
SLICE_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _PIECE + 1)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), _PIECE + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of ``column``, and the offsets at which
    they start and end. A null text is an empty one."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def row_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``size`` bytes together."""
    yield from slices_of(pc.fill_null(pc.binary_length(column), 0), size)


def slices_of(sizes: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose ``sizes`` add up to about ``size``."""
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop
        start = stop


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive ``values``, built by doubling."""
    count = len(values) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, covered, block, size = None, 0, values, 1
    while True:
        if n & size:
            if out is None:
                out = block[:]
            else:
                tail = block[covered:]
                out = out[: len(tail)] * np.uint64(pow(_BASE, size, 1 << 64)) + tail[: len(out)]
            covered += size
        if covered == n:
            return mix(out[:count])
        block = block[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + block[size:]
        size *= 2


def word_spans(data: np.ndarray, offsets: np.ndarray, is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the offsets of each
    text's words among them. A word is a run of bytes that are no gap (by
    default ASCII white space); none crosses the border of two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_gap[data]
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts_here[borders] = inside[borders + 1]
    ends_here[borders - 1] = inside[borders]
    starts = np.flatnonzero(starts_here)
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, byte_values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hash of the bytes of every span; spans are ascending and disjoint."""
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = int(np.searchsorted(ends, at + _PIECE, side="right"))
        if last == first:  # one span longer than a piece
            total = np.uint64(0)
            for k, i in enumerate(range(at, ends[first], _PIECE)):
                part = byte_values[data[i : min(i + _PIECE, ends[first])]]
                part = np.sum(part * _POWERS[: len(part)], dtype=np.uint64)
                total = mix(np.array([total + np.uint64(k)]) + part)[0]
            out[first] = total
            first += 1
            continue
        piece = byte_values[data[at : ends[last - 1]]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _POWERS[: len(piece)], out=sums[1:])
        s, e = starts[first:last] - at, ends[first:last] - at
        out[first:last] = (sums[e] - sums[s]) * _INVERSES[s]
        first = last
    return mix(out)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive ``values``."""
    block, size = values, 1
    while size * 2 <= width:
        block = np.minimum(block[:-size], block[size:])
        size *= 2
    return np.minimum(block[: len(values) - width + 1], block[width - size :]) if width > size else block


def window_runs(grams: np.ndarray, allowed: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``width`` grams around the same smallest gram.

    ``allowed`` tells at which grams a window may start. Returns where the
    first window of each run starts, where the run stops, and the smallest
    gram. Equal windows have equal smallest grams wherever they stand. A run
    has ``width`` windows at most, in ordinary text about half as many.
    """
    if len(grams) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lowest = sliding_minimum(grams, width)
    allowed = allowed[: len(lowest)]
    # A run also ends where its gram drops out, though the same gram may follow:
    # two equal windows of periodic text are in different runs.
    left = grams[: len(lowest) - 1] == lowest[:-1]
    breaks = np.append(True, left | (lowest[1:] != lowest[:-1]) | (allowed[1:] != allowed[:-1]))
    starts = np.flatnonzero(breaks)
    stops = np.append(starts[1:], len(lowest))
    starts, stops = starts[allowed[starts]], stops[allowed[starts]]
    return starts, stops, lowest[starts]


def binary_values(column: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The numbers packed in all binary values of ``column``, and the offsets
    of each value's numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    data, offsets = text_bytes(column)
    return np.frombuffer(data.tobytes(), dtype), offsets // np.dtype(dtype).itemsize


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of ``rows`` rows or more that split no group of equal ``key``;
    the batches arrive sorted by it. Only a group larger than that makes a
    larger table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        last = batch.column(key)[-1]
        if sum(b.num_rows for b in held) < rows or held[0].column(key)[0].equals(last):
            continue
        table = pa.Table.from_batches(held)
        same = pc.equal(table[key], last).to_numpy()
        cut = int(np.argmax(same))
        yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)
