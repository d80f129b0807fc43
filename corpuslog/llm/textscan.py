"""Whole-column scanning of text in numpy, for use inside Arrow functions.

A batch of texts is one array of UTF-8 bytes with offsets. Words are runs of
bytes of a class; as every separator is ASCII, cutting bytes cuts characters
correctly. Words and word sequences are named by 64-bit hashes: two different
ones among n share a hash with probability of about n**2 / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 17
#: Longer lists of powers are made anew instead of being kept in every worker.
KEPT_POWERS = 1 << 18

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {}

SPACE_SEPARATED = np.ones(256, dtype=bool)
SPACE_SEPARATED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def column_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks]) if column.num_chunks else pa.array([], pa.large_binary())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(data: np.ndarray, offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about ``size`` bytes: first and last row, bytes, offsets."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first n powers of ``base``, modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= KEPT_POWERS:
            _powers[int(base)] = known
    return known[:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running hash before each byte and after the last, for :func:`range_hash`."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(len(data)), out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` to ``end``, equal for equal bytes anywhere."""
    down = powers(len(prefix), _BASE_INVERSE)
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(np.uint64))


def gram_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position."""
    out = prefix[size:] - prefix[:-size]
    out *= powers(len(prefix), _BASE_INVERSE)[:len(out)]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out


def all_gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """:func:`gram_hashes` of any length of data, which is hashed slice by slice."""
    out = np.empty(max(0, len(data) - size + 1), dtype=np.uint64)
    for a in range(0, len(out), SLICE_BYTES):
        part = data[a:a + SLICE_BYTES + size - 1]
        out[a:a + SLICE_BYTES] = gram_hashes(prefix_hash(part), size)
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word."""
    padded = np.zeros(len(data) + 2, dtype=bool)
    padded[1:-1] = word_bytes[data]
    inside = padded[1:-1]
    first, last = inside & ~padded[:-2], inside & ~padded[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts = np.diff(np.searchsorted(start, offsets))
    return start, end, np.repeat(np.arange(len(offsets) - 1), counts)


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACE_SEPARATED, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word of a column, in reading order."""
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, _, part, cuts in slices(data, offsets):
        part = LOWER[part] if lower else part
        start, end, row = word_spans(part, cuts, word_bytes)
        hashes.append(range_hash(prefix_hash(part), start, end))
        rows.append(row + first)
    return np.concatenate(hashes), np.concatenate(rows)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= _STEP
        out += words[k:k + n]
    return mix(out)


def cover(starts: np.ndarray, lengths, size: int) -> np.ndarray:
    """Marks the positions below ``size`` that lie in any run given by start and length."""
    edges = np.zeros(size + 1, dtype=np.int32)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, np.minimum(starts + lengths, size), 1)
    return np.cumsum(edges[:-1], out=edges[:-1]) > 0


def join_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> bytes:
    """The given words, one space between neighbours."""
    raw = data.tobytes()
    return b" ".join([raw[a:b] for a, b in zip(start.tolist(), end.tolist())])


def text_column(data: np.ndarray, keep: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The kept bytes of each row as a text column."""
    before = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(keep, out=before[1:])
    cuts = before[offsets]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data[keep])]
    ).cast(pa.binary())


def keep_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each row's kept words (a mark per word of the column), one space between them, as UTF-8."""
    parts, seen = [], 0
    for _, _, part, cuts in slices(data, offsets):
        start, end, row = word_spans(part, cuts, word_bytes)
        keep = kept[seen:seen + len(start)]
        seen += len(start)
        start, end, row = start[keep], end[keep], row[keep]
        # A kept word that is not its row's last takes the separator after it along, as a space.
        more = np.append(row[1:] == row[:-1], False) if len(row) else np.zeros(0, bool)
        part = part.copy()
        part[end[more]] = 0x20
        edges = np.zeros(len(part) + 1, dtype=np.int8)
        edges[start] += 1
        np.subtract.at(edges, end + more, 1)
        parts.append(text_column(part, np.cumsum(edges[:-1], dtype=np.int8) > 0, cuts))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def cut_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each row's text without the words that are not kept (a mark per word of the column) and the separators after them."""
    parts, seen = [], 0
    for _, _, part, cuts in slices(data, offsets):
        start, _, row = word_spans(part, cuts, word_bytes)
        gone = ~kept[seen:seen + len(start)]
        seen += len(start)
        # A word reaches to the next one of its row, or to the end of the row.
        reach = np.minimum(np.append(start[1:], len(part)), cuts[row + 1]) - start
        parts.append(text_column(part, ~cover(start[gone], reach[gone], len(part)), cuts))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
