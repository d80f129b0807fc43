"""Questions that chunks of documents ask about the hashes they hold.

Whether a hash also occurs in other documents needs all its holders to meet.
Documents are dealt into chunks; a chunk sorts its distinct hashes, cuts the
list at fixed bounds into ranges and sends each range as one packed row. All
rows of a range meet in one task, which answers each with one bit per hash, in
the order in which it came. The chunk repeats its list and reads the answers.

A hash crosses the shuffle once per chunk, however often it occurs there, in a
few bytes; an answer takes one bit. So a passage in a third of all documents
costs a range one entry per chunk, and ranges fill evenly, as hashes do.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
RANGE_BYTES = 12 << 20


def deal(docs: DataFrame, id_col: str, text_col: str, carry: tuple[str, ...] = (),
         chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """(chunk, id, text and, if asked for, a struct of further columns) of every row, and the bytes of all texts."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks = max(1, math.ceil(size / chunk_bytes))
    return docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks)).cast("int").alias("chunk"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
        *([F.struct(*carry).alias("carried")] if carry else []),
    ), size


def ranges(size: int) -> int:
    """Number of hash ranges for this many bytes of text."""
    return max(1, math.ceil(size / RANGE_BYTES))


def pack(values: np.ndarray) -> bytes:
    """A non-empty rising uint64 list as its first value and the steps, low bytes first."""
    steps = np.diff(values)
    width = max(1, (int(steps.max()).bit_length() + 7) // 8) if len(steps) else 1
    planes = steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return int(values[0]).to_bytes(8, "little") + bytes([width]) + planes.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The list given to :func:`pack`."""
    width = packed[8]
    planes = np.frombuffer(packed, np.uint8, offset=9).reshape(width, -1)
    steps = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    steps[:, :width] = planes.T
    out = np.empty(planes.shape[1] + 1, dtype=np.uint64)
    out[0] = int.from_bytes(packed[:8], "little")
    np.cumsum(steps.view("<u8").ravel(), out=out[1:])
    out[1:] += out[0]
    return out


def bounds(keys: np.ndarray, count: int, bits: int) -> np.ndarray:
    """Where a rising list of ``bits``-bit keys is cut into ``count`` equal ranges."""
    limits = np.array([(i << bits) // count for i in range(1, count)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]]).astype(np.int64)


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    if not len(ordered):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def bit_bytes(marks: np.ndarray) -> bytes:
    return np.packbits(marks).tobytes()


def bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)


def answers(rows: pa.Table, cuts: np.ndarray) -> np.ndarray:
    """The answer bits of all ranges of a chunk, in the order of its list."""
    out = np.zeros(int(cuts[-1]), dtype=bool)
    for part, packed in zip(rows["range"].to_pylist(), rows["answer"].to_pylist()):
        a, b = cuts[part], cuts[part + 1]
        out[a:b] = bits(packed, b - a)
    return out
