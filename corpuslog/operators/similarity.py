"""The nearest neighbour of every sparse vector, by exact comparison in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslog.session import scratch_path

#: A block has about so many entries and vectors at most, and there are so many blocks at least.
BLOCK_ENTRIES, BLOCK_VECTORS, LEAST_BLOCKS = 1 << 19, 1024, 8
#: Dimensions that this share of all pairs has in common are multiplied as matrices, so many at a time.
DENSE, SLICE = 1 / 256, 2048
#: Products of the other dimensions are made so many at a time.
PRODUCTS = 1 << 21

PACKED = "block int, names array<string>, cells binary, counts binary, rows binary, units binary"
TYPES = {"cells": np.int64, "counts": np.int64, "rows": np.int32, "units": np.float64}


def _pack(table: pa.Table) -> pa.Table:
    """A block's vectors in one row: names in order, and entries by dimension."""
    table = table.combine_chunks().sort_by([("cell", "ascending")])
    known = table["name"].combine_chunks().dictionary_encode()
    names = sorted(known.dictionary.to_pylist())
    rows = pc.index_in(known.dictionary, pa.array(names, known.dictionary.type)).to_numpy()[known.indices.to_numpy()]
    cells, counts = np.unique(table["cell"].to_numpy(), return_counts=True)
    columns = {"cells": cells, "counts": counts, "rows": rows.astype(np.int32), "units": table["unit"].to_numpy()}
    return pa.table({"block": table["block"][:1], "names": pa.array([names], pa.list_(pa.string())),
                     **{c: pa.array([x.tobytes()], pa.binary()) for c, x in columns.items()}})


def _matrix(rows: np.ndarray, units: np.ndarray, first: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The entries of some dimensions, which begin at ``first``, as columns."""
    at = _ranges(first, counts)
    out = np.zeros((size, len(first)))
    out[rows[at], np.repeat(np.arange(len(first)), counts)] = units[at]
    return out


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def products(left: tuple, right: tuple) -> np.ndarray:
    """Dot products of all vectors of two blocks, each ``(size, cells, counts, rows, units)`` with entries in the order of the cells."""
    (n, cells, counts, rows, units), (m, other_cells, other_counts, other_rows, other_units) = left, right
    total = np.zeros(n * m)
    _, i, j = np.intersect1d(cells, other_cells, assume_unique=True, return_indices=True)
    first, other_first = (np.cumsum(c) - c for c in (counts, other_counts))
    first, counts, other_first, other_counts = first[i], counts[i], other_first[j], other_counts[j]
    pairs = counts * other_counts
    dense = np.flatnonzero(pairs >= DENSE * n * m)
    for k in range(0, len(dense), SLICE):
        d = dense[k:k + SLICE]
        total += (_matrix(rows, units, first[d], counts[d], n) @ _matrix(other_rows, other_units, other_first[d], other_counts[d], m).T).ravel()
    sparse = np.flatnonzero(pairs < DENSE * n * m)
    for d in np.split(sparse, np.flatnonzero(np.diff(np.cumsum(pairs[sparse]) // PRODUCTS)) + 1):
        # Each entry of the left block meets all entries of its dimension in the right one.
        at = _ranges(first[d], counts[d])
        times = np.repeat(other_counts[d], counts[d])
        meets, at = _ranges(np.repeat(other_first[d], counts[d]), times), np.repeat(at, times)
        np.add.at(total, rows[at].astype(np.int64) * m + other_rows[meets], units[at] * other_units[meets])
    return total.reshape(n, m)


def _best(found: np.ndarray, tie: float) -> tuple[np.ndarray, np.ndarray]:
    """Where a row has its largest value, or one at most ``tie`` below that no earlier column reaches."""
    near = np.where((found > 0) & (found >= found.max(axis=1, keepdims=True) - tie), found, 0)
    before = np.hstack([np.zeros((len(near), 1)), np.maximum.accumulate(near, axis=1)[:, :-1]])
    return np.nonzero(near > before)


def _compare(tie: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for pair in b.to_pylist():
            names, blocks = [pair["names"], pair["other_names"]], []
            for side, known in zip(("", "other_"), names):
                blocks.append((len(known), *(np.frombuffer(pair[side + c], t) for c, t in TYPES.items())))
            found = products(*blocks)
            same = pair["block"] == pair["other_block"]
            if same:
                np.fill_diagonal(found, 0)
            for (mine, theirs), values in zip((names, names[::-1]), (found,) if same else (found, found.T)):
                at, other = _best(values, tie)
                yield pa.RecordBatch.from_arrays([
                    pa.array([mine[i] for i in at], pa.string()), pa.array([theirs[i] for i in other], pa.string()),
                    pa.array(values[at, other], pa.float64())], ["name", "other", "similarity"])


def nearest_vectors(entries: DataFrame, tie: float) -> DataFrame:
    """For each vector the other one with the largest dot product: ``(name, other, similarity)``.

    ``entries`` has a row ``(name, cell, unit)`` for each dimension in which a
    vector isn't zero, with ``cell`` a long integer and ``unit`` above zero.
    Products that differ by at most ``tie`` are equal, and the first name in
    byte order wins. Vectors that share no dimension with another are left out.

    All vectors are compared, as no bound on the products helps where texts
    are hardly alike. They are stored in blocks of bounded size, and every pair
    of blocks is read and compared by itself. What leaves a task is a row or
    two for each of its vectors: memory is bounded, and disk takes a row for each
    vector and block, not for each pair of vectors.
    """
    spark = entries.sparkSession
    size = entries.agg(F.count("*").alias("entries"), F.count_distinct("name").alias("vectors")).first()
    blocks = max(LEAST_BLOCKS, -(-size.entries // BLOCK_ENTRIES), -(-size.vectors // BLOCK_VECTORS))
    store = scratch_path(spark, "vector-blocks")
    (entries.select(F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int").alias("block"), "name", "cell", "unit")
     .repartition(blocks, "block").groupBy("block").applyInArrow(_pack, PACKED).write.parquet(store))
    packed = spark.read.schema(PACKED).parquet(store)
    others = packed.select(*(F.col(c).alias(f"other_{c}") for c in packed.columns))
    # Both sides are read from the store; nothing is shuffled or broadcast.
    pairs = packed.join(others.hint("shuffle_replicate_nl"), F.col("block") <= F.col("other_block"))
    found = pairs.mapInArrow(lambda batches: _compare(tie, batches), "name string, other string, similarity double").checkpoint()
    best = found.groupBy("name").agg(F.max("similarity").alias("best"))
    return (found.join(best, "name").where(F.col("similarity") >= F.col("best") - tie)
            .groupBy("name").agg(F.min(F.struct("other", "similarity")).alias("nearest")).select("name", "nearest.*"))
