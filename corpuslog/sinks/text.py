"""Writers of ``key<TAB>value`` text output.

Output files hold one ``key<TAB>value`` line per row, keys in byte order
(Spark compares strings by their UTF-8 bytes, which is code point order).
Neither writer overwrites: an existing output folder is an error, so an
earlier run's results are never lost by accident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def packed_key(keys: Sequence[str]) -> Column:
    """The output key: the key columns joined by ``|``."""
    cols = [F.col(k).cast("string") for k in keys]
    return cols[0] if len(cols) == 1 else F.concat_ws(KEY_SEPARATOR, *cols)


def _value_text(value: str) -> Column:
    return F.col(value).cast("string")


def result_lines(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``key<TAB>value`` lines of ``df`` with their sort key ``_key``.

    A NULL would silently vanish from the joined line and shift its fields,
    so a row with a NULL key or value fails the write instead."""
    has_null = F.lit(False)
    for c in [*keys, value]:
        has_null = has_null | F.col(c).isNull()
    line = F.when(
        has_null, F.raise_error(F.lit("NULL key or value cannot be written as text"))
    ).otherwise(F.concat(packed_key(keys), F.lit("\t"), _value_text(value)))
    return df.select(
        packed_key(keys).alias("_key"),
        line.alias("value"),
        *[c for c in df.columns if c == "bucket"],
    )


def write_results(df: DataFrame, path: str, keys: Sequence[str], value: str) -> None:
    """Write ``df`` as ``key<TAB>value`` text sorted by the packed key.

    The sort is a range-partitioned global sort, so the part files are
    each sorted and in key order one after another; their number follows
    the data size. Fails if ``path`` exists."""
    lines = result_lines(df, keys, value)
    lines.orderBy("_key").select("value").write.mode("errorifexists").text(path)


def write_buckets(
    df: DataFrame, path: str, keys: Sequence[str], value: str, buckets: int
) -> None:
    """Write one sorted text file per ``bucket`` (an INT column from 0 to
    ``buckets - 1``) under ``path/bucket=N/``; an empty bucket writes no file.

    Rows are routed by the bucket number itself, not a hash of it, so every
    bucket lands in its own task and no two buckets share a writer. Fails
    if ``path`` exists."""
    lines = result_lines(df, keys, value)
    (
        lines.repartitionById(buckets, F.col("bucket"))
        .sortWithinPartitions("bucket", "_key")
        .select("value", "bucket")
        .write.mode("errorifexists")
        .partitionBy("bucket")
        .text(path)
    )
