"""Readers for plain and gzip text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(
    spark: SparkSession,
    path: str | list[str],
    recursive: bool = False,
    partitions: int | None = None,
    with_file: bool = False,
) -> DataFrame:
    """Lines of every text file under ``path`` as a ``line`` column.

    Files ending in ``.gz`` are decompressed while they are read. Names
    starting with ``_`` or ``.`` are skipped, as Hadoop does. Byte sequences
    that are not valid UTF-8 become U+FFFD.

    A gzip file cannot be split, so each is read by a single task; pass
    ``partitions`` to spread the lines over that many partitions before the
    per-line work, which then runs in parallel. ``with_file`` adds the
    source file path as ``file``.
    """
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(path)
    cols = [F.make_valid_utf8("value").alias("line")]
    if with_file:
        cols.append(F.col("_metadata.file_path").alias("file"))
    df = df.select(*cols)
    if partitions:
        df = df.repartition(partitions)
    return df
