"""Ordering, top-k and merging of count tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(value: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(value).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, value: str, k: int, keys: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``value``; ties are broken by
    ``keys`` ascending with NULLs last, so the result is unique.

    Spark plans this as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, never a full sort.
    """
    return df.orderBy(*_order(value, keys)).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], value: str, k: int, keys: Sequence[str]
) -> DataFrame:
    """Per ``group``, the ``k`` rows with the largest ``value``, numbered in
    ``rank`` from 1. A group with fewer rows keeps them all.

    ``row_number() <= k`` lets Spark cut each group to ``k`` rows before the
    shuffle, so a group with millions of rows never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*_order(value, keys))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def sort_results(df: DataFrame, by: Sequence[str], descending: bool = False) -> DataFrame:
    """Total order of a result table by ``by``."""
    cols = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in by]
    return df.orderBy(*cols)


def preview_buckets(df: DataFrame, sort_key: Column, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each ``bucket`` in output-file order, that is
    by ``sort_key`` in byte order."""
    w = Window.partitionBy("bucket").orderBy(sort_key)
    return (
        df.withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= n)
        .drop("_pos")
    )


def merge_counts(
    dfs: Iterable[DataFrame], keys: Sequence[str], value: str = "count"
) -> DataFrame:
    """Sum partial count tables over ``keys`` - the reducer's merge of
    per-split or per-run partial counts. Any split of the inputs merged in
    any order gives the same rows."""
    frames = list(dfs)
    union = frames[0].select(*keys, value)
    for f in frames[1:]:
        union = union.unionByName(f.select(*keys, value))
    return union.groupBy(*keys).agg(F.sum(value).alias(value))
