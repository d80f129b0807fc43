"""Approximate aggregates with bounded memory: distinct counts, heavy
hitters and percentiles.

Each report keeps a fixed-size sketch per task - HyperLogLog for distinct
counts, a frequent-items sketch for heavy hitters, a KLL quantile sketch for
percentiles - so memory does not grow with the data and no group is ever
gathered whole.

The sketches merge in two levels, as a tree: every map task first builds
one sketch per group, those are merged in ``SKETCH_FAN_IN`` parallel tasks
keyed by the map task's partition, and only the resulting handful of
sketches per group meets in a final merge. With a single level, a report
with few groups (twelve months, one global top list) would send one sketch
from every map task to a single reducer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First-level merge tasks per group.
SKETCH_FAN_IN = 64
# HyperLogLog registers: 2^14, a relative standard error of about 0.8%, so a
# 5% error is six standard errors away.
HLL_LG_K = 14
# Items a frequent-items sketch tracks; its count error is about
# 3.5 / FREQUENT_ITEMS_TRACKED of all rows.
FREQUENT_ITEMS_TRACKED = 100_000
# KLL sketch size: a normalized rank error of about 0.3%.
KLL_K = 1000


def _first_level() -> Column:
    # Rows of one map task share a partition id, so each task builds a single
    # sketch per group; the ids spread the first merge over SKETCH_FAN_IN tasks.
    return (F.spark_partition_id() % F.lit(SKETCH_FAN_IN)).alias("_level")


def approx_distinct_by(
    df: DataFrame, by: Sequence[str], col: str, name: str, rows_name: str
) -> DataFrame:
    """Per group: exact row count ``rows_name`` and an estimate ``name`` of
    the distinct values of ``col``, as DOUBLE."""
    partial = df.groupBy(*by, _first_level()).agg(
        F.count("*").alias("_n"), F.hll_sketch_agg(col, HLL_LG_K).alias("_s")
    )
    merged = partial.groupBy(*by).agg(
        F.sum("_n").alias(rows_name), F.hll_union_agg("_s").alias("_s")
    )
    return merged.select(
        *by, rows_name, F.hll_sketch_estimate("_s").cast("double").alias(name)
    )


def heavy_hitters(
    df: DataFrame, col: str, must_share: float, may_share: float, name: str, estimate: str
) -> DataFrame:
    """Values of ``col`` holding at least ``must_share`` of all rows, found
    in one pass with a frequent-items sketch: ``(name, estimate)``.

    Values below ``may_share`` are never reported. The cut sits half-way
    between the two shares, so the sketch's small count error cannot move a
    value across it. At most ``1 / may_share`` values can be reported.
    """
    k = int(math.ceil(1.0 / may_share)) + 1
    cut = (must_share + may_share) / 2.0
    partial = df.groupBy(_first_level()).agg(
        F.count("*").alias("_n"),
        F.expr(f"approx_top_k_accumulate({col}, {FREQUENT_ITEMS_TRACKED})").alias("_s"),
    )
    merged = partial.agg(
        F.sum("_n").alias("_n"), F.expr("approx_top_k_combine(_s)").alias("_s")
    )
    return (
        merged.select("_n", F.explode(F.expr(f"approx_top_k_estimate(_s, {k})")).alias("_e"))
        .where(F.col("_e.count") >= F.col("_n") * F.lit(cut))
        .select(
            F.col("_e.item").alias(name),
            F.col("_e.count").cast("double").alias(estimate),
        )
    )


def approx_percentiles(
    df: DataFrame, by: str, col: str, quantiles: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group: ``responses``, the exact count of non-NULL ``col`` values,
    and approximate percentiles of them, each one of the group's own values.
    Groups without any value are left out."""
    values = F.col(col).cast("long")
    partial = df.where(F.col(col).isNotNull()).groupBy(by, _first_level()).agg(
        F.count("*").alias("_n"), F.kll_sketch_agg_bigint(values, KLL_K).alias("_s")
    )
    merged = partial.groupBy(by).agg(
        F.sum("_n").alias("responses"), F.kll_merge_agg_bigint("_s").alias("_s")
    )
    return merged.select(
        by,
        "responses",
        *[
            F.kll_sketch_get_quantile_bigint("_s", F.lit(q)).cast("int").alias(n)
            for q, n in zip(quantiles, names)
        ],
    )
