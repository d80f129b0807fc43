"""Operators over stored ``key<TAB>value`` output of earlier job runs.

A stored output line is identified by ``(run_id, part_file, line_no)``;
rows sharing that key are copies of one line, equal in all that is read here,
and count once. Equal rows are dropped by hashing, after the line is cut into
the fields that a job needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslog.functions import results as R

OUTPUT_LINE_KEY = ["run_id", "part_file", "line_no"]
COUNT_JOBS = ["ipcount", "ipcount_month", "ipcount_octet", "wordcount"]


def output_lines(result_files: DataFrame, bucket: int | None = None) -> DataFrame:
    """Distinct stored output lines split into ``key`` and ``value``, with
    ``number`` (the value as DOUBLE when it is a plain decimal) and ``bad``.

    With ``bucket``, only lines of that part file are read; the file name
    filter reaches the Parquet scan, so other parts' row groups are skipped.
    """
    rows = result_files
    if bucket is not None:
        rows = rows.where(F.col("part_file") == R.part_file_name(bucket))
    rows = rows.select("run_id", "job", "part_file", "line_no", "line").distinct()
    value = R.result_value("line")
    number = R.result_number(value)
    return rows.select(
        "run_id",
        "job",
        R.part_number("part_file").alias("bucket"),
        "line_no",
        R.result_key("line").alias("key"),
        value.alias("value"),
        number.alias("number"),
        number.isNull().alias("bad"),
    )


def merge_run_counts(result_files: DataFrame, jobs: Sequence[str] = COUNT_JOBS) -> DataFrame:
    """Sum the counts of earlier runs per job and key: ``(job, key, total,
    runs)``. Only valid count lines take part (a non-empty key, one TAB,
    ASCII digits fitting BIGINT); the key is used exactly as written.

    Each run first sums its own lines, so the final merge sees at most one
    row per run and key, and any split of the runs merges to the same rows.
    """
    lines = (
        result_files.where(F.col("job").isin(list(jobs)))
        .select(
            *OUTPUT_LINE_KEY,
            "job",
            R.count_line_key("line").alias("key"),
            R.count_line_value("line").alias("value"),
        )
        .where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .distinct()
    )
    per_run = lines.groupBy("job", "key", "run_id").agg(F.sum("value").alias("total"))
    return per_run.groupBy("job", "key").agg(
        F.sum("total").alias("total"), F.count("*").alias("runs")
    )


def compare_runs(result_files: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Key-by-key comparison of two runs' output: ``(key, value_a, value_b,
    outcome)`` with outcome ``same``, ``changed``, ``only_a`` or ``only_b``.
    A key on several lines of one run takes the value of its first line in
    ``(part_file, line_no)`` order.

    Both runs are compared in one aggregation: the first line of a key is the
    same however often it is stored, so repeats need no removal, and no join
    follows."""
    first = F.struct("part_file", "line_no", R.result_value("line").alias("value"))
    keys = result_files.where(F.col("run_id").isin(run_a, run_b)).groupBy(R.result_key("line").alias("key")).agg(
        F.min(F.when(F.col("run_id") == run_a, first)).alias("a"),
        F.min(F.when(F.col("run_id") == run_b, first)).alias("b"),
    )
    outcome = (
        F.when(F.col("a").isNull(), "only_b")
        .when(F.col("b").isNull(), "only_a")
        .when(F.col("a.value").eqNullSafe(F.col("b.value")), "same")
        .otherwise("changed")
    )
    return keys.select("key", F.col("a.value").alias("value_a"), F.col("b.value").alias("value_b"), outcome.alias("outcome"))


def upsert_totals(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Merge prior request totals ``(ip, prior_requests)`` with new counts
    ``(ip, new_requests)``: one row per ip in either, absent sides as 0."""
    joined = prior.join(new, "ip", "full_outer")
    p = F.coalesce("prior_requests", F.lit(0)).cast("long")
    n = F.coalesce("new_requests", F.lit(0)).cast("long")
    return joined.select(
        "ip",
        p.alias("prior_requests"),
        n.alias("new_requests"),
        (p + n).alias("total_requests"),
    )
