"""Running request totals per client, kept in a stored table.

The store at ``store`` holds numbered versions ``v=N``; each version has the
totals (``ip, requests``) and the names of every log file applied so far.
Applying new log lines writes version N+1 from version N: files already
applied are skipped, the rest are counted and merged with the totals. Each
attempt writes its own folder ``v=N/attempt=<id>``, the list of applied
files last, and an attempt counts only once that write has committed. A run
that stops half-way leaves the current version as it was, and a rerun does
the same work again in a new attempt - no file is counted twice, none is
lost, and nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.operators import outputs as ops
from corpuslog.operators import weblog as log_ops
from corpuslog.session import committed_folders, new_attempt


def _latest(spark: SparkSession, store: str) -> tuple[int, str] | None:
    """Number and folder of the newest version with a committed attempt."""
    best: tuple[int, str] | None = None
    for applied in committed_folders(spark, f"{store}/v=*/attempt=*/applied"):
        attempt = applied.rsplit("/", 1)[0]
        version = attempt.rsplit("/", 2)[-2]
        number = int(version[2:]) if version[2:].isdigit() else -1
        if best is None or number > best[0]:
            best = (number, attempt)
    return best


def current_totals(spark: SparkSession, store: str) -> DataFrame:
    """The latest committed totals ``(ip, requests)``; empty before the first run."""
    latest = _latest(spark, store)
    if latest is None:
        return spark.createDataFrame([], "ip string, requests bigint")
    return spark.read.parquet(f"{latest[1]}/totals").select("ip", F.col("total_requests").alias("requests"))


def apply_log_lines(spark: SparkSession, store: str, lines: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Merge the request counts of stored log lines (``file_name,
    byte_offset, line``) of files not yet applied into the totals; returns
    the stored ``(ip, prior_requests, new_requests, total_requests)``.

    A store without any version begins with the totals ``start`` (``ip,
    requests``), such as merged output of earlier runs. Lines of applied
    files only leave the latest version, and so every returned row, as it is.
    """
    latest = _latest(spark, store)
    applied = spark.createDataFrame([], "applied_file string")
    if latest is not None:
        applied = spark.read.parquet(f"{latest[1]}/applied")
        lines = lines.join(applied, lines.file_name.eqNullSafe(applied.applied_file), "left_anti")
        if lines.select("file_name").isEmpty():
            return spark.read.parquet(f"{latest[1]}/totals")
    prior = start if latest is None and start is not None else current_totals(spark, store)
    merged = ops.upsert_totals(
        prior.select("ip", F.col("requests").alias("prior_requests")),
        log_ops.ip_count(lines).withColumnRenamed("requests", "new_requests"),
    )
    target = f"{store}/v={(latest[0] + 1) if latest else 0}/{new_attempt()}"
    merged.write.mode("errorifexists").parquet(f"{target}/totals")
    files = applied.union(lines.select("file_name")).distinct()
    files.write.mode("errorifexists").parquet(f"{target}/applied")
    return spark.read.parquet(f"{target}/totals")
