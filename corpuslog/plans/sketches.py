"""Approximate reports over the log and the corpus, one bounded-memory pass each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.operators import sketches as ops
from corpuslog.operators import text as text_ops
from corpuslog.operators import weblog as log_ops
from corpuslog.sources.tables import access_lines, corpus_lines


def approx_distinct_clients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact requests and estimated distinct clients per month name."""
    months = log_ops.once_per_line(log_ops.ip_months(access_lines(spark, data_dir)))
    return ops.approx_distinct_by(months, ["month"], "ip", "clients_estimate", "requests").select(
        "month", "requests", "clients_estimate"
    )


def approx_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with at least 1% of all non-blank lines, never one under 0.5%."""
    ips = log_ops.once_per_line(log_ops.client_ips(access_lines(spark, data_dir)))
    return ops.heavy_hitters(ips, "ip", 0.01, 0.005, "ip", "requests_estimate")


def approx_bytes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status: responses with a byte count, and approximate median, 90th
    and 99th percentile of the response size."""
    parsed = log_ops.matching_log(access_lines(spark, data_dir))
    log = log_ops.once_per_line(parsed.select(*log_ops.LINE_KEY, "status", "bytes"))
    return ops.approx_percentiles(log, "status", "bytes", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_distinct_words_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact alphabetic word occurrences and estimated vocabulary per corpus."""
    words = text_ops.alpha_words(corpus_lines(spark, data_dir).select("corpus", "line"))
    return ops.approx_distinct_by(
        words, ["corpus"], "word", "vocabulary_estimate", "alpha_words"
    ).select("corpus", "alpha_words", "vocabulary_estimate")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetic words with at least 0.5% of all occurrences, never one
    under 0.25%."""
    words = text_ops.alpha_words(corpus_lines(spark, data_dir).select("line"))
    return ops.heavy_hitters(words, "word", 0.005, 0.0025, "word", "freq_estimate")
