"""Jobs over stored output of earlier runs (the ``result_files`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.operators import outputs as ops
from corpuslog.plans.totals import apply_log_lines
from corpuslog.plans.weblog import CLIENT_REQUEST_COUNTS_DUCKDB
from corpuslog.session import scratch_path
from corpuslog.sources.tables import access_lines, result_files


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per job and key over all stored runs of the counting jobs."""
    return ops.merge_run_counts(result_files(spark, data_dir))


def read_results(spark: SparkSession, data_dir: str, bucket: int | None = None) -> DataFrame:
    """Stored output read back as typed key/value rows, malformed lines flagged."""
    return ops.output_lines(result_files(spark, data_dir), bucket)


def first_two_runs(results: DataFrame, job: str = "ipcount") -> tuple[int, int]:
    """The two lowest run ids of ``job`` - two runs whose outputs should agree.

    Collects at most two scalars to the driver."""
    rows = (
        results.where(F.col("job") == job)
        .select("run_id")
        .distinct()
        .orderBy("run_id")
        .limit(2)
        .collect()
    )
    if len(rows) < 2:
        raise ValueError(f"fewer than two runs of {job}")
    return rows[0][0], rows[1][0]


def compare_runs(
    spark: SparkSession, data_dir: str, run_a: int | None = None, run_b: int | None = None
) -> DataFrame:
    """Key-by-key comparison of two runs; by default the first two runs of
    the client request count."""
    results = result_files(spark, data_dir)
    if run_a is None or run_b is None:
        run_a, run_b = first_two_runs(results)
    return ops.compare_runs(results, run_a, run_b)


def ip_totals_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Running request totals per client: the stored log lines applied to the
    totals at ``store``, which start from the merged output of earlier client
    count runs. Without ``store`` a new one is begun."""
    earlier = ops.merge_run_counts(result_files(spark, data_dir), ["ipcount"])
    start = earlier.select(F.col("key").alias("ip"), F.col("total").alias("requests"))
    return apply_log_lines(spark, store or scratch_path(spark, "client-totals"), access_lines(spark, data_dir), start)


# DuckDB statements of what the output jobs return, over ``result_files``
# (and ``access_lines``); the tests compare each job with its statement.

_DUCK_OUTPUT_LINES = (
    "SELECT run_id, any_value(job) AS job, part_file, line_no, any_value(line) AS line "
    "FROM result_files GROUP BY run_id, part_file, line_no"
)
MERGED_RUN_COUNTS_DUCKDB = (
    "SELECT job, key, sum(v)::BIGINT AS total, count(DISTINCT run_id)::BIGINT AS runs FROM ("
    "SELECT run_id, job, regexp_extract(line, '^([^\\t]+)\\t([0-9]+)$', 1) AS key, "
    "TRY_CAST(regexp_extract(line, '^([^\\t]+)\\t([0-9]+)$', 2) AS BIGINT) AS v "
    f"FROM ({_DUCK_OUTPUT_LINES}) WHERE job IN ('ipcount','ipcount_month','ipcount_octet','wordcount') "
    "AND regexp_full_match(line, '[^\\t]+\\t[0-9]+')) WHERE v IS NOT NULL GROUP BY job, key"
)
OUTPUT_LINES_DUCKDB = (
    "SELECT run_id, job, TRY_CAST(NULLIF(regexp_extract(part_file, '([0-9]+)$', 1), '') AS INTEGER) AS bucket, "
    "line_no, key, value, number, number IS NULL AS bad FROM ("
    "SELECT *, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) END AS number FROM ("
    "SELECT run_id, job, part_file, line_no, "
    "CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key, "
    "CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS value "
    f"FROM ({_DUCK_OUTPUT_LINES})))"
)
CLIENT_TOTALS_UPSERT_DUCKDB = (
    "SELECT ip, coalesce(p, 0)::BIGINT AS prior_requests, coalesce(n, 0)::BIGINT AS new_requests, "
    "(coalesce(p, 0) + coalesce(n, 0))::BIGINT AS total_requests FROM "
    f"(SELECT key AS ip, total AS p FROM ({MERGED_RUN_COUNTS_DUCKDB}) WHERE job = 'ipcount') a FULL OUTER JOIN "
    f"(SELECT ip, requests AS n FROM ({CLIENT_REQUEST_COUNTS_DUCKDB})) b USING (ip)"
)
RUN_COMPARISON_DUCKDB = (
    "WITH runs AS (SELECT DISTINCT run_id FROM result_files WHERE job = 'ipcount' ORDER BY run_id LIMIT 2), "
    "ab AS (SELECT min(run_id) AS a, max(run_id) AS b FROM runs), "
    "lines AS (SELECT run_id, part_file, line_no, any_value(line) AS line FROM result_files "
    "WHERE run_id IN (SELECT run_id FROM runs) GROUP BY run_id, part_file, line_no), "
    "kv AS (SELECT run_id, part_file, line_no, "
    "CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key, "
    "CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS value FROM lines), "
    "firsts AS (SELECT run_id, key, value FROM (SELECT *, row_number() OVER "
    "(PARTITION BY run_id, key ORDER BY part_file, line_no) AS pos FROM kv) WHERE pos = 1), "
    "a AS (SELECT key, value AS value_a FROM firsts WHERE run_id = (SELECT a FROM ab)), "
    "b AS (SELECT key, value AS value_b FROM firsts WHERE run_id = (SELECT b FROM ab)) "
    "SELECT coalesce(a.key, b.key) AS key, value_a, value_b, "
    "CASE WHEN a.key IS NULL THEN 'only_b' WHEN b.key IS NULL THEN 'only_a' "
    "WHEN value_a IS NOT DISTINCT FROM value_b THEN 'same' ELSE 'changed' END AS outcome "
    "FROM a FULL OUTER JOIN b ON a.key = b.key"
)
