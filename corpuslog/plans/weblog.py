"""Web access log jobs over the ``access_lines`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns the job's result as a
DataFrame without running it; ``run_*`` functions are the file-to-file jobs
that read raw log files and write sorted text output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.operators import weblog as ops
from corpuslog.operators.results import preview_buckets as _preview
from corpuslog.operators.results import top_k
from corpuslog.sinks.text import packed_key, write_buckets, write_results
from corpuslog.sources.lines import read_lines
from corpuslog.sources.tables import access_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_lines(spark, data_dir)


def _stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_lines(spark, data_dir)


def ip_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client field over distinct non-blank lines."""
    return ops.ip_count(_lines(spark, data_dir))


def ip_count_combiner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client request count formed as partial counts per stored log
    file, then summed per client - the combiner's two steps made explicit.

    Repeats are removed first, on the line key, which spreads evenly; the
    per-file counts are then combined inside each partition before their
    shuffle, so even a busy client in a very large file never sends all its
    lines to one task. The rows equal ``ip_count_job`` whatever the split."""
    ips = ops.once_per_line(ops.client_ips(_lines(spark, data_dir)))
    partial = ips.groupBy("file_name", "ip").agg(F.count("*").alias("requests"))
    return partial.groupBy("ip").agg(F.sum("requests").alias("requests"))


def ip_month_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client and month name with the month's bucket (0-11)."""
    return ops.ip_month_count(_lines(spark, data_dir))


def ip_octet_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client with its first-octet range bucket (0-3)."""
    return ops.ip_octet_count(_lines(spark, data_dir))


def top_clients_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest client request counts, ties by ip."""
    return top_k(ip_count_job(spark, data_dir), "requests", 10, ["ip"])


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed access log, one row per distinct line, keyed by
    ``(file_name, byte_offset)``. All fields are kept, so repeats are
    dropped as equal rows, by hash aggregation."""
    return ops.once_per_line(ops.parse_access_log_table(_lines(spark, data_dir)))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    # Parsed rows of the lines that parse, with their line key; the reports
    # drop repeats themselves.
    return ops.matching_log(_lines(spark, data_dir))


def top_ips_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest clients of the parsed log, through Spark SQL;
    unparsed lines form the NULL client."""
    return spark.sql(TOP_IPS_SQL, access_log=ops.parse_access_log(_lines(spark, data_dir)))


# Busiest clients of the parsed log, NULL group included. Each stored line
# counts once: its copies are equal in the three columns that are compared.
TOP_IPS_SQL = """
SELECT ip, count(*) AS requests
FROM (SELECT DISTINCT file_name, byte_offset, ip FROM {access_log})
GROUP BY ip
ORDER BY requests DESC, ip ASC NULLS LAST
LIMIT 10
"""


def status_distribution_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per status of the parsed log, largest first, through Spark SQL."""
    return spark.sql(STATUS_DISTRIBUTION_SQL, access_log=ops.parse_access_log(_lines(spark, data_dir)))


# Requests per status code of the parsed log, NULL for unparsed lines.
STATUS_DISTRIBUTION_SQL = """
SELECT status, count(*) AS total
FROM (SELECT DISTINCT file_name, byte_offset, status FROM {access_log})
GROUP BY status
ORDER BY total DESC, status ASC NULLS LAST
"""


def top_404_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent ``(ip, request)`` pairs answered 404; other lines
    are dropped before repeats are."""
    return ops.top_errors(_log(spark, data_dir))


def requests_by_month_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per month name as written and status."""
    return ops.requests_by_month_status(_log(spark, data_dir))


def client_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: requests, 4xx, 5xx and the error share."""
    return ops.client_error_rates(_log(spark, data_dir))


def bytes_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: requests, bytes served and responses without a size."""
    return ops.bytes_by_client(_log(spark, data_dir))


def top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most requested paths."""
    return ops.top_paths(_log(spark, data_dir))


def top_404_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most requested missing paths with their distinct clients."""
    return ops.top_missing_paths(_log(spark, data_dir))


def top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent user agents."""
    return ops.top_agents(_log(spark, data_dir))


def top_referer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 hosts referring the most requests."""
    return ops.top_referer_hosts(_log(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per local hour of day."""
    return ops.hourly_traffic(_log(spark, data_dir))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and distinct clients per local day."""
    return ops.daily_traffic(_log(spark, data_dir))


def client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client field of every distinct non-blank line."""
    return ops.once_per_line(ops.client_ips(_lines(spark, data_dir)))


def ip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and month name of every distinct line with a well-formed month."""
    return ops.once_per_line(ops.ip_months(_lines(spark, data_dir)))


def distinct_clients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients and requests per month name."""
    return ops.distinct_clients_by_month(ip_months(spark, data_dir))


def subnet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per IPv4 /16 prefix."""
    return ops.subnet_counts(client_ips(spark, data_dir))


def bucket_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and requests per output bucket under month and octet routing."""
    month = ops.bucket_load(ip_month_count_job(spark, data_dir), "month")
    octet = ops.bucket_load(ip_octet_count_job(spark, data_dir), "octet")
    return month.unionByName(octet)


def preview_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of each month bucket in output file order."""
    counts = ip_month_count_job(spark, data_dir)
    return _preview(counts, packed_key(["ip", "month"]), 5).select(
        "bucket", "ip", "month", "requests"
    )


def run_ip_count(
    spark: SparkSession, input_path: str, output_path: str, partitions: int | None = None
) -> DataFrame:
    """The client request count over raw log files (plain or gzip), written
    as ``ip<TAB>count`` lines sorted by ip. Every raw line is one request."""
    lines = read_lines(spark, input_path, partitions=partitions)
    ips = ops.client_ips(lines, keep=[])
    counts = ips.groupBy("ip").agg(F.count("*").alias("requests"))
    write_results(counts, output_path, ["ip"], "requests")
    return counts


def run_ip_count_combiner(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """:func:`run_ip_count` by way of partial counts per input file."""
    ips = ops.client_ips(read_lines(spark, input_path, with_file=True), keep=["file"])
    partial = ips.groupBy("file", "ip").agg(F.count("*").alias("requests"))
    counts = partial.groupBy("ip").agg(F.sum("requests").alias("requests"))
    write_results(counts, output_path, ["ip"], "requests")
    return counts


def run_ip_month_count(
    spark: SparkSession, input_path: str, output_path: str, partitions: int | None = None
) -> DataFrame:
    """Requests per client and month over raw log files, written as one
    sorted ``ip|month<TAB>count`` file per month bucket (12 in all)."""
    lines = read_lines(spark, input_path, partitions=partitions)
    months = ops.ip_months(lines, keep=[])
    counts = (
        months.groupBy("ip", "month")
        .agg(F.count("*").alias("requests"))
        .withColumn("bucket", ops.W.month_bucket("month", 12))
    )
    write_buckets(counts, output_path, ["ip", "month"], "requests", 12)
    return counts


def run_ip_octet_count(
    spark: SparkSession, input_path: str, output_path: str, partitions: int | None = None
) -> DataFrame:
    """Requests per client over raw log files, written as one sorted
    ``ip<TAB>count`` file per first-octet range (4 in all)."""
    lines = read_lines(spark, input_path, partitions=partitions)
    ips = ops.client_ips(lines, keep=[])
    counts = (
        ips.groupBy("ip")
        .agg(F.count("*").alias("requests"))
        .withColumn("bucket", ops.W.octet_bucket("ip"))
    )
    write_buckets(counts, output_path, ["ip"], "requests", 4)
    return counts


def malformed_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines at least one log reader rejects, with the reasons."""
    return ops.malformed_lines(_lines(spark, data_dir))


def log_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored file: rows, repeats, blank, month-less and unparsed lines."""
    return ops.file_quality(_stored_rows(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose request day lies before the day their file covers."""
    return ops.late_lines(_lines(spark, data_dir))


def dedupe_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored line with its number of copies."""
    return ops.dedupe_lines(_stored_rows(spark, data_dir))


def write_quarantine(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the rejected lines to their own Parquet table at ``table_path``
    (which must not exist) and return them as read back from it."""
    ops.malformed_lines(_lines(spark, data_dir)).write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)


def write_deduplicated_store(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the deduplicated log store to ``table_path`` (which must not
    exist) and return it as read back."""
    (
        ops.dedupe_lines(_stored_rows(spark, data_dir))
        .write.mode("errorifexists")
        .parquet(table_path)
    )
    return spark.read.parquet(table_path)


def store_parsed_log(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Parse stored lines once into a Parquet table at ``table_path`` and
    register it as the SQL table ``access_log``; repeated reports then read
    typed columns instead of re-running the pattern on every line."""
    ops.parsed_log(lines).write.mode("errorifexists").parquet(table_path)
    stored = spark.read.parquet(table_path)
    stored.createOrReplaceTempView("access_log")
    return stored


# DuckDB statements of what the log jobs return, over the stored table
# ``access_lines``; the tests compare each job with its statement.

_WS = r"[ \t\n\v\f\r]"
_DUCK_LINES = (
    "SELECT file_name, byte_offset, any_value(line) AS line FROM access_lines "
    "GROUP BY file_name, byte_offset"
)
_DUCK_TRIMMED = (
    "SELECT file_name, byte_offset, line, "
    r"regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t "
    f"FROM ({_DUCK_LINES})"
)
_DUCK_CLIENTS = (
    f"SELECT file_name, byte_offset, regexp_extract(t, '^[^ \\t\\n\\v\\f\\r]*', 0) AS ip "
    f"FROM ({_DUCK_TRIMMED}) WHERE t <> ''"
)
_DUCK_MONTHS = (
    "SELECT file_name, byte_offset, ip, month FROM ("
    "SELECT file_name, byte_offset, regexp_extract(t, '^[^ \\t\\n\\v\\f\\r]*', 0) AS ip, "
    f"str_split(replace(replace(regexp_split_to_array(t, '{_WS}+')[4], '[', ''), ']', ''), '/')[2] AS month "
    f"FROM ({_DUCK_TRIMMED}) WHERE len(regexp_split_to_array(t, '{_WS}+')) >= 4) "
    "WHERE month IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')"
)
_NW = r"[^ \t\n\v\f\r]"
_DUCK_PATTERN = (
    f'({_NW}+) ({_NW}+) ({_NW}+) \\[([^\\]]+)\\] "([^"]+)" ([0-9]{{3}}) ({_NW}+) "([^"]*)" "([^"]*)"'
)


def _duck_group(i: int) -> str:
    return f"CASE WHEN m THEN regexp_extract(line, '{_DUCK_PATTERN}', {i}) END"


_DUCK_PARSED = (
    "SELECT file_name, byte_offset, "
    f"{_duck_group(1)} AS ip, {_duck_group(2)} AS ident, {_duck_group(3)} AS \"user\", "
    f"{_duck_group(4)} AS request_time, {_duck_group(5)} AS request, "
    f"CAST({_duck_group(6)} AS INTEGER) AS status, "
    f"CASE WHEN {_duck_group(7)} ~ '^[+-]?[0-9]+$' THEN TRY_CAST({_duck_group(7)} AS INTEGER) END AS bytes, "
    f"{_duck_group(8)} AS referer, {_duck_group(9)} AS agent "
    f"FROM (SELECT *, regexp_full_match(line, '{_DUCK_PATTERN}') AS m FROM ({_DUCK_LINES}))"
)

CLIENT_REQUEST_COUNTS_DUCKDB = (
    f"SELECT ip, count(*)::BIGINT AS requests FROM ({_DUCK_CLIENTS}) GROUP BY ip"
)
CLIENT_MONTH_COUNTS_DUCKDB = (
    "SELECT ip, month, count(*)::BIGINT AS requests, "
    "CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], month) - 1 AS INTEGER) AS bucket "
    f"FROM ({_DUCK_MONTHS}) GROUP BY ip, month"
)
CLIENT_OCTET_COUNTS_DUCKDB = (
    "SELECT ip, requests, CAST(CASE WHEN o IS NOT NULL AND o <= 255 THEN o // 64 ELSE 0 END AS INTEGER) AS bucket FROM ("
    "SELECT ip, count(*)::BIGINT AS requests, "
    "TRY_CAST(NULLIF(regexp_extract(ip, '^([0-9]{1,3})\\.', 1), '') AS INTEGER) AS o "
    f"FROM ({_DUCK_CLIENTS}) GROUP BY ip)"
)
CLIENT_FIELDS_DUCKDB = _DUCK_CLIENTS
CLIENT_MONTHS_DUCKDB = _DUCK_MONTHS
PARSED_ACCESS_LOG_DUCKDB = _DUCK_PARSED
TOP_CLIENTS_PARSED_DUCKDB = (
    f"SELECT ip, count(*)::BIGINT AS requests FROM ({_DUCK_PARSED}) GROUP BY ip "
    "ORDER BY requests DESC, ip ASC NULLS LAST LIMIT 10"
)
TOP_CLIENTS_RAW_DUCKDB = (
    f"SELECT ip, count(*)::BIGINT AS requests FROM ({_DUCK_CLIENTS}) GROUP BY ip "
    "ORDER BY requests DESC, ip ASC LIMIT 10"
)
STATUS_TOTALS_DUCKDB = (
    f"SELECT status, count(*)::BIGINT AS total FROM ({_DUCK_PARSED}) GROUP BY status"
)
TOP_404_PAIRS_DUCKDB = (
    f"SELECT ip, request, count(*)::BIGINT AS hits FROM ({_DUCK_PARSED}) WHERE status = 404 "
    "GROUP BY ip, request ORDER BY hits DESC, ip, request LIMIT 10"
)
MONTH_STATUS_COUNTS_DUCKDB = (
    "SELECT CASE WHEN len(str_split(request_time, '/')) >= 3 THEN str_split(request_time, '/')[2] END AS month, "
    f"status, count(*)::BIGINT AS requests FROM ({_DUCK_PARSED}) WHERE ip IS NOT NULL GROUP BY ALL"
)
CLIENT_ERROR_RATES_DUCKDB = (
    "SELECT ip, count(*)::BIGINT AS requests, "
    "count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors, "
    "count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors, "
    "(count(*) FILTER (WHERE status BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_share "
    f"FROM ({_DUCK_PARSED}) WHERE ip IS NOT NULL GROUP BY ip"
)
CLIENT_BYTES_DUCKDB = (
    "SELECT ip, count(*)::BIGINT AS requests, coalesce(sum(bytes), 0)::BIGINT AS bytes_total, "
    "count(*) FILTER (WHERE bytes IS NULL)::BIGINT AS bytes_missing "
    f"FROM ({_DUCK_PARSED}) WHERE ip IS NOT NULL GROUP BY ip"
)
TOP_PATHS_DUCKDB = (
    "SELECT path, count(*)::BIGINT AS hits FROM (SELECT str_split(request, ' ')[2] AS path "
    f"FROM ({_DUCK_PARSED}) WHERE ip IS NOT NULL) WHERE path IS NOT NULL "
    "GROUP BY path ORDER BY hits DESC, path LIMIT 20"
)
TOP_MISSING_PATHS_DUCKDB = (
    "SELECT path, count(*)::BIGINT AS hits, count(DISTINCT ip)::BIGINT AS clients FROM ("
    f"SELECT str_split(request, ' ')[2] AS path, ip FROM ({_DUCK_PARSED}) WHERE status = 404) "
    "WHERE path IS NOT NULL GROUP BY path ORDER BY hits DESC, path LIMIT 20"
)
TOP_AGENTS_DUCKDB = (
    f"SELECT agent, count(*)::BIGINT AS requests FROM ({_DUCK_PARSED}) WHERE ip IS NOT NULL "
    "GROUP BY agent ORDER BY requests DESC, agent LIMIT 20"
)
TOP_REFERER_HOSTS_DUCKDB = (
    "SELECT host, count(*)::BIGINT AS requests FROM ("
    "SELECT CASE WHEN regexp_matches(referer, '^(?i:https?)://') "
    "THEN lower(regexp_extract(referer, '^(?i:https?)://([^/?]*)', 1)) END AS host "
    f"FROM ({_DUCK_PARSED}) WHERE ip IS NOT NULL) WHERE host IS NOT NULL "
    "GROUP BY host ORDER BY requests DESC, host LIMIT 20"
)
HOURLY_TRAFFIC_DUCKDB = (
    "SELECT hour, count(*)::BIGINT AS requests, coalesce(sum(bytes), 0)::BIGINT AS bytes_total FROM ("
    "SELECT TRY_CAST(NULLIF(regexp_extract(request_time, '^[^:]*:([0-9]{2})', 1), '') AS INTEGER) AS hour, bytes "
    f"FROM ({_DUCK_PARSED}) WHERE ip IS NOT NULL) WHERE hour <= 23 GROUP BY hour"
)
_DUCK_DAY = (
    "CASE WHEN regexp_matches(request_time, '^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}') "
    "THEN TRY_CAST(substr(request_time, 8, 4) || '-' || lpad(CAST(list_position("
    "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], substr(request_time, 4, 3)) AS VARCHAR), 2, '0') "
    "|| '-' || substr(request_time, 1, 2) AS DATE) END"
)
DATED_REQUESTS_DUCKDB = f"SELECT {_DUCK_DAY} AS day, ip, bytes FROM ({_DUCK_PARSED}) WHERE ip IS NOT NULL"
DAILY_TRAFFIC_DUCKDB = (
    "SELECT day, count(*)::BIGINT AS requests, coalesce(sum(bytes), 0)::BIGINT AS bytes_total, "
    f"count(DISTINCT ip)::BIGINT AS clients FROM ({DATED_REQUESTS_DUCKDB}) "
    "WHERE day IS NOT NULL GROUP BY day"
)
MONTHLY_DISTINCT_CLIENTS_DUCKDB = (
    "SELECT month, count(DISTINCT ip)::BIGINT AS clients, count(*)::BIGINT AS requests "
    f"FROM ({_DUCK_MONTHS}) GROUP BY month"
)
_DUCK_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
SUBNET_COUNTS_DUCKDB = (
    "SELECT regexp_extract(ip, '^([0-9]{1,3}\\.[0-9]{1,3})\\.', 1) AS prefix, count(*)::BIGINT AS requests, "
    f"count(DISTINCT ip)::BIGINT AS clients FROM ({_DUCK_CLIENTS}) "
    f"WHERE regexp_full_match(ip, '{_DUCK_OCTET}\\.{_DUCK_OCTET}\\.{_DUCK_OCTET}\\.{_DUCK_OCTET}') GROUP BY prefix"
)
BUCKET_LOAD_DUCKDB = (
    "SELECT 'month' AS routing, bucket, count(*)::BIGINT AS keys, sum(requests)::BIGINT AS requests "
    f"FROM ({CLIENT_MONTH_COUNTS_DUCKDB}) GROUP BY bucket UNION ALL "
    "SELECT 'octet' AS routing, bucket, count(*)::BIGINT AS keys, sum(requests)::BIGINT AS requests "
    f"FROM ({CLIENT_OCTET_COUNTS_DUCKDB}) GROUP BY bucket"
)
PREVIEW_MONTH_BUCKETS_DUCKDB = (
    "SELECT bucket, ip, month, requests FROM (SELECT *, row_number() OVER "
    "(PARTITION BY bucket ORDER BY (ip || '|' || month) COLLATE \"binary\") AS pos "
    f"FROM ({CLIENT_MONTH_COUNTS_DUCKDB})) WHERE pos <= 5"
)
_DUCK_CHECKS = (
    "SELECT l.file_name, l.byte_offset, l.line, l.t = '' AS blank, "
    "m.file_name IS NULL AS no_month, "
    f"NOT regexp_full_match(l.line, '{_DUCK_PATTERN}') AS unparsed "
    f"FROM ({_DUCK_TRIMMED}) l LEFT JOIN ({_DUCK_MONTHS}) m USING (file_name, byte_offset)"
)
MALFORMED_LINES_DUCKDB = f"SELECT * FROM ({_DUCK_CHECKS}) WHERE blank OR no_month OR unparsed"
FILE_QUALITY_DUCKDB = (
    "SELECT s.file_name, s.stored_rows, c.lines, (s.stored_rows - c.lines)::BIGINT AS repeated_rows, "
    "c.blank_lines, c.no_month_lines, c.unparsed_lines, s.loaded_at FROM "
    "(SELECT file_name, count(*)::BIGINT AS stored_rows, max(loaded_at)::TIMESTAMP AS loaded_at "
    "FROM access_lines GROUP BY file_name) s JOIN "
    "(SELECT file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE blank)::BIGINT AS blank_lines, "
    "count(*) FILTER (WHERE no_month)::BIGINT AS no_month_lines, "
    f"count(*) FILTER (WHERE unparsed)::BIGINT AS unparsed_lines FROM ({_DUCK_CHECKS}) GROUP BY file_name) c "
    "USING (file_name)"
)
LATE_LINES_DUCKDB = (
    "SELECT file_name, byte_offset, request_day, file_day, (file_day - request_day)::INTEGER AS days_late FROM ("
    f"SELECT file_name, byte_offset, {_DUCK_DAY} AS request_day, "
    "TRY_STRPTIME(regexp_extract(file_name, 'access_log-([0-9]{8})', 1), '%Y%m%d')::DATE AS file_day "
    f"FROM ({_DUCK_PARSED}) WHERE ip IS NOT NULL) WHERE request_day < file_day"
)
DEDUPED_LINES_DUCKDB = (
    "SELECT file_name, byte_offset, any_value(line) AS line, max(loaded_at)::TIMESTAMP AS loaded_at, "
    "count(*)::BIGINT AS copies FROM access_lines GROUP BY file_name, byte_offset"
)
STORED_LINES_DUCKDB = "SELECT DISTINCT file_name, byte_offset, line FROM access_lines"


def status_distribution_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per status when Common Log Format lines (no referer and
    agent) parse as well; lines of neither format stay under NULL. Shows how
    much of the feed the strict Combined format leaves unparsed."""
    log = ops.parse_access_log(_lines(spark, data_dir), allow_common=True)
    return ops.status_distribution(log)


_DUCK_COMMON_PATTERN = (
    f'({_NW}+) ({_NW}+) ({_NW}+) \\[([^\\]]+)\\] "([^"]+)" ([0-9]{{3}}) ({_NW}+)( "([^"]*)" "([^"]*)")?'
)
STATUS_TOTALS_COMMON_DUCKDB = (
    "SELECT CASE WHEN regexp_full_match(line, '" + _DUCK_COMMON_PATTERN + "') "
    "THEN CAST(regexp_extract(line, '" + _DUCK_COMMON_PATTERN + "', 6) AS INTEGER) END AS status, "
    f"count(*)::BIGINT AS total FROM ({_DUCK_LINES}) GROUP BY 1"
)
