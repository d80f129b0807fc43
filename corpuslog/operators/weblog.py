"""Web access log operators: the three line readers, request counts and the
reports over the parsed log.

Stored log rows may repeat: a file's closing lines are sometimes stored
twice. A line is identified by ``(file_name, byte_offset)``, and every
operator here counts each line once. Jobs project the columns they need
*before* removing repeats (``once_per_line``), so the shuffle that finds the
repeats carries only those columns, and Spark removes repeats inside each
partition before anything crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslog.functions import weblog as W
from corpuslog.operators.results import top_k

LINE_KEY = ["file_name", "byte_offset"]


def once_per_line(df: DataFrame) -> DataFrame:
    """``df`` with each stored line once.

    ``df`` holds the line key and columns computed from the stored row alone.
    Stored copies of a line are equal in every column, so their rows here are
    equal too, and dropping equal rows drops exactly the repeats. Spark does
    that with hash aggregation, first inside each partition and then after a
    shuffle that carries only these columns - no sort of the raw lines.
    """
    return df.distinct()


def distinct_lines(df: DataFrame, *cols: Column | str) -> DataFrame:
    """One row per stored line ``(file_name, byte_offset)`` with ``cols``."""
    return once_per_line(df.select(*LINE_KEY, *cols))


def client_ips(df: DataFrame, col: str = "line", keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """The client field of every non-blank line, as written: ``(*keep, ip)``.

    The line is trimmed of U+0000..U+0020 at both ends; a line left empty
    gives no row. Nothing is validated, so junk, host names and IPv6
    addresses are clients too."""
    t = W.trimmed(col)
    return df.where(t != "").select(*keep, W.first_field(t).alias("ip"))


def ip_months(df: DataFrame, col: str = "line", keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Client and month name of every line with an exactly spelled month in
    its fourth field: ``(*keep, ip, month)``. Other lines give no row."""
    t = W.trimmed(col)
    return (
        df.select(*keep, W.first_field(t).alias("ip"), W.month_of_line(t).alias("month"))
        .where(F.col("month").isNotNull())
    )


def parse_access_log(
    df: DataFrame, col: str = "line", keep: Sequence[str] = LINE_KEY, allow_common: bool = False
) -> DataFrame:
    """The nine Combined Log Format fields of every line: ``(*keep, ip,
    ident, user, request_time, request, status, bytes, referer, agent)``.
    A line that does not match as a whole gives NULL in all nine.

    Each field is its own expression (the pattern's group), so a query that
    uses two fields evaluates two, and a filter on a field that Spark moves
    next to the scan stays as cheap as the field itself. ``allow_common``
    also accepts Common Log Format lines, with NULL referer and agent."""
    return df.select(*keep, *W.access_log_columns(col, allow_common))


def matching_log(df: DataFrame, col: str = "line", keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Parsed fields of the lines that match the Combined Log Format only:
    ``(*keep, ip, ..., agent)``, none NULL except ``bytes``.

    The whole-line match is a filter applied once, next to the scan; the
    fields are then taken without repeating it."""
    return df.where(W.access_log_matches(col)).select(*keep, *W.matched_access_log_columns(col))


def parse_access_log_table(
    df: DataFrame, col: str = "line", keep: Sequence[str] = LINE_KEY
) -> DataFrame:
    """The same nine fields cut from a single match of the pattern; the
    faster way when all fields are kept, as in a stored parsed table."""
    return W.with_access_log_fields(df, col, list(keep))


def parsed_log(access_lines: DataFrame) -> DataFrame:
    """The parsed access log, one row per distinct stored line.

    The line is parsed before repeats are removed, so only parsed fields
    cross the shuffle.
    """
    return once_per_line(parse_access_log_table(access_lines))


def _once(log: DataFrame, *cols: Column | str) -> DataFrame:
    # Report inputs are parsed rows that may repeat: project what the report
    # needs, then drop the repeats, so the shuffle carries only those fields.
    return once_per_line(log.select(*LINE_KEY, *cols)).drop(*LINE_KEY)


def ip_count(access_lines: DataFrame) -> DataFrame:
    """Requests per client field over distinct non-blank lines: ``(ip, requests)``."""
    ips = once_per_line(client_ips(access_lines))
    return ips.groupBy("ip").agg(F.count("*").alias("requests"))


def ip_month_count(access_lines: DataFrame, buckets: int = 12) -> DataFrame:
    """Requests per client and month name, with the month's output bucket:
    ``(ip, month, requests, bucket)``. Years merge."""
    rows = once_per_line(ip_months(access_lines))
    return (
        rows.groupBy("ip", "month")
        .agg(F.count("*").alias("requests"))
        .withColumn("bucket", W.month_bucket("month", buckets))
    )


def ip_octet_count(access_lines: DataFrame) -> DataFrame:
    """Requests per client with its first-octet bucket: ``(ip, requests, bucket)``."""
    return ip_count(access_lines).withColumn("bucket", W.octet_bucket("ip"))


# The reports below take parsed rows with the line key; stored repeats may be
# present and are counted once. ``top_ips``, ``status_distribution`` and
# ``top_errors`` take every line (``parse_access_log``), unparsed ones as
# NULLs; the other reports take only lines that parse (``matching_log``).


def top_ips(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest clients of the parsed log; unparsed lines form one
    NULL client: ``(ip, requests)``."""
    counts = _once(log, "ip").groupBy("ip").agg(F.count("*").alias("requests"))
    return top_k(counts, "requests", k, ["ip"])


def status_distribution(log: DataFrame) -> DataFrame:
    """Requests per status, NULL for unparsed lines, largest first."""
    counts = _once(log, "status").groupBy("status").agg(F.count("*").alias("total"))
    return counts.orderBy(F.col("total").desc(), F.col("status").asc_nulls_last())


def top_errors(log: DataFrame, status: int = 404, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ``(ip, request)`` pairs answered with ``status``."""
    counts = (
        _once(log.where(F.col("status") == status), "ip", "request")
        .groupBy("ip", "request")
        .agg(F.count("*").alias("hits"))
    )
    return top_k(counts, "hits", k, ["ip", "request"])


def requests_by_month_status(log: DataFrame) -> DataFrame:
    """Requests per month name (as written in the request time) and status."""
    return (
        _once(log, W.request_month("request_time").alias("month"), "status")
        .groupBy("month", "status")
        .agg(F.count("*").alias("requests"))
    )


def client_error_rates(log: DataFrame) -> DataFrame:
    """Per client: requests, 4xx and 5xx answers and their combined share."""
    s = F.col("status")
    counts = (
        _once(log, "ip", "status")
        .groupBy("ip")
        .agg(
            F.count("*").alias("requests"),
            F.count(F.when(s.between(400, 499), 1)).alias("client_errors"),
            F.count(F.when(s.between(500, 599), 1)).alias("server_errors"),
        )
    )
    return counts.withColumn(
        "error_share",
        (F.col("client_errors") + F.col("server_errors")).cast("double") / F.col("requests"),
    )


def _bytes_total() -> Column:
    return F.coalesce(F.sum(F.col("bytes").cast("long")), F.lit(0).cast("long"))


def bytes_by_client(log: DataFrame) -> DataFrame:
    """Per client: requests, bytes served and responses without a byte count."""
    return (
        _once(log, "ip", "bytes")
        .groupBy("ip")
        .agg(
            F.count("*").alias("requests"),
            _bytes_total().alias("bytes_total"),
            F.count(F.when(F.col("bytes").isNull(), 1)).alias("bytes_missing"),
        )
    )


def top_paths(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested paths: ``(path, hits)``."""
    counts = (
        _once(log, W.request_path("request").alias("path"))
        .where(F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.count("*").alias("hits"))
    )
    return top_k(counts, "hits", k, ["path"])


def top_missing_paths(log: DataFrame, status: int = 404, k: int = 20) -> DataFrame:
    """The ``k`` most requested paths answered with ``status``, with the
    number of distinct clients asking for each: ``(path, hits, clients)``."""
    per_client = (
        _once(log.where(F.col("status") == status), W.request_path("request").alias("path"), "ip")
        .where(F.col("path").isNotNull())
        .groupBy("path", "ip")
        .agg(F.count("*").alias("n"))
    )
    counts = per_client.groupBy("path").agg(
        F.sum("n").alias("hits"), F.count("*").alias("clients")
    )
    return top_k(counts, "hits", k, ["path"])


def top_agents(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent user agent strings: ``(agent, requests)``."""
    counts = (
        _once(log, "agent")
        .groupBy("agent")
        .agg(F.count("*").alias("requests"))
    )
    return top_k(counts, "requests", k, ["agent"])


def top_referer_hosts(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts that refer the most requests: ``(host, requests)``."""
    counts = (
        _once(log, W.referer_host("referer").alias("host"))
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("requests"))
    )
    return top_k(counts, "requests", k, ["host"])


def hourly_traffic(log: DataFrame) -> DataFrame:
    """Requests and bytes per local hour of day as written."""
    return (
        _once(log, W.request_hour("request_time").alias("hour"), "bytes")
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count("*").alias("requests"), _bytes_total().alias("bytes_total"))
    )


def daily_traffic(log: DataFrame) -> DataFrame:
    """Requests, bytes and distinct clients per local calendar day as written."""
    per_client = (
        _once(log, W.request_day("request_time").alias("day"), "ip", "bytes")
        .where(F.col("day").isNotNull())
        .groupBy("day", "ip")
        .agg(F.count("*").alias("n"), _bytes_total().alias("b"))
    )
    return per_client.groupBy("day").agg(
        F.sum("n").alias("requests"),
        F.sum("b").alias("bytes_total"),
        F.count("*").alias("clients"),
    )


def distinct_clients_by_month(months: DataFrame) -> DataFrame:
    """Distinct clients and requests per month from ``ip_months`` rows."""
    per_client = months.groupBy("month", "ip").agg(F.count("*").alias("n"))
    return per_client.groupBy("month").agg(
        F.count("*").alias("clients"), F.sum("n").alias("requests")
    )


def subnet_counts(ips: DataFrame) -> DataFrame:
    """Requests and distinct clients per IPv4 /16 prefix from ``client_ips`` rows."""
    per_client = (
        ips.select(W.ipv4_prefix16("ip").alias("prefix"), "ip")
        .where(F.col("prefix").isNotNull())
        .groupBy("prefix", "ip")
        .agg(F.count("*").alias("n"))
    )
    return per_client.groupBy("prefix").agg(
        F.sum("n").alias("requests"), F.count("*").alias("clients")
    )


def bucket_load(counts: DataFrame, routing: str) -> DataFrame:
    """Result rows (``keys``) and requests per output bucket of one routing."""
    return (
        counts.groupBy("bucket")
        .agg(F.count("*").alias("keys"), F.sum("requests").alias("requests"))
        .select(F.lit(routing).alias("routing"), "bucket", "keys", "requests")
    )


def line_checks(lines: DataFrame, col: str = "line") -> DataFrame:
    """The three reader tests of every line: ``blank`` (no client field),
    ``no_month`` (the month reader gives no row) and ``unparsed`` (the access
    log parser gives NULLs). Other input columns are kept."""
    t = W.trimmed(col)
    return lines.select(
        "*",
        (t == "").alias("blank"),
        W.month_of_line(t).isNull().alias("no_month"),
        (~W.access_log_matches(col)).alias("unparsed"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that at least one reader rejects, with the reasons:
    ``(file_name, byte_offset, line, blank, no_month, unparsed)``."""
    checked = line_checks(lines.select(*LINE_KEY, "line"))
    return once_per_line(checked.where(F.col("blank") | F.col("no_month") | F.col("unparsed")))


def file_quality(access_lines: DataFrame) -> DataFrame:
    """Per stored file: all rows, distinct lines, repeats, and blank,
    month-less and unparsed distinct lines, with the file's load stamp."""
    checked = line_checks(access_lines.select(*LINE_KEY, "line", "loaded_at"))
    per_line = checked.groupBy(*LINE_KEY).agg(
        F.count("*").alias("copies"),
        F.any_value("blank").alias("blank"),
        F.any_value("no_month").alias("no_month"),
        F.any_value("unparsed").alias("unparsed"),
        F.max("loaded_at").alias("loaded_at"),
    )

    def n(c: str) -> Column:
        return F.count(F.when(F.col(c), 1))

    return (
        per_line.groupBy("file_name")
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("lines"),
            n("blank").alias("blank_lines"),
            n("no_month").alias("no_month_lines"),
            n("unparsed").alias("unparsed_lines"),
            F.max("loaded_at").alias("loaded_at"),
        )
        .select(
            "file_name",
            "stored_rows",
            "lines",
            (F.col("stored_rows") - F.col("lines")).alias("repeated_rows"),
            "blank_lines",
            "no_month_lines",
            "unparsed_lines",
            "loaded_at",
        )
    )


def late_lines(access_lines: DataFrame) -> DataFrame:
    """Distinct lines whose request day precedes the day their file covers:
    ``(file_name, byte_offset, request_day, file_day, days_late)``."""
    log = matching_log(access_lines.select(*LINE_KEY, "line"))
    dated = log.select(
        *LINE_KEY,
        W.request_day("request_time").alias("request_day"),
        W.file_day("file_name").alias("file_day"),
    )
    return once_per_line(
        dated.where(F.col("request_day") < F.col("file_day")).withColumn(
            "days_late", F.datediff("file_day", "request_day").cast("int")
        )
    )


def dedupe_lines(access_lines: DataFrame) -> DataFrame:
    """One row per stored line with its number of stored copies.

    Copies have the same text, so it is part of the key: all that is left to
    aggregate has a fixed width, and Spark does that by hashing."""
    return access_lines.groupBy(*LINE_KEY, "line").agg(
        F.max("loaded_at").alias("loaded_at"), F.count("*").alias("copies")
    ).select(*LINE_KEY, "line", "loaded_at", "copies")
