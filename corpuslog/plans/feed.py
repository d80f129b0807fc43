"""Reports on how the stored access log feed arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslog.functions.weblog import access_log_matches, file_day
from corpuslog.operators.weblog import once_per_line
from corpuslog.sources.tables import access_lines

HOUR_SECONDS = 3600


# What a line is made of: quoted text, bracketed text, one of both that is never
# closed with all that follows, other runs of characters, and white space.
LINE_PIECES = r'"[^"]*"|\[[^\]]*\]|["\[][\s\S]*|[^ \t\n\x0B\f\r"\[]+|[ \t\n\x0B\f\r]+'


def written_zone(line: Column) -> Column:
    """The UTC offset that ends a line's first bracket, as written; NULL without one."""
    found = F.regexp_extract(line, r"^[^\]]* ([+-][0-9]{4})\]", 1)
    return F.when(found != "", found)


def _zones(lines: DataFrame) -> DataFrame:
    # Copies of a line are equal in all of these columns.
    return lines.select("file_name", "byte_offset", written_zone(F.col("line")).alias("zone")).distinct()


def requests_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and servers per written UTC offset, to see which server clocks the feed mixes."""
    per_file = _zones(access_lines(spark, data_dir)).groupBy("zone", "file_name").agg(F.count("*").alias("n"))
    return per_file.groupBy("zone").agg(
        F.sum("n").alias("requests"), F.countDistinct(F.substring_index("file_name", "/", 1)).alias("servers"))


def load_delay_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from the end of the day a file covers, at its usual UTC offset, to its load stamp.

    The usual offset is the one most lines carry, the lowest text among equals.
    """
    lines = access_lines(spark, data_dir)
    counted = _zones(lines).where("zone IS NOT NULL").groupBy("file_name", "zone").agg(F.count("*").alias("n"))
    usual = counted.groupBy("file_name").agg(F.min(F.struct((-F.col("n")).alias("n"), "zone")).alias("most"))
    files = lines.groupBy("file_name").agg(F.min("loaded_at").alias("loaded_at")).join(usual, "file_name", "left")
    zone = F.col("most.zone")
    ahead = (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 4, 2).cast("int")) * 60 * F.when(zone.startswith("-"), -1).otherwise(1)
    midnight = (F.unix_date(F.col("file_day")).cast("long") + 1) * 24 * HOUR_SECONDS - ahead
    return files.withColumn("file_day", file_day("file_name")).select(
        "file_name", "file_day", zone.alias("zone"), "loaded_at",
        ((F.unix_micros("loaded_at") / 1_000_000 - midnight) / HOUR_SECONDS).alias("delay_hours"))


def missing_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server, each unbroken run of days without a stored log file.

    A server is expected to have a file for every day from its own first one to
    the latest day of any server, so one that fell silent shows too.
    """
    names = access_lines(spark, data_dir).select("file_name").distinct()
    days = names.where(F.col("file_name").contains("/")).select(
        F.substring_index("file_name", "/", 1).alias("server"), file_day("file_name").alias("day")).where("day IS NOT NULL").distinct()
    end = F.date_add(days.agg(F.max("day")).scalar(), 1)
    following = F.coalesce(F.lead("day").over(Window.partitionBy("server").orderBy("day")), end)
    return days.select("server", F.date_add("day", 1).alias("first_day"), F.date_sub(following, 1).alias("last_day"),
                       (F.datediff(following, "day") - 1).cast("long").alias("days")).where("days > 0")


def line_shape(line: Column) -> Column:
    """The line with its words, quoted and bracketed texts replaced by ``x``, ``""`` and ``[]``.

    White space stays. Where a quote or bracket is never closed, the shape ends with it."""

    def shape(piece: Column) -> Column:
        first, last = F.left(piece, F.lit(1)), F.when(F.length(piece) > 1, F.right(piece, F.lit(1)))
        return (F.when(first == '"', F.when(last == '"', '""').otherwise('"'))
                .when(first == "[", F.when(last == "]", "[]").otherwise("["))
                .when(first.isin(*" \t\n\x0b\f\r"), piece).otherwise("x"))

    return F.array_join(F.transform(F.regexp_extract_all(line, F.lit(LINE_PIECES), 0), shape), "")


def malformed_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, counted by shape, each with its first example."""
    lines = access_lines(spark, data_dir)
    unparsed = once_per_line(lines.where(~access_log_matches("line")).select("file_name", "byte_offset", "line"))
    per_file = unparsed.groupBy(line_shape(F.col("line")).alias("shape"), "file_name").agg(
        F.count("*").alias("n"), F.min(F.struct("byte_offset", "line")).alias("first"))
    return per_file.groupBy("shape").agg(
        F.sum("n").alias("lines"), F.count("*").alias("files"), F.min(F.struct("file_name", "first")).alias("first")
    ).select("shape", "lines", "files", F.col("first.first.line").alias("example"))


# DuckDB statements of what these reports return; the tests compare them.
MISSING_LOG_FILES_DUCKDB = (
    "WITH d AS (SELECT DISTINCT split_part(file_name, '/', 1) AS server, "
    "TRY_STRPTIME(regexp_extract(file_name, 'access_log-([0-9]{8})', 1), '%Y%m%d')::DATE AS day FROM access_lines WHERE contains(file_name, '/')), "
    "e AS (SELECT server, unnest(generate_series(min(day), (SELECT max(day) FROM d), INTERVAL 1 DAY))::DATE AS day FROM d WHERE day IS NOT NULL GROUP BY server), "
    "m AS (SELECT server, day, day - row_number() OVER (PARTITION BY server ORDER BY day)::INTEGER AS run FROM (SELECT * FROM e EXCEPT SELECT * FROM d)) "
    "SELECT server, min(day) AS first_day, max(day) AS last_day, count(*)::BIGINT AS days FROM m GROUP BY server, run"
)
