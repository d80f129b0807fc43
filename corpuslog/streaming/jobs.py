"""Structured Streaming versions of the counting and loading jobs.

Sources are folders that new files land in (Parquet line files, or
``.tar.gz`` archives). Every job keeps its progress in a checkpoint folder
below the state folder it is given, and writes each micro-batch's output to
a new folder ``<sink>/batch_id=N/attempt=<id>``. A batch replayed after a
failure writes a second attempt with the same rows; readers take one
committed attempt per batch, so output is exactly once across stops and
nothing is ever deleted or overwritten.

Stored log lines may arrive more than once. Streaming ``dropDuplicates`` on
the line key keeps the keys already seen in the state store; the jobs ask
for the RocksDB state store, which keeps that state on local disk with
bounded memory and snapshots it to the checkpoint folder.

Aggregating jobs run in update mode: a batch writes the new totals of the
keys it touched. ``latest_totals`` merges them into the current result, the
newest row per key, and stores it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from corpuslog.functions import weblog as W
from corpuslog.operators import text as text_ops
from corpuslog.operators import weblog as log_ops
from corpuslog.session import committed_folders, new_attempt
from corpuslog.sources import loads
from corpuslog.sources.archives import ROW_SCHEMA, archive_rows

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

ACCESS_LINES_SCHEMA = (
    "file_name string, byte_offset bigint, line string, loaded_at timestamp"
)
CORPUS_LINES_SCHEMA = "corpus string, member string, line_no bigint, line string"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Landing files taken into one micro-batch for each core, unless a job is told
# their number: batches grow with the cluster, and their size stays bounded.
FILES_PER_CORE = 8


def _use_rocksdb(spark: SparkSession) -> None:
    if spark.conf.get(STATE_STORE_CONF, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")


def _files_per_batch(spark: SparkSession) -> int:
    return FILES_PER_CORE * spark.sparkContext.defaultParallelism


def line_stream(
    spark: SparkSession, folder: str, schema: str | StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Rows of Parquet files landing in ``folder``, as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch or _files_per_batch(spark))
        .parquet(folder)
    )


def _run(
    stream: DataFrame,
    state_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process everything available now, then stop; a later call resumes."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write_attempt(batch: DataFrame, sink: str, batch_id: int) -> None:
    batch.write.mode("errorifexists").parquet(f"{sink}/batch_id={batch_id}/{new_attempt()}")


def _batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_attempt(batch, sink, batch_id)

    return write


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Rows written to ``sink``, one committed attempt per batch, with
    ``batch_id``; empty, with ``schema``, before the first batch."""
    chosen: dict[str, str] = {}
    for folder in committed_folders(spark, f"{sink}/batch_id=*/attempt=*"):
        batch = folder.rsplit("/", 2)[-2]
        chosen.setdefault(batch, folder)
    if not chosen:
        empty = StructType(list(schema.fields)).add("batch_id", IntegerType())
        return spark.createDataFrame([], empty)
    return (
        spark.read.option("basePath", sink)
        .parquet(*chosen.values())
        .drop("attempt")
    )


def latest_totals(
    spark: SparkSession, state_dir: str, keys: Sequence[str], values: Sequence[str], schema: StructType
) -> DataFrame:
    """Current result of an update-mode job with output ``schema``: per key,
    the row of the newest batch.

    The result is kept below ``<state_dir>/totals`` with the number of the last
    batch in it, so each call reads only it and the updates made since,
    however long the stream has run.
    """
    kept = committed_folders(spark, f"{state_dir}/totals/upto=*/attempt=*")
    upto, folder = max(((int(f.rsplit("upto=", 1)[1].split("/")[0]), f) for f in kept), default=(-1, None))
    totals = spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)
    updates, newest = [], upto
    # Batches are numbered without gaps.
    while attempts := committed_folders(spark, f"{state_dir}/updates/batch_id={newest + 1}/attempt=*"):
        updates.append(attempts[0])
        newest += 1
    if not updates:
        return totals
    made = spark.read.option("basePath", f"{state_dir}/updates").parquet(*updates).drop("attempt")
    latest = (
        totals.withColumn("batch_id", F.lit(upto)).unionByName(made)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    )
    target = f"{state_dir}/totals/upto={newest}/{new_attempt()}"
    latest.write.mode("errorifexists").parquet(target)
    return spark.read.schema(schema).parquet(target)


def _distinct_log_lines(stream: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Each stored line once, however often it arrives.

    By default every line key seen is kept in the state store. With
    ``redelivery_window`` (such as ``"7 days"``), a key is kept only that
    long after its first arrival - measured on the stream's own clock, so a
    line's age relative to its request plays no part - which bounds the
    state for a feed that re-delivers within that window."""
    if redelivery_window is None:
        return stream.dropDuplicates(log_ops.LINE_KEY)
    return (
        stream.withColumn("_arrival", F.current_timestamp())
        .withWatermark("_arrival", redelivery_window)
        .dropDuplicatesWithinWatermark(log_ops.LINE_KEY)
        .drop("_arrival")
    )


def count_clients(
    spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep per-client request counts over log line files landing in
    ``source``; returns the current counts ``(ip, requests)``."""
    _use_rocksdb(spark)
    lines = line_stream(spark, source, ACCESS_LINES_SCHEMA, files_per_batch)
    counts = _distinct_log_lines(log_ops.client_ips(lines)).groupBy("ip").agg(F.count("*").alias("requests"))
    _run(counts, state_dir, _batch_writer(f"{state_dir}/updates"), "update")
    return latest_totals(spark, state_dir, ["ip"], ["requests"], counts.schema)


def count_month_status(
    spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep requests per month name and status over fully parsed lines."""
    _use_rocksdb(spark)
    lines = line_stream(spark, source, ACCESS_LINES_SCHEMA, files_per_batch)
    parsed = log_ops.parse_access_log(lines, keep=log_ops.LINE_KEY).where(F.col("ip").isNotNull())
    counts = (
        _distinct_log_lines(parsed.select(*log_ops.LINE_KEY, W.request_month("request_time").alias("month"), "status"))
        .groupBy("month", "status")
        .agg(F.count("*").alias("requests"))
    )
    _run(counts, state_dir, _batch_writer(f"{state_dir}/updates"), "update")
    return latest_totals(
        spark, state_dir, ["month", "status"], ["requests"], counts.schema
    )


def count_words(
    spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep whitespace token counts over corpus line files landing in ``source``."""
    _use_rocksdb(spark)
    lines = line_stream(spark, source, CORPUS_LINES_SCHEMA, files_per_batch)
    counts = text_ops.word_count(lines)
    _run(counts, state_dir, _batch_writer(f"{state_dir}/updates"), "update")
    return latest_totals(spark, state_dir, ["word"], ["count"], counts.schema)


# Lines loaded more than this long after their request instant are late.
ON_TIME_SECONDS = 48 * 3600


def daily_requests_on_time(
    spark: SparkSession,
    source: str,
    state_dir: str,
    files_per_batch: int | None = None,
    redelivery_window: str | None = None,
) -> DataFrame:
    """Requests per UTC day of the request instant, split into lines stored
    at most 48 hours after their request (``requests``) and later ones
    (``late``). Lateness is judged per line from its own load stamp, so the
    result does not depend on the order or batching in which lines arrive;
    the only state kept per day is two counters. Every line key is remembered,
    so a line counts once however late it comes again; a feed that never
    delivers again after ``redelivery_window`` can bound that state."""
    _use_rocksdb(spark)
    lines = line_stream(spark, source, ACCESS_LINES_SCHEMA, files_per_batch)
    parsed = log_ops.parse_access_log(lines, keep=[*log_ops.LINE_KEY, "loaded_at"])
    epoch = W.request_epoch_seconds("request_time")
    timed = parsed.where(F.col("ip").isNotNull()).select(
        *log_ops.LINE_KEY, "loaded_at", epoch.alias("epoch")
    ).where(F.col("epoch").isNotNull())
    timed = _distinct_log_lines(timed, redelivery_window)
    delay_us = F.unix_micros("loaded_at") - F.col("epoch") * F.lit(1_000_000)
    on_time = F.col("loaded_at").isNotNull() & (delay_us <= F.lit(ON_TIME_SECONDS * 1_000_000))
    counts = timed.groupBy(
        F.date_from_unix_date(F.floor(F.col("epoch") / 86400).cast("int")).alias("day")
    ).agg(
        F.count(F.when(on_time, 1)).alias("requests"),
        F.count(F.when(~on_time, 1)).alias("late"),
    )
    _run(counts, state_dir, _batch_writer(f"{state_dir}/updates"), "update")
    return latest_totals(
        spark, state_dir, ["day"], ["requests", "late"], counts.schema
    )


def ingest_access_log(
    spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parse arriving log lines into the stored access log table
    ``<state_dir>/access_log``; lines that do not parse are also written,
    with their raw text, to ``<state_dir>/quarantine``. Returns the stored
    table."""
    _use_rocksdb(spark)
    lines = _distinct_log_lines(line_stream(spark, source, ACCESS_LINES_SCHEMA, files_per_batch))
    parsed = log_ops.parse_access_log_table(lines, keep=[*log_ops.LINE_KEY, "line"])
    store, quarantine = f"{state_dir}/access_log", f"{state_dir}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_attempt(batch.drop("line"), store, batch_id)
            _write_attempt(
                batch.where(F.col("ip").isNull()).select(*log_ops.LINE_KEY, "line"), quarantine, batch_id
            )
        finally:
            batch.unpersist()

    _run(parsed, state_dir, write)
    return read_batches(spark, store, parsed.drop("line").schema).drop("batch_id")


def ingest_archives(
    spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load ``.tar.gz`` archives dropped into ``source`` into the table
    ``<state_dir>/archives`` and return its lines. Archives of a micro-batch
    are unpacked in parallel, and each batch commits its lines together with
    the names of its corrupt archives (see :func:`rejected_archives`)."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.tar.gz")
        .option("maxFilesPerTrigger", files_per_batch or _files_per_batch(spark))
        .load(source)
        .select(
            F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_name"),
            F.col("content").alias("archive"),
        )
    )
    table = f"{state_dir}/archives"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = archive_rows(batch).write.mode("errorifexists").partitionBy("part")
        rows.parquet(f"{table}/batch_id={batch_id}/{new_attempt()}")

    _run(files, state_dir, write)
    return _ingested(spark, state_dir, loads.LINES).drop("batch_id", "part")


def _ingested(spark: SparkSession, state_dir: str, part: str) -> DataFrame:
    rows = read_batches(spark, f"{state_dir}/archives", StructType.fromDDL(ROW_SCHEMA))
    return rows.where(F.col("part") == part)


def rejected_archives(spark: SparkSession, state_dir: str) -> DataFrame:
    """Names of the archives that :func:`ingest_archives` could not read to their end."""
    return _ingested(spark, state_dir, loads.CORRUPT).select("archive")


# DuckDB statement of the final result of ``daily_requests_on_time`` over
# the stored table ``access_lines``, for the tests.
_MONTH_LIST = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
DAILY_ON_TIME_DUCKDB = (
    "WITH l AS (SELECT file_name, byte_offset, any_value(line) AS line, any_value(loaded_at) AS loaded_at "
    "FROM access_lines GROUP BY file_name, byte_offset), "
    "p AS (SELECT loaded_at, regexp_extract(line, "
    r"""'([^ \t\n\v\f\r]+) ([^ \t\n\v\f\r]+) ([^ \t\n\v\f\r]+) \[([^\]]+)\] "([^"]+)" ([0-9]{3}) ([^ \t\n\v\f\r]+) "([^"]*)" "([^"]*)"', 4) AS rt """
    "FROM l WHERE regexp_full_match(line, "
    r"""'([^ \t\n\v\f\r]+) ([^ \t\n\v\f\r]+) ([^ \t\n\v\f\r]+) \[([^\]]+)\] "([^"]+)" ([0-9]{3}) ([^ \t\n\v\f\r]+) "([^"]*)" "([^"]*)"')), """
    "t AS (SELECT loaded_at, rt, TRY_CAST(substr(rt, 8, 4) || '-' || lpad(CAST(list_position("
    f"{_MONTH_LIST}, substr(rt, 4, 3)) AS VARCHAR), 2, '0') || '-' || substr(rt, 1, 2) AS DATE) AS d, "
    "CAST(substr(rt, 13, 2) AS INTEGER) AS hh, CAST(substr(rt, 16, 2) AS INTEGER) AS mi, "
    "CAST(substr(rt, 19, 2) AS INTEGER) AS ss, "
    "(CAST(substr(rt, 23, 2) AS INTEGER) * 3600 + CAST(substr(rt, 25, 2) AS INTEGER) * 60) "
    "* CASE WHEN substr(rt, 22, 1) = '-' THEN -1 ELSE 1 END AS off "
    "FROM p WHERE regexp_full_match(rt, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')), "
    "e AS (SELECT loaded_at, (d - DATE '1970-01-01') * 86400 + hh * 3600 + mi * 60 + ss - off AS epoch "
    "FROM t WHERE d IS NOT NULL AND hh <= 23 AND mi <= 59 AND ss <= 59) "
    "SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch / 86400) AS INTEGER) AS DATE) AS day, "
    "count(*) FILTER (WHERE loaded_at IS NOT NULL AND epoch_us(loaded_at) - epoch * 1000000 <= 172800000000)::BIGINT AS requests, "
    "count(*) FILTER (WHERE NOT (loaded_at IS NOT NULL AND epoch_us(loaded_at) - epoch * 1000000 <= 172800000000))::BIGINT AS late "
    "FROM e GROUP BY 1"
)
