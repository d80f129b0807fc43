"""Parquet tables of a data folder, and SQL tables over raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.functions.weblog import access_log_columns


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``data_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored access log lines: ``file_name, byte_offset, line, loaded_at``."""
    return read_table(spark, data_dir, "access_lines")


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored corpus lines: ``corpus, member, line_no, line``."""
    return read_table(spark, data_dir, "corpus_lines")


def corpus_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded corpus archives: ``archive_name, archive, uploaded_at``."""
    return read_table(spark, data_dir, "corpus_archives")


def library_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded archives of whole text libraries: ``archive_name, archive, uploaded_at``."""
    return read_table(spark, data_dir, "library_archives")


def result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored job output lines: ``run_id, job, run_at, part_file, line_no, line``."""
    return read_table(spark, data_dir, "result_files")


def create_text_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register the text files under ``path`` as a one-column external
    table ``name (line STRING)`` unless a table of that name exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (line STRING) USING text LOCATION '{path}'"
    )
    return spark.table(name)


def register_access_log(spark: SparkSession, lines: DataFrame, name: str = "access_log") -> DataFrame:
    """Expose raw lines (a ``line`` column plus any key columns) to SQL as
    the nine-column table ``name``; lines that do not parse give NULLs."""
    keys = [c for c in lines.columns if c not in ("line", "loaded_at")]
    parsed = lines.select(*keys, *access_log_columns("line"))
    parsed.createOrReplaceTempView(name)
    return parsed


def create_log_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register raw log files under ``path`` as table ``<name>_raw`` and the
    parsed nine-column view ``name`` over it."""
    raw = create_text_table(spark, f"{name}_raw", path)
    parsed = raw.select(*access_log_columns(F.col("line")))
    parsed.createOrReplaceTempView(name)
    return parsed

