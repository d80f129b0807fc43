"""Jobs over uploaded archives (the tables ``corpus_archives`` and ``library_archives``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.operators import text as text_ops
from corpuslog.session import scratch_path
from corpuslog.sinks.text import write_results
from corpuslog.sources import archives as src
from corpuslog.sources.tables import corpus_archives, library_archives

LOG = logging.getLogger(__name__)


def corpus_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every regular member of every readable archive."""
    return src.archive_lines(corpus_archives(spark, data_dir))


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every archive with sizes and line counts; corrupt flagged."""
    return src.archive_inventory(corpus_archives(spark, data_dir))


def archive_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace token counts over the lines of the readable archives."""
    return text_ops.word_count(corpus_archive_load(spark, data_dir))


def archive_avg_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-folded mean word length per initial over the archived corpus."""
    return text_ops.avg_word_length(corpus_archive_load(spark, data_dir), case_sensitive=False)


def duplicate_files(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Files that ``archives`` hold more than once, by content, and the names
    of corrupt archives, from one reading of all of them.

    Each row names the copy that comes first by archive and member. What is
    kept of a file is its names, size and digest.
    """
    files = src.archive_files(archives).checkpoint()
    place = F.struct("archive", "member")
    copies = (files.where("member IS NOT NULL").groupBy("digest").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
              .where("copies > 1"))
    found = files.join(copies, "digest").select(
        "archive", "member", "size_bytes", "copies", F.col("first.archive").alias("first_archive"), F.col("first.member").alias("first_member"))
    return found, files.where("member IS NULL").select("archive")


def archive_duplicate_files(spark: SparkSession, data_dir: str, corrupt_table: str | None = None) -> DataFrame:
    """Files of the library archives that have copies, so that no load counts a text twice.

    The names of archives that can't be read to their end are written to the
    Parquet table ``corrupt_table``, which must not exist; without one, to a
    new folder below the session's checkpoint folder, which the log names.
    """
    found, corrupt = duplicate_files(library_archives(spark, data_dir))
    target = corrupt_table or scratch_path(spark, "corrupt-archives")
    corrupt.write.mode("errorifexists").parquet(target)
    names = spark.read.parquet(target)
    if count := names.count():
        LOG.warning("%d archives are corrupt, such as %s; all names are in %s", count, names.first().archive, target)
    return found


def archive_inventory_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directories that each library archive stores, with the files and bytes
    at any depth beneath them; one row without a directory for a corrupt one."""
    entries = src.archive_inventory(library_archives(spark, data_dir))
    # A directory stands for itself, a file for every directory in its path.
    parts = F.split("entry", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))
    is_file = F.col("kind") == "file"
    listed = entries.where(~is_file | F.col("entry").contains("/")).select(
        "archive", F.explode(F.when(is_file, above).otherwise(F.array("entry"))).alias("directory"), "kind",
        F.when(F.col("kind") != "corrupt", is_file.cast("long")).alias("file"), "size_bytes")
    return (listed.groupBy("archive", "directory")
            .agg(F.sum("file").alias("files"), F.sum("size_bytes").alias("size_bytes"), F.bool_or(F.col("kind") != "file").alias("stored"))
            .where("stored").drop("stored"))


def run_archive_word_count(spark: SparkSession, folder: str, table: str, output_path: str) -> DataFrame:
    """Load the archives under ``folder`` into ``table`` and write
    ``word<TAB>count`` lines of all it holds, sorted by word. Returns the
    names of corrupt archives."""
    corrupt = src.load_archive_folder(spark, folder, table)
    write_results(text_ops.word_count(src.loaded_archive_lines(spark, table)), output_path, ["word"], "count")
    return corrupt


def run_archive_avg_word_length(spark: SparkSession, folder: str, table: str, output_path: str) -> DataFrame:
    """As :func:`run_archive_word_count`, with ``letter<TAB>mean`` lines of
    the case-folded mean word length."""
    corrupt = src.load_archive_folder(spark, folder, table)
    means = text_ops.avg_word_length(src.loaded_archive_lines(spark, table), case_sensitive=False)
    write_results(means, output_path, ["letter"], "avg_length")
    return corrupt
