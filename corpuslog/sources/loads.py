"""Tables that loaders append to, one committed folder per load.

A load reads the files of a folder that the table does not hold yet and
writes all it found in one go to ``load=<id>``: lines under ``part=lines``,
and one row per file under ``part=loaded`` or ``part=corrupt``. Spark commits
the folder as a whole and readers skip uncommitted ones, so a load that stops
half-way leaves nothing, and the next one reads the same files again. Which
files are loaded is read from the small ``loaded`` part, never from the lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpuslog.session import committed_folders, path_exists, qualified_path

LINES, LOADED, CORRUPT = "lines", "loaded", "corrupt"


def read_part(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame:
    """The rows of one part of all committed loads; none before the first."""
    columns = StructType.fromDDL(schema)
    loads = committed_folders(spark, f"{table}/load=*")
    if not loads:
        return spark.createDataFrame([], columns)
    stored = StructType(columns.fields[:]).add("load", "string").add("part", "string")
    rows = spark.read.schema(stored).option("basePath", table).parquet(*loads)
    return rows.where(F.col("part") == part).select(*columns.names)


def new_files(spark: SparkSession, folder: str, pattern: str, table: str, name: str) -> DataFrame | None:
    """``(name, content)`` of the files below ``folder`` that match ``pattern``
    and are not loaded yet, or None if there are none.

    A file is named by its path below ``folder``. Files are listed without
    being read; the paths that Spark's listing holds on the driver anyway
    select what is read.
    """
    if not path_exists(spark, folder):
        return None
    root = qualified_path(spark, folder)
    below = F.expr(f"substring(path, {len(root) + 2})").alias(name)
    listed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", below)
    )
    loaded = read_part(spark, table, LOADED, f"{name} string")
    paths = [r.path for r in listed.join(loaded, name, "left_anti").select("path").collect()]
    if not paths:
        return None
    return spark.read.format("binaryFile").load(paths).select(below, "content")


def append_load(rows: DataFrame, table: str) -> None:
    """Commit ``rows``, which name their ``part``, as one more load."""
    rows.write.mode("errorifexists").partitionBy("part").parquet(f"{table}/load={uuid.uuid4().hex}")
