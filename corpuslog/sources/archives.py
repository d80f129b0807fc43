"""Reading gzip-compressed tar archives of text files on the executors.

Spark has no tar reader: ``spark.read.text`` on a ``.tar.gz`` returns tar
headers as text. Archives arrive as rows holding their bytes (the
``binaryFile`` source, or a table with a BINARY column); ``mapInPandas``
then unpacks each archive inside the task that holds it, so archives are
read in parallel and nothing passes through the driver.

An archive that cannot be read to its end is *corrupt*: it yields no line
rows at all. Its end is that of the gzip stream, where the checksum stands,
not the end mark of the tar inside it. To know that before emitting any line,
each archive is read twice - once to validate, once to emit lines in bounded
batches - so memory is bounded by the batch size, the longest line and the
archive's own bytes, never by its unpacked size.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import tarfile
import zlib
from collections.abc import Iterator
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.sources import loads

LINE_SCHEMA = "archive string, member string, line_no long, line string"
ROW_SCHEMA = f"{LINE_SCHEMA}, part string"
FILE_SCHEMA = "archive string, member string, size_bytes long, digest binary"
INVENTORY_SCHEMA = "archive string, entry string, kind string, size_bytes long, lines long"
BATCH_ROWS = 10_000

_READ_ERRORS = (tarfile.TarError, EOFError, zlib.error, OSError, ValueError)


def _entries(blob: bytes | None) -> Iterator[tuple[tarfile.TarInfo, IO[bytes] | None]]:
    """Every entry of an archive, regular files with their open content.

    Raises one of ``_READ_ERRORS`` where the archive cannot be read to its end.
    """
    if blob is None:
        raise EOFError("no bytes")
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(blob)), 1 << 20)
    with tarfile.open(fileobj=stream, mode="r:") as tar:
        for info in tar:
            yield info, tar.extractfile(info) if info.isfile() else None
        # The tar reader also stops at a header it can't read; only zeros may follow the last entry.
        stream.seek(tar.offset)
        while rest := stream.read(1 << 20):
            if rest.count(0) < len(rest):
                raise tarfile.ReadError("unreadable entry")


def _inventory(name: str, blob: bytes | None) -> list[tuple]:
    rows = []
    try:
        for info, content in _entries(blob):
            if info.isdir():
                # tarfile strips the trailing slash of directory names; keep the stored form.
                rows.append((name, info.name + "/", "dir", 0, None))
            elif content is not None:
                # Lines end at LF only; a last line without one counts.
                rows.append((name, info.name, "file", info.size, sum(1 for _ in content)))
    except _READ_ERRORS:
        return [(name, None, "corrupt", None, None)]
    return rows


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["archive", "member", "line_no", "line", "part"]).astype({"line_no": "Int64"})


def _archive_rows(name: str, blob: bytes | None) -> Iterator[pd.DataFrame]:
    if any(kind == "corrupt" for _, _, kind, _, _ in _inventory(name, blob)):
        yield _frame([(name, None, None, None, loads.CORRUPT)])
        return
    rows = []
    for info, content in _entries(blob):
        for number, raw in enumerate(content or (), start=1):
            rows.append((name, info.name, number, raw.removesuffix(b"\n").decode("utf-8", errors="replace"), loads.LINES))
            if len(rows) >= BATCH_ROWS:
                yield _frame(rows)
                rows = []
    yield _frame([*rows, (name, None, None, None, loads.LOADED)])


def _rows_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, blob in zip(batch["archive_name"], batch["archive"]):
            yield from _archive_rows(name, blob)


def _inventory_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, blob in zip(batch["archive_name"], batch["archive"]):
            yield pd.DataFrame(
                _inventory(name, blob), columns=["archive", "entry", "kind", "size_bytes", "lines"]
            ).astype({"size_bytes": "Int64", "lines": "Int64"})


def _files_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, blob in zip(batch["archive_name"], batch["archive"]):
            try:
                rows = [(name, info.name, info.size, hashlib.file_digest(content, "sha256").digest())
                        for info, content in _entries(blob) if content is not None]
            except _READ_ERRORS:
                rows = [(name, None, None, None)]
            yield pd.DataFrame(rows, columns=["archive", "member", "size_bytes", "digest"]).astype({"size_bytes": "Int64"})


def archive_files(archives: DataFrame) -> DataFrame:
    """Every regular file of every archive with its size and the SHA-256 of its
    bytes; one row without a member for an archive that is corrupt."""
    return archives.select("archive_name", "archive").mapInPandas(_files_of_batches, FILE_SCHEMA)


def archive_rows(archives: DataFrame) -> DataFrame:
    """What a load stores of each archive (``archive_name, archive``): its
    lines, and one row that says whether it was ``loaded`` or is ``corrupt``."""
    return archives.select("archive_name", "archive").mapInPandas(_rows_of_batches, ROW_SCHEMA)


def archive_lines(archives: DataFrame) -> DataFrame:
    """One row per line of every regular member of every readable archive:
    ``(archive, member, line_no, line)``. ``archives`` has ``archive_name``
    and ``archive`` (the bytes). Invalid UTF-8 becomes U+FFFD; corrupt
    archives contribute nothing (see ``archive_inventory``)."""
    return archive_rows(archives).where(F.col("part") == loads.LINES).drop("part")


def archive_inventory(archives: DataFrame) -> DataFrame:
    """Entries of every archive with kind, size and line count; one row of
    kind ``corrupt`` for an archive that cannot be read to its end."""
    return archives.select("archive_name", "archive").mapInPandas(
        _inventory_of_batches, INVENTORY_SCHEMA
    )


def corrupt_archives(archives: DataFrame) -> DataFrame:
    """Names of the archives that cannot be read to their end."""
    return archive_inventory(archives).where(F.col("kind") == "corrupt").select("archive")


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``.tar.gz`` files under ``folder`` as ``(archive_name, archive)`` rows,
    named by file name. Each file is held in memory by one task while it is
    read (Spark's binary file source allows up to 2 GiB per file)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.tar.gz")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_name"),
        F.col("content").alias("archive"),
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every ``.tar.gz`` archive under ``folder``, unpacked on the
    executors without writing anything to disk."""
    return archive_lines(read_archive_files(spark, folder))


def load_archive_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Append the lines of the ``.tar.gz`` archives under ``folder`` that are
    not yet in ``table``; returns the names of the corrupt ones.

    Loading again, or resuming after a stop, adds each line once. A corrupt
    archive is tried again by every load, as a whole one may replace it.
    """
    files = loads.new_files(spark, folder, "*.tar.gz", table, "archive")
    if files is not None:
        loads.append_load(archive_rows(files.toDF("archive_name", "archive")), table)
    loaded, corrupt = (loads.read_part(spark, table, p, "archive string") for p in (loads.LOADED, loads.CORRUPT))
    return corrupt.distinct().join(loaded, "archive", "left_anti")


def loaded_archive_lines(spark: SparkSession, table: str) -> DataFrame:
    """The lines that :func:`load_archive_folder` has put into ``table``."""
    return loads.read_part(spark, table, loads.LINES, LINE_SCHEMA)
