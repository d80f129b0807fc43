"""Loading raw gzip access log files into a Parquet log store.

The store holds one row per line: ``file_name`` (the path relative to the
incoming folder), ``byte_offset`` (of the line's first byte in the
uncompressed file) and ``line`` (without its LF; a CR before the LF stays).
Spark's text reader cannot give byte offsets and also splits on CR, so each
gzip file is decompressed by ``mapInPandas`` inside one task - a gzip stream
cannot be split anyway - and its lines leave the task in bounded batches.

A file name already in the store is never loaded again, so re-delivered
files add nothing. A file that cannot be read fails its load, which then
leaves nothing; running it again loads the same files once.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from corpuslog.sources import loads

STORE_SCHEMA = "file_name string, byte_offset bigint, line string"
BATCH_ROWS = 20_000


def _file_lines(name: str, blob: bytes) -> Iterator[pd.DataFrame]:
    names: list[str] = []
    offsets: list[int] = []
    lines: list[str] = []
    offset = 0
    rest = b""
    with gzip.GzipFile(fileobj=io.BytesIO(blob)) as f:
        while True:
            chunk = f.read(1 << 22)
            if not chunk:
                break
            parts = (rest + chunk).split(b"\n")
            rest = parts.pop()
            for raw in parts:
                names.append(name)
                offsets.append(offset)
                lines.append(raw.decode("utf-8", errors="replace"))
                offset += len(raw) + 1
            if len(lines) >= BATCH_ROWS:
                yield pd.DataFrame({"file_name": names, "byte_offset": offsets, "line": lines})
                names, offsets, lines = [], [], []
    if rest:
        names.append(name)
        offsets.append(offset)
        lines.append(rest.decode("utf-8", errors="replace"))
    if lines:
        yield pd.DataFrame({"file_name": names, "byte_offset": offsets, "line": lines})


def _rows_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, blob in zip(batch["file_name"], batch["content"]):
            for lines in _file_lines(name, blob):
                yield lines.assign(part=loads.LINES)
            yield pd.DataFrame({"file_name": [name], "byte_offset": [0], "line": [None], "part": [loads.LOADED]})


def gzip_file_rows(files: DataFrame) -> DataFrame:
    """What a load stores of gzip files given as ``(file_name, content)``:
    their lines with byte offsets, and one ``loaded`` row each."""
    return files.select("file_name", "content").mapInPandas(_rows_of_files, f"{STORE_SCHEMA}, part string")


def load_log_files(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Load every ``.gz`` log file under ``folder`` whose name is not yet in
    the store at ``store``, and return the whole store. A folder that does
    not exist yet holds nothing to load."""
    files = loads.new_files(spark, folder, "*.gz", store, "file_name")
    if files is not None:
        loads.append_load(gzip_file_rows(files), store)
    return loads.read_part(spark, store, loads.LINES, STORE_SCHEMA)
