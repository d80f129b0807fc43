"""Feed reports, sorted buckets and whole-word patterns, on hand-made rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from corpuslog.operators import text as text_ops
from corpuslog.plans import feed
from corpuslog.sinks.text import write_buckets

UTC = dt.timezone.utc


def stamp_hours(*day):
    return dt.datetime(*day, tzinfo=UTC).timestamp() / 3600


def _store(spark, folder):
    stamp = dt.datetime(2013, 1, 6, 3, 30, tzinfo=UTC)
    # Made-up lines: two offsets, a repeated row, a cut line and one with a carriage return.
    rows = [("a/access_log-20130105.gz", 0, "x - - [05/Jan/2013:10:00:00 +0100] ...", stamp),
            ("a/access_log-20130105.gz", 0, "x - - [05/Jan/2013:10:00:00 +0100] ...", stamp),
            ("a/access_log-20130105.gz", 50, "x - - [05/Jan/2013:10:00:00 -0500]\r", stamp),
            ("b/access_log-20130105.gz", 0, "x - - [05/Jan/2013:10:00:00 +0100] ...", None),
            ("b/other.gz", 0, "x - - [05/Jan", stamp),
            ("c/access_log-20400131.gz", 0, "x - - [31/Jan/2040:10:00:00 +0000] ...", stamp)]
    spark.createDataFrame(rows, "file_name string, byte_offset long, line string, loaded_at timestamp").write.parquet(f"{folder}/access_lines.parquet")


def test_requests_by_zone(spark, workdir):
    _store(spark, workdir)
    assert {r.zone: (r.requests, r.servers) for r in feed.requests_by_zone(spark, workdir).collect()} == {
        "+0100": (2, 2), "-0500": (1, 1), "+0000": (1, 1), None: (1, 1)}


def test_load_delay_by_file(spark, workdir):
    _store(spark, workdir)
    found = {r.file_name: (r.zone, r.delay_hours) for r in feed.load_delay_by_file(spark, workdir).collect()}
    assert found == {"a/access_log-20130105.gz": ("+0100", 4.5), "b/access_log-20130105.gz": ("+0100", None), "b/other.gz": (None, None),
                     "c/access_log-20400131.gz": ("+0000", (stamp_hours(2013, 1, 6) + 3.5) - stamp_hours(2040, 2, 1))}


def test_large_buckets_are_sorted(spark, workdir):
    out = os.path.join(workdir, "out")
    rows = spark.range(20000).select(F.sha2(F.col("id").cast("string"), 256).alias("key"), F.lit(1).alias("n"), (F.col("id") % 3).cast("int").alias("bucket"))
    write_buckets(rows, out, ["key"], "n", 4)
    for bucket in range(3):
        folder = os.path.join(out, f"bucket={bucket}")
        files = [f for f in os.listdir(folder) if f.startswith("part-")]
        with open(os.path.join(folder, files[0])) as f:
            lines = f.read().splitlines()
        assert len(files) == 1 and len(lines) > 6000 and lines == sorted(lines)


def test_words_before_other_line_ends_are_not_alphabetic(spark):
    frame = spark.createDataFrame([("cat\u0085 cow  dog",)], "line string")
    assert [r.word for r in text_ops.alpha_words(frame).collect()] == ["dog"]
