"""Readers and writers: text and gzip scans, sorted output, buckets, archives."""

import gzip
import io
import os
import tarfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from corpuslog.plans import text as text_plans
from corpuslog.plans import weblog as log_plans
from corpuslog.sinks.text import write_buckets, write_results
from corpuslog.sources import archives
from corpuslog.sources.lines import read_lines
from corpuslog.sources.logfiles import load_log_files


def _part_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return out


def test_read_lines_plain_and_gzip(spark, workdir):
    with open(os.path.join(workdir, "a.txt"), "w") as f:
        f.write("one two\nthree")
    with gzip.open(os.path.join(workdir, "b.txt.gz"), "wt") as f:
        f.write("four\n")
    with open(os.path.join(workdir, "_skipped"), "w") as f:
        f.write("never\n")
    got = sorted(r.line for r in read_lines(spark, workdir).collect())
    assert got == ["four", "one two", "three"]


def test_write_results_sorted_and_refuses_existing(spark, workdir):
    df = spark.createDataFrame([("1.1.1.1|Jan", 3), ("1.1.1.10|Jan", 2), ('"q', 1)],
                               "key string, n long")
    out = os.path.join(workdir, "out")
    write_results(df, out, ["key"], "n")
    assert _part_lines(out) == ['"q\t1', "1.1.1.10|Jan\t2", "1.1.1.1|Jan\t3"]
    with pytest.raises(AnalysisException):
        write_results(df, out, ["key"], "n")


def test_write_results_rejects_null_key(spark, workdir):
    df = spark.createDataFrame([(None, 1)], "key string, n long")
    with pytest.raises(Exception):
        write_results(df, os.path.join(workdir, "out"), ["key"], "n")


def test_month_job_writes_one_sorted_file_per_bucket(spark, workdir):
    logs = os.path.join(workdir, "logs")
    os.makedirs(logs)
    # Made-up log lines in two months, one client written with a pipe.
    with gzip.open(os.path.join(logs, "access_log.gz"), "wt") as f:
        f.write('1.1.1.1 - - [01/Jan/2013:00:00:00 +0000] "GET / HTTP/1.1" 200 1\n')
        f.write('1.1.1.10 - - [02/Jan/2013:00:00:00 +0000] "GET / HTTP/1.1" 200 1\n')
        f.write('1.1.1.1 - - [02/Mar/2013:00:00:00 +0000] "GET / HTTP/1.1" 200 1\n')
    out = os.path.join(workdir, "out")
    log_plans.run_ip_month_count(spark, logs, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("bucket=")) == ["bucket=0", "bucket=2"]
    jan = [f for f in os.listdir(os.path.join(out, "bucket=0")) if f.startswith("part-")]
    assert len(jan) == 1
    assert _part_lines(os.path.join(out, "bucket=0")) == ["1.1.1.10|Jan\t1", "1.1.1.1|Jan\t1"]
    one = spark.read.text(out).where(F.col("bucket") == 2)
    assert [r.value for r in one.collect()] == ["1.1.1.1|Mar\t1"]


def test_word_count_job_round_trip(spark, workdir):
    src = os.path.join(workdir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "t.txt"), "w") as f:
        f.write("b a\ta\n")
    out = os.path.join(workdir, "out")
    text_plans.run_word_count(spark, src, out)
    assert _part_lines(out) == ["a\t2", "b\t1"]


def _tar_gz(members, directory="root/"):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        info = tarfile.TarInfo(directory)
        info.type = tarfile.DIRTYPE
        tar.addfile(info)
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_archive_lines_and_inventory(spark):
    good = _tar_gz([("root/empty.txt", b""), ("root/a.txt", b"x y\r\n\nlast \xe9 line")])
    bad = good[: len(good) // 2]
    df = spark.createDataFrame([("good.tar.gz", good), ("bad.tar.gz", bad)],
                               "archive_name string, archive binary")
    lines = sorted((r.archive, r.member, r.line_no, r.line)
                   for r in archives.archive_lines(df).collect())
    assert lines == [("good.tar.gz", "root/a.txt", 1, "x y\r"), ("good.tar.gz", "root/a.txt", 2, ""),
                     ("good.tar.gz", "root/a.txt", 3, "last � line")]
    inv = sorted((r.archive, r.entry or "", r.kind, r.size_bytes, r.lines)
                 for r in archives.archive_inventory(df).collect())
    assert inv == [("bad.tar.gz", "", "corrupt", None, None),
                   ("good.tar.gz", "root/", "dir", 0, None),
                   ("good.tar.gz", "root/a.txt", "file", 17, 3),
                   ("good.tar.gz", "root/empty.txt", "file", 0, 0)]


def test_gzip_log_loader_offsets_and_reloads(spark, workdir):
    incoming = os.path.join(workdir, "in", "srv")
    os.makedirs(incoming)
    with gzip.open(os.path.join(incoming, "access_log-20130101.gz"), "wb") as f:
        f.write(b"first\r\n\xc3\xa9 second\nlast")
    store = os.path.join(workdir, "store")
    first = load_log_files(spark, os.path.join(workdir, "in"), store)
    rows = sorted((r.file_name, r.byte_offset, r.line) for r in first.collect())
    assert rows == [("srv/access_log-20130101.gz", 0, "first\r"),
                    ("srv/access_log-20130101.gz", 7, "é second"),
                    ("srv/access_log-20130101.gz", 17, "last")]
    again = load_log_files(spark, os.path.join(workdir, "in"), store)
    assert again.count() == 3


def test_totals_store_applies_each_file_once(spark, workdir):
    from corpuslog.plans.totals import apply_log_lines, current_totals

    # Made-up stored log lines from two files.
    rows = [("a.gz", 0, "1.1.1.1 x"), ("a.gz", 10, "2.2.2.2 y"), ("b.gz", 0, "1.1.1.1 z")]
    df = spark.createDataFrame(rows, "file_name string, byte_offset long, line string")
    store = os.path.join(workdir, "totals")
    apply_log_lines(spark, store, df.where("file_name = 'a.gz'"))
    apply_log_lines(spark, store, df)
    apply_log_lines(spark, store, df)
    got = {r.ip: r.requests for r in current_totals(spark, store).collect()}
    assert got == {"1.1.1.1": 2, "2.2.2.2": 1}
    # A version whose applied list never committed is ignored.
    os.makedirs(os.path.join(store, "v=99", "attempt=x", "totals"))
    assert {r.ip: r.requests for r in current_totals(spark, store).collect()} == got


def test_read_result_text_prunes_buckets(spark, workdir):
    from corpuslog.sources.results import read_result_text

    df = spark.createDataFrame([("a", 1, 0), ("b", 2, 3), ("c", 3, 3)],
                               "ip string, requests long, bucket int")
    out = os.path.join(workdir, "out")
    write_buckets(df, out, ["ip"], "requests", 4)
    one = read_result_text(spark, out, bucket=3)
    assert sorted((r.key, r.value) for r in one.collect()) == [("b", 2), ("c", 3)]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bucket" in plan
    whole = read_result_text(spark, out)
    assert whole.count() == 3


def test_sql_tables_over_raw_files(spark, workdir):
    from corpuslog.sources.tables import create_log_table

    corpus = os.path.join(workdir, "corpus")
    os.makedirs(corpus)
    with open(os.path.join(corpus, "t.txt"), "w") as f:
        f.write("The cat the\nCAT, dog\n")
    got = [(r.word, r.freq) for r in text_plans.top_words_from_table(spark, "corpus_t1", corpus).collect()]
    assert got == [("the", 2), ("cat", 1), ("dog", 1)]
    logs = os.path.join(workdir, "logs")
    os.makedirs(logs)
    # Made-up log lines, one unparsable.
    with open(os.path.join(logs, "access.log"), "w") as f:
        f.write('1.1.1.1 - - [01/Jan/2013:00:00:00 +0000] "GET / HTTP/1.1" 404 5 "-" "ua"\nbad line\n')
    create_log_table(spark, "access_log_t1", logs)
    rows = spark.sql("SELECT ip, status FROM access_log_t1 ORDER BY ip NULLS LAST").collect()
    assert [(r.ip, r.status) for r in rows] == [("1.1.1.1", 404), (None, None)]


def test_gzip_log_loader_with_no_incoming_folder(spark, workdir):
    got = load_log_files(spark, os.path.join(workdir, "none"), os.path.join(workdir, "store"))
    assert got.count() == 0 and got.columns == ["file_name", "byte_offset", "line"]


def test_archive_folder_loads_each_archive_once(spark, workdir):
    from corpuslog.sources.archives import load_archive_folder

    folder = os.path.join(workdir, "in")
    os.makedirs(folder)
    good = _tar_gz([("root/a.txt", b"x\ny\n")])
    with open(os.path.join(folder, "good.tar.gz"), "wb") as f:
        f.write(good)
    with open(os.path.join(folder, "bad.tar.gz"), "wb") as f:
        f.write(good[: len(good) // 2])
    table = os.path.join(workdir, "lines")
    corrupt = [r.archive for r in load_archive_folder(spark, folder, table).collect()]
    assert corrupt == ["bad.tar.gz"]
    load_archive_folder(spark, folder, table)
    rows = sorted(map(tuple, archives.loaded_archive_lines(spark, table).collect()))
    assert rows == [("good.tar.gz", "root/a.txt", 1, "x"), ("good.tar.gz", "root/a.txt", 2, "y")]
    # A load that never committed adds nothing; a whole archive replaces a corrupt one.
    os.makedirs(os.path.join(table, "load=stopped", "part=lines"))
    with open(os.path.join(folder, "bad.tar.gz"), "wb") as f:
        f.write(_tar_gz([("root/b.txt", b"z")]))
    assert load_archive_folder(spark, folder, table).count() == 0
    rows += [("bad.tar.gz", "root/b.txt", 1, "z")]
    assert sorted(map(tuple, archives.loaded_archive_lines(spark, table).collect())) == sorted(rows)


def test_archives_damaged_anywhere_are_corrupt(spark):
    good = _tar_gz([("root/a.txt", b"x\n" * 5000), ("root/b.txt", b"y\n")])
    wrong_sum = good[:-8] + bytes([good[-8] ^ 1]) + good[-7:]
    plain = bytearray(gzip.decompress(good))
    second = plain.index(b"root/b.txt")
    plain[second:second + 10] = b"root/c.txt"  # its header checksum no longer fits
    damaged = {f"cut{n}": good[:-n] for n in (1, 8, 40)} | {"sum": wrong_sum, "header": gzip.compress(bytes(plain)), "empty": b"", "null": None}
    df = spark.createDataFrame([*damaged.items(), ("good", good)], "archive_name string, archive binary")
    assert {r.archive for r in archives.corrupt_archives(df).collect()} == set(damaged)
    assert {r.archive: r["count"] for r in archives.archive_lines(df).groupBy("archive").count().collect()} == {"good": 5001}


def test_log_files_are_read_without_moving_their_content(spark, workdir):
    from corpuslog.sources import loads, logfiles

    with gzip.open(os.path.join(workdir, "a.gz"), "wb") as f:
        f.write(b"x\n")
    files = loads.new_files(spark, workdir, "*.gz", os.path.join(workdir, "store"), "file_name")
    plan = logfiles.gzip_file_rows(files)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "Exchange" not in plan and "Join" not in plan


def test_totals_begin_with_earlier_counts(spark, workdir):
    from corpuslog.plans.totals import apply_log_lines

    # Made-up stored log lines; one file has no name.
    lines = spark.createDataFrame([("a.gz", 0, "1.1.1.1 x"), (None, 0, "2.2.2.2 y")], "file_name string, byte_offset long, line string")
    start = spark.createDataFrame([("1.1.1.1", 5), ("3.3.3.3", 1)], "ip string, requests long")
    want = [("1.1.1.1", 5, 1, 6), ("2.2.2.2", 0, 1, 1), ("3.3.3.3", 1, 0, 1)]
    for _ in range(2):
        got = apply_log_lines(spark, os.path.join(workdir, "totals"), lines, start)
        assert sorted(map(tuple, got.collect())) == want
