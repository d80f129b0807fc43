"""File-to-file jobs and stored tables, on small files the tests write."""

import gzip
import io
import os
import tarfile

import pytest
from pyspark.errors import AnalysisException

from corpuslog.operators.results import sort_results
from corpuslog.plans import archives as archive_plans
from corpuslog.plans import text as text_plans
from corpuslog.plans import weblog as log_plans
from corpuslog.sources.archives import read_archives
from corpuslog.sources.tables import register_access_log

# Made-up log lines: two Combined-format requests, a Common-format one, junk.
LOG = (
    '10.0.0.1 - - [01/Jan/2013:00:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "ua"\n'
    '200.1.1.1 - - [01/Feb/2013:00:00:00 +0000] "GET /b HTTP/1.1" 404 - "-" "ua"\n'
    '10.0.0.1 - - [02/Jan/2013:00:00:00 +0000] "GET /a HTTP/1.1" 200 7\n'
    "junk\n"
)


def _parts(folder):
    out = []
    for root, _, files in sorted(os.walk(folder)):
        for name in sorted(files):
            if name.startswith("part-"):
                with open(os.path.join(root, name), encoding="utf-8") as f:
                    out.append((os.path.relpath(root, folder), f.read().splitlines()))
    return out


def _log_folder(workdir):
    folder = os.path.join(workdir, "logs")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "access_log.gz"), "wt") as f:
        f.write(LOG)
    return folder


def test_ip_count_and_octet_jobs_write_sorted_text(spark, workdir):
    logs = _log_folder(workdir)
    out = os.path.join(workdir, "ip")
    log_plans.run_ip_count(spark, logs, out, partitions=4)
    assert [l for _, ls in _parts(out) for l in ls] == ["10.0.0.1\t2", "200.1.1.1\t1", "junk\t1"]
    out = os.path.join(workdir, "combined")
    log_plans.run_ip_count_combiner(spark, logs, out)
    assert [l for _, ls in _parts(out) for l in ls] == ["10.0.0.1\t2", "200.1.1.1\t1", "junk\t1"]
    with pytest.raises(AnalysisException):
        log_plans.run_ip_count_combiner(spark, logs, out)
    out = os.path.join(workdir, "octet")
    log_plans.run_ip_octet_count(spark, logs, out)
    assert _parts(out) == [("bucket=0", ["10.0.0.1\t2", "junk\t1"]), ("bucket=3", ["200.1.1.1\t1"])]


def test_avg_word_length_job_with_option(spark, workdir):
    src = os.path.join(workdir, "text")
    os.makedirs(src)
    with open(os.path.join(src, "t.txt"), "w") as f:
        f.write("Bee bees\n")
    out = os.path.join(workdir, "avg")
    text_plans.run_avg_word_length(spark, src, out, case_sensitive=False)
    assert [l for _, ls in _parts(out) for l in ls] == ["b\t3.5"]


def test_parsed_table_and_quarantine_are_stored(spark, workdir):
    rows = [("f", i, l) for i, l in enumerate(LOG.splitlines())]
    lines = spark.createDataFrame(rows, "file_name string, byte_offset long, line string")
    stored = log_plans.store_parsed_log(spark, lines, os.path.join(workdir, "parsed"))
    assert stored.count() == 4
    got = spark.sql("SELECT status, count(*) AS n FROM access_log GROUP BY status").collect()
    assert sorted((r.status or 0, r.n) for r in got) == [(0, 2), (200, 1), (404, 1)]
    view = register_access_log(spark, lines, "access_log_view")
    assert view.where("ip IS NULL").count() == 2


def test_sort_results_orders_by_count(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 2)], "k string, n long")
    assert [r.k for r in sort_results(df, ["n"], descending=True).collect()] == ["b", "c", "a"]


def test_archive_jobs_load_then_write_sorted_text(spark, workdir):
    folder, table = os.path.join(workdir, "in"), os.path.join(workdir, "table")
    os.makedirs(folder)
    data = b"Bee bees\nan Bee"
    info = tarfile.TarInfo("t.txt")
    info.size = len(data)
    with tarfile.open(os.path.join(folder, "x.tar.gz"), "w:gz") as tar:
        tar.addfile(info, io.BytesIO(data))
    with open(os.path.join(folder, "broken.tar.gz"), "wb") as f:
        f.write(b"no archive")
    jobs = [(archive_plans.run_archive_word_count, ["Bee\t2", "an\t1", "bees\t1"]),
            (archive_plans.run_archive_avg_word_length, ["a\t2.0", f"b\t{10 / 3}"])]
    for k, (job, want) in enumerate(jobs):
        out = os.path.join(workdir, f"out{k}")
        assert [r.archive for r in job(spark, folder, table, out).collect()] == ["broken.tar.gz"]
        assert [l for _, ls in _parts(out) for l in ls] == want


def test_read_archives_from_a_folder(spark, workdir):
    folder = os.path.join(workdir, "arch")
    os.makedirs(folder)
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        data = b"one\ntwo"
        info = tarfile.TarInfo("r/a.txt")
        info.size = len(data)
        tar.addfile(info, io.BytesIO(data))
    with open(os.path.join(folder, "x.tar.gz"), "wb") as f:
        f.write(buf.getvalue())
    got = sorted((r.archive, r.member, r.line_no, r.line) for r in read_archives(spark, folder).collect())
    assert got == [("x.tar.gz", "r/a.txt", 1, "one"), ("x.tar.gz", "r/a.txt", 2, "two")]


def test_quarantine_and_deduplicated_store(spark, data_root, workdir):
    sf = os.path.join(data_root, "sf0.01")
    quarantined = log_plans.write_quarantine(spark, sf, os.path.join(workdir, "q"))
    assert quarantined.count() == log_plans.malformed_log_lines(spark, sf).count() > 0
    store = log_plans.write_deduplicated_store(spark, sf, os.path.join(workdir, "d"))
    raw = spark.read.parquet(os.path.join(sf, "access_lines.parquet"))
    assert store.count() == raw.select("file_name", "byte_offset").distinct().count()
    assert store.agg({"copies": "sum"}).first()[0] == raw.count()


def test_plain_gzip_and_archive_give_the_same_lines(spark, workdir):
    content = "first line\nsecond\tline\n\nlast"
    plain, packed, archived = (os.path.join(workdir, d) for d in ("plain", "gz", "tar"))
    for d in (plain, packed, archived):
        os.makedirs(d)
    with open(os.path.join(plain, "t.txt"), "w") as f:
        f.write(content)
    with gzip.open(os.path.join(packed, "t.txt.gz"), "wt") as f:
        f.write(content)
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        data = content.encode()
        info = tarfile.TarInfo("root/t.txt")
        info.size = len(data)
        tar.addfile(info, io.BytesIO(data))
    with open(os.path.join(archived, "t.tar.gz"), "wb") as f:
        f.write(buf.getvalue())
    from corpuslog.sources.lines import read_lines

    a = sorted(r.line for r in read_lines(spark, plain).collect())
    b = sorted(r.line for r in read_lines(spark, packed).collect())
    c = sorted(r.line for r in read_archives(spark, archived).collect())
    assert a == b == c == sorted(content.split("\n"))
