"""Approximate reports against exact counts, and stream jobs against batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from corpuslog.plans import sketches, text, weblog
from corpuslog.sources import archives
from corpuslog.streaming import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(data_root, request):
    return os.path.join(data_root, request.param)


def test_distinct_clients_estimate_within_5_percent(spark, sf):
    exact = {r.month: r.clients for r in weblog.distinct_clients_by_month(spark, sf).collect()}
    est = {r.month: r.clients_estimate for r in sketches.approx_distinct_clients_by_month(spark, sf).collect()}
    assert exact.keys() == est.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_heavy_hitter_clients(spark, sf):
    counts = {r.ip: r.requests for r in weblog.ip_count_job(spark, sf).collect()}
    n = sum(counts.values())
    got = {r.ip: r.requests_estimate for r in sketches.approx_top_clients(spark, sf).collect()}
    for ip, c in counts.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.005 * n:
            assert ip not in got
    for ip, e in got.items():
        assert abs(e - counts[ip]) <= 0.02 * counts[ip]


def test_heavy_hitter_words(spark, sf):
    counts = {r.word: r.freq for r in text.alpha_words(spark, sf).groupBy("word")
              .agg(F.count("*").alias("freq")).collect()}
    n = sum(counts.values())
    got = {r.word: r.freq_estimate for r in sketches.approx_top_words(spark, sf).collect()}
    for w, c in counts.items():
        if c >= 0.005 * n:
            assert w in got
        if c < 0.0025 * n:
            assert w not in got


def test_percentiles_are_close_in_rank(spark, sf):
    log = weblog.parse_access_log(spark, sf).where("status is not null and bytes is not null")
    values = {}
    for r in log.select("status", "bytes").collect():
        values.setdefault(r.status, []).append(r.bytes)
    for r in sketches.approx_bytes_percentiles(spark, sf).collect():
        vals = sorted(values[r.status])
        n = len(vals)
        assert r.responses == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(1, -(-int(q * n * 1000000) // 1000000))
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= tol


def _landing(spark, df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_stream_client_count_resumes_without_double_counting(spark, sf, workdir):
    lines = spark.read.parquet(os.path.join(sf, "access_lines.parquet"))
    first, second = lines.randomSplit([0.5, 0.5], seed=7)
    landing = os.path.join(workdir, "landing")
    state = os.path.join(workdir, "state")
    _landing(spark, first, landing, 3)
    jobs.count_clients(spark, landing, state, files_per_batch=1)
    # More files arrive, repeating some lines already counted; the job resumes.
    _landing(spark, second.unionByName(first.limit(50)), landing, 3)
    got = {r.ip: r.requests for r in jobs.count_clients(spark, landing, state, files_per_batch=2).collect()}
    exact = {r.ip: r.requests for r in weblog.ip_count_job(spark, sf).collect()}
    assert got == exact
    # Nothing new: the stored totals answer alone.
    again = jobs.count_clients(spark, landing, state)
    assert {r.ip: r.requests for r in again.collect()} == exact
    assert all("/totals/" in f for f in again.inputFiles())


def test_stream_word_count_matches_batch(spark, sf, workdir):
    lines = spark.read.parquet(os.path.join(sf, "corpus_lines.parquet"))
    landing = os.path.join(workdir, "landing")
    _landing(spark, lines, landing, 4)
    got = {r.word: r["count"] for r in jobs.count_words(spark, landing, os.path.join(workdir, "s")).collect()}
    exact = {r.word: r["count"] for r in text.word_count_job(spark, sf).collect()}
    assert got == exact


def test_stream_ingest_stores_each_line_once(spark, sf, workdir):
    lines = spark.read.parquet(os.path.join(sf, "access_lines.parquet"))
    landing = os.path.join(workdir, "landing")
    _landing(spark, lines, landing, 4)
    stored = jobs.ingest_access_log(spark, landing, os.path.join(workdir, "s"))
    distinct = lines.select("file_name", "byte_offset").distinct().count()
    assert stored.count() == stored.select("file_name", "byte_offset").distinct().count() == distinct
    quarantine = spark.read.parquet(os.path.join(workdir, "s", "quarantine"))
    assert quarantine.count() == stored.where(F.col("ip").isNull()).count()


def test_daily_on_time_counts_in_small_batches(spark, sf, workdir):
    lines = spark.read.parquet(os.path.join(sf, "access_lines.parquet"))
    landing = os.path.join(workdir, "landing")
    _landing(spark, lines, landing, 4)
    small = {r.day: (r.requests, r.late) for r in
             jobs.daily_requests_on_time(spark, landing, os.path.join(workdir, "a"), files_per_batch=1).collect()}
    exact = {r.day: (r.requests, r.late) for r in
             jobs.daily_requests_on_time(spark, landing, os.path.join(workdir, "b"),
                                         redelivery_window=None).collect()}
    assert small == exact and sum(r + l for r, l in exact.values()) > 0


def test_stream_over_an_empty_folder_gives_no_rows(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    got = jobs.count_clients(spark, landing, os.path.join(workdir, "s"))
    assert got.columns == ["ip", "requests"] and got.count() == 0


@pytest.mark.parametrize("table, job, exact", [
    ("access_lines", jobs.count_month_status, weblog.requests_by_month_status),
    ("corpus_lines", jobs.count_words, text.word_count_job),
    ("access_lines", jobs.ingest_access_log, weblog.parse_access_log),
])
def test_streams_go_on_after_a_stop(spark, sf, workdir, table, job, exact):
    rows = spark.read.parquet(os.path.join(sf, f"{table}.parquet"))
    landing, state = os.path.join(workdir, "landing"), os.path.join(workdir, "state")
    for part in rows.randomSplit([0.5, 0.5], seed=3):
        _landing(spark, part, landing, 2)
        got = job(spark, landing, state, files_per_batch=1)
    want = exact(spark, sf)
    assert got.select(*want.columns).exceptAll(want).isEmpty() and got.count() == want.count()


def test_archive_stream_goes_on_after_a_stop(spark, sf, workdir):
    uploads = spark.read.parquet(os.path.join(sf, "corpus_archives.parquet")).where("archive IS NOT NULL").collect()
    uploads = sorted({r.archive_name: bytes(r.archive) for r in uploads}.items()) + [("broken.tar.gz", b"no archive")]
    folder, state = os.path.join(workdir, "in"), os.path.join(workdir, "state")
    os.makedirs(folder)
    for some in (uploads[:1], uploads[1:]):
        for name, content in some:
            with open(os.path.join(folder, name), "wb") as f:
                f.write(content)
        got = jobs.ingest_archives(spark, folder, state)
    want = archives.archive_lines(spark.createDataFrame(uploads, "archive_name string, archive binary"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert "broken.tar.gz" in {r.archive for r in jobs.rejected_archives(spark, state).collect()}
