"""Visits, stored word indexes and archive contents, against plain versions."""

import datetime as dt
import gzip
import io
import os
import tarfile
from collections import Counter, defaultdict

import pytest

from corpuslog.operators.weblog import parse_access_log_table
from corpuslog.plans import archives, visitors, vocabulary


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(data_root, request):
    return os.path.join(data_root, request.param)


def _plain_visits(rows):
    requests = defaultdict(list)
    for r in {(r.file_name, r.byte_offset): r for r in rows}.values():
        try:
            at = dt.datetime.strptime(r.request_time or "", "%d/%b/%Y:%H:%M:%S %z").timestamp()
        except ValueError:
            continue
        if not r.request_time[3:6].istitle():
            continue
        requests[r.ip].append((at, r.file_name, r.byte_offset, r.request, r.bytes or 0))
    for ip, asked in requests.items():
        visit = []
        for x in [*sorted(asked), None]:
            if visit and (x is None or x[0] - visit[-1][0] > 1800):
                yield ip, visit[0][0], visit[-1][0], len(visit), sum(v[4] for v in visit), visit[0][3], visit[-1][3]
                visit = []
            visit.append(x)


def _visits(frame):
    return sorted((r.ip, r.visit_start.timestamp(), r.visit_end.timestamp(), *r[3:]) for r in frame.collect())


def test_visits_equal_a_plain_walk(spark, sf):
    rows = parse_access_log_table(spark.read.parquet(os.path.join(sf, "access_lines.parquet"))).collect()
    assert _visits(visitors.client_visits(spark, sf)) == sorted(_plain_visits(rows))


def test_only_more_than_half_an_hour_ends_a_visit(spark, workdir):
    # Made-up requests 30 minutes and then 30 minutes and a second apart, in two zones.
    times = ["05/Jan/2013:10:00:00 +0000", "05/Jan/2013:11:30:00 +0100", "05/Jan/2013:11:00:01 +0000"]
    rows = [("a", i, f'1.1.1.1 - - [{t}] "GET /{i} HTTP/1.1" 200 {i} "-" "ua"') for i, t in enumerate(times)]
    spark.createDataFrame(rows, "file_name string, byte_offset long, line string").write.parquet(f"{workdir}/access_lines.parquet")
    found = [(x[3], x[4], x[5], x[6]) for x in _visits(visitors.client_visits(spark, workdir))]
    assert found == [(2, 1, "GET /0 HTTP/1.1", "GET /1 HTTP/1.1"), (1, 2, "GET /2 HTTP/1.1", "GET /2 HTTP/1.1")]


def test_visits_over_repeated_and_odd_lines(spark, workdir):
    # Made-up requests: stored copies in other files of the table, one key with two texts, no key, an impossible time and no line.
    line = '1.1.1.1 - - [{}/Jan/2013:10:{}:00 +0000] "GET /{} HTTP/1.1" 200 {} "-" "ua"'
    rows = [("a", 0, line.format("05", "00", 0, 3)), ("a", 1, line.format("05", "10", 1, "-")), ("a", 1, line.format("05", "20", 2, 4)),
            (None, None, line.format("05", "40", 3, 5)), ("a", 2, line.format("32", "00", 4, 6)), ("b", 0, None), ("b", 1, "")]
    for part in (rows, rows[:4]):
        spark.createDataFrame(part, "file_name string, byte_offset long, line string").write.mode("append").parquet(f"{workdir}/access_lines.parquet")
    found = _visits(visitors.client_visits(spark, workdir))
    assert [(x[0], *x[3:]) for x in found] == [("1.1.1.1", 4, 12, "GET /0 HTTP/1.1", "GET /3 HTTP/1.1")]


def test_a_stored_index_is_searched_by_word(spark, sf, workdir):
    index = vocabulary.word_index(spark, sf)
    word = index.orderBy("occurrences", ascending=False).first().word
    vocabulary.write_word_index(index, f"{workdir}/index")
    found = vocabulary.find_word(spark, f"{workdir}/index", word)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, index.where(index.word == word).collect()))
    assert f"EqualTo(word,{word})" in found._jdf.queryExecution().executedPlan().toString()


def _unpacked(spark, sf):
    for r in spark.read.parquet(os.path.join(sf, "library_archives.parquet")).collect():
        try:
            with tarfile.open(fileobj=io.BytesIO(gzip.decompress(bytes(r.archive)))) as tar:
                entries = {(x.name + "/" if x.isdir() else x.name): tar.extractfile(x).read() if x.isfile() else None for x in tar}
        except (EOFError, OSError):
            entries = None
        yield r.archive_name, entries


def test_copies_and_directories_of_archives(spark, sf, workdir):
    held = dict(_unpacked(spark, sf))
    files = {(a, m): data for a, entries in held.items() for m, data in (entries or {}).items() if data is not None}
    copies, first = Counter(files.values()), {}
    for place in sorted(files, key=lambda p: tuple(x.encode() for x in p)):
        first.setdefault(files[place], place)
    want = {(*place, len(data), copies[data], *first[data]) for place, data in files.items() if copies[data] > 1}
    found = archives.archive_duplicate_files(spark, sf, f"{workdir}/corrupt")
    assert set(map(tuple, found.collect())) == want and want
    assert {r.archive for r in spark.read.parquet(f"{workdir}/corrupt").collect()} == {a for a, entries in held.items() if entries is None}
    want = {(a, None, None, None) for a, entries in held.items() if entries is None}
    for a, entries in held.items():
        for d in (x for x, data in (entries or {}).items() if data is None):
            sizes = [len(data) for m, data in entries.items() if data is not None and m.startswith(d)]
            want.add((a, d, len(sizes), sum(sizes)))
    assert set(map(tuple, archives.archive_inventory_dirs(spark, sf).collect())) == want
