"""The three log readers and the jobs built on them, on hand-made lines."""

import pytest

from corpuslog.operators import weblog as ops
from corpuslog.functions import weblog as W

# Made-up log lines: Combined and Common format, a leading tab, an impossible
# date, a lower-case month, junk, a blank line and a pipe in the first field.
LINES = [
    '10.0.0.1 - - [17/Jan/2013:08:45:31 +0100] "GET /a HTTP/1.1" 200 512 "-" "ua"',
    '10.0.0.1 - bob [09/Jan/2014:10:00:00 -0500] "GET /x HTTP/1.1" 404 - "" "ua"',
    '10.0.0.10 - - [23/Jan/2013:19:02:44 -0500] "GET /a HTTP/1.1" 200 1234',
    '\t64.0.0.1 - - [03/Feb/2013:00:00:00 +0000] "GET /x HTTP/1.1" 404 7 "-" "ua"',
    '192.0.2.1 - - [99/Dec/x] "GET /big HTTP/1.1" 200 3000000000 "-" "ua"',
    '128.0.0.1 - - [04/jan/2013:00:00:00 +0000] "GET /a HTTP/1.1" 500 1 "-" "ua"',
    "garbage",
    "   ",
    "a|b - - [05/Mar/2013:00:00:00 +0000]",
]


@pytest.fixture()
def lines(spark):
    rows = [("f/access_log-20130105.gz", i * 100, l, None) for i, l in enumerate(LINES)]
    # The first line is stored twice, as a re-delivered file tail would be.
    rows.append(rows[0])
    return spark.createDataFrame(rows, "file_name string, byte_offset long, line string, loaded_at timestamp")


def _set(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_client_counts(lines):
    got = _set(ops.ip_count(lines), "ip", "requests")
    assert got == sorted([("10.0.0.1", 2), ("10.0.0.10", 1), ("64.0.0.1", 1), ("192.0.2.1", 1),
                          ("128.0.0.1", 1), ("garbage", 1), ("a|b", 1)], key=str)


def test_client_month_counts_and_buckets(lines):
    got = _set(ops.ip_month_count(lines), "ip", "month", "requests", "bucket")
    assert got == sorted([("10.0.0.1", "Jan", 2, 0), ("10.0.0.10", "Jan", 1, 0),
                          ("64.0.0.1", "Feb", 1, 1), ("192.0.2.1", "Dec", 1, 11),
                          ("a|b", "Mar", 1, 2)], key=str)


def test_octet_buckets(lines):
    got = _set(ops.ip_octet_count(lines), "ip", "bucket")
    assert got == sorted([("10.0.0.1", 0), ("10.0.0.10", 0), ("64.0.0.1", 1), ("128.0.0.1", 2),
                          ("192.0.2.1", 3), ("garbage", 0), ("a|b", 0)], key=str)


def test_octet_edges(spark):
    ips = ["0.1.1.1", "63.1.1.1", "64.1.1.1", "127.1.1.1", "128.1.1.1", "191.1.1.1",
           "192.1.1.1", "255.1.1.1", "256.0.0.1", "::1", "host.example", "1234.1.1.1"]
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    got = [r.b for r in df.select(W.octet_bucket("ip").alias("b")).collect()]
    assert got == [0, 0, 1, 1, 2, 2, 3, 3, 0, 0, 0, 0]


def test_parser_status_and_top_ips(lines):
    log = ops.parsed_log(lines)
    assert _set(ops.top_ips(log), "ip", "requests") == sorted(
        [(None, 5), ("10.0.0.1", 2), ("128.0.0.1", 1), ("192.0.2.1", 1)], key=str)
    assert _set(ops.status_distribution(log), "status", "total") == sorted(
        [(None, 5), (200, 2), (404, 1), (500, 1)], key=str)
    assert _set(ops.top_errors(log), "ip", "request", "hits") == [("10.0.0.1", "GET /x HTTP/1.1", 1)]


def test_parser_bytes(lines):
    log = ops.parsed_log(lines)
    got = dict(((r.ip, r.status), r.bytes) for r in log.where("ip is not null").collect())
    assert got[("10.0.0.1", 200)] == 512
    assert got[("10.0.0.1", 404)] is None
    assert got[("192.0.2.1", 200)] is None


def test_parser_rejects_trailing_cr_and_accepts_signed_bytes(spark):
    base = '1.2.3.4 - - [01/Jan/2013:00:00:00 +0000] "GET / HTTP/1.1" 200 {} "-" "ua"'
    df = spark.createDataFrame([("f", 0, base.format("+12")), ("f", 1, base.format("12") + "\r"),
                                ("f", 2, base.format("1.5"))],
                               "file_name string, byte_offset long, line string")
    got = dict((r.byte_offset, (r.ip, r.bytes)) for r in ops.parse_access_log(df).collect())
    assert got == {0: ("1.2.3.4", 12), 1: (None, None), 2: ("1.2.3.4", None)}


def test_malformed_lines_reasons(lines):
    got = {r.line: (r.blank, r.no_month, r.unparsed) for r in ops.malformed_lines(lines).collect()}
    assert got["garbage"] == (False, True, True)
    assert got["   "] == (True, True, True)
    assert got[LINES[5]] == (False, True, False)
    assert LINES[0] not in got


def test_dedupe_counts_copies(lines):
    got = {r.byte_offset: r.copies for r in ops.dedupe_lines(lines).collect()}
    assert got[0] == 2 and sum(got.values()) == len(LINES) + 1


def test_request_epoch_seconds(spark):
    df = spark.createDataFrame([("01/Jan/2013:00:00:12 +0100",), ("31/Feb/2013:00:00:00 +0000",),
                                ("01/Jan/2013:24:00:00 +0000",), ("01/jan/2013:00:00:00 +0000",)],
                               "rt string")
    got = [r.e for r in df.select(W.request_epoch_seconds("rt").alias("e")).collect()]
    assert got == [1356998412 - 3600, None, None, None]


def test_referer_host_and_path(spark):
    df = spark.createDataFrame([("HTTPS://Www.Example.org/a?b", "GET /p?q=1 HTTP/1.1"),
                                ("-", "-"), ("ftp://x/y", "GET")], "r string, q string")
    got = [(x.h, x.p) for x in df.select(W.referer_host("r").alias("h"),
                                         W.request_path("q").alias("p")).collect()]
    assert got == [("www.example.org", "/p?q=1"), (None, None), (None, None)]


def test_field_cuts_equal_pattern_groups(spark):
    # Made-up lines whose fields hold the characters other fields end at.
    lines = [
        'a"b [x "q" [01/Jan/2013:00:00:00 +0000] "GET /] HTTP/1.1" 200 1"2 "" ""',
        '1.1.1.1 - - [a"b c] "GET [x] HTTP/1.1" 404 - "http://h/p" "agent ] [ x"',
        '1.1.1.1 - - [t] "r" 999 +5 "" "a"',
        '1.1.1.1 - - [t] "r" 200 5 "" "a" ',
        '1.1.1.1 - - [t] "" 200 5 "" "a"',
        '1.1.1.1  - - [t] "r" 200 5 "" "a"',
        '1.1.1.1 - - [t] "r" 20 5 "" "a"',
        '1.1.1.1 - - [] "r" 200 5 "" "a"',
        '1.1.1.1 - - [é ü] "GET /ö HTTP/1.1" 200 -2147483648 "ß" "日本"',
        '1.1.1.1 - - [t] "r" 200 2147483648 "" "a"',
        "",
    ]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    cut = ops.parse_access_log(df, keep=["line"]).collect()
    by_pattern = df.select("line", *W.access_log_columns("line")).collect()
    assert sorted(map(tuple, cut), key=repr) == sorted(map(tuple, by_pattern), key=repr)
    parsed = {r.line: r for r in cut}
    assert parsed[lines[0]].user == '"q"' and parsed[lines[0]].bytes is None
    assert parsed[lines[0]].request == "GET /] HTTP/1.1"
    assert parsed[lines[1]].request_time == 'a"b c' and parsed[lines[1]].agent == "agent ] [ x"
    assert parsed[lines[2]].bytes == 5 and parsed[lines[8]].bytes == -2147483648
    assert parsed[lines[9]].status == 200 and parsed[lines[9]].bytes is None
    for i in (3, 4, 5, 6, 7, 10):
        assert parsed[lines[i]].ip is None


def test_common_format_lines_parse_when_allowed(spark):
    df = spark.createDataFrame([("f", 0, LINES[2]), ("f", 1, LINES[1]), ("f", 2, "garbage")],
                               "file_name string, byte_offset long, line string")
    got = {r.byte_offset: (r.ip, r.status, r.bytes, r.referer, r.agent)
           for r in ops.parse_access_log(df, allow_common=True).collect()}
    assert got == {0: ("10.0.0.10", 200, 1234, None, None),
                   1: ("10.0.0.1", 404, None, "", "ua"),
                   2: (None, None, None, None, None)}


def test_merging_shard_counts_equals_whole_count(spark, data_root):
    import os

    from corpuslog.operators.results import merge_counts

    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "access_lines.parquet"))
    # Shards by file, so every line and its repeats fall in one shard.
    shards = [lines.where(f"abs(hash(file_name)) % 3 = {i}") for i in range(3)]
    merged = merge_counts([ops.ip_count(s) for s in shards], ["ip"], "requests")
    whole = ops.ip_count(lines)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
    spread = ops.ip_count(lines.repartition(7))
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, whole.collect()))
