"""Redirects, page sequences, address ranges, line shapes and the shareable log, against plain versions."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from corpuslog.operators.weblog import parse_access_log_table
from corpuslog.plans import clients, feed, visitors


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def parsed(spark, sf):
    rows = parse_access_log_table(spark.read.parquet(os.path.join(sf, "access_lines.parquet")), keep=["file_name", "byte_offset", "line"]).collect()
    return list({(r.file_name, r.byte_offset): r for r in rows}.values())


@pytest.fixture(scope="module")
def visits(parsed):
    """(client, [(path, status), ...]) of each visit, with only requests that have a path."""
    requests = defaultdict(list)
    for r in parsed:
        try:
            at = dt.datetime.strptime(r.request_time or "", "%d/%b/%Y:%H:%M:%S %z").timestamp()
        except ValueError:
            continue
        if r.request_time[3:6].istitle():
            requests[r.ip].append((at, r.file_name, r.byte_offset, r.request.split(" ")[1:2], r.status))
    found = []
    for ip, asked in requests.items():
        last = None
        for at, _, _, path, status in sorted(asked):
            if last is None or at - last > 1800:
                found.append((ip, []))
            last = at
            if path:
                found[-1][1].append((path[0], status))
    return found


def test_missing_pages_lead_to_the_next_page_served(spark, sf, visits):
    landings = defaultdict(Counter)
    for _, pages in visits:
        landing = None
        for path, status in reversed(pages):
            if status == 404:
                landings[path][landing] += 1
            if 200 <= status <= 299:
                landing = path
    want = set()
    for path, found in landings.items():
        best = min(((-n, p.encode(), p) for p, n in found.items() if p is not None), default=(0, b"", None))
        want.add((path, sum(found.values()), sum(n for p, n in found.items() if p is not None), best[2], -best[0]))
    assert {tuple(r) for r in visitors.missing_page_redirects(spark, sf).collect()} == want and want


@pytest.mark.parametrize("least", [2, 5])
def test_page_sequences_equal_a_plain_count(spark, sf, visits, least):
    size, kept, want = 2, None, set()
    while kept is None or kept:
        holders = defaultdict(set)
        for k, (ip, pages) in enumerate(visits):
            paths = [p for p, _ in pages]
            for a in range(len(paths) - size + 1):
                holders[tuple(paths[a:a + size])].add((k, ip))
        found = {s: h for s, h in holders.items() if len(h) >= least}
        inner = {(s[a:len(s) - 1 + a], len(h)) for s, h in found.items() for a in (0, 1)}
        want |= {(s, len(h), len({ip for _, ip in h})) for s, h in (kept or {}).items() if (s, len(h)) not in inner}
        kept, size = found, size + 1
    assert {(tuple(r.pages), r.visits, r.clients) for r in visitors.frequent_page_sequences(spark, sf, least).collect()} == want


def test_visits_of_one_page_are_not_put_in_order(spark, workdir):
    # Made-up requests: one client asks for two pages in a visit, returns much later for one, and others ask once.
    asked = [("10.0.0.1", "10:00:00", "/a"), ("10.0.0.1", "10:40:00", "/c"), ("10.0.0.1", "10:20:00", "/b"), ("10.0.0.1", "20:00:00", "/a")]
    asked += [(f"10.0.1.{i}", "10:00:00", "/a") for i in range(50)]
    lines = [("f", i, f'{ip} - - [01/Mar/2020:{at} +0000] "GET {path} HTTP/1.1" 200 5 "-" "x"') for i, (ip, at, path) in enumerate(asked)]
    spark.createDataFrame(lines, "file_name string, byte_offset long, line string").write.parquet(f"{workdir}/access_lines.parquet")
    assert sorted((r.at, r.page) for r in visitors._page_places(spark, workdir).collect()) == [(1, "/a"), (2, "/b"), (3, "/c")]
    found = visitors.frequent_page_sequences(spark, workdir, 1).collect()
    assert [tuple(r) for r in found] == [(["/a", "/b", "/c"], 1, 1)]


def test_requests_stay_where_their_half_hour_was_dealt(spark, sf, monkeypatch):
    plans, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint

    def noted(self):
        done = checkpoint(self)
        plans.append(self._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0])
        return done

    monkeypatch.setattr(frame, "checkpoint", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        visitors._page_places(spark, sf)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Half-hours are summed up in place; only those of visits are shuffled for the join, and no request again.
    moved = [len(re.findall(r"Exchange hashpartitioning\(ip#\d+, slot#\d+L, \d+\), ENSURE_REQUIREMENTS", plan)) for plan in plans]
    assert moved == [0, 1] and "SortMergeJoin" in plans[1]


@pytest.mark.parametrize("percent", [1, 0.05, 30, 100])
def test_heavy_ranges_equal_a_plain_walk(spark, sf, percent):
    addresses = []
    for r in {(r.file_name, r.byte_offset): r for r in spark.read.parquet(os.path.join(sf, "access_lines.parquet")).collect()}.values():
        first = re.split("[ \t\n\x0b\f\r]", r.line.strip("".join(map(chr, range(33)))))[0]
        parts = first.split(".")
        if len(parts) == 4 and all(re.fullmatch("[0-9]{1,3}", p) and int(p) < 256 for p in parts):
            addresses.append(int.from_bytes(bytes(map(int, parts)), "big"))
    left, want = list(addresses), set()
    for length in range(32, -1, -1):
        own, total = (Counter(a >> 32 - length for a in x) for x in (left, addresses))
        heavy = {bits for bits, n in own.items() if n * 100 >= percent * len(addresses)}
        left = [a for a in left if a >> 32 - length not in heavy]
        want |= {(f"{'.'.join(map(str, (bits << 32 - length).to_bytes(4, 'big')))}/{length}", total[bits], own[bits]) for bits in heavy}
    assert {tuple(r) for r in clients.heavy_address_ranges(spark, sf, percent).collect()} == want


def plain_shape(line):
    out, at = "", 0
    while at < len(line):
        c = line[at]
        if c in '"[':
            end = line.find('"' if c == '"' else "]", at + 1)
            if end < 0:
                return out + c
            out, at = out + ('""' if c == '"' else "[]"), end + 1
        elif c in " \t\n\x0b\f\r":
            out, at = out + c, at + 1
        else:
            while at < len(line) and line[at] not in ' \t\n\x0b\f\r"[':
                at += 1
            out += "x"
    return out


def test_shapes_of_made_up_lines(spark):
    lines = ["", " ", '"', "[", '""', "[]", "a", 'a"b"c', "a[b]c d", 'x "a [b" [c" ]] e', '1 - - [t] "GET \\" x" 200', "a\t\r [b", '"[" "]" ["] "', "é] b", '"' * 5000]
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in frame.select(feed.line_shape(frame.line)).collect()] == [plain_shape(x) for x in lines]


def test_malformed_lines_by_shape(spark, sf, parsed):
    want = defaultdict(list)
    for r in parsed:
        if r.ip is None:
            want[plain_shape(r.line)].append((r.file_name.encode(), r.byte_offset, r.line))
    found = {r.shape: (r.lines, r.files, r.example) for r in feed.malformed_line_shapes(spark, sf).collect()}
    assert found == {s: (len(x), len({f for f, _, _ in x}), min(x)[2]) for s, x in want.items()} and found


def test_pseudonyms_hide_clients_and_last(spark, sf, parsed, workdir):
    one, again, other, drawn = (clients.shareable_access_log(spark, sf, *args).collect() for args in (["made up"], ["made up", f"{workdir}/copy"], ["another"], []))
    ips = {(r.file_name, r.byte_offset): r for r in parsed if r.ip is not None}
    assert {(r.file_name, r.byte_offset) for r in one} == set(ips) and len(one) == len(ips)
    names = {(ips[r.file_name, r.byte_offset].ip, r.client) for r in one}
    assert len(names) == len({a for a, _ in names}) == len({c for _, c in names})
    assert sorted(one, key=str) == sorted(again, key=str) == sorted(spark.read.parquet(f"{workdir}/copy").collect(), key=str)
    assert len({r.client for rows in (one, other, drawn) for r in rows}) == 3 * len(names)
    for r in one[:500]:
        p = ips[r.file_name, r.byte_offset]
        assert tuple(r)[3:] == (p.request_time, p.request, p.status, p.bytes, p.referer, p.agent)
