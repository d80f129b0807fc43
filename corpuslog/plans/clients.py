"""Where requests come from, by address range, and the access log without addresses."""

from __future__ import annotations

import hmac
import secrets
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.functions.weblog import ipv4_number
from corpuslog.operators import weblog as ops
from corpuslog.session import scratch_path
from corpuslog.sources.tables import access_lines

#: Ranges of up to this length are added up from its ranges, of which there are 65,536.
WIDE = 16


def reported_ranges(requests: dict[tuple[int, int], int], least: float) -> dict[tuple[int, int], int]:
    """Own requests of the ranges that have at least ``least``, longer ranges first.

    ``requests`` has all ranges of that many requests, by length and leading
    bits. What a reported range holds doesn't count for those around it.
    """
    own: dict[tuple[int, int], int] = {}
    taken: Counter[tuple[int, int]] = Counter()
    for length, bits in sorted(requests, reverse=True):
        rest = requests[length, bits] - taken[length, bits]
        if rest > 0 and rest >= least:
            own[length, bits] = rest
            taken[length, bits] = requests[length, bits]
        if length:
            taken[length - 1, bits >> 1] += taken[length, bits]
    return own


def range_text(length: int, bits: int) -> str:
    """A range as its lowest address and length, such as ``10.64.0.0/10``."""
    lowest = bits << (32 - length)
    return ".".join(str(lowest >> shift & 255) for shift in (24, 16, 8, 0)) + f"/{length}"


def heavy_address_ranges(spark: SparkSession, data_dir: str, percent: float = 1) -> DataFrame:
    """IPv4 ranges of any length with at least ``percent`` per cent of all requests of their own.

    Requests are counted per address once. A range can be heavy only if the
    range of 16 bits around it is, so longer ones are counted within heavy ones
    alone. The driver gets the 65,536 ranges of 16 bits at most, and at most
    100 / ``percent`` ranges of each greater length, however large the log is.
    """
    if percent <= 0:
        raise ValueError("percent must be above 0")
    clients = ops.once_per_line(ops.client_ips(access_lines(spark, data_dir)))
    counts = clients.select(ipv4_number("ip").alias("address")).where("address IS NOT NULL").groupBy("address").agg(F.count("*").alias("n")).checkpoint()
    found = {(WIDE, r.bits): r.n for r in counts.groupBy(F.shiftright("address", 32 - WIDE).alias("bits")).agg(F.sum("n").alias("n")).collect()}
    least = sum(found.values()) * percent / 100
    for length in range(WIDE, 0, -1):
        for (_, bits), n in [x for x in found.items() if x[0][0] == length]:
            found[length - 1, bits >> 1] = found.get((length - 1, bits >> 1), 0) + n
    found = {r: n for r, n in found.items() if n >= least}
    heavy = spark.createDataFrame([(bits,) for length, bits in found if length == WIDE], "wide long")
    inside = counts.withColumn("wide", F.shiftright("address", 32 - WIDE)).join(F.broadcast(heavy), "wide")
    ranges = inside.select("n", "address", F.explode(F.sequence(F.lit(WIDE + 1), F.lit(32))).alias("length")).groupBy(
        "length", F.expr("shiftright(address, 32 - length)").alias("bits")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    found |= {(r.length, r.bits): r.n for r in ranges.collect()}
    rows = [(range_text(*r), found[r], own) for r, own in reported_ranges(found, least).items()]
    return spark.createDataFrame(rows, "prefix string, requests long, own_requests long")


def shareable_access_log(spark: SparkSession, data_dir: str, secret: str | None = None, table_path: str | None = None) -> DataFrame:
    """A copy of the parsed log with pseudonyms for client addresses, written to ``table_path`` and read back.

    A pseudonym is the keyed digest (HMAC with SHA-256) of the address, so it
    stays the same under one ``secret`` and can't be undone without it, not
    even by trying all addresses. Without a ``secret`` one is drawn for this
    copy and forgotten. It travels in a Python function, as values in a query
    plan show up in logs. Lines that don't parse may hold addresses anywhere
    and are left out, as are the fields ident and user. ``table_path`` must not
    exist; by default it is a new folder below the checkpoint folder.
    """
    key = (secret if secret is not None else secrets.token_hex(32)).encode()

    @F.pandas_udf("string")
    def pseudonym(addresses: pd.Series) -> pd.Series:
        return addresses.map({a: hmac.digest(key, a.encode(), "sha256").hex() for a in addresses.unique()})

    parsed = ops.once_per_line(ops.parse_access_log_table(access_lines(spark, data_dir).where(ops.W.access_log_matches("line"))).drop("ident", "user"))
    target = table_path or scratch_path(spark, "shareable-log")
    parsed.select("file_name", "byte_offset", pseudonym("ip").alias("client"), "request_time", "request", "status", "bytes", "referer", "agent").write.mode(
        "errorifexists").parquet(target)
    return spark.read.parquet(target)
