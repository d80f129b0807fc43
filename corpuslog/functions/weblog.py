"""Column expressions for raw web access log lines.

Three readers of a log line coexist and deliberately disagree:

* the *client field* reader trims control characters and spaces from both
  ends and takes the first whitespace-separated field, validating nothing;
* the *month* reader additionally needs four fields and an exactly spelled
  English month abbreviation in the date field, ignoring day, year and zone;
* the *access log* parser matches the whole untrimmed line against the
  Combined Log Format and yields nine typed fields, or nine NULLs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslog.functions.text import WHITESPACE_RUN

# Characters removed from both ends of a line before its fields are read:
# every code point from U+0000 to U+0020.
LINE_EDGE_CHARS = "".join(chr(c) for c in range(0x21))

# English month abbreviations as they appear in log dates, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_NOT_WS = r"[^ \t\n\x0B\f\r]"

# Combined Log Format, anchored at both ends of the untrimmed line:
# ip ident user [time] "request" status bytes "referer" "agent".
ACCESS_LOG_PATTERN = (
    r"\A(" + _NOT_WS + r"+) (" + _NOT_WS + r"+) (" + _NOT_WS + r"+) "
    r"\[([^\]]+)\] \"([^\"]+)\" ([0-9]{3}) (" + _NOT_WS + r"+) "
    r"\"([^\"]*)\" \"([^\"]*)\"\z"
)

# The same, with referer and agent optional: Common Log Format lines parse
# too, their last two fields NULL.
COMMON_OR_COMBINED_PATTERN = (
    r"\A(" + _NOT_WS + r"+) (" + _NOT_WS + r"+) (" + _NOT_WS + r"+) "
    r"\[([^\]]+)\] \"([^\"]+)\" ([0-9]{3}) (" + _NOT_WS + r"+)"
    r"(?: \"([^\"]*)\" \"([^\"]*)\")?\z"
)

# The nine fields of a parsed line, in pattern-group order, with their types.
ACCESS_LOG_FIELDS = [
    ("ip", "string"),
    ("ident", "string"),
    ("user", "string"),
    ("request_time", "string"),
    ("request", "string"),
    ("status", "int"),
    ("bytes", "int"),
    ("referer", "string"),
    ("agent", "string"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(line: Column | str) -> Column:
    """``line`` without U+0000..U+0020 at either end (not Spark's ``trim``,
    which keeps tabs and other control characters)."""
    return F.btrim(_col(line), F.lit(LINE_EDGE_CHARS))


def first_field(trimmed_line: Column | str) -> Column:
    """Text before the first whitespace run of an already trimmed line."""
    return F.regexp_extract(_col(trimmed_line), "^" + _NOT_WS + "*", 0)


# The second '/'-separated piece of the fourth whitespace field of a trimmed
# line, in one match: three fields and their separators, then the fourth
# field's first piece, a '/', and the piece after it.
_MONTH_PIECE = (
    r"^(?:" + _NOT_WS + r"+" + WHITESPACE_RUN + r"){3}[^ \t\n\x0B\f\r/]*/([^ \t\n\x0B\f\r/]*)"
)


def month_of_line(trimmed_line: Column | str) -> Column:
    """Month abbreviation of the fourth field, or NULL.

    The fourth whitespace field, with every ``[`` and ``]`` deleted and split
    on ``/``, must have a second piece spelled exactly as in ``MONTHS``.
    No time zone is applied, so a line stamped just after midnight on
    1 January in a zone east of UTC still counts for January.
    """
    piece = F.translate(F.regexp_extract(_col(trimmed_line), _MONTH_PIECE, 1), "[]", "")
    return F.when(piece.isin(MONTHS), piece)


def month_bucket(month: Column | str, buckets: int = 12) -> Column:
    """Output bucket of a month name: Jan is 0 through Dec 11, modulo
    ``buckets``; any other value goes to bucket 0."""
    m = _col(month)
    index = F.array_position(F.array(*[F.lit(x) for x in MONTHS]), m) - 1
    return F.when(m.isin(MONTHS), (index % buckets).cast("int")).otherwise(F.lit(0))


def octet_bucket(ip: Column | str) -> Column:
    """Bucket by first-octet range: 0-63 to 0, 64-127 to 1, 128-191 to 2,
    192-255 to 3. An ip that does not start with one to three ASCII digits
    and a dot, or whose leading number exceeds 255, goes to bucket 0."""
    lead = F.regexp_extract(_col(ip), r"^([0-9]{1,3})\.", 1)
    octet = F.when(lead != "", lead.cast("int"))
    return F.when(octet <= 255, F.floor(octet / 64).cast("int")).otherwise(F.lit(0))


def ipv4_prefix16(ip: Column | str) -> Column:
    """``a.b`` for an ip of exactly four dot-separated decimal numbers of one
    to three digits, each at most 255; NULL for anything else."""
    c = _col(ip)
    return F.when(c.rlike(_IPV4), F.regexp_extract(c, r"^([0-9]{1,3}\.[0-9]{1,3})\.", 1))


def ipv4_number(ip: Column | str) -> Column:
    """An IPv4 address, as :func:`ipv4_prefix16` accepts it, as a number of 32
    bits; leading zeros don't matter. NULL for anything else."""
    c = _col(ip)
    octets = F.split(c, r"\.")
    return F.when(c.rlike(_IPV4), sum(F.get(octets, i).try_cast("long") * 256 ** (3 - i) for i in range(4)))


# One to three ASCII digits with a value of at most 255.
_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = r"^" + r"\.".join([_OCTET] * 4) + r"\z"


def access_log_matches(line: Column | str, allow_common: bool = False) -> Column:
    """True when the whole line is a Combined Log Format record (or, with
    ``allow_common``, a Common Log Format one)."""
    return _col(line).rlike(COMMON_OR_COMBINED_PATTERN if allow_common else ACCESS_LOG_PATTERN)


def _typed(name: str, raw: Column) -> Column:
    if name == "status":
        # Spark may evaluate a field ahead of the filter that its line matches.
        return raw.try_cast("int")
    if name == "bytes":
        return F.when(raw.rlike(r"^[+-]?[0-9]+\z"), raw.try_cast("int"))
    return raw


def access_log_field(line: Column | str, name: str, allow_common: bool = False) -> Column:
    """One parsed field of the line, NULL when the line does not match.

    ``status`` is the three-digit code as INT; ``bytes`` is an INT when its
    text is an optional sign and ASCII digits within the INT range, else NULL.
    With ``allow_common``, a Common Log Format line parses with NULL
    ``referer`` and ``agent``.
    """
    c = _col(line)
    names = [n for n, _ in ACCESS_LOG_FIELDS]
    pattern = COMMON_OR_COMBINED_PATTERN if allow_common else ACCESS_LOG_PATTERN
    group = names.index(name) + 1
    raw = F.regexp_extract(c, pattern, group)
    if allow_common and name in ("referer", "agent"):
        # An absent optional group and an empty quoted field both extract
        # as ''; only a full Combined Log Format line has the two fields.
        raw = F.when(access_log_matches(c), raw)
    return _typed(name, F.when(access_log_matches(c, allow_common), raw))


def matched_access_log_columns(line: Column | str) -> list[Column]:
    """The nine fields of a line already known to match, aliased, in table
    order. Without the guard, each field costs one pattern evaluation
    wherever Spark places it, including filters moved next to the scan."""
    c = _col(line)
    return [
        _typed(n, F.regexp_extract(c, ACCESS_LOG_PATTERN, i + 1)).alias(n)
        for i, (n, _) in enumerate(ACCESS_LOG_FIELDS)
    ]


def access_log_columns(line: Column | str, allow_common: bool = False) -> list[Column]:
    """The nine parsed fields as column expressions, aliased, in table order.

    Each field runs the pattern once; ``with_access_log_fields`` cuts all
    nine from one match and is the faster way to parse a whole table."""
    return [access_log_field(line, n, allow_common).alias(n) for n, _ in ACCESS_LOG_FIELDS]


def with_access_log_fields(df: DataFrame, col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the nine parsed fields of ``col``.

    The whole-line pattern runs once. When it matches, every field ends at a
    character the field cannot hold - a space, ``]`` or ``"`` - so the fields
    are cut at the positions of those characters, found left to right. The
    positions are computed in successive projections so that each is found
    once per line."""
    line = F.col(col)
    head = F.split(line, " ", 4)
    step = df.select(
        *keep,
        access_log_matches(line).alias("_ok"),
        F.get(head, 0).alias("_ip"),
        F.get(head, 1).alias("_ident"),
        F.get(head, 2).alias("_user"),
        F.get(head, 3).alias("_rest"),
    )
    rest = F.col("_rest")
    step = step.withColumn("_p1", F.instr(rest, "]"))
    step = step.withColumn("_p2", F.expr("locate('\"', _rest, _p1 + 3)"))
    step = step.withColumn("_p3", F.expr("locate(' ', _rest, _p2 + 6)"))
    step = step.withColumn("_p4", F.expr("locate('\"', _rest, _p3 + 2)"))
    p1, p2, p3, p4 = (F.col(f"_p{i}") for i in range(1, 5))

    def cut(start: Column, end: Column) -> Column:
        return F.substring(rest, start, end - start)

    raw = {
        "ip": F.col("_ip"),
        "ident": F.col("_ident"),
        "user": F.col("_user"),
        "request_time": cut(F.lit(2), p1),
        "request": cut(p1 + 3, p2),
        "status": F.substring(rest, p2 + 2, F.lit(3)),
        "bytes": cut(p2 + 6, p3),
        "referer": cut(p3 + 2, p4),
        "agent": cut(p4 + 3, F.length(rest)),
    }
    ok = F.col("_ok")
    return step.select(
        *keep, *[_typed(n, F.when(ok, raw[n])).alias(n) for n, _ in ACCESS_LOG_FIELDS]
    )


def taken_once(value: Column | str, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that costs much to compute, such as a field of a line.

    Spark copies a column's expression to every place that names it, and once
    more into filters that it moves to the scan. As a lambda's argument the
    value is computed once for each row there, however often ``use`` names it."""
    return F.get(F.transform(F.array(_col(value)), use), 0)


def request_month(request_time: Column | str) -> Column:
    """Text between the first and second ``/`` of the request time, as
    written; NULL when there are fewer than two ``/``."""
    parts = F.split(_col(request_time), "/", 3)
    return F.when(F.size(parts) == 3, F.get(parts, 1))


def request_hour(request_time: Column | str) -> Column:
    """Hour of day written after the first ``:`` of the request time, local
    time as written; NULL unless those are two digits from 00 to 23."""
    hh = F.regexp_extract(_col(request_time), r"^[^:]*:([0-9]{2})", 1)
    hour = hh.try_cast("int")
    return F.when(hour <= 23, hour)


_DATE_PREFIX = r"^[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}"


def request_day(request_time: Column | str) -> Column:
    """Calendar date read from the start of the request time as
    ``dd/Mon/yyyy``, local as written; NULL unless it is a real date.

    The month must be spelled exactly (the date parser alone would accept
    any case), and an impossible date such as 31 February gives NULL."""
    return taken_once(request_time, lambda rt: F.when(
        rt.rlike(_DATE_PREFIX), F.try_to_date(F.substring(rt, 1, 11), "dd/MMM/yyyy")))


# dd/Mon/yyyy:HH:MM:SS followed by a space and a +hhmm or -hhmm zone, exactly.
_INSTANT = (
    r"^[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
)


def request_epoch_seconds(request_time: Column | str) -> Column:
    """Seconds since the Unix epoch of the request instant: the local time
    ``dd/Mon/yyyy:HH:MM:SS`` minus its ``+hhmm``/``-hhmm`` offset.

    NULL unless the text has exactly that shape and forms a real local time.
    The text is fixed-width once it matches, so the parts are cut by
    position; the arithmetic leaves the session time zone out of play.
    """

    def seconds(rt: Column) -> Column:
        def part(start: int, length: int) -> Column:
            return F.substring(rt, start, length).try_cast("int")

        date = F.try_to_date(F.substring(rt, 1, 11), "dd/MMM/yyyy")
        hh, mi, ss = part(13, 2), part(16, 2), part(19, 2)
        offset = (part(23, 2) * 3600 + part(25, 2) * 60) * F.when(
            F.substring(rt, 22, 1) == "-", F.lit(-1)
        ).otherwise(F.lit(1))
        local = F.unix_date(date).cast("long") * 86400 + hh * 3600 + mi * 60 + ss
        valid = rt.rlike(_INSTANT) & (hh <= 23) & (mi <= 59) & (ss <= 59) & date.isNotNull()
        return F.when(valid, local - offset)

    return taken_once(request_time, seconds)


def request_path(request: Column | str) -> Column:
    """Second space-separated piece of the request line, as written; NULL
    when the request has fewer than two pieces."""
    return F.get(F.split(_col(request), " "), 1)


def referer_host(referer: Column | str) -> Column:
    """Lower-cased host of an ``http://`` or ``https://`` referer (scheme in
    any case): the text after ``//`` up to the next ``/``, ``?`` or the end.
    NULL for every other referer, including ``''`` and ``-``."""
    r = _col(referer)
    pattern = r"^(?i:https?)://([^/?]*)"
    return F.when(r.rlike(pattern), F.lower(F.regexp_extract(r, pattern, 1)))


def file_day(file_name: Column | str) -> Column:
    """Date of the ``access_log-YYYYMMDD`` part of a stored file name."""
    digits = F.regexp_extract(_col(file_name), r"access_log-([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
