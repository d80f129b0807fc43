"""Column expressions for ``key<TAB>value`` job output lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count line: a non-empty key without TAB, one TAB, then ASCII digits only.
COUNT_LINE = r"^([^\t]+)\t([0-9]+)\z"
# A numeric value: optional sign, digits, optional point followed by digits.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def result_key(line: Column | str) -> Column:
    """Text before the first TAB; the whole line when it has no TAB."""
    return F.substring_index(_col(line), "\t", 1)


def result_value(line: Column | str) -> Column:
    """Text after the first TAB, unchanged; NULL when the line has no TAB."""
    c = _col(line)
    pos = F.instr(c, "\t")
    return F.when(pos > 0, F.substring(c, pos + 1, F.lit(2**31 - 1)))


def result_number(value: Column | str) -> Column:
    """The value as DOUBLE when it is a plain decimal number, else NULL."""
    v = _col(value)
    return F.when(v.rlike(NUMBER_TEXT), v.try_cast("double"))


def count_line_key(line: Column | str) -> Column:
    """Key of a valid count line, else NULL."""
    c = _col(line)
    return F.when(c.rlike(COUNT_LINE), F.regexp_extract(c, COUNT_LINE, 1))


def count_line_value(line: Column | str) -> Column:
    """Count of a valid count line as BIGINT, NULL when invalid or beyond
    the BIGINT range."""
    c = _col(line)
    return F.when(c.rlike(COUNT_LINE), F.regexp_extract(c, COUNT_LINE, 2).try_cast("long"))


def part_number(part_file: Column | str) -> Column:
    """Bucket number of an output file name: ``part-r-00003`` is 3."""
    digits = F.regexp_extract(_col(part_file), r"([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("int"))


def part_file_name(bucket: int) -> str:
    """Output file name of bucket ``bucket``."""
    return f"part-r-{bucket:05d}"
