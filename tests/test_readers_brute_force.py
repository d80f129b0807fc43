"""Tokenizers and log line readers against plain-Python versions, on many
generated lines (made up for the test) mixing separators, punctuation,
brackets, slashes, month names in several cases and accented letters."""

import random
import re

from pyspark.sql import functions as F

from corpuslog.functions import weblog as W
from corpuslog.operators import text as text_ops

WS = re.compile(r"[ \t\n\x0b\f\r]+")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
PIECES = ["a", "B", "cat", "Dog", "é", "ñ", "12", "th", "-", "'", ",", ".", "[", "]", "/", "|",
          "Jan", "jan", "JAN", "Dec", " ", ":", '"', "x1", "\x01"]
SEPS = [" ", "  ", "\t", "\n", "\x0b", "\x0c", "\r", ""]


def _lines(n=400, seed=11):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        parts = []
        for _ in range(rnd.randint(0, 12)):
            parts.append("".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 3))))
            parts.append(rnd.choice(SEPS))
        if rnd.random() < 0.3:
            parts.insert(0, f"1.2.3.4 - - [{rnd.randint(1, 31):02d}/{rnd.choice(MONTHS + ['jan'])}/2013:00:00:00 ")
        out.append("".join(parts))
    return out


def _tokens(line):
    return [t for t in WS.split(line) if t]


def _client(line):
    t = line.strip("".join(chr(c) for c in range(0x21)))
    return WS.split(t)[0] if t else None


def _month(line):
    t = line.strip("".join(chr(c) for c in range(0x21)))
    fields = WS.split(t) if t else []
    if len(fields) < 4:
        return None
    pieces = fields[3].replace("[", "").replace("]", "").split("/")
    return pieces[1] if len(pieces) > 1 and pieces[1] in MONTHS else None


def test_tokenizers_match_python(spark):
    lines = _lines()
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = sorted((r.line_no, r.word_no, r.word) for r in text_ops.tokens(df).collect())
    want = sorted((i, j + 1, w) for i, l in enumerate(lines) for j, w in enumerate(_tokens(l)))
    assert got == want
    got = sorted((r.line_no, r.word_no, r.word, r.letter, r.length)
                 for r in text_ops.letter_words(df).collect())
    want = []
    for i, l in enumerate(lines):
        for j, w in enumerate(_tokens(l)):
            c = re.sub(r"[^A-Za-z]", "", w)
            if c:
                want.append((i, j + 1, c, c[0], len(c)))
    assert got == sorted(want)
    got = sorted((r.line_no, r.word_no, r.word) for r in text_ops.alpha_words(df).collect())
    want = sorted((i, j + 1, w) for i, l in enumerate(lines)
                  for j, w in enumerate(_tokens(l.lower())) if re.fullmatch(r"[a-z]+", w))
    assert got == want


def test_line_readers_match_python(spark):
    lines = _lines(seed=5)
    df = spark.createDataFrame(list(enumerate(lines)), "i long, line string")
    t = W.trimmed("line")
    rows = df.select("i", F.when(t != "", W.first_field(t)).alias("ip"),
                     W.month_of_line(t).alias("month")).collect()
    got = {r.i: (r.ip, r.month) for r in rows}
    assert got == {i: (_client(l), _month(l)) for i, l in enumerate(lines)}
