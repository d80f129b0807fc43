"""Tokenizers and corpus jobs on small hand-made lines."""

from pyspark.sql import functions as F

from corpuslog.operators import text as ops

# Made-up corpus lines mixing tabs, punctuation, digits, accents and U+00A0.
LINES = ["\tThe cat, the CAT", "beauty's self-made rose--", "", "'Tis 12th 1999 --",
         "école the end ", "the cat"]


def _df(spark, lines=LINES):
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no long, line string")


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_word_count_keeps_case_and_punctuation(spark):
    got = dict((r.word, r["count"]) for r in ops.word_count(_df(spark)).collect())
    assert got == {"The": 1, "cat,": 1, "the": 2, "CAT": 1, "beauty's": 1, "self-made": 1,
                   "rose--": 1, "'Tis": 1, "12th": 1, "1999": 1, "--": 1, "école": 1,
                   "the end": 1, "cat": 1}


def test_avg_word_length_case_kept(spark):
    got = dict((r.letter, r.avg_length) for r in ops.avg_word_length(_df(spark)).collect())
    assert got == {"C": 3.0, "T": 3.0, "b": 7.0, "c": 3.3333333333333335, "r": 4.0, "s": 8.0,
                   "t": 3.5}


def test_avg_word_length_case_folded(spark):
    got = dict((r.letter, r.avg_length)
               for r in ops.avg_word_length(_df(spark), case_sensitive=False).collect())
    assert got == {"b": 7.0, "c": 3.25, "r": 4.0, "s": 8.0, "t": 3.3333333333333335}


def test_top_words_alpha_only(spark):
    got = [(r.word, r.freq) for r in ops.top_words(_df(spark)).collect()]
    assert got == [("the", 3), ("cat", 2)]


def test_word_positions_count_dropped_tokens(spark):
    df = _df(spark, ["12th cat, Dog"])
    letters = _rows(ops.letter_words(df), "word_no", "word", "letter", "length")
    assert letters == [(1, "th", "t", 2), (2, "cat", "c", 3), (3, "Dog", "D", 3)]
    alpha = _rows(ops.alpha_words(df), "word_no", "word")
    assert alpha == [(3, "dog")]


def test_blank_lines_give_no_tokens(spark):
    assert ops.tokens(_df(spark, ["", " \t ", "\x0b"])).count() == 0


def test_folded_mean_is_weighted_mean_of_cases(spark):
    df = _df(spark)
    kept = ops.avg_word_length(df).withColumn("n", F.lit(1))
    words = ops.letter_words(df)
    folded = dict((r.letter, r.avg_length)
                  for r in ops.avg_word_length(df, case_sensitive=False).collect())
    per_letter = (words.groupBy(F.lower("letter").alias("l"))
                  .agg(F.avg("length").alias("m")).collect())
    assert kept.count() == 7
    for r in per_letter:
        assert abs(folded[r.l] - r.m) < 1e-12


def test_words_in_one_group(spark):
    df = spark.createDataFrame([("a", "x y"), ("b", "y z z")], "corpus string, line string")
    got = _rows(ops.words_in_one_group(df), "word", "corpus", "freq")
    assert got == [("x", "a", 1), ("z", "b", 2)]
