"""Where the words of the corpora stand and which words follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.functions.text import whitespace_tokens
from corpuslog.operators import text as ops
from corpuslog.plans.text import FOLDED_WORD_ROWS_DUCKDB
from corpuslog.sources.tables import corpus_lines


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index: for each case-folded word and text file, its
    occurrences and the lines that hold it."""
    lines = corpus_lines(spark, data_dir).select("member", "line_no", "line")
    per_line = ops.letter_words(lines, case_sensitive=False).groupBy("word", "member", "line_no").agg(F.count("*").alias("n"))
    return per_line.groupBy("word", "member").agg(
        F.sum("n").alias("occurrences"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))


def write_word_index(index: DataFrame, path: str) -> None:
    """Store an index in order of words, so that a look-up skips all files and
    row groups whose range of words doesn't hold its own. Fails if ``path`` exists."""
    index.orderBy("word", "member").write.mode("errorifexists").parquet(path)


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The entries of one word, in lower case, in the index stored at ``path``."""
    return spark.read.parquet(path).where(F.col("word") == word)


def next_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each case-folded word follows another in a line, and its
    share of all that follow that word."""
    letters = F.lower(F.regexp_replace("line", r"[^A-Za-z \t\n\x0B\f\r]", ""))
    words = corpus_lines(spark, data_dir).select(whitespace_tokens(letters).alias("words")).where(F.size("words") > 1)
    follows = F.arrays_zip(
        F.slice("words", F.lit(1), F.size("words") - 1).alias("word"), F.slice("words", F.lit(2), F.size("words") - 1).alias("next_word"))
    pairs = words.select(F.inline(follows)).toDF("word", "next_word").groupBy("word", "next_word").agg(F.count("*").alias("pairs"))
    totals = pairs.groupBy("word").agg(F.sum("pairs").alias("total"))
    return pairs.join(totals, "word").select("word", "next_word", "pairs", (F.col("pairs") / F.col("total")).alias("share"))


# DuckDB statements of what these jobs return; the tests compare them.
WORD_INDEX_DUCKDB = (
    "SELECT word, member, count(*)::BIGINT AS occurrences, list_sort(list_distinct(list(line_no))) AS line_nos "
    f"FROM ({FOLDED_WORD_ROWS_DUCKDB}) GROUP BY word, member"
)
NEXT_WORDS_DUCKDB = (
    "SELECT word, next_word, count(*)::BIGINT AS pairs, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share FROM ("
    f"SELECT word, lead(word) OVER (PARTITION BY member, line_no ORDER BY word_no) AS next_word FROM ({FOLDED_WORD_ROWS_DUCKDB})) "
    "WHERE next_word IS NOT NULL GROUP BY word, next_word"
)
