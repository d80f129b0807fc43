"""Text corpus jobs over the ``corpus_lines`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns the job's result as a
DataFrame without running it. The ``*_job`` functions are the batch jobs
whose text output ``run_*`` writes; the others are reports on the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslog.operators import text as ops
from corpuslog.operators.results import top_k
from corpuslog.sinks.text import write_results
from corpuslog.sources.lines import read_lines
from corpuslog.sources.tables import corpus_lines, create_text_table


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace token of the corpus: ``(word, count)``."""
    return ops.word_count(corpus_lines(spark, data_dir))


def avg_word_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned-word length per initial letter, case kept."""
    return ops.avg_word_length(corpus_lines(spark, data_dir), case_sensitive=True)


def avg_word_length_folded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned-word length per initial letter, case folded."""
    return ops.avg_word_length(corpus_lines(spark, data_dir), case_sensitive=False)


def avg_word_length_by_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-folded mean word length per corpus and initial letter, one pass."""
    return ops.avg_word_length(corpus_lines(spark, data_dir), case_sensitive=False, by=["corpus"])


def word_count_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per corpus: ``(corpus, word, count)``."""
    return ops.word_count(corpus_lines(spark, data_dir), by=["corpus"])


def top_words_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest token counts, ties by word in code point order."""
    return top_k(word_count_job(spark, data_dir), "count", 20, ["word"])


def top_words_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent lower-cased alphabetic words, through Spark SQL
    over those words."""
    return spark.sql(TOP_WORDS_SQL, words=ops.alpha_words(corpus_lines(spark, data_dir).select("line")))


# A vocabulary ranked by use; equally frequent words come in byte order.
TOP_WORDS_SQL = """
WITH vocabulary AS (SELECT word, count(1) AS freq FROM {words} GROUP BY ALL)
SELECT word, freq FROM vocabulary ORDER BY freq DESC, word LIMIT 20
"""


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per whitespace token with its member and line number."""
    lines = corpus_lines(spark, data_dir).select("member", "line_no", "line")
    return ops.tokens(lines)


def letter_words(spark: SparkSession, data_dir: str, case_sensitive: bool = True) -> DataFrame:
    """Cleaned words with initial letter and length, case kept unless told otherwise."""
    lines = corpus_lines(spark, data_dir).select("member", "line_no", "line")
    return ops.letter_words(lines, case_sensitive=case_sensitive)


def alpha_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, wholly alphabetic words of each line."""
    lines = corpus_lines(spark, data_dir).select("member", "line_no", "line")
    return ops.alpha_words(lines)


def vocabulary_size_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus: lines, tokens, alphabetic words and vocabulary size."""
    return ops.vocabulary_stats(corpus_lines(spark, data_dir))


def top_words_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent alphabetic words of each corpus, ranked."""
    return ops.top_words_by_group(corpus_lines(spark, data_dir), "corpus")


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned word occurrences per corpus and word length."""
    return ops.word_length_histogram(corpus_lines(spark, data_dir))


def initial_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences, distinct words and mean length per folded initial."""
    return ops.initial_letter_counts(corpus_lines(spark, data_dir))


def corpus_member_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text file: lines, blank lines, tokens, characters, last line."""
    return ops.member_stats(corpus_lines(spark, data_dir))


def corpus_only_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetic words that occur in exactly one corpus."""
    return ops.words_in_one_group(corpus_lines(spark, data_dir), "corpus")


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The word count job over text files: read every plain or gzip file
    under ``input_path`` and write ``word<TAB>count`` lines sorted by word
    to ``output_path``, which must not exist yet. Returns the counts."""
    counts = ops.word_count(read_lines(spark, input_path))
    write_results(counts, output_path, ["word"], "count")
    return counts


def run_avg_word_length(
    spark: SparkSession, input_path: str, output_path: str, case_sensitive: bool = True
) -> DataFrame:
    """The average word length job over text files, writing
    ``letter<TAB>mean`` lines sorted by letter. ``case_sensitive`` is the
    launch option; it defaults to true."""
    means = ops.avg_word_length(read_lines(spark, input_path), case_sensitive=case_sensitive)
    write_results(means, output_path, ["letter"], "avg_length")
    return means


def top_words_from_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """The SQL word frequency report over text files at ``path``, registered
    as the one-column table ``table`` if no such table exists yet."""
    create_text_table(spark, table, path)
    return spark.sql(TOP_WORDS_SQL, words=ops.alpha_words(spark.table(table).select("line")))


# DuckDB statements of what the corpus jobs return, over the stored table
# ``corpus_lines``; the tests compare each job with its statement.

_DUCK_WS = r"'[ \t\n\v\f\r]+'"
_DUCK_TOKENS = (
    "SELECT corpus, member, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS word_no, unnest(t) AS word "
    f"FROM (SELECT corpus, member, line_no, list_filter(regexp_split_to_array(line, {_DUCK_WS}), lambda x: x <> '') AS t "
    "FROM corpus_lines)"
)
_DUCK_TOKENS_LOWER = _DUCK_TOKENS.replace("regexp_split_to_array(line,", "regexp_split_to_array(lower(line),")
_DUCK_ALPHA = f"SELECT * FROM ({_DUCK_TOKENS_LOWER}) WHERE regexp_full_match(word, '[a-z]+')"
_DUCK_LETTERS = (
    "SELECT corpus, member, line_no, word_no, w AS word, substr(w, 1, 1) AS letter, CAST(length(w) AS INTEGER) AS length "
    f"FROM (SELECT *, regexp_replace(word, '[^A-Za-z]', '', 'g') AS w FROM ({_DUCK_TOKENS})) WHERE w <> ''"
)
_DUCK_LETTERS_FOLDED = (
    "SELECT corpus, member, line_no, word_no, w AS word, substr(w, 1, 1) AS letter, CAST(length(w) AS INTEGER) AS length "
    f"FROM (SELECT *, lower(regexp_replace(word, '[^A-Za-z]', '', 'g')) AS w FROM ({_DUCK_TOKENS})) WHERE w <> ''"
)

TOKEN_ROWS_DUCKDB = f"SELECT member, line_no, word_no, word FROM ({_DUCK_TOKENS})"
ALPHA_WORD_ROWS_DUCKDB = f"SELECT member, line_no, word_no, word FROM ({_DUCK_ALPHA})"
LETTER_WORD_ROWS_DUCKDB = f"SELECT member, line_no, word_no, word, letter, length FROM ({_DUCK_LETTERS})"
FOLDED_WORD_ROWS_DUCKDB = _DUCK_LETTERS_FOLDED
TOKEN_COUNTS_DUCKDB = f"SELECT word, count(*)::BIGINT AS count FROM ({_DUCK_TOKENS}) GROUP BY word"
TOKEN_COUNTS_BY_CORPUS_DUCKDB = (
    f"SELECT corpus, word, count(*)::BIGINT AS count FROM ({_DUCK_TOKENS}) GROUP BY corpus, word"
)
TOP_TOKEN_COUNTS_DUCKDB = f"{TOKEN_COUNTS_DUCKDB} ORDER BY count DESC, word LIMIT 20"
MEAN_WORD_LENGTH_DUCKDB = (
    f"SELECT letter, avg(length)::DOUBLE AS avg_length FROM ({_DUCK_LETTERS}) GROUP BY letter"
)
MEAN_WORD_LENGTH_FOLDED_DUCKDB = (
    f"SELECT letter, avg(length)::DOUBLE AS avg_length FROM ({_DUCK_LETTERS_FOLDED}) GROUP BY letter"
)
MEAN_WORD_LENGTH_BY_CORPUS_DUCKDB = (
    "SELECT corpus, letter, avg(length)::DOUBLE AS avg_length "
    f"FROM ({_DUCK_LETTERS_FOLDED}) GROUP BY corpus, letter"
)
TOP_ALPHA_WORDS_DUCKDB = (
    f"SELECT word, count(*)::BIGINT AS freq FROM ({_DUCK_ALPHA}) GROUP BY word ORDER BY freq DESC, word LIMIT 20"
)
TOP_ALPHA_WORDS_BY_CORPUS_DUCKDB = (
    "SELECT corpus, CAST(rank AS INTEGER) AS rank, word, freq FROM ("
    "SELECT corpus, word, freq, row_number() OVER (PARTITION BY corpus ORDER BY freq DESC, word) AS rank "
    f"FROM (SELECT corpus, word, count(*)::BIGINT AS freq FROM ({_DUCK_ALPHA}) GROUP BY corpus, word)) WHERE rank <= 20"
)
VOCABULARY_BY_CORPUS_DUCKDB = (
    "SELECT l.corpus, l.lines, l.tokens, coalesce(w.alpha_words, 0)::BIGINT AS alpha_words, "
    "coalesce(w.vocabulary, 0)::BIGINT AS vocabulary FROM "
    "(SELECT corpus, count(*)::BIGINT AS lines, "
    f"sum(len(list_filter(regexp_split_to_array(line, {_DUCK_WS}), lambda x: x <> '')))::BIGINT AS tokens "
    "FROM corpus_lines GROUP BY corpus) l LEFT JOIN "
    "(SELECT corpus, count(*)::BIGINT AS alpha_words, count(DISTINCT word)::BIGINT AS vocabulary "
    f"FROM ({_DUCK_ALPHA}) GROUP BY corpus) w USING (corpus)"
)
WORD_LENGTH_HISTOGRAM_DUCKDB = (
    f"SELECT corpus, length, count(*)::BIGINT AS words FROM ({_DUCK_LETTERS}) GROUP BY corpus, length"
)
INITIAL_LETTER_COUNTS_DUCKDB = (
    "SELECT letter, count(*)::BIGINT AS words, count(DISTINCT word)::BIGINT AS distinct_words, "
    f"avg(length)::DOUBLE AS avg_length FROM ({_DUCK_LETTERS_FOLDED}) GROUP BY letter"
)
MEMBER_STATS_DUCKDB = (
    "SELECT member, any_value(corpus) AS corpus, count(*)::BIGINT AS lines, "
    "count(*) FILTER (WHERE n = 0)::BIGINT AS blank_lines, sum(n)::BIGINT AS tokens, "
    "sum(length(line))::BIGINT AS chars, max(line_no)::BIGINT AS max_line_no FROM ("
    f"SELECT *, len(list_filter(regexp_split_to_array(line, {_DUCK_WS}), lambda x: x <> '')) AS n FROM corpus_lines) "
    "GROUP BY member"
)
WORDS_IN_ONE_CORPUS_DUCKDB = (
    "SELECT word, any_value(corpus) AS corpus, any_value(freq)::BIGINT AS freq FROM ("
    f"SELECT corpus, word, count(*) AS freq FROM ({_DUCK_ALPHA}) GROUP BY corpus, word) "
    "GROUP BY word HAVING count(*) = 1"
)
