"""Text corpus operators: tokenizers, counts, means and vocabulary reports.

Every function takes a DataFrame with a text column (``line`` by default),
returns a DataFrame and triggers no action. Per-token rows are produced with
``explode`` inside the same stage as the scan, and every count is combined
per partition before the shuffle, so hot words never concentrate raw rows in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslog.functions.text import (
    is_alpha_word,
    letters_only,
    token_count,
    whitespace_tokens,
)
from corpuslog.operators.results import top_k, top_k_per_group


def _explode_tokens(df: DataFrame, text: F.Column, col: str) -> DataFrame:
    others = [c for c in df.columns if c != col]
    return df.select(
        *others,
        F.posexplode(whitespace_tokens(text)).alias("_pos", "word"),
    ).select(*others, (F.col("_pos") + 1).cast("int").alias("word_no"), "word")


def tokens(df: DataFrame, col: str = "line") -> DataFrame:
    """One row per whitespace token: the other input columns, ``word_no``
    (1-based position among the line's tokens) and ``word`` unchanged."""
    return _explode_tokens(df, F.col(col), col)


def letter_words(df: DataFrame, col: str = "line", case_sensitive: bool = True) -> DataFrame:
    """Cleaned words: each whitespace token with every non-ASCII-letter
    deleted; tokens left empty are dropped. ``word_no`` still counts the
    dropped tokens. Adds ``letter`` (first character) and ``length``.
    With ``case_sensitive=False`` the cleaned word is lower-cased."""
    cleaned = letters_only(F.col("word"))
    if not case_sensitive:
        cleaned = F.lower(cleaned)
    return (
        tokens(df, col)
        .withColumn("word", cleaned)
        .where(F.col("word") != "")
        .withColumn("letter", F.substring("word", 1, 1))
        .withColumn("length", F.length("word").cast("int"))
    )


def alpha_words(df: DataFrame, col: str = "line") -> DataFrame:
    """Words of the lower-cased line made wholly of ``a-z``; other tokens
    are dropped whole. ``word_no`` counts the dropped tokens too."""
    return _explode_tokens(df, F.lower(F.col(col)), col).where(is_alpha_word("word"))


def word_count(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every whitespace token, per ``by`` group if given:
    ``(*by, word, count)``."""
    return tokens(df.select(*by, col), col).groupBy(*by, "word").agg(F.count("*").alias("count"))


def avg_word_length(
    df: DataFrame, col: str = "line", case_sensitive: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Mean cleaned-word length per initial letter over all occurrences,
    unrounded: ``(*by, letter, avg_length)``. Spark keeps a running sum and
    count per partition, so only one small row per letter is shuffled."""
    words = letter_words(df.select(*by, col), col, case_sensitive)
    return words.groupBy(*by, "letter").agg(F.avg("length").alias("avg_length"))


def alpha_word_counts(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each lower-cased alphabetic word: ``(*by, word, freq)``."""
    return (
        alpha_words(df.select(*by, col), col)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("freq"))
    )


def top_words(df: DataFrame, col: str = "line", k: int = 20) -> DataFrame:
    """The ``k`` most frequent alphabetic words: ``(word, freq)``, ties by word."""
    return top_k(alpha_word_counts(df, col), "freq", k, ["word"])


def top_words_by_group(
    df: DataFrame, by: str = "corpus", col: str = "line", k: int = 20
) -> DataFrame:
    """Per group, the ``k`` most frequent alphabetic words with their rank."""
    counts = alpha_word_counts(df, col, [by])
    return top_k_per_group(counts, [by], "freq", k, ["word"]).select(
        by, F.col("rank").cast("int").alias("rank"), "word", "freq"
    )


def vocabulary_stats(df: DataFrame, by: str = "corpus", col: str = "line") -> DataFrame:
    """Per group: ``lines``, whitespace ``tokens``, ``alpha_words``
    occurrences and ``vocabulary`` (distinct alphabetic words)."""
    line_stats = df.groupBy(by).agg(
        F.count("*").alias("lines"), F.sum(token_count(col)).cast("long").alias("tokens")
    )
    word_stats = (
        alpha_word_counts(df, col, [by])
        .groupBy(by)
        .agg(F.sum("freq").alias("alpha_words"), F.count("*").alias("vocabulary"))
    )
    return line_stats.join(word_stats, by, "left").select(
        by,
        "lines",
        "tokens",
        F.coalesce("alpha_words", F.lit(0)).cast("long").alias("alpha_words"),
        F.coalesce("vocabulary", F.lit(0)).cast("long").alias("vocabulary"),
    )


def word_length_histogram(df: DataFrame, by: str = "corpus", col: str = "line") -> DataFrame:
    """Cleaned word occurrences per group and length: ``(by, length, words)``."""
    return (
        letter_words(df.select(by, col), col)
        .groupBy(by, "length")
        .agg(F.count("*").alias("words"))
    )


def initial_letter_counts(df: DataFrame, col: str = "line") -> DataFrame:
    """Per case-folded initial letter: occurrences, distinct cleaned words
    and the mean length over occurrences."""
    per_word = (
        letter_words(df.select(col), col, case_sensitive=False)
        .groupBy("letter", "word")
        .agg(F.count("*").alias("n"), F.first("length").alias("length"))
    )
    return per_word.groupBy("letter").agg(
        F.sum("n").alias("words"),
        F.count("*").alias("distinct_words"),
        (F.sum(F.col("n") * F.col("length")).cast("double") / F.sum("n")).alias("avg_length"),
    )


def member_stats(df: DataFrame, col: str = "line") -> DataFrame:
    """Per text file (``member``): lines, blank lines, tokens, characters
    (code points) and the highest line number."""
    n = token_count(col)
    return df.groupBy("member", "corpus").agg(
        F.count("*").alias("lines"),
        F.sum(F.when(n == 0, 1).otherwise(0)).cast("long").alias("blank_lines"),
        F.sum(n).cast("long").alias("tokens"),
        F.sum(F.length(col)).cast("long").alias("chars"),
        F.max("line_no").alias("max_line_no"),
    )


def words_in_one_group(df: DataFrame, by: str = "corpus", col: str = "line") -> DataFrame:
    """Alphabetic words found in exactly one group: ``(word, by, freq)``."""
    counts = alpha_word_counts(df, col, [by])
    return (
        counts.groupBy("word")
        .agg(
            F.count("*").alias("_groups"),
            F.any_value(by).alias(by),
            F.any_value("freq").alias("freq"),
        )
        .where(F.col("_groups") == 1)
        .select("word", by, "freq")
    )
