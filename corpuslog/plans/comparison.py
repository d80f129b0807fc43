"""How the text files of the corpora differ, resemble each other and use the glossary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslog.functions.text import whitespace_tokens
from corpuslog.operators import text as ops
from corpuslog.operators.similarity import nearest_vectors
from corpuslog.plans.text import FOLDED_WORD_ROWS_DUCKDB
from corpuslog.sources.tables import corpus_lines

#: Similarities that differ by no more count as equal.
TIE = 1e-9


def word_weights(lines: DataFrame) -> DataFrame:
    """What each word tells about a text file: ``(member, word, occurrences, members, weight)``.

    The weight is the word's occurrences times ln(N / files that hold it), of N
    files with a word. Words that all files hold tell nothing and are left out.
    """
    counts = ops.letter_words(lines.select("member", "line"), case_sensitive=False).groupBy("member", "word").agg(F.count("*").alias("occurrences"))
    held = counts.groupBy("word").agg(F.count("*").alias("members"))
    files = counts.agg(F.countDistinct("member")).scalar()
    return counts.join(held, "word").withColumn("files", files).where("members < files").select(
        "member", "word", "occurrences", "members", (F.col("occurrences") * F.log(F.col("files") / F.col("members"))).alias("weight"))


def characteristic_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of highest weight of each text file, ties by word."""
    # Equal weights can come out of the logarithm with different last digits.
    order = Window.partitionBy("member").orderBy(F.round(F.log("weight"), 9).desc(), "word")
    ranked = word_weights(corpus_lines(spark, data_dir)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("member", "rank", "word", "occurrences", "members", "weight")


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each text file the one whose word weights have the highest cosine with its own.

    Every pair of files is compared, in blocks; see :func:`nearest_vectors`.
    """
    weights = word_weights(corpus_lines(spark, data_dir)).checkpoint()
    norms = weights.groupBy("member").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    # No other file has the words that only one holds.
    shared = weights.where("members > 1")
    words = shared.select("word").distinct().withColumn("cell", F.monotonically_increasing_id()).checkpoint()
    entries = shared.join(norms, "member").join(words, "word").select(F.col("member").alias("name"), "cell", (F.col("weight") / F.col("norm")).alias("unit")).checkpoint()
    nearest = nearest_vectors(entries, TIE).withColumnRenamed("name", "member")
    return norms.select("member").join(nearest, "member", "left").select(
        "member", F.col("other").alias("nearest"), F.least(F.coalesce("similarity", F.lit(0.0)), F.lit(1.0)).alias("similarity"))


def _words(text: Column) -> Column:
    """Case-folded words of letters, in order."""
    return whitespace_tokens(F.lower(F.regexp_replace(text, r"[^A-Za-z \t\n\x0B\f\r]", "")))


def glossary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every glossary term with its uses in the texts of the other corpora.

    A term is what stands before the first TAB of a glossary line; a text uses
    it where its words follow each other within a line. Lines are cut into
    stretches of as many words as some term has, so the work grows with the
    texts and not with the number of terms.
    """
    lines = corpus_lines(spark, data_dir)
    terms = lines.where((F.col("corpus") == "glossary") & F.col("line").contains("\t")).select(
        _words(F.substring_index("line", "\t", 1)).alias("words")).where(F.size("words") > 0).select(F.array_join("words", " ").alias("term"), F.size("words").alias("length")).distinct()
    lengths = terms.agg(F.collect_set("length")).scalar()
    texts = lines.where("corpus != 'glossary'").select("member", "line_no", _words(F.col("line")).alias("words"), lengths.alias("lengths")).where(F.size("words") > 0)
    stretches = F.flatten(F.transform(F.filter("lengths", lambda n: n <= F.size("words")), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))
    found = texts.select("member", "line_no", F.explode(stretches).alias("term")).join(terms.select("term"), "term")
    per_text = found.groupBy("term", "member").agg(F.count("*").alias("uses"), F.min("line_no").alias("line_no"))
    uses = per_text.groupBy("term").agg(F.sum("uses").alias("uses"), F.count("*").alias("members"), F.min(F.struct("member", "line_no")).alias("first"))
    none = F.lit(0).cast("long")
    return terms.select("term").join(uses, "term", "left").select(
        "term", F.coalesce("uses", none).alias("uses"), F.coalesce("members", none).alias("members"),
        F.col("first.member").alias("first_member"), F.col("first.line_no").alias("first_line_no"))


# DuckDB statements of what these jobs return; the tests compare them.
_WEIGHTS_DUCKDB = (
    f"SELECT member, word, n AS occurrences, members, n * ln(files / members) AS weight FROM ("
    "SELECT *, count(*) OVER (PARTITION BY word) AS members, (SELECT count(DISTINCT member) "
    f"FROM ({FOLDED_WORD_ROWS_DUCKDB})) AS files FROM (SELECT member, word, count(*)::BIGINT AS n "
    f"FROM ({FOLDED_WORD_ROWS_DUCKDB}) GROUP BY member, word)) WHERE members < files"
)
CHARACTERISTIC_WORDS_DUCKDB = (
    "SELECT member, rank, word, occurrences, members, weight FROM (SELECT *, (row_number() OVER "
    f"(PARTITION BY member ORDER BY round(ln(weight), 9) DESC, word))::INTEGER AS rank FROM ({_WEIGHTS_DUCKDB})) WHERE rank <= 10"
)
SIMILAR_TEXTS_DUCKDB = (
    f"WITH w AS ({_WEIGHTS_DUCKDB}), n AS (SELECT member, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY member), "
    "s AS (SELECT a.member, b.member AS other, sum(a.weight * b.weight) / any_value(x.norm * y.norm) AS similarity FROM w a JOIN w b "
    "ON a.word = b.word AND a.member != b.member JOIN n x ON x.member = a.member JOIN n y ON y.member = b.member GROUP BY a.member, b.member), "
    "b AS (SELECT member, min(other) AS nearest, arg_min(similarity, other) AS similarity FROM (SELECT *, max(similarity) OVER "
    "(PARTITION BY member) AS best FROM s) WHERE similarity >= best - 1e-9 GROUP BY member) "
    "SELECT member, nearest, coalesce(similarity, 0)::DOUBLE AS similarity FROM n LEFT JOIN b USING (member)"
)
GLOSSARY_USAGE_DUCKDB = (
    "WITH l AS (SELECT corpus, member, line_no, list_filter(regexp_split_to_array(lower(regexp_replace("
    "CASE WHEN corpus = 'glossary' THEN split_part(line, chr(9), 1) ELSE line END, '[^A-Za-z \\t\\n\\v\\f\\r]', '', 'g')), '[ \\t\\n\\v\\f\\r]+'), "
    "lambda x: x <> '') AS words FROM corpus_lines WHERE corpus <> 'glossary' OR contains(line, chr(9))), "
    "t AS (SELECT DISTINCT words FROM l WHERE corpus = 'glossary' AND len(words) > 0), "
    "p AS (SELECT member, line_no, words, unnest(range(1, len(words) + 1)) AS i FROM l WHERE corpus <> 'glossary'), "
    "u AS (SELECT t.words, member, line_no FROM t JOIN p ON p.words[p.i] = t.words[1] AND p.words[p.i:p.i + len(t.words) - 1] = t.words) "
    "SELECT array_to_string(t.words, ' ') AS term, count(member)::BIGINT AS uses, count(DISTINCT member)::BIGINT AS members, "
    "min(member) AS first_member, min(line_no) FILTER (WHERE member = low) AS first_line_no FROM t LEFT JOIN "
    "(SELECT *, min(member) OVER (PARTITION BY words) AS low FROM u) u ON u.words = t.words GROUP BY t.words"
)
