"""Quality rules that vote, weighed by accuracies learned without labels.

All work on documents is built-in column functions. Higher-order functions
compute an argument anew each time they read it, so arrays are bound first.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space as a Java character class.
_SPACE = r"[ \t-\r]"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: name: (good, bad). A rule votes for a document when ``good`` holds, against it when ``bad`` does.
RULES: dict[str, tuple[str, str]] = {
    "length": ("n_words >= 80", "n_words < 50"),
    "word_length": ("word_chars BETWEEN 3 * n_words AND 10 * n_words", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    "symbols": ("50 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "repeated_lines": ("n_lines >= 3 AND n_dup_lines = 0", "4 * n_dup_lines > n_lines"),
    "repeated_words": ("10 * n_repeat_words <= n_words", "3 * n_repeat_words > n_words"),
    "capitals": ("20 * n_capitals <= word_chars", "3 * n_capitals > word_chars"),
    "punctuation": ("25 * n_punctuation <= word_chars", "10 * n_punctuation > word_chars"),
}


#: Name and place of each measure.
MEASURES = {
    "n_words": "words.n", "word_chars": "words.chars", "n_symbols": "marks.symbols", "n_dup_lines": "lines.repeated",
    "n_repeat_words": "words.repeated", "n_lines": "lines.n", "n_capitals": "marks.capitals", "n_punctuation": "marks.all - measures.marks.capitals",
}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _covered(ordered: Column) -> Column:
    """Words in the windows that occur twice, from (hash, place) pairs in order."""
    def twice(x: Column, k: Column) -> Column:
        return x["h"].eqNullSafe(F.get(ordered, k - 1)["h"]) | x["h"].eqNullSafe(F.get(ordered, k + 1)["h"])

    places = F.sort_array(F.transform(F.filter(ordered, twice), lambda x: x["i"]))
    return _bound(places, lambda at: F.aggregate(
        F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))), F.lit(0), lambda total, n: total + n))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that a text holds twice or more."""
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _bound(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        _bound(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), _covered)))


def text_measures(text: Column) -> Column:
    """A struct of what the rules look at; a null text has no words."""
    text = F.coalesce(text, F.lit(""))

    def count(t: Column, characters: str) -> Column:
        return F.char_length(t) - F.char_length(F.translate(t, characters, ""))

    def measures(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
        return F.struct(
            _bound(F.filter(F.split(t, _SPACE + "+"), lambda w: w != ""), lambda w: F.struct(
                F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"), _repeat_words(w).alias("repeated"))).alias("words"),
            _bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))).alias("lines"),
            # Only capitals and punctuation are left to count.
            _bound(F.regexp_replace(t, r"[^A-Z!-/:-@\[-`{-~]+", ""), lambda m: F.struct(
                F.char_length(m).alias("all"), count(m, SYMBOLS).alias("symbols"), count(m, CAPITALS).alias("capitals"))).alias("marks"))

    return _bound(text, measures)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column, ``measures``, in place of any of that name."""
    return docs.withColumn("measures", text_measures(F.col(text_col))).withColumn("measures", F.struct(
        *(F.expr(f"measures.{path}").cast("long").alias(name) for name, path in MEASURES.items())))


def _votes() -> list[Column]:
    """1, -1 or, where a rule abstains, 0."""
    def of(condition: str) -> Column:
        for name in MEASURES:
            condition = condition.replace(name, f"measures.{name}")
        return F.expr(condition)

    return [F.when(of(bad), -1).when(of(good), 1).otherwise(0).alias(name) for name, (good, bad) in RULES.items()]


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and per rule how often it votes for and against good and bad ones."""

    good: float
    rates: dict[str, dict[int, tuple[float, float]]]

    def weight(self, name: str, vote: int) -> float:
        """What a vote adds to the log odds that a document is good; nothing where the rule abstains."""
        if not vote:
            return 0.0
        if_good, if_bad = self.rates[name][vote]
        return math.log(if_good / if_bad)

    def probability(self, votes: dict[str, int]) -> float:
        odds = math.log(self.good / (1 - self.good)) + sum(self.weight(n, v) for n, v in votes.items())
        return 1 / (1 + math.exp(-odds))


def learn_votes(measured: DataFrame, turns: int = 20) -> VoteModel:
    """Accuracies of the rules by expectation-maximisation over all documents.

    Documents are counted by their votes first: with three votes for each of
    seven rules, at most 2,187 counts reach the driver, whatever the input.
    The first guess takes any document with a vote against it for bad.
    """
    names = list(RULES)
    counts = [(dict(zip(names, r[:-1])), r[-1]) for r in measured.select(*_votes()).groupBy(*names).count().collect()]
    judged = [(v, n, 0.1 if -1 in v.values() else 0.95) for v, n in counts]
    total = sum(n for _, n in counts)

    def rates(name: str) -> dict[int, tuple[float, float]]:
        # Counts of five votes that are right four times keep a rule from certainty and from working backwards.
        good, bad = ({vote: sum(n * (p if kind > 0 else 1 - p) for v, n, p in judged if v[name] == vote) + (4 if vote == kind else 1)
                      for vote in (1, -1)} for kind in (1, -1))
        return {vote: (good[vote] / sum(good.values()), bad[vote] / sum(bad.values())) for vote in (1, -1)}

    for _ in range(turns):
        model = VoteModel((sum(n * p for _, n, p in judged) + 9) / (total + 10), {n: rates(n) for n in names})
        judged = [(v, n, model.probability(v)) for v, n, _ in judged]
    return model


def quality_probability(model: VoteModel) -> Column:
    """Posterior probability that a measured document is good."""
    odds = F.lit(math.log(model.good / (1 - model.good)))
    for name, vote in zip(RULES, _votes()):
        odds = odds + F.when(vote == 1, model.weight(name, 1)).when(vote == -1, model.weight(name, -1)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def must_fail() -> Column:
    """Too short to judge, or mostly repeated: such documents never pass."""
    m = F.col("measures")
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def judge_quality(measured: DataFrame, model: VoteModel, min_probability: float = 0.5) -> DataFrame:
    """Measured documents with quality (posterior probability), base_failed and kept.

    Columns of these names are replaced; all others stay. Empty and null texts
    have no words and fail. Documents with equal votes get equal quality, so
    repeated rows do too. An empty table stays empty.
    """
    return measured.withColumns({"quality": quality_probability(model), "base_failed": must_fail()}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability))
