"""The text preparation jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.llm import (
    byte_repeats,
    cotraining,
    decontamination,
    language_id,
    mixture,
    packing,
    passages,
    pitman_yor,
    quality_votes,
    shingle_join,
    token_counts,
)
from corpuslog.session import scratch_path



def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


#: Below this margin, fewer than half of the languages were right among labelled documents outside the fold that is kept back.
LANGUAGE_MARGIN = 0.02


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of two thirds of them; close calls are not accepted."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify_language(docs, language_id.learn_dictionaries(docs.where(~held_out(3, 1))), LANGUAGE_MARGIN)
    return found.select("doc_id", held_out(3, 1).alias("held_out"), F.coalesce("lang", F.lit("und")).alias("lang_pred"),
                        F.col("margin").alias("score"), "accepted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of at least 85 % common four-word shingles."""
    return shingle_join.group_by_shingles(_table(spark, data_dir, "documents"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words inside ten-word windows of benchmark items, and the items."""
    found = decontamination.remove_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the thirteen-word passages that an earlier one holds."""
    found = passages.remove_repeated_passages(_table(spark, data_dir, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE, and whether they exceed 1,024."""
    found = token_counts.count_tokens(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                                      scratch_path(spark, "token-counts"))
    return found.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens, similar documents side by side."""
    found = packing.pack_documents(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), size=1024)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without any string of 400 bytes that stands elsewhere too."""
    found = byte_repeats.remove_repeated_bytes(_table(spark, data_dir, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Documents of at least this many tokens are long-form.
LONG_TOKENS = 1024
#: Target weights among siblings: three fifths of all tokens from long-form documents, and as much English as all else with four languages.
MIXTURE_WEIGHTS = {("long",): 3.0, ("short",): 2.0, ("long", "en"): 3.0, ("short", "en"): 3.0}


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mixture of half the corpus's tokens by :data:`MIXTURE_WEIGHTS`, equal over the sources of a language."""
    docs = _table(spark, data_dir, "documents")
    counted = docs.select("doc_id", "lang", "source", _tokens(spark, F.col("text")).alias("n_tokens")).checkpoint()
    return mix_by_weights(counted, F.col("lang"), F.col("source"), "doc_id", share=0.5)


def _tokens(spark: SparkSession, text: Column) -> Column:
    return token_counts.tokens_of(spark, text, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mix_whole_documents(spark: SparkSession, docs: DataFrame, share: float) -> DataFrame:
    """:func:`mix_by_weights` over documents with all their columns, and the epoch."""
    store = scratch_path(spark, "counted")
    docs.select(F.struct("*").alias("doc"), _tokens(spark, F.col("text")).alias("n_tokens")).write.parquet(store)
    mixed = mix_by_weights(spark.read.parquet(store), F.col("doc.lang"), F.col("doc.source"), "doc.doc_id", share)
    return mixed.select(*(F.col("doc").getField(c).alias(c) for c in docs.columns if c != "epoch"), "epoch")


def mix_by_weights(counted: DataFrame, lang: Column, source: Column, id_col: str, share: float) -> DataFrame:
    """:func:`mixture.mix_sources` over domain (long-form or short documents), language and source, by counted ``n_tokens``."""
    domain = F.when(F.col("n_tokens") >= LONG_TOKENS, "long").otherwise("short")
    return mixture.mix_sources(counted, {"domain": domain, "lang": lang, "source": source}, MIXTURE_WEIGHTS, share,
                               tokens=F.col("n_tokens"), id_col=id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the weighed quality rules."""
    measured = quality_votes.measure(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "measures").checkpoint()
    judged = quality_votes.judge_quality(measured, quality_votes.learn_votes(measured))
    return judged.select("doc_id", *(f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                         "base_failed", "kept", "quality")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word model that one document in seven is kept from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (~held_out(7, 2)).alias("learn"))
    found = pitman_yor.score_texts(docs)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: What is known about a document besides its text.
PAGE_COLUMNS = ("source", "lang", "n_chars")


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document, from labels of some; one labelled document in five is never learned from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", *PAGE_COLUMNS)
    labels = _table(spark, data_dir, "labels").where(~held_out(5, 3)).select("doc_id", F.col("quality").alias("label"))
    model = cotraining.learn_quality(docs, PAGE_COLUMNS, "label", labels=labels)
    return cotraining.score_documents(docs, model, PAGE_COLUMNS).withColumn("good", F.col("score") >= 0.5)
