"""From raw documents to a training mixture, one stage after the other."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.llm import byte_repeats, decontamination, passages, quality_votes, queries, shingle_join
from corpuslog.session import release_shuffles, scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _on_free_disk(stage: Stage) -> Stage:
    """The stage, begun without the shuffle files that earlier ones left."""
    @wraps(stage)
    def begin(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_shuffles(spark)
        return stage(spark, docs, sf_dir)
    return begin


def _with_text(changed: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The carried columns with a new text and its length; documents with nothing left go."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return changed.where(F.length(F.trim(text)) > 0).select(
        *((new[c] if c in new else F.col("carried").getField(c)).alias(c) for c in columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules let pass."""
    # Stored, so that the votes and the verdict don't each measure all texts.
    store = scratch_path(spark, "measured")
    quality_votes.measure(docs.select(F.struct("*").alias("doc"), "text")).drop("text").write.parquet(store)
    measured = spark.read.parquet(store)
    return quality_votes.judge_quality(measured, quality_votes.learn_votes(measured)).where("kept").select("doc.*")


@_on_free_disk
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return shingle_join.keep_first(docs, words=5, percent=80)


@_on_free_disk
def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of over 50 words that another one keeps, and then without strings of 400 bytes that stand elsewhere too."""
    others = tuple(c for c in docs.columns if c != "text")
    # Ids can be missing or stand for several texts; each row is a document here.
    rows = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    # Stored, so that the next step doesn't search for passages twice.
    store = scratch_path(spark, "passages")
    passages.remove_repeated_passages(rows, window=51, id_col="row_key", layout=True, carry=others).select("carried.*", "text").write.parquet(store)
    release_shuffles(spark)
    found = byte_repeats.remove_repeated_bytes(spark.read.parquet(store), length=400, as_text=True, carry=others)
    return _with_text(found, docs.columns, F.col("kept"))


@_on_free_disk
def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that were mostly benchmark text go whole."""
    found = decontamination.remove_benchmark_text(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10, carry=tuple(c for c in docs.columns if c != "text"))
    return _with_text(found.where("2 * n_hit <= n_words"), docs.columns, F.col("text"))


@_on_free_disk
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many tokens as there are, by target weights of domains and languages, with up to four epochs."""
    return queries.mix_whole_documents(spark, docs, share=1.0)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark text", cut_benchmark_text),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
