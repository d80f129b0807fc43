"""Reading ``key<TAB>value`` job output back as typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.functions import results as R


def read_result_text(
    spark: SparkSession, path: str, value_type: str = "bigint", bucket: int | None = None
) -> DataFrame:
    """Output written by ``write_results`` or ``write_buckets`` as ``(key,
    value[, bucket])``, the value cast to ``value_type`` (NULL when it does
    not fit). With ``bucket``, only that bucket's folder is read: the filter
    on the partition column prunes the other folders before any file opens.
    """
    df = spark.read.text(path)
    if bucket is not None:
        df = df.where(F.col("bucket") == bucket)
    extra = [F.col("bucket")] if "bucket" in df.columns else []
    return df.select(
        R.result_key("value").alias("key"),
        R.result_value("value").try_cast(value_type).alias("value"),
        *extra,
    )
