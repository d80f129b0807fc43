"""Running totals over a whole table in a global order."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _totals(batches):
    total = 0
    for batch in batches:
        weights = batch["weight"].to_numpy(zero_copy_only=False).astype(np.int64)
        ends = total + np.cumsum(weights)
        total = int(ends[-1]) if len(ends) else total
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - weights, pa.int64())], [*batch.schema.names, "before"])


def total_before(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``rows`` with ``before``, the sum of ``weight`` over all rows ahead of each in ``order``, and the sum of all.

    ``weight`` is a column of whole numbers without nulls. Rows are dealt into
    ranges of ``order`` (nulls first), each range adds up its own, and the
    driver adds up one number for each range. Rows that are equal in ``order``
    stay next to each other in any order. The rows are checkpointed: ranges are
    drawn from a sample, so a repeated computation could cut them elsewhere.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = StructType(rows.schema.fields).add("range", "integer").add("before", "long")
    placed = ranged.withColumn("range", F.spark_partition_id()).mapInArrow(_totals, schema).checkpoint()
    sums = sorted(tuple(r) for r in placed.groupBy("range").agg(F.sum("weight")).collect())
    ends = list(accumulate((n for _, n in sums), initial=0))
    ahead = rows.sparkSession.createDataFrame([(part, n) for (part, _), n in zip(sums, ends)], "range int, ahead long")
    placed = placed.join(F.broadcast(ahead), "range").withColumn("before", F.col("before") + F.col("ahead"))
    return placed.drop("range", "ahead"), ends[-1]
