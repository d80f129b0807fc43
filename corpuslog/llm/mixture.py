"""Mixing the sources of a corpus to target weights, down a tree of groups."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents that share one slot of the seeded order, on average, in the largest leaf.
SLOT_DOCUMENTS = 2000


def share_out(budget: float, wants: Mapping[str, float], room: Mapping[str, float]) -> dict[str, float]:
    """``budget`` split by weight, where what a full child can't take goes to its siblings."""
    got, open_ = dict.fromkeys(wants, 0.0), {c for c in wants if wants[c] > 0}
    while open_ and budget > 1e-9:
        total = sum(wants[c] for c in open_)
        full = {c for c in open_ if budget * wants[c] / total >= room[c]}
        if not full:
            return got | {c: budget * wants[c] / total for c in open_}
        for c in full:
            got[c] = room[c]
        budget -= sum(room[c] for c in full)
        open_ -= full
    return got


def leaf_budgets(budget: float, tokens: Mapping[tuple, float], weights: Mapping[tuple, float], max_epochs: int) -> dict[tuple, float]:
    """Tokens to take from each leaf.

    ``tokens`` has what each leaf holds, by its path; ``weights`` the weights
    of nodes among their siblings, by path, 1 where none is given. A node has
    room for ``max_epochs`` times what is below it, so a shortage is made up
    by siblings first and reaches an ancestor only when they are full.
    """
    out: dict[tuple, float] = {}

    def descend(path: tuple, budget: float, below: Mapping[tuple, float]) -> None:
        if path in below:
            out[path] = budget
            return
        children: dict[tuple, dict[tuple, float]] = {}
        for leaf, n in below.items():
            children.setdefault(leaf[:len(path) + 1], {})[leaf] = n
        room = {child: sum(leaves.values()) * max_epochs for child, leaves in children.items()}
        for child, part in share_out(budget, {c: weights.get(c, 1.0) for c in children}, room).items():
            descend(child, part, children[child])

    descend((), budget, tokens)
    return out


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], share: float, max_epochs: int = 4,
                seed: int = 0, tokens: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of a mixture that holds ``share`` times the tokens of ``docs``, by target weights.

    ``levels`` names the tree's levels from the top, each a column of ``docs``
    as text; null is a value of its own. ``tokens`` counts a document's tokens;
    by default, four bytes of text are one. Each leaf is read in epochs, each
    in an order of its own drawn from ``seed``: whole ones while its budget
    lasts, then the documents up to the one that reaches the budget. So a leaf
    is exceeded by less than one document. Rows that share an id go together.

    Returns the columns of ``docs`` and epoch, from 0 (a column of that name is
    replaced). Documents with no tokens come along with their neighbours. The
    tree is worked out on the driver, which gets one row for each leaf.
    """
    spark = docs.sparkSession
    count = F.coalesce(F.ceil(F.octet_length(text_col) / 4) if tokens is None else tokens, F.lit(0)).cast("long")
    path = F.to_json(F.array(*(c.cast("string") for c in levels.values())), {"ignoreNullFields": "false"})
    sized = docs.select(path.alias("leaf"), F.array(*(c.cast("string") for c in levels.values())).alias("path"), F.col(id_col).alias("id"), count.alias("tokens"))
    held = sized.groupBy("leaf").agg(F.first("path").alias("path"), F.sum("tokens").alias("tokens"), F.count("*").alias("documents")).collect()
    names = {tuple(r.path): r.leaf for r in held}
    totals = {tuple(r.path): r.tokens for r in held}
    budgets = leaf_budgets(share * sum(totals.values()), totals, weights, max_epochs)
    plan = [(names[p], min(max_epochs, int(b // totals[p])), float(b % totals[p])) for p, b in budgets.items() if totals[p] and b > 0]
    slots = max(1, math.ceil(max((r.documents for r in held), default=1) / SLOT_DOCUMENTS))

    def place(identity: Column, epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, identity)

    leaves = F.broadcast(spark.createDataFrame(plan, "leaf string, whole int, rest double"))
    last = (sized.join(leaves, "leaf").where("rest > 0").withColumn("place", place(F.col("id"), F.col("whole")))
            .withColumn("slot", F.floor(F.col("place") / F.lit(2.0**64 / slots))))
    # First the slot in which a leaf's budget ends, from sums by slot; then the document, within that slot.
    by_slot = Window.partitionBy("leaf").orderBy("slot")
    ends = (last.groupBy("leaf", "slot", "rest").agg(F.sum("tokens").alias("tokens"))
            .withColumn("before", F.sum("tokens").over(by_slot) - F.col("tokens"))
            .where("before < rest AND before + tokens >= rest").select("leaf", "slot", "before"))
    within = Window.partitionBy("leaf").orderBy("place")
    cuts = (last.join(F.broadcast(ends), ["leaf", "slot"])
            .withColumn("before", F.col("before") + F.sum("tokens").over(within.rangeBetween(Window.unboundedPreceding, 0))
                        - F.sum("tokens").over(Window.partitionBy("leaf", "place")))
            .where("before < rest").groupBy("leaf").agg(F.max("place").alias("cut")).collect())
    cut = {r.leaf: r.cut for r in cuts}
    final = F.broadcast(spark.createDataFrame([(leaf, whole, cut.get(leaf)) for leaf, whole, _ in plan], "leaf string, whole int, cut long"))
    rows = docs.select(F.struct("*").alias("doc"), path.alias("leaf"), F.col(id_col).alias("id")).join(final, "leaf")
    epochs = F.col("whole") + F.when(place(F.col("id"), F.col("whole")) <= F.col("cut"), 1).otherwise(0)
    return (rows.where(epochs > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
            .select(*(F.col("doc").getField(c).alias(c) for c in docs.columns if c != "epoch"), "epoch"))
