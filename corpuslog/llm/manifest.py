"""A Merkle manifest of a table: one root for all rows, and for each row the proof that it belongs to it.

Every row is a leaf, the SHA-256 of its fields. The leaves of a group, such as
a language, form a tree with eight children to a node, and the groups' roots
form one more tree on top. A row is proven by the siblings on its way up: who
holds the root can check a single row without the rest of the table.

Trees are cut into superblocks of 4,096 neighbouring nodes. One pass reduces
each superblock to its node, and these few nodes are reduced in the same way.
Then leaves and the siblings above their superblock are cogrouped by
superblock, where the lower levels are rebuilt and proofs completed and folded
at once. A group may hold any share of the rows, as its superblocks spread
over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslog.llm.ordering import total_before

ARITY = 8
#: Groups up to which their list is broadcast.
FEW_GROUPS = 100_000

_OUTER = "tree long, pos long, size long, proof string, subroot string, root string"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of the fields in order, each ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def fold(node: str, proof: str) -> str:
    """The root that follows from a leaf and its proof.

    A proof has one part for each level, parted by spaces: the siblings, with
    ``*`` where the node itself belongs.
    """
    for level in proof.split():
        node = _hash(level.replace("*", node))
    return node


def _levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """All levels of a superblock, given its nodes and how many its tree has on their level."""
    levels = [nodes]
    while len(levels) <= height if size > ARITY**height else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def _proofs(nodes: list[str], size: int, height: int, above: str) -> list[str]:
    """Each node's proof, where ``above`` proves the superblock."""
    proofs = [above]
    for level in _levels(nodes, size, height)[-2::-1]:
        runs = [level[i - i % ARITY:i] + ["*"] + level[i + 1:i - i % ARITY + ARITY] for i in range(len(level))]
        proofs = [f"{''.join(run)} {proofs[i // ARITY]}" for i, run in enumerate(runs)]
    return proofs


def _reduce(height: int, block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("pos")
    tree, pos, size = (int(block[c].iloc[0]) for c in ("tree", "pos", "size"))
    top = _levels(block["node"].tolist(), size, height)[-1][0]
    return pd.DataFrame({"tree": [tree], "pos": [pos // ARITY**height], "size": [math.ceil(size / ARITY**height)], "node": [top]})


def _descend(height: int, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes, above = nodes.sort_values("pos"), outer.iloc[0]
    return nodes.assign(proof=_proofs(nodes["node"].tolist(), int(nodes["size"].iloc[0]), height, above["proof"]),
                        subroot=above["subroot"], root=above["root"])[["tree", "pos", "size", "proof", "subroot", "root"]]


def _prove(height: int, leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    leaves, above = leaves.sort_values("pos"), outer.iloc[0]
    proofs = _proofs(leaves["node"].tolist(), int(leaves["size"].iloc[0]), height, above["proof"])
    given = leaves["received"].where(leaves["received"].notna(), leaves["node"])
    folded = [fold(leaf, proof) for leaf, proof in zip(given, proofs)]
    return pd.DataFrame({"id": leaves["id"], "leaf": leaves["node"], "subroot": above["subroot"], "root": above["root"],
                         "proof": proofs, "folded_root": folded, "verified": [f == above["root"] for f in folded]})


def _blocks(nodes: DataFrame, height: int):
    return nodes.withColumn("block", F.expr(f"pos div {ARITY**height}")).groupBy("tree", "block")


def _upwards(nodes: DataFrame, largest: int, height: int) -> list[DataFrame]:
    """The given nodes, those of their superblocks, and so on up to one node for each tree."""
    levels = [nodes]
    while largest > 1:
        levels.append(_blocks(levels[-1], height).applyInPandas(lambda b: _reduce(height, b), "tree long, pos long, size long, node string").checkpoint())
        largest = math.ceil(largest / ARITY**height)
    return levels


def _downwards(levels: Sequence[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """Proofs of the nodes of the lowest level, given those of single nodes above the highest."""
    for nodes in reversed(levels):
        # A node of the level above is the superblock of the one below.
        above = outer.withColumnRenamed("pos", "block").groupBy("tree", "block")
        outer = _blocks(nodes, height).cogroup(above).applyInPandas(lambda n, a: _descend(height, n, a), _OUTER)
    return outer


def prove_rows(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), group: str = "lang",
               id_col: str = "doc_id", received: Mapping[str, str] | None = None, height: int = 4) -> DataFrame:
    """The manifest of ``docs`` and whether every row, as received, still belongs to it.

    ``columns`` go into a leaf in that order. Trees are formed by ``group`` as
    text, null first and then by bytes; within one, leaves stand by ``id_col``,
    a whole number. ``received`` names, for columns of which a copy came back,
    the column that holds that copy. A superblock is ``height`` levels high.

    Returns id, leaf, subroot (of its group), root, proof (see :func:`fold`),
    folded_root (from the leaf as received and the proof) and verified. Nulls
    are values of their own. Rows that share an id stand by their leaves, and
    repeated rows are leaves of their own. An empty table gives no rows. Other
    columns are ignored.
    """
    received = received or {}
    leaf = leaf_hash([F.col(c) for c in columns])
    copy = leaf_hash([F.col(received.get(c, c)) for c in columns]) if received else leaf
    leaves = (docs.select(F.col(group).cast("string").alias("name"), F.col(id_col).cast("long").alias("id"), leaf.alias("node"), copy.alias("received"))
              .withColumn("received", F.when(F.col("received") != F.col("node"), F.col("received"))).withColumn("weight", F.lit(1)).checkpoint())
    placed, _ = total_before(leaves, "name", "id", "node")
    trees = placed.groupBy("name").agg(F.min("before").alias("tree"), F.count("*").alias("size"), F.lit(1).alias("weight")).checkpoint()
    count, largest = trees.agg(F.count("*"), F.max("size")).first()
    listed = (F.broadcast(trees) if count <= FEW_GROUPS else trees).select(F.col("name").alias("its_name"), "tree", "size")
    nodes = placed.join(listed, F.col("name").eqNullSafe(F.col("its_name"))).select(
        "tree", (F.col("before") - F.col("tree")).alias("pos"), "size", "node", F.col("id").cast("string").alias("id"), "received")
    levels = _upwards(nodes, largest or 0, height)

    # The roots of the groups are the leaves of the tree on top.
    ranked, _ = total_before(trees, "tree")
    subroots = ranked.select("tree", "before").join(levels[-1].select("tree", "node"), "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("before").alias("pos"), F.lit(count).alias("size"), "node", F.col("tree").alias("below"))
    tops = _upwards(subroots, count, height)
    root = tops[-1].select("tree", "pos", "size", F.lit("").alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    proven = _downwards(tops[:-1], root, height).join(subroots.select("pos", "below", F.col("node").alias("own")), "pos")
    outer = proven.select(F.col("below").alias("tree"), F.lit(0).cast("long").alias("pos"), F.lit(1).cast("long").alias("size"), "proof",
                          F.col("own").alias("subroot"), "root")
    outer = _downwards(levels[1:-1], outer, height).withColumnRenamed("pos", "block")
    return _blocks(nodes, height).cogroup(outer.groupBy("tree", "block")).applyInPandas(
        lambda n, a: _prove(height, n, a), "id string, leaf string, subroot string, root string, proof string, folded_root string, verified boolean").withColumn(
        "id", F.col("id").cast("long"))
