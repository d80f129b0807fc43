"""Groups of documents that share most of their word shingles."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslog.llm import exchange, textscan
from corpuslog.llm.components import connected_components
from corpuslog.session import release_shuffles

BITMAP_BITS = 512
#: Least hashes that make up one key, and the chance allowed for two linked documents to share no key.
KEY_HASHES, MISS_CHANCE = 3, 1e-12
TILE_ROWS = 1 << 17
#: Documents of a cluster whose texts are compared in one task, and how many of them visit all its blocks.
BLOCK_ROWS, VISITORS = 256, 16

_multipliers = np.random.default_rng(7).integers(1, 2**62, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def key_count(percent: int) -> int:
    """Keys per document, by which documents at the threshold meet but for ``MISS_CHANCE``."""
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-(percent / 100) ** KEY_HASHES))


def shingle_sets(texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in rising order, joined, and where each text's begin."""
    hashes, rows = textscan.word_hashes(*textscan.column_bytes(texts), lower=True)
    count = len(texts)
    lengths = np.bincount(rows, minlength=count)
    begin = np.append(0, np.cumsum(lengths))
    shingles = textscan.window_hashes(hashes, words)
    out, sizes = [], np.zeros(count, dtype=np.int64)
    for i in np.flatnonzero(lengths).tolist():
        a, b = begin[i], begin[i + 1]
        own = np.sort(shingles[a:b - words + 1]) if b - a >= words else textscan.window_hashes(hashes[a:b], b - a) + np.uint64(b - a)
        own = own[exchange.runs(own)]
        sizes[i] = len(own)
        out.append(own)
    return np.concatenate(out) if out else np.zeros(0, np.uint64), np.append(0, np.cumsum(sizes))


def _signatures(words: int, keys: int, batches):
    """Per document: set size, a hash of the set, its keys and its bitmap."""
    for batch in batches:
        shingles, begin = shingle_sets(batch["text"], words)
        sizes = np.diff(begin)
        some = np.flatnonzero(sizes)
        first = begin[some]
        content = np.zeros(len(sizes), dtype=np.uint64)
        found = np.zeros((len(sizes), keys), dtype=np.uint64)
        bitmap = np.zeros((len(sizes), BITMAP_BITS // 8), dtype=np.uint8)
        for lo, hi in _blocks(first, len(shingles)):
            part = shingles[first[lo]:first[hi] if hi < len(first) else None]
            starts, rows = first[lo:hi] - first[lo], some[lo:hi]
            content[rows] = np.add.reduceat(textscan.mix(part), starts)
            for k in range(keys):
                for m in _multipliers[k * KEY_HASHES:(k + 1) * KEY_HASHES]:
                    hashed = part * m
                    hashed ^= hashed >> np.uint64(32)
                    hashed *= m
                    found[rows, k] = textscan.mix(found[rows, k] + np.minimum.reduceat(hashed, starts))
            # Each bit tells whether the set has an odd number of shingles there.
            cell = np.repeat(np.arange(len(rows)), sizes[rows]) * BITMAP_BITS + (part >> np.uint64(55)).astype(np.int64)
            odd = np.bincount(cell, minlength=len(rows) * BITMAP_BITS) & 1
            bitmap[rows] = np.packbits(odd.astype(bool).reshape(len(rows), BITMAP_BITS), axis=1)
        binary = lambda x: pa.array([r.tobytes() for r in x], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["member"], pa.array(sizes), pa.array(content.view(np.int64)), binary(found), binary(bitmap)],
            ["id", "member", "size", "content", "keys", "bitmap"])


def _blocks(first: np.ndarray, total: int, size: int = 1 << 15):
    lo = 0
    while lo < len(first):
        hi = max(lo + 1, int(np.searchsorted(first, first[lo] + size)))
        yield lo, hi
        lo = hi


def possible(sizes_a, bits_a, sizes_b, bits_b, percent: int) -> np.ndarray:
    """Whether two sets can reach the threshold: unequal bits of the bitmaps bound their overlap from above."""
    apart = np.bitwise_count(bits_a ^ bits_b).sum(axis=-1).astype(np.int64)
    both = sizes_a + sizes_b
    return (100 * (both - apart) >= percent * (both + apart)) & (100 * np.minimum(sizes_a, sizes_b) >= percent * np.maximum(sizes_a, sizes_b))


def grow(count: int, linked) -> np.ndarray:
    """Component of each of ``count`` items, where ``linked(item, others)`` marks its links among others.

    An item is only compared with those that no component has taken yet.
    """
    label, left, name = np.full(count, -1), np.arange(count), 0
    while len(left):
        front, left = [left[0]], left[1:]
        while front:
            x = front.pop()
            label[x] = name
            if len(left):
                hit = linked(x, left)
                front.extend(left[hit].tolist())
                left = left[~hit]
        name += 1
    return label


def _tile(percent: int, table: pa.Table) -> pa.Table:
    """Candidate links between the documents that share a key, as stars."""
    key, member, size = (table[c].to_numpy() for c in ("key", "member", "size"))
    order = np.lexsort((member, size, key))
    key, member, size = key[order], member[order], size[order]
    bits = np.frombuffer(b"".join(table["bitmap"].to_pylist()), np.uint64).reshape(len(table), -1)[order]
    same_key = key[1:] == key[:-1]
    near = same_key & possible(size[1:], bits[1:], size[:-1], bits[:-1], percent)
    group = np.cumsum(np.append(0, ~near))
    first = exchange.runs(key)
    ends = np.append(first[1:], len(key))
    # Neighbours in size that can't be linked: look at all pairs of the tile within reach.
    for a, b in zip(first.tolist(), ends.tolist()):
        if b - a > 2 and group[b - 1] > group[a]:
            def linked(x, others):
                lo, hi = np.searchsorted(size[a:b][others], [size[a + x] * percent // 100, size[a + x] * 100 // percent + 1], "left")
                out = np.zeros(len(others), dtype=bool)
                band = a + others[lo:hi + 1]
                out[lo:hi + 1] = possible(size[a + x], bits[a + x], size[band], bits[band], percent)
                return out
            group[a:b] = len(key) + a + grow(b - a, linked)
    order = np.lexsort((member, group))
    starts = exchange.runs(group[order])
    least = np.repeat(member[order][starts], np.diff(np.append(starts, len(order))))
    out = least != member[order]
    return pa.table({"a": member[order][out], "b": least[out]})


def _verify(words: int, percent: int, table: pa.Table) -> pa.Table:
    """Exact components within each cell of candidates."""
    table = table.sort_by("cell")
    shingles, begin = shingle_sets(table["text"], words)
    sizes = np.diff(begin)
    cell = table["cell"].to_numpy()
    label = np.zeros(len(table), dtype=np.int64)
    for a, b in zip(exchange.runs(cell).tolist(), np.append(exchange.runs(cell)[1:], len(cell)).tolist()):
        def linked(x, others):
            own, n = shingles[begin[a + x]:begin[a + x + 1]], sizes[a + x]
            fits = 100 * np.minimum(sizes[a + others], n) >= percent * np.maximum(sizes[a + others], n)
            for k in np.flatnonzero(fits).tolist():
                other = shingles[begin[a + others[k]]:begin[a + others[k] + 1]]
                place = np.searchsorted(own, other)
                place[place == n] = 0
                common = int(np.count_nonzero(own[place] == other))
                fits[k] = 100 * common >= percent * (n + len(other) - common)
            return fits
        label[a:b] = a + grow(b - a, linked)
    ids = table["least_id"].combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
    order = np.lexsort((table["member"].to_numpy(), ids, label))
    starts = exchange.runs(label[order])
    first = np.empty(len(label), dtype=np.int64)
    first[order] = np.repeat(order[starts], np.diff(np.append(starts, len(order))))
    return pa.table({"member": table["member"], "component_id": table["least_id"].take(pa.array(first)), "first": table["member"].take(pa.array(first)),
                     "least_id": table["least_id"], "cluster": table["cluster"], "blocks": table["blocks"],
                     "text": pc.if_else(table["keep"], table["text"], pa.scalar(None, table["text"].type))})


def _own(count: str, salt: int) -> Column:
    """A number below ``count`` for each member, another one for each salt."""
    return F.pmod(F.xxhash64("member", F.lit(salt)), F.col(count))


def _all(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _groups(texts: DataFrame, members: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """Per member of a cluster the least id and the first member of its exact group.

    Large clusters are dealt into blocks, each compared in its own task. Some
    members visit all blocks and so join what is linked across them. What is
    still apart from a cluster's largest group is then compared with every
    block, so that no link is missed.
    """
    def compare(texts: DataFrame, cells: DataFrame, keep: Column) -> DataFrame:
        return (texts.select("member", "text").join(cells, "member")
                .select("member", "text", "least_id", "cluster", "blocks", F.explode("cells").alias("at"))
                .withColumn("cell", F.xxhash64("cluster", "at")).withColumn("keep", keep).drop("at")
                .groupBy(F.pmod("cell", F.lit(parts)).alias("part"))
                .applyInArrow(lambda t: _verify(words, percent, t),
                              "member long, component_id long, first long, least_id long, cluster long, blocks long, text string"))

    large = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("blocks > 1")
    placed = members.join(large, "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    visits = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("member", F.lit(1)), F.col("blocks") * BLOCK_ROWS) < VISITORS)
    cells = placed.withColumn("cells", F.when(visits, _all("blocks")).otherwise(F.array(_own("blocks", 0))))
    # Texts of large clusters are kept, so that comparing them again doesn't shuffle all others too.
    found = compare(texts, cells, (F.col("blocks") > 1) & (F.col("at") == _own("blocks", 0))).checkpoint()
    whole = found.where("blocks = 1").groupBy("member").agg(F.min("component_id").alias("component_id"), F.min("first").alias("first"))
    split = found.where("blocks > 1")
    if split.isEmpty():
        return whole

    dealt = split.select("member", "least_id", "cluster", "blocks").distinct()
    links = split.select(F.col("member").alias("a"), F.col("first").alias("b"))
    labelled = _labelled(dealt, links).checkpoint()
    apart = (labelled.groupBy("cluster", "label").count().groupBy("cluster")
             .agg(F.max(F.struct("count", "label")).alias("main"), F.sum("count").alias("count"))
             .select("cluster", F.col("main.label").alias("main"), F.ceil((F.col("count") - F.col("main.count")) / BLOCK_ROWS).alias("slices"))
             .where("slices > 0"))
    home = F.transform(_all("slices"), lambda k: F.xxhash64(_own("blocks", 0), k))
    away = F.transform(_all("blocks"), lambda k: F.xxhash64(k, _own("slices", 2)))
    again = (labelled.join(apart, "cluster")
             .withColumn("cells", F.when(F.col("label") != F.col("main"), F.array_union(home, away)).otherwise(home))
             .select("member", "least_id", "cluster", "blocks", "cells"))
    links = links.union(compare(split.where("text IS NOT NULL"), again, F.lit(False)).select("member", "first"))
    labelled = _labelled(dealt, links)
    least = (labelled.groupBy("label").agg(F.min(F.struct(F.col("least_id").isNull().alias("no_id"), "least_id", "member")).alias("x"))
             .select("label", F.col("x.least_id").alias("component_id"), F.col("x.member").alias("first")))
    return whole.union(labelled.join(least, "label").select("member", "component_id", "first"))


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the component that links give them, or their own name if there are none."""
    joined = connected_components(links)
    return members.join(joined, members.member == joined.node, "left").select(
        members["*"], F.coalesce("component", "member").alias("label"))


def _member(id_col: str, text_col: str) -> Column:
    """What names a row: rows with one id and text are the same."""
    return F.xxhash64(id_col, text_col)


def group_by_shingles(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    ASCII letters are lower-cased; words are runs of characters other than
    ASCII white space. A document's set is its distinct shingles of ``words``
    words, or its whole word sequence if that is shorter. Two documents are
    linked when they share at least ``percent`` % of the union of their sets.

    Documents with equal sets are one class. Classes meet in tiles, one for
    each key they share; in a tile, ordered by size, only those within a size
    band of each other are compared, through bitmaps whose unequal bits bound
    the overlap from above. What may be linked forms clusters, in which sorted
    shingle arrays are intersected exactly, block by block where a cluster is
    large. Keys are joint least hashes; two
    documents at the threshold share none with a chance below 1e-12.

    Returns doc_id, n_shingles and component_id, the least id that links lead
    to. A text without words, or null, has no shingles and is linked with
    nothing. A null id is returned as null and names no group unless all ids of
    the group are null. Other columns are ignored.
    """
    return _grouped(docs, words, percent, id_col, text_col).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_first(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exactly one row of each group of :func:`group_by_shingles`: one with the least id, or any if no row has an id.

    Rows that repeat an id and text are one, whatever their other columns say.
    Texts without words are only grouped with such repeats.
    """
    first = _grouped(docs, words, percent, id_col, text_col).where("size = 0 OR member = first").select("member").distinct()
    release_shuffles(docs.sparkSession)
    # Repeats go before the join, so that a row with many of them doesn't fill one task.
    single = docs.select(F.struct("*").alias("doc"), _member(id_col, text_col).alias("member")).dropDuplicates(["member"])
    return single.join(first, "member", "left_semi").select("doc.*")


def _grouped(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per row its id, member and size, and the least id and first member of its group."""
    keys = key_count(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), _member(id_col, text_col).alias("member"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(lambda batches: _signatures(words, keys, batches),
                              "id long, member long, size long, content long, keys binary, bitmap binary").checkpoint()
    classes = (signed.where("size > 0").groupBy("size", "content")
               .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), F.col("id").alias("least_id"), "member", "keys", "bitmap")).alias("x"))
               .select("size", "content", "x.*"))
    tiles = max(1, math.ceil(signed.count() * keys / TILE_ROWS))
    at = F.explode(F.sequence(F.lit(0), F.lit(keys - 1)))
    spread = (classes.select("member", "size", "bitmap", "keys", at.alias("k"))
              .select(F.xxhash64("k", F.substring("keys", F.col("k") * 8 + 1, F.lit(8))).alias("key"), "member", "size", "bitmap"))
    links = (spread.groupBy(F.pmod("key", F.lit(tiles)).alias("tile"))
             .applyInArrow(lambda t: _tile(percent, t.drop_columns([c for c in t.column_names if c == "tile"])), "a long, b long"))
    clusters = connected_components(links)
    members = clusters.join(classes.select("member", "least_id"), clusters.node == F.col("member")).select("member", "least_id", F.col("component").alias("cluster"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    verified = _groups(texts, members, words, percent, exchange.ranges(size))
    named = classes.join(verified, "member", "left").select(
        "size", "content", F.coalesce("component_id", "least_id").alias("component_id"), F.coalesce("first", "member").alias("first"))
    return signed.join(named, ["size", "content"], "left").select("id", "member", "size", "component_id", "first")
