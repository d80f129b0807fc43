"""Packing documents into training sequences, with similar documents side by side.

Each document is a vector of hashed token counts, projected to four dimensions.
A Hilbert curve through that space gives it one key, so documents with near
keys have much of their vocabulary in common. Documents are laid end to end in
the order of their keys, and this line of tokens is cut into sequences.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslog.llm.ordering import total_before
from corpuslog.session import scratch_path

DIMENSIONS = 4
#: Bits of a coordinate; a key has DIMENSIONS * BITS.
BITS = 15
#: Entries of a document vector before it is projected.
BUCKETS = 4096
#: Tokens that are cut and returned at once.
BATCH_TOKENS = 1 << 21

#: How this family of tokenizers splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _letters() -> dict[str, int]:
    """The byte behind each character of a vocabulary: printable ones stand for themselves, the rest follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


@lru_cache(maxsize=1)
def byte_encoding(definition: str):
    """The byte-level BPE of a tokenizers file as an encoder that gives the same ids several times as fast."""
    import tiktoken

    made = json.loads(definition)
    vocabulary, merges = made["model"]["vocab"], made["model"]["merges"]
    ids = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if made["normalizer"] or ids != sorted(ids):
        raise ValueError("needs a byte-level BPE without a normaliser whose ids follow the order of its merges")
    special = {t["content"]: t["id"] for t in made["added_tokens"]}
    letters = _letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point on the Hilbert curve through a grid of 2**bits steps a side; one row a point."""
    axes = [a.copy() for a in points.astype(np.int64).T]
    for bit in range(bits - 1, 0, -1):
        q, low = 1 << bit, (1 << bit) - 1
        for i, axis in enumerate(axes):
            far = (axis & q) != 0
            swap = np.where(far, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(far, low, swap)
            if i:
                axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros(len(points), dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << bit), (1 << bit) - 1, 0)
    keys = np.zeros(len(points), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> bit) & 1
    return keys


@lru_cache(maxsize=1)
def _projection(tokens: int, seed: int) -> np.ndarray:
    """For each token the sign and bucket that it is hashed to, already projected."""
    rng = np.random.default_rng(seed)
    buckets = rng.standard_normal((BUCKETS, DIMENSIONS), dtype=np.float32)
    return buckets[rng.integers(0, BUCKETS, tokens)] * rng.choice(np.float32([-1, 1]), (tokens, 1))


def _encode(definition, end_id: int, seed: int, batches):
    encoding = byte_encoding(definition.value)
    width = np.uint16 if encoding.max_token_value < 1 << 16 else np.uint32
    table = _projection(encoding.max_token_value + 1, seed)
    for batch in batches:
        ids, counts, places = [], [], np.zeros((batch.num_rows, DIMENSIONS))
        for row, text in enumerate(batch["text"]):
            found = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), np.uint32(end_id)).astype(width)
            places[row] = table[found].mean(axis=0, dtype=np.float64)
            ids.append(found.tobytes())
            counts.append(len(found))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(places.tolist(), pa.list_(pa.float64()))],
                                         ["doc_id", "tokens", "ids", "place"])


def _keys(mean: list[float], spread: list[float], batches):
    for batch in batches:
        places = np.array(batch["place"].to_pylist(), dtype=np.float64).reshape(-1, DIMENSIONS)
        # A bell curve spread evenly over the side of the grid.
        even = 1 / (1 + np.exp(-1.7 * (places - mean) / spread))
        keys = hilbert_keys(np.minimum(even * (1 << BITS), (1 << BITS) - 1), BITS)
        yield pa.RecordBatch.from_arrays([batch["row"], batch["weight"], pa.array(keys)], ["row", "weight", "key"])


def sequence_bounds(total: int, size: int) -> tuple[int, list[int]]:
    """Full sequences in a line of ``total`` tokens, and where the ones after them begin and end.

    What does not fill a sequence is cut into ones whose lengths are different
    powers of two, which need no padding either.
    """
    full, bounds = total // size, [total // size * size]
    for bit in range(size.bit_length(), -1, -1):
        if (total % size) >> bit & 1:
            bounds.append(bounds[-1] + (1 << bit))
    return full, bounds


def _cut(size: int, total: int, width: str, batches) -> Iterator[pa.RecordBatch]:
    full, bounds = sequence_bounds(total, size)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def packed(pieces):
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names)

    for batch in batches:
        pieces, held = [], 0
        for doc_id, before, raw in zip(*(batch[c] for c in ("doc_id", "before", "ids"))):
            doc_id, before = doc_id.as_py(), before.as_py()
            ids = np.frombuffer(raw.as_buffer(), width).astype("<u4")
            start = 0
            while start < len(ids):
                at = before + start
                sequence, begin, end = at // size, at // size * size, at // size * size + size
                if sequence >= full:
                    k = int(np.searchsorted(bounds, at, "right")) - 1
                    sequence, begin, end = full + k, bounds[k], bounds[k + 1]
                piece = ids[start:start + end - at]
                pieces.append((doc_id, start, len(piece), piece.tobytes(), len(ids), sequence, at - begin))
                start, held = start + len(piece), held + len(piece)
                if held >= BATCH_TOKENS:
                    yield packed(pieces)
                    pieces, held = [], 0
        if pieces:
            yield packed(pieces)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 0, seed: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of at most ``size`` tokens that hold every token of ``docs`` once, without padding.

    ``tokenizer_file`` is a byte-level BPE of the tokenizers library; strings of
    its special tokens count as those tokens. Each document ends with
    ``end_id``. A null text is empty, so its document is that one token.
    Repeated rows are packed as often as they occur, next to each other.

    Returns one row for each piece of a document: doc_id, start (tokens of the
    document before it), length, ids (unsigned 32-bit, little-endian),
    doc_tokens, sequence_id and offset (in the sequence). Sequences are full
    but for the last few, whose lengths are powers of two. An empty table gives
    no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = spark.sparkContext.broadcast(definition)
    store = scratch_path(spark, "packing")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .mapInArrow(lambda b: _encode(shared, end_id, seed, b), "doc_id long, tokens long, ids binary, place array<double>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(store))
    stored = spark.read.parquet(store)
    axes = [F.col("place")[i] for i in range(DIMENSIONS)]
    found = stored.agg(*(F.avg(a) for a in axes), *(F.stddev_pop(a) for a in axes)).first()
    mean, spread = [x or 0.0 for x in found[:DIMENSIONS]], [x or 1.0 for x in found[DIMENSIONS:]]
    keyed = stored.select("row", F.col("tokens").alias("weight"), "place").mapInArrow(lambda b: _keys(mean, spread, b), "row long, weight long, key long")
    placed, total = total_before(keyed, "key", "row")
    width = "<u2" if byte_encoding(definition).max_token_value < 1 << 16 else "<u4"
    return stored.select("row", "doc_id", "ids").join(placed.select("row", "before"), "row").select("doc_id", "before", "ids").mapInArrow(
        lambda b: _cut(size, total, width, b),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
