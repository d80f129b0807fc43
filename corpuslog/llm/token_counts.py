"""Token counts of documents, kept in a cache by content."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.llm.packing import byte_encoding
from corpuslog.session import path_exists

#: Pieces of text whose counts a worker remembers at most.
REMEMBERED = 400_000
#: Text that is split at once; a single longer text is still split whole.
SPLIT_BYTES = 8 << 20

#: A single space between two other characters always begins a new token.
_PIECES = re.compile(r"(?<=\S) (?=\S)")
#: Texts with white space other than line ends and single spaces inside them.
_UNEVEN = "  | \\n|\\n |^ | $|[\t\r\v\f\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


class _PieceCounts(dict):
    """Tokens by piece of text; a piece begins with the space that parted it from the one before."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self.encode(piece)
        if len(piece) < 64:
            self[piece] = count
        return count


def text_counter(definition: str) -> Callable[[pa.Array], np.ndarray]:
    """A function that counts the tokens of texts as the byte-level BPE ``definition`` gives them; null has none.

    Texts are split at single spaces, and each distinct piece of a batch is encoded once.
    """
    from tokenizers import Tokenizer

    tokenizer, quick = Tokenizer.from_str(definition), byte_encoding(definition)
    # Without special tokens, a pattern that matches nothing.
    special = re.compile("|".join(map(re.escape, quick.special_tokens_set)) or r"(?!)").search

    def encode(piece: str) -> int:
        # Long pieces go to the tokenizer itself, whose time grows in proportion to them.
        if len(piece) < 64 and not special(piece):
            return len(quick.encode_ordinary(piece))
        return len(tokenizer.encode(piece, add_special_tokens=False).ids)

    known = _PieceCounts(encode)

    def uneven(text: str) -> int:
        first, *rest = _PIECES.split(text)
        return encode(first) + sum(known[" " + piece] for piece in rest)

    def even(texts: pa.Array) -> np.ndarray:
        pieces = pc.split_pattern(texts, " ")
        firsts = pieces.offsets.to_numpy()[:-1] - pieces.offsets[0].as_py()
        coded = pieces.flatten().dictionary_encode()
        each = np.array([known[" " + piece] for piece in coded.dictionary.to_pylist()], dtype=np.int64)[coded.indices.to_numpy()]
        each[firsts] = [encode(piece) for piece in coded.take(pa.array(firsts)).to_pylist()]
        return np.add.reduceat(each, firsts)

    def count(texts: pa.Array) -> np.ndarray:
        texts = pc.fill_null(texts, "")
        out = np.zeros(len(texts), dtype=np.int64)
        spaced = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(spaced):
            out[i] = uneven(texts[i].as_py())
        plain = np.flatnonzero(~spaced)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)[plain], dtype=np.int64)
        for rows in np.split(plain, np.flatnonzero(np.diff(ends // SPLIT_BYTES)) + 1):
            if len(rows):
                out[rows] = even(texts.take(pa.array(rows)))
        return out

    return count


def _encode(definition, batches):
    count = text_counter(definition.value)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(count(batch["text"]))], ["digest", "n_tokens"])


def tokens_of(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of ``text``, for jobs that need it once; see :func:`count_tokens` for the tokenizer."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    counters: list = []

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not counters:
            counters.append(text_counter(definition.value))
        return pa.array(counters[0](texts))

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every document, encoding only contents that ``cache`` doesn't hold yet.

    ``tokenizer_file`` is a byte-level BPE of the tokenizers library without a
    normaliser; ``cache`` is a folder of Parquet files that this job appends
    to. Entries are keyed by a digest of the tokenizer file and one of the
    text, so copies are encoded once and a changed tokenizer starts anew.

    Returns doc_id, n_bytes and n_tokens. A null text counts as empty.
    Repeated rows give repeated results. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    digests = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                           F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("doc_id", "text").alias("member"))

    def stored() -> DataFrame:
        return (spark.read.schema("tokenizer string, digest binary, n_tokens long").parquet(cache)
                .where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    missing = digests.groupBy("digest").agg(F.min("member").alias("member"))
    if path_exists(spark, cache):
        missing = missing.join(stored(), "digest", "left_anti")
    shared = spark.sparkContext.broadcast(definition)
    (texts.select(F.xxhash64("doc_id", "text").alias("member"), "text").join(missing, "member").select("digest", "text")
     .mapInArrow(lambda batches: _encode(shared, batches), "digest binary, n_tokens long")
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache))
    return digests.join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens")
