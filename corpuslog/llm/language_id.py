"""Language identification by compression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Texts are compressed in blocks of this many bytes, so that long ones don't outgrow the dictionaries.
BLOCK_BYTES = 2048


def learn_dictionaries(labelled: DataFrame, documents: int = 150, dictionary_bytes: int = 110_000,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A raw-content dictionary for each language of ``labelled``.

    Each is fitted on a bounded sample: the ``documents`` texts of a language
    with the least hashes of their ids, evenly drawn on up to
    ``dictionary_bytes`` bytes.
    """
    # Only ids are ranked; the few chosen texts are fetched afterwards.
    labelled = labelled.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    chosen = (labelled.where("lang IS NOT NULL AND text IS NOT NULL")
              .select("lang", F.xxhash64("doc").alias("h"), "doc")
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("h")))
              .where(F.col("rank") <= documents).select("doc").distinct())
    rows = (labelled.join(F.broadcast(chosen), "doc")
            .select("lang", F.substring("text", 1, 8 * dictionary_bytes // documents).alias("text")).collect())
    out: dict[str, bytes] = {}
    for lang in sorted({r.lang for r in rows if r.lang is not None}):
        texts = sorted({r.text.lower().encode() for r in rows if r.lang == lang and r.text})
        size, left = dictionary_bytes, len(texts)
        parts = []
        for t in sorted(texts, key=len):
            part = t[:size // left]
            parts.append(part)
            size, left = size - len(part), left - 1
        out[lang] = b"\n".join(parts)
    return out


def _classify(shared, level: int, batches):
    import zstandard

    names = list(shared.value)
    coders = []
    for data in shared.value.values():
        known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=level)
        coders.append(zstandard.ZstdCompressor(dict_data=known, write_checksum=False, write_content_size=False).compress)
    for batch in batches:
        langs, scores = [], []
        for text in batch["text"].to_pylist():
            if not names or text is None or not any(map(str.isalpha, text)):
                langs.append(None)
                scores.append(0.0)
                continue
            data = text.lower().encode()
            blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = np.array([sum(len(code(b)) for b in blocks) for code in coders], dtype=float)
            best = int(sizes.argmin())
            langs.append(names[best])
            others = np.delete(sizes, best)
            scores.append(1 - sizes[best] / others.min() if len(others) else 1.0)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang", "margin"])


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.0, level: int = 6,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language whose dictionary compresses each whole text, in lower case, best.

    Returns doc_id, lang, margin (the share by which the next best language
    takes more bytes, 0 to 1) and accepted, which is false where the margin is
    below ``min_margin``. A text that is null or has no letters has a null
    lang and is not accepted. Ties go to the first language by name. Repeated
    rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(lambda batches: _classify(shared, level, batches), "doc_id long, lang string, margin double")
            .withColumn("accepted", F.col("lang").isNotNull() & (F.col("margin") >= min_margin)))
