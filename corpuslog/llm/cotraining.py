"""Document quality from two views that teach each other: the text, and what is known about the page."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslog.llm import textscan
from corpuslog.session import scratch_path

KINDS, META_CELLS = 16, 256
#: Log odds are counted in bins of this width, from -30 to 30; a view is sure of a document from odds of 2 on.
BIN, SURE = 0.05, 2.0


def _byte_kinds() -> np.ndarray:
    """Sixteen kinds of bytes: letters by case, digits, spaces, line ends, common punctuation, the rest."""
    kinds = np.full(256, 15, dtype=np.uint8)
    groups = (b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"AEIOUBCDFGHJKLMNPQRSTVWXYZ", b"0123456789", b" ", b"\n\r", b"\t\x0b\x0c",
              b".", b",;:", b"!?", b"'\"()-", b"#*$%&", b"|<>[]{}\\", b"/@=_+~^`")
    for kind, members in enumerate(groups):
        kinds[list(members)] = kind
    kinds[0x80:] = 14
    return kinds


_KINDS = _byte_kinds()


def text_features(column) -> np.ndarray:
    """How often each kind of byte follows each other kind in every text, as square roots of shares."""
    data, offsets = textscan.column_bytes(column)
    out = np.zeros((len(offsets) - 1, KINDS * KINDS), dtype=np.float32)
    for first, last, part, cuts in textscan.slices(data, offsets):
        kinds = _KINDS[part].astype(np.int32)
        rows = np.repeat(np.arange(last - first, dtype=np.int32), np.diff(cuts))
        follows = rows[1:] == rows[:-1]
        cell = (rows[1:] * KINDS * KINDS + kinds[:-1] * KINDS + kinds[1:])[follows]
        out[first:last] = np.bincount(cell, minlength=(last - first) * KINDS * KINDS).reshape(-1, KINDS * KINDS)
    return np.sqrt(out / np.maximum(1, out.sum(axis=1, keepdims=True)))


def page_features(columns: list[pa.Array]) -> np.ndarray:
    """A hashed mark for each column's value; numbers count by their magnitude."""
    out = np.zeros((len(columns[0]), META_CELLS), dtype=np.float32)
    for k, column in enumerate(columns):
        for i, value in enumerate(column.to_pylist()):
            value = f"2^{int(abs(value)).bit_length()}" if isinstance(value, int | float) and value == value and abs(value) != float("inf") else value
            out[i, zlib.crc32(f"{k}={value}".encode()) % META_CELLS] = 1
    return out


#: Ridge penalty on all weights but the constant.
PENALTY = 0.1


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.diag(np.append(np.full(x.shape[1] - 1, PENALTY), 1e-3))
    for _ in range(12):
        p = _probability(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass(frozen=True)
class TwoViewModel:
    """Weights of both classifiers and of their calibrated combination (text, page, constant)."""

    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray


def _bins(odds: np.ndarray) -> np.ndarray:
    return ((np.clip(odds, -30, 30) + 30) / BIN).astype(np.int64)


def surest(counts: np.ndarray, bad: float, good: float) -> tuple[int, int, int, int]:
    """Last bin of the ``bad`` documents with the least odds, first bin of the ``good`` with the most, and the documents in either.

    Documents in one bin go together, so there can be more than asked for; bins in which the view isn't sure are left out.
    """
    least, most = np.cumsum(counts), np.cumsum(counts[::-1])[::-1]
    low = min(int(np.searchsorted(least, max(bad, 1))), int(_bins(np.array(-SURE))) - 1)
    high = max(int(np.flatnonzero(most >= max(good, 1)).max(initial=-1)), int(_bins(np.array(SURE))))
    return low, high, int(least[low]), int(most[high])


def _slopes(x: np.ndarray, y: np.ndarray, weight: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Second derivatives of the logistic loss with the first ones as last column, summed over weighted rows."""
    p = _probability(_odds(x, w))
    x = np.hstack([x, np.ones((len(x), 1))])
    return np.hstack([(x * (weight * p * (1 - p))[:, None]).T @ x, (x.T @ (weight * (p - y)))[:, None]])


def _lessons(views, teachers, students, chosen, weights) -> np.ndarray:
    """:func:`_slopes` of either view over the documents that the other is surest of, one below the other."""
    found = []
    for k in (0, 1):
        (low, high, _, _), (bad, good) = chosen[1 - k], weights[1 - k]
        bins = _bins(_odds(views[1 - k], teachers[1 - k]))
        used = (bins <= low) | (bins >= high)
        fine = bins[used] >= high
        found.append(_slopes(views[k][used], fine, np.where(fine, good, bad), students[k]))
    return np.vstack(found)


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    cells = lambda name, width: np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(-1, width)
    return cells("text", KINDS * KINDS) / 255.0, np.unpackbits(cells("page", META_CELLS // 8), axis=1).astype(np.float64)


def _total(rows: DataFrame, measure) -> np.ndarray:
    """The sum of a matrix that ``measure`` gives for a batch of both views, added up by line in Spark."""
    def partial(batches):
        total = None
        for b in batches:
            if len(b):
                found = measure(*_unpacked(b))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], ["line", "part"])

    def add(table: pa.Table) -> pa.Table:
        parts = np.frombuffer(b"".join(table["part"].to_pylist())).reshape(len(table), -1)
        return pa.table({"line": table["line"][:1], "part": pa.array([parts.sum(axis=0).tobytes()], pa.binary())})

    schema = "line int, part binary"
    found = rows.mapInArrow(partial, schema).groupBy("line").applyInArrow(add, schema).toArrow().sort_by("line")
    return np.frombuffer(b"".join(found["part"].to_pylist())).reshape(len(found), -1)


def co_train(text: np.ndarray, page: np.ndarray, label: np.ndarray, unlabelled: DataFrame, turns: int = 3, share: float = 0.1) -> TwoViewModel:
    """Learns from rows with labels (0 or 1) in two views, and from all ``unlabelled`` ones, packed as :func:`learn_quality` stores them.

    A fifth of the labelled rows is kept for calibration. In each turn, either
    view labels the documents that it is surest of for the other: ``share`` of
    all unlabelled ones in the first turn, twice that in the second and so on,
    good and bad in the proportion of the labels. Together they weigh as much
    as that share of the labelled rows, however large the corpus is. Without
    labels of both classes nothing can be learned, and the model finds all
    rows equally likely.
    """
    if len(np.unique(label)) < 2:
        return TwoViewModel(*(np.zeros(n + 1) for n in (text.shape[1], page.shape[1], 2)))
    apart = np.arange(len(label)) % 5 == 0
    taught = ~apart
    if len(np.unique(label[taught])) < 2 or len(np.unique(label[apart])) < 2:
        apart = taught = np.ones(len(label), dtype=bool)
    good, views = float(np.mean(label[taught])), (text, page)
    models = [_fit(v[taught], label[taught]) for v in views]
    size = unlabelled.count()
    for turn in range(1, turns + 1) if size else ():
        teachers, part = tuple(models), share * turn
        counts = _total(unlabelled, lambda *x: np.stack([
            np.bincount(_bins(_odds(v, w)), minlength=int(60 / BIN) + 2).astype(float) for v, w in zip(x, teachers)]))
        chosen = [surest(c, part * size * (1 - good), part * size * good) for c in counts]
        weights = [(part * np.count_nonzero(taught) * (1 - good) / max(bad, 1), part * np.count_nonzero(taught) * good / max(fine, 1))
                   for _, _, bad, fine in chosen]
        for _ in range(2):
            students = tuple(models)
            sums = np.split(_total(unlabelled, lambda *x: _lessons(x, teachers, students, chosen, weights)), [len(models[0])])
            for k, (v, w) in enumerate(zip(views, students)):
                both = sums[k] + _slopes(v[taught], label[taught], np.ones(np.count_nonzero(taught)), w)
                ridge = np.append(np.full(len(w) - 1, PENALTY), 1e-3)
                models[k] = w - np.linalg.solve(both[:, :-1] + np.diag(ridge), both[:, -1] + ridge * w)
    both = np.stack([_odds(v[apart], m) for v, m in zip(views, models)], axis=1)
    return TwoViewModel(*models, _fit(both, label[apart]))


def learn_quality(docs: DataFrame, page_cols: tuple[str, ...], label_col: str, labelled: int = 8000,
                  id_col: str = "doc_id", text_col: str = "text", labels: DataFrame | None = None) -> TwoViewModel:
    """A model from at most ``labelled`` documents with a label, those with the least hashes of their ids, and all without one.

    Labels are a column of ``docs`` or, if given, of the table ``labels``,
    which has the same ids. That table meets the documents' features, about 300
    bytes each, and never their texts. The features are stored once, and every
    turn reads them again. Columns that are not named are ignored. See
    :func:`co_train` for tables without labels.
    """
    spark = docs.sparkSession
    label = F.col(label_col).cast("int").alias("label")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), label if labels is None else F.lit(None).cast("int").alias("label"),
                       F.col(text_col).alias("text"), *(F.col(c).alias(f"page_{k}") for k, c in enumerate(page_cols)))

    def features(batches):
        for b in batches:
            text = np.rint(text_features(b["text"]) * 255).astype(np.uint8)
            page = np.packbits(page_features([b[f"page_{k}"] for k in range(len(page_cols))]).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([b["id"], b["label"], *(pa.array([r.tobytes() for r in x], pa.binary()) for x in (text, page))],
                                             ["id", "label", "text", "page"])

    schema = "id long, label int, text binary, page binary"
    packed = docs.mapInArrow(features, schema)
    if labels is not None:
        packed = packed.drop("label").join(labels.select(F.col(id_col).cast("long").alias("id"), label), "id", "left")
    store = scratch_path(spark, "page-features")
    packed.write.parquet(store)
    packed = spark.read.schema(schema).parquet(store)
    marked = packed.where("label IS NOT NULL")
    ids = marked.where("id IS NOT NULL").select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(labelled)
    found = marked.join(F.broadcast(ids), "id", "left_semi").toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    return co_train(*_unpacked(found), found["label"].to_numpy(), packed.where("label IS NULL").select("text", "page"))


def score_documents(docs: DataFrame, model: TwoViewModel, page_cols: tuple[str, ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text_score, page_score and score: each view's and the combined probability of good quality.

    Empty and null texts have no text features and are judged by the constant;
    null page values are values of their own. Repeated rows score alike.
    """
    def score(batches):
        for b in batches:
            text, page = _odds(text_features(b["text"]), model.text), _odds(page_features([b[c] for c in page_cols]), model.page)
            both = _odds(np.stack([text, page], axis=1), model.combined)
            yield pa.RecordBatch.from_arrays([b["doc_id"], *(pa.array(_probability(x)) for x in (text, page, both))],
                                             ["doc_id", "text_score", "page_score", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *page_cols).mapInArrow(
        score, "doc_id long, text_score double, page_score double, score double")
