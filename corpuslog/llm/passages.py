"""Removal of word passages that an earlier document already holds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corpuslog.llm import exchange, textscan

NO_ID = np.iinfo(np.int64).max
SENT = "chunk int, range int, hashes binary, marks binary"
ANSWERED = "chunk int, range int, answer binary, memo binary"


def _chunk(table: pa.Table) -> pa.Table:
    # The rows of a chunk arrive in any order, but marks by word position need one.
    return table.combine_chunks().sort_by([("id", "ascending"), ("text", "ascending")])


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _windows(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the window at each word, and whether it lies in one document."""
    hashes = textscan.window_hashes(words, size)
    return hashes, rows[:len(hashes)] == rows[size - 1:] if len(hashes) else np.zeros(0, bool)


class _Blocks:
    """A chunk's distinct rolling blocks, as its first list."""

    def __init__(self, words: np.ndarray, rows: np.ndarray, size: int, width: int):
        hashes, whole = _windows(words, rows, size)
        self.at = np.flatnonzero(whole)
        keys = hashes[self.at] >> np.uint64(64 - width)
        order = np.argsort(keys)
        first = exchange.runs(keys[order])
        self.keys = keys[order][first]
        self.order, self.first = order, first
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        self.fixed = place[self.at] % size == 0

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Per distinct block: whether it stands at a fixed place, and whether it occurs twice."""
        if not len(self.keys):
            return np.zeros(0, bool), np.zeros(0, bool)
        counts = np.diff(np.append(self.first, len(self.order)))
        return np.logical_or.reduceat(self.fixed[self.order], self.first), counts > 1

    def places(self, chosen: np.ndarray) -> np.ndarray:
        """Words at which a chosen distinct block begins."""
        counts = np.diff(np.append(self.first, len(self.order)))
        return self.at[self.order[np.repeat(chosen, counts)]]


def _rows(chunk: int, cuts: np.ndarray, keys: np.ndarray, marks) -> pa.Table:
    used = [i for i in range(len(cuts) - 1) if cuts[i] < cuts[i + 1]]
    return pa.table({
        "chunk": pa.array([chunk] * len(used), pa.int32()),
        "range": pa.array(used, pa.int32()),
        "hashes": pa.array([exchange.pack(keys[cuts[i]:cuts[i + 1]]) for i in used], pa.binary()),
        "marks": pa.array([marks(cuts[i], cuts[i + 1]) for i in used], pa.binary()),
    })


def _send_blocks(size: int, width: int, ranges: int, table: pa.Table) -> pa.Table:
    table = _chunk(table)
    words, rows = textscan.word_hashes(*textscan.column_bytes(table["text"]))
    blocks = _Blocks(words, rows, size, width)
    fixed, twice = blocks.marks()
    cuts = exchange.bounds(blocks.keys, ranges, width)
    return _rows(table["chunk"][0].as_py(), cuts, blocks.keys,
                 lambda a, b: exchange.bit_bytes(np.concatenate([fixed[a:b], twice[a:b]])))


def _answer(table: pa.Table, judge) -> pa.Table:
    """Answers each row of a range: ``judge`` gets all hashes in order with the run starts."""
    asked = [i for i, h in enumerate(table["hashes"].to_pylist()) if h is not None]
    lists = [exchange.unpack(table["hashes"][i].as_py()) for i in asked]
    answer = [None] * len(table)
    if lists:
        hashes = np.concatenate(lists)
        order = np.argsort(hashes)
        marks = [table["marks"][i].as_py() for i in asked]
        said = judge(order, exchange.runs(hashes[order]), marks, [len(x) for x in lists])
        ends = np.cumsum([len(x) for x in lists])
        for i, part in zip(asked, np.split(said, ends[:-1])):
            answer[i] = exchange.bit_bytes(part)
    memo = [m if h is None else None for h, m in zip(table["hashes"].to_pylist(), table["marks"].to_pylist())]
    return pa.table({"chunk": table["chunk"], "range": table["range"],
                     "answer": pa.array(answer, pa.binary()), "memo": pa.array(memo, pa.binary())})


def _spread(order: np.ndarray, first: np.ndarray, per_run: np.ndarray) -> np.ndarray:
    out = np.empty(len(order), dtype=per_run.dtype)
    out[order] = np.repeat(per_run, np.diff(np.append(first, len(order))))
    return out


def _judge_blocks(order, first, marks, sizes):
    both = [exchange.bits(m, 2 * n) for m, n in zip(marks, sizes)]
    fixed = np.concatenate([b[:n] for b, n in zip(both, sizes)])[order]
    twice = np.concatenate([b[n:] for b, n in zip(both, sizes)])[order]
    repeated = (np.diff(np.append(first, len(order))) > 1) | np.logical_or.reduceat(twice, first)
    return _spread(order, first, repeated & np.logical_or.reduceat(fixed, first))


def _judge_windows(order, first, marks, sizes):
    ids = np.concatenate([np.frombuffer(m, np.int64) for m in marks])
    least = np.minimum.reduceat(ids[order], first)
    return _spread(order, first, least) < ids


class _Candidates:
    """A chunk's distinct windows around repeated blocks, as its second list."""

    def __init__(self, words, rows, ids, window, candidate: np.ndarray):
        self.at = np.flatnonzero(candidate)
        hashes, _ = _windows(words, rows, window)
        hashes, self.ids = hashes[self.at], ids[rows[self.at]]
        self.order = np.argsort(hashes)
        self.first = exchange.runs(hashes[self.order])
        self.keys = hashes[self.order][self.first]
        self.least = np.minimum.reduceat(self.ids[self.order], self.first) if len(self.first) else self.ids

    def repeats(self, earlier_elsewhere: np.ndarray) -> np.ndarray:
        """Words at which a window begins that an earlier document holds."""
        least = np.where(earlier_elsewhere, np.iinfo(np.int64).min, self.least)
        return self.at[_spread(self.order, self.first, least) < self.ids]


def _send_windows(window: int, size: int, width: int, ranges: int, table: pa.Table, replies: pa.Table) -> pa.Table:
    table = _chunk(table)
    words, rows = textscan.word_hashes(*textscan.column_bytes(table["text"]))
    blocks = _Blocks(words, rows, size, width)
    hit = blocks.places(exchange.answers(replies, exchange.bounds(blocks.keys, ranges, width)))
    # A window can only repeat if it holds a repeated block: it begins up to window - size words before.
    _, whole = _windows(words, rows, window)
    back = np.maximum(hit - (window - size), 0)
    edges = np.bincount(back, minlength=len(words) + 2) - np.bincount(hit + 1, minlength=len(words) + 2)
    candidate = (np.cumsum(edges)[:len(whole)] > 0) & whole
    found = _Candidates(words, rows, _ids(table), window, candidate)
    cuts = exchange.bounds(found.keys, ranges, 64)
    chunk = table["chunk"][0].as_py()
    memo = pa.table({"chunk": pa.array([chunk], pa.int32()), "range": pa.array([chunk % ranges], pa.int32()),
                     "hashes": pa.array([None], pa.binary()), "marks": pa.array([exchange.bit_bytes(candidate)], pa.binary())})
    return pa.concat_tables([memo, _rows(chunk, cuts, found.keys, lambda a, b: found.least[a:b].tobytes())])


def _remove(window: int, ranges: int, table: pa.Table, replies: pa.Table, layout: bool = False) -> pa.Table:
    table = _chunk(table)
    data, offsets = textscan.column_bytes(table["text"])
    words, rows = textscan.word_hashes(data, offsets)
    _, whole = _windows(words, rows, window)
    memo = replies.filter(replies["memo"].is_valid())["memo"][0].as_py()
    found = _Candidates(words, rows, _ids(table), window, exchange.bits(memo, len(whole)))
    told = exchange.answers(replies.filter(replies["answer"].is_valid()), exchange.bounds(found.keys, ranges, 64))
    removed = textscan.cover(found.repeats(told), window, len(words))
    count = lambda marks: np.bincount(rows, weights=marks, minlength=len(table)).astype(np.int64)
    write = textscan.cut_words if layout else textscan.keep_words
    out = {"doc_id": table["id"], "n_words": count(None), "n_removed": count(removed),
           "text": write(data, offsets, textscan.SPACE_SEPARATED, ~removed).cast(pa.string())}
    return pa.table(out | ({"carried": table["carried"]} if "carried" in table.column_names else {}))


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                             layout: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every document without the words of passages that a document with a smaller id holds.

    Words are runs of characters other than ASCII white space. Each word
    covered by ``window`` consecutive words that also stand in a document with
    a smaller id is removed; passages are judged on the input texts.

    Each document's non-overlapping blocks of ``(window + 1) // 2`` words are
    the index and all its rolling blocks are the probes: any window holds one
    whole block of each document it stands in. Only windows around blocks that
    were found again are compared in full, and runs of them make up the
    longest repeats.

    Returns doc_id, n_words, n_removed and text, the kept words with one space
    between neighbours. With ``layout``, text keeps its white space, and only
    what follows a removed word goes with it. A null or empty text has no words
    and gives an empty text. Rows with one id count as one document and are not
    removed for each other; a null id counts as larger than any other. The
    columns named in ``carry`` are returned as a struct, ``carried``; others
    are ignored.
    """
    texts, total = exchange.deal(docs, id_col, text_col, carry)
    carried = f", carried {texts.schema['carried'].dataType.simpleString()}" if carry else ""
    size, ranges = (window + 1) // 2, exchange.ranges(total)
    width = min(64, max(32, total.bit_length() + 12))
    by_chunk = texts.groupBy("chunk")
    known = (by_chunk.applyInArrow(lambda t: _send_blocks(size, width, ranges, t), SENT)
             .groupBy("range").applyInArrow(lambda t: _answer(t, _judge_blocks), ANSWERED))
    later = (by_chunk.cogroup(known.groupBy("chunk"))
             .applyInArrow(lambda t, replies: _send_windows(window, size, width, ranges, t, replies), SENT)
             .groupBy("range").applyInArrow(lambda t: _answer(t, _judge_windows), ANSWERED))
    return by_chunk.cogroup(later.groupBy("chunk")).applyInArrow(
        lambda t, replies: _remove(window, ranges, t, replies, layout),
        f"doc_id long, n_words long, n_removed long, text string{carried}")
