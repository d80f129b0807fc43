"""Removal of long byte strings that stand anywhere else in the corpus.

Every string of ``length`` bytes names one anchor: its 32-byte gram with the
least hash. Neighbouring strings mostly name the same one, so a document is a
few stretches, each the union of the strings with one anchor. Equal strings
have equal anchors; all stretches of an anchor meet in one task:

* an anchor that occurs once holds nothing that repeats;
* if all stretches of an anchor are equal, all their strings repeat;
* stretches that differ are sorted into suffix arrays, where a string repeats
  if it shares ``length`` bytes with a neighbour;
* where very many differ, as around a common passage with other text next to
  it, each string goes by its own hash instead, so they spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from corpuslog.llm import exchange, suffixes, textscan

GRAM_BYTES = 32
#: Differing stretches are sorted in blocks of about this many bytes.
SHARD_BYTES = 1 << 19

#: From this many differing stretches on, the strings of an anchor are spread.
CROWD = 4096

ALONE, EQUAL, MIXED, CROWDED = 0, 1, 2, 3


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return values[:0]
    blocks = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[size - 1:size - 1 + n])


class _Stretches:
    """The stretches of a chunk: anchor and content hash, place, and strings begun in each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        gram = min(GRAM_BYTES, length)
        found = [np.zeros((4, 0), dtype=np.uint64)]
        for first, _, part, cuts in textscan.slices(data, offsets):
            if len(part) < length:
                continue
            prefix = textscan.prefix_hash(part)
            grams = textscan.gram_hashes(prefix, gram)
            placed = grams & np.uint64(0xFFFFFFFF00000000)
            placed |= np.arange(len(grams), dtype=np.uint64)
            least = sliding_least(placed, length - gram + 1)
            anchor = least.view(np.uint32)[::2].astype(np.int32)
            # Strings that cross the end of a text count for nothing.
            for cut in cuts[1:-1].tolist():
                anchor[max(0, cut - length + 1):cut] = -1
            start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            count = np.diff(np.append(start, len(anchor)))
            start, count = start[anchor[start] >= 0], count[anchor[start] >= 0]
            found.append(np.stack([
                # Anchors are least hashes; mixed again they fill all ranges evenly.
                textscan.mix(grams[anchor[start]]), textscan.range_hash(prefix, start, start + count - 1 + length),
                (start + offsets[first]).astype(np.uint64), count.astype(np.uint64)]))
        self.anchor, self.content, start, count = np.concatenate(found, axis=1)
        self.start, self.count = start.astype(np.int64), count.astype(np.int64)
        self.order = np.lexsort((self.content, self.anchor))
        self.first = exchange.runs(np.stack([self.anchor, self.content], 1)[self.order].view("V16").ravel()) if len(start) else self.order
        self.copies = np.diff(np.append(self.first, len(self.order)))
        #: One stretch for each distinct one, by anchor and content.
        self.distinct = self.order[self.first]
        #: Where each anchor begins among the distinct stretches, and how many it has.
        self.opens = exchange.runs(self.anchor[self.distinct])
        self.members = np.diff(np.append(self.opens, len(self.distinct)))


class _Strings:
    """The distinct strings of some of a chunk's distinct stretches, as hashes in rising order."""

    def __init__(self, data: np.ndarray, found: _Stretches, chosen: np.ndarray, length: int):
        at = found.distinct[chosen]
        self.counts = found.count[at]
        text = _joined(data, found.start[at], self.counts, length)
        # Each stretch's text is longer than its list of strings by length - 1.
        begin = np.arange(int(self.counts.sum())) + np.repeat(np.arange(len(at)) * (length - 1), self.counts)
        hashes = textscan.mix(textscan.all_gram_hashes(text, length)[begin])
        self.keys, self.inverse, times = np.unique(hashes, return_inverse=True, return_counts=True)
        copied = np.bincount(self.inverse, weights=np.repeat(found.copies[chosen] > 1, self.counts), minlength=len(self.keys))
        self.twice = (times > 1) | (copied > 0)

    def per_stretch(self, per_key: np.ndarray) -> list[np.ndarray]:
        return np.split(per_key[self.inverse], np.cumsum(self.counts)[:-1])


def _joined(data: np.ndarray, start: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The texts of stretches, one after the other."""
    return np.concatenate([data[:0], *(data[a:a + n - 1 + length] for a, n in zip(start.tolist(), counts.tolist()))])


def _row(chunk: int, part: int, **columns) -> dict:
    return {"chunk": chunk, "range": part} | {k: v.tobytes() if isinstance(v, np.ndarray) else v for k, v in columns.items()}


def _table(rows: list[dict], columns: tuple[str, ...]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(
        [("chunk", pa.int32()), ("range", pa.int32()), *((c, pa.binary()) for c in columns)]))


def _send_anchors(length: int, ranges: int, table: pa.Table) -> pa.Table:
    found = _Stretches(*textscan.column_bytes(table["text"]), length)
    if not len(found.opens):
        return _table([], ("anchors", "contents", "members", "twice"))
    first = found.distinct[found.opens]
    anchor, content, members = found.anchor[first], found.content[first], found.members.astype(np.int32)
    twice = np.logical_or.reduceat(found.copies > 1, found.opens)
    cuts = exchange.bounds(anchor, ranges, 64)
    chunk = table["chunk"][0].as_py()
    return _table([
        _row(chunk, i, anchors=anchor[a:b], contents=content[a:b], members=members[a:b], twice=twice[a:b])
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b], ("anchors", "contents", "members", "twice"))


def _judge_anchors(table: pa.Table) -> pa.Table:
    """Per anchor of a chunk: whether it is alone, or its stretches are all equal, differ, or differ and are very many."""
    parts = [np.frombuffer(x, np.uint64) for x in table["anchors"].to_pylist()]
    anchor = np.concatenate(parts)
    content, members, twice = (np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])
                               for name, kind in (("contents", np.uint64), ("members", np.int32), ("twice", bool)))
    order = np.lexsort((content, anchor))
    first = exchange.runs(anchor[order])
    sizes = np.diff(np.append(first, len(order)))
    changes = np.append(0, content[order][1:] != content[order][:-1])
    changes[first] = 0
    differ = (np.add.reduceat(changes, first) > 0) | (np.maximum.reduceat(members[order], first) > 1)
    many = np.add.reduceat(members[order].astype(np.int64), first) >= CROWD
    kind = np.where(differ, np.where(many, CROWDED, MIXED), np.where(
        (sizes > 1) | np.logical_or.reduceat(twice[order], first), EQUAL, ALONE)).astype(np.uint8)
    said = np.empty(len(order), dtype=np.uint8)
    said[order] = np.repeat(kind, sizes)
    ends = np.cumsum([len(x) for x in parts])
    return pa.table({"chunk": table["chunk"], "range": table["range"],
                     "kinds": pa.array([x.tobytes() for x in np.split(said, ends[:-1])], pa.binary())})


def _kinds(cuts: np.ndarray, replies: pa.Table) -> np.ndarray:
    out = np.zeros(int(cuts[-1]), dtype=np.uint8)
    for part, kinds in zip(replies["range"].to_pylist(), replies["kinds"].to_pylist()):
        if kinds is not None:
            out[cuts[part]:cuts[part + 1]] = np.frombuffer(kinds, np.uint8)
    return out


def _send_mixed(length: int, ranges: int, table: pa.Table, replies: pa.Table) -> pa.Table:
    data, offsets = textscan.column_bytes(table["text"])
    found = _Stretches(data, offsets, length)
    anchors = found.anchor[found.distinct]
    kinds = np.repeat(_kinds(exchange.bounds(anchors[found.opens], ranges, 64), replies), found.members)
    cuts = exchange.bounds(anchors, ranges, 64)
    chunk, rows = table["chunk"][0].as_py(), []
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a == b:
            continue
        mixed = found.distinct[a:b][kinds[a:b] == MIXED]
        text = _joined(data, found.start[mixed], found.count[mixed], length)
        rows.append(_row(chunk, i, kinds=kinds[a:b], contents=found.content[mixed], counts=found.count[mixed].astype(np.int32),
                         twice=found.copies[a:b][kinds[a:b] == MIXED] > 1, text=text))
    crowded = np.flatnonzero(kinds == CROWDED)
    if len(crowded):
        strings = _Strings(data, found, crowded, length)
        cuts = exchange.bounds(strings.keys, ranges, 64)
        rows += [_row(chunk, i, strings=exchange.pack(strings.keys[a:b]), twice=strings.twice[a:b])
                 for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
    return _table(rows, ("kinds", "contents", "counts", "twice", "text", "strings"))


def repeated_in_shard(text: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``length``-byte strings that begin at the marked places begin at another of them."""
    order = suffixes.suffix_array(text)
    shared = suffixes.common_prefixes(text, order, length)
    at = np.flatnonzero(begins[order])
    out = np.zeros(len(text), dtype=bool)
    if len(at) > 1:
        # What two chosen suffixes share is the least that any neighbours between them share.
        least = np.minimum.reduceat(shared, at[:-1] + 1, dtype=np.int64)
        if at[-1] + 1 < len(shared):
            least[-1] = shared[at[-2] + 1:at[-1] + 1].min()
        same = least >= length
        chosen = order[at]
        out[chosen[1:][same]] = True
        out[chosen[:-1][same]] = True
    return out


def _judge_strings(table: pa.Table) -> pa.Table:
    """One mark per string that came as a hash: whether it repeats."""
    parts = [exchange.unpack(x) for x in table["strings"].to_pylist()]
    keys = np.concatenate([np.zeros(0, np.uint64), *parts])
    twice = np.concatenate([np.zeros(0, bool), *(np.frombuffer(x, bool) for x in table["twice"].to_pylist())])
    order = np.argsort(keys)
    first = exchange.runs(keys[order])
    sizes = np.diff(np.append(first, len(order)))
    said = np.empty(len(order), dtype=bool)
    if len(order):
        said[order] = np.repeat((sizes > 1) | np.logical_or.reduceat(twice[order], first), sizes)
    ends = np.cumsum([len(x) for x in parts])
    return _table([_row(chunk, part, answer=exchange.bit_bytes(own)) for chunk, part, own in zip(
        table["chunk"].to_pylist(), table["range"].to_pylist(), np.split(said, ends[:-1]))], ("kinds", "marks", "answer"))


def _judge(length: int, table: pa.Table) -> pa.Table:
    spread = table["strings"].is_valid()
    return pa.concat_tables([_judge_mixed(length, table.filter(pc.invert(spread))), _judge_strings(table.filter(spread))])


def _judge_mixed(length: int, table: pa.Table) -> pa.Table:
    """One mark per string of the differing stretches: whether it repeats."""
    if not len(table):
        return _table([], ("kinds", "marks", "answer"))
    contents = [np.frombuffer(x, np.uint64) for x in table["contents"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.int32) for x in table["counts"].to_pylist()]).astype(np.int64)
    twice = np.concatenate([np.frombuffer(x, bool) for x in table["twice"].to_pylist()])
    content = np.concatenate(contents)
    said: list = [b""] * len(content)
    if len(content):
        data = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
        begin = np.cumsum(np.append(0, counts - 1 + length))
        order = np.argsort(content, kind="stable")
        first = exchange.runs(content[order])
        several = (np.diff(np.append(first, len(order))) > 1) | np.logical_or.reduceat(twice[order], first)
        distinct = order[first]
        marks = _search(data, begin[distinct], counts[distinct], length)
        for k, members in enumerate(np.split(order, first[1:])):
            packed = exchange.bit_bytes(np.ones(len(marks[k]), bool) if several[k] else marks[k])
            for m in members:
                said[m] = packed
    rows, seen = [], 0
    for chunk, part, kinds, own in zip(table["chunk"].to_pylist(), table["range"].to_pylist(), table["kinds"].to_pylist(), contents):
        rows.append(_row(chunk, part, kinds=kinds, marks=b"".join(said[seen:seen + len(own)])))
        seen += len(own)
    return _table(rows, ("kinds", "marks", "answer"))


def _found_twice(hashes: np.ndarray) -> np.ndarray:
    """Marks every value that occurs twice or more, and a few others."""
    out = np.zeros(len(hashes), dtype=bool)
    # By the first four bits, so that tables stay small.
    group = hashes.view(np.uint8)[7::8] >> 4
    for k in range(16):
        chosen = np.flatnonzero(group == k)
        size = max(12, (2 * len(chosen)).bit_length())
        slot = (hashes[chosen] << np.uint64(4)) >> np.uint64(64 - size)
        at = np.arange(len(chosen), dtype=np.int32)
        last = np.zeros(1 << size, dtype=np.int32)
        last[slot] = at
        shared = np.zeros(1 << size, dtype=bool)
        shared[slot[last[slot] != at]] = True
        out[chosen] = shared[slot]
    return out


def _promising(text: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """Of the strings that begin at the marked places, those whose every gram occurs twice."""
    gram = min(GRAM_BYTES, length)
    if len(text) < length:
        return np.zeros(len(text), dtype=bool)
    once = np.append(0, np.cumsum(~_found_twice(textscan.all_gram_hashes(text, gram)), dtype=np.int32))
    span = length - gram + 1
    out = np.zeros(len(text), dtype=bool)
    out[:len(once) - span] = once[span:] == once[:-span]
    return out & begins


def _search(data: np.ndarray, begin: np.ndarray, counts: np.ndarray, length: int) -> list[np.ndarray]:
    """Per distinct stretch, which of its strings repeat.

    Only text whose grams all occur twice goes into suffix arrays, one for
    each shard; a binary search finds the strings of one shard in the others.
    """
    text = np.concatenate([data[a:a + n - 1 + length] for a, n in zip(begin.tolist(), counts.tolist())])
    own = np.cumsum(np.append(0, counts - 1 + length))[:-1]
    begins = np.zeros(len(text), dtype=bool)
    for a, n in zip(own.tolist(), counts.tolist()):
        begins[a:a + n] = True
    begins = _promising(text, begins, length)
    kept = np.flatnonzero(textscan.cover(np.flatnonzero(begins), length, len(text)))
    text, begins = text[kept], begins[kept]
    repeated = np.zeros(len(text), dtype=bool)
    shards = []
    at = 0
    while at < len(text):
        # The next shard begins where no string of this one goes on.
        free = np.flatnonzero(~textscan.cover(np.flatnonzero(begins[at:at + 2 * SHARD_BYTES]) + 1, length - 1, 2 * SHARD_BYTES)[SHARD_BYTES:])
        end = min(len(text), at + SHARD_BYTES + (int(free[0]) if len(free) else SHARD_BYTES))
        shards.append((at, end))
        at = end
    for a, b in shards:
        repeated[a:b] = repeated_in_shard(text[a:b], begins[a:b], length)
    if len(shards) > 1:
        at = np.flatnonzero(begins)
        prints = np.concatenate([
            textscan.range_hash(textscan.prefix_hash(text[a:b]), own, own + length)
            for a, b in shards for own in [np.flatnonzero(begins[a:b])]])
        merged, left = np.sort(prints), ~repeated[at]
        places = [np.searchsorted(merged, prints[left], side) for side in ("left", "right")]
        repeated[at[left]] = places[1] - places[0] > 1
    marks = np.zeros(int((counts - 1 + length).sum()), dtype=bool)
    marks[kept] = repeated
    return [marks[a:a + n] for a, n in zip(own.tolist(), counts.tolist())]


def _whole_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """``removed``, widened to all bytes of each UTF-8 character that it touches."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(leads):
        return removed
    return np.repeat(np.logical_or.reduceat(removed, leads), np.diff(np.append(leads, len(data))))


def _remove(length: int, ranges: int, as_text: bool, table: pa.Table, replies: pa.Table) -> pa.Table:
    data, offsets = textscan.column_bytes(table["text"])
    found = _Stretches(data, offsets, length)
    cuts = exchange.bounds(found.anchor[found.distinct], ranges, 64)
    spread = replies["answer"].is_valid()
    hashed, replies = replies.filter(spread), replies.filter(pc.invert(spread))
    kinds = _kinds(cuts, replies)
    per_stretch = np.empty(len(found.order), dtype=np.uint8)
    per_stretch[found.order] = np.repeat(kinds, found.copies)
    begins = np.zeros(len(data) + 1, dtype=np.int32)
    # All strings of an equal stretch repeat: it goes from its first byte to its last.
    equal = per_stretch == EQUAL
    begins += np.bincount(found.start[equal], minlength=len(begins)).astype(np.int32)
    begins -= np.bincount(found.start[equal] + found.count[equal] - 1 + length, minlength=len(begins)).astype(np.int32)
    members = np.split(found.order, found.first[1:])

    def mark(k: int, repeats: np.ndarray) -> None:
        at = np.flatnonzero(repeats)
        if len(at):
            breaks = np.flatnonzero(np.diff(at) > 1)
            first, last = at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)]
            for m in members[k]:
                begins[found.start[m] + first] += 1
                np.subtract.at(begins, found.start[m] + last + length, 1)

    for part, packed in zip(replies["range"].to_pylist(), replies["marks"].to_pylist()):
        seen = 0
        for k in cuts[part] + np.flatnonzero(kinds[cuts[part]:cuts[part + 1]] == MIXED):
            count = int(found.count[found.distinct[k]])
            size = -(-count // 8)
            mark(k, exchange.bits(packed[seen:seen + size], count))
            seen += size
    crowded = np.flatnonzero(kinds == CROWDED)
    if len(crowded):
        strings = _Strings(data, found, crowded, length)
        told = exchange.answers(hashed, exchange.bounds(strings.keys, ranges, 64))
        for k, repeats in zip(crowded.tolist(), strings.per_stretch(told)):
            mark(k, repeats)
    removed = np.cumsum(begins[:-1]) > 0
    before = np.append(0, np.cumsum(removed))
    opens = removed & ~np.append(False, removed[:-1])
    opens[offsets[:-1][offsets[:-1] < len(data)]] = removed[offsets[:-1][offsets[:-1] < len(data)]]
    spans = np.append(0, np.cumsum(opens))
    kept = textscan.text_column(data, ~(_whole_characters(data, removed) if as_text else removed), offsets)
    out = {"doc_id": table["id"], "n_bytes": np.diff(offsets), "n_removed": np.diff(before[offsets]),
           "n_spans": np.diff(spans[offsets]), "kept": kept.cast(pa.string()) if as_text else kept}
    return pa.table(out | ({"carried": table["carried"]} if "carried" in table.column_names else {}))


def remove_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                          as_text: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every document without the bytes of any ``length``-byte string that begins at two places or more.

    Texts are judged as UTF-8 bytes, each document on its own; both places may
    lie in one document and may overlap. All copies go, the first included.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the
    remaining bytes. Cuts can fall inside a character; with ``as_text``, kept
    is a string without the characters that a cut touches. The columns named
    in ``carry`` are returned as a struct, ``carried``. A null text is empty.
    Repeated rows are repeats of each other.
    """
    texts, total = exchange.deal(docs, id_col, text_col, carry)
    carried = f", carried {texts.schema['carried'].dataType.simpleString()}" if carry else ""
    ranges = exchange.ranges(total)
    by_chunk = texts.groupBy("chunk")
    kinds = (by_chunk.applyInArrow(lambda t: _send_anchors(length, ranges, t), "chunk int, range int, anchors binary, contents binary, members binary, twice binary")
             .groupBy("range").applyInArrow(lambda t: _judge_anchors(t), "chunk int, range int, kinds binary"))
    marks = (by_chunk.cogroup(kinds.groupBy("chunk"))
             .applyInArrow(lambda t, replies: _send_mixed(length, ranges, t, replies),
                           "chunk int, range int, kinds binary, contents binary, counts binary, twice binary, text binary, strings binary")
             .groupBy("range").applyInArrow(lambda t: _judge(length, t), "chunk int, range int, kinds binary, marks binary, answer binary"))
    return by_chunk.cogroup(marks.groupBy("chunk")).applyInArrow(
        lambda t, replies: _remove(length, ranges, as_text, t, replies),
        f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}{carried}")
