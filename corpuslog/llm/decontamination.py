"""Finding and removing benchmark text in documents."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslog.llm import textscan

#: Words of benchmark text in one automaton. A larger benchmark takes several passes.
BLOCK_WORDS = 200_000

_WORD_BYTES = textscan.ALPHANUMERIC.copy()
_WORD_BYTES[ord("A"):ord("Z") + 1] = False


class ItemAutomaton:
    """Generalised suffix automaton of item texts, each a sequence of word numbers."""

    def __init__(self, window: int):
        self.window = window
        self.next, self.link, self.length = [{}], [-1], [0]
        self.ends: list[list[int]] = [[]]
        self.whole: dict[int, list[tuple[int, int]]] = {}

    def add(self, item: int, words: list[int]) -> None:
        last = 0
        for w in words:
            last = self._extend(last, w)
            self.ends[last].append(item)
        if 0 < len(words) < self.window:
            self.whole.setdefault(last, []).append((len(words), item))

    def _state(self, length: int, link: int, onward: dict) -> int:
        self.next.append(onward)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state`` followed by ``word`` and nothing longer."""
        onward = self.next[state][word]
        if self.length[onward] == self.length[state] + 1:
            return onward
        copy = self._state(self.length[state] + 1, self.link[onward], dict(self.next[onward]))
        self.link[onward] = copy
        while state != -1 and self.next[state].get(word) == onward:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word)
        return new

    def finish(self) -> None:
        """Notes for every state which whole short items end there or in a suffix of it."""
        self.children = [[] for _ in self.next]
        self.short = [()] * len(self.next)
        # A split moves a short item's end to the copy if that holds its length.
        moved: dict[int, list] = {}
        for state, items in self.whole.items():
            for length, item in items:
                at = state
                while self.length[self.link[at]] >= length:
                    at = self.link[at]
                moved.setdefault(at, []).append((length, item))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.children[self.link[state]].append(state)
            self.short[state] = self.short[self.link[state]] + tuple(moved.get(state, ()))

    @functools.lru_cache(maxsize=1 << 16)
    def items(self, state: int) -> frozenset:
        """Items that hold the sequences of a state."""
        found, left = set(), [state]
        while left:
            state = left.pop()
            found.update(self.ends[state])
            left.extend(self.children[state])
        return frozenset(found)

    def matches(self, words: list[int]):
        """(start, end, items) of every item window in a run of words, by its end."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            if length >= self.window:
                at = state
                while self.length[self.link[at]] >= self.window:
                    at = self.link[at]
                yield i + 1 - self.window, i + 1, self.items(at)
            for size, item in self.short[state]:
                if size <= length:
                    yield i + 1 - size, i + 1, (item,)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int):
    """Automata with their word lists and item names, each of bounded size."""
    words, automaton, names, held = {}, ItemAutomaton(window), [], 0
    for name, text in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        hashes, _ = textscan.word_hashes(*_lowered(pa.array([text], pa.string())), _WORD_BYTES)
        if len(hashes):
            automaton.add(len(names), [words.setdefault(h, len(words)) for h in hashes.tolist()])
            names.append(name)
            held += len(hashes)
        if held >= BLOCK_WORDS:
            yield automaton, words, names
            words, automaton, names, held = {}, ItemAutomaton(window), [], 0
    yield automaton, words, names


def _lowered(texts) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = textscan.column_bytes(texts)
    return textscan.LOWER[data], offsets


def _find(shared, batches):
    """Rows with benchmark windows: the word spans they cover and their items."""
    automaton, words, names = shared.value
    known = np.sort(np.array(list(words), dtype=np.uint64))
    number = np.array([words[h] for h in known.tolist()], dtype=np.int64)
    shortest = min([automaton.window, *(n for own in automaton.whole.values() for n, _ in own)])
    for batch in batches:
        found = []
        if len(known):
            hashes, rows = textscan.word_hashes(*_lowered(batch["text"]), _WORD_BYTES)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            inside = known[place] == hashes
            # Runs of benchmark words within one text; shorter ones hold no window.
            change = np.append(True, (inside[1:] != inside[:-1]) | (rows[1:] != rows[:-1])) if len(rows) else inside
            start = np.flatnonzero(change)
            end = np.append(start[1:], len(rows))
            first_word = np.searchsorted(rows, np.arange(len(batch)))
            for a, b in zip(*(x[inside[start] & (end - start >= shortest)].tolist() for x in (start, end))):
                row, spans, items = int(rows[a]), [], set()
                for s, e, own in automaton.matches(number[place[a:b]].tolist()):
                    if spans and s <= spans[-1][1]:
                        spans[-1][1] = e
                        spans[-1][0] = min(s, spans[-1][0])
                    else:
                        spans.append([s, e])
                    items.update(own)
                if spans:
                    base = a - int(first_word[row])
                    found.append({"member": batch["member"][row].as_py(), "starts": [base + s for s, _ in spans],
                                  "ends": [base + e for _, e in spans], "items": [names[i] for i in items if names[i] is not None]})
        yield from pa.Table.from_pylist(found, _FOUND).to_batches()


_FOUND = pa.schema([("member", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def _clean(batches):
    """Counts words and hits and cuts the hit spans from the text."""
    for batch in batches:
        data, offsets = textscan.column_bytes(batch["text"])
        keep = np.ones(len(data), dtype=bool)
        total, hit = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        touched = batch["starts"].is_valid().to_numpy(zero_copy_only=False)
        for first, last, part, cuts in textscan.slices(data, offsets):
            start, end, row = textscan.word_spans(textscan.LOWER[part], cuts, _WORD_BYTES)
            total[first:last] = np.bincount(row, minlength=last - first)
            for r in np.flatnonzero(touched[first:last]).tolist():
                own = np.searchsorted(row, [r, r + 1])
                marks = np.zeros(own[1] - own[0], dtype=bool)
                for a, b in zip(batch["starts"][first + r].as_py(), batch["ends"][first + r].as_py()):
                    marks[a:b] = True
                    keep[offsets[first] + start[own[0] + a]:offsets[first] + end[own[0] + b - 1]] = False
                hit[first + r] = marks.sum()
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(total), pa.array(hit), batch["items"], textscan.text_column(data, keep, offsets).cast(pa.string()), batch["carried"]],
            ["doc_id", "n_words", "n_hit", "items", "text", "carried"])


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                          item_col: str = "item_id", item_text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Every document with the spans it shares with benchmark items marked and cut out.

    ASCII letters are lower-cased; words are runs of ASCII letters, digits and
    characters beyond ASCII. A window is ``window`` consecutive words of an
    item, or all words of a shorter one. The documents' words run through a
    suffix automaton of the items that keeps the longest match so far; a word
    inside any matched window is a hit.

    Returns doc_id, n_words, n_hit, items (the ids of items with a matched
    window, distinct, as strings in order), text without the hit spans and
    carried, a struct of the columns named in ``carry``.
    Null texts have no words; null or empty items match nothing, and an item
    without an id hits words but is not listed.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(id_col, text_col).alias("member"), F.col(text_col).alias("text"),
                        F.struct(*(carry or (F.lit(None).cast("int").alias("none"),))).alias("carried"))
    hits = None
    for automaton, words, names in _blocks(benchmark, item_col, item_text_col, window):
        automaton.finish()
        shared = sc.broadcast((automaton, words, names))
        found = texts.select("member", "text").mapInArrow(
            lambda batches, shared=shared: _find(shared, batches), "member long, starts array<int>, ends array<int>, items array<string>")
        hits = found if hits is None else hits.union(found)
    # Rows that are equal in id and text have equal hits, so merging them by union is right.
    merged = hits.groupBy("member").agg(*(F.flatten(F.collect_set(c)).alias(c) if c == "items" else F.flatten(F.collect_list(c)).alias(c)
                                          for c in ("starts", "ends", "items")))
    return (texts.join(merged, "member", "left")
            .select("id", "text", "carried", "starts", "ends", F.sort_array(F.array_distinct(F.coalesce("items", F.array().cast("array<string>")))).alias("items"))
            .mapInArrow(_clean, "doc_id long, n_words long, n_hit long, items array<string>, text string, "
                                f"carried {texts.schema['carried'].dataType.simpleString()}"))
