"""A hierarchical Pitman-Yor model of word sequences, learned and applied at corpus scale.

Each word that has been seen as a context has a restaurant whose dishes are
the words after it; all restaurants draw new tables from one shared parent.
How many tables serve a dish is sampled by Gibbs sweeps, with the seating of
its customers summed out through generalised Stirling numbers. Restaurants are
dealt by context, so each is sampled in one task, from counts that the chunks
of documents have added up before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslog.llm import exchange, textscan

END = np.uint64(0x5851F42D4C957F2D)
STRENGTH = 1.0
#: Larger chunks repeat fewer words between them.
CHUNK_BYTES = 8 << 20
SWEEPS, KEPT_SWEEPS = 6, 4
#: Up to this many customers the number of tables is sampled exactly.
EXACT_CUSTOMERS = 48


def _chunk(table: pa.Table) -> pa.Table:
    # The rows of a chunk arrive in any order, but lists and replies need one.
    return table.combine_chunks().sort_by("member")


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every token, an end after each text, and the token before (the end before the first)."""
    words, rows = textscan.word_hashes(*textscan.column_bytes(table["text"]), lower=True)
    ends = np.searchsorted(rows, np.arange(len(table)), "right")
    tokens = np.insert(words, ends, END)
    rows = np.insert(rows, ends, np.arange(len(table)))
    return tokens, rows, np.append(END, tokens[:-1])


def _learned(table: pa.Table, rows: np.ndarray) -> np.ndarray:
    return table["learn"].combine_chunks().to_numpy(zero_copy_only=False)[rows]


def _planes(values: np.ndarray, kind: str) -> bytes:
    """Numbers with their like bytes together, compressed: most counts are small."""
    return _squeeze(np.ascontiguousarray(values.astype(kind).view(np.uint8).reshape(len(values), -1).T))


def _values(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(_expand(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


_squeeze, _expand = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress


class _Pairs:
    """The distinct (context, word) pairs of a chunk, in order, with their learned counts."""

    def __init__(self, table: pa.Table):
        self.tokens, self.rows, before = _tokens(table)
        learn = _learned(table, self.rows)
        order = np.lexsort((self.tokens, before))
        context, word = before[order], self.tokens[order]
        new_context = np.append(True, context[1:] != context[:-1])
        self.first = np.flatnonzero(new_context | np.append(True, word[1:] != word[:-1]))
        self.order = order
        self.context, self.word = context[self.first], word[self.first]
        self.counts = np.add.reduceat(learn[order].astype(np.int64), self.first)
        self.words, self.inverse = np.unique(self.word, return_inverse=True)

    def per_token(self, per_pair: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.order), dtype=per_pair.dtype)
        out[self.order] = np.repeat(per_pair, np.diff(np.append(self.first, len(self.order))))
        return out


def _rows(chunk: int, cuts: np.ndarray, **columns) -> pa.Table:
    """One row for each range that has any of a chunk's list; columns give bytes for a part of it."""
    used = [i for i in range(len(cuts) - 1) if cuts[i] < cuts[i + 1]]
    return pa.table({"chunk": pa.array([chunk] * len(used), pa.int32()), "range": pa.array(used, pa.int32())} | {
        name: pa.array([part(cuts[i], cuts[i + 1]) for i in used], pa.binary()) for name, part in columns.items()})


def _send_words(ranges: int, table: pa.Table) -> pa.Table:
    pairs = _Pairs(_chunk(table))
    counts = np.bincount(pairs.inverse, weights=pairs.counts).astype(np.int64)
    contexts = np.bincount(pairs.inverse, weights=pairs.counts > 0).astype(np.int64)
    return _rows(table["chunk"][0].as_py(), exchange.bounds(pairs.words, ranges, 64),
                 words=lambda a, b: exchange.pack(pairs.words[a:b]), counts=lambda a, b: _planes(counts[a:b], "<u8"),
                 contexts=lambda a, b: _planes(contexts[a:b], "<u8"))


def _add_words(table: pa.Table) -> pa.Table:
    """Corpus counts for every list, and in its first row the totals of the range."""
    lists = [exchange.unpack(x) for x in table["words"].to_pylist()]
    words = np.concatenate(lists)
    order = np.argsort(words)
    first = exchange.runs(words[order])
    sizes = np.diff(np.append(first, len(order)))
    ends, out, totals = np.cumsum([len(x) for x in lists])[:-1], {}, []
    for name in ("counts", "contexts"):
        own = np.concatenate([_values(x, "<u8") for x in table[name].to_pylist()]).astype(np.int64)
        sums = np.add.reduceat(own[order], first)
        back = np.empty(len(order), dtype=np.int64)
        back[order] = np.repeat(sums, sizes)
        out[name] = pa.array([_planes(x, "<u8") for x in np.split(back, ends)], pa.binary())
        totals += [int(sums.sum()), int(np.count_nonzero(sums))]
    only_first = lambda n: pa.array([n] + [0] * (len(lists) - 1), pa.int64())
    return pa.table({"chunk": table["chunk"], "range": table["range"]} | out
                    | {"tokens": only_first(totals[0]), "types": only_first(totals[1]), "tables": only_first(totals[2])})


def _corpus_counts(pairs: _Pairs, ranges: int, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    cuts = exchange.bounds(pairs.words, ranges, 64)
    out = np.zeros((2, len(pairs.words)), dtype=np.int64)
    for part, *both in zip(*(replies[c].to_pylist() for c in ("range", "counts", "contexts"))):
        for k in (0, 1):
            out[k, cuts[part]:cuts[part + 1]] = _values(both[k], "<u8")
    return out[0], out[1]


def _parent(contexts: np.ndarray, totals) -> np.ndarray:
    """The shared parent's probability of words that so many contexts have ordered."""
    discount = 0.5
    spare = STRENGTH + discount * totals.types
    return (np.maximum(contexts - discount, 0) + spare / (totals.types + 1)) / (STRENGTH + totals.tables)


def _context_cuts(pairs: _Pairs, ranges: int) -> np.ndarray:
    return exchange.bounds(pairs.context, ranges, 64)


def _send_pairs(ranges: int, totals, table: pa.Table, replies: pa.Table) -> pa.Table:
    pairs = _Pairs(_chunk(table))
    _, contexts = _corpus_counts(pairs, ranges, replies)
    parent = _parent(contexts, totals)[pairs.inverse]
    chunk = table["chunk"][0].as_py()

    def of_contexts(a: int, b: int) -> bytes:
        first = exchange.runs(pairs.context[a:b])
        sizes = _planes(np.diff(np.append(first, b - a)), "<u4")
        return len(sizes).to_bytes(8, "little") + sizes + exchange.pack(pairs.context[a:b][first])

    return _rows(chunk, _context_cuts(pairs, ranges), context=of_contexts,
                 words=lambda a, b: (pairs.word[a:b] >> np.uint64(32)).astype("<u4").tobytes(),
                 seated=lambda a, b: _planes(pairs.counts[a:b], "<u4"),
                 parent=lambda a, b: _squeeze(np.clip(np.round(-8 * np.log(parent[a:b])), 0, 255).astype(np.uint8)))


def stirling(discount: float, size: int = EXACT_CUSTOMERS) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: ways to seat c customers at t tables, by weight."""
    out = np.full((size + 1, size + 1), -np.inf)
    out[0, 0] = 0
    for c in range(size):
        tables = np.arange(size + 1)
        with np.errstate(divide="ignore"):
            stay = np.log(np.maximum(c - discount * tables, 0)) + out[c]
        out[c + 1] = np.logaddexp(np.append(-np.inf, out[c, :-1]), stay)
    return out


def sample_tables(group: np.ndarray, customers: np.ndarray, parent: np.ndarray, discount: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean tables of each dish and of each restaurant over the kept Gibbs sweeps.

    In a sweep the dishes of a restaurant see each other's tables of the sweep
    before, so all restaurants are sampled at once.
    """
    rng, ways = np.random.default_rng(seed), stirling(discount)
    tables = np.minimum(customers, 1).astype(np.float64)
    restaurants = int(group[-1]) + 1
    mean, several = np.zeros(len(group)), [np.flatnonzero(customers == c) for c in range(2, EXACT_CUSTOMERS + 1)]
    crowds = np.flatnonzero(customers > EXACT_CUSTOMERS)
    for sweep in range(SWEEPS):
        others = np.bincount(group, weights=tables, minlength=restaurants)[group] - tables
        for c, dishes in enumerate(several, 2):
            if len(dishes):
                steps = np.log(STRENGTH + discount * (others[dishes, None] + np.arange(c))) + np.log(parent[dishes, None])
                weight = np.cumsum(steps, axis=1) + ways[c, 1:c + 1]
                tables[dishes] = 1 + np.argmax(weight + rng.gumbel(size=weight.shape), axis=1)
        if len(crowds):
            # Large parties are seated in steps, over which the chance of a new table hardly changes.
            left, seated, at = customers[crowds] - 1, np.ones(len(crowds)), np.ones(len(crowds))
            while left.any():
                step = np.minimum(left, np.maximum(1, seated // 8)).astype(np.int64)
                fresh = (STRENGTH + discount * (others[crowds] + at)) * parent[crowds]
                at += rng.binomial(step, fresh / (fresh + seated - discount * at))
                seated, left = seated + step, left - step
            tables[crowds] = at
        if sweep >= SWEEPS - KEPT_SWEEPS:
            mean += tables / KEPT_SWEEPS
    return mean, np.bincount(group, weights=mean, minlength=restaurants)


def _seat(table: pa.Table) -> pa.Table:
    """Per pair what its own tables add to its probability; per context the share left to the parent."""
    sizes, contexts = [], []
    for packed in table["context"].to_pylist():
        n = int.from_bytes(packed[:8], "little")
        sizes.append(_values(packed[8:8 + n], "<u4").astype(np.int64))
        contexts.append(exchange.unpack(packed[8 + n:]))
    context = np.concatenate([np.repeat(c, n) for c, n in zip(contexts, sizes)])
    word = np.concatenate([np.frombuffer(x, "<u4") for x in table["words"].to_pylist()])
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (word[1:] != word[:-1])))
    counts = np.add.reduceat(np.concatenate([_values(x, "<u4") for x in table["seated"].to_pylist()]).astype(np.int64)[order], first)
    parent = np.exp(np.concatenate([np.frombuffer(_expand(x), np.uint8) for x in table["parent"].to_pylist()])[order][first] / -8.0)
    group = np.cumsum(np.append(0, context[first][1:] != context[first][:-1]))
    ones, twos = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    discount = min(0.95, max(0.05, (ones + 1) / (ones + 2 * twos + 2)))
    tables, total = sample_tables(group, counts, parent, discount, int(table["range"][0].as_py()))
    guests = np.bincount(group, weights=counts)
    own = _code((counts - discount * tables) / (STRENGTH + guests[group]))
    back = np.empty(len(order), dtype=own.dtype)
    back[order] = np.repeat(own, np.diff(np.append(first, len(order))))
    spare = _code((STRENGTH + discount * total) / (STRENGTH + guests))
    names = context[first][np.append(True, group[1:] != group[:-1])]
    ends = np.cumsum([int(n.sum()) for n in sizes])[:-1]
    return pa.table({"chunk": table["chunk"], "range": table["range"],
                     "own": pa.array([_planes(x, "<u2") for x in np.split(back, ends)], pa.binary()),
                     "spare": pa.array([_planes(spare[np.searchsorted(names, asked)], "<u2") for asked in contexts], pa.binary())})


def _code(share: np.ndarray) -> np.ndarray:
    """Shares up to 1 in two bytes, to within 0.04 %."""
    with np.errstate(divide="ignore"):
        return np.where(share > 0, np.clip(np.round(-1024 * np.log2(share)), 0, 65534), 65535).astype("<u2")


def _decode(code: np.ndarray) -> np.ndarray:
    return np.where(code < 65535, np.exp2(code / -1024.0), 0)


def _score(ranges: int, totals, table: pa.Table, replies: pa.Table) -> pa.Table:
    table = _chunk(table)
    pairs = _Pairs(table)
    counts, contexts = _corpus_counts(pairs, ranges, replies.filter(replies["counts"].is_valid()))
    probability = _parent(contexts, totals)[pairs.inverse]
    cuts = _context_cuts(pairs, ranges)
    seated = replies.filter(replies["own"].is_valid())
    for part, own, spare in zip(*(seated[c].to_pylist() for c in ("range", "own", "spare"))):
        a, b = cuts[part], cuts[part + 1]
        first = exchange.runs(pairs.context[a:b])
        left = np.repeat(_decode(_values(spare, "<u2")), np.diff(np.append(first, b - a)))
        probability[a:b] = left * probability[a:b] + _decode(_values(own, "<u2"))
    known = pairs.per_token(counts[pairs.inverse])
    add = lambda x: np.bincount(pairs.rows, weights=x, minlength=len(table))
    return pa.table({"doc_id": table["id"], "learned": table["learn"], "n_tokens": add(None).astype(np.int64),
                     "n_known": add(known > 0).astype(np.int64), "base_score": add(np.log10((known + 1) / (totals.tokens + totals.types + 1))),
                     "score": add(pairs.per_token(np.log10(probability)))})


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", learn_col: str = "learn") -> DataFrame:
    """Log10 probability of every text under a model learned from the rows marked in ``learn_col``.

    ASCII letters are lower-cased; tokens are runs of characters other than
    ASCII white space, and one end for each text. A null text is empty: its
    only token is the end. Null marks count as false.

    Returns doc_id, learned, n_tokens, n_known (tokens that the learned texts
    hold), train_tokens, base_score (add-one word frequencies) and score; the
    perplexity is ``10 ** (-score / n_tokens)``. Repeated rows count each time
    they are learned. Other columns are ignored.
    """
    texts, size = exchange.deal(docs, id_col, text_col, (learn_col,), CHUNK_BYTES)
    texts = texts.select("chunk", "id", "text", F.coalesce(F.col("carried").getField(learn_col), F.lit(False)).alias("learn"),
                         F.xxhash64("id", "text").alias("member"))
    ranges = exchange.ranges(size)
    by_chunk = texts.groupBy("chunk")
    words = (by_chunk.applyInArrow(lambda t: _send_words(ranges, t), "chunk int, range int, words binary, counts binary, contexts binary")
             .groupBy("range").applyInArrow(lambda t: _add_words(t), "chunk int, range int, counts binary, contexts binary, tokens long, types long, tables long")
             .checkpoint())
    totals = words.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "types", "tables"))).first()
    seated = (by_chunk.cogroup(words.groupBy("chunk"))
              .applyInArrow(lambda t, replies: _send_pairs(ranges, totals, t, replies),
                            "chunk int, range int, context binary, words binary, seated binary, parent binary")
              .groupBy("range").applyInArrow(lambda t: _seat(t), "chunk int, range int, own binary, spare binary"))
    replies = words.select("chunk", "range", "counts", "contexts").unionByName(seated, allowMissingColumns=True)
    return (by_chunk.cogroup(replies.groupBy("chunk"))
            .applyInArrow(lambda t, replies: _score(ranges, totals, t, replies),
                          "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(totals.tokens).cast("long")))
