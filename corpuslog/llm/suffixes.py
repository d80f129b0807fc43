"""Suffix arrays of one block of bytes, in numpy."""

from __future__ import annotations

import numpy as np

from corpuslog.llm.exchange import runs


def _ranks(order: np.ndarray, ordered_keys: np.ndarray) -> np.ndarray:
    """Rank by position; equal keys share the rank of their first."""
    first = runs(ordered_keys)
    rank = np.empty(len(order), dtype=np.int32)
    rank[order] = np.repeat(first, np.diff(np.append(first, len(order))))
    return rank


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number that sorts as they do; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(data), dtype=np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k:k + len(data)]
    return out


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in the order of the suffixes that begin there.

    Larsson and Sadakane's refinement: suffixes sorted by h bytes are sorted
    by 2h through the ranks h bytes on, and only groups that are still tied
    are sorted again.
    """
    key = eight_bytes(data)
    order = np.argsort(key)
    rank = _ranks(order, key[order])
    h, size = 8, len(data)
    while True:
        # A tied suffix shares its rank with a neighbour in the order.
        by_rank = rank[order]
        same = by_rank[1:] == by_rank[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(tied):
            return order
        members = order[tied]
        ahead = members + h
        # A suffix that ends first sorts first.
        then = np.where(ahead < size, rank[np.minimum(ahead, size - 1)] + h + 1, size - members)
        key = by_rank[tied].astype(np.int64) * (size + h + 1) + then
        again = np.argsort(key)
        members, key = members[again], key[again]
        order[tied] = members
        first = runs(key)
        rank[members] = np.repeat(tied[first], np.diff(np.append(first, len(key))))
        h *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int, stride: int = 64) -> np.ndarray:
    """Bytes, up to ``limit``, that each suffix of ``order`` shares with the one before it.

    Kasai's bound: if the suffix at i shares l bytes with its neighbour, the
    one at i + d shares l - d at least. Every ``stride``-th position is
    compared from the start, the others from that bound on.
    """
    size = len(data)
    before = np.full(size, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    words = eight_bytes(data)
    shared = np.zeros(size, dtype=np.int64)

    def extend(at: np.ndarray, limit: int) -> None:
        at = at[before[at] >= 0]
        while len(at):
            here, there = at + shared[at], before[at] + shared[at]
            going = (np.maximum(here, there) < size) & (shared[at] < limit)
            at, here, there = at[going], here[going], there[going]
            differ = words[here] ^ words[there]
            same = differ == 0
            # The first differing byte ends the match.
            rest = differ[~same]
            more = np.zeros(len(rest), dtype=np.int64)
            for k in range(1, 8):
                more += (rest >> np.uint64(64 - 8 * k)) == 0
            shared[at[~same]] += more
            at = at[same]
            shared[at] += 8

    samples = np.arange(0, size, stride)
    extend(samples, limit + stride)
    bound = np.repeat(shared[samples], stride)[:size] - np.arange(size) % stride
    shared = np.where(before >= 0, np.maximum(bound, 0), 0)
    extend(np.flatnonzero(np.arange(size) % stride), limit)
    shared = np.minimum(shared, size - np.maximum(before, np.arange(size)))
    return np.minimum(shared[order], limit)
