"""Packing by an exact round trip, and the curve by its defining property."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from corpuslog.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string, row string, place string"


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = packing.hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as f:
        encoding = packing.byte_encoding(f.read())
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab Zé'st  \n\t09_!?中 ​😀", k=rng.randint(0, 90))) for _ in range(400)]
    for text in [*texts, "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "x" * 5000, " " * 5000]:
        assert encoding.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("total, size", [(0, 8), (7, 8), (8, 8), (5000, 1024), (1023, 1024), (37, 10)])
def test_sequences_hold_all_tokens(total, size):
    full, bounds = packing.sequence_bounds(total, size)
    lengths = np.diff(bounds).tolist()
    assert full * size + sum(lengths) == total == bounds[-1]
    assert all(n & (n - 1) == 0 and n <= size for n in lengths)


def pack(spark, texts, size):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    rows = [(i, t, "clash", "clash", "clash") for i, t in texts]
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), FILE, size=size).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        by_sequence[r.sequence_id].append((r.offset, ids))
        by_doc[r.doc_id].append((r.start, ids, r.doc_tokens))
    lengths = []
    for _, parts in sorted(by_sequence.items()):
        at = 0
        for offset, ids in sorted(parts):
            assert offset == at
            at += len(ids)
        lengths.append(at)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert all(n == size or n < size and n & (n - 1) == 0 for n in lengths)
    wanted = defaultdict(list)
    for i, t in texts:
        wanted[i].append([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
    for i, docs in wanted.items():
        starts = sorted(by_doc[i], key=lambda p: p[0])
        assert sum(len(ids) for _, ids, _ in starts) == sum(map(len, docs))
        if len(docs) == 1:
            assert [x for _, ids, _ in starts for x in ids] == docs[0]
            assert {n for *_, n in starts} == {len(docs[0])}
    assert set(by_doc) == set(wanted)
    return found


def test_every_token_is_packed_once(spark):
    rng = random.Random(6)
    texts = [(i, "".join(rng.choices("abcdefgh  é", k=rng.randint(0, 900)))) for i in range(120)]
    texts += [(500, None), (501, ""), (502, "long " * 60_000), (503, "same"), (503, "same"), (None, "without an id")]
    pack(spark, texts, 64)


@pytest.mark.parametrize("texts", [[], [(1, None)], [(1, "one"), (2, "one")]])
def test_few_documents(spark, texts):
    pack(spark, texts, 1024)


def test_similar_documents_share_sequences(spark):
    rng = random.Random(8)
    kinds = [["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(60)] for _ in range(2)]
    texts = [(i, " ".join(rng.choices(kinds[i % 2], k=100))) for i in range(200)]
    members = defaultdict(set)
    for r in pack(spark, texts, 1024):
        members[r.sequence_id].add(r.doc_id)
    # In a random order, all documents of a sequence are of one kind as often as coins fall alike.
    by_chance = sum(2 * 0.5 ** len(m) for m in members.values())
    assert sum(len({i % 2 for i in m}) == 1 for m in members.values()) > 2 * by_chance
