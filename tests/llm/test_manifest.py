"""The manifest against trees that are built level by level in memory."""

from hashlib import sha256
from itertools import groupby

import pytest

from corpuslog.llm import manifest, ordering

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy string, root string, pos string, name string"


def hashed(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root of a list of nodes, and each node's siblings on its way up."""
    paths, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, holds = [], []
        for a in range(0, len(nodes), 8):
            run = nodes[a:a + 8]
            for k in range(len(run)):
                for leaf in held[a + k]:
                    paths[leaf].append((run[:k], run[k + 1:]))
            above.append(hashed("".join(run)))
            holds.append([leaf for h in held[a:a + 8] for leaf in h])
        nodes, held = above, holds
    return nodes[0], paths


def plain_leaf(values):
    return hashed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_manifest(rows):
    leaves = sorted(((r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, plain_leaf(r[:5]), plain_leaf((*r[:4], r[5]))) for r in rows))
    groups = [list(g) for _, g in groupby(leaves, key=lambda x: x[:2])]
    trees = [plain_tree([x[4] for x in g]) for g in groups]
    root, tops = plain_tree([t[0] for t in trees]) if trees else (None, [])
    out = []
    for g, (subroot, paths), top in zip(groups, trees, tops):
        for leaf, path in zip(g, paths):
            proof = "".join("".join(a + b) for a, b in path + top)
            node = leaf[5]
            for a, b in path + top:
                node = hashed("".join(a) + node + "".join(b))
            out.append((leaf[3] if leaf[2] else None, leaf[4], subroot, root, hashed(proof), node, node == root))
    return sorted(out, key=str)


def run(spark, rows, height=4):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.prove_rows(docs, received={"text": "copy"}, height=height).collect()
    for r in found:
        assert manifest.fold(r.leaf, r.proof) == r.root
    return sorted(((r.id, r.leaf, r.subroot, r.root, hashed(r.proof.replace(" ", "").replace("*", "")), r.folded_root, r.verified) for r in found), key=str)


def row(i, lang, text, copy):
    return (i, None if i and i % 5 == 0 else f"s{i}", lang, i, text, copy, "clash", "clash", "clash")


@pytest.mark.parametrize("height", [1, 4])
def test_manifest_equals_plain_trees(spark, height):
    # Sizes around full runs and superblocks; one group has most rows, one a single one.
    sizes = {"en": 586, "é": 65, None: 64, "": 9, "fr": 8, "solo": 1}
    rows = [row(k * 1000 + i, lang, f"Text {i}", f"text {i}" if i % 3 == 0 else f"Text {i}") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [row(None, "en", None, None), row(None, "en", None, None), row(7, "en", "A", "a"), row(7, "en", "", ""), row(2**60 + 1, "fr", "x" * 200_000, "x")]
    want = plain_manifest(rows)
    assert run(spark, rows, height) == want
    assert {w[-1] for w in want} == {True, False}


@pytest.mark.parametrize("rows", [[], [row(1, None, "One", "one")], [row(1, "a", "One", "One"), row(2, "b", None, None)]])
def test_tables_of_few_rows(spark, rows):
    assert run(spark, rows) == plain_manifest(rows)


def test_totals_follow_the_order(spark):
    rows = spark.createDataFrame([(i * 37 % 101, i % 4) for i in range(101)] + [(None, 9)], "k long, weight int").repartition(7)
    placed, total = ordering.total_before(rows, "k")
    ahead = 0
    for r in sorted(placed.collect(), key=lambda r: -1 if r.k is None else r.k):
        assert r.before == ahead
        ahead += r.weight
    assert total == ahead
