"""Nearest vectors against a plain product of all, and the disk that similar texts take."""

import numpy as np
import pytest

from corpuslog.operators import similarity
from corpuslog.plans import comparison


@pytest.mark.parametrize("dense", [0.0, 0.05, 2.0])
def test_nearest_vectors_equal_a_plain_product(spark, monkeypatch, dense):
    monkeypatch.setattr(similarity, "BLOCK_VECTORS", 9)
    rng = np.random.default_rng(5)
    vectors = rng.random((100, 60)) * (rng.random((100, 60)) < np.linspace(0.02, 0.7, 60))
    vectors[40:60] = vectors[40]  # copies
    vectors[7], vectors[8, 0] = 0, 1
    left, right = vectors[:70], vectors[70:]

    def block(rows):
        at, cells = np.nonzero(rows.T)[::-1]
        known, counts = np.unique(cells, return_counts=True)
        return len(rows), known, counts, at, rows[at, cells]

    monkeypatch.setattr(similarity, "DENSE", dense)
    assert np.allclose(similarity.products(block(left), block(right)), left @ right.T, atol=1e-12)
    entries = [(f"v{i:03}", int(k), float(vectors[i, k])) for i, k in zip(*np.nonzero(vectors))]
    found = similarity.nearest_vectors(spark.createDataFrame(entries, "name string, cell long, unit double"), 1e-9).collect()
    every = vectors @ vectors.T
    np.fill_diagonal(every, 0)
    want = {f"v{i:03}": f"v{np.flatnonzero(row >= row.max() - 1e-9)[0]:03}" for i, row in enumerate(every) if row.max() > 0}
    assert {r.name: r.other for r in found} == want and len(found) == len(want)
    assert all(abs(r.similarity - every[int(r.name[1:])].max()) < 1e-8 for r in found)


def test_similar_texts_store_no_pairs_of_words(spark, workdir):
    """Texts that share most words take disk by their words, not by what each pair has in common."""
    rng = np.random.default_rng(3)
    word = lambda k: "".join(chr(97 + k // 26 ** i % 26) for i in range(3))
    lines = [("verse", f"t{i:03}", 1, " ".join(word(k) for k in rng.permutation(250)[:150])) for i in range(300)]
    spark.createDataFrame(lines, "corpus string, member string, line_no long, line string").write.parquet(f"{workdir}/corpus_lines.parquet")

    def stored():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()))

    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, "-1")
    try:
        before = stored()
        assert len(comparison.similar_texts(spark, workdir).collect()) == 300
        assert stored() - before < 10e6
    finally:
        for name in settings:
            spark.conf.unset(name)
