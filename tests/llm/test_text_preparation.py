"""Each text preparation job against a plain version of itself, on made-up rows with odd ones among them."""

import os
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpuslog.llm import (
    byte_repeats, components, cotraining, decontamination, language_id, mixture, passages, pitman_yor, quality_votes, queries, shingle_join, suffixes,
    token_counts)
from corpuslog.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def make_texts(seed=3, count=60):
    """Invented words, with copies, edited copies, a shared passage and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeilmnorstué", k=rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=90))
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 200))).capitalize() for _ in range(count)]
    for i in range(0, count, 5):
        edited = texts[i].split(" ")
        edited[len(edited) // 2] = "CHANGED"
        texts += [texts[i], " ".join(edited), texts[i][:200] + "\n" + passage + " " + texts[i + 1]]
    return texts + [None, "", " \t\n", "one", "one", "ÉÉ é", "a b c", "x" * 3000, "x" * 1500, "the same " * 400, passage]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"src{i % 3}", "clash") for i, t in enumerate(make_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def by_id(frame):
    return {r[0]: tuple(r[1:]) for r in frame.collect()}


def test_repeated_passages_equal_a_plain_search(docs, texts):
    first, size = {}, 13
    split = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i, w in split.items():
        for a in range(len(w) - size + 1):
            first[tuple(w[a:a + size])] = min(i, first.get(tuple(w[a:a + size]), i))
    want = {}
    for i, w in split.items():
        gone = {a + k for a in range(len(w) - size + 1) if first[tuple(w[a:a + size])] < i for k in range(size)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert by_id(passages.remove_repeated_passages(docs, size)) == want
    assert sum(x[1] for x in want.values()) > 1000


def test_repeated_passages_with_their_layout_kept(docs, texts, monkeypatch):
    size, seen = 13, {}
    # Each word with the white space after it, and what stands before the first word.
    split = {i: re.findall(WORD.pattern + r"[\x20\x09-\x0D]*", t or "") for i, t in texts.items()}
    want = {}
    for i in sorted(split):
        w = [x.rstrip(" \t\n") for x in split[i]]
        windows = [tuple(w[a:a + size]) for a in range(len(w) - size + 1)]
        gone = {a + k for a, x in enumerate(windows) if seen.setdefault(x, i) < i for k in range(size)}
        text = texts[i] or ""
        want[i] = text[:len(text) - len("".join(split[i]))] + "".join(x for k, x in enumerate(split[i]) if k not in gone)
    found = passages.remove_repeated_passages(docs, size, layout=True, carry=("source", "n_words")).collect()
    assert {r.doc_id: r.text for r in found} == want
    assert all(r.carried.source == f"src{r.doc_id % 3}" and r.carried.n_words == "clash" for r in found)
    assert any("\n" in x for x in want.values()) and sum(want[i] != (t or "") for i, t in texts.items()) > 20


def test_repeated_passages_for_any_order_of_a_chunk():
    texts = make_texts()
    rows = pa.table({"chunk": pa.array([0] * len(texts), pa.int32()), "id": pa.array([None, *range(1, len(texts))], pa.int64()), "text": texts})

    def run(orders):
        first, second, third = (rows.take(pa.array(x)) for x in orders)
        known = passages._answer(passages._send_blocks(7, 40, 1, first), passages._judge_blocks)
        later = passages._answer(passages._send_windows(13, 7, 40, 1, second, known), passages._judge_windows)
        return sorted(passages._remove(13, 1, third, later).to_pylist(), key=str)

    straight, rng = list(range(len(texts))), random.Random(8)
    want = run([straight] * 3)
    assert sum(r["n_removed"] for r in want) > 1000
    assert run([rng.sample(straight, len(straight)) for _ in range(3)]) == want


def test_repeated_bytes_equal_a_plain_search(docs, texts):
    size, data = 400, {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[a:a + size] for t in data.values() for a in range(len(t) - size + 1))
    want = {}
    for i, t in data.items():
        gone = np.zeros(len(t) + 1, dtype=bool)
        for a in range(len(t) - size + 1):
            if seen[t[a:a + size]] > 1:
                gone[a:a + size] = True
        want[i] = (len(t), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)), bytes(x for x, g in zip(t, gone) if not g))
    assert {i: (*x[:3], bytes(x[3])) for i, x in by_id(byte_repeats.remove_repeated_bytes(docs, size)).items()} == want
    cut = byte_repeats.remove_repeated_bytes(docs, size, as_text=True, carry=("source", "n_words")).collect()
    assert all(r.kept is not None and r.carried.n_words == "clash" for r in cut)


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_arrays_sort_suffixes(letters):
    data = np.random.default_rng(letters).integers(0, letters, 700).astype(np.uint8)
    raw, order = data.tobytes(), suffixes.suffix_array(data)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    shared = suffixes.common_prefixes(data, order, 90, 16)
    for a, b, n in zip(order, order[1:], shared[1:]):
        assert n == min(90, len(os.path.commonprefix([raw[a:], raw[b:]])))


def test_search_across_shards(monkeypatch):
    monkeypatch.setattr(byte_repeats, "SHARD_BYTES", 2000)
    rng = np.random.default_rng(5)
    parts = [rng.integers(97, 123, 700).astype(np.uint8) for _ in range(12)]
    parts += [np.concatenate([p[:500], [65], rng.integers(97, 123, 199)]).astype(np.uint8) for p in parts]
    counts = np.full(24, 301)
    marks = byte_repeats._search(np.concatenate(parts), np.arange(24) * 700, counts, 400)
    assert all(m[:101].all() and not m[101:].any() for m in marks)


def test_text_around_a_common_passage_spreads_over_tasks(monkeypatch):
    monkeypatch.setattr(byte_repeats, "CROWD", 20, raising=False)
    rng, size, ranges = random.Random(9), 400, 16
    invent = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    footer = invent(900)
    texts = [invent(500) + footer + invent(500) for _ in range(60)]
    texts += [texts[0], texts[1][:1000], footer[:450] + "é" + invent(300), None, ""]
    chunks = [pa.table({"chunk": pa.array([k] * len(texts[k::3]), pa.int32()), "id": pa.array(range(k, len(texts), 3), pa.int64()), "text": texts[k::3]}) for k in range(3)]

    def meet(rows, by):
        return [rows.filter(pa.array([x == key for x in rows[by].to_pylist()])) for key in sorted(set(rows[by].to_pylist()))]

    kinds = pa.concat_tables(byte_repeats._judge_anchors(t) for t in meet(pa.concat_tables(byte_repeats._send_anchors(size, ranges, c) for c in chunks), "range"))
    sent = meet(pa.concat_tables(byte_repeats._send_mixed(size, ranges, c, r) for c, r in zip(chunks, meet(kinds, "chunk"))), "range")
    assert max(t.nbytes for t in sent) < 3 * sum(t.nbytes for t in sent) / ranges
    replies = meet(pa.concat_tables(byte_repeats._judge(size, t) for t in sent), "chunk")
    found = {r["doc_id"]: r["kept"] for c, r in zip(chunks, replies) for r in byte_repeats._remove(size, ranges, False, c, r).to_pylist()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[a:a + size] for t in data for a in range(len(t) - size + 1))
    for i, t in enumerate(data):
        gone = {a + k for a in range(len(t) - size + 1) if seen[t[a:a + size]] > 1 for k in range(size)}
        assert found[i] == bytes(x for k, x in enumerate(t) if k not in gone)


def plain_groups(texts, size, percent):
    sets, holders, group = {}, defaultdict(list), {i: i for i in texts}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[a:a + size]) for a in range(len(w) - size + 1)} or ({tuple(w)} if w else set())

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sorted(sets):
        for j, common in Counter(j for s in sets[i] for j in holders[s]).items():
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((top(i), top(j)))
                group[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), top(i)) for i in texts}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicate_groups_equal_all_pairs(docs, texts, size, percent):
    assert by_id(shingle_join.group_by_shingles(docs, size, percent)) == plain_groups(texts, size, percent)


@pytest.mark.parametrize("visitors", [0, 1, 6])
def test_groups_of_large_clusters_equal_all_pairs(spark, monkeypatch, visitors):
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 5)
    monkeypatch.setattr(shingle_join, "VISITORS", visitors)
    words = [f"w{k * k % 977}x{k}" for k in range(400)]
    # Made up: a path of texts that are only linked to their neighbours, near copies of one text, and its distant relatives.
    texts = {(k * 17) % 40: " ".join(words[4 * k:4 * k + 100]) for k in range(40)}
    texts |= {100 + k: " ".join(words[300:360] + [f"end{k}"]) for k in range(30)}
    texts |= {200 + k: " ".join(words[300:300 + 43 + k] + [f"other{k}"] * 2) for k in range(12)}
    docs = spark.createDataFrame([*texts.items(), (None, texts[100]), (101, texts[101])], "doc_id long, text string")
    found = shingle_join.group_by_shingles(docs, 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == plain_groups(texts, 4, 85)
    assert [r.component_id for r in found if r.doc_id is None] == [100]
    assert len(found) == len(texts) + 2


def test_components_of_a_long_path(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(500, 501)], "a long, b long"))
    assert by_id(components.connected_components(links)) == {i: (0,) for i in range(201)} | {500: (500,), 501: (500,)}


def test_benchmark_text_equals_a_plain_search(spark, docs, texts):
    items = [(1, texts[0][5:300]), (2, "one"), (3, None), (4, ""), (5, "Same, the SAME"), (None, texts[3][:200]), (7, texts[0][5:300])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut, size, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 10, defaultdict(set)
    for i, t in items:
        w = cut.findall((t or "").translate(LOWER))
        n = min(size, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[a:a + n])].add(i)
    want = {}
    for i, t in texts.items():
        w, hit, found = cut.findall((t or "").translate(LOWER)), set(), set()
        for n in {len(x) for x in windows}:
            for a in range(len(w) - n + 1):
                if tuple(w[a:a + n]) in windows:
                    hit.update(range(a, a + n))
                    found |= windows[tuple(w[a:a + n])]
        want[i] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    assert {i: x[:3] for i, x in by_id(decontamination.remove_benchmark_text(docs, benchmark, size)).items()} == want


def test_token_counts_equal_the_tokenizer(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    count = lambda t: len(whole.encode(t, add_special_tokens=False).ids)
    ours = token_counts.text_counter(open(path, encoding="utf-8").read())
    odd = ["  a  b ", "a \n b", "a\n b", " \t q", "x<|endoftext|> y <|endoftext|>", "<|endoftext|> z", "a\x1c b \x1cc", "é　z 12 3!! 's", "a\x85 b",
           "", None, "a", "a\n\nb c\n", "y" * 5000, "a " + "b" * 5000 + " c"]
    assert ours(pa.array(odd)).tolist() == [count(t or "") for t in odd]
    assert ours(pa.array([], pa.string())).tolist() == []
    cache = scratch_path(spark, "token-counts")
    want = {i: (len((t or "").encode()), count(t or "")) for i, t in texts.items()}
    assert by_id(token_counts.count_tokens(docs, path, cache)) == want
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in texts.values()})
    assert by_id(token_counts.count_tokens(docs, path, cache)) == want
    assert spark.read.parquet(cache).count() == stored


def test_quality_measures_and_verdicts(spark, docs, texts):
    measured = quality_votes.measure(docs).cache()
    for r in measured.collect():
        w, windows, again = WORD.findall(r.text or ""), Counter(), set()
        windows.update(tuple(w[a:a + 3]) for a in range(len(w) - 2))
        again.update(a + k for a in range(len(w) - 2) if windows[tuple(w[a:a + 3])] > 1 for k in range(3))
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert tuple(r.measures)[:5] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(again))
    # Made-up junk: shouted and full of symbols.
    junk = spark.createDataFrame([(1000 + i, " ".join(f"{w.upper()}$$$!" for w in (texts[i] or "").split())) for i in range(6)], "doc_id long, text string")
    both = quality_votes.measure(docs.select("doc_id", "text").union(junk))
    kept = {r.doc_id: r.kept for r in quality_votes.judge_quality(both, quality_votes.learn_votes(both)).collect()}
    assert not any(kept[1000 + i] for i in range(6)) and all(kept[i] for i in range(60))


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    # Two invented languages with syllables of their own.
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    rows = [(i, make(["an", "the", "sh", "ing"] if i % 2 else ["ñe", "que", "ció", "ll"]), "ab"[i % 2]) for i in range(80)]
    frame = spark.createDataFrame(rows + [(98, None, "a"), (99, "12 !", None), (97, "½ ② Ⅷ", None), (96, "the an que ció the ll", None)], "doc_id long, text string, lang string")
    known = language_id.learn_dictionaries(frame.where("doc_id < 40"))
    found = by_id(language_id.identify_language(frame, known, min_margin=0.01))
    assert all(found[i][0] == "ab"[i % 2] and found[i][2] for i in range(40, 80))
    assert all(found[i][0] is None and not found[i][2] for i in (97, 98, 99))
    # A mixture of both is told with a narrow margin, if at all.
    strict = by_id(language_id.identify_language(frame, known, min_margin=0.3))
    assert strict[96][0] == found[96][0] and not strict[96][2] and strict[40][2]


def test_word_model_beats_word_frequencies_on_unseen_text(spark):
    rng = random.Random(2)
    follows = {w: rng.choices(range(300), k=4) for w in range(300)}

    def walk():
        w, out = rng.randrange(300), []
        for _ in range(120):
            out.append(f"w{w}")
            w = rng.choice(follows[w])
        return " ".join(out)

    frame = spark.createDataFrame([(i, walk(), i % 5 > 0) for i in range(150)] + [(900, None, None), (901, "", True)], "doc_id long, text string, learn boolean")
    found = {r.doc_id: r for r in pitman_yor.score_texts(frame).collect()}
    unseen = [r for r in found.values() if not r.learned and r.doc_id < 900]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)
    assert found[900].n_tokens == found[901].n_tokens == 1
    assert {r.train_tokens for r in found.values()} == {120 * 121 + 1}
    assert all(r.score < 0 for r in found.values())


def test_co_training_on_kept_back_labels(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(("WORD$$" if i % 4 == 0 else "word") + str(rng.randrange(90)) for _ in range(50)), f"s{i % 4}", i, (0 if i % 4 == 0 else 1) if i % 3 else None)
            for i in range(400)] + [(998, None, None, None, None), (999, "", "s1", 0, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, n long, label int")
    model = cotraining.learn_quality(frame, ("source", "n"), "label")
    found = by_id(cotraining.score_documents(frame, model, ("source", "n")))
    assert all((found[i][2] > 0.5) == (i % 4 != 0) for i in range(0, 400, 3)) and len(found) == 402


def test_views_learn_from_all_documents_without_labels(spark):
    """A mark that no labelled text has is learned from the page view, whatever part of the table bears it."""
    rng = random.Random(8)
    text = lambda mark: " ".join(mark + str(rng.randrange(90)) for _ in range(40))
    known = [(i, text("word" if i % 2 else "WORD$$"), "fine" if i % 2 else "poor", i % 2) for i in range(200)]
    others = [(i, text("word" if i % 2 else "|<>|"), "fine" if i % 2 else "poor", None) for i in range(200, 3000)]
    unseen = [(i, text("|<>|"), None, None) for i in range(3000, 3020)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, source string, label int")
    scores = [by_id(cotraining.score_documents(frame(unseen), cotraining.learn_quality(frame(rows), ("source",), "label"), ("source",)))
              for rows in (known, known + others)]
    assert all(scores[1][i][0] < scores[0][i][0] and scores[1][i][0] < 0.1 for i in scores[0])


@pytest.mark.parametrize("bad, good", [(1, 1), (30, 200), (500, 500)])
def test_surest_documents_by_quantile(bad, good):
    odds = np.round(np.random.default_rng(2).normal(0, 4, 1000), 1) + 0.02
    bins = cotraining._bins(odds)
    low, high, below, above = cotraining.surest(np.bincount(bins, minlength=1202), bad, good)
    ordered = np.sort(odds)
    assert (below, above) == (np.count_nonzero(bins <= low), np.count_nonzero(bins >= high))
    assert below == np.count_nonzero(odds <= min(ordered[bad - 1], -2)) and above == np.count_nonzero(odds >= max(ordered[-good], 2))


def test_learned_quality_of_odd_tables(spark):
    from corpuslog.llm import queries

    # Other columns share names with those that the job makes itself.
    columns = "doc_id long, text string, lang string, source string, n_chars long, label string, id string, page string"
    rows = [(i, "good words " * 9 if i % 2 else "$$ BAD $$ " * 9, "en", "s", 90, "x", "x", "x") for i in range(60)]
    labels = [(i, i % 2, 0) for i in range(0, 60, 1)]
    for docs, known in ((rows, labels), (rows, []), ([], []), ([], labels)):
        folder = scratch_path(spark, "tables")
        spark.createDataFrame(docs, columns).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(known, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        found = {r.doc_id: r.score for r in queries.learned_quality(spark, folder).collect()}
        assert sorted(found) == [r[0] for r in docs]
        assert all((s > 0.5) == (i % 2 == 1) if known else s == 0.5 for i, s in found.items())
    frame = spark.createDataFrame(rows, columns)
    assert set(language_id.learn_dictionaries(frame)) == {"en"}


def test_labels_meet_features_and_not_texts(spark):
    """A table of labels too large to broadcast costs less disk than the texts take, and teaches as a column does."""
    rng = random.Random(3)
    text = lambda i: " ".join(("word" if i % 2 else "$$") + str(rng.randrange(10**9)) for _ in range(1500))
    rows = [(i, text(i), "s", i % 2 if i % 3 else None) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, label int")
    folder = scratch_path(spark, "tables")
    frame.drop("label").write.parquet(f"{folder}/documents")
    docs, labels = spark.read.parquet(f"{folder}/documents"), frame.select("doc_id", "label").where("label IS NOT NULL")

    def stored():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()))

    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, "-1")
    try:
        before = stored()
        model = cotraining.learn_quality(docs, ("source",), "label", labels=labels)
        assert stored() - before < 2e6 < sum(len(r[1]) for r in rows) / 5
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert np.allclose(model.text, cotraining.learn_quality(frame, ("source",), "label").text, atol=1e-6)


def test_shortages_go_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 1000}
    assert mixture.leaf_budgets(100, tokens, {}, 1) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixture.leaf_budgets(300, tokens, {("a",): 2}, 1) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 190}


def test_mixture_meets_budgets_to_one_document(docs, spark):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    weights = {("en", "src0"): 6.0}
    mixed = mixture.mix_sources(docs, levels, weights, 1.0)
    got = defaultdict(int)
    size = lambda t: -(-len((t or "").encode()) // 4)
    for r in mixed.collect():
        got[("en", r.source)] += size(r.text)
    held, largest = defaultdict(int), 0
    for r in docs.collect():
        held[("en", r.source)] += size(r.text)
        largest = max(largest, size(r.text))
    for leaf, budget in mixture.leaf_budgets(sum(held.values()), held, weights, 4).items():
        assert budget <= got[leaf] + 1 and got[leaf] < budget + largest + 1
    assert mixture.mix_sources(docs.limit(0), levels, {}, 1.0).count() == 0


def test_source_mixture_meets_its_target_weights_in_tokens(spark, monkeypatch):
    """Each leaf gets its budget in counted tokens, exceeded by less than one document."""
    from tokenizers import Tokenizer

    monkeypatch.setattr(queries, "LONG_TOKENS", 60)
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(11)
    rows = [(i, " ".join(rng.choice(["river", "Straße", "wald", "señor", "12", "x9q"]) for _ in range(rng.randrange(0, 70))),
             rng.choice(["en", "en", "de", None]), rng.choice(["src0", "src0", "src1"])) for i in range(400)]
    folder = scratch_path(spark, "tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    tokens = {i: len(whole.encode(text, add_special_tokens=False).ids) for i, text, _, _ in rows}
    leaf = {i: ("long" if tokens[i] >= 60 else "short", lang, source) for i, _, lang, source in rows}
    held, got = defaultdict(int), defaultdict(int)
    for i, n in tokens.items():
        held[leaf[i]] += n
    for r in queries.source_mixture(spark, folder).collect():
        got[leaf[r.doc_id]] += tokens[r.doc_id]
    budgets = mixture.leaf_budgets(0.5 * sum(held.values()), held, queries.MIXTURE_WEIGHTS, 4)
    assert len(budgets) == 12 and sum(budgets.values()) == pytest.approx(0.5 * sum(held.values()))
    for path, budget in budgets.items():
        assert budget - 1 <= got[path] < budget + max(tokens.values())


def test_empty_tables_stay_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    measured = quality_votes.measure(none)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for found in (passages.remove_repeated_passages(none), byte_repeats.remove_repeated_bytes(none), shingle_join.group_by_shingles(none),
                  decontamination.remove_benchmark_text(none, items), language_id.identify_language(none, language_id.learn_dictionaries(none)),
                  quality_votes.judge_quality(measured, quality_votes.learn_votes(measured)), token_counts.count_tokens(none, path, scratch_path(spark, "token-counts")),
                  pitman_yor.score_texts(none.withColumn("learn", F.lit(True)))):
        assert found.count() == 0


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f g h i j k l m n"), (1, "a b c d e f g h i j k l m n"), (1, "a b c d e f g h i j k l m n"), (2, "a b c d e f g h i j k l m n o")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, passages.remove_repeated_passages(frame).select("doc_id", "n_removed").collect())) == [
        "Row(doc_id=1, n_removed=0)", "Row(doc_id=1, n_removed=0)", "Row(doc_id=2, n_removed=14)", "Row(doc_id=None, n_removed=14)"]
    assert {r.component_id for r in shingle_join.group_by_shingles(frame).collect()} == {1}


def test_pipeline_keeps_the_columns_of_documents(spark, docs):
    import corpus_pipeline

    folder = scratch_path(spark, "tables")
    docs.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, make_texts()[2][:150])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    assert result.count() > 0


def test_pipeline_keeps_one_of_repeated_rows_and_of_copies_without_id(spark):
    import corpus_pipeline

    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(90)) for _ in range(6)]
    # Rows repeated, copied without an id, without any id, and two texts under one id.
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (5, texts[4]), (5, texts[5])]
    found = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("near duplicates", "repeated text"):
        found = stages[name](spark, found, "")
    want = [(1, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (5, texts[4]), (5, texts[5])]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("letters, fewer", [(2, 50), (9, 39)])
def test_pipeline_keeps_one_copy_of_a_passage_of_over_50_words(spark, letters, fewer):
    import corpus_pipeline

    # Invented words; 51 short ones take fewer than 400 bytes, 51 long ones more.
    rng = random.Random(letters)
    passage, *own = (" ".join("".join(rng.choices(string.ascii_lowercase, k=letters)) for _ in range(n)) for n in (51, 80, 80, 80, 80, 80))
    holders = [f"{a}\n{passage}\n{a[::-1]}\n" for a in own[:4]]
    # What is no longer than 50 words and 400 bytes may stand elsewhere.
    clean = f" {own[4]}\n\n{' '.join(passage.split()[:fewer])}\t"
    # One document without an id, and two texts under one.
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in zip((7, 7, None, 3, 4), [*holders, clean])], "doc_id long, text string, n_chars long")
    rows = dict(corpus_pipeline.STAGES)["repeated text"](spark, docs, "").collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    found = {r.text for r in rows}
    kept = [t for t in holders if t in found]
    assert len(kept) == 1
    assert found == {clean, *kept, *(t.replace(passage + "\n", "") for t in holders if t not in kept)}
