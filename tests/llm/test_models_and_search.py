"""Models by held-out accuracy and proper probabilities; search and sharding by brute force."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import chunks
from ledgerlake.llm.language_model import HALF, ByteTrie, score_documents, text_grams
from ledgerlake.llm.sharding import place_in_shards, rendezvous_shard
from ledgerlake.llm.toxicity import score_toxicity, train, train_on
from ledgerlake.llm.vector_search import top_inner_products


def labelled(n, seed=3):
    """Made-up texts of invented words; the toxic ones hold invented insults."""
    rng = random.Random(seed)
    parts = "ka lo mi ren tus va per sol din".split()
    word = lambda: "".join(rng.choices(parts, k=rng.randrange(1, 5)))
    return [(" ".join([word() for _ in range(60)] + ([rng.choice(["blarghead", "snorfwit"])] * (i % 3 == 0)) + [word() for _ in range(9)]), int(i % 3 == 0)) for i in range(n)]


def test_toxicity_on_held_out_texts_and_disguised_words(spark, corpus):
    texts = labelled(400)
    model = train([(t.encode(), y) for t, y in texts[:300]])
    rows = [(i, t) for i, (t, _) in enumerate(texts[300:])] + [(1000, "you s.n.o.r.f.w.i.t"), (1001, "a bla-rghxead"), (1002, None), (1003, "")]
    got = {r["doc_id"]: r["score"] for r in score_toxicity(corpus(rows), model).collect()}
    right = sum((got[i] >= 0.3) == y for i, (_, y) in enumerate(texts[300:]))
    assert right >= 97 and got[1000] >= 0.3 and got[1001] >= 0.3 and got[1002] == got[1003] == 0


@pytest.mark.parametrize("fault", ["blarghead", "snorfwit", None])
def test_toxicity_withstands_wrong_labels(spark, corpus, fault):
    """One clean text quotes an insult, or one label in twenty is wrong."""
    texts = labelled(700)
    rng = random.Random(8)
    train_texts = [(t, 1 - y if fault is None and rng.random() < 0.05 else y) for t, y in texts[:500]]
    if fault:
        train_texts[1] = (train_texts[1][0] + " " + fault, 0)
    model = train([(t.encode(), y) for t, y in train_texts])
    got = {r["doc_id"]: r["score"] >= 0.3 for r in score_toxicity(corpus([(i, t) for i, (t, _) in enumerate(texts[500:])]), model).collect()}
    toxic = [got[i] for i, (_, y) in enumerate(texts[500:]) if y]
    clean = [got[i] for i, (_, y) in enumerate(texts[500:]) if not y]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.05 * len(clean)


def test_toxicity_without_labels_is_defined(spark, corpus):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_on(corpus([(1, "text")]), labels, F.lit(True))
    assert [0 <= r["score"] <= 1 for r in score_toxicity(corpus([(1, "text"), (2, None)]), model).collect()] == [True, True]


def test_byte_probabilities_sum_to_one():
    grams, _ = text_grams([t.encode() for t, _ in labelled(40)])
    keys, counts = np.unique(grams, return_counts=True)
    short, which = np.unique(keys & np.uint64(0xFFFFFF), return_inverse=True)
    trie = ByteTrie((keys[counts > 1], counts[counts > 1]), (short, np.bincount(which, weights=counts).astype(np.int64)))
    for context in (int(keys[9]), int(keys[-1]), 0x0102030405_00):
        row = np.uint64(context >> 8 << 8) | np.arange(256, dtype=np.uint64)
        assert math.isclose((10 ** trie.log_probabilities(row)).sum(), 1, rel_tol=1e-9)
    assert HALF == 0.5


def test_word_counts_match_and_the_model_beats_byte_frequencies(corpus):
    rows = [(i, t) for i, (t, _) in enumerate(labelled(200))] + [(900, None), (901, "Never SEEN")]
    got = {r["doc_id"]: r for r in score_documents(corpus(rows), F.col("doc_id") % 10 != 0).collect()}
    counts = Counter(w for i, t in rows if i % 10 for w in [*(t or "").lower().split(), "\n"])
    total, kinds = sum(counts.values()), len(counts)
    for i, text in rows:
        words = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    held_out = [r for i, r in got.items() if i % 10 == 0 and i < 900]
    seen = Counter(" ".join(t for _, t in rows[:200]))
    plain = sum(math.log10(seen[c] / sum(seen.values())) for i, t in rows[:200] if i % 10 == 0 for c in t)
    assert sum(r["score"] for r in held_out) > 0.75 * plain


def test_distributed_scores_equal_those_of_one_trie(corpus, monkeypatch):
    monkeypatch.setattr(chunks, "LEAST_CHUNK", 4000)  # several chunks, shards and branches
    rows = [(i, t) for i, (t, _) in enumerate(labelled(60))] + [(900, None), (901, "Never SEEN \u00e9"), (7, "same id"), (None, "no id")]
    texts = [(t or "").encode() for _, t in rows]
    grams, _ = text_grams([t for (i, _), t in zip(rows, texts) if i is not None and i % 3])
    keys, counts = np.unique(grams, return_counts=True)
    short, which = np.unique(keys & np.uint64(0xFFFFFF), return_inverse=True)
    trie = ByteTrie((keys, counts), (short, np.bincount(which, weights=counts).astype(np.int64)))
    expected = sorted((i or -1, float(trie.log_probabilities(text_grams([t])[0]).sum())) for (i, _), t in zip(rows, texts))
    found = sorted((r["doc_id"] or -1, r["score"]) for r in score_documents(corpus(rows), F.col("doc_id") % 3 != 0).collect())
    assert [i for i, _ in found] == [i for i, _ in expected]
    assert np.allclose([s for _, s in found], [s for _, s in expected], rtol=1e-5)


def test_search_matches_brute_force_with_ties_and_odd_vectors(spark, corpus):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(60)] + [(i, [0.5] * 6) for i in range(60, 100)]
    rows += [(100, None), (101, [None] + [1.0] * 5), (102, [float("nan")] * 6), (103, [float("inf")] * 6), (110, [1.0] * 3), (None, [1.0] * 6)]
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=7).collect()
    expected = []
    for q in (i for i in vectors if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))[:7]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_search_counts_scores_just_above_a_refined_bin_once(spark):
    scores = [617] * 9 + [420] + [412] * 35  # the first bins are 157 wide; one of them is 410 to 566
    rows = [(0, [100.0, 1.0])] + [(i, [float(s // 100), float(s % 100)]) for i, s in enumerate(scores, 1)]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=10, scale=1.0).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found) == [(i, i, s) for i, s in enumerate(scores[:10], 1)]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(5000).select("id", rendezvous_shard(F.col("id"), [1, 2, 0, 1]).alias("shard"), rendezvous_shard(F.col("id"), [1, 2, 0, 1, 1]).alias("grown"))
    placed = place_in_shards(rows.unionAll(rows.limit(50))).collect()
    assert all(r["grown"] in (r["shard"], 4) for r in placed)
    sizes = Counter(r["shard"] for r in placed)
    assert set(sizes) == {0, 1, 3} and 0.45 < sizes[1] / len(placed) < 0.55
    assert all({r["slot"] for r in placed if r["shard"] == s} == set(range(n)) for s, n in sizes.items())
    assert zlib.crc32(b"") == 0
