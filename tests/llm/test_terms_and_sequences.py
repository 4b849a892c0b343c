"""Term statistics, ranked search and sequence filling against brute force, on texts made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import divergence, lexical_search
from ledgerlake.llm.configurations import plan_bins
from ledgerlake.llm.divergence import source_divergence
from ledgerlake.llm.jobs import run_fill_sequences
from ledgerlake.llm.lexical_search import rank_documents
from ledgerlake.llm.sequence_filling import fill_sequences, whole_pieces
from ledgerlake.llm.tokenizing import byte_level_encoder, tokenizer_source

LETTER_RUN = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
WORD_RUN = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def random_docs(n, seed):
    rng = random.Random(seed)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120)] + ["Été", "été", "A1b", "x-y", "ß", "中文"]
    docs = []
    for i in range(n):
        text = rng.choice([" ", "\n", ", "]).join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=rng.randrange(0, 60)))
        docs.append((i, rng.choice([text, text, text, text.upper(), None]), rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "b", "é", "Z", None])))
    docs += [(n, "only here", "de", "solo"), (n + 1, "", "nl", "a"), (n + 2, None, "nl", "b"), (n + 3, "w " * 5000, "en", "a"), (3, docs[3][1], "en", "a")]
    return docs


def brute_divergence(docs, least_docs, top):
    times, total_docs = defaultdict(Counter), defaultdict(Counter)
    sources = defaultdict(set)
    for _, text, lang, source in docs:
        lang, source, words = lang or "", source or "", LETTER_RUN.findall(lower(text or ""))
        sources[lang].add(source)
        times[lang, source].update(words)
        times[lang].update(words)
        total_docs[lang].update(set(words))
    rows = set()
    for lang, own in sources.items():
        kept = [t for t, n in total_docs[lang].items() if n >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of_lang = shares(times[lang])
        for source in own:
            p = shares(times[lang, source])
            pairs = []
            for other in own - {source}:
                q = shares(times[lang, other])
                pairs.append((-sum(abs(p[t] - q[t]) for t in kept), other.encode(), other))
            terms = [(of_lang[t] - p[t], t.encode(), t) for t in kept if times[lang, source][t] and p[t] > of_lang[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_divergence_matches_brute_force(spark, corpus, monkeypatch, small):
    if small:  # many slices and partial counts
        monkeypatch.setattr(divergence, "SHARES_AT_ONCE", 50)
        monkeypatch.setattr(divergence, "HELD_TERMS", 20)
    docs = random_docs(400, 1)
    table = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, lang string, source string, value string").repartition(5)
    got = [tuple(r) for r in source_divergence(table, least_docs=8, top_terms=7).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_divergence(docs, 8, 7)


def test_divergence_of_an_empty_table_is_empty(spark, corpus):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def brute_ranking(docs, queries, k):
    counts = [(i, Counter(WORD_RUN.findall(lower(text or "")))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    holders = Counter(t for _, c in counts for t in c)
    total = sum(c.total() for _, c in counts)
    rows = []
    for query, text in set(queries):
        scores = []
        for i, c in counts:
            damping = 25 + 75 * c.total() * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * damping))
                        for t in WORD_RUN.findall(lower(text or "")) if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        rows += [(query, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(rows)


@pytest.mark.parametrize("small", [False, True])
def test_ranking_matches_brute_force(spark, corpus, monkeypatch, small):
    if small:  # many segments and blocks of queries
        monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 3000)
        monkeypatch.setattr(lexical_search, "QUERY_BYTES", 400)
        monkeypatch.setattr(lexical_search, "BLOCK", 4)
        monkeypatch.setattr(lexical_search, "BLOCKS_AT_ONCE", 2)
    docs = [(i, text) for i, text, _, _ in random_docs(600, 2)] + [(None, "zz9 wa")]
    rng = random.Random(3)
    queries = [(q, " ".join(t for t in (docs[rng.randrange(600)][1] or "").split()[:rng.randrange(1, 30)])) for q in range(25)]
    queries += [(0, "waa WAA waa ßß zz9"), (1, None), (2, ""), (3, "unheard"), queries[4], (None, "wab")]
    got = rank_documents(corpus(docs).repartition(3), spark.createDataFrame(queries, "item_id long, text string"), k=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == brute_ranking(docs, queries, 5)


def test_ranking_of_empty_tables_is_empty(spark, corpus):
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(corpus([]), some).collect() == []
    assert rank_documents(corpus([(1, "a b")]), some.limit(0)).collect() == []


@pytest.mark.parametrize("lengths, most", [
    (list(range(1, 100)) * 300, 1.01), ([60] * 5000 + [40] * 5000, 1.0), ([51] * 3000, None), ([100] * 10 + [1] * 7, None), ([], None)])
def test_bins_hold_every_length_once_and_little_air(lengths, most):
    counts = Counter(lengths)
    plan = plan_bins(dict(counts), 100)
    held = Counter()
    for configuration, bins in plan:
        assert bins > 0 and sum(n * copies for n, copies in configuration) <= 100
        for n, copies in configuration:
            held[n] += copies * bins
    assert held == counts
    if most:
        assert sum(bins for _, bins in plan) <= most * math.ceil(sum(lengths) / 100) + 1


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_byte_level_encoder_gives_the_ids_of_the_library():
    tokenizer, encode = Tokenizer.from_file(tokenizer_path()), byte_level_encoder(tokenizer_source(tokenizer_path()))
    rng = random.Random(4)
    texts = ["".join(chr(rng.choice([rng.randrange(0x300), rng.randrange(0xD7FF), 32, 10, 39])) for _ in range(rng.randrange(30))) for _ in range(500)]
    for text in [*texts, "a<|endoftext|> b", " " * 5000, "it's  I'LL\t\n x", ""]:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def check_sequences(rows, ids, capacity):
    """Pieces are the documents, full but for the first, and fill gapless sequences; returns how many."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(ids)
    for doc, parts in pieces.items():
        parts.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in parts] == list(range(len(parts)))
        assert all(r["length"] == capacity for r in parts[1:])
        at = 0
        for r in parts:
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(np.array(ids[doc][at:at + r["length"]], "<u4").tobytes())
            at += r["length"]
        assert at == len(ids[doc])
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity
    return len(sequences)


def test_filled_sequences_hold_all_documents(spark, corpus, tmp_path, monkeypatch):
    from ledgerlake.llm import sequence_filling

    monkeypatch.setattr(sequence_filling, "NUMBERED_AT_ONCE", 40)
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["one", "zwei", "trois", "été", "x"], k=rng.choice([0, 3, 3, 3, 40, 300, 900, 5000]))) for _ in range(300)]
    texts += [None, "a" * 3000, "<|endoftext|>"]
    corpus(list(enumerate(texts))).repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    rows = run_fill_sequences(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    used = check_sequences(rows, ids, 1024)
    apart = sum(len(x) // 1024 + (len(x) % 1024 > 512) for x in ids.values())  # no two of these share a sequence
    assert used <= max(apart, math.ceil(sum(map(len, ids.values())) / 1024)) + 2


def test_filling_defines_odd_input(spark, corpus):
    assert fill_sequences(whole_pieces(corpus([]), tokenizer_path())).collect() == []
    twice = fill_sequences(whole_pieces(corpus([(1, "a b"), (1, "a b"), (None, None)]), tokenizer_path())).collect()
    assert sorted(r["length"] for r in twice) == [1, 3, 3]
    assert len({r["offset"] for r in twice}) == 3 and len({r["sequence_id"] for r in twice}) == 1
    with pytest.raises(ValueError):
        fill_sequences(spark.createDataFrame([(0,)], "length long"))
