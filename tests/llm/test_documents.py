"""Document operators against brute force, on texts made up for the tests."""

import os
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.language_model import score_documents
from ledgerlake.llm.leaks import find_leaks
from ledgerlake.llm.licenses import find_licenses
from ledgerlake.llm.packing import fill_window, pack_pieces, token_pieces
from ledgerlake.llm.repeats import cut_repeats
from ledgerlake.llm.simhash import close_links, near_duplicates
from ledgerlake.llm.token_counts import count_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_texts(seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["é", "The", "a,b", " x"]
    shared = " ".join(rng.choices(words, k=40))
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 120))) for _ in range(30)]
    texts += [texts[3], texts[3] + " end", f"{texts[5]}\n{shared}\t\t{texts[6]}", f"  {shared}  ", "\v".join(shared.split()), None, "", " ", "x" * 5000, "long " * 3000]
    return list(enumerate(texts)) + [(7, shared), (None, texts[3]), (None, None)]


def brute_cut(rows, window=13):
    first = {}
    top = float("inf")
    for i, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            first[run] = min(first.get(run, top), top if i is None else i)
    out = []
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < (top if i is None else i):
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def test_repeated_passages_match_brute_force(corpus):
    rows = some_texts()
    got = [(r["doc_id"], r["n_words"], r["n_removed"], " ".join(WORD.findall(r["text"]))) for r in cut_repeats(corpus(rows)).collect()]
    assert Counter(got) == Counter(brute_cut(rows))


def test_texts_without_repeats_stay_as_they_were(corpus):
    rows = [(1, "one  two\n three "), (2, "")]
    out = cut_repeats(corpus(rows)).collect()
    assert {(r["doc_id"], r["text"], r["chunk"]) for r in out} == {(1, "one  two\n three ", "own"), (2, "", "own")}


def test_near_duplicates_broadcast_no_fingerprints(spark):
    marks = spark.range(100).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("node"))
    assert "Broadcast" not in close_links(marks, 4)._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_match_brute_force(corpus):
    rows = [(i, t) for i, t in some_texts(2) if i is not None]
    mark = {}
    for n, (i, text) in enumerate(rows):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        mark[n] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    group = {n: rows[n][0] for n in mark}
    changed = True
    while changed:
        changed = False
        for a in mark:
            for b in mark:
                if (mark[a] ^ mark[b]).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    got = Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in near_duplicates(corpus(rows)).collect())
    assert got == Counter((rows[n][0], mark[n], group[n]) for n in mark)


def test_leaked_items_are_found_inside_long_texts(spark, corpus):
    item = " ".join(f"q{i}" for i in range(20))
    rows = [(1, "start " * 900 + item.upper() + " end" * 900), (2, item[:40]), (3, None), (4, " ".join(item.split()[:17]))]
    items = spark.createDataFrame([("a", item), ("b", "too short"), ("c", None), ("a", item)], "item_id string, text string")
    found = find_leaks(corpus(rows), items).collect()
    assert Counter((r["doc_id"], r["item_id"], r["matched"], r["shingles"]) for r in found) == Counter({(1, "a", 16, 16): 2, (4, "a", 13, 16): 2})


def brute_leaks(rows, items, containment=0.8):
    """Leaks by comparing the word runs of every document with those of every item."""
    def runs(text, width):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}

    out = Counter()
    for name, item in items:
        width = min(5, len(WORD.findall(item or "")))
        wanted = runs(item, width) if width else set()
        for i, text in rows:
            matched = len(wanted & runs(text, width)) if wanted else 0
            if wanted and matched / len(wanted) >= containment - 1e-9:
                out[i, name, matched, len(wanted)] += 1
    return out


def test_leaks_match_a_search_of_all_pairs(spark, corpus):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    phrase = "a phrase that stands in very many items"
    items = [(f"i{n}", " ".join(rng.choices(words, k=rng.choice([1, 2, 3, 4, 5, 6, 9, 17, 40, 150]))) + (f" {phrase}" if n % 3 == 0 else "")) for n in range(120)]
    items += [("none", None), ("blank", " "), ("same", items[7][1]), ("question", "capital of France?"), ("loop", "go on " * 30)]
    rows = [(900, "Capital  of france?"), (901, phrase), (902, None), (903, ""), (904, "go on " * 400)]
    for n in range(150):
        parts = []
        for _, item in rng.sample(items[:120], 4):
            own = item.split()
            for _ in range(rng.randrange(0, 3) if len(own) > 8 else 0):  # a changed word breaks up to five shingles
                own[rng.randrange(len(own))] = "changed"
            cut = rng.randrange(0, len(own) // 4 + 1)
            parts += own[cut:] + rng.choices(words, k=rng.randrange(0, 200)) + own[:cut]
        rows.append((n, " ".join(parts)))
    found = find_leaks(corpus(rows), spark.createDataFrame(items, "item_id string, text string")).collect()
    expected = brute_leaks(rows, items)
    assert len({shingles for _, _, _, shingles in expected}) > 8 and any(matched < shingles for _, _, matched, shingles in expected)
    assert Counter((r["doc_id"], r["item_id"], r["matched"], r["shingles"]) for r in found) == expected


def test_licence_notices_stand_anywhere(corpus):
    rows = [(1, "words before\nReleased under the MIT License!\nmore"), (2, "This work is licensed under the GNU General\nPublic License, version 3.\n\nrest"),
            (3, "the license of the house"), (4, None), (5, ""), (6, "Released under the MIT License. See LICENSE for details."),
            (7, "code " * 500 + "licensed under CC BY 4.0, released under the ISC license " + "code " * 500)]
    found = {(r["doc_id"], r["license"], r["first_word"], r["words"]) for r in find_licenses(corpus(rows)).collect()}
    assert found == {(1, "MIT", 2, 5), (2, "GPL-3.0", 0, 12), (6, "MIT", 0, 5), (7, "CC-BY-4.0", 500, 6), (7, "ISC", 506, 5)}


def brute_notices(text, notices, dice=0.8):
    """Licences of all runs of words that no closer run overlaps."""
    def words_of(t):
        return re.findall(r"[^\W_]+", (t or "").lower())

    words, runs = words_of(text), []
    pairs = list(zip(words, words[1:]))
    for number, (name, wording) in enumerate(notices):
        own = words_of(wording)
        known = set(zip(own, own[1:]))
        for first in (i for i, pair in enumerate(pairs) if pair in known):
            score, last = max((2 * len(known & set(pairs[first:last + 1])) / (len(known) + last - first + 1), -last)
                              for last in range(first, min(len(pairs), first + 2 * len(known))))
            if score >= dice - 1e-9:
                runs.append(((score, len(known), -number, -first), first, -last, name))
    return {name for rank, first, last, name in runs if not any(a <= last and first <= b and other > rank for other, a, b, _ in runs)}


def test_licence_notices_match_a_search_of_all_runs(corpus):
    rng = random.Random(4)
    words = "a b c d e f g h".split()
    notices = [(f"L{n}", " ".join(rng.choices(words, k=n))) for n in (3, 5, 8, 8, 13)]
    rows = []
    for n in range(200):
        text = rng.choices(words + ["x", "y", "z"], k=rng.randrange(0, 30))
        for _, wording in rng.sample(notices, 2):
            own = wording.split()
            own[rng.randrange(len(own))] = rng.choice(words)
            text += own + rng.choices(["x", "y", "z"], k=rng.randrange(0, 4))
        rows.append((n, " ".join(text)))
    found = {(r["doc_id"], r["license"]) for r in find_licenses(corpus(rows), notices=notices).collect()}
    expected = {(n, name) for n, text in rows for name in brute_notices(text, notices)}
    assert len({name for _, name in expected}) == 4 and found == expected


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


ODD_TEXTS = [(1, "Two  spaces \n x\n\n y   z"), (2, "a<|endoftext|>b <|ENDOFTEXT|> it's 12 I'LL"), (3, " \x1c tab\tÉcole ΣΑΣ"), (4, None), (5, ""), (6, "a\0b " * 9)]


def test_token_counts_match_the_tokenizer(corpus):
    path, reference = tokenizer("byte_bpe_50k.json")
    rows = some_texts() + ODD_TEXTS
    got = Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in count_tokens(corpus(rows), path).collect())
    assert got == Counter((i, len((t or "").encode()), len(reference.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)


def test_pieces_hold_every_token_once_and_fit(corpus):
    path, reference = tokenizer("word_bpe_49k.json")
    rows = [(i, t) for i, (_, t) in enumerate(some_texts() + ODD_TEXTS)]
    packed = pack_pieces(token_pieces(corpus(rows), path, capacity=256), capacity=256).collect()
    texts, sequences = {}, {}
    for r in sorted(packed, key=lambda r: r["start"]):
        assert r["start"] == len(texts.get(r["doc_id"], b"")) // 4 and r["length"] == len(r["ids"]) // 4
        texts[r["doc_id"]] = texts.get(r["doc_id"], b"") + bytes(r["ids"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids + [2]
        assert texts[i] == b"".join(n.to_bytes(4, "little") for n in ids)
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256


@pytest.mark.parametrize("seed", range(20))
def test_a_window_is_filled_as_well_as_can_be(seed):
    rng = random.Random(seed)
    lengths = [rng.randrange(1, 60) for _ in range(9)]
    rest = sorted(lengths)[:-1]
    best = max(s for s in (max(lengths) + sum(x for k, x in enumerate(rest) if m >> k & 1) for m in range(256)) if s <= 100)
    counts = dict(Counter(lengths))
    taken = fill_window(counts, 100)
    assert sum(taken) == best and Counter(taken) + Counter(counts) == Counter(lengths)


def test_empty_tables_give_empty_results(spark, corpus):
    none, path = corpus([]), tokenizer("byte_bpe_50k.json")[0]
    for found in (score_documents(none, F.lit(True)), cut_repeats(none), near_duplicates(none), count_tokens(none, path), find_licenses(none),
                  find_leaks(none, spark.createDataFrame([], "item_id long, text string"))):
        assert found.collect() == []
