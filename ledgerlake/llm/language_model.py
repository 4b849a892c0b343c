"""Documents scored by a byte-level language model: prediction by partial matching.

The model is a trie of byte contexts with the bytes that followed them in the training texts. A
byte is predicted by its longest known context; if it never followed there, an escape leads to
the context one byte shorter, where the bytes already ruled out no longer count (exclusion).
Texts are read as their lower-case words, joined by single spaces, and an end mark.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.chunks import in_chunks
from ledgerlake.llm.wordhash import LOWER, find_words, hash_words, in_slices, mix, pack, text_bytes, unpack
from ledgerlake.session import fresh_dir

LONG, SHORT = 5, 2  # context bytes of the two tables that are counted; the others follow from them
HALF = 0.5          # each byte after a context gives half a count to the escape
WORDS, GRAMS = 0, 1
SLICE = 2 << 20     # text bytes whose grams are held at once; each takes sixty on the way
END = b"\n" * LONG


def _mask(size: int) -> np.uint64:
    return np.uint64((1 << 8 * size) - 1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def text_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every text, then its end mark, with the LONG bytes before it; where each text begins."""
    lines = [b" ".join(t.lower().split()) for t in texts]
    stream = np.frombuffer(END + b"".join(line + END for line in lines), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
    grams = stream[LONG:].copy()
    for back in range(1, LONG + 1):
        grams |= stream[LONG - back:-back] << np.uint64(8 * back)
    begins = np.cumsum(sizes) - sizes
    return grams[np.arange(sizes.sum()) + np.repeat(np.arange(len(lines)) * (LONG - 1), sizes)], begins


class ByteTrie:
    """Log10 probabilities of bytes after their contexts, from counts of long and short grams."""

    def __init__(self, long: tuple[np.ndarray, np.ndarray], short: tuple[np.ndarray, np.ndarray]) -> None:
        tables = {LONG: long, SHORT: short}
        for size in range(LONG - 1, -1, -1):
            if size not in tables:
                keys, counts = tables[size + 1]
                tables[size] = _summed(keys & _mask(size + 1), counts)
        self.levels = []
        for size in range(LONG, -1, -1):
            keys, counts = tables[size]
            contexts, total = _summed(keys >> np.uint64(8), counts)
            kinds = _summed(keys >> np.uint64(8), np.ones(len(keys), np.int64))[1]
            excluded = np.zeros(len(contexts), np.int64)
            if size and len(keys):  # what this context's bytes were counted after the next shorter one
                lower, lower_counts = tables[size - 1]
                seen = lower_counts[np.searchsorted(lower, keys & _mask(size))]
                excluded = _summed(keys >> np.uint64(8), seen)[1]
            self.levels.append((keys, counts, contexts, total, kinds, excluded))

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        found = np.zeros(len(grams))
        left = np.arange(len(grams))
        gone_count, gone_kinds = np.zeros(len(grams), np.int64), np.zeros(len(grams), np.int64)
        for size, (keys, counts, contexts, total, kinds, excluded) in zip(range(LONG, -1, -1), self.levels):
            if not len(left) or not len(keys):
                continue
            own = grams[left] & _mask(size + 1)
            at = np.minimum(np.searchsorted(contexts, own >> np.uint64(8)), len(contexts) - 1)
            known = contexts[at] == own >> np.uint64(8)
            new_kinds = kinds[at] - gone_kinds[left]
            room = total[at] - gone_count[left]
            entry = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hit = known & (keys[entry] == own)
            found[left[hit]] += np.log10((counts[entry[hit]] - HALF) / room[hit])
            escape = known & ~hit
            open_ = escape & (new_kinds > 0)
            found[left[open_]] += np.log10(HALF * new_kinds[open_] / room[open_])
            gone_count[left[escape]], gone_kinds[left[escape]] = excluded[at[escape]], kinds[at[escape]]
            left = left[~hit]
        found[left] -= np.log10(256 - gone_kinds[left])  # bytes never seen in training share what is left
        return found


def _table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(columns.items())})


def _dealt(bits: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    """Places of the entries that each shard gets, in order, by 32-bit hashes; shards without any are left out."""
    owner = ((bits * np.uint64(shards)) >> np.uint64(32)).astype(np.min_scalar_type(shards))
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(shards + 1))
    return [(s, order[ends[s]:ends[s + 1]]) for s in np.flatnonzero(ends[1:] > ends[:-1]).tolist()]


def _joined(blobs: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpack(x.as_py(), kind) for x in blobs)])


def score_documents(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its score, the log10 probability of its whole text.

    ``learns`` is an expression over the rows: the texts it holds for train the model. Beside
    the score stand those of a plain word model for comparison (``base_score``: counts of
    lower-case words, 0.1 added to each), n_tokens (words and one end mark), n_known (those that
    occur in training) and train_tokens. Null texts are empty; rows that share an id each keep
    their own row.

    The trie holds every context of the training texts and so grows with them. It is never in
    one place: chunks send their distinct grams to shards, which add up the counts; branches
    of the trie that share three context bytes are priced together, and every chunk gets the
    prices of its own grams. Only the counts of three-byte grams, 2 ** 24 at most, are broadcast.
    """
    spark = docs.sparkSession
    parts, shards, _ = in_chunks(docs, id_col, text_col, F.coalesce(learns, F.lit(False)).alias("learns"))
    branches = 2 * math.isqrt(shards) + 1

    def stored(rows: DataFrame, label: str, *by: str) -> DataFrame:
        path = fresh_dir(spark, label)
        rows.write.partitionBy(*by).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def words_of(table: pa.Table) -> tuple:
        offsets, data = text_bytes(table["text"])
        data = LOWER[data]
        words = find_words(offsets, data)
        return words, np.unique(hash_words(data, words), return_inverse=True)

    def grams_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return text_grams([t.encode() for t in table["text"].to_pylist()])

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        """The distinct words and grams of a chunk, with their counts in training texts."""
        learn = table["learns"].to_numpy()
        words, (known, which) = words_of(table)
        used = np.bincount(which[learn[words.row]], minlength=len(known)).astype(np.int64)
        tables = []
        for part in in_slices(table, "text", SLICE):
            grams, begins = grams_of(part)
            learned = np.repeat(part["learns"].to_numpy(), np.diff(np.append(begins, len(grams))))
            marked, counts = np.unique(grams << np.uint64(1) | learned, return_counts=True)
            tables.append(_summed(marked >> np.uint64(1), np.where(marked & np.uint64(1), counts, 0)))
        found, counts = _summed(*map(np.concatenate, zip(*tables)))
        rows = [(shard, kind, key[0].as_py(), pack(keys[at]), pack(n[at]))
                for kind, keys, n, bits in ((WORDS, known, used, known), (GRAMS, found, counts, mix(found)))
                for shard, at in _dealt(bits >> np.uint64(32), shards)]
        return _table(rows, shard=pa.int32(), kind=pa.int32(), chunk=pa.int32(), keys=pa.binary(), counts=pa.binary())

    def add_words(table: pa.Table) -> pa.Table:
        """The corpus-wide counts of each chunk's words, and the sums of the shard as chunk -1."""
        keys = [unpack(x.as_py(), np.uint64) for x in table["keys"]]
        every, total = _summed(np.concatenate(keys), _joined(table["counts"], np.int64))
        rows = [(chunk, pack(own), pack(total[np.searchsorted(every, own)]), 0, 0) for chunk, own in zip(table["chunk"].to_pylist(), keys)]
        rows.append((-1, b"", b"", int(total.sum()), int((total > 0).sum())))
        return _table(rows, chunk=pa.int32(), keys=pa.binary(), counts=pa.binary(), tokens=pa.int64(), kinds=pa.int64())

    def add_grams(key: tuple, table: pa.Table) -> pa.Table:
        """The counts of a shard's grams, dealt to branches; as branch -1 those of their last three bytes."""
        every, total = _summed(_joined(table["keys"], np.uint64), _joined(table["counts"], np.int64))
        context = mix(every >> np.uint64(8) & _mask(SHORT + 1)) >> np.uint64(32)
        rows = [(branch, key[0].as_py(), pack(every[at]), pack(total[at])) for branch, at in _dealt(context, branches)]
        rows.append((-1, key[0].as_py(), *map(pack, _summed(every[total > 0] & _mask(SHORT + 1), total[total > 0]))))
        return _table(rows, branch=pa.int32(), shard=pa.int32(), keys=pa.binary(), counts=pa.binary())

    def add_short(table: pa.Table) -> pa.Table:
        short = _summed(_joined(table["keys"], np.uint64), _joined(table["counts"], np.int64))
        return _table([tuple(map(pack, short))], keys=pa.binary(), counts=pa.binary())

    asked = stored(parts.groupBy("chunk").applyInArrow(gather, "shard int, kind int, chunk int, keys binary, counts binary"), "text-counts", "kind")
    counted = stored(asked.filter(F.col("kind") == WORDS).groupBy("shard").applyInArrow(
        add_words, "chunk int, keys binary, counts binary, tokens long, kinds long"), "word-counts")
    trie = stored(asked.filter(F.col("kind") == GRAMS).groupBy("shard").applyInArrow(
        add_grams, "branch int, shard int, keys binary, counts binary"), "byte-contexts")

    sums = counted.agg(F.sum("tokens"), F.sum("kinds")).first()
    ends = docs.filter(learns).count()
    all_tokens, distinct = (sums[0] or 0) + ends, (sums[1] or 0) + (ends > 0)
    short = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    merged = trie.filter("branch = -1").groupBy(F.col("shard") % branches).applyInArrow(add_short, "keys binary, counts binary")
    for row in merged.toLocalIterator():
        short = _summed(*(np.concatenate([old, unpack(bytes(new), old.dtype)]) for old, new in zip(short, row)))
    sent = spark.sparkContext.broadcast(short)

    def price(table: pa.Table) -> pa.Table:
        """The log10 probabilities of a branch's grams, back to the shards that asked."""
        keys, counts = _summed(_joined(table["keys"], np.uint64), _joined(table["counts"], np.int64))
        prices = ByteTrie((keys[counts > 0], counts[counts > 0]), sent.value).log_probabilities(keys).astype(np.float32)
        found = [pack(prices[np.searchsorted(keys, unpack(x.as_py(), np.uint64))]) for x in table["keys"]]
        return table.select(["shard", "keys"]).append_column("prices", pa.array(found, pa.binary()))

    def answer(table: pa.Table, priced: pa.Table) -> pa.Table:
        keys, prices = _joined(priced["keys"], np.uint64), _joined(priced["prices"], np.float32)
        order = np.argsort(keys)
        keys, prices = keys[order], prices[order]
        found = [pack(prices[np.searchsorted(keys, unpack(x.as_py(), np.uint64))]) for x in table["keys"]]
        return table.select(["chunk", "shard"]).append_column("prices", pa.array(found, pa.binary()))

    def score(table: pa.Table, facts: pa.Table) -> pa.Table:
        words, (known, which) = words_of(table)
        slices = []
        for part in in_slices(table, "text", SLICE):
            grams, begins = grams_of(part)
            own, place = np.unique(grams, return_inverse=True)
            slices.append((own, place.astype(np.int32), begins))
        found = np.unique(np.concatenate([own for own, _, _ in slices]))
        dealt = dict(_dealt(mix(found) >> np.uint64(32), shards))
        counts, prices = np.zeros(len(known), np.int64), np.zeros(len(found))
        for fact in facts.to_pylist():
            if fact["prices"] is None:
                counts[np.searchsorted(known, unpack(fact["keys"], np.uint64))] = unpack(fact["counts"], np.int64)
            else:
                prices[dealt[fact["shard"]]] = unpack(fact["prices"], np.float32)
        rows = table.num_rows
        n_known = np.bincount(words.row, weights=(counts > 0)[which], minlength=rows) + (ends > 0)
        base = np.bincount(words.row, weights=np.log10(counts + 0.1)[which], minlength=rows) + np.log10(ends + 0.1)
        n_tokens = words.counts + 1
        return pa.table({"id": table["id"], "n_tokens": pa.array(n_tokens.astype(np.int64)), "n_known": pa.array(n_known.astype(np.int64)),
                         "train_tokens": pa.array(np.full(rows, all_tokens)),
                         "base_score": base - n_tokens * np.log10(all_tokens + 0.1 * (distinct + 1)),
                         "score": np.concatenate([np.add.reduceat(prices[np.searchsorted(found, own)][place], begins) for own, place, begins in slices])})

    priced = trie.filter("branch >= 0").groupBy("branch").applyInArrow(price, "shard int, keys binary, prices binary")
    prices = asked.filter(F.col("kind") == GRAMS).select("shard", "chunk", "keys").groupBy("shard").cogroup(
        priced.groupBy("shard")).applyInArrow(answer, "chunk int, shard int, prices binary")
    facts = prices.unionByName(counted.filter("chunk >= 0").select("chunk", "keys", "counts"), allowMissingColumns=True)
    return parts.groupBy("chunk").cogroup(facts.groupBy("chunk")).applyInArrow(
        score, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("id", id_col)
