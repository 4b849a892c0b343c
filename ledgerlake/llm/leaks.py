"""Benchmark items whose text stands inside documents.

An item counts as leaked when a document holds at least ``containment`` of its distinct
shingles (runs of five words, letter case of A-Z ignored). A short item in a long document
shares only a sliver of the document's shingles, so plain MinHash similarity misses it.

Here items are partitioned by size. An item's MinHash signature is its smallest shingle
hashes, and a document's sketch for a size class is every shingle hash up to the greatest
one in the signatures of that class, so a long document has a sketch as dense as a short
one. An item that may lack ``a`` of its shingles can lack no more than ``a`` hashes of its
signature: pairs that share fewer of them are ruled out for certain, and the others are
verified on all shingles. No leak is lost, and one phrase common to many items makes no
candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.wordhash import LOWER, find_words, hash_windows, hash_words, in_slices, text_bytes

SHINGLE = 5
BLOCK_BYTES = 16 << 20
PAIRS_AT_ONCE = 1 << 20
SLOTS = np.uint64((1 << 20) - 1)


class Shingles:
    """The words of a text column, hashed once, in runs of any length."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        offsets, data = text_bytes(texts)
        data = LOWER[data]
        self.words = find_words(offsets, data)
        self.hashes = hash_words(data, self.words)

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words, and where each row's begin (one more entry than rows)."""
        hashes, at = hash_windows(self.hashes, self.words, width)
        return hashes, np.searchsorted(self.words.row[at], np.arange(len(self.words.counts) + 1))


class SizeClass(NamedTuple):
    width: int           # words of a shingle
    keys: np.ndarray     # distinct hashes of the signatures, sorted; the last bounds the documents' sketches
    begins: np.ndarray   # where the items of each key begin in ``items`` (one more entry than keys)
    items: np.ndarray
    slots: np.ndarray    # a first look that rules out most hashes of a document


def may_lack(shingles: int, containment: float) -> int:
    """How many of its shingles an item may lack and still count as leaked."""
    return shingles - math.ceil(containment * shingles - 1e-9)


def signature_size(shingles: int, containment: float) -> int:
    """Hashes in an item's signature: enough that a leaked item shares more of them than it lacks."""
    return min(shingles, 2 * may_lack(shingles, containment) + 1)


def size_classes(sets: list[np.ndarray], widths: list[int], containment: float) -> list[SizeClass]:
    """Signatures of items, given as sorted shingle hashes, by shingle width and size up to a power of two."""
    members: dict[tuple[int, int], list[int]] = {}
    for i, (hashes, width) in enumerate(zip(sets, widths)):
        if len(hashes):
            members.setdefault((width, (len(hashes) - 1).bit_length()), []).append(i)
    classes = []
    for (width, _), items in sorted(members.items()):
        signatures = [sets[i][:signature_size(len(sets[i]), containment)] for i in items]
        hashes = np.concatenate(signatures)
        order = np.argsort(hashes, kind="stable")
        keys, begins = np.unique(hashes[order], return_index=True)
        slots = np.zeros(int(SLOTS) + 1, bool)
        slots[keys & SLOTS] = True
        classes.append(SizeClass(width, keys, np.append(begins, len(hashes)), np.repeat(items, [len(s) for s in signatures])[order], slots))
    return classes


def candidates(kind: SizeClass, needed: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of row and item that share at least ``needed`` hashes of the item's signature."""
    at = np.flatnonzero(hashes <= kind.keys[-1])
    at = at[kind.slots[hashes[at] & SLOTS]]
    key = np.searchsorted(kind.keys, hashes[at])
    known = kind.keys[key] == hashes[at]
    row = np.searchsorted(starts, at[known], side="right") - 1
    row, key = np.divmod(np.unique(row * len(kind.keys) + key[known]), len(kind.keys))
    counts = kind.begins[key + 1] - kind.begins[key]
    ends = np.cumsum(counts)
    a = 0
    while a < len(row):  # whole rows, about PAIRS_AT_ONCE shared hashes at a time
        last = row[min(np.searchsorted(ends, (ends[a - 1] if a else 0) + PAIRS_AT_ONCE), len(row) - 1)]
        b = int(np.searchsorted(row, last, side="right"))
        n = counts[a:b]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        item = kind.items[np.repeat(kind.begins[key[a:b]], n) + within]
        pairs, shared = np.unique(np.repeat(row[a:b], n) * len(needed) + item, return_counts=True)
        pairs = pairs[shared >= needed[pairs % len(needed)]]
        yield from zip((pairs // len(needed)).tolist(), (pairs % len(needed)).tolist())
        a = b


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle: int = SHINGLE,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and leaked item: doc_id, item_id, item_words, shingles, matched and containment.

    An item with fewer words than a shingle is one shingle of its own length, so it is found
    wherever its words stand in a row; ``item_words`` tells such matches, which may be chance,
    from others. Items are broadcast in blocks of about ``BLOCK_BYTES`` of text, and the
    documents are scanned once for each block. Null texts and texts without words never match;
    repeated documents and repeated items each give their own rows.
    """
    size = items.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = dict(items.dtypes)[item_col]
    found = None
    for number in range(blocks):
        block = items.filter(F.pmod(F.xxhash64(item_text_col), F.lit(blocks)) == number).select(item_col, item_text_col).toArrow()
        part = _scan(rows, block.column(0).combine_chunks(), block.column(1), kind, containment, shingle)
        found = part if found is None else found.unionAll(part)
    return found.withColumnsRenamed({"doc": id_col, "item": item_col})


def _scan(rows: DataFrame, names: pa.Array, texts: pa.ChunkedArray, kind: str, containment: float, shingle: int) -> DataFrame:
    wordings = Shingles(texts)
    lengths = wordings.words.counts.tolist()
    widths = [min(n, shingle) for n in lengths]
    runs = {width: wordings.runs(width) for width in set(widths) - {0}}
    sets = [np.unique(runs[w][0][runs[w][1][i]:runs[w][1][i + 1]]) if w else np.zeros(0, np.uint64) for i, w in enumerate(widths)]
    classes = size_classes(sets, widths, containment)
    needed = np.array([signature_size(len(s), containment) - may_lack(len(s), containment) for s in sets], np.int64)

    def leaks(texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Row, item and matched shingles of every leak."""
        own = Shingles(texts)
        for width in sorted({c.width for c in classes}):
            hashes, starts = own.runs(width)
            pairs = sorted(pair for c in classes if c.width == width for pair in candidates(c, needed, hashes, starts))
            row, held = -1, hashes
            for r, i in pairs:
                if r != row:
                    row, held = r, np.sort(hashes[starts[r]:starts[r + 1]])
                place = np.minimum(np.searchsorted(held, sets[i]), len(held) - 1)
                matched = int((held[place] == sets[i]).sum())
                if len(sets[i]) - matched <= may_lack(len(sets[i]), containment):
                    yield r, i, matched

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_slices(whole, "text")):
            out = list(leaks(batch.column("text")))
            yield pa.record_batch({
                "doc": batch.column("doc").take(pa.array([r for r, _, _ in out], pa.int64())),
                "item": names.take(pa.array([i for _, i, _ in out], pa.int64())),
                "item_words": pa.array([lengths[i] for _, i, _ in out], pa.int64()),
                "shingles": pa.array([len(sets[i]) for _, i, _ in out], pa.int64()),
                "matched": pa.array([m for _, _, m in out], pa.int64()),
                "containment": pa.array([m / len(sets[i]) for _, i, m in out], pa.float64())})

    return rows.mapInArrow(scan, f"doc {dict(rows.dtypes)['doc']}, item {kind}, item_words long, shingles long, matched long, containment double")
