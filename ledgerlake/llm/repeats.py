"""Removal of passages that an earlier document already holds.

A passage is a run of ``window`` words. Counting every window of a corpus exactly would
shuffle them all, so a count-min sketch goes first:

1. each chunk of documents sends the cells its windows touch, and the merged sketch tells
   every chunk which of its windows may stand in another chunk too. Counts of a sketch
   only err upwards, so no repeated window is lost;
2. only those windows are grouped exactly, by 96 bits of hash and the smallest document id;
3. each chunk cuts the words covered by windows that an earlier document holds.

The sketch is spread over shards and grows with the corpus: it has as many counters a row
as the corpus has bytes, about six for each window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.chunks import in_chunks
from ledgerlake.llm.wordhash import (Words, find_words, hash_windows, hash_words, mix, pack, text_bytes, text_column,
                                     unpack)
from ledgerlake.llm.workers import free_memory

SKETCH_ROWS = 2
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)
NO_ID = np.iinfo(np.int64).max


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy()


def _scaled(bits: np.ndarray, size: int) -> np.ndarray:
    """32-bit hash values spread evenly over 0 to size - 1, in the same order."""
    return (bits * np.uint64(size)) >> HALF


def _cell(hashes: np.ndarray, row: int, shards: int, width: int) -> np.ndarray:
    """Counter of each hash in one sketch row: its shard above, its place in the shard below."""
    spread = mix(hashes + np.uint64(row + 1))
    return (_scaled(spread >> HALF, shards) << HALF) | _scaled(spread & LOW, width)


def _by_shard(sorted_keys: np.ndarray, shards: int) -> np.ndarray:
    return np.searchsorted(sorted_keys, np.arange(shards + 1, dtype=np.uint64) << HALF)


def has_earlier(first: np.ndarray, second: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether another entry with the same two hashes has a smaller id."""
    found = np.zeros(len(first), bool)
    order = np.argsort(first)
    same = first[order][1:] == first[order][:-1]
    twins = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(first) else order
    if len(twins):
        twins = twins[np.lexsort((ids[twins], second[twins], first[twins]))]
        a, b = first[twins], second[twins]
        new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        found[twins] = ids[twins] > ids[twins][new][np.cumsum(new) - 1]
    return found


def _is_new(values: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal values."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; ``values`` is sorted in place."""
    values.sort()
    return values[_is_new(values)]


def _windows(texts: pa.ChunkedArray, window: int) -> tuple[np.ndarray, np.ndarray, Words, np.ndarray, np.ndarray, np.ndarray]:
    offsets, data = text_bytes(texts)
    words = find_words(offsets, data)
    hashes = hash_words(data, words)
    first, at = hash_windows(hashes, words, window)
    second, _ = hash_windows(hashes, words, window, key=2)
    return offsets, data, words, first, (second >> HALF).astype(np.uint32), at


def cut_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows with the text rid of its repeated words, and what was counted: n_words and n_removed.

    A word goes if it lies in a run of ``window`` words that also stands in a document with a
    smaller id, judged on the texts as given. Null texts count as empty; shorter texts stay
    whole; rows without an id count as later than all others, and rows that share an id do
    not cut each other. A text that loses nothing is returned as it was. All other columns
    are kept; earlier columns named n_words or n_removed are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    parts, shards, width = in_chunks(docs, id_col, text_col, F.struct(*(c for c in kept if c != text_col)).alias("row"))

    def sketch(key: tuple, table: pa.Table) -> pa.Table:
        free_memory()
        offsets, data = text_bytes(table["text"])
        words = find_words(offsets, data)
        found, _ = hash_windows(hash_words(data, words), words, window)
        rows: dict[str, list] = {"shard": [], "chunk": [], "line": [], "cells": []}
        for line in range(SKETCH_ROWS):
            cells = _distinct(_cell(found, line, shards, width))
            ends = _by_shard(cells, shards)
            for shard in np.flatnonzero(ends[1:] > ends[:-1]).tolist():
                part = (cells[ends[shard]:ends[shard + 1]] & LOW).astype(np.uint32)
                for name, value in zip(rows, (shard, key[0].as_py(), line, pack(np.diff(part, prepend=part.dtype.type(0))))):
                    rows[name].append(value)
        return pa.table(rows, schema=pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("line", pa.int32()), ("cells", pa.binary())]))

    def merge(table: pa.Table) -> pa.Table:
        seen = np.zeros((SKETCH_ROWS, width), np.uint8)
        lines = table["line"].to_pylist()
        for line, blob in zip(lines, table["cells"]):
            cells = np.cumsum(unpack(blob.as_py(), np.uint32), dtype=np.int64)
            seen[line, cells] = np.minimum(seen[line, cells], 1) + 1
        flags = [np.packbits(seen[line, np.cumsum(unpack(blob.as_py(), np.uint32), dtype=np.int64)] > 1).tobytes()
                 for line, blob in zip(lines, table["cells"])]
        return table.select(["chunk", "shard", "line"]).append_column("flags", pa.array(flags, pa.binary()))

    def repeated(key: tuple, table: pa.Table, flags: pa.Table) -> pa.Table:
        free_memory()
        _, _, words, first, second, at = _windows(table["text"], window)
        ids = _ids(table["id"])[words.row[at]]
        by_row = {(f["line"], f["shard"]): f["flags"] for f in flags.to_pylist()}
        stays = np.ones(len(first), bool)
        for line in range(SKETCH_ROWS):
            cells = _cell(first, line, shards, width)
            order = np.argsort(cells)
            cells = cells[order]
            new = _is_new(cells)
            ends = _by_shard(cells[new], shards)
            marks = [np.unpackbits(np.frombuffer(by_row[line, s], np.uint8), count=ends[s + 1] - ends[s])
                     for s in np.flatnonzero(ends[1:] > ends[:-1]).tolist()]
            if marks:
                stays[order] &= np.concatenate(marks)[np.cumsum(new) - 1] > 0
        left = np.flatnonzero(stays)
        left = left[np.lexsort((ids[left], second[left], first[left]))]
        a, b = first[left], second[left]
        left = left[np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])] if len(left) else left
        ends = np.searchsorted(_scaled(first[left] >> HALF, shards), np.arange(shards + 1, dtype=np.uint64))
        rows = [(s, key[0].as_py(), *(pack(x[left[ends[s]:ends[s + 1]]]) for x in (first, second, ids)))
                for s in np.flatnonzero(ends[1:] > ends[:-1]).tolist()]
        names = ["shard", "chunk", "first", "second", "ids"]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    def earlier(table: pa.Table) -> pa.Table:
        first, second, ids = ([unpack(x.as_py(), kind) for x in table[name]]
                              for name, kind in (("first", np.uint64), ("second", np.uint32), ("ids", np.int64)))
        late = has_earlier(np.concatenate(first), np.concatenate(second), np.concatenate(ids))
        late = np.split(late, np.cumsum([len(x) for x in first])[:-1])
        return pa.table({"chunk": table["chunk"], "first": pa.array([pack(x[k]) for x, k in zip(first, late)], pa.binary()),
                         "second": pa.array([pack(x[k]) for x, k in zip(second, late)], pa.binary())})

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        free_memory()
        offsets, data, words, first, second, at = _windows(table["text"], window)
        late = has_earlier(first, second, _ids(table["id"])[words.row[at]])
        if known.num_rows:
            a = np.concatenate([unpack(x.as_py(), np.uint64) for x in known["first"]])
            b = np.concatenate([unpack(x.as_py(), np.uint32) for x in known["second"]])
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
            place = np.searchsorted(a, first)
            while len(a) and (hit := np.flatnonzero((place < len(a)) & ~late)).size:
                hit = hit[a[place[hit]] == first[hit]]
                if not hit.size:
                    break
                late[hit] = b[place[hit]] == second[hit]
                rest = np.full(len(place), len(a))  # entries that share the first hash only: try the next one
                rest[hit] = place[hit] + 1
                place = rest
        cover = np.zeros(len(words.row) + 1, np.int32)
        cover[at[late]] += 1
        cover[at[late] + window] -= 1
        gone = np.cumsum(cover)[:-1] > 0
        follow = np.minimum(np.append(words.starts[1:], len(data)), offsets[words.row + 1])
        edge = np.zeros(len(data) + 1, np.int8)
        edge[words.starts[gone]] += 1
        edge[follow[gone]] -= 1
        stays = np.cumsum(edge[:-1], dtype=np.int8) == 0
        kept = np.concatenate([[0], np.cumsum(stays)])[offsets]
        removed = np.bincount(words.row[gone], minlength=table.num_rows)
        return pa.table({"row": table["row"], "n_words": pa.array(words.counts.astype(np.int64)),
                         "n_removed": pa.array(removed.astype(np.int64)), "text": text_column(kept, data[stays])})

    cells = parts.groupBy("chunk").applyInArrow(sketch, "shard int, chunk int, line int, cells binary")
    flags = cells.groupBy("shard").applyInArrow(merge, "chunk int, shard int, line int, flags binary")
    asked = parts.groupBy("chunk").cogroup(flags.groupBy("chunk")).applyInArrow(
        repeated, "shard int, chunk int, first binary, second binary, ids binary")
    known = asked.groupBy("shard").applyInArrow(earlier, "chunk int, first binary, second binary")
    counts = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())]
    cleaned = parts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(cut, T.StructType([parts.schema["row"], *counts]))
    return cleaned.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept), "n_words", "n_removed")
