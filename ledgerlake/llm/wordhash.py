"""Words of Arrow text columns as NumPy arrays: where they stand and what they hash to.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D.
Everything is computed on whole columns at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 20
IN_WORD = np.ones(256, bool)
IN_WORD[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


class Words(NamedTuple):
    row: np.ndarray     # row of the column each word stands in
    starts: np.ndarray  # first byte of each word in the column's data
    ends: np.ndarray    # byte after its last
    counts: np.ndarray  # words of each row


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and UTF-8 bytes of a text column; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(offsets) == 0 or texts.buffers()[2] is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return offsets - offsets[0], data


def in_slices(batch: pa.RecordBatch | pa.Table, text_col: str, size: int = 4 * BLOCK) -> Iterator[pa.RecordBatch | pa.Table]:
    """The rows of a batch, in slices of about ``size`` bytes of text; a longer text has one of its own."""
    offsets, _ = text_bytes(batch.column(text_col))
    cuts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
        yield batch.slice(a, b - a)


def text_column(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """The inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def find_words(offsets: np.ndarray, data: np.ndarray) -> Words:
    inside = IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]  # a word never runs on into the next row
    first[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    last[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(np.repeat(np.arange(len(counts), dtype=np.int32), counts), starts,
                 np.flatnonzero(last) + 1, counts)


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """One unsigned 64-bit hash for each word: a keyed sum over its bytes and their places.

    Words are hashed in blocks of about ``BLOCK`` bytes, as each byte takes thirty on the way.
    """
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    place_keys = mix(np.arange(int(lengths.max()), dtype=np.uint64) + GOLDEN) | np.uint64(1)
    hashes = np.empty(len(lengths), np.uint64)
    cuts = np.flatnonzero(np.diff(words.starts // BLOCK, prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(lengths)]):
        body = data[words.starts[a]:words.ends[b - 1]]
        body = body[IN_WORD[body]]
        begins = np.cumsum(lengths[a:b]) - lengths[a:b]
        place = np.arange(len(body), dtype=np.int32) - np.repeat(begins.astype(np.int32), lengths[a:b])
        hashes[a:b] = np.add.reduceat(BYTE_KEYS[body] * place_keys[place], begins)
    return mix(hashes)


def hash_windows(hashes: np.ndarray, words: Words, size: int, key: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words of one row, and the first word of each."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    factor = mix(np.array([key], np.uint64) * GOLDEN)[0] | np.uint64(1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * factor + hashes[i:i + n]
    return mix(total[at]), at


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, like byte beside like, which suits sorted and small values."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(blob: bytes, kind: type) -> np.ndarray:
    size, item = int.from_bytes(blob[:8], "little"), np.dtype(kind).itemsize
    if not size:
        return np.zeros(0, kind)
    planes = pa.decompress(blob[8:], decompressed_size=size * item, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(item, size).T).view(kind).ravel()
