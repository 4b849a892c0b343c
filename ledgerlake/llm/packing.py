"""Token sequences of a fixed length, filled from pieces of documents with little padding.

Documents are cut into full windows and a remainder. The remainders are packed by minimum
bin slack: for each window, a subset-sum over the lengths that are left, held as the bits of
one integer, finds the multiset that fills it best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.tokenizing import remembered, tokenizer_source
from ledgerlake.session import fresh_dir

PIECES_PER_GROUP = 16_384


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity``: id, start, length, doc_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit values. A document's ids are those of its
    text, then ``end_id``; null texts count as empty. The tokenizer must drop white space.
    """
    source = tokenizer_source(tokenizer_path)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, learn = remembered(source)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                # Lower-casing first leaves fewer distinct words; special strings are the exception, being matched as written.
                words = [(t if "<|" in t else t.lower() if t.isascii() else t).encode().split() for t in part.column("text").to_pylist()]
                learn(set().union(*words))
                ids = [b"".join(map(tokens.__getitem__, w)) + end for w in words]
                cuts = [(row, at) for row, x in enumerate(ids) for at in range(0, len(x) // 4, capacity)]
                pieces = [ids[row][4 * at:4 * (at + capacity)] for row, at in cuts]
                yield pa.record_batch({
                    "id": part.column("id").take(pa.array([row for row, _ in cuts], pa.int64())),
                    "start": pa.array([at for _, at in cuts], pa.int64()), "length": pa.array([len(x) // 4 for x in pieces], pa.int64()),
                    "doc_tokens": pa.array([len(ids[row]) // 4 for row, _ in cuts], pa.int64()), "ids": pa.array(pieces, pa.binary())})

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(cut, f"id {kind}, start long, length long, doc_tokens long, ids binary").withColumnRenamed("id", id_col)


def fill_window(counts: dict[int, int], capacity: int) -> list[int]:
    """Take from ``counts`` (length -> how many are left) the lengths that fill one window best.

    The longest one is always taken, so that none is left over for the end.
    """
    longest = max(counts)
    sums, steps = 1 << longest, []
    goal, limit = 1 << capacity, (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        if length > capacity - longest:
            continue
        for _ in range(min(counts[length] - (length == longest), (capacity - longest) // length)):
            more = (sums | sums << length) & limit
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums & goal:
            break
    total, taken = sums.bit_length() - 1, [longest]
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken.append(length)
            total -= length
    for length in taken:
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
    return taken


def pack_pieces(pieces: DataFrame, capacity: int = 4096, length_col: str = "length") -> DataFrame:
    """Add sequence_id and offset: where each piece lies in sequences of at most ``capacity``.

    Pieces keep all their columns; those of length 0 or null, or over ``capacity``, are refused.
    Groups of about ``PIECES_PER_GROUP`` pieces are packed apart, dealt by a hash of the whole
    row; each leaves one badly filled window or so. Sequence ids are unique, not gapless.
    The pieces are written to the shared folder first, as they are costly to make twice.
    """
    path = fresh_dir(pieces.sparkSession, "token-pieces")
    pieces.write.parquet(path)
    pieces = pieces.sparkSession.read.schema(pieces.schema).parquet(path)
    plain = [c for c, kind in pieces.dtypes if "map" not in kind]
    groups = pieces.count() // PIECES_PER_GROUP + 1
    group = "packed_in"
    while group in pieces.columns:
        group += "_"
    fields = [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table[length_col].fill_null(0).to_numpy()
        if len(lengths) and (lengths.min() < 1 or lengths.max() > capacity):
            raise ValueError(f"lengths must lie between 1 and {capacity}")
        waiting = {int(n): np.flatnonzero(lengths == n).tolist() for n in np.unique(lengths)}
        counts = {n: len(rows) for n, rows in waiting.items()}
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        number = key[0].as_py() << 32
        while counts:
            at = 0
            for length in fill_window(counts, capacity):
                row = waiting[length].pop()
                sequence[row], offset[row] = number, at
                at += length
            number += 1
        return table.drop_columns([group]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(*plain), F.lit(groups)))
    return dealt.groupBy(group).applyInArrow(pack, T.StructType(fields))
