"""Documents packed whole into as few fixed-length token sequences as possible.

Only documents longer than a sequence are cut. The histogram of the lengths, at most one count
for each possible length, decides which lengths share a sequence (see ``configurations``).
Every piece then finds its place by itself, from its length and its number among the pieces of
that length, so no task ever sees more than a bounded share of the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.configurations import plan_bins
from ledgerlake.llm.tokenizing import byte_level_encoder, tokenizer_source
from ledgerlake.session import fresh_dir

NUMBERED_AT_ONCE = 50_000
TEXTS_AT_ONCE = 200


def whole_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, cut only where they exceed ``capacity``: id, piece, start, length, ids.

    A longer document is cut into full pieces after a first one that takes the rest. ``ids``
    holds little-endian unsigned 32-bit values: those of the text, then ``end_id``. Null texts
    count as empty; rows that share an id each give their own pieces. The file must hold a
    byte-level BPE tokenizer.
    """
    source = tokenizer_source(tokenizer_path)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(source)
        for part in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, TEXTS_AT_ONCE)):
            found = []
            for row, text in enumerate(part.column("text")):
                ids = np.append(encode(text.as_py()), end_id).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                found += [(row, piece, max(0, end - capacity), ids[max(0, end - capacity):end].tobytes()) for piece, end in enumerate(ends)]
            row, piece, start, ids = zip(*found) if found else ([], [], [], [])
            yield pa.record_batch({
                "id": part.column("id").take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())})

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def places_by_length(counts: dict[int, int], capacity: int) -> tuple[dict[int, np.ndarray], int]:
    """For each length, runs of equal pieces in the planned sequences, and how many sequences there are.

    A run's columns: the number of its first piece among those of the length, its first
    sequence, its pieces in one sequence, and the offset of the first of them there.
    """
    runs: dict[int, list] = {n: [] for n in counts}
    placed = dict.fromkeys(counts, 0)
    sequences = 0
    for configuration, bins in plan_bins(counts, capacity):
        offset = 0
        for length, copies in configuration:
            runs[length].append((placed[length], sequences, copies, offset))
            placed[length] += copies * bins
            offset += copies * length
        sequences += bins
    return {n: np.array(r, np.int64).T for n, r in runs.items()}, sequences


def fill_sequences(pieces: DataFrame, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """Add sequence_id and offset: where each piece lies in sequences of at most ``capacity``.

    Pieces keep all their columns, but for earlier ones named sequence_id or offset; lengths that
    are null, under 1 or over ``capacity`` are refused. Sequence ids are unique, not gapless.
    The pieces are written to the shared folder first, each with a key of its own: they are
    costly to make twice, and their numbers have to stay the same if a task is run again.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    key = "piece_key"
    while key in pieces.columns:
        key += "_"
    path = fresh_dir(spark, "whole-pieces")
    keyed = pieces.withColumn(key, F.monotonically_increasing_id())
    keyed.write.parquet(path)
    keyed = spark.read.schema(keyed.schema).parquet(path)
    counts = {r[0]: r[1] for r in keyed.groupBy(length_col).count().collect()}  # one row for each length there is
    if None in counts:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    full = counts.pop(capacity, 0)
    runs, sequences = places_by_length(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = np.asarray(batch.column(length_col)), np.asarray(batch.column("number"))
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                first, start, copies, begin = runs[length]
                run = np.searchsorted(first, numbers[at], side="right") - 1
                bin_, nth = np.divmod(numbers[at] - first[run], copies[run])
                sequence[at], offset[at] = start[run] + bin_, begin[run] + nth * length
            yield batch.drop_columns(["number"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    # Pieces of one length are numbered in bounded groups, each from where the one before ends.
    groups = sum(counts.values()) // NUMBERED_AT_ONCE + 1
    shared = keyed.filter(F.col(length_col) < capacity).withColumn("group", F.pmod(F.xxhash64(key), F.lit(groups)))
    sizes = shared.groupBy(length_col, "group").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy(length_col).orderBy("group")) - F.col("size")
    order = Window.partitionBy(length_col, "group").orderBy(key)
    numbered = (shared.withColumn("place", F.row_number().over(order) - 1)
                .join(sizes.select(length_col, "group", before.alias("before")), [length_col, "group"])
                .select(*pieces.columns, (F.col("before") + F.col("place")).alias("number")))
    fields = [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    placed = numbered.mapInArrow(place, T.StructType(fields))
    if not full:
        return placed
    alone = keyed.filter(F.col(length_col) == capacity).select(
        *pieces.columns, (F.lit(sequences) + F.col(key)).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(alone)
