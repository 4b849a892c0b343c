"""Exact nearest vectors by inner product, found with histograms of all scores.

Every query is scored against every vector. A histogram of the scores shows which bin holds
the k-th best; the next pass refines only that bin, until few scores share it. One last pass
returns the scores from there up. No pass keeps or moves more than counts, and ties cannot
flood the result: a task returns its k best pairs of a query at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import fresh_dir

BINS = 256
QUERY_BLOCK = 1024
FOUND = "query_id long, vec_id long, score long"


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """Columns id and v: floor(scale * x) of each component; rows with null or non-finite ones are left out."""
    x = F.col("v")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    doubles = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return doubles.filter(x.isNotNull() & F.col("id").isNotNull() & ~bad).select(
        "id", F.transform(x, lambda c: F.floor(F.lit(scale) * c).cast("long")).alias("v"))


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
    """Query numbers, vector ids and the score matrix, for each length of vector in a batch."""
    for batch in batches:
        column = batch.column("v")
        lengths = np.diff(np.asarray(column.offsets))
        flat, offsets, own = np.asarray(column.values), np.asarray(column.offsets), np.asarray(batch.column("id"))
        for length in np.unique(lengths).tolist():
            if length not in queries or not length:
                continue
            rows = np.flatnonzero(lengths == length)
            at, matrix = queries[length]
            block = flat[offsets[rows][:, None] + np.arange(length)]
            top = float(np.abs(matrix).max(initial=0)) * float(np.abs(block).max(initial=0)) * length
            if top < 2 ** 53:  # products and sums are exact in doubles, which are multiplied much faster
                scores = (matrix.astype(float) @ block.T.astype(float)).astype(np.int64)
            else:
                scores = matrix @ block.T
            yield at, own[rows], scores, ids[at][:, None] != own[rows][None, :]


def top_inner_products(rows: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest integer inner products of each query: query_id, rank from 1, vec_id, score.

    ``is_query`` is an expression over the rows. Rows that share the query's id are not its
    candidates; ties go to smaller ids; vectors of different length are never compared; a
    query with fewer candidates gets them all. Queries are broadcast in blocks of
    ``QUERY_BLOCK``; all vectors are scored against each block. Scores have to fit 64 bits.
    """
    vectors = integer_vectors(rows, id_col, vector_col, scale)
    chosen = integer_vectors(rows.filter(is_query), id_col, vector_col, scale).dropDuplicates(["id"])
    reach = F.max(F.aggregate("v", F.lit(0).cast("long"), lambda a, c: F.greatest(a, F.abs(c))))
    size = vectors.agg(reach.alias("reach"), F.max(F.size("v")).alias("length")).first()
    blocks = max(1, -(-chosen.count() // QUERY_BLOCK))
    path = fresh_dir(rows.sparkSession, "nearest-vectors")
    for number in range(blocks):
        block = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).collect()
        part = _top_of_block(vectors, block, k, int(size["reach"] or 0) ** 2 * int(size["length"] or 0))
        part.write.mode("append").parquet(path)  # one block's queries are held at a time
    found = rows.sparkSession.read.schema(FOUND).parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _top_of_block(vectors: DataFrame, block: list, k: int, largest: int) -> DataFrame:
    ids = np.array([r["id"] for r in block], np.int64)
    queries = {}
    for length in {len(r["v"]) for r in block}:
        at = np.array([i for i, r in enumerate(block) if len(r["v"]) == length])
        queries[length] = at, np.array([block[i]["v"] for i in at], np.int64).reshape(len(at), length)
    width = max(1, -(-(2 * largest + 1) // BINS))
    low = np.full(len(ids), -largest, np.int64)      # the bin that holds the k-th score starts here
    high = np.full(len(ids), largest + 1, np.int64)  # and ends before this score
    above = np.zeros(len(ids), np.int64)             # scores known to lie above it
    while len(ids):
        def histogram(batches: Iterator[pa.RecordBatch], low: np.ndarray = low, high: np.ndarray = high, width: int = width) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(ids), BINS), np.int64)
            for at, _, scores, others in _scores(batches, ids, queries):
                bins = (scores - low[at][:, None]) // width
                hit = others & (bins >= 0) & (scores < high[at][:, None])  # the last bins may reach past the end
                counts += np.bincount((at[:, None] * BINS + bins)[hit], minlength=counts.size).reshape(counts.shape)
            query, bin_ = np.nonzero(counts)
            yield pa.record_batch({"query": query, "bin": bin_, "n": counts[query, bin_]})

        total = np.zeros((len(ids), BINS), np.int64)
        for r in vectors.mapInArrow(histogram, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n")).collect():
            total[r["query"], r["bin"]] = r["n"]
        from_top = above[:, None] + np.cumsum(total[:, ::-1], axis=1)
        place = np.where(from_top[:, -1] >= k, np.argmax(from_top >= k, axis=1), BINS - 1)
        inside = from_top[np.arange(len(ids)), place]
        low = low + (BINS - 1 - place) * width
        high = np.minimum(high, low + width)
        above = inside - total[np.arange(len(ids)), BINS - 1 - place]
        if width == 1 or inside.max() <= 4 * k:
            break
        width = -(-width // BINS)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), np.int64)
        for at, own, scores, others in _scores(batches, ids, queries):
            query, row = np.nonzero(others & (scores >= low[at][:, None]))
            kept = np.concatenate([kept, [at[query], own[row], scores[query, row]]], axis=1)
            kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]
            first = np.searchsorted(kept[0], kept[0])
            kept = kept[:, np.arange(kept.shape[1]) - first < k]
        yield pa.record_batch({"query_id": ids[kept[0]], "vec_id": kept[1], "score": kept[2]})

    return vectors.mapInArrow(best, FOUND)
