"""Ranked search for texts by their words, over every document.

Documents are indexed in segments that hold only the terms of the queries, and each task
searches its segments for all queries. Within a segment a query's short lists are summed first,
list after list, into one accumulator per document they touch. These accumulators then act as
one more list beside the long ones: the search goes through the documents in order, block after
block, and skips every block in which no document can reach the query's k-th best score so far.
Bounds are exact integers, so nothing that belongs to the result is skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.terms import LETTERS_AND_DIGITS, terms_of
from ledgerlake.session import fresh_dir

SEGMENT_BYTES = 8 << 20
SEGMENT_ROWS = 16_384
QUERY_BYTES = 4 << 20
BLOCK = 64
BLOCKS_AT_ONCE = 8
SHORT = 16  # a list is short if it holds less than one document in so many
K1, B = 8, 75


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: query id, rank, document id, score.

    Equal scores go by ascending document id. A term counts by its weight among all documents
    and its saturated frequency in one, which long documents dampen; terms that a query repeats
    count as often. Null texts have no terms. Repeated queries are answered once, those that
    share an id but not the text each by themselves; repeated documents each take a place.
    Queries are sent to the tasks in blocks of about ``QUERY_BYTES`` of text, and the documents
    are indexed once for each block.
    """
    asked = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).cast("string").alias("words")).distinct()
    size = asked.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    found = None
    for number in range(blocks):
        block = asked.filter(F.pmod(F.xxhash64("query", "words"), F.lit(blocks)) == number).toArrow()
        part = _search(rows, block.column("query").combine_chunks(), block.column("words").to_pylist(), dict(asked.dtypes)["query"], k)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query", "text_hash").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        F.col("query").alias(query_col), "rank", F.col("doc").alias(id_col), "score")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in groups of about ``SEGMENT_BYTES`` of text, of few rows if texts are short, in the order of their ids."""
    held, size = [], 0
    batches = (batch.slice(at, SEGMENT_ROWS) for batch in batches for at in range(0, batch.num_rows, SEGMENT_ROWS))
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.binary_length(batch.column("text")).fill_null(0), np.int64))
        begin = 0
        while begin < batch.num_rows:
            done = int(ends[begin - 1]) if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + SEGMENT_BYTES - size, side="right")))
            held.append(batch.slice(begin, end - begin))
            size += int(ends[end - 1]) - done
            begin = end
            if size >= SEGMENT_BYTES or begin < batch.num_rows or sum(b.num_rows for b in held) >= SEGMENT_ROWS // 2:
                yield pa.Table.from_batches(held).sort_by("doc")
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).sort_by("doc")


def _index(rows: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per segment: its documents with terms, and where and how often they hold terms of the vocabulary."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _segments(batches):
            sizes, postings = [], []
            for text in segment.column("text"):
                words = terms_of(text.as_py(), LETTERS_AND_DIGITS)
                if words:
                    counts = Counter(words)
                    postings += [(vocabulary[w], len(sizes), counts[w]) for w in counts.keys() & vocabulary.keys()]
                sizes.append(len(words))
            sizes = np.array(sizes, np.int64)
            filled = np.flatnonzero(sizes)
            # Places were numbered over all rows; number them over those with terms.
            term, place, times = np.array(postings, np.int64).reshape(-1, 3).T
            place = np.searchsorted(filled, place)
            order = np.lexsort((place, term))
            terms, holders = np.unique(term, return_counts=True)
            docs = segment.column("doc").combine_chunks().take(pa.array(filled))
            yield pa.record_batch({
                "docs": pa.ListArray.from_arrays([0, len(docs)], docs), "n_docs": pa.array([len(filled)], pa.int64()),
                "n_terms": pa.array([int(sizes.sum())], pa.int64()), "terms": pa.array([terms], pa.list_(pa.int64())),
                "holders": pa.array([holders], pa.list_(pa.int64())), "sizes": pa.array([sizes[filled].tobytes()], pa.binary()),
                "places": pa.array([place[order].astype(np.int32).tobytes()], pa.binary()), "times": pa.array([times[order].tobytes()], pa.binary())})

    kind = dict(rows.dtypes)["doc"]
    found = rows.mapInArrow(index, f"docs array<{kind}>, n_docs long, n_terms long, terms array<long>, holders array<long>, "
                                   "sizes binary, places binary, times binary")
    path = fresh_dir(rows.sparkSession, "term-index")
    found.write.parquet(path)
    return rows.sparkSession.read.schema(found.schema).parquet(path)


def _search(rows: DataFrame, names: pa.Array, texts: list[str | None], kind: str, k: int) -> DataFrame:
    asked = [Counter(terms_of((text or "").encode(), LETTERS_AND_DIGITS)) for text in texts]
    vocabulary = {word: number for number, word in enumerate(sorted(set().union(*asked)))}
    index = _index(rows, vocabulary)
    total = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = int(total["docs"] or 0), int(total["terms"] or 0)
    weights = np.zeros(len(vocabulary), np.int64)
    pairs = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("x"))
    for term, holders in pairs.groupBy("x.terms").agg(F.sum("x.holders")).collect():  # at most one row for each term of the queries
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    wanted = []
    for words in asked:
        numbers = np.array(sorted(vocabulary[w] for w in words), np.int64)
        repeats = {vocabulary[w]: times for w, times in words.items()}
        wanted.append((numbers, weights[numbers] * np.array([repeats[n] for n in numbers.tolist()], np.int64)))
    hashes = pa.array([hash_of(text) for text in texts], pa.int64())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.ones(len(wanted), np.int64)  # scores below these cannot be among the best
        for batch in batches:
            for segment in batch.to_pylist():
                lists = Lists(segment, n_docs, n_terms)
                best = [lists.best(terms, weight, int(border), k) for (terms, weight), border in zip(wanted, borders)]
                query = np.repeat(np.arange(len(best)), [len(places) for places, _ in best])
                for number, (_, scores) in enumerate(best):
                    if len(scores) == k:
                        borders[number] = max(borders[number], scores.min())
                places = pa.array(np.concatenate([np.zeros(0, np.int64), *(p for p, _ in best)]))
                yield pa.record_batch({
                    "query": names.take(pa.array(query)), "text_hash": hashes.take(pa.array(query)),
                    "doc": pa.array(segment["docs"], doc_type).take(places), "score": np.concatenate([np.zeros(0, np.int64), *(s for _, s in best)])})

    doc_kind = dict(rows.dtypes)["doc"]
    doc_type = rows.select("doc").limit(0).toArrow().schema.field("doc").type
    return index.mapInArrow(search, f"query {kind}, text_hash long, doc {doc_kind}, score long")


def hash_of(text: str | None) -> int:
    """Tells queries apart that share an id."""
    from xxhash import xxh64_intdigest

    return xxh64_intdigest((text or "").encode()) >> 1


class Lists:
    """The posting lists of one segment, with what each posting adds to a score per unit of weight."""

    def __init__(self, segment: dict, n_docs: int, n_terms: int) -> None:
        self.size = segment["n_docs"]
        lengths = np.frombuffer(segment["sizes"], np.int64)
        damping = np.array([100 - B + B * n * n_docs // n_terms for n in lengths.tolist()], np.int64)
        self.places = np.frombuffer(segment["places"], np.int32)
        times = np.frombuffer(segment["times"], np.int64)
        self.gains = 1_000_000_000 * times // (1000 * times + K1 * damping[self.places])
        self.terms = np.array(segment["terms"], np.int64)
        self.ends = np.concatenate([[0], np.cumsum(np.array(segment["holders"], np.int64))])
        self.blocks = -(-self.size // BLOCK)
        # Long lists as rows over all documents, and the highest gain of each block.
        self.row = np.full(len(self.terms), -1)
        long = np.flatnonzero(np.diff(self.ends) * SHORT >= self.size)
        self.row[long] = np.arange(len(long))
        self.wide = np.zeros((len(long), self.blocks * BLOCK), np.int64)
        for row, at in enumerate(long.tolist()):
            a, b = self.ends[at], self.ends[at + 1]
            self.wide[row, self.places[a:b]] = self.gains[a:b]
        self.tops = self.wide.reshape(len(long), self.blocks, BLOCK).max(axis=2, initial=0)

    def best(self, terms: np.ndarray, weights: np.ndarray, border: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents that reach ``border``, best first."""
        at = np.searchsorted(self.terms, terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == terms[here]
        at, weights = at[here], weights[here]
        rows = self.row[at]
        summed = np.zeros(self.blocks * BLOCK, np.int64)
        for i in np.flatnonzero(rows < 0).tolist():
            a, b = self.ends[at[i]], self.ends[at[i] + 1]
            summed[self.places[a:b]] += weights[i] * self.gains[a:b]
        rows, weights = rows[rows >= 0], weights[rows >= 0]
        bounds = summed.reshape(-1, BLOCK).max(axis=1, initial=0) + weights @ self.tops[rows]
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        left = np.flatnonzero(bounds >= border)
        while len(left):
            now, left = left[:BLOCKS_AT_ONCE], left[BLOCKS_AT_ONCE:]
            docs = (now[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            total = summed[docs] + weights @ self.wide[rows[:, None], docs]
            fit = total >= border
            places, scores = np.concatenate([places, docs[fit]]), np.concatenate([scores, total[fit]])
            if len(scores) > k:
                first = np.lexsort((places, -scores))[:k]
                places, scores = places[first], scores[first]
            if len(scores) == k:
                border = max(border, int(scores.min()))
                left = left[bounds[left] >= border]
        first = np.lexsort((places, -scores))
        return places[first], scores[first]
