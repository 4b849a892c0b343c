"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``distance`` bits of each other differ in at most that many of their
blocks of bits. Cut into more blocks than that, two close fingerprints agree on all others, so
a join on every such choice of blocks finds all close pairs and no pair has to be guessed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components, join_labels
from ledgerlake.session import fresh_dir

SEED = 42
TILE = 1024
LINKS_AT_ONCE = 2_000_000


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one text: the majority of each bit over the hashes of its shingles."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        hashes = np.array([xxh64_intdigest(line, SEED)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        spans = zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans], np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and fingerprint, a long that holds the 64 bits.

    Letters A-Z are lower-cased, words split at ASCII white space, and each shingle hashed by
    XXH64. A text with fewer words than a shingle is hashed whole; one without words, or
    null, gets 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.record_batch({"id": batch.column("id"), "fingerprint": pa.array(found.view(np.int64))})

    return rows.mapInArrow(sign, f"id {dict(rows.dtypes)['id']}, fingerprint long").withColumnRenamed("id", id_col)


def block_masks(count: int, distance: int) -> list[int]:
    """Masks of all bits on which two of ``count`` fingerprints may have to agree.

    More blocks make for more masks of more bits each. The fewest blocks are taken that leave
    about one chance agreement for each fingerprint; any choice finds all close pairs.
    """
    for blocks in range(distance + 1, 2 * distance + 5):
        kept = blocks - distance
        if count * math.comb(blocks, kept) <= 2 ** (64 * kept // blocks + 1):
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, kept)]


def close_links(marks: DataFrame, distance: int) -> DataFrame:
    """Links that connect all distinct fingerprints within ``distance`` bits: columns a and b, nodes.

    ``marks`` has distinct fingerprints with a node number each. Fingerprints that agree under a
    mask meet in one bucket; buckets beyond ``TILE`` are cut into tiles that meet in pairs. A
    task returns links that connect what it found close, not every pair.
    """
    count = marks.count()
    masks = block_masks(count, distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = marks.select("fingerprint", "node", F.posexplode(F.array(*map(F.lit, signed))).alias("mask", "bits")).select(
        "fingerprint", "node", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("block"))
    full = keys.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    tiles = F.ceil(F.col("n") / F.lit(TILE)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    # Spark takes the rows of all masks for as few as the fingerprints and would broadcast them; merging keeps them in the tasks.
    met = (keys.join(full.hint("merge"), ["mask", "block"]).withColumn("tiles", tiles).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
           .withColumn("pair", F.least("own", "other") * F.col("tiles") + F.greatest("own", "other")))
    groups = max(1, count * len(masks) // 500_000)
    dealt = met.select(F.pmod(F.xxhash64("mask", "block", "pair"), F.lit(groups)).alias("task"),
                       F.xxhash64("mask", "block", "pair").alias("bucket"), "fingerprint", "node")

    def link(table: pa.Table) -> pa.Table:
        order = np.argsort(table["bucket"].to_numpy(), kind="stable")
        bucket, node = table["bucket"].to_numpy()[order], table["node"].to_numpy()[order]
        bits = table["fingerprint"].to_numpy()[order].view(np.uint64)
        label, found, held = np.arange(len(order)), [], 0
        at, step = np.arange(len(order) - 1), 1
        while len(at):
            at = at[bucket[at] == bucket[at + step]]
            near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
            found.append((near, near + step))
            held += len(near)
            step += 1
            at = at[at + step < len(order)]
            if held > LINKS_AT_ONCE or not len(at):
                found.append((np.arange(len(order)), label))
                label = join_labels(len(order), *(np.concatenate(x) for x in zip(*found)))
                found, held = [], 0
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": pa.array(node[linked], pa.int64()), "b": pa.array(node[label[linked]], pa.int64())})

    return dealt.groupBy("task").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint (long) and component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; the component is
    the smallest id reachable over links. Rows without an id keep their fingerprint, and join
    a component that other rows form, or none (null).
    """
    spark = docs.sparkSession
    signed_path, marks_path, groups_path = (fresh_dir(spark, x) for x in ("fingerprints", "distinct-fingerprints", "fingerprint-groups"))
    own = fingerprints(docs, shingle, id_col, text_col).select(F.col(id_col).cast("long").alias("id"), "fingerprint")
    own.write.parquet(signed_path)
    own = spark.read.schema(own.schema).parquet(signed_path)
    marks = own.groupBy("fingerprint").agg(F.min("id").alias("node")).filter("node is not null")
    marks.write.parquet(marks_path)
    marks = spark.read.schema(marks.schema).parquet(marks_path)
    groups = connected_components(close_links(marks, distance))
    marks = marks.join(groups, "node", "left").select(F.col("fingerprint").alias("mark"), F.coalesce("component", "node").alias("component_id"))
    marks.write.parquet(groups_path)  # read back, so that the join below can split a fingerprint that many documents share
    marks = spark.read.schema(marks.schema).parquet(groups_path)
    return own.join(marks, F.col("fingerprint") == F.col("mark"), "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")
