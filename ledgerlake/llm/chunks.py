"""Documents in chunks of bounded size, and questions from chunks to shards of a hash space.

Work that needs corpus-wide facts about every word or word window would shuffle one row for
each. Here a chunk of documents sends each shard one packed array of what it holds, so the
shuffle carries a byte or two for a count and no key is sent more than once by a chunk,
however common it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_CHUNK = 8 << 20


def in_chunks(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> tuple[DataFrame, int, int]:
    """Columns chunk, id, text and those of ``more``; the number of chunks; the text bytes of a chunk, about.

    Chunks grow with the square root of the corpus, so the arrays between all chunks and
    all shards stay few and long: 8 MB up to about 250 GB of text, 200 MB at 150 TB.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunk_bytes = max(LEAST_CHUNK, 16 * math.isqrt(size))
    chunks = size // chunk_bytes + 1
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), *more)
    return rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(chunks)).cast("int").alias("chunk"), "*"), chunks, chunk_bytes
