"""Top-1 per group without gathering whole groups into one task.

``pick_first`` keeps one row per key: the first by a list of columns, all
ascending or all descending, NULLs last.  Two plans give the same rows:

* by default, a ``min``/``max`` aggregation of the row packed into a struct,
  combined map-side before the shuffle (and kept as state in a stream);
* optionally, ``row_number() = 1`` over the key, which Spark plans with a
  partial group limit before the shuffle (batch only; streams reject windows).

Either way a key with a huge number of copies never lands whole in one task.
Measured on the transfer and quote tables the aggregation was as fast or
faster, and it is the one plan that also serves streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               descending: bool = False, carry: Sequence[str] | None = None,
               use_window: bool = False) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (NULLs last in either direction).

    ``carry`` lists further columns to return; they also break remaining ties,
    so the result is deterministic.  Output columns: keys, then order columns,
    then carried columns.  ``use_window`` selects the window plan (batch only).
    """
    carry = [c for c in (carry or []) if c not in order and c not in keys]
    columns = [*keys, *order, *carry]
    if use_window and not df.isStreaming:
        sort = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last()
                for c in [*order, *carry]]
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort))
        return df.select(*columns).withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")

    fields = []
    for i, name in enumerate(order):
        c = F.col(name)
        # min: non-NULL (False) sorts before NULL (True); max: non-NULL (True) wins.
        flag = c.isNotNull() if descending else c.isNull()
        fields += [flag.alias(f"_flag{i}"), c.alias(name)]
    for i, name in enumerate(carry):
        c = F.col(name)
        flag = c.isNotNull() if descending else c.isNull()
        fields += [flag.alias(f"_cflag{i}"), c.alias(name)]
    best = (F.max if descending else F.min)(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *carry]])
