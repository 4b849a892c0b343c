"""Rows dealt over weighted shards by rendezvous hashing, with a gapless place in each shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import fresh_dir


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, whose draw for this key comes first.

    Each shard draws an exponential arrival time from the key's hash and its own number, at a
    rate equal to its weight. The draws do not depend on the other shards, so one more shard
    takes its share of rows from all others and moves none between them. Equal keys, null
    included, share a shard; a shard of weight 0 gets none.
    """
    def arrival(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 1) / F.lit(2.0 ** 53)
        return F.struct((-F.log(draw) / F.lit(float(weight))).alias("at"), F.lit(shard).alias("shard"))

    draws = [arrival(i, w) for i, w in enumerate(weights) if w > 0]
    if not draws:
        raise ValueError("at least one shard needs a weight above 0")
    return F.array_min(F.array(*draws))["shard"]


def place_in_shards(rows: DataFrame, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without a gap.

    The rows are written once to the shared folder with the task that wrote them; each task's
    rows are numbered apart and moved up by the counts of the tasks before, so no shard is
    ever sorted as a whole. Pass narrow rows: they are written and shuffled.
    """
    part = "written_by"
    while part in rows.columns:
        part += "_"
    path = fresh_dir(rows.sparkSession, "shard-rows")
    rows.withColumn(part, F.spark_partition_id()).write.parquet(path)
    dealt = rows.sparkSession.read.parquet(path)
    before = Window.partitionBy(shard_col).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    moved = (dealt.groupBy(shard_col, part).agg(F.count(F.lit(1)).alias("n"))
             .select(shard_col, part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("moved_up")))
    place = F.row_number().over(Window.partitionBy(shard_col, part).orderBy(*[c for c, kind in rows.dtypes if kind != "map"]))
    numbered = dealt.withColumn(slot_col, place.cast("long") - 1)
    moved = moved.withColumnsRenamed({shard_col: "to_shard", part: "from_task"})
    return (numbered.join(moved, (F.col(shard_col) == F.col("to_shard")) & (F.col(part) == F.col("from_task")))
            .withColumn(slot_col, F.col(slot_col) + F.col("moved_up")).drop(part, "to_shard", "from_task", "moved_up"))
