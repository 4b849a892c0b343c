"""Following tokens from address to address in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.schemas import ZERO_ADDRESS
from ledgerlake.session import fresh_dir, shared_dir


def timed_moves(transfers: DataFrame) -> DataFrame:
    """Transfers with a time between two named addresses; mints and burns are none."""
    named = [F.col(c).isNotNull() & (F.col(c) != ZERO_ADDRESS) for c in ("from_address", "to_address")]
    return transfers.where(F.col("block_timestamp").isNotNull() & named[0] & named[1])


def busiest_senders(moves: DataFrame) -> DataFrame:
    """The address of each chain that sent most often (ties: the least address), as ``flagged``."""
    sent = moves.groupBy("blockchain", "from_address").agg(F.count(F.lit(1)).alias("n"))
    return sent.groupBy("blockchain").agg(F.min(F.struct(-F.col("n"), "from_address")).getField("from_address").alias("flagged"))


def trace_funds(moves: DataFrame, flagged: DataFrame) -> DataFrame:
    """When tokens sent from each chain's ``flagged`` address could first have reached any other address.

    An address is reached at time t by a transfer at t from the flagged address, or from one
    reached at or before t; ``direct`` tells whether a transfer came straight from it.  Each
    round follows the transfers of the addresses whose time fell in the round before, and
    only those between their new and their old time, since later ones were followed already.
    A round reads the stored transfers once and shuffles what they reach, reduced to one
    time per address; there are as many rounds as the longest chain of earliest transfers.
    """
    spark = moves.sparkSession
    shared_dir(spark)
    path = fresh_dir(spark, "timed-moves")
    steps = (moves.select("blockchain", "from_address", "to_address", "block_timestamp").distinct()
             .join(flagged, "blockchain").where("to_address != flagged")
             .select("blockchain", "from_address", F.col("to_address").alias("address"), "block_timestamp",
                     (F.col("from_address") == F.col("flagged")).alias("direct")))
    steps.write.parquet(path)
    steps = spark.read.schema(steps.schema).parquet(path)

    def merged(rows: DataFrame) -> DataFrame:
        """One row per address from old times and new ones; ``changed`` where the new one is earlier."""
        least = rows.groupBy("blockchain", "address").agg(F.min("old").alias("old"), F.min("new").alias("new"), F.max("direct").alias("direct"))
        return least.select("blockchain", "address", F.least("old", "new").alias("reached_at"), "old", "direct",
                            (F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new") < F.col("old")))).alias("changed")).checkpoint()

    never = F.lit(None).cast("timestamp_ntz")
    reached = merged(steps.where("direct").select("blockchain", "address", never.alias("old"), F.col("block_timestamp").alias("new"), "direct"))
    others = steps.where("NOT direct").drop("direct")
    while not (latest := reached.where("changed")).isEmpty():
        sources = latest.select("blockchain", F.col("address").alias("from_address"), "reached_at", "old")
        followed = (others.join(broadcast_if_small(sources), ["blockchain", "from_address"])
                    .where("block_timestamp >= reached_at AND (old IS NULL OR block_timestamp < old)")
                    .select("blockchain", "address", never.alias("old"), F.col("block_timestamp").alias("new"), F.lit(False).alias("direct")))
        known = reached.select("blockchain", "address", F.col("reached_at").alias("old"), never.alias("new"), "direct")
        reached = merged(known.unionByName(followed))
    return reached.select("blockchain", "address", "reached_at", "direct")
