"""Transfers settled against the block headers of their chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.enrich import enriched_sql
from ledgerlake.operators.ranking import pick_first
from ledgerlake.schemas import TRANSFER_KEY, TRANSFERS


def settled_headers(blocks: DataFrame) -> DataFrame:
    """The header of each block number that stands: the one fetched last (ties: least hash, then time)."""
    order = Window.partitionBy("blockchain", "block_number").orderBy(F.desc("fetched_at"), "block_hash", "block_timestamp")
    return blocks.withColumn("place", F.row_number().over(order)).where("place = 1").select(
        "blockchain", "block_number", "block_hash", "block_timestamp")


def settle(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """The transfers with their block's true time, and ``replaced``: whether their block was.

    A transfer whose hash differs from the settled header belongs to a replaced block and keeps
    its own time, as does one whose block has no header or no number.
    """
    header = settled_headers(blocks).withColumnsRenamed({"block_hash": "true_hash", "block_timestamp": "true_time"})
    replaced = F.coalesce(F.col("true_hash") != F.col("block_hash"), F.lit(False))
    return (transfers.join(header, ["blockchain", "block_number"], "left")
            .withColumn("replaced", replaced)
            .withColumn("block_timestamp", F.when(~replaced, F.coalesce("true_time", "block_timestamp")).otherwise(F.col("block_timestamp")))
            .select(*TRANSFERS.fieldNames(), "replaced"))


def complete_stream(streamed: DataFrame, staged: DataFrame, block_times: DataFrame) -> DataFrame:
    """Streamed transfers with true block times, plus the staged ones that the stream missed.

    Keys match whatever the letter case of their hash.  ``block_times`` has one row per
    block_number; a streamed row of an unknown block keeps its arrival time.  ``source`` is
    'stream' or 'stage'.
    """
    keys = streamed.select("blockchain", F.lower("transaction_hash").alias("transaction_hash"), "event_index")
    order = ["block_number", "token_address", "from_address", "to_address", "raw_amount"]
    missed = pick_first(staged.join(keys, TRANSFER_KEY, "left_anti"), TRANSFER_KEY, order, carry=["block_hash"])
    missed = missed.withColumn("block_timestamp", F.lit(None).cast("timestamp_ntz")).withColumn("source", F.lit("stage"))
    times = block_times.select("block_number", F.col("block_timestamp").alias("true_time"))
    return (streamed.withColumn("source", F.lit("stream")).unionByName(missed).join(times, "block_number", "left")
            .withColumn("block_timestamp", F.coalesce("true_time", "block_timestamp"))
            .select(*TRANSFERS.fieldNames(), "source"))


SETTLE_TRANSFERS_SQL = enriched_sql("""(
  SELECT t.* EXCLUDE (block_timestamp),
         CASE WHEN h.block_number IS NULL THEN t.block_timestamp ELSE h.block_timestamp END AS block_timestamp
  FROM transfers t LEFT JOIN (
    SELECT * FROM blocks QUALIFY row_number() OVER (PARTITION BY blockchain, block_number
      ORDER BY fetched_at DESC, block_hash, block_timestamp) = 1) h
    ON t.blockchain = h.blockchain AND t.block_number = h.block_number
  WHERE h.block_number IS NULL OR t.block_hash IS NULL OR t.block_hash = h.block_hash)""")
