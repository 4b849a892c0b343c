"""Jobs that correct transfers by what their chain says, or follow them along it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import enrich
from ledgerlake.operators.ingest import staged_as_transfers, watched_contracts
from ledgerlake.operators.settlement import complete_stream, settle
from ledgerlake.operators.tracing import busiest_senders, timed_moves, trace_funds
from ledgerlake.plans.streams import CHAIN, run_stream_dedupe_frames
from ledgerlake.schemas import ENRICHED, TRANSFERS
from ledgerlake.session import fresh_dir
from ledgerlake.sources.sinks import read_table_at, write_full
from ledgerlake.sources.tables import read_table, read_tables


def settle_transfers(transfers: DataFrame, blocks: DataFrame, prices: DataFrame, metadata: DataFrame, out: str) -> DataFrame:
    """Write ``{out}/replaced_transfers`` and the valued table ``{out}/settled``; return the latter.

    Every transfer is matched with its header once: both outputs are read from the stored match.
    """
    spark = transfers.sparkSession
    settle(transfers, blocks).write.partitionBy("replaced").parquet(f"{out}/matched")
    schema = T.StructType([*TRANSFERS.fields, T.StructField("replaced", T.BooleanType())])
    matched = spark.read.schema(schema).parquet(f"{out}/matched")
    matched.where("replaced").drop("replaced").write.parquet(f"{out}/replaced_transfers")
    write_full(enrich.enrich_transfers(matched.where("NOT replaced"), prices, metadata), f"{out}/settled")
    return read_table_at(spark, f"{out}/settled", ENRICHED)


def run_settle_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers at their true block times, those of replaced blocks set aside, valued in USD."""
    tables = read_tables(spark, tables_dir, "transfers", "blocks", "prices", "asset_metadata")
    return settle_transfers(*tables, fresh_dir(spark, "settlement"))


def run_repair_streamed_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed transfers with block times from the staged logs, and the transfers that the stream missed."""
    logs, metadata = read_tables(spark, tables_dir, "raw_logs", "asset_metadata")
    staged = staged_as_transfers(logs, watched_contracts(metadata, CHAIN), CHAIN)
    times = logs.groupBy("block_number").agg(F.min("block_timestamp").alias("block_timestamp"))
    return complete_stream(run_stream_dedupe_frames(spark, tables_dir), staged, times)


def run_trace_flagged_funds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When tokens of each chain's busiest sender could first have reached every other address."""
    moves = timed_moves(enrich.dedupe_transfers(read_table(spark, tables_dir, "transfers")))
    return trace_funds(moves, busiest_senders(moves))
