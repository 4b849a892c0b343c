"""Jobs that decode landed inputs and load staged logs."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import hour_bucket
from ledgerlake.operators import enrich, ingest
from ledgerlake.plans.staging import (
    STAGED_COLUMNS,
    insert_missing_rows,
    latest_log_files,
    merge_staged_files,
    read_staged,
)
from ledgerlake.plans.valuation import FIRST_RUN_END, OVERLAP_START
from ledgerlake.schemas import ENRICHED, STAGED_TRANSFERS, TRANSFERS
from ledgerlake.session import fresh_dir
from ledgerlake.sources.files import read_log_frames, read_price_responses
from ledgerlake.sources.sinks import append, append_prices, append_transfers, read_table_at, write_full
from ledgerlake.sources.tables import read_table, read_tables

# Decoded quote rows, as appended to a prices table.
QUOTES = "blockchain string, token_address string, timestamp timestamp_ntz, usd_price double, inserted_at timestamp_ntz"
# Root of the staged log folder as it appears in the listing.
STAGE_PREFIX = "s3://example-chain-archive/eth/"
CHAIN = "ethereum"


def load_frames(frames: DataFrame, transfers_path: str, rejects_path: str, chain: str = CHAIN) -> None:
    """Decode frames: append transfers to their table by block date, and quarantine rejects with a reason."""
    # Parsed once and kept (memory, spilling to disk) for the two writes below.
    classified = ingest.classify_frames(frames).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append(ingest.rejected_frames(classified), rejects_path)
        append_transfers(ingest.decoded_transfers(classified, chain), transfers_path)
    finally:
        classified.unpersist()


def value_landing(spark: SparkSession, landing: str, transfers_path: str, prices_path: str, metadata: DataFrame,
                  watchlist: DataFrame, target_path: str) -> DataFrame:
    """Load a landing folder into the base tables and build the enriched table from them.

    ``landing`` holds JSON lines in the folders log_frames and price_responses.  Decoded rows
    are appended to the transfers and prices tables; rejected frames go beside the target.
    """
    load_frames(read_log_frames(spark, f"{landing}/log_frames"), transfers_path, f"{target_path}_rejected_frames")
    responses = read_price_responses(spark, f"{landing}/price_responses")
    append_prices(ingest.decode_price_responses(responses, watchlist), prices_path)
    transfers, prices = read_table_at(spark, transfers_path, TRANSFERS), spark.read.schema(QUOTES).parquet(prices_path)
    write_full(enrich.enrich_transfers(transfers, prices, metadata), target_path)
    return read_table_at(spark, target_path, ENRICHED)


def run_decode_transfer_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode frames, quarantine rejects and append transfers partitioned by block date."""
    out = fresh_dir(spark, "frames")
    load_frames(read_table(spark, tables_dir, "log_frames"), f"{out}/transfers", f"{out}/rejected_frames")
    return read_table_at(spark, f"{out}/transfers", TRANSFERS)


def run_rejected_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that cannot be decoded, with the first reason each fails."""
    return ingest.rejected_frames(ingest.classify_frames(read_table(spark, tables_dir, "log_frames")))


def run_reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of rejected frames by reason."""
    rejected = run_rejected_frames(spark, tables_dir)
    return (rejected.groupBy(hour_bucket("received_at").alias("hour"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("frame_count")))


def run_decode_price_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode price responses of watchlisted tokens and append them to a prices table."""
    responses, watchlist = read_tables(spark, tables_dir, "price_responses", "watchlist")
    out = fresh_dir(spark, "prices")
    append_prices(ingest.decode_price_responses(responses, watchlist), out)
    return spark.read.schema(QUOTES).parquet(out)


def run_price_fallback_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded quotes that came from another token's entry of the response."""
    responses, watchlist = read_tables(spark, tables_dir, "price_responses", "watchlist")
    return ingest.price_fallback_quotes(responses, watchlist)


def run_price_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (chain, lower-cased token) pairs the price poller must request."""
    return ingest.price_watchlist(read_table(spark, tables_dir, "watchlist"))


def _watched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.watched_contracts(read_table(spark, tables_dir, "asset_metadata"), CHAIN)


def run_decode_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer events of watched contracts from all staged logs, amounts as exact integers."""
    return ingest.decode_raw_logs(read_table(spark, tables_dir, "raw_logs"), _watched(spark, tables_dir))


def run_latest_log_file(spark: SparkSession, tables_dir: str, prefix: str = STAGE_PREFIX) -> DataFrame:
    """The staged log file to load next: the listed object with the greatest name."""
    return latest_log_files(read_table(spark, tables_dir, "stage_files"), prefix)


def _staged_from_files(spark: SparkSession, tables_dir: str, files: DataFrame) -> DataFrame:
    target = fresh_dir(spark, "staged_transfers")
    logs = read_table(spark, tables_dir, "raw_logs")
    merge_staged_files(spark, target, logs, _watched(spark, tables_dir), files.select(F.col("name").alias("load_file")))
    return read_staged(spark, target).select(*STAGED_COLUMNS)


def run_load_latest_logs(spark: SparkSession, tables_dir: str, prefix: str = STAGE_PREFIX) -> DataFrame:
    """Merge the greatest-named staged file into an empty staged transfers table."""
    return _staged_from_files(spark, tables_dir, run_latest_log_file(spark, tables_dir, prefix))


def run_backfill_staged_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every listed file in name order into an empty staged transfers table."""
    return _staged_from_files(spark, tables_dir, read_table(spark, tables_dir, "stage_files"))


def _split_staged(spark: SparkSession, tables_dir: str, first_run_end: dt.datetime,
                  overlap_start: dt.datetime) -> tuple[str, DataFrame]:
    decoded = run_decode_raw_logs(spark, tables_dir)
    ts = F.col("block_timestamp")
    target = fresh_dir(spark, "staged_transfers")
    append(decoded.where(ts < F.lit(first_run_end).cast("timestamp_ntz")), target)
    return target, decoded.where(ts >= F.lit(overlap_start).cast("timestamp_ntz"))


def run_insert_missing(spark: SparkSession, tables_dir: str, first_run_end: dt.datetime = FIRST_RUN_END,
                       overlap_start: dt.datetime = OVERLAP_START) -> DataFrame:
    """Insert-only merge of later staged rows into a table of earlier ones."""
    target, source = _split_staged(spark, tables_dir, first_run_end, overlap_start)
    insert_missing_rows(spark, target, source)
    return spark.read.schema(STAGED_TRANSFERS).parquet(target)


def run_rows_inserted(spark: SparkSession, tables_dir: str, first_run_end: dt.datetime = FIRST_RUN_END,
                      overlap_start: dt.datetime = OVERLAP_START) -> DataFrame:
    """How many rows the insert-only merge of later staged rows added."""
    target, source = _split_staged(spark, tables_dir, first_run_end, overlap_start)
    added = insert_missing_rows(spark, target, source)
    return spark.createDataFrame([(added,)], "rows_inserted bigint")


def run_staged_vs_streamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile frame-decoded transfers with staged log transfers by key."""
    watched = _watched(spark, tables_dir)
    streamed = ingest.decode_transfer_frames(read_table(spark, tables_dir, "log_frames"), CHAIN, watched)
    staged = run_decode_raw_logs(spark, tables_dir)
    return reconcile(streamed, staged)


def reconcile(streamed: DataFrame, staged: DataFrame) -> DataFrame:
    """Key counts per status: both, streamed_only, staged_only, amount_mismatch.

    Each side is read once: both are stacked as (key, amount, side), reduced to
    distinct (key, amount) with the sides seen, then to one row per key.  A key
    agrees when some amount was seen on both sides.  No joins, and every step
    combines map-side, so a key with many copies stays cheap.
    """
    s = streamed.select(F.lower("transaction_hash").alias("tx"), "event_index",
                        F.col("raw_amount").alias("amount"), F.lit(1).alias("in_s"), F.lit(0).alias("in_t"))
    t = staged.select(F.lower("transaction_hash").alias("tx"), "event_index",
                      F.col("token_amount").cast("double").alias("amount"), F.lit(0).alias("in_s"),
                      F.lit(1).alias("in_t"))
    amounts = (s.unionByName(t).groupBy("tx", "event_index", "amount")
               .agg(F.max("in_s").alias("in_s"), F.max("in_t").alias("in_t")))
    keys = (amounts.groupBy("tx", "event_index")
            .agg(F.max("in_s").alias("in_s"), F.max("in_t").alias("in_t"),
                 F.max(F.col("in_s") * F.col("in_t")).alias("agreed")))
    both = (F.col("in_s") == 1) & (F.col("in_t") == 1)
    counts = keys.agg(
        F.count_if(both).alias("both"),
        F.count_if((F.col("in_s") == 1) & (F.col("in_t") == 0)).alias("streamed_only"),
        F.count_if((F.col("in_s") == 0) & (F.col("in_t") == 1)).alias("staged_only"),
        F.count_if(both & (F.col("agreed") == 0)).alias("amount_mismatch"))
    return counts.unpivot([], ["both", "streamed_only", "staged_only", "amount_mismatch"],
                          "status", "key_count")
