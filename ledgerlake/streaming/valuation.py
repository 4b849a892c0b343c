"""Streamed transfers valued in USD once their hour's quotes have had time to arrive.

Frames and quotes are read as one stream with one checkpoint. The transfers and the best
quote of each token hour are kept in tables, not in watermarked state, so a row that comes
late by any amount still counts. Every batch repairs what it touches: the rows it brings,
those of token hours whose quotes it brings, and those that still waited. Replaying a batch
gives the same tables, and neither batch sizes nor the order of arrival change the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions import hour_bucket
from ledgerlake.operators.enrich import join_hourly_price, value_transfers
from ledgerlake.operators.ingest import classify_frames, decoded_transfers
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.ranking import pick_first
from ledgerlake.plans.incremental import finish_overwrite, stored_schema, upsert_table
from ledgerlake.schemas import ENRICHED, PRICES, TRANSFER_KEY, TRANSFERS
from ledgerlake.sources.sinks import read_table_at
from ledgerlake.streaming.jobs import AVAILABLE_NOW, STREAM_DEDUPE_ORDER

TOKEN_HOUR = ["blockchain", "token_address", "hour"]
HOURLY_QUOTES = T.StructType([*PRICES.fields, T.StructField("hour", T.TimestampNTZType())])
VALUED = T.StructType([*ENRICHED.fields, T.StructField("waiting", T.BooleanType())])


def closing_time(hour: Column) -> Column:
    """When quotes of a clock hour stop counting: one poll interval (an hour) after its end."""
    return hour + F.expr("INTERVAL 2 HOURS")


def counting_quotes(prices: DataFrame) -> DataFrame:
    """Quotes that arrived before their hour closed; those without an arrival time never count."""
    hourly = prices.select(*PRICES.fieldNames(), hour_bucket("timestamp").alias("hour"))
    return hourly.where(F.col("inserted_at") < closing_time(F.col("hour")))


def _stored(spark: SparkSession, path: str, schema: T.StructType, ts_col: str) -> DataFrame:
    """A kept table as the last finished batch left it, after completing an overwrite that was stopped."""
    finish_overwrite(spark, path, schema, ts_col)
    if stored_schema(spark, path) is None:
        return spark.createDataFrame([], schema)
    return read_table_at(spark, path, schema)


def keep_quotes(spark: SparkSession, path: str, quotes: DataFrame) -> DataFrame:
    """Add counting quotes to the table of each token hour's latest one, and return that table."""
    stored = _stored(spark, path, HOURLY_QUOTES, "hour")
    rivals = stored.join(quotes.select(TOKEN_HOUR), TOKEN_HOUR, "left_semi").unionByName(quotes)
    best = pick_first(rivals, TOKEN_HOUR, ["timestamp", "inserted_at", "usd_price"], descending=True)
    upsert_table(spark, path, best.select(HOURLY_QUOTES.fieldNames()), HOURLY_QUOTES, TOKEN_HOUR, "hour")
    return _stored(spark, path, HOURLY_QUOTES, "hour")


def value_batch(spark: SparkSession, sink: str, transfers: DataFrame, prices: DataFrame, metadata: DataFrame) -> None:
    """Take in a batch of transfers and quotes, in any order and any number of times.

    ``{sink}/valued`` holds the earliest copy of every transfer with its value by the quotes so
    far; ``waiting`` marks rows whose hour the quote stream has not yet passed by one poll interval.
    """
    fresh = counting_quotes(prices)
    quotes = keep_quotes(spark, f"{sink}/quotes", fresh)
    now = quotes.agg(F.max("inserted_at")).first()[0]
    stored = _stored(spark, f"{sink}/valued", VALUED, "block_timestamp").withColumn("hour", hour_bucket("block_timestamp"))
    touched = [stored.where("waiting"), stored.join(transfers, TRANSFER_KEY, "left_semi"), stored.join(fresh, TOKEN_HOUR, "left_semi")]
    rows = transfers.select(TRANSFERS.fieldNames())
    for part in touched:
        rows = rows.unionByName(part.select(TRANSFERS.fieldNames()))
    rows = pick_first(rows, TRANSFER_KEY, STREAM_DEDUPE_ORDER)
    decimals = metadata.groupBy("blockchain", "token_address").agg(F.max("decimals").alias("decimals"))
    hourly = broadcast_if_small(quotes.join(decimals, ["blockchain", "token_address"], "left"))
    open_hour = closing_time(hour_bucket("block_timestamp")) > F.lit(now).cast("timestamp_ntz")
    valued = value_transfers(join_hourly_price(rows, hourly)).withColumn(
        "waiting", F.coalesce(open_hour, F.col("block_timestamp").isNotNull()))
    upsert_table(spark, f"{sink}/valued", valued, VALUED)


def stream_value_transfers(frames: DataFrame, prices: DataFrame, sink: str, checkpoint: str, load_metadata: Callable[[], DataFrame],
                           chain: str = "ethereum", trigger: dict | None = None) -> StreamingQuery:
    """Decode landed frames, take in landed quotes, and keep the table of valued transfers current.

    ``load_metadata`` is called for every batch, so new tokens are known as soon as they are stored.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landed = batch.persist()
        try:
            transfers = decoded_transfers(classify_frames(landed.where("NOT is_quote").select(frames.columns)), chain)
            value_batch(batch.sparkSession, sink, transfers, landed.where("is_quote").select(PRICES.fieldNames()), load_metadata())
        finally:
            landed.unpersist()

    both = (frames.withColumn("is_quote", F.lit(False))
            .unionByName(prices.withColumn("is_quote", F.lit(True)), allowMissingColumns=True))
    return (both.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
            .foreachBatch(write_batch).start())


def read_valued(spark: SparkSession, sink: str, ended: bool = False) -> DataFrame:
    """The valued transfers; those still waiting for quotes only once both streams have ended."""
    valued = _stored(spark, f"{sink}/valued", VALUED, "block_timestamp")
    return valued.where(F.lit(ended) | ~F.col("waiting")).select(ENRICHED.fieldNames())
