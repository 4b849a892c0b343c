"""Approximate reports with stated error bounds, for very large ranges.

* Distinct transactions per hour: HyperLogLog++ (``approx_count_distinct``)
  at 1% relative standard deviation; near-exact at small counts.
* Distinct active addresses per chain and day: one DataSketches HLL sketch
  per address column, merged with ``hll_union`` so both columns count
  together in a single pass without exploding rows.
* USD percentiles: Greenwald-Khanna summaries (``percentile_approx``) with
  rank error 1/accuracy; exact for small groups.
* Heavy-hitter tokens: exact counts per token are a map-side-combined
  aggregation, so the counting error is zero and well within the bound; the
  total row count comes from a scalar subquery evaluated once.

Sketches are mergeable, so partial results combine map-side before the
shuffle and a hot group never holds more than one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import day_of, hour_bucket, normalize_address
from ledgerlake.operators.metrics import fill_hour_gaps

HLL_RSD = 0.01
HLL_LG_K = 14
PERCENTILE_ACCURACY = 10_000


def hourly_transactions_approx(enriched: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Hourly distinct-transaction estimate and exact USD volume, gap-filled."""
    hourly = (enriched.where(F.col("block_timestamp").isNotNull())
              .withColumn("hour", hour_bucket("block_timestamp")).groupBy("hour")
              .agg(F.approx_count_distinct("transaction_hash", rsd).alias("estimate"),
                   F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("total_usd")))
    return (fill_hour_gaps(hourly, [], {"estimate": 0, "total_usd": 0.0})
            .select(F.col("hour").alias("block_timestamp"),
                    F.col("estimate").cast("long").alias("transaction_count_estimate"), "total_usd"))


def daily_usd_percentiles(enriched: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of transfer USD value per chain, token and day."""
    q = F.percentile_approx("amount_usd", [0.5, 0.9, 0.99], accuracy)
    return (enriched.where(F.col("amount_usd").isNotNull() & F.col("block_timestamp").isNotNull())
            .withColumn("day", day_of("block_timestamp"))
            .groupBy("blockchain", "token_address", "day")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("priced_count"))
            .select("blockchain", "token_address", "day", F.col("q")[0].alias("p50_usd"),
                    F.col("q")[1].alias("p90_usd"), F.col("q")[2].alias("p99_usd"), "priced_count"))


def daily_active_addresses_approx(transfers: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct senders and receivers together, per chain and day."""
    return (transfers.where(F.col("block_timestamp").isNotNull())
            .withColumn("day", day_of("block_timestamp"))
            .groupBy("blockchain", "day")
            .agg(F.hll_sketch_agg("from_address", lg_k).alias("senders"),
                 F.hll_sketch_agg("to_address", lg_k).alias("receivers"),
                 F.count(F.lit(1)).alias("transfer_count"))
            .select("blockchain", "day",
                    F.hll_sketch_estimate(F.hll_union("senders", "receivers")).alias("active_addresses_estimate"),
                    "transfer_count"))


def heavy_hitter_tokens(transfers: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tokens (chain, lower-cased address) holding at least ``min_share`` of all rows."""
    total = transfers.agg(F.count(F.lit(1))).scalar()
    counts = (transfers.groupBy("blockchain", normalize_address(F.col("token_address")).alias("token_address"))
              .agg(F.count(F.lit(1)).alias("row_count_estimate")))
    return (counts.where(F.col("row_count_estimate") >= F.lit(min_share) * total)
            .withColumn("share_estimate", F.col("row_count_estimate") / total))
