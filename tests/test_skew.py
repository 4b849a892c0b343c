"""Hot groups: one transfer key with a third of all rows, one token with most quotes.

Results must stay exact, and the heavy steps must combine rows map-side (no
step that gathers a whole group into one task before reducing it).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators import enrich, reports
from ledgerlake.schemas import TRANSFERS

T0 = dt.datetime(2024, 3, 1)


def _skewed_transfers(spark, n=30_000):
    base = spark.range(n).select(
        F.lit("ethereum").alias("blockchain"), F.lit("0xf").alias("from_address"),
        F.lit("0xt").alias("to_address"), F.lit("0xaa").alias("token_address"),
        (F.col("id") % 97).cast("double").alias("raw_amount"),
        # A third of the rows share one key; the rest have their own.
        F.when(F.col("id") % 3 == 0, F.lit("0xhot")).otherwise(F.concat(F.lit("0x"), F.col("id").cast("string")))
        .alias("transaction_hash"),
        F.lit(1).cast("long").alias("event_index"),
        (F.lit(T0) + F.make_dt_interval(secs=F.col("id") % 5000)).cast("timestamp_ntz").alias("block_timestamp"),
        F.col("id").alias("block_number"), F.lit("0xb").alias("block_hash"))
    return base.select(*TRANSFERS.fieldNames())


def test_hot_key_dedupe_is_exact_and_combined_map_side(spark):
    transfers = _skewed_transfers(spark)
    kept = enrich.dedupe_transfers(enrich.transfer_view(transfers))
    hot = kept.where(F.col("transaction_hash") == "0xhot").collect()
    assert len(hot) == 1
    # Earliest copy: id % 5000 == 0 among multiples of 3 -> id 0 (time T0, amount 0, block 0).
    assert hot[0]["block_timestamp"] == T0 and hot[0]["block_number"] == 0
    assert kept.count() == 20_000 + 1
    plan = kept._jdf.queryExecution().executedPlan().toString()
    # Rows are combined before the shuffle, so a hot key reaches one task as at
    # most one row per upstream task.
    before_shuffle = plan.split("Exchange hashpartitioning(")[1]
    assert "partial_min" in before_shuffle


def test_both_top1_plans_agree(spark):
    from ledgerlake.operators.ranking import pick_first
    from .conftest import same_rows, tables_dir
    from ledgerlake.sources.tables import read_table
    transfers = enrich.transfer_view(read_table(spark, tables_dir("odd"), "transfers"))
    for descending in (False, True):
        args = (transfers, ["blockchain", "transaction_hash", "event_index"], enrich.DEDUPE_ORDER, descending)
        by_window = [tuple(r) for r in pick_first(*args, use_window=True).collect()]
        by_aggregate = [tuple(r) for r in pick_first(*args, use_window=False).collect()]
        ok, detail = same_rows(by_window, by_aggregate, rel=0.0)
        assert ok, detail


def test_hot_token_price_outliers(spark):
    rows = [("ethereum", "0xhot", T0 + dt.timedelta(minutes=10 * i), 1.0 if i % 50 else 20.0, T0) for i in range(3000)]
    rows += [("ethereum", "0xcold", T0 + dt.timedelta(hours=i), 2.0, T0) for i in range(48)]
    prices = spark.createDataFrame(rows, "blockchain string, token_address string, timestamp timestamp_ntz, "
                                         "usd_price double, inserted_at timestamp_ntz")
    flagged = reports.price_outliers(prices).collect()
    # Every spike (except one at the very start) is flagged on the way up and on the way down.
    spikes = [i for i in range(3000) if i % 50 == 0]
    assert len(flagged) == 2 * len(spikes) - 1
    assert {r["token_address"] for r in flagged} == {"0xhot"}
