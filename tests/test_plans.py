"""Physical plans: native expressions only, no cartesian products, pruned scans,
map-side combining before shuffles, and early top-k cuts."""

from __future__ import annotations

import datetime as dt

from ledgerlake.operators import metrics
from ledgerlake.plans import analytics, valuation
from ledgerlake.session import fresh_dir
from ledgerlake.schemas import ENRICHED
from ledgerlake.sources.sinks import read_partitioned, write_full

from .conftest import tables_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan_is_native_and_combines_map_side(spark):
    plan = _plan(valuation.enriched_source(spark, tables_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan
    assert "partial_min" in plan and "partial_max" in plan
    assert "BroadcastHashJoin" in plan


def test_dashboard_range_prunes_stored_partitions(spark):
    path = fresh_dir(spark, "plan-enriched")
    write_full(valuation.enriched_source(spark, tables_dir("sf0.001")), path)
    stored = read_partitioned(spark, path, ENRICHED)
    plan = _plan(metrics.hourly_metrics_between(stored, dt.date(2024, 3, 10), dt.date(2024, 3, 12)))
    assert "PartitionFilters: [isnotnull(block_date" in plan
    assert "block_timestamp" in plan.split("PushedFilters:")[1].split("]")[0]


def test_top_senders_limits_before_shuffle(spark):
    plan = _plan(analytics.run_top_senders_by_usd(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_reports_read_only_needed_columns(spark):
    plan = _plan(analytics.run_redelivered_transfers(spark, tables_dir("sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "raw_amount" not in schema and "block_hash" not in schema


def test_quote_join_beyond_the_broadcast_bound(spark):
    from ledgerlake.operators import enrich
    from ledgerlake.sources.tables import read_tables

    from .conftest import same_rows
    transfers, prices, metadata = read_tables(spark, tables_dir("odd"), "transfers", "prices", "asset_metadata")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich.enrich_transfers(transfers, prices, metadata, broadcast_rows=10)
        plan = _plan(shuffled)
        rows = [tuple(r) for r in shuffled.collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    broadcast = [tuple(r) for r in enrich.enrich_transfers(transfers, prices, metadata).collect()]
    ok, detail = same_rows(rows, broadcast, rel=0.0)
    assert ok, detail
