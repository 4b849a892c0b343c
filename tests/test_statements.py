"""Each job's result equals its DuckDB statement over the same tables.

Runs on the smallest table set and on the ``odd`` set (NULLs, repeated rows,
repeated keys, mixed-case addresses).
"""

from __future__ import annotations

import pytest

from ledgerlake.operators import activity, enrich, ingest, metrics, quality, reports, settlement
from ledgerlake.plans import analytics, chain, ingestion, series, staging, valuation

from .conftest import duck_for, same_rows, tables_dir

CASES = {
    "enrich_transfers": (valuation.run_enrich_transfers, enrich.ENRICHED_TRANSFERS_SQL),
    "transfer_view": (valuation.run_transfer_view, enrich.TRANSFER_VIEW_SQL),
    "price_view": (valuation.run_price_view, enrich.PRICE_VIEW_SQL),
    "hourly_price": (valuation.run_hourly_price, enrich.HOURLY_PRICE_SQL),
    "hourly_price_join": (valuation.run_hourly_price_join, enrich.HOURLY_PRICE_JOIN_SQL),
    "dedupe_transfers": (valuation.run_dedupe_transfers, enrich.DEDUPE_TRANSFERS_SQL),
    "high_water_mark": (valuation.run_high_water_mark, valuation.HIGH_WATER_MARK_SQL),
    "after_high_water_mark": (valuation.run_after_high_water_mark, valuation.AFTER_HIGH_WATER_MARK_SQL),
    "refresh_enriched": (valuation.run_refresh_enriched, valuation.REFRESH_ENRICHED_SQL),
    "upsert_transfers": (valuation.run_upsert_transfers, valuation.UPSERT_TRANSFERS_SQL),
    "enriched_quality_tests": (valuation.run_enriched_quality_tests, valuation.ENRICHED_QUALITY_TESTS_SQL),
    "load_asset_metadata": (valuation.run_load_asset_metadata, valuation.LOAD_ASSET_METADATA_SQL),
    "null_violations": (valuation.run_null_violations, quality.NULL_VIOLATIONS_SQL),
    "duplicate_keys": (valuation.run_duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    "constraint_violations": (valuation.run_constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    "transfers_between": (analytics.run_transfers_between, metrics.TRANSFERS_BETWEEN_SQL),
    "enriched_by_block_date": (analytics.run_enriched_by_block_date, metrics.TRANSFERS_BETWEEN_SQL),
    "reprice_enriched": (valuation.run_reprice_enriched, valuation.REPRICE_ENRICHED_SQL),
    "hourly_metrics": (analytics.run_hourly_metrics, metrics.HOURLY_METRICS_SQL),
    "hourly_metrics_range": (analytics.run_hourly_metrics_range, metrics.HOURLY_METRICS_RANGE_SQL),
    "hourly_metrics_by_token": (analytics.run_hourly_metrics_by_token, metrics.HOURLY_METRICS_BY_TOKEN_SQL),
    "daily_token_volume": (analytics.run_daily_token_volume, metrics.DAILY_TOKEN_VOLUME_SQL),
    "cumulative_daily_volume": (analytics.run_cumulative_daily_volume, metrics.CUMULATIVE_DAILY_VOLUME_SQL),
    "price_coverage": (analytics.run_price_coverage, metrics.PRICE_COVERAGE_SQL),
    "unpriced_transfer_hours": (analytics.run_unpriced_transfer_hours, metrics.UNPRICED_TRANSFER_HOURS_SQL),
    "top_tokens_by_usd": (analytics.run_top_tokens_by_usd, metrics.TOP_TOKENS_BY_USD_SQL),
    "top_senders_by_usd": (analytics.run_top_senders_by_usd, metrics.TOP_SENDERS_BY_USD_SQL),
    "address_net_flows": (analytics.run_address_net_flows, metrics.ADDRESS_NET_FLOWS_SQL),
    "large_transfers": (analytics.run_large_transfers, metrics.LARGE_TRANSFERS_SQL),
    "mint_burn_daily": (analytics.run_mint_burn_daily, metrics.MINT_BURN_DAILY_SQL),
    "rolling_24h_metrics": (analytics.run_rolling_24h_metrics, metrics.ROLLING_24H_METRICS_SQL),
    "latest_quotes": (analytics.run_latest_quotes, reports.LATEST_QUOTES_SQL),
    "hourly_price_range": (analytics.run_hourly_price_range, reports.HOURLY_PRICE_RANGE_SQL),
    "stale_quotes": (analytics.run_stale_quotes, reports.STALE_QUOTES_SQL),
    "price_outliers": (analytics.run_price_outliers, reports.PRICE_OUTLIERS_SQL),
    "duplicate_transfer_report": (analytics.run_duplicate_transfer_report, reports.DUPLICATE_TRANSFER_REPORT_SQL),
    "redelivered_transfers": (analytics.run_redelivered_transfers, reports.REDELIVERED_TRANSFERS_SQL),
    "reorg_conflicts": (analytics.run_reorg_conflicts, reports.REORG_CONFLICTS_SQL),
    "unknown_tokens": (analytics.run_unknown_tokens, reports.UNKNOWN_TOKENS_SQL),
    "token_case_mismatches": (analytics.run_token_case_mismatches, reports.TOKEN_CASE_MISMATCHES_SQL),
    "metadata_conflicts": (analytics.run_metadata_conflicts, reports.METADATA_CONFLICTS_SQL),
    "frame_replays": (analytics.run_frame_replays, reports.FRAME_REPLAYS_SQL),
    "unquoted_watchlist": (analytics.run_unquoted_watchlist, reports.UNQUOTED_WATCHLIST_SQL),
    "price_watchlist": (ingestion.run_price_watchlist, ingest.PRICE_WATCHLIST_SQL),
    "decode_raw_logs": (ingestion.run_decode_raw_logs, ingest.DECODE_RAW_LOGS_SQL),
    "latest_log_file": (ingestion.run_latest_log_file, staging.LATEST_LOG_FILE_SQL),
    "load_latest_logs": (ingestion.run_load_latest_logs, staging.LOAD_LATEST_LOGS_SQL),
    "backfill_staged_logs": (ingestion.run_backfill_staged_logs, staging.BACKFILL_STAGED_LOGS_SQL),
    "insert_missing": (ingestion.run_insert_missing, staging.INSERT_MISSING_SQL),
    "rows_inserted": (ingestion.run_rows_inserted, staging.ROWS_INSERTED_SQL),
    "settle_transfers": (chain.run_settle_transfers, settlement.SETTLE_TRANSFERS_SQL),
    "active_address_windows": (series.run_active_address_windows, activity.ACTIVE_ADDRESS_WINDOWS_SQL),
    "quote_lookahead": (analytics.run_quote_lookahead, reports.QUOTE_LOOKAHEAD_SQL),
    "address_daily_balances": (analytics.run_address_daily_balances, metrics.ADDRESS_DAILY_BALANCES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, name, folder):
    job, sql = CASES[name]
    path = tables_dir(folder)
    actual = [tuple(r) for r in job(spark, path).collect()]
    expected = duck_for(path).execute(sql).fetchall()
    ok, detail = same_rows(actual, expected)
    assert ok, f"{name} on {folder}: {detail}"
