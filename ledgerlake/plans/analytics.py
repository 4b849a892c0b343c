"""Dashboard, activity and data-hygiene jobs over the base tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import enrich, ingest, metrics, reports, sketches
from ledgerlake.plans.valuation import build_enriched_table, enriched_source, read_enriched
from ledgerlake.schemas import ENRICHED
from ledgerlake.session import fresh_dir
from ledgerlake.sources.tables import read_table, read_tables

# The dashboard's example range: 2024-03-10 through midnight starting 2024-03-12.
RANGE_START = dt.date(2024, 3, 10)
RANGE_END = dt.date(2024, 3, 12)
PERIOD_FIRST_DAY = dt.date(2024, 3, 1)
PERIOD_LAST_DAY = dt.date(2024, 3, 30)


def run_transfers_between(spark: SparkSession, tables_dir: str, start: dt.date = RANGE_START,
                          end: dt.date = RANGE_END) -> DataFrame:
    """Enriched transfers between two dates (midnight at the start of each), as the dashboard fetches them."""
    return metrics.transfers_between(enriched_source(spark, tables_dir, until=end), start, end)


def run_enriched_by_block_date(spark: SparkSession, tables_dir: str, start: dt.date = RANGE_START,
                               end: dt.date = RANGE_END) -> DataFrame:
    """The same range read from the stored enriched table, of which only the dates asked for are touched."""
    path = fresh_dir(spark, "enriched_transfers")
    build_enriched_table(spark, tables_dir, path)
    return metrics.transfers_between(read_enriched(spark, path), start, end).select(*ENRICHED.fieldNames())


def run_hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard series: hourly USD volume and distinct transactions, empty hours filled with zeros."""
    return metrics.hourly_metrics(enriched_source(spark, tables_dir))


def run_hourly_metrics_range(spark: SparkSession, tables_dir: str, start: dt.date = RANGE_START,
                             end: dt.date = RANGE_END) -> DataFrame:
    """The dashboard series over a chosen date range; the grid spans the selected rows."""
    return metrics.hourly_metrics_between(enriched_source(spark, tables_dir, until=end), start, end)


def run_hourly_metrics_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly USD volume, transfers and distinct transactions per chain and token, gap-filled."""
    return metrics.hourly_metrics_by_token(enriched_source(spark, tables_dir))


def run_daily_token_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transfers, transactions, token and USD volume, senders and receivers per token."""
    return metrics.daily_token_volume(enriched_source(spark, tables_dir))


def run_cumulative_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running USD volume per chain and token, day by day."""
    return metrics.cumulative_daily_volume(metrics.daily_token_volume(enriched_source(spark, tables_dir)))


def run_price_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of transfers that got a USD value, per chain, token and day."""
    return metrics.price_coverage(enriched_source(spark, tables_dir))


def run_unpriced_transfer_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token hours with transfers but no stored quote, flagged by metadata presence."""
    prices, metadata = read_tables(spark, tables_dir, "prices", "asset_metadata")
    return metrics.unpriced_transfer_hours(enriched_source(spark, tables_dir), prices, metadata)


def run_top_tokens_by_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tokens with the largest USD transfer volume."""
    return metrics.top_tokens_by_usd(enriched_source(spark, tables_dir))


def run_top_senders_by_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chain, the twenty sending addresses with the largest USD outflow."""
    return metrics.top_senders_by_usd(enriched_source(spark, tables_dir))


def run_address_net_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token amounts received, sent and net per chain, token and address."""
    return metrics.address_net_flows(enriched_source(spark, tables_dir))


def run_address_daily_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day token balance per chain, token and address, from cumulative net flows."""
    return metrics.address_daily_balances(enriched_source(spark, tables_dir))


def run_large_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched transfers worth at least one million USD."""
    return metrics.large_transfers(enriched_source(spark, tables_dir))


def run_mint_burn_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily minted and burned amounts: transfers out of and into the zero address."""
    return metrics.mint_burn_daily(enriched_source(spark, tables_dir))


def run_rolling_24h_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour USD volume and exact distinct transactions for every dashboard hour."""
    return metrics.rolling_24h_metrics(enriched_source(spark, tables_dir))


def run_latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent priced quote of each token, with symbol and decimals."""
    prices, metadata = read_tables(spark, tables_dir, "prices", "asset_metadata")
    return reports.latest_quotes(enrich.price_view(prices, metadata))


def run_hourly_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly open, high, low and close price per token."""
    return reports.hourly_price_range(read_table(spark, tables_dir, "prices"))


def run_stale_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes inserted more than an hour after the provider's update time."""
    return reports.stale_quotes(read_table(spark, tables_dir, "prices"))


def run_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes that jump tenfold or more against the token's previous positive quote."""
    return reports.price_outliers(read_table(spark, tables_dir, "prices"))


def run_duplicate_transfer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chain and day: rows, distinct keys, repeated-key rows and exact repeats."""
    return reports.duplicate_transfer_report(read_table(spark, tables_dir, "transfers"))


def run_redelivered_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer keys stored at different times, with the delay from first to last copy."""
    return reports.redelivered_transfers(read_table(spark, tables_dir, "transfers"))


def run_reorg_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer keys stored with more than one block number or block hash."""
    return reports.reorg_conflicts(read_table(spark, tables_dir, "transfers"))


def run_unknown_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer tokens without a metadata row, so their transfers cannot be valued."""
    transfers, metadata = read_tables(spark, tables_dir, "transfers", "asset_metadata")
    return reports.unknown_tokens(transfers, metadata)


def run_token_case_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer token spellings that miss metadata only because of letter case."""
    transfers, metadata = read_tables(spark, tables_dir, "transfers", "asset_metadata")
    return reports.token_case_mismatches(transfers, metadata)


def run_metadata_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata keys entered more than once, and how their decimals differ."""
    return reports.metadata_conflicts(read_table(spark, tables_dir, "asset_metadata"))


def run_frame_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame texts that landed more than once, with the spread of arrival times."""
    return reports.frame_replays(read_table(spark, tables_dir, "log_frames"))


def run_unquoted_watchlist(spark: SparkSession, tables_dir: str, first_day: dt.date = PERIOD_FIRST_DAY,
                           last_day: dt.date = PERIOD_LAST_DAY) -> DataFrame:
    """Watched tokens without a priced quote on a day of the period."""
    watchlist, prices = read_tables(spark, tables_dir, "watchlist", "prices")
    return reports.unquoted_watchlist(ingest.price_watchlist(watchlist), prices, first_day, last_day)


def run_hourly_transactions_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly distinct-transaction estimates (HyperLogLog) and exact USD volume."""
    return sketches.hourly_transactions_approx(enriched_source(spark, tables_dir))


def run_daily_usd_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile USD value per chain, token and day."""
    return sketches.daily_usd_percentiles(enriched_source(spark, tables_dir))


def run_daily_active_addresses_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active addresses per chain and day (merged HLL sketches)."""
    return sketches.daily_active_addresses_approx(read_table(spark, tables_dir, "transfers"))


def run_heavy_hitter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens holding at least one percent of all raw transfer rows."""
    return sketches.heavy_hitter_tokens(read_table(spark, tables_dir, "transfers"))


def run_quote_lookahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chain, token and day: transfers valued with a quote stamped after them."""
    transfers, prices, metadata = read_tables(spark, tables_dir, "transfers", "prices", "asset_metadata")
    kept = enrich.dedupe_transfers(enrich.transfer_view(transfers))
    return reports.quote_lookahead(kept, enrich.hourly_quotes(prices, metadata))
