"""Jobs around the enriched transfers model: build, views, refreshes and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import enrich, incremental, quality
from ledgerlake.plans.incremental import catch_up_daily, refresh_enriched, reprice_enriched, upsert_table
from ledgerlake.schemas import ASSET_METADATA, ENRICHED, TRANSFER_KEY, TRANSFER_VIEW_COLUMNS, TRANSFERS
from ledgerlake.session import configure, fresh_dir
from ledgerlake.sources.sinks import read_partitioned, read_table_at, write_full
from ledgerlake.sources.tables import conform, read_table, read_tables

# Example split of the period into a first build and a later incremental run:
# the first build sees rows before FIRST_RUN_END; upsert and merge examples
# take their second batch from OVERLAP_START, so the two batches share a day.
FIRST_RUN_END = dt.datetime(2024, 3, 16)
OVERLAP_START = dt.datetime(2024, 3, 15)
# Quotes inserted from here on arrive after the table was built.
LATE_QUOTES_FROM = dt.datetime(2024, 3, 31)


def _before(df: DataFrame, end: dt.datetime) -> DataFrame:
    return df.where(F.col("block_timestamp") < F.lit(end).cast("timestamp_ntz"))


def _from(df: DataFrame, start: dt.datetime) -> DataFrame:
    return df.where(F.col("block_timestamp") >= F.lit(start).cast("timestamp_ntz"))


def enriched_source(spark: SparkSession, tables_dir: str, until: dt.date | None = None) -> DataFrame:
    """The enriched model computed from the base tables (lazy, not written).

    For readers of rows up to midnight of ``until``, later copies are left out before the
    dedupe: the earliest copy of a key is never among them if it lies in the range.
    """
    transfers, prices, metadata = read_tables(spark, tables_dir, "transfers", "prices", "asset_metadata")
    if until:
        transfers = transfers.where(F.col("block_timestamp") <= F.lit(dt.datetime.combine(until, dt.time())).cast("timestamp_ntz"))
    return enrich.enrich_transfers(transfers, prices, metadata)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """A stored enriched table with its ``block_date`` column, for date-pruned reads.

    Dashboards and reports accept it in place of a fresh build; a date range
    given to ``metrics.transfers_between`` then prunes whole date partitions.
    """
    configure(spark)
    return read_partitioned(spark, path, ENRICHED)


def build_enriched_table(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> DataFrame:
    """Full build of the enriched table, time-clustered by block date, then tested.

    Raises when a declared test (not-null key columns, unique key) fails.
    """
    path = target_path or fresh_dir(spark, "enriched_transfers")
    write_full(enriched_source(spark, tables_dir), path)
    table = read_table_at(spark, path, ENRICHED)
    quality.assert_quality(table)
    return table


def run_enrich_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the enriched transfers table and return it as read back."""
    return build_enriched_table(spark, tables_dir)


def run_transfer_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish raw transfers as the ``transfer_view`` temporary view."""
    view = enrich.transfer_view(read_table(spark, tables_dir, "transfers"))
    view.createOrReplaceTempView("transfer_view")
    return spark.table("transfer_view")


def run_price_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish quotes with symbol and decimals as the ``price_view`` temporary view."""
    prices, metadata = read_tables(spark, tables_dir, "prices", "asset_metadata")
    enrich.price_view(prices, metadata).createOrReplaceTempView("price_view")
    return spark.table("price_view")


def run_hourly_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quote per token and clock hour: the latest by time, insertion, price and decimals."""
    prices, metadata = read_tables(spark, tables_dir, "prices", "asset_metadata")
    return enrich.hourly_price(enrich.price_view(prices, metadata))


def run_hourly_price_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw transfer left-joined to its token's quote of the same clock hour."""
    transfers, prices, metadata = read_tables(spark, tables_dir, "transfers", "prices", "asset_metadata")
    quotes = enrich.hourly_price(enrich.price_view(prices, metadata))
    return enrich.join_hourly_price(enrich.transfer_view(transfers), quotes)


def run_dedupe_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transfer key: the earliest copy, ties broken by the other columns."""
    return enrich.dedupe_transfers(enrich.transfer_view(read_table(spark, tables_dir, "transfers")))


def _first_build(spark: SparkSession, tables_dir: str, end: dt.datetime) -> tuple[str, DataFrame, DataFrame, DataFrame]:
    transfers, prices, metadata = read_tables(spark, tables_dir, "transfers", "prices", "asset_metadata")
    path = fresh_dir(spark, "enriched_transfers")
    refresh_enriched(spark, path, _before(transfers, end), prices, metadata)
    return path, transfers, prices, metadata


def run_high_water_mark(spark: SparkSession, tables_dir: str, first_run_end: dt.datetime = FIRST_RUN_END) -> DataFrame:
    """The newest transfer time in an enriched table built from rows before ``first_run_end``."""
    path, *_ = _first_build(spark, tables_dir, first_run_end)
    return incremental.high_water_mark(read_table_at(spark, path, ENRICHED))


def run_after_high_water_mark(spark: SparkSession, tables_dir: str,
                              first_run_end: dt.datetime = FIRST_RUN_END) -> DataFrame:
    """Raw transfers an incremental run would take after a first build."""
    path, transfers, _, _ = _first_build(spark, tables_dir, first_run_end)
    target = read_table_at(spark, path, ENRICHED)
    mark = incremental.high_water_mark_value(target)
    return enrich.transfer_view(transfers).where(incremental.newer_than(mark))


def run_refresh_enriched(spark: SparkSession, tables_dir: str,
                         first_run_end: dt.datetime = FIRST_RUN_END) -> DataFrame:
    """A first build from rows before ``first_run_end``, then one incremental run over all rows."""
    path, transfers, prices, metadata = _first_build(spark, tables_dir, first_run_end)
    refresh_enriched(spark, path, transfers, prices, metadata)
    table = read_table_at(spark, path, ENRICHED)
    quality.assert_quality(table)
    return table


def run_daily_catch_up_refresh(spark: SparkSession, tables_dir: str,
                               first_day: dt.date = dt.date(2024, 3, 1),
                               last_day: dt.date = dt.date(2024, 3, 30)) -> DataFrame:
    """Replay one incremental refresh per day from ``first_day`` to ``last_day``."""
    transfers, prices, metadata = read_tables(spark, tables_dir, "transfers", "prices", "asset_metadata")
    path = fresh_dir(spark, "enriched_daily")
    catch_up_daily(spark, path, transfers, prices, metadata, first_day, last_day)
    return read_table_at(spark, path, ENRICHED)


def run_full_refresh_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on which the daily refreshed table differs from a full rebuild."""
    return quality.table_drift(run_daily_catch_up_refresh(spark, tables_dir), enriched_source(spark, tables_dir))


def run_reprice_enriched(spark: SparkSession, tables_dir: str, late_from: dt.datetime = LATE_QUOTES_FROM) -> DataFrame:
    """Build the table from the quotes known before ``late_from``, then value it with all; the changed rows."""
    transfers, prices, metadata = read_tables(spark, tables_dir, "transfers", "prices", "asset_metadata")
    path = fresh_dir(spark, "enriched_transfers")
    early = prices.where(F.col("inserted_at") < F.lit(late_from).cast("timestamp_ntz"))
    write_full(enrich.enrich_transfers(transfers, early, metadata), path)
    return reprice_enriched(spark, path, prices, metadata).select(
        *TRANSFER_KEY, "block_timestamp", "token_address", "old_amount", "old_amount_usd", "amount", "amount_usd")


def run_upsert_transfers(spark: SparkSession, tables_dir: str, first_run_end: dt.datetime = FIRST_RUN_END,
                         overlap_start: dt.datetime = OVERLAP_START) -> DataFrame:
    """Upsert deduplicated later transfers into a keyed table of earlier ones."""
    transfers = enrich.transfer_view(read_table(spark, tables_dir, "transfers"))
    schema = conform(transfers, TRANSFERS).select(*TRANSFER_VIEW_COLUMNS).schema
    path = fresh_dir(spark, "transfers_keyed")
    write_full(enrich.dedupe_transfers(_before(transfers, first_run_end)), path)
    upsert_table(spark, path, enrich.dedupe_transfers(_from(transfers, overlap_start)), schema)
    return read_table_at(spark, path, schema)


def run_enriched_quality_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table's declared tests: three not-null key columns and a unique key."""
    return quality.enriched_quality_tests(enriched_source(spark, tables_dir))


def run_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts for every column of the raw transfers table, in one pass."""
    return quality.null_violations(read_table(spark, tables_dir, "transfers"))


def run_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer keys held by two or more raw rows, with their row counts."""
    return quality.duplicate_keys(read_table(spark, tables_dir, "transfers"), TRANSFER_KEY)


def run_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the declared not-null and primary-key rules of the three base tables."""
    names = ["transfers", "prices", "asset_metadata"]
    return quality.constraint_violations(dict(zip(names, read_tables(spark, tables_dir, *names))))


def run_load_asset_metadata(spark: SparkSession, tables_dir: str, database: str = "ledger_raw") -> DataFrame:
    """Create the base tables if absent and load the metadata dimension from its seed rows.

    Seed rows that break the declared key are reported in the table asset_metadata_broken_keys.
    """
    from ledgerlake.plans.catalog import create_tables, load_dimension
    seed = read_table(spark, tables_dir, "asset_metadata")
    create_tables(spark, database)
    broken = load_dimension(spark, database, seed)
    broken.write.mode("overwrite").saveAsTable(f"{database}.asset_metadata_broken_keys")
    return conform(spark.table(f"{database}.asset_metadata"), ASSET_METADATA)


# DuckDB statements of the results above, over views named like the tables.
_FIRST_BUILD = "(SELECT * FROM transfers WHERE block_timestamp < TIMESTAMP '2024-03-16 00:00:00')"
_MARK = f"(SELECT max(block_timestamp) FROM ({enrich.enriched_sql(_FIRST_BUILD)}))"

HIGH_WATER_MARK_SQL = f"SELECT {_MARK} AS high_water_mark"

AFTER_HIGH_WATER_MARK_SQL = f"""
SELECT blockchain, block_timestamp, block_number, block_hash, transaction_hash, event_index,
       from_address, to_address, token_address, raw_amount
FROM transfers WHERE block_timestamp > {_MARK}
"""

REFRESH_ENRICHED_SQL = f"""
WITH run1 AS ({enrich.enriched_sql(_FIRST_BUILD)}),
run2 AS ({enrich.enriched_sql(f"(SELECT * FROM transfers WHERE block_timestamp > {_MARK})")})
SELECT * FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 n WHERE n.blockchain = r.blockchain
  AND n.transaction_hash = r.transaction_hash AND n.event_index = r.event_index)
UNION ALL SELECT * FROM run2
"""

_EARLY = enrich.ENRICHED_TRANSFERS_SQL.replace(
    "FROM prices", "FROM (SELECT * FROM prices WHERE inserted_at < TIMESTAMP '2024-03-31 00:00:00')")

REPRICE_ENRICHED_SQL = f"""
SELECT blockchain, transaction_hash, event_index, o.block_timestamp, o.token_address,
       o.amount AS old_amount, o.amount_usd AS old_amount_usd, n.amount, n.amount_usd
FROM ({_EARLY}) o JOIN ({enrich.ENRICHED_TRANSFERS_SQL}) n USING (blockchain, transaction_hash, event_index)
WHERE o.amount IS DISTINCT FROM n.amount OR o.amount_usd IS DISTINCT FROM n.amount_usd
"""

UPSERT_TRANSFERS_SQL = f"""
WITH target AS ({enrich.DEDUPE_TRANSFERS_SQL.replace("FROM transfers", "FROM " + _FIRST_BUILD)}),
source AS ({enrich.DEDUPE_TRANSFERS_SQL.replace(
    "FROM transfers", "FROM (SELECT * FROM transfers WHERE block_timestamp >= TIMESTAMP '2024-03-15 00:00:00')")})
SELECT * FROM target t WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.blockchain = t.blockchain
  AND s.transaction_hash = t.transaction_hash AND s.event_index = t.event_index)
UNION ALL SELECT * FROM source
"""

ENRICHED_QUALITY_TESTS_SQL = f"""
WITH e AS ({enrich.ENRICHED_TRANSFERS_SQL})
SELECT 'not_null_blockchain' AS test_name, count(*) FILTER (WHERE blockchain IS NULL) AS failures FROM e
UNION ALL SELECT 'not_null_transaction_hash', count(*) FILTER (WHERE transaction_hash IS NULL) FROM e
UNION ALL SELECT 'not_null_event_index', count(*) FILTER (WHERE event_index IS NULL) FROM e
UNION ALL SELECT 'unique_blockchain_transaction_hash_event_index', count(*) FROM (
  SELECT 1 FROM e GROUP BY blockchain, transaction_hash, event_index HAVING count(*) > 1)
"""

LOAD_ASSET_METADATA_SQL = """
SELECT id, symbol, name, blockchain, token_address, decimals, provider FROM asset_metadata
"""
