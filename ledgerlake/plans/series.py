"""Stored results that follow a growing table, so that reading them needs no old transfers."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.activity import ACTIVITY, LONGEST_WINDOW, active_days, activity_since, count_windows
from ledgerlake.operators.metrics import filled_hours, hourly_series
from ledgerlake.plans.incremental import catch_up_daily, finished_writes, read_records, stored_schema
from ledgerlake.plans.valuation import FIRST_RUN_END
from ledgerlake.schemas import ENRICHED, HOURLY_SERIES
from ledgerlake.session import fresh_dir
from ledgerlake.sources.sinks import overwrite_partitions, read_partitioned, read_table_at, table_exists, write_full
from ledgerlake.sources.tables import read_table, read_tables


def update_hourly_series(spark: SparkSession, table_path: str, series_path: str) -> list[dt.date] | None:
    """Bring the stored hourly series in line with the enriched table it follows.

    Hours of the dates that writes of the table changed since the last update are computed
    anew from those dates alone, so a value that went leaves no trace.  Writes are noted as
    followed at the end: an update that stopped is simply made again.  Returns the dates
    computed, or None for all of them.
    """
    followed_path = f"{series_path.rstrip('/')}_followed"
    known = {r["staging"] for r in read_records(spark, followed_path, "staging string")}
    writes = [w for w in finished_writes(spark, table_path) if w["staging"] not in known]
    if not writes:
        return []
    dates = None
    if all(w["dates"] is not None for w in writes) and stored_schema(spark, series_path) is not None:
        dates = sorted({d for w in writes for d in w["dates"] if d})
        table = read_partitioned(spark, table_path, ENRICHED).where(F.col("block_date").isin(dates))
        staged = fresh_dir(spark, "hourly-series")
        write_full(filled_hours(table), staged, "hour")
        filled = {r[0] for r in read_partitioned(spark, staged, HOURLY_SERIES).select("block_date").distinct().collect()}
        overwrite_partitions(spark, staged, series_path, HOURLY_SERIES, [d for d in dates if d not in filled], "hour")
    else:
        write_full(filled_hours(read_table_at(spark, table_path, ENRICHED)), series_path, "hour")
    ids = F.explode(F.lit([w["staging"] for w in writes])).alias("staging")
    spark.range(0, 1, 1, 1).select(ids).write.mode("append").parquet(followed_path)
    return dates


def read_hourly_series(spark: SparkSession, series_path: str) -> DataFrame:
    """The dashboard series from its stored hours."""
    return hourly_series(read_table_at(spark, series_path, HOURLY_SERIES))


def run_refresh_hourly_metrics(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2024, 3, 1),
                               last_day: dt.date = dt.date(2024, 3, 30)) -> DataFrame:
    """The stored hourly series after the daily refreshes, each followed by an update of the series."""
    transfers, prices, metadata = read_tables(spark, tables_dir, "transfers", "prices", "asset_metadata")
    table, series = fresh_dir(spark, "enriched_daily"), fresh_dir(spark, "hourly_series")
    catch_up_daily(spark, table, transfers, prices, metadata, first_day, last_day,
                   after_run=lambda: update_hourly_series(spark, table, series))
    return read_hourly_series(spark, series)


def add_active_days(spark: SparkSession, state_path: str, transfers: DataFrame) -> None:
    """Add the days of ``transfers`` that are later than all stored ones to the state of active addresses.

    The state keeps one row per address and day on which it was active, in a folder for each
    call, listed in a table once it is whole.  Only rows of the last ``LONGEST_WINDOW`` days
    and each address's first one are read, never earlier transfers.
    """
    stored = read_activity(spark, state_path)
    last = stored.agg(F.max("day")).first()[0]
    days = active_days(transfers)
    if last:
        days = days.where(F.col("day") > F.lit(last))
    part = f"{state_path.rstrip('/')}/{uuid.uuid4().hex}"
    recent = F.col("day") > F.date_sub(F.lit(last), LONGEST_WINDOW) if last else F.lit(True)
    activity_since(days, stored.where(recent | F.col("last_day").isNull())).write.partitionBy("day").parquet(part)
    spark.createDataFrame([(part,)], "part string").coalesce(1).write.mode("append").parquet(f"{state_path.rstrip('/')}_parts")


def read_activity(spark: SparkSession, state_path: str) -> DataFrame:
    """The stored state: blockchain, address, day and the last active day before it, NULL at first."""
    parts_path = f"{state_path.rstrip('/')}_parts"
    found = spark.createDataFrame([], ACTIVITY)
    if table_exists(spark, parts_path):
        for part in spark.read.schema("part string").parquet(parts_path).collect():
            found = found.unionByName(spark.read.schema(ACTIVITY).parquet(part["part"]))
    return found


def run_active_address_windows(spark: SparkSession, tables_dir: str, first_run_end: dt.datetime = FIRST_RUN_END) -> DataFrame:
    """Active addresses per chain over 1, 7 and 30 days: the days before ``first_run_end`` stored first, the rest added."""
    transfers = read_table(spark, tables_dir, "transfers")
    state = fresh_dir(spark, "active_addresses")
    add_active_days(spark, state, transfers.where(F.col("block_timestamp") < F.lit(first_run_end).cast("timestamp_ntz")))
    add_active_days(spark, state, transfers)
    return count_windows(read_activity(spark, state))
