"""Maintaining date-partitioned tables on storage: upserts and incremental refreshes.

Upsert on plain Parquet rewrites only the affected ``block_date`` partitions:
the dates of the incoming rows plus the old dates of the keys they replace
(an update can move a row to a later date).  The incoming batch and the rows
that stay on those dates are first written to a staging folder, each row once,
so the target is never read while it is overwritten.
Dates left without rows are cleared.  One writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.enrich import changed_values, enrich_transfers, hourly_price, hourly_quotes, price_view
from ledgerlake.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from ledgerlake.operators.incremental import high_water_mark_value, newer_than, untouched_rows
from ledgerlake.operators.quality import require_same_schema
from ledgerlake.schemas import ENRICHED, TRANSFER_KEY
from ledgerlake.session import fresh_dir
from ledgerlake.sources.sinks import (
    DATE_COLUMN,
    overwrite_partitions,
    read_partitioned,
    read_table_at,
    table_exists,
    table_schema,
    with_block_date,
    write_full,
)


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Data columns of a stored partitioned table (without the date), or None if absent.

    A table whose first build stopped part-way counts as absent, so the next run builds it whole.
    """
    schema = table_schema(spark, path)
    if schema is None or _unfinished(spark, path, first_builds=True):
        return None
    return T.StructType([f for f in schema.fields if f.name != DATE_COLUMN])


def _date_filter(dates: Sequence[dt.date | None]):
    known = [d for d in dates if d is not None]
    cond = F.col(DATE_COLUMN).isin(known) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(DATE_COLUMN).isNull()
    return cond


def _stored_matches(target: DataFrame, incoming: DataFrame, keys: Sequence[str], few: bool) -> DataFrame:
    """Keys and dates of the target's rows that the incoming rows may replace, written apart.

    Keys are compared by hash, so the whole target is never shuffled by its long keys. A chance
    agreement adds a row whose key is not among the incoming ones.
    """
    key = F.xxhash64(*keys).alias("key")
    wanted = incoming.dropna(subset=list(keys)).select(key)
    stored = target.select(key, *keys, DATE_COLUMN)
    found = stored.join(F.broadcast(wanted) if few else wanted, "key", "left_semi").drop("key")
    path = fresh_dir(target.sparkSession, "stored-matches")
    found.write.parquet(path)
    return target.sparkSession.read.schema(found.schema).parquet(path)


OVERWRITES = "staging string, dates array<date>, emptied array<date>, finished boolean"
FIRST_BUILD = "first-build-"


def _record(spark: SparkSession, target_path: str, staging: str, dates: list | None, emptied: list, finished: bool) -> None:
    values = zip(T.StructType.fromDDL(OVERWRITES), (staging, dates, emptied, finished))
    row = spark.range(0, 1, 1, 1).select(*(F.lit(value).cast(field.dataType).alias(field.name) for field, value in values))
    row.write.mode("append").parquet(f"{target_path.rstrip('/')}_overwrites")


def read_records(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """The records kept beside a table, a few small rows for each of its writes; none if there is no such folder."""
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise


def _recorded_writes(spark: SparkSession, target_path: str) -> list[Row]:
    return read_records(spark, f"{target_path.rstrip('/')}_overwrites", OVERWRITES)


def _unfinished(spark: SparkSession, target_path: str, first_builds: bool) -> list[Row]:
    """Recorded writes that began but did not end: first builds, or overwrites from a staged copy."""
    runs = _recorded_writes(spark, target_path)
    ended = {run["staging"] for run in runs if run["finished"]}
    return [run for run in runs if run["staging"] not in ended and run["staging"].startswith(FIRST_BUILD) == first_builds]


def finished_writes(spark: SparkSession, target_path: str) -> list[Row]:
    """Every finished write of a table: its id (``staging``) and the ``dates`` it changed, None for all of them."""
    return [run for run in _recorded_writes(spark, target_path) if run["finished"]]


def build_first(df: DataFrame, target_path: str, ts_col: str) -> dict:
    """Write a table for the first time, recorded so that a build stopped part-way is made again."""
    spark = df.sparkSession
    _record(spark, target_path, f"{FIRST_BUILD}{uuid.uuid4().hex}", None, [], finished=False)
    write_full(df, target_path, ts_col)
    for run in _unfinished(spark, target_path, first_builds=True):
        _record(spark, target_path, run["staging"], None, [], finished=True)
    written = read_partitioned(spark, target_path, df.schema)
    return {"mode": "full", "rows": None, "mark_after": written.agg(F.max(ts_col)).first()[0]}


def finish_overwrite(spark: SparkSession, target_path: str, schema: T.StructType, ts_col: str) -> bool:
    """Repeat the partition overwrite that a stopped run began but did not finish, if there is one.

    Each overwrite is recorded beside the target before it starts and after it
    ends, with the staged copy it writes from; one writer per table.
    """
    left = _unfinished(spark, target_path, first_builds=False)
    for run in left:
        overwrite_partitions(spark, f"{run['staging']}/merged", target_path, schema, run["emptied"], ts_col)
        _record(spark, target_path, run["staging"], run["dates"], run["emptied"], finished=True)
    return bool(left)


def upsert_table(spark: SparkSession, target_path: str, batch: DataFrame, schema: T.StructType,
                 keys: Sequence[str] = TRANSFER_KEY, ts_col: str = "block_timestamp",
                 target_schema: T.StructType | None = None, scattered: bool = True) -> dict:
    """Upsert ``batch`` (one row per key) into the table at ``target_path``.

    Matching keys are replaced, new keys inserted, other rows untouched.  The
    batch must have exactly the target's column names and types.  Returns a
    summary with the rows written, the dates rewritten or cleared, and the
    batch's greatest time (``mark_after`` when every row is newer than the
    target).  ``target_schema`` may pass the stored schema when the caller
    already read it, after ``finish_overwrite``.  A batch that comes from a shuffle, and so in few parts of
    even size, need not be shuffled again (``scattered=False``).  Every attempt stages its partitions in a
    folder of its own.

    Finding the old dates of replaced keys scans the key columns of the whole
    target.  An overwrite that a stopped run left unfinished is completed first.
    """
    keys = list(keys)
    if target_schema is None:
        finish_overwrite(spark, target_path, schema, ts_col)
    stored = target_schema or stored_schema(spark, target_path)
    if stored is None:
        return build_first(batch.select(*schema.fieldNames()), target_path, ts_col)
    require_same_schema(stored, batch.schema)

    staging = fresh_dir(spark, "upsert-staging")
    # The batch is staged in few files of even size, whatever plan it comes from; the steps below read it several times.
    incoming = with_block_date(batch.select(*schema.fieldNames()), ts_col)
    merged = f"{staging}/merged"
    (incoming.hint("rebalance") if scattered else incoming).write.parquet(f"{merged}/origin=incoming")
    incoming = spark.read.schema(incoming.schema).parquet(f"{merged}/origin=incoming")
    stats = incoming.agg(F.count(F.lit(1)).alias("rows"), F.max(ts_col).alias("max_ts"),
                         F.collect_set(F.coalesce(F.col(DATE_COLUMN).cast("string"),
                                                  F.lit(""))).alias("dates")).first()
    rows = stats["rows"]
    if rows == 0:
        return {"mode": "upsert", "rows": 0, "dates": [], "emptied": [], "mark_after": None}
    new_dates = {dt.date.fromisoformat(d) if d else None for d in stats["dates"]}
    target = read_partitioned(spark, target_path, schema)
    matches = _stored_matches(target, incoming, keys, rows <= DEFAULT_BROADCAST_ROWS)
    moved = {r[DATE_COLUMN]: r["count"] for r in matches.groupBy(DATE_COLUMN).count().collect()}
    dates = sorted(new_dates | set(moved), key=str)
    # Most upserts replace few of the stored rows: those keys go to every task, and the rows that stay are not shuffled.
    replaced = incoming.select(*keys)
    if sum(moved.values()) <= DEFAULT_BROADCAST_ROWS:
        replaced = F.broadcast(replaced.join(F.broadcast(matches.select(*keys)), keys, "left_semi"))
    untouched_rows(target.where(_date_filter(dates)), replaced, keys).write.parquet(f"{merged}/origin=target")
    emptied = []
    left_only = [d for d in moved if d not in new_dates]
    if left_only:
        # Only dates that lost keys and gained none can end up empty.
        present = {r[0] for r in read_partitioned(spark, f"{merged}/origin=target", schema)
                   .where(_date_filter(left_only)).select(DATE_COLUMN).distinct().collect()}
        emptied = [d for d in left_only if d not in present]
    _record(spark, target_path, staging, dates, emptied, finished=False)
    overwrite_partitions(spark, merged, target_path, schema, emptied, ts_col)
    _record(spark, target_path, staging, dates, emptied, finished=True)
    return {"mode": "upsert", "rows": rows, "dates": dates, "emptied": emptied, "mark_after": stats["max_ts"]}


_UNKNOWN = object()
log = logging.getLogger(__name__)


def refresh_enriched(spark: SparkSession, target_path: str, transfers: DataFrame,
                     prices: DataFrame, metadata: DataFrame,
                     lookback: dt.timedelta | None = None, mark=_UNKNOWN,
                     quotes: DataFrame | None = None) -> dict:
    """One incremental run of the enriched model.

    A missing or empty target gets a full build.  Otherwise only transfers
    strictly newer than the target's greatest time (the mark) are taken (minus
    an optional lookback), deduplicated among themselves, priced, and upserted
    on the transfer key.  Late rows at or before the mark are not loaded.  A
    caller that tracks the mark across runs may pass it to skip the scan; the
    summary's ``mark_after`` is the mark after this run.  ``quotes`` may pass
    hourly quotes already computed from the same prices and metadata.  An
    overwrite that a stopped run left unfinished is completed before the mark is
    read, so that no row of that run is skipped.
    """
    finish_overwrite(spark, target_path, ENRICHED, "block_timestamp")
    stored = stored_schema(spark, target_path)
    if mark is _UNKNOWN:
        mark = (high_water_mark_value(read_partitioned(spark, target_path, ENRICHED))
                if stored is not None else None)
    if mark is None:
        summary = build_first(enrich_transfers(transfers, prices, metadata, quotes=quotes),
                              target_path, "block_timestamp")
        summary["mark"] = None
        return summary
    new_slice = transfers.where(newer_than(mark, lookback=lookback))
    batch = enrich_transfers(new_slice, prices, metadata, quotes=quotes)
    summary = upsert_table(spark, target_path, batch, ENRICHED, target_schema=stored, scattered=False)
    log.info("refresh of %s above %s: %s", target_path, mark, summary)
    summary["mark"] = mark
    if summary["mark_after"] is None or summary["mark_after"] < mark:
        summary["mark_after"] = mark
    return summary


def reprice_enriched(spark: SparkSession, target_path: str, prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Value the stored rows anew after late quotes, and return the rows whose value changed.

    Incremental runs never revisit stored rows, so quotes that arrive later reach them only
    here.  Only the dates of changed rows are rewritten; a second run changes nothing.
    """
    finish_overwrite(spark, target_path, ENRICHED, "block_timestamp")
    changes = changed_values(read_table_at(spark, target_path, ENRICHED), hourly_quotes(prices, metadata))
    path = fresh_dir(spark, "repricing")
    changes.write.parquet(path)  # kept as the report, since the table it was found in is rewritten
    report = spark.read.schema(changes.schema).parquet(path)
    if not report.isEmpty():
        upsert_table(spark, target_path, report.select(*ENRICHED.fieldNames()), ENRICHED)
    return report


def catch_up_daily(spark: SparkSession, target_path: str, transfers: DataFrame, prices: DataFrame,
                   metadata: DataFrame, first_day: dt.date, last_day: dt.date,
                   progress_path: str | None = None, after_run: Callable[[], object] | None = None) -> list[dict]:
    """Replay one incremental refresh per day, as a daily schedule would have run.

    Run D sees transfers with ``block_timestamp`` before D + 1 day.  Applied
    days are recorded in a progress table after each run, so a stopped replay
    resumes at the first day not yet applied.  ``after_run`` is called after each
    run, before it is recorded.
    """
    progress_path = progress_path or f"{target_path.rstrip('/')}_progress"
    done: set[dt.date] = set()
    if table_exists(spark, progress_path):
        done = {r["day"] for r in spark.read.parquet(progress_path).collect()}
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    days = [day for day in days if day not in done]
    if not days:
        return []
    # Transfers and hourly quotes are laid out by date once, so that a run reads those of its own days only.
    end = dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time())
    transfers = _by_date(transfers.where(F.col("block_timestamp") < F.lit(end).cast("timestamp_ntz")), "block_timestamp")
    quotes = _by_date(hourly_price(price_view(prices, metadata)), "hour")
    few_quotes = quotes.count() <= DEFAULT_BROADCAST_ROWS
    summaries = []
    mark = _UNKNOWN
    for day in days:
        seen = F.col(DATE_COLUMN) <= F.lit(day)
        if isinstance(mark, dt.datetime):
            seen = seen & (F.col(DATE_COLUMN) >= F.lit(mark.date()))
        own_quotes = quotes.where(seen).drop(DATE_COLUMN)
        summary = refresh_enriched(spark, target_path, transfers.where(seen).drop(DATE_COLUMN), prices, metadata, mark=mark,
                                   quotes=F.broadcast(own_quotes) if few_quotes else broadcast_if_small(own_quotes))
        mark = summary["mark_after"]
        summaries.append({"day": day, "mode": summary["mode"], "rows": summary.get("rows")})
        if after_run:
            after_run()
        spark.range(0, 1, 1, 1).select(F.lit(day).alias("day")).write.mode("append").parquet(progress_path)
    return summaries


def _by_date(df: DataFrame, ts_col: str) -> DataFrame:
    """The rows as read back from a copy partitioned by date, with the date column."""
    path = fresh_dir(df.sparkSession, "by-date")
    write_full(df, path, ts_col)
    return read_partitioned(df.sparkSession, path, df.schema)
