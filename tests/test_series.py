"""Stored series and states stay equal to a computation from all transfers."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators.activity import ACTIVE_ADDRESS_WINDOWS_SQL, count_windows
from ledgerlake.operators.metrics import hourly_metrics
from ledgerlake.plans import series
from ledgerlake.plans.incremental import upsert_table
from ledgerlake.schemas import ENRICHED
from ledgerlake.session import fresh_dir
from ledgerlake.sources.sinks import read_table_at
from ledgerlake.sources.tables import read_table

from .conftest import duck_for, same_rows, tables_dir

T0 = dt.datetime(2024, 3, 1, 10)


def _batch(spark, *rows):
    return spark.createDataFrame([("c", None if hours is None else T0 + dt.timedelta(hours=hours), 1, "h", tx, i, "a", "b", "t", 1.0, 1.0, usd)
                                  for tx, i, hours, usd in rows], ENRICHED)


# Made-up writes: a huge value, its replacement by a later copy that empties the first date, a shared transaction, a missing time.
WRITES = [
    [("big", 0, 0, 1e300), ("x", 0, 30, 1.5), ("x", 1, 30, None), ("y", 0, 80, 2.5)],
    [("big", 0, 31, 0.25), ("x", 1, 33, 4.0), ("z", 0, None, 1.0)],
    [("z", 0, 81, 1.0), ("y", 0, 30, 0.1)],
]


def _series(spark, path):
    return [tuple(r) for r in series.read_hourly_series(spark, path).orderBy("block_timestamp").collect()]


def test_hourly_series_follows_every_write(spark):
    table, stored = fresh_dir(spark, "followed-table"), fresh_dir(spark, "followed-series")
    for rows in WRITES:
        upsert_table(spark, table, _batch(spark, *rows), ENRICHED)
        series.update_hourly_series(spark, table, stored)
        expected = [tuple(r) for r in hourly_metrics(read_table_at(spark, table, ENRICHED)).orderBy("block_timestamp").collect()]
        assert _series(spark, stored) == expected
    assert series.update_hourly_series(spark, table, stored) == []


def test_a_stopped_series_update_is_made_again(spark, monkeypatch):
    table, stored = fresh_dir(spark, "stopped-table"), fresh_dir(spark, "stopped-series")
    upsert_table(spark, table, _batch(spark, *WRITES[0]), ENRICHED)
    series.update_hourly_series(spark, table, stored)
    upsert_table(spark, table, _batch(spark, *WRITES[1]), ENRICHED)

    def stops(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(series, "overwrite_partitions", stops)
        series.update_hourly_series(spark, table, stored)
    assert len(series.update_hourly_series(spark, table, stored)) == 2
    expected = [tuple(r) for r in hourly_metrics(read_table_at(spark, table, ENRICHED)).orderBy("block_timestamp").collect()]
    assert _series(spark, stored) == expected


def test_active_days_added_in_steps_match_the_statement(spark):
    transfers = read_table(spark, tables_dir("odd"), "transfers")
    state = fresh_dir(spark, "active-state")
    for day in ("2024-03-02", "2024-03-03", "2024-03-20", "2024-03-20", "2024-05-01"):
        series.add_active_days(spark, state, transfers.where(f"block_timestamp < '{day}'"))
    actual = [tuple(r) for r in count_windows(series.read_activity(spark, state)).collect()]
    ok, detail = same_rows(actual, duck_for(tables_dir("odd")).execute(ACTIVE_ADDRESS_WINDOWS_SQL).fetchall())
    assert ok, detail
