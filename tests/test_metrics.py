"""Range selection and gap-filling edge cases of the dashboard series."""

from __future__ import annotations

import datetime as dt

from ledgerlake.operators import metrics
from ledgerlake.schemas import ENRICHED

T0 = dt.datetime(2024, 3, 10, 5, 30)


def _enriched(spark, rows):
    return spark.createDataFrame(
        [("ethereum", ts, 1, "0xb", tx, 1, "0xf", "0xt", "0xaa", 1.0, 1.0, usd) for ts, tx, usd in rows], ENRICHED)


def test_range_needs_both_bounds(spark):
    df = _enriched(spark, [(T0, "a", 1.0), (None, "b", None), (T0 + dt.timedelta(days=5), "c", 2.0)])
    assert metrics.transfers_between(df, None, dt.date(2024, 3, 11)).count() == 3
    assert metrics.transfers_between(df, dt.date(2024, 3, 10), None).count() == 3
    # The end date means midnight at its start: the rest of that day is excluded.
    picked = metrics.transfers_between(df, dt.date(2024, 3, 10), dt.date(2024, 3, 10)).count()
    assert picked == 0
    assert metrics.transfers_between(df, dt.date(2024, 3, 10), dt.date(2024, 3, 11)).count() == 1


def test_gap_filling(spark):
    df = _enriched(spark, [(T0, "a", 1.0), (T0, "a", None), (T0 + dt.timedelta(hours=3), "b", None)])
    series = [tuple(r) for r in metrics.hourly_metrics(df).orderBy("block_timestamp").collect()]
    hour = T0.replace(minute=0)
    assert series == [(hour, 1.0, 1), (hour + dt.timedelta(hours=1), 0.0, 0),
                      (hour + dt.timedelta(hours=2), 0.0, 0), (hour + dt.timedelta(hours=3), 0.0, 1)]
    empty = metrics.hourly_metrics_between(df, dt.date(2024, 4, 1), dt.date(2024, 4, 2))
    assert empty.count() == 0
