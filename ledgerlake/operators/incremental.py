"""Incremental maintenance: high-water marks and key-based merges.

These are the pure DataFrame forms; ``ledgerlake.plans.incremental`` applies
them to tables on storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame, ts_col: str = "block_timestamp") -> DataFrame:
    """One row: the greatest time in the target over all chains; NULL when empty."""
    return target.agg(F.max(ts_col).alias("high_water_mark"))


def high_water_mark_value(target: DataFrame, ts_col: str = "block_timestamp") -> dt.datetime | None:
    """The mark as a Python value, so later scans can prune on a literal."""
    return high_water_mark(target, ts_col).first()["high_water_mark"]


def newer_than(mark: dt.datetime | Column | None, ts_col: str = "block_timestamp",
               lookback: dt.timedelta | None = None) -> Column:
    """Predicate for rows strictly newer than the mark (optionally minus a lookback).

    A NULL mark, or a NULL time, lets nothing through.
    """
    if isinstance(mark, Column):
        bound = mark
    else:
        if mark is not None and lookback:
            mark = mark - lookback
        bound = F.lit(mark).cast("timestamp_ntz")
    return F.col(ts_col) > bound


def after_high_water_mark(transfers: DataFrame, target: DataFrame,
                          ts_col: str = "block_timestamp") -> DataFrame:
    """Rows of ``transfers`` strictly newer than the target's greatest time.

    The mark is an uncorrelated scalar subquery, evaluated once before the scan.
    """
    mark = target.agg(F.max(ts_col)).scalar()
    return transfers.where(newer_than(mark, ts_col))


def new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target (repeats within the source kept)."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: the target unchanged plus the source rows with new keys."""
    return target.unionByName(new_rows(source, target, keys))


def untouched_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key the source does not replace."""
    return target.join(source.select(*keys), list(keys), "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in the source and insert the other source rows."""
    return untouched_rows(target, source, keys).unionByName(source)
