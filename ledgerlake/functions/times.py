"""Time buckets on ``timestamp_ntz`` columns (UTC wall clock).

``date_trunc`` returns a zoned timestamp; with the session zone pinned to UTC
(``ledgerlake.session.configure``) casting back to ``timestamp_ntz`` is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bucket(ts: ColumnLike) -> Column:
    """Floor a timestamp to the start of its clock hour."""
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")


def to_second(ts: ColumnLike) -> Column:
    """Cut a timestamp to whole seconds."""
    return F.date_trunc("second", _col(ts)).cast("timestamp_ntz")


def day_of(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def epoch_hours(ts: ColumnLike) -> Column:
    """Whole hours since the Unix epoch, for arithmetic over hourly grids."""
    return F.floor(F.unix_seconds(_col(ts).cast("timestamp")) / 3600).cast("long")


def epoch_to_timestamp(seconds: ColumnLike) -> Column:
    """Unix epoch seconds to a UTC wall-clock timestamp."""
    return F.timestamp_seconds(_col(seconds)).cast("timestamp_ntz")
