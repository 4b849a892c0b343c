"""Writing tables: appends, full builds, time-clustered layout and partition upserts.

Tables are folders of Parquet files partitioned by a date column.  Rewrites
use Spark's dynamic partition overwrite, so only the partitions present in the
written DataFrame are replaced.  Writers are single-writer per table: a
rewrite of several partitions is not atomic across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import day_of

DATE_COLUMN = "block_date"
# Rows of one date are dealt to tasks by spans of this many hours; AQE puts small spans together again.
SPAN_HOURS = 4


def with_block_date(df: DataFrame, ts_col: str = "block_timestamp") -> DataFrame:
    return df.withColumn(DATE_COLUMN, day_of(ts_col))


def table_schema(spark: SparkSession, path: str, recursive: bool = False) -> T.StructType | None:
    """Schema of the Parquet table at ``path`` (or, if ``recursive``, in any folder below), None without a file."""
    try:
        return spark.read.option("recursiveFileLookup", str(recursive).lower()).parquet(path).schema
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def table_exists(spark: SparkSession, path: str, recursive: bool = False) -> bool:
    """True when ``path`` (or, if ``recursive``, any folder below) holds a readable Parquet table with at least one file."""
    return table_schema(spark, path, recursive) is not None


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     date_col: str = DATE_COLUMN) -> DataFrame:
    """Read a date-partitioned table with its declared schema plus the date column."""
    full = T.StructType(list(schema.fields) + [T.StructField(date_col, T.DateType(), True)])
    return spark.read.schema(full).option("basePath", path).parquet(path)


def read_table_at(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back in its declared column order."""
    return read_partitioned(spark, path, schema).select(*schema.fieldNames())


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows with no duplicate check."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_transfers(df: DataFrame, path: str) -> None:
    """Append transfer rows to a transfers table partitioned by block date (no duplicate check)."""
    dated = df if DATE_COLUMN in df.columns else with_block_date(df)
    append(dated, path, [DATE_COLUMN])


def append_prices(df: DataFrame, path: str) -> None:
    """Append one batch of quotes to a prices table."""
    append(df, path)


def _clustered(df: DataFrame, ts_col: str, order: Sequence[Column]) -> DataFrame:
    # REBALANCE groups rows by date and span of hours, so that a rewrite of one or two
    # dates, and later reads of them, keep all cores busy.  AQE splits a span that holds
    # most of the rows and merges small ones, without the extra pass over the input that
    # range partitioning needs to sample its boundaries.
    # The sort lays each file out by time, so min/max statistics prune scans.
    spans = df.withColumn("_span", F.floor(F.hour(ts_col) / SPAN_HOURS)).hint("rebalance", DATE_COLUMN, "_span")
    return spans.sortWithinPartitions(F.col(DATE_COLUMN), *order).drop("_span")


def time_order(df: DataFrame, ts_col: str = "block_timestamp") -> list[Column]:
    """Time ascending, then event index descending where there is one: the order of files and of presentation."""
    index = [F.col("event_index").desc_nulls_last()] if "event_index" in df.columns else []
    return [F.col(ts_col).asc_nulls_last(), *index]


def write_time_clustered(df: DataFrame, path: str, ts_col: str = "block_timestamp",
                         order: Sequence[Column] | None = None, mode: str = "overwrite",
                         replace: str = "static") -> None:
    """Lay a table out by ``block_date``, sorted by time (then event index, descending).

    With ``mode="overwrite"``, ``replace="static"`` replaces the whole table and
    ``replace="dynamic"`` only the dates present in ``df``.
    """
    order = order or time_order(df, ts_col)
    dated = df if DATE_COLUMN in df.columns else with_block_date(df, ts_col)
    (_clustered(dated, ts_col, order).write.mode(mode).option("partitionOverwriteMode", replace)
     .partitionBy(DATE_COLUMN).parquet(path))


def write_full(df: DataFrame, path: str, ts_col: str = "block_timestamp") -> None:
    """First build or full refresh of a date-partitioned table."""
    write_time_clustered(df, path, ts_col, replace="static")


def overwrite_partitions(spark: SparkSession, staged_path: str, target_path: str,
                         schema: T.StructType, emptied: Sequence, ts_col: str = "block_timestamp") -> None:
    """Replace the target's partitions with those staged, and clear ``emptied`` dates.

    The staged table is already materialized, so the target is never read while
    it is overwritten.  Dates left without rows are overwritten by an empty
    write, which removes their old files.
    """
    staged = read_partitioned(spark, staged_path, schema).select(*schema.fieldNames(), DATE_COLUMN)
    write_time_clustered(staged, target_path, ts_col, replace="dynamic")
    empty = spark.createDataFrame([], schema)
    for day in emptied:
        value = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        part = f"{target_path.rstrip('/')}/{DATE_COLUMN}={value}"
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(part)
