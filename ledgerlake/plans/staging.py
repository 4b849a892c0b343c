"""Loading staged chain-log files into the staged transfers table by insert-only merge.

A merge adds the kept rows of a file whose (transaction_hash, event_index) is
not yet in the target; rows already there are never rewritten, and a key
repeated inside one file lands as often as it occurs.

Files are merged in groups, in name order.  One distributed pass over a group
drops rows whose key is already stored and keeps, of each other key, the rows of
the first file (by name) that holds it -- exactly what one merge per file leaves
behind.  Which files form a group is written down before the first is read, and
each group has its own folder in every table written, which a repeated attempt
overwrites.  So a stopped load goes on with the first group not yet finished,
and neither rows nor rejects are ever written twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import relative_path
from ledgerlake.operators.ingest import classify_raw_logs
from ledgerlake.schemas import STAGED_KEY, STAGED_TRANSFERS
from ledgerlake.sources.files import list_log_files, read_raw_logs
from ledgerlake.sources.sinks import append, table_exists

STAGED_COLUMNS = STAGED_TRANSFERS.fieldNames()


def latest_log_files(listing: DataFrame, prefix: str, n: int | None = 1) -> DataFrame:
    """The ``n`` listed objects with the greatest names (plain string order), newest name first.

    Modification times are ignored: a file re-uploaded later does not win.
    ``n=None`` returns the whole listing in name order.
    """
    ordered = listing.orderBy(F.col("name").desc())
    picked = ordered if n is None else ordered.limit(n)
    return picked.select("name", relative_path(F.col("name"), prefix).alias("relative_path"),
                         "last_modified", "size")


STAGED_WITH_FILE = T.StructType(list(STAGED_TRANSFERS.fields) + [T.StructField("load_file", T.StringType())])


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The staged transfers table with the file each row was loaded from."""
    return _read_groups(spark, path, STAGED_WITH_FILE)


LOAD_GROUPS = "load_group int, load_file string"
LOAD_REPORT = ("load_group int, load_file string, rows_read bigint, rows_selected bigint, rows_rejected bigint, "
               "rows_inserted bigint")
FILES_PER_GROUP = 1000


def _read_groups(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table that keeps each load group in a folder of its own."""
    if not table_exists(spark, path, recursive=True):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def plan_load_groups(spark: SparkSession, target_path: str, files: DataFrame, files_per_group: int) -> DataFrame:
    """All load groups of a target, after giving the files not yet in one (column ``load_file``) groups in name order."""
    path = f"{target_path.rstrip('/')}_groups"
    planned = _read_groups(spark, path, LOAD_GROUPS)
    new = files.select("load_file").distinct().join(planned, "load_file", "left_anti")
    number, last = new.count(), planned.agg(F.max("load_group")).first()[0]
    if number:
        first = 0 if last is None else last + 1
        groups = new.repartitionByRange(-(-number // files_per_group), "load_file")
        append(groups.select((F.spark_partition_id() + first).alias("load_group"), "load_file"), path)
    return _read_groups(spark, path, LOAD_GROUPS)


def merge_log_files(spark: SparkSession, target_path: str, files: DataFrame,
                    read_logs: Callable[[DataFrame], DataFrame], contracts: DataFrame,
                    rejects_path: str | None = None, files_per_group: int = FILES_PER_GROUP) -> DataFrame:
    """Insert-only merge of each file (column ``load_file``), in name order, into the staged transfers table.

    ``read_logs`` returns the raw logs of the files of one group, with ``file_name``.
    Returns what each file merged by this call added (see ``LOAD_REPORT``), files that
    add nothing included.  Amounts of 10^38 or more, and data that is no hex number, go
    to ``rejects_path`` (default: beside the target) with their reason.
    """
    base = target_path.rstrip("/")
    reports, rejects_path = f"{base}_reports", (rejects_path or f"{base}_rejects").rstrip("/")
    groups = plan_load_groups(spark, target_path, files, files_per_group)
    finished = _read_groups(spark, reports, LOAD_REPORT).select("load_group").distinct()
    waiting = sorted(r[0] for r in groups.select("load_group").distinct().join(finished, "load_group", "left_anti").collect())
    for group in waiting:
        members = groups.where(F.col("load_group") == group).select("load_file")
        _merge_group(spark, f"group-{group:06d}", group, members, read_logs(members), contracts, base, rejects_path, reports)
    done = _read_groups(spark, reports, LOAD_REPORT)
    return done.where(F.col("load_group").isin(waiting)).drop("load_group")


def _merge_group(spark: SparkSession, folder: str, group: int, members: DataFrame, logs: DataFrame, contracts: DataFrame,
                 target: str, rejects: str, reports: str) -> None:
    # What a stopped attempt left of this group is emptied first, so that its keys do not count as stored.
    spark.createDataFrame([], STAGED_WITH_FILE).write.mode("overwrite").parquet(f"{target}/{folder}")
    selected_path = f"{target}_selected/{folder}"
    classify_raw_logs(logs, contracts).write.mode("overwrite").parquet(selected_path)
    selected = spark.read.parquet(selected_path)
    rejected = F.col("reject_reason").isNotNull()
    selected.where(rejected).write.mode("overwrite").parquet(f"{rejects}/{folder}")

    kept = selected.where(~rejected).join(read_staged(spark, target).select(*STAGED_KEY), STAGED_KEY, "left_anti")
    first_file = kept.groupBy(*STAGED_KEY).agg(F.min("file_name").alias("file_name"))
    inserted = kept.join(first_file, [*STAGED_KEY, "file_name"], "left_semi")
    append(inserted.select(*STAGED_COLUMNS, F.col("file_name").alias("load_file")), f"{target}/{folder}")

    one = F.lit(1)
    read = logs.groupBy(F.col("file_name").alias("load_file")).agg(F.count(one).alias("rows_read"))
    chosen = selected.groupBy(F.col("file_name").alias("load_file")).agg(
        F.count(one).alias("rows_selected"), F.count_if(rejected).alias("rows_rejected"))
    added = (spark.read.schema(STAGED_WITH_FILE).parquet(f"{target}/{folder}")
             .groupBy("load_file").agg(F.count(one).alias("rows_inserted")))
    report = members
    for counts in (read, chosen, added):
        report = report.join(counts, "load_file", "left")
    # Written last: a group with a report is finished.
    (report.na.fill(0).select(F.lit(group).alias("load_group"), "*").coalesce(1)
     .write.mode("overwrite").parquet(f"{reports}/{folder}"))


def merge_staged_files(spark: SparkSession, target_path: str, logs: DataFrame, contracts: DataFrame,
                       files: Sequence[str] | DataFrame, rejects_path: str | None = None,
                       files_per_group: int = FILES_PER_GROUP) -> DataFrame:
    """Merge the named files' rows of a raw-logs table (see ``merge_log_files``)."""
    if not isinstance(files, DataFrame):
        files = spark.createDataFrame([(f,) for f in files], "load_file string")

    def read_logs(members: DataFrame) -> DataFrame:
        return logs.join(members.withColumnRenamed("load_file", "file_name"), "file_name", "left_semi")

    return merge_log_files(spark, target_path, files, read_logs, contracts, rejects_path, files_per_group)


def load_log_folder(spark: SparkSession, folder: str, target_path: str, contracts: DataFrame, name_prefix: str = "",
                    files_per_group: int = FILES_PER_GROUP) -> DataFrame:
    """Merge every log file found below ``folder`` into the staged transfers table, and report what each added.

    A file is named by ``name_prefix`` and its path below the folder.  The files of one group
    are read at a time.  A rerun loads only files that are new in the folder.
    """
    def read_logs(members: DataFrame) -> DataFrame:
        paths = [f"{folder.rstrip('/')}/{r[0].removeprefix(name_prefix)}" for r in members.collect()]
        return read_raw_logs(spark, *paths, folder=folder, name_prefix=name_prefix)

    files = list_log_files(spark, folder, name_prefix).select(F.col("name").alias("load_file"))
    return merge_log_files(spark, target_path, files, read_logs, contracts, files_per_group=files_per_group)


def insert_missing_rows(spark: SparkSession, target_path: str, source: DataFrame,
                        keys: Sequence[str] = STAGED_KEY) -> int:
    """Append the source rows whose key is absent from the target; return how many.

    Existing target rows are never rewritten; the source is not deduplicated.
    """
    existing = spark.read.schema(source.schema).parquet(target_path).select(*keys)
    # Counted from the rows themselves (kept for the write), not from task
    # metrics, which a task re-run after a lost executor could count twice.
    new = source.join(existing, list(keys), "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        added = new.count()
        append(new, target_path)
    finally:
        new.unpersist()
    return added


_DECODED_WITH_FILE = """
WITH watched AS (SELECT DISTINCT lower(token_address) AS address FROM asset_metadata
                 WHERE blockchain = 'ethereum'),
k AS (SELECT l.*, regexp_replace(substr(data, 3), '^0+', '') AS digits FROM raw_logs l
      WHERE address IN (SELECT address FROM watched)
        AND topics[1] = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'),
d AS (SELECT file_name, address AS contract_address, block_number, block_timestamp,
             log_index AS event_index, transaction_hash,
             try_cast('0x' || digits AS UHUGEINT)::DECIMAL(38,0) AS token_amount
      FROM k WHERE digits IS NOT NULL AND digits <> ''
        AND try_cast('0x' || digits AS UHUGEINT) < 100000000000000000000000000000000000000::UHUGEINT)
"""
_STAGED_COLS = "contract_address, block_number, block_timestamp, event_index, transaction_hash, token_amount"

LATEST_LOG_FILE_SQL = """
SELECT name, CASE WHEN starts_with(name, 's3://example-chain-archive/eth/')
                  THEN substr(name, length('s3://example-chain-archive/eth/') + 1) ELSE name END AS relative_path,
       last_modified, size
FROM stage_files ORDER BY name DESC LIMIT 1
"""

LOAD_LATEST_LOGS_SQL = _DECODED_WITH_FILE + f"""
SELECT {_STAGED_COLS} FROM d WHERE file_name = (SELECT max(name) FROM stage_files)
"""

BACKFILL_STAGED_LOGS_SQL = _DECODED_WITH_FILE + f"""
, listed AS (SELECT * FROM d WHERE file_name IN (SELECT name FROM stage_files)),
first_file AS (SELECT transaction_hash, event_index, min(file_name) AS file_name FROM listed GROUP BY 1, 2)
SELECT {_STAGED_COLS} FROM listed JOIN first_file USING (transaction_hash, event_index, file_name)
"""

_SPLIT = """
, target AS (SELECT * FROM d WHERE block_timestamp < TIMESTAMP '2024-03-16 00:00:00'),
source AS (SELECT * FROM d WHERE block_timestamp >= TIMESTAMP '2024-03-15 00:00:00'),
added AS (SELECT * FROM source s WHERE NOT EXISTS (SELECT 1 FROM target t
          WHERE t.transaction_hash = s.transaction_hash AND t.event_index = s.event_index))
"""

INSERT_MISSING_SQL = _DECODED_WITH_FILE + _SPLIT + f"""
SELECT {_STAGED_COLS} FROM target UNION ALL SELECT {_STAGED_COLS} FROM added
"""

ROWS_INSERTED_SQL = _DECODED_WITH_FILE + _SPLIT + """
SELECT count(*)::BIGINT AS rows_inserted FROM added
"""
