"""Insert-only merges of staged logs: reruns add nothing, resumed backfills finish the job."""

from __future__ import annotations

import duckdb
import pytest

from ledgerlake.operators.ingest import decode_raw_logs, watched_contracts
from ledgerlake.plans.staging import (
    BACKFILL_STAGED_LOGS_SQL,
    STAGED_COLUMNS,
    insert_missing_rows,
    load_log_folder,
    merge_staged_files,
    read_staged,
)
from ledgerlake.session import fresh_dir
from ledgerlake.sources.sinks import append
from ledgerlake.sources.tables import read_table

from .conftest import duck_for, same_rows, tables_dir

FOLDER = "odd"


def _inputs(spark):
    logs = read_table(spark, tables_dir(FOLDER), "raw_logs")
    contracts = watched_contracts(read_table(spark, tables_dir(FOLDER), "asset_metadata"))
    names = sorted(r["name"] for r in read_table(spark, tables_dir(FOLDER), "stage_files").collect())
    return logs, contracts, names


def test_rerun_of_a_file_inserts_nothing(spark):
    logs, contracts, names = _inputs(spark)
    target = fresh_dir(spark, "staged-rerun")
    first = {r["load_file"]: r["rows_inserted"] for r in
             merge_staged_files(spark, target, logs, contracts, [names[-1]]).collect()}
    before = read_staged(spark, target).count()
    assert before == first[names[-1]]
    # A rerun of the same file (progress forgotten) still adds no row: its keys are stored.
    again = merge_staged_files(spark, target + "-copy", logs, contracts, [names[-1]])
    assert again.count() == 1
    append(read_staged(spark, target), target + "-second")
    merge_staged_files(spark, target + "-second", logs, contracts, [names[-1]])
    assert read_staged(spark, target + "-second").count() == before


def test_backfill_resumes_at_first_unmerged_file(spark):
    logs, contracts, names = _inputs(spark)
    target = fresh_dir(spark, "staged-resume")
    merge_staged_files(spark, target, logs, contracts, names[:2])
    report = {r["load_file"]: r["rows_inserted"] for r in
              merge_staged_files(spark, target, logs, contracts, names).collect()}
    assert set(report) == set(names[2:])
    actual = [tuple(r) for r in read_staged(spark, target).select(*STAGED_COLUMNS).collect()]
    ok, detail = same_rows(actual, duck_for(tables_dir(FOLDER)).execute(BACKFILL_STAGED_LOGS_SQL).fetchall())
    assert ok, detail


def test_second_insert_only_merge_adds_nothing(spark):
    logs, contracts, _ = _inputs(spark)
    decoded = decode_raw_logs(logs, contracts)
    target = fresh_dir(spark, "staged-insert")
    append(decoded.where("block_timestamp < '2024-03-16'"), target)
    source = decoded.where("block_timestamp >= '2024-03-15'")
    added = insert_missing_rows(spark, target, source)
    assert added > 0
    assert insert_missing_rows(spark, target, source) == 0


def test_reject_reason_counts_match_python(spark):
    from ledgerlake.plans.ingestion import run_reject_reason_counts
    from .test_ingest import py_classify
    counts = {}
    for m, r in duckdb.connect().execute(
            f"SELECT message, received_at FROM '{tables_dir(FOLDER)}/log_frames.parquet'").fetchall():
        c = py_classify(m, r)
        if c and c[0] == "reject":
            key = (r.replace(minute=0, second=0, microsecond=0), c[1])
            counts[key] = counts.get(key, 0) + 1
    actual = [tuple(r) for r in run_reject_reason_counts(spark, tables_dir(FOLDER)).collect()]
    ok, detail = same_rows(actual, [(k[0], k[1], v) for k, v in counts.items()])
    assert ok, detail


def test_jobs_read_back_empty_outputs(spark):
    """A run that produces no rows still returns an empty, typed result."""
    from ledgerlake.schemas import TRANSFERS
    from ledgerlake.sources.sinks import append_transfers, read_table_at
    path = fresh_dir(spark, "empty-transfers")
    append_transfers(spark.createDataFrame([], TRANSFERS), path)
    assert read_table_at(spark, path, TRANSFERS).count() == 0
    target = fresh_dir(spark, "empty-staged")
    logs, contracts, _ = _inputs(spark)
    decoded = decode_raw_logs(logs, contracts)
    append(decoded.where("false"), target)
    assert insert_missing_rows(spark, target, decoded) == decoded.count()


def test_a_stopped_load_goes_on_with_the_next_group(spark, monkeypatch):
    from ledgerlake.plans import staging
    logs, contracts, names = _inputs(spark)
    target = fresh_dir(spark, "staged-stopped")
    whole, calls = staging.append, []

    def stops_in_second_group(df, path, *args):
        if "/group-" in path:
            calls.append(path)
        whole(df, path, *args)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(staging, "append", stops_in_second_group)
    with pytest.raises(RuntimeError):
        merge_staged_files(spark, target, logs, contracts, names, files_per_group=1)
    monkeypatch.setattr(staging, "append", whole)
    report = merge_staged_files(spark, target, logs, contracts, names, files_per_group=1)
    assert 0 < report.count() < len(names)  # the first group is not merged again
    actual = [tuple(r) for r in read_staged(spark, target).select(*STAGED_COLUMNS).collect()]
    duck = duck_for(tables_dir(FOLDER))
    ok, detail = same_rows(actual, duck.execute(BACKFILL_STAGED_LOGS_SQL).fetchall())
    assert ok, detail
    rejects = spark.read.option("recursiveFileLookup", "true").parquet(f"{target}_rejects").count()
    selected = spark.read.option("recursiveFileLookup", "true").parquet(f"{target}_selected")
    assert rejects == selected.where("reject_reason IS NOT NULL").count() > 0


def test_folder_of_log_files_is_loaded_once(spark):
    logs, contracts, _ = _inputs(spark)
    folder, target = fresh_dir(spark, "log-folder"), fresh_dir(spark, "staged-folder")
    logs.drop("file_name").repartition(3).write.parquet(f"{folder}/date=2024-03-01")
    report = load_log_folder(spark, folder, target, contracts, "store/").collect()
    assert len(report) == 3 and all(r["load_file"].startswith("store/date=2024-03-01/part-") for r in report)
    assert sum(r["rows_read"] for r in report) == logs.count()
    assert sum(r["rows_inserted"] for r in report) == read_staged(spark, target).count() > 0
    assert load_log_folder(spark, folder, target, contracts, "store/").collect() == []
    logs.drop("file_name").coalesce(1).write.parquet(f"{folder}/date=2024-03-02")
    again = load_log_folder(spark, folder, target, contracts, "store/").collect()
    assert [r["rows_inserted"] for r in again] == [0]
