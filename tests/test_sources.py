"""Readers of landed files and the catalog/view helpers."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlake.plans.catalog import create_tables, load_dimension
from ledgerlake.schemas import ASSET_METADATA
from ledgerlake.session import fresh_dir
from ledgerlake.sources.sinks import write_time_clustered
from ledgerlake.sources.tables import read_table, register_views, seed_asset_metadata

from .conftest import tables_dir


def test_files_are_laid_out_by_date_and_time(spark):
    path = fresh_dir(spark, "clustered")
    transfers = read_table(spark, tables_dir("odd"), "transfers")
    write_time_clustered(transfers.repartition(5), path)
    stored = spark.read.parquet(path).select("*", F.col("_metadata.file_path").alias("file"))
    assert stored.count() == transfers.count()
    for file in [r["file"] for r in stored.select("file").distinct().limit(6).collect()]:
        rows = pq.ParquetFile(file.removeprefix("file://")).read(columns=["block_timestamp", "event_index"]).to_pylist()
        keys = [(r["block_timestamp"] is None, r["block_timestamp"], -r["event_index"]) for r in rows]
        assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2]))


def test_views_and_dimension(spark):
    register_views(spark, tables_dir("sf0.001"), ["transfers", "asset_metadata"])
    assert spark.sql("SELECT count(*) AS n FROM transfers").first()["n"] > 0
    # Made-up seed rows in the dimension's shape; one key is entered twice on purpose.
    seed = seed_asset_metadata(spark, [
        ("mock-apple", "mapl", "Mock Apple", "testchain", "0x00000000000000000000000000000000000a1111", 9, "orchard"),
        ("mock-apple", "mapl", "Mock Apple", "testchain", "0x00000000000000000000000000000000000a1111", 4, "orchard"),
        ("mock-plum", "mplm", "Mock Plum", "testchain", "0x00000000000000000000000000000000000b2222", 11, "orchard"),
    ])
    create_tables(spark, "ledger_test")
    broken = load_dimension(spark, "ledger_test", seed).collect()
    assert [(r["token_address"], r["row_count"]) for r in broken] == [
        ("0x00000000000000000000000000000000000a1111", 2)]
    stored = spark.table("ledger_test.asset_metadata")
    assert stored.count() == 3
    assert stored.schema["decimals"].dataType == ASSET_METADATA["decimals"].dataType
    assert spark.table("ledger_test.transfers").where(F.lit(False)).count() == 0
