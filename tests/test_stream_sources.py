"""Streams over a tables folder read each table whole, also where it is a folder of several files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerlake import schemas
from ledgerlake.plans import chain
from ledgerlake.session import fresh_dir

NOON = dt.datetime(2024, 3, 1, 12)
TOKEN = "0x" + "a" * 40
TRANSFER = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"  # the topic of transfer events


def frame(number):
    """A subscription message of one transfer, made up for the test."""
    log = {"address": TOKEN, "topics": [TRANSFER, "0x" + "1" * 64, "0x" + "2" * 64], "data": "0x10", "blockNumber": hex(number),
           "transactionHash": f"0x{number:064x}", "blockHash": "0x" + "b" * 64, "logIndex": "0x0"}
    return json.dumps({"params": {"result": log}}), NOON + dt.timedelta(hours=number)


@pytest.fixture(scope="module")
def folder(spark):
    """Tables of four transfers, each written as two files."""
    path = fresh_dir(spark, "tables")
    rows = {
        "log_frames": [frame(i) for i in range(4)],
        "transfers": [("ethereum", "x", "y", TOKEN, 16.0, f"t{i}", 0, NOON, i, "b") for i in range(4)],
        "prices": [("ethereum", TOKEN, NOON, 2.0, NOON)],
        "asset_metadata": [("a", "A", "A", "ethereum", TOKEN, 1, "p")],
        "raw_logs": [],
    }
    for name, some in rows.items():
        spark.createDataFrame(some, schemas.BASE_TABLES[name]).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", [
    chain.run_repair_streamed_transfers,
])
def test_every_file_of_a_table_is_streamed(spark, folder, job):
    assert job(spark, folder).count() == 4
