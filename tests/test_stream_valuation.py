"""Delayed valuation gives the same rows for any batch split, order of arrival and restart."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators.ingest import classify_frames, decoded_transfers
from ledgerlake.session import fresh_dir
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import valuation

HOUR = dt.timedelta(hours=1)


def floor_hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def brute_force(transfers, prices, metadata):
    """Every transfer with the latest quote of its token hour that arrived in time."""
    last = lambda *values: tuple((v is not None, v) if v is not None else (False, 0) for v in values)
    quotes, decimals = defaultdict(list), {}
    for q in prices:
        hour = floor_hour(q["timestamp"])
        if q["inserted_at"] is not None and q["inserted_at"] < hour + 2 * HOUR:
            quotes[q["blockchain"], q["token_address"], hour].append(q)
    for m in metadata:
        key = m["blockchain"], m["token_address"]
        decimals[key] = max(decimals.get(key, m["decimals"]), m["decimals"])
    out = []
    for t in transfers:
        key = t["blockchain"], t["token_address"]
        found = quotes.get((*key, floor_hour(t["block_timestamp"])))
        amount = usd = None
        if found and key in decimals and t["raw_amount"] is not None:
            price = max(found, key=lambda q: last(q["timestamp"], q["inserted_at"], q["usd_price"]))["usd_price"]
            amount = t["raw_amount"] / 10.0 ** decimals[key]
            usd = None if price is None else t["raw_amount"] * price / 10.0 ** decimals[key]
        out.append((*(t[c] for c in schemas.TRANSFER_VIEW_COLUMNS), amount, usd))
    return out


def test_transfers_wait_for_late_quotes_and_a_replay_changes_nothing(spark):
    noon = dt.datetime(2024, 5, 1, 12)
    transfer = [("ethereum", noon + HOUR / 2, 1, "b", "tx", 0, "x", "y", "t", 100.0)]
    names = ["blockchain", "block_timestamp", "block_number", "block_hash", "transaction_hash", "event_index",
             "from_address", "to_address", "token_address", "raw_amount"]
    kinds = {f.name: f.dataType.simpleString() for f in schemas.TRANSFERS.fields}
    transfers = spark.createDataFrame(transfer, ", ".join(f"{n} {kinds[n]}" for n in names))
    metadata = spark.createDataFrame([("ethereum", "t", 1)], "blockchain string, token_address string, decimals int")
    sink = fresh_dir(spark, "waiting")

    def quotes(*rows):
        return spark.createDataFrame([("ethereum", token, at, price, arrived) for token, at, price, arrived in rows], schemas.PRICES)

    def take(some_transfers, some_quotes):
        for _ in range(2):  # the second time as after a stop before the batch was marked done
            valuation.value_batch(spark, sink, some_transfers, some_quotes, metadata)
        return [(r["amount"], r["amount_usd"]) for r in valuation.read_valued(spark, sink).collect()]

    none = transfers.where(F.lit(False))
    assert take(transfers, quotes(("t", noon, 2.0, noon))) == []
    late = noon + 2 * HOUR
    assert take(none, quotes(("t", noon + HOUR / 4, 3.0, late - HOUR / 60), ("t", noon + HOUR / 2, 9.0, late))) == []
    assert take(none, quotes(("other", late, 1.0, late))) == [(10.0, 30.0)]
