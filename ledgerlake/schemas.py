"""Declared schemas, column orders and keys of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Raw transfers as the stream writer and loaders append them (storage order).
TRANSFERS = _struct(
    ("blockchain", S, False), ("from_address", S, True), ("to_address", S, True),
    ("token_address", S, False), ("raw_amount", D, True), ("transaction_hash", S, False),
    ("event_index", L, False), ("block_timestamp", TS, True), ("block_number", L, True),
    ("block_hash", S, True),
)
TRANSFER_KEY = ["blockchain", "transaction_hash", "event_index"]

# The published transfer view and the enriched model use this column order.
TRANSFER_VIEW_COLUMNS = [
    "blockchain", "block_timestamp", "block_number", "block_hash", "transaction_hash",
    "event_index", "from_address", "to_address", "token_address", "raw_amount",
]
ENRICHED_COLUMNS = TRANSFER_VIEW_COLUMNS + ["amount", "amount_usd"]
ENRICHED = T.StructType(
    [TRANSFERS[c] for c in TRANSFER_VIEW_COLUMNS]
    + [T.StructField("amount", D, True), T.StructField("amount_usd", D, True)]
)

PRICES = _struct(
    ("blockchain", S, False), ("token_address", S, False), ("timestamp", TS, False),
    ("usd_price", D, True), ("inserted_at", TS, True),
)
PRICE_KEY = ["blockchain", "token_address", "timestamp"]

ASSET_METADATA = _struct(
    ("id", S, False), ("symbol", S, False), ("name", S, False), ("blockchain", S, False),
    ("token_address", S, False), ("decimals", I, False), ("provider", S, False),
)
ASSET_KEY = ["blockchain", "token_address"]

PRICE_VIEW_COLUMNS = ["blockchain", "token_address", "symbol", "timestamp", "usd_price",
                      "decimals", "inserted_at"]

WATCHLIST = _struct(("blockchain", S, False), ("tokens", T.ArrayType(S), False))

PRICE_RESPONSES = _struct(
    ("blockchain", S, False), ("token_address", S, False), ("body", S, True),
    ("fetched_at", TS, False),
)

LOG_FRAMES = _struct(("message", S, False), ("received_at", TS, False))

RAW_LOGS = _struct(
    ("file_name", S, False), ("address", S, False), ("block_number", L, False),
    ("block_timestamp", TS, True), ("log_index", L, False), ("transaction_hash", S, False),
    ("transaction_index", L, False), ("data", S, True), ("topics", T.ArrayType(S), True),
)

STAGE_FILES = _struct(
    ("name", S, False), ("size", L, False), ("md5", S, False), ("last_modified", TS, False),
)

STAGED_TRANSFERS = _struct(
    ("contract_address", S, True), ("block_number", L, True), ("block_timestamp", TS, True),
    ("event_index", L, True), ("transaction_hash", S, True),
    ("token_amount", T.DecimalType(38, 0), True),
)
STAGED_KEY = ["transaction_hash", "event_index"]

BLOCKS = _struct(
    ("blockchain", S, False), ("block_number", L, False), ("block_hash", S, False),
    ("block_timestamp", TS, False), ("fetched_at", TS, False),
)

HOURLY_SERIES = _struct(("hour", TS, True), ("total_usd", D, True), ("transaction_count", L, True))

#: Mints come from this address and burns go to it.
ZERO_ADDRESS = "0x" + "0" * 40

REJECTED_FRAMES = _struct(("message", S, True), ("received_at", TS, True), ("reject_reason", S, False))

BASE_TABLES = {
    "transfers": TRANSFERS,
    "prices": PRICES,
    "asset_metadata": ASSET_METADATA,
    "watchlist": WATCHLIST,
    "price_responses": PRICE_RESPONSES,
    "log_frames": LOG_FRAMES,
    "raw_logs": RAW_LOGS,
    "stage_files": STAGE_FILES,
    "blocks": BLOCKS,
}

# Declared rules of the three base tables: columns that may not be NULL and the
# primary key.  Parquet storage enforces neither, so the quality checks do.
DECLARED_RULES = {
    "transfers": (["blockchain", "token_address", "transaction_hash", "event_index"], TRANSFER_KEY),
    "prices": (["blockchain", "token_address", "timestamp"], PRICE_KEY),
    "asset_metadata": (["id", "symbol", "name", "blockchain", "token_address", "decimals",
                        "provider"], ASSET_KEY),
}
