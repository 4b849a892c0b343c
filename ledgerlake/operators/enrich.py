"""Valuing transfers in USD: the enriched transfers model and its parts.

The model keeps one row per transfer key (blockchain, transaction_hash,
event_index) -- the earliest copy -- and values it with the latest quote of
the same token in the same clock hour.  The token's decimals come with the
quote, so a transfer without a quote in its hour has neither ``amount`` nor
``amount_usd``.  Quotes are not carried across hours.

Plan shape: the transfer dedupe and the hourly quote choice are top-1 per
group (``ranking.pick_first``), cut to one row per key in each task before the
shuffle, so no group is gathered whole into one task.  The hourly quote
table is bounded by tokens x hours, independent of transfer volume; it is
broadcast after a row-count check, and otherwise joined by a sort-merge join
with AQE skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import hour_bucket, scale_amount, usd_value
from ledgerlake.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from ledgerlake.operators.ranking import pick_first
from ledgerlake.schemas import (
    ENRICHED_COLUMNS,
    PRICE_VIEW_COLUMNS,
    TRANSFER_KEY,
    TRANSFER_VIEW_COLUMNS,
)

# Order in which copies of one transfer key compete: earliest time, then the
# remaining columns ascending; NULLs last.
DEDUPE_ORDER = ["block_timestamp", "from_address", "to_address", "token_address",
                "raw_amount", "block_number", "block_hash"]
# Order in which quotes of one token hour compete, all descending, NULLs last.
QUOTE_ORDER = ["timestamp", "inserted_at", "usd_price", "decimals"]


def transfer_view(transfers: DataFrame) -> DataFrame:
    """Raw transfers with the model's fixed column order; rows unchanged."""
    return transfers.select(*TRANSFER_VIEW_COLUMNS)


def price_view(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Every quote with its token's symbol and decimals (left join, exact match).

    Metadata rows repeated for one key multiply the quote, as in SQL.
    """
    meta = metadata.select("blockchain", "token_address", "symbol", "decimals")
    return prices.join(meta, ["blockchain", "token_address"], "left").select(*PRICE_VIEW_COLUMNS)


def hourly_price(prices_view: DataFrame) -> DataFrame:
    """One quote per (blockchain, token_address, hour): the latest one."""
    with_hour = prices_view.withColumn("hour", hour_bucket("timestamp"))
    return pick_first(with_hour, ["blockchain", "token_address", "hour"], QUOTE_ORDER,
                      descending=True).select("blockchain", "token_address", "hour", "timestamp",
                                              "usd_price", "decimals", "inserted_at")


def dedupe_transfers(transfers: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per transfer key: the earliest copy, ties by the other columns."""
    kept = pick_first(transfers, TRANSFER_KEY, order or DEDUPE_ORDER)
    return kept.select(*TRANSFER_VIEW_COLUMNS)


def join_hourly_price(transfers: DataFrame, hourly: DataFrame) -> DataFrame:
    """Left-join each transfer to its token's quote of the same clock hour.

    Adds ``hour``, ``usd_price`` and ``decimals``.  A NULL time matches nothing.
    """
    quote = hourly.select("blockchain", "token_address", "hour", "usd_price", "decimals")
    return (transfers.withColumn("hour", hour_bucket("block_timestamp"))
            .join(quote, ["blockchain", "token_address", "hour"], "left")
            .select(*TRANSFER_VIEW_COLUMNS, "hour", "usd_price", "decimals"))


def value_transfers(priced: DataFrame) -> DataFrame:
    """Compute ``amount`` and ``amount_usd`` and keep the 12 model columns."""
    return (priced
            .withColumn("amount", scale_amount(F.col("raw_amount"), F.col("decimals")))
            .withColumn("amount_usd", usd_value(F.col("raw_amount"), F.col("usd_price"),
                                                F.col("decimals")))
            .select(*ENRICHED_COLUMNS))


def hourly_quotes(prices: DataFrame, metadata: DataFrame,
                  broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The hourly quote table, hinted for broadcast when its row count is within the bound.

    It grows with tokens x hours, not with transfers, so it is normally small.
    Each quote row stands for a distinct (token, hour) of the prices, so the
    prices' row count bounds it; that count needs no column reads, and only
    when it exceeds the bound are the quotes themselves counted.
    """
    quotes = hourly_price(price_view(prices, metadata))
    if broadcast_rows > 0 and prices.count() <= broadcast_rows:
        return F.broadcast(quotes)
    return broadcast_if_small(quotes, broadcast_rows)


def enrich_transfers(transfers: DataFrame, prices: DataFrame, metadata: DataFrame,
                     broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                     quotes: DataFrame | None = None) -> DataFrame:
    """The enriched transfers model: deduplicated transfers valued in USD.

    The hourly quotes are counted first and broadcast when within
    ``broadcast_rows``, so the deduplicated transfers are shuffled only once
    (by key, for the dedupe).  Callers running many batches against the same
    prices may pass ``quotes`` from ``hourly_quotes`` to compute them once.
    """
    kept = dedupe_transfers(transfer_view(transfers))
    if quotes is None:
        quotes = hourly_quotes(prices, metadata, broadcast_rows)
    return value_transfers(join_hourly_price(kept, quotes))


def changed_values(stored: DataFrame, quotes: DataFrame) -> DataFrame:
    """Stored enriched rows that these hourly quotes value differently.

    ``amount`` and ``amount_usd`` are the new values, ``old_amount`` and ``old_amount_usd``
    the stored ones.  NULL to NULL is no change.
    """
    old = {"amount": "old_amount", "amount_usd": "old_amount_usd"}
    quote = quotes.select("blockchain", "token_address", "hour", "usd_price", "decimals")
    return (stored.withColumnsRenamed(old).withColumn("hour", hour_bucket("block_timestamp"))
            .join(quote, ["blockchain", "token_address", "hour"], "left")
            .withColumn("amount", scale_amount(F.col("raw_amount"), F.col("decimals")))
            .withColumn("amount_usd", usd_value(F.col("raw_amount"), F.col("usd_price"), F.col("decimals")))
            .where(~(F.struct("amount", "amount_usd").eqNullSafe(F.struct(*old.values()))))
            .select(*ENRICHED_COLUMNS, *old.values()))


# DuckDB statements stating the same results over views named like the tables.
PRICE_VIEW_SQL = """
SELECT p.blockchain, p.token_address, m.symbol, p.timestamp, p.usd_price, m.decimals, p.inserted_at
FROM prices p LEFT JOIN asset_metadata m
  ON p.blockchain = m.blockchain AND p.token_address = m.token_address
"""

HOURLY_PRICE_SQL = f"""
SELECT blockchain, token_address, hour, timestamp, usd_price, decimals, inserted_at FROM (
  SELECT *, date_trunc('hour', timestamp) AS hour,
    row_number() OVER (PARTITION BY blockchain, token_address, date_trunc('hour', timestamp)
      ORDER BY timestamp DESC NULLS LAST, inserted_at DESC NULLS LAST,
               usd_price DESC NULLS LAST, decimals DESC NULLS LAST) AS rn
  FROM ({PRICE_VIEW_SQL})
) WHERE rn = 1
"""

DEDUPE_TRANSFERS_SQL = """
SELECT blockchain, block_timestamp, block_number, block_hash, transaction_hash, event_index,
       from_address, to_address, token_address, raw_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY blockchain, transaction_hash, event_index
    ORDER BY block_timestamp ASC NULLS LAST, from_address ASC NULLS LAST, to_address ASC NULLS LAST,
             token_address ASC NULLS LAST, raw_amount ASC NULLS LAST, block_number ASC NULLS LAST,
             block_hash ASC NULLS LAST) AS rn
  FROM transfers
) WHERE rn = 1
"""

TRANSFER_VIEW_SQL = """
SELECT blockchain, block_timestamp, block_number, block_hash, transaction_hash, event_index,
       from_address, to_address, token_address, raw_amount FROM transfers
"""

HOURLY_PRICE_JOIN_SQL = f"""
SELECT t.blockchain, t.block_timestamp, t.block_number, t.block_hash, t.transaction_hash,
       t.event_index, t.from_address, t.to_address, t.token_address, t.raw_amount,
       date_trunc('hour', t.block_timestamp) AS hour, q.usd_price, q.decimals
FROM transfers t LEFT JOIN ({HOURLY_PRICE_SQL}) q
  ON t.blockchain = q.blockchain AND t.token_address = q.token_address
 AND date_trunc('hour', t.block_timestamp) = q.hour
"""


def enriched_sql(transfers_relation: str = "transfers") -> str:
    """DuckDB statement of the enriched model over a given transfers relation."""
    dedupe = DEDUPE_TRANSFERS_SQL.replace("FROM transfers", f"FROM {transfers_relation}")
    return f"""
SELECT t.blockchain, t.block_timestamp, t.block_number, t.block_hash, t.transaction_hash,
       t.event_index, t.from_address, t.to_address, t.token_address, t.raw_amount,
       t.raw_amount / pow(10, q.decimals) AS amount,
       t.raw_amount * q.usd_price / pow(10, q.decimals) AS amount_usd
FROM ({dedupe}) t LEFT JOIN ({HOURLY_PRICE_SQL}) q
  ON t.blockchain = q.blockchain AND t.token_address = q.token_address
 AND date_trunc('hour', t.block_timestamp) = q.hour
"""


ENRICHED_TRANSFERS_SQL = enriched_sql()
