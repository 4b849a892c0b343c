"""Reports on quotes, raw transfer hygiene, metadata and frames.

Each report is an aggregation or filter over one or two base tables.  Windows
that follow a token's quotes over time are split by (token, day) so a token
that holds a large share of the quotes is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import day_of, hour_bucket
from ledgerlake.operators.enrich import PRICE_VIEW_SQL, QUOTE_ORDER
from ledgerlake.operators.ranking import pick_first
from ledgerlake.schemas import TRANSFER_KEY

TOKEN = ["blockchain", "token_address"]


def latest_quotes(prices_view: DataFrame) -> DataFrame:
    """The most recent priced quote of each token (NULL prices ignored)."""
    priced = prices_view.where(F.col("usd_price").isNotNull())
    return pick_first(priced, TOKEN, QUOTE_ORDER, descending=True, carry=["symbol"]).select(
        "blockchain", "token_address", "symbol", "timestamp", "usd_price", "decimals", "inserted_at")


def hourly_price_range(prices: DataFrame) -> DataFrame:
    """Hourly open, high, low and close per token from the stored quotes."""
    order = ["timestamp", "inserted_at", "usd_price"]
    packed = F.struct(*[x for i, c in enumerate(order)
                        for x in (F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(c))])
    packed_desc = F.struct(*[x for i, c in enumerate(order)
                             for x in (F.col(c).isNotNull().alias(f"_n{i}"), F.col(c).alias(c))])
    return (prices.where(F.col("usd_price").isNotNull()).withColumn("hour", hour_bucket("timestamp"))
            .groupBy(*TOKEN, "hour")
            .agg(F.min(packed).alias("first"), F.max(packed_desc).alias("last"),
                 F.max("usd_price").alias("high_price"), F.min("usd_price").alias("low_price"),
                 F.count(F.lit(1)).alias("quote_count"))
            .select(*TOKEN, "hour", F.col("first.usd_price").alias("open_price"), "high_price",
                    "low_price", F.col("last.usd_price").alias("close_price"), "quote_count"))


def _micros_between(start: str, end: str):
    return F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))


def _whole_seconds(micros):
    return F.floor(micros / 1_000_000).cast("long")


def stale_quotes(prices: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Quotes inserted more than ``max_lag_seconds`` after the provider's update time."""
    lag = _micros_between("timestamp", "inserted_at")
    return (prices.where(lag > max_lag_seconds * 1_000_000)
            .select("blockchain", "token_address", "timestamp", "usd_price", "inserted_at",
                    _whole_seconds(lag).alias("lag_seconds")))


def price_outliers(prices: DataFrame, factor: float = 10.0) -> DataFrame:
    """Quotes that jump by ``factor`` or more against the token's previous positive quote.

    Quotes are ordered by timestamp, inserted_at, usd_price ascending (NULLs
    last).  The previous quote is found within (token, day) partitions; the
    first quote of a day takes the last quote of the token's most recent
    earlier day, looked up from a one-row-per-(token, day) summary.
    """
    order = [F.col("timestamp").asc_nulls_last(), F.col("inserted_at").asc_nulls_last(),
             F.col("usd_price").asc_nulls_last()]
    pos = prices.where(F.col("usd_price") > 0).withColumn("day", day_of("timestamp"))
    in_day = Window.partitionBy(*TOKEN, "day").orderBy(*order)
    ranked = pos.withColumn("previous_price", F.lag("usd_price").over(in_day))

    # The last quote of each (token, day) in the same order: NULL inserted_at sorts last.
    last = F.max(F.struct(F.col("timestamp"), F.col("inserted_at").isNull().alias("_late"),
                          F.col("inserted_at"), F.col("usd_price")))
    day_last = pos.groupBy(*TOKEN, "day").agg(last.getField("usd_price").alias("day_last_price"))
    by_token = Window.partitionBy(*TOKEN).orderBy("day")
    carried = day_last.select(*TOKEN, "day", F.lag("day_last_price").over(by_token).alias("carried_price"))

    joined = ranked.join(carried, [*TOKEN, "day"], "left")
    previous = F.coalesce("previous_price", "carried_price")
    return (joined.withColumn("previous_price", previous)
            .withColumn("ratio", F.col("usd_price") / F.col("previous_price"))
            .where(F.col("previous_price").isNotNull()
                   & ((F.col("ratio") >= factor) | (F.col("ratio") <= 1.0 / factor)))
            .select(*TOKEN, "timestamp", "inserted_at", "usd_price", "previous_price", "ratio"))


def duplicate_transfer_report(transfers: DataFrame) -> DataFrame:
    """Per chain and day: rows, distinct keys, repeated-key rows and exact repeats.

    Computed in stages of decreasing size: exact rows first (map-side combined),
    then keys, then the (chain, day) totals.
    """
    cols = transfers.columns
    dated = transfers.withColumn("day", day_of("block_timestamp"))
    exact = dated.groupBy("blockchain", "day", *[c for c in cols if c != "blockchain"]).agg(
        F.count(F.lit(1)).alias("copies"))
    keys = exact.groupBy("blockchain", "day", "transaction_hash", "event_index").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (keys.groupBy("blockchain", "day")
            .agg(F.sum("rows").cast("long").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_keys"),
                 F.sum("distinct_rows").cast("long").alias("distinct_rows"))
            .select("blockchain", "day", "row_count", "distinct_keys",
                    (F.col("row_count") - F.col("distinct_keys")).alias("duplicate_rows"),
                    (F.col("row_count") - F.col("distinct_rows")).alias("exact_repeats")))


def redelivered_transfers(transfers: DataFrame) -> DataFrame:
    """Keys stored at two or more different times, with the delay from first to last."""
    return (transfers.where(F.col("block_timestamp").isNotNull())
            .groupBy(*TRANSFER_KEY)
            .agg(F.min("block_timestamp").alias("first_seen"), F.max("block_timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("first_seen") < F.col("last_seen"))
            .select(*TRANSFER_KEY, "first_seen", "last_seen",
                    _whole_seconds(_micros_between("first_seen", "last_seen")).alias("delay_seconds"),
                    "copies"))


def reorg_conflicts(transfers: DataFrame) -> DataFrame:
    """Keys stored with more than one block number or block hash."""
    return (transfers.groupBy(*TRANSFER_KEY)
            .agg(F.countDistinct("block_number").alias("block_numbers"),
                 F.countDistinct("block_hash").alias("block_hashes"),
                 F.min("block_number").alias("min_block_number"),
                 F.max("block_number").alias("max_block_number"))
            .where((F.col("block_numbers") > 1) | (F.col("block_hashes") > 1)))


def unknown_tokens(transfers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Transfer tokens (exact spelling) with no metadata row, aggregated before the anti join."""
    per_token = transfers.groupBy(*TOKEN).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"))
    return per_token.join(metadata.select(*TOKEN), TOKEN, "left_anti")


def token_case_mismatches(transfers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Transfer token spellings that match metadata only after lower-casing both sides."""
    per_token = transfers.groupBy(*TOKEN).agg(F.count(F.lit(1)).alias("row_count"))
    meta = metadata.select("blockchain", F.col("token_address").alias("metadata_address")).distinct()
    missing = per_token.join(metadata.select(*TOKEN), TOKEN, "left_anti")
    return (missing.join(meta, (missing.blockchain == meta.blockchain)
                         & (F.lower(missing.token_address) == F.lower(meta.metadata_address)))
            .select(missing.blockchain, "token_address", "metadata_address", "row_count"))


def metadata_conflicts(metadata: DataFrame) -> DataFrame:
    """Metadata keys entered more than once, and how their decimals differ."""
    return (metadata.groupBy(*TOKEN)
            .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("decimals").alias("decimals_values"),
                 F.min("decimals").alias("min_decimals"), F.max("decimals").alias("max_decimals"))
            .where(F.col("row_count") > 1))


def frame_replays(frames: DataFrame) -> DataFrame:
    """Frame texts that landed more than once, with the spread of arrival times."""
    return (frames.groupBy("message")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("copies") > 1))


def unquoted_watchlist(pairs: DataFrame, prices: DataFrame, first_day: dt.date,
                       last_day: dt.date) -> DataFrame:
    """Watched (chain, token) pairs without a priced quote on a day of the period."""
    days = pairs.select(*TOKEN, F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    quoted = (prices.where(F.col("usd_price").isNotNull())
              .select("blockchain", F.lower("token_address").alias("token_address"),
                      day_of("timestamp").alias("day")))
    return days.join(quoted, [*TOKEN, "day"], "left_anti")


LATEST_QUOTES_SQL = f"""
SELECT blockchain, token_address, symbol, timestamp, usd_price, decimals, inserted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY blockchain, token_address
    ORDER BY timestamp DESC NULLS LAST, inserted_at DESC NULLS LAST, usd_price DESC NULLS LAST,
             decimals DESC NULLS LAST, symbol DESC NULLS LAST) AS rn
  FROM ({PRICE_VIEW_SQL}) WHERE usd_price IS NOT NULL)
WHERE rn = 1
"""

HOURLY_PRICE_RANGE_SQL = """
SELECT blockchain, token_address, hour,
       max(usd_price) FILTER (WHERE rn_open = 1) AS open_price, max(usd_price) AS high_price,
       min(usd_price) AS low_price, max(usd_price) FILTER (WHERE rn_close = 1) AS close_price,
       count(*) AS quote_count
FROM (SELECT *, date_trunc('hour', timestamp) AS hour,
        row_number() OVER (PARTITION BY blockchain, token_address, date_trunc('hour', timestamp)
          ORDER BY timestamp ASC NULLS LAST, inserted_at ASC NULLS LAST, usd_price ASC NULLS LAST) AS rn_open,
        row_number() OVER (PARTITION BY blockchain, token_address, date_trunc('hour', timestamp)
          ORDER BY timestamp DESC NULLS LAST, inserted_at DESC NULLS LAST, usd_price DESC NULLS LAST) AS rn_close
      FROM prices WHERE usd_price IS NOT NULL)
GROUP BY 1, 2, 3
"""

STALE_QUOTES_SQL = """
SELECT blockchain, token_address, timestamp, usd_price, inserted_at,
       (epoch_us(inserted_at) - epoch_us(timestamp)) // 1000000 AS lag_seconds
FROM prices WHERE epoch_us(inserted_at) - epoch_us(timestamp) > 3600000000
"""

PRICE_OUTLIERS_SQL = """
SELECT blockchain, token_address, timestamp, inserted_at, usd_price, previous_price,
       usd_price / previous_price AS ratio FROM (
  SELECT *, lag(usd_price) OVER (PARTITION BY blockchain, token_address
                                 ORDER BY timestamp ASC NULLS LAST, inserted_at ASC NULLS LAST,
                                          usd_price ASC NULLS LAST) AS previous_price
  FROM prices WHERE usd_price > 0)
WHERE previous_price IS NOT NULL AND (usd_price / previous_price >= 10 OR usd_price / previous_price <= 0.1)
"""

DUPLICATE_TRANSFER_REPORT_SQL = """
SELECT blockchain, CAST(block_timestamp AS DATE) AS day, count(*) AS row_count,
       count(DISTINCT (transaction_hash, event_index)) AS distinct_keys,
       count(*) - count(DISTINCT (transaction_hash, event_index)) AS duplicate_rows,
       count(*) - count(DISTINCT (from_address, to_address, token_address, raw_amount, transaction_hash,
                                  event_index, block_timestamp, block_number, block_hash)) AS exact_repeats
FROM transfers GROUP BY 1, 2
"""

REDELIVERED_TRANSFERS_SQL = """
SELECT blockchain, transaction_hash, event_index, min(block_timestamp) AS first_seen,
       max(block_timestamp) AS last_seen,
       (epoch_us(max(block_timestamp)) - epoch_us(min(block_timestamp))) // 1000000 AS delay_seconds,
       count(*) AS copies
FROM transfers WHERE block_timestamp IS NOT NULL
GROUP BY 1, 2, 3 HAVING min(block_timestamp) < max(block_timestamp)
"""

REORG_CONFLICTS_SQL = """
SELECT blockchain, transaction_hash, event_index, count(DISTINCT block_number) AS block_numbers,
       count(DISTINCT block_hash) AS block_hashes, min(block_number) AS min_block_number,
       max(block_number) AS max_block_number
FROM transfers GROUP BY 1, 2, 3
HAVING count(DISTINCT block_number) > 1 OR count(DISTINCT block_hash) > 1
"""

UNKNOWN_TOKENS_SQL = """
SELECT blockchain, token_address, count(*) AS row_count, min(block_timestamp) AS first_seen,
       max(block_timestamp) AS last_seen
FROM transfers t WHERE NOT EXISTS (SELECT 1 FROM asset_metadata m
  WHERE m.blockchain = t.blockchain AND m.token_address = t.token_address)
GROUP BY 1, 2
"""

TOKEN_CASE_MISMATCHES_SQL = """
SELECT t.blockchain, t.token_address, m.metadata_address, t.row_count FROM (
  SELECT blockchain, token_address, count(*) AS row_count FROM transfers x
  WHERE NOT EXISTS (SELECT 1 FROM asset_metadata m WHERE m.blockchain = x.blockchain
                      AND m.token_address = x.token_address)
  GROUP BY 1, 2) t
JOIN (SELECT DISTINCT blockchain, token_address AS metadata_address FROM asset_metadata) m
  ON m.blockchain = t.blockchain AND lower(m.metadata_address) = lower(t.token_address)
"""

METADATA_CONFLICTS_SQL = """
SELECT blockchain, token_address, count(*) AS row_count, count(DISTINCT decimals) AS decimals_values,
       min(decimals) AS min_decimals, max(decimals) AS max_decimals
FROM asset_metadata GROUP BY 1, 2 HAVING count(*) > 1
"""

FRAME_REPLAYS_SQL = """
SELECT message, count(*) AS copies, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM log_frames GROUP BY 1 HAVING count(*) > 1
"""

UNQUOTED_WATCHLIST_SQL = """
WITH pairs AS (SELECT DISTINCT blockchain, lower(unnest(tokens)) AS token_address FROM watchlist),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-03-30', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT p.blockchain, p.token_address, d.day FROM pairs p CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM prices q WHERE q.blockchain = p.blockchain
  AND lower(q.token_address) = p.token_address AND q.usd_price IS NOT NULL
  AND CAST(q.timestamp AS DATE) = d.day)
"""


def quote_lookahead(transfers: DataFrame, hourly: DataFrame) -> DataFrame:
    """How often the same-hour valuation uses a quote stamped after the transfer.

    Per chain, token and day of the deduplicated transfers: transfers with a
    quote in their hour, those whose hour's quote is later than the transfer (the rule takes the
    hour's latest quote, so it can look ahead up to an hour), and the largest
    lookahead in seconds.
    """
    quote = hourly.select(*TOKEN, "hour", F.col("timestamp").alias("quote_time"))
    priced = (transfers.where(F.col("block_timestamp").isNotNull())
              .withColumn("hour", hour_bucket("block_timestamp"))
              .join(quote, [*TOKEN, "hour"], "inner"))
    ahead = (F.unix_seconds(F.col("quote_time").cast("timestamp"))
             - F.unix_seconds(F.col("block_timestamp").cast("timestamp")))
    return (priced.withColumn("ahead", ahead).withColumn("day", day_of("block_timestamp"))
            .groupBy(*TOKEN, "day")
            .agg(F.count(F.lit(1)).alias("quoted_count"),
                 F.count_if(F.col("ahead") > 0).alias("lookahead_count"),
                 F.max(F.greatest(F.col("ahead"), F.lit(0))).cast("long").alias("max_lookahead_seconds")))


QUOTE_LOOKAHEAD_SQL = """
WITH t AS (
  SELECT blockchain, block_timestamp, token_address FROM (
    SELECT *, row_number() OVER (PARTITION BY blockchain, transaction_hash, event_index
      ORDER BY block_timestamp ASC NULLS LAST, from_address ASC NULLS LAST, to_address ASC NULLS LAST,
               token_address ASC NULLS LAST, raw_amount ASC NULLS LAST, block_number ASC NULLS LAST,
               block_hash ASC NULLS LAST) AS rn FROM transfers) WHERE rn = 1 AND block_timestamp IS NOT NULL),
q AS (SELECT blockchain, token_address, date_trunc('hour', timestamp) AS hour, max(timestamp) AS quote_time
      FROM prices GROUP BY 1, 2, 3)
SELECT t.blockchain, t.token_address, CAST(t.block_timestamp AS DATE) AS day, count(*) AS quoted_count,
       count(*) FILTER (WHERE epoch(q.quote_time) - epoch(t.block_timestamp) > 0) AS lookahead_count,
       max(greatest(epoch(q.quote_time) - epoch(t.block_timestamp), 0))::BIGINT AS max_lookahead_seconds
FROM t JOIN q ON t.blockchain = q.blockchain AND t.token_address = q.token_address
             AND date_trunc('hour', t.block_timestamp) = q.hour
GROUP BY 1, 2, 3
"""
