"""Decoding landed inputs into base-table rows.

* Subscription frames (JSON-RPC text) -> transfers, with malformed frames
  quarantined under the first reason they fail.
* Price-poll responses (JSON bodies) -> price quotes for watchlisted tokens.
* Staged chain logs -> staged transfers with exact integer amounts.

All of it is row-local column expressions (no shuffle), so the same functions
serve batch jobs and each micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import (
    TRANSFER_TOPIC,
    epoch_to_timestamp,
    hex_to_decimal,
    hex_to_double,
    hex_to_long,
    is_hex,
    is_json,
    normalize_address,
    parse_quotes,
    pick_quote,
    strip_hex,
    to_second,
    topic,
    topic_to_address,
)
from ledgerlake.schemas import STAGED_TRANSFERS, TRANSFERS

# Fields of a log notification read from each frame; anything else is ignored.
# Every field is read as text (objects and lists keep their JSON text), so a
# field of an unexpected JSON type is reported by its own check instead of
# failing the frame.
FRAME_SCHEMA = (
    "struct<params: struct<result: struct<address: string, topics: string, data: string, "
    "blockNumber: string, transactionHash: string, blockHash: string, logIndex: string>>, "
    "_corrupt_record: string>"
)
REJECT_REASONS = ["bad_json", "bad_topics", "bad_amount", "bad_block_number", "bad_event_index",
                  "missing_key"]


def classify_frames(frames: DataFrame) -> DataFrame:
    """Parse frames and attach ``reject_reason`` (first failing check) and ``is_log``.

    ``is_log`` is false for valid JSON without ``params.result`` (subscription
    acknowledgements, errors), which are neither decoded nor rejected.
    """
    parsed = frames.withColumn("_frame", F.from_json(
        "message", FRAME_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}))
    res = F.col("_frame.params.result")
    topics = F.from_json(res.getField("topics"), "array<string>")
    # The typed parse also fails on valid JSON of another shape (a list, a scalar,
    # a non-object params or result); such frames carry no notification and are ignored.
    failed = F.col("_frame._corrupt_record").isNotNull() | F.col("_frame").isNull()
    bad_json = ~is_json(F.col("message"))
    block_number = hex_to_long(res.getField("blockNumber"))
    event_index = hex_to_long(res.getField("logIndex"))
    data = res.getField("data")
    reason = (F.when(bad_json, F.lit("bad_json"))
              .when(res.isNull(), F.lit(None))
              .when(topics.isNull() | (F.size(topics) < 3), F.lit("bad_topics"))
              .when(data.isNull() | ~is_hex(data), F.lit("bad_amount"))
              .when(block_number.isNull(), F.lit("bad_block_number"))
              .when(event_index.isNull(), F.lit("bad_event_index"))
              .when(res.getField("address").isNull() | res.getField("transactionHash").isNull(),
                    F.lit("missing_key")))
    return (parsed
            .withColumn("is_log", ~bad_json & ~failed & res.isNotNull())
            .withColumn("reject_reason", reason)
            .withColumn("_topics", topics)
            .withColumn("_block_number", block_number)
            .withColumn("_event_index", event_index))


def rejected_frames(classified: DataFrame) -> DataFrame:
    """Frames that cannot be decoded, with the first reason they fail."""
    return (classified.where(F.col("reject_reason").isNotNull())
            .select("message", "received_at", "reject_reason"))


def keep_notifications(classified: DataFrame) -> DataFrame:
    """Frames carrying a log notification that passed every check."""
    return classified.where(F.col("is_log") & F.col("reject_reason").isNull())


def with_chain(df: DataFrame, chain: str) -> DataFrame:
    """Tag rows with a constant chain name."""
    return df.withColumn("blockchain", F.lit(chain))


def stamp_arrival(frames: DataFrame) -> DataFrame:
    """Use the arrival time, cut to the second, as the block time of streamed rows."""
    return frames.withColumn("block_timestamp", to_second("received_at"))


def decoded_transfers(classified: DataFrame, chain: str = "ethereum",
                      contracts: DataFrame | None = None) -> DataFrame:
    """Well-formed Transfer notifications as rows of the transfers table.

    Addresses are lower-cased; the amount is the nearest double to the 256-bit
    value; ``block_timestamp`` is the arrival time cut to the second, standing
    in for block time.  ``contracts`` (one ``token_address`` column, lower
    case) optionally restricts the token contracts.
    """
    res = F.col("_frame.params.result")
    transfers = keep_notifications(classified).where(topic(F.col("_topics"), 0) == F.lit(TRANSFER_TOPIC))
    rows = (with_chain(stamp_arrival(transfers), chain)
            .select("blockchain",
                    topic_to_address(topic(F.col("_topics"), 1)).alias("from_address"),
                    topic_to_address(topic(F.col("_topics"), 2)).alias("to_address"),
                    normalize_address(res.getField("address")).alias("token_address"),
                    hex_to_double(res.getField("data")).alias("raw_amount"),
                    res.getField("transactionHash").alias("transaction_hash"),
                    F.col("_event_index").alias("event_index"),
                    "block_timestamp",
                    F.col("_block_number").alias("block_number"),
                    res.getField("blockHash").alias("block_hash")))
    if contracts is not None:
        rows = rows.join(contracts.select("token_address").distinct(), "token_address", "left_semi")
    return rows.select(*TRANSFERS.fieldNames())


def decode_transfer_frames(frames: DataFrame, chain: str = "ethereum",
                           contracts: DataFrame | None = None) -> DataFrame:
    return decoded_transfers(classify_frames(frames), chain, contracts)


def price_watchlist(watchlist: DataFrame) -> DataFrame:
    """Distinct (blockchain, lower-cased token) pairs the poller must price."""
    return (watchlist.select("blockchain", F.explode("tokens").alias("token"))
            .select("blockchain", normalize_address(F.col("token")).alias("token_address"))
            .where(F.col("token_address").isNotNull())
            .distinct())


def keep_complete_quotes(responses: DataFrame) -> DataFrame:
    """Keep chosen quotes with both ``usd`` and ``last_updated_at``; a price of 0 stays."""
    return responses.where(F.col("_chosen.usd").isNotNull() & F.col("_chosen.last_updated_at").isNotNull())


def choose_quotes(responses: DataFrame, pairs: DataFrame, fallback: bool = True) -> DataFrame:
    """Responses of requested pairs with the chosen quote entry and its key.

    The entry keyed by the lower-cased requested address is used; without it,
    the body's first entry (text order), even another token's.
    """
    has_own = F.map_contains_key("_quotes", F.col("token_address"))
    used = F.when(has_own, F.col("token_address"))
    if fallback:
        used = used.otherwise(F.get(F.map_keys("_quotes"), 0))
    return (responses.withColumn("token_address", normalize_address(F.col("token_address")))
            .join(pairs, ["blockchain", "token_address"], "left_semi")
            .withColumn("_quotes", parse_quotes(F.col("body")))
            .where(F.col("_quotes").isNotNull() & (F.size("_quotes") > 0))
            .withColumn("_chosen", pick_quote(F.col("_quotes"), F.col("token_address"), fallback))
            .withColumn("used_address", used)
            .withColumn("is_fallback", ~has_own)
            .transform(keep_complete_quotes)
            .select("blockchain", "token_address", "used_address", "is_fallback",
                    F.col("_chosen.usd").alias("usd_price"),
                    epoch_to_timestamp(F.col("_chosen.last_updated_at")).alias("timestamp"),
                    "fetched_at"))


def decode_price_responses(responses: DataFrame, watchlist: DataFrame, fallback: bool = True) -> DataFrame:
    """Price quote rows (blockchain, token_address, timestamp, usd_price, inserted_at)."""
    chosen = choose_quotes(responses, price_watchlist(watchlist), fallback)
    return chosen.select("blockchain", "token_address", "timestamp", "usd_price",
                         to_second("fetched_at").alias("inserted_at"))


def price_fallback_quotes(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Decoded quotes that came from another token's entry of the response."""
    return (choose_quotes(responses, price_watchlist(watchlist)).where("is_fallback")
            .select("blockchain", "token_address", "used_address", "usd_price", "timestamp", "fetched_at"))


def watched_contracts(metadata: DataFrame, chain: str = "ethereum") -> DataFrame:
    """Token contracts of one chain from the metadata, lower-cased."""
    return (metadata.where(F.col("blockchain") == F.lit(chain))
            .select(normalize_address(F.col("token_address")).alias("token_address")).distinct())


def filter_logs(logs: DataFrame, contracts: DataFrame, topic0: str = TRANSFER_TOPIC) -> DataFrame:
    """Logs emitted by a watched contract whose first topic is ``topic0``.

    ``contracts`` holds one ``token_address`` column; the match on the log's
    address is exact.  A list of contracts joins as a (broadcast) semi join.
    """
    watched = contracts.select(F.col("token_address").alias("address"))
    return logs.join(watched, "address", "left_semi").where(topic(F.col("topics"), 0) == F.lit(topic0))


def drop_zero_payloads(logs: DataFrame) -> DataFrame:
    """Drop logs whose data is NULL, '0x' or only zeros."""
    digits = strip_hex(F.col("data"))
    return logs.where(digits.isNotNull() & (digits != ""))


def project_logs(logs: DataFrame) -> DataFrame:
    """Staged-transfer columns of a log, with the amount as an exact integer.

    ``reject_reason`` is 'amount_too_large' for amounts of 10^38 or more, which
    do not fit ``decimal(38,0)``; ``file_name`` is kept for per-file merges.
    """
    amount = hex_to_decimal(strip_hex(F.col("data")))
    return logs.select("file_name", F.col("address").alias("contract_address"), "block_number",
                       "block_timestamp", F.col("log_index").alias("event_index"), "transaction_hash",
                       amount.alias("token_amount"),
                       F.when(amount.isNull(), F.lit("amount_too_large")).alias("reject_reason"))


def classify_raw_logs(logs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Transfer logs of watched contracts with a non-zero amount, amount decoded."""
    return project_logs(drop_zero_payloads(filter_logs(logs, contracts)))


def decode_raw_logs(logs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Staged transfer rows of watched contracts, amounts as exact integers."""
    return (classify_raw_logs(logs, contracts).where(F.col("reject_reason").isNull())
            .select(*STAGED_TRANSFERS.fieldNames()))


def staged_as_transfers(logs: DataFrame, contracts: DataFrame, chain: str = "ethereum") -> DataFrame:
    """The staged logs that ``decode_raw_logs`` keeps, as rows of the transfers table.

    Addresses and amounts are read as from frames; logs with fewer than three topics name no
    receiver and are left out.  Staged logs carry no block hash.
    """
    data, topics = F.col("data"), F.col("topics")
    kept = (drop_zero_payloads(filter_logs(logs, contracts))
            .where(hex_to_decimal(strip_hex(data)).isNotNull() & (F.size(topics) >= 3)))
    return with_chain(kept, chain).select(
        "blockchain", topic_to_address(topic(topics, 1)).alias("from_address"), topic_to_address(topic(topics, 2)).alias("to_address"),
        normalize_address(F.col("address")).alias("token_address"), hex_to_double(data).alias("raw_amount"),
        F.lower("transaction_hash").alias("transaction_hash"), F.col("log_index").alias("event_index"), "block_timestamp",
        "block_number", F.lit(None).cast("string").alias("block_hash"))


PRICE_WATCHLIST_SQL = """
SELECT DISTINCT blockchain, lower(t) AS token_address
FROM (SELECT blockchain, unnest(tokens) AS t FROM watchlist) WHERE t IS NOT NULL
"""

DECODE_RAW_LOGS_SQL = """
WITH watched AS (SELECT DISTINCT lower(token_address) AS address FROM asset_metadata
                 WHERE blockchain = 'ethereum'),
k AS (SELECT l.*, regexp_replace(substr(data, 3), '^0+', '') AS digits FROM raw_logs l
      WHERE address IN (SELECT address FROM watched)
        AND topics[1] = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef')
SELECT address AS contract_address, block_number, block_timestamp, log_index AS event_index,
       transaction_hash, try_cast('0x' || digits AS UHUGEINT)::DECIMAL(38,0) AS token_amount
FROM k
WHERE digits IS NOT NULL AND digits <> ''
  AND try_cast('0x' || digits AS UHUGEINT) < 100000000000000000000000000000000000000::UHUGEINT
"""
