"""Dashboard series and activity reports over the enriched transfers table.

Hourly and daily groups are aggregations with map-side combining; exact
distinct counts are planned by Spark as a first aggregation on (group, value)
followed by a count per group, so a busy hour or token is pre-reduced before
it is shuffled.  Gap-filling grids are generated from the data's own bounds
with ``sequence``; their size is bounded by the time span, not by row counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import day_of, epoch_hours, hour_bucket
from ledgerlake.operators.enrich import ENRICHED_TRANSFERS_SQL
from ledgerlake.schemas import ZERO_ADDRESS


def one_hour():
    return F.expr("INTERVAL 1 HOUR")


def _timed(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("block_timestamp").isNotNull())


def transfers_between(enriched: DataFrame, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Rows with start <= block_timestamp <= end, dates meaning midnight at their start.

    The range applies only when both bounds are given; the rest of the end day
    is excluded, and NULL times never qualify.
    """
    if start is None or end is None:
        return enriched
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz")
    selected = enriched.where(F.col("block_timestamp").between(lo, hi))
    if "block_date" in enriched.columns:
        # On the stored table the same range on the partition column prunes whole dates.
        selected = selected.where(F.col("block_date").between(F.lit(start), F.lit(end)))
    return selected


def fill_hour_gaps(df: DataFrame, keys: list[str], empty: dict[str, object], hour: str = "hour") -> DataFrame:
    """Add rows for the empty hours between consecutive filled hours of each key.

    One pass over the (already aggregated) rows: each row emits its own hour and
    the empty hours up to the next filled hour of its key (``lead`` over the
    hour order), with ``empty`` giving the value of each column there.  No
    self-join and no separate bounds aggregate, so the input is computed once.
    The ordered window holds one row per key and hour, bounded by the time span.
    """
    order = Window.partitionBy(*keys).orderBy(hour) if keys else Window.orderBy(hour)
    ends = df.withColumn("_last", F.coalesce(F.lead(hour).over(order) - one_hour(), F.col(hour)))
    slots = ends.withColumn("_slot", F.explode(F.sequence(F.col(hour), F.col("_last"), one_hour())))
    own = F.col("_slot") == F.col(hour)
    return slots.select(*keys, F.col("_slot").alias(hour),
                        *[F.when(own, F.col(c)).otherwise(F.lit(v)).alias(c) for c, v in empty.items()])


def filled_hours(enriched: DataFrame) -> DataFrame:
    """USD volume and distinct transactions of the hours that have transfers."""
    return (_timed(enriched).withColumn("hour", hour_bucket("block_timestamp"))
            .groupBy("hour")
            .agg(F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("total_usd"),
                 F.countDistinct("transaction_hash").alias("transaction_count")))


def hourly_metrics(enriched: DataFrame) -> DataFrame:
    """Hourly USD volume and distinct transactions, every hour from first to last filled."""
    return hourly_series(filled_hours(enriched))


def hourly_series(hourly: DataFrame) -> DataFrame:
    """The dashboard series of ``filled_hours``, with zeros for the hours between them."""
    return (fill_hour_gaps(hourly, [], {"total_usd": 0.0, "transaction_count": 0})
            .select(F.col("hour").alias("block_timestamp"), "total_usd",
                    F.col("transaction_count").cast("long")))


def hourly_metrics_between(enriched: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """The dashboard series over a chosen range; the grid spans the selected rows."""
    return hourly_metrics(transfers_between(enriched, start, end))


def hourly_metrics_by_token(enriched: DataFrame) -> DataFrame:
    """Per chain and token: hourly USD, transfers and distinct transactions, gap-filled."""
    keys = ["blockchain", "token_address"]
    hourly = (_timed(enriched).withColumn("hour", hour_bucket("block_timestamp"))
              .groupBy(*keys, "hour")
              .agg(F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("total_usd"),
                   F.count(F.lit(1)).alias("transfer_count"),
                   F.countDistinct("transaction_hash").alias("transaction_count")))
    return (fill_hour_gaps(hourly, keys, {"total_usd": 0.0, "transfer_count": 0, "transaction_count": 0})
            .select(*keys, "hour", "total_usd", F.col("transfer_count").cast("long"),
                    F.col("transaction_count").cast("long")))


def daily_token_volume(enriched: DataFrame) -> DataFrame:
    """Per chain, token and day: transfers, transactions, volumes, senders and receivers."""
    return (_timed(enriched).withColumn("day", day_of("block_timestamp"))
            .groupBy("blockchain", "token_address", "day")
            .agg(F.count(F.lit(1)).alias("transfer_count"),
                 F.countDistinct("transaction_hash").alias("transaction_count"),
                 F.sum("amount").alias("total_amount"), F.sum("amount_usd").alias("total_usd"),
                 F.countDistinct("from_address").alias("sender_count"),
                 F.countDistinct("to_address").alias("receiver_count")))


def cumulative_daily_volume(daily: DataFrame) -> DataFrame:
    """Running USD volume per token over its days (NULL day totals count as 0).

    The window holds one row per token and day, so its groups are bounded by
    the number of days, whatever the transfer volume.
    """
    w = (Window.partitionBy("blockchain", "token_address").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("blockchain", "token_address", "day", "total_usd",
                        F.sum(F.coalesce("total_usd", F.lit(0.0))).over(w).alias("cumulative_usd"))


def price_coverage(enriched: DataFrame) -> DataFrame:
    """Share of transfers with a USD value per chain, token and day."""
    return (_timed(enriched).withColumn("day", day_of("block_timestamp"))
            .groupBy("blockchain", "token_address", "day")
            .agg(F.count(F.lit(1)).alias("transfer_count"),
                 F.count("amount_usd").alias("priced_count"))
            .withColumn("priced_share", F.col("priced_count") / F.col("transfer_count")))


def unpriced_transfer_hours(enriched: DataFrame, prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Token hours with transfers but no stored quote at all, flagged by metadata presence."""
    keys = ["blockchain", "token_address", "hour"]
    busy = (_timed(enriched).withColumn("hour", hour_bucket("block_timestamp"))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("transfer_count")))
    quoted = prices.select("blockchain", "token_address", hour_bucket("timestamp").alias("hour"))
    known = metadata.select("blockchain", "token_address").distinct().withColumn("has_metadata", F.lit(True))
    return (busy.join(quoted, keys, "left_anti")
            .join(known, ["blockchain", "token_address"], "left")
            .select(*keys, "transfer_count", F.coalesce("has_metadata", F.lit(False)).alias("has_metadata")))


def top_tokens_by_usd(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tokens with the largest total USD volume, ranked from 1."""
    totals = (enriched.groupBy("blockchain", "token_address")
              .agg(F.sum("amount_usd").alias("total_usd"), F.count(F.lit(1)).alias("transfer_count"))
              .where(F.col("total_usd").isNotNull()))
    top = totals.orderBy(F.desc("total_usd"), "blockchain", "token_address").limit(n)
    w = Window.orderBy(F.desc("total_usd"), "blockchain", "token_address")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "blockchain", "token_address",
                      "total_usd", "transfer_count")


def top_senders_by_usd(enriched: DataFrame, n: int = 20) -> DataFrame:
    """Per chain, the ``n`` sending addresses with the largest USD outflow.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so each chain's candidates are cut to ``n`` per task early.
    """
    totals = (enriched.where(F.col("from_address").isNotNull())
              .groupBy("blockchain", "from_address")
              .agg(F.sum("amount_usd").alias("total_usd"), F.count(F.lit(1)).alias("transfer_count"))
              .where(F.col("total_usd").isNotNull()))
    w = Window.partitionBy("blockchain").orderBy(F.desc("total_usd"), "from_address")
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("blockchain", F.col("rank").cast("int"), "from_address", "total_usd", "transfer_count"))


def address_net_flows(enriched: DataFrame) -> DataFrame:
    """Per chain, token and address: amounts received and sent and the net change."""
    sides = F.explode(F.array(
        F.struct(F.col("to_address").alias("address"), F.col("amount").alias("amount_in"),
                 F.lit(0.0).alias("amount_out"), F.lit(1).alias("n_in"), F.lit(0).alias("n_out")),
        F.struct(F.col("from_address").alias("address"), F.lit(0.0).alias("amount_in"),
                 F.col("amount").alias("amount_out"), F.lit(0).alias("n_in"), F.lit(1).alias("n_out")),
    )).alias("side")
    legs = (enriched.where(F.col("amount").isNotNull())
            .select("blockchain", "token_address", sides).select("blockchain", "token_address", "side.*")
            .where(F.col("address").isNotNull()))
    return (legs.groupBy("blockchain", "token_address", "address")
            .agg(F.sum("amount_in").alias("amount_in"), F.sum("amount_out").alias("amount_out"),
                 F.sum("n_in").cast("long").alias("transfers_in"),
                 F.sum("n_out").cast("long").alias("transfers_out"))
            .select("blockchain", "token_address", "address", "amount_in", "amount_out",
                    (F.col("amount_in") - F.col("amount_out")).alias("net_amount"),
                    "transfers_in", "transfers_out"))


def address_daily_balances(enriched: DataFrame) -> DataFrame:
    """End-of-day token balance per chain, token and address, on days the address moved.

    Daily net flow (received minus sent, rows with an amount and a time only,
    the zero address included) accumulated over the address's days.  The
    running window holds one row per address and active day, so it is bounded
    by the number of days.
    """
    sides = F.explode(F.array(
        F.struct(F.col("to_address").alias("address"), F.col("amount").alias("delta")),
        F.struct(F.col("from_address").alias("address"), (-F.col("amount")).alias("delta")),
    )).alias("side")
    daily = (_timed(enriched).where(F.col("amount").isNotNull())
             .select("blockchain", "token_address", day_of("block_timestamp").alias("day"), sides)
             .select("blockchain", "token_address", "day", "side.*")
             .where(F.col("address").isNotNull())
             .groupBy("blockchain", "token_address", "address", "day")
             .agg(F.sum("delta").alias("net_amount")))
    running = (Window.partitionBy("blockchain", "token_address", "address").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("balance", F.sum("net_amount").over(running))


def large_transfers(enriched: DataFrame, threshold: float = 1_000_000.0) -> DataFrame:
    """Enriched transfers worth at least ``threshold`` USD."""
    return enriched.where(F.col("amount_usd") >= F.lit(threshold))


def mint_burn_daily(enriched: DataFrame, zero_address: str = ZERO_ADDRESS) -> DataFrame:
    """Daily minted and burned amounts: transfers out of and into the zero address."""
    mint = F.col("from_address") == F.lit(zero_address)
    burn = F.col("to_address") == F.lit(zero_address)
    return (_timed(enriched).where(mint | burn).withColumn("day", day_of("block_timestamp"))
            .groupBy("blockchain", "token_address", "day")
            .agg(F.count_if(mint).alias("mint_count"), F.count_if(burn).alias("burn_count"),
                 F.sum(F.when(mint, F.col("amount"))).alias("minted_amount"),
                 F.sum(F.when(burn, F.col("amount"))).alias("burned_amount")))


def rolling_24h_metrics(enriched: DataFrame, hours: int = 24) -> DataFrame:
    """Trailing-window USD volume and exact distinct transactions for every grid hour.

    Distinct transactions over sliding windows are counted without expanding
    each transaction into every window: each (transaction, hour) opens a run of
    windows not already opened by the same transaction's previous hour, and a
    running sum of +1/-1 events over the hour grid gives the exact count.  The
    enriched rows are read once; everything after the first aggregation is
    keyed by transaction or by hour.
    """
    rows = _timed(enriched).select(epoch_hours("block_timestamp").alias("h"), "transaction_hash", "amount_usd")
    pairs = rows.groupBy("h", "transaction_hash").agg(F.sum("amount_usd").alias("usd"))
    prev = F.lag("h").over(Window.partitionBy("transaction_hash").orderBy("h"))
    runs = (pairs.withColumn("prev", prev)
            .withColumn("start", F.when(F.col("prev").isNull(), F.col("h"))
                        .otherwise(F.greatest(F.col("h"), F.col("prev") + hours)))
            .withColumn("opens", (F.col("start") < F.col("h") + hours).cast("int")))
    no_usd = F.lit(None).cast("double")
    events = runs.select(F.explode(F.array(
        F.struct(F.col("h").alias("at"), F.col("usd"), F.lit(0).alias("d"), F.lit(1).alias("filled")),
        F.struct(F.col("start").alias("at"), no_usd.alias("usd"), F.col("opens").alias("d"),
                 F.lit(0).alias("filled")),
        F.struct((F.col("h") + hours).alias("at"), no_usd.alias("usd"), (-F.col("opens")).alias("d"),
                 F.lit(0).alias("filled")),
    )).alias("e")).select("e.*")
    per_hour = events.groupBy("at").agg(F.sum("usd").alias("usd"), F.sum("d").alias("d"),
                                        F.max("filled").alias("filled"))
    # Hours between event hours carry nothing; the windows below run over one row
    # per hour of the data's span (plus the closing hours), bounded by time, not rows.
    order = Window.orderBy("at")
    own = F.col("_slot") == F.col("at")
    grid = (per_hour.withColumn("_last", F.coalesce(F.lead("at").over(order) - 1, F.col("at")))
            .withColumn("_slot", F.explode(F.sequence(F.col("at"), F.col("_last"))))
            .select(F.col("_slot").alias("h"), F.when(own, F.col("usd")).alias("usd"),
                    F.when(own, F.col("d")).otherwise(F.lit(0)).alias("d"),
                    F.when(own, F.col("filled")).otherwise(F.lit(0)).alias("filled")))
    running = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = Window.orderBy("h").rangeBetween(-(hours - 1), 0)
    everything = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_filled = F.max(F.when(F.col("filled") == 1, F.col("h"))).over(everything)
    return (grid.select("h", F.coalesce(F.sum("usd").over(trailing), F.lit(0.0)).alias("usd_24h"),
                        F.sum("d").over(running).cast("long").alias("transactions_24h"),
                        last_filled.alias("_last"))
            .where(F.col("h") <= F.col("_last"))
            .select(F.timestamp_seconds(F.col("h") * 3600).cast("timestamp_ntz").alias("block_timestamp"),
                    "usd_24h", "transactions_24h"))


_E = f"WITH enriched AS ({ENRICHED_TRANSFERS_SQL})"

TRANSFERS_BETWEEN_SQL = f"""{_E}
SELECT * FROM enriched
WHERE block_timestamp BETWEEN TIMESTAMP '2024-03-10 00:00:00' AND TIMESTAMP '2024-03-12 00:00:00'
"""

_HOURLY_TEMPLATE = """
, h AS (SELECT date_trunc('hour', block_timestamp) AS hour, coalesce(sum(amount_usd), 0) AS total_usd,
               count(DISTINCT transaction_hash) AS transaction_count
        FROM {src} WHERE block_timestamp IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h HAVING count(*) > 0)
SELECT g.hour AS block_timestamp, coalesce(h.total_usd, 0)::DOUBLE AS total_usd,
       coalesce(h.transaction_count, 0)::BIGINT AS transaction_count
FROM g LEFT JOIN h USING (hour)
"""

HOURLY_METRICS_SQL = _E + _HOURLY_TEMPLATE.format(src="enriched")

HOURLY_METRICS_RANGE_SQL = (_E + """, sel AS (SELECT * FROM enriched WHERE block_timestamp
  BETWEEN TIMESTAMP '2024-03-10 00:00:00' AND TIMESTAMP '2024-03-12 00:00:00')"""
                            + _HOURLY_TEMPLATE.format(src="sel"))

HOURLY_METRICS_BY_TOKEN_SQL = f"""{_E}
, h AS (SELECT blockchain, token_address, date_trunc('hour', block_timestamp) AS hour,
               coalesce(sum(amount_usd), 0) AS total_usd, count(*) AS transfer_count,
               count(DISTINCT transaction_hash) AS transaction_count
        FROM enriched WHERE block_timestamp IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT blockchain, token_address,
             unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
      FROM h GROUP BY 1, 2)
SELECT g.blockchain, g.token_address, g.hour, coalesce(h.total_usd, 0)::DOUBLE AS total_usd,
       coalesce(h.transfer_count, 0)::BIGINT AS transfer_count,
       coalesce(h.transaction_count, 0)::BIGINT AS transaction_count
FROM g LEFT JOIN h USING (blockchain, token_address, hour)
"""

DAILY_TOKEN_VOLUME_SQL = f"""{_E}
SELECT blockchain, token_address, CAST(block_timestamp AS DATE) AS day, count(*) AS transfer_count,
       count(DISTINCT transaction_hash) AS transaction_count, sum(amount) AS total_amount,
       sum(amount_usd) AS total_usd, count(DISTINCT from_address) AS sender_count,
       count(DISTINCT to_address) AS receiver_count
FROM enriched WHERE block_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

CUMULATIVE_DAILY_VOLUME_SQL = f"""
SELECT blockchain, token_address, day, total_usd,
       sum(coalesce(total_usd, 0)) OVER (PARTITION BY blockchain, token_address ORDER BY day
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_usd
FROM ({DAILY_TOKEN_VOLUME_SQL})
"""

PRICE_COVERAGE_SQL = f"""{_E}
SELECT blockchain, token_address, CAST(block_timestamp AS DATE) AS day, count(*) AS transfer_count,
       count(amount_usd) AS priced_count, count(amount_usd) / count(*) AS priced_share
FROM enriched WHERE block_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

UNPRICED_TRANSFER_HOURS_SQL = f"""{_E}
SELECT e.blockchain, e.token_address, date_trunc('hour', e.block_timestamp) AS hour,
       count(*) AS transfer_count,
       EXISTS (SELECT 1 FROM asset_metadata m WHERE m.blockchain = e.blockchain
                 AND m.token_address = e.token_address) AS has_metadata
FROM enriched e
WHERE e.block_timestamp IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM prices p WHERE p.blockchain = e.blockchain AND p.token_address = e.token_address
    AND date_trunc('hour', p.timestamp) = date_trunc('hour', e.block_timestamp))
GROUP BY 1, 2, 3
"""

TOP_TOKENS_BY_USD_SQL = f"""{_E}
SELECT CAST(row_number() OVER (ORDER BY total_usd DESC, blockchain, token_address) AS INTEGER) AS rank,
       blockchain, token_address, total_usd, transfer_count
FROM (SELECT blockchain, token_address, sum(amount_usd) AS total_usd, count(*) AS transfer_count
      FROM enriched GROUP BY 1, 2 HAVING count(amount_usd) > 0)
ORDER BY rank LIMIT 10
"""

TOP_SENDERS_BY_USD_SQL = f"""{_E}
SELECT blockchain, rank, from_address, total_usd, transfer_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY blockchain ORDER BY total_usd DESC, from_address) AS INTEGER) AS rank
  FROM (SELECT blockchain, from_address, sum(amount_usd) AS total_usd, count(*) AS transfer_count
        FROM enriched WHERE from_address IS NOT NULL GROUP BY 1, 2 HAVING count(amount_usd) > 0))
WHERE rank <= 20
"""

ADDRESS_NET_FLOWS_SQL = f"""{_E}
, legs AS (
  SELECT blockchain, token_address, to_address AS address, amount AS a_in, 0.0 AS a_out, 1 AS n_in, 0 AS n_out
  FROM enriched WHERE amount IS NOT NULL AND to_address IS NOT NULL
  UNION ALL
  SELECT blockchain, token_address, from_address, 0.0, amount, 0, 1
  FROM enriched WHERE amount IS NOT NULL AND from_address IS NOT NULL)
SELECT blockchain, token_address, address, sum(a_in)::DOUBLE AS amount_in, sum(a_out)::DOUBLE AS amount_out,
       (sum(a_in) - sum(a_out))::DOUBLE AS net_amount, sum(n_in)::BIGINT AS transfers_in,
       sum(n_out)::BIGINT AS transfers_out
FROM legs GROUP BY 1, 2, 3
"""

ADDRESS_DAILY_BALANCES_SQL = f"""{_E}
, legs AS (
  SELECT blockchain, token_address, CAST(block_timestamp AS DATE) AS day, to_address AS address, amount AS delta
  FROM enriched WHERE amount IS NOT NULL AND block_timestamp IS NOT NULL AND to_address IS NOT NULL
  UNION ALL
  SELECT blockchain, token_address, CAST(block_timestamp AS DATE), from_address, -amount
  FROM enriched WHERE amount IS NOT NULL AND block_timestamp IS NOT NULL AND from_address IS NOT NULL),
daily AS (SELECT blockchain, token_address, address, day, sum(delta) AS net_amount FROM legs GROUP BY 1, 2, 3, 4)
SELECT blockchain, token_address, address, day, net_amount,
       sum(net_amount) OVER (PARTITION BY blockchain, token_address, address ORDER BY day
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM daily
"""

LARGE_TRANSFERS_SQL = f"""{_E}
SELECT * FROM enriched WHERE amount_usd >= 1000000.0
"""

MINT_BURN_DAILY_SQL = f"""{_E}
SELECT blockchain, token_address, CAST(block_timestamp AS DATE) AS day,
       count(*) FILTER (WHERE from_address = '0x0000000000000000000000000000000000000000') AS mint_count,
       count(*) FILTER (WHERE to_address = '0x0000000000000000000000000000000000000000') AS burn_count,
       sum(amount) FILTER (WHERE from_address = '0x0000000000000000000000000000000000000000') AS minted_amount,
       sum(amount) FILTER (WHERE to_address = '0x0000000000000000000000000000000000000000') AS burned_amount
FROM enriched
WHERE block_timestamp IS NOT NULL AND (from_address = '0x0000000000000000000000000000000000000000'
   OR to_address = '0x0000000000000000000000000000000000000000')
GROUP BY 1, 2, 3
"""

ROLLING_24H_METRICS_SQL = f"""{_E}
, t AS (SELECT * FROM enriched WHERE block_timestamp IS NOT NULL),
g AS (SELECT unnest(generate_series(min(date_trunc('hour', block_timestamp)),
                                    max(date_trunc('hour', block_timestamp)), INTERVAL 1 HOUR)) AS hour
      FROM t HAVING count(*) > 0)
SELECT g.hour AS block_timestamp,
       coalesce(sum(t.amount_usd), 0)::DOUBLE AS usd_24h,
       count(DISTINCT t.transaction_hash)::BIGINT AS transactions_24h
FROM g LEFT JOIN t ON t.block_timestamp >= g.hour - INTERVAL 23 HOUR
                  AND t.block_timestamp < g.hour + INTERVAL 1 HOUR
GROUP BY g.hour
"""
