"""Exact distinct counts of active addresses over sliding windows of days.

An address counts in the windows that end on an active day of it or soon after.  To count it
once in each, every active day only adds the windows that its last active day before did not
reach yet.  So one small row per address and active day is all that has to be kept, and the
counts of all windows follow from two sums per chain and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import day_of

ACTIVITY = "blockchain string, address string, last_day date, day date"
WINDOWS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}
LONGEST_WINDOW = max(WINDOWS.values())


def active_days(transfers: DataFrame) -> DataFrame:
    """The distinct days on which each address of a chain sent or received anything."""
    sides = F.explode(F.array("from_address", "to_address"))
    return (transfers.select("blockchain", sides.alias("address"), day_of("block_timestamp").alias("day"))
            .where("address IS NOT NULL AND day IS NOT NULL").distinct())


def activity_since(days: DataFrame, stored: DataFrame) -> DataFrame:
    """``days`` with each address's last active day before, among them or in ``stored``."""
    before = stored.groupBy("blockchain", "address").agg(F.max("day").alias("stored_day"))
    previous = F.lag("day").over(Window.partitionBy("blockchain", "address").orderBy("day"))
    return (days.withColumn("previous", previous).join(before, ["blockchain", "address"], "left")
            .select("blockchain", "address", F.coalesce("previous", "stored_day").alias("last_day"), "day"))


def count_windows(activity: DataFrame) -> DataFrame:
    """Per chain and day, from its first to its last active day: addresses active in each window, and new ones."""
    changes = []
    for name, days in WINDOWS.items():
        begins = F.greatest("day", F.date_add("last_day", days))
        ends = F.date_add("day", days)
        changes += [F.struct(F.lit(name).alias("name"), begins.alias("day"), F.lit(1).alias("change")),
                    F.struct(F.lit(name).alias("name"), ends.alias("day"), F.lit(-1).alias("change"))]
    changes.append(F.struct(F.lit("new_addresses").alias("name"), F.col("day"), F.col("last_day").isNull().cast("int").alias("change")))
    names = [*WINDOWS, "new_addresses"]
    sums = (activity.select("blockchain", F.inline(F.array(*changes)))
            .groupBy("blockchain", "day").agg(*(F.sum(F.when(F.col("name") == n, F.col("change"))).alias(n) for n in names)))
    spans = activity.groupBy("blockchain").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = spans.select("blockchain", F.explode(F.sequence("first", "last")).alias("day"))
    running = Window.partitionBy("blockchain").orderBy("day")  # one row a day
    return (grid.join(sums, ["blockchain", "day"], "left").na.fill(0, names)
            .select("blockchain", "day", *(F.sum(n).over(running).alias(n) for n in WINDOWS), F.col("new_addresses").cast("long")))


ACTIVE_ADDRESS_WINDOWS_SQL = """
WITH a AS (SELECT DISTINCT blockchain, unnest([from_address, to_address]) AS address, block_timestamp::DATE AS day
           FROM transfers WHERE block_timestamp IS NOT NULL),
k AS (SELECT * FROM a WHERE address IS NOT NULL),
g AS (SELECT blockchain, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM k GROUP BY blockchain),
f AS (SELECT blockchain, address, min(day) AS day FROM k GROUP BY ALL)
SELECT g.blockchain, g.day, count(DISTINCT address) FILTER (WHERE k.day = g.day) AS active_1d,
       count(DISTINCT address) FILTER (WHERE k.day > g.day - 7) AS active_7d, count(DISTINCT address) AS active_30d,
       (SELECT count(*) FROM f WHERE f.blockchain = g.blockchain AND f.day = g.day) AS new_addresses
FROM g LEFT JOIN k ON k.blockchain = g.blockchain AND k.day <= g.day AND k.day > g.day - 30
GROUP BY g.blockchain, g.day
"""
