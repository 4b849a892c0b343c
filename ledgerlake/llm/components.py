"""Connected components of a distributed table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir


def join_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node index that each of ``size`` nodes reaches over the links a-b."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable) for every node with a link.

    ``links`` has two columns of longs, in any order, repeats allowed. Each round points the
    larger neighbours of every node at its smallest one, then does the same for the smaller
    neighbours, until every node hangs on the smallest of its component; long chains shrink
    by a constant factor a round. Rounds are checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    links = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .filter("high > low").distinct().checkpoint())

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    before, now = None, state(links)
    while now != before:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).unionAll(
            links.select(F.col("low").alias("node"), F.col("high").alias("next")))
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        links = (both.filter("next > node").join(least, "node")
                 .select(F.col("next").alias("high"), F.least("node", "least").alias("low")).distinct())
        links = links.checkpoint()
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        links = (links.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionAll(least.select("high", F.col("least").alias("low"))).distinct().checkpoint())
        before, now = now, state(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
