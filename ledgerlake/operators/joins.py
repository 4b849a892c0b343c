"""Size-checked broadcasts.

A side is broadcast only after its row count has been measured and found
within a bound; above the bound the join stays a shuffle join (sort-merge,
with AQE skew splitting).  Deciding before the plan runs saves the shuffle of
the large side that a runtime switch would already have paid for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote row takes roughly 150 bytes in a broadcast hash table, so one million
# rows (~150 MB) is shipped once per executor and stays well within its memory.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows (one counting pass)."""
    if max_rows <= 0:
        return df
    small = df.count() <= max_rows
    return F.broadcast(df) if small else df
