"""Token amount scaling and USD valuation, kept in doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale_amount(raw: Column, decimals: Column) -> Column:
    """Base units to whole tokens: raw / 10^decimals (NULL if either is NULL)."""
    return raw / F.pow(F.lit(10.0), decimals)


def usd_value(raw: Column, price: Column, decimals: Column) -> Column:
    """USD value, multiplying by the price before dividing by 10^decimals."""
    return raw * price / F.pow(F.lit(10.0), decimals)
