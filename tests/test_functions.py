"""Hex decoding against Python integers, including the edges of each type."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import hex_to_decimal, hex_to_double, hex_to_long, strip_hex, topic_to_address

EDGE_INTS = [0, 1, 2**53 + 1, 2**63 - 1, 2**63, 2**64 - 1, 2**64, 10**38 - 1, 10**38, 2**128 - 1,
             2**255, 2**256 - 1]


def _texts(values, upper=False):
    out = []
    for v in values:
        h = format(v, "x")
        out += ["0x" + h, "0x" + h.zfill(64), "0x" + (h.upper() if upper else h)]
    return out


def _decode(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    digits = strip_hex(F.col("h"))
    return df.select("h", hex_to_double(F.col("h")).alias("d"), hex_to_long(F.col("h")).alias("l"),
                     hex_to_decimal(digits).alias("x"), digits.alias("digits")).collect()


def _check(rows):
    for r in rows:
        n = int(r["h"], 16)
        assert r["d"] == float(n), r["h"]
        assert r["l"] == (n if n <= 2**63 - 1 else None), r["h"]
        if n == 0:
            assert r["digits"] == ""
        else:
            assert r["x"] == (Decimal(n) if n < 10**38 else None), r["h"]


def test_edges(spark):
    _check(_decode(spark, _texts(EDGE_INTS, upper=True)))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=1, max_size=40))
def test_random_values(spark, values):
    _check(_decode(spark, _texts(values)))


def test_malformed_hex_is_null(spark):
    # Made-up malformed fields, as a broken provider might send them.
    rows = _decode(spark, ["0x", "1f", "0xzz", "0x1g", " 0x1", None])
    for r in rows:
        assert r["d"] is None and r["l"] is None


def test_topic_to_address(spark):
    topic = "0x000000000000000000000000AbCdEf0123456789abcdef0123456789ABCDEF01"
    row = spark.createDataFrame([(topic,)], "t string").select(topic_to_address(F.col("t")).alias("a")).first()
    assert row["a"] == "0xabcdef0123456789abcdef0123456789abcdef01"


def test_lags_use_sub_second_precision(spark):
    import datetime as dt

    from ledgerlake.operators.reports import stale_quotes
    t = dt.datetime(2024, 3, 1)
    prices = spark.createDataFrame(
        [("c", "a", t, 1.0, t + dt.timedelta(seconds=3600, microseconds=500_000)),
         ("c", "b", t, 1.0, t + dt.timedelta(seconds=3600)),
         ("c", "d", t, 1.0, t + dt.timedelta(seconds=7201, microseconds=999_999))],
        "blockchain string, token_address string, timestamp timestamp_ntz, usd_price double, "
        "inserted_at timestamp_ntz")
    got = {r["token_address"]: r["lag_seconds"] for r in stale_quotes(prices).collect()}
    assert got == {"a": 3600, "d": 7201}
