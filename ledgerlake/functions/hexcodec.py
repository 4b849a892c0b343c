"""Decoding of hex-encoded chain fields.

Amounts are unsigned 256-bit integers, wider than any Spark integer or decimal
type.  Two encodings are offered: the nearest double (any width) and an exact
``decimal(38,0)`` for values below 10^38.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# keccak-256 of "Transfer(address,address,uint256)": topic 0 of ERC-20 Transfer logs.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

HEX_PATTERN = r"^0x[0-9a-fA-F]+$"
# 10^38 written in hex, 32 digits: the first value decimal(38,0) cannot hold.
DECIMAL38_LIMIT_HEX = "4b3b4ca85a86c47a098a224000000000"
TWO_POW_64 = "18446744073709551616"


def is_hex(c: Column) -> Column:
    """True when the text is '0x' followed by at least one hex digit."""
    return c.rlike(HEX_PATTERN)


def strip_hex(c: Column) -> Column:
    """Drop the first two characters (the '0x'), then all leading zeros."""
    return F.regexp_replace(F.substring(c, 3, 1 << 30), r"^0+", "")


def hex_to_double(c: Column) -> Column:
    """Unsigned hex integer rounded to the nearest double; NULL unless well formed.

    Spark parses a hexadecimal floating literal ('0x<digits>p0') with correct
    rounding, so this is exact to the last bit for any width.
    """
    return F.when(is_hex(c), F.concat(c, F.lit("p0")).try_cast("double"))


def hex_to_long(c: Column) -> Column:
    """Hex quantity (block number, log index) as a signed 64-bit value.

    NULL when the text is not '0x' plus hex digits or the value is beyond the
    signed 64-bit range.
    """
    digits = strip_hex(c)
    fits = is_hex(c) & (F.length(digits) <= 16)
    as_text = F.when(digits == "", F.lit("0")).otherwise(F.conv(digits, 16, 10))
    return F.when(fits, as_text.try_cast("long"))


def hex_digits_below_1e38(digits: Column) -> Column:
    """For hex digits without leading zeros: does the value fit decimal(38,0)?"""
    n = F.length(digits)
    return (n < 32) | ((n == 32) & (F.lower(digits) < F.lit(DECIMAL38_LIMIT_HEX)))


def hex_to_decimal(digits: Column) -> Column:
    """Exact ``decimal(38,0)`` from hex digits (no '0x', no leading zeros).

    The digits are split into two 64-bit halves, each converted exactly, and
    combined as hi * 2^64 + lo.  NULL for non-hex text or values of 10^38 and
    more, which the caller reports as rejects.
    """
    padded = F.lpad(digits, 32, "0")
    hi = F.conv(F.substring(padded, 1, 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(padded, 17, 16), 16, 10).cast("decimal(38,0)")
    exact = (hi * F.lit(TWO_POW_64).cast("decimal(38,0)") + lo).cast("decimal(38,0)")
    ok = digits.rlike(r"^[0-9a-fA-F]+$") & hex_digits_below_1e38(digits)
    return F.when(ok, exact)
