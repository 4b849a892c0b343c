"""Column expressions used across the jobs; all are native Spark expressions."""

from ledgerlake.functions.amounts import scale_amount, usd_value
from ledgerlake.functions.fields import (
    normalize_address,
    is_json,
    parse_quotes,
    pick_quote,
    relative_path,
    topic,
    topic_to_address,
)
from ledgerlake.functions.hexcodec import (
    TRANSFER_TOPIC,
    hex_to_decimal,
    hex_to_double,
    hex_to_long,
    is_hex,
    strip_hex,
)
from ledgerlake.functions.times import (
    day_of,
    epoch_hours,
    epoch_to_timestamp,
    hour_bucket,
    to_second,
)

__all__ = [
    "TRANSFER_TOPIC", "day_of", "epoch_hours", "epoch_to_timestamp", "hex_to_decimal",
    "hex_to_double", "hex_to_long", "hour_bucket", "is_hex",
    "is_json", "normalize_address", "parse_quotes", "pick_quote", "relative_path", "scale_amount",
    "strip_hex", "to_second", "topic", "topic_to_address", "usd_value",
]
