"""Field access on topics, addresses, listings and price payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE_TYPE = "struct<usd: double, last_updated_at: double>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_END = "end of text"


def topic(topics: Column, i: int) -> Column:
    """Zero-based topic access; NULL when out of range."""
    return F.get(topics, i)


def normalize_address(c: Column) -> Column:
    """Addresses compare lower-cased when matched against watchlists and payload keys."""
    return F.lower(c)


def topic_to_address(t: Column) -> Column:
    """An indexed address topic is 32 bytes; the address is its last 20 bytes."""
    return F.lower(F.concat(F.lit("0x"), F.right(t, F.lit(40))))


def relative_path(name: Column, prefix: str) -> Column:
    """The listed object name with the storage prefix removed (unchanged if absent)."""
    return F.when(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 30)).otherwise(name)


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value; NULL and blank texts are none.

    A JSON parser stops at the end of the first value.  Read as the first of two
    list entries, a value with anything glued to it leaves the second one unread.
    """
    entries = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{JSON_END}"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(entries) == 2) & (F.get(entries, 1) == JSON_END), F.lit(False))


def parse_quotes(body: Column) -> Column:
    """A price response body as a map of address -> JSON text of its entry.

    Keys keep their order of appearance in the text; bodies that are no JSON object give NULL.
    """
    return F.when(is_json(body), F.from_json(body, "map<string, string>"))


def pick_quote(quotes: Column, address: Column, fallback: bool = True) -> Column:
    """The {usd, last_updated_at} entry for ``address``; with ``fallback`` the body's first entry otherwise.

    Only the chosen entry is parsed, so the others may hold anything.
    """
    entry = F.try_element_at(quotes, address)
    if fallback:
        entry = F.when(F.map_contains_key(quotes, address), entry).otherwise(F.get(F.map_values(quotes), 0))
    return F.from_json(entry, QUOTE_TYPE)
