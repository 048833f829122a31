"""Lookup tables as constants inside column expressions.

Searching a MAP value is linear in its size, so a table is split into small
maps by the checksum of the key: a lookup costs the same for a thousand
entries as for a hundred thousand, and stays in the JVM.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

KEYS_PER_MAP = 4


def lookup_table(mapping: dict, value_type: str = "string") -> Column:
    """A constant ARRAY<MAP<STRING, value_type>> for `look_up`."""
    maps: list[dict] = [{} for _ in range(max(1, len(mapping) // KEYS_PER_MAP))]
    for key, value in mapping.items():
        maps[zlib.crc32(key.encode()) % len(maps)][key] = value
    # Parsed once, when the query is planned: one literal instead of one for every entry.
    return F.from_json(F.lit(json.dumps({"maps": maps})), f"maps array<map<string,{value_type}>>")["maps"]


def look_up(table: Column, key: Column) -> Column:
    """The value of `key` in a `lookup_table`, null if it has none."""
    at = F.crc32(key) % F.size(table)
    return F.try_element_at(F.get(table, at.cast("int")), key)
