"""The emoji lexicon as a constant lookup table.

The lexicon is applied to every token of every post.  Keeping the lookup inside
a JVM expression avoids exploding tokens and regrouping them, which would
shuffle every token.  It can only ever hit on single code points, so it is
filtered to those first, which bounds it by the size of Unicode itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.functions.lookup import lookup_table

# Every Unicode code point once.
MAX_CODE_POINTS = 0x110000


def collect_lookup(df: DataFrame, key: str, value: str, max_entries: int) -> dict:
    """Collect a key/value table to the driver after checking its size."""
    rows = df.select(key, value).limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"lookup table has more than {max_entries} entries")
    return {r[0]: r[1] for r in rows}


def emoji_names(lexicon: DataFrame) -> Column:
    """The names of one-code-point symbols, as a table for `textscore.functions.lookup.look_up`."""
    return lookup_table(collect_lookup(lexicon.where(F.length("symbol") == 1), "symbol", "name", MAX_CODE_POINTS))
