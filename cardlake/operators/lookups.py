"""Checks for small lookup tables before they are joined or broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup that is broadcast to every task; larger ones are joined by shuffle.
MAX_BROADCAST_ROWS = 100_000


class RepeatedLookupKey(ValueError):
    """A lookup table has two rows for one key, which would multiply joined rows."""


def checked_lookup(df: DataFrame, keys: Sequence[str], name: str,
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Reject repeated keys and broadcast the table only when its row count is small.

    One aggregate over the lookup returns its row count and the largest key
    repetition. Rows with a null key part can never match and are ignored.
    """
    keyed = df.where(~reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])) if keys else df
    stats = (keyed.groupBy(*keys).count()
             .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
                  F.coalesce(F.max("count"), F.lit(0)).alias("max_repeat"))
             .first())
    if stats["max_repeat"] > 1:
        raise RepeatedLookupKey(f"{name} repeats a key over {list(keys)}")
    return F.broadcast(df) if stats["rows"] <= max_broadcast_rows else df
