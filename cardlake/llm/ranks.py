"""Running totals inside groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranges_for(rows: int, rows_per_range: int = 50_000, least: int = 64) -> int:
    """A power of two of key ranges such that a group of ``rows`` rows stays small in each."""
    need = max(least, -(-rows // rows_per_range))
    return 1 << (need - 1).bit_length()


def running_totals(df: DataFrame, group: str, key: str, value: Column, ranges: int,
                   ties: tuple[str, ...] = (), name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come earlier.

    Rows are ordered by ``key``, a 64-bit hash read as unsigned, then by ``ties``. The
    key space is cut into ``ranges`` equal ranges (a power of two); each (group, range)
    is summed with map-side combining, the sums become offsets, and only the rows of one
    range meet in a task. A null group is a group of its own.
    """
    bits = ranges.bit_length() - 1
    cut = F.shiftrightunsigned(F.col(key), 64 - bits) if bits else F.lit(0).cast("long")
    rows = df.withColumns({"_range": cut, "_value": value.cast("long")})
    sums = rows.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_at")).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_group", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    joined = rows.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")))
    inside = (Window.partitionBy("_group", "_range").orderBy(F.shiftrightunsigned(F.col(key), 1), key, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    total = F.col("_offset") + F.coalesce(F.sum("_value").over(inside), F.lit(0))
    return joined.withColumn(name, total).drop("_range", "_value", "_group", "_at", "_offset")
