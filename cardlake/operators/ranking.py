"""Ranks over a whole table, without a task that sees all of it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import stage


def with_weight_below(values: DataFrame, value: str, weight: str, name: str = "below") -> DataFrame:
    """Add ``name``: the total ``weight`` of the rows with a smaller ``value``.

    ``values`` has one row per value. Its values are cut into ranges and written, so that a repeated task finds the same
    ranges. Each range is summed; only these sums, one per range, are added up in order, and a task ranks one range.
    """
    placed = stage(values.repartitionByRange(value).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.sum(weight).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.withColumn(name, F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return ranked.join(offsets, "_range").withColumn(name, F.col(name) + F.col("_offset")).drop("_range", "_offset")


def values_at(df: DataFrame, column: str, places: Sequence[int]) -> list:
    """The values of ``column`` at the given ``places`` of its order, counted from 1; equal values take a place each."""
    if not places:
        return []
    counts = df.groupBy(column).agg(F.count("*").alias("_rows"))
    ranked = with_weight_below(counts, column, "_rows", "_below")
    holds = [(F.col("_below") < place) & (F.col("_below") + F.col("_rows") >= place) for place in places]
    found = ranked.where(reduce(lambda a, b: a | b, holds)).collect()
    return [next(r[column] for r in found if r["_below"] < place <= r["_below"] + r["_rows"]) for place in places]
