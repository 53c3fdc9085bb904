"""Exact and approximate percentiles that scale past one task's memory.

``F.percentile`` keeps every value of a group in one aggregation buffer, so a
global or heavily skewed group would have to fit in one task. The exact
percentile here works in two passes instead:

1. A mergeable quantile sketch (``percentile_approx``) brackets the target rank
   with a margin of several times its rank error, alongside the exact count.
2. One aggregate counts the values below the bracket and the occurrences of each
   distinct value inside it. Only the bracket (a few thousandths of the rows,
   fewer after repeats collapse) is ranked, per group, with a window.

If a bracket still holds too many distinct values (continuous values at very large
scale), a sketch of a quantile grid over only the bracket rows narrows it first.

The result is exact: ``v(floor r) + (r - floor r) * (v(ceil r) - v(floor r))`` with
``r = p * (n - 1)``. If the bracket ever missed the target rank the query raises
an error instead of returning a wrong value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import stage

#: Sketch accuracy of the bracketing pass: rank error at most n / accuracy. Spark's
#: default; sketches from every task are merged in one, so larger values cost there.
DEFAULT_ACCURACY = 10_000
#: Bracket half-width, in multiples of the sketch's rank error.
MARGIN = 4
#: Distinct values a bracket may hold before it is narrowed again, and how often.
MAX_BRACKET_VALUES = 1_000_000
MAX_NARROWING = 3
#: Quantile grid used to narrow a bracket, and its safety margin in grid steps.
GRID = 1000
GRID_MARGIN = 2


def _null_safe_on(keys: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(prefix + k)) for k in keys])


def exact_percentile(df: DataFrame, value: str, p: float, by: Sequence[str] = (),
                     accuracy: int = DEFAULT_ACCURACY, name: str = "percentile",
                     max_bracket_values: int = MAX_BRACKET_VALUES) -> DataFrame:
    """Exact continuous percentile of ``value`` per group of ``by`` (nulls form a group).

    Returns ``by`` columns, ``n`` (non-null values) and ``name``. Without ``by`` the
    result is one row, null when there is no non-null value; with ``by`` only
    groups with at least one non-null value appear.

    When a bracket still holds more than ``max_bracket_values`` distinct values
    (continuous data at very large scale), a sketch of a quantile grid over just
    the bracket rows narrows it before ranking.
    """
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    by = list(by)
    spark = df.sparkSession
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    eps = 1.0 / accuracy
    q_lo, q_hi = max(p - MARGIN * eps, 0.0), min(p + MARGIN * eps, 1.0)
    small = F.col("_n") <= F.lit(accuracy)
    stats = (vals.groupBy(*by)
             .agg(F.count("*").alias("_n"),
                  F.percentile_approx("_v", [q_lo, q_hi], accuracy).alias("_q"),
                  F.min("_v").alias("_min"), F.max("_v").alias("_max"))
             .select(*by, "_n",
                     F.when(small, F.col("_min")).otherwise(F.col("_q")[0]).alias("_lo"),
                     F.when(small, F.col("_max")).otherwise(F.col("_q")[1]).alias("_hi")))
    bracket = _Bracket(by, stats, spark)
    if not by and bracket.row["_n"] == 0:
        return spark.createDataFrame([(0, None)], f"n long, {name} double")
    r = F.lit(p) * (F.col("_n") - 1)
    k0, k1 = F.floor(r), F.ceil(r)

    for attempt in range(MAX_NARROWING + 1):
        joined = bracket.attach(vals)
        inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
        # One row per distinct bracket value plus one per group for the rows outside;
        # written once so the counts below and the histogram read the same pass.
        counted = (joined.groupBy(*by, F.when(inside, F.col("_v")).alias("_x"))
                   .agg(F.count("*").alias("_c"), F.count_if(F.col("_v") < F.col("_lo")).alias("_b"),
                        F.first("_n").alias("_n")))
        counted = stage(counted, "percentile-counts")
        below = bracket.fix(counted.groupBy(*by).agg(F.sum("_b").alias("_below"), F.max("_n").alias("_n"),
                                                     F.count(F.col("_x")).alias("_distinct")))
        hist = counted.where(F.col("_x").isNotNull()).select(*by, "_x", "_c")
        if attempt == MAX_NARROWING or bracket.widest(below) <= max_bracket_values:
            break
        bracket = bracket.narrowed(joined.where(inside), below, k0, k1, accuracy)

    order = Window.partitionBy(*by).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = bracket.attach_counts(hist.withColumn("_cum", F.sum("_c").over(order)), below)
    start = F.col("_below") + F.col("_cum") - F.col("_c")
    end = F.col("_below") + F.col("_cum")
    picked = ranked.groupBy(*by).agg(
        F.first("_n").alias("n"),
        F.first(r).alias("_r"),
        F.min(F.when((start <= k0) & (k0 < end), F.col("_x"))).alias("_v0"),
        F.min(F.when((start <= k1) & (k1 < end), F.col("_x"))).alias("_v1"))
    checked = F.when(F.col("_v0").isNotNull() & F.col("_v1").isNotNull(),
                     F.col("_v0") + (F.col("_r") - F.floor(F.col("_r"))) * (F.col("_v1") - F.col("_v0"))
                     ).otherwise(F.raise_error(F.lit("percentile bracket missed the target rank")))
    return picked.select(*by, F.col("n").cast("long").alias("n"), checked.cast("double").alias(name))


class _Bracket:
    """Per-group value brackets, attached to rows by a null-safe join on the group
    keys, or as literals when there are no groups (one row, no join needed).

    Brackets are fixed (written or collected) before they are used: a sketch
    recomputed after a lost executor could bracket differently and mix counts.
    """

    def __init__(self, by: list[str], stats: DataFrame, spark):
        self.by, self.spark = by, spark
        if by:
            self.stats = stage(stats.select(*by, "_n", "_lo", "_hi"), "percentile-brackets")
        else:
            row = stats.first()
            self.row = {"_n": row["_n"], "_lo": row["_lo"], "_hi": row["_hi"]}

    def _join(self, frame: DataFrame, other: DataFrame, columns: Sequence[str]) -> DataFrame:
        keyed = other.select(*[F.col(k).alias("_s_" + k) for k in self.by], *columns)
        return frame.join(keyed, _null_safe_on(self.by, "_s_"), "inner").drop(*["_s_" + k for k in self.by])

    def attach(self, vals: DataFrame) -> DataFrame:
        if self.by:
            return self._join(vals, self.stats, ["_n", "_lo", "_hi"])
        return vals.select("_v", *[F.lit(v).alias(k) for k, v in self.row.items()])

    def fix(self, below: DataFrame):
        """Per-group counts below and inside the bracket (one row when there are no groups)."""
        if self.by:
            return below
        row = below.first()
        return {"_below": row["_below"], "_n": row["_n"], "_distinct": row["_distinct"]}

    def widest(self, below) -> int:
        if self.by:
            return below.agg(F.coalesce(F.max("_distinct"), F.lit(0))).first()[0]
        return below["_distinct"]

    def attach_counts(self, frame: DataFrame, below) -> DataFrame:
        if self.by:
            return self._join(frame, below, ["_below", "_n"])
        return frame.select("*", F.lit(below["_below"]).alias("_below"), F.lit(below["_n"]).alias("_n"))

    def narrowed(self, inside: DataFrame, below, k0, k1, accuracy: int) -> "_Bracket":
        """A narrower bracket from a quantile grid over the rows inside this one."""
        grid = [i / GRID for i in range(GRID + 1)]
        cuts = inside.groupBy(*self.by).agg(F.percentile_approx("_v", grid, accuracy).alias("_cuts"),
                                            F.count("*").alias("_in"), F.first("_lo").alias("_old_lo"),
                                            F.first("_hi").alias("_old_hi"))
        cuts = self._join(cuts, below, ["_below", "_n"]) if self.by else cuts.select(
            "*", F.lit(below["_below"]).alias("_below"), F.lit(below["_n"]).alias("_n"))
        pos = lambda k: (k - F.col("_below")) / F.col("_in") * GRID
        i0 = F.greatest(F.floor(pos(k0)) - GRID_MARGIN, F.lit(0)).cast("int")
        i1 = F.least(F.ceil(pos(k1 + 1)) + GRID_MARGIN, F.lit(GRID)).cast("int")
        lo = F.when(i0 == 0, F.col("_old_lo")).otherwise(F.element_at("_cuts", i0 + 1))
        hi = F.when(i1 == GRID, F.col("_old_hi")).otherwise(F.element_at("_cuts", i1 + 1))
        stats = cuts.select(*self.by, "_n", lo.alias("_lo"), hi.alias("_hi"))
        return _Bracket(self.by, stats, self.spark)


def approx_accuracy(eps: float, safety: float = 10.0) -> int:
    """Sketch accuracy whose rank error stays well inside ``eps * n``."""
    return int(math.ceil(safety / eps))


def approx_percentile(df: DataFrame, value: str, p: float, eps: float = 0.001,
                      by: Sequence[str] = (), name: str = "percentile") -> DataFrame:
    """A value of the input whose rank is within ``eps * n`` of the target rank."""
    return df.groupBy(*by).agg(
        F.percentile_approx(value, p, approx_accuracy(eps)).cast("double").alias(name))
