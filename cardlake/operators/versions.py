"""Latest version per key, and a current-version table that postings are merged into.

The kept row per key is the greatest by (posted_at, amount, card_id, tx_date),
nulls lowest; that is a plain ``max`` over a struct, so it combines map-side and
repeats of one key never gather in one task before they are reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tie-break order for postings of one transaction id: latest posting wins.
POSTING_ORDER = ("posted_at", "amount", "card_id", "tx_date")


def latest_per_key(df: DataFrame, key: str | Sequence[str] = "tx_id", order: Sequence[str] = POSTING_ORDER) -> DataFrame:
    """One row per ``key``, a column or several: the greatest by ``order`` (struct order: nulls lowest)."""
    keys = [key] if isinstance(key, str) else key
    rest = [c for c in df.columns if c not in (*keys, *order)]
    best = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)]).select(*df.columns)


def _generations(spark: SparkSession, target: str) -> tuple[int | None, int]:
    """The generation in use of the table at ``target`` (None before the first merge) and the next free number.

    A generation is a folder of files. It is in use from when its first write has ended, which Spark marks with a
    ``_SUCCESS`` file, until a later one is.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(target)
    system = root.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in system.listStatus(root)] if system.exists(root) else []
    numbers = [int(name.removeprefix("generation=")) for name in names if name.startswith("generation=")]
    complete = [n for n in numbers if system.exists(path(f"{target}/generation={n}/_SUCCESS"))]
    return max(complete, default=None), max(numbers, default=-1) + 1


def merge_latest(updates: DataFrame, target: str, key: str = "tx_id", order: Sequence[str] = POSTING_ORDER,
                 skip_stored: bool = True) -> None:
    """Add the latest row per key of ``updates`` to the current-version table at ``target``.

    Files are only ever added, so a merge that fails midway harms no earlier row, and ``read_latest`` picks each
    key's latest row. Rows that are stored already are left out, so merging the same rows again stores nothing. That
    takes a join with the stored rows; without ``skip_stored`` a merge costs only as much as its updates,
    and rows merged twice stay in the files until ``compact_latest``.
    """
    spark = updates.sparkSession
    current, _ = _generations(spark, target)
    folder = f"{target}/generation={current or 0}"
    rows = latest_per_key(updates, key, order)
    if skip_stored and current is not None:
        stored = spark.read.schema(updates.schema).parquet(folder)
        rows = rows.join(stored, [rows[c].eqNullSafe(stored[c]) for c in updates.columns], "left_anti")
    rows.write.mode("append").parquet(folder)


def read_latest(spark: SparkSession, target: str, schema: T.StructType, key: str = "tx_id",
                order: Sequence[str] = POSTING_ORDER) -> DataFrame:
    """The current-version table at ``target``: one row per key; empty if only empty updates were merged."""
    current, _ = _generations(spark, target)
    return latest_per_key(spark.read.schema(schema).parquet(f"{target}/generation={current or 0}"), key, order)


def compact_latest(spark: SparkSession, target: str, schema: T.StructType, key: str = "tx_id",
                   order: Sequence[str] = POSTING_ORDER) -> None:
    """Rewrite the current-version table at ``target`` with one stored row per key.

    The rows go to a new generation, to which reads and merges turn once it is complete; if it fails, the
    table stays as it was. Run it between merges. Earlier generations are left for reads that have begun and can be
    deleted once those have ended.
    """
    _, free = _generations(spark, target)
    read_latest(spark, target, schema, key, order).write.parquet(f"{target}/generation={free}")
