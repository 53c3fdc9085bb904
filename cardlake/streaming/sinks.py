"""Idempotent micro-batch sinks for ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_batch_folder(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace ``root/batch_id=<id>`` with ``df``; the root reads as one table.

    A batch that is replayed after a restart rewrites its own folder and no other.
    """
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
