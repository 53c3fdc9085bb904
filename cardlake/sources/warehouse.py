"""Typed loads, partitioned and clustered tables, range reads, retention and summaries."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.session import input_bytes, stage, temporary_stages


#: Input files, in bytes, for each task that writes a partitioned table.
TASK_BYTES = 1 << 30
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class SameSourceAndTarget(ValueError):
    """A load would overwrite the files it reads."""


def _overlap(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two paths, as their file systems qualify them, are equal or one lies in the other."""
    def qualified(name: str) -> str:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return system.makeQualified(path).toString().rstrip("/") + "/"

    a, b = qualified(a), qualified(b)
    return a.startswith(b) or b.startswith(a)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(df: DataFrame, target: str, schema: T.StructType, source: str | None = None,
               partition_by: Sequence[str] = ()) -> int:
    """Replace the Parquet table at ``target`` with ``df`` cast to ``schema``; return rows written.

    The row count is observed during the write itself, so the load takes one
    pass. A ``source`` that is, holds or lies in ``target`` is refused before anything is written.
    """
    if source is not None and _overlap(df.sparkSession, source, target):
        raise SameSourceAndTarget(f"refusing to load {target} from itself")
    observation = Observation(f"load-{uuid.uuid4().hex[:8]}")
    typed = cast_to_schema(df, schema).observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = typed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return int(observation.get["rows"])


def write_row_counts(spark: SparkSession, target: str, counts: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Replace the row counts of the outputs in ``target`` by ``counts``: (output, rows_read, rows_written)."""
    path = f"{target}/row_counts"
    schema = "output string, rows_read long, rows_written long"
    spark.createDataFrame(list(counts), schema).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_tasks(df: DataFrame) -> int:
    """Tasks that write ``df`` as a partitioned table: one per ``TASK_BYTES`` of the files it reads, and
    at least the session's shuffle partition count.

    The count is explicit so adaptive execution does not merge a small input
    into one task that would then write every date partition in sequence.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-input_bytes(df) // TASK_BYTES))


def clustered(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str],
              spread_by: Sequence[str] = ()) -> DataFrame:
    """Range-partition on the partition and cluster columns and sort within tasks.

    Ranging on the cluster columns as well keeps a single hot date (one load date
    per run) spread over many tasks, and each task writes a contiguous range of
    dates, so the table gets about one file per date; the sort lets Parquet
    statistics skip files. ``spread_by`` (a near-unique column) ends the range
    key so that even one hot cluster value is split over several tasks.
    """
    keys = [*partition_by, *cluster_by, *spread_by]
    return df.repartitionByRange(write_tasks(df), *keys).sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, target: str, partition_by: Sequence[str], cluster_by: Sequence[str],
                    spread_by: Sequence[str] = ()) -> None:
    """Replace the table at ``target``, partitioned and clustered."""
    (clustered(df, partition_by, cluster_by, spread_by).write.mode("overwrite")
     .partitionBy(*partition_by).parquet(target))


def save_clustered_table(df: DataFrame, table: str, partition_by: Sequence[str], cluster_by: Sequence[str],
                         spread_by: Sequence[str] = ()) -> None:
    """Replace the catalog table ``table``, partitioned and clustered."""
    (clustered(df, partition_by, cluster_by, spread_by).write.mode("overwrite")
     .partitionBy(*partition_by).format("parquet").saveAsTable(table))


def read_range(spark: SparkSession, target: str, date_col: str, start: date, end: date,
               columns: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Rows with ``start <= date_col <= end``: only those partitions and columns are read."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(target).where(F.col(date_col).between(F.lit(start), F.lit(end))).select(*columns)


def read_table_range(spark: SparkSession, table: str, date_col: str, start: date, end: date,
                     columns: Sequence[str]) -> DataFrame:
    """Rows of catalog table ``table`` with ``start <= date_col <= end``.

    Partition values come from the catalog, so only the partitions in range are
    listed and read, and only ``columns`` are read from them.
    """
    return spark.table(table).where(F.col(date_col).between(F.lit(start), F.lit(end))).select(*columns)


def table_partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """Partition specs of a catalog table (metadata, one entry per partition)."""
    specs = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = {}
        for part in row[0].split("/"):
            name, _, value = part.partition("=")
            spec[name] = value
        specs.append(spec)
    return specs


def drop_dates(spark: SparkSession, table: str, date_col: str, dates: Sequence[date], batch: int = 200) -> None:
    """Drop the partitions of ``dates``, where there are any, through the catalog; no other partition is touched."""
    for i in range(0, len(dates), batch):
        specs = ", ".join(f"PARTITION ({date_col} = DATE'{d.isoformat()}')" for d in dates[i:i + batch])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def expire_partitions(spark: SparkSession, table: str, date_col: str, keep_days: int, as_of: date) -> list[date]:
    """Drop the partitions of ``table`` dated before ``as_of - keep_days``.

    Whole partitions are dropped through the catalog; kept partitions are not
    touched. Returns the dropped dates; a second run drops nothing.
    """
    cutoff = as_of - timedelta(days=keep_days)
    old = sorted({date.fromisoformat(s[date_col]) for s in table_partitions(spark, table)
                  if s.get(date_col) not in (None, "__HIVE_DEFAULT_PARTITION__")
                  and date.fromisoformat(s[date_col]) < cutoff})
    drop_dates(spark, table, date_col, old)
    return old


def refresh_summary(df: DataFrame, table: str, date_col: str, dims: Sequence[str],
                    measures: Sequence, dates: Sequence[date] | None = None) -> None:
    """Recompute the summary of ``dates`` (all when None) in the catalog table ``table``, partitioned by date.

    ``measures`` are aggregate columns. With ``dates`` only their partitions are written, and
    those of dates that no longer have rows are dropped; the files of other dates stay as they are.
    """
    spark = df.sparkSession
    source = df if dates is None else df.where(F.col(date_col).isin([F.lit(d) for d in dates]))
    with temporary_stages(spark):
        summary = stage(source.groupBy(date_col, *dims).agg(*measures), "summary")
        ranged = summary.repartitionByRange(write_tasks(summary), date_col)
        if dates is None or not spark.catalog.tableExists(table):
            ranged.write.mode("overwrite").partitionBy(date_col).format("parquet").saveAsTable(table)
            return
        # inserts take this mode from the session alone
        mode = spark.conf.get(OVERWRITE_MODE)
        spark.conf.set(OVERWRITE_MODE, "dynamic")
        try:
            ranged.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
        finally:
            spark.conf.set(OVERWRITE_MODE, mode)
        found = {r[0] for r in summary.select(date_col).distinct().collect()}
        drop_dates(spark, table, date_col, sorted(set(dates) - found))
