"""Spark session defaults and the shared work folder used for job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Settings every job assumes: UTC dates, adaptive execution with skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # streaming state (per day and card type, or per card and month) kept off-heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cardlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: the cluster's ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; it is read, never replaced.
    Only a local session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        # remote (Spark Connect) sessions expose no SparkContext; they need the setting
        context = None
    if context is not None:
        if context.getCheckpointDir():
            return context.getCheckpointDir().rstrip("/")
        if context.master.startswith("local"):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="cardlake-"))
            return context.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


_stages: ContextVar[str | None] = ContextVar("stages", default=None)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Tables that ``stage`` writes inside are removed at the end.

    What is computed from them must be written elsewhere by then. They lie in a new folder of
    their own, so nothing else is removed.
    """
    folder = f"{work_dir(spark)}/stage/job-{uuid.uuid4().hex}"
    token = _stages.set(folder)
    try:
        yield
    finally:
        _stages.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    This cuts the lineage in one job (a lost executor recomputes from the written
    table) and fixes results that a recomputation could change.
    """
    spark = df.sparkSession
    folder = _stages.get() or f"{work_dir(spark)}/stage"
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


#: Spark gives inputs whose size it does not know a size beyond this.
UNKNOWN_BYTES = 1 << 60
#: Bytes of a shuffle partition, compressed, where tasks keep its rows in memory.
PARTITION_BYTES = 8 << 20


def input_bytes(df: DataFrame) -> int:
    """Bytes of the files that ``df`` reads, as far as Spark knows them."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]
    return sum(size for size in sizes if size < UNKNOWN_BYTES)


@contextmanager
def small_partitions(df: DataFrame) -> Iterator[None]:
    """Shuffles that run inside get more partitions, not larger ones, as the input ``df`` grows.

    So the memory of a task stays the same. This holds for what is computed inside, not for frames that are only defined there.
    """
    conf = df.sparkSession.conf
    count = max(int(conf.get("spark.sql.shuffle.partitions")), -(-input_bytes(df) // PARTITION_BYTES))
    wanted = {"spark.sql.shuffle.partitions": str(count), "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES)}
    before = {name: conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
