"""Access to a folder of tables, one ``<name>.parquet`` or ``<name>.csv`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.schemas import TABLES
from cardlake.sources.files import read_csv


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy, named access to the card-issuer tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)


class CsvTables(Tables):
    """The same tables as headed CSV files, read under their declared types.

    A column that no table declares is an error only where it is asked for; a value that does not fit its type fails
    the read.
    """

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return read_csv(self.spark, self.path(name), TABLES[name])

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.csv"
