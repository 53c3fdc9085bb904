"""The BI transaction table and its upkeep: partitioned writes, range reads,
retention, a refreshed daily summary, CSV round trips and the current-version table."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import analytics as A
from cardlake.operators.versions import merge_latest, read_latest
from cardlake.schemas import CUSTOMERS, ENRICHED_TRANSACTIONS
from cardlake.session import run_dir
from cardlake.sources.files import read_csv, write_csv
from cardlake.sources.tables import Tables
from cardlake.sources import warehouse as W

BI_PARTITION = ["tx_date"]
BI_CLUSTER = ["segment", "card_type"]
BI_SPREAD = ["tx_id"]
AS_OF = date(2026, 6, 17)
KEEP_DAYS = 365


def enriched(customers: DataFrame, cards: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per transaction with its card and customer attributes (null when unknown)."""
    dims = A.card_segments(cards, customers).select(
        "card_id", "customer_id", "full_name", "segment", "card_type",
        F.col("status").alias("card_status"), "register_date")
    return tx.join(dims, "card_id", "left").select(*ENRICHED_TRANSACTIONS.names)


def _enriched_frame(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enriched(t.customers, t.cards, t.card_transactions)


def write_enriched(spark: SparkSession, folder: str, target: str) -> None:
    """Replace the BI table at path ``target``: partitioned by date, clustered within."""
    W.write_clustered(_enriched_frame(spark, folder), target, BI_PARTITION, BI_CLUSTER, BI_SPREAD)


def read_enriched(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(ENRICHED_TRANSACTIONS).parquet(target).select(*ENRICHED_TRANSACTIONS.names)


def run_database(spark: SparkSession, job: str) -> str:
    """A new catalog database whose tables live in a fresh run folder."""
    database = "cardlake_" + uuid.uuid4().hex[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{run_dir(spark, job)}/warehouse'")
    return database


def save_enriched(spark: SparkSession, folder: str, table: str) -> None:
    """Replace the catalog table ``table`` with the BI table, partitioned and clustered.

    The catalog records the date partitions, so range reads list only the dates
    they need.
    """
    W.save_clustered_table(_enriched_frame(spark, folder), table, BI_PARTITION, BI_CLUSTER, BI_SPREAD)


def enriched_transactions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Build the BI transaction table and write it to the catalog table ``table``, replacing it; returns the table."""
    table = table or f"{run_database(spark, 'enriched_transactions')}.enriched_transactions"
    save_enriched(spark, folder, table)
    return spark.table(table).select(*ENRICHED_TRANSACTIONS.names)


def transactions_date_range(spark: SparkSession, folder: str, start: date = date(2025, 1, 1),
                            end: date = date(2025, 3, 31), table: str | None = None) -> DataFrame:
    """Read a date range and five columns of the BI table; other partitions are not read.

    ``table`` is a BI table that exists; without one it is built from ``folder`` first.
    """
    if table is None:
        table = f"{run_database(spark, 'transactions_date_range')}.enriched_transactions"
        save_enriched(spark, folder, table)
    return W.read_table_range(spark, table, "tx_date", start, end,
                              ["tx_id", "tx_date", "segment", "card_type", "amount"])


def expire_partitions(spark: SparkSession, folder: str, as_of: date = AS_OF, keep_days: int = KEEP_DAYS,
                      table: str | None = None) -> DataFrame:
    """Drop the BI table's partitions older than the retention period and return what is left.

    ``table`` is a BI table that exists; without one it is built from ``folder`` first.
    """
    if table is None:
        table = f"{run_database(spark, 'expire_partitions')}.enriched_transactions"
        save_enriched(spark, folder, table)
    W.expire_partitions(spark, table, "tx_date", keep_days, as_of)
    return spark.table(table).select(*ENRICHED_TRANSACTIONS.names)


def daily_measures():
    return [F.sum("_rows").alias("total_transacciones"), F.sum("_sum").alias("monto_total")]


def daily_card_type_input(cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Per card and day counts joined to the card type; unknown or null cards drop out."""
    return (A.per_card(tx.where(F.col("card_id").isNotNull()), "tx_date")
            .join(cards.select("card_id", "card_type"), "card_id"))


def refresh_summary(spark: SparkSession, folder: str, dates: list[date] | None = None,
                    table: str | None = None) -> DataFrame:
    """Refresh the daily summary per card type for ``dates`` (all by default) in the catalog table ``table``.

    Only the refreshed dates' partitions are replaced; without a table a new one is created.
    """
    t = Tables(spark, folder)
    table = table or f"{run_database(spark, 'refresh_summary')}.daily_card_type_summary"
    source = daily_card_type_input(t.cards, t.card_transactions)
    W.refresh_summary(source, table, "tx_date", ["card_type"], daily_measures(), dates)
    return spark.table(table).select("tx_date", "card_type", "total_transacciones", "monto_total")


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customers as CSV and read them back under the declared schema."""
    path = run_dir(spark, "csv_roundtrip") + "/customers_csv"
    write_csv(Tables(spark, folder).customers, path)
    return read_csv(spark, path, CUSTOMERS)


def transactions_latest_version(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert all postings into the current-version table at ``target``; returns the table.

    Without a target a new table is created under the work folder. Merging the
    same postings again leaves the table unchanged.
    """
    tx = Tables(spark, folder).card_transactions
    target = target or run_dir(spark, "transactions_latest_version") + "/transactions_current"
    merge_latest(tx, target)
    return read_latest(spark, target, tx.schema)


BI_TABLE_ROWS_SQL = """
SELECT t.tx_id, t.tx_date, ca.customer_id, cu.full_name, cu.segment, t.card_id, ca.card_type,
       ca.status AS card_status, t.amount, cu.register_date
FROM card_transactions t
LEFT JOIN cards ca ON ca.card_id = t.card_id
LEFT JOIN customers cu ON cu.customer_id = ca.customer_id
"""

ENRICHED_TRANSACTIONS_SQL = BI_TABLE_ROWS_SQL

TRANSACTIONS_DATE_RANGE_SQL = f"""
SELECT tx_id, tx_date, segment, card_type, amount FROM ({BI_TABLE_ROWS_SQL})
WHERE tx_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
"""

EXPIRE_PARTITIONS_SQL = f"""
SELECT * FROM ({BI_TABLE_ROWS_SQL}) WHERE tx_date >= DATE '2025-06-17'
"""

REFRESH_SUMMARY_SQL = """
SELECT t.tx_date, ca.card_type, count(*) AS total_transacciones, sum(t.amount) AS monto_total
FROM card_transactions t JOIN cards ca ON ca.card_id = t.card_id
GROUP BY 1, 2
"""

CSV_ROUNDTRIP_SQL = "SELECT customer_id, full_name, segment, register_date FROM customers"

TRANSACTIONS_LATEST_VERSION_SQL = """
SELECT tx_id, card_id, amount, tx_date, posted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tx_id
             ORDER BY posted_at DESC, amount DESC NULLS LAST, card_id DESC NULLS LAST, tx_date DESC) AS rn
  FROM card_transactions)
WHERE rn = 1
"""
