"""How monthly spend changed after it was first reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import month_of, utc_date


def restated_months(tx: DataFrame, close_days: int = 1) -> DataFrame:
    """Per month the transactions and amounts known at its close and those known now.

    A month closes at 00:00 UTC, ``close_days`` days after the first of the next month. Each transaction id counts once, by
    the latest posting known at the time. Resent rows collapse before the exchange, so an id costs one row for each
    time at which it was posted. A posting is what was known at a close if no later one came before that close.
    """
    greatest = F.max(F.struct("amount", "card_id", "tx_date")).alias("_row")
    postings = tx.groupBy("tx_id", "posted_at").agg(greatest).select(
        "tx_id", "posted_at", utc_date("posted_at").alias("posted"), "_row.amount", month_of("_row.tx_date").alias("month"))
    order = Window.partitionBy("tx_id").orderBy("posted_at")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    close = F.date_add(F.add_months("month", 1), close_days)
    known = postings.select(
        "month", "amount", "posted", close.alias("close"), F.lead("posted").over(order).alias("replaced"),
        F.first("posted").over(every).alias("first_posted"), F.last("month").over(every).alias("last_month"),
        F.last("amount").over(every).alias("last_amount"))
    current = F.col("replaced").isNull()
    reported = (F.col("posted") < F.col("close")) & (current | (F.col("replaced") >= F.col("close")))
    corrected = reported & (F.col("month") == F.col("last_month")) & ~F.col("amount").eqNullSafe(F.col("last_amount"))
    return (known.where(current | reported).groupBy("month").agg(
        F.count_if(reported).alias("reported_transactions"), F.sum(F.when(reported, F.col("amount"))).alias("reported_amount"),
        F.count_if(current).alias("current_transactions"), F.sum(F.when(current, F.col("amount"))).alias("current_amount"),
        F.count_if(current & (F.col("first_posted") >= F.col("close"))).alias("late_transactions"),
        F.count_if(corrected).alias("corrected_transactions")))
