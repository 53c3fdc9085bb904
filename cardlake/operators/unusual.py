"""Purchases far above what the same card usually spends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.versions import latest_per_key
from cardlake.session import stage


def purchases(tx: DataFrame) -> DataFrame:
    """The latest posting of each transaction id, if it names a card and has an amount above zero."""
    latest = latest_per_key(tx.select("tx_id", "card_id", "amount", "tx_date", "posted_at"))
    return latest.where("card_id IS NOT NULL AND amount > 0 AND NOT isnan(amount)").drop("posted_at")


def spending_limits(bought: DataFrame, days: int, min_history: int, deviations: float) -> DataFrame:
    """(card_id, tx_date, usual_amount, limit_amount) for each day on which a card with enough history buys.

    Only one row per card and day is looked back over, so a busy card costs no more than one that buys daily. Each day
    brings its count, mean and squared deviations from that mean. The deviation of the whole period is summed from
    these around the period's own mean, which keeps it accurate for large amounts; a plain sum of squares would not.
    """
    daily = bought.groupBy("card_id", "tx_date").agg(
        F.count("*").alias("n"), F.avg("amount").alias("mean"), (F.var_pop("amount") * F.count("*")).alias("squares"))
    before = Window.partitionBy("card_id").orderBy("day").rangeBetween(-days, -1)
    history = daily.withColumn("day", F.unix_date("tx_date")).select(
        "card_id", "tx_date", F.sum("n").over(before).alias("bought"),
        (F.sum(F.col("n") * F.col("mean")).over(before) / F.sum("n").over(before)).alias("usual_amount"),
        F.collect_list(F.struct("n", "mean", "squares")).over(before).alias("past")).where(F.col("bought") >= min_history)
    squares = F.aggregate("past", F.lit(0.0), lambda total, d: total + d["squares"]
                          + d["n"] * (d["mean"] - F.col("usual_amount")) * (d["mean"] - F.col("usual_amount")))
    return history.select("card_id", "tx_date", "usual_amount",
                          (F.col("usual_amount") + deviations * F.sqrt(squares / F.col("bought"))).alias("limit_amount"))


def unusual_transactions(tx: DataFrame, days: int = 90, min_history: int = 10, deviations: float = 3) -> DataFrame:
    """Purchases above the card's mean of the ``days`` days before by more than ``deviations`` standard deviations.

    Other purchases of the same day do not count, and a card needs ``min_history`` purchases in these days. Resent rows
    change nothing, and of a corrected transaction the latest posting counts. The limits are written before they meet the
    purchases, so that Spark can split a busy card and day.
    """
    bought = stage(purchases(tx), "purchases")
    limits = stage(spending_limits(bought, days, min_history, deviations), "limits")
    return (bought.join(limits, ["card_id", "tx_date"]).where(F.col("amount") > F.col("limit_amount"))
            .select("tx_id", "card_id", "tx_date", "amount", "usual_amount", "limit_amount"))
