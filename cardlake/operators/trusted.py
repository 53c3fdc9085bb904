"""Raw feed transactions that can be trusted exactly once, and why the others cannot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions import parse_iso_date

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def mended_rows(feed: DataFrame, keys: DataFrame, as_of: date) -> DataFrame:
    """The feed's rows with ``known_card`` and ``day`` after mending, ``was_mended``, and ``reason`` if a row is unusable.

    A card id that is not in ``keys`` (distinct, one column) is tried without blanks around it and in capitals, and a
    date may also be dd/MM/yyyy.
    """
    exact, tidy = keys.toDF("_exact"), keys.toDF("_tidy")
    day = F.regexp_replace("tx_date", r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    rows = (feed.withColumn("_card", F.translate(F.trim("card_id"), LOWER, UPPER))
            .join(exact, F.col("card_id") == F.col("_exact"), "left").join(tidy, F.col("_card") == F.col("_tidy"), "left"))
    fixed = rows.withColumns({
        "known_card": F.coalesce("_exact", "_tidy"), "day": parse_iso_date(day),
        "was_mended": F.col("_exact").isNull() | (day != F.col("tx_date"))}).drop("_card", "_exact", "_tidy")
    reason = (F.when(F.col("known_card").isNull(), "unknown card").when(F.col("day").isNull(), "no real date")
              .when(F.col("day") > F.lit(as_of), "future date")
              .when(F.col("amount").isNull() | F.isnan("amount") | (F.col("amount") <= 0), "no positive amount"))
    return fixed.withColumn("reason", reason)


def by_transaction(mended: DataFrame) -> DataFrame:
    """One row per transaction id with usable rows: their values and whether they ``agree``.

    Only the least and greatest values are kept on the way, so an id that was resent very often costs no more than others.
    """
    values = F.struct(F.col("known_card").alias("card_id"), "amount", F.col("day").alias("tx_date"))
    return (mended.where("reason IS NULL").groupBy("tx_id")
            .agg(F.min(values).alias("_low"), F.max(values).alias("_high"), F.bool_and("was_mended").alias("mended"))
            .select("tx_id", "_low.*", "mended", (F.col("_low") == F.col("_high")).alias("agree")))


def set_aside(mended: DataFrame, transactions: DataFrame) -> DataFrame:
    """The feed's unusable rows, and the usable ones that contradict another row of their id, with the ``reason``."""
    disputed = transactions.where("NOT agree").select("tx_id")
    contradictory = mended.where("reason IS NULL").join(disputed, "tx_id", "left_semi").withColumn("reason", F.lit("contradictory"))
    return mended.where("reason IS NOT NULL").unionByName(contradictory).drop("known_card", "day", "was_mended")
