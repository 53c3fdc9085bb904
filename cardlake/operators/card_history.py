"""What the delivered processor files say about a card over time.

A listing is what a card's last row in the files of one date says. Listings are reduced with map-side combining, so a
card that a file repeats many times costs one row a date afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import monthly_cost, parse_iso_date
from cardlake.operators import integration as I
from cardlake.session import stage

CARD = ("processor", "card_id")


def listings(versions: DataFrame, card: Sequence[str] = CARD) -> DataFrame:
    """One row per card and delivery date: the row with the greatest ``feed_row_id``."""
    rest = [c for c in versions.columns if c not in (*card, "feed_date", "feed_row_id")]
    last = versions.groupBy(*card, "feed_date").agg(F.max(F.struct("feed_row_id", *rest)).alias("_last"))
    return last.select(*card, "feed_date", "_last.*")


def status_periods(versions: DataFrame, crosswalk: DataFrame, status: str) -> DataFrame:
    """(card_id, processor, status_raw, feed_date, until): when a card was listed with a standard status.

    A listing holds from its date to the day before the card's next one; ``until`` is that next date, null for the last.
    """
    listed = listings(versions.select("card_id", "feed_date", "feed_row_id", "processor", "status_raw"), ["card_id"])
    following = F.lead("feed_date").over(Window.partitionBy("card_id").orderBy("feed_date"))
    standard = I.standardize(listed.withColumn("until", following), I.checked_crosswalk(crosswalk), {"status": "status_raw"})
    return standard.where(F.col("status") == status).select("card_id", "processor", "status_raw", "feed_date", "until")


def transactions_with_status(feed: DataFrame, versions: DataFrame, crosswalk: DataFrame, status: str = "BLOCKED") -> DataFrame:
    """Raw feed rows dated when the processor had their card listed with ``status``, with that listing.

    Each row meets the listing that was current on its date, whatever later files say; rows without a real date, with an
    unknown card or dated before its first listing drop out. The periods are written first: then only an exchange
    stands before the join, and Spark splits the partition of a busy card. A row is compared with all periods of this
    one status that its card has, which are few.
    """
    periods = stage(status_periods(versions, crosswalk, status), "periods")
    rows = feed.select("tx_id", "card_id", "amount", parse_iso_date("tx_date").alias("tx_date")).where("tx_date IS NOT NULL")
    current = (F.col("tx_date") >= F.col("feed_date")) & (F.col("until").isNull() | (F.col("tx_date") < F.col("until")))
    return (rows.join(periods.withColumnRenamed("card_id", "_card"), (F.col("card_id") == F.col("_card")) & current)
            .select("tx_id", "card_id", "amount", "tx_date", "processor", "status_raw", "feed_date"))


def status_changes(versions: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(processor, card_id, old_date, new_date, old_status, new_status): cards whose standard status changed between listings.

    Each listing is compared with the card's one before it, even if files without the card lie between. A status that
    the crosswalk does not know is null, which differs from any known one but not from another unknown one.
    """
    listed = listings(versions.select(*CARD, "feed_date", "feed_row_id", "status_raw"))
    standard = I.standardize(listed, I.checked_crosswalk(crosswalk), {"status": "status_raw"})
    before = Window.partitionBy(*CARD).orderBy("feed_date")
    pairs = standard.select(
        *CARD, F.lag("feed_date").over(before).alias("old_date"), F.col("feed_date").alias("new_date"),
        F.lag("status").over(before).alias("old_status"), F.col("status").alias("new_status"))
    return pairs.where(F.col("old_date").isNotNull() & ~F.col("old_status").eqNullSafe(F.col("new_status")))


def validity_periods(versions: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(processor, card_id, customer_id, card_type, status, valid_from, valid_to): when a card stayed as it was listed.

    A period holds as long as each file of the processor lists the card with the same customer and standard codes;
    ``valid_to`` is the date of the first file that does not, and null for the cards of the last file. The processor's dates
    are numbered first, so that a file without the card shows as a gap.
    """
    listed = listings(versions.select(*CARD, "feed_date", "feed_row_id", "customer_id", "card_type_raw", "status_raw"))
    by_date = Window.partitionBy("processor").orderBy("feed_date")
    files = versions.select("processor", "feed_date").distinct().select(
        "processor", "feed_date", F.row_number().over(by_date).alias("_file"), F.lead("feed_date").over(by_date).alias("_next"))
    state = ["customer_id", "card_type", "status"]
    standard = I.standardize(listed, I.checked_crosswalk(crosswalk)).join(files, ["processor", "feed_date"])
    own = Window.partitionBy(*CARD).orderBy("feed_date")
    same = F.lag("_file").over(own) == F.col("_file") - 1
    for c in state:
        same = same & F.lag(c).over(own).eqNullSafe(F.col(c))
    numbered = (standard.withColumn("_new", F.when(same, 0).otherwise(1))
                .withColumn("_period", F.sum("_new").over(own)))
    return (numbered.groupBy(*CARD, "_period", *state)
            .agg(F.min("feed_date").alias("valid_from"), F.max_by("_next", "feed_date").alias("valid_to"))
            .drop("_period"))


MASTER_COLUMNS = ["processor", "card_id", "customer_id", "card_type", "status", "monthly_total_cost", "feed_date"]


def newest_listings(versions: DataFrame) -> DataFrame:
    """One row per card: the row of its latest file, and of that the one with the greatest ``feed_row_id``.

    This is a plain maximum, so the order in which rows arrive does not matter and repeated rows change nothing.
    """
    rest = ["customer_id", "card_type_raw", "status_raw"]
    newest = F.max(F.struct("feed_date", "feed_row_id", *rest)).alias("newest")
    return versions.groupBy(*CARD).agg(newest).select(*CARD, "newest.*")


def current_master(newest: DataFrame, codes: DataFrame, rates: DataFrame) -> DataFrame:
    """The columns of the master and ``feed_row_id`` for the newest listing of each card; ``codes`` and ``rates`` are checked lookups."""
    priced = I.attach_rates(I.standardize(newest, codes), rates)
    return priced.withColumn("monthly_total_cost", monthly_cost()).select(*MASTER_COLUMNS, "feed_row_id")
