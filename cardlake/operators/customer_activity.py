"""Who buys, how often and since when: scores per customer and active customers per day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.ranking import values_at
from cardlake.operators.unusual import purchases
from cardlake.session import stage

SCORES = {"recency_score": "last_purchase", "frequency_score": "purchases", "amount_score": "total_amount"}


def customer_scores(cards: DataFrame, tx: DataFrame, best: int = 5) -> DataFrame:
    """Scores from 1 to ``best`` of each buying customer for recency, frequency and amount.

    A score tells in which of ``best`` equal parts of all customers a value begins, so equal values score equally. Each
    transaction id counts once, by its latest posting. Purchases are summed per card before they meet the card's
    customer. The scores need only ``best`` - 1 border values per measure, which are exact.
    """
    per_card = purchases(tx).groupBy("card_id").agg(
        F.max("tx_date").alias("last"), F.count("*").alias("n"), F.sum("amount").alias("amount"))
    customers = stage(per_card.join(cards.select("card_id", "customer_id"), "card_id").groupBy("customer_id").agg(
        F.max("last").alias("last_purchase"), F.sum("n").alias("purchases"), F.round(F.sum("amount"), 2).alias("total_amount")),
        "buyers")
    everyone = customers.count()
    # a value has at least k parts of all customers below it if it exceeds the last value of the k-th part
    places = [-(-k * everyone // best) for k in range(1, best)] if everyone else []
    for score, measure in SCORES.items():
        above = [(F.col(measure) > F.lit(border)).cast("int") for border in values_at(customers, measure, places)]
        customers = customers.withColumn(score, reduce(lambda a, b: a + b, above, F.lit(1)))
    return customers


def active_customers(customers: DataFrame, cards: DataFrame, tx: DataFrame, days: int = 30) -> DataFrame:
    """(segment, day, active_customers, newly_active): customers with a transaction in the last ``days`` days.

    The days on which a customer is active form periods. Only the first day of each and the day after its last are
    counted, per segment, and added up along the days; no row is repeated for the days that it covers.
    """
    latest = tx.agg(F.max("tx_date")).first()[0]
    people = customers.select("customer_id", "segment").distinct()
    used = (tx.where("card_id IS NOT NULL").select("card_id", "tx_date").distinct()
            .join(cards.select("card_id", "customer_id"), "card_id").select("customer_id", "tx_date").distinct()
            .join(people, "customer_id"))
    own = Window.partitionBy("segment", "customer_id").orderBy("tx_date")
    before, after = F.lag("tx_date").over(own), F.lead("tx_date").over(own)
    periods = used.select("segment", "tx_date",
                          (before.isNull() | (F.datediff("tx_date", before) > days)).cast("int").alias("starts"),
                          (after.isNull() | (F.datediff(after, "tx_date") > days)).cast("int").alias("ends"))
    changes = F.array(F.struct(F.col("tx_date").alias("day"), F.col("starts").alias("change"), F.col("starts").alias("new")),
                      F.struct(F.date_add("tx_date", days).alias("day"), (-F.col("ends")).alias("change"), F.lit(0).alias("new")))
    daily = (periods.select("segment", F.inline(changes)).where((F.col("change") != 0) & (F.col("day") <= F.lit(latest)))
             .groupBy("segment", "day").agg(F.sum("change").alias("change"), F.sum("new").alias("new")))
    along = Window.partitionBy("segment").orderBy("day")
    steps = daily.select("segment", "day", "new", F.sum("change").over(along).alias("active_customers"),
                         F.coalesce(F.date_sub(F.lead("day").over(along), 1), F.lit(latest)).alias("until"))
    return (steps.where("active_customers > 0")
            .select("segment", F.explode(F.sequence("day", "until")).alias("on"), "active_customers", "day", "new")
            .select("segment", F.col("on").alias("day"), "active_customers",
                    F.when(F.col("on") == F.col("day"), F.col("new")).otherwise(0).alias("newly_active")))
