"""The issuer's cards against the cards at the processors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ["issuer_cards", "processor_cards", "issuer_only", "processor_only"]


def feed_reconciliation(cards: DataFrame, feed_a: DataFrame, feed_b: DataFrame, links: DataFrame) -> DataFrame:
    """Per customer the distinct cards on each side, and how many of them have no counterpart on the other.

    Two cards are counterparts if a link pairs their ids and both belong to the same customer; a card may have several.
    A processor card belongs to every customer that its feed rows name. Processor cards without a customer form one row.

    A card with counterparts counts one less in the column of those without. So the counts of both sides are summed
    per customer and only then meet, and no side must hold all customers.
    """
    issued = cards.select("customer_id", "card_id").distinct()
    held = (feed_a.select("customer_id", F.col("card_id_a").alias("processor_card_id"))
            .union(feed_b.select("customer_id", "card_id_b")).distinct())
    pairs = links.select("card_id", "processor_card_id").distinct().join(issued, "card_id").join(held, ["processor_card_id", "customer_id"])

    def counted(rows: DataFrame, **signs: int) -> DataFrame:
        return rows.groupBy("customer_id").agg(*[(F.count("*") * signs.get(c, 0)).alias(c) for c in COUNTS])

    parts = [counted(issued, issuer_cards=1, issuer_only=1), counted(held, processor_cards=1, processor_only=1),
             counted(pairs.select("customer_id", "card_id").distinct(), issuer_only=-1),
             counted(pairs.select("customer_id", "processor_card_id").distinct(), processor_only=-1)]
    return reduce(DataFrame.union, parts).groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
