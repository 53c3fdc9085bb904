"""Tables that can be shared outside: ids replaced one to one by invented ones, without a lookup table.

An id is shuffled by a Feistel network with keyed hashes, moved on by one, and shuffled back. Each step is one to
one, so no two ids collide; moving on by one leaves no id in place, so neither does the whole. Without the secret the
new ids look random. Every row is computed by itself, at any size.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values of the two halves of an id of 63 bits, and how often each half is changed by a hash of the other one.
HALVES = (1 << 31, 1 << 32)
ROUNDS = 2


def pseudonym(column: str | Column, secret: str, purpose: str) -> Column:
    """A new id for each id, one to one and never the same; null stays null.

    ``purpose`` names what the ids stand for: equal numbers for different things get different new ids. Ids from 0
    stay at 0 or above, negative ones stay negative.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    given = F.col(column) if isinstance(column, str) else column
    keys = [hmac.digest(secret.encode(), f"{purpose}:{i}".encode(), "sha256").hex() for i in range(2 * ROUNDS)]
    rounds = [F.struct(F.lit(key).alias("key"), F.lit(HALVES[i % 2]).alias("size")) for i, key in enumerate(keys)]

    def hashed(key: Column, half: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat(key, half.cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("long")

    def pair(a: Column, b: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"))

    def there(state: Column, step: Column) -> Column:
        return pair(state["b"], F.pmod(state["a"] + hashed(step["key"], state["b"]), step["size"]))

    def back(state: Column, step: Column) -> Column:
        return pair(F.pmod(state["b"] - hashed(step["key"], state["a"]), step["size"]), state["a"])

    def moved(state: Column) -> Column:
        # the next number, from the last one to 0
        full = state["b"] == HALVES[1] - 1
        return pair(F.when(full, F.pmod(state["a"] + 1, F.lit(HALVES[0]))).otherwise(state["a"]), F.when(full, F.lit(0)).otherwise(state["b"] + 1))

    positive = F.when(given < 0, -1 - given).otherwise(given).cast("long")
    halves = pair(F.shiftright(positive, 32), positive.bitwiseAND(F.lit(HALVES[1] - 1)))
    mixed = F.aggregate(F.array(*rounds), halves, there, moved)
    new = F.aggregate(F.array(*rounds[::-1]), mixed, back, lambda s: F.shiftleft(s["a"], 32).bitwiseOR(s["b"]))
    return F.when(given.isNotNull(), F.when(given < 0, -1 - new).otherwise(new))


def shareable_transactions(tx: DataFrame, cards: DataFrame, customers: DataFrame, secret: str) -> DataFrame:
    """One row per transaction with its card type and customer segment, but new ids and no names.

    The same secret gives the same new ids in every run, another secret others. Transactions without a known card keep
    a new card id and have nulls for what is unknown.
    """
    owners = customers.select("customer_id", "segment")
    known = cards.select("card_id", "customer_id", "card_type").join(owners, "customer_id", "left").withColumn(
        "customer_id", pseudonym("customer_id", secret, "customer"))
    rows = tx.select("tx_id", "tx_date", "card_id", "amount").join(known, "card_id", "left")
    return rows.select(
        pseudonym("tx_id", secret, "transaction").alias("tx_id"), "tx_date", "customer_id",
        F.concat(F.lit("Cliente "), F.col("customer_id").cast("string")).alias("full_name"), "segment",
        pseudonym("card_id", secret, "card").alias("card_id"), "card_type", "amount")
