"""A third of all rows on one card: results stay whole and equal to a direct computation.

Broadcast joins are switched off and skew thresholds lowered, so the sort-merge
joins are planned and their skewed partitions are split at run time. The rows are
made up for the test.
"""

import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from cardlake.operators import analytics as A
from cardlake.operators import quality as Q
from cardlake.plans.warehouse import enriched

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def skewed(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    rng = random.Random(5)
    cards = [(c, c % 40, ["Nexa", "Orbe", None][c % 3], "Active") for c in range(200)]
    customers = [(c, f"name {c % 25}", ["Gold", "Silver", None][c % 3], None) for c in range(39)]
    tx = []
    for i in range(6000):
        card = 7 if i % 3 == 0 else (None if i % 50 == 1 else rng.randrange(230))
        tx.append((i, card, round(rng.uniform(-20, 300), 2) if i % 97 else None, date(2024, 1 + i % 12, 1)))
    frames = (spark.createDataFrame(cards, "card_id long, customer_id long, card_type string, status string"),
              spark.createDataFrame(customers, "customer_id long, full_name string, segment string, register_date date"),
              spark.createDataFrame(tx, "tx_id long, card_id long, amount double, tx_date date").repartition(8),
              cards, customers, tx)
    yield frames
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_kpis_with_a_hot_card(skewed):
    cards_df, customers_df, tx_df, cards, customers, tx = skewed
    card = {c[0]: c for c in cards}
    cust = {c[0]: c for c in customers}
    want = defaultdict(lambda: [0, 0.0])
    for _, card_id, amount, _ in tx:
        c = card.get(card_id)
        segment = cust[c[1]][2] if c and c[1] in cust else None
        key = (segment, c[2] if c else None)
        want[key][0] += 1
        want[key][1] += amount or 0.0
    got = {(r[0], r[1]): [r[2], r[3] or 0.0] for r in A.segment_card_type_kpis(customers_df, cards_df, tx_df).collect()}
    assert set(got) == set(want)
    for key, (n, total) in want.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(total)


def test_row_level_join_with_a_hot_card_keeps_every_row(skewed):
    cards_df, customers_df, tx_df, cards, customers, tx = skewed
    bi = enriched(customers_df, cards_df, tx_df.withColumn("posted_at", tx_df["tx_date"].cast("timestamp")))
    assert bi.count() == len(tx)
    by_card = Counter(r["card_id"] for r in bi.collect())
    assert by_card[7] == sum(1 for t in tx if t[1] == 7)
    plan = bi._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_membership_with_hot_and_null_keys(skewed, spark):
    cards_df, _, tx_df, cards, _, tx = skewed
    raw = tx_df.selectExpr("tx_id", "CAST(card_id AS STRING) AS card_id", "amount", "CAST(tx_date AS STRING) AS tx_date")
    keys = cards_df.selectExpr("CAST(card_id AS STRING) AS card_id")
    known = {str(c[0]) for c in cards}
    kept = Q.keep_known(raw, keys).count()
    dropped = Q.unknown_keys(raw, keys).count()
    assert kept == sum(1 for t in tx if t[1] is not None and str(t[1]) in known)
    assert kept + dropped == len(tx)


def test_the_partition_of_a_hot_key_is_split_in_membership_joins(skewed):
    cards_df, _, tx_df, _, _, _ = skewed
    raw = tx_df.selectExpr("tx_id", "CAST(card_id AS STRING) AS card_id", "amount", "CAST(tx_date AS STRING) AS tx_date")
    feed = cards_df.selectExpr("CAST(card_id AS STRING) AS card_id")
    keys = Q.card_keys(feed, feed, "card_id", "card_id")
    for joined in (Q.keep_known(raw, keys), Q.unknown_keys(raw, keys), Q.flag_rows(raw, keys)):
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
