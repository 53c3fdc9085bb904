"""Unusual purchases, invented ids, card reconciliation and cohorts over rows made up for the tests."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cardlake.operators import analytics as A
from cardlake.operators.pseudonyms import pseudonym, shareable_transactions
from cardlake.operators.reconciliation import feed_reconciliation
from cardlake.operators.unusual import unusual_transactions
from tests import sample_data as S

POSTED = "tx_id long, card_id long, amount double, tx_date date, posted_at timestamp"


def test_unusual_purchases_of_large_amounts(spark):
    """Amounts of billions that differ by cents, beside a search over every purchase's own history."""
    random, start, posted = np.random.default_rng(6), date(2025, 1, 1), datetime(2025, 9, 1)
    bought = [(i, 1 + i % 3 // 2, 4e9 + round(float(random.normal()), 2), start + timedelta(int(random.integers(200)))) for i in range(400)]
    tx = [(*r, posted) for r in bought]
    tx += [(0, 1, 9e9, start, posted - timedelta(1)), tx[5], (900, None, 9e9, start, posted), (901, 1, None, start, posted),
           (902, 1, float("nan"), start + timedelta(150), posted), (903, 1, -5.0, start + timedelta(150), posted)]
    want = {}
    for tx_id, card, amount, day in bought:
        past = [a for _, c, a, d in bought if c == card and day - timedelta(30) <= d < day]
        if len(past) >= 10 and amount > np.mean(past) + 2 * np.std(past):
            want[tx_id] = np.mean(past) + 2 * np.std(past) - 4e9
    got = unusual_transactions(spark.createDataFrame(tx, POSTED), days=30, min_history=10, deviations=2).collect()
    assert {r["tx_id"]: r["limit_amount"] - 4e9 for r in got} == pytest.approx(want, abs=1e-4)
    assert len(want) > 5
    assert unusual_transactions(spark.createDataFrame([], POSTED)).count() == 0


def test_pseudonyms_are_one_to_one(spark):
    edges = [0, 1, 2**31 - 1, 2**31, 2**32 - 1, 2**32, 2**62, 2**63 - 1, -1, -2**63, None]
    ids = spark.range(20_000).union(spark.createDataFrame([(e,) for e in edges], "id long")).distinct()
    new = {r[0]: r[1:] for r in ids.select("id", pseudonym("id", "a", "card"), pseudonym("id", "b", "card"), pseudonym("id", "a", "customer")).collect()}
    assert new.pop(None) == (None, None, None)
    for place in range(3):
        assert len({n[place] for n in new.values()}) == len(new)
        assert all(n[place] != i and (n[place] < 0) == (i < 0) for i, n in new.items())
    assert all(len(set(n)) == 3 for n in new.values())
    with pytest.raises(ValueError):
        pseudonym("id", "", "card")


def test_shared_transactions(spark):
    tx = S.transactions(spark).union(spark.createDataFrame([(1, None, None, None)], "a long, b long, c double, d date"))
    got = shareable_transactions(tx, S.cards(spark), S.customers(spark), "made up").collect()
    again = shareable_transactions(tx, S.cards(spark), S.customers(spark), "made up").collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == 9
    by_amount = {r["amount"]: r for r in got}
    assert by_amount[10.0]["customer_id"] == by_amount[30.0]["customer_id"] != by_amount[5.0]["customer_id"]
    assert by_amount[10.0]["tx_id"] == by_amount[None]["tx_id"]
    assert by_amount[10.0]["full_name"] == f"Cliente {by_amount[10.0]['customer_id']}"
    assert (by_amount[10.0]["segment"], by_amount[10.0]["card_type"]) == ("Gold", "Nexa")
    assert by_amount[60.0]["card_id"] is not None and by_amount[60.0]["customer_id"] is None and by_amount[60.0]["full_name"] is None


def test_reconciliation(spark):
    feed_a = S.feed_a(spark, [*S.FEED_A, S.FEED_A[0], ("A-9", None, None, None), ("A-2", 13, None, None)])
    links = spark.createDataFrame([(501, "A-1"), (501, "A-1"), (501, "B-1"), (503, "A-1"), (504, "A-2"), (504, None), (505, "X-1")],
                                  "card_id long, processor_card_id string")
    got = {r[0]: tuple(r)[1:] for r in feed_reconciliation(S.cards(spark), feed_a, S.feed_b(spark), links).collect()}
    #              issuer cards, processor cards, issuer only, processor only
    assert got == {11: (2, 2, 1, 0), 12: (1, 1, 1, 1), 13: (1, 2, 0, 1), 14: (1, 1, 1, 1), None: (0, 1, 0, 1)}


def test_cohorts(spark):
    customers = S.customers(spark).union(spark.createDataFrame([(15, None, None, date(2020, 5, 31)), (16, None, None, None)], "a long, b string, c string, d date"))
    cards = S.cards(spark).union(spark.createDataFrame([(506, 16, None, None)], "a long, b long, c string, d string"))
    tx = S.transactions(spark).union(spark.createDataFrame([(9, 506, None, date(2025, 3, 5))], "a long, b long, c double, d date"))
    got = {(r[0], r[1]): tuple(r)[2:] for r in A.cohort_activity(customers, cards, tx).collect()}
    march, april, may = date(2025, 3, 1), date(2025, 4, 1), date(2025, 5, 1)
    assert got == {
        (date(2020, 5, 1), march): (2, 1, 2, 30.0), (date(2020, 5, 1), april): (2, 1, 1, 30.0), (date(2021, 6, 1), march): (1, 1, 1, 5.0),
        (date(2021, 6, 1), may): (1, 1, 1, 15.0), (date(2022, 7, 1), march): (1, 1, 1, 100.0), (date(2023, 8, 1), april): (1, 1, 1, 40.0),
        (None, march): (1, 1, 1, None)}
