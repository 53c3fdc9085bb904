"""Cases the sample data never triggers: duplicates, orphans, unmapped codes, ties, rules.

All rows, including the deliberately defective feed rows, are made up for the tests.
"""

from datetime import date

import pytest

from cardlake.operators import analytics as A
from cardlake.operators import integration as I
from cardlake.operators import quality as Q
from cardlake.operators.lookups import RepeatedLookupKey
from tests import sample_data as S

AS_OF = date(2026, 6, 17)
CUST = "customer_id long, full_name string, segment string, register_date date"
CARD = "card_id long, customer_id long, card_type string, status string"
TX = "tx_id long, card_id long, amount double, tx_date date"
RAW = "tx_id long, card_id string, amount double, tx_date string, extra_column string"


def test_two_blocked_cards_give_two_rows(spark):
    cu = spark.createDataFrame([(1, "Ana", "Gold", None)], CUST)
    ca = spark.createDataFrame([(10, 1, "Visa", "Blocked"), (11, 1, "Visa", "Blocked"), (12, 1, "Visa", "blocked")], CARD)
    assert A.blocked_card_holders(cu, ca).count() == 2


def test_same_name_is_one_group(spark):
    cu = spark.createDataFrame([(1, "Ana", "Gold", None), (2, "Ana", "Gold", None)], CUST)
    ca = spark.createDataFrame([(10, 1, "Visa", "Active"), (20, 2, "Visa", "Active")], CARD)
    tx = spark.createDataFrame([(i, 10 if i < 3 else 20, 10.0 * i, None) for i in range(1, 6)], TX)
    assert [tuple(r) for r in A.average_spend(cu, ca, tx, more_than=3).collect()] == [("Ana", 30.0)]


def test_percentile_ties_and_all_null(spark):
    tx = spark.createDataFrame([(i, 1, 5.0, None) for i in range(10)], TX)
    assert A.high_value_transactions(tx).count() == 0
    nulls = spark.createDataFrame([(1, 1, None, None), (2, 1, None, None)], TX)
    assert A.high_value_transactions(nulls).count() == 0
    assert A.amount_percentile(nulls).first()["amount_percentile"] is None


def test_unknown_and_null_cards_are_orphans_and_stay_enriched(spark):
    from cardlake.plans.warehouse import enriched
    cu = spark.createDataFrame([(1, "Ana", "Gold", None)], CUST)
    ca = spark.createDataFrame([(10, 1, "Visa", "Active")], CARD)
    tx = spark.createDataFrame([(1, 10, 1.0, None), (2, 99, 2.0, None), (3, None, 3.0, None)], TX)
    assert sorted(r["tx_id"] for r in A.orphan_transactions(tx, ca).collect()) == [2, 3]
    bi = enriched(cu, ca, tx)
    assert bi.count() == 3 and bi.where("segment IS NULL").count() == 2


def test_unmapped_and_unpriced_codes_keep_rows(spark):
    fa = S.feed_a(spark, [("A1", 1, "APLT", "ACT"), ("A2", 2, "B-GOLD", "ENABLED")])
    fb = S.feed_b(spark, [("B1", 3, "B-GOLD", "ENABLED")])
    rates = S.rates(spark, [r for r in S.RATES if r[1] != "B-GOLD"])
    master = I.card_master(fa, fb, S.crosswalk(spark), rates).orderBy("card_id").collect()
    assert [(r["card_id"], r["card_type"], r["status"]) for r in master] == [
        ("A1", None, "ACTIVE"), ("A2", None, None), ("B1", "GOLD", "ACTIVE")]
    assert all(r["monthly_total_cost"] is None for r in master)
    assert I.unpriced_cards(fa, fb, rates).count() == 3


def test_repeated_lookup_keys_are_rejected(spark):
    with pytest.raises(RepeatedLookupKey):
        I.checked_crosswalk(S.crosswalk(spark, S.CROSSWALK + [("card_type", "AGLD", None, "SILVER", None)]))
    with pytest.raises(RepeatedLookupKey):
        I.checked_rates(S.rates(spark, S.RATES + [S.RATES[0]]))
    # a null code is not a key: two processors without a code for one value are fine
    I.checked_crosswalk(S.crosswalk(spark, S.CROSSWALK + [("status", None, "LOST", "BLOCKED", None)]))


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None, 1.0, None, None)] * 3 + [(2, "A", float("nan"), "x", None)] * 2, RAW)
    assert Q.duplicate_rows(df).first()[0] == 3
    assert Q.duplicate_keys(df).first()[0] == 3


def _flags(spark, rows):
    feed = S.feed_a(spark, [("A1", 1, "AGLD", "ACT")])
    keys = Q.key_universe(feed, S.feed_b(spark, []))
    return Q.flag_rows(spark.createDataFrame(rows, RAW), keys, AS_OF)


def test_cleaning_rules(spark):
    rows = [
        (1, "A1", 10.0, "2024-01-01", None),   # valid
        (1, "A1", 10.0, "2024-01-01", None),   # identical copy: kept too
        (2, "X1", 10.0, "2024-01-01", None),   # unknown card only
        (3, "A1", -1.0, "2024-01-01", None),   # negative only
        (4, "A1", 0.0, "2024-01-01", None),    # zero: not negative, still dropped
        (5, "A1", 10.0, "2026-06-17", None),   # as_of itself is not future
        (6, "A1", 10.0, "2024-02-30", None),   # not a calendar date
        (7, "A1", 10.0, "01/02/2024", None),   # other format
        (8, "a1", 10.0, "2024-01-01", None),   # case matters
        (9, " A1", 10.0, "2024-01-01", None),  # blanks matter
        (10, "A1", float("nan"), "2024-01-01", None),  # NaN is missing
    ]
    flagged = _flags(spark, rows)
    kept = sorted(r["tx_id"] for r in Q.clean_rows(flagged).collect())
    assert kept == [1, 1, 5]
    assert Q.negative_values(spark.createDataFrame(rows, RAW)).count() == 1
    report = {r["metric"]: r["value"] for r in Q.quality_report(flagged, flagged.columns[:5]).collect()}
    assert report["negative_amounts"] == 1 and report["nulls:amount"] == 1


def test_premium_needs_two_active_cards(spark):
    cu = spark.createDataFrame([(1, "Ana", "Gold", None), (2, "Bea", "Gold", None), (3, "Cy", "gold", None)], CUST)
    ca = spark.createDataFrame([(10, 1, "V", "Active"), (20, 2, "V", "Active"), (21, 2, "V", "Active"),
                                (30, 3, "V", "Active"), (31, 3, "V", "Active"), (11, 1, "V", "Active ")], CARD)
    assert [r["customer_id"] for r in A.premium_customers(cu, ca).collect()] == [2]


def test_empty_feed_report(spark):
    empty = spark.createDataFrame([], RAW)
    keys = Q.key_universe(S.feed_a(spark), S.feed_b(spark))
    report = {r["metric"]: (r["value"], list(r["items"])) for r in
              Q.quality_report(Q.flag_rows(empty, keys, AS_OF), empty.columns).collect()}
    assert report["duplicate_rows"] == (0, []) and report["future_dates"] == (0, [])
    assert report["invalid_cards"] == (0, []) and report["negative_amounts"] == (0, [])
    assert not any(k.startswith("nulls:") for k in report)


def test_preview_is_bounded_and_repeatable_when_ordered(spark):
    tx = spark.createDataFrame([(i, 1, float(i), None) for i in range(20)], TX)
    assert A.preview(tx, 5).count() == 5
    assert A.preview(spark.createDataFrame([], TX), 5).count() == 0
    assert [r["tx_id"] for r in A.preview(tx, 3, order_by="tx_id").collect()] == [0, 1, 2]


def test_customer_view_keeps_customers_without_activity(spark):
    cu = spark.createDataFrame([(1, "Ana", "Gold", None), (2, "Bea", None, None)], CUST)
    ca = spark.createDataFrame([(10, 1, "V", "Active"), (11, 1, "V", "Blocked"), (30, 9, "V", "Active")], CARD)
    tx = spark.createDataFrame([(1, 10, 5.0, None), (2, 10, None, None), (3, 30, 7.0, None)], TX)
    costs = spark.createDataFrame([(1, 46.5)], "customer_id long, total_monthly_cost double")
    held = spark.createDataFrame([(1, 2)], "customer_id long, processor_cards long")
    got = {r["customer_id"]: tuple(r)[3:] for r in A.customer_360(cu, ca, tx, costs, held).collect()}
    assert got == {1: (2, 2, 5.0, 2, 46.5), 2: (0, 0, None, 0, None)}


def test_status_changes_ignore_exact_resends(spark):
    fa = S.feed_a(spark, [("A1", 1, "AGLD", "ACT"), ("A1", 1, "AGLD", "ACT"),
                          ("A2", 2, "AGLD", "ACT"), ("A2", 2, "AGLD", "BLK"), ("A2", 2, "AGLD", None)])
    fb = S.feed_b(spark, [("A1", 3, "B-GOLD", "DISABLED")])   # same text id at the other processor
    got = [tuple(r) for r in I.card_status_changes(fa, fb).collect()]
    assert got == [("A", "A2", ["ACT", "BLK"], 2)]
