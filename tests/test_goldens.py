"""Results worked out by hand for the made-up sample rows: reports, card master, quality report and cleaning."""

from datetime import date

import pytest

from cardlake.operators import analytics as A
from cardlake.operators import integration as I
from cardlake.operators import quality as Q
from cardlake.plans.warehouse import enriched
from tests import sample_data as S

AS_OF = date(2026, 6, 17)


@pytest.fixture(scope="module")
def t(spark):
    class Tables:
        customers = S.customers(spark)
        cards = S.cards(spark)
        tx = S.transactions(spark)
        feed_a = S.feed_a(spark)
        feed_b = S.feed_b(spark)
        crosswalk = S.crosswalk(spark)
        rates = S.rates(spark)
        dirty = S.dirty(spark)
    return Tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_customers_by_segment(t):
    assert rows(A.customers_by_segment(t.customers)) == [("Bronze", 1), ("Gold", 2), ("Silver", 1)]


def test_totals_by_card_type(t):
    assert sorted(rows(A.totals_by_card_type(t.cards, t.tx))) == [("Nexa", 3, 60.0), ("Orbe", 1, 100.0), ("Vantor", 3, 60.0)]


def test_blocked_card_holders(t):
    assert sorted(rows(A.blocked_card_holders(t.customers, t.cards))) == [
        ("Ada Norte", "Bronze", "Vantor", "Blocked"), ("Bruno Sur", "Silver", "Vantor", "Blocked")]


def test_average_spend_joins_customers_of_one_name(t):
    assert [r[:2] for r in rows(A.average_spend(t.customers, t.cards, t.tx))] == [("Ada Norte", 25.0)]


def test_amount_percentile_and_high_values(t):
    # of 5, 10, 15, 20, 30, 40, 60, 100 the rank is 6.3 steps from the first: 60 + 0.3 * 40
    assert rows(A.amount_percentile(t.tx)) == [(0.9, pytest.approx(72.0))]
    assert rows(A.high_value_transactions(t.tx)) == [(6, 100.0)]


def test_orphan_transactions(t):
    assert [r["tx_id"] for r in A.orphan_transactions(t.tx, t.cards).collect()] == [8]


def test_enriched_transactions(t):
    bi = enriched(t.customers, t.cards, t.tx.where("card_id != 599"))
    assert (bi.count(), bi.agg({"amount": "sum"}).first()[0]) == (7, 220.0)


def test_card_master_costs(t):
    master = I.card_master(t.feed_a, t.feed_b, t.crosswalk, t.rates)
    got = {r["card_id"]: (r["customer_id"], r["card_type"], r["status"], r["processor"], r["monthly_total_cost"])
           for r in master.collect()}
    assert got == {
        "A-1": (11, "GOLD", "ACTIVE", "A", pytest.approx(31.0)), "A-2": (12, "SILVER", "BLOCKED", "A", pytest.approx(37.0)),
        "A-3": (13, None, "ACTIVE", "A", None), "B-1": (11, "GOLD", "ACTIVE", "B", pytest.approx(20.0)),
        "B-2": (14, "BRONZE", None, "B", pytest.approx(64.5))}
    assert master.select("load_date", "load_timestamp").distinct().count() == 1


def test_quality_report(t):
    flagged = Q.flag_rows(t.dirty, Q.key_universe(t.feed_a, t.feed_b), AS_OF)
    report = {r["metric"]: (r["value"], list(r["items"])) for r in Q.quality_report(flagged, t.dirty.columns).collect()}
    assert report == {
        "nulls:card_id": (1, []), "nulls:amount": (1, []), "nulls:tx_date": (1, []), "nulls:extra_column": (6, []),
        "duplicate_rows": (0, []), "duplicate_tx_ids": (0, []), "future_dates": (1, ["6"]), "invalid_cards": (3, ["Z-9"]),
        "undocumented_columns": (1, ["extra_column"]), "negative_amounts": (2, ["2", "8"])}
    items = Q.report_items(flagged, t.dirty.columns).groupBy("metric").count().collect()
    assert {r["metric"]: r["count"] for r in items} == {"future_dates": 1, "negative_amounts": 2, "invalid_cards": 1,
                                                         "undocumented_columns": 1}


def test_clean_keeps_sound_rows(t):
    assert rows(Q.clean(t.dirty, Q.key_universe(t.feed_a, t.feed_b), AS_OF)) == [(1, "A-1", 10.0, date(2025, 1, 5))]


def test_codes_and_costs(t):
    assert sorted(rows(I.unmapped_codes(t.feed_a, t.feed_b, t.crosswalk))) == [("A", "card_type", "APLT", 1), ("B", "status", "LOST", 1)]
    master = I.card_master(t.feed_a, t.feed_b, t.crosswalk, t.rates)
    assert {r[:3]: r[3:] for r in rows(I.cost_by_tier(master))} == {
        ("A", "GOLD", "ACTIVE"): (1, 1, 31.0), ("A", "SILVER", "BLOCKED"): (1, 1, 37.0), ("A", None, "ACTIVE"): (1, 0, None),
        ("B", "GOLD", "ACTIVE"): (1, 1, 20.0), ("B", "BRONZE", None): (1, 1, 64.5)}
    assert {r[0]: r[1:] for r in rows(I.segment_card_costs(master, t.customers))} == {
        "Gold": (3, 2, 25.5), "Silver": (1, 1, 37.0), "Bronze": (1, 1, 64.5)}


def test_card_master_history_keeps_each_load(t, spark, scratch):
    from datetime import datetime, timezone
    from cardlake.plans.cards import append_card_master
    day1, day2 = datetime(2026, 6, 1, 8, tzinfo=timezone.utc), datetime(2026, 6, 2, 8, tzinfo=timezone.utc)
    for loaded_at in (day1, day2, day2):   # the same-day rerun replaces that day only
        append_card_master(I.card_master(t.feed_a, t.feed_b, t.crosswalk, t.rates, loaded_at), scratch + "/h")
    counts = {r["load_date"]: r["count"] for r in spark.read.parquet(scratch + "/h").groupBy("load_date").count().collect()}
    assert counts == {day1.date(): 5, day2.date(): 5}
