"""Customer scores, active days, restated months, trusted rows and card periods on rows made up for the tests."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from cardlake import session
from cardlake.operators import card_history, customer_activity, restatements, trusted
from cardlake.operators.ranking import values_at, with_weight_below
from cardlake.plans import customers, reports
from tests import sample_data as S
from tests.test_card_history import rows, versions

TX = "tx_id long, card_id long, amount double, tx_date date, posted_at timestamp"


def at(month, day, hour=12):
    return datetime(2025, month, day, hour, tzinfo=timezone.utc)


def test_ranks_over_ranges(spark):
    values = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v"), (F.col("id") % 3 + 1).alias("w"))
    got = {r["v"]: r["below"] for r in with_weight_below(values, "v", "w").collect()}
    total = 0
    for r in sorted(values.collect()):
        assert got[r["v"]] == total
        total += r["w"]
    # two thirds of the rows hold one value
    many = spark.range(300).select(F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id")).alias("v"))
    order = sorted(r["v"] for r in many.collect())
    assert values_at(many, "v", [1, 2, 150, 300]) == [order[i - 1] for i in (1, 2, 150, 300)]
    assert values_at(many, "v", []) == []


def test_customer_scores(spark):
    cards = spark.createDataFrame([(c, c + 100) for c in range(1, 11)], "card_id long, customer_id long")
    tx = spark.createDataFrame(
        [(c, c, 10.0 * c, date(2025, 1, min(c, 6)), at(2, 1)) for c in range(1, 11)]
        + [(1, 1, 10.0, date(2025, 1, 1), at(2, 1)), (20, 1, -5.0, date(2025, 3, 1), at(3, 2)), (21, None, 5.0, date(2025, 3, 1), at(3, 2)),
           (22, 99, 5.0, date(2025, 3, 1), at(3, 2)), (23, 1, float("nan"), date(2025, 3, 1), at(3, 2))], TX)
    got = {r["customer_id"] - 100: r for r in customer_activity.customer_scores(cards, tx).collect()}
    assert [got[c]["amount_score"] for c in range(1, 11)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert [got[c]["recency_score"] for c in range(1, 11)] == [1, 1, 2, 2, 3, 3, 3, 3, 3, 3]
    assert {r["frequency_score"] for r in got.values()} == {1}
    assert customer_activity.customer_scores(cards, tx.limit(0)).collect() == []


def test_active_customers(spark):
    people = spark.createDataFrame([(1, "Gold"), (2, "Gold"), (3, None)], "customer_id long, segment string")
    cards = spark.createDataFrame([(10, 1), (11, 1), (20, 2), (30, 3)], "card_id long, customer_id long")
    days = [(10, 1), (11, 3), (10, 6), (20, 2), (20, 2), (30, 8), (None, 9), (77, 9)]
    tx = spark.createDataFrame([(i, c, None, date(2025, 1, d), at(2, 1)) for i, (c, d) in enumerate(days)], TX)
    got = rows(customer_activity.active_customers(people, cards, tx, days=2).withColumn("day", F.dayofmonth("day")))
    # customer 1 is active on days 1 to 4, 6 and 7; the last day of the table is the 9th
    assert got == sorted([("Gold", 1, 1, 1), ("Gold", 2, 2, 1), ("Gold", 3, 2, 0), ("Gold", 4, 1, 0), ("Gold", 6, 1, 1),
                          ("Gold", 7, 1, 0), (None, 8, 1, 1), (None, 9, 1, 0)], key=str)
    assert customer_activity.active_customers(people, cards, tx.limit(0)).collect() == []


def test_partitions_grow_with_the_input(spark, data_dir, monkeypatch):
    tx = spark.read.parquet(f"{data_dir}/sf0.001/card_transactions.parquet")
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = [spark.conf.get(name) for name in names]
    monkeypatch.setattr(session, "PARTITION_BYTES", session.input_bytes(tx) // 30)
    counts, stage = [], session.stage

    def watched(df, name):
        counts.append(int(spark.conf.get(names[0])))
        return stage(df, name)

    for plans, query in ((reports, "cohort_activity"), (customers, "active_customers")):
        monkeypatch.setattr(plans, "stage", watched)
        assert getattr(plans, query)(spark, f"{data_dir}/sf0.001").count() > 0
    assert len(counts) == 2 and min(counts) >= 30
    assert [spark.conf.get(name) for name in names] == before


def test_restated_months(spark):
    january, february = date(2025, 1, 20), date(2025, 2, 3)
    tx = spark.createDataFrame([
        (1, 1, 10.0, january, at(1, 21)), (1, 1, 10.0, january, at(1, 21)), (1, 1, 12.0, january, at(2, 5)),  # corrected later
        (2, 1, 5.0, january, at(2, 1, 23)),    # in the last hour before the close
        (3, 1, 7.0, january, at(2, 2, 0)),     # just too late
        (4, 1, 3.0, january, at(1, 22)), (4, 1, 3.0, february, at(2, 10)),  # moved to another month
        (5, 1, None, january, at(1, 22))], TX)
    assert rows(restatements.restated_months(tx)) == [
        (date(2025, 1, 1), 4, 18.0, 4, 24.0, 1, 1), (date(2025, 2, 1), 1, 3.0, 1, 3.0, 0, 0)]


def test_trusted_transactions(spark):
    keys = spark.createDataFrame([("A-1",), ("b-2",)], "card_id string")
    feed = spark.createDataFrame([
        (1, "A-1", 5.0, "2025-01-02", None), (1, " a-1 ", 5.0, "02/01/2025", "resent"),
        (2, "a-1", 5.0, "2025-01-02", None), (3, "b-2", 5.0, "31/12/2024", None),
        (4, "A-1", 5.0, "2025-01-02", None), (4, "A-1", 6.0, "2025-01-02", None), (4, "Z", 7.0, "2025-01-02", None),
        (5, None, 5.0, "2025-01-02", None), (6, "A-1", 5.0, "2025-02-30", None), (7, "A-1", 5.0, "2027-01-01", None),
        (8, "A-1", float("nan"), "2025-01-01", None), (9, "B-2", 5.0, "2025-01-02", None),
    ], "tx_id long, card_id string, amount double, tx_date string, extra_column string")
    mended = trusted.mended_rows(feed, keys, date(2026, 1, 1))
    found = trusted.by_transaction(mended)
    day = date(2025, 1, 2)
    assert rows(found.where("agree").drop("agree")) == [
        (1, "A-1", 5.0, day, False), (2, "A-1", 5.0, day, True), (3, "b-2", 5.0, date(2024, 12, 31), True)]
    aside = trusted.set_aside(mended, found).select("tx_id", "reason")
    assert rows(aside) == [(4, "contradictory"), (4, "contradictory"), (4, "unknown card"), (5, "unknown card"), (6, "no real date"),
                           (7, "future date"), (8, "no positive amount"), (9, "unknown card")]


def test_card_periods(spark):
    first, second, third = date(2025, 1, 10), date(2025, 2, 10), date(2025, 3, 10)
    periods = card_history.validity_periods(versions(spark), S.crosswalk(spark))
    got = {(r["card_id"], r["valid_from"]): (r["customer_id"], r["status"], r["valid_to"]) for r in periods.collect()}
    assert {k: v for k, v in got.items() if k[0] != "A-3"} == {
        ("A-1", first): (11, "ACTIVE", second), ("A-1", second): (11, "BLOCKED", third), ("A-1", third): (19, "ACTIVE", None),
        # the file of February does not list A-2
        ("A-2", first): (12, "BLOCKED", second), ("A-2", third): (12, "ACTIVE", None)}
    # two unknown codes count as the same status
    assert {k[1]: v[2] for k, v in got.items() if k[0] == "A-3"} == {first: third, third: None}
