"""Listings of cards over time, worked out by hand; all rows are made up for the tests."""

from datetime import date

import pytest

from cardlake.operators import card_history as H
from cardlake.operators.lookups import RepeatedLookupKey
from cardlake.streaming import jobs as J
from tests import sample_data as S

VERSIONS = ("feed_row_id long, processor string, feed_date date, card_id string, customer_id long, "
            "card_type_raw string, status_raw string, issue_date date")
FEED = "tx_id long, card_id string, amount double, tx_date string, extra_column string"


def versions(spark):
    """A-1 is blocked in the second file by its last row, A-2 is missing from it, A-3 never has a known status twice."""
    first, second, third = date(2025, 1, 10), date(2025, 2, 10), date(2025, 3, 10)
    return spark.createDataFrame([
        (1, "A", first, "A-1", 11, "AGLD", "ACT", None), (2, "A", first, "A-2", 12, "ASLV", "BLK", None),
        (3, "A", first, "A-3", 13, "APLT", "PEND", None),
        (5, "A", second, "A-1", 11, "AGLD", "BLK", None), (4, "A", second, "A-1", 11, "AGLD", "ACT", None),
        (6, "A", second, "A-3", 13, "APLT", None, None),
        (7, "A", third, "A-1", 19, "ASLV", "ACT", None), (8, "A", third, "A-2", 12, "ASLV", "ACT", None),
        (9, "A", third, "A-3", 13, "APLT", "ACT", None), (9, "A", third, "A-3", 13, "APLT", "ACT", None),
    ], VERSIONS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_transactions_while_blocked(spark):
    days = ["2025-01-09", "2025-01-10", "2025-02-09", "2025-02-10", "2025-03-09", "2025-03-10", "2025-02-30", "10/02/2025", None]
    feed = spark.createDataFrame([(10 * c + i, card, None, day, "x") for c, card in enumerate(("A-1", "A-2", "Z-9", None))
                                  for i, day in enumerate(days)] + [(3, "A-1", None, "2025-02-10", "resent")], FEED)
    got = H.transactions_with_status(feed, versions(spark), S.crosswalk(spark)).select("tx_id", "tx_date", "status_raw", "feed_date")
    second = date(2025, 2, 10)
    assert rows(got) == rows(spark.createDataFrame([
        (3, second, "BLK", second), (3, second, "BLK", second), (4, date(2025, 3, 9), "BLK", second),
        # the file of February does not list A-2, so the listing of January holds
        (11, date(2025, 1, 10), "BLK", date(2025, 1, 10)), (12, date(2025, 2, 9), "BLK", date(2025, 1, 10)),
        (13, second, "BLK", date(2025, 1, 10)), (14, date(2025, 3, 9), "BLK", date(2025, 1, 10)),
    ], "tx_id long, tx_date date, status_raw string, feed_date date"))


def test_a_busy_card_is_split(spark):
    """Two thirds of the rows are on one blocked card; its partition of the join is read in parts."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        feed = spark.range(6000).repartition(8).selectExpr(
            "id AS tx_id", "if(id % 3 = 0, concat('A-', id % 50), 'A-2') AS card_id", "1D AS amount", "'2025-02-01' AS tx_date")
        found = H.transactions_with_status(feed, versions(spark), S.crosswalk(spark))
        assert found.count() == 4000 + 40
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_status_changes(spark):
    first, second, third = date(2025, 1, 10), date(2025, 2, 10), date(2025, 3, 10)
    assert rows(H.status_changes(versions(spark), S.crosswalk(spark))) == rows(spark.createDataFrame([
        ("A", "A-1", first, second, "ACTIVE", "BLOCKED"), ("A", "A-1", second, third, "BLOCKED", "ACTIVE"),
        ("A", "A-2", first, third, "BLOCKED", "ACTIVE"), ("A", "A-3", second, third, None, "ACTIVE"),
    ], "processor string, card_id string, old_date date, new_date date, old_status string, new_status string"))
    with pytest.raises(RepeatedLookupKey):
        H.status_changes(versions(spark), S.crosswalk(spark, [*S.CROSSWALK, ("status", "ACT", None, "OTHER", None)]))


def test_master_does_not_depend_on_the_order_of_files(spark, scratch):
    """The newest file arrives first, one is read twice, and the job restarts in between."""
    all_rows = versions(spark)
    arrivals = ["2025-03-10", "2025-01-10", "2025-02-10", "2025-03-10"]
    for i, day in enumerate(arrivals):
        all_rows.where(f"feed_date = '{day}'").coalesce(1).write.parquet(f"{scratch}/in/{i}")
        stream = J.read_stream(spark, scratch + "/in/*", all_rows.schema, batch_bytes=1)
        J._await(J.start_card_master(stream, S.crosswalk(spark), S.rates(spark), scratch + "/master", scratch + "/ck"))
        cards = J.read_card_master(spark, scratch + "/master").collect()
        assert {r["card_id"]: (r["customer_id"], r["card_type"], r["status"], r["monthly_total_cost"], r["feed_date"]) for r in cards} == {
            "A-1": (19, "SILVER", "ACTIVE", 37.0, date(2025, 3, 10)), "A-2": (12, "SILVER", "ACTIVE", 37.0, date(2025, 3, 10)),
            "A-3": (13, None, "ACTIVE", None, date(2025, 3, 10))}
    with pytest.raises(RepeatedLookupKey):
        J.start_card_master(stream, S.crosswalk(spark), S.rates(spark, [*S.RATES, S.RATES[0]]), scratch + "/m", scratch + "/c")
