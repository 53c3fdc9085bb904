"""A few rows of every table, made up for the tests and small enough to work results out by hand."""

from __future__ import annotations

from datetime import date


def customers(spark):
    return spark.createDataFrame([
        (11, "Ada Norte", "Gold", date(2020, 5, 1)), (12, "Bruno Sur", "Silver", date(2021, 6, 2)),
        (13, "Carla Este", "Gold", date(2022, 7, 3)), (14, "Ada Norte", "Bronze", date(2023, 8, 4)),
    ], "customer_id long, full_name string, segment string, register_date date")


def cards(spark):
    return spark.createDataFrame([
        (501, 11, "Nexa", "Active"), (502, 11, "Nexa", "Active"), (503, 12, "Vantor", "Blocked"),
        (504, 13, "Orbe", "Active"), (505, 14, "Vantor", "Blocked"),
    ], "card_id long, customer_id long, card_type string, status string")


def transactions(spark):
    """The last row's card is unknown."""
    return spark.createDataFrame([
        (1, 501, 10.0, date(2025, 3, 1)), (2, 501, 20.0, date(2025, 3, 2)), (3, 502, 30.0, date(2025, 4, 1)),
        (4, 503, 5.0, date(2025, 3, 9)), (5, 503, 15.0, date(2025, 5, 1)), (6, 504, 100.0, date(2025, 3, 1)),
        (7, 505, 40.0, date(2025, 4, 7)), (8, 599, 60.0, date(2025, 3, 3)),
    ], "tx_id long, card_id long, amount double, tx_date date")


FEED_A = [("A-1", 11, "AGLD", "ACT"), ("A-2", 12, "ASLV", "BLK"), ("A-3", 13, "APLT", "ACT")]
FEED_B = [("B-1", 11, "B-GOLD", "ENABLED"), ("B-2", 14, "B-BRONZE", "LOST")]


def feed_a(spark, rows=FEED_A):
    return spark.createDataFrame([(*r, None) for r in rows],
                                 "card_id_a string, customer_id long, card_type_a string, status_a string, issue_date date")


def feed_b(spark, rows=FEED_B):
    return spark.createDataFrame([(*r, None) for r in rows],
                                 "card_id_b string, customer_id long, card_type_b string, status_b string, issue_date date")


CROSSWALK = [("card_type", "AGLD", "B-GOLD", "GOLD", None), ("card_type", "ASLV", "B-SILVER", "SILVER", None),
             ("card_type", "ABRZ", "B-BRONZE", "BRONZE", None), ("status", "ACT", "ENABLED", "ACTIVE", None),
             ("status", "BLK", "DISABLED", "BLOCKED", None)]
RATES = [("A", "AGLD", 0.02, 10.0, 1.0, None), ("A", "ASLV", 0.03, 5.0, 2.0, None), ("A", "ABRZ", 0.05, 1.0, 1.0, None),
         ("B", "B-GOLD", 0.01, 7.0, 3.0, None), ("B", "B-SILVER", 0.04, 2.0, 2.0, None), ("B", "B-BRONZE", 0.06, 4.0, 0.5, None)]


def crosswalk(spark, rows=CROSSWALK):
    return spark.createDataFrame(rows, "attribute string, value_processor_a string, value_processor_b string, "
                                       "value_standard string, calculation_method string")


def rates(spark, rows=RATES):
    return spark.createDataFrame(rows, "processor string, card_type_raw string, interest_rate double, "
                                       "commission double, insurance_fee double, rule_notes string")


def dirty(spark):
    """A raw feed in which only the first row is sound."""
    return spark.createDataFrame([
        (1, "A-1", 10.0, "2025-01-05", None), (2, "A-1", -3.0, "2025-01-06", "pos"), (3, "Z-9", 7.0, "2025-01-07", None),
        (4, None, 8.0, "2025-01-08", None), (5, "B-1", None, "2025-01-09", None), (6, "B-1", 9.0, "2030-01-01", None),
        (7, "B-2", 9.0, "2025-02-30", "web"), (8, "Z-9", -1.0, None, None),
    ], "tx_id long, card_id string, amount double, tx_date string, extra_column string")
