"""Table schemas and the specification of the raw transaction feed."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("register_date", T.DateType()),
])

CARDS = T.StructType([
    T.StructField("card_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("status", T.StringType()),
])

CARD_TRANSACTIONS = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("tx_date", T.DateType()),
    T.StructField("posted_at", T.TimestampType()),
])

RAW_FEED = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("tx_date", T.StringType()),
    T.StructField("extra_column", T.StringType()),
])

CLEAN_TRANSACTIONS = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("tx_date", T.DateType()),
])

ENRICHED_TRANSACTIONS = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("tx_date", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("card_status", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("register_date", T.DateType()),
])


ID, TEXT, MONEY = T.LongType(), T.StringType(), T.DoubleType()


def _table(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


#: The issuer's tables, by name, as a folder of CSV files holds them.
TABLES = {
    "customers": CUSTOMERS,
    "cards": CARDS,
    "card_transactions": CARD_TRANSACTIONS,
    "tx_anomalies": RAW_FEED,
    "cards_processor_a": _table(card_id_a=TEXT, customer_id=ID, card_type_a=TEXT, status_a=TEXT, issue_date=T.DateType()),
    "cards_processor_b": _table(card_id_b=TEXT, customer_id=ID, card_type_b=TEXT, status_b=TEXT, issue_date=T.DateType()),
    "code_equivalences": _table(attribute=TEXT, value_processor_a=TEXT, value_processor_b=TEXT, value_standard=TEXT,
                                calculation_method=TEXT),
    "financial_rules": _table(processor=TEXT, card_type_raw=TEXT, interest_rate=MONEY, commission=MONEY, insurance_fee=MONEY,
                              rule_notes=TEXT),
}


@dataclass(frozen=True)
class FeedSpec:
    """What a raw transaction feed promises and what cleaning enforces.

    ``schema`` lists the documented columns with their load types; any other
    column is undocumented. ``date_column`` holds ISO ``yyyy-MM-dd`` text.
    """

    schema: T.StructType = CLEAN_TRANSACTIONS
    key: str = "tx_id"
    card_column: str = "card_id"
    amount_column: str = "amount"
    date_column: str = "tx_date"
    required: tuple[str, ...] = field(default=("card_id", "amount", "tx_date"))

    @property
    def documented(self) -> list[str]:
        return list(self.schema.names)


RAW_FEED_SPEC = FeedSpec()
