"""Processor card feeds: unify, standardise codes, attach prices, build the card master.

Each processor sends its own card ids, column names and raw codes. A crosswalk maps
raw codes to standard ones per attribute and processor, and a price table gives
rates per processor and raw card type.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions import monthly_cost, with_audit_columns
from cardlake.operators.lookups import checked_lookup


@dataclass(frozen=True)
class Feed:
    """Column names of one processor's card feed and its column in the crosswalk."""

    processor: str
    card_id: str
    card_type: str
    status: str
    crosswalk_column: str


FEED_A = Feed("A", "card_id_a", "card_type_a", "status_a", "value_processor_a")
FEED_B = Feed("B", "card_id_b", "card_type_b", "status_b", "value_processor_b")
DEFAULT_FEEDS = (FEED_A, FEED_B)

#: Standardised attributes and the raw column each one is translated from.
ATTRIBUTES = {"card_type": "card_type_raw", "status": "status_raw"}

PRICE_COLUMNS = ["interest_rate", "commission", "insurance_fee"]

MASTER_COLUMNS = ["card_id", "customer_id", "card_type", "status", "processor",
                  "interest_rate", "commission", "insurance_fee", "monthly_total_cost",
                  "load_date", "load_timestamp"]


def conform(df: DataFrame, feed: Feed, passthrough: Sequence[str] = ("customer_id", "issue_date")) -> DataFrame:
    """Rename a feed to the common columns and tag it with its processor."""
    extra = [c for c in passthrough if c in df.columns]
    return df.select(
        F.col(feed.card_id).alias("card_id"),
        *extra,
        F.col(feed.card_type).alias("card_type_raw"),
        F.col(feed.status).alias("status_raw"),
        F.lit(feed.processor).alias("processor"),
    )


def unify(sources: Sequence[tuple[DataFrame, Feed]]) -> DataFrame:
    """UNION ALL of the conformed feeds; repeated rows are kept on purpose."""
    frames = [conform(df, feed) for df, feed in sources]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def unify_feeds(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Both processor feeds under common names, in the column order of the unified table."""
    return unify([(feed_a, FEED_A), (feed_b, FEED_B)]).select(
        "card_id", "customer_id", "card_type_raw", "status_raw", "issue_date", "processor")


def crosswalk_codes(crosswalk: DataFrame, feeds: Sequence[Feed] = DEFAULT_FEEDS) -> DataFrame:
    """Long form of the crosswalk: (attribute, processor, raw_code, standard).

    The wide table has one column per processor; unpivoting it turns the
    per-processor OR of the lookup into a plain equi-join key.
    """
    parts = [crosswalk.select(
        "attribute", F.lit(f.processor).alias("processor"),
        F.col(f.crosswalk_column).alias("raw_code"), F.col("value_standard").alias("standard"))
        for f in feeds]
    return reduce(DataFrame.unionByName, parts).where(F.col("raw_code").isNotNull())


def checked_crosswalk(crosswalk: DataFrame, feeds: Sequence[Feed] = DEFAULT_FEEDS) -> DataFrame:
    """Crosswalk codes, rejecting a raw code repeated per attribute and processor."""
    return checked_lookup(crosswalk_codes(crosswalk, feeds), ["attribute", "processor", "raw_code"],
                          "code crosswalk")


def checked_rates(rates: DataFrame) -> DataFrame:
    """Price table, rejecting a repeated processor and raw card type."""
    return checked_lookup(rates.select("processor", "card_type_raw", *PRICE_COLUMNS),
                          ["processor", "card_type_raw"], "price table")


def standardize(unified: DataFrame, codes: DataFrame, attributes: dict[str, str] | None = None) -> DataFrame:
    """Add one standard column per attribute by exact match on the processor's raw code.

    Unmatched or null codes give null and the row stays; no row is multiplied
    because ``codes`` has one row per key. ``codes`` is the output of
    :func:`checked_crosswalk`.
    """
    attributes = attributes or ATTRIBUTES
    out = unified
    for attribute, raw_column in attributes.items():
        lookup = codes.where(F.col("attribute") == attribute).select(
            F.col("processor").alias("_p"), F.col("raw_code").alias("_raw"),
            F.col("standard").alias(attribute))
        out = (out.join(lookup, (out["processor"] == lookup["_p"]) & (out[raw_column] == lookup["_raw"]), "left")
               .drop("_p", "_raw"))
    return out


def attach_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Left lookup of prices on processor and raw card type; unpriced rows get nulls.

    ``rates`` is the output of :func:`checked_rates`.
    """
    lookup = rates.select(F.col("processor").alias("_p"), F.col("card_type_raw").alias("_raw"), *PRICE_COLUMNS)
    return (df.join(lookup, (df["processor"] == lookup["_p"]) & (df["card_type_raw"] == lookup["_raw"]), "left")
            .drop("_p", "_raw"))


def priced_cards(feed_a: DataFrame, feed_b: DataFrame, crosswalk: DataFrame, rates: DataFrame) -> DataFrame:
    """Unified, standardised and priced feed rows, raw codes kept, with monthly cost."""
    unified = unify([(feed_a, FEED_A), (feed_b, FEED_B)])
    standardized = standardize(unified, checked_crosswalk(crosswalk))
    return attach_rates(standardized, checked_rates(rates)).withColumn("monthly_total_cost", monthly_cost())


def card_master(feed_a: DataFrame, feed_b: DataFrame, crosswalk: DataFrame, rates: DataFrame,
                loaded_at: datetime | None = None) -> DataFrame:
    """The dated card master: one row per feed row, standard codes, prices and cost."""
    priced = priced_cards(feed_a, feed_b, crosswalk, rates)
    return with_audit_columns(priced, loaded_at).select(*MASTER_COLUMNS)


def unmapped_codes(feed_a: DataFrame, feed_b: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Raw codes that the crosswalk cannot translate, with the feed rows carrying each.

    Rows are counted per code first (map-side combine), so only distinct codes
    meet the crosswalk.
    """
    unified = unify([(feed_a, FEED_A), (feed_b, FEED_B)])
    stacked = unified.select("processor", F.explode(F.array(*[
        F.struct(F.lit(attr).alias("attribute"), F.col(raw).alias("raw_code"))
        for attr, raw in ATTRIBUTES.items()])).alias("code")).select("processor", "code.*")
    counted = stacked.groupBy("processor", "attribute", "raw_code").agg(F.count("*").alias("feed_rows"))
    codes = checked_crosswalk(crosswalk)
    return counted.join(codes, ["attribute", "processor", "raw_code"], "left_anti").select(
        "processor", "attribute", "raw_code", "feed_rows")


def unpriced_cards(feed_a: DataFrame, feed_b: DataFrame, rates: DataFrame) -> DataFrame:
    """Feed rows with no price for their processor and raw card type (null types included)."""
    unified = unify([(feed_a, FEED_A), (feed_b, FEED_B)])
    lookup = checked_rates(rates).select("processor", "card_type_raw")
    return unified.join(lookup, ["processor", "card_type_raw"], "left_anti").select(
        "processor", "card_id", "customer_id", "card_type_raw")


def cost_by_tier(master: DataFrame) -> DataFrame:
    """Card counts and average monthly cost per processor, standard type and status."""
    return master.groupBy("processor", "card_type", "status").agg(
        F.count("*").alias("feed_rows"),
        F.count("monthly_total_cost").alias("priced_rows"),
        F.avg("monthly_total_cost").alias("avg_monthly_cost"),
    )


def customer_card_costs(feed_a: DataFrame, feed_b: DataFrame, rates: DataFrame) -> DataFrame:
    """Per customer: distinct cards held, processors used and total monthly cost.

    Resends and status changes count once: rows are reduced to distinct
    (processor, card id, customer, raw type) before pricing.
    """
    unified = unify([(feed_a, FEED_A), (feed_b, FEED_B)]).where(F.col("customer_id").isNotNull())
    distinct_cards = unified.select("processor", "card_id", "customer_id", "card_type_raw").distinct()
    priced = attach_rates(distinct_cards, checked_rates(rates)).withColumn("cost", monthly_cost())
    return priced.groupBy("customer_id").agg(
        F.count("*").alias("cards"),
        F.size(F.collect_set("processor")).cast("long").alias("processors"),
        F.sum("cost").alias("total_monthly_cost"),
    )


def cross_processor_customers(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Customers holding cards at both processors, with distinct cards at each."""
    def per_customer(df: DataFrame, card_col: str, out: str) -> DataFrame:
        return (df.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id").agg(F.count_distinct(card_col).alias(out)))
    return per_customer(feed_a, "card_id_a", "cards_a").join(
        per_customer(feed_b, "card_id_b", "cards_b"), "customer_id")


def feed_conflicts(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Card ids sent more than once per feed, with row and distinct-version counts.

    Versions compare all columns with nulls equal; exact copies collapse in a
    first aggregate, so a hot id is combined map-side before any shuffle.
    """
    def conflicts(df: DataFrame, feed: Feed) -> DataFrame:
        versions = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        return (versions.groupBy(F.col(feed.card_id).alias("card_id"))
                .agg(F.sum("copies").alias("rows"), F.count("*").alias("versions"))
                .where(F.col("rows") > 1)
                .select(F.lit(feed.processor).alias("processor"), "card_id", "rows", "versions"))
    return conflicts(feed_a, FEED_A).unionByName(conflicts(feed_b, FEED_B))


def segment_card_costs(master: DataFrame, customers: DataFrame) -> DataFrame:
    """Processor card rows, priced rows and mean monthly cost per issuer customer segment.

    Feed rows link to the issuer's customers by ``customer_id``; rows of unknown
    or null customers drop out, and a null segment forms its own group.
    """
    joined = master.join(customers.select("customer_id", "segment"), "customer_id")
    return joined.groupBy("segment").agg(
        F.count("*").alias("feed_rows"),
        F.count("monthly_total_cost").alias("priced_rows"),
        F.avg("monthly_total_cost").alias("avg_monthly_cost"))


def card_status_changes(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Processor card ids sent with more than one raw status, with the statuses seen.

    Statuses are compared exactly and collected as a set, so a card's list is
    bounded by the distinct statuses, however often it is resent.
    """
    unified = unify([(feed_a, FEED_A), (feed_b, FEED_B)])
    return (unified.groupBy("processor", "card_id")
            .agg(F.array_sort(F.collect_set("status_raw")).alias("statuses"))
            .withColumn("status_count", F.size("statuses").cast("long"))
            .where(F.col("status_count") > 1))
