"""Processor card feeds: unified, standardised, priced and written as the card master."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import card_history as H
from cardlake.operators import integration as I
from cardlake.operators import reconciliation
from cardlake.operators import rules as R
from cardlake.session import run_dir
from cardlake.sources.tables import Tables
from cardlake.sources import warehouse as W
from cardlake.sources.warehouse import write_clustered

MASTER_PARTITION = ["load_date"]
MASTER_CLUSTER = ["processor", "customer_id", "card_type", "status"]
MASTER_SPREAD = ["card_id"]


def _standardized(t: Tables) -> DataFrame:
    unified = I.unify([(t.cards_processor_a, I.FEED_A), (t.cards_processor_b, I.FEED_B)])
    return I.standardize(unified, I.checked_crosswalk(t.code_equivalences))


def unify_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds under common column names, tagged A or B."""
    t = Tables(spark, folder)
    return I.unify_feeds(t.cards_processor_a, t.cards_processor_b)


def standardize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw card type and status codes translated through the crosswalk."""
    return _standardized(Tables(spark, folder)).select(
        "card_id", "customer_id", "card_type_raw", "status_raw", "card_type", "status", "processor")


def attach_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised feed rows with the prices of their processor and raw card type."""
    t = Tables(spark, folder)
    priced = I.attach_rates(_standardized(t), I.checked_rates(t.financial_rules))
    return priced.select("card_id", "customer_id", "card_type", "status", "processor", *I.PRICE_COLUMNS)


def card_master_frame(spark: SparkSession, folder: str, loaded_at: datetime | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return I.card_master(t.cards_processor_a, t.cards_processor_b, t.code_equivalences,
                         t.financial_rules, loaded_at)


def write_card_master(master: DataFrame, target: str) -> None:
    """Replace the master table: partitioned by load date, clustered within."""
    write_clustered(master, target, MASTER_PARTITION, MASTER_CLUSTER, MASTER_SPREAD)


def card_master(spark: SparkSession, folder: str, loaded_at: datetime | None = None, target: str | None = None) -> DataFrame:
    """Build the dated card master and write it to ``target``, replacing the earlier one; returns the written table."""
    target = target or run_dir(spark, "card_master") + "/cards_financial_master"
    master = card_master_frame(spark, folder, loaded_at)
    write_card_master(master, target)
    return spark.read.schema(master.schema).parquet(target).select(*I.MASTER_COLUMNS)


def append_card_master(master: DataFrame, target: str) -> None:
    """Add one run's master to the history table at ``target`` as its own load date.

    Only that load date's partition is replaced (dynamic overwrite), so a rerun on
    the same day replaces the day's load and earlier loads stay as they are.
    """
    (W.clustered(master, MASTER_PARTITION, MASTER_CLUSTER, MASTER_SPREAD).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*MASTER_PARTITION).parquet(target))


def card_master_history(spark: SparkSession, folder: str, loads: list[datetime] | None = None,
                        target: str | None = None) -> DataFrame:
    """Append the card master of each load time in ``loads`` to a history table.

    By default two loads a day apart go into a new table under the work folder,
    the second run's start and the day before, so the table shows two load dates.
    """
    now = datetime.now(timezone.utc)
    loads = loads or [now - timedelta(days=1), now]
    target = target or run_dir(spark, "card_master_history") + "/cards_financial_master_history"
    for loaded_at in loads:
        append_card_master(card_master_frame(spark, folder, loaded_at), target)
    return spark.read.parquet(target).select(*I.MASTER_COLUMNS)


def card_master_with_rules(spark: SparkSession, folder: str, loaded_at: datetime | None = None,
                           to: str = "GOLD", before: date = date(2020, 1, 1)) -> DataFrame:
    """Card master with business rules 1 and 2 applied to the standard card type."""
    t = Tables(spark, folder)
    priced = I.priced_cards(t.cards_processor_a, t.cards_processor_b, t.code_equivalences, t.financial_rules)
    return R.apply_card_rules(priced, to, before).select(
        "card_id", "customer_id", "card_type", "status", "processor", "monthly_total_cost")


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw codes the crosswalk cannot translate, with their feed row counts."""
    t = Tables(spark, folder)
    return I.unmapped_codes(t.cards_processor_a, t.cards_processor_b, t.code_equivalences)


def unpriced_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows without a price for their processor and raw card type."""
    t = Tables(spark, folder)
    return I.unpriced_cards(t.cards_processor_a, t.cards_processor_b, t.financial_rules)


def cost_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Card counts and mean monthly cost per processor, standard type and status."""
    t = Tables(spark, folder)
    priced = I.priced_cards(t.cards_processor_a, t.cards_processor_b, t.code_equivalences, t.financial_rules)
    return I.cost_by_tier(priced)


def customer_card_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: processor cards held and their total monthly cost."""
    t = Tables(spark, folder)
    return I.customer_card_costs(t.cards_processor_a, t.cards_processor_b, t.financial_rules)


def cross_processor_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with cards at both processors."""
    t = Tables(spark, folder)
    return I.cross_processor_customers(t.cards_processor_a, t.cards_processor_b)


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer the issuer's cards against those at the processors, and how many lack a counterpart."""
    t = Tables(spark, folder)
    return reconciliation.feed_reconciliation(t.cards, t.cards_processor_a, t.cards_processor_b, t.card_links)


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose standard status changed from one delivered file to the next that lists them."""
    t = Tables(spark, folder)
    return H.status_changes(t.card_feed_versions, t.code_equivalences)


def transactions_while_blocked(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed transactions dated when the processor had their card listed as blocked."""
    t = Tables(spark, folder)
    return H.transactions_with_status(t.tx_anomalies, t.card_feed_versions, t.code_equivalences)


def feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Card ids sent more than once, with their distinct versions."""
    t = Tables(spark, folder)
    return I.feed_conflicts(t.cards_processor_a, t.cards_processor_b)


def migrate_product(spark: SparkSession, folder: str, to: str = "GOLD") -> DataFrame:
    """Rule 1 on the standardised feeds."""
    return R.migrate_product(_standardized(Tables(spark, folder)), to)


def mark_legacy(spark: SparkSession, folder: str, before: date = date(2020, 1, 1),
                to: str = "LEGACY_SILVER") -> DataFrame:
    """Rule 2 on the standardised feeds."""
    return R.mark_legacy(_standardized(Tables(spark, folder)), before, to)


def segment_card_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Processor card rows and mean monthly cost per issuer customer segment."""
    t = Tables(spark, folder)
    priced = I.priced_cards(t.cards_processor_a, t.cards_processor_b, t.code_equivalences, t.financial_rules)
    return I.segment_card_costs(priced, t.customers)


def card_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Processor cards resent with different raw statuses."""
    t = Tables(spark, folder)
    return I.card_status_changes(t.cards_processor_a, t.cards_processor_b)


UNIFIED_SQL = """
SELECT card_id_a AS card_id, customer_id, card_type_a AS card_type_raw, status_a AS status_raw,
       issue_date, 'A' AS processor FROM cards_processor_a
UNION ALL
SELECT card_id_b, customer_id, card_type_b, status_b, issue_date, 'B' FROM cards_processor_b
"""

UNIFY_FEEDS_SQL = UNIFIED_SQL

UNPRICED_CARDS_SQL = f"""
WITH u AS ({UNIFIED_SQL})
SELECT processor, card_id, customer_id, card_type_raw FROM u
WHERE NOT EXISTS (SELECT 1 FROM financial_rules f
                  WHERE f.processor = u.processor AND f.card_type_raw = u.card_type_raw)
"""

CUSTOMER_CARD_COSTS_SQL = f"""
WITH u AS ({UNIFIED_SQL}),
d AS (SELECT DISTINCT processor, card_id, customer_id, card_type_raw FROM u WHERE customer_id IS NOT NULL)
SELECT d.customer_id, count(*) AS cards, count(DISTINCT d.processor) AS processors,
       sum(f.interest_rate * 1000 + f.commission + f.insurance_fee) AS total_monthly_cost
FROM d LEFT JOIN financial_rules f ON f.processor = d.processor AND f.card_type_raw = d.card_type_raw
GROUP BY d.customer_id
"""

CROSS_PROCESSOR_CUSTOMERS_SQL = """
WITH a AS (SELECT customer_id, count(DISTINCT card_id_a) AS cards_a FROM cards_processor_a
           WHERE customer_id IS NOT NULL GROUP BY 1),
     b AS (SELECT customer_id, count(DISTINCT card_id_b) AS cards_b FROM cards_processor_b
           WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT a.customer_id, a.cards_a, b.cards_b FROM a JOIN b USING (customer_id)
"""

FEED_CONFLICTS_SQL = """
SELECT 'A' AS processor, card_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT card_id_a AS card_id, count(*) AS copies FROM cards_processor_a
      GROUP BY card_id_a, customer_id, card_type_a, status_a, issue_date)
GROUP BY card_id HAVING sum(copies) > 1
UNION ALL
SELECT 'B', card_id, CAST(sum(copies) AS BIGINT), count(*)
FROM (SELECT card_id_b AS card_id, count(*) AS copies FROM cards_processor_b
      GROUP BY card_id_b, customer_id, card_type_b, status_b, issue_date)
GROUP BY card_id HAVING sum(copies) > 1
"""

CARD_STATUS_CHANGES_SQL = f"""
SELECT processor, card_id, list_sort(list(DISTINCT status_raw) FILTER (WHERE status_raw IS NOT NULL)) AS statuses,
       count(DISTINCT status_raw) AS status_count
FROM ({UNIFIED_SQL}) GROUP BY 1, 2 HAVING count(DISTINCT status_raw) > 1
"""

STANDARD_STATUS = """
(SELECT v.*, e.value_standard AS status FROM card_feed_versions v LEFT JOIN code_equivalences e
 ON e.attribute = 'status' AND v.status_raw = CASE v.processor WHEN 'A' THEN e.value_processor_a WHEN 'B' THEN e.value_processor_b END)
"""

STATUS_CHANGES_SQL = f"""
WITH listed AS (
  SELECT * FROM {STANDARD_STATUS}
  QUALIFY row_number() OVER (PARTITION BY processor, card_id, feed_date ORDER BY feed_row_id DESC) = 1)
SELECT n.processor, n.card_id, o.feed_date AS old_date, n.feed_date AS new_date, o.status AS old_status, n.status AS new_status
FROM listed n JOIN listed o ON o.processor = n.processor AND o.card_id = n.card_id AND o.feed_date =
  (SELECT max(b.feed_date) FROM listed b WHERE b.processor = n.processor AND b.card_id = n.card_id AND b.feed_date < n.feed_date)
WHERE o.status IS DISTINCT FROM n.status
"""

TRANSACTIONS_WHILE_BLOCKED_SQL = f"""
WITH dated AS (
  SELECT row_number() OVER () AS n, tx_id, card_id, amount, CAST(try_strptime(tx_date, '%Y-%m-%d') AS DATE) AS tx_date
  FROM tx_anomalies WHERE regexp_full_match(tx_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
current AS (
  SELECT d.*, v.processor, v.status_raw, v.feed_date, v.status
  FROM dated d JOIN {STANDARD_STATUS} v ON v.card_id = d.card_id AND v.feed_date <= d.tx_date
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY v.feed_date DESC, v.feed_row_id DESC) = 1)
SELECT tx_id, card_id, amount, tx_date, processor, status_raw, feed_date FROM current WHERE status = 'BLOCKED'
"""

FEED_RECONCILIATION_SQL = """
WITH held AS (SELECT customer_id, card_id_a AS id FROM cards_processor_a UNION SELECT customer_id, card_id_b FROM cards_processor_b),
issued AS (SELECT customer_id, card_id, EXISTS (
    SELECT 1 FROM card_links l JOIN held h ON h.id = l.processor_card_id
    WHERE l.card_id = c.card_id AND h.customer_id = c.customer_id) AS linked FROM cards c),
sides AS (
  SELECT customer_id, 1 AS i, 0 AS p, CAST(NOT linked AS INT) AS io, 0 AS po FROM issued
  UNION ALL SELECT customer_id, 0, 1, 0, CAST(NOT EXISTS (
    SELECT 1 FROM card_links l JOIN cards c ON c.card_id = l.card_id
    WHERE l.processor_card_id = h.id AND c.customer_id = h.customer_id) AS INT) FROM held h)
SELECT customer_id, CAST(sum(i) AS BIGINT) AS issuer_cards, CAST(sum(p) AS BIGINT) AS processor_cards,
       CAST(sum(io) AS BIGINT) AS issuer_only, CAST(sum(po) AS BIGINT) AS processor_only
FROM sides GROUP BY customer_id
"""
