"""Analytics reports over customers, cards and card transactions."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import analytics as A
from cardlake.operators import integration as I
from cardlake.operators import pseudonyms, unusual
from cardlake.session import small_partitions, stage
from cardlake.sources.tables import Tables


def customers_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per segment, exactly as stored, ordered by segment."""
    return A.customers_by_segment(Tables(spark, folder).customers)


def totals_by_card_type(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and total amount per card type, largest total first."""
    t = Tables(spark, folder)
    return A.totals_by_card_type(t.cards, t.card_transactions)


def blocked_card_holders(spark: SparkSession, folder: str, status: str = "Blocked") -> DataFrame:
    """Holders of cards in ``status``, one row per card."""
    t = Tables(spark, folder)
    return A.blocked_card_holders(t.customers, t.cards, status)


def average_spend(spark: SparkSession, folder: str, more_than: int = 3) -> DataFrame:
    """Mean amount per customer name with more than ``more_than`` transactions."""
    t = Tables(spark, folder)
    return A.average_spend(t.customers, t.cards, t.card_transactions, more_than)


def amount_percentile(spark: SparkSession, folder: str, p: float = 0.9) -> DataFrame:
    """Exact continuous percentile of all transaction amounts."""
    return A.amount_percentile(Tables(spark, folder).card_transactions, p)


def high_value_transactions(spark: SparkSession, folder: str, p: float = 0.9) -> DataFrame:
    """Transactions strictly above the exact 90th percentile of amounts."""
    return A.high_value_transactions(Tables(spark, folder).card_transactions, p)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose card is not in the card table."""
    t = Tables(spark, folder)
    return A.orphan_transactions(t.card_transactions, t.cards)


def preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A few transaction rows for a quick look."""
    return A.preview(Tables(spark, folder).card_transactions, n)


def segment_card_type_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, total and mean amount per segment and card type."""
    t = Tables(spark, folder)
    return A.segment_card_type_kpis(t.customers, t.cards, t.card_transactions)


def spend_by_segment_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly transactions and amount per segment."""
    t = Tables(spark, folder)
    return A.spend_by_segment_month(t.customers, t.cards, t.card_transactions)


def customer_spend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer spend, cards used and date range."""
    t = Tables(spark, folder)
    return A.customer_spend_profile(t.customers, t.cards, t.card_transactions)


def top_spenders(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest total amount."""
    t = Tables(spark, folder)
    return A.top_spenders(t.customers, t.cards, t.card_transactions, k)


def blocked_card_spend(spark: SparkSession, folder: str, status: str = "Blocked") -> DataFrame:
    """Spend per card in ``status``."""
    t = Tables(spark, folder)
    return A.blocked_card_spend(t.cards, t.card_transactions, status)


def dormant_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards without any transaction."""
    t = Tables(spark, folder)
    return A.dormant_cards(t.cards, t.card_transactions)


def orphan_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose customer does not exist."""
    t = Tables(spark, folder)
    return A.orphan_cards(t.cards, t.customers)


def late_postings(spark: SparkSession, folder: str, max_days: int = 7) -> DataFrame:
    """Transactions posted more than ``max_days`` after their date."""
    return A.late_postings(Tables(spark, folder).card_transactions, max_days)


def percentile_by_card_type(spark: SparkSession, folder: str, p: float = 0.9) -> DataFrame:
    """Exact percentile of amount per card type."""
    t = Tables(spark, folder)
    return A.percentile_by_card_type(t.cards, t.card_transactions, p)


def premium_customers(spark: SparkSession, folder: str, segment: str = "Gold", min_active: int = 2) -> DataFrame:
    """Rule 4: customers of ``segment`` with at least ``min_active`` active cards."""
    t = Tables(spark, folder)
    return A.premium_customers(t.customers, t.cards, segment, min_active)


def high_usage_cards(spark: SparkSession, folder: str, more_than: int = 20) -> DataFrame:
    """Rule 3 detection: cards with more than ``more_than`` transactions in a month."""
    return A.high_usage_cards(Tables(spark, folder).card_transactions, more_than)


def approx_amount_percentile(spark: SparkSession, folder: str, p: float = 0.9, eps: float = 0.001) -> DataFrame:
    """Approximate percentile of amounts with rank error within ``eps * n``."""
    return A.approx_amount_percentile(Tables(spark, folder).card_transactions, p, eps)


def approx_high_value_transactions(spark: SparkSession, folder: str, p: float = 0.9, eps: float = 0.001) -> DataFrame:
    """Transactions above an approximate percentile."""
    return A.approx_high_value_transactions(Tables(spark, folder).card_transactions, p, eps)


def approx_distinct_cards_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cards with transactions per segment."""
    t = Tables(spark, folder)
    return A.approx_distinct_cards_by_segment(t.customers, t.cards, t.card_transactions)


def approx_amount_quantiles_by_card_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of amount per card type."""
    t = Tables(spark, folder)
    return A.approx_amount_quantiles_by_card_type(t.cards, t.card_transactions)


def refunds_by_card_type(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, refunds and refund share per card type."""
    t = Tables(spark, folder)
    return A.refunds_by_card_type(t.cards, t.card_transactions)


def posting_defects(spark: SparkSession, folder: str, max_days: int = 7) -> DataFrame:
    """Defect counts of the posted transactions table."""
    t = Tables(spark, folder)
    return A.posting_defects(t.cards, t.card_transactions, max_days)


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer across issuer cards, spend and processor cards."""
    t = Tables(spark, folder)
    costs = I.customer_card_costs(t.cards_processor_a, t.cards_processor_b, t.financial_rules)
    held = (I.unify([(t.cards_processor_a, I.FEED_A), (t.cards_processor_b, I.FEED_B)])
            .where(F.col("customer_id").isNotNull()).select("customer_id", "processor", "card_id").distinct()
            .groupBy("customer_id").agg(F.count("*").alias("processor_cards")))
    return A.customer_360(t.customers, t.cards, t.card_transactions, costs.select("customer_id", "total_monthly_cost"),
                          held)


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each registration month are active in each later month, and what they spend."""
    t = Tables(spark, folder)
    with small_partitions(t.card_transactions):
        return stage(A.cohort_activity(t.customers, t.cards, t.card_transactions), "cohorts")


def unusual_transactions(spark: SparkSession, folder: str, days: int = 90, min_history: int = 10,
                         deviations: float = 3) -> DataFrame:
    """Purchases far above what the same card spent in the days before."""
    return unusual.unusual_transactions(Tables(spark, folder).card_transactions, days, min_history, deviations)


def shareable_transactions(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Transactions with invented ids and names, to be shared outside.

    Pass the same ``secret`` to get the same new ids again; without one, this run's ids can never be repeated.
    """
    t = Tables(spark, folder)
    return pseudonyms.shareable_transactions(t.card_transactions, t.cards, t.customers, secret or token_hex(32))


CUSTOMERS_BY_SEGMENT_SQL = """
SELECT segment, count(customer_id) AS total_clientes
FROM customers GROUP BY segment ORDER BY segment NULLS LAST
"""

AMOUNT_PERCENTILE_SQL = """
SELECT CAST(0.9 AS DOUBLE) AS p, quantile_cont(amount, 0.9) AS amount_percentile FROM card_transactions
"""

HIGH_VALUE_TRANSACTIONS_SQL = """
SELECT tx_id, amount FROM card_transactions
WHERE amount > (SELECT quantile_cont(amount, 0.9) FROM card_transactions)
ORDER BY amount DESC
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT tx_id, card_id, amount FROM card_transactions t
WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.card_id = t.card_id)
"""

SEGMENT_CARD_TYPE_KPIS_SQL = """
SELECT cu.segment, ca.card_type, count(*) AS tx_count, sum(t.amount) AS total_amount, avg(t.amount) AS avg_amount
FROM card_transactions t
LEFT JOIN cards ca ON ca.card_id = t.card_id
LEFT JOIN customers cu ON cu.customer_id = ca.customer_id
GROUP BY cu.segment, ca.card_type
"""

SPEND_BY_SEGMENT_MONTH_SQL = """
SELECT cu.segment, CAST(date_trunc('month', t.tx_date) AS DATE) AS month,
       count(*) AS tx_count, sum(t.amount) AS total_amount
FROM card_transactions t
LEFT JOIN cards ca ON ca.card_id = t.card_id
LEFT JOIN customers cu ON cu.customer_id = ca.customer_id
GROUP BY 1, 2
"""

CUSTOMER_SPEND_PROFILE_SQL = """
SELECT ca.customer_id, count(*) AS tx_count, count(DISTINCT t.card_id) AS cards_used,
       sum(t.amount) AS total_amount, avg(t.amount) AS avg_amount,
       min(t.tx_date) AS first_tx_date, max(t.tx_date) AS last_tx_date
FROM card_transactions t
JOIN cards ca ON ca.card_id = t.card_id
JOIN customers cu ON cu.customer_id = ca.customer_id
GROUP BY ca.customer_id
"""

TOP_SPENDERS_SQL = """
WITH totals AS (
  SELECT ca.customer_id, sum(t.amount) AS total_amount
  FROM card_transactions t
  JOIN cards ca ON ca.card_id = t.card_id
  JOIN customers cu ON cu.customer_id = ca.customer_id
  GROUP BY ca.customer_id HAVING sum(t.amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank,
       t.customer_id, cu.full_name, t.total_amount
FROM totals t JOIN customers cu USING (customer_id)
ORDER BY rank LIMIT 100
"""

BLOCKED_CARD_SPEND_SQL = """
SELECT ca.card_id, ca.customer_id, count(*) AS tx_count, sum(t.amount) AS total_amount,
       max(t.tx_date) AS last_tx_date
FROM cards ca JOIN card_transactions t ON t.card_id = ca.card_id
WHERE ca.status = 'Blocked'
GROUP BY ca.card_id, ca.customer_id
"""

DORMANT_CARDS_SQL = """
SELECT card_id, customer_id, status FROM cards c
WHERE NOT EXISTS (SELECT 1 FROM card_transactions t WHERE t.card_id = c.card_id)
"""

ORPHAN_CARDS_SQL = """
SELECT card_id, customer_id FROM cards c
WHERE NOT EXISTS (SELECT 1 FROM customers cu WHERE cu.customer_id = c.customer_id)
"""

LATE_POSTINGS_SQL = """
SELECT * FROM (
  SELECT tx_id, card_id, tx_date, posted_at,
         CAST(date_diff('day', tx_date,
              DATE '1970-01-01' + CAST(floor(epoch_us(posted_at) / 86400000000) AS INTEGER)) AS INTEGER) AS delay_days
  FROM card_transactions)
WHERE delay_days > 7
"""

PERCENTILE_BY_CARD_TYPE_SQL = """
SELECT ca.card_type, count(*) AS n, quantile_cont(t.amount, 0.9) AS amount_percentile
FROM card_transactions t JOIN cards ca ON ca.card_id = t.card_id
WHERE t.amount IS NOT NULL
GROUP BY ca.card_type
"""

PREMIUM_CUSTOMERS_SQL = """
SELECT cu.customer_id, cu.full_name FROM customers cu
WHERE cu.segment = 'Gold'
  AND (SELECT count(*) FROM cards ca WHERE ca.customer_id = cu.customer_id AND ca.status = 'Active') >= 2
"""

HIGH_USAGE_CARDS_SQL = """
SELECT card_id, CAST(date_trunc('month', tx_date) AS DATE) AS month, count(*) AS tx_mes
FROM card_transactions GROUP BY 1, 2 HAVING count(*) > 20
"""

REFUNDS_BY_CARD_TYPE_SQL = """
SELECT ca.card_type, CAST(count_if(t.amount > 0) AS BIGINT) AS purchases,
       CAST(count_if(t.amount < 0) AS BIGINT) AS refunds,
       sum(CASE WHEN t.amount < 0 THEN -t.amount END) AS refund_amount,
       CASE WHEN count_if(t.amount > 0) + count_if(t.amount < 0) > 0
            THEN CAST(count_if(t.amount < 0) AS DOUBLE) / (count_if(t.amount > 0) + count_if(t.amount < 0)) END
         AS refund_rate
FROM card_transactions t JOIN cards ca ON ca.card_id = t.card_id
GROUP BY ca.card_type
"""

POSTING_DEFECTS_SQL = """
WITH f AS (SELECT t.*, EXISTS (SELECT 1 FROM cards c WHERE c.card_id = t.card_id) AS known,
                  date_diff('day', t.tx_date,
                    DATE '1970-01-01' + CAST(floor(epoch_us(t.posted_at) / 86400000000) AS INTEGER)) AS delay
           FROM card_transactions t),
v AS (SELECT tx_id, count(*) AS copies FROM card_transactions GROUP BY ALL)
SELECT 'rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM f
UNION ALL SELECT 'null_cards', CAST(count_if(card_id IS NULL) AS BIGINT) FROM f
UNION ALL SELECT 'unknown_cards', CAST(count_if(card_id IS NOT NULL AND NOT known) AS BIGINT) FROM f
UNION ALL SELECT 'null_amounts', CAST(count_if(amount IS NULL) AS BIGINT) FROM f
UNION ALL SELECT 'refunds', CAST(count_if(amount < 0) AS BIGINT) FROM f
UNION ALL SELECT 'zero_amounts', CAST(count_if(amount = 0) AS BIGINT) FROM f
UNION ALL SELECT 'late_postings', CAST(count_if(delay > 7) AS BIGINT) FROM f
UNION ALL SELECT 'exact_resends', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)) AS BIGINT)
          FROM card_transactions
UNION ALL SELECT 'corrected_tx_ids', CAST(count(*) AS BIGINT) FROM
          (SELECT tx_id FROM (SELECT DISTINCT * FROM card_transactions) GROUP BY tx_id HAVING count(*) > 1)
"""

CUSTOMER_360_SQL = """
WITH u AS (SELECT card_id_a AS card_id, customer_id, card_type_a AS card_type_raw, 'A' AS processor FROM cards_processor_a
           UNION ALL SELECT card_id_b, customer_id, card_type_b, 'B' FROM cards_processor_b),
issuer AS (SELECT customer_id, count(*) AS issuer_cards FROM cards GROUP BY 1),
spend AS (SELECT ca.customer_id, count(*) AS tx_count, sum(t.amount) AS total_amount
          FROM card_transactions t JOIN cards ca ON ca.card_id = t.card_id GROUP BY 1),
held AS (SELECT customer_id, count(*) AS processor_cards
         FROM (SELECT DISTINCT customer_id, processor, card_id FROM u WHERE customer_id IS NOT NULL) GROUP BY 1),
d AS (SELECT DISTINCT processor, card_id, customer_id, card_type_raw FROM u WHERE customer_id IS NOT NULL),
costs AS (SELECT d.customer_id, sum(f.interest_rate * 1000 + f.commission + f.insurance_fee) AS monthly_cost
          FROM d LEFT JOIN financial_rules f ON f.processor = d.processor AND f.card_type_raw = d.card_type_raw
          GROUP BY 1)
SELECT cu.customer_id, cu.full_name, cu.segment, coalesce(i.issuer_cards, 0) AS issuer_cards,
       coalesce(s.tx_count, 0) AS tx_count, s.total_amount, coalesce(h.processor_cards, 0) AS processor_cards,
       c.monthly_cost
FROM customers cu
LEFT JOIN issuer i USING (customer_id) LEFT JOIN spend s USING (customer_id)
LEFT JOIN held h USING (customer_id) LEFT JOIN costs c USING (customer_id)
"""

COHORT_ACTIVITY_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', register_date) AS DATE) AS cohort FROM customers)
SELECT c.cohort, CAST(date_trunc('month', t.tx_date) AS DATE) AS month,
       (SELECT count(*) FROM c AS every WHERE every.cohort IS NOT DISTINCT FROM c.cohort) AS cohort_customers,
       count(DISTINCT c.customer_id) AS active_customers, count(*) AS transactions, sum(t.amount) AS total_amount
FROM card_transactions t JOIN cards k USING (card_id) JOIN c ON c.customer_id = k.customer_id
GROUP BY c.cohort, date_trunc('month', t.tx_date)
"""

UNUSUAL_TRANSACTIONS_SQL = """
WITH bought AS (
  SELECT tx_id, card_id, tx_date, amount FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY posted_at DESC, amount DESC NULLS LAST, card_id DESC NULLS LAST,
                                                         tx_date DESC NULLS LAST) = 1),
purchase AS (SELECT * FROM bought WHERE card_id IS NOT NULL AND amount > 0 AND NOT isnan(amount)),
past AS (
  SELECT p.tx_id, p.card_id, p.tx_date, p.amount, avg(h.amount) AS usual_amount,
         avg(h.amount) + 3 * stddev_pop(h.amount) AS limit_amount
  FROM purchase p JOIN purchase h ON h.card_id = p.card_id AND h.tx_date BETWEEN p.tx_date - 90 AND p.tx_date - 1
  GROUP BY ALL HAVING count(*) >= 10)
SELECT tx_id, card_id, tx_date, amount, usual_amount, limit_amount FROM past WHERE amount > limit_amount
"""
