"""Jobs on customer activity, restated figures, trusted transactions and card periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import card_history, customer_activity, restatements, trusted
from cardlake.operators.quality import key_universe
from cardlake.session import run_dir, small_partitions, stage, temporary_stages
from cardlake.sources.tables import Tables
from cardlake.sources.warehouse import write_row_counts

AS_OF = date(2026, 6, 17)


def customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each buying customer rated from 1 to 5 on how recently, how often and for how much they buy."""
    t = Tables(spark, folder)
    return customer_activity.customer_scores(t.cards, t.card_transactions)


def active_customers(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Per segment and day the customers who used a card in the last ``days`` days, and those just become active."""
    t = Tables(spark, folder)
    with small_partitions(t.card_transactions):
        return stage(customer_activity.active_customers(t.customers, t.cards, t.card_transactions, days), "active")


def restated_months(spark: SparkSession, folder: str, close_days: int = 1) -> DataFrame:
    """Monthly spend as known at the month's close against what is known now."""
    return restatements.restated_months(Tables(spark, folder).card_transactions, close_days)


def card_validity_periods(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the card dimension with history to ``target``, replacing the earlier one; returns the written table."""
    t = Tables(spark, folder)
    target = target or run_dir(spark, "card_validity_periods") + "/card_periods"
    periods = card_history.validity_periods(t.card_feed_versions, t.code_equivalences)
    periods.write.mode("overwrite").parquet(target)
    return spark.read.schema(periods.schema).parquet(target)


def trusted_transactions(spark: SparkSession, folder: str, as_of: date = AS_OF, target: str | None = None) -> DataFrame:
    """Load each raw feed transaction that can be trusted once, replacing earlier output in ``target``.

    ``transactions_trusted`` is the table that is returned, ``set_aside`` holds the other rows with the reason, and
    ``row_counts`` the rows read and kept.
    """
    t = Tables(spark, folder)
    target = target or run_dir(spark, "trusted_transactions")
    with temporary_stages(spark):
        mended = stage(trusted.mended_rows(t.tx_anomalies, key_universe(t.cards_processor_a, t.cards_processor_b), as_of), "mended")
        transactions = stage(trusted.by_transaction(mended), "transactions")
        kept = transactions.where("agree").drop("agree")
        kept.write.mode("overwrite").parquet(target + "/transactions_trusted")
        aside = trusted.set_aside(mended, transactions)
        aside.write.mode("overwrite").parquet(target + "/set_aside")
        schema, read = kept.schema, mended.count()
    result = spark.read.schema(schema).parquet(target + "/transactions_trusted")
    write_row_counts(spark, target, [("transactions_trusted", read, result.count()),
                                     ("set_aside", read, spark.read.parquet(target + "/set_aside").count())])
    return result


LATEST_POSTINGS = """
(SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY tx_id
   ORDER BY posted_at DESC, amount DESC NULLS LAST, card_id DESC NULLS LAST, tx_date DESC) = 1)
"""

CUSTOMER_SCORES_SQL = f"""
WITH buyers AS (
  SELECT c.customer_id, max(p.tx_date) AS last_purchase, count(*) AS purchases, round(sum(p.amount), 2) AS total_amount
  FROM {LATEST_POSTINGS} p JOIN cards c USING (card_id) WHERE p.amount > 0 AND NOT isnan(p.amount) GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INT) AS amount_score
FROM buyers
"""

ACTIVE_CUSTOMERS_SQL = """
WITH used AS (SELECT DISTINCT u.segment, u.customer_id, t.tx_date
              FROM card_transactions t JOIN cards c USING (card_id) JOIN customers u ON u.customer_id = c.customer_id),
active AS (SELECT DISTINCT segment, customer_id, CAST(unnest(range(tx_date, tx_date + 30, INTERVAL 1 DAY)) AS DATE) AS day FROM used),
shown AS (SELECT * FROM active WHERE day <= (SELECT max(tx_date) FROM card_transactions))
SELECT s.segment, s.day, count(*) AS active_customers, count(*) - count(b.day) AS newly_active
FROM shown s LEFT JOIN active b ON b.customer_id = s.customer_id AND b.segment IS NOT DISTINCT FROM s.segment AND b.day = s.day - 1
GROUP BY 1, 2
"""

RESTATED_MONTHS_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', tx_date) AS DATE) AS month FROM card_transactions),
closes AS (SELECT month, epoch_us(CAST(month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP)) AS close FROM months),
at_close AS (
  SELECT m.month, t.tx_id, t.amount, t.tx_date FROM closes m JOIN card_transactions t ON epoch_us(t.posted_at) < m.close
  QUALIFY row_number() OVER (PARTITION BY m.month, t.tx_id
    ORDER BY t.posted_at DESC, t.amount DESC NULLS LAST, t.card_id DESC NULLS LAST, t.tx_date DESC) = 1),
reported AS (SELECT * FROM at_close WHERE date_trunc('month', tx_date) = month),
earliest AS (SELECT tx_id, min(epoch_us(posted_at)) AS first_posted FROM card_transactions GROUP BY 1),
current AS (SELECT CAST(date_trunc('month', tx_date) AS DATE) AS month, tx_id, amount FROM {LATEST_POSTINGS}),
compared AS (
  SELECT coalesce(r.month, c.month) AS month, r.tx_id AS reported, r.amount AS old, c.tx_id AS current, c.amount AS new,
         c.tx_id IS NOT NULL AND e.first_posted >= m.close AS late
  FROM reported r FULL JOIN current c ON c.month = r.month AND c.tx_id = r.tx_id
  LEFT JOIN earliest e ON e.tx_id = c.tx_id LEFT JOIN closes m ON m.month = c.month)
SELECT month, count(reported) AS reported_transactions, sum(old) AS reported_amount, count(current) AS current_transactions,
       sum(new) AS current_amount, CAST(count_if(late) AS BIGINT) AS late_transactions,
       CAST(count_if(reported IS NOT NULL AND current IS NOT NULL AND old IS DISTINCT FROM new) AS BIGINT) AS corrected_transactions
FROM compared GROUP BY month
"""

CARD_VALIDITY_PERIODS_SQL = """
WITH files AS (SELECT *, row_number() OVER (PARTITION BY processor ORDER BY feed_date) AS n
               FROM (SELECT DISTINCT processor, feed_date FROM card_feed_versions)),
newest AS (SELECT * FROM card_feed_versions
           QUALIFY row_number() OVER (PARTITION BY processor, card_id, feed_date ORDER BY feed_row_id DESC) = 1),
codes AS (SELECT 'A' AS processor, attribute, value_processor_a AS raw, value_standard FROM code_equivalences
          UNION SELECT 'B', attribute, value_processor_b, value_standard FROM code_equivalences),
listed AS (SELECT v.processor, v.card_id, f.n, v.feed_date,
                  {'c': v.customer_id, 't': t.value_standard, 's': s.value_standard} AS state
           FROM newest v JOIN files f USING (processor, feed_date)
           LEFT JOIN codes t ON t.processor = v.processor AND t.attribute = 'card_type' AND t.raw = v.card_type_raw
           LEFT JOIN codes s ON s.processor = v.processor AND s.attribute = 'status' AND s.raw = v.status_raw),
starts AS (SELECT l.* FROM listed l LEFT JOIN listed p
             ON p.processor = l.processor AND p.card_id = l.card_id AND p.n = l.n - 1 AND p.state IS NOT DISTINCT FROM l.state
           WHERE p.n IS NULL),
breaks AS (SELECT s.processor, s.card_id, s.n, min(f.feed_date) AS valid_to
           FROM starts s JOIN files f ON f.processor = s.processor AND f.n > s.n
           LEFT JOIN listed l ON l.processor = s.processor AND l.card_id = s.card_id AND l.n = f.n AND l.state IS NOT DISTINCT FROM s.state
           WHERE l.n IS NULL GROUP BY ALL)
SELECT s.processor, s.card_id, s.state.c AS customer_id, s.state.t AS card_type, s.state.s AS status,
       s.feed_date AS valid_from, b.valid_to
FROM starts s LEFT JOIN breaks b USING (processor, card_id, n)
"""

TRUSTED_TRANSACTIONS_SQL = """
WITH known AS (SELECT card_id_a AS id FROM cards_processor_a UNION SELECT card_id_b FROM cards_processor_b),
dated AS (
  SELECT *, translate(trim(card_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy,
         CASE WHEN regexp_full_match(tx_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(tx_date, '%Y-%m-%d')
              WHEN regexp_full_match(tx_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(tx_date, '%d/%m/%Y') END AS day
  FROM tx_anomalies),
usable AS (
  SELECT tx_id, CASE WHEN card_id IN (SELECT id FROM known WHERE id IS NOT NULL) THEN card_id ELSE tidy END AS card_id, amount,
         CAST(day AS DATE) AS tx_date, card_id NOT IN (SELECT id FROM known WHERE id IS NOT NULL) OR tx_date LIKE '%/%' AS mended
  FROM dated WHERE amount > 0 AND NOT isnan(amount) AND day <= DATE '2026-06-17'
    AND (card_id IN (SELECT id FROM known) OR tidy IN (SELECT id FROM known)))
SELECT tx_id, any_value(card_id) AS card_id, any_value(amount) AS amount, any_value(tx_date) AS tx_date, bool_and(mended) AS mended
FROM usable GROUP BY tx_id HAVING count(DISTINCT (card_id, amount, tx_date)) = 1
"""
