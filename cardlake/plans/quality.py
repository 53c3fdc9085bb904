"""Quality jobs for the raw transaction feed: checks, report, cleaning and typed loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import integration as I
from cardlake.operators import quality as Q
from cardlake.operators import rules as R
from cardlake.schemas import CLEAN_TRANSACTIONS
from cardlake.session import run_dir, stage, temporary_stages
from cardlake.sources.files import read_csv, read_json_object, read_text_csv, write_csv, write_json_object
from cardlake.sources.tables import Tables
from cardlake.sources.warehouse import load_table, write_row_counts

AS_OF = Q.DEFAULT_AS_OF


def _feed(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return t, t.tx_anomalies, Q.card_keys(t.cards_processor_a, t.cards_processor_b)


def write_report(report: DataFrame, path: str) -> None:
    """Replace the quality report at ``path`` with one JSON object."""
    write_json_object(Q.report_object(report), path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return Q.report_from_object(read_json_object(spark, path, Q.REPORT_SCHEMA))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw feed."""
    return Q.null_counts(Tables(spark, folder).tx_anomalies)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of earlier rows over all columns."""
    return Q.duplicate_rows(Tables(spark, folder).tx_anomalies)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating a transaction id."""
    return Q.duplicate_keys(Tables(spark, folder).tx_anomalies, ["tx_id"])


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw date text with its strictly parsed date."""
    return Q.parse_dates(Tables(spark, folder).tx_anomalies)


def future_dates(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Rows dated after ``as_of``."""
    return Q.future_dates(Tables(spark, folder).tx_anomalies, as_of)


def negative_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a negative amount."""
    return Q.negative_values(Tables(spark, folder).tx_anomalies)


def key_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct processor card ids."""
    return _feed(spark, folder)[2].distinct()


def unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose card is at neither processor, null cards included."""
    _, raw, keys = _feed(spark, folder)
    return Q.unknown_keys(raw, keys).select("tx_id", "card_id")


def keep_known(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose card exists at a processor."""
    _, raw, keys = _feed(spark, folder)
    return Q.keep_known(raw, keys)


def invalid_card_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unknown card ids with their row counts."""
    _, raw, keys = _feed(spark, folder)
    return Q.invalid_card_values(raw, keys)


def undocumented_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the raw feed that its documented schema does not list."""
    raw = Tables(spark, folder).tx_anomalies
    return spark.createDataFrame([(c,) for c in Q.undocumented_columns(raw)], "column_name string")


def clean_row_counts(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Rows read and rows kept by cleaning."""
    _, raw, keys = _feed(spark, folder)
    return Q.row_counts(Q.flag_rows(raw, keys, as_of))


def defects_by_processor(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Defect counts per processor named by the card id."""
    t, raw, keys = _feed(spark, folder)
    a_keys = t.cards_processor_a.select(F.col("card_id_a").alias("card_id")).where(F.col("card_id").isNotNull())
    return Q.defects_by_processor(Q.flag_rows(raw, keys, as_of), a_keys)


def quality_report(spark: SparkSession, folder: str, as_of: date = AS_OF, target: str | None = None) -> DataFrame:
    """Profile the raw feed and write the report as one JSON object in ``target``; returns its rows."""
    target = target or run_dir(spark, "quality_report")
    _, raw, keys = _feed(spark, folder)
    with temporary_stages(spark):
        flagged = stage(Q.flag_rows(raw, keys, as_of), "flagged")
        write_report(Q.quality_report(flagged, raw.columns), target + "/data_quality_report")
    return read_report(spark, target + "/data_quality_report")


def report_items(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """The report's complete item lists, one row per item."""
    _, raw, keys = _feed(spark, folder)
    return Q.report_items(Q.flag_rows(raw, keys, as_of), raw.columns)


def report_roundtrip(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Write the quality report as one JSON object and read it back as rows."""
    run = run_dir(spark, "report_roundtrip")
    _, raw, keys = _feed(spark, folder)
    report = Q.quality_report(Q.flag_rows(raw, keys, as_of), raw.columns)
    write_report(report, run + "/data_quality_report")
    return read_report(spark, run + "/data_quality_report")


def write_clean_csv(flagged: DataFrame, path: str) -> tuple[int, int]:
    """Write the clean rows as CSV; returns rows read and rows kept, counted during the write."""
    seen = Observation("clean")
    observed = flagged.observe(seen, F.count(F.lit(1)).alias("rows_in"), F.count_if("_clean").alias("rows_kept"))
    write_csv(Q.clean_rows(observed), path)
    return int(seen.get["rows_in"]), int(seen.get["rows_kept"])


def clean_transactions(spark: SparkSession, folder: str, as_of: date = AS_OF, target: str | None = None) -> DataFrame:
    """Write the clean rows as CSV in ``target``, replacing earlier output; returns them read back typed."""
    target = target or run_dir(spark, "clean_transactions")
    _, raw, keys = _feed(spark, folder)
    with temporary_stages(spark):
        counts = write_clean_csv(Q.flag_rows(raw, keys, as_of), target + "/transactions_clean")
    write_row_counts(spark, target, [("transactions_clean", *counts)])
    return read_csv(spark, target + "/transactions_clean", CLEAN_TRANSACTIONS)


def quality_rejects(spark: SparkSession, folder: str, as_of: date = AS_OF, target: str | None = None) -> DataFrame:
    """Write clean rows and, beside them, the quarantine of rejected rows with their flags."""
    target = target or run_dir(spark, "quality_rejects")
    _, raw, keys = _feed(spark, folder)
    with temporary_stages(spark):
        flagged = stage(Q.flag_rows(raw, keys, as_of), "flagged")
        read, kept = write_clean_csv(flagged, target + "/transactions_clean")
        Q.rejected_rows(flagged, raw.columns).write.mode("overwrite").parquet(target + "/quarantine")
    write_row_counts(spark, target, [("transactions_clean", read, kept), ("quarantine", read, read - kept)])
    return spark.read.parquet(target + "/quarantine")


def quality_run(spark: SparkSession, folder: str, as_of: date = AS_OF, target: str | None = None) -> DataFrame:
    """Report the raw feed's defects, then write the clean file; returns the clean rows."""
    target = target or run_dir(spark, "quality_run")
    _, raw, keys = _feed(spark, folder)
    with temporary_stages(spark):
        flagged = stage(Q.flag_rows(raw, keys, as_of), "flagged")
        write_report(Q.quality_report(flagged, raw.columns), target + "/data_quality_report")
        counts = write_clean_csv(flagged, target + "/transactions_clean")
    write_row_counts(spark, target, [("transactions_clean", *counts)])
    return read_csv(spark, target + "/transactions_clean", CLEAN_TRANSACTIONS)


def typed_load(spark: SparkSession, folder: str, as_of: date = AS_OF, target: str | None = None) -> DataFrame:
    """Load the clean CSV into a typed table, replacing its contents; loading twice is safe."""
    target = target or run_dir(spark, "typed_load")
    _, raw, keys = _feed(spark, folder)
    source, table = target + "/transactions_clean", target + "/transactions_typed"
    with temporary_stages(spark):
        read, kept = write_clean_csv(Q.flag_rows(raw, keys, as_of), source)
    written = load_table(read_text_csv(spark, source), table, CLEAN_TRANSACTIONS, source=source)
    write_row_counts(spark, target, [("transactions_clean", read, kept), ("transactions_typed", kept, written)])
    return spark.read.parquet(table)


def checked_load(spark: SparkSession, folder: str, as_of: date = AS_OF, target: str | None = None) -> DataFrame:
    """Write the quality report, then load the clean rows into the typed table."""
    target = target or run_dir(spark, "checked_load")
    _, raw, keys = _feed(spark, folder)
    with temporary_stages(spark):
        flagged = stage(Q.flag_rows(raw, keys, as_of), "flagged")
        write_report(Q.quality_report(flagged, raw.columns), target + "/data_quality_report")
        seen = Observation("checked_load")
        written = load_table(Q.clean_rows(flagged.observe(seen, F.count(F.lit(1)).alias("rows_in"))),
                             target + "/transactions_typed", CLEAN_TRANSACTIONS)
    write_row_counts(spark, target, [("transactions_typed", int(seen.get["rows_in"]), written)])
    return spark.read.parquet(target + "/transactions_typed")


def high_usage_bronze_cards(spark: SparkSession, folder: str, more_than: int = 20, as_of: date = AS_OF) -> DataFrame:
    """Rule 3: bronze processor cards with more than ``more_than`` clean rows in a month."""
    t, raw, keys = _feed(spark, folder)
    clean = Q.clean(raw, keys, as_of)
    unified = I.unify([(t.cards_processor_a, I.FEED_A), (t.cards_processor_b, I.FEED_B)])
    standardized = I.standardize(unified, I.checked_crosswalk(t.code_equivalences))
    return R.high_usage_bronze(clean, standardized, more_than)


KEYS_CTE = """keys AS (SELECT card_id_a AS card_id FROM cards_processor_a WHERE card_id_a IS NOT NULL
              UNION SELECT card_id_b FROM cards_processor_b WHERE card_id_b IS NOT NULL)"""

FLAGGED_CTE = f"""{KEYS_CTE},
p AS (SELECT r.*,
        CASE WHEN regexp_full_match(r.tx_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN CAST(try_strptime(r.tx_date, '%Y-%m-%d') AS DATE) END AS parsed,
        EXISTS (SELECT 1 FROM keys k WHERE k.card_id = r.card_id) AS known
      FROM tx_anomalies r),
f AS (SELECT p.*,
        (card_id IS NULL OR amount IS NULL OR isnan(amount) OR tx_date IS NULL) AS missing_value,
        (tx_date IS NOT NULL AND parsed IS NULL) AS bad_date,
        coalesce(parsed > DATE '2026-06-17', false) AS future_date,
        NOT known AS unknown_card,
        coalesce(amount <= 0 AND NOT isnan(amount), false) AS non_positive_amount
      FROM p),
g AS (SELECT f.*, NOT (missing_value OR bad_date OR future_date OR unknown_card OR non_positive_amount) AS clean
      FROM f)"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH {FLAGGED_CTE}
SELECT tx_id, card_id, amount, parsed AS tx_date FROM g WHERE clean
"""

REPORT_ITEMS_SQL = f"""
WITH {FLAGGED_CTE}
SELECT 'future_dates' AS metric, CAST(tx_id AS VARCHAR) AS item FROM g WHERE future_date
UNION ALL SELECT 'negative_amounts', CAST(tx_id AS VARCHAR) FROM g WHERE amount < 0 AND NOT isnan(amount)
UNION ALL SELECT DISTINCT 'invalid_cards', card_id FROM g WHERE unknown_card AND card_id IS NOT NULL
UNION ALL SELECT 'undocumented_columns', 'extra_column'
"""

QUALITY_RUN_SQL = CLEAN_TRANSACTIONS_SQL
TYPED_LOAD_SQL = CLEAN_TRANSACTIONS_SQL
CHECKED_LOAD_SQL = CLEAN_TRANSACTIONS_SQL

NULL_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'tx_id' AS column_name, CAST(count_if(tx_id IS NULL) AS BIGINT) AS null_count FROM tx_anomalies
  UNION ALL SELECT 'card_id', CAST(count_if(card_id IS NULL) AS BIGINT) FROM tx_anomalies
  UNION ALL SELECT 'amount', CAST(count_if(amount IS NULL OR isnan(amount)) AS BIGINT) FROM tx_anomalies
  UNION ALL SELECT 'tx_date', CAST(count_if(tx_date IS NULL) AS BIGINT) FROM tx_anomalies
  UNION ALL SELECT 'extra_column', CAST(count_if(extra_column IS NULL) AS BIGINT) FROM tx_anomalies)
WHERE null_count > 0
"""

DUPLICATE_ROWS_SQL = """
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tx_anomalies)) AS BIGINT) AS duplicate_rows
FROM tx_anomalies
"""

DUPLICATE_KEYS_SQL = """
SELECT CAST(count(*) - count(DISTINCT tx_id) AS BIGINT) AS duplicate_tx_ids FROM tx_anomalies
"""

PARSE_DATES_SQL = f"""
WITH {FLAGGED_CTE}
SELECT tx_id, tx_date AS tx_date_raw, parsed AS tx_date FROM g
"""

FUTURE_DATES_SQL = f"""
WITH {FLAGGED_CTE}
SELECT tx_id, parsed AS tx_date FROM g WHERE parsed > DATE '2026-06-17'
"""

NEGATIVE_VALUES_SQL = "SELECT tx_id, amount FROM tx_anomalies WHERE amount < 0"

KEY_UNIVERSE_SQL = f"WITH {KEYS_CTE} SELECT card_id FROM keys"

UNKNOWN_KEYS_SQL = f"""
WITH {FLAGGED_CTE}
SELECT tx_id, card_id FROM g WHERE unknown_card
"""

KEEP_KNOWN_SQL = f"""
WITH {FLAGGED_CTE}
SELECT tx_id, card_id, amount, tx_date, extra_column FROM g WHERE known
"""

INVALID_CARD_VALUES_SQL = f"""
WITH {FLAGGED_CTE}
SELECT card_id, count(*) AS rows FROM g WHERE unknown_card AND card_id IS NOT NULL GROUP BY card_id
"""

UNDOCUMENTED_COLUMNS_SQL = """
SELECT column_name FROM (DESCRIBE tx_anomalies)
WHERE column_name NOT IN ('tx_id', 'card_id', 'amount', 'tx_date')
"""

CLEAN_ROW_COUNTS_SQL = f"""
WITH {FLAGGED_CTE}
SELECT count(*) AS rows_in, CAST(count_if(clean) AS BIGINT) AS rows_kept FROM g
"""

QUALITY_REJECTS_SQL = f"""
WITH {FLAGGED_CTE}
SELECT tx_id, card_id, amount, tx_date, extra_column,
       missing_value, bad_date, future_date, unknown_card, non_positive_amount
FROM g WHERE NOT clean
"""

DEFECTS_BY_PROCESSOR_SQL = f"""
WITH {FLAGGED_CTE},
s AS (SELECT g.*,
        CASE WHEN card_id IS NULL THEN 'null'
             WHEN EXISTS (SELECT 1 FROM cards_processor_a a WHERE a.card_id_a = g.card_id) THEN 'A'
             WHEN known THEN 'B' ELSE 'unknown' END AS source
      FROM g)
SELECT source, count(*) AS rows,
       CAST(count_if(amount IS NULL OR isnan(amount)) AS BIGINT) AS missing_amount,
       CAST(count_if(amount <= 0) AS BIGINT) AS non_positive,
       CAST(count_if(bad_date) AS BIGINT) AS bad_date,
       CAST(count_if(future_date) AS BIGINT) AS future_date,
       CAST(count_if(tx_date IS NULL) AS BIGINT) AS missing_date
FROM s GROUP BY source
"""

QUALITY_REPORT_SQL = f"""
WITH {FLAGGED_CTE},
nulls AS (
  SELECT 'nulls:tx_id' AS metric, CAST(count_if(tx_id IS NULL) AS BIGINT) AS value FROM tx_anomalies
  UNION ALL SELECT 'nulls:card_id', CAST(count_if(card_id IS NULL) AS BIGINT) FROM tx_anomalies
  UNION ALL SELECT 'nulls:amount', CAST(count_if(amount IS NULL OR isnan(amount)) AS BIGINT) FROM tx_anomalies
  UNION ALL SELECT 'nulls:tx_date', CAST(count_if(tx_date IS NULL) AS BIGINT) FROM tx_anomalies
  UNION ALL SELECT 'nulls:extra_column', CAST(count_if(extra_column IS NULL) AS BIGINT) FROM tx_anomalies)
SELECT metric, value, CAST([] AS VARCHAR[]) AS items FROM nulls WHERE value > 0
UNION ALL
SELECT 'duplicate_rows', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tx_anomalies)) AS BIGINT),
       CAST([] AS VARCHAR[]) FROM tx_anomalies
UNION ALL
SELECT 'duplicate_tx_ids', CAST(count(*) - count(DISTINCT tx_id) AS BIGINT), CAST([] AS VARCHAR[]) FROM tx_anomalies
UNION ALL
SELECT 'future_dates', CAST(count_if(future_date) AS BIGINT),
       coalesce(list_transform(list_sort(list(tx_id) FILTER (WHERE future_date)), lambda x: CAST(x AS VARCHAR)),
                CAST([] AS VARCHAR[])) FROM g
UNION ALL
SELECT 'invalid_cards', CAST(count_if(unknown_card) AS BIGINT),
       coalesce(list_sort(list(DISTINCT card_id) FILTER (WHERE unknown_card AND card_id IS NOT NULL)),
                CAST([] AS VARCHAR[])) FROM g
UNION ALL
SELECT 'undocumented_columns', 1, ['extra_column']
UNION ALL
SELECT 'negative_amounts', CAST(count_if(amount < 0) AS BIGINT),
       coalesce(list_transform(list_sort(list(tx_id) FILTER (WHERE amount < 0)), lambda x: CAST(x AS VARCHAR)),
                CAST([] AS VARCHAR[])) FROM g
"""

REPORT_ROUNDTRIP_SQL = QUALITY_REPORT_SQL
