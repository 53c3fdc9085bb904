"""Streaming jobs: daily spend, usage alerts, orphan monitor, feed validation, latest versions.

Each ``start_*`` function takes a streaming DataFrame and output folders and
starts one query with its own checkpoint, so a restart resumes from the last
committed batch. Every batch adds its own files and rewrites none of an earlier
batch; the ``read_*`` functions put the batches together. Postings arrive up to
months late and must still count, so the one stateful query (a count per card
and month) keeps no watermark.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions import month_of
from cardlake.operators import card_history as H
from cardlake.operators import integration as I
from cardlake.operators import quality as Q
from cardlake.operators.versions import latest_per_key, merge_latest, read_latest
from cardlake.session import run_dir
from cardlake.sources.tables import Tables
from cardlake.plans.quality import CLEAN_TRANSACTIONS_SQL
from cardlake.plans.warehouse import daily_card_type_input, daily_measures
from cardlake.streaming.sinks import write_batch_folder

ALERT_COLUMNS = ["card_id", "month", "tx_mes"]
#: Input of one micro-batch; a larger file is a batch of its own.
BATCH_BYTES = 64 << 30


def read_stream(spark: SparkSession, path: str, schema, batch_bytes: int = BATCH_BYTES,
                base_path: str | None = None) -> DataFrame:
    """Parquet files at ``path`` (a folder, file or glob) as a stream of micro-batches of up to ``batch_bytes``.

    ``base_path`` is the folder that holds ``path`` when it names files rather
    than a folder.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_daily_spend(tx: DataFrame, cards: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Write each batch's counts and amounts per day and card type; ``read_daily_spend`` adds them up.

    A batch is summed per card and day before it meets the cards, so a busy card
    is one row a day in the join.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        daily = daily_card_type_input(cards, batch).groupBy("tx_date", "card_type").agg(*daily_measures())
        write_batch_folder(daily, sink, batch_id)

    return _start(tx.writeStream.foreachBatch(add), checkpoint, available_now)


def read_daily_spend(spark: SparkSession, sink: str) -> DataFrame:
    """Counts and amounts per day and card type over all batches."""
    batches = spark.read.schema("tx_date date, card_type string, total_transacciones long, monto_total double").parquet(sink)
    return batches.groupBy("tx_date", "card_type").agg(
        *[F.sum(c).alias(c) for c in ("total_transacciones", "monto_total")])


def start_high_usage_alerts(tx: DataFrame, sink: str, checkpoint: str, more_than: int = 20,
                            available_now: bool = True) -> StreamingQuery:
    """Count postings per card and month; keep the counts over ``more_than`` and log when each got there.

    Every batch writes the counts that it changed under ``counts`` and, under ``events``, the cards and months
    that no earlier batch has logged. A replayed batch replaces what it wrote, so each is logged once.
    """
    counts = tx.groupBy("card_id", month_of("tx_date").alias("month")).agg(F.count("*").alias("tx_mes"))

    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_folder(batch.where(F.col("tx_mes") > more_than).select(*ALERT_COLUMNS), f"{sink}/counts", batch_id)
        # read back, as the counts cannot be computed twice without updating the state twice
        raised = _alert_batches(spark, f"{sink}/counts").where(F.col("batch_id") == batch_id).select(*ALERT_COLUMNS)
        if batch_id:
            logged = read_alert_events(spark, sink).where(F.col("batch_id") < batch_id)
            raised = raised.join(logged, [raised[c].eqNullSafe(logged[c]) for c in ("card_id", "month")], "left_anti")
        write_batch_folder(raised, f"{sink}/events", batch_id)

    return _start(counts.writeStream.outputMode("update").foreachBatch(alert), checkpoint, available_now)


def _alert_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("card_id long, month date, tx_mes long, batch_id long").parquet(path)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """One row per alerted card and month with its current count."""
    return _alert_batches(spark, f"{sink}/counts").groupBy("card_id", "month").agg(F.max("tx_mes").alias("tx_mes"))


def read_alert_events(spark: SparkSession, sink: str) -> DataFrame:
    """The event log: each alerted card and month once, with the batch that raised the alert and the count then."""
    return _alert_batches(spark, f"{sink}/events")


def start_orphan_monitor(tx: DataFrame, cards: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append postings whose card is unknown (null cards included) to a Parquet sink."""
    orphans = tx.join(cards.select("card_id"), "card_id", "left_anti").select("tx_id", "card_id", "amount", "posted_at")
    return _start(orphans.writeStream.format("parquet").outputMode("append").option("path", sink),
                  checkpoint, available_now)


def start_feed_validation(feed: DataFrame, keys: DataFrame, sink: str, checkpoint: str, as_of: date = Q.DEFAULT_AS_OF,
                          available_now: bool = True) -> StreamingQuery:
    """Validate the raw feed per batch: clean rows, quarantine with flags, row counts.

    Each batch replaces its own ``batch_id=<n>`` folder under ``clean``,
    ``quarantine`` and ``counts``, so a replayed batch never repeats rows.
    """
    raw_columns = feed.columns
    flagged = Q.flag_rows(feed, keys, as_of)

    def validate(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_folder(Q.clean_rows(batch), f"{sink}/clean", batch_id)
            write_batch_folder(Q.rejected_rows(batch, raw_columns), f"{sink}/quarantine", batch_id)
            write_batch_folder(Q.row_counts(batch), f"{sink}/counts", batch_id)
        finally:
            batch.unpersist()

    return _start(flagged.writeStream.foreachBatch(validate), checkpoint, available_now)


def start_latest_version(tx: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch of postings into the keyed current-version table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, target, skip_stored=False)

    return _start(tx.writeStream.foreachBatch(merge), checkpoint, available_now)


def start_card_master(versions: DataFrame, crosswalk: DataFrame, rates: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Write, per batch of delivered feed rows, the cards they name as they now stand, standardised and priced.

    The state holds the newest listing of each card, so an older file that arrives late, or a file that is read twice,
    replaces nothing. A crosswalk or price table with a repeated key is rejected before the stream starts.
    """
    codes, prices = I.checked_crosswalk(crosswalk), I.checked_rates(rates)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(H.current_master(batch, codes, prices), sink, batch_id)

    return _start(H.newest_listings(versions).writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_card_master(spark: SparkSession, sink: str) -> DataFrame:
    """One row per card: its newest listing over all batches."""
    batches = spark.read.schema("processor string, card_id string, customer_id long, card_type string, status string, "
                                "monthly_total_cost double, feed_date date, feed_row_id long").parquet(sink)
    return latest_per_key(batches, H.CARD, ("feed_date", "feed_row_id")).select(*H.MASTER_COLUMNS)


def _await(query: StreamingQuery) -> None:
    """Wait until all input is processed, however long it takes; a failed query raises."""
    query.awaitTermination()


def _stream_of(spark: SparkSession, t: Tables, name: str) -> DataFrame:
    # A brace glob names exactly this file; a plain file path cannot be a stream source.
    return read_stream(spark, f"{t.folder.rstrip('/')}/{{{name}.parquet}}", getattr(t, name).schema,
                       base_path=t.folder)


def stream_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the postings into the daily summary per card type; returns the summary."""
    t, run = Tables(spark, folder), run_dir(spark, "stream_daily_spend")
    tx = _stream_of(spark, t, "card_transactions")
    _await(start_daily_spend(tx, t.cards, run + "/daily", run + "/checkpoint"))
    return read_daily_spend(spark, run + "/daily")


def stream_high_usage_alerts(spark: SparkSession, folder: str, more_than: int = 20) -> DataFrame:
    """Stream the postings into usage alerts; returns one row per alerted card and month."""
    t, run = Tables(spark, folder), run_dir(spark, "stream_high_usage_alerts")
    tx = _stream_of(spark, t, "card_transactions")
    _await(start_high_usage_alerts(tx, run + "/alerts", run + "/checkpoint", more_than))
    return read_alerts(spark, run + "/alerts").select(*ALERT_COLUMNS)


def stream_orphan_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the postings and collect those with an unknown card."""
    t, run = Tables(spark, folder), run_dir(spark, "stream_orphan_monitor")
    tx = _stream_of(spark, t, "card_transactions")
    _await(start_orphan_monitor(tx, t.cards, run + "/orphans", run + "/checkpoint"))
    return spark.read.parquet(run + "/orphans").select("tx_id", "card_id", "amount", "posted_at")


def stream_feed_validation(spark: SparkSession, folder: str, as_of: date = Q.DEFAULT_AS_OF) -> DataFrame:
    """Stream the raw feed through validation; returns the clean sink."""
    t, run = Tables(spark, folder), run_dir(spark, "stream_feed_validation")
    keys = Q.card_keys(t.cards_processor_a, t.cards_processor_b)
    feed = _stream_of(spark, t, "tx_anomalies")
    _await(start_feed_validation(feed, keys, run + "/sink", run + "/checkpoint", as_of))
    return spark.read.parquet(run + "/sink/clean").select("tx_id", "card_id", "amount", "tx_date")


def stream_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the postings into the current-version table keyed by transaction id."""
    t, run = Tables(spark, folder), run_dir(spark, "stream_latest_version")
    tx = _stream_of(spark, t, "card_transactions")
    _await(start_latest_version(tx, run + "/current", run + "/checkpoint"))
    return read_latest(spark, run + "/current", tx.schema)


def stream_card_master(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered processor files into the current card master; returns it."""
    t, run = Tables(spark, folder), run_dir(spark, "stream_card_master")
    versions = _stream_of(spark, t, "card_feed_versions")
    _await(start_card_master(versions, t.code_equivalences, t.financial_rules, run + "/master", run + "/checkpoint"))
    return read_card_master(spark, run + "/master")


STREAM_FEED_VALIDATION_SQL = CLEAN_TRANSACTIONS_SQL

STREAM_DAILY_SPEND_SQL = """
SELECT t.tx_date, ca.card_type, count(*) AS total_transacciones, sum(t.amount) AS monto_total
FROM card_transactions t JOIN cards ca ON ca.card_id = t.card_id
GROUP BY 1, 2
"""

STREAM_HIGH_USAGE_ALERTS_SQL = """
SELECT card_id, CAST(date_trunc('month', tx_date) AS DATE) AS month, count(*) AS tx_mes
FROM card_transactions GROUP BY 1, 2 HAVING count(*) > 20
"""

STREAM_ORPHAN_MONITOR_SQL = """
SELECT tx_id, card_id, amount, posted_at FROM card_transactions t
WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.card_id = t.card_id)
"""

STREAM_LATEST_VERSION_SQL = """
SELECT tx_id, card_id, amount, tx_date, posted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tx_id
             ORDER BY posted_at DESC, amount DESC NULLS LAST, card_id DESC NULLS LAST, tx_date DESC) AS rn
  FROM card_transactions)
WHERE rn = 1
"""

STREAM_CARD_MASTER_SQL = """
WITH newest AS (SELECT * FROM card_feed_versions
  QUALIFY row_number() OVER (PARTITION BY processor, card_id ORDER BY feed_date DESC, feed_row_id DESC) = 1),
codes AS (SELECT attribute, 'A' AS processor, value_processor_a AS raw, value_standard FROM code_equivalences
  UNION ALL SELECT attribute, 'B', value_processor_b, value_standard FROM code_equivalences)
SELECT n.processor, n.card_id, n.customer_id, t.value_standard AS card_type, s.value_standard AS status,
       r.interest_rate * 1000 + r.commission + r.insurance_fee AS monthly_total_cost, n.feed_date
FROM newest n
LEFT JOIN codes t ON t.attribute = 'card_type' AND t.processor = n.processor AND t.raw = n.card_type_raw
LEFT JOIN codes s ON s.attribute = 'status' AND s.processor = n.processor AND s.raw = n.status_raw
LEFT JOIN financial_rules r ON r.processor = n.processor AND r.card_type_raw = n.card_type_raw
"""
