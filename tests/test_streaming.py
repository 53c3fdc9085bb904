"""Streaming jobs over files that arrive in several batches, with a restart in between.

The postings are made up for the tests.
"""
from datetime import date, datetime, timedelta, timezone

from cardlake.operators import quality as Q
from cardlake.operators.versions import latest_per_key, read_latest
from cardlake.streaming import jobs as J
from tests import sample_data as S

TX_SCHEMA = "tx_id long, card_id long, amount double, tx_date date, posted_at timestamp"
CARD = "card_id long, customer_id long, card_type string, status string"


def postings(spark):
    base = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(60):
        card = [1, 2, 3, None, 99][i % 5]
        rows.append((i, card, float(i % 7) if i % 11 else None, date(2025, 1, 1 + i % 3), base + timedelta(hours=i)))
    rows.append((5, 1, 100.0, date(2025, 1, 3), base + timedelta(days=90)))   # a correction posted late
    rows.append((6, 2, 6.0, date(2025, 1, 1), base + timedelta(hours=6)))     # an exact resend
    return spark.createDataFrame(rows, TX_SCHEMA)


def land(df, folder, parts):
    """Write ``df`` as ``parts`` files in posted_at order, as postings would arrive."""
    ordered = df.orderBy("posted_at").collect()
    size = -(-len(ordered) // parts)
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def run_in_two_goes(spark, folder, start, *sinks):
    """Land half the files, run to completion, land the rest, restart from the checkpoint."""
    source = postings(spark)
    first, second = source.where("posted_at < '2025-01-02 06:00:00'"), source.where("posted_at >= '2025-01-02 06:00:00'")
    land(first, folder + "/in", 3)
    stream = J.read_stream(spark, folder + "/in/*", source.schema, batch_bytes=1)
    J._await(start(stream, *sinks))
    land(second, folder + "/in2", 3)
    stream = J.read_stream(spark, folder + "/in*/*", source.schema, batch_bytes=1)
    J._await(start(stream, *sinks))
    return source


def test_daily_spend_matches_batch(spark, scratch):
    cards = spark.createDataFrame([(1, 1, "Visa", "Active"), (2, 1, None, "Active"), (3, 2, "Orbe", "Blocked")], CARD)
    source = run_in_two_goes(spark, scratch, lambda s, sink, ck: J.start_daily_spend(s, cards, sink, ck),
                             scratch + "/daily", scratch + "/ck")
    got = {(r[0], r[1]): (r[2], r[3]) for r in J.read_daily_spend(spark, scratch + "/daily").collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in source.join(cards, "card_id").groupBy("tx_date", "card_type")
            .agg({"*": "count", "amount": "sum"}).select("tx_date", "card_type", "count(1)", "sum(amount)").collect()}
    assert got == want


def test_latest_version_upserts(spark, scratch):
    source = run_in_two_goes(spark, scratch, lambda s, tgt, ck: J.start_latest_version(s, tgt, ck),
                             scratch + "/current", scratch + "/ck")
    got = sorted(tuple(r) for r in read_latest(spark, scratch + "/current", source.schema).collect())
    want = sorted(tuple(r) for r in latest_per_key(source).collect())
    assert got == want
    assert [r for r in got if r[0] == 5][0][2] == 100.0


def test_orphan_monitor(spark, scratch):
    cards = spark.createDataFrame([(1, 1, "Visa", "Active"), (2, 1, "Visa", "Active"), (3, 1, "Visa", "Active")], CARD)
    source = run_in_two_goes(spark, scratch, lambda s, sink, ck: J.start_orphan_monitor(s, cards, sink, ck),
                             scratch + "/orphans", scratch + "/ck")
    got = spark.read.parquet(scratch + "/orphans").count()
    assert got == source.join(cards, "card_id", "left_anti").count()


def test_feed_validation_matches_batch_cleaning(spark, scratch):
    raw = S.dirty(spark)
    keys = Q.key_universe(S.feed_a(spark), S.feed_b(spark))
    land_rows = raw.collect()
    for i in range(0, 20, 7):
        spark.createDataFrame(land_rows[i:i + 7], raw.schema).coalesce(1).write.parquet(f"{scratch}/in/b{i}")
    for _ in range(2):   # the second run resumes from the checkpoint and adds nothing
        stream = J.read_stream(spark, scratch + "/in/*", raw.schema, batch_bytes=1)
        J._await(J.start_feed_validation(stream, keys, scratch + "/sink", scratch + "/ck", date(2026, 6, 17)))
    clean = spark.read.parquet(scratch + "/sink/clean").drop("batch_id").collect()
    assert [tuple(r) for r in clean] == [(1, "A-1", 10.0, date(2025, 1, 5))]
    counts = spark.read.parquet(scratch + "/sink/counts").agg({"rows_in": "sum", "rows_kept": "sum"}).first()
    assert (counts["sum(rows_in)"], counts["sum(rows_kept)"]) == (8, 1)
    assert spark.read.parquet(scratch + "/sink/quarantine").count() == 7
