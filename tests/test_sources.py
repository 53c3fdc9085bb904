"""CSV, JSON report and table sources: exact round trips, typed loads, retention."""

import csv
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from cardlake.operators import quality as Q
from cardlake.plans.quality import read_report, write_report
from cardlake.schemas import CLEAN_TRANSACTIONS, CUSTOMERS
from cardlake.sources import warehouse as W
from cardlake.sources.files import read_csv, read_raw_csv, read_text_csv, write_csv
from tests import sample_data as S


def test_csv_roundtrip_keeps_text_exactly(spark, scratch):
    # made-up names with blanks, accents, quotes, commas, an empty string and a long value
    rows = [(1, "  Ñandú Pérez ", "Gold ", date(2020, 1, 1)), (2, 'say "hi", ok', None, None),
            (3, "", " Silver", date(2025, 12, 31)), (4, "x" * 500, "GOLD", date(2015, 2, 28)), (5, None, "", None),
            (6, "two\nlines, \"quoted\"\r\nand a third", "Gold", None)]
    df = spark.createDataFrame(rows, CUSTOMERS)
    write_csv(df, scratch + "/c")
    write_csv(df, scratch + "/c")   # replaces, does not append
    back = read_csv(spark, scratch + "/c", CUSTOMERS)
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])


def test_csv_of_other_programs(spark, scratch):
    # made-up text as other programs quote it: doubled quotes, closing backslashes, line breaks
    rows = [("1", 'say ""hi"", you', "end\\"), ("2", "two\nlines", "a,b"), ("3", "", '""')]
    os.makedirs(scratch)
    with open(scratch + "/other.csv", "w", newline="") as file:
        file.write("id,a,b\n" + "".join(f'{i},"{a}","{b}"\n' for i, a, b in rows) + '4,,x\\\n5,last,"\\"\n')
    want = [(i, a.replace('""', '"'), b.replace('""', '"')) for i, a, b in rows] + [("4", None, "x\\"), ("5", "last", "\\")]
    assert [tuple(r) for r in read_text_csv(spark, scratch + "/other.csv").collect()] == want
    write_csv(read_text_csv(spark, scratch + "/other.csv").coalesce(1), scratch + "/ours")
    [part] = [f for f in os.listdir(scratch + "/ours") if f.endswith(".csv")]
    with open(f"{scratch}/ours/{part}", newline="") as file:
        assert list(csv.reader(file))[1:] == [[x or "" for x in r] for r in want]


def test_csv_without_line_breaks_is_split(spark, scratch):
    write_csv(spark.range(50_000).selectExpr("id", """'some "text"' AS a""").coalesce(1), scratch + "/c")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        split, whole = (read_text_csv(spark, scratch + "/c", line_breaks=b) for b in (False, True))
        assert split.rdd.getNumPartitions() > 3 and whole.rdd.getNumPartitions() == 1
        assert split.distinct().count() == whole.distinct().count() == 50_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_binds_columns_by_name(spark, scratch):
    spark.createDataFrame([("2024-01-02", 7.5, "A1", 3)], "tx_date string, amount double, card_id string, tx_id long") \
        .write.option("header", "true").csv(scratch + "/swapped")
    assert [tuple(r) for r in read_csv(spark, scratch + "/swapped", CLEAN_TRANSACTIONS).collect()] == [
        (3, "A1", 7.5, date(2024, 1, 2))]


def test_raw_csv_tokens_and_bad_dates(spark, scratch):
    path = scratch + "/raw.csv"
    # a made-up dirty feed written as plain text
    text = "tx_id,card_id,amount,tx_date,extra_column\n1, A1,NaN,2024-13-01,\n2,NA,null,,x\n3,B2,5.5,2024-01-01,pos\n"
    spark.sparkContext.parallelize([text], 1).saveAsTextFile(path)
    rows = read_raw_csv(spark, path, {"tx_id": "bigint", "amount": "double"}).orderBy("tx_id").collect()
    assert [tuple(r) for r in rows] == [(1, " A1", None, "2024-13-01", None), (2, None, None, None, "x"),
                                        (3, "B2", 5.5, "2024-01-01", "pos")]


def test_report_json_roundtrip(spark, scratch):
    keys = Q.key_universe(S.feed_a(spark), S.feed_b(spark))
    raw = S.dirty(spark)
    report = Q.quality_report(Q.flag_rows(raw, keys, date(2026, 6, 17)), raw.columns)
    write_report(report, scratch + "/report")
    write_report(report, scratch + "/report")
    files = [f for f in spark.sparkContext.wholeTextFiles(scratch + "/report").collect() if f[0].endswith(".json")]
    assert len(files) == 1 and files[0][1].count("\n") == 1
    back = {r["metric"]: (r["value"], list(r["items"])) for r in read_report(spark, scratch + "/report").collect()}
    assert back == {r["metric"]: (r["value"], list(r["items"])) for r in report.collect()}


def test_typed_load_replaces_and_refuses_its_source(spark, scratch):
    src = scratch + "/clean_csv"
    write_csv(spark.createDataFrame([(1, "A1", 2.0, date(2024, 1, 1))], CLEAN_TRANSACTIONS), src)
    for _ in range(2):
        assert W.load_table(read_text_csv(spark, src), scratch + "/typed", CLEAN_TRANSACTIONS, source=src) == 1
    assert spark.read.parquet(scratch + "/typed").count() == 1
    with pytest.raises(W.SameSourceAndTarget):
        W.load_table(read_text_csv(spark, src), src, CLEAN_TRANSACTIONS, source=src)
    for target in ("file://" + src, src + "/", src + "/inner", scratch):
        with pytest.raises(W.SameSourceAndTarget):
            W.load_table(read_text_csv(spark, src), target, CLEAN_TRANSACTIONS, source=src)
    assert read_text_csv(spark, src).count() == 1


def test_expire_partitions_drops_whole_old_partitions(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS expire_test LOCATION '{scratch}/wh'")
    rows = [(i, date(2024, 1, 1 + i % 20), float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "tx_id long, tx_date date, amount double")
    W.save_clustered_table(df, "expire_test.bi", ["tx_date"], [])
    dropped = W.expire_partitions(spark, "expire_test.bi", "tx_date", 10, date(2024, 1, 20))
    assert dropped == [date(2024, 1, d) for d in range(1, 10)]
    assert W.expire_partitions(spark, "expire_test.bi", "tx_date", 10, date(2024, 1, 20)) == []
    kept = spark.table("expire_test.bi")
    assert kept.count() == sum(1 for r in rows if r[1] >= date(2024, 1, 10))


def test_refresh_summary_touches_only_given_dates(spark, scratch):
    rows = [(date(2024, 1, 1 + i % 3), "V", 1.0) for i in range(9)] + [(None, "V", 1.0)]
    df = spark.createDataFrame(rows, "tx_date date, card_type string, amount double")
    measures = lambda: [F.count("*").alias("n"), F.sum("amount").alias("s")]
    spark.sql(f"CREATE DATABASE refresh_test LOCATION '{scratch}/wh'")
    table = "refresh_test.daily"

    def summary():
        return {r["tx_date"]: (r["n"], r["s"]) for r in spark.table(table).collect()}

    def files(*days):
        return {r[0] for r in spark.table(table).where(F.coalesce(F.dayofmonth("tx_date"), F.lit(0)).isin(*days))
                .select("_metadata.file_path").collect()}

    # a refresh of single dates also starts a table
    W.refresh_summary(df, table, "tx_date", ["card_type"], measures(), [date(2024, 1, 3)])
    assert summary() == {date(2024, 1, 3): (3, 3.0)}
    W.refresh_summary(df, table, "tx_date", ["card_type"], measures())
    others = files(0, 2, 3)
    more = df.unionByName(spark.createDataFrame([(date(2024, 1, 1), "V", 5.0), (date(2024, 1, 2), "V", 7.0)], df.schema))
    W.refresh_summary(more, table, "tx_date", ["card_type"], measures(), [date(2024, 1, 1)])
    assert summary() == {None: (1, 1.0), date(2024, 1, 1): (4, 8.0), date(2024, 1, 2): (3, 3.0), date(2024, 1, 3): (3, 3.0)}
    assert files(0, 2, 3) == others
    # the second day has lost its rows, and the ninth never had any
    others = files(0, 3)
    W.refresh_summary(df.where("day(tx_date) != 2"), table, "tx_date", ["card_type"], measures(),
                      [date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 9)])
    assert summary() == {None: (1, 1.0), date(2024, 1, 1): (3, 3.0), date(2024, 1, 3): (3, 3.0)}
    assert files(0, 3) == others
    # no refreshed date has rows
    W.refresh_summary(df.limit(0), table, "tx_date", ["card_type"], measures(), [date(2024, 1, 1)])
    assert summary() == {None: (1, 1.0), date(2024, 1, 3): (3, 3.0)}


def test_write_tasks_grow_with_the_files_read(spark, scratch, monkeypatch):
    spark.range(100_000).write.parquet(scratch + "/ids")
    ids = spark.read.parquet(scratch + "/ids")
    made = spark.createDataFrame([(1,)], "id long")   # its size is unknown to Spark
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert W.write_tasks(ids.join(made, "id")) == least
    monkeypatch.setattr(W, "TASK_BYTES", 10_000)
    assert W.write_tasks(ids.join(made, "id")) > 30


def test_latest_version_merge_is_idempotent_and_order_free(spark, data_dir, scratch):
    from cardlake.operators.versions import latest_per_key, merge_latest, read_latest
    from cardlake.sources.tables import Tables
    tx = Tables(spark, f"{data_dir}/sf0.001").card_transactions
    want = sorted(tuple(r) for r in latest_per_key(tx).collect())
    one, two = tx.where("posted_at >= '2024-06-01'"), tx.where("posted_at < '2024-06-01'")
    merge_latest(tx.limit(0), scratch + "/current")
    assert read_latest(spark, scratch + "/current", tx.schema).count() == 0
    for part in (one, two, tx, one):   # later postings first, then replays
        merge_latest(part, scratch + "/current")
    assert sorted(tuple(r) for r in read_latest(spark, scratch + "/current", tx.schema).collect()) == want


def test_failed_merge_keeps_one_row_per_id(spark, scratch):
    from cardlake.operators.versions import merge_latest, read_latest
    old = spark.range(40).selectExpr("id AS tx_id", "1L AS card_id", "1D AS amount", "DATE'2025-01-01' AS tx_date",
                                     "TIMESTAMP'2025-01-01' AS posted_at")
    merge_latest(old, scratch + "/current")
    new = old.withColumn("amount", F.lit(2.0)).withColumn("posted_at", F.expr("TIMESTAMP'2025-02-01'"))
    broken = new.withColumn("amount", F.expr("if(tx_id = 39, raise_error('made up for the test'), amount)").cast("double"))
    with pytest.raises(Exception, match="made up for the test"):
        merge_latest(broken, scratch + "/current")

    def amounts():
        return sorted((r["tx_id"], r["amount"]) for r in read_latest(spark, scratch + "/current", old.schema).collect())
    assert amounts() == [(i, 1.0) for i in range(40)]
    merge_latest(new, scratch + "/current")
    assert amounts() == [(i, 2.0) for i in range(40)]


def test_compaction_keeps_one_stored_row_per_id(spark, scratch):
    from cardlake.operators.versions import compact_latest, merge_latest, read_latest
    target = scratch + "/current"
    old = spark.range(40).selectExpr("id AS tx_id", "nullif(id, 3) AS card_id", "1D AS amount", "DATE'2025-01-01' AS tx_date",
                                     "TIMESTAMP'2025-01-01' AS posted_at")
    new = old.where("tx_id < 10").withColumn("posted_at", F.expr("TIMESTAMP'2025-02-01'"))

    def stored(generation):
        return spark.read.schema(old.schema).parquet(f"{target}/generation={generation}").count()

    def table():
        return sorted(tuple(r) for r in read_latest(spark, target, old.schema).collect())

    for updates in (old, old, new, new, old):   # what is stored already is not stored again
        merge_latest(updates, target)
    assert stored(0) == 50
    before = table()
    compact_latest(spark, target, old.schema)
    assert stored(1) == 40 and table() == before

    # a compaction that stops before its end leaves files without the mark of a complete write
    old.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(target + "/generation=2")
    assert table() == before
    merge_latest(new.withColumn("posted_at", F.expr("TIMESTAMP'2025-03-01'")), target)
    assert stored(1) == 50 and stored(2) == 1
    compact_latest(spark, target, old.schema)
    assert stored(3) == 40 and table() != before
