"""The daily run from CSV files, over the made-up sample rows."""

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from cardlake.plans.full_run import full_run
from cardlake.plans.quality import read_report
from cardlake.session import work_dir
from cardlake.sources.files import write_csv
from tests import sample_data as S

OUTPUTS = {"quality_report", "clean_transactions", "typed_load", "card_master", "enriched_transactions", "row_counts"}


def csv_folder(spark, folder, compression="none", **other):
    tables = {"customers": S.customers(spark), "cards": S.cards(spark), "cards_processor_a": S.feed_a(spark),
              "cards_processor_b": S.feed_b(spark), "code_equivalences": S.crosswalk(spark), "financial_rules": S.rates(spark),
              "tx_anomalies": S.dirty(spark), "card_transactions": S.transactions(spark).withColumn("posted_at", F.lit(datetime(2025, 9, 1)))}
    for name, table in {**tables, **other}.items():
        write_csv(table, f"{folder}/{name}.csv", compression)
    return folder


def everything(spark, target):
    tables = {name: sorted(map(str, spark.read.parquet(f"{target}/{name}").collect())) for name in OUTPUTS - {"quality_report", "clean_transactions"}}
    return tables | {"report": sorted(map(str, read_report(spark, f"{target}/quality_report").collect()))}


def test_a_second_run_leaves_the_same_outputs_and_nothing_else(spark, scratch):
    source, target, loaded_at = csv_folder(spark, scratch + "/in"), scratch + "/out", datetime(2026, 6, 1, tzinfo=timezone.utc)
    stages = f"{work_dir(spark)}/stage"
    before = set(os.listdir(stages)) if os.path.isdir(stages) else set()
    counts = sorted(map(tuple, full_run(spark, source, target, date(2026, 6, 17), loaded_at).collect()))
    assert counts == [("card_master", 5, 5), ("clean_transactions", 8, 1), ("enriched_transactions", 8, 8), ("typed_load", 1, 1)]
    first = everything(spark, target)
    full_run(spark, source, target, date(2026, 6, 17), loaded_at)
    assert everything(spark, target) == first
    assert set(os.listdir(target)) == OUTPUTS
    assert set(os.listdir(stages)) == before


def test_a_failed_run_keeps_the_last_outputs(spark, scratch):
    target = scratch + "/out"
    full_run(spark, csv_folder(spark, scratch + "/in"), target)
    first = everything(spark, target)
    with pytest.raises(Exception, match="price table repeats a key"):
        full_run(spark, csv_folder(spark, scratch + "/bad", financial_rules=S.rates(spark, [*S.RATES, S.RATES[0]])), target)
    assert everything(spark, target) == first


def test_compressed_files_give_the_same_outputs(spark, scratch):
    loaded_at = datetime(2026, 6, 1, tzinfo=timezone.utc)
    for name in ("none", "gzip"):
        full_run(spark, csv_folder(spark, f"{scratch}/{name}", name), f"{scratch}/out-{name}", loaded_at=loaded_at)
    assert any(f.endswith(".csv.gz") for f in os.listdir(f"{scratch}/gzip/customers.csv"))
    assert everything(spark, f"{scratch}/out-gzip") == everything(spark, f"{scratch}/out-none")


def test_empty_tables_give_zero_counts(spark, scratch):
    empty = {name: table.limit(0) for name, table in (
        ("tx_anomalies", S.dirty(spark)), ("cards_processor_a", S.feed_a(spark)), ("cards_processor_b", S.feed_b(spark)),
        ("card_transactions", S.transactions(spark).withColumn("posted_at", F.lit(datetime(2025, 9, 1)))))}
    counts = full_run(spark, csv_folder(spark, scratch + "/in", **empty), scratch + "/out").collect()
    assert sorted(map(tuple, counts)) == [(n, 0, 0) for n in ("card_master", "clean_transactions", "enriched_transactions", "typed_load")]
