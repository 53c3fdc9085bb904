"""Physical plans: equi-joins for the crosswalk, no Python UDFs, pruned scans."""

from datetime import date

from cardlake.operators import analytics as A
from cardlake.operators import integration as I
from cardlake.plans import warehouse as Wp
from cardlake.sources.tables import Tables
from cardlake.sources.warehouse import read_range
from cardlake.schemas import ENRICHED_TRANSACTIONS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_card_master_has_no_nested_loop_join(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    text = plan(I.card_master(t.cards_processor_a, t.cards_processor_b, t.code_equivalences, t.financial_rules))
    assert "NestedLoop" not in text and "CartesianProduct" not in text
    assert "BroadcastHashJoin" in text


def test_reports_use_no_python_udf(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    frames = [A.segment_card_type_kpis(t.customers, t.cards, t.card_transactions),
              A.percentile_by_card_type(t.cards, t.card_transactions),
              A.late_postings(t.card_transactions)]
    for df in frames:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_date_range_prunes_partitions_and_columns(spark, data_dir, scratch):
    target = scratch + "/bi"
    Wp.write_enriched(spark, f"{data_dir}/sf0.001", target)
    df = read_range(spark, target, "tx_date", date(2025, 1, 1), date(2025, 1, 31),
                    ["tx_id", "tx_date", "amount"], ENRICHED_TRANSACTIONS)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(tx_date" in text
    assert "ReadSchema: struct<tx_id:bigint,amount:double>" in text
    assert all(date(2025, 1, 1) <= r["tx_date"] <= date(2025, 1, 31) for r in df.collect())


def test_filters_reach_the_scan(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    text = plan(A.blocked_card_holders(t.customers, t.cards))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Blocked)" in text


def test_catalog_range_read_lists_only_the_range(spark, data_dir):
    from cardlake.sources.warehouse import read_table_range
    table = f"{Wp.run_database(spark, 'test')}.bi"
    Wp.save_enriched(spark, f"{data_dir}/sf0.001", table)
    df = read_table_range(spark, table, "tx_date", date(2025, 1, 1), date(2025, 1, 31), ["tx_id", "amount"])
    df.collect()
    text = plan(df)
    days = spark.table(table).select("tx_date").distinct().where("tx_date BETWEEN '2025-01-01' AND '2025-01-31'").count()
    assert f"InMemoryFileIndex({days} paths)" in text
    assert "ReadSchema: struct<tx_id:bigint,amount:double>" in text


def test_partitioned_writes_range_partition_with_spread(spark, data_dir):
    from cardlake.sources.warehouse import clustered
    t = Tables(spark, f"{data_dir}/sf0.001")
    master = I.card_master(t.cards_processor_a, t.cards_processor_b, t.code_equivalences, t.financial_rules)
    text = plan(clustered(master, ["load_date"], ["processor", "customer_id", "card_type", "status"], ["card_id"]))
    exchange = next(line for line in text.split("\n") if "Exchange rangepartitioning(" in line)
    # the constant load date leads, the spread column ends the key, and the task count is explicit
    assert exchange.index("processor") < exchange.index("status") < exchange.index("card_id")
    assert "8), REPARTITION_BY_NUM" in exchange
