"""Laws that hold on any input: partitions of the input, idempotence, row counts."""

import math
from datetime import date

from cardlake.operators import analytics as A
from cardlake.operators import integration as I
from cardlake.operators import quality as Q
from cardlake.sources.tables import Tables

AS_OF = date(2026, 6, 17)


def _multiset(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_clean_and_rejected_partition_the_feed(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    raw = t.tx_anomalies
    keys = Q.key_universe(t.cards_processor_a, t.cards_processor_b)
    flagged = Q.flag_rows(raw, keys, AS_OF)
    clean = flagged.where("_clean").select(*raw.columns)
    rejected = Q.rejected_rows(flagged, raw.columns).select(*raw.columns)
    assert _multiset(clean.unionByName(rejected)) == _multiset(raw)


def test_cleaning_is_idempotent(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    keys = Q.key_universe(t.cards_processor_a, t.cards_processor_b)
    once = Q.clean(t.tx_anomalies, keys, AS_OF)
    again_input = once.selectExpr("tx_id", "card_id", "amount", "CAST(tx_date AS STRING) AS tx_date")
    assert _multiset(Q.clean(again_input, keys, AS_OF)) == _multiset(once)


def test_semi_and_anti_partition_the_feed(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    keys = Q.key_universe(t.cards_processor_a, t.cards_processor_b)
    raw = t.tx_anomalies
    assert _multiset(Q.keep_known(raw, keys).unionByName(Q.unknown_keys(raw, keys))) == _multiset(raw)


def test_card_master_keeps_row_count(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    master = I.card_master(t.cards_processor_a, t.cards_processor_b, t.code_equivalences, t.financial_rules)
    assert master.count() == t.cards_processor_a.count() + t.cards_processor_b.count()


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    base = A.segment_card_type_kpis(t.customers, t.cards, t.card_transactions)
    shuffled = A.segment_card_type_kpis(t.customers.repartition(7), t.cards.repartition(3),
                                        t.card_transactions.repartition(11, "tx_id"))
    a = {(r[0], r[1]): (r[2], round(r[3], 6)) for r in base.collect()}
    b = {(r[0], r[1]): (r[2], round(r[3], 6)) for r in shuffled.collect()}
    assert a == b


def test_dormant_and_used_cards_partition_the_cards(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    dormant = A.dormant_cards(t.cards, t.card_transactions).count()
    used = t.cards.join(t.card_transactions.select("card_id").distinct(), "card_id", "left_semi").count()
    assert dormant + used == t.cards.count()
