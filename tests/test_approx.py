"""Approximate queries stay within their stated error bounds of the exact answers."""

import math

import pytest

from cardlake.plans import reports
from tests.duck import connect


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(folder):
    return connect(folder)


def _rank_ok(con, value, p, eps, where="amount IS NOT NULL", table="card_transactions"):
    n, le, lt = con.execute(f"""SELECT count(*), count_if(amount <= {value}), count_if(amount < {value})
                                FROM {table} WHERE {where}""").fetchone()
    return le >= math.floor((p - eps) * n) and lt <= math.ceil((p + eps) * n)


def test_approx_percentile_rank(spark, folder, con):
    row = reports.approx_amount_percentile(spark, folder).first()
    assert row["p"] == 0.9
    assert con.execute(f"SELECT count(*) FROM card_transactions WHERE amount = {row['amount_percentile']}").fetchone()[0] > 0
    assert _rank_ok(con, row["amount_percentile"], 0.9, 0.001)


def test_approx_high_values_bounds(spark, folder, con):
    got = reports.approx_high_value_transactions(spark, folder)
    t = got.agg({"amount": "min"}).first()[0]
    hi, lo = con.execute("""SELECT quantile_cont(amount, 0.901), quantile_cont(amount, 0.899)
                            FROM card_transactions""").fetchone()
    above_hi = con.execute(f"SELECT count(*) FROM card_transactions WHERE amount > {hi}").fetchone()[0]
    assert got.where(f"amount > {hi}").count() == above_hi
    assert got.where(f"amount <= {lo}").count() == 0
    assert t > lo


def test_approx_distinct_cards_within_five_percent(spark, folder, con):
    got = {r["segment"]: r["distinct_cards"] for r in reports.approx_distinct_cards_by_segment(spark, folder).collect()}
    exact = dict(con.execute("""SELECT cu.segment, count(DISTINCT t.card_id) FROM card_transactions t
                                JOIN cards ca ON ca.card_id = t.card_id
                                LEFT JOIN customers cu ON cu.customer_id = ca.customer_id GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for segment, n in exact.items():
        assert abs(got[segment] - n) <= 0.05 * n


def test_approx_quartiles_within_rank_error(spark, folder, con):
    rows = reports.approx_amount_quantiles_by_card_type(spark, folder).collect()
    exact_n = dict(con.execute("""SELECT ca.card_type, count(*) FROM card_transactions t
                                  JOIN cards ca ON ca.card_id = t.card_id WHERE t.amount IS NOT NULL GROUP BY 1""").fetchall())
    assert {r["card_type"]: r["n"] for r in rows} == exact_n
    for r in rows:
        assert r["q1"] <= r["median"] <= r["q3"]
        cond = "card_type IS NULL" if r["card_type"] is None else f"card_type = '{r['card_type']}'"
        table = "(SELECT t.amount, ca.card_type FROM card_transactions t JOIN cards ca ON ca.card_id = t.card_id)"
        for q, value in [(0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])]:
            assert _rank_ok(con, value, q, 0.01, where=f"amount IS NOT NULL AND {cond}", table=table)
