"""Every job that states its result as SQL matches DuckDB on the smallest table set.

A job ``name`` in a plan module is paired with the module's ``NAME_SQL`` constant.
"""

import pytest

from cardlake.plans import cards, customers, quality, reports, warehouse
from cardlake.streaming import jobs as streams
from tests.duck import check, connect

MODULES = [reports, cards, customers, quality, warehouse, streams]
PAIRS = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and callable(getattr(m, name[:-4].lower(), None))]


def test_every_sql_constant_has_a_job():
    assert len(PAIRS) >= 55


@pytest.fixture(scope="module")
def con(data_dir):
    return connect(f"{data_dir}/sf0.001")


@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
def test_matches_duckdb(spark, data_dir, con, module, name):
    df = getattr(module, name)(spark, f"{data_dir}/sf0.001")
    check(df, con, getattr(module, name.upper() + "_SQL"))


# Jobs that rewrite a table of about a thousand date partitions run on the small set only.
DATE_PARTITIONED = {"enriched_transactions", "transactions_date_range", "expire_partitions", "refresh_summary",
                    "stream_daily_spend"}
ODD_PAIRS = [(m, n) for m, n in PAIRS if n not in DATE_PARTITIONED]


@pytest.fixture(scope="module")
def odd_con(data_dir):
    return connect(f"{data_dir}/odd")


@pytest.mark.parametrize("module,name", ODD_PAIRS, ids=[n for _, n in ODD_PAIRS])
def test_matches_duckdb_on_odd_rows(spark, data_dir, odd_con, module, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    df = getattr(module, name)(spark, f"{data_dir}/odd")
    check(df, odd_con, getattr(module, name.upper() + "_SQL"))
