"""The command-line runner finds jobs by name and writes their results."""

import pytest

from cardlake.__main__ import find_job, main
from cardlake.plans import cards, reports
from cardlake.streaming import jobs


def test_find_job():
    assert find_job("customers_by_segment") is reports.customers_by_segment
    assert find_job("card_master") is cards.card_master
    assert find_job("stream_orphan_monitor") is jobs.stream_orphan_monitor
    with pytest.raises(SystemExit):
        find_job("read_stream")   # a helper, not a job of a table folder
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_main_writes_the_result(spark, data_dir, scratch):
    main(["orphan_cards", f"{data_dir}/sf0.001", "--out", scratch + "/out"])
    assert spark.read.parquet(scratch + "/out").columns == ["card_id", "customer_id"]
