"""The whole daily run, from a folder of CSV files to reports and tables at fixed places."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import integration as I
from cardlake.operators import quality as Q
from cardlake.plans.cards import write_card_master
from cardlake.plans.quality import AS_OF, write_clean_csv, write_report
from cardlake.plans.warehouse import BI_CLUSTER, BI_PARTITION, BI_SPREAD, enriched
from cardlake.schemas import CLEAN_TRANSACTIONS
from cardlake.session import stage, temporary_stages
from cardlake.sources import warehouse as W
from cardlake.sources.files import read_text_csv
from cardlake.sources.tables import CsvTables


def full_run(spark: SparkSession, source: str, target: str, as_of: date = AS_OF, loaded_at: datetime | None = None) -> DataFrame:
    """Run all jobs over the CSV files in ``source`` and write their outputs to ``target``; returns the row counts.

    ``target`` then holds ``quality_report`` (one JSON object), ``clean_transactions`` (CSV), ``typed_load``,
    ``card_master``, ``enriched_transactions`` (Parquet) and ``row_counts``: (output, rows_read, rows_written). Each
    replaces what an earlier run left there.

    All results are computed and staged before the first output is replaced, so a run that fails on its input, such as
    a repeated price or a value that does not fit its type, leaves the outputs of the last run as they are. Staged
    data is removed at the end.
    """
    t = CsvTables(spark, source)
    with temporary_stages(spark):
        raw = t.tx_anomalies
        flagged = stage(Q.flag_rows(raw, Q.card_keys(t.cards_processor_a, t.cards_processor_b), as_of), "flagged")
        report = stage(Q.quality_report(flagged, raw.columns), "report")
        master = stage(I.card_master(t.cards_processor_a, t.cards_processor_b, t.code_equivalences, t.financial_rules, loaded_at), "master")
        bi = stage(enriched(t.customers, t.cards, t.card_transactions), "bi")

        write_report(report, f"{target}/quality_report")
        clean = f"{target}/clean_transactions"
        read, kept = write_clean_csv(flagged, clean)
        loaded = W.load_table(read_text_csv(spark, clean), f"{target}/typed_load", CLEAN_TRANSACTIONS, source=clean)
        write_card_master(master, f"{target}/card_master")
        W.write_clustered(bi, f"{target}/enriched_transactions", BI_PARTITION, BI_CLUSTER, BI_SPREAD)

        def stored(table: DataFrame, output: str) -> tuple[str, int, int]:
            # both tables have one row for each row of their input
            return output, table.count(), spark.read.schema(table.schema).parquet(f"{target}/{output}").count()

        return W.write_row_counts(spark, target, [
            stored(master, "card_master"), ("clean_transactions", read, kept), ("typed_load", kept, loaded),
            stored(bi, "enriched_transactions")])
