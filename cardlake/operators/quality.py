"""Data-quality checks, flags and cleaning for the raw transaction feed.

Raw columns stay as read (dates as text) and every check becomes one boolean
column of a single flagged frame, so the report, the clean rows and the
quarantine all derive from one pass over the feed. Checks never fail the run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions import parse_iso_date
from cardlake.schemas import RAW_FEED_SPEC, FeedSpec
from cardlake.session import stage

#: Reporting date used when none is given; the defects of a fixed feed stay stable.
DEFAULT_AS_OF = date(2026, 6, 17)

#: Flag columns, in the order they are reported.
FLAGS = ["missing_value", "bad_date", "future_date", "unknown_card", "non_positive_amount"]


def missing(df: DataFrame, column: str) -> Column:
    """Null, and for floating columns NaN as well."""
    c = F.col(column)
    if dict(df.dtypes)[column] in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of one column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def card_keys(feed_a: DataFrame, feed_b: DataFrame, col_a: str = "card_id_a", col_b: str = "card_id_b") -> DataFrame:
    """Non-null card ids of both processor feeds, exact text, repeats kept.

    Membership checks take these: without a distinct before the join, Spark can split
    the partition of a hot card.
    """
    both = feed_a.select(F.col(col_a).alias("card_id")).union(feed_b.select(F.col(col_b).alias("card_id")))
    return both.where(F.col("card_id").isNotNull())


def key_universe(feed_a: DataFrame, feed_b: DataFrame, col_a: str = "card_id_a", col_b: str = "card_id_b") -> DataFrame:
    """Distinct non-null card ids of both processor feeds, exact text."""
    return card_keys(feed_a, feed_b, col_a, col_b).distinct()


def keep_known(df: DataFrame, keys: DataFrame, on: str = "card_id") -> DataFrame:
    """Rows whose key is in ``keys``; a semi join never multiplies rows."""
    return df.join(keys, on, "left_semi").select(*df.columns)


def unknown_keys(df: DataFrame, keys: DataFrame, on: str = "card_id") -> DataFrame:
    """Rows whose key is null or not in ``keys``."""
    return df.join(keys, on, "left_anti").select(*df.columns)


def with_known_flag(df: DataFrame, keys: DataFrame, on: str = "card_id", flag: str = "_known") -> DataFrame:
    """Add ``flag`` (true when the key exists) with a left join against distinct keys.

    The distinct keys are written first, so that only an exchange stands before the join
    and Spark can split the partition of a hot key.
    """
    marked = stage(keys.select(on).distinct(), "keys").withColumn(flag, F.lit(True))
    return df.join(marked, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_rows(df: DataFrame, keys: DataFrame, as_of: date = DEFAULT_AS_OF,
              spec: FeedSpec = RAW_FEED_SPEC) -> DataFrame:
    """The raw rows plus the parsed date and one boolean per check, all evaluated on every row.

    ``missing_value``: a required field is null (NaN amounts count as null);
    ``bad_date``: date text present but not a real ``yyyy-MM-dd`` date;
    ``future_date``: valid date after ``as_of``; ``unknown_card``: null or not a
    processor card; ``non_positive_amount``: amount <= 0 (false for null or NaN).
    """
    raw_columns = df.columns
    amount, date_col, card = spec.amount_column, spec.date_column, spec.card_column
    known = with_known_flag(df, keys, card)
    parsed = parse_iso_date(F.col(date_col))
    amount_ok = ~missing(df, amount)
    return known.select(
        *raw_columns,
        parsed.alias("_parsed_date"),
        reduce(lambda a, b: a | b, [missing(df, c) for c in spec.required]).alias("missing_value"),
        (F.col(date_col).isNotNull() & parsed.isNull()).alias("bad_date"),
        F.coalesce(parsed > F.lit(as_of), F.lit(False)).alias("future_date"),
        (~F.col("_known")).alias("unknown_card"),
        F.coalesce(amount_ok & (F.col(amount) <= 0), F.lit(False)).alias("non_positive_amount"),
        F.coalesce(amount_ok & (F.col(amount) < 0), F.lit(False)).alias("_negative"),
    ).withColumn("_clean", ~reduce(lambda a, b: a | b, [F.col(f) for f in FLAGS]))


def clean_rows(flagged: DataFrame, spec: FeedSpec = RAW_FEED_SPEC) -> DataFrame:
    """Rows passing every check, documented columns only, date parsed; nothing deduplicated."""
    out = [F.col("_parsed_date").alias(c) if c == spec.date_column else F.col(c).cast(spec.schema[c].dataType)
           for c in spec.documented]
    return flagged.where("_clean").select(*out)


def rejected_rows(flagged: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Rows failing any check, unchanged, with every flag."""
    return flagged.where(~F.col("_clean")).select(*raw_columns, *FLAGS)


def clean(df: DataFrame, keys: DataFrame, as_of: date = DEFAULT_AS_OF,
          spec: FeedSpec = RAW_FEED_SPEC) -> DataFrame:
    """Drop rows with a missing field, a bad or future date, an unknown card or amount <= 0."""
    return clean_rows(flag_rows(df, keys, as_of, spec), spec)


def parse_dates(df: DataFrame, column: str = "tx_date", key: str = "tx_id") -> DataFrame:
    """Raw date text beside its parsed date (null for invalid text)."""
    return df.select(key, F.col(column).alias(f"{column}_raw"), parse_iso_date(column).alias(column))


def future_dates(df: DataFrame, as_of: date = DEFAULT_AS_OF, column: str = "tx_date", key: str = "tx_id") -> DataFrame:
    """Rows whose valid date lies strictly after ``as_of``."""
    parsed = parse_iso_date(column)
    return df.select(key, parsed.alias(column)).where(F.col(column) > F.lit(as_of))


def negative_values(df: DataFrame, column: str = "amount", key: str = "tx_id") -> DataFrame:
    """Rows with a value below zero (null and NaN are not negative)."""
    return df.where(~F.isnan(column) & (F.col(column) < 0)).select(key, column)


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts for floating columns); zero counts omitted."""
    counts = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns])
    return counts.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("null_count") > 0)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows over all columns; nulls equal nulls, NaN equals NaN."""
    return _surplus(df.groupBy(*df.columns).count(), "duplicate_rows")


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("tx_id",)) -> DataFrame:
    """Rows minus distinct key values."""
    return _surplus(df.groupBy(*keys).count(), "duplicate_tx_ids")


def _surplus(grouped: DataFrame, name: str) -> DataFrame:
    return grouped.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias(name))


def undocumented_columns(df: DataFrame, spec: FeedSpec = RAW_FEED_SPEC) -> list[str]:
    """Column names present but not documented (case-sensitive), sorted."""
    return sorted(c for c in df.columns if c not in spec.documented)


def invalid_card_values(df: DataFrame, keys: DataFrame, on: str = "card_id") -> DataFrame:
    """Distinct non-null unknown card ids with the rows carrying each."""
    counted = df.where(F.col(on).isNotNull()).groupBy(on).agg(F.count("*").alias("rows"))
    return counted.join(keys, on, "left_anti")


def row_counts(flagged: DataFrame) -> DataFrame:
    """Rows read and rows kept, in one aggregate over the flagged frame."""
    return flagged.agg(F.count("*").alias("rows_in"), F.count_if("_clean").alias("rows_kept"))


def defects_by_processor(flagged: DataFrame, feed_a_keys: DataFrame, card: str = "card_id") -> DataFrame:
    """Defect counts per source named by the card id: A, B, unknown or null.

    ``feed_a_keys`` holds the distinct processor-A ids; a known id that is not an
    A id is a B id.
    """
    tagged = with_known_flag(flagged, feed_a_keys, card, "_is_a")
    source = (F.when(F.col(card).isNull(), "null").when(F.col("_is_a"), "A")
              .when(~F.col("unknown_card"), "B").otherwise("unknown"))
    parsed_ok = F.col("_parsed_date").isNotNull()
    return tagged.groupBy(source.alias("source")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("amount").isNull() | F.isnan("amount")).alias("missing_amount"),
        F.count_if(F.col("amount") <= 0).alias("non_positive"),
        F.count_if("bad_date").alias("bad_date"),
        F.count_if(parsed_ok & F.col("future_date")).alias("future_date"),
        F.count_if(F.col("tx_date").isNull()).alias("missing_date"),
    )


def report_items(flagged: DataFrame, raw_columns: Sequence[str], spec: FeedSpec = RAW_FEED_SPEC) -> DataFrame:
    """The report's item lists as a long table of (metric, item): future and negative
    tx_ids (repeats kept), distinct invalid card values and undocumented columns. It stays
    distributed, however many items there are."""
    key, card = spec.key, spec.card_column
    ids = lambda metric, flag: flagged.where(F.col(flag)).select(F.lit(metric).alias("metric"),
                                                                 F.col(key).cast("string").alias("item"))
    invalid = (flagged.where(F.col("unknown_card") & F.col(card).isNotNull())
               .select(F.lit("invalid_cards").alias("metric"), F.col(card).alias("item")).distinct())
    extra = [c for c in raw_columns if c not in spec.documented]
    columns = flagged.sparkSession.range(1).select(
        F.lit("undocumented_columns").alias("metric"), F.explode(F.array(*map(F.lit, extra)).cast("array<string>")).alias("item"))
    return ids("future_dates", "future_date").union(invalid).union(ids("negative_amounts", "_negative")).union(columns)


def quality_report(flagged: DataFrame, raw_columns: Sequence[str],
                   spec: FeedSpec = RAW_FEED_SPEC) -> DataFrame:
    """The quality report as rows of (metric, value, items).

    Metrics: ``nulls:<column>`` for every column with missing values,
    ``duplicate_rows``, ``duplicate_tx_ids``, ``future_dates``, ``invalid_cards``,
    ``undocumented_columns`` and ``negative_amounts``. Item lists are sorted
    (ids numerically, text by code point). All counts come from one aggregate over
    the flagged rows plus one per duplicate check.

    Item lists hold every item, so each list is assembled in one task;
    :func:`report_items` gives them as a distributed table.
    """
    key, card = spec.key, spec.card_column
    raw = flagged.select(*raw_columns)
    invalid = F.col("unknown_card") & F.col(card).isNotNull()
    main = flagged.agg(
        *[F.count_if(missing(raw, c)).alias(f"nulls:{c}") for c in raw_columns],
        F.count_if("future_date").alias("future_dates"),
        F.count_if("unknown_card").alias("invalid_cards"),
        F.count_if("_negative").alias("negative_amounts"),
        F.array_sort(F.collect_list(F.when(F.col("future_date"), F.col(key)))).alias("future_items"),
        F.array_sort(F.collect_set(F.when(invalid, F.col(card)))).alias("invalid_items"),
        F.array_sort(F.collect_list(F.when(F.col("_negative"), F.col(key)))).alias("negative_items"),
    )
    as_text = lambda c: F.transform(F.col(c), lambda x: x.cast("string"))
    empty = F.array().cast("array<string>")
    metric = lambda name, value, items: F.struct(F.lit(name).alias("metric"), value.cast("long").alias("value"),
                                                 items.alias("items"))
    rows = [metric(f"nulls:{c}", F.col(f"`nulls:{c}`"), empty) for c in raw_columns]
    rows += [metric("future_dates", F.col("future_dates"), as_text("future_items")),
             metric("invalid_cards", F.col("invalid_cards"), F.col("invalid_items")),
             metric("negative_amounts", F.col("negative_amounts"), as_text("negative_items"))]
    extra = undocumented_columns(raw, spec)
    rows.append(metric("undocumented_columns", F.lit(len(extra)),
                       F.array(*[F.lit(c) for c in extra]).cast("array<string>")))
    report = main.select(F.explode(F.array(*rows)).alias("m")).select("m.*")
    report = report.where(~(F.col("metric").startswith("nulls:") & (F.col("value") == 0)))
    dups = (duplicate_rows(raw).select(F.lit("duplicate_rows").alias("metric"), F.col("duplicate_rows").alias("value"), empty.alias("items"))
            .unionByName(duplicate_keys(raw, [key]).select(F.lit("duplicate_tx_ids").alias("metric"),
                                                           F.col("duplicate_tx_ids").alias("value"), empty.alias("items"))))
    return report.unionByName(dups)


#: Keys of the report object and the metric each one holds.
REPORT_KEYS = {
    "duplicados": "duplicate_rows",
    "duplicados_tx_id": "duplicate_tx_ids",
    "fechas_futuras": "future_dates",
    "card_ids_invalidos": "invalid_cards",
    "montos_negativos": "negative_amounts",
}
REPORT_LISTS = {
    "tx_ids_fecha_futura": ("future_dates", "long"),
    "card_ids_invalidos_valores": ("invalid_cards", "string"),
    "campos_no_documentados": ("undocumented_columns", "string"),
    "tx_ids_monto_negativo": ("negative_amounts", "long"),
}
REPORT_SCHEMA = T.StructType(
    [T.StructField("nulls", T.MapType(T.StringType(), T.LongType()))]
    + [T.StructField(k, T.LongType()) for k in REPORT_KEYS]
    + [T.StructField(k, T.ArrayType(T.LongType() if t == "long" else T.StringType())) for k, (_, t) in REPORT_LISTS.items()]
)


def report_object(report: DataFrame) -> DataFrame:
    """The report rows folded into one row: the JSON object's keys and values."""
    is_null_metric = F.col("metric").startswith("nulls:")
    entry = F.struct(F.expr("substring(metric, 7)").alias("key"), F.col("value").alias("value"))
    pick = lambda m, c: F.first(F.when(F.col("metric") == m, F.col(c)), ignorenulls=True)
    columns = [F.map_from_entries(F.array_sort(F.collect_list(F.when(is_null_metric, entry)))).alias("nulls")]
    columns += [F.coalesce(pick(m, "value"), F.lit(0)).cast("long").alias(k) for k, m in REPORT_KEYS.items()]
    columns += [F.coalesce(pick(m, "items"), F.array().cast("array<string>")).cast(f"array<{t}>").alias(k)
                for k, (m, t) in REPORT_LISTS.items()]
    return report.agg(*columns)


def report_from_object(obj: DataFrame) -> DataFrame:
    """Metric rows (metric, value, items) back from the report object."""
    empty = F.array().cast("array<string>")
    nulls = (obj.select(F.explode("nulls").alias("k", "v"))
             .select(F.concat(F.lit("nulls:"), "k").alias("metric"), F.col("v").alias("value"), empty.alias("items")))
    rows = [F.struct(F.lit(m).alias("metric"), F.col(k).cast("long").alias("value"), empty.alias("items"))
            for k, m in REPORT_KEYS.items() if m not in {m2 for m2, _ in REPORT_LISTS.values()}]
    for k, (m, _) in REPORT_LISTS.items():
        count_key = next((ck for ck, cm in REPORT_KEYS.items() if cm == m), None)
        value = F.col(count_key) if count_key else F.size(k)
        rows.append(F.struct(F.lit(m).alias("metric"), value.cast("long").alias("value"),
                             F.transform(k, lambda x: x.cast("string")).alias("items")))
    fixed = obj.select(F.explode(F.array(*rows)).alias("m")).select("m.*")
    return nulls.unionByName(fixed)
