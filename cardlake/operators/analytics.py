"""Reports over customers, cards and card transactions.

Aggregates over transactions are computed per card first: the partial aggregate
combines rows map-side, so a hot card (one fleet card may carry a tenth of all
rows) is reduced before any shuffle, and only one row per card meets the card and
customer dimensions in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import month_of, utc_date
from cardlake.operators.percentiles import approx_accuracy, exact_percentile


def per_card(tx: DataFrame, *extra_keys) -> DataFrame:
    """Transaction rows, counts, sums and date bounds per card (and extra keys)."""
    return tx.groupBy("card_id", *extra_keys).agg(
        F.count("*").alias("_rows"),
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_amounts"),
        F.min("tx_date").alias("_first"),
        F.max("tx_date").alias("_last"),
    )


def card_segments(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per card with its type, status and its customer's attributes (null if unknown)."""
    return cards.join(customers.select("customer_id", "full_name", "segment", "register_date"),
                      "customer_id", "left")


def _mean(sum_col: str = "_sum", n_col: str = "_amounts"):
    return F.try_divide(F.sum(sum_col), F.sum(n_col))


def customers_by_segment(customers: DataFrame) -> DataFrame:
    """Customers per segment, exactly as stored; ordered by segment, nulls last."""
    return (customers.groupBy("segment").agg(F.count("customer_id").alias("total_clientes"))
            .orderBy(F.col("segment").asc_nulls_last()))


def totals_by_card_type(cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Transactions and total amount per card type of known cards, largest total first."""
    paired = per_card(tx.where(F.col("card_id").isNotNull())).join(cards.select("card_id", "card_type"), "card_id")
    return (paired.groupBy("card_type")
            .agg(F.sum("_rows").alias("total_transacciones"), F.sum("_sum").alias("monto_total"))
            .orderBy(F.col("monto_total").desc_nulls_last()))


def blocked_card_holders(customers: DataFrame, cards: DataFrame, status: str = "Blocked") -> DataFrame:
    """One row per card in ``status`` whose customer exists."""
    return (cards.where(F.col("status") == status)
            .join(customers, "customer_id")
            .select("full_name", "segment", "card_type", "status"))


def join_activity(customers: DataFrame, cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Customer to card to transaction, inner joins; ``tx`` may be pre-aggregated per card."""
    return (tx.where(F.col("card_id").isNotNull())
            .join(cards.select("card_id", "customer_id"), "card_id")
            .join(customers, "customer_id"))


def average_spend(customers: DataFrame, cards: DataFrame, tx: DataFrame, more_than: int = 3) -> DataFrame:
    """Mean amount per customer name for names with more than ``more_than`` transactions."""
    paired = join_activity(customers.select("customer_id", "full_name"), cards, per_card(tx))
    return (paired.groupBy("full_name")
            .agg(F.sum("_rows").alias("_n"), _mean().alias("monto_promedio"))
            .where(F.col("_n") > more_than)
            .select("full_name", F.col("monto_promedio").cast("double")))


def amount_percentile(tx: DataFrame, p: float = 0.9) -> DataFrame:
    """Exact continuous percentile of all non-null amounts: one row (p, value)."""
    return exact_percentile(tx, "amount", p, name="amount_percentile").select(
        F.lit(float(p)).alias("p"), "amount_percentile")


def above_percentile(df: DataFrame, column: str, p: float = 0.9) -> DataFrame:
    """Rows strictly above the exact percentile of ``column`` (computed once, as a scalar subquery)."""
    threshold = exact_percentile(df, column, p, name="_threshold").select("_threshold").scalar()
    return df.where(F.col(column) > threshold)


def high_value_transactions(tx: DataFrame, p: float = 0.9) -> DataFrame:
    """Rows strictly above the exact percentile of all amounts, largest first."""
    return above_percentile(tx, "amount", p).select("tx_id", "amount").orderBy(F.col("amount").desc())


def orphan_transactions(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions whose card is not in the card table; null cards included."""
    return tx.join(cards.select("card_id"), "card_id", "left_anti").select("tx_id", "card_id", "amount")


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows for a quick look: in no particular order, or by ``order_by``
    (a column or list of columns) for a repeatable result."""
    if order_by is None:
        return df.limit(n)
    keys = order_by if isinstance(order_by, (list, tuple)) else [order_by]
    return df.orderBy(*keys).limit(n)


def monthly_counts(df: DataFrame, key: str, date_col: str, name: str = "rows") -> DataFrame:
    """Rows per ``key`` and calendar month of ``date_col`` (month = its first day)."""
    return df.groupBy(key, month_of(date_col).alias("month")).agg(F.count("*").alias(name))


def segment_card_type_kpis(customers: DataFrame, cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Transactions, total and mean amount per segment and card type; unknown links are null."""
    dims = card_segments(cards, customers).select("card_id", "segment", "card_type")
    joined = per_card(tx).join(dims, "card_id", "left")
    return joined.groupBy("segment", "card_type").agg(
        F.sum("_rows").alias("tx_count"), F.sum("_sum").alias("total_amount"),
        _mean().alias("avg_amount"))


def spend_by_segment_month(customers: DataFrame, cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Transactions and amount per segment and calendar month."""
    dims = card_segments(cards, customers).select("card_id", "segment")
    monthly = per_card(tx, month_of("tx_date").alias("month")).join(dims, "card_id", "left")
    return monthly.groupBy("segment", "month").agg(
        F.sum("_rows").alias("tx_count"), F.sum("_sum").alias("total_amount"))


def customer_spend_profile(customers: DataFrame, cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Per known customer: transactions, cards used, total and mean amount, date range."""
    paired = (per_card(tx.where(F.col("card_id").isNotNull()))
              .join(cards.select("card_id", "customer_id"), "card_id")
              .join(customers.select("customer_id"), "customer_id"))
    return paired.groupBy("customer_id").agg(
        F.sum("_rows").alias("tx_count"), F.count("card_id").alias("cards_used"),
        F.sum("_sum").alias("total_amount"), _mean().alias("avg_amount"),
        F.min("_first").alias("first_tx_date"), F.max("_last").alias("last_tx_date"))


def top_spenders(customers: DataFrame, cards: DataFrame, tx: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest total amount; ties by customer id."""
    totals = (per_card(tx.where(F.col("card_id").isNotNull()))
              .join(cards.select("card_id", "customer_id"), "card_id")
              .groupBy("customer_id").agg(F.sum("_sum").alias("total_amount"))
              .where(F.col("total_amount").isNotNull())
              .join(customers.select("customer_id", "full_name"), "customer_id"))
    top = totals.orderBy(F.col("total_amount").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_amount").desc(), F.col("customer_id").asc()))
    return top.select(rank.alias("rank"), "customer_id", "full_name", "total_amount")


def blocked_card_spend(cards: DataFrame, tx: DataFrame, status: str = "Blocked") -> DataFrame:
    """Per card in ``status`` with transactions: count, total and last date."""
    return (per_card(tx.where(F.col("card_id").isNotNull()))
            .join(cards.where(F.col("status") == status).select("card_id", "customer_id"), "card_id")
            .select("card_id", "customer_id", F.col("_rows").alias("tx_count"),
                    F.col("_sum").alias("total_amount"), F.col("_last").alias("last_tx_date")))


def dormant_cards(cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Cards with no transaction; the used card ids are reduced to distinct values first."""
    used = tx.where(F.col("card_id").isNotNull()).select("card_id").distinct()
    return cards.join(used, "card_id", "left_anti").select("card_id", "customer_id", "status")


def orphan_cards(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Cards whose customer is not in the customer table."""
    return cards.join(customers.select("customer_id"), "customer_id", "left_anti").select("card_id", "customer_id")


def late_postings(tx: DataFrame, max_days: int = 7) -> DataFrame:
    """Rows posted more than ``max_days`` after their transaction date (UTC days)."""
    delay = F.datediff(utc_date("posted_at"), F.col("tx_date"))
    return (tx.select("tx_id", "card_id", "tx_date", "posted_at", delay.cast("int").alias("delay_days"))
            .where(F.col("delay_days") > max_days))


def percentile_by_card_type(cards: DataFrame, tx: DataFrame, p: float = 0.9) -> DataFrame:
    """Exact percentile of amounts per card type of known cards."""
    paired = tx.select("card_id", "amount").join(cards.select("card_id", "card_type"), "card_id")
    return exact_percentile(paired, "amount", p, by=["card_type"], name="amount_percentile")


def premium_customers(customers: DataFrame, cards: DataFrame, segment: str = "Gold",
                      min_active: int = 2, active: str = "Active") -> DataFrame:
    """Customers of ``segment`` with at least ``min_active`` cards in status ``active``."""
    holders = (cards.where(F.col("status") == active).groupBy("customer_id").count()
               .where(F.col("count") >= min_active))
    return (customers.where(F.col("segment") == segment).join(holders, "customer_id", "left_semi")
            .select("customer_id", "full_name"))


def high_usage_cards(tx: DataFrame, more_than: int = 20) -> DataFrame:
    """Cards with more than ``more_than`` rows in one calendar month."""
    return monthly_counts(tx, "card_id", "tx_date", "tx_mes").where(F.col("tx_mes") > more_than)


def approx_amount_percentile(tx: DataFrame, p: float = 0.9, eps: float = 0.001) -> DataFrame:
    """An input amount whose rank is within ``eps * n`` of the ``p`` quantile."""
    return tx.agg(F.percentile_approx("amount", p, approx_accuracy(eps)).cast("double")
                  .alias("amount_percentile")).select(F.lit(float(p)).alias("p"), "amount_percentile")


def approx_high_value_transactions(tx: DataFrame, p: float = 0.9, eps: float = 0.001) -> DataFrame:
    """Rows above an approximate percentile threshold computed once."""
    threshold = approx_amount_percentile(tx, p, eps).select("amount_percentile").scalar()
    return tx.where(F.col("amount") > threshold).select("tx_id", "amount")


def approx_distinct_cards_by_segment(customers: DataFrame, cards: DataFrame, tx: DataFrame,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cards with transactions per segment (HyperLogLog++).

    Card ids are reduced to distinct values before the join, which removes the
    hot-card skew; the sketch then bounds memory per segment.
    """
    used = tx.where(F.col("card_id").isNotNull()).select("card_id").distinct()
    dims = card_segments(cards, customers).select("card_id", "segment")
    return (used.join(dims, "card_id").groupBy("segment")
            .agg(F.approx_count_distinct("card_id", rsd).cast("double").alias("distinct_cards")))


def approx_amount_quantiles_by_card_type(cards: DataFrame, tx: DataFrame, eps: float = 0.01) -> DataFrame:
    """Approximate quartiles of amount per card type, with the exact count."""
    paired = (tx.where(F.col("amount").isNotNull()).select("card_id", "amount")
              .join(cards.select("card_id", "card_type"), "card_id"))
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], approx_accuracy(eps))
    return (paired.groupBy("card_type").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("card_type", "n", *[F.col("_q")[i].cast("double").alias(name)
                                        for i, name in enumerate(["q1", "median", "q3"])]))


def refunds_by_card_type(cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Purchases, refunds (negative amounts) and the refund share per card type of known cards."""
    per = (tx.where(F.col("card_id").isNotNull())
           .groupBy("card_id").agg(F.count_if(F.col("amount") > 0).alias("_p"),
                                   F.count_if(F.col("amount") < 0).alias("_r"),
                                   F.sum(F.when(F.col("amount") < 0, -F.col("amount"))).alias("_ra")))
    joined = per.join(cards.select("card_id", "card_type"), "card_id")
    out = joined.groupBy("card_type").agg(F.sum("_p").alias("purchases"), F.sum("_r").alias("refunds"),
                                          F.sum("_ra").alias("refund_amount"))
    return out.withColumn("refund_rate", F.try_divide(F.col("refunds").cast("double"),
                                                      F.col("purchases") + F.col("refunds")))


def posting_defects(cards: DataFrame, tx: DataFrame, max_days: int = 7) -> DataFrame:
    """Defects of the posted transactions as (metric, value) rows.

    ``rows``; ``exact_resends`` (rows minus distinct rows); ``corrected_tx_ids`` (ids
    posted in more than one version); ``null_cards``; ``unknown_cards`` (non-null ids
    missing from the card table); ``null_amounts``; ``refunds`` (negative amounts);
    ``zero_amounts``; ``late_postings`` (more than ``max_days`` after the date).
    """
    known = cards.select("card_id").distinct().withColumn("_known", F.lit(True))
    flagged = tx.join(known, "card_id", "left")
    delay = F.datediff(utc_date("posted_at"), F.col("tx_date"))
    main = flagged.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("card_id").isNull()).alias("null_cards"),
        F.count_if(F.col("card_id").isNotNull() & F.col("_known").isNull()).alias("unknown_cards"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.count_if(F.col("amount") == 0).alias("zero_amounts"),
        F.count_if(delay > max_days).alias("late_postings"))
    names = ["rows", "null_cards", "unknown_cards", "null_amounts", "refunds", "zero_amounts", "late_postings"]
    metrics = main.select(F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("long").alias("value"))
                                              for n in names])).alias("m")).select("m.*")
    versions = tx.groupBy(*tx.columns).count()
    resends = versions.agg(F.lit("exact_resends").alias("metric"),
                           F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("value"))
    corrected = (versions.groupBy("tx_id").count().where(F.col("count") > 1)
                 .agg(F.lit("corrected_tx_ids").alias("metric"), F.count("*").cast("long").alias("value")))
    return metrics.unionByName(resends).unionByName(corrected)


def customer_360(customers: DataFrame, cards: DataFrame, tx: DataFrame, processor_costs: DataFrame,
                 processor_cards: DataFrame) -> DataFrame:
    """One row per customer: issuer cards, their transactions and spend, processor cards
    and the processors' total monthly cost.

    ``processor_costs`` has (customer_id, total_monthly_cost) and ``processor_cards``
    (customer_id, processor_cards). Every input is reduced to one row per
    customer first, so the joins meet one row per customer on each side.
    """
    issuer = cards.groupBy("customer_id").agg(F.count("*").alias("issuer_cards"))
    spend = (per_card(tx.where(F.col("card_id").isNotNull()))
             .join(cards.select("card_id", "customer_id"), "card_id")
             .groupBy("customer_id").agg(F.sum("_rows").alias("tx_count"), F.sum("_sum").alias("total_amount")))
    out = (customers.select("customer_id", "full_name", "segment")
           .join(issuer, "customer_id", "left").join(spend, "customer_id", "left")
           .join(processor_cards, "customer_id", "left").join(processor_costs, "customer_id", "left"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select("customer_id", "full_name", "segment", zero("issuer_cards"), zero("tx_count"), "total_amount",
                      zero("processor_cards"), F.col("total_monthly_cost").alias("monthly_cost"))


def cohort_activity(customers: DataFrame, cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Per registration month and calendar month: the cohort's customers, those with transactions, and their spend.

    Customers without a registration date form the null cohort. Transactions are summed per card and month
    before they meet the cards, then per customer and month, so a busy card or customer is a few rows.
    """
    cohort = month_of("register_date").alias("cohort")
    monthly = per_card(tx.where(F.col("card_id").isNotNull()), month_of("tx_date").alias("month"))
    spent = (monthly.join(cards.select("card_id", "customer_id"), "card_id").groupBy("customer_id", "month")
             .agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"))
             .join(customers.select("customer_id", cohort), "customer_id"))
    active = spent.groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers"), F.sum("_rows").alias("transactions"), F.sum("_sum").alias("total_amount"))
    sizes = customers.groupBy(cohort).agg(F.count("*").alias("cohort_customers")).withColumnRenamed("cohort", "_cohort")
    return active.join(sizes, F.col("cohort").eqNullSafe(F.col("_cohort"))).select(
        "cohort", "month", "cohort_customers", "active_customers", "transactions", "total_amount")
