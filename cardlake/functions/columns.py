"""Scalar column functions. All are built-in Spark expressions, so they stay in codegen."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ISO calendar date text: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

#: Base amount that the monthly cost formula applies the interest rate to.
COST_BASE = 1000


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_date(col: str | Column) -> Column:
    """Date of ``yyyy-MM-dd`` text naming a real calendar day, else null; never fails.

    Month 13, February 30, ``dd/MM/yyyy``, surrounding blanks and any other form give null.
    """
    c = as_column(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def nan_to_null(col: str | Column) -> Column:
    """Treat NaN as a missing value."""
    c = as_column(col)
    return F.when(~F.isnan(c), c)


def monthly_cost(rate: str | Column = "interest_rate", commission: str | Column = "commission",
                 fee: str | Column = "insurance_fee", base: float = COST_BASE) -> Column:
    """``rate * base + commission + fee``; null when any part is null."""
    return as_column(rate) * F.lit(base) + as_column(commission) + as_column(fee)


def month_of(col: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(as_column(col), "month")


def utc_date(col: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(as_column(col))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def reclassify(current: str | Column, rules: Iterable[tuple[Column, str | Column]]) -> Column:
    """Searched CASE: the first matching rule's value, else the current value."""
    out = None
    for condition, value in rules:
        value_col = value if isinstance(value, Column) else F.lit(value)
        out = F.when(condition, value_col) if out is None else out.when(condition, value_col)
    return as_column(current) if out is None else out.otherwise(as_column(current))


def with_audit_columns(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add ``load_date`` (UTC date) and ``load_timestamp``, equal on every row of a run."""
    loaded_at = loaded_at or datetime.now(timezone.utc)
    if loaded_at.tzinfo is None:
        loaded_at = loaded_at.replace(tzinfo=timezone.utc)
    return df.withColumns({
        "load_date": F.lit(loaded_at.astimezone(timezone.utc).date()),
        "load_timestamp": F.lit(loaded_at).cast("timestamp"),
    })
