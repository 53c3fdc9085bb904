"""Column expressions shared by the jobs."""

from cardlake.functions.columns import (
    ISO_DATE_PATTERN,
    as_column,
    month_of,
    monthly_cost,
    nan_to_null,
    parse_iso_date,
    reclassify,
    utc_date,
    with_audit_columns,
)

__all__ = [
    "ISO_DATE_PATTERN",
    "as_column",
    "month_of",
    "monthly_cost",
    "nan_to_null",
    "parse_iso_date",
    "reclassify",
    "utc_date",
    "with_audit_columns",
]
