"""Billing-period text: ``yyyy-MM`` or ``yyyyMM`` split into integer parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a billing period: four-digit year, optional dash, month 01-12.
PERIOD_PATTERN = r"^([0-9]{4})-?(0[1-9]|1[0-2])$"


def is_valid_period(text: Column) -> Column:
    return F.coalesce(text.rlike(PERIOD_PATTERN), F.lit(False))


def period_year(text: Column) -> Column:
    """Year of a well-formed period text as int, else null."""
    return F.when(is_valid_period(text), F.regexp_extract(text, PERIOD_PATTERN, 1).cast("int"))


def period_year_month(text: Column) -> Column:
    """``yyyyMM`` of a well-formed period text as int, else null."""
    return F.when(
        is_valid_period(text),
        F.concat(F.regexp_extract(text, PERIOD_PATTERN, 1), F.regexp_extract(text, PERIOD_PATTERN, 2)).cast("int"),
    )


def year_month_text(ts: Column) -> Column:
    """``yyyyMM`` text of a timestamp (registration month)."""
    return F.date_format(ts, "yyyyMM")
