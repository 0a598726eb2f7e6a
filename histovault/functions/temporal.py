"""Temporal filters over validity intervals ``[eff, exp]`` (both ends inclusive)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histovault.functions.periods import OPEN_TEXT, Period, ts_lit


def _t(t: datetime | Column) -> Column:
    return t if isinstance(t, Column) else ts_lit(t)


def as_of(df: DataFrame, t: datetime | Column, eff: str = "eff_dt", exp: str = "exp_dt") -> DataFrame:
    """Rows valid at instant ``t``."""
    tc = _t(t)
    return df.where((F.col(eff) <= tc) & (F.col(exp) >= tc))


def current(df: DataFrame, exp: str = "exp_dt") -> DataFrame:
    """Rows that are still open."""
    return df.where(F.col(exp) == ts_lit(OPEN_TEXT))


def known_by(hub: DataFrame, t: datetime | Column, eff: str = "eff_dt") -> DataFrame:
    """Hub rows first registered at or before ``t``."""
    return hub.where(F.col(eff) <= _t(t))


def started_in(df: DataFrame, period: Period, eff: str = "eff_dt") -> DataFrame:
    """Versions whose validity began inside the period ``[D, E]``."""
    return df.where(F.col(eff).between(period.start_col(), period.end_col()))
