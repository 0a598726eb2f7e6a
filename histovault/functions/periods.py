"""Load periods.

A load period is a calendar year.  Its start ``D`` is 1 January 00:00:00 and
its inclusive end ``E`` is one second before the next start.  A stored row
that is still current ends at ``OPEN``.  All times are ``timestamp_ntz``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_TEXT = "2999-12-31 00:00:00"
OPEN = datetime(2999, 12, 31)


def one_second() -> Column:
    return F.expr("INTERVAL 1 SECOND")


def ts_lit(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def open_end() -> Column:
    return ts_lit(OPEN_TEXT)


@dataclass(frozen=True, order=True)
class Period:
    """One yearly load period."""

    year: int

    @property
    def start(self) -> datetime:
        return datetime(self.year, 1, 1)

    @property
    def next_start(self) -> datetime:
        return datetime(self.year + 1, 1, 1)

    @property
    def end(self) -> datetime:
        return self.next_start - timedelta(seconds=1)

    @property
    def closing_time(self) -> datetime:
        """End time given to rows that this period closes (``D`` - 1 s)."""
        return self.start - timedelta(seconds=1)

    def start_col(self) -> Column:
        return ts_lit(self.start)

    def end_col(self) -> Column:
        return ts_lit(self.end)

    def closing_col(self) -> Column:
        return ts_lit(self.closing_time)

    def __str__(self) -> str:
        return str(self.year)


def year_range(first: int, last: int) -> list[Period]:
    return [Period(y) for y in range(first, last + 1)]


def year_start(ts: Column) -> Column:
    """1 January of the year of ``ts`` as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(ts), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def to_second(ts: Column) -> Column:
    """Cut a ``timestamp_ntz`` to whole seconds."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def period_of(ts: Column, periods: list[Period]) -> Column:
    """Start of the period whose half-open range ``[D, next D)`` holds ``ts``, else null.

    Fractions of a second count, so 23:59:59.5 on 31 December belongs to that year.
    """
    first, last = min(periods), max(periods)
    inside = (ts >= ts_lit(first.start)) & (ts < ts_lit(last.next_start))
    return F.when(inside, year_start(ts))
