"""Operational store operators: period slices, duplicate flags, re-flags and SCD2 snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from histovault.functions.periods import Period, open_end, period_of
from histovault.operators.emit import emit
from histovault.sources.store import CLOSED, OPENED, STATE_COLUMN


def assign_period(df: DataFrame, event_time: Column, periods: list[Period], column: str = "tech_dt") -> DataFrame:
    """Keep rows whose event time lies in one of ``periods`` and stamp that period's start.

    ``event_time`` may be any expression.  With a single period the filter is
    a plain range on the event time, which Parquet row-group statistics can skip.
    """
    return df.withColumn(column, period_of(event_time, periods)).where(F.col(column).isNotNull())


def flag_duplicates(df: DataFrame, keys: list[str], order: list[Column], scope: list[str] | None = None,
                    column: str = "del_ind") -> DataFrame:
    """Flag all but the first row per key: the winner gets 0, the others 1; no row is removed.

    ``order`` ranks the rows of a key (first wins).  The remaining columns,
    ascending with nulls last, break ties, so that the winner does not depend on input order
    or partitioning.  ``scope`` (default ``tech_dt``) limits ranking to one period.
    """
    scope = ["tech_dt"] if scope is None else scope
    tie = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c not in scope]
    # The keys come first, as a sort compares its first column fastest and the scope is mostly one value.
    w = Window.partitionBy(*keys, *scope).orderBy(*order, *tie)
    return df.withColumn(column, F.when(F.row_number().over(w) == 1, F.lit(0)).otherwise(F.lit(1)))


def retire_reappearing(store: DataFrame, key: str, period: str = "tech_dt", column: str = "del_ind",
                       flag: int = 1) -> DataFrame:
    """Set ``del_ind`` to ``flag`` on rows whose key occurs again in a later period.

    The store keeps flags as loaded; this derives the flags after later loads
    from the later partitions themselves, so no earlier partition is rewritten.
    """
    latest = F.max(period).over(Window.partitionBy(key))
    return store.withColumn(column, F.when(latest > F.col(period), F.lit(flag)).otherwise(F.col(column)))


def scd2_snapshot(open_rows: DataFrame, snapshot: DataFrame, key: str, hash_col: str, period: Period,
                  eff: str = "eff_dttm", exp: str = "exp_dttm", flag: str = "del_ind") -> DataFrame:
    """Apply a full snapshot at ``D`` to a type-2 history with deletion tombstones.

    ``open_rows`` are the stored rows ending at OPEN (live or tombstone);
    ``snapshot`` is the complete list of keys at ``D`` (one row per key).
    New keys open a live version; a changed or returning key closes its open
    row at ``D`` - 1 s and opens a new live version; a vanished key closes its
    live version and opens one tombstone copy of it; unchanged keys and keys
    still absent stay as they are.  Returns only changed rows, with a ``state``
    column: ``closed`` for rows closed now, ``opened`` for those opened at ``D``.
    """
    attrs = [c for c in snapshot.columns if c != key]
    out_cols = [key, *attrs, eff, exp, flag]
    o = open_rows.select(*[F.col(c).alias("o_" + c) for c in out_cols])
    s = snapshot.select(*[F.col(c).alias("s_" + c) for c in [key, *attrs]])
    j = o.join(s, o["o_" + key] == s["s_" + key], "full_outer")

    has_o = F.col("o_" + key).isNotNull()
    has_s = F.col("s_" + key).isNotNull()
    live = has_o & (F.col("o_" + flag) == 0)
    tomb = has_o & (F.col("o_" + flag) == 1)
    same = F.col("o_" + hash_col).eqNullSafe(F.col("s_" + hash_col))

    close_o = (live & has_s & ~same) | (live & ~has_s) | (tomb & has_s)
    insert_live = has_s & (~has_o | (live & ~same) | tomb)
    insert_tomb = live & ~has_s

    types = {f.name: f.dataType for f in open_rows.schema.fields}
    schema = StructType([StructField(c, types[c]) for c in out_cols] + [StructField(STATE_COLUMN, StringType())])
    stored = {c: F.col("o_" + c) for c in out_cols}
    D, closing, OPEN = period.start_col(), period.closing_col(), open_end()
    cases = [
        (close_o, {**stored, exp: closing, STATE_COLUMN: F.lit(CLOSED)}),
        (insert_live, {**{c: F.col("s_" + c) for c in [key, *attrs]}, eff: D, exp: OPEN,
                       flag: F.lit(0).cast(IntegerType()), STATE_COLUMN: F.lit(OPENED)}),
        (insert_tomb, {**stored, eff: D, exp: OPEN, flag: F.lit(1), STATE_COLUMN: F.lit(OPENED)}),
    ]
    return emit(j, schema, cases)
