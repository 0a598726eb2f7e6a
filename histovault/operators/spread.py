"""Running values per key where a few keys hold a large part of all rows.

A window puts all rows of a key into one task.  Here the busiest keys are cut into slices, for instance
days, which are windowed apart.  What a slice needs to know of the earlier ones is worked out from one
row per slice and handed to it as an extra first row, so that nothing is sorted or shuffled twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

#: So many keys are cut into slices; each key with more than one in so many of all rows is among them.
BUSIEST_KEYS = 1000

#: Every key with more than this share of all rows is found by ``frequent``.
FREQUENT_SHARE = 0.01

_OWN, _SLICE = "_own", "_slice"


def busiest(rows: DataFrame, key: str, *aggregates: Column) -> list[Row]:
    """The keys with the most rows, with ``aggregates`` over the rows of each; a null key isn't one."""
    counted = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"), *aggregates)
    return counted.orderBy(F.desc("_rows")).limit(BUSIEST_KEYS).collect()


def frequent(rows: DataFrame, keys: list[str]) -> Column | None:
    """Whether a row has a key with more than FREQUENT_SHARE of all rows; None if there is no such key.

    One scan finds them without a shuffle.  Some rarer keys may be among them.
    """
    code = F.xxhash64(*keys)
    found = rows.select(code.alias("code")).freqItems(["code"], FREQUENT_SHARE).first()[0]
    return code.isin(found) if found else None


def slice_busiest(rows: DataFrame, key: str, part: Column) -> Column:
    """``part`` for rows of the busiest keys and of the null key, null for all others."""
    keys = [r[key] for r in busiest(rows, key)]
    return F.when(F.col(key).isNull() | F.col(key).isin(keys), part)


def running_sum(rows: DataFrame, keys: list[str], part: Column, order: list[Column], amount: str, into: str) -> DataFrame:
    """Add ``into``: the sum of ``amount`` over the rows of the same keys up to each row.

    ``part`` names a row's slice; slices come in order and ``order`` sorts the rows within.  It should
    leave no ties.  Rows with a null slice are a slice of their own, and the only one of their keys.
    """
    rows = rows.withColumn(_SLICE, part)
    earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.where(F.col(_SLICE).isNotNull()).groupBy(*keys, _SLICE).agg(F.sum(amount).alias(amount))
    brought = sums.withColumn(amount, F.sum(amount).over(earlier)).withColumn(_OWN, F.lit(False))
    both = rows.withColumn(_OWN, F.lit(True)).unionByName(brought, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, _SLICE).orderBy(_OWN, *order).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn(into, F.sum(amount).over(so_far)).where(_OWN).drop(_OWN, _SLICE)


def fill_forward(rows: DataFrame, keys: list[str], part: Column, order: list[str], columns: list[str]) -> DataFrame:
    """Replace nulls in ``columns`` by the last value before them among the rows of the same keys.

    Rows stand in the order of the columns ``order`` (ascending, null first), which slices must follow;
    see ``running_sum`` for ``part``.  Rows that tie in all of them may come either way.
    """
    rows = rows.withColumn(_SLICE, part)
    earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct(*order, c)))[c].alias(c) for c in columns]
    lasts = rows.where(F.col(_SLICE).isNotNull()).groupBy(*keys, _SLICE).agg(*last)
    brought = lasts.select(*keys, _SLICE, F.lit(False).alias(_OWN), *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in columns])
    both = rows.withColumn(_OWN, F.lit(True)).unionByName(brought, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, _SLICE).orderBy(_OWN, *order).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in columns}).where(_OWN).drop(_OWN, _SLICE)
