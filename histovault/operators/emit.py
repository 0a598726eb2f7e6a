"""Emit zero or more output rows per input row in a single pass.

Merges classify each joined row once and then emit, for example, a closed
copy of the stored row and a new open row.  Building an array of conditional
structs and exploding it keeps that to one scan of the join result, where a
union of filtered projections would evaluate the join once per branch.  Rows of
cases that don't hold are dropped after the explosion: Spark compiles that, but not a
filter of arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_HOLDS = "_holds"


def emit(df: DataFrame, schema: StructType, cases: list[tuple[Column, dict[str, Column]]]) -> DataFrame:
    """For each ``(condition, values)`` case, emit a row of ``schema`` where the condition holds.

    ``values`` maps every output column to an expression over ``df``.
    """
    structs = []
    for cond, values in cases:
        missing = [f.name for f in schema.fields if f.name not in values]
        if missing:
            raise ValueError(f"emit case lacks columns {missing}")
        fields = [values[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
        structs.append(F.when(cond, F.struct(*fields, F.lit(True).alias(_HOLDS))))
    return df.select(F.inline(F.array(*structs))).where(_HOLDS).drop(_HOLDS)
