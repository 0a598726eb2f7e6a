"""Join events with the versions that were valid when they happened."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histovault.functions.periods import to_second
from histovault.operators.spread import fill_forward, slice_busiest


@dataclass(frozen=True)
class History:
    """Versions of a key's attributes, valid from ``eff`` to ``exp``, both included.

    Versions of one key don't overlap.
    """

    rows: DataFrame
    attributes: list[str]
    eff: str = "eff_dt"
    exp: str = "exp_dt"


def join_at_event_time(events: DataFrame, key: str, time: str, histories: list[History]) -> DataFrame:
    """Add the attributes that every history had for an event's key at the event's time.

    Each event comes back once.  Its time is cut to the second for the comparison, as validity has no
    fractions.  Attributes are null where no version is valid.  Events and versions of a key are
    sorted together once, for all histories, and each event takes the last version that started before
    it.  So the cost doesn't depend on how many versions there are or how long they last.
    """
    names = [f"_history{i}" for i in range(len(histories))]
    parts = [events.select(F.struct(*events.columns).alias("_event"), key, to_second(F.col(time)).alias("_at"), F.lit(1).alias("_turn"))]
    for name, h in zip(names, histories):
        version = F.struct(F.col(h.exp).alias("_until"), *h.attributes).alias(name)
        parts.append(h.rows.where(F.col(key).isNotNull()).select(key, F.col(h.eff).alias("_at"), F.lit(0).alias("_turn"), version))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    day = slice_busiest(events, key, F.to_date("_at"))
    known = fill_forward(rows, [key], day, ["_at", "_turn"], names).where("_event is not null")
    attributes = [F.when(F.col(name)["_until"] >= F.col("_at"), F.col(name)[a]).alias(a) for name, h in zip(names, histories) for a in h.attributes]
    return known.select("_event.*", *attributes)
