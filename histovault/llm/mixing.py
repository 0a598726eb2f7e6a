"""Mixing sources to target weights by proportionate fair scheduling.

Each source is cut into blocks of equal bytes.  With weight w, its block k may start at turn k / w and
must be done by turn (k + 1) / w; of the blocks that may start, the one with the earliest deadline
goes first.  Up to any turn, a source is thus less than one block from its share.  When a source is
used up, the others go on with their weights in proportion, until every row has its turn.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histovault.llm.tables import read_table, settled

BLOCK_BYTES = 1 << 16
#: Weights are rounded to multiples of one part in so many (one part at least).
PARTS = 10_000


@dataclass(frozen=True)
class Phase:
    """Turns of one source while the same sources last: a pattern that repeats."""

    first_block: int
    first_turn: int
    period: int
    pattern: np.ndarray


def fair_pattern(parts: list[int]) -> np.ndarray:
    """Which source has each turn of one period, which gives source i ``parts[i]`` turns."""
    period, ready, waiting = sum(parts), [], [(0, i, 0) for i in range(len(parts))]
    heapq.heapify(waiting)
    turns = np.empty(period, dtype=np.int64)
    for turn in range(period):
        while waiting and waiting[0][0] <= turn:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * period // parts[i]), i, k))
        _, i, k = heapq.heappop(ready)
        turns[turn] = i
        if k + 1 < parts[i]:
            heapq.heappush(waiting, ((k + 1) * period // parts[i], i, k + 1))
    return turns


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, list[Phase]]:
    """Phases of every source, given its number of blocks and its target weight."""
    total = sum(weights[s] for s in blocks)
    parts = {s: max(1, round(PARTS * weights[s] / total)) for s in blocks}
    done, turn, phases = dict.fromkeys(blocks, 0), 0, {s: [] for s in blocks}
    while left := sorted(s for s in blocks if done[s] < blocks[s]):
        turns = fair_pattern([parts[s] for s in left])
        period = len(turns)
        patterns = {s: np.flatnonzero(turns == i) for i, s in enumerate(left)}
        ends = []  # turn at which a source would need a block that it hasn't got
        for s in left:
            whole, rest = divmod(blocks[s] - done[s], parts[s])
            ends.append(whole * period + int(patterns[s][rest]))
        for s in left:
            phases[s].append(Phase(done[s], turn, period, patterns[s]))
            done[s] += min(ends) // period * parts[s] + int(np.searchsorted(patterns[s], min(ends) % period))
        turn += min(ends)
    return phases


def turns_of(blocks: np.ndarray, phases: list[Phase]) -> np.ndarray:
    """The turn of each of a source's blocks."""
    out = np.zeros(len(blocks), dtype=np.int64)
    which = np.searchsorted([p.first_block for p in phases], blocks, "right") - 1
    for i in np.unique(which):
        phase, mine = phases[i], which == i
        whole, rest = np.divmod(blocks[mine] - phase.first_block, len(phase.pattern))
        out[mine] = phase.first_turn + whole * phase.period + phase.pattern[rest]
    return out


def _take_turns(phases: dict[str, list[Phase]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            turn = pd.Series(0, index=rows.index, dtype="int64")
            for source, mine in rows.groupby("source"):
                turn[mine.index] = turns_of(mine["block"].to_numpy(), phases[source])
            yield rows.assign(turn=turn)

    return run


def mix_sources(rows: DataFrame, source: Column, size: Column, weights: dict[str, float] | None = None, flatten: float = 0.7) -> DataFrame:
    """Turn of every row: (doc_id, source, size, block, turn); read in order of ``turn``, the rows are
    mixed to the target weights.

    Without ``weights`` a source's weight is its total size to the power ``flatten``, which favours
    small sources.  A null source is a source of its own, named ''; sources that ``weights`` doesn't
    name come in at the smallest weight.  All rows are kept, each once.  ``size`` counts bytes.
    """
    keyed = settled(rows.select("doc_id", F.coalesce(source.cast("string"), F.lit("")).alias("source"), size.cast("long").alias("size")).withColumn("at", F.monotonically_increasing_id()))
    keyed = keyed.withColumn("part", F.shiftright("at", 33))  # rows that were read together
    # Running sums in two steps, so that no task needs all rows of a source.
    parts = keyed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).drop("part_size")
    inside = Window.partitionBy("source", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("inside", F.sum("size").over(inside) - F.col("size")).join(offsets, ["source", "part"])
    placed = placed.withColumn("block", F.floor((F.col("before") + F.col("inside")) / BLOCK_BYTES).cast("long"))

    sizes = {r["source"]: r["size"] for r in keyed.groupBy("source").agg(F.sum("size").alias("size")).collect()}  # one row a source
    wanted = {s: max(n, 1) ** flatten for s, n in sizes.items()} if weights is None else {s: weights.get(s, min(weights.values())) for s in sizes}
    phases = schedule({s: n // BLOCK_BYTES + 1 for s, n in sizes.items()}, wanted)
    return placed.select("doc_id", "source", "size", "block").mapInPandas(_take_turns(phases), "doc_id long, source string, size long, block long, turn long")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Turns of all documents, by source and text size."""
    return mix_sources(docs.withColumn("doc_id", F.col("doc_id").cast("long")), docs["source"], F.octet_length(F.coalesce(docs["text"], F.lit(""))))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, mixed so that small sources weigh more than their size."""
    return mixed_documents(read_table(spark, folder, "documents"))
