"""Conversation repair: the cheapest edits that give a conversation a proper order of roles.

A conversation should read: perhaps a system turn, then user and assistant turns by turns, an
assistant turn last; no turns at all are fine too.  Blank turns and repeated ones must go, others may
be kept, given the other role or deleted, and turns with empty text may be inserted.  The possible
repairs are the paths through a lattice of (turns read, last role written).  A bidirectional Dijkstra
search finds the cheapest path; of several, that whose audit (the initials of its edits: Delete,
Insert, Keep, Rerole) comes first in ASCII order.

A long conversation is searched in segments, once for every pair of roles between which a segment may
stand; the segments' results are then chained.  So no task needs all turns of a conversation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from histovault.llm.tables import settled

#: Turns of one conversation that are searched together; a power of two.
SEGMENT_TURNS = 1024

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: The last role written: none, system, user, assistant.  A conversation may end after none or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NONE, ASSISTANT)
#: The role that follows each, besides a system turn at the start.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}

SPACE = r"\x20\x09-\x0D"
ROUTES = "array<struct<entry:int,exit:int,cost:long,audit:string,place:int>>"
EDITS = "array<struct<edit:string,row:int,role:string,turn:int>>"


@lru_cache(maxsize=None)
def _steps(initial: str, fault: str) -> tuple[tuple[int, int, int, str], ...]:
    """Ways to deal with one turn: (last role before, last role after, cost, edit)."""
    steps = [(last, last, DELETE, "D") for last in range(4)]
    if fault not in ("b", "d"):
        extra = TRUNCATED if fault == "t" else 0
        steps += [(last, NEXT[last], extra, "K") if initial == INITIALS[NEXT[last]] else (last, NEXT[last], REROLE + extra, "R") for last in range(4)]
        if initial == "s":
            steps.append((NONE, SYSTEM, extra, "K"))
    return tuple(steps)


_INSERTS = tuple((last, NEXT[last], INSERT, "I") for last in range(4))


def cheapest_edits(initials: str, faults: str, entry: int = NONE, exits: tuple[int, ...] = ENDS, closing: bool = True) -> tuple[int, str] | None:
    """Cost and audit of the cheapest way through some turns, None if there is none.

    ``initials`` has one role initial per turn, ``faults`` one of ``b`` (blank), ``d`` (duplicate),
    ``t`` (truncated) or ``-``.  The way starts after role ``entry`` and ends after one of ``exits``;
    turns may be inserted behind the last one only if ``closing``.

    One search runs from each end.  Each node holds the least (cost, audit) known on its side; among
    equal costs the nodes nearer to that side's start go first, which settles them in order.  A path
    is found where a step joins both sides.  The search goes on while the two fronts could still meet
    at the best cost, so that all cheapest paths are compared.
    """
    n = len(initials)
    if not n:
        return (0, "") if entry in exits else None
    steps = [_steps(i, f) for i, f in zip(initials, faults)]
    known: tuple[dict, dict] = ({(0, entry): (0, "")}, {(n, last): (0, "") for last in exits})
    heaps = ([(0, 0, entry)], [(0, 0, last) for last in exits])
    done: tuple[set, set] = (set(), set())
    best: tuple[int, str] | None = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        back = heaps[1][0][0] < heaps[0][0][0]
        _, way, last = heapq.heappop(heaps[back])
        at = n - way if back else way
        if (at, last) in done[back]:
            continue
        done[back].add((at, last))
        cost, audit = known[back][at, last]
        inserts = _INSERTS if at < n or closing else ()
        read = steps[at - 1] if back and at else steps[at] if not back and at < n else ()
        for moved, options in ((0, inserts), (1, read)):
            for before, after, price, edit in options:
                if last != (after if back else before):
                    continue
                to = (at - moved, before) if back else (at + moved, after)
                reached = (cost + price, edit + audit if back else audit + edit)
                if to not in known[back] or reached < known[back][to]:
                    known[back][to] = reached
                    heapq.heappush(heaps[back], (reached[0], way + moved, to[1]))
                if to in known[not back]:
                    other = known[not back][to]
                    whole = (reached[0] + other[0], other[1] + reached[1] if back else reached[1] + other[1])
                    best = whole if best is None else min(best, whole)
    return best


@lru_cache(maxsize=100_000)
def _routes(initials: str, faults: str, opens: bool, closes: bool) -> list[dict]:
    """All ways through a segment that may be part of the best one; ``place`` orders their audits."""
    found = []
    for entry in (NONE,) if opens else range(4):
        for exits in (ENDS,) if closes else ((last,) for last in range(4)):
            if edits := cheapest_edits(initials, faults, entry, exits, closes):
                found.append({"entry": entry, "exit": NONE if closes else exits[0], "cost": edits[0], "audit": edits[1]})
    found.sort(key=lambda r: r["audit"])
    return [r | {"place": place} for place, r in enumerate(found)]


def _segment_routes(initials: pd.Series, faults: pd.Series, opens: pd.Series, closes: pd.Series) -> pd.Series:
    return pd.Series([_routes(*segment) for segment in zip(initials, faults, opens, closes)])


def _chain(routes: pd.DataFrame) -> pd.DataFrame:
    """The way that one conversation takes through each of its segments.

    From the last segment backwards, each role before a segment gets its best way to the end.  Two
    ways from one role differ within the segment, so the order of their audits there decides ties.
    """
    ahead, choices = {NONE: 0}, []
    for first, ways in sorted(routes.groupby("first"), key=lambda x: x[0], reverse=True):
        best: dict[int, tuple] = {}
        for way in ways.itertuples():
            if way.exit in ahead:
                whole = (way.cost + ahead[way.exit], way.place, way.exit)
                best[way.entry] = min(best.get(way.entry, whole), whole)
        ahead = {entry: whole[0] for entry, whole in best.items()}
        choices.append((first, best))
    last, taken = NONE, []
    for first, best in reversed(choices):
        taken.append((first, best[last][1]))
        last = best[last][2]
    return pd.DataFrame(taken, columns=["first", "place"])


def _edits(audit: pd.Series, entry: pd.Series, initials: pd.Series) -> pd.Series:
    """Each edit of a segment with the turn it reads, the role it sets (null: as it was) and its new place."""
    result = []
    for edits, last, roles in zip(audit, entry, initials):
        row, turn, listed = 0, 0, []
        for edit in edits:
            if edit != "D":
                last = SYSTEM if edit == "K" and roles[row] == "s" else NEXT[last]
                listed.append({"edit": edit, "row": None if edit == "I" else row, "role": None if edit == "K" else ROLES[last], "turn": turn})
                turn += 1
            row += edit != "I"
        result.append(listed)
    return pd.Series(result)


def in_order(turns: DataFrame) -> DataFrame:
    """All turns, numbered and stored: (conv_id, number, turn, role, text).

    Turns of a conversation stand by ``turn`` (null first), then role, then text.  A null role or text
    is empty.  ``number`` rises in that order over all conversations.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *(F.coalesce(turns[c], F.lit("")).alias(c) for c in ("role", "text")))
    # The last column spreads a turn that is repeated very often.
    spread = rows.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange(*order, "spread")
    return settled(spread.sortWithinPartitions(*order, "spread").select("conv_id", F.monotonically_increasing_id().alias("number"), "turn", "role", "text"))


def find_faults(rows: DataFrame) -> DataFrame:
    """The first fault of every turn in ``rows``, as ``in_order`` gives them: (conv_id, number, turn, initial, fault).

    ``fault`` is ``b`` if there is nothing but white space, ``d`` if role and text were seen earlier in
    the conversation, ``t`` if the last character isn't the end of a sentence, else ``-``.
    """
    content = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
    firsts = rows.groupBy("conv_id", content.alias("content")).agg(F.min("number").alias("number")).select("number", F.lit(True).alias("new"))
    blank, whole = ~F.col("text").rlike(f"[^{SPACE}]"), F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    marks = rows.select("conv_id", "number", "turn", F.rpad(F.substring("role", 1, 1), 1, "-").alias("initial"), blank.alias("blank"), whole.alias("whole"))
    fault = F.when(F.col("blank"), "b").when(F.col("new").isNull(), "d").when(~F.col("whole"), "t").otherwise("-")
    return settled(marks.join(firsts, "number", "left").select("conv_id", "number", "turn", "initial", fault.alias("fault")))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """The cheapest edits of every segment of the conversations whose turns ``find_faults`` judged.

    Returns (conv_id, first, initials, illegal, entry, cost, audit, before): ``first`` is the number of
    the segment's first turn, ``illegal`` counts turns whose role may not follow the one before, and
    ``before`` the turns that the repaired conversation has before the segment.
    """
    mark = F.struct("number", "initial", "fault")
    listed = faults.groupBy("conv_id", F.expr(f"number div {SEGMENT_TURNS}").alias("segment")).agg(F.array_sort(F.collect_list(mark)).alias("marks"))
    within = Window.partitionBy("conv_id").orderBy("first")
    segments = listed.select("conv_id", F.col("marks")[0]["number"].alias("first"), F.array_join("marks.initial", "").alias("initials"), F.array_join("marks.fault", "").alias("faults"))
    previous = F.lag(F.right("initials", F.lit(1))).over(within)
    segments = segments.withColumns({"previous": previous, "closes": F.lead("first").over(within).isNull()})
    roles = F.concat(F.coalesce("previous", F.lit("")), "initials")
    # A pair is legal if its second role follows its first; the lookahead lets pairs overlap.
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    routes = F.pandas_udf(_segment_routes, ROUTES)("initials", "faults", F.col("previous").isNull(), "closes")
    ways = settled(segments.select("conv_id", "first", "initials", (F.length(roles) - 1 - legal).alias("illegal"), routes.alias("ways"), (F.col("previous").isNull() & F.col("closes")).alias("alone")))
    alone = ways.filter("alone").withColumn("way", F.col("ways")[0])
    parts = ways.filter("not alone")
    flat = parts.select("conv_id", "first", F.inline("ways")).drop("audit")
    taken = flat.groupBy("conv_id").applyInPandas(_chain, "first long, place int")
    chained = parts.join(taken, "first").withColumn("way", F.col("ways")[F.col("place")]).drop("place")
    chosen = alone.unionByName(chained).select("conv_id", "first", "initials", "illegal", "way.entry", "way.cost", "way.audit")
    kept = F.length(F.replace("audit", F.lit("D"), F.lit("")))
    return settled(chosen.withColumn("before", F.sum(kept).over(within) - kept))


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, turn, role, text, edit), turns counted from 0."""
    edits = plans.select("conv_id", "first", "before", F.inline(F.pandas_udf(_edits, EDITS)("audit", "entry", "initials")))
    edits = edits.select("conv_id", (F.col("before") + F.col("turn")).alias("turn"), F.col("role").alias("set_role"), "edit", (F.col("first") + F.col("row")).alias("number"))
    texts = rows.select("number", "role", "text")
    read = edits.filter("number is not null").join(texts, "number").select("conv_id", "turn", F.coalesce("set_role", "role").alias("role"), "text", "edit")
    return read.unionByName(edits.filter("number is null").select("conv_id", "turn", F.col("set_role").alias("role"), F.lit("").alias("text"), "edit"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired conversations of ``turns`` (conv_id, turn, role, text): see ``repaired_turns``.

    A null ``conv_id`` is a conversation of its own.  Repeated rows are repeated turns, of which the first stays.
    No turns give no turns.
    """
    rows = in_order(turns)
    return repaired_turns(rows, plan_repairs(find_faults(rows)))


def _digests(ids: list, digests: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(digests, pa.string())})


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, from rows that come in order."""
    now, digest = None, None
    for batch in batches:
        ids, digests = [], []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if now != (conv_id,):
                if now:
                    ids.append(now[0])
                    digests.append(digest.hexdigest())
                now, digest = (conv_id,), sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digests(ids, digests)
    if now:
        yield _digests([now[0]], [digest.hexdigest()])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and the repaired text's digest of every conversation whose ``conv_id`` is listed.

    One row per distinct ``conv_id`` in ``conversations``; those without turns have zeros, an empty audit
    and the digest of an empty text.  ``gaps`` counts the turn numbers that are missing between the
    first and the last.
    """
    rows = in_order(turns)
    faults = find_faults(rows)
    plans = plan_repairs(faults)
    lines = repaired_turns(rows, plans).repartition("conv_id").sortWithinPartitions("conv_id", "turn").select("conv_id", "role", "text")
    digests = lines.mapInArrow(_digest_lines, "conv_id long, repaired_sha256 string")
    kinds = [F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    counted = faults.groupBy("conv_id").agg(gaps, *kinds)
    audits = F.array_sort(F.collect_list(F.struct("first", "audit")))
    planned = plans.groupBy("conv_id").agg(F.sum("illegal").cast("long").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(audits["audit"], "").alias("audit"))
    report = conversations.select(F.col("conv_id").alias("id")).distinct()
    for part in (counted, planned, digests):
        report = report.join(part, F.col("id").eqNullSafe(part["conv_id"]), "left").drop("conv_id")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
