"""Data Vault loaders: hubs, links and satellites.

Every loader is a pure function of the stored open rows and one period's
batch.  History loaders return only what the period changes, tagged with
``state``: ``closed`` for rows that end in it (never touched again) and
``opened`` for rows that it adds and leaves open.  Closing a row sets its end
to one second before the start of what replaces it; open rows end at OPEN.
Only open rows are ever closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from histovault.functions.periods import one_second, Period, open_end, to_second
from histovault.operators.emit import emit
from histovault.operators.spread import frequent
from histovault.sources.store import CLOSED, OPENED, STATE_COLUMN


def _with_state(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(STATE_COLUMN, StringType())])


def _tag_by_end(exp: Column) -> Column:
    return F.when(exp == open_end(), F.lit(OPENED)).otherwise(F.lit(CLOSED))


def _emit_keyed(joined: DataFrame, schema: StructType, derived: dict[str, Column], cases: list[tuple[Column, dict[str, Column]]]) -> DataFrame:
    """Emit rows of ``schema`` with their state; the surrogate keys are worked out last.

    They are functions of the natural columns, so they are neither shuffled nor read from stored rows.
    """
    natural = StructType([f for f in schema.fields if f.name not in derived])
    rows = emit(joined, _with_state(natural), cases)
    return rows.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in schema.fieldNames()], STATE_COLUMN)


def _least(rows: DataFrame, keys: list[str], first: str, others: list[str]) -> DataFrame:
    """The least row of each key by ``first``, then ``others``.

    Spark must sort rows to find a least text.  So equal rows are grouped first, which needs no sort, and few are left.
    """
    apart = rows.groupBy(*keys, *others).agg(F.min(first).alias(first))
    least = apart.groupBy(*keys).agg(F.min(F.struct(first, *others)).alias("_least"))
    return least.select(*keys, *[F.col("_least." + c).alias(c) for c in [first, *others]])


# --------------------------------------------------------------------------------------
# Hubs
# --------------------------------------------------------------------------------------
def hub_candidates(batch: DataFrame, nkey: Column, parts: list[str], extras: list[str] | None = None,
                   one_row_per_key: bool = False) -> DataFrame:
    """Distinct natural keys of a batch with their earliest ``load_dttm`` and its ``src_name``.

    Rows with a null key part are skipped.  ``extras`` are columns that are
    functions of the key (the parts of a composite key) and are carried along.
    The aggregate is partial on the map side, so a hot key costs one row per task.
    ``one_row_per_key`` says that the batch has no key twice, which saves the aggregate.
    """
    extras = extras or []
    cond = F.lit(True)
    for p in parts:
        cond = cond & F.col(p).isNotNull()
    b = batch.where(cond).select(nkey.alias("nkey"), *extras, "load_dttm", "src_name")
    if one_row_per_key:
        return b
    return _least(b, ["nkey", *extras], "load_dttm", ["src_name"])


def load_hub(known_nkeys: DataFrame, candidates: DataFrame, key: str, nkey: str, period: Period,
             extras: list[str] | None = None) -> DataFrame:
    """Rows to append to a hub: candidate keys not registered yet, first seen at ``D``.

    ``known_nkeys`` holds the natural keys already in the hub (column ``nkey``).
    """
    extras = extras or []
    new = candidates.join(known_nkeys.select(F.col(nkey).alias("nkey")), "nkey", "left_anti")
    return new.select(F.md5("nkey").alias(key), F.col("nkey").alias(nkey), *extras,
                      "load_dttm", "src_name", period.start_col().alias("eff_dt"))


# --------------------------------------------------------------------------------------
# Links
# --------------------------------------------------------------------------------------
def load_driving_link(open_rows: DataFrame, batch: DataFrame, driving: list[str], partner: list[str],
                      period: Period, derived: dict[str, Column], schema: StructType,
                      one_row_per_key: bool = False) -> DataFrame:
    """Many-to-one link history: the driving key has one partner at a time.

    ``batch`` has at most one row per driving key (rows with null key parts are
    dropped here).  An open row whose driving key now has another partner is
    closed at ``D`` - 1 s; every batch pair without an open row opens at ``D``.
    Driving keys absent from the batch stay open.  ``derived`` gives the
    expressions of the surrogate-key columns over the natural columns.
    ``one_row_per_key`` says that the batch has no driving key in two rows, so nothing needs grouping.
    """
    natural = [*driving, *[p for p in partner if p not in driving]]
    cond = F.lit(True)
    for c in natural:
        cond = cond & F.col(c).isNotNull()
    b = batch.where(cond).select(*natural, "load_dttm")
    if not one_row_per_key:
        b = b.groupBy(*natural).agg(F.min("load_dttm").alias("load_dttm"))
    o = open_rows.select(*[F.col(c).alias("o_" + c) for c in schema.fieldNames()])
    bb = b.select(*[F.col(c).alias("b_" + c) for c in b.columns])
    on = [o["o_" + k] == bb["b_" + k] for k in driving]
    cond_join = on[0]
    for c in on[1:]:
        cond_join = cond_join & c
    # The batch is hashed, so that the larger open set needs no sort.
    j = bb.hint("shuffle_hash").join(o, cond_join, "left")
    has_o = F.col("o_" + driving[0]).isNotNull()
    same = F.lit(True)
    for p in partner:
        same = same & F.col("o_" + p).eqNullSafe(F.col("b_" + p))
    stored = {c: F.col("o_" + c) for c in schema.fieldNames()}
    fresh = {**{c: F.col("b_" + c) for c in b.columns}, "eff_dt": period.start_col(), "exp_dt": open_end()}
    cases = [
        (has_o & ~same, {**stored, "exp_dt": period.closing_col(), STATE_COLUMN: F.lit(CLOSED)}),
        (~has_o | ~same, {**fresh, STATE_COLUMN: F.lit(OPENED)}),
    ]
    return _emit_keyed(j, schema, derived, cases)


def load_period_link(batch: DataFrame, pair: list[str], period: Period, derived: dict[str, Column],
                     schema: StructType) -> DataFrame:
    """Many-to-many membership for one period: each distinct pair is valid for ``[D, E]``.

    A pair that continues over several periods gets one row per period.
    """
    cond = F.lit(True)
    for c in pair:
        cond = cond & F.col(c).isNotNull()
    g = batch.where(cond).groupBy(*pair).agg(F.min("load_dttm").alias("load_dttm"))
    values = {**{c: F.col(c) for c in pair}, **derived, "load_dttm": F.col("load_dttm"),
              "eff_dt": period.start_col(), "exp_dt": period.end_col()}
    return g.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_mirror_link(open_rows: DataFrame, closed_sources: DataFrame, sources_at_d: DataFrame,
                     key: list[str], source_eff: str, source_exp: str, derived: dict[str, Column],
                     schema: StructType) -> DataFrame:
    """A link that mirrors the versions of a type-2 source.

    Open link rows whose source version (matched on key and start) was closed
    in this period take over its end time; source versions valid at ``D`` that
    the link lacks are inserted with their own interval.
    ``closed_sources``: source versions closed in this period.
    ``sources_at_d``: live source versions valid at ``D``, treated as open.
    """
    c = closed_sources.select(*[F.col(k).alias("c_" + k) for k in key], F.col(source_eff).alias("c_eff"),
                              F.col(source_exp).alias("c_exp"))
    o = open_rows
    cond = F.col("eff_dt") == F.col("c_eff")
    for k in key:
        cond = cond & (F.col(k) == F.col("c_" + k))
    closed = o.join(c, cond).select(*[F.col("c_exp").alias(f) if f == "exp_dt" else F.col(f) for f in schema.fieldNames()],
                                    F.lit(CLOSED).alias(STATE_COLUMN))
    src = sources_at_d.withColumn("eff_dt", F.col(source_eff)).withColumn("exp_dt", open_end())
    new = src.join(o.select(*key, "eff_dt"), [*key, "eff_dt"], "left_anti")
    values = {**{f: F.col(f) for f in new.columns}, **derived}
    inserted = new.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in schema.fields],
                          F.lit(OPENED).alias(STATE_COLUMN))
    return closed.unionByName(inserted)


# --------------------------------------------------------------------------------------
# Satellites
# --------------------------------------------------------------------------------------
def load_snapshot_satellite(open_rows: DataFrame, sources: DataFrame, key: str, hash_col: str,
                            period: Period, schema: StructType, source_eff: str = "eff_dttm",
                            derived: dict[str, Column] | None = None, one_row_per_key: bool = False) -> DataFrame:
    """Satellite following master-data versions valid at ``D``.

    ``sources``: one or more versions per key with the satellite's attribute
    columns, ``hash_col``, ``load_dttm`` and ``source_eff``.  The earliest
    version per key is the key's source.  An open row whose hash differs is
    closed one second before the source version starts; an open key without a
    source is closed at ``D`` - 1 s; source keys without an open row open at
    the source version's start.  ``derived`` gives the surrogate-key columns over the others.
    ``one_row_per_key`` says that ``sources`` has no key twice, which saves the grouping.
    """
    derived = derived or {}
    attrs = [f for f in schema.fieldNames() if f not in ("eff_dt", "exp_dt", *derived)]
    others = ["load_dttm", *[a for a in attrs if a not in (key, "load_dttm")]]
    s = sources if one_row_per_key else _least(sources, [key], source_eff, others)
    s = s.select(*[F.col(c).alias("s_" + c) for c in [key, source_eff, *others]])
    o = open_rows.select(*[F.col(c).alias("o_" + c) for c in schema.fieldNames()])
    j = o.join(s, o["o_" + key] == s["s_" + key], "full_outer")
    has_o = F.col("o_" + key).isNotNull()
    has_s = F.col("s_" + key).isNotNull()
    same = F.col("o_" + hash_col).eqNullSafe(F.col("s_" + hash_col))
    stored = {c: F.col("o_" + c) for c in schema.fieldNames()}
    fresh = {**{c: F.col("s_" + c) for c in attrs}, "eff_dt": F.col("s_" + source_eff), "exp_dt": open_end()}
    cases = [
        (has_o & has_s & ~same, {**stored, "exp_dt": F.col("s_" + source_eff) - one_second(),
                                 STATE_COLUMN: F.lit(CLOSED)}),
        (has_o & ~has_s, {**stored, "exp_dt": period.closing_col(), STATE_COLUMN: F.lit(CLOSED)}),
        (has_s & (~has_o | ~same), {**fresh, STATE_COLUMN: F.lit(OPENED)}),
    ]
    return _emit_keyed(j, schema, derived, cases)


def load_delta_satellite(open_rows: DataFrame, batch: DataFrame, key: str, hash_col: str, period: Period,
                         schema: StructType, close_missing: bool = False,
                         derived: dict[str, Column] | None = None, one_row_per_key: bool = False) -> DataFrame:
    """Satellite whose versions change only at period starts.

    ``batch`` has the attribute columns, ``hash_col`` and ``load_dttm``; rows
    of one key are reduced to one (earliest ``load_dttm``).  An open row whose
    hash differs from the batch is closed at ``D`` - 1 s; batch keys without an
    open row open at ``D``.  With ``close_missing`` an open key absent from the
    batch is closed as well.  ``derived`` gives the surrogate-key columns over the others.
    ``one_row_per_key`` says that the batch has no key twice, which saves the grouping.
    """
    derived = derived or {}
    attrs = [f for f in schema.fieldNames() if f not in ("eff_dt", "exp_dt", *derived)]
    others = [a for a in attrs if a not in (key, "load_dttm")]
    b = batch.where(F.col(key).isNotNull())
    b = b if one_row_per_key else _least(b, [key], "load_dttm", others)
    b = b.select(*[F.col(c).alias("b_" + c) for c in [key, "load_dttm", *others]])
    o = open_rows.select(*[F.col(c).alias("o_" + c) for c in schema.fieldNames()])
    j = b.join(o, o["o_" + key] == b["b_" + key], "full_outer" if close_missing else "left")
    has_o = F.col("o_" + key).isNotNull()
    has_b = F.col("b_" + key).isNotNull()
    same = F.col("o_" + hash_col).eqNullSafe(F.col("b_" + hash_col))
    close = has_o & has_b & ~same
    if close_missing:
        close = close | (has_o & ~has_b)
    stored = {c: F.col("o_" + c) for c in schema.fieldNames()}
    fresh = {**{c: F.col("b_" + c) for c in attrs}, "eff_dt": period.start_col(), "exp_dt": open_end()}
    cases = [
        (close, {**stored, "exp_dt": period.closing_col(), STATE_COLUMN: F.lit(CLOSED)}),
        (has_b & (~has_o | close), {**fresh, STATE_COLUMN: F.lit(OPENED)}),
    ]
    return _emit_keyed(j, schema, derived, cases)


def collapse_versions(rows: DataFrame, keys: list[str], time: str, hash_col: str, carry: list[str],
                      one_row_per_key: bool = False, ties: list[str] | None = None, hashed: Column | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Gaps and islands: consecutive rows of a key with equal hash form one version (run).

    A run starts at its first event time cut to the second and ends one second
    before the next run starts; the last run ends at OPEN.  Runs that do not
    start before their end (one second or shorter) are dropped.  So A, A, B, A
    gives three runs.  Rows of one key are ordered by event time, then by
    ``ties``, hash and the carried columns, so the result does not depend on
    input order.

    Rows of a key that holds a large share of all rows are compared in two steps, so that they are not
    sorted in one task: first within each day, which keeps the rows that start a run of their day, then
    those few rows across days, together with the rows of all other keys.
    ``one_row_per_key`` skips all this when the batch has a single row per key:
    each row is its own run, and the last one.

    ``hashed`` gives ``hash_col`` where the rows don't hold it; it is worked out after the shuffle.  Runs
    are dealt by key over ``partitions`` tasks, for a join with a table of so many buckets.

    Returns ``keys``, ``hash_col``, ``carry`` (values of the run's first row),
    ``eff_dt`` and ``exp_dt``.
    """
    ties = {f"_tie{i}": c for i, c in enumerate(ties or [])}
    held = [] if hashed is not None else [hash_col]
    starts = rows.select(*keys, *held, *carry, F.col(time).alias("_t"), *[F.col(c).alias(t) for t, c in ties.items()])
    order = ["_t", *ties, hash_col, *carry]
    by_key = Window.partitionBy(*keys).orderBy(*order)

    def with_hash(df: DataFrame) -> DataFrame:
        return df if hashed is None else df.withColumn(hash_col, hashed)

    def changed(df: DataFrame, window: WindowSpec) -> DataFrame:
        before = F.col("_before")
        return (df.withColumn("_before", F.lag(hash_col).over(window))
                .where(before.isNull() | (before != F.col(hash_col))).drop("_before"))

    if one_row_per_key:
        starts = with_hash(starts)
    else:
        busy = frequent(starts, keys)
        if busy is not None:
            by_day = Window.partitionBy(*keys, F.to_date("_t")).orderBy(*order)
            starts = starts.where(~busy).unionByName(changed(with_hash(starts.where(busy)), by_day).select(*starts.columns))
        starts = changed(with_hash(starts.repartition(partitions, *keys) if partitions else starts), by_key)
    following = F.lit(None).cast("timestamp_ntz") if one_row_per_key else F.lead("eff_dt").over(by_key)
    return (starts.withColumn("eff_dt", to_second(F.col("_t")))
            .withColumn("_next", following)
            .withColumn("exp_dt", F.coalesce(F.col("_next") - one_second(), open_end()))
            .where(F.col("eff_dt") < F.col("exp_dt"))
            .drop("_t", "_next", *ties))


def merge_versions(open_rows: DataFrame, runs: DataFrame, keys: list[str], hash_col: str,
                   schema: StructType, derived: dict[str, Column] | None = None, one_row_per_key: bool = False) -> DataFrame:
    """Merge one period's runs into a satellite.

    The open row of a key ends one second before the first later run with a
    different hash; a run is inserted only if no stored row of the key ends
    at or after its start (so runs continuing the open row are absorbed).
    Rerunning a period that is already merged changes nothing.  ``derived`` gives the surrogate-key
    columns over the others; ``one_row_per_key`` says that no key has two runs.
    """
    derived = derived or {}
    fields = [c for c in schema.fieldNames() if c not in derived]
    o = open_rows.select(*[F.col(c).alias("o_" + c) for c in fields])
    r = runs.select(*[F.col(c).alias("r_" + c) for c in fields])
    cond = o["o_" + keys[0]] == r["r_" + keys[0]]
    for k in keys[1:]:
        cond = cond & (o["o_" + k] == r["r_" + k])
    has_o = F.col("o_eff_dt").isNotNull()
    start = F.col("r_eff_dt")
    differs = (start > F.col("o_eff_dt")) & (F.col("r_" + hash_col) != F.col("o_" + hash_col))
    first_diff = F.when(differs, start)
    if not one_row_per_key:
        first_diff = F.min(first_diff).over(Window.partitionBy(*["r_" + k for k in keys]))
    # Neither side needs a sort where one is hashed: the batch, or the open set where the runs' order is needed below.
    hashed = (r.hint("shuffle_hash"), o) if one_row_per_key else (r, o.hint("shuffle_hash"))
    j = hashed[0].join(hashed[1], cond, "left").withColumn("_first_diff", first_diff)
    fd = F.col("_first_diff")
    stored = {c: F.col("o_" + c) for c in fields}
    fresh = {c: F.col("r_" + c) for c in fields}
    cases = [
        (start == fd, {**stored, "exp_dt": fd - one_second(), STATE_COLUMN: F.lit(CLOSED)}),
        (~has_o | (start >= fd), {**fresh, STATE_COLUMN: _tag_by_end(F.col("r_exp_dt"))}),
    ]
    return _emit_keyed(j, schema, derived, cases)
