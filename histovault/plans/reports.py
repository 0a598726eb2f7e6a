"""Reports over the staging feeds, the operational store and the vault.

All reports are set-based DataFrame plans: they group and window by user,
key or period and never collect rows to the driver.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histovault.functions.period_text import is_valid_period, period_year, period_year_month
from histovault.functions.periods import OPEN_TEXT, period_of, ts_lit
from histovault.functions.temporal import as_of, current
from histovault.plans.store_model import STORE_KEYS, _issue_activity
from histovault.plans.tables import fact_store, load_history, store_rows
from histovault.plans.vault_model import (DELTA_SATELLITES, DRIVING_LINKS, EVENT_HISTORIES, HUBS, MIRROR_LINK_NAME,
                                          PERIOD_LINKS, SNAPSHOT_SATELLITES, VAULT_TABLES)
from histovault.plans.yearly_load import LOAD_TABLES, LoadOptions, MEASURE_TABLES
from histovault.sources.staging import StagingFeeds
from histovault.sources.store import new_state_root

FACT_TABLES = ["ods_payment", "ods_billing", "ods_traffic", "ods_issue"]


def _periods():
    return LoadOptions().periods


def _snapshot_presence(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user and yearly snapshot date at which the user is present."""
    periods = _periods()
    dates = [p.start for p in periods]
    snap = StagingFeeds(spark, folder).snapshot
    return (snap.where(F.col("snapshot_dt").isin([ts_lit(d) for d in dates]))
            .select("user_id", "snapshot_dt", "hashsum").dropDuplicates(["user_id", "snapshot_dt"])
            .withColumn("y", F.year("snapshot_dt")))


# --------------------------------------------------------------------------------------
# Master data
# --------------------------------------------------------------------------------------
def master_data_changes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every subscriber at each yearly snapshot and count the classes.

    Presence rows are windowed per user (at most one row per snapshot date);
    deletions come from gaps after a presence; users still absent are counted
    as those seen so far minus those present or just deleted.
    """
    periods = _periods()
    last_year = max(p.year for p in periods)
    pres = _snapshot_presence(spark, folder)
    w = Window.partitionBy("user_id").orderBy("y")
    p = (pres.withColumn("prev_y", F.lag("y").over(w)).withColumn("prev_h", F.lag("hashsum").over(w))
         .withColumn("next_y", F.lead("y").over(w)))
    cls = (F.when(F.col("prev_y").isNull(), "new")
           .when(F.col("prev_y") != F.col("y") - 1, "returned")
           .when(F.col("prev_h").eqNullSafe(F.col("hashsum")), "same")
           .otherwise("changed"))
    present = p.select("y", cls.alias("change"))
    deleted = (p.where((F.col("y") < last_year) & (F.col("next_y").isNull() | (F.col("next_y") != F.col("y") + 1)))
               .select((F.col("y") + 1).alias("y"), F.lit("deleted").alias("change")))
    counts = present.unionByName(deleted).groupBy("y", "change").agg(F.count("*").alias("user_count"))
    seen_all = _users_seen_by_year(spark, pres, periods).withColumnRenamed("known", "seen")
    present_n = pres.groupBy("y").agg(F.count("*").alias("present"))
    deleted_n = deleted.groupBy("y").agg(F.count("*").alias("deleted"))
    absent = (seen_all.join(present_n, "y", "left").join(deleted_n, "y", "left")
              .select("y", F.lit("absent").alias("change"),
                      (F.coalesce("seen", F.lit(0)) - F.coalesce("present", F.lit(0))
                       - F.coalesce("deleted", F.lit(0))).alias("user_count")))
    out = counts.unionByName(absent).where(F.col("user_count") > 0)
    return out.select(F.make_timestamp_ntz("y", F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("snapshot_dt"),
                      "change", F.col("user_count").cast("bigint").alias("user_count"))


def _users_seen_by_year(spark: SparkSession, pres: DataFrame, periods) -> DataFrame:
    """Per period year, the number of users present in some snapshot up to that year.

    Users are counted once at their first year; the running total runs over
    one row per period, so its single window partition is bounded.
    """
    first = pres.groupBy("user_id").agg(F.min("y").alias("y"))
    new_by_year = first.groupBy("y").agg(F.count("*").alias("n"))
    years = spark.createDataFrame([(p.year,) for p in periods], "y int")
    running = Window.orderBy("y").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (years.join(new_by_year, "y", "left")
            .select("y", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running).alias("known")))


def user_attributes_as_of(spark: SparkSession, folder: str, at: datetime = datetime(2019, 6, 1)) -> DataFrame:
    """Each subscriber's master-data attributes valid at the instant ``at``."""
    hist = load_history(spark, folder, ["ods_mdm_user"], label="mdm").final("ods_mdm_user")
    live = as_of(hist.where(F.col("del_ind") == 0), at, "eff_dttm", "exp_dttm")
    return live.select("user_id", "legal_type", "district", "registered_at", "billing_mode", "is_vip",
                       F.col("eff_dttm").alias("version_start"))


def current_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Live subscribers with current attributes, first appearance and whether they ever came back."""
    hist = load_history(spark, folder, ["ods_mdm_user"], label="mdm").final("ods_mdm_user")
    live = current(hist, "exp_dttm").where(F.col("del_ind") == 0)
    pres = _snapshot_presence(spark, folder)
    last_year = max(p.year for p in _periods())
    per_user = pres.groupBy("user_id").agg(F.min("snapshot_dt").alias("first_seen"), F.min("y").alias("fy"),
                                           F.count("*").alias("n"))
    returned = F.col("n") < (F.lit(last_year) - F.col("fy") + 1)
    return (live.join(per_user, "user_id")
            .select("user_id", "legal_type", "district", "registered_at", "billing_mode", "is_vip", "first_seen",
                    returned.alias("returned")))


def registered_users_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per load year: users known so far, live in the snapshot, and deleted."""
    pres = _snapshot_presence(spark, folder)
    known = _users_seen_by_year(spark, pres, _periods()).withColumnRenamed("known", "known_users")
    live = pres.groupBy("y").agg(F.count("*").alias("live_users"))
    j = known.join(live, "y", "left").fillna(0, ["live_users"])
    return j.select(F.make_timestamp_ntz("y", F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("tech_dt"),
                    F.col("known_users").cast("bigint"), F.col("live_users").cast("bigint"),
                    (F.col("known_users") - F.col("live_users")).cast("bigint").alias("deleted_users"))


# --------------------------------------------------------------------------------------
# Store
# --------------------------------------------------------------------------------------
def billing_period_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every billing-period text in bills and payments, split into year and year-month."""
    feeds = StagingFeeds(spark, folder)
    b = feeds.billing.select("billing_period", F.lit(True).alias("b"), F.lit(False).alias("p"))
    p = feeds.payment.select("billing_period", F.lit(False).alias("b"), F.lit(True).alias("p"))
    g = (b.unionByName(p).where(F.col("billing_period").isNotNull()).groupBy("billing_period")
         .agg(F.max("b").alias("in_billing"), F.max("p").alias("in_payment")))
    text = F.col("billing_period")
    return g.select("billing_period", period_year(text).alias("billing_year"),
                    period_year_month(text).alias("billing_year_month"), "in_billing", "in_payment")


def duplicate_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, flagged duplicates and distinct natural keys per store table and load year."""
    parts = []
    for name in FACT_TABLES:
        rows = store_rows(spark, folder, name)
        key = F.struct(*STORE_KEYS[name]) if len(STORE_KEYS[name]) > 1 else F.col(STORE_KEYS[name][0])
        key_count = (F.count_distinct(key) if len(STORE_KEYS[name]) > 1
                     else F.count_distinct(key) + F.max(F.col(STORE_KEYS[name][0]).isNull().cast("int")))
        parts.append(rows.groupBy("tech_dt").agg(
            F.count("*").alias("row_count"), F.sum("del_ind").cast("bigint").alias("flagged"),
            key_count.cast("bigint").alias("key_count")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def payment_documents_across_years(spark: SparkSession, folder: str) -> DataFrame:
    """Payment documents live in two or more load years, with span and payer changes."""
    live = store_rows(spark, folder, "ods_payment").where(F.col("del_ind") == 0)
    g = live.groupBy("pay_doc_num").agg(
        F.min(F.year("tech_dt")).alias("first_year"), F.max(F.year("tech_dt")).alias("last_year"),
        F.count_distinct("tech_dt").cast("int").alias("year_count"),
        (F.count_distinct("user_id") > 1).alias("user_changed"))
    return g.where(F.col("year_count") >= 2)


def device_sharing_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Devices used by several users within one load year."""
    live = store_rows(spark, folder, "ods_traffic").where(F.col("del_ind") == 0)
    g = live.groupBy("tech_dt", "device_id").agg(F.count_distinct("user_id").alias("user_count"),
                                                  F.count("*").alias("record_count"))
    return g.where(F.col("user_count") >= 2)


def ticket_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """The latest known state of every ticket after all loads."""
    store = fact_store(spark, folder, "ods_issue").where(F.col("del_ind") == 0)
    return store.select("hashsum", "user_id", "start_time", "end_time", "title", "service", "description",
                        "tech_dt", F.col("end_time").isNull().alias("is_open"))


def staging_quality_report(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Count staging rows that break load rules per table and rule; set null-key rows aside.

    Rules: null_key, bad_period, outside (event time in no period), repeat
    (extra copies of an identical row) and end_before_start (tickets).
    Rows with a null key part are written to a quarantine table at
    ``quarantine_path`` (which must not exist yet) or a new folder under the
    shared checkpoint folder.
    """
    feeds = StagingFeeds(spark, folder)
    periods = _periods()
    checks = {
        "stg_payment": (["pay_doc_num", "user_id"], F.col("pay_date"), True),
        "stg_billing": (["user_id", "billing_period", "service", "tariff"], F.col("created_at"), True),
        "stg_traffic": (["user_id", "timestamp", "device_id"], F.col("timestamp"), False),
        "stg_issue": (["hashsum"], _issue_activity(), False),
        "mdm_user_snapshot": (["user_id"], F.col("snapshot_dt"), False),
    }
    counts = []
    quarantine = []
    for name, (keys, event, has_period) in checks.items():
        df = feeds[name]
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        rules: list[tuple[str, Column]] = [("null_key", null_key)]
        if has_period:
            rules.append(("bad_period", F.col("billing_period").isNotNull() & ~is_valid_period(F.col("billing_period"))))
        rules.append(("outside", period_of(event, periods).isNull()))
        if name == "stg_issue":
            rules.append(("end_before_start", F.col("end_time") < F.col("start_time")))
        aggs = [F.sum(F.coalesce(c, F.lit(False)).cast("int")).alias(r) for r, c in rules]
        per_rule = df.agg(*aggs)
        stacked = per_rule.select(F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("row_count")) for r, _ in rules]))
            .alias("x")).select(F.lit(name).alias("table_name"), "x.rule", "x.row_count")
        counts.append(stacked)
        repeats = (df.groupBy(*df.columns).agg(F.count("*").alias("n")).where(F.col("n") > 1)
                   .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("row_count"))
                   .select(F.lit(name).alias("table_name"), F.lit("repeat").alias("rule"), "row_count"))
        counts.append(repeats)
        quarantine.append(df.where(null_key).select(F.lit(name).alias("table_name"), F.lit("null_key").alias("rule"),
                                                    F.to_json(F.struct(*df.columns)).alias("row")))
    q = reduce(DataFrame.unionByName, quarantine)
    q.write.mode("errorifexists").parquet(quarantine_path or new_state_root(spark, "quarantine"))
    out = reduce(DataFrame.unionByName, counts)
    return out.where(F.col("row_count") > 0)


def vault_key_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every natural key of the 14 vault entities with its surrogate key.

    The key is a deterministic hash of the natural-key text, so hubs, links and
    satellites derive the same key without a lookup.
    """
    feeds = StagingFeeds(spark, folder)
    parts = []
    for h in HUBS:
        src = {"payment": feeds.payment, "billing": feeds.billing, "issue": feeds.issue,
               "traffic": feeds.traffic.withColumnRenamed("timestamp", "timestamp_src"),
               "mdm": feeds.snapshot}[h.source]
        cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in h.parts])
        keys = src.where(cond).select(h.nkey_expr().alias("natural_key")).distinct()
        parts.append(keys.select(F.lit(h.name.replace("dds_hub_", "")).alias("entity"), "natural_key",
                                 F.md5("natural_key").alias("surrogate_key")))
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------------------
# Vault and mart
# --------------------------------------------------------------------------------------
def _overlaps(df: DataFrame, key: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy("eff_dt", "exp_dt")
    prev_end = F.max("exp_dt").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn("_prev_end", prev_end).where(F.col("_prev_end") >= F.col("eff_dt")).select(*key).distinct()


def audit_vault(tables: dict[str, DataFrame]) -> DataFrame:
    """History invariants of vault tables: one row per applicable (table, rule) with its violations."""
    open_ts = ts_lit(OPEN_TEXT)
    rows = []

    def add(name: str, rule: str, count_df: DataFrame) -> None:
        rows.append(count_df.agg(F.count("*").cast("bigint").alias("violations"))
                    .select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), "violations"))

    def null_rows(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))

    for h in HUBS:
        df = tables.get(h.name)
        if df is None:
            continue
        add(h.name, "duplicate_key", df.groupBy(h.nkey).count().where(F.col("count") > 1))
        add(h.name, "null_key", null_rows(df, [h.key, h.nkey]))
    histories = {}
    for s in EVENT_HISTORIES:
        histories[s.name] = (s.keys, list(s.key_columns))
    for s in DELTA_SATELLITES:
        histories[s.name] = ([s.key], list(s.key_columns))
    for s in SNAPSHOT_SATELLITES:
        histories[s.name] = ([s.key], list(s.key_columns))
    for link in DRIVING_LINKS:
        histories[link.name] = (link.driving, list(link.keys))
    histories[MIRROR_LINK_NAME] = (["user_id"], ["mdm_user_user_key", "user_key", "segment_key", "reg_per_key",
                                                 "billing_mode_key"])
    for name, (key, key_cols) in histories.items():
        df = tables.get(name)
        if df is None:
            continue
        add(name, "many_open", df.where(F.col("exp_dt") == open_ts).groupBy(*key).count().where(F.col("count") > 1))
        add(name, "overlap", _overlaps(df, key))
        add(name, "inverted", df.where(F.col("eff_dt") > F.col("exp_dt")))
        add(name, "null_key", null_rows(df, key_cols + key))
    for link in PERIOD_LINKS:
        df = tables.get(link.name)
        if df is None:
            continue
        add(link.name, "overlap", _overlaps(df, link.pair))
        add(link.name, "inverted", df.where(F.col("eff_dt") > F.col("exp_dt")))
        add(link.name, "null_key", null_rows(df, list(link.keys) + link.pair))
    return reduce(DataFrame.unionByName, rows)


def vault_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the history invariants of every vault table of the default load after its last period."""
    tables = [t for t in LOAD_TABLES if t in VAULT_TABLES]
    load = load_history(spark, folder, tables, label="audit")
    return audit_vault({t: load.final(t) for t in tables})


_MEASURE_COLUMN = {"billing": ("billing_by_user_year", "billing_sum_rub_th"),
                   "payment": ("payment_by_user_year", "payment_sum_rub_th"),
                   "issue": ("issue_count_by_user_year", "issue_cnt"),
                   "traffic": ("traffic_gb_by_user_year", "traffic_amount_gb")}


def reconcile_mart(measures: dict[str, DataFrame], aligned: DataFrame, fact: DataFrame, periods) -> DataFrame:
    """Per load year and measure: user-level total, aligned total, mart total and what was excluded."""
    dec = "decimal(38,12)"
    parts = []
    for measure, (table, col) in _MEASURE_COLUMN.items():
        src = measures[table].groupBy("tech_dt").agg(F.sum(F.col(col).cast(dec)).alias("source_total"))
        al = aligned.groupBy("tech_dt").agg(F.sum(F.col(col).cast(dec)).alias("aligned_total"))
        mt = fact.groupBy("tech_dt").agg(F.sum(F.col(col).cast(dec)).alias("mart_total"))
        parts.append(src.join(al, "tech_dt", "full").join(mt, "tech_dt", "full")
                     .select("tech_dt", F.lit(measure).alias("measure"), "source_total", "aligned_total",
                             "mart_total"))
    u = reduce(DataFrame.unionByName, parts)
    spark = aligned.sparkSession
    grid = spark.createDataFrame([(p.start, m) for p in periods for m in _MEASURE_COLUMN],
                                 "tech_dt timestamp_ntz, measure string")
    j = grid.join(u, ["tech_dt", "measure"], "left")
    z = F.lit(0).cast(dec)
    s, a, m = (F.coalesce(F.col(c), z).cast(dec) for c in ("source_total", "aligned_total", "mart_total"))
    return j.select("tech_dt", "measure", s.alias("source_total"), a.alias("aligned_total"), m.alias("mart_total"),
                    (s - m).cast(dec).alias("excluded"))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile mart totals with user-level totals per load year and measure."""
    load = load_history(spark, folder, ["dm_tfct_agg_year"], label="reconcile")
    last = max(p.year for p in _periods())
    measures = {t: load.store.partitions(t, last=last).drop("load_year") for t in MEASURE_TABLES}
    aligned = load.store.partitions("user_year_measures", last=last).drop("load_year")
    fact = load.store.partitions("dm_tfct_agg_year", last=last).drop("load_year")
    return reconcile_mart(measures, aligned, fact, _periods())
