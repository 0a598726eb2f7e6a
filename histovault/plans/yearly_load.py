"""The yearly warehouse load as Spark jobs.

One period runs three stages: the operational store (four fact stores and the
master-data history), the vault (hubs, links, satellites) and the mart.  The
tasks of a stage are independent and are submitted to Spark concurrently.
Every task writes one new partition of its table, so each period leaves a
complete state version behind; a backfill records finished periods and a
restart continues with the first one missing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histovault.functions.keys import attribute_hash
from histovault.functions.periods import Period, year_range
from histovault.functions.temporal import known_by
from histovault.operators.ods import retire_reappearing, scd2_snapshot
from histovault.operators.vault import (collapse_versions, hub_candidates, load_delta_satellite,
                                        load_driving_link, load_hub, load_mirror_link, load_period_link,
                                        load_snapshot_satellite, merge_versions)
from histovault.plans import mart
from histovault.plans.schemas import TABLE_DDL
from histovault.plans.store_model import FACT_STORES, MDM_COLUMNS, STORE_KEYS, snapshot_at
from histovault.plans.vault_model import (BUCKET_KEYS, DELTA_SATELLITES, DRIVING_LINKS, EVENT_HISTORIES, HUBS,
                                          MIRROR_LINK_DDL, MIRROR_LINK_NAME, PERIOD_LINKS, SNAPSHOT_SATELLITES,
                                          SOURCE_STORE, VAULT_SOURCE, VAULT_TABLES, VERSIONS,
                                          mdm_user_user_key, reg_per_text, schema_of, text_key)
from histovault.sources.staging import STAGING_TABLES, StagingFeeds, table_path
from histovault.sources.store import PERIOD_COLUMN, STATE_COLUMN, StateStore, stored_bytes

# Each history table has one bucket per so many staged bytes, within bounds: a join has a task per bucket.
BUCKET_BYTES = 1 << 26
MIN_BUCKETS, MAX_BUCKETS = 8, 20_000

FIRST_YEAR = 2013
LAST_YEAR = 2019

ODS_TABLES = ["ods_payment", "ods_billing", "ods_traffic", "ods_issue", "ods_mdm_user"]
MEASURE_TABLES = ["billing_by_user_year", "payment_by_user_year", "issue_count_by_user_year",
                  "traffic_gb_by_user_year"]
MART_WORK_TABLES = [*MEASURE_TABLES, "billing_year_calendar", "user_year_measures"]
DIMENSIONS = ["dm_dim_segment", "dm_dim_distr", "dm_dim_billing_mode", "dm_dim_reg_per"]
MART_TABLES = ["dm_tfct_agg_year", *DIMENSIONS]
OPTIONAL_TABLES = ["dds_sat_billing_per_close_missing"]
# The tables a full yearly load writes by default, in load order.
LOAD_TABLES = ODS_TABLES + [t for t in VAULT_TABLES if t not in OPTIONAL_TABLES] + MART_TABLES

VERSIONED_TABLES = set(DIMENSIONS)   # fully replaced each period: the latest version is the table

_MEASURE_DEPS = {
    "billing_by_user_year": ["dds_sat_billing_prop"],
    "payment_by_user_year": ["dds_sat_payment_prop", "dds_link_payment_users", "dds_link_billing_per_payment",
                             "dds_sat_billing_per"],
    "issue_count_by_user_year": ["dds_link_issue_users", "dds_sat_issue_prop"],
    "traffic_gb_by_user_year": ["dds_sat_traffic_prop"],
    "billing_year_calendar": ["dds_sat_billing_per"],
    "user_year_measures": [*MEASURE_TABLES, "billing_year_calendar", "dds_hub_users"],
    "dm_tfct_agg_year": ["user_year_measures", "dds_link_mdm_user_user", "dds_sat_user_mdm"],
    "dm_dim_segment": ["dds_hub_segment"],
    "dm_dim_distr": ["dds_hub_distr"],
    "dm_dim_billing_mode": ["dds_hub_billing_mode"],
    "dm_dim_reg_per": ["dds_sat_reg_per"],
}
DEPENDS: dict[str, list[str]] = {
    **{t: [] for t in ODS_TABLES},
    **{t: [SOURCE_STORE[VAULT_SOURCE[t]]] for t in VAULT_TABLES},
    **_MEASURE_DEPS,
}
# The mirror link also reads the master-data hubs' source; satellites of master data read the store only.


def closure(targets: list[str]) -> list[str]:
    """Targets and everything they read, in dependency order."""
    seen: list[str] = []

    def visit(t: str) -> None:
        if t in seen:
            return
        for d in DEPENDS[t]:
            visit(d)
        seen.append(t)

    for t in targets:
        visit(t)
    return seen


@dataclass
class LoadOptions:
    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    run_time: datetime | None = None
    parallelism: int = 8
    extra_tables: list[str] = field(default_factory=list)
    buckets: int | None = None   # of history tables in a new state; by default as many as the staged data need

    @property
    def periods(self) -> list[Period]:
        return year_range(self.first_year, self.last_year)


class YearlyLoad:
    """Loads staging feeds into a warehouse whose state lives under ``state_root``."""

    def __init__(self, spark: SparkSession, staging_folder: str, state_root: str,
                 options: LoadOptions | None = None, feeds: StagingFeeds | None = None):
        self.spark = spark
        self.feeds = feeds or StagingFeeds(spark, staging_folder)
        self.options = options or LoadOptions()
        self.store = StateStore(spark, state_root, TABLE_DDL, VERSIONS, self.options.buckets or self._buckets_needed(staging_folder), BUCKET_KEYS)
        self.run_time = self.options.run_time or datetime.now().replace(microsecond=0)
        self.all_periods = self.options.periods

    # ---------------------------------------------------------------------------------
    # helpers
    # ---------------------------------------------------------------------------------
    def _buckets_needed(self, folder: str) -> int:
        staged = stored_bytes(self.spark, [table_path(folder, name) for name in STAGING_TABLES])
        return min(MAX_BUCKETS, max(MIN_BUCKETS, staged // BUCKET_BYTES))

    def _empty(self, ddl: str) -> DataFrame:
        # With the limit, Spark knows that there are no rows and leaves out joins with them.
        return self.spark.createDataFrame([], schema_of(ddl)).limit(0)

    def _open_before(self, table: str, period: Period) -> DataFrame:
        return self.store.open_rows(table, period.year - 1)

    def _fact_batch(self, store_table: str, period: Period) -> DataFrame:
        """Live store rows of the period as loaded (duplicates excluded)."""
        return self.store.batch(store_table, period.year).where(F.col("del_ind") == 0)

    def mdm_versions_at(self, period: Period) -> DataFrame:
        """Live master-data versions valid at ``D``: those open after the period, whatever closed them later."""
        return self.store.open_rows("ods_mdm_user", period.year).where("del_ind = 0")

    @staticmethod
    def _one_row_per_key(source: str, keys: list[str]) -> bool:
        """Whether ``keys`` tell the live rows of a period apart, as the natural key of their store does."""
        return set(STORE_KEYS.get(SOURCE_STORE[source], ["user_id"])) <= set(keys)

    def view(self, source: str, period: Period) -> DataFrame:
        if source == "mdm":
            return self.mdm_versions_at(period)
        return self._fact_batch(SOURCE_STORE[source], period)

    # ---------------------------------------------------------------------------------
    # store stage
    # ---------------------------------------------------------------------------------
    def load_fact_store(self, name: str, period: Period) -> None:
        fs = FACT_STORES[name]
        rows = fs.rows(self.feeds[fs.staging], [period], self.store.buckets if name in BUCKET_KEYS else None)
        self.store.write_partition(rows, name, period.year)

    def load_mdm_history(self, period: Period) -> None:
        open_rows = self._open_before("ods_mdm_user", period)
        snap = snapshot_at(self.feeds.snapshot, period)
        out = scd2_snapshot(open_rows, snap, "user_id", "hashsum", period)
        self.store.write_history(out.select(*MDM_COLUMNS, STATE_COLUMN), "ods_mdm_user", period.year)

    # ---------------------------------------------------------------------------------
    # vault stage
    # ---------------------------------------------------------------------------------
    def load_vault_table(self, name: str, period: Period) -> None:
        for h in HUBS:
            if h.name == name:
                return self._load_hub(h, period)
        for link in DRIVING_LINKS:
            if link.name == name:
                return self._load_driving_link(link, period)
        for link in PERIOD_LINKS:
            if link.name == name:
                return self._load_period_link(link, period)
        for s in EVENT_HISTORIES:
            if s.name == name:
                return self._load_event_history(s, period)
        for s in DELTA_SATELLITES:
            if s.name == name:
                return self._load_delta(s, period)
        for s in SNAPSHOT_SATELLITES:
            if s.name == name:
                return self._load_snapshot_sat(s, period)
        if name == MIRROR_LINK_NAME:
            return self._load_mirror_link(period)
        raise KeyError(name)

    def _load_hub(self, h, period: Period) -> None:
        src = self.view(h.source, period)
        cands = hub_candidates(src, h.nkey_expr(), h.parts, h.extras, self._one_row_per_key(h.source, h.parts))
        if h.recurs:
            known = self.store.partitions(h.name, last=period.year - 1).select(h.nkey)
        else:
            known = self._empty(f"{h.nkey} string")
        new = load_hub(known, cands, h.key, h.nkey, period, h.extras)
        self.store.write_partition(new.select(*h.columns), h.name, period.year)

    def _load_driving_link(self, link, period: Period) -> None:
        open_rows = self._open_before(link.name, period) if link.recurs else self._empty(link.ddl)
        batch = self.view(link.source, period)
        derived = {k: f() for k, f in link.keys.items()}
        out = load_driving_link(open_rows, batch, link.driving, link.partner, period, derived,
                                schema_of(link.ddl), self._one_row_per_key(link.source, link.driving))
        self.store.write_history(out, link.name, period.year)

    def _load_period_link(self, link, period: Period) -> None:
        batch = self.view(link.source, period)
        derived = {k: f() for k, f in link.keys.items()}
        out = load_period_link(batch, link.pair, period, derived, schema_of(link.ddl))
        self.store.write_partition(out, link.name, period.year)

    def _load_event_history(self, s, period: Period) -> None:
        schema = schema_of(s.ddl)
        src = self.view(s.source, period)
        cond = F.lit(True)
        for k in s.keys:
            cond = cond & F.col(k).isNotNull()
        src = src.where(cond)
        rows = src.select(*s.keys, F.col(s.time).alias("_time"),
                          *[F.col(v).alias(a) for a, v in s.attrs.items() if a not in s.keys],
                          "load_dttm", *[F.col(c).alias(f"_by_{c}") for c in s.ties])
        if s.hashed:
            hash_col, hashed = "hashsum", attribute_hash(*s.attrs.keys(), types={f.name: f.dataType for f in rows.schema.fields})
        else:
            hash_col, hashed = "user_id", None
            rows = rows.where(F.col(hash_col).isNotNull())
        carry = [c for c in rows.columns if c not in (*s.keys, "_time", hash_col) and not c.startswith("_by_")]
        runs = collapse_versions(rows, s.keys, "_time", hash_col, carry, one_row_per_key=s.one_row_per_key,
                                 ties=[f"_by_{c}" for c in s.ties], hashed=hashed, partitions=self.store.buckets)
        open_rows = self._open_before(s.name, period) if s.recurs else self._empty(s.ddl)
        out = merge_versions(open_rows, runs, s.keys, hash_col, schema, {k: f() for k, f in s.key_columns.items()}, s.one_row_per_key)
        self.store.write_history(out, s.name, period.year)

    def _load_delta(self, s, period: Period) -> None:
        schema = schema_of(s.ddl)
        src = self.view(s.source, period).where(F.col(s.key_source).isNotNull())
        b = src.select(F.col(s.key_source).alias(s.key), *[f().alias(a) for a, f in s.attrs.items()], "load_dttm")
        b = b.withColumn("hashsum", attribute_hash(*s.attrs.keys(), types={f.name: f.dataType
                                                                            for f in b.schema.fields}))
        open_rows = self._open_before(s.name, period)
        out = load_delta_satellite(open_rows, b, s.key, "hashsum", period, schema, s.close_missing,
                                   {k: f() for k, f in s.key_columns.items()}, self._one_row_per_key(s.source, [s.key_source]))
        self.store.write_history(out, s.name, period.year)

    def _load_snapshot_sat(self, s, period: Period) -> None:
        schema = schema_of(s.ddl)
        src = self.mdm_versions_at(period)
        b = src.select(s.key_expr().alias(s.key), *[f().alias(a) for a, f in s.attrs.items()], "load_dttm",
                       "eff_dttm")
        b = b.withColumn("hashsum", attribute_hash(*s.attrs.keys(), types={f.name: f.dataType
                                                                            for f in b.schema.fields}))
        open_rows = self._open_before(s.name, period)
        out = load_snapshot_satellite(open_rows, b, s.key, "hashsum", period, schema,
                                      derived={k: f() for k, f in s.key_columns.items()},
                                      one_row_per_key=self._one_row_per_key("mdm", [s.key]))
        self.store.write_history(out, s.name, period.year)

    def _mirror_values(self, df: DataFrame) -> DataFrame:
        v = df.select("user_id", "legal_type", "district", reg_per_text().alias("reg_per"), "billing_mode",
                      "load_dttm", "eff_dttm", "exp_dttm")
        v = v.select("*", text_key("user_id").alias("user_key"), text_key("legal_type").alias("segment_key"),
                     text_key("district").alias("distr_key"), text_key("reg_per").alias("reg_per_key"),
                     text_key("billing_mode").alias("billing_mode_key"))
        return v.withColumn("mdm_user_user_key", mdm_user_user_key())

    def _load_mirror_link(self, period: Period) -> None:
        schema = schema_of(MIRROR_LINK_DDL)
        open_rows = self._open_before(MIRROR_LINK_NAME, period)
        closed = (self.store.closed_rows("ods_mdm_user", period.year, first=period.year)
                  .where(F.col("del_ind") == 0))
        at_d = self._mirror_values(self.mdm_versions_at(period))
        out = load_mirror_link(open_rows, closed, at_d, ["user_id"], "eff_dttm", "exp_dttm", {}, schema)
        self.store.write_history(out, MIRROR_LINK_NAME, period.year)

    # ---------------------------------------------------------------------------------
    # mart stage
    # ---------------------------------------------------------------------------------
    def state(self, table: str, year: int) -> DataFrame:
        """A table as it stands after period ``year``."""
        if table in VERSIONS:
            return self.store.history(table, year)
        if table in VERSIONED_TABLES:
            return self.store.partition(table, year).drop(PERIOD_COLUMN)
        df = self.store.partitions(table, last=year).drop(PERIOD_COLUMN)
        if table == "ods_issue":
            df = retire_reappearing(df, "hashsum")
        return df

    def load_mart_table(self, name: str, period: Period) -> None:
        y = period.year

        def st(table: str) -> DataFrame:
            return self.state(table, y)

        def part(table: str) -> DataFrame:
            return self.store.partition(table, y).drop(PERIOD_COLUMN)

        # Open rows are those valid at the period's end.
        current, started = (lambda t: self.store.open_rows(t, y)), (lambda t: self.store.started_rows(t, y))
        if name == "billing_by_user_year":
            out = mart.billing_by_user_year(started("dds_sat_billing_prop"), period)
        elif name == "payment_by_user_year":
            out = mart.payment_by_user_year(started("dds_sat_payment_prop"), current("dds_link_payment_users"),
                                            current("dds_link_billing_per_payment"), current("dds_sat_billing_per"),
                                            period)
        elif name == "issue_count_by_user_year":
            # A ticket's activity is never before its start, so this year's tickets were loaded this year.
            out = mart.issue_count_by_user_year(current("dds_link_issue_users"), started("dds_sat_issue_prop"), period)
        elif name == "traffic_gb_by_user_year":
            out = mart.traffic_gb_by_user_year(started("dds_sat_traffic_prop"), period)
        elif name == "billing_year_calendar":
            out = mart.billing_year_calendar(st("dds_sat_billing_per"), period)
        elif name == "user_year_measures":
            users = known_by(st("dds_hub_users"), period.end).select(F.col("user_nkey").cast("bigint").alias("user_id"))
            out = mart.align_measures(part("billing_by_user_year"), part("payment_by_user_year"),
                                      part("issue_count_by_user_year"), part("traffic_gb_by_user_year"),
                                      users, part("billing_year_calendar"), period)
        elif name == "dm_tfct_agg_year":
            aligned = self.store.partition("user_year_measures", y).drop(PERIOD_COLUMN)
            out = mart.rollup_fact(aligned, current(MIRROR_LINK_NAME), current("dds_sat_user_mdm"), period, self.run_time)
        elif name == "dm_dim_segment":
            out = mart.build_dimension(st("dds_hub_segment"), "segment_key", "segment_nkey", "segment_name",
                                       self.run_time)
        elif name == "dm_dim_distr":
            out = mart.build_dimension(st("dds_hub_distr"), "distr_key", "distr_nkey", "distr_name", self.run_time)
        elif name == "dm_dim_billing_mode":
            out = mart.build_dimension(st("dds_hub_billing_mode"), "billing_mode_key", "billing_mode_nkey",
                                       "billing_mode_name", self.run_time)
        elif name == "dm_dim_reg_per":
            out = mart.build_reg_per_dimension(st("dds_sat_reg_per"), self.run_time)
        else:
            raise KeyError(name)
        self.store.write_partition(out, name, y)

    # ---------------------------------------------------------------------------------
    # periods
    # ---------------------------------------------------------------------------------
    def _run_stage(self, names: list[str], fn, period: Period) -> None:
        if not names:
            return
        with ThreadPoolExecutor(max_workers=max(1, self.options.parallelism)) as pool:
            futures = [pool.submit(fn, n, period) for n in names]
            for f in futures:
                f.result()

    def _load_store_table(self, name: str, period: Period) -> None:
        if name == "ods_mdm_user":
            self.load_mdm_history(period)
        else:
            self.load_fact_store(name, period)

    def run_period(self, period: Period, targets: list[str] | None = None, stages=("store", "vault", "mart")) -> None:
        """Load one period for ``targets`` (default: the full load) and what they read."""
        order = closure(targets or LOAD_TABLES + self.options.extra_tables)
        if "store" in stages:
            self._run_stage([t for t in order if t in ODS_TABLES], self._load_store_table, period)
        if "vault" in stages:
            self._run_stage([t for t in order if t in VAULT_TABLES], self.load_vault_table, period)
        if "mart" in stages:
            measures = [t for t in order if t in MEASURE_TABLES or t == "billing_year_calendar"]
            self._run_stage(measures, self.load_mart_table, period)
            if "user_year_measures" in order:
                self.load_mart_table("user_year_measures", period)
            self._run_stage([t for t in order if t in MART_TABLES], self.load_mart_table, period)

    def _row_count(self, table: str, year: int) -> int:
        return self.store.row_count(table, year) if table in VERSIONS else self.state(table, year).count()

    def row_counts(self, tables: list[str], period: Period) -> list[tuple[str, int]]:
        with ThreadPoolExecutor(max_workers=max(1, self.options.parallelism)) as pool:
            futures = {t: pool.submit(self._row_count, t, period.year) for t in tables}
            return [(t, futures[t].result()) for t in tables]

    def run_and_record(self, period: Period, targets: list[str] | None = None) -> DataFrame:
        """Load a period, then record it as complete with the row count of every written table."""
        tables = targets or LOAD_TABLES + self.options.extra_tables
        self.run_period(period, tables)
        counts = self.row_counts(tables, period)
        self.store.mark_completed(period.year, counts, period.start)
        return self.store.partition("completed_periods", period.year).drop(PERIOD_COLUMN)

    def backfill(self, targets: list[str] | None = None, record: bool = True) -> None:
        """Load every period oldest first, continuing after the first period not completed.

        Tables run concurrently, handed out by period: a table needs its own previous period and, in
        the vault, the store of the current one.  A period is recorded once its mart is done.  After a
        failure nothing of that period or a later one starts; earlier periods are still completed.
        """
        tables = targets or LOAD_TABLES + self.options.extra_tables
        order = closure(tables)
        done = set(self.store.completed_years()) if record else set()
        todo = [p for p in self.all_periods if p.year not in done]
        store = [t for t in order if t in ODS_TABLES]
        vault = [t for t in order if t in VAULT_TABLES]
        failures: dict[int, BaseException] = {}

        def load(work: Callable[[str, Period], None], table: str, period: Period, needs: list[Future]) -> None:
            for earlier in needs:  # handed out before, so they are running or done
                earlier.result()
            if failures and period.year >= min(failures):
                raise RuntimeError(f"{table} of {period} was not started: a table failed before")
            try:
                work(table, period)
            except BaseException as error:
                failures.setdefault(period.year, error)
                raise

        with ThreadPoolExecutor(max_workers=max(1, self.options.parallelism)) as pool:
            started: dict[tuple[str, int], Future] = {}
            for p in todo:
                for table in store + vault:
                    needs = [started[key] for key in [(table, p.year - 1)] if key in started]
                    if table in vault:
                        needs += [started[t, p.year] for t in store]
                    work = self.load_vault_table if table in vault else self._load_store_table
                    started[table, p.year] = pool.submit(load, work, table, p, needs)
            for p in todo:
                try:
                    for table in store + vault:
                        started[table, p.year].result()
                    self.run_period(p, tables, stages=("mart",))
                except BaseException as error:
                    failures.setdefault(p.year, error)
                    raise failures[min(failures)] from None
                if record:
                    self.store.mark_completed(p.year, self.row_counts(tables, p), p.start)

    def reload_vault(self, period: Period) -> DataFrame:
        """Recompute the vault tables of one period from the store rows of that period.

        The vault state before the period is the starting point; store tables
        are only read.  Returns the vault tables' row counts after the run.
        """
        tables = [t for t in LOAD_TABLES + self.options.extra_tables if t in VAULT_TABLES]
        self._run_stage(tables, self.load_vault_table, period)
        return self._counts_frame(tables, period)

    def reload_store_period(self, period: Period) -> DataFrame:
        """Replace one period's partition of the four fact stores from current staging rows."""
        tables = ["ods_payment", "ods_billing", "ods_traffic", "ods_issue"]
        self._run_stage(tables, self._load_store_table, period)
        rows = [(t, self.store.partition(t, period.year).count()) for t in tables]
        return self.spark.createDataFrame([(t, period.start, n) for t, n in rows],
                                          "table_name string, tech_dt timestamp_ntz, row_count bigint")

    def _counts_frame(self, tables: list[str], period: Period) -> DataFrame:
        counts = self.row_counts(tables, period)
        return self.spark.createDataFrame([(t, period.start, n) for t, n in counts],
                                          "table_name string, tech_dt timestamp_ntz, row_count bigint")

    def completion_log(self) -> DataFrame:
        return self.store.completion_log().select("table_name", "tech_dt", "row_count")

    # ---------------------------------------------------------------------------------
    # outputs
    # ---------------------------------------------------------------------------------
    def final(self, table: str) -> DataFrame:
        """A table after the last loaded period, in its published column order."""
        last = max(self.store.years_written(table))
        return self.state(table, last)
