"""Warehouse tables as DataFrames: each function loads what a table needs and returns it.

Every function takes the Spark session and the folder holding the staging
feeds, runs the yearly loads 2013-2019 for the table and everything it reads,
and leaves one stored partition per period under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from histovault.functions.periods import Period
from histovault.operators.ods import retire_reappearing
from histovault.plans.store_model import FACT_COLUMNS, FACT_STORES
from histovault.plans.yearly_load import LOAD_TABLES, LoadOptions, YearlyLoad, closure
from histovault.sources.staging import StagingFeeds
from histovault.sources.store import new_state_root


def load_history(spark: SparkSession, folder: str, targets: list[str], options: LoadOptions | None = None,
                 label: str = "tables") -> YearlyLoad:
    """Run all periods for ``targets`` (and what they read) into a fresh state folder."""
    options = options or LoadOptions()
    load = YearlyLoad(spark, folder, new_state_root(spark, label), options)
    load.backfill(targets, record=False)
    return load


def table_after_history(spark: SparkSession, folder: str, table: str, **kw) -> DataFrame:
    """One warehouse table as it stands after all periods."""
    extra = [table] if table not in LOAD_TABLES else []
    options = LoadOptions(extra_tables=extra)
    load = load_history(spark, folder, closure([table]), options, label=table)
    return load.final(table)


def store_rows(spark: SparkSession, folder: str, name: str, periods: list[Period] | None = None) -> DataFrame:
    """A fact store for all periods with flags as loaded (before re-flagging by later periods)."""
    periods = periods or LoadOptions().periods
    fs = FACT_STORES[name]
    return fs.rows(StagingFeeds(spark, folder)[fs.staging], periods)


def fact_store(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A fact store after all periods, including re-flags of reappearing tickets."""
    rows = store_rows(spark, folder, name)
    if name == "ods_issue":
        rows = retire_reappearing(rows, "hashsum")
    return rows.select(*FACT_COLUMNS[name])


def _table(name: str):
    def build(spark: SparkSession, folder: str) -> DataFrame:
        return table_after_history(spark, folder, name)

    build.__name__ = name
    build.__doc__ = f"The warehouse table {name} after loading every period in order."
    return build


def _fact(name: str):
    def build(spark: SparkSession, folder: str) -> DataFrame:
        return table_after_history(spark, folder, name).select(*FACT_COLUMNS[name])

    build.__name__ = name
    build.__doc__ = f"The store table {name} after loading every period, one stored partition each."
    return build


# Store tables
ods_payment = _fact("ods_payment")
ods_billing = _fact("ods_billing")
ods_traffic = _fact("ods_traffic")
ods_issue = _fact("ods_issue")
ods_mdm_user = _table("ods_mdm_user")

# Hubs
dds_hub_payment = _table("dds_hub_payment")
dds_hub_issue = _table("dds_hub_issue")
dds_hub_billing = _table("dds_hub_billing")
dds_hub_traffic = _table("dds_hub_traffic")
dds_hub_device = _table("dds_hub_device")
dds_hub_tariff = _table("dds_hub_tariff")
dds_hub_service = _table("dds_hub_service")
dds_hub_billing_per = _table("dds_hub_billing_per")
dds_hub_payment_doc_type = _table("dds_hub_payment_doc_type")
dds_hub_segment = _table("dds_hub_segment")
dds_hub_distr = _table("dds_hub_distr")
dds_hub_reg_per = _table("dds_hub_reg_per")
dds_hub_billing_mode = _table("dds_hub_billing_mode")
dds_hub_users = _table("dds_hub_users")

# Satellites
dds_sat_user_prop = _table("dds_sat_user_prop")
dds_sat_payment_prop = _table("dds_sat_payment_prop")
dds_sat_billing_prop = _table("dds_sat_billing_prop")
dds_sat_traffic_prop = _table("dds_sat_traffic_prop")
dds_sat_device = _table("dds_sat_device")
dds_sat_issue_prop = _table("dds_sat_issue_prop")
dds_sat_billing_per = _table("dds_sat_billing_per")
dds_sat_billing_per_close_missing = _table("dds_sat_billing_per_close_missing")
dds_sat_reg_per = _table("dds_sat_reg_per")
dds_sat_user_mdm = _table("dds_sat_user_mdm")

# Links
dds_link_payment_users = _table("dds_link_payment_users")
dds_link_issue_users = _table("dds_link_issue_users")
dds_link_billing_users = _table("dds_link_billing_users")
dds_link_billing_per_billing = _table("dds_link_billing_per_billing")
dds_link_tariff_billing = _table("dds_link_tariff_billing")
dds_link_service_billing = _table("dds_link_service_billing")
dds_link_traffic_users = _table("dds_link_traffic_users")
dds_link_payment_doc_type_payment = _table("dds_link_payment_doc_type_payment")
dds_link_billing_per_payment = _table("dds_link_billing_per_payment")
dds_link_service_issue = _table("dds_link_service_issue")
dds_link_tariff_users = _table("dds_link_tariff_users")
dds_link_service_users = _table("dds_link_service_users")
dds_link_device_users = _table("dds_link_device_users")
dds_link_mdm_user_user = _table("dds_link_mdm_user_user")

# Mart
billing_by_user_year = _table("billing_by_user_year")
payment_by_user_year = _table("payment_by_user_year")
issue_count_by_user_year = _table("issue_count_by_user_year")
traffic_gb_by_user_year = _table("traffic_gb_by_user_year")
billing_year_calendar = _table("billing_year_calendar")
user_year_measures = _table("user_year_measures")
dm_tfct_agg_year = _table("dm_tfct_agg_year")
dm_dim_segment = _table("dm_dim_segment")
dm_dim_distr = _table("dm_dim_distr")
dm_dim_billing_mode = _table("dm_dim_billing_mode")
dm_dim_reg_per = _table("dm_dim_reg_per")


def yearly_full_load(spark: SparkSession, folder: str, year: int = 2019,
                     run_time: datetime | None = None) -> DataFrame:
    """Run the full load of ``year`` on top of the state of all earlier periods.

    Returns one row per written table with its row count after the run.
    """
    options = LoadOptions(run_time=run_time)
    load = YearlyLoad(spark, folder, new_state_root(spark, "yearly"), options)
    for p in options.periods:
        if p.year < year:
            load.run_period(p)
    return load.run_and_record(Period(year))


def history_backfill(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Load 2013-2019 oldest first; restartable: a rerun with the same root resumes after the last finished period."""
    load = YearlyLoad(spark, folder, state_root or new_state_root(spark, "backfill"), LoadOptions())
    load.backfill()
    return load.completion_log()


def vault_only_reload(spark: SparkSession, folder: str, year: int = 2016, close_missing: bool = False) -> DataFrame:
    """Reload only the vault for ``year`` from a store loaded through the last period.

    The store is loaded for every period and the vault up to the year before;
    then the vault of ``year`` is recomputed from the store rows of that year,
    with master data taken as the versions valid at its start.
    """
    extra = ["dds_sat_billing_per_close_missing"] if close_missing else []
    options = LoadOptions(extra_tables=extra)
    load = YearlyLoad(spark, folder, new_state_root(spark, "vault-reload"), options)
    for p in options.periods:
        load.run_period(p, stages=("store",))
    for p in options.periods:
        if p.year < year:
            load.run_period(p, stages=("vault",))
    return load.reload_vault(Period(year))


def store_period_reload(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """Rebuild one year's partition of the four fact stores from the current staging rows."""
    options = LoadOptions()
    load = YearlyLoad(spark, folder, new_state_root(spark, "store-reload"), options)
    for p in options.periods:
        load.run_period(p, targets=["ods_payment", "ods_billing", "ods_traffic", "ods_issue"], stages=("store",))
    return load.reload_store_period(Period(year))
