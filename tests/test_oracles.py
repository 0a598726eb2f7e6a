"""Every table with a SQL statement of its content matches it exactly, on clean and on odd data."""

import os
from collections import Counter

import pytest

from compare import diff, duck
from histovault.plans import reports, tables
from histovault.plans.oracles import ORACLE_SQL
from histovault.plans.yearly_load import LoadOptions, YearlyLoad
from histovault.sources.store import new_state_root

STORE_ONLY = {"ods_payment", "ods_billing", "ods_traffic", "ods_issue"}
REPORTS = {"billing_period_parts", "duplicate_flag_summary", "payment_documents_across_years",
           "device_sharing_by_year", "ticket_latest_state", "registered_users_by_year",
           "master_data_changes_by_year"}

_loads = {}


def _loaded(spark, folder):
    if folder not in _loads:
        load = YearlyLoad(spark, folder, new_state_root(spark, "oracle-test"),
                          LoadOptions(extra_tables=["dds_sat_billing_per_close_missing"]))
        load.backfill(record=False)
        _loads[folder] = load
    return _loads[folder]


def _frame(spark, folder, name):
    if name in STORE_ONLY:
        return getattr(tables, name)(spark, folder)
    if name in REPORTS:
        return getattr(reports, name)(spark, folder)
    return _loaded(spark, folder).final(name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, data_dir, dataset, name):
    folder = os.path.join(data_dir, dataset)
    con = duck(folder)
    cols, only_spark, only_sql, n_spark, n_sql = diff(_frame(spark, folder, name), con, ORACLE_SQL[name])
    assert (only_spark, only_sql) == ([], []), f"{name}: {n_spark} vs {n_sql} rows"
    assert n_spark == n_sql


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_vault_keeps_history_invariants(spark, data_dir, dataset):
    from histovault.plans.reports import audit_vault
    from histovault.plans.vault_model import VAULT_TABLES

    load = _loaded(spark, os.path.join(data_dir, dataset))
    audit = audit_vault({t: load.final(t) for t in VAULT_TABLES}).collect()
    assert len(audit) > 100
    assert [tuple(r) for r in audit if r.violations] == []


def test_rerunning_latest_period_changes_nothing(spark, data_dir):
    from histovault.functions.periods import Period

    load = _loaded(spark, os.path.join(data_dir, "sf0.001"))
    names = ["dds_sat_user_prop", "dds_link_device_users", "dds_link_payment_users", "dds_hub_traffic",
             "ods_mdm_user", "dm_tfct_agg_year"]
    before = {n: Counter(map(tuple, load.final(n).drop("load_dttm" if n == "dm_tfct_agg_year" else "x").collect()))
              for n in names}
    load.run_period(Period(2019))
    after = {n: Counter(map(tuple, load.final(n).drop("load_dttm" if n == "dm_tfct_agg_year" else "x").collect()))
             for n in names}
    assert before == after


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_mart_fact_matches_sql(spark, data_dir, dataset):
    from histovault.plans.oracles import DM_TFCT_AGG_YEAR_MEASURES

    folder = os.path.join(data_dir, dataset)
    fact = _loaded(spark, folder).final("dm_tfct_agg_year")
    assert fact.select("load_dttm").distinct().count() == 1
    _, only_spark, only_sql, n_spark, n_sql = diff(fact.drop("load_dttm"), duck(folder), DM_TFCT_AGG_YEAR_MEASURES)
    assert (only_spark, only_sql) == ([], [])
    assert n_spark == n_sql > 0
