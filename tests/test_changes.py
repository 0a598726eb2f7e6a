"""What a period writes, what measures read, event histories and dimensions on small made-up feeds."""

from datetime import datetime

from histovault.functions.periods import Period
from histovault.plans.vault_model import VERSIONS
from histovault.plans.yearly_load import LoadOptions, YearlyLoad
from histovault.sources.store import new_state_root
from staging_builder import ts, write_staging

OPEN = datetime(2999, 12, 31)


def _load(spark, folder, targets, last=2014):
    load = YearlyLoad(spark, folder, new_state_root(spark, "changes"), LoadOptions(last_year=last))
    load.backfill(targets, record=False)
    return load


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_period_writes_only_rows_it_opens_or_closes(spark, tmp_path):
    users = [dict(snapshot_dt=ts(f"{y}-01-01"), user_id=u, district=f"{u}{y if u == 2 else ''}")
             for y in (2013, 2014) for u in (1, 2)]
    folder = write_staging(
        str(tmp_path), mdm_user_snapshot=users,
        stg_payment=[dict(pay_doc_num=1, user_id=1, pay_date=ts("2013-02-01")),
                     dict(pay_doc_num=2, user_id=1, pay_date=ts("2013-03-01")),
                     dict(pay_doc_num=2, user_id=2, pay_date=ts("2014-03-01")),
                     dict(pay_doc_num=3, user_id=2, pay_date=ts("2014-04-01"))],
        stg_traffic=[dict(timestamp=ts("2013-02-01")), dict(timestamp=ts("2014-02-01"), device_ip_addr="10.0.0.2")])
    tables = ["ods_mdm_user", "dds_link_mdm_user_user", "dds_sat_user_mdm", "dds_link_payment_users",
              "dds_sat_traffic_prop", "dds_link_traffic_users", "dds_sat_device"]
    load = _load(spark, folder, tables)
    written = {t: load.store.partition(t, 2014).count() for t in tables}
    assert written == {"ods_mdm_user": 2, "dds_link_mdm_user_user": 2, "dds_sat_user_mdm": 0,
                       "dds_link_payment_users": 3, "dds_sat_traffic_prop": 1, "dds_link_traffic_users": 1,
                       "dds_sat_device": 2}
    for t in tables:
        end = VERSIONS[t][-1].replace("eff", "exp") if VERSIONS[t] else "exp_dt"
        rows = load.final(t)
        assert load.store.row_count(t, 2014) == rows.count()
        assert load.store.open_rows(t, 2014).count() == rows.where(f"{end} = TIMESTAMP_NTZ'{OPEN}'").count()


def test_device_versions_over_years(spark, tmp_path):
    events = [("2013-02-01 10:00:00", "a", 1), ("2013-02-01 11:00:00", "a", 1), ("2013-02-01 12:00:00", "b", 1),
              ("2013-02-02 09:00:00", "b", 2), ("2014-05-01", "b", 2), ("2014-05-02", "c", 2), ("2015-01-01", "c", 1)]
    folder = write_staging(str(tmp_path), stg_traffic=[
        dict(timestamp=ts(t), device_ip_addr=ip, user_id=u) for t, ip, u in events])
    load = _load(spark, folder, ["dds_sat_device", "dds_link_device_users"], 2015)
    addresses = load.final("dds_sat_device").orderBy("eff_dt").select("device_ip_addr", "eff_dt", "exp_dt")
    assert [tuple(r) for r in addresses.collect()] == [
        ("a", ts("2013-02-01 10:00:00"), ts("2013-02-01 11:59:59")),
        ("b", ts("2013-02-01 12:00:00"), ts("2014-05-01 23:59:59")), ("c", ts("2014-05-02"), OPEN)]
    owners = load.final("dds_link_device_users").orderBy("eff_dt").select("user_id", "eff_dt", "exp_dt")
    assert [tuple(r) for r in owners.collect()] == [
        (1, ts("2013-02-01 10:00:00"), ts("2013-02-02 08:59:59")),
        (2, ts("2013-02-02 09:00:00"), ts("2014-12-31 23:59:59")), (1, ts("2015-01-01"), OPEN)]


def test_measures_of_keyed_events_read_one_partition_without_joins(spark, tmp_path):
    folder = write_staging(str(tmp_path), stg_traffic=[dict(timestamp=ts("2013-02-01")), dict(timestamp=ts("2014-02-01"))])
    load = _load(spark, folder, ["dds_sat_traffic_prop"])
    from histovault.plans.mart import traffic_gb_by_user_year

    rows = load.store.started_rows("dds_sat_traffic_prop", 2014)
    assert all("load_year=2014" in f for f in rows.inputFiles())
    assert "Join" not in _plan(traffic_gb_by_user_year(rows, Period(2014)))


def test_dimensions_hold_every_label_and_only_current_months(spark, tmp_path):
    folder = write_staging(str(tmp_path), mdm_user_snapshot=[
        dict(snapshot_dt=ts("2013-01-01"), user_id=1, legal_type="B2B", registered_at=ts("2010-05-03")),
        dict(snapshot_dt=ts("2013-01-01"), user_id=2, district=None, registered_at=ts("2011-06-01")),
        dict(snapshot_dt=ts("2014-01-01"), user_id=2, district="Y", registered_at=ts("2011-06-01"))])
    dims = ["dm_dim_segment", "dm_dim_distr", "dm_dim_billing_mode", "dm_dim_reg_per"]
    load = _load(spark, folder, dims)
    found = {d: sorted(tuple(r)[1:-1] for r in load.final(d).collect()) for d in dims}
    assert found == {"dm_dim_segment": [("B2B",), ("B2C",)], "dm_dim_distr": [("X",), ("Y",)],
                     "dm_dim_billing_mode": [("PREPAID",)], "dm_dim_reg_per": [(2011, 201106)]}
