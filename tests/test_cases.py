"""Hand-worked cases of the store, vault and mart loads on small made-up feeds."""

from datetime import datetime
from decimal import Decimal

import pytest

from histovault.functions.periods import Period
from histovault.plans.yearly_load import LoadOptions, YearlyLoad
from histovault.sources.store import new_state_root
from staging_builder import ts, write_staging

OPEN = datetime(2999, 12, 31)


def _load(spark, folder, targets, first=2013, last=2019, extra=()):
    load = YearlyLoad(spark, folder, new_state_root(spark, "case"),
                      LoadOptions(first_year=first, last_year=last, extra_tables=list(extra)))
    load.backfill(targets, record=False)
    return load


def _rows(df, *cols, order=None):
    return [tuple(r) for r in df.select(*cols).orderBy(*(order or cols)).collect()]


def test_period_slice_and_latest_document_wins(spark, tmp_path):
    folder = write_staging(str(tmp_path), stg_payment=[
        dict(pay_doc_num=1, pay_date=ts("2013-03-01"), sum=Decimal("1.00")),
        dict(pay_doc_num=1, pay_date=ts("2013-04-01"), sum=Decimal("2.00")),
        dict(pay_doc_num=1, pay_date=ts("2014-01-01"), sum=Decimal("3.00")),
        dict(pay_doc_num=2, pay_date=ts("2013-12-31 23:59:59.5")),
        dict(pay_doc_num=3, pay_date=ts("2012-12-31 23:59:59")),
    ])
    load = _load(spark, folder, ["ods_payment"], last=2014)
    got = _rows(load.final("ods_payment"), "pay_doc_num", "pay_date", "tech_dt", "del_ind")
    assert got == [
        (1, ts("2013-03-01"), datetime(2013, 1, 1), 1),
        (1, ts("2013-04-01"), datetime(2013, 1, 1), 0),
        (1, ts("2014-01-01"), datetime(2014, 1, 1), 0),
        (2, ts("2013-12-31 23:59:59.5"), datetime(2013, 1, 1), 0),
    ]


def test_open_ticket_wins_and_later_year_retires_earlier_states(spark, tmp_path):
    folder = write_staging(str(tmp_path), stg_issue=[
        dict(hashsum="h", start_time=ts("2013-01-05"), end_time=None),
        dict(hashsum="h", start_time=ts("2013-01-05"), end_time=ts("2013-02-03")),
    ])
    load = _load(spark, folder, ["ods_issue"], last=2014)
    assert _rows(load.final("ods_issue"), "end_time", "del_ind") == [(None, 0), (ts("2013-02-03"), 1)]
    folder2 = write_staging(str(tmp_path / "b"), stg_issue=[
        dict(hashsum="h", start_time=ts("2013-01-05"), end_time=None),
        dict(hashsum="h", start_time=ts("2013-01-05"), end_time=ts("2013-02-03")),
        dict(hashsum="h", start_time=ts("2013-01-05"), end_time=ts("2014-03-01")),
    ])
    load = _load(spark, folder2, ["ods_issue"], last=2014)
    got = _rows(load.final("ods_issue"), "tech_dt", "end_time", "del_ind", order=["tech_dt", "end_time"])
    assert got == [(datetime(2013, 1, 1), None, 1), (datetime(2013, 1, 1), ts("2013-02-03"), 1),
                   (datetime(2014, 1, 1), ts("2014-03-01"), 0)]


def test_master_data_history_with_one_tombstone(spark, tmp_path):
    snaps = [dict(snapshot_dt=ts("2013-01-01"), user_id=7, legal_type="A"),
             dict(snapshot_dt=ts("2014-01-01"), user_id=7, legal_type="B"),
             dict(snapshot_dt=ts("2014-01-01"), user_id=7, legal_type="B"),
             dict(snapshot_dt=ts("2017-01-01"), user_id=7, legal_type="B"),
             dict(snapshot_dt=ts("2013-01-01"), user_id=8), dict(snapshot_dt=ts("2014-01-01"), user_id=8),
             dict(snapshot_dt=ts("2015-01-01"), user_id=8), dict(snapshot_dt=ts("2016-01-01"), user_id=8),
             dict(snapshot_dt=ts("2017-01-01"), user_id=8)]
    folder = write_staging(str(tmp_path), mdm_user_snapshot=snaps)
    load = _load(spark, folder, ["ods_mdm_user"], last=2017)
    got = _rows(load.final("ods_mdm_user").where("user_id = 7"), "legal_type", "eff_dttm", "exp_dttm", "del_ind",
                order=["eff_dttm"])
    assert got == [("A", datetime(2013, 1, 1), datetime(2013, 12, 31, 23, 59, 59), 0),
                   ("B", datetime(2014, 1, 1), datetime(2014, 12, 31, 23, 59, 59), 0),
                   ("B", datetime(2015, 1, 1), datetime(2016, 12, 31, 23, 59, 59), 1),
                   ("B", datetime(2017, 1, 1), OPEN, 0)]
    assert load.final("ods_mdm_user").where("user_id = 8").count() == 1


def test_hub_registers_key_once_with_earliest_load_time(spark, tmp_path):
    folder = write_staging(str(tmp_path), stg_payment=[
        dict(pay_doc_num=5, pay_date=ts("2013-02-01"), load_dttm=ts("2013-02-03")),
        dict(pay_doc_num=5, pay_date=ts("2013-02-01"), load_dttm=ts("2013-02-02")),
        dict(pay_doc_num=5, pay_date=ts("2014-02-01")),
    ])
    load = _load(spark, folder, ["dds_hub_payment"], last=2014)
    got = _rows(load.final("dds_hub_payment"), "payment_nkey", "load_dttm", "eff_dt")
    assert got == [("5", ts("2013-02-02"), datetime(2013, 1, 1))]


def _user_prop(spark, tmp_path, events, last):
    rows = [dict(pay_doc_num=i, user_id=1, account=a, pay_date=ts(t)) for i, (t, a) in enumerate(events)]
    folder = write_staging(str(tmp_path), stg_payment=rows)
    return _load(spark, folder, ["dds_sat_user_prop"], last=last)


def test_runs_of_equal_values_become_versions(spark, tmp_path):
    load = _user_prop(spark, tmp_path, [("2013-01-10", "A"), ("2013-02-10", "A"), ("2013-03-10", "B"),
                                        ("2013-04-10", "A"), ("2014-01-05", "A"), ("2014-06-01", "C")], 2014)
    got = _rows(load.final("dds_sat_user_prop"), "user_account", "eff_dt", "exp_dt", order=["eff_dt"])
    assert got == [("A", ts("2013-01-10"), ts("2013-03-09 23:59:59")),
                   ("B", ts("2013-03-10"), ts("2013-04-09 23:59:59")),
                   ("A", ts("2013-04-10"), ts("2014-05-31 23:59:59")),
                   ("C", ts("2014-06-01"), OPEN)]
    before = sorted(load.final("dds_sat_user_prop").collect())
    load.run_period(Period(2014))
    assert sorted(load.final("dds_sat_user_prop").collect()) == before


def test_short_runs_are_dropped(spark, tmp_path):
    load = _user_prop(spark, tmp_path, [("2013-05-01 10:00:00", "A"), ("2013-05-01 10:00:05", "B"),
                                        ("2013-05-01 10:00:06", "C")], 2013)
    got = _rows(load.final("dds_sat_user_prop"), "user_account", "eff_dt", "exp_dt", order=["eff_dt"])
    assert got == [("A", ts("2013-05-01 10:00:00"), ts("2013-05-01 10:00:04")),
                   ("C", ts("2013-05-01 10:00:06"), OPEN)]


def test_merge_matches_rerun_of_the_same_period(spark, tmp_path):
    load = _user_prop(spark, tmp_path, [("2013-01-10", "A"), ("2013-03-10", "B")], 2013)
    from histovault.operators.vault import merge_versions
    from histovault.plans.vault_model import EVENT_HISTORIES, schema_of
    spec = next(s for s in EVENT_HISTORIES if s.name == "dds_sat_user_prop")
    state = load.final("dds_sat_user_prop")
    out = merge_versions(state.where("exp_dt = TIMESTAMP_NTZ'2999-12-31 00:00:00'"),
                         state.where("eff_dt >= TIMESTAMP_NTZ'2013-03-10 00:00:00'"), ["user_id"], "hashsum",
                         schema_of(spec.ddl))
    assert out.count() == 0


def test_delta_satellite_closes_at_period_start(spark, tmp_path):
    folder = write_staging(str(tmp_path), stg_issue=[
        dict(hashsum="h", start_time=ts("2013-01-05"), description="A"),
        dict(hashsum="h", start_time=ts("2013-01-05"), end_time=ts("2014-01-07"), description="B"),
        dict(hashsum="h", start_time=ts("2013-01-05"), end_time=ts("2015-01-07"), description="C"),
    ])
    load = _load(spark, folder, ["dds_sat_issue_prop"], last=2015)
    got = _rows(load.final("dds_sat_issue_prop"), "issue_note", "eff_dt", "exp_dt", order=["eff_dt"])
    assert got == [("A", datetime(2013, 1, 1), ts("2013-12-31 23:59:59")),
                   ("B", datetime(2014, 1, 1), ts("2014-12-31 23:59:59")),
                   ("C", datetime(2015, 1, 1), OPEN)]


def test_billing_period_absent_from_batch(spark, tmp_path):
    folder = write_staging(str(tmp_path), stg_billing=[
        dict(billing_period="2013-05", created_at=ts("2013-06-01")),
        dict(billing_period="2014-05", created_at=ts("2014-06-01")),
    ])
    load = _load(spark, folder, ["dds_sat_billing_per", "dds_sat_billing_per_close_missing"], last=2014,
                 extra=["dds_sat_billing_per_close_missing"])
    keep = _rows(load.final("dds_sat_billing_per").where("billing_period = '2013-05'"), "eff_dt", "exp_dt")
    close = _rows(load.final("dds_sat_billing_per_close_missing").where("billing_period = '2013-05'"),
                  "eff_dt", "exp_dt")
    assert keep == [(datetime(2013, 1, 1), OPEN)]
    assert close == [(datetime(2013, 1, 1), ts("2013-12-31 23:59:59"))]
    parts = _rows(load.final("dds_sat_billing_per"), "billing_period", "billing_year", "billing_year_month")
    assert parts == [("2013-05", 2013, 201305), ("2014-05", 2014, 201405)]


def test_snapshot_satellite_closes_deleted_user(spark, tmp_path):
    folder = write_staging(str(tmp_path), mdm_user_snapshot=[dict(snapshot_dt=ts("2013-01-01"), user_id=3),
                                                             dict(snapshot_dt=ts("2013-01-01"), user_id=4),
                                                             dict(snapshot_dt=ts("2014-01-01"), user_id=4),
                                                             dict(snapshot_dt=ts("2015-01-01"), user_id=4)])
    load = _load(spark, folder, ["dds_sat_user_mdm"], last=2015)
    got = _rows(load.final("dds_sat_user_mdm").where("user_id = 3"), "eff_dt", "exp_dt")
    assert got == [(datetime(2013, 1, 1), ts("2013-12-31 23:59:59"))]


def test_driving_link_reopens_returning_partner(spark, tmp_path):
    folder = write_staging(str(tmp_path), stg_payment=[
        dict(pay_doc_num=9, user_id=1, pay_date=ts("2013-03-01")),
        dict(pay_doc_num=9, user_id=2, pay_date=ts("2014-03-01")),
        dict(pay_doc_num=9, user_id=1, pay_date=ts("2015-03-01")),
        dict(pay_doc_num=9, user_id=None, pay_date=ts("2016-03-01")),
    ])
    load = _load(spark, folder, ["dds_link_payment_users"], last=2016)
    got = _rows(load.final("dds_link_payment_users"), "user_id", "eff_dt", "exp_dt", order=["eff_dt"])
    assert got == [(1, datetime(2013, 1, 1), ts("2013-12-31 23:59:59")),
                   (2, datetime(2014, 1, 1), ts("2014-12-31 23:59:59")),
                   (1, datetime(2015, 1, 1), OPEN)]


def test_year_link_has_one_row_per_year(spark, tmp_path):
    folder = write_staging(str(tmp_path), stg_billing=[dict(created_at=ts("2013-02-01")),
                                                       dict(created_at=ts("2014-02-01"))])
    load = _load(spark, folder, ["dds_link_tariff_users"], last=2014)
    got = _rows(load.final("dds_link_tariff_users"), "eff_dt", "exp_dt")
    assert got == [(datetime(2013, 1, 1), ts("2013-12-31 23:59:59")),
                   (datetime(2014, 1, 1), ts("2014-12-31 23:59:59"))]


def test_mirror_link_follows_master_data_versions(spark, tmp_path):
    folder = write_staging(str(tmp_path), mdm_user_snapshot=[
        dict(snapshot_dt=ts("2013-01-01"), user_id=5, district="X"),
        dict(snapshot_dt=ts("2014-01-01"), user_id=5, district="Y"),
        dict(snapshot_dt=ts("2015-01-01"), user_id=5, district="Y")])
    load = _load(spark, folder, ["dds_link_mdm_user_user"], last=2015)
    got = _rows(load.final("dds_link_mdm_user_user"), "district", "eff_dt", "exp_dt", order=["eff_dt"])
    assert got == [("X", datetime(2013, 1, 1), ts("2013-12-31 23:59:59")), ("Y", datetime(2014, 1, 1), OPEN)]


def test_reload_of_empty_period_clears_only_that_partition(spark, tmp_path):
    folder = write_staging(str(tmp_path), stg_payment=[dict(pay_doc_num=1, pay_date=ts("2013-03-01")),
                                                       dict(pay_doc_num=2, pay_date=ts("2014-03-01"))])
    load = _load(spark, folder, ["ods_payment"], last=2014)
    write_staging(folder, stg_payment=[dict(pay_doc_num=2, pay_date=ts("2014-03-01"))])
    load.feeds._cache.clear()
    counts = {r.table_name: r.row_count for r in load.reload_store_period(Period(2013)).collect()}
    assert counts["ods_payment"] == 0
    assert _rows(load.final("ods_payment"), "pay_doc_num", "tech_dt") == [(2, datetime(2014, 1, 1))]


def test_keys_mark_nulls_and_period_parts(spark):
    from pyspark.sql import functions as F

    from histovault.functions.keys import key_text
    from histovault.functions.period_text import period_year, period_year_month
    df = spark.createDataFrame([("a", None), (None, "a"), ("a|", "b"), ("a", "|b")], "x string, y string")
    keys = [r[0] for r in df.select(F.md5(key_text("x", "y"))).collect()]
    assert len(set(keys)) == 4
    p = spark.createDataFrame([("2013-05",), ("201305",), ("2013-13",), (" 2013-05",)], "p string")
    got = [tuple(r) for r in p.select(period_year(F.col("p")), period_year_month(F.col("p"))).collect()]
    assert got == [(2013, 201305), (2013, 201305), (None, None), (None, None)]


def test_yearly_fact_example(spark, tmp_path):
    snaps = [dict(snapshot_dt=ts("2013-01-01"), user_id=u) for u in (1, 2)]
    folder = write_staging(
        str(tmp_path), mdm_user_snapshot=snaps,
        stg_billing=[dict(user_id=1, billing_period="2013-05", sum=Decimal("1500.00"), created_at=ts("2013-06-01")),
                     dict(user_id=2, billing_period="2012-12", sum=Decimal("500.00"), created_at=ts("2013-01-03")),
                     dict(user_id=9, billing_period="2013-05", sum=Decimal("999.00"), created_at=ts("2013-06-02"))],
        stg_payment=[dict(pay_doc_num=1, user_id=1, billing_period="2013-05", sum=Decimal("1200.00"),
                          pay_date=ts("2013-06-05")),
                     dict(pay_doc_num=2, user_id=2, billing_period="2013-07", sum=Decimal("300.00"),
                          pay_date=ts("2013-07-05"))],
        stg_issue=[dict(user_id=1, hashsum="i1", start_time=ts("2013-02-01"), end_time=ts("2013-02-02")),
                   dict(user_id=1, hashsum="i2", start_time=ts("2013-03-01"), end_time=ts("2013-03-02"))],
        stg_traffic=[dict(user_id=2, timestamp=ts("2013-04-01"), bytes_received=1073741824,
                          bytes_sent=536870912)],
    )
    load = _load(spark, folder, ["dm_tfct_agg_year"], last=2013)
    got = _rows(load.final("dm_tfct_agg_year"), "year", "billing_sum_rub_th", "payment_sum_rub_th", "issue_cnt",
                "traffic_amount_gb", "tech_dt")
    assert got == [(2012, Decimal("0.50000"), Decimal("0.00000"), Decimal("0"), Decimal("0E-12"),
                    datetime(2013, 1, 1)),
                   (2013, Decimal("1.50000"), Decimal("1.20000"), Decimal("2"), Decimal("1.500000000000"),
                    datetime(2013, 1, 1))]
