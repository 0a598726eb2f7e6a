"""Quality report, audit and store reload on small made-up staging rows."""

from datetime import datetime

from histovault.functions.periods import Period
from histovault.plans.reports import audit_vault, staging_quality_report
from histovault.plans.vault_model import DRIVING_LINKS
from histovault.plans.yearly_load import LoadOptions, YearlyLoad
from histovault.sources.store import new_state_root
from staging_builder import ts, write_staging


def test_each_quality_rule_counts_and_null_keys_are_set_aside(spark, tmp_path):
    payment = dict(pay_date=ts("2014-02-01"), load_dttm=ts("2014-02-01"))
    folder = write_staging(
        str(tmp_path / "staging"),
        stg_payment=[{**payment, "pay_doc_num": 1}, {**payment, "pay_doc_num": 1}, {**payment, "pay_doc_num": 2, "user_id": None},
                     {**payment, "pay_doc_num": 3, "billing_period": "2014/01"}, {**payment, "pay_doc_num": 4, "pay_date": ts("2012-12-31")}],
        stg_issue=[dict(start_time=ts("2014-03-02"), end_time=ts("2014-03-01"))],
        mdm_user_snapshot=[dict(user_id=1, snapshot_dt=ts("2015-07-01")), dict(user_id=1, snapshot_dt=ts("2021-01-01"))],
    )
    aside = str(tmp_path / "aside")
    found = {(r["table_name"], r["rule"]): r["row_count"] for r in staging_quality_report(spark, folder, aside).collect()}
    assert found == {
        ("stg_payment", "null_key"): 1, ("stg_payment", "bad_period"): 1, ("stg_payment", "outside"): 1, ("stg_payment", "repeat"): 1,
        ("stg_issue", "end_before_start"): 1, ("mdm_user_snapshot", "outside"): 1,
    }
    assert [(r["table_name"], r["rule"]) for r in spark.read.parquet(aside).collect()] == [("stg_payment", "null_key")]


def test_audit_counts_seeded_violations(spark):
    first, last = datetime(2013, 1, 1), datetime(2013, 6, 1)
    link = next(x for x in DRIVING_LINKS if x.name == "dds_link_payment_users")
    columns = list(dict.fromkeys([*link.keys, *link.driving]))
    ddl = ", ".join(f"{c} string" for c in columns) + ", eff_dt timestamp_ntz, exp_dt timestamp_ntz"
    spans = {"inverted": (last, first), "open": (first, datetime(2999, 12, 31)), "open too": (last, datetime(2999, 12, 31)), None: (first, last)}
    rows = [(*[("many" if key and "open" in key else key)] * len(columns), *span) for key, span in spans.items()]
    found = {r["rule"]: r["violations"] for r in audit_vault({link.name: spark.createDataFrame(rows, ddl)}).collect()}
    assert found == {"many_open": 1, "overlap": 1, "inverted": 1, "null_key": 1}


def test_store_rerun_replaces_a_partition_even_by_nothing(spark, tmp_path):
    rows = [dict(pay_doc_num=1, pay_date=ts("2013-02-01")), dict(pay_doc_num=2, pay_date=ts("2014-02-01"))]
    root = new_state_root(spark, "rerun")
    before = write_staging(str(tmp_path / "before"), stg_payment=rows)
    YearlyLoad(spark, before, root, LoadOptions(2013, 2014)).backfill(["ods_payment"], record=False)
    after = write_staging(str(tmp_path / "after"), stg_payment=rows[:1])
    again = YearlyLoad(spark, after, root, LoadOptions(2013, 2014))
    again.load_fact_store("ods_payment", Period(2014))
    assert [r["pay_doc_num"] for r in again.final("ods_payment").collect()] == [1]
