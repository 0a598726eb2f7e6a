"""Restatement, erasure, subtotals, balances and compaction on small made-up feeds."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from histovault.plans.user_reports import USER_BALANCE_BY_BILLING_PERIOD, user_balance_by_billing_period
from histovault.plans.yearly_load import LoadOptions
from histovault.streaming.store_stream import compact_store, files_by_year, run_store_stream, stream_store
from staging_builder import ts, write_staging


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_balances_match_sql(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    _, only_spark, only_sql, n_spark, n_sql = diff(user_balance_by_billing_period(spark, folder), duck(folder),
                                                   USER_BALANCE_BY_BILLING_PERIOD)
    assert (only_spark, only_sql) == ([], []) and n_spark == n_sql > 0


def test_compaction_keeps_rows_and_flags_and_the_stream_goes_on(spark, tmp_path):
    feed, root = tmp_path / "stg_payment.parquet", str(tmp_path / "store")

    def arrive(name, *payments):
        write_staging(str(tmp_path / name), stg_payment=[dict(pay_doc_num=n, pay_date=ts(t)) for n, t in payments])
        feed.mkdir(exist_ok=True)
        (tmp_path / name / "stg_payment.parquet").rename(feed / f"{name}.parquet")
        return run_store_stream(spark, str(tmp_path), "ods_payment", root, LoadOptions().periods, max_files_per_trigger=1)

    arrive("a", (1, "2013-01-05"), (1, "2013-01-05"), (2, "2014-01-05"))
    before = _rows(arrive("b", (1, "2013-02-05"), (3, "2015-01-05")))
    compact_store(spark, "ods_payment", root)
    assert _rows(stream_store(spark, "ods_payment", root)) == before
    files = _rows(files_by_year(spark, "ods_payment", root))
    assert files == Counter([(2013, 1, 3), (2014, 1, 1), (2015, 1, 1)])
    compact_store(spark, "ods_payment", root)
    assert _rows(files_by_year(spark, "ods_payment", root)) == files
    later = arrive("c", (2, "2014-03-05"))  # a late row takes over its document
    assert sorted(later.where("pay_doc_num = 2").select(F.dayofyear("pay_date"), "del_ind").collect()) == [(5, 1), (64, 0)]
    compact_store(spark, "ods_payment", root)
    assert _rows(stream_store(spark, "ods_payment", root)) == _rows(later)
