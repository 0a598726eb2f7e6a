"""The stream of unpaid bills against SQL over the whole feeds, however they are cut."""

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from compare import diff, duck
from histovault.sources.staging import table_path
from histovault.streaming.unpaid_bills import UNPAID_BILLS, USER_GROUPS, start_unpaid_bills, unpaid_bills_stream
from staging_builder import ts, write_staging


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_one_batch_matches_sql(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    _, only_spark, only_sql, n_spark, n_sql = diff(unpaid_bills_stream(spark, folder), duck(folder), UNPAID_BILLS)
    assert (only_spark, only_sql) == ([], []) and n_spark == n_sql > 0


def test_batches_and_a_restart_change_nothing(spark, data_dir, tmp_path):
    folder, root = os.path.join(data_dir, "sf0.001"), str(tmp_path / "out")
    parts = {"stg_billing": 5, "stg_payment": 3}
    feeds = {t: pq.read_table(os.path.join(folder, f"{t}.parquet")).sort_by("load_dttm") for t in parts}
    for t in parts:
        (tmp_path / t).mkdir()
    for run in range(2):  # each run finds half of the files
        for t, n in parts.items():
            rows = feeds[t].num_rows
            for i in range(n * run // 2, n * (run + 1) // 2):
                path = tmp_path / t / f"{i}.parquet"
                pq.write_table(feeds[t].slice(i * rows // n, (i + 1) * rows // n - i * rows // n), path)
                os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))  # files are read in the order of their times
        start_unpaid_bills(spark, *(str(tmp_path / t) for t in parts), root, max_files_per_trigger=1).awaitTermination()
    _, only_spark, only_sql, n_spark, n_sql = diff(spark.read.parquet(f"{root}/bills"), duck(folder), UNPAID_BILLS)
    assert (only_spark, only_sql) == ([], []) and n_spark == n_sql


def test_what_counts_as_paid(spark, tmp_path):
    def bill(period, day="2013-02-01", **more):
        return dict(billing_period=period, created_at=ts(day), sum=Decimal(10), **more)

    def pay(period, day, amount=1):
        return dict(billing_period=period, pay_date=ts(day), sum=Decimal(amount))

    bills = [bill("2013-01"), bill("2013-02"), bill("2013-03"), bill("2013-04"), bill("2013-05", "2013-06-01"),
             bill("2013-04", "2013-03-01", service="TV"), bill("2013-04", "2013-03-02", tariff=None), bill("2013-04", "2013-05-01", service="LATE"),
             bill("2014-01", "2014-01-01")]
    paid = [pay("201301", "2012-01-01"), pay("2013-02", "2013-04-02"), pay("2013-03", "2013-04-02 00:00:01"), pay("2013-04", "2013-02-02", -5),
            pay("2013-05", "2013-07-31 00:00:01"), pay("2015-01", "2013-07-31 00:00:02", -1)]
    folder = write_staging(str(tmp_path), stg_billing=bills, stg_payment=paid)
    found = unpaid_bills_stream(spark, folder).orderBy("billing_period").collect()
    assert [tuple(r) for r in found] == [(1, "201303", ts("2013-04-02"), Decimal(10)), (1, "201304", ts("2013-04-02"), Decimal(30)),
                                         (1, "201305", ts("2013-07-31"), Decimal(10))]


def test_many_users_share_few_states(spark, tmp_path):
    users = range(2**60, 2**60 + USER_GROUPS + 1000)
    bills = [dict(user_id=u, billing_period="2013-01", created_at=ts("2013-02-01"), sum=Decimal(u % 2**40) / 100) for u in users]
    bills.append(dict(user_id=1, billing_period="2014-01", created_at=ts("2014-01-01"), sum=Decimal(1)))
    paid = [dict(user_id=u, billing_period="2013-01", pay_date=ts("2013-03-01"), sum=Decimal(1)) for u in users[::2]]
    paid.append(dict(user_id=None, billing_period="2014-01", pay_date=ts("2014-01-01"), sum=Decimal(1)))
    folder = write_staging(str(tmp_path), stg_billing=bills, stg_payment=paid)
    stream = start_unpaid_bills(spark, *(table_path(folder, t) for t in ("stg_billing", "stg_payment")), str(tmp_path / "out"))
    stream.awaitTermination()
    assert 0 < stream.lastProgress["stateOperators"][0]["numRowsTotal"] <= USER_GROUPS
    found = spark.read.parquet(str(tmp_path / "out/bills")).orderBy("user_id").collect()
    assert [(r["user_id"], r["billed"]) for r in found] == [(u, Decimal(u % 2**40) / 100) for u in users[1::2]]
