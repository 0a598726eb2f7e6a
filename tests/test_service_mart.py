"""The service mart on a hand-worked case and against SQL."""

import os
from decimal import Decimal

import pytest

from compare import diff, duck
from histovault.plans.service_mart import SERVICE_MART_BY_YEAR, service_mart_by_year
from staging_builder import ts, write_staging


def test_spellings_medians_and_services_without_bills(spark, tmp_path):
    def ticket(number, user, service, end, start="2013-03-01"):
        return dict(hashsum=str(number), user_id=user, service=service, start_time=ts(start), end_time=end and ts(end))

    tickets = [ticket(1, 1, "Internet ", "2013-03-01 01:00:00"), ticket(2, 1, "INTERNET", "2013-03-01 04:00:00"), ticket(2, 1, "INTERNET", None),
               ticket(3, 2, "internet", None), ticket(4, 2, "internet", "2013-02-01"), ticket(5, 3, "TV", "2014-03-01 02:00:00.5", "2014-03-01")]
    bills = [dict(user_id=7, service="internet", sum=Decimal("12.34"), created_at=ts("2013-05-01"))]
    found = service_mart_by_year(spark, write_staging(str(tmp_path), stg_issue=tickets, stg_billing=bills)).orderBy("tech_dt").collect()
    assert [tuple(r) for r in found] == [(ts("2013-01-01"), "INTERNET", 1, Decimal("0.01234"), 4, 2, 1, 2.5),
                                         (ts("2014-01-01"), "TV", 0, Decimal(0), 1, 1, 0, 7200.5 / 3600)]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_mart_matches_sql(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    _, only_spark, only_sql, n_spark, n_sql = diff(service_mart_by_year(spark, folder), duck(folder), SERVICE_MART_BY_YEAR)
    assert (only_spark, only_sql) == ([], []) and n_spark == n_sql > 0
