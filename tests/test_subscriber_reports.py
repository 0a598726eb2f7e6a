"""Subscriber lookups and key assignment on a small made-up master-data history."""

from datetime import datetime
from hashlib import md5

import pytest

from histovault.plans.reports import current_subscribers, user_attributes_as_of, vault_key_assignment
from staging_builder import ts, write_staging


@pytest.fixture
def folder(tmp_path):
    def snapshot(user, years, **attributes):
        return [dict(snapshot_dt=datetime(y, 1, 1), user_id=user, **attributes) for y in years]

    rows = [*snapshot(1, range(2013, 2016)), *snapshot(1, range(2016, 2020), district="Y"),  # moves in 2016
            *snapshot(2, [2014, 2015, 2018, 2019]),  # away for two years
            *snapshot(3, range(2013, 2019))]  # deleted in 2019
    return write_staging(str(tmp_path), mdm_user_snapshot=rows, stg_payment=[dict(pay_doc_num=7, pay_date=ts("2013-05-01"))],
                         stg_billing=[dict(tariff=None, created_at=ts("2013-05-01")), dict(service="a|b", created_at=ts("2013-05-01"))])


def test_attributes_are_those_of_the_instant(spark, folder):
    def at(time):
        return sorted((r["user_id"], r["district"], r["version_start"].year) for r in user_attributes_as_of(spark, folder, ts(time)).collect())

    assert at("2015-12-31 23:59:59") == [(1, "X", 2013), (2, "X", 2014), (3, "X", 2013)]
    assert at("2016-01-01") == [(1, "Y", 2016), (3, "X", 2013)]
    assert at("2019-06-01") == [(1, "Y", 2016), (2, "X", 2018)]


def test_current_subscribers_know_when_they_came(spark, folder):
    found = sorted((r["user_id"], r["district"], r["first_seen"].year, r["returned"]) for r in current_subscribers(spark, folder).collect())
    assert found == [(1, "Y", 2013, False), (2, "X", 2014, True)]


def test_keys_are_hashes_of_the_natural_key(spark, folder):
    found = {(r["entity"], r["natural_key"]): r["surrogate_key"] for r in vault_key_assignment(spark, folder).collect()}
    assert all(key == md5(natural.encode()).hexdigest() for (_, natural), key in found.items())
    natural = {entity: sorted(n for e, n in found if e == entity) for entity, _ in found}
    assert natural["users"] == ["1", "2", "3"] and natural["payment"] == ["7"] and natural["distr"] == ["X", "Y"]
    assert natural["service"] == ["MOBILE", "a|b"] and natural["tariff"] == ["T1"]
    assert natural["billing"] == ["1|2013-01|a\\|b|T1"]  # a line without a tariff has no key
