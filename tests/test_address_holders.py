"""Holders of addresses against a comparison of all rows of each device."""

import os

from histovault.plans.address_holders import address_holders
from histovault.plans.tables import load_history
from staging_builder import ts

ADDRESSES = "device_id string, device_ip_addr string, eff_dt timestamp_ntz, exp_dt timestamp_ntz"
HELD = "device_id string, user_id long, eff_dt timestamp_ntz, exp_dt timestamp_ntz"
OPEN = ts("2999-12-31")


def test_times_meet_at_shared_seconds(spark):
    addresses = [("a", "10.0.0.1", ts("2013-01-01"), ts("2013-01-09")), ("a", None, ts("2013-01-10"), ts("2013-01-19")), ("a", "10.0.0.2", ts("2013-01-20"), OPEN),
                 ("b", "10.0.0.1", ts("2013-01-01"), ts("2013-01-02")), ("c", "10.0.0.3", ts("2013-01-01"), OPEN)]
    users = [("a", 1, ts("2013-01-01"), ts("2013-01-05")), ("a", 2, ts("2013-01-09"), ts("2013-01-20")), ("a", 3, ts("2013-01-21"), OPEN), ("b", 4, ts("2013-01-03"), OPEN)]
    found = address_holders(spark.createDataFrame(addresses, ADDRESSES), spark.createDataFrame(users, HELD)).orderBy("held_from").collect()
    assert [tuple(r) for r in found] == [
        ("10.0.0.1", "a", 1, ts("2013-01-01"), ts("2013-01-05")), ("10.0.0.1", "a", 2, ts("2013-01-09"), ts("2013-01-09")),
        ("10.0.0.2", "a", 2, ts("2013-01-20"), ts("2013-01-20")), ("10.0.0.2", "a", 3, ts("2013-01-21"), OPEN)]


def test_holders_match_a_range_join(spark, data_dir):
    load = load_history(spark, os.path.join(data_dir, "odd"), ["dds_sat_device", "dds_link_device_users"], label="addresses-test")
    addresses, users = load.final("dds_sat_device"), load.final("dds_link_device_users")
    addresses.createOrReplaceTempView("addresses")
    users.createOrReplaceTempView("holders")
    expected = spark.sql("""SELECT a.device_ip_addr, a.device_id, h.user_id, greatest(a.eff_dt, h.eff_dt), least(a.exp_dt, h.exp_dt)
        FROM addresses a JOIN holders h ON a.device_id = h.device_id AND a.eff_dt <= h.exp_dt AND h.eff_dt <= a.exp_dt WHERE a.device_ip_addr IS NOT NULL""")
    found = [tuple(r) for r in address_holders(addresses, users).collect()]
    assert sorted(found, key=str) == sorted(map(tuple, expected.collect()), key=str) and found
