"""Spells of activity and peaks of devices, on hand-worked cases and against plain versions."""

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest

from compare import diff, duck
from histovault.plans.tables import load_history
from histovault.plans.usage_reports import DEVICE_DIMENSIONS, USAGE_SPELLS_BY_USER, count_devices, device_summaries, peak_devices, usage_spells_by_user
from staging_builder import ts, write_staging

OPEN = datetime(2999, 12, 31)
HELD = "user_id long, device_id string, eff_dt timestamp_ntz, exp_dt timestamp_ntz"


def test_spells_at_the_edge_of_the_gap(spark, tmp_path):
    uses = {1: ["2013-01-01 12:00", "2013-04-01 12:00", "2013-06-30 12:00:00.000001"],  # exactly 90 days, then a microsecond more
            2: ["2013-01-01 23:59:59", "2013-01-02", "2013-01-02", "2013-01-02 10:00"],  # across midnight, re-sent
            3: ["2013-06-30 12:00:00.5"]}
    rows = [dict(user_id=u, timestamp=datetime.fromisoformat(t)) for u, times in uses.items() for t in times]
    found = usage_spells_by_user(spark, write_staging(str(tmp_path), stg_traffic=rows)).orderBy("user_id", "first_use").collect()
    t = datetime.fromisoformat
    assert [tuple(r) for r in found] == [(1, t(uses[1][0]), t(uses[1][1]), 2, True), (1, t(uses[1][2]), t(uses[1][2]), 1, False),
                                         (2, t(uses[2][0]), t(uses[2][3]), 2, True), (3, t(uses[3][0]), t(uses[3][0]), 1, False)]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_spells_match_sql(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    _, only_spark, only_sql, n_spark, n_sql = diff(usage_spells_by_user(spark, folder), duck(folder), USAGE_SPELLS_BY_USER)
    assert (only_spark, only_sql) == ([], []) and n_spark == n_sql > 0


def brute_peaks(rows):
    """The number held can only peak first where a holding starts."""
    second, found = timedelta(seconds=1), {}
    for user in {r[0] for r in rows}:
        own = [(eff, exp) for u, _, eff, exp in rows if u == user]

        def held(at):
            return sum(eff <= at <= exp for eff, exp in own)

        most = max(held(eff) for eff, _ in own)
        start = min(eff for eff, _ in own if held(eff) == most)
        falls = [exp for _, exp in own if exp >= start and exp != OPEN and held(exp + second) < most]
        found[user] = (most, start, min(falls, default=OPEN))
    return found


def test_devices_that_follow_each_other_arent_held_together(spark):
    rows = [(1, "a", ts("2013-01-01"), ts("2013-01-31 23:59:59")), (1, "b", ts("2013-02-01"), ts("2013-03-01")), (1, "c", ts("2013-03-01"), OPEN),
            (2, "d", ts("2013-01-01"), ts("2013-01-31 23:59:59")), (2, "e", ts("2013-02-01"), OPEN)]
    found = {r["user_id"]: tuple(r)[1:] for r in peak_devices(spark.createDataFrame(rows, HELD)).collect()}
    assert found == {1: (2, ts("2013-03-01"), ts("2013-03-01")), 2: (1, ts("2013-01-01"), OPEN)} == brute_peaks(rows)


def test_peaks_match_a_count_at_every_start(spark, data_dir):
    held = load_history(spark, os.path.join(data_dir, "odd"), ["dds_link_device_users"], label="peak-test").final("dds_link_device_users")
    rows = [tuple(r) for r in held.select("user_id", "device_id", "eff_dt", "exp_dt").collect()]
    found = {r["user_id"]: tuple(r)[1:] for r in peak_devices(held).collect()}
    assert found == brute_peaks(rows) and Counter(p[0] for p in found.values())[1] < len(found)


def test_device_counts_are_close_to_exact_ones(spark, data_dir):
    load = load_history(spark, os.path.join(data_dir, "odd"), ["ods_traffic", "ods_mdm_user"], label="devices-test")
    usage, master_data = load.final("ods_traffic"), load.final("ods_mdm_user")
    found = {tuple(r)[:5]: tuple(r)[5:] for r in count_devices(device_summaries(usage, master_data, load.all_periods)).collect()}
    usage.createOrReplaceTempView("usage")
    master_data.createOrReplaceTempView("master_data")
    rows = spark.sql("""SELECT u.tech_dt, m.legal_type, m.district, m.billing_mode, u.device_id FROM usage u JOIN master_data m
        ON m.user_id = u.user_id AND m.eff_dttm < u.tech_dt + INTERVAL 1 YEAR AND m.exp_dttm >= u.tech_dt + INTERVAL 1 YEAR - INTERVAL 1 SECOND
        WHERE u.del_ind = 0 AND m.del_ind = 0""").collect()
    exact = {}
    for subset in range(16):
        names = [c for i, c in enumerate(DEVICE_DIMENSIONS) if subset >> i & 1]
        for r in rows:
            exact.setdefault((",".join(names), *(r[c] if c in names else None for c in DEVICE_DIMENSIONS)), []).append(r["device_id"])
    assert {k: v[0] for k, v in found.items()} == {k: len(v) for k, v in exact.items()}
    assert all(abs(found[k][1] - len(set(v))) <= 0.05 * len(set(v)) for k, v in exact.items())
