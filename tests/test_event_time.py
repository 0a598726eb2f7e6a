"""Running values over sliced keys and the join at event time, against plain windows and range joins."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from histovault.operators import spread
from histovault.operators.event_time_join import History, join_at_event_time
from histovault.operators.spread import fill_forward, running_sum, slice_busiest
from histovault.plans.tables import load_history
from histovault.plans.usage_reports import with_subscriber_state
from staging_builder import ts


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("busiest", [1, 1000])
def test_slices_change_no_running_value(spark, monkeypatch, busiest):
    monkeypatch.setattr(spread, "BUSIEST_KEYS", busiest)
    rng = np.random.default_rng(3)
    data = [(int(k) or None, int(t), int(rng.integers(-50, 50)), int(v) if (v := rng.integers(0, 30)) < 5 else None)
            for t, k in enumerate(rng.choice(6, 900, p=[0.1, 0.6, 0.1, 0.1, 0.05, 0.05]))]
    rows = spark.createDataFrame(data, "k long, t long, amount long, seen long").repartition(7)
    part = slice_busiest(rows, "k", F.floor(F.col("t") / 40))
    plain = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    assert rows_of(running_sum(rows, ["k"], part, ["t"], "amount", "total")) == rows_of(rows.withColumn("total", F.sum("amount").over(plain)))
    assert rows_of(fill_forward(rows, ["k"], part, ["t"], ["seen"])) == rows_of(rows.withColumn("seen", F.last("seen", True).over(plain)))


def test_events_take_the_version_of_their_second(spark):
    versions = spark.createDataFrame([(1, "a", ts("2013-01-01"), ts("2013-05-31 23:59:59")), (1, "b", ts("2013-06-01"), ts("2013-07-01")),
                                      (1, None, ts("2014-01-01"), ts("2999-12-31")), (None, "x", ts("2013-01-01"), ts("2999-12-31"))],
                                     "user_id long, plan string, eff_dt timestamp_ntz, exp_dt timestamp_ntz")
    times = {"2012-12-31 23:59:59": None, "2013-01-01": "a", "2013-05-31 23:59:59.9": "a", "2013-06-01": "b",
             "2013-07-01 00:00:00.5": "b", "2013-07-01 00:00:01": None, "2014-02-01": None}
    events = [(1, ts(t), p) for t, p in times.items()] + [(1, ts("2013-06-01"), "b"), (2, ts("2013-06-01"), None), (None, ts("2013-06-01"), None), (1, None, None)]
    found = join_at_event_time(spark.createDataFrame(events, "user_id long, time timestamp_ntz, expected string"), "user_id", "time", [History(versions, ["plan"])])
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in spark.createDataFrame([(*e, e[2]) for e in events], found.schema).collect())


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_usage_equals_a_range_join(spark, data_dir, dataset):
    tables = ["ods_traffic", "ods_mdm_user", "dds_sat_user_prop"]
    load = load_history(spark, os.path.join(data_dir, dataset), tables, label="usage-test")
    for t in tables:
        load.final(t).createOrReplaceTempView(t)
    expected = spark.sql("""
        SELECT u.user_id, u.timestamp_src, u.device_id, u.bytes_sent, u.bytes_received,
          m.legal_type, m.district, m.billing_mode, m.is_vip, p.user_account, p.user_phone
        FROM ods_traffic u
        LEFT JOIN ods_mdm_user m ON m.user_id = u.user_id AND m.del_ind = 0
          AND u.timestamp_src >= m.eff_dttm AND u.timestamp_src < m.exp_dttm + INTERVAL 1 SECOND
        LEFT JOIN dds_sat_user_prop p ON p.user_id = u.user_id
          AND u.timestamp_src >= p.eff_dt AND u.timestamp_src < p.exp_dt + INTERVAL 1 SECOND
        WHERE u.del_ind = 0""")
    found = rows_of(with_subscriber_state(*(load.final(t) for t in tables)))
    assert found == rows_of(expected)
    assert any(r[5] is None for r in found) and any(r[5] and r[9] for r in found)
