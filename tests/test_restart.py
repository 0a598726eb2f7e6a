"""A backfill stopped part way resumes at the first incomplete period and ends as an uninterrupted run."""

import os
from collections import Counter

import pytest

from histovault.functions.periods import Period
from histovault.plans.yearly_load import LoadOptions, YearlyLoad
from histovault.sources.store import new_state_root

TARGETS = ["ods_payment", "ods_mdm_user", "dds_hub_users", "dds_link_payment_users", "dds_sat_user_prop"]


def _log(load):
    return sorted(tuple(r) for r in load.completion_log().collect())


def test_resume_after_stop(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    whole = YearlyLoad(spark, folder, new_state_root(spark, "whole"), LoadOptions())
    whole.backfill(TARGETS)

    root = new_state_root(spark, "resumed")
    first = YearlyLoad(spark, folder, root, LoadOptions())
    for year in (2013, 2014, 2015):
        first.run_and_record(Period(year), TARGETS)
    first.run_period(Period(2016), TARGETS)          # stopped before 2016 was recorded
    resumed = YearlyLoad(spark, folder, root, LoadOptions())
    assert resumed.store.completed_years() == [2013, 2014, 2015]
    resumed.backfill(TARGETS)
    assert _log(resumed) == _log(whole)
    for t in TARGETS:
        assert Counter(map(tuple, resumed.final(t).collect())) == Counter(map(tuple, whole.final(t).collect()))


def test_failure_keeps_earlier_periods_and_starts_nothing_later(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    whole = YearlyLoad(spark, folder, new_state_root(spark, "whole"), LoadOptions())
    whole.backfill(TARGETS)

    root = new_state_root(spark, "failed")
    load = YearlyLoad(spark, folder, root, LoadOptions(parallelism=2))
    work, started = load.load_vault_table, []

    def failing(table, period):
        started.append(period.year)
        if (table, period.year) == ("dds_hub_users", 2016):
            raise OSError("disk full")
        work(table, period)

    load.load_vault_table = failing
    with pytest.raises(OSError, match="disk full"):
        load.backfill(TARGETS)
    assert load.store.completed_years() == [2013, 2014, 2015]
    assert max(started) == 2016
    resumed = YearlyLoad(spark, folder, root, LoadOptions())
    resumed.backfill(TARGETS)
    assert _log(resumed) == _log(whole)
    for t in TARGETS:
        assert Counter(map(tuple, resumed.final(t).collect())) == Counter(map(tuple, whole.final(t).collect()))
