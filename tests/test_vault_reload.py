"""Reloading only the vault of a middle year from a store loaded through the last year gives the vault of an in-order load."""

import os
from collections import Counter

from histovault.functions.periods import Period
from histovault.plans.vault_model import VAULT_TABLES
from histovault.plans.yearly_load import LOAD_TABLES, LoadOptions, YearlyLoad
from histovault.sources.store import new_state_root


def test_vault_only_reload_matches_in_order_load(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    year = 2016
    in_order = YearlyLoad(spark, folder, new_state_root(spark, "in-order"), LoadOptions(last_year=year))
    in_order.backfill(record=False)

    options = LoadOptions()
    reload = YearlyLoad(spark, folder, new_state_root(spark, "reload"), options)
    for p in options.periods:
        reload.run_period(p, stages=("store",))
    for p in options.periods:
        if p.year < year:
            reload.run_period(p, stages=("vault",))
    counts = {r.table_name: r.row_count for r in reload.reload_vault(Period(year)).collect()}
    vault = [t for t in LOAD_TABLES if t in VAULT_TABLES]
    assert set(counts) == set(vault)
    for t in vault:
        got = Counter(map(tuple, reload.state(t, year).collect()))
        want = Counter(map(tuple, in_order.state(t, year).collect()))
        assert got == want, t
        assert counts[t] == sum(want.values())
