"""History tables find their open set where the rows lie."""

import pytest

from histovault.functions.periods import Period
from histovault.plans.yearly_load import YearlyLoad
from histovault.sources.store import StateStore
from staging_builder import ts, write_staging

ROWS = "k long, part string, who string, eff_dt timestamp_ntz, exp_dt timestamp_ntz"


@pytest.fixture
def store(spark, tmp_path):
    store = StateStore(spark, str(tmp_path), {"links": ROWS}, {"links": ["k", "part", "eff_dt"]}, buckets=4)

    def rows(condition, year, state, end="2999-12-31"):
        return spark.range(40).selectExpr("id k", "if(id % 2 = 0, 'a', null) part", "'w' who", f"timestamp_ntz'{year}-01-01' eff_dt",
                                          f"timestamp_ntz'{end}' exp_dt", f"'{state}' state").where(f"part = 'a' and ({condition})")

    store.write_history(rows("k < 30", 2013, "opened").union(rows("k >= 30", 2013, "closed", "2013-05-01")), "links", 2013)
    store.write_history(rows("k < 10", 2013, "closed", "2013-12-31").union(rows("k < 10", 2014, "opened")), "links", 2014)
    store.write_history(rows("false", 2015, "opened"), "links", 2015)
    return store


def test_open_set_after_each_period(store):
    def found(year):
        return sorted((r["k"], r["eff_dt"].year) for r in store.open_rows("links", year).collect())

    assert found(2012) == []
    assert found(2013) == [(k, 2013) for k in range(0, 30, 2)]
    assert found(2014) == found(2015) == [(k, 2014 if k < 10 else 2013) for k in range(0, 30, 2)]
    assert store.row_count("links", 2015) == 25


def test_a_period_written_again_replaces_what_it_had(spark, store):
    store.write_history(store.open_rows("links", 2013).where("false").selectExpr("*", "'opened' state"), "links", 2014)
    assert {r["eff_dt"].year for r in store.open_rows("links", 2015).collect()} == {2013}
    reopened = StateStore(spark, store.root, store.schemas, store.versions, buckets=7)
    assert reopened.buckets == 4 and reopened.open_rows("links", 2015).count() == 15


def test_only_the_batch_is_shuffled(spark, store):
    opened = store.open_rows("links", 2015)
    assert "Exchange" not in opened._jdf.queryExecution().executedPlan().toString()
    batch = spark.range(100).selectExpr("id k", "if(id % 2 = 0, 'a', 'b') part")
    plan = batch.hint("merge").join(opened, ["k", "part"], "left")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_finding_the_open_set_sorts_nothing(store):
    """It holds all years, so sorting it in each period would cost more every year."""
    opened = store.open_rows("links", 2015)
    plan = opened._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Window" not in plan
    assert opened.columns == ["k", "part", "who", "eff_dt", "exp_dt"]


def test_reading_a_period_leaves_later_ones_alone(spark, store):
    """They may be written again at the same time, so that their folders come and go."""
    assert store.open_rows("links", 2013).count() == 15
    looked_up = {r["partition"].split("/")[0] for r in spark.sql(f"SHOW PARTITIONS {store.catalog_name('links')}").collect()}
    assert looked_up == {"load_year=2013"}


def test_usage_records_are_loaded_where_they_lie(spark, tmp_path, monkeypatch):
    """Their keys never come twice, so nothing needs grouping or matching."""
    folder = write_staging(str(tmp_path / "feeds"), stg_traffic=[dict(user_id=1, timestamp=ts("2013-02-01"))])
    load, plans = YearlyLoad(spark, folder, str(tmp_path / "state")), []
    load.load_fact_store("ods_traffic", Period(2013))
    for write in ("write_history", "write_partition"):
        monkeypatch.setattr(load.store, write, lambda rows, *_: plans.append((rows.count(), rows._jdf.queryExecution().executedPlan().toString())))
    for table in ("dds_sat_traffic_prop", "dds_link_traffic_users", "dds_hub_traffic"):
        load.load_vault_table(table, Period(2013))
    assert [n for n, _ in plans] == [1, 1, 1] and not any("Exchange" in plan for _, plan in plans)


def test_a_period_is_shuffled_once_for_events_and_never_for_bills(spark, tmp_path, monkeypatch):
    """Bills are stored by key, as is what they are matched with; devices are followed after one shuffle, busy ones after two."""
    days = [ts(f"{year}-02-01") for year in (2013, 2014)]
    folder = write_staging(str(tmp_path / "feeds"), stg_billing=[dict(user_id=1, created_at=day) for day in days],
                           stg_traffic=[dict(user_id=1, timestamp=day) for day in days])
    load, shuffles = YearlyLoad(spark, folder, str(tmp_path / "state")), {}
    tables = ["dds_sat_billing_prop", "dds_link_billing_users", "dds_link_tariff_billing", "dds_sat_device", "dds_link_device_users"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for year in (2013, 2014):
            for store in ("ods_billing", "ods_traffic"):
                load.load_fact_store(store, Period(year))
            if year == 2014:
                monkeypatch.setattr(load.store, "write_history", lambda rows, table, _: shuffles.update(
                    {table: rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")}))
            for table in tables:
                load.load_vault_table(table, Period(year))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [shuffles[table] for table in tables] == [0, 0, 0, 2, 2]
