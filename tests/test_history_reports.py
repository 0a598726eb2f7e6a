"""User profiles, version counts and the change feed on a small made-up history."""

from datetime import datetime

from histovault.functions.periods import Period
from histovault.plans.user_reports import at_year_ends
from staging_builder import ts

OPEN = datetime(2999, 12, 31)


def test_rows_count_where_they_are_valid_at_a_years_end(spark):
    rows = spark.createDataFrame([(1, ts("2013-05-01"), ts("2013-12-31 23:59:58")), (2, ts("2013-05-01"), ts("2013-12-31 23:59:59")),
                                  (3, ts("2014-12-31 23:59:59"), OPEN)], "user_id long, eff_dt timestamp_ntz, exp_dt timestamp_ntz")
    found = at_year_ends(rows, [Period(2013), Period(2014), Period(2015)]).select("user_id", "tech_dt").collect()
    assert sorted(map(tuple, found)) == [(2, ts("2013-01-01")), (3, ts("2014-01-01")), (3, ts("2015-01-01"))]
