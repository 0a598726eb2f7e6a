"""The yearly mart: four user-level measures, their alignment and the fact roll-up.

Each measure takes the satellite versions that started in the period, and
links and the billing-period satellite as of its end ``E`` where a key doesn't
hold what they tell.  Measures are aggregated per
user before any further join, which keeps the later joins small and avoids
fan-out.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histovault.functions.period_text import period_year
from histovault.functions.periods import Period, ts_lit
from histovault.functions.temporal import as_of, started_in

MONEY = "decimal(38,5)"
COUNT = "decimal(38,0)"
TRAFFIC = "decimal(38,12)"
BYTES_PER_GB = 1073741824  # 1024 ** 3


def thousands(amount_sum: Column) -> Column:
    """An exact sum of money in thousands with five decimals."""
    return (amount_sum.cast("decimal(38,2)") * F.lit(0.001).cast("decimal(4,3)")).cast(MONEY)


def gigabytes(byte_sum: Column) -> Column:
    """Bytes in GiB, rounded half up to twelve decimals (the quotient is exact before rounding)."""
    return (byte_sum.cast("decimal(38,12)") / F.lit(BYTES_PER_GB).cast("decimal(10,0)")).cast(TRAFFIC)


def _tech(period: Period) -> Column:
    return period.start_col().alias("tech_dt")


def billing_by_user_year(sat_prop: DataFrame, period: Period) -> DataFrame:
    """Billed amount in thousands per user and billing year for the bills of one load period.

    User and billing period are part of a bill's key, so its satellite is all this reads.
    """
    bills = (started_in(sat_prop, period).withColumn("billing_year", period_year(F.col("billing_period")))
             .where(F.col("billing_year").isNotNull()))
    return (bills.groupBy("user_id", "billing_year")
            .agg(thousands(F.sum("billing_sum_rub")).alias("billing_sum_rub_th"))
            .select(_tech(period), "user_id", "billing_year", "billing_sum_rub_th"))


def payment_by_user_year(sat_prop: DataFrame, link_users: DataFrame, link_per: DataFrame, sat_per: DataFrame,
                         period: Period) -> DataFrame:
    """Paid amount in thousands per user and billing year, only for billing periods that were billed."""
    E = period.end
    amounts = started_in(sat_prop, period).select("payment_key", "payment_sum_rub")
    users = as_of(link_users, E).select("payment_key", "user_id")
    per = as_of(link_per, E).select("payment_key", "billing_per_key")
    years = as_of(sat_per, E).select("billing_per_key", "billing_year").where(F.col("billing_year").isNotNull())
    j = amounts.join(users, "payment_key").join(per, "payment_key").join(years, "billing_per_key")
    return (j.groupBy("user_id", "billing_year").agg(thousands(F.sum("payment_sum_rub")).alias("payment_sum_rub_th"))
            .select(_tech(period), "user_id", "billing_year", "payment_sum_rub_th"))


def issue_count_by_user_year(link_users: DataFrame, sat_prop: DataFrame, period: Period) -> DataFrame:
    """Distinct tickets per user that started in the load year and were loaded by its end."""
    E = period.end
    started = (sat_prop.where(F.col("issue_start_dttm").between(period.start_col(), period.end_col()))
               .select("issue_key").distinct())
    users = as_of(link_users, E).select("issue_key", "user_id")
    j = started.join(users, "issue_key")
    return (j.groupBy("user_id").agg(F.count_distinct("issue_key").alias("issue_cnt"))
            .select(_tech(period), "user_id", F.lit(period.year).alias("year"), "issue_cnt"))


def traffic_gb_by_user_year(sat_prop: DataFrame, period: Period) -> DataFrame:
    """Traffic in GiB per user for the usage records of one load year."""
    volumes = started_in(sat_prop, period)
    return (volumes.groupBy("user_id")
            .agg(gigabytes(F.sum(F.col("traffic_in_b") + F.col("traffic_out_b"))).alias("traffic_amount_gb"))
            .select(_tech(period), "user_id", F.lit(period.year).alias("year"), "traffic_amount_gb"))


def billing_year_calendar(sat_per: DataFrame, period: Period) -> DataFrame:
    """Billing years the mart can report for a load year: all years of the billing-period satellite."""
    return (sat_per.where(F.col("billing_year").isNotNull()).select("billing_year").distinct()
            .select(_tech(period), "billing_year"))


def align_measures(billing: DataFrame, payment: DataFrame, issues: DataFrame, traffic: DataFrame,
                   known_users: DataFrame, calendar: DataFrame, period: Period) -> DataFrame:
    """Align the four measures on (user, year), zero-fill, and keep known users and calendar years.

    The measures are unioned and grouped rather than cross-joining users with
    years, so only pairs that carry a fact are ever built.  The calendar has
    one row per distinct four-digit year, so broadcasting it is bounded.
    """
    parts = [
        billing.select("user_id", F.col("billing_year").alias("year"), "billing_sum_rub_th"),
        payment.select("user_id", F.col("billing_year").alias("year"), "payment_sum_rub_th"),
        issues.select("user_id", "year", F.col("issue_cnt").cast(COUNT).alias("issue_cnt")),
        traffic.select("user_id", "year", "traffic_amount_gb"),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p, allowMissingColumns=True)
    g = u.groupBy("user_id", "year").agg(
        F.coalesce(F.sum("billing_sum_rub_th"), F.lit(0)).cast(MONEY).alias("billing_sum_rub_th"),
        F.coalesce(F.sum("payment_sum_rub_th"), F.lit(0)).cast(MONEY).alias("payment_sum_rub_th"),
        F.coalesce(F.sum("issue_cnt"), F.lit(0)).cast(COUNT).alias("issue_cnt"),
        F.coalesce(F.sum("traffic_amount_gb"), F.lit(0)).cast(TRAFFIC).alias("traffic_amount_gb"),
    )
    cal = F.broadcast(calendar.select(F.col("billing_year").alias("year")).distinct())
    return (g.join(known_users.select("user_id").distinct(), "user_id", "left_semi")
            .join(cal, "year", "left_semi")
            .select(_tech(period), "user_id", "year", "billing_sum_rub_th", "payment_sum_rub_th", "issue_cnt",
                    "traffic_amount_gb"))


def rollup_fact(aligned: DataFrame, link_mdm: DataFrame, sat_user: DataFrame, period: Period,
                run_time: datetime) -> DataFrame:
    """Sum user-level measures by the users' master-data attributes valid at ``E``."""
    E = period.end
    attrs = as_of(link_mdm, E).select("user_id", "segment_key", "distr_key", "billing_mode_key", "reg_per_key",
                                      "legal_type", "district", "billing_mode", "reg_per")
    vip = as_of(sat_user, E).select("user_id", F.col("premial_type").alias("is_premial_type"))
    j = aligned.join(attrs, "user_id").join(vip, "user_id")
    dims = ["year", "legal_type", "district", "billing_mode", "reg_per", "is_premial_type"]
    g = j.groupBy(*dims).agg(
        F.first("segment_key").alias("segment_key"), F.first("distr_key").alias("distr_key"),
        F.first("billing_mode_key").alias("billing_mode_key"), F.first("reg_per_key").alias("reg_per_key"),
        F.sum("billing_sum_rub_th").cast(MONEY).alias("billing_sum_rub_th"),
        F.sum("payment_sum_rub_th").cast(MONEY).alias("payment_sum_rub_th"),
        F.sum("issue_cnt").cast(COUNT).alias("issue_cnt"),
        F.sum("traffic_amount_gb").cast(TRAFFIC).alias("traffic_amount_gb"),
    )
    return g.select(F.col("year").cast("int").alias("year"), "segment_key", "distr_key", "billing_mode_key",
                    "reg_per_key", "legal_type", "district", "billing_mode", "reg_per", "is_premial_type",
                    "billing_sum_rub_th", "payment_sum_rub_th", "issue_cnt", "traffic_amount_gb",
                    ts_lit(run_time).alias("load_dttm"), _tech(period))


def build_dimension(source: DataFrame, key: str, name_col: str, out_name: str, run_time: datetime) -> DataFrame:
    """A mart dimension rebuilt in full from a hub: key and label."""
    return source.select(key, F.col(name_col).alias(out_name), ts_lit(run_time).alias("load_dttm"))


def build_reg_per_dimension(sat_reg_per: DataFrame, run_time: datetime) -> DataFrame:
    """Registration-month dimension from the open rows of its satellite."""
    from histovault.functions.temporal import current

    return current(sat_reg_per).select("reg_per_key", "reg_year", "reg_year_month",
                                       ts_lit(run_time).alias("load_dttm"))
