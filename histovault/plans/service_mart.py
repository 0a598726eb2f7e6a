"""Revenue and support load of each service per year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histovault.functions.periods import Period
from histovault.operators.ods import assign_period, flag_duplicates
from histovault.operators.spread import running_sum
from histovault.plans.mart import thousands
from histovault.plans.tables import fact_store
from histovault.plans.yearly_load import LoadOptions
from histovault.sources.staging import StagingFeeds

CELL = ["tech_dt", "service"]
HOUR = 3600


def _service() -> Column:
    """One spelling for a service, whatever its case and the spaces around it."""
    return F.upper(F.trim("service")).alias("service")


def latest_tickets(issues: DataFrame, periods: list[Period]) -> DataFrame:
    """Each ticket of ``stg_issue`` once, by its state with the latest end, in the year in which it started."""
    latest = flag_duplicates(issues, ["hashsum"], [F.desc_nulls_last("end_time")], scope=[]).where("del_ind = 0")
    return assign_period(latest, F.col("start_time"), periods)


def median_duration(tickets: DataFrame) -> DataFrame:
    """The exact median of ``seconds`` per year and service, as ``median_hours``.

    Equal durations are counted first.  Their running count, worked out hour by hour, tells which stand in the middle,
    so that no task ever holds all tickets of a service.
    """
    counted = tickets.groupBy(*CELL, "seconds").agg(F.count("*").alias("tickets"))
    ranked = running_sum(counted, CELL, F.floor(F.col("seconds") / HOUR), [F.col("seconds")], "tickets", "until")
    totals = counted.groupBy(*CELL).agg(F.sum("tickets").alias("all")).withColumnsRenamed({c: f"of_{c}" for c in CELL})
    same = [ranked[c].eqNullSafe(totals[f"of_{c}"]) for c in CELL]
    # The middle two of an even number; of an odd number both are the same ticket.
    middle = F.explode(F.array(F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1))
    wanted = totals.withColumn("rank", middle)
    found = ranked.join(wanted, [*same, F.col("rank") <= F.col("until"), F.col("rank") > F.col("until") - F.col("tickets")])
    return found.groupBy(*CELL).agg((F.sum("seconds").cast("double") / (2 * HOUR)).alias("median_hours"))


def service_figures(bills: DataFrame, tickets: DataFrame) -> DataFrame:
    """Revenue, tickets and their users per year and service; a service with either has a row.

    Takes live rows of ``ods_billing`` and the result of ``latest_tickets``.  Rows are added up per user first, so
    that distinct users are plain counts and a service with most of the rows is spread over tasks.
    """
    nothing = F.lit(0)
    billed = bills.select("tech_dt", _service(), "user_id", F.lit(1).alias("bills"), "sum", nothing.alias("tickets"), nothing.alias("open"))
    took = F.expr("cast(cast(end_time - start_time as interval second) as decimal(20, 6))").alias("seconds")
    issues = tickets.select("tech_dt", _service(), "user_id", "end_time", took)
    asked = issues.select(*CELL, "user_id", nothing.alias("bills"), nothing.cast("decimal(18,2)").alias("sum"), F.lit(1).alias("tickets"), F.col("end_time").isNull().cast("int").alias("open"))
    per_user = billed.unionByName(asked).groupBy(*CELL, "user_id").agg(*[F.sum(c).alias(c) for c in ("bills", "sum", "tickets", "open")])
    figures = per_user.groupBy(*CELL).agg(
        F.count(F.when(F.col("bills") > 0, F.col("user_id"))).alias("billed_users"),
        thousands(F.coalesce(F.sum("sum"), nothing)).alias("billing_sum_rub_th"),
        F.sum("tickets").alias("issue_cnt"),
        F.count(F.when(F.col("tickets") > 0, F.col("user_id"))).alias("issue_users"),
        F.sum("open").alias("open_issue_cnt"))
    medians = median_duration(issues.where("seconds >= 0")).withColumnsRenamed({c: f"of_{c}" for c in CELL})
    return figures.join(medians, [figures[c].eqNullSafe(medians[f"of_{c}"]) for c in CELL], "left").select(*figures.columns, "median_hours")


def service_mart_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each service's revenue against its support load per year, which the yearly mart can't show."""
    bills = fact_store(spark, folder, "ods_billing").where("del_ind = 0")
    return service_figures(bills, latest_tickets(StagingFeeds(spark, folder).issue, LoadOptions().periods))


SERVICE_MART_BY_YEAR = """
WITH bill AS (
  SELECT *, date_trunc('year', created_at) AS tech_dt FROM stg_billing WHERE year(created_at) BETWEEN 2013 AND 2019
  QUALIFY row_number() OVER (PARTITION BY year(created_at), user_id, billing_period, service, tariff
    ORDER BY created_at DESC, sum NULLS LAST, src_name NULLS LAST, load_dttm NULLS LAST) = 1),
revenue AS (
  SELECT tech_dt, upper(trim(service)) AS service, count(DISTINCT user_id) AS billed_users, sum(sum) AS billed FROM bill GROUP BY ALL),
ticket AS (
  SELECT *, upper(trim(service)) AS named, date_trunc('year', start_time) AS tech_dt, epoch_us(end_time) - epoch_us(start_time) AS took FROM stg_issue
  QUALIFY row_number() OVER (PARTITION BY hashsum ORDER BY end_time DESC NULLS LAST, user_id NULLS LAST, start_time NULLS LAST,
    title NULLS LAST, description NULLS LAST, service NULLS LAST) = 1),
support AS (
  SELECT tech_dt, named AS service, count(*) AS issue_cnt, count(DISTINCT user_id) AS issue_users, count(*) FILTER (end_time IS NULL) AS open_issue_cnt,
    median(took) FILTER (took >= 0) / 3600e6 AS median_hours
  FROM ticket WHERE year(start_time) BETWEEN 2013 AND 2019 GROUP BY ALL)
SELECT coalesce(r.tech_dt, s.tech_dt)::TIMESTAMP AS tech_dt, coalesce(r.service, s.service) AS service, coalesce(billed_users, 0) AS billed_users,
  (coalesce(billed, 0) * 0.001)::DECIMAL(38,5) AS billing_sum_rub_th, coalesce(issue_cnt, 0) AS issue_cnt, coalesce(issue_users, 0) AS issue_users,
  coalesce(open_issue_cnt, 0) AS open_issue_cnt, median_hours
FROM revenue r FULL JOIN support s ON r.tech_dt = s.tech_dt AND r.service IS NOT DISTINCT FROM s.service
"""
